"""Built-in jobs and reports that run on a folder of input tables.

A query is a function ``(spark, data_dir) -> DataFrame``. It never modifies ``data_dir``: a query
that writes uses its own copy of the instrument directory in the shared folder and returns the
data it reads back. Where the result can be expressed in SQL, a ``<QUERY>_SQL`` constant next to
the query provides an independent DuckDB reference implementation for the tests to compare against.
"""
