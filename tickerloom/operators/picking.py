"""Deduplication to one row per key by sort order.

Uses an aggregation instead of a ranking window. Partial aggregation runs before the shuffle, so
even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascending(*columns: str) -> Column:
    """Build an ascending, nulls-last sort key over ``columns``; strings sort by code point."""
    fields = ", ".join(f"`{column}` IS NULL, `{column}`" for column in columns)
    return F.expr(f"struct({fields})")


def descending(column: Column | str) -> Column:
    """Build a descending, nulls-last sort key for an integer column."""
    return F.struct(F.isnull(column), F.bitwise_not(column))


def date_descending(column: str) -> Column:
    """Build a descending, nulls-last sort key for a date column."""
    return descending(F.unix_date(column))


def timestamp_descending(column: str) -> Column:
    """Build a descending, nulls-last sort key for a timestamp column."""
    return descending(F.unix_micros(column))


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return ``keys`` and ``columns`` from the first row of each group, sorted by ``order_by``.

    All values, including nulls, come from the same row. Any additional ``aggregates`` are computed
    over the whole group in the same pass.
    """
    first_row = F.min_by(F.struct(*columns), F.struct(*order_by)).alias("_first")
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    # Spark uses sort-based aggregation for structs; a leading hash short-circuits most comparisons.
    grouped = df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
    return grouped.agg(first_row, *extra_aggs).select(*keys, "_first.*", *aggregates)
