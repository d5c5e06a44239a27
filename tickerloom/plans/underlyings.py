"""Resolve the ultimate underlying instruments of derivatives and trackers."""

from pyspark.sql import DataFrame

from tickerloom.functions.text import empty_to_null
from tickerloom.operators.graphs import find_roots
from tickerloom.operators.joins import flag_matching
from tickerloom.operators.picking import ascending, first_per_key, date_descending


def root_instruments(directory: DataFrame) -> DataFrame:
    """Resolve each symbol's root by transitively following the latest underlying symbol.

    The root may be absent from the directory. If a chain reaches a cycle, the symbol is flagged as
    ``cyclic`` and its root is null.
    """
    edges = directory.withColumnRenamed("symbol", "node").withColumn(
        "parent", empty_to_null("underlying_symbol")
    )
    parents = first_per_key(
        edges, ["node"], [date_descending("added"), ascending("parent")], ["parent"]
    )
    known_symbols = directory.selectExpr("symbol AS root")
    return flag_matching(
        find_roots(parents), known_symbols, ["root"], "known"
    ).selectExpr(
        "node AS symbol",
        "root",
        "CAST(depth AS INT) AS depth",
        "IF(root IS NULL, NULL, known) AS root_stored",
        "root IS NULL AS cyclic",
    )
