"""Keyword coverage metrics and estimates of undiscovered symbols."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.conversions import to_utc_date
from tickerloom.operators.cover import minimal_cover
from tickerloom.operators.joins import flag_matching, splittable_join
from tickerloom.plans.discovery import symbol_hits
from tickerloom.schemas import INSTRUMENT_KEY
from tickerloom.workspace import materialize


def yield_per_keyword(hits: DataFrame, directory: DataFrame) -> DataFrame:
    """Count each keyword's hits, symbols, new symbols and symbols unique to that keyword."""
    hit_counts = hits.groupBy(
        F.col("search_type").alias("type"), "query", "symbol"
    ).agg(F.count_distinct("pos").alias("hits"))
    symbols = (
        symbol_hits(hits)
        .groupBy(*INSTRUMENT_KEY)
        .agg(F.count_distinct("query").alias("finders"))
    )
    symbols = flag_matching(symbols, directory, INSTRUMENT_KEY, "stored")
    return (
        splittable_join(hit_counts, symbols, INSTRUMENT_KEY, "left")
        .groupBy(F.col("type").alias("search_type"), "query")
        .agg(
            F.sum("hits").alias("hits"),
            F.count("symbol").alias("symbols"),
            F.count_if(~F.col("stored")).alias("new_symbols"),
            F.count_if(F.col("finders") == 1).alias("sole_symbols"),
        )
    )


def coverage_by_length(hits: DataFrame) -> DataFrame:
    """Compute the cumulative share of each type's symbols found, by keyword length."""
    per_symbol = (
        symbol_hits(hits)
        .groupBy(*INSTRUMENT_KEY)
        .agg(F.collect_set(F.length("query")).alias("lengths"))
    )
    per_length = (
        per_symbol.withColumn("query_length", F.explode("lengths"))
        .groupBy(F.col("type").alias("search_type"), "query_length")
        .agg(F.expr("count_if(query_length = array_min(lengths)) AS first_found"))
    )
    type_window = Window.partitionBy("search_type")
    cumulative_count = F.sum("first_found").over(type_window.orderBy("query_length"))
    return per_length.withColumn("found", cumulative_count).withColumn(
        "share", F.col("found") / F.sum("first_found").over(type_window)
    )


def estimate_unseen(hits: DataFrame) -> DataFrame:
    """Estimate the number of undiscovered symbols per type (bias-corrected Chao estimator).

    The estimate grows with the number of symbols seen on only one day relative to two days.
    """
    return (
        symbol_hits(hits)
        .groupBy(*INSTRUMENT_KEY)
        .agg(F.count_distinct(to_utc_date("fetched_at")).alias("days"))
        .groupBy(F.col("type").alias("search_type"))
        .agg(
            F.count("*").alias("observed"),
            F.expr("count_if(days = 1) AS seen_once"),
            F.expr("count_if(days = 2) AS seen_twice"),
        )
        .withColumn(
            "unseen",
            F.expr(
                "double(seen_once) * greatest(seen_once - 1, 0) / (2 * (seen_twice + 1))"
            ),
        )
        .withColumn("completeness", F.expr("observed / (observed + unseen)"))
    )


def covering_keywords(hits: DataFrame) -> DataFrame:
    """Select a minimal set cover per type: non-redundant keywords that find all known symbols.

    Returns each symbol with a selected ``query`` that finds it, and ``options``, the total number
    of keywords that find it.
    """
    matches = symbol_hits(hits).select("type", "query", "symbol").distinct()
    edges = materialize(
        matches.selectExpr(
            "struct(type, query) AS set", "struct(type, symbol) AS element"
        ),
        "findings",
    )
    return (
        flag_matching(edges, minimal_cover(edges), ["set"], "chosen")
        .groupBy(F.col("element.type").alias("search_type"), "element.symbol")
        .agg(
            F.expr("min(set.query) FILTER (WHERE chosen) AS query"),
            F.count("*").alias("options"),
        )
    )
