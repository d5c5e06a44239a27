"""Issuer-level aggregation and entity resolution for equity listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import normalize_text, is_null_or_empty
from tickerloom.operators.graphs import connected_components, link_by_key
from tickerloom.operators.joins import splittable_join
from tickerloom.operators.picking import (
    ascending,
    descending,
    first_per_key,
    date_descending,
)
from tickerloom.operators.quantiles import exact_median
from tickerloom.operators.similarity import similar_texts
from tickerloom.plans.directory import select_equities
from tickerloom.workspace import materialize

FAMILY_LINKS = ("long_name", "website", "phone")


def cross_listed_firms(directory: DataFrame) -> DataFrame:
    """List firms with multiple symbols and exchanges, each with its earliest-traded listing."""
    listings = select_equities(directory).filter(
        F.isnotnull("firm") & ~is_null_or_empty("exchange")
    )
    firms = first_per_key(
        listings,
        ["firm"],
        [ascending("first_trade_date", "symbol", "exchange")],
        ["symbol", "exchange"],
        symbols=F.count_distinct("symbol"),
        exchanges=F.count_distinct("exchange"),
    )
    return firms.filter("symbols >= 2 AND exchanges >= 2").selectExpr(
        "firm",
        "symbols",
        "exchanges",
        "symbol AS primary_symbol",
        "exchange AS primary_exchange",
    )


def group_related_issuers(directory: DataFrame) -> DataFrame:
    """Aggregate firm and employee counts by country and sector from each firm's latest profile."""
    profiles = select_equities(directory).filter(
        F.isnotnull("firm") & ~is_null_or_empty("sector")
    )
    group_cols = ["country", "sector"]
    firms = first_per_key(
        profiles.withColumnRenamed("full_time_employees", "headcount"),
        ["firm"],
        [date_descending("added"), descending("headcount"), ascending(*group_cols)],
        [*group_cols, "headcount"],
    )
    firms = materialize(firms, "firms")
    size_order = F.when(
        F.isnotnull("headcount"), F.struct(descending("headcount"), "firm")
    )
    totals = firms.groupBy(*group_cols).agg(
        F.count("*").alias("firms"),
        F.try_sum("headcount").alias("employees"),
        F.min_by("firm", size_order).alias("largest_firm"),
    )
    medians = exact_median(firms, group_cols, "headcount")
    return splittable_join(
        totals, medians, group_cols, "left", match_nulls=True
    ).selectExpr(
        *group_cols, "firms", "employees", "median AS median_employees", "largest_firm"
    )


def issuer_families(directory: DataFrame) -> DataFrame:
    """Cluster equity symbols into connected components by shared name, website or phone."""
    equities = select_equities(directory)
    match_keys = equities.withColumns(
        {name: normalize_text(name) for name in FAMILY_LINKS}
    ).unpivot("symbol", list(FAMILY_LINKS), "kind", "value")
    nodes = equities.selectExpr("symbol AS node").distinct()
    clusters = connected_components(
        nodes, link_by_key(match_keys, "symbol", ["kind", "value"])
    )
    return clusters.toDF("symbol", "cluster_symbol", "cluster_size")


def similar_names(directory: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find pairs of near-duplicate company names, ignoring ASCII case and extra spaces."""
    names = select_equities(directory).select(
        F.regexp_replace("firm", " +", " ").alias("text")
    )
    return similar_texts(names, threshold).toDF("name_a", "name_b", "similarity")
