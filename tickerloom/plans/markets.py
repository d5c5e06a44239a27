"""Directory aggregations by market and exchange."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import is_null_or_empty
from tickerloom.operators.joins import splittable_join
from tickerloom.operators.picking import descending, first_per_key
from tickerloom.plans.directory import nullify_empty_venues
from tickerloom.schemas import LISTING_KEY, PARTITION_COLUMNS

EXCHANGE_ATTRIBUTES = (
    "exchange_name",
    "market",
    "timezone",
    "currency",
    "exchange_data_delay",
)


def summarize_inventory(directory: DataFrame) -> DataFrame:
    """Roll up row and distinct symbol counts by type, market and exchange.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a group with
    null keys. The grand total is returned even if the directory is empty.
    """
    levels = [
        [*PARTITION_COLUMNS[:depth], "symbol"]
        for depth in range(len(PARTITION_COLUMNS) + 1)
    ]
    depth = sum(1 - F.grouping(name) for name in PARTITION_COLUMNS)
    per_symbol = (
        nullify_empty_venues(directory)
        .groupingSets(levels, *PARTITION_COLUMNS, "symbol")
        .agg(
            depth.alias("depth"),
            F.count("*").alias("stored_rows"),
            F.min("added").alias("first_added"),
            F.max("added").alias("last_added"),
        )
    )
    zero_total = directory.sparkSession.sql("SELECT 0 AS depth, 0L AS stored_rows")
    return (
        per_symbol.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("depth", *PARTITION_COLUMNS)
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.count("symbol").alias("symbols"),
            F.min("first_added").alias("first_added"),
            F.max("last_added").alias("last_added"),
        )
    )


def describe_exchanges(directory: DataFrame) -> DataFrame:
    """Return the most frequent value of each attribute per exchange, by distinct symbol count."""
    # An attribute is null outside its own grouping set, and nulls are excluded from the mode.
    value_counts = (
        directory.filter(~is_null_or_empty("exchange"))
        .replace("", None, list(EXCHANGE_ATTRIBUTES))
        .withColumn("any_row", F.lit(True))
        .groupingSets(
            [
                ["exchange", "symbol", name]
                for name in ("any_row", *EXCHANGE_ATTRIBUTES)
            ],
            "exchange",
            "symbol",
            "any_row",
            *EXCHANGE_ATTRIBUTES,
        )
        .count()
        .groupBy("exchange", "any_row", *EXCHANGE_ATTRIBUTES)
        .agg(F.count("*").alias("votes"))
    )
    mode_exprs = [
        F.expr(
            f"min_by({name}, struct(-votes, {name})) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )
        for name in EXCHANGE_ATTRIBUTES
    ]
    return value_counts.groupBy("exchange").agg(
        F.expr("sum(votes) FILTER (WHERE any_row) AS symbols"),
        *mode_exprs,
        F.count("currency").alias("currencies"),
    )


def _dominant_value(
    listings: DataFrame, keys: Sequence[str], column: str, min_share: float
) -> DataFrame:
    """Return the mode of ``column`` per key if it has at least ``min_share`` of non-null values."""
    value_counts = listings.filter(F.isnotnull(column)).groupBy(*keys, column).count()
    modes = first_per_key(
        value_counts,
        keys,
        [descending("count"), column],
        [column, "count"],
        total=F.sum("count"),
    )
    dominant_values = modes.filter(F.col("count") / F.col("total") >= min_share)
    return dominant_values.select(*keys, F.col(column).alias(f"usual_{column}"))


def infer_missing_venues(directory: DataFrame, min_share: float = 0.8) -> DataFrame:
    """Propose an exchange and a market for listings that are missing either.

    The exchange is inferred from the asset type and the symbol's suffix, such as ``.MQ``, and the
    market from the exchange. The proposal is null if no value reaches ``min_share``.
    """
    listings = (
        nullify_empty_venues(directory)
        .select(*LISTING_KEY, "market")
        .distinct()
        .withColumn("suffix", F.regexp_extract("symbol", r"\.[^.]*\z", 0))
    )
    exchange_lookup = _dominant_value(
        listings, ["type", "suffix"], "exchange", min_share
    )
    market_lookup = _dominant_value(listings, ["exchange"], "market", min_share)
    market_lookup = market_lookup.withColumnRenamed("exchange", "proposed_exchange")

    missing = listings.filter("exchange IS NULL OR market IS NULL")
    missing = splittable_join(missing, exchange_lookup, ["type", "suffix"], "left")
    missing = missing.withColumn(
        "proposed_exchange", F.coalesce("exchange", "usual_exchange")
    )
    return splittable_join(
        missing, market_lookup, ["proposed_exchange"], "left"
    ).selectExpr(
        *LISTING_KEY,
        "market",
        "proposed_exchange",
        "coalesce(market, usual_market) AS proposed_market",
    )
