"""Resolve user watchlists against the instrument directory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.conversions import to_utc_date
from tickerloom.functions.text import is_null_or_empty
from tickerloom.operators.joins import splittable_join
from tickerloom.operators.picking import ascending, first_per_key, date_descending
from tickerloom.schemas import ASSET_TYPES, INSTRUMENT_KEY


def _listed_types() -> Column:
    """Parse comma-separated types without trimming; null or empty means all asset types."""
    parsed_types = F.array_distinct(F.split("types", ","))
    return F.when(is_null_or_empty("types"), F.lit(list(ASSET_TYPES))).otherwise(
        parsed_types
    )


def listed_symbols(watchlists: DataFrame) -> DataFrame:
    """Return the distinct (type, symbol) pairs across all watchlists."""
    return (
        watchlists.select(
            _listed_types().alias("types"), F.explode("symbols").alias("symbol")
        )
        .filter("symbol IS NOT NULL")
        .select(F.explode("types").alias("type"), "symbol")
        .distinct()
    )


def _versions_as_of(lookups: DataFrame, stored: DataFrame) -> DataFrame:
    """For each (type, symbol, day), return the latest version as of that day, if any.

    This as-of join uses a union and a forward fill to avoid a non-equi join. Both sides are first
    deduplicated to one row per instrument and day, so the date range bounds each window partition.
    """
    value_cols = ["exchange", "long_name"]
    versions = first_per_key(
        stored, [*INSTRUMENT_KEY, "added"], [ascending(*value_cols)], value_cols
    )
    timeline = versions.select(
        *INSTRUMENT_KEY,
        F.col("added").alias("day"),
        F.struct(*value_cols, "added").alias("version")
    ).unionByName(
        lookups.select(*INSTRUMENT_KEY, "day").distinct(), allowMissingColumns=True
    )
    as_of_window = (
        Window.partitionBy(*INSTRUMENT_KEY)
        .orderBy("day", F.isnull("version"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "in_force", F.last("version", ignorenulls=True).over(as_of_window)
        )
        .filter("version IS NULL AND in_force IS NOT NULL")
        .select(*INSTRUMENT_KEY, "day", "in_force.*")
    )


def resolve_watchlists(watchlists: DataFrame, stored: DataFrame) -> DataFrame:
    """Resolve each watchlist entry against the directory as of its submission date.

    Selects the latest row across the watchlist's types, breaking ties by ascending type, exchange
    and name. Unmatched entries keep their position and have null instrument columns.
    """
    entries = watchlists.select(
        "list_id",
        "types",
        to_utc_date("submitted_at").alias("day"),
        F.posexplode("symbols").alias("offset", "symbol"),
    )
    lookup_keys = ["symbol", "types", "day"]
    lookups = (
        entries.select(*lookup_keys)
        .distinct()
        .withColumn("type", F.explode(_listed_types()))
    )
    matches = splittable_join(
        lookups, _versions_as_of(lookups, stored), [*INSTRUMENT_KEY, "day"]
    )
    result_cols = ["type", "exchange", "long_name", "added"]
    best_matches = first_per_key(
        matches, lookup_keys, [date_descending("added"), "type"], result_cols
    )
    resolved = splittable_join(
        entries, best_matches, lookup_keys, "left", match_nulls=True
    )
    return resolved.selectExpr("list_id", "offset + 1 AS place", "symbol", *result_cols)
