"""Change history of the directory, which is append-only and so retains every version."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.picking import ascending, first_per_key, date_descending
from tickerloom.plans.directory import nullify_empty_venues
from tickerloom.plans.validity import latest_verdicts
from tickerloom.schemas import DIRECTORY_COLUMNS, INSTRUMENT_KEY, LISTING_KEY

TRACKED_COLUMNS = ("exchange", "market", "short_name", "long_name", "underlying_symbol")


def latest_versions(directory: DataFrame) -> DataFrame:
    """Return the latest row per listing, breaking ties by ascending values with nulls last."""
    value_cols = [name for name in DIRECTORY_COLUMNS if name not in LISTING_KEY]
    order = [date_descending("added"), ascending(*value_cols)]
    latest = first_per_key(
        nullify_empty_venues(directory), LISTING_KEY, order, value_cols
    )
    return latest.selectExpr(*DIRECTORY_COLUMNS)


def version_periods(directory: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of numbered, contiguous validity periods per instrument.

    ``changed`` lists the columns that differ from the previous version. Rows are deduplicated to
    one per instrument and day first, which bounds the size of each window partition.
    """
    daily = first_per_key(
        directory,
        [*INSTRUMENT_KEY, "added"],
        [ascending(*TRACKED_COLUMNS)],
        TRACKED_COLUMNS,
    )
    window = Window.partitionBy(*INSTRUMENT_KEY).orderBy("added")
    changed_names = [
        F.when(~F.col(name).eqNullSafe(F.lag(name).over(window)), name)
        for name in TRACKED_COLUMNS
    ]
    changed = F.when(F.row_number().over(window) > 1, F.concat_ws(",", *changed_names))
    return (
        daily.withColumn("changed", changed)
        .filter("changed IS NULL OR changed != ''")
        .select(
            *INSTRUMENT_KEY,
            F.row_number().over(window).alias("version"),
            F.col("added").alias("valid_from"),
            F.lead("added").over(window).alias("valid_to"),
            *TRACKED_COLUMNS,
            "changed",
        )
    )


def summarize_growth(directory: DataFrame) -> DataFrame:
    """Count added rows and new, revised and cumulative symbols per type and date."""
    is_new = F.col("added") == F.min("added").over(Window.partitionBy(*INSTRUMENT_KEY))
    cumulative_window = Window.partitionBy("type").orderBy("added")
    return (
        directory.groupBy(*INSTRUMENT_KEY, "added")
        .count()
        .withColumn("is_new", is_new)
        .groupBy("type", "added")
        .agg(
            F.sum("count").alias("added_rows"),
            F.count_if("is_new").alias("new_symbols"),
            F.count_if(~F.col("is_new")).alias("revised_symbols"),
        )
        .withColumn("total_symbols", F.sum("new_symbols").over(cumulative_window))
    )


def likely_delisted(
    directory: DataFrame, hits: DataFrame, checks: DataFrame, seen_since: dt.datetime
) -> DataFrame:
    """List instruments with no search hit since ``seen_since`` or whose last validation failed."""
    last_hits = hits.groupBy("symbol").agg(F.max("fetched_at").alias("last_hit"))
    last_checks = latest_verdicts(checks).selectExpr("symbol", "valid AS last_valid")
    unseen = F.isnull("last_hit") | (F.col("last_hit") < seen_since)
    invalid = F.col("last_valid").eqNullSafe(False)
    reason = (
        F.when(unseen & invalid, "both").when(unseen, "unseen").when(invalid, "invalid")
    )
    return (
        directory.select(*INSTRUMENT_KEY)
        .distinct()
        .join(last_hits, "symbol", "left")
        .join(last_checks, "symbol", "left")
        .filter(unseen | invalid)
        .select(*INSTRUMENT_KEY, "last_hit", "last_valid", reason.alias("reason"))
    )
