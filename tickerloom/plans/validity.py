"""Symbol validation status over time. Checks are ordered by fetched_at, then by pos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.running import OrderedGroups
from tickerloom.workspace import materialize


def filter_conclusive_checks(checks: DataFrame) -> DataFrame:
    """Keep the checks with a non-null symbol and validation result."""
    return checks.filter("symbol IS NOT NULL AND valid IS NOT NULL")


def latest_verdicts(checks: DataFrame) -> DataFrame:
    """Return each symbol's latest validation result.

    Accepts batch or streaming input and does not depend on arrival order.
    """
    return (
        filter_conclusive_checks(checks)
        .groupBy("symbol")
        .agg(
            F.expr("max_by(valid, struct(fetched_at, pos)) AS valid"),
            F.max("fetched_at").alias("checked_at"),
            F.count("*").alias("checks"),
            F.max(F.when(F.col("valid"), F.col("fetched_at"))).alias("last_valid_at"),
        )
    )


def verdict_periods(checks: DataFrame) -> DataFrame:
    """Group each symbol's consecutive checks with the same result into numbered periods.

    A period ends where the next one begins, which is found by a self-join on the period number.
    This avoids sorting a symbol in a single task, even with billions of checks or status changes.
    """
    status_changed = F.expr("CAST(NOT valid <=> previous AS INT)")
    periods = (
        OrderedGroups.of(
            filter_conclusive_checks(checks), ["symbol"], ["fetched_at", "pos"]
        )
        .previous("previous", F.col("valid"))
        .running_sum("period", status_changed)
        .rows.groupBy("symbol", F.col("period").cast("int").alias("period"), "valid")
        .agg(F.min("fetched_at").alias("valid_from"), F.count("*").alias("checks"))
    )
    periods = materialize(periods, "periods")
    period_ends = periods.selectExpr(
        "symbol", "period - 1 AS period", "valid_from AS valid_to"
    )
    return periods.join(period_ends, ["symbol", "period"], "left").select(
        "symbol", "period", "valid", "valid_from", "valid_to", "checks"
    )
