"""Retry outcomes for the symbols requested by a run."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.plans.answers import first_attempts
from tickerloom.settings import DEFAULT_MAX_RETRIES
from tickerloom.sources.tables import RESPONSE_SOURCES, Feeds


def _first_attempt_per_source(feeds: Feeds, candidates: DataFrame) -> DataFrame:
    """Return each requested symbol's first successful attempt, with one column per source."""
    attempts = [
        first_attempts(getattr(feeds, source)).withColumnRenamed("attempt", source)
        for source in RESPONSE_SOURCES
    ]
    requested = candidates.select("symbol").distinct()
    return reduce(
        lambda left, right: left.join(right, "symbol", "left"), attempts, requested
    )


def unresolved_symbols(
    feeds: Feeds, candidates: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES
) -> DataFrame:
    """List the requested symbols that had no response once retries were exhausted, per source.

    ``late_attempt`` is the first successful attempt beyond the retry limit, if any.
    """
    return (
        _first_attempt_per_source(feeds, candidates)
        .unpivot("symbol", list(RESPONSE_SOURCES), "source", "late_attempt")
        .filter(F.isnull("late_attempt") | (F.col("late_attempt") >= max_retries))
        .select("source", "symbol", "late_attempt")
    )


def retry_progress(
    feeds: Feeds, candidates: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES
) -> DataFrame:
    """Count requested, resolved and pending symbols per source and attempt."""
    attempt_structs = []
    for source in RESPONSE_SOURCES:
        requested_sql = "count(*)"
        for attempt in range(1, max_retries):
            pending_sql = f"count_if({source} IS NULL OR {source} > {attempt})"
            attempt_structs.append(
                f"struct('{source}' AS source, {attempt} AS attempt, {requested_sql} AS asked,"
                f" {requested_sql} - {pending_sql} AS resolved, {pending_sql} AS pending)"
            )
            requested_sql = pending_sql
    progress_array = F.expr(f"array({', '.join(attempt_structs)})").alias("steps")
    return (
        _first_attempt_per_source(feeds, candidates)
        .agg(progress_array)
        .select(F.inline("steps"))
    )
