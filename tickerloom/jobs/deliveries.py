"""Incrementally update the directory from daily raw deliveries.

Each daily run sees all data received up to and including that day, so a search hit may precede its
validation result or responses by days. To avoid one table scan per missed day, each record gets a
validity interval, and each instrument is saved as of the first day on which it has rows.
"""

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.functions.conversions import to_utc_date
from tickerloom.jobs.ingest import ingest
from tickerloom.jobs.refresh import report_new_rows
from tickerloom.operators.joins import semi_join, splittable_join
from tickerloom.plans.discovery import exclude_stored, symbol_hits
from tickerloom.plans.enrichment import IS_PROFILE, combine_responses, union_responses
from tickerloom.schemas import DIRECTORY_COLUMNS, INSTRUMENT_KEY
from tickerloom.settings import DEFAULT_MAX_RETRIES, resolve_asset_types
from tickerloom.sources.landed import read_raw_files
from tickerloom.sources.tables import Feeds
from tickerloom.storage.base import DirectoryStore
from tickerloom.workspace import materialize, materialize_and_count, temporary_tables


@temporary_tables()
def ingest_deliveries(
    spark: SparkSession,
    raw: files.Location,
    days: Iterable[dt.date],
    inputs: files.Location,
) -> Feeds:
    """Ingest the given days' ``<raw>/day=<date>/`` partitions into the tables in ``inputs``."""
    return ingest(
        read_raw_files(spark, *(files.join(raw, f"day={day}") for day in days)), inputs
    )


def _candidates(feeds: Feeds, stored: DataFrame, types: Sequence[str]) -> DataFrame:
    """Return new (type, symbol) pairs; ``ready`` is the first date each was both seen and valid."""
    first_day = to_utc_date(F.min("fetched_at"))
    hits = (
        symbol_hits(feeds.search_hits, types)
        .groupBy(*INSTRUMENT_KEY)
        .agg(first_day.alias("hit"))
    )
    valid_symbols = (
        feeds.symbol_checks.filter("valid")
        .groupBy("symbol")
        .agg(first_day.alias("confirmed"))
    )
    candidates = exclude_stored(hits, stored).join(valid_symbols, "symbol")
    return candidates.selectExpr(*INSTRUMENT_KEY, "greatest(hit, confirmed) AS ready")


def _response_validity_intervals(
    feeds: Feeds, candidates: DataFrame, max_retries: int
) -> DataFrame:
    """Return each candidate's responses with their validity interval ``[since, until)``.

    A response is superseded when one with a lower attempt number arrives.
    """
    unioned = union_responses(feeds, max_retries, carried=["fetched_at"])
    unioned = semi_join(unioned, candidates, ["symbol"])
    responses = unioned.groupBy(*unioned.drop("fetched_at").columns)
    responses = materialize(
        responses.agg(to_utc_date(F.min("fetched_at")).alias("since")), "answers"
    )
    attempt_key = ["source", "symbol", "attempt"]
    window = Window.partitionBy("source", "symbol").orderBy("attempt")
    valid_until = F.min(F.min("since")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = splittable_join(
        responses,
        responses.groupBy(*attempt_key).agg(valid_until.alias("until")),
        attempt_key,
    )
    return materialize(
        splittable_join(
            intervals, candidates.withColumnRenamed("type", "wanted"), ["symbol"]
        )
        .filter(f"{IS_PROFILE} OR type = wanted")
        .withColumns({"type": F.col("wanted"), "since": F.greatest("since", "ready")})
        .filter("until IS NULL OR since < until"),
        "answer-spans",
        partition_by=["source"],
    )


@temporary_tables()
def catch_up(
    feeds: Feeds,
    store: DirectoryStore,
    types: str | Iterable[str] | None = None,
    max_retries: int = DEFAULT_MAX_RETRIES,
) -> dict[str, int]:
    """Append the rows that a run at the end of each UTC day would add; return the count per type.

    The job is idempotent and produces the same directory whether it runs daily or after many days.
    """
    types = resolve_asset_types(types)
    store.recover()
    candidates, count = materialize_and_count(
        _candidates(feeds, store.read(types), types), "ready"
    )
    if not count:
        return report_new_rows({}, types)
    intervals = _response_validity_intervals(feeds, candidates, max_retries)
    non_profile_groups = intervals.filter(f"NOT {IS_PROFILE}").groupBy(*INSTRUMENT_KEY)
    added_dates = materialize(
        non_profile_groups.agg(F.min("since").alias("added")), "dates"
    )
    active_responses = splittable_join(intervals, added_dates, INSTRUMENT_KEY).filter(
        "since <= added AND (until IS NULL OR added < until)"
    )
    new_rows = splittable_join(
        combine_responses(active_responses, INSTRUMENT_KEY), added_dates, INSTRUMENT_KEY
    )
    return report_new_rows(store.add(new_rows.select(*DIRECTORY_COLUMNS)), types)
