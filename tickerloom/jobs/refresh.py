"""Directory refresh job: discover, validate, enrich and append new instruments.

All asset types and keyword batches are processed in a single query plan. Symbols already in the
store are excluded first, so rerunning with the same inputs is idempotent.
"""

import datetime as dt
import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.functions.conversions import to_utc_date
from tickerloom.logs import logged_run
from tickerloom.operators.joins import splittable_join
from tickerloom.plans import discovery
from tickerloom.plans.enrichment import merge_responses, with_added_date
from tickerloom.plans.watchlists import listed_symbols
from tickerloom.schemas import DIRECTORY_COLUMNS, INSTRUMENT_KEY
from tickerloom.settings import (
    DEFAULT_DATABASE,
    DEFAULT_MAX_RETRIES,
    STORAGE_TYPES,
    WEEKDAYS,
    RunSettings,
    SettingsError,
    parse_list,
    resolve_asset_types,
    resolve_settings,
)
from tickerloom.sources.tables import Feeds
from tickerloom.storage.base import DirectoryStore
from tickerloom.storage.catalog import TableStore
from tickerloom.storage.dataset import ParquetStore
from tickerloom.workspace import materialize_and_count, temporary_tables

log = logging.getLogger(__name__)


def open_store(
    spark: SparkSession,
    path: files.Location,
    storage_type: str = "dataset",
    database: str = DEFAULT_DATABASE,
) -> DirectoryStore:
    """Return the directory store at a path or URI, using the ``dataset`` or ``tables`` backend."""
    if storage_type == "dataset":
        return ParquetStore(spark, path)
    if storage_type == "tables":
        return TableStore(spark, path, database)
    raise SettingsError(f"storage_type must be one of {list(STORAGE_TYPES)}.")


def report_new_rows(
    counts: dict[str, int], types: Iterable[str], **extra: Any
) -> dict[str, int]:
    """Log and return the number of new rows for each of ``types``, including zero counts."""
    report = {asset_type: counts.get(asset_type, 0) for asset_type in types}
    for asset_type, count in report.items():
        details = {"type": asset_type, "new_data": count, **extra}
        log.info("%d new %s rows", count, asset_type, extra=details)
    return report


@temporary_tables()
def refresh(
    feeds: Feeds,
    store: DirectoryStore,
    types: str | Iterable[str] | None = None,
    run_date: dt.date | None = None,
    max_retries: int = DEFAULT_MAX_RETRIES,
) -> dict[str, int]:
    """Append new valid instruments of the given types and return the row count added per type."""
    types = resolve_asset_types(types)
    store.recover()
    discovered = discovery.find_candidates(feeds, store.read(types), types)
    candidates, count = materialize_and_count(discovered, "candidates")
    if not count:
        return report_new_rows({}, types)
    enriched = merge_responses(feeds, candidates, max_retries)
    return report_new_rows(store.add(with_added_date(enriched, run_date)), types)


class Run(NamedTuple):
    """Run context: the resolved settings, the input feeds filtered by them, and the store."""

    settings: RunSettings
    feeds: Feeds
    store: DirectoryStore


@contextmanager
def configured_run(
    spark: SparkSession,
    inputs: files.Location,
    settings_file: files.Location | None = None,
    run_date: dt.date | None = None,
    **options: Any,
) -> Iterator[Run]:
    """Yield the run context for any job, logging the run's start and outcome.

    ``options`` are the fields of :class:`tickerloom.settings.RunSettings`. A settings file takes
    precedence over them. All settings are validated before anything is written.
    """
    settings = resolve_settings(spark, settings_file, **options)
    store = open_store(
        spark, settings.storage_path, settings.storage_type, settings.database
    )
    with logged_run(spark, settings, run_date):
        feeds = Feeds.read(spark, inputs)
        hits = discovery.configured_hits(feeds.search_hits, settings)
        yield Run(settings, replace(feeds, search_hits=hits), store)


def run_refresh(
    spark: SparkSession,
    inputs: files.Location,
    storage_path: files.Location | None = None,
    types: str | Iterable[str] | None = None,
    run_date: dt.date | None = None,
    settings_file: files.Location | None = None,
    **options: Any,
) -> dict[str, int]:
    """Refresh the directory at a path or URI from a folder of input tables.

    See :func:`configured_run` for ``options`` and ``settings_file``.
    """
    options |= {"storage_path": storage_path, "types": types}
    with configured_run(spark, inputs, settings_file, run_date, **options) as run:
        return refresh(
            run.feeds, run.store, run.settings.types, run_date, run.settings.max_retries
        )


@temporary_tables()
def backfill(
    feeds: Feeds,
    store: DirectoryStore,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    types: str | Iterable[str] | None = None,
    max_retries: int = DEFAULT_MAX_RETRIES,
    weekdays: Iterable[str] = WEEKDAYS,
) -> dict[str, int]:
    """Backfill the daily runs for an inclusive range of UTC dates (all dates by default).

    Each instrument's ``added`` date is the day it was first seen. This is equivalent to running
    each day in order, but takes a single pass over the data. Only ``weekdays`` are processed.
    """
    types = resolve_asset_types(types)
    store.recover()
    hits = discovery.hits_between(feeds.search_hits, first_day, last_day)
    # Keep hits with a null timestamp so that the store can reject their rows.
    is_scheduled = discovery.fetched_on(weekdays) | F.isnull("fetched_at")
    hits = discovery.symbol_hits(hits, types).filter(is_scheduled)
    first_seen = hits.groupBy(*INSTRUMENT_KEY).agg(
        to_utc_date(F.min("fetched_at")).alias("added")
    )
    discovered = discovery.filter_candidates(
        first_seen, store.read(types), feeds.symbol_checks
    )
    candidates, count = materialize_and_count(discovered, "candidates")
    if not count:
        return report_new_rows({}, types)
    enriched = merge_responses(feeds, candidates, max_retries)
    new_rows = splittable_join(enriched, candidates, INSTRUMENT_KEY).selectExpr(
        *DIRECTORY_COLUMNS
    )
    return report_new_rows(store.add(new_rows), types)


def download(
    feeds: Feeds,
    existing: DataFrame,
    asset_type: str,
    keywords: str | Iterable[str] | None = None,
    run_date: dt.date | None = None,
    max_retries: int = DEFAULT_MAX_RETRIES,
) -> DataFrame:
    """Return the new instruments of one asset type, sorted by symbol, without saving them.

    ``keywords`` (a comma-separated string or a sequence) filters the search hits by query.
    """
    hits = feeds.search_hits
    if keywords:
        hits = hits.filter(F.col("query").isin(*parse_list(keywords)))
    candidates = discovery.find_candidates(
        replace(feeds, search_hits=hits), existing, [asset_type]
    )
    enriched = merge_responses(feeds, candidates, max_retries)
    return with_added_date(enriched, run_date).orderBy(*DIRECTORY_COLUMNS)


def download_watchlist_instruments(
    feeds: Feeds,
    existing: DataFrame,
    watchlists: DataFrame,
    run_date: dt.date | None = None,
    max_retries: int = DEFAULT_MAX_RETRIES,
) -> DataFrame:
    """Return the watchlist instruments missing from the directory, without saving them."""
    candidates = discovery.filter_candidates(
        listed_symbols(watchlists), existing, feeds.symbol_checks
    )
    return with_added_date(merge_responses(feeds, candidates, max_retries), run_date)
