"""Streaming jobs run on input replayed in batches, with a stop and restart between batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.queries.common import RUN_DATE, create_working_dataset
from tickerloom.queries.fragments import (
    MERGED_CTES,
    NULLIFY_EMPTY_VENUES_SQL,
    TYPE_LIST,
    utc_date_sql,
)
from tickerloom.queries.landing import JUDGED_CTES
from tickerloom.queries.runs import DIRECTORY_REFRESH_SQL
from tickerloom.schemas import SOURCES
from tickerloom.session import default_parallelism
from tickerloom.sources.tables import Feeds, read_table
from tickerloom.streaming.directory import refresh_from_inbox
from tickerloom.streaming.hits import DailyHitDeduplicator
from tickerloom.streaming.ingest import LineRouter
from tickerloom.streaming.monitors import RequestHealthMonitor, SymbolValidityMonitor
from tickerloom.streaming.pairing import QuotePairing
from tickerloom.streaming.pending import PendingCandidates
from tickerloom.streaming.replay import replay
from tickerloom.streaming.runner import Inbox
from tickerloom.workspace import generate_folder_path


def _replay(
    spark: SparkSession, data_dir: str, job: Callable[[Inbox], None], *tables: str
) -> None:
    source_dfs = {name: read_table(spark, data_dir, name) for name in tables}
    replay(source_dfs, Inbox(spark, generate_folder_path(spark, "inbox")), job)


def stream_directory_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and append the new valid symbols as search hits arrive."""
    store = create_working_dataset(spark, data_dir)
    job = partial(
        refresh_from_inbox,
        feeds=Feeds.read(spark, data_dir),
        store=store,
        checkpoint=generate_folder_path(spark, "checkpoint"),
        run_date=RUN_DATE,
    )
    _replay(spark, data_dir, job, "search_hits")
    return store.read()


STREAM_DIRECTORY_REFRESH_SQL = DIRECTORY_REFRESH_SQL


def stream_pending_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh as hits, checks and responses arrive in any order, and report candidate statuses."""
    pending = PendingCandidates(
        create_working_dataset(spark, data_dir), generate_folder_path(spark, "pending")
    )
    _replay(spark, data_dir, pending.catch_up, *SOURCES)
    pending.settle(RUN_DATE)
    return pending.read()


STREAM_PENDING_CANDIDATES_SQL = f"""
WITH {MERGED_CTES},
valid AS (SELECT symbol FROM symbol_checks WHERE valid AND symbol IS NOT NULL),
new AS (
    SELECT search_type AS type, symbol FROM search_hits
    WHERE search_type IN {TYPE_LIST} AND symbol IS NOT NULL
    EXCEPT SELECT type, symbol FROM stored_instruments),
saved AS (
    SELECT DISTINCT {NULLIFY_EMPTY_VENUES_SQL}, 'saved' AS status
    FROM merged SEMI JOIN new USING (type, symbol) SEMI JOIN valid USING (symbol))
SELECT * FROM saved
UNION ALL BY NAME
SELECT *, IF(symbol IN (FROM valid), 'unanswered', 'unvalidated') AS status
FROM new ANTI JOIN saved USING (type, symbol)
"""


def stream_lookup_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed search hits, emitting each listing once per search type and day."""
    deduplicator = DailyHitDeduplicator(
        spark, generate_folder_path(spark, "daily-hits")
    )
    _replay(spark, data_dir, deduplicator.catch_up, "search_hits")
    return deduplicator.read()


# Batches are replayed in arrival order, so the emitted hit is the first in its group.
STREAM_LOOKUP_DEDUP_SQL = f"""
SELECT search_type, symbol, exchange, {utc_date_sql("fetched_at")} AS day, pos,
       short_name AS name, quote_type AS type
FROM search_hits
QUALIFY 1 = row_number() OVER (PARTITION BY search_type, symbol, exchange, day ORDER BY pos)
"""


def stream_landed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw lines to typed tables or quarantine, and report the line counts per file."""
    router = LineRouter(spark, generate_folder_path(spark, "routed"))
    _replay(spark, data_dir, router.catch_up, "landed_lines")
    return router.file_report()


STREAM_LANDED_INGEST_SQL = f"""
WITH {JUDGED_CTES}
SELECT source, file_name, count(*) FILTER (reason IS NULL) AS accepted,
       count(reason) AS quarantined,
       count(DISTINCT json_extract_string(doc, '$.symbol')) FILTER (reason IS NULL) AS symbols
FROM judged GROUP BY ALL
"""


def stream_quote_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the description and quote streams, then report unmatched responses."""
    pairing = QuotePairing(spark, generate_folder_path(spark, "pairing"))
    _replay(spark, data_dir, pairing.catch_up, "quote_types", "market_quotes")
    pairing.report_unpaired()
    return pairing.read()


STREAM_QUOTE_PAIRING_SQL = """
SELECT d.pos AS type_pos, q.pos AS quote_pos, coalesce(d.symbol, q.symbol) AS symbol,
       coalesce(d.exchange, q.exchange) AS exchange,
       lower(coalesce(d.quote_type, q.quote_type)) AS type, long_name, currency, market
FROM quote_types AS d FULL JOIN market_quotes AS q
ON d.symbol = q.symbol AND d.exchange = q.exchange AND lower(d.quote_type) = lower(q.quote_type)
   AND abs(epoch_us(d.fetched_at) - epoch_us(q.fetched_at)) <= 1800000000
"""


def stream_validity_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest validation result per symbol as checks arrive."""
    monitor = SymbolValidityMonitor(
        spark, generate_folder_path(spark, "validity"), default_parallelism(spark)
    )
    _replay(spark, data_dir, monitor.catch_up, "symbol_checks")
    return monitor.read()


STREAM_VALIDITY_STATE_SQL = """
SELECT symbol, last(valid ORDER BY fetched_at, pos) AS valid, max(fetched_at) AS checked_at,
       count(*) AS checks, max(fetched_at) FILTER (valid) AS last_valid_at
FROM symbol_checks WHERE symbol IS NOT NULL AND valid IS NOT NULL GROUP BY symbol
"""


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the crawl for throttling and timeouts in five-minute windows."""
    monitor = RequestHealthMonitor(spark, generate_folder_path(spark, "health"))
    _replay(spark, data_dir, monitor.catch_up, "search_requests")
    return monitor.read()


STREAM_REQUEST_HEALTH_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTES, sent_at) AS window_start, search_type, count(*) AS requests,
       count(*) FILTER (status = 200) AS answered, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status IS NULL) AS timed_out, avg(elapsed_ms) AS mean_elapsed_ms
FROM search_requests GROUP BY ALL
"""
