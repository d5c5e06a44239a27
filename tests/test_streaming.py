"""Incremental jobs give the same result with out-of-order input and a retried micro-batch."""

import datetime as dt
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, run_sql
from tests.support import (
    DAY,
    NOON,
    make_feeds,
    get_final_plan,
    make_df,
    corrupt_files,
    table,
    values,
)
from tickerloom.jobs.refresh import open_store
from tickerloom.queries import streams
from tickerloom.queries.common import create_working_dataset
from tickerloom.schemas import IDENTITY_DIRECTORY, SOURCES
from tickerloom.sources.tables import read_table
from tickerloom.storage.base import DirectoryStore
from tickerloom.storage.dataset import ParquetStore
from tickerloom.storage.versions import BatchTable
from tickerloom.streaming.directory import append_identities, refresh_from_inbox
from tickerloom.streaming.hits import DAILY_DEDUP_KEY, DailyHitDeduplicator
from tickerloom.streaming.ingest import LineRouter
from tickerloom.streaming.monitors import RequestHealthMonitor, SymbolValidityMonitor
from tickerloom.streaming.pairing import QuotePairing
from tickerloom.streaming.pending import PendingCandidates
from tickerloom.streaming.replay import split_into_batches
from tickerloom.streaming.runner import Inbox


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Fail a job after a write but before its batch is committed, then restart it."""

    def run(job, owner=BatchTable, method="append"):
        original_write = getattr(owner, method)

        def write_then_fail(*args):
            original_write(*args)
            raise OSError("lost the cluster")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost the cluster"
        ):
            patch.setattr(owner, method, write_then_fail)
            job()
        job()

    return run


@pytest.fixture
def rough_ride(spark, odd_dir, inbox, crash_and_restart):
    """Replay the edge-case tables out of order: the second half with a crash, then the first."""

    def run(job, *table_names):
        tables = {name: read_table(spark, odd_dir, name) for name in table_names}
        batches = {
            name: split_into_batches(df, 2, df[0]) for name, df in tables.items()
        }
        for name in table_names:
            inbox.land(name, batches[name][1])
        crash_and_restart(partial(job.catch_up, inbox))
        for name in table_names:
            inbox.land(name, batches[name][0])
            job.catch_up(inbox)

    return run


def test_validity_state(spark, tmp_path, odd_dir, rough_ride):
    rough_ride(SymbolValidityMonitor(spark, tmp_path), "symbol_checks")
    assert_same_rows(
        SymbolValidityMonitor(spark, tmp_path).read(),
        run_sql(odd_dir, streams.STREAM_VALIDITY_STATE_SQL),
    )


def test_request_health(spark, tmp_path, odd_dir, rough_ride):
    monitor = RequestHealthMonitor(spark, tmp_path)
    rough_ride(monitor, "search_requests")
    assert_same_rows(
        monitor.read(), run_sql(odd_dir, streams.STREAM_REQUEST_HEALTH_SQL)
    )


def test_line_routing(spark, tmp_path, odd_dir, rough_ride):
    router = LineRouter(spark, tmp_path)
    rough_ride(router, "landed_lines")
    assert_same_rows(
        router.file_report(), run_sql(odd_dir, streams.STREAM_LANDED_INGEST_SQL)
    )


def test_quote_pairing(spark, tmp_path, odd_dir, rough_ride):
    pairing = QuotePairing(spark, tmp_path)
    rough_ride(pairing, "quote_types", "market_quotes")
    pairing.report_unpaired()
    assert_same_rows(pairing.read(), run_sql(odd_dir, streams.STREAM_QUOTE_PAIRING_SQL))


def test_daily_hit_deduplication(spark, tmp_path, odd_dir, rough_ride):
    deduplicator = DailyHitDeduplicator(spark, tmp_path)
    rough_ride(deduplicator, "search_hits")
    expected_keys = run_sql(odd_dir, streams.STREAM_LOOKUP_DEDUP_SQL).select(
        DAILY_DEDUP_KEY
    )
    assert_same_rows(deduplicator.read().select(*DAILY_DEDUP_KEY), expected_keys)
    source_hits = values(
        read_table(spark, odd_dir, "search_hits"),
        "symbol",
        "pos",
        "short_name",
        "quote_type",
    )
    assert set(values(deduplicator.read(), "symbol", "pos", "name", "type")) <= set(
        source_hits
    )


def test_pending_candidates(spark, tmp_path, odd_dir, rough_ride):
    pending = PendingCandidates(
        create_working_dataset(spark, odd_dir), tmp_path / "pending"
    )
    rough_ride(pending, *SOURCES)
    pending.settle(DAY)
    assert_same_rows(
        pending.read(), run_sql(odd_dir, streams.STREAM_PENDING_CANDIDATES_SQL)
    )


@pytest.fixture
def half_an_append(monkeypatch):
    """Run a job whose append fails after writing only the rows for exchange KRR."""

    def run(job):
        original_append = DirectoryStore.append

        def append_subset_then_fail(store, df):
            original_append(store, df.filter("exchange = 'KRR'"))
            raise OSError("lost the cluster")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="lost the cluster"
        ):
            patch.setattr(DirectoryStore, "append", append_subset_then_fail)
            job()

    return run


def test_retry_completes_partially_written_batch(
    spark, tmp_path, inbox, half_an_append
):
    feeds = make_feeds(spark, {"symbol": "A"}, {"symbol": "A", "exchange": "KRR"})
    store = ParquetStore(spark, tmp_path / "store")
    inbox.land("search_hits", feeds.search_hits)
    job = partial(refresh_from_inbox, inbox, feeds, store, tmp_path / "checkpoint")
    half_an_append(job)
    job()
    assert values(store.read(), "exchange") == ["KRR", "VLX"]


def test_pending_candidate_is_updated_and_saved_once(
    spark, tmp_path, inbox, half_an_append
):
    store = ParquetStore(spark, tmp_path / "store")
    pending = PendingCandidates(store, tmp_path / "pending")

    def process(source, **row):
        inbox.land(source, table(spark, source, {"symbol": "A", **row}))
        pending.catch_up(inbox)
        return values(pending.read(), "status", "long_name")

    assert process("search_hits") == [("unvalidated", None)]
    assert process("symbol_checks") == [("unanswered", None)]
    assert process("quote_types", attempt=2, long_name="Second") == [
        ("provisional", "Second")
    ]
    assert process("quote_types", attempt=1, long_name="First") == [
        ("provisional", "First")
    ]
    assert len(process("market_quotes", exchange="KRR")) == 2
    assert store.read().isEmpty()
    half_an_append(pending.settle)
    assert [pending.settle()["equity"] for _ in range(2)] == [1, 0]
    assert values(pending.read(), "status", "exchange") == [
        ("saved", "KRR"),
        ("saved", "VLX"),
    ]


@pytest.mark.parametrize(
    ("job_type", "source"),
    [(DailyHitDeduplicator, "search_hits"), (QuotePairing, "quote_types")],
)
def test_batch_skips_unaffected_date_partitions(
    spark, tmp_path, inbox, job_type, source
):
    job = job_type(spark, tmp_path / "job")
    for days in (0, 2):
        row = {"symbol": "A", "fetched_at": NOON + dt.timedelta(days=days)}
        inbox.land(source, table(spark, source, row))
        job.catch_up(inbox)
        corrupt_files(tmp_path / "job", f"**/part={NOON.date()}/*.parquet")


def test_prunes_published_batch_partitions_without_an_index(spark, tmp_path):
    next_day = DAY + dt.timedelta(days=1)
    df = make_df(spark, "day date, n long", [(DAY, 1), (next_day, 2), (None, 3)])
    batches = BatchTable(spark, tmp_path, df.schema, "day")
    batches.append(df.limit(0), 0)
    assert batches.read(parts=[DAY]).isEmpty()
    for batch_id in (1, 2):
        batches.append(df, batch_id)
    df.write.parquet(str(tmp_path / "v00000003-unpublished" / f"part={DAY}"))
    pruned_df = batches.read(parts=[DAY])
    assert values(pruned_df, "batch_id", "n") == [(1, 1), (2, 1)]
    assert "PartitionFilters: [isnotnull(part" in get_final_plan(pruned_df)
    assert values(batches.read(2, [next_day]), "batch_id", "n") == [(2, 2)]
    assert batches.read(parts=[]).isEmpty()
    assert [path.name for path in tmp_path.glob("_*")] == ["_published"]


def test_late_match_supersedes_unpaired_response(spark, tmp_path, inbox):
    pairing = QuotePairing(spark, tmp_path)
    midnight = NOON + dt.timedelta(hours=12)
    before_midnight = {"fetched_at": midnight - dt.timedelta(minutes=30)}
    quote_type_rows = [{"symbol": symbol, **before_midnight} for symbol in "AB"]
    inbox.land("quote_types", table(spark, "quote_types", *quote_type_rows))
    pairing.catch_up(inbox)
    pairing.report_unpaired()
    quote_row = {"symbol": "A", "fetched_at": midnight}
    inbox.land("market_quotes", table(spark, "market_quotes", quote_row))
    pairing.catch_up(inbox)
    for _ in range(2):
        assert values(pairing.read(), "symbol", "quote_pos") == [("A", 0), ("B", None)]
        pairing.report_unpaired()


def test_watermark_drops_late_events(spark, tmp_path, inbox):
    monitor = RequestHealthMonitor(spark, tmp_path, max_lateness="1 hour")
    for hours in (0, 5, 0):
        inbox.land(
            "search_requests",
            table(
                spark, "search_requests", {"sent_at": NOON + dt.timedelta(hours=hours)}
            ),
        )
        monitor.catch_up(inbox)
    assert values(monitor.read(), "requests") == [1, 1]


@pytest.mark.parametrize("storage_type", ["dataset", "tables"])
def test_replayed_refresh_is_idempotent(
    spark, tmp_path, crash_and_restart, storage_type
):
    inbox = Inbox(spark, tmp_path / "inbox", files_per_batch=1)
    feeds = make_feeds(spark, {"symbol": "A"}, {"symbol": "B", "type": "etf"})
    inbox.land("search_hits", feeds.search_hits.filter("symbol = 'A'").coalesce(1))
    inbox.land("search_hits", feeds.search_hits.coalesce(1))
    store = open_store(spark, tmp_path / "store", storage_type, "streamed")
    job = partial(
        refresh_from_inbox, inbox, feeds, store, tmp_path / "checkpoint", run_date=DAY
    )
    crash_and_restart(job, DirectoryStore, "append")
    assert values(store.read(), "type", "symbol") == [("equity", "A"), ("etf", "B")]


def test_append_identities_skips_duplicates_and_appends_name_changes(
    spark, tmp_path, inbox, crash_and_restart
):
    store = ParquetStore(spark, tmp_path / "store", IDENTITY_DIRECTORY)
    quotes = table(spark, "market_quotes", {"symbol": "A"})
    job = partial(append_identities, inbox, quotes, store, tmp_path / "checkpoint", DAY)
    quote_types = table(
        spark, "quote_types", {"symbol": "A"}, {"symbol": "B", "exchange": ""}
    )
    inbox.land("quote_types", quote_types)
    crash_and_restart(job, DirectoryStore, "add")
    inbox.land("quote_types", quote_types)
    inbox.land(
        "quote_types", table(spark, "quote_types", {"symbol": "A", "long_name": "New"})
    )
    job()
    assert values(store.read(), "symbol", "long_name", "market") == [
        ("A", "New", "xa_market"),
        ("A", None, "xa_market"),
        ("B", None, None),
    ]
