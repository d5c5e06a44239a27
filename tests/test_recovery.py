"""Tests that subsequent jobs recover from interrupted appends."""

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import (
    DAY,
    NOON,
    make_feeds,
    get_file_mtimes,
    make_directory_df,
    values,
)
from tickerloom.jobs.deliveries import catch_up
from tickerloom.jobs.refresh import backfill, open_store, refresh
from tickerloom.jobs.resume import RunCheckpoint, resumable_refresh
from tickerloom.jobs.schedule import run_schedule
from tickerloom.storage.dataset import ParquetStore
from tickerloom.workspace import get_shared_root

NEXT_DAY = DAY + dt.timedelta(days=1)
LISTINGS = [{"symbol": "A", "exchange": "KRR"}, {"symbol": "A", "exchange": "VLX"}]


@pytest.fixture(params=["dataset", "tables"])
def store(spark, tmp_path, request):
    return open_store(spark, tmp_path / "store", request.param, tmp_path.name)


@pytest.fixture
def dataset(spark, tmp_path):
    return ParquetStore(spark, tmp_path / "store")


@pytest.fixture
def feeds(spark):
    return make_feeds(spark, *LISTINGS)


@pytest.fixture
def cut_short(monkeypatch):
    """Return a runner that makes a job fail after writing only its rows for exchange KRR."""

    def run_with_failure(store, job):
        original_write = type(store)._write

        def write_partial_then_fail(self, df, counts):
            original_write(self, df.filter("exchange = 'KRR'"), counts)
            raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(type(store), "_write", write_partial_then_fail)
            job()
        assert values(store.read(), "exchange") == ["KRR"]

    return run_with_failure


def test_next_refresh_recovers_partial_append_with_original_date(
    store, feeds, cut_short, tmp_path
):
    cut_short(store, lambda: refresh(feeds, store, "equity", DAY))
    assert refresh(feeds, store, "equity", NEXT_DAY) == {"equity": 0}
    assert values(store.read(), "exchange", "added") == [("KRR", DAY), ("VLX", DAY)]
    mtimes_before = get_file_mtimes(tmp_path)
    assert store.recover() == {}
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_recovery_defers_unwritten_symbols_to_next_run(spark, dataset, cut_short):
    cut_short(
        dataset,
        lambda: dataset.add(make_directory_df(spark, *LISTINGS, {"symbol": "B"})),
    )
    assert dataset.recover() == {"equity": 1}
    assert values(dataset.read(), "symbol") == ["A", "A"]


@pytest.mark.parametrize("job", [backfill, catch_up])
def test_backfill_or_catch_up_rerun_recovers_partial_append(
    dataset, feeds, cut_short, job
):
    cut_short(dataset, lambda: job(feeds, dataset))
    job(feeds, dataset)
    assert values(dataset.read(), "exchange") == ["KRR", "VLX"]


def test_scheduled_run_recovers_partial_append(
    spark, dataset, feeds, cut_short, tmp_path
):
    for name, df in vars(feeds).items():
        df.write.parquet(str(tmp_path / "inputs" / f"{name}.parquet"))
    options = {
        "storage_path": dataset.root,
        "log_path": str(tmp_path / "log"),
        "query_length": 1,
    }

    def run_job():
        run_schedule(
            spark, tmp_path / "inputs", [NOON.date()], types="equity", **options
        )

    cut_short(dataset, run_job)
    run_job()
    assert values(dataset.read(), "exchange") == ["KRR", "VLX"]


def test_resumable_refresh_recovers_partial_append_from_another_job(
    spark, dataset, feeds, cut_short, tmp_path
):
    cut_short(dataset, lambda: dataset.add(make_directory_df(spark, *LISTINGS)))
    resumable_refresh(
        feeds, dataset, RunCheckpoint(spark, tmp_path / "ledger", DAY), "equity"
    )
    assert values(dataset.read(), "exchange") == ["KRR", "VLX"]


def test_next_save_retries_interrupted_recovery(spark, store, cut_short):
    listings_df = make_directory_df(spark, *LISTINGS)
    cut_short(store, lambda: store.save(listings_df))
    cut_short(store, lambda: store.recover())
    assert store.save(listings_df) == {}
    assert values(store.read(), "exchange") == ["KRR", "VLX"]


def test_compaction_recovers_partial_append(spark, dataset, cut_short, tmp_path):
    cut_short(dataset, lambda: dataset.add(make_directory_df(spark, *LISTINGS)))
    assert values(spark.read.parquet(dataset.root), "exchange") == ["KRR"]
    dataset.compact(tmp_path / "compacted")
    assert values(spark.read.parquet(dataset.root), "exchange") == ["KRR", "VLX"]


def test_successful_and_rejected_appends_leave_no_marker_or_staged_rows(
    spark, dataset, tmp_path
):
    shared_root = Path(urlparse(get_shared_root(spark)).path)
    mtimes_before = get_file_mtimes(shared_root)
    dataset.add(make_directory_df(spark, *LISTINGS))
    with pytest.raises(ValueError, match="no date"):
        dataset.add(make_directory_df(spark, {"symbol": "B", "added": None}))
    assert not list(tmp_path.rglob("*_APPENDING*"))
    assert get_file_mtimes(shared_root) == mtimes_before


def test_recovery_raises_on_expired_staged_rows_but_not_on_empty_marker(
    dataset, tmp_path
):
    marker_path = tmp_path / "store" / "_APPENDING-1"
    marker_path.parent.mkdir()
    marker_path.write_text(str(tmp_path / "expired"))
    with pytest.raises(FileNotFoundError, match=marker_path.name):
        dataset.recover()
    marker_path.write_text("")
    assert dataset.recover() == {}
