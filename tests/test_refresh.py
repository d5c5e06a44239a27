"""Tests for the refresh job: incremental loads, idempotency and recovery."""

import datetime as dt
import logging
from dataclasses import replace

import pytest

from tests.comparing import assert_same_rows
from tests.support import (
    DAY,
    NOON,
    AGGRESSIVE_SKEW_JOIN_CONF,
    make_feeds,
    get_file_mtimes,
    get_final_plan,
    session_conf,
    make_directory_df,
    table,
    values,
)
from tickerloom.jobs.deliveries import catch_up
from tickerloom.jobs.refresh import backfill, download, open_store, refresh, run_refresh
from tickerloom.jobs.resume import RunCheckpoint, resumable_refresh, save_pending_types
from tickerloom.plans import enrichment
from tickerloom.plans.enrichment import enrich_all, merge_responses, with_added_date
from tickerloom.schemas import DIRECTORY_COLUMNS
from tickerloom.settings import SettingsError
from tickerloom.sources.tables import Feeds
from tickerloom.storage.dataset import ParquetStore


@pytest.fixture(params=["dataset", "tables"])
def store(spark, tmp_path, request):
    return open_store(spark, tmp_path / "store", request.param, tmp_path.name)


def test_enrichment_maps_fields_from_all_three_responses(spark):
    response = {
        "symbol": "MILL.KQ",
        "first_trade_date_epoch_utc": 900918000,
        "time_zone_full_name": "Zone/Korrin",
        "currency": "KRn",
        "full_exchange_name": "Korrin City",
        "exchange_data_delayed_by": 15,
        "full_time_employees": float("nan"),
        "zip": "0042",
    }
    enriched_df = with_added_date(enrich_all(make_feeds(spark, response)), DAY)
    assert enriched_df.columns == list(DIRECTORY_COLUMNS)
    [row] = enriched_df.toArrow().to_pylist()
    assert {name: value for name, value in row.items() if value is not None} == {
        "symbol": "MILL.KQ",
        "exchange": "VLX",
        "first_trade_date": dt.datetime(1998, 7, 20, 7, tzinfo=dt.UTC),
        "timezone": "Zone/Korrin",
        "currency": "KRn",
        "market": "xa_market",
        "exchange_data_delay": 15,
        "exchange_name": "Korrin City",
        "zip": "0042",
        "added": DAY,
        "type": "equity",
    }


def test_refresh_is_idempotent(spark, store, tmp_path, caplog):
    feeds = make_feeds(
        spark,
        {"symbol": "A"},
        {"symbol": "A", "type": "etf"},
        {"symbol": "BAD", "valid": False},
    )
    with caplog.at_level(logging.INFO, "tickerloom"):
        assert refresh(feeds, store, "equity,etf,index", DAY) == {
            "equity": 1,
            "etf": 1,
            "index": 0,
        }
    assert [(record.type, record.new_data) for record in caplog.records] == [
        ("equity", 1),
        ("etf", 1),
        ("index", 0),
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    assert not any(refresh(feeds, store, run_date=DAY).values())
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert values(store.read(), "type", "symbol") == [("equity", "A"), ("etf", "A")]


def test_enrichment_ignores_attempts_beyond_retry_limit(spark):
    feeds = make_feeds(
        spark, {"symbol": "A", "attempt": 4}, {"symbol": "B", "attempt": 5}
    )
    assert values(enrich_all(feeds), "symbol") == ["A"]
    assert values(enrich_all(feeds, max_retries=6), "symbol") == ["A", "B"]


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plans of the intermediate tables that the merge materializes."""
    plans = []
    original_materialize = enrichment.materialize

    def capture_plan(df, *args, **kwargs):
        plans.append(get_final_plan(df))
        return original_materialize(df, *args, **kwargs)

    monkeypatch.setattr(enrichment, "materialize", capture_plan)
    return plans


def test_every_merge_step_splits_skewed_partitions(
    spark, written_plans, as_on_a_cluster
):
    feeds = make_feeds(spark, {"symbol": "HOT"})
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 'HOT', string(id)) AS symbol",
        "md5(string(id)) AS long_name",
        *("1 AS attempt", "'VLX' AS exchange", "'EQUITY' AS quote_type"),
    )
    feeds = replace(feeds, quote_types=feeds.quote_types.unionByName(skewed_df, True))
    with session_conf(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        merged_df = merge_responses(feeds)
        assert get_final_plan(merged_df).count("skew=true") >= 2
        assert "skew=true" in written_plans[0]
    assert merged_df.filter("market IS NOT NULL").count() == 20_001


def test_merge_scans_wide_columns_once_and_prunes_unused_columns(
    spark, odd_dir, written_plans, as_on_a_cluster
):
    with session_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        merge_responses(Feeds.read(spark, odd_dir))
    [plan] = written_plans
    assert (
        plan.count("FileScan")
        - plan.count("ReadSchema: struct<attempt:int,symbol:string>")
        == 3
    )
    assert plan.count("+- Exchange") <= 4
    assert "company_officers" not in plan


def test_jobs_skip_response_feeds_when_there_are_no_candidates(spark, tmp_path):
    feeds = make_feeds(spark, {"symbol": "A", "valid": False})
    feeds = replace(feeds, quote_types=None, market_quotes=None, company_profiles=None)
    for job in (refresh, backfill, catch_up):
        assert job(feeds, ParquetStore(spark, tmp_path), types="etf") == {"etf": 0}


def test_catch_up_matches_end_of_day_refreshes(spark, tmp_path):
    def make_row(day, symbol, **columns):
        return {
            "symbol": symbol,
            "fetched_at": NOON + dt.timedelta(days=day),
            **columns,
        }

    rows_by_feed = {
        "search_hits": [make_row(0, "A"), make_row(0, "B"), make_row(2, "C")],
        "symbol_checks": [make_row(0, "A"), make_row(1, "B"), make_row(0, "C")],
        "quote_types": [
            *(make_row(0, symbol, attempt=2, long_name="Second") for symbol in "AC"),
            *(make_row(1, symbol, attempt=1, long_name="First") for symbol in "AC"),
        ],
        "market_quotes": [make_row(0, "B")],
        "company_profiles": [
            make_row(1, "A", city="Late"),
            make_row(1, "B", city="In time"),
        ],
    }
    feeds = Feeds(
        **{name: table(spark, name, *rows) for name, rows in rows_by_feed.items()}
    )
    bulk_store = ParquetStore(spark, tmp_path / "once")
    daily_store = ParquetStore(spark, tmp_path / "daily")
    assert [catch_up(feeds, bulk_store)["equity"] for _ in range(2)] == [3, 0]
    for cutoff in (NOON + dt.timedelta(days=day) for day in range(3)):
        feeds_as_of = {
            name: df.filter(df.fetched_at <= cutoff) for name, df in vars(feeds).items()
        }
        refresh(Feeds(**feeds_as_of), daily_store, run_date=cutoff.date())
    assert_same_rows(bulk_store.read(), daily_store.read())
    result_df = bulk_store.read().selectExpr("*", "day(added) AS day")
    assert values(result_df, "day", "long_name", "city") == [
        (3, "Second", None),
        (4, None, "In time"),
        (5, "First", None),
    ]


def test_missing_enrichment_feed_reads_as_empty(spark, tmp_path, caplog):
    for name in ("search_hits", "symbol_checks", "market_quotes"):
        table(spark, name, {"symbol": "A"}).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    df = download(
        Feeds.read(spark, tmp_path), make_directory_df(spark), "equity", run_date=DAY
    )
    assert values(df, "symbol", "market", "long_name") == [("A", "xa_market", None)]
    assert "quote_types.parquet does not exist" in caplog.text


def test_download_filters_by_keyword_and_sorts_by_symbol(spark):
    hits = [
        {"symbol": symbol, "query": symbol.lower()} for symbol in ("C", "b", "A", "D")
    ]
    df = download(
        make_feeds(spark, *hits), make_directory_df(spark), "equity", "a,b,c", DAY
    )
    assert [row.symbol for row in df.collect()] == ["A", "C", "b"]


def test_settings_file_overrides_options_and_other_types_are_unchanged(spark, tmp_path):
    store = ParquetStore(spark, (tmp_path / "store").as_uri())
    store.append(make_directory_df(spark, {"symbol": "OLD", "type": "index"}))
    mtimes_before = get_file_mtimes(tmp_path / "store" / "type=index")
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text('[run]\ntypes = ["equity"]\nquery_length = 1\n')
    feeds = make_feeds(
        spark,
        {"symbol": "A"},
        {"symbol": "B", "query": "bb"},
        {"symbol": "C", "type": "index"},
    )
    for name, df in vars(feeds).items():
        df.write.parquet(str(tmp_path / "inputs" / f"{name}.parquet"))
    run_refresh(
        spark,
        tmp_path / "inputs",
        store.root,
        "index",
        DAY,
        settings_path,
        query_length=3,
    )
    assert values(store.read(), "symbol") == ["A", "OLD"]
    assert get_file_mtimes(tmp_path / "store" / "type=index") == mtimes_before


def test_invalid_settings_are_rejected_before_any_write(spark, odd_dir, tmp_path):
    with pytest.raises(SettingsError, match="query_length"):
        run_refresh(spark, odd_dir, tmp_path / "store", query_length="2")
    assert not get_file_mtimes(tmp_path)


def test_full_backfill_matches_daily_backfills(spark, tmp_path):
    days = [NOON.date() + dt.timedelta(days=offset) for offset in range(2)]
    midnight = dt.datetime.combine(days[1], dt.time(), dt.UTC)
    feeds = make_feeds(
        spark,
        {"symbol": "A", "fetched_at": midnight},
        {"symbol": "A", "fetched_at": midnight - dt.timedelta(microseconds=1)},
        {"symbol": "B", "fetched_at": midnight},
    )
    bulk_store = ParquetStore(spark, tmp_path / "once")
    daily_store = ParquetStore(spark, tmp_path / "daily")
    backfill(feeds, bulk_store)
    added_counts = [
        backfill(feeds, daily_store, day, day)["equity"] for day in (*days, days[0])
    ]
    assert added_counts == [1, 1, 0]
    assert values(daily_store.read(), "symbol", "added") == [
        ("A", days[0]),
        ("B", days[1]),
    ]
    assert_same_rows(daily_store.read(), bulk_store.read())


def test_backfill_skips_unscheduled_days_and_rejects_null_timestamps(spark, tmp_path):
    store = ParquetStore(spark, tmp_path)
    tuesday_hit = {"symbol": "B", "fetched_at": NOON + dt.timedelta(days=1)}
    backfill(
        make_feeds(spark, {"symbol": "A"}, tuesday_hit), store, weekdays=["tuesday"]
    )
    with pytest.raises(ValueError, match="no date"):
        backfill(make_feeds(spark, {"symbol": "C", "fetched_at": None}), store)
    assert values(store.read(), "symbol") == ["B"]


def test_resume_does_not_rewrite_saved_files(spark, tmp_path):
    feeds = make_feeds(
        spark,
        *[
            {"symbol": "A", "type": asset_type}
            for asset_type in ("equity", "etf", "index")
        ],
    )
    store = ParquetStore(spark, tmp_path / "store")
    run = save_pending_types(
        feeds, store, RunCheckpoint(spark, tmp_path / "ledger", DAY)
    )
    assert [next(run), next(run)] == [("equity", 1), ("etf", 1)]
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path / "store").items()
        if path.suffix == ".parquet"
    }

    checkpoint = RunCheckpoint(spark, tmp_path / "ledger", DAY)
    assert checkpoint.finished() == ["equity"]
    assert resumable_refresh(feeds, store, checkpoint, "equity,etf,index") == {
        "etf": 0,
        "index": 1,
    }
    assert mtimes_before.items() <= get_file_mtimes(tmp_path / "store").items()
    assert values(store.read(), "type") == ["equity", "etf", "index"]
    assert resumable_refresh(feeds, store, checkpoint, "equity,etf,index") == {}


def test_resume_completes_partially_saved_symbol(spark, store, tmp_path):
    feeds = make_feeds(spark, {"symbol": "A"}, {"symbol": "A", "exchange": "KRR"})
    checkpoint = RunCheckpoint(spark, tmp_path / "ledger", DAY)
    checkpoint.candidates(feeds, store)
    store.add(with_added_date(enrich_all(feeds), DAY).filter("exchange = 'KRR'"))

    assert resumable_refresh(feeds, store, checkpoint, "equity") == {"equity": 1}
    assert values(store.read(), "exchange") == ["KRR", "VLX"]


def test_response_with_mismatched_asset_type_is_not_saved(spark, store):
    feeds = make_feeds(spark, {"symbol": "A", "type": "etf"})
    feeds = replace(feeds, search_hits=table(spark, "search_hits", {"symbol": "A"}))
    refresh(feeds, store, run_date=DAY)
    assert store.read().isEmpty()
    assert store.read().columns == list(DIRECTORY_COLUMNS)
