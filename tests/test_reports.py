"""Tests for reports, using small synthetic inputs and hand-computed expected results."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    make_feeds,
    get_final_plan,
    make_directory_df,
    table,
    values,
)
from tickerloom.plans import crawl, history, previews, requests, run_log
from tickerloom.plans.discovery import assign_request_chunks
from tickerloom.plans.markets import infer_missing_venues
from tickerloom.plans.successions import find_successors
from tickerloom.plans.validity import verdict_periods
from tickerloom.plans.watchlists import resolve_watchlists
from tickerloom.queries.common import read_stored
from tickerloom.queries.operations import discovery_funnel
from tickerloom.queries.steps import delta_rows


def timestamp_at(seconds=0, days=0):
    return NOON + dt.timedelta(days=days, seconds=seconds)


def test_batch_metrics_report_row_count_or_sentinel_when_nothing_to_fetch(spark):
    symbols_by_batch = {
        1: ["TWICE", "MUTE"],
        2: ["TWICE"],
        3: ["MUTE"],
        4: ["OLD"],
        5: [],
    }
    hits = [
        {"batch": batch, "symbol": s}
        for batch, symbols in symbols_by_batch.items()
        for s in symbols
    ]
    feeds = replace(
        make_feeds(spark, {"symbol": "TWICE"}, {"symbol": "TWICE", "exchange": "KRR"}),
        search_hits=table(spark, "search_hits", *hits),
        symbol_checks=table(spark, "symbol_checks", *hits),
    )
    request_rows = [{"batch": batch} for batch in [*symbols_by_batch, 1]] + [
        {"batch": 1, "query": "b"}
    ]
    metrics_df = crawl.batch_metrics(
        table(spark, "search_requests", *request_rows),
        feeds,
        make_directory_df(spark, {"symbol": "OLD"}),
    )
    assert values(metrics_df, "batch", "lookup_queries", "new_data") == [
        (1, 2, 2),
        (2, 1, -1),
        (3, 1, 0),
        (4, 1, -1),
        (5, 1, -1),
    ]


def test_second_request_chunk_starts_at_position_501(spark):
    symbols = [{"symbol": f"S{number:04d}"} for number in reversed(range(1_001))]
    chunks_df = assign_request_chunks(
        make_directory_df(spark, *symbols, {"symbol": "Z", "type": "etf"})
    )
    assert values(chunks_df.filter("place % 500 < 2"), "symbol", "place", "chunk") == [
        ("S0000", 1, 1),
        ("S0499", 500, 1),
        ("S0500", 501, 2),
        ("S0999", 1_000, 2),
        ("S1000", 1_001, 3),
        ("Z", 1, 1),
    ]


def test_remaining_batches_returns_only_unfinished_batches_of_interrupted_runs(spark):
    start_record = {
        "extra": {"types": ["etf", "index", "etf"], "query_length": 1, "batch_size": 19}
    }
    records = [
        start_record,
        {"level": "SUCCESS"},
        start_record,
        {"level": "SUCCESS", "extra": {"type": "etf", "batch": 1, "new_data": -1}},
        {"extra": {"type": "etf", "batch": 2}},
        {"level": "SUCCESS", "process_id": 2},
    ]
    log_rows = [
        {"log_id": i, "process_id": 1, "level": "INFO", **r}
        for i, r in enumerate(records)
    ]
    remaining_df = run_log.remaining_batches(table(spark, "run_log", *log_rows * 2))
    assert values(remaining_df, *remaining_df.columns) == [
        (2, "etf", 2, True),
        (2, "index", 1, False),
        (2, "index", 2, False),
    ]


def test_watchlist_resolves_as_of_submission_date(spark):
    directory_df = make_directory_df(
        spark,
        {"symbol": "A", "long_name": "Old"},
        {"symbol": "A", "long_name": "Then", "added": NOON.date()},
        {"symbol": "A", "long_name": "Later", "added": timestamp_at(days=1).date()},
        {"symbol": "F", "long_name": "Fund", "type": "etf"},
    )
    watchlists_df = table(
        spark,
        "watchlists",
        {
            "list_id": 1,
            "types": "equity",
            "symbols": ["F", None, "A"],
            "submitted_at": NOON,
        },
        {
            "list_id": 2,
            "types": "",
            "symbols": ["F", "A"],
            "submitted_at": timestamp_at(days=-1),
        },
    )
    assert values(
        resolve_watchlists(watchlists_df, directory_df), "list_id", "place", "long_name"
    ) == [
        (1, 1, None),
        (1, 2, None),
        (1, 3, "Then"),
        (2, 1, "Fund"),
        (2, 2, "Old"),
    ]


def test_stale_value_check_uses_only_latest_response(spark):
    directory_df = make_directory_df(
        spark,
        {"symbol": "CURRENT", "long_name": "New"},
        {"symbol": "RENAMED", "long_name": "Old"},
        {"symbol": "NAMELESS", "long_name": ""},
        {
            "symbol": "STORED_SINCE",
            "long_name": "Newest",
            "added": timestamp_at(days=2).date(),
        },
    )
    attempts = [
        {"long_name": "New", "attempt": 2, "fetched_at": timestamp_at(1)},
        {"long_name": "Old"},
    ]
    responses = [
        {"symbol": symbol, **row}
        for symbol in values(directory_df, "symbol")
        for row in attempts
    ]
    stale_df = previews.find_stale_values(make_feeds(spark, *responses), directory_df)
    assert values(
        stale_df, "symbol", "column_name", "stored_value", "answered_value", "kind"
    ) == [
        ("NAMELESS", "long_name", None, "New", "gap"),
        ("RENAMED", "long_name", "Old", "New", "changed"),
    ]


def test_save_preview_classifies_rows_by_change_type(spark):
    feeds = make_feeds(
        spark,
        {"symbol": "A", "exchange": ""},
        {"symbol": "A", "exchange": "", "long_name": "Named"},
        {"symbol": "A"},
        {"symbol": "A", "type": "etf"},
        {"symbol": "B"},
    )
    preview_df = previews.preview_save(
        feeds, make_directory_df(spark, {"symbol": "A", "exchange": None})
    )
    assert values(preview_df, "kind", "symbol", "exchange") == [
        ("changed", "A", None),
        ("new_exchange", "A", "VLX"),
        ("new_symbol", "B", "VLX"),
        ("new_type", "A", "VLX"),
    ]


def test_each_funnel_stage_filters_out_one_symbol(spark):
    feeds = make_feeds(
        spark,
        {"symbol": None},
        {"symbol": "STORED"},
        {"symbol": "INVALID", "valid": None},
        {"symbol": "UNANSWERED", "attempt": 5},
        {"symbol": "OTHER_TYPE", "quote_type": "ETF"},
        {"symbol": "KEPT"},
    )
    funnel_df = crawl.build_crawl_funnel(
        feeds, make_directory_df(spark, {"symbol": "STORED"})
    )
    assert values(funnel_df, *funnel_df.columns) == [("equity", 6, 5, 4, 3, 2, 1)]


@pytest.mark.parametrize(("query", "most"), [(discovery_funnel, 5), (delta_rows, 10)])
def test_queries_avoid_redundant_shuffles_of_large_tables(
    spark, small_dir, as_on_a_cluster, query, most
):
    assert get_final_plan(query(spark, small_dir)).count("+- Exchange") <= most


def test_duration_estimates_account_for_retries(spark):
    request_rows = [
        {"status": 200, "elapsed_ms": 100},
        {"status": 429, "elapsed_ms": 300},
    ]
    request_rows.append({"search_type": "etf", "status": None})
    estimates_df = requests.estimate_durations(
        table(spark, "search_requests", *request_rows), 4, max_length=2
    )
    assert values(estimates_df, "search_type", "keywords", "seconds") == [
        ("equity", 38, pytest.approx(3.8)),
        ("equity", 1_482, pytest.approx(148.2)),
        ("etf", 38, None),
        ("etf", 1_482, None),
    ]


def test_failure_burst_requires_three_failures_at_most_one_minute_apart(spark):
    status_by_second = {0: 429, 30: 200, 60: None, 120: 503, 181: 429, 182: 429}
    request_rows = [
        {"sent_at": timestamp_at(second), "status": status}
        for second, status in status_by_second.items()
    ]
    other_run_row = {"sent_at": timestamp_at(183), "status": 429, "run_id": 2}
    bursts_df = requests.failure_bursts(
        table(spark, "search_requests", *request_rows, other_run_row)
    )
    [burst] = bursts_df.toArrow().to_pylist()
    assert list(burst.values()) == [1, timestamp_at(0), timestamp_at(120), 3, 1, 1]


def test_masked_exchanges_are_inferred_accurately(spark, medium_dir):
    listings_df = read_stored(spark, medium_dir).filter("exchange != ''")
    is_masked = F.xxhash64("symbol") % 5 == 0
    inferred_df = infer_missing_venues(
        listings_df.withColumn("exchange", F.when(~is_masked, F.col("exchange")))
    )
    expected_pairs = set(values(listings_df.filter(is_masked), "symbol", "exchange"))
    result_pairs = values(
        inferred_df.filter("exchange IS NULL"), "symbol", "proposed_exchange"
    )
    inferred_pairs = [pair for pair in result_pairs if pair[1] is not None]
    assert len(inferred_pairs) >= 0.5 * len(result_pairs)
    assert sum(pair in expected_pairs for pair in inferred_pairs) >= 0.95 * len(
        inferred_pairs
    )


def test_version_period_ends_when_tracked_column_changes(spark):
    name_by_day = {1: "Old", 2: "Old", 3: "New"}
    rows = [
        {"symbol": "A", "long_name": n, "added": dt.date(2024, 1, d)}
        for d, n in name_by_day.items()
    ]
    periods_df = history.version_periods(make_directory_df(spark, *rows))
    assert values(periods_df, "version", "valid_to", "changed") == [
        (1, dt.date(2024, 1, 3), None),
        (2, None, "long_name"),
    ]


def test_null_check_result_does_not_end_validity_period(spark):
    valid_flags = [True, None, True, False, True]
    checks = [
        {"symbol": "A", "valid": valid, "fetched_at": timestamp_at(i)}
        for i, valid in enumerate(valid_flags)
    ]
    periods_df = verdict_periods(table(spark, "symbol_checks", *reversed(checks)))
    expected = [(1, True, 2), (2, False, 1), (3, True, 1)]
    assert values(periods_df, "period", "valid", "checks") == expected


def test_successor_is_next_symbol_to_become_valid_for_same_listing(spark):
    first_valid_day = {
        "OLD": 0,
        "TWIN": 0,
        "OTHER_VENUE": 1,
        "MID": 2,
        "TIED": 2,
        "NEW": 4,
        "GONE": 0,
    }
    checks = [
        {"symbol": symbol, "fetched_at": timestamp_at(days=day)}
        for symbol, day in first_valid_day.items()
    ]
    invalid_check = {"valid": False, "fetched_at": timestamp_at(days=9)}
    checks += [{"symbol": symbol, **invalid_check} for symbol in ("OLD", "MID", "GONE")]
    descriptions = [
        *(
            {"symbol": symbol, "message_board_id": "b"}
            for symbol in ("OLD", "TWIN", "TIED")
        ),
        {"symbol": "OTHER_VENUE", "message_board_id": "b", "exchange": "KRR"},
        {"symbol": "MID", "message_board_id": "b", "long_name": "Mills"},
        {"symbol": "NEW", "message_board_id": "", "long_name": " MILLS "},
        {"symbol": "GONE", "message_board_id": ""},
    ]
    descriptions = [{"first_trade_date_epoch_utc": 0, **row} for row in descriptions]
    successors_df = find_successors(
        table(spark, "sweep_checks", *checks),
        table(spark, "sweep_descriptions", *descriptions),
    )
    assert values(successors_df, "symbol", "successor", "final_symbol") == [
        ("GONE", None, None),
        ("MID", "NEW", "NEW"),
        ("OLD", "MID", "NEW"),
    ]
