"""End-to-end query tests on small synthetic inputs with hand-computed expected results."""

import datetime as dt

import pytest

from tests.odd_tables import write_tables
from tests.support import NOON, with_defaults, values
from tickerloom.queries import directory, issuers, keywords, operations, steps

LATER_DATE = dt.date(2024, 6, 1)


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query, **tables):
        rows_by_table = {
            name: with_defaults(records) for name, records in tables.items()
        }
        return query(spark, write_tables(tmp_path, rows_by_table))

    return run_query


def rows(columns, *tuples):
    return [dict(zip(columns.split(), row)) for row in tuples]


def make_symbol_rows(symbols):
    return [{"symbol": symbol} for symbol in symbols]


def collect_all_columns(df):
    return values(df, *df.columns)


def test_dedup_keeps_first_hit_even_with_null_name(ask):
    hits = rows(
        "pos exchange short_name", (2, None, "Named"), (1, None, None), (3, "", "Empty")
    )
    deduped_df = ask(steps.lookup_dedup_first, search_hits=hits)
    assert values(deduped_df, "exchange", "name") == [("", "Empty"), (None, None)]


def test_merge_quote_pair_reports_reason_for_unmatched_rows(ask):
    columns = "symbol exchange quote_type"
    quote_types = rows(
        columns, ("A", "", "ETF"), ("B", None, "ETF"), ("C", "X", "ETF"), ("D",)
    )
    market_quotes = rows(
        columns, ("A", "", "etf"), ("B", None, "ETF"), ("C", "X", "INDEX")
    )
    pairs_df = ask(
        steps.merge_quote_pair, quote_types=quote_types, market_quotes=market_quotes
    )
    assert values(pairs_df, "symbol", "reason") == [
        ("A", None),
        *[("B", "exchange")] * 2,
        *[("C", "type")] * 2,
        ("D", "no_answer"),
    ]


def test_retries_leave_symbols_with_late_or_missing_responses_unresolved(ask):
    tables = {
        "search_hits": make_symbol_rows("ABCD"),
        "symbol_checks": make_symbol_rows("ABCD"),
        "quote_types": rows(
            "symbol attempt", ("A", 1), ("B", 3), ("C", 6), ("C", 5), ("X", 1)
        ),
    }
    unresolved_df = ask(steps.retry_unresolved, **tables).filter(
        "source = 'quote_types'"
    )
    assert values(unresolved_df, "symbol", "late_attempt") == [("C", 5), ("D", None)]
    rounds_df = (
        ask(steps.retry_rounds, **tables)
        .filter("source = 'quote_types'")
        .drop("source")
    )
    assert collect_all_columns(rounds_df) == [
        (1, 4, 1, 3),
        (2, 3, 0, 3),
        (3, 3, 1, 2),
        (4, 2, 0, 2),
    ]


def test_keyword_yield_and_coverage_by_query_length(ask):
    hits = rows("pos query symbol", (1, "a", "A"), (1, "a", "A"), (2, "a", None))
    hits += rows("pos query symbol", (3, "ab", "A"), (4, "ab", "AB"))
    tables = {"search_hits": hits, "stored_instruments": make_symbol_rows("A")}
    assert collect_all_columns(ask(keywords.keyword_yield, **tables)) == [
        ("equity", "a", 2, 1, 0, 0),
        ("equity", "ab", 2, 2, 1, 1),
    ]
    assert collect_all_columns(ask(keywords.coverage_by_query_length, **tables)) == [
        ("equity", 1, 1, 1, 0.5),
        ("equity", 2, 1, 2, 1.0),
    ]


def test_unseen_symbols_estimate_uses_counts_of_symbols_seen_on_one_and_two_days(ask):
    hits = [
        *make_symbol_rows("AABCD"),
        {"symbol": "D", "fetched_at": NOON + dt.timedelta(hours=12)},
    ]
    estimate_df = ask(keywords.unseen_symbols_estimate, search_hits=hits)
    assert collect_all_columns(estimate_df) == [
        ("equity", 4, 3, 1, 1.5, pytest.approx(4 / 5.5))
    ]


def test_adaptive_plan_splits_only_keywords_with_over_ten_matches(ask):
    instruments = make_symbol_rows(["AX", *(f"AB{i}" for i in range(10))])
    plan_df = ask(keywords.adaptive_keyword_plan, stored_instruments=instruments).drop(
        "type"
    )
    assert collect_all_columns(plan_df) == [
        ("a", 11, True),
        ("ab", 10, False),
        ("ax", 1, False),
    ]


def test_keywords_unanswered_ignores_responses_from_other_runs(ask):
    requests = rows("run_id status", (1, 429), (1, None), (2, 503), (2, 200))
    unanswered_df = ask(operations.keywords_unanswered, search_requests=requests)
    assert values(unanswered_df, "run_id", "tries", "last_status") == [(1, 2, None)]


def test_futile_symbols_reports_first_matching_reason(ask):
    responses = [
        ("C", 5, "EQUITY"),
        ("D", 1, "ETF"),
        ("D", 2, "EQUITY"),
        ("E", 1, "EQUITY"),
    ]
    result_df = ask(
        operations.futile_symbols,
        search_hits=[{"symbol": s, "run_id": 2} for s in "ABCDEF"]
        + make_symbol_rows("ABCDEFG"),
        symbol_checks=[{"symbol": "B", "valid": None}, *make_symbol_rows("CDE")],
        quote_types=rows("symbol attempt quote_type", *responses),
        stored_instruments=make_symbol_rows("F"),
    )
    expected_reasons = ["unchecked", "invalid", "unanswered", "other_type"]
    assert values(result_df, "symbol", "reason") == list(zip("ABCD", expected_reasons))


def test_type_mismatches_uses_latest_quote_type(ask):
    quote_types = rows("symbol quote_type", ("A", "EQUITY"), ("A", "ETF"), ("B", None))
    mismatches_df = ask(
        operations.type_mismatches,
        search_hits=make_symbol_rows("AABC"),
        quote_types=quote_types,
    )
    assert collect_all_columns(mismatches_df) == [
        ("equity", "etf", 1, 0.5),
        ("equity", None, 1, 0.5),
    ]


def test_late_arrivals_measures_lag_in_whole_seconds_from_latest_hit(ask):
    hits = [
        {"fetched_at": NOON - dt.timedelta(seconds=offset)}
        for offset in (99, 0, 60.9, 61, 3_601)
    ]
    lags_df = ask(operations.late_arrivals, search_hits=hits)
    assert collect_all_columns(lags_df) == [(NOON.date(), 5, 2, 1, 0, 3_601)]


def test_frequent_symbols_includes_symbol_at_quarter_percent_threshold(ask):
    hits = make_symbol_rows(
        ["HOT"] * 5 + ["WARM"] * 2 + [None] * 9 + [str(n) for n in range(1_993)]
    )
    assert collect_all_columns(ask(operations.frequent_symbols, search_hits=hits)) == [
        ("HOT", 5, 2_000)
    ]


def test_current_version_comes_from_single_row_and_counts_as_revision(ask):
    instruments = [{"symbol": "A", "long_name": "Old", "city": "Old"}]
    instruments += rows(
        "symbol added long_name city",
        ("A", LATER_DATE, None, "X"),
        ("A", LATER_DATE, "New"),
    )
    current_df = ask(directory.current_directory, stored_instruments=instruments)
    assert values(current_df, "long_name", "city") == [("New", None)]
    growth_df = ask(directory.directory_growth, stored_instruments=instruments).drop(
        "type", "added"
    )
    assert collect_all_columns(growth_df) == [(1, 1, 0, 1), (2, 0, 1, 1)]


def test_delisting_candidates_reports_reason(ask):
    candidates_df = ask(
        directory.delisting_candidates,
        stored_instruments=make_symbol_rows("ABCD"),
        search_hits=rows(
            "symbol fetched_at", *zip("AB", [directory.SEEN_SINCE] * 2), ("C", NOON)
        ),
        symbol_checks=rows("symbol valid", ("B", False), ("B", None), ("D", False)),
    )
    assert values(candidates_df, "symbol", "reason") == [
        ("B", "invalid"),
        ("C", "unseen"),
        ("D", "both"),
    ]


def test_underlying_roots_resolves_chains_and_flags_cycles(ask):
    edges = rows("symbol underlying_symbol", "AB", "BX", "CC", "DE", "ED")
    assert collect_all_columns(
        ask(directory.underlying_roots, stored_instruments=edges)
    ) == [
        ("A", "X", 2, False, False),
        ("B", "X", 1, False, False),
        ("C", "C", 0, True, False),
        ("D", None, None, None, True),
        ("E", None, None, None, True),
    ]


def test_directory_audit_counts_violations_per_rule(ask):
    valid_row = {"symbol": "A", "long_name": "Name", "underlying_symbol": "A"}
    invalid_row = {
        "symbol": "A",
        "type": "option",
        "exchange": "",
        "underlying_symbol": "X",
    }
    audit_df = ask(
        directory.directory_audit,
        stored_instruments=[valid_row, valid_row, invalid_row],
    )
    option_violations = [
        "no_exchange",
        "no_name",
        "several_types",
        "unknown_type",
        "unknown_underlying",
    ]
    assert values(audit_df, "type", "rule", "bad_rows") == [
        ("equity", "repeated_identity", 2),
        ("equity", "several_types", 2),
        *(("option", rule, 1) for rule in option_violations),
    ]


def test_completeness_counts_empty_string_as_value_but_not_as_populated(ask):
    instruments = [{"symbol": "A", "city": city} for city in (None, "", " ", " ")]
    completeness_df = ask(directory.column_completeness, stored_instruments=instruments)
    assert ("equity", "city", 4, 1, 1, 2, 0.5) in collect_all_columns(completeness_df)


def test_backfills_missing_values_from_same_sector_and_same_issuer(ask):
    instruments = rows(
        "symbol long_name sector sector_key",
        *[("A", "Mills", "Food", "food")] * 2,
        ("B", "Mills", "Food", "eats"),
        ("C", "Other", "Food", ""),
        ("D", " MILLS ", "", None),
        ("E", None, None, None),
    )
    taxonomy_df = ask(
        directory.taxonomy_backfill, stored_instruments=instruments
    ).filter("filled > 0")
    assert values(taxonomy_df, "symbol", "sector_key", "filled") == [("C", "food", 1)]
    profiles_df = ask(directory.profile_backfill, stored_instruments=instruments)
    assert values(profiles_df, "symbol", "donor_symbol") == [("D", "A"), ("E", None)]


def test_subtotals_and_most_common_currency_count_distinct_symbols(ask):
    instruments = rows(
        "symbol exchange currency", *["AXp"] * 3, "BXP", "CXP", ("A", "")
    )
    inventory_df = ask(
        directory.partition_inventory, stored_instruments=instruments
    ).filter("depth >= 2")
    assert values(inventory_df, "depth", "exchange", "stored_rows", "symbols") == [
        (2, None, 6, 3),
        (3, "X", 5, 3),
        (3, None, 1, 1),
    ]
    catalog_df = ask(directory.exchange_catalog, stored_instruments=instruments)
    assert values(catalog_df, "exchange", "symbols", "currency", "currencies") == [
        ("X", 3, "P", 2)
    ]


def test_issuers_are_deduplicated_and_clustered_transitively(ask):
    instruments = rows(
        "symbol exchange long_name sector full_time_employees phone first_trade_date",
        ("A", "X", "Mills", "Food", 10, None, None),
        ("B", "Y", "MILLS ", "Food", 30, "555", NOON),
        ("C", "X", "Bakers", "Food", 5, "555", None),
        ("D", "Y", "", "Food", 99, "", None),
    )
    assert collect_all_columns(
        ask(issuers.cross_listings, stored_instruments=instruments)
    ) == [("mills", 2, 2, "B", "Y")]
    assert collect_all_columns(
        ask(issuers.sector_breakdown, stored_instruments=instruments)
    ) == [(None, "Food", 2, 35, 17.5, "mills")]
    clusters_df = ask(issuers.issuer_clusters, stored_instruments=instruments)
    assert collect_all_columns(clusters_df) == [
        *((symbol, "A", 3) for symbol in "ABC"),
        ("D", "D", 1),
    ]
