"""Tests for keyword plans against brute-force references."""

from collections import Counter, defaultdict
from itertools import product

from tests.comparing import assert_same_rows, run_sql, to_tuples
from tests.support import get_final_plan, make_directory_df, table, values
from tickerloom.functions.keywords import ALPHABET, keyword_count
from tickerloom.plans import keywords
from tickerloom.queries.keywords import keyword_batches, keyword_cover


def test_keyword_count_by_max_length():
    assert [keyword_count(length) for length in (1, 2, 3, 4)] == [
        38,
        1_482,
        56_354,
        2_141_490,
    ]


def test_plan_lists_each_keyword_once_with_last_successful_request_time(spark, odd_dir):
    plan_df = keyword_batches(spark, odd_dir)
    all_keywords = [
        "".join(chars) for n in (1, 2, 3) for chars in product(ALPHABET, repeat=n)
    ]
    assert values(plan_df, "query") == sorted(all_keywords)
    assert Counter(values(plan_df, "batch")) == {
        **dict.fromkeys(range(1, 57), 1_000),
        57: 354,
    }
    last_answered_sql = """SELECT query, max(sent_at) AS last_answered FROM search_requests
        WHERE status = 200 AND regexp_full_match(query, '[a-z0-9.-]{1,3}') GROUP BY query"""
    assert_same_rows(
        plan_df.drop("batch").dropna(), run_sql(odd_dir, last_answered_sql)
    )


def test_keywords_are_shuffled_across_batches(spark):
    plan_df = keywords.batched_keywords(spark, 3)
    assert len(
        {query[0] for query in values(plan_df.filter("batch = 1"), "query")}
    ) == len(ALPHABET)
    assert len(set(values(plan_df.filter("length(query) = 2"), "batch"))) == 57


def test_batching_is_deterministic_per_seed_and_even_split_has_no_empty_batch(spark):
    baseline, same_seed, different_seed = (
        values(keywords.batched_keywords(spark, 2, 247, seed), "query", "batch")
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != different_seed
    assert Counter(batch for _, batch in baseline) == dict.fromkeys(range(1, 7), 247)


def test_four_character_keyword_plan_has_no_shuffle_exchange(spark):
    plan_df = keywords.batched_keywords(spark, 4, batch_size=1)
    assert "Exchange" not in get_final_plan(plan_df)
    counts = plan_df.selectExpr(
        "count(DISTINCT query)", "count(DISTINCT batch)", "max(batch)"
    ).first()
    assert list(counts) == [2_141_490] * 3


def test_instrument_is_unreachable_only_if_all_its_rows_are_unreachable(spark):
    directory_df = make_directory_df(
        spark,
        {"symbol": "^A", "long_name": " Padded"},
        {"symbol": "^B", "long_name": "Émile"},
        {"symbol": "^C"},
        {"symbol": "^C", "short_name": ".c"},
    )
    hits_df = table(
        spark, "search_hits", {"symbol": "^A"}, {"symbol": "^B", "search_type": "etf"}
    )
    unreachable_df = keywords.unreachable_instruments(directory_df, hits_df)
    assert values(unreachable_df, "symbol", "ever_hit") == [("^A", True), ("^B", False)]


def test_set_cover_is_complete_minimal_and_close_to_greedy_size(spark, data_dir):
    symbols_by_keyword = defaultdict(set)
    hits_sql = (
        "SELECT search_type, query, symbol FROM search_hits WHERE symbol IS NOT NULL"
    )
    for search_type, query, symbol in to_tuples(run_sql(data_dir, hits_sql)):
        symbols_by_keyword[search_type, query].add((search_type, symbol))
    candidate_counts = Counter(
        symbol for symbols in symbols_by_keyword.values() for symbol in symbols
    )

    rows = keyword_cover(spark, data_dir).collect()
    assert sorted((row[:2], row.options) for row in rows) == sorted(
        candidate_counts.items()
    )
    assert all(
        row[:2] in symbols_by_keyword[row.search_type, row.query] for row in rows
    )
    selected = {(row.search_type, row.query) for row in rows}
    cover_counts = Counter(
        symbol for keyword in selected for symbol in symbols_by_keyword[keyword]
    )
    assert all(
        any(cover_counts[symbol] == 1 for symbol in symbols_by_keyword[keyword])
        for keyword in selected
    )

    uncovered, greedy_size = set(candidate_counts), 0
    while uncovered:
        uncovered -= max(
            symbols_by_keyword.values(), key=lambda symbols: len(symbols & uncovered)
        )
        greedy_size += 1
    assert len(selected) <= 1.05 * greedy_size
