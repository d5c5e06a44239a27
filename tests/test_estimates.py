"""Tests that approximate results stay within their error bounds."""

import datetime as dt
import math
import re
from itertools import combinations
from pathlib import Path

from tests.comparing import run_sql, to_tuples
from tests.support import NOON, table, values
from tickerloom.jobs.summaries import DailySymbolSketches, StoredSymbolFilter
from tickerloom.queries import operations
from tickerloom.queries.fragments import ascii_lower_sql
from tickerloom.queries.issuers import similar_issuer_names


def test_approx_symbol_reach_is_within_five_percent(spark, data_dir):
    exact_sql = """
        WITH hits AS (
            SELECT search_type, fetched_at::DATE AS day, symbol FROM search_hits
            WHERE symbol IS NOT NULL)
        SELECT search_type, day, count(*), count(DISTINCT symbol),
               (SELECT count(DISTINCT symbol) FROM hits AS o
                WHERE o.search_type = h.search_type AND o.day <= h.day)
        FROM hits AS h GROUP BY search_type, day ORDER BY search_type, day"""
    reach_df = operations.approx_symbol_reach(spark, data_dir)
    for approx_row, exact_row in zip(
        values(reach_df, *reach_df.columns),
        to_tuples(run_sql(data_dir, exact_sql)),
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        for estimate, exact_count in zip(approx_row[3:], exact_row[3:]):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_new_daily_sketches_merge_with_persisted_sketches(spark, tmp_path):
    sketches = DailySymbolSketches(spark, tmp_path)
    sketches.record(table(spark, "search_hits", {"symbol": "A"}, {"symbol": ""}))
    next_day_hits = [
        {"symbol": symbol, "fetched_at": NOON + dt.timedelta(days=1)}
        for symbol in "ABB"
    ]
    for _ in range(2):
        sketches.record(table(spark, "search_hits", *next_day_hits))
    assert values(sketches.reach(), "hits", "day_symbols", "total_symbols") == [
        (2, 2, 2),
        (3, 2, 3),
    ]


def test_late_arriving_hit_merges_into_daily_sketch_idempotently(spark, tmp_path):
    sketches = DailySymbolSketches(spark, tmp_path)
    sketches.record(
        table(spark, "search_hits", *[{"symbol": str(n)} for n in range(100)])
    )
    for _ in range(2):
        sketches.record(table(spark, "search_hits", {"symbol": "LATE"}))
    assert values(sketches.reach(), "hits", "day_symbols") == [(101, 101)]


def test_symbol_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    stored_keys = set(
        to_tuples(run_sql(data_dir, "SELECT type, symbol FROM stored_instruments"))
    )
    hit_keys = set(
        to_tuples(
            run_sql(
                data_dir,
                "SELECT search_type, symbol FROM search_hits WHERE symbol IS NOT NULL",
            )
        )
    )
    rows = operations.approx_new_symbols(spark, data_dir).collect()
    positive_keys = {row[:2] for row in rows if row.maybe_stored}
    assert sorted(row[:2] for row in rows) == sorted(hit_keys)
    assert hit_keys & stored_keys <= positive_keys
    assert len(positive_keys - stored_keys) <= max(
        5, 0.02 * len(hit_keys - stored_keys)
    )


def test_symbol_filter_uses_under_four_bytes_per_distinct_key(spark, tmp_path):
    keys_df = spark.range(600_000).selectExpr(
        "'equity' AS type", "string(id % 300000) AS symbol"
    )
    filter_dir = StoredSymbolFilter(spark, tmp_path).publish(keys_df)
    assert sum(path.stat().st_size for path in Path(filter_dir).iterdir()) < 4 * 300_000


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_sql = """
        SELECT search_type, length(query), list(elapsed_ms ORDER BY elapsed_ms) FROM search_requests
        WHERE status = 200 AND elapsed_ms IS NOT NULL GROUP BY ALL ORDER BY 1, 2"""
    quantiles_df = operations.request_latency_quantiles(spark, data_dir)
    for row, (*group_key, latencies) in zip(
        values(quantiles_df, *quantiles_df.columns),
        to_tuples(run_sql(data_dir, exact_sql)),
        strict=True,
    ):
        assert row[:3] == (*group_key, len(latencies))
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            ranks = [
                rank for rank, latency in enumerate(latencies, 1) if latency == estimate
            ]
            assert (
                min(abs(rank - quantile * len(latencies)) for rank in ranks)
                <= 0.005 * len(latencies) + 1
            )


def test_similar_issuer_names_approximate_all_pairs_jaccard(spark, data_dir):
    sql = f"""SELECT {ascii_lower_sql("long_name")} FROM stored_instruments
        WHERE type = 'equity' AND long_name IS NOT NULL"""
    names = sorted(
        {
            re.sub(" +", " ", name).strip(" ")
            for name, in to_tuples(run_sql(data_dir, sql))
        }
    )
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in names
        if len(name) >= 3
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    )
    expected = {pair for pair in scored_pairs if pair[2] >= 0.8}

    actual = set(map(tuple, similar_issuer_names(spark, data_dir).collect()))
    assert actual and actual <= expected
    assert len(expected - actual) <= math.ceil(0.05 * len(expected))
