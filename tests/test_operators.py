"""Tests for the generic operators against pure-Python reference results and on skewed data."""

import random
import statistics
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.support import (
    AGGRESSIVE_SKEW_JOIN_CONF,
    get_final_plan,
    make_df,
    session_conf,
    values,
)
from tickerloom.operators.bloom import build_filter, probe_filter
from tickerloom.operators.cover import minimal_cover
from tickerloom.operators.graphs import connected_components, find_roots, link_by_key
from tickerloom.operators.joins import splittable_full_join, splittable_join
from tickerloom.operators.picking import ascending, descending, first_per_key
from tickerloom.operators.quantiles import exact_median
from tickerloom.operators.running import OrderedGroups
from tickerloom.operators.similarity import find_collisions, index_texts, similar_texts

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one hot key accounts for a third of the rows."""
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS key", "id", "md5(string(id)) AS payload"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_to_aggregate_splits_skewed_partition(spark, skewed, how):
    with session_conf(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        counts_df = skewed.filter("id % 2 = 0").groupBy("key").count()
        joined_df = splittable_join(skewed, counts_df, ["key"], how)
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key", "payload").count()
        )


def test_splittable_full_join_matches_native_full_join(spark):
    left = make_df(
        spark, "k string, a int", [("x", 1), ("x", 2), (None, 3), ("l", 4), ("", 5)]
    )
    right = make_df(
        spark, "k string, b int", [("x", 1), ("x", 1), (None, 3), ("r", 4), ("", 5)]
    )
    assert_same_rows(
        splittable_full_join(left, right, ["k"]), left.join(right, "k", "full")
    )


def test_first_per_key_takes_all_columns_from_same_row(spark):
    df = make_df(
        spark,
        "k string, n bigint, a string, b string",
        [
            (None, 2, None, "kept"),
            (None, 1, "a", "b"),
            ("x", None, "a", "b"),
            ("x", -(2**63), None, "b"),
            ("x", -(2**63), "z", None),
        ],
    )
    first_df = first_per_key(df, ["k"], [descending("n"), ascending("a")], ["a", "b"])
    assert values(first_df, "k", "a", "b") == [("x", "z", None), (None, None, "kept")]


def test_running_aggregates_and_lag_span_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, None, None, "a", "hot", "hot", "hot"]),
            position,
            rng.choice([None, -5, position % 17]),
        )
        for position in range(300)
    ]
    result = (
        OrderedGroups.of(make_df(spark, "k string, at int, v int", rows), ["k"], ["at"])
        .running_sum("total", F.col("v"))
        .running_max("peak", F.col("v"))
        .previous("before", F.col("v"))
    )
    expected, values_by_key = [], defaultdict(list)
    for key, position, value in rows:
        previous = values_by_key[key][-1] if values_by_key[key] else None
        values_by_key[key].append(value)
        non_null = [number for number in values_by_key[key] if number is not None]
        expected.append(
            (position, sum(non_null), max(non_null, default=None), previous)
        )
    assert values(result.rows, "at", "total", "peak", "before") == expected


def test_hot_key_is_split_across_range_partitions(spark, skewed):
    with session_conf(spark, {"spark.sql.shuffle.partitions": "24"}):
        partitioned_df = OrderedGroups.of(skewed, ["key"], ["id"]).ranged
    assert max(values(partitioned_df.groupBy("_range").count(), "count")) < 90_000 / 12


def test_exact_medians(spark):
    rng = random.Random(2)
    groups = {
        key: rng.choices(range(12), k=size)
        for key, size in [(None, 40), ("odd", 31), ("one", 1), ("two", 2)]
    }
    rows = [
        (key, value) for key, numbers in groups.items() for value in [*numbers, None]
    ] + [("none", None)]
    medians_df = exact_median(make_df(spark, "k string, v bigint", rows), ["k"], "v")
    assert dict(values(medians_df, "k", "median")) == {
        key: statistics.median(v) for key, v in groups.items()
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(100, 400)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(110)]
    component_by_node = {node: {node} for node in range(600)}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        spark.range(600).toDF("node"), make_df(spark, "a bigint, b bigint", edges)
    )
    assert values(components_df, "node", "component", "size") == [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]


def test_link_by_key_edge_count_is_linear_in_group_size(skewed):
    assert link_by_key(skewed, "id", ["key"]).count() == 30_000 - 1


def test_find_roots_handles_long_chains_dangling_parents_and_cycles(spark):
    chains = [(n, n - 1) for n in range(1, 150)] + [
        (0, None),
        (200, 200),
        (201, 999),
        (202, 201),
    ]
    cycles = [(300, 301), (301, 300), (302, 303), (303, 304), (304, 302), (305, 304)]
    roots_df = find_roots(make_df(spark, "node int, parent int", chains + cycles))
    expected = [(n, 0, n) for n in range(150)] + [
        (200, 200, 0),
        (201, 999, 1),
        (202, 999, 2),
    ]
    assert values(roots_df, "node", "root", "depth") == expected + [
        (n, None, None) for n, _ in cycles
    ]


def test_minimal_cover_drops_large_set_made_redundant_by_smaller_sets(spark):
    sets = {
        "big": [1, 2, 3, 4],
        "left": [1, 2, 5, 6],
        "right": [3, 4, 7, 8],
        "x": [5, 7],
        "y": [6],
        "z": [8],
    }
    sets = {
        name: members + [-m for m in members if m <= 4]
        for name, members in sets.items()
    }
    edges_df = make_df(
        spark,
        "set string, element int",
        [(name, m) for name, members in sets.items() for m in members],
    )
    cover = values(minimal_cover(edges_df), "set")
    for name in cover:
        assert set(sets[name]) - {
            m for other in cover if other != name for m in sets[other]
        }
    assert {m for name in cover for m in sets[name]} == {
        m for members in sets.values() for m in members
    }


def test_splitting_oversized_buckets_preserves_recall(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("ab😀", k=rng.randint(2, 7))) + " international holdings"
        for _ in range(120)
    ]
    texts = sorted({*texts, "aaa", "aaaa", "ab", ""})
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in texts
        if len(text) >= 3
    }
    expected = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in combinations(trigrams, 2)
    }
    expected = {
        (*pair, jaccard) for pair, jaccard in expected.items() if jaccard >= 0.8
    }

    texts_df = make_df(
        spark, "text string", [(text,) for text in [*texts, *texts[:5], None]]
    )
    actual = values(similar_texts(texts_df, 0.8), "text_a", "text_b", "similarity")
    assert set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.99 * len(expected) > 100


def test_long_common_suffix_does_not_inflate_candidate_pairs(spark):
    rng = random.Random(6)
    stems = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(4_000)
    ]
    names = [(f"{stem} international holdings corporation limited",) for stem in stems]
    candidates_df = find_collisions(
        index_texts(make_df(spark, "text string", names)), 0.8
    ).filter("a != b")
    assert candidates_df.count() < 0.05 * 4_000 * 3_999 / 2


def test_similar_texts_finds_all_pairs_of_long_near_duplicates(spark):
    rng = random.Random(5)
    body = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    texts_df = make_df(spark, "text string", [(f"{body} {i}",) for i in range(40)])
    assert similar_texts(texts_df, 0.8).count() == 40 * 39 // 2


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = build_filter(spark.range(50_000), ["id"])
    candidates_df = probe_filter(spark.range(150_000), ["id"], bloom, "maybe").filter(
        "maybe"
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 50000)", "count_if(id >= 50000)"
    ).first()
    assert true_positives == 50_000
    assert false_positives < 0.005 * 100_000
