"""Tests for the two-pass shuffle into shards."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents, sort_rows
from tests.support import session_conf, values
from tickerloom.llm.queries import shuffled_shards
from tickerloom.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def assert_balanced_and_contiguous(sharded_df, num_shards):
    positions = values(sharded_df, "shard", "slot")
    counts = [
        sum(position[0] == shard for position in positions)
        for shard in range(num_shards)
    ]
    assert max(counts) - min(counts) <= 1
    assert positions == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(fisher_yates(np.arange(3), rng)) for _ in range(6_000)
    )
    assert len(permutation_counts) == 6
    assert all(900 < count < 1_100 for count in permutation_counts.values())


def test_sample_round_trips_through_shards(spark, small_dir, sample_rows):
    sharded_df = shuffled_shards(spark, small_dir)
    expected_sizes = [(row[0], len(row[1].encode()) + 1) for row in sample_rows]
    assert values(sharded_df, "doc_id", "size") == expected_sizes
    assert_balanced_and_contiguous(sharded_df, 8)


def test_edge_case_rows_round_trip_through_shards(odd_docs, odd_rows, tmp_path):
    docs_df = odd_docs.withColumn("tags", F.expr("map('k', 1)"))
    sharded_df = write_shards(docs_df, tmp_path / "shards", 4)
    actual = sharded_df.select(
        "doc_id", "text", "lang", "source", "record", "tags"
    ).collect()
    assert sort_rows(actual) == sort_rows((*row, "extra", {"k": 1}) for row in odd_rows)
    assert_balanced_and_contiguous(sharded_df, 4)
    for path in (tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = pq.read_table(path)["slot"].to_pylist()
        assert slots == sorted(slots)


@pytest.mark.parametrize("large_arrow_types", ["false", "true"])
def test_shuffle_preserves_values_across_data_types(spark, large_arrow_types):
    df = spark.range(6).selectExpr(
        "id AS doc_id",
        "timestamp_micros(nullif(id, 0) * 86400000001) AS fetched_at",
        "array(struct(timestamp_seconds(id) AS at)) AS visits",
        "map('seen', timestamp_seconds(id)) AS events",
        "timestamp_ntz'2025-03-09 02:30:00' AS local_time",
        "decimal(id) AS price",
        "parse_json(string(id)) AS extra",
        "NULL AS nothing",
    )
    json_col = F.to_json(F.struct(*df.columns))
    with session_conf(
        spark, {"spark.sql.execution.arrow.useLargeVarTypes": large_arrow_types}
    ):
        assert values(shuffle_into_shards(df, 2), json_col) == values(df, json_col)


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(df, seed):
        sharded_df = shuffle_into_shards(df, 3, seed, bucket_bytes=1_000)
        return [row[2] for row in values(sharded_df, "shard", "slot", "doc_id")]

    docs_df = make_documents(spark, [(doc_id, "text") for doc_id in range(2_000)])
    baseline_ids = get_shuffled_ids(docs_df, 1)
    assert (
        get_shuffled_ids(docs_df.repartition(5), 1)
        == baseline_ids
        != get_shuffled_ids(docs_df, 2)
    )
    assert abs(np.corrcoef(baseline_ids, range(2_000))[0, 1]) < 0.1


def test_duplicate_rows_are_distributed_across_shards(
    spark, as_on_a_cluster, monkeypatch
):
    df = spark.range(9_000).selectExpr("IF(id % 3 = 0, -1, id) AS doc_id")
    sharded_df = shuffle_into_shards(df, 6)
    counts = values(sharded_df.filter("doc_id = -1").groupBy("shard").count(), "count")
    assert sum(counts) == 3_000
    assert 400 < min(counts) <= max(counts) < 600
    monkeypatch.setattr("tickerloom.llm.sharding.MAX_BROADCAST_REPEATS", 0)
    assert sorted(shuffle_into_shards(df, 6).collect()) == sorted(sharded_df.collect())
