"""Seeded two-pass global shuffle of a corpus into shards with equal row counts.

The first pass partitions the records by a seeded hash into buckets that fit in a task's memory. The
second shuffles each bucket with Fisher-Yates. The concatenated buckets form a uniformly random
permutation of the corpus (Rao, 1961; Sandelius, 1962), which is split into equal contiguous shards.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructType

from tickerloom import files
from tickerloom.llm.rows import expand_copies, row_key
from tickerloom.operators.running import OrderedGroups
from tickerloom.workspace import materialize

# Use enough buckets to balance the load across tasks even when the corpus would fit in a few.
_MIN_BUCKETS = 1024
_ROWS_PER_SMALL_BUCKET = 32
_ROW_OVERHEAD_BYTES = 64

# Maximum number of duplicate-record digests (eight bytes each) to broadcast.
MAX_BROADCAST_REPEATS = 1_000_000


def fisher_yates(items: np.ndarray, rng: np.random.Generator) -> list[int]:
    """Return the items in a uniformly random order."""
    order = items.tolist()
    for i, j in reversed(
        list(enumerate(rng.integers(np.arange(len(order)) + 1).tolist()))
    ):
        order[i], order[j] = order[j], order[i]
    return order


def _with_copy_index(keyed: DataFrame, key_stats: DataFrame) -> DataFrame:
    """Add a ``copy`` index so that duplicate records are assigned to buckets independently.

    Records known to be unique skip the aggregation, unless there are too many digests to broadcast.
    """
    duplicates = key_stats.where("copies > 1").select(F.col("key.high").alias("digest"))
    unique, candidates = keyed.limit(0), keyed
    if duplicates.count() <= MAX_BROADCAST_REPEATS:
        unique, candidates = (
            keyed.join(F.broadcast(duplicates), F.expr("key.high = digest"), how)
            for how in ("left_anti", "left_semi")
        )
    counted = candidates.groupBy("key").agg(
        F.first("record").alias("record"), F.count("*").alias("copies")
    )
    return unique.withColumn("copy", F.lit(0).cast("long")).unionByName(
        expand_copies(counted)
    )


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Assign every row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Shard sizes differ by at most one row. The result depends on the rows and the seed, not on input
    order or partitioning. A bucket holds about ``bucket_bytes``; larger records are not split.

    All columns are preserved, including nulls, except that ``shard`` and ``slot`` are overwritten.
    Each duplicate row gets its own position. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    payload = docs.drop("shard", "slot")
    keyed = payload.select(row_key(payload).alias("key"), F.struct("*").alias("record"))
    size = F.octet_length(F.col("record").cast("string")) + _ROW_OVERHEAD_BYTES
    key_stats = materialize(
        keyed.groupBy("key").agg(
            F.count("*").alias("copies"), F.sum(size).alias("size")
        ),
        "census",
    )
    n_rows, n_bytes = (
        n or 1 for n in key_stats.agg(F.sum("copies"), F.sum("size")).first()
    )
    n_min = min(_MIN_BUCKETS, math.ceil(n_rows / _ROWS_PER_SMALL_BUCKET))
    row_hash = F.xxhash64(F.lit(seed), "key", "copy")
    bucket = F.pmod(
        row_hash, F.lit(max(n_min, math.ceil(n_bytes / bucket_bytes)))
    ).alias("bucket")

    schema = StructType([keyed.schema["record"]]).add("position", LongType())
    # Timestamps enter the UDF in the session time zone but must be returned as UTC.
    record_type = to_arrow_type(schema["record"].dataType)

    def shuffle_bucket(records: pa.Table, bounds: pa.Table) -> pa.Table:
        bucket_id = bounds["bucket"][0].as_py()
        end = bounds["end"][0].as_py()
        # Input order is nondeterministic, so sort by row hash before shuffling.
        sorted_indices = pc.sort_indices(records["ticket"]).to_numpy()
        order = fisher_yates(sorted_indices, np.random.default_rng([seed, bucket_id]))
        positions = np.arange(end - len(order), end)
        shuffled = records["record"].cast(record_type).take(order)
        return pa.table({"record": shuffled, "position": positions})

    sizes = expand_copies(key_stats).groupBy(bucket).count()
    offsets = (
        OrderedGroups.of(sizes, [], ["bucket"]).running_sum("end", F.col("count")).rows
    )
    bucketed = _with_copy_index(keyed, key_stats).select(
        bucket, row_hash.alias("ticket"), "record"
    )
    return (
        bucketed.groupBy("bucket")
        .cogroup(offsets.groupBy("bucket"))
        .applyInArrow(shuffle_bucket, schema)
        .withColumn("shard", F.expr(f"position * {n_shards} div {n_rows}"))
        .selectExpr(
            "record.*",
            "CAST(shard AS INT) AS shard",
            f"position - (shard * {n_rows} + {n_shards - 1}) div {n_shards} AS slot",
        )
    )


def write_shards(
    docs: DataFrame, folder: files.Location, n_shards: int, seed: int = 0
) -> DataFrame:
    """Write the shuffled rows as Parquet to ``<folder>/shard=<n>/`` and read them back.

    Each file is sorted by ``slot``. The folder must not already exist.
    """
    shuffled = shuffle_into_shards(docs, n_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    shuffled.write.parquet(
        str(folder), "errorifexists", partitionBy="shard", compression="zstd"
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(str(folder))
