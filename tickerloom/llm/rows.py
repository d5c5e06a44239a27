"""Helpers for identifying and counting rows in tables with null or duplicate ids."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.session import default_parallelism

_COPIES_PER_TASK_ROW = 1024


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def row_key(df: DataFrame) -> Column:
    """Return a 128-bit hash of all columns in ``df``; duplicate rows share the same key."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        column = F.col("`{}`".format(name.replace("`", "``")))
        is_unhashable = "map<" in dtype or "variant" in dtype
        hash_inputs += [
            column.isNull(),
            column.cast("string") if is_unhashable else column,
        ]
    hashes = [F.xxhash64(F.lit(salt), *hash_inputs) for salt in ("high", "low")]
    # Match the type of a stored key; a join would otherwise cast it and trigger another shuffle.
    return F.struct(*hashes).cast("struct<high: long, low: long>")


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a uniform value in the open interval (0, 1), stable across retries."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2.0**52


def expand_copies(df: DataFrame) -> DataFrame:
    """Explode the row for each ``key`` into ``copies`` rows with a zero-based ``copy`` index.

    The first chunk of copies is generated without a shuffle. Any remaining chunks are repartitioned
    across all tasks to avoid skew.
    """
    chunk_size = _COPIES_PER_TASK_ROW
    first_chunks = df.filter("copies > 0").withColumn("copy", F.lit(0).cast("long"))
    remaining_chunks = (
        df.filter(f"copies > {chunk_size}")
        .withColumn(
            "copy",
            F.expr(f"explode(sequence({chunk_size}L, copies - 1, {chunk_size}L))"),
        )
        .repartition(default_parallelism(df.sparkSession), "key", "copy")
    )
    copy_index = F.expr(
        f"explode(sequence(copy, least(copy + {chunk_size}, copies) - 1))"
    )
    return (
        first_chunks.union(remaining_chunks)
        .withColumn("copy", copy_index)
        .drop("copies")
    )


def sum_over_tasks(
    df: DataFrame, count_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> DataFrame:
    """Sum the integer arrays from ``count_partition``, returning (cell, n) rows where n > 0."""

    def emit_nonzero_counts(batches):
        counts = count_partition(batches).ravel()
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": indices, "n": counts[indices].astype(np.int64)})

    partial_counts = df.mapInArrow(emit_nonzero_counts, "cell long, n long")
    return partial_counts.groupBy("cell").agg(F.sum("n").alias("n"))


def collect_array(counts_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Collect :func:`sum_over_tasks` output into a dense array; ``shape`` bounds its size."""
    table = counts_df.toArrow()
    counts = np.zeros(shape, np.int64)
    counts.flat[table["cell"].to_numpy()] = table["n"].to_numpy()
    return counts


def ragged_range(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and within-group offset, given consecutive group lengths."""
    group_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(lengths) - lengths)[group_ids],
    )
