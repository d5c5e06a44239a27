"""File-based tables with atomic writes.

Each write goes to a new directory, ``v<number>-<token>``, and is committed by creating an empty
marker file of the same name in ``_published``. Files are never renamed, overwritten or deleted, so
writes are safe on object stores and do not affect readers of older versions. Concurrent writers
are not supported.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickerloom import files
from tickerloom.operators.picking import descending, first_per_key
from tickerloom.sources.tables import empty_table

BATCH_ID = "batch_id"


class VersionedFolder:
    """A directory of numbered versions that exposes only fully written versions to readers."""

    def __init__(self, spark: SparkSession, root: files.Location):
        self.spark = spark
        self.root = files.join(root)
        self._markers = files.join(root, "_published")

    def published(self) -> dict[int, str]:
        """Return the path of each published version, keyed by version number."""
        return {
            int(name[1:].partition("-")[0]): files.join(self.root, name)
            for name in files.list_names(self.spark, self._markers)
        }

    def latest(self) -> str | None:
        """Return the path of the latest version, or None if nothing has been published."""
        version_paths = self.published()
        return version_paths[max(version_paths)] if version_paths else None

    def current(self) -> str:
        """Return the path of the latest version, raising FileNotFoundError if there is none."""
        path = self.latest()
        if path is None:
            raise FileNotFoundError(f"Nothing has been published in {self.root}.")
        return path

    def superseded(self) -> list[str]:
        """Return the paths of all versions except the latest, for cleanup by a retention job."""
        return [path for _, path in sorted(self.published().items())][:-1]

    def publish(
        self, write_fn: Callable[[str], object], version: int | None = None
    ) -> str:
        """Write a new version with ``write_fn``, publish it and return its path.

        ``version`` defaults to the next version number. If the given version is already published,
        the write is skipped, which makes retries idempotent.
        """
        version_paths = self.published()
        if version in version_paths:
            return version_paths[version]
        if version is None:
            version = max(version_paths, default=0) + 1
        name = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
        path = files.join(self.root, name)
        write_fn(path)
        files.create_text(self.spark, files.join(self._markers, name))
        return path


class SnapshotTable:
    """A Parquet table where each write publishes a full snapshot."""

    def __init__(self, spark: SparkSession, root: files.Location, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.versions = VersionedFolder(spark, root)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Publish ``df`` as a snapshot and return its path. ``df`` may derive from this table."""
        writer = df.select(*self.schema.names).write.partitionBy(*partition_by)
        return self.versions.publish(writer.option("compression", "zstd").parquet)

    def read(self) -> DataFrame:
        """Return the latest snapshot, or an empty DataFrame if there is none."""
        path = self.versions.latest()
        if path is None:
            return empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )


def publish_table(
    df: DataFrame, root: files.Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` as the latest snapshot at ``root`` and read it back."""
    table = SnapshotTable(df.sparkSession, root, df.schema)
    table.replace(df, partition_by)
    return table.read()


class BatchTable:
    """A Parquet table that appends each micro-batch of a single stream exactly once.

    If ``partition_by`` is set, each batch is partitioned by that column (for example, by day), and
    Spark reads all batches as one partitioned table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: files.Location,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self._partition_by = partition_by
        self._versions = VersionedFolder(spark, root)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, skipping it if ``batch_id`` is already committed."""
        batch_df = df.select(
            *self.schema.names, F.lit(batch_id).cast("long").alias(BATCH_ID)
        )
        writer = batch_df.write
        if self._partition_by:
            writer = batch_df.withColumn(
                "part", F.col(self._partition_by)
            ).write.partitionBy("part")
        self._versions.publish(writer.option("compression", "zstd").parquet, batch_id)

    def batch_ids(self) -> list[int]:
        """Return the IDs of all committed micro-batches."""
        return list(self._versions.published())

    def read(self, start_batch_id: int = 0, parts: Iterable | None = None) -> DataFrame:
        """Return the rows from ``start_batch_id`` onward, including the ``batch_id`` column.

        If ``parts`` is given, only the files for those partition values are scanned.
        """
        schema = StructType([*self.schema, StructField(BATCH_ID, LongType())])
        batch_paths = self._versions.published()
        paths = [
            path for batch_id, path in batch_paths.items() if batch_id >= start_batch_id
        ]
        if not paths:
            return empty_table(self.spark, schema)
        if parts is None:
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        partition_field = StructField("part", self.schema[self._partition_by].dataType)
        reader = self.spark.read.schema(StructType([*schema, partition_field]))
        # This option allows partition discovery across multiple base paths.
        df = reader.option("ignoreInvalidPartitionPaths", True).parquet(*paths)
        return df.filter(F.col("part").isin(list(parts))).drop("part")


class UpsertTable:
    """A merge-on-read table for streaming upserts that returns the latest row for each key.

    Most upserts write only the changed rows. A full snapshot is written every
    ``snapshot_interval`` batches, so a read never merges more than that many batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: files.Location,
        schema: StructType,
        keys: Sequence[str],
        snapshot_interval: int = 50,
    ):
        self.schema = schema
        self.keys = tuple(keys)
        self.full_every = snapshot_interval
        self._batches = BatchTable(spark, root, schema)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert rows by key. Usable with ``foreachBatch`` on an aggregation in update mode."""
        if batch_id in self._batches.batch_ids():
            # A replayed batch must still be evaluated so that the aggregation commits its state.
            changes_df.write.format("noop").mode("append").save()
            return
        if batch_id > 0 and batch_id % self.full_every == 0:
            batch_df = changes_df.withColumn(BATCH_ID, F.lit(batch_id))
            changes_df = self._latest(batch_df.unionByName(self._since_last_full()))
        self._batches.append(changes_df, batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._since_last_full())

    def _since_last_full(self) -> DataFrame:
        snapshot_ids = [
            batch_id
            for batch_id in self._batches.batch_ids()
            if batch_id % self.full_every == 0
        ]
        return self._batches.read(max(snapshot_ids, default=0))

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.keys]
        latest_df = first_per_key(
            changes_df, self.keys, [descending(BATCH_ID)], value_columns
        )
        return latest_df.select(*self.schema.names)
