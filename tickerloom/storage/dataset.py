"""Instrument directory storage backed by Parquet, partitioned by type, market and exchange."""

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom import files
from tickerloom.operators.joins import anti_join
from tickerloom.operators.running import OrderedGroups
from tickerloom.plans.directory import nullify_empty_venues
from tickerloom.schemas import DIRECTORY, IDENTITY_COLUMNS, PARTITION_COLUMNS
from tickerloom.session import default_parallelism
from tickerloom.sources.tables import empty_table
from tickerloom.storage.base import DirectoryStore
from tickerloom.storage.folder_names import (
    TEXT_COLUMNS,
    encode_partition_values,
    decode_partition_values,
)
from tickerloom.workspace import materialize, temporary_tables

log = logging.getLogger(__name__)

# Marker file written to the old root after compaction; contains the path of the new root.
_SUPERSEDED_MARKER = "_SUPERSEDED_BY"
_DIGESTS_MARKER = "_HAS_DIGEST_FOLDERS"

_PARTITION_HASH_SQL = f"xxhash64(to_json(array({', '.join(PARTITION_COLUMNS)})))"


class SupersededError(RuntimeError):
    """Raised when a dataset has been compacted into a new root that must be used instead."""


def resolve_current_root(spark: SparkSession, root: files.Location) -> str:
    """Follow compaction markers and return the dataset's current root."""
    while _SUPERSEDED_MARKER in files.list_names(spark, root):
        root = files.read_text(spark, files.join(root, _SUPERSEDED_MARKER))
    return files.join(root)


@dataclass(frozen=True)
class FileLayout:
    """Parquet file size, row group size and compression settings."""

    rows_per_file: int = 1_000_000
    rows_per_group: int = 100_000
    compression: str = "zstd"


@dataclass(frozen=True)
class CompactionReport:
    """Data file counts before and after a compaction."""

    files_before: int
    files_after: int


class ParquetStore(DirectoryStore):
    """A Hive-partitioned Parquet dataset at a path or URI, with each file sorted by symbol.

    Columns missing from a file read as null. Partition paths cannot distinguish an empty string
    from null, so an empty market or exchange is stored as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: files.Location,
        schema: StructType = DIRECTORY,
        layout: FileLayout = FileLayout(),
    ):
        self.spark = spark
        self.root = files.join(root)
        self.schema = schema
        self.layout = layout

    def read(self, types: Sequence[str] | None = None) -> DataFrame:
        return self._scan(types, "true")

    def as_stored(self, rows: DataFrame) -> DataFrame:
        return nullify_empty_venues(rows)

    def unsaved(self, rows: DataFrame) -> DataFrame:
        """Return the rows not yet stored, using a null-safe anti join on the identity columns.

        Lists files only for the asset types in ``rows`` and scans only the partitions the rows
        would be written to, regardless of how many there are.
        """
        incoming_df = materialize(self.as_stored(rows), "incoming")
        partitions_df = (
            encode_partition_values(incoming_df)
            .groupBy("type")
            .agg(F.expr(f"collect_set({_PARTITION_HASH_SQL})"))
        )
        hashes_by_type = dict(partitions_df.collect())
        hashes_sql = ", ".join(
            f"{partition_hash}L"
            for hashes in hashes_by_type.values()
            for partition_hash in hashes
        )
        stored_df = self._scan(
            list(hashes_by_type), f"{_PARTITION_HASH_SQL} IN ({hashes_sql})"
        )
        return anti_join(incoming_df, stored_df, IDENTITY_COLUMNS, match_nulls=True)

    @temporary_tables()
    def compact(self, target: files.Location) -> CompactionReport:
        """Deduplicate the store and rewrite it into as few files as the row limit allows.

        ``target`` must not exist. It is written as a plain dataset and becomes this store's root
        only once complete, so an interruption loses no data. The old root keeps its files for
        in-flight readers, but using it as a store raises :class:`SupersededError`.
        """
        old_root, target = (
            files.qualified(self.spark, path) for path in (self.root, target)
        )
        if files.exists(self.spark, target) or f"{target}/".startswith(f"{old_root}/"):
            raise ValueError(
                f"The target {target} must be a new folder outside the dataset."
            )
        self.recover()
        rows = self.read().distinct()
        files_before = self._count_files()
        if self._has_digests():
            rows = encode_partition_values(rows)
            files.create_text(self.spark, files.join(target, _DIGESTS_MARKER))
        self._write_files(self._pack_into_files(rows), target)
        files.create_text(self.spark, files.join(old_root, _SUPERSEDED_MARKER), target)
        self.root = target
        report = CompactionReport(files_before, self._count_files())
        log.info(
            "Compacted %s into %s, from %d to %d files",
            old_root,
            target,
            *astuple(report),
        )
        return report

    def _entries(self) -> list[str]:
        """List the entries in the root, raising if it has been superseded."""
        names = files.list_names(self.spark, self.root)
        if _SUPERSEDED_MARKER in names:
            current_root = resolve_current_root(self.spark, self.root)
            raise SupersededError(
                f"{self.root} has been compacted; use {current_root} instead."
            )
        return names

    def _has_digests(self) -> bool:
        """Return whether any partition value is hashed; only then are ``TEXT_COLUMNS`` read."""
        return _DIGESTS_MARKER in self._entries()

    def _scan(self, types: Sequence[str] | None, partition_filter: str) -> DataFrame:
        """Read the partitions matching ``partition_filter``, listing files only for ``types``."""
        folders = [
            files.join(self.root, name)
            for name in self._entries()
            if name.startswith("type=")
            and (types is None or unquote(name.removeprefix("type=")) in types)
        ]
        if not folders:
            return empty_table(self.spark, self.schema)
        has_digests = self._has_digests()
        schema = (
            StructType([*self.schema, *TEXT_COLUMNS]) if has_digests else self.schema
        )
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        rows = reader.parquet(*folders).filter(partition_filter)
        return (decode_partition_values(rows) if has_digests else rows).selectExpr(
            *self.schema.names
        )

    def _count_files(self) -> int:
        """Count the data files in Spark's listing without fetching their names from the JVM."""
        return len(self.read()._jdf.inputFiles())

    def _write(self, rows: DataFrame, type_stats: list[Row]) -> None:
        had_digests = self._has_digests()
        if any(stats.unfit for stats in type_stats):
            if not had_digests:
                files.create_text(self.spark, files.join(self.root, _DIGESTS_MARKER))
            rows = encode_partition_values(rows)
        # Rebalancing sends a small partition to one task and splits a large one across many.
        self._write_files(rows.hint("rebalance", *PARTITION_COLUMNS), self.root)

    def _pack_into_files(self, rows: DataFrame) -> DataFrame:
        """Split each partition into file-sized chunks in symbol order and send each to one task."""
        hashed_df = rows.withColumn("_hash", F.xxhash64("*"))
        ordered_groups = OrderedGroups.of(
            hashed_df, PARTITION_COLUMNS, ["symbol", "_hash"]
        )
        file_number = F.expr(f"(_place - 1) DIV {self.layout.rows_per_file}")
        numbered_df = ordered_groups.running_sum("_place", F.lit(1)).rows
        num_full_files = ordered_groups.rows.count() // self.layout.rows_per_file
        num_tasks = max(num_full_files, default_parallelism(self.spark))
        return numbered_df.repartition(num_tasks, *PARTITION_COLUMNS, file_number).drop(
            "_place", "_hash"
        )

    def _write_files(self, clustered_df: DataFrame, folder: str) -> None:
        (
            clustered_df.sortWithinPartitions(*PARTITION_COLUMNS, "symbol")
            .write.mode("append")
            .partitionBy(*PARTITION_COLUMNS)
            .option("compression", self.layout.compression)
            .option("maxRecordsPerFile", self.layout.rows_per_file)
            .option("parquet.block.row.count.limit", self.layout.rows_per_group)
            .parquet(folder)
        )
