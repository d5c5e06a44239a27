"""Base class for instrument directory storage backends."""

import logging
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.operators.joins import anti_join, semi_join
from tickerloom.plans.directory import of_types
from tickerloom.schemas import INSTRUMENT_KEY
from tickerloom.storage.folder_names import HAS_UNSAFE_NAME
from tickerloom.storage.journal import noted_append, unfinished_appends
from tickerloom.workspace import WorkTable, temporary_tables

log = logging.getLogger(__name__)


def _count_rows_by_type(rows: DataFrame) -> list[Row]:
    """Count rows per asset type, raising ``ValueError`` if any ``added`` date is null."""
    type_stats = (
        rows.groupBy("type")
        .agg(
            F.count("*").alias("rows"),
            F.count("added").alias("dated"),
            F.expr(f"count_if({HAS_UNSAFE_NAME}) AS unfit"),
        )
        .collect()
    )
    if null_date_count := sum(stats.rows - stats.dated for stats in type_stats):
        raise ValueError(f"{null_date_count} rows have no date in the column added.")
    return type_stats


class DirectoryStore(ABC):
    """An append-only, single-writer store for the instrument directory."""

    spark: SparkSession
    root: str
    schema: StructType

    @abstractmethod
    def read(self, types: Sequence[str] | None = None) -> DataFrame:
        """Return the stored rows, of all types by default; a missing store reads as empty."""

    @abstractmethod
    def _write(self, rows: DataFrame, type_stats: list[Row]) -> None:
        """Write the rows to the backend.

        ``type_stats`` holds, per ``type``, the row count (``rows``) and the number of rows with
        unsafe partition values (``unfit``).
        """

    @abstractmethod
    def unsaved(self, rows: DataFrame) -> DataFrame:
        """Return the rows that are not yet in the store."""

    def as_stored(self, rows: DataFrame) -> DataFrame:
        """Normalize ``rows`` to match how they would be read back from the store."""
        return rows

    def append(
        self, rows: DataFrame, types: Sequence[str] | None = None
    ) -> dict[str, int]:
        """Append ``rows``, optionally filtered to ``types``, without checking for duplicates.

        Returns row counts per asset type. Nothing is written if the input is empty or any ``added``
        date is null, since an append cannot be rolled back.
        """
        rows = self.as_stored(of_types(rows, types))
        if type_stats := _count_rows_by_type(rows):
            self._write(rows, type_stats)
        return {stats.type: stats.rows for stats in type_stats}

    def _staged(self, new_rows: DataFrame) -> WorkTable:
        return WorkTable(
            self.as_stored(new_rows).distinct(), "new-rows", partition_by=["type"]
        )

    def stage(self, new_rows: DataFrame) -> DataFrame:
        """Deduplicate ``new_rows`` and materialize them in a staging table partitioned by type."""
        return self._staged(new_rows).rows

    def commit(self, new_rows: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Stage and append the distinct ``new_rows``; return them with row counts per asset type.

        If the append is interrupted, :meth:`recover` completes any partially written symbols.
        """
        staged = self._staged(new_rows)
        if type_stats := _count_rows_by_type(staged.rows):
            with noted_append(self.root, staged):
                self._write(staged.rows, type_stats)
        return staged.rows, {stats.type: stats.rows for stats in type_stats}

    @temporary_tables()
    def add(self, new_rows: DataFrame) -> dict[str, int]:
        """Commit the distinct ``new_rows`` and return row counts per asset type."""
        _, counts = self.commit(new_rows)
        return counts

    @temporary_tables()
    def recover(self) -> dict[str, int]:
        """Append the missing rows of partially written symbols; return row counts per asset type.

        Call this before checking which symbols are new. A symbol with no rows written still counts
        as new and is left for the run that rediscovers it.
        """
        counts = Counter()
        for staging_path in unfinished_appends(self.spark, self.root):
            rows = (
                self.spark.read.schema(self.schema)
                .parquet(staging_path)
                .select(*self.schema.names)
            )
            matched_df = semi_join(rows, self.read(), INSTRUMENT_KEY).select(
                *rows.columns
            )
            appended_counts = self.append(self.stage(self.lacking(matched_df)))
            log.warning(
                "An append to %s was cut short; rows added now: %s",
                self.root,
                appended_counts,
            )
            counts.update(appended_counts)
        return dict(counts)

    def lacking(self, rows: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
        """Return the rows with no match in the store, comparing all columns except ``added``.

        These are the rows that remain to be written after an interrupted append.
        """
        join_keys = [name for name in rows.columns if name != "added"]
        stored_df = semi_join(self.read(types), rows, INSTRUMENT_KEY)
        return anti_join(self.as_stored(rows), stored_df, join_keys, match_nulls=True)

    @temporary_tables()
    def save(self, rows: DataFrame) -> dict[str, int]:
        """Append only the rows missing from the store, making the write idempotent."""
        self.recover()
        return self.add(self.unsaved(rows))
