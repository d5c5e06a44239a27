"""Ingest raw response lines into five typed, append-only tables and a quarantine table.

Each new file's position range is recorded in a ledger before any data is written. This keeps
``pos`` stable across retries, so rerunning a completed or failed ingest appends only missing rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.operators.joins import splittable_join
from tickerloom.schemas import LONG, SOURCES, STRING, schema_of
from tickerloom.session import run_together
from tickerloom.sources.landed import accepted_lines, rejected_lines
from tickerloom.sources.tables import Feeds
from tickerloom.storage.versions import BatchTable
from tickerloom.workspace import materialize, temporary_tables

QUARANTINE_SCHEMA = schema_of(
    line_id=LONG, source=STRING, file_name=STRING, line=STRING, reason=STRING
)

# A file is identified by its source, name and content hash.
_FILE_KEY = ["source", "file_name", "digest"]
_LEDGER_SCHEMA = schema_of(
    source=STRING, file_name=STRING, digest=LONG, first_pos=LONG, last_pos=LONG
)


def quarantine(lines: DataFrame, folder: files.Location) -> None:
    """Write rejected lines to ``<folder>/quarantine``, partitioned by reason."""
    rejected = rejected_lines(lines)
    rejected.write.partitionBy("reason").parquet(files.join(folder, "quarantine"))


def read_quarantine(spark: SparkSession, folder: files.Location) -> DataFrame:
    """Return the quarantined lines with their source file and rejection reason."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(
        files.join(folder, "quarantine")
    )


def _assign_positions(
    lines: DataFrame, folder: files.Location
) -> tuple[DataFrame, int | None]:
    """Replace ``line_id`` with a stable position; also return the lowest reused one, if any."""
    ledger = BatchTable(
        lines.sparkSession, files.join(folder, "_ingested"), _LEDGER_SCHEMA
    )
    recorded_files = ledger.read()
    incoming_files = lines.groupBy("source", "file_name").agg(
        F.xxhash64(F.sum(F.xxhash64("line").cast("decimal(20)"))).alias("digest"),
        F.min("line_id").alias("first_id"),
        F.max("line_id").alias("last_id"),
    )
    incoming_files = materialize(
        incoming_files.join(recorded_files, _FILE_KEY, "left"), "delivered-files"
    )
    first_new_id, first_repeated, max_assigned_pos = (
        incoming_files.selectExpr(
            "IF(first_pos IS NULL, first_id, NULL) AS new_id", "first_pos"
        )
        .unionByName(recorded_files.select("last_pos"), allowMissingColumns=True)
        .selectExpr("min(new_id)", "min(first_pos)", "coalesce(max(last_pos), -1)")
        .first()
    )
    offset = F.expr(
        f"coalesce(first_pos - first_id, {max_assigned_pos + 1 - (first_new_id or 0)})"
    )
    if first_new_id is not None:
        positions = {
            "first_pos": F.col("first_id") + offset,
            "last_pos": F.col("last_id") + offset,
        }
        new_files = incoming_files.filter("first_pos IS NULL").withColumns(positions)
        ledger.append(new_files, len(ledger.batch_ids()))
    file_offsets = incoming_files.select("source", "file_name", offset.alias("shift"))
    joined = splittable_join(
        lines, file_offsets, ["source", "file_name"], match_nulls=True
    )
    return (
        joined.withColumn("line_id", F.expr("line_id + shift")).drop("shift"),
        first_repeated,
    )


def _append_new_rows(
    rows: DataFrame, path: str, first_repeated: int | None, *partition_by: str
) -> None:
    """Append rows whose position (the first column) is not already in the target table."""
    spark = rows.sparkSession
    position_col = rows.columns[0]
    if first_repeated is not None and files.exists(spark, path):
        existing_rows = (
            spark.read.schema(rows.schema)
            .parquet(path)
            .filter(F.col(position_col) >= first_repeated)
        )
        rows = rows.join(existing_rows, position_col, "left_anti")
        if rows.isEmpty():
            return
    rows.write.parquet(path, "append", list(partition_by), compression="zstd")


@temporary_tables()
def ingest(lines: DataFrame, folder: files.Location) -> Feeds:
    """Append each raw line to its source's table or the quarantine; return the five source tables.

    ``pos`` records arrival order and ``fetched_at`` records arrival time, so any job that takes a
    folder of input tables can read ``folder``. Ingested files must be immutable: a modified file is
    treated as new and ingested again in full.
    """
    spark = lines.sparkSession
    lines, first_repeated = _assign_positions(lines, folder)
    outputs = [
        (accepted_lines(lines, source), f"{source}.parquet") for source in SOURCES
    ]
    outputs.append(
        (rejected_lines(lines).select(*QUARANTINE_SCHEMA.names), "quarantine", "reason")
    )
    writes = [
        partial(
            _append_new_rows,
            rows,
            files.join(folder, name),
            first_repeated,
            *partition_by,
        )
        for rows, name, *partition_by in outputs
    ]
    run_together(spark, writes)
    return Feeds.read(spark, folder)
