"""Route incoming raw response lines to typed tables or a quarantine table."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.jobs.ingest import QUARANTINE_SCHEMA
from tickerloom.schemas import SOURCES
from tickerloom.session import run_together
from tickerloom.sources.landed import accepted_lines, accepted_schema, rejected_lines
from tickerloom.storage.versions import BatchTable
from tickerloom.streaming.runner import Inbox, process_available_batches


class LineRouter:
    """Writes each input line exactly once, to one of five typed tables or the quarantine table.

    Each output tracks its committed batches, so a partially written batch is completed on the
    next run without creating duplicates.
    """

    def __init__(self, spark: SparkSession, root: files.Location):
        self.tables = {
            source: BatchTable(spark, files.join(root, source), accepted_schema(source))
            for source in SOURCES
        }
        self.quarantine = BatchTable(
            spark, files.join(root, "quarantine"), QUARANTINE_SCHEMA
        )
        self._checkpoint = files.join(root, "checkpoint")

    def catch_up(self, inbox: Inbox) -> None:
        """Process the lines that have arrived since the last call."""
        process_available_batches(
            inbox.stream("landed_lines"), self._checkpoint, self._route
        )

    def file_report(self) -> DataFrame:
        """Count accepted lines, quarantined lines and distinct symbols per input file.

        The counts are computed from the output tables.
        """
        accepted_dfs = [
            table.read().selectExpr(f"'{source}' AS source", "file_name", "symbol")
            for source, table in self.tables.items()
        ]
        rejected_df = self.quarantine.read().selectExpr(
            "source", "file_name", "string(NULL) AS symbol"
        )
        return (
            reduce(DataFrame.union, accepted_dfs, rejected_df)
            .groupBy("source", "file_name")
            .agg(
                F.count("symbol").alias("accepted"),
                F.count_if(F.isnull("symbol")).alias("quarantined"),
                F.count_distinct("symbol").alias("symbols"),
            )
        )

    def _route(self, lines_df: DataFrame, batch_id: int) -> None:
        write_tasks = [
            partial(table.append, accepted_lines(lines_df, source), batch_id)
            for source, table in self.tables.items()
        ]
        write_tasks.append(
            partial(self.quarantine.append, rejected_lines(lines_df), batch_id)
        )
        run_together(lines_df.sparkSession, write_tasks)
