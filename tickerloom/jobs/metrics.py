"""Per-batch run metrics, logged as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom import files
from tickerloom.schemas import INT, LONG, STRING, schema_of
from tickerloom.sources.tables import empty_table

METRICS_SCHEMA = schema_of(
    run_id=LONG, type=STRING, batch=INT, lookup_queries=LONG, new_data=LONG
)


class MetricsLog:
    """An append-only log with one record per run, asset type and keyword batch."""

    def __init__(self, spark: SparkSession, folder: files.Location):
        self.spark = spark
        self.folder = files.join(folder)

    def append(self, metrics: DataFrame) -> None:
        """Append metrics for batches that are not already in the log."""
        new_metrics = metrics.join(
            self.read(), ["run_id", "type", "batch"], "left_anti"
        )
        new_metrics.select(*METRICS_SCHEMA.names).write.mode("append").json(self.folder)

    def read(self) -> DataFrame:
        """Return all records."""
        if not files.exists(self.spark, self.folder):
            return empty_table(self.spark, METRICS_SCHEMA)
        return self.spark.read.schema(METRICS_SCHEMA).json(self.folder)
