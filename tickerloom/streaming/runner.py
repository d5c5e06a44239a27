"""Stream files from a landing directory and process them in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerloom import files
from tickerloom.schemas import TABLES
from tickerloom.session import with_conf


@dataclass(frozen=True)
class Inbox:
    """A landing directory with each input table's Parquet files in ``<root>/<table>.parquet/``.

    ``files_per_batch`` limits the micro-batch size. By default, a batch reads all available files.
    """

    spark: SparkSession
    root: files.Location
    files_per_batch: int | None = None

    def land(self, table_name: str, df: DataFrame) -> None:
        """Append ``df`` to the table's landing directory as new files."""
        df.write.mode("append").parquet(self._folder(table_name))

    def stream(self, table_name: str, state_partitions: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over a table's files, using its declared schema.

        A streaming aggregation keeps one state store per shuffle partition, and that number cannot
        change once checkpointed. ``state_partitions`` overrides the session's partition count.
        """
        spark = self.spark
        if state_partitions is not None:
            spark = with_conf(
                spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
            )
        reader = spark.readStream.schema(TABLES[table_name])
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        files.create_folder(spark, self._folder(table_name))
        return reader.parquet(self._folder(table_name))

    def _folder(self, table_name: str) -> str:
        return files.join(self.root, f"{table_name}.parquet")


def process_available_batches(
    stream_df: DataFrame,
    checkpoint: files.Location,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all new data since the last checkpoint, then stop.

    After a failure, Spark replays the incomplete batch with the same ID, so ``process_batch``
    must be idempotent.
    """
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", files.join(checkpoint))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
