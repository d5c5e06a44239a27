"""Deduplicate the stream of search hits by listing and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.functions.conversions import to_utc_date
from tickerloom.operators.joins import splittable_join
from tickerloom.plans.discovery import first_hits
from tickerloom.schemas import DATE, LONG, STRING, schema_of
from tickerloom.storage.versions import BatchTable
from tickerloom.streaming.runner import Inbox, process_available_batches

DAILY_DEDUP_KEY = ("search_type", "symbol", "exchange", "day")

DAILY_HITS_SCHEMA = schema_of(
    search_type=STRING,
    symbol=STRING,
    exchange=STRING,
    day=DATE,
    pos=LONG,
    name=STRING,
    type=STRING,
)


class DailyHitDeduplicator:
    """Maintains an append-only table with one hit per search type, listing and UTC day.

    ``dropDuplicates`` would either grow the state store without bound or, with a watermark, drop
    late hits. It also shuffles all duplicates of a promoted symbol to one task, causing skew.
    Instead, each batch is reduced with a partial aggregation and anti-joined against the output
    partitions for the days it contains.
    """

    def __init__(self, spark: SparkSession, root: files.Location):
        self._output = BatchTable(
            spark, files.join(root, "output"), DAILY_HITS_SCHEMA, "day"
        )
        self._checkpoint = files.join(root, "checkpoint")

    def catch_up(self, inbox: Inbox) -> None:
        """Process the hits that have arrived since the last call."""
        hits_df = inbox.stream("search_hits").withColumn(
            "day", to_utc_date("fetched_at")
        )
        projected_df = hits_df.select(
            *DAILY_DEDUP_KEY, "pos", "short_name", "quote_type"
        )
        process_available_batches(projected_df, self._checkpoint, self._pass_on)

    def read(self) -> DataFrame:
        """Return all deduplicated hits written so far."""
        return self._output.read().select(*DAILY_HITS_SCHEMA.names)

    def _pass_on(self, hits_df: DataFrame, batch_id: int) -> None:
        days = hits_df.agg(F.collect_set("day")).first()[0]
        existing_df = self._output.read(parts=days).select(*DAILY_DEDUP_KEY)
        deduped_df = first_hits(hits_df, ["day"])
        new_df = splittable_join(
            deduped_df, existing_df, DAILY_DEDUP_KEY, "left_anti", match_nulls=True
        )
        self._output.append(new_df, batch_id)
