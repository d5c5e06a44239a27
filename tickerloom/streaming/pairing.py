"""Incrementally join the description and quote streams."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.functions.conversions import to_utc_date
from tickerloom.operators.joins import anti_join, splittable_join
from tickerloom.schemas import DATE, LISTING_KEY, LONG, STRING, schema_of
from tickerloom.storage.versions import BATCH_ID, BatchTable
from tickerloom.streaming.runner import Inbox, process_available_batches

_PAIR_FIELDS = {
    "type_pos": LONG,
    "quote_pos": LONG,
    "symbol": STRING,
    "exchange": STRING,
    "type": STRING,
    "long_name": STRING,
    "currency": STRING,
    "market": STRING,
}
PAIRS_SCHEMA = schema_of(**_PAIR_FIELDS)

# A response has the pair columns with one side null, plus its fetch time (microseconds) and day.
_RESPONSES_SCHEMA = schema_of(**_PAIR_FIELDS, micros=LONG, day=DATE)


def _shifted_utc_date(offset_micros: int = 0) -> Column:
    return to_utc_date(F.timestamp_micros(F.col("micros") + offset_micros))


def _read_response_stream(inbox: Inbox) -> DataFrame:
    common_exprs = [
        "symbol",
        "exchange",
        "lower(quote_type) AS type",
        "unix_micros(fetched_at) AS micros",
    ]
    descriptions_df = inbox.stream("quote_types").selectExpr(
        "pos AS type_pos", "long_name", *common_exprs
    )
    quotes_df = inbox.stream("market_quotes").selectExpr(
        "pos AS quote_pos", "currency", "market", *common_exprs
    )
    return descriptions_df.unionByName(quotes_df, allowMissingColumns=True)


def _join_within_tolerance(
    left_df: DataFrame, right_df: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Join descriptions in ``left_df`` to quotes in ``right_df`` fetched within the tolerance.

    The join key includes a time bucket as wide as the tolerance. This splits a skewed listing
    across buckets, and each response is compared only with those in the same or adjacent buckets.
    """
    bucket_expr = f"(micros - pmod(micros, {tolerance_micros})) DIV {tolerance_micros}"
    descriptions_df = left_df.filter("type_pos IS NOT NULL").selectExpr(
        *LISTING_KEY,
        "type_pos",
        "long_name",
        "micros AS described",
        f"{bucket_expr} AS slot",
    )
    quotes_df = right_df.filter("quote_pos IS NOT NULL").selectExpr(
        *LISTING_KEY,
        "quote_pos",
        "currency",
        "market",
        "micros AS quoted",
        f"explode(sequence({bucket_expr} - 1, {bucket_expr} + 1)) AS slot",
    )
    pairs_df = splittable_join(descriptions_df, quotes_df, [*LISTING_KEY, "slot"])
    return pairs_df.filter(f"abs(described - quoted) <= {tolerance_micros}")


class QuotePairing:
    """Joins descriptions and quotes for the same listing fetched at most ``tolerance`` apart.

    Spark's stream-stream outer join requires a watermark, which drops late rows and delays output
    of the most recent ones. Responses are buffered in a table instead, so they are matched no
    matter how late they arrive. Each batch reads only the day partitions that could hold a match.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: files.Location,
        tolerance: dt.timedelta = dt.timedelta(minutes=30),
    ):
        self._tolerance = tolerance // dt.timedelta(microseconds=1)
        self._answers = BatchTable(
            spark, files.join(root, "answers"), _RESPONSES_SCHEMA, "day"
        )
        self._pairs = BatchTable(spark, files.join(root, "pairs"), PAIRS_SCHEMA)
        self._unpaired = BatchTable(spark, files.join(root, "unpaired"), PAIRS_SCHEMA)
        self._checkpoint = files.join(root, "checkpoint")

    def catch_up(self, inbox: Inbox) -> None:
        """Process the responses that have arrived since the last call and append new pairs."""
        process_available_batches(
            _read_response_stream(inbox), self._checkpoint, self._pair
        )

    def report_unpaired(self) -> None:
        """Publish the responses from the last report and later batches that are still unmatched."""
        if batch_ids := self._pairs.batch_ids():
            reported_df, start_batch_id = self._last_report()
            responses_df = reported_df.union(
                self._answers.read(start_batch_id).select(*PAIRS_SCHEMA.names)
            )
            self._unpaired.append(
                self._still_alone(responses_df, start_batch_id).distinct(),
                max(batch_ids),
            )

    def read(self) -> DataFrame:
        """Return all pairs, plus reported responses still unmatched, with the missing side null."""
        unmatched_df = self._still_alone(*self._last_report())
        return self._pairs.read().select(*PAIRS_SCHEMA.names).union(unmatched_df)

    def _last_report(self) -> tuple[DataFrame, int]:
        """Return the last report's responses and the ID of the first batch it does not cover."""
        last_batch_id = max(self._unpaired.batch_ids(), default=-1)
        return (
            self._unpaired.read(last_batch_id).select(*PAIRS_SCHEMA.names),
            last_batch_id + 1,
        )

    def _still_alone(self, responses_df: DataFrame, start_batch_id: int) -> DataFrame:
        unpivot_expr = (
            "stack(2, type_pos, NULL, NULL, quote_pos) AS (type_pos, quote_pos)"
        )
        matched_df = self._pairs.read(start_batch_id).selectExpr(unpivot_expr)
        return anti_join(responses_df, matched_df, matched_df.columns, match_nulls=True)

    def _pair(self, batch_df: DataFrame, batch_id: int) -> None:
        self._answers.append(batch_df.withColumn("day", _shifted_utc_date()), batch_id)
        new_df = self._answers.read(batch_id)
        days_df = new_df.select(
            F.explode(
                F.sequence(
                    _shifted_utc_date(-self._tolerance),
                    _shifted_utc_date(self._tolerance),
                )
            )
        )
        candidates_df = self._answers.read(
            parts=[day for day, in days_df.distinct().collect()]
        )
        buffered_df = candidates_df.filter(F.col(BATCH_ID) < batch_id)
        pairs_df = _join_within_tolerance(new_df, candidates_df, self._tolerance).union(
            _join_within_tolerance(buffered_df, new_df, self._tolerance)
        )
        self._pairs.append(pairs_df, batch_id)
