"""Maintain a table with one row per listing by upserting the latest quotes."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.functions.text import empty_to_null
from tickerloom.operators.picking import (
    ascending,
    descending,
    first_per_key,
    date_descending,
    timestamp_descending,
)
from tickerloom.plans.answers import as_quotes
from tickerloom.schemas import DATE, INT, LISTING_KEY, STRING, schema_of
from tickerloom.storage.versions import SnapshotTable

ATTRIBUTES = ("currency", "market", "exchange_name", "exchange_data_delay")

LISTINGS_SCHEMA = schema_of(
    type=STRING,
    symbol=STRING,
    exchange=STRING,
    currency=STRING,
    market=STRING,
    exchange_name=STRING,
    exchange_data_delay=INT,
    added=DATE,
    action=STRING,
)


def _get_latest_quotes(market_quotes: DataFrame) -> DataFrame:
    quotes = (
        as_quotes(market_quotes)
        .filter("symbol IS NOT NULL AND type IS NOT NULL")
        .withColumn("exchange", empty_to_null("exchange"))
    )
    order = [timestamp_descending("fetched_at"), descending("pos")]
    return first_per_key(quotes, LISTING_KEY, order, ATTRIBUTES)


def _upsert_listings(
    target: DataFrame, source: DataFrame, run_date: dt.date
) -> DataFrame:
    """Upsert via a full outer join. Both sides have one row per key, so there is no key skew."""
    join_condition = F.expr(
        " AND ".join(f"old.{key} <=> new.{key}" for key in LISTING_KEY)
    )
    has_changed = " OR ".join(
        f"NOT coalesce(new.{name}, old.{name}) <=> old.{name}" for name in ATTRIBUTES
    )
    return (
        target.alias("old")
        .join(source.alias("new"), join_condition, "full")
        .selectExpr(
            *[
                f"coalesce(new.{name}, old.{name}) AS {name}"
                for name in LISTING_KEY + ATTRIBUTES
            ],
            f"coalesce(old.added, DATE '{run_date.isoformat()}') AS added",
            f"""CASE WHEN old.added IS NULL THEN 'inserted'
                     WHEN {has_changed} THEN 'updated'
                     ELSE 'kept' END AS action""",
        )
    )


class ListingsTable(SnapshotTable):
    """Current venue and currency of each (type, symbol, exchange).

    ``action`` records how the last merge affected the row. An interrupted merge leaves the previous
    snapshot intact.
    """

    def __init__(self, spark: SparkSession, root: files.Location):
        super().__init__(spark, root, LISTINGS_SCHEMA)

    def initialize(self, stored: DataFrame) -> None:
        """Initialize the table with the latest stored version of each listing."""
        versions = stored.withColumn("exchange", empty_to_null("exchange"))
        order = [date_descending("added"), ascending(*ATTRIBUTES)]
        latest = first_per_key(versions, LISTING_KEY, order, [*ATTRIBUTES, "added"])
        self.replace(latest.withColumn("action", F.lit("inserted")))

    def merge_quotes(self, market_quotes: DataFrame, run_date: dt.date) -> None:
        """Upsert each listing's latest quote; nulls do not overwrite existing values."""
        self.replace(
            _upsert_listings(self.read(), _get_latest_quotes(market_quotes), run_date)
        )
