"""Typed input tables, stored as ``<folder>/<name>.parquet``."""

import logging
from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom import files
from tickerloom.schemas import TABLES

log = logging.getLogger(__name__)

# Instrument metadata sources. All are optional: a run continues if any are missing.
RESPONSE_SOURCES = ("quote_types", "market_quotes", "company_profiles")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(
    spark: SparkSession, folder: files.Location, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read an input table with its declared schema; columns missing from a file are null."""
    path = files.join(folder, f"{name}.parquet")
    if missing_ok and not files.exists(spark, path):
        log.warning("%s does not exist and is read as an empty table", path)
        return empty_table(spark, TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(path)


@dataclass(frozen=True)
class Responses:
    """The three instrument metadata sources."""

    quote_types: DataFrame
    market_quotes: DataFrame
    company_profiles: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: files.Location) -> Self:
        """Read the tables, treating a missing metadata source as empty."""
        names = [field.name for field in fields(cls)]
        return cls(
            *[
                read_table(spark, folder, name, name in RESPONSE_SOURCES)
                for name in names
            ]
        )


@dataclass(frozen=True)
class Feeds(Responses):
    """All inputs to a run: the metadata sources, search hits and symbol validation results."""

    search_hits: DataFrame
    symbol_checks: DataFrame
