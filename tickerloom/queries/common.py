"""Run date, input readers and store helpers shared by the built-in queries."""

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.schemas import ASSET_TYPES
from tickerloom.sources.tables import read_table
from tickerloom.storage.catalog import TableStore
from tickerloom.storage.dataset import ParquetStore
from tickerloom.workspace import generate_folder_path

# A fixed date makes the results reproducible.
RUN_DATE = dt.date(2025, 4, 1)


def read_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the instrument directory written by previous runs."""
    return read_table(spark, data_dir, "stored_instruments")


def read_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the search hits table."""
    return read_table(spark, data_dir, "search_hits")


def create_working_dataset(spark: SparkSession, data_dir: str) -> ParquetStore:
    """Load the stored instruments into a new partitioned dataset."""
    store = ParquetStore(spark, generate_folder_path(spark, "directory"))
    store.append(read_stored(spark, data_dir))
    return store


def create_working_tables(
    spark: SparkSession, data_dir: str, types: Sequence[str] = ASSET_TYPES
) -> TableStore:
    """Load the stored instruments of the given types into the tables of a new database."""
    store = TableStore(
        spark, generate_folder_path(spark, "tables"), f"instruments_{uuid.uuid4().hex}"
    )
    store.append(read_stored(spark, data_dir), types)
    return store
