"""Instrument directory storage backed by one catalog table per asset type."""

import json
import re
from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession

from tickerloom import files
from tickerloom.operators.joins import anti_join
from tickerloom.plans.directory import of_types
from tickerloom.schemas import ASSET_TYPES, DIRECTORY, DIRECTORY_COLUMNS, INSTRUMENT_KEY
from tickerloom.session import run_together
from tickerloom.sources.tables import empty_table
from tickerloom.storage.base import DirectoryStore


class TableStore(DirectoryStore):
    """A store of external tables named ``<database>.<type>`` and located at ``<root>/<type>``.

    A missing table reads as empty and is created on first write. Files from an earlier session are
    re-registered on first use, so the store persists across sessions even without a metastore.
    """

    schema = DIRECTORY

    def __init__(self, spark: SparkSession, root: files.Location, database: str):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"Not a valid database name: {database!r}")
        self.spark = spark
        self.root = files.qualified(spark, root)
        self.database = database

    def table_name(self, asset_type: str) -> str:
        """Return the qualified SQL table name for an asset type."""
        if asset_type not in ASSET_TYPES:
            raise ValueError(f"There is no table for the asset type {asset_type!r}.")
        return f"`{self.database}`.`{asset_type}`"

    def existing_types(self) -> list[str]:
        """Return the asset types that have a table."""
        folders = files.list_names(self.spark, self.root)
        return [asset_type for asset_type in ASSET_TYPES if asset_type in folders]

    def read(self, types: Sequence[str] | None = None) -> DataFrame:
        tables = [
            self.spark.table(self._registered(asset_type))
            for asset_type in self.existing_types()
            if types is None or asset_type in types
        ]
        return (
            reduce(DataFrame.union, tables)
            if tables
            else empty_table(self.spark, DIRECTORY)
        )

    def _write(self, rows: DataFrame, type_stats: list[Row]) -> None:
        rows = rows.selectExpr(*DIRECTORY_COLUMNS)
        writes = [
            partial(_insert, of_types(rows, [stats.type]), self._registered(stats.type))
            for stats in type_stats
        ]
        run_together(self.spark, writes)

    def unsaved(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``(type, symbol)`` key is not yet in the store."""
        return anti_join(rows, self.read(), INSTRUMENT_KEY)

    def _registered(self, asset_type: str) -> str:
        """Register or refresh an asset type's table in the catalog and return its name."""
        name = self.table_name(asset_type)
        path = files.join(self.root, asset_type)
        if self.spark.catalog.tableExists(name):
            metadata_json = self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {name} AS JSON"
            ).first()[0]
            location = files.qualified(
                self.spark, json.loads(metadata_json)["location"]
            )
            if unquote(location) != unquote(path):
                raise ValueError(
                    f"The table {name} exists, but its files are not in {path}."
                )
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {{root}}",
                root=self.root,
            )
            files.create_folder(self.spark, path)
            self.spark.catalog.createTable(
                name, path, "parquet", DIRECTORY, compression="zstd"
            )
        return name


def _insert(rows: DataFrame, table: str) -> None:
    rows.sortWithinPartitions("symbol").write.insertInto(table)
