"""Queries that save, read, compact and export the directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.jobs.export import export, read_export
from tickerloom.jobs.listings import ListingsTable
from tickerloom.plans.enrichment import enrich_all, with_added_date
from tickerloom.queries.common import (
    RUN_DATE,
    read_stored,
    create_working_dataset,
    create_working_tables,
)
from tickerloom.queries.fragments import (
    ADDED_DATE_SQL,
    MERGED_CTES,
    NULLIFY_EMPTY_VENUES_SQL,
    TYPE_LIST,
    dataset_after_append_sql,
)
from tickerloom.schemas import DIRECTORY, IDENTITY_COLUMNS, STRING
from tickerloom.sources.tables import Responses, read_table
from tickerloom.storage.base import DirectoryStore
from tickerloom.storage.dataset import ParquetStore
from tickerloom.streaming.replay import split_into_batches
from tickerloom.workspace import materialize, generate_folder_path

_FUND_AND_SHARE_TYPES = ("equity", "etf", "mutualfund")

_EMPTY_AS_NULL = ", ".join(
    (
        f"nullif({field.name}, '') AS {field.name}"
        if field.dataType == STRING
        else field.name
    )
    for field in DIRECTORY
)


def _read_enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_added_date(enrich_all(Responses.read(spark, data_dir)), RUN_DATE)


def _export_and_read(
    store: DirectoryStore, to: str, types: str | None = None
) -> DataFrame:
    export_path = files.join(
        generate_folder_path(store.spark, "export"), f"instruments.{to}"
    )
    export(store, export_path, types, to)
    return read_export(store.spark, export_path, to)


def dataset_delta_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all enriched instruments to the dataset twice; only new identity keys are appended."""
    store = create_working_dataset(spark, data_dir)
    enriched = materialize(_read_enriched_rows(spark, data_dir), "answered")
    store.save(enriched)
    store.save(enriched)
    return store.read()


_SAME_IDENTITY = " AND ".join(
    f"fresh.{name} IS NOT DISTINCT FROM kept.{name}" for name in IDENTITY_COLUMNS
)

DATASET_DELTA_APPEND_SQL = f"""
WITH {MERGED_CTES},
unsaved AS (
    SELECT * FROM (SELECT {NULLIFY_EMPTY_VENUES_SQL} FROM merged WHERE type IN {TYPE_LIST}) AS fresh
    ANTI JOIN (SELECT {NULLIFY_EMPTY_VENUES_SQL} FROM stored_instruments) AS kept
    ON {_SAME_IDENTITY})
{dataset_after_append_sql("unsaved")}
"""


def table_delta_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save enriched instruments to a store with three existing tables, skipping stored symbols."""
    store = create_working_tables(spark, data_dir, _FUND_AND_SHARE_TYPES)
    store.save(_read_enriched_rows(spark, data_dir))
    return store.read()


TABLE_DELTA_APPEND_SQL = f"""
WITH {MERGED_CTES},
held AS (SELECT * FROM stored_instruments WHERE type IN {_FUND_AND_SHARE_TYPES})
SELECT * FROM held
UNION ALL BY NAME
SELECT * FROM merged ANTI JOIN held USING (type, symbol) WHERE type IN {TYPE_LIST}
"""


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the partitioned directory as CSV, split by asset type, and read the files back."""
    return _export_and_read(create_working_dataset(spark, data_dir), "csv")


EXPORT_CSV_SQL = (
    f"SELECT {_EMPTY_AS_NULL} FROM stored_instruments WHERE type IN {TYPE_LIST}"
)


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the partitioned directory as JSON rows, split by asset type, and read them back."""
    return _export_and_read(create_working_dataset(spark, data_dir), "json")


EXPORT_JSON_SQL = f"SELECT {NULLIFY_EMPTY_VENUES_SQL} FROM stored_instruments WHERE type IN {TYPE_LIST}"


def export_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ETFs, mutual funds and futures from table storage that has no futures table."""
    store = create_working_tables(spark, data_dir, _FUND_AND_SHARE_TYPES)
    return _export_and_read(store, "csv", "etf,mutualfund,future")


EXPORT_FROM_TABLES_SQL = f"""
SELECT {_EMPTY_AS_NULL} FROM stored_instruments WHERE type IN ('etf', 'mutualfund')
"""


def scan_type_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read equities from the directory, using partition pruning to skip other asset types."""
    return create_working_dataset(spark, data_dir).read(["equity"])


SCAN_TYPE_PARTITION_SQL = (
    f"SELECT {NULLIFY_EMPTY_VENUES_SQL} FROM stored_instruments WHERE type = 'equity'"
)


def dataset_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a directory that was written in three appends, dropping duplicate rows."""
    store = ParquetStore(spark, generate_folder_path(spark, "directory"))
    for batch in split_into_batches(
        read_stored(spark, data_dir), 3, F.unix_date("added")
    ):
        store.append(batch)
    store.compact(generate_folder_path(spark, "compacted"))
    return store.read()


DATASET_COMPACTION_SQL = (
    f"SELECT DISTINCT {NULLIFY_EMPTY_VENUES_SQL} FROM stored_instruments"
)


def directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest quotes into a table of current listings."""
    listings = ListingsTable(spark, generate_folder_path(spark, "listings"))
    listings.initialize(read_stored(spark, data_dir))
    listings.merge_quotes(read_table(spark, data_dir, "market_quotes"), RUN_DATE)
    return listings.read()


DIRECTORY_UPSERT_SQL = f"""
WITH t AS (
    SELECT * FROM (SELECT * REPLACE (nullif(exchange, '') AS exchange) FROM stored_instruments)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY type, symbol, exchange
        ORDER BY added DESC, currency, market, exchange_name, exchange_data_delay)),
s AS (
    SELECT * FROM (
        SELECT * REPLACE (nullif(exchange, '') AS exchange), lower(quote_type) AS type
        FROM market_quotes WHERE symbol IS NOT NULL AND quote_type IS NOT NULL)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY type, symbol, exchange ORDER BY fetched_at DESC, pos DESC))
SELECT coalesce(s.type, t.type) AS type,
       coalesce(s.symbol, t.symbol) AS symbol,
       coalesce(s.exchange, t.exchange) AS exchange,
       coalesce(s.currency, t.currency) AS currency,
       coalesce(s.market, t.market) AS market,
       coalesce(s.full_exchange_name, t.exchange_name) AS exchange_name,
       coalesce(s.exchange_data_delayed_by, t.exchange_data_delay) AS exchange_data_delay,
       coalesce(t.added, {ADDED_DATE_SQL}) AS added,
       CASE WHEN t.symbol IS NULL THEN 'inserted'
            WHEN coalesce(s.currency, t.currency) IS DISTINCT FROM t.currency
              OR coalesce(s.market, t.market) IS DISTINCT FROM t.market
              OR coalesce(s.full_exchange_name, t.exchange_name) IS DISTINCT FROM t.exchange_name
              OR coalesce(s.exchange_data_delayed_by, t.exchange_data_delay)
                 IS DISTINCT FROM t.exchange_data_delay
            THEN 'updated' ELSE 'kept' END AS action
FROM t FULL JOIN s
ON t.type = s.type AND t.symbol = s.symbol AND t.exchange IS NOT DISTINCT FROM s.exchange
"""
