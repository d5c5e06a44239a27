"""Ingestion, quarantine and schema drift queries for raw response files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.conversions import to_utc_date
from tickerloom.jobs.deliveries import catch_up, ingest_deliveries
from tickerloom.jobs.ingest import ingest, quarantine, read_quarantine
from tickerloom.jobs.refresh import refresh
from tickerloom.queries.common import RUN_DATE, create_working_dataset
from tickerloom.queries.fragments import (
    ALL_COLUMNS,
    MERGE_CTE,
    NEW_ROWS_SQL,
    candidates_cte,
    dataset_after_append_sql,
    descriptions_cte,
    profiles_cte,
    quotes_cte,
    utc_date_sql,
)
from tickerloom.schemas import SOURCES
from tickerloom.sources import landed
from tickerloom.sources.tables import Feeds, read_table
from tickerloom.workspace import generate_folder_path

JUDGED_CTES = rf"""parsed AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{{') THEN line END AS doc
    FROM landed_lines),
judged AS (
    SELECT *, CASE WHEN source NOT IN {tuple(SOURCES)} THEN 'unknown_source'
                   WHEN regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
                   WHEN doc IS NULL THEN 'malformed'
                   WHEN json_type(doc, '$.symbol') IS DISTINCT FROM 'VARCHAR'
                     OR json_extract_string(doc, '$.symbol') = '' THEN 'no_symbol' END AS reason
    FROM parsed)"""

# Compatible JSON types for each scalar type in the source schemas.
_JSON_TYPES = {
    "string": "'VARCHAR'",
    "boolean": "'BOOLEAN'",
    "int": "'BIGINT', 'UBIGINT'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def _typed_cte(source: str) -> str:
    field_types = {
        field.name: field.dataType.simpleString() for field in SOURCES[source]
    }
    columns = ",\n        ".join(
        f"CASE WHEN json_type(doc, '$.{name}') IN ({_JSON_TYPES[data_type]})"
        f" THEN try_cast(json_extract_string(doc, '$.{name}') AS {data_type}) END AS {name}"
        for name, data_type in field_types.items()
        if data_type in _JSON_TYPES
    )
    return f"""landed_{source} AS (
    SELECT source, doc, {utc_date_sql("landed_at")} AS day, {columns}
    FROM judged WHERE source = '{source}' AND reason IS NULL)"""


_TYPED_CTES = ",\n".join([JUDGED_CTES, *map(_typed_cte, SOURCES)])


def _ingest_through_files(spark: SparkSession, data_dir: str) -> Feeds:
    """Write the landed lines as raw files, one folder per source, and ingest those files."""
    raw_dir = generate_folder_path(spark, "raw")
    landed.write_raw_files(read_table(spark, data_dir, "landed_lines"), raw_dir)
    return ingest(
        landed.read_raw_files(spark, raw_dir), generate_folder_path(spark, "typed")
    )


def landed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw response files into five typed tables and return the main fields of every row."""
    feeds = _ingest_through_files(spark, data_dir)
    tables = [
        getattr(feeds, source).withColumn("source", F.lit(source)) for source in SOURCES
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    return combined.selectExpr(
        "source",
        "symbol",
        "attempt",
        "exchange",
        "quote_type",
        "short_name",
        "valid",
        "exchange_data_delayed_by",
        "full_time_employees",
        "array_size(company_officers) AS officers",
    )


LANDED_INGEST_SQL = f"""
WITH {_TYPED_CTES}
SELECT source, symbol, attempt, exchange, quote_type, short_name, valid, exchange_data_delayed_by,
       full_time_employees,
       CASE WHEN source = 'company_profiles' AND json_type(doc, '$.company_officers') = 'ARRAY'
             AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.company_officers[*]'))
            THEN json_array_length(doc, '$.company_officers')::INTEGER END AS officers
FROM ({" UNION ALL BY NAME ".join(f"SELECT * FROM landed_{source}" for source in SOURCES)})
"""


def landed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw lines with their file name and rejection reason, for refetching."""
    quarantine_dir = generate_folder_path(spark, "rejected")
    quarantine(read_table(spark, data_dir, "landed_lines"), quarantine_dir)
    return read_quarantine(spark, quarantine_dir)


LANDED_QUARANTINE_SQL = f"""
WITH {JUDGED_CTES}
SELECT line_id, source, file_name, line, reason FROM judged WHERE reason IS NOT NULL
"""


def landed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's observed fields, their JSON types and first and last seen dates."""
    return landed.field_inventory(read_table(spark, data_dir, "landed_lines"))


LANDED_SCHEMA_DRIFT_SQL = f"""
WITH {JUDGED_CTES},
entries AS (
    SELECT line_id, source, {utc_date_sql("landed_at")} AS day, unnest(json_keys(doc)) AS field,
           unnest(json_type(doc, '$.*')) AS json_type
    FROM parsed),
kinds AS (
    SELECT *, CASE WHEN json_type = 'VARCHAR' THEN 'string'
                   WHEN json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(json_type) END AS kind
    FROM entries)
SELECT source, field, count(DISTINCT line_id) AS lines,
       string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds,
       min(day) AS first_day, max(day) AS last_day,
       CASE source
            {" ".join(f"WHEN '{name}' THEN field IN {SOURCES[name].names}" for name in SOURCES)}
            ELSE false END AS declared
FROM kinds GROUP BY source, field
"""


def directory_refresh_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from raw response files: parse, quarantine bad lines, discover, enrich and append."""
    store = create_working_dataset(spark, data_dir)
    refresh(_ingest_through_files(spark, data_dir), store, run_date=RUN_DATE)
    return store.read()


DIRECTORY_REFRESH_FROM_FILES_SQL = f"""
WITH {_TYPED_CTES},
{descriptions_cte("landed_quote_types")},
{quotes_cte("landed_market_quotes")},
{profiles_cte("landed_company_profiles")},
{MERGE_CTE},
{candidates_cte("landed_search_hits", "landed_symbol_checks")}
{dataset_after_append_sql(NEW_ROWS_SQL)}
"""


def daily_delivery_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load daily raw deliveries into the directory, dating each row by its run.

    The job runs twice: once to backfill all days except the last, then once for the last day.
    """
    lines = read_table(spark, data_dir, "landed_lines")
    raw_dir = generate_folder_path(spark, "raw")
    typed_dir = generate_folder_path(spark, "typed")
    landed.write_raw_files(lines, raw_dir, by_day=True)
    days = sorted(lines.agg(F.collect_set(to_utc_date("landed_at"))).first()[0])
    store = create_working_dataset(spark, data_dir)
    for batch_days in filter(None, (days[:-1], days[-1:])):
        catch_up(ingest_deliveries(spark, raw_dir, batch_days, typed_dir), store)
    return store.read()


def _daily_snapshots_sql(source: str) -> str:
    """Return SQL for a source's cumulative daily snapshots.

    Each symbol is prefixed with the snapshot date so that keys from different days do not collide.
    """
    return f"""(SELECT seen.* REPLACE (days.day || symbol AS symbol)
        FROM landed_{source} AS seen JOIN days ON seen.day <= days.day)"""


DAILY_DELIVERY_RUNS_SQL = f"""
WITH {_TYPED_CTES},
days AS (SELECT DISTINCT {utc_date_sql("landed_at")} AS day FROM landed_lines),
{descriptions_cte(_daily_snapshots_sql("quote_types"))},
{quotes_cte(_daily_snapshots_sql("market_quotes"))},
{profiles_cte(_daily_snapshots_sql("company_profiles"))},
{MERGE_CTE},
{candidates_cte(_daily_snapshots_sql("search_hits"), _daily_snapshots_sql("symbol_checks"))},
daily AS (SELECT * REPLACE (symbol[11:] AS symbol, symbol[:10]::DATE AS added) FROM {NEW_ROWS_SQL}),
earliest AS (
    SELECT {ALL_COLUMNS} FROM daily ANTI JOIN stored_instruments USING (type, symbol)
    QUALIFY added = min(added) OVER (PARTITION BY type, symbol))
{dataset_after_append_sql("earliest")}
"""
