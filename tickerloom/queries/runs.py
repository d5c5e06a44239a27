"""End-to-end pipeline runs, from search hits to an updated directory."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.functions.conversions import to_utc_date
from tickerloom.jobs.metrics import MetricsLog
from tickerloom.jobs.refresh import (
    backfill,
    download,
    download_watchlist_instruments,
    open_store,
    run_refresh,
)
from tickerloom.jobs.resume import RunCheckpoint, resumable_refresh, save_pending_types
from tickerloom.jobs.schedule import run_schedule
from tickerloom.logs import read_run_log
from tickerloom.plans.crawl import batch_metrics
from tickerloom.plans.run_log import summarize_types
from tickerloom.queries.common import (
    RUN_DATE,
    read_stored,
    create_working_dataset,
    create_working_tables,
)
from tickerloom.queries.fragments import (
    MERGED_CTES,
    NEW_ROWS_SQL,
    NULLIFY_EMPTY_VENUES_SQL,
    TYPE_LIST,
    candidates_cte,
    dataset_after_append_sql,
    utc_date_sql,
)
from tickerloom.schemas import ASSET_TYPES
from tickerloom.sources.tables import Feeds, read_table
from tickerloom.workspace import generate_folder_path


def directory_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the new valid instruments of all types and append them to the partitioned directory."""
    store = create_working_dataset(spark, data_dir)
    run_refresh(spark, data_dir, store.root, ASSET_TYPES, RUN_DATE)
    return store.read()


DIRECTORY_REFRESH_SQL = (
    f"WITH {MERGED_CTES}, {candidates_cte()}\n{dataset_after_append_sql(NEW_ROWS_SQL)}"
)


def directory_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the directory from every valid instrument found."""
    storage_path = generate_folder_path(spark, "directory")
    run_refresh(spark, data_dir, storage_path, ASSET_TYPES, RUN_DATE)
    return open_store(spark, storage_path).read()


DIRECTORY_FIRST_LOAD_SQL = f"""
WITH {MERGED_CTES},
candidates AS (
    SELECT search_type AS type, symbol FROM search_hits
    WHERE search_type IN {TYPE_LIST} AND symbol IN (SELECT symbol FROM symbol_checks WHERE valid))
SELECT DISTINCT {NULLIFY_EMPTY_VENUES_SQL} FROM {NEW_ROWS_SQL}
"""


def directory_refresh_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh with a settings file selecting equities, ETFs and keywords up to two characters."""
    store = create_working_dataset(spark, data_dir)
    settings_file = files.join(generate_folder_path(spark, "settings"), "settings.toml")
    files.create_text(
        spark, settings_file, '[run]\ntypes = "equity,etf"\nquery_length = 2\n'
    )
    run_refresh(
        spark, data_dir, store.root, run_date=RUN_DATE, settings_file=settings_file
    )
    return store.read()


DIRECTORY_REFRESH_SELECTED_SQL = f"""
WITH {MERGED_CTES},
selected AS (
    SELECT * FROM search_hits
    WHERE search_type IN ('equity', 'etf') AND regexp_full_match(query, '[a-z0-9.-]{{1,2}}')),
{candidates_cte("selected")}
{dataset_after_append_sql(NEW_ROWS_SQL)}
"""


def directory_refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a directory stored as one table per asset type."""
    store = create_working_tables(spark, data_dir)
    storage_options = {"storage_type": "tables", "database": store.database}
    run_refresh(spark, data_dir, store.root, ASSET_TYPES, RUN_DATE, **storage_options)
    return store.read()


DIRECTORY_REFRESH_TABLES_SQL = f"""
WITH {MERGED_CTES}, {candidates_cte()}
SELECT * FROM stored_instruments WHERE type IN {TYPE_LIST}
UNION ALL BY NAME
SELECT * FROM {NEW_ROWS_SQL}
"""


def directory_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run after ETFs are saved but before they are checkpointed, then resume it."""
    feeds = Feeds.read(spark, data_dir)
    store = create_working_dataset(spark, data_dir)
    checkpoint_root = generate_folder_path(spark, "ledger")
    for saved_type, _ in save_pending_types(
        feeds, store, RunCheckpoint(spark, checkpoint_root, RUN_DATE)
    ):
        if saved_type == "etf":
            break

    reopened_store = open_store(spark, store.root)
    resumable_refresh(
        feeds, reopened_store, RunCheckpoint(spark, checkpoint_root, RUN_DATE)
    )
    return reopened_store.read()


DIRECTORY_REFRESH_RESUME_SQL = DIRECTORY_REFRESH_SQL


def scheduled_runs_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all scheduled runs, using each instrument's first-seen date as its added date."""
    store = create_working_dataset(spark, data_dir)
    backfill(Feeds.read(spark, data_dir), store)
    return store.read()


SCHEDULED_RUNS_BACKFILL_SQL = f"""
WITH {MERGED_CTES}, {candidates_cte()},
first_found AS (
    SELECT search_type AS type, symbol, {utc_date_sql("min(fetched_at)")} AS added
    FROM search_hits GROUP BY search_type, symbol),
dated AS (
    SELECT * FROM (SELECT * EXCLUDE (added) FROM {NEW_ROWS_SQL}) JOIN first_found USING (type, symbol))
{dataset_after_append_sql("dated")}
"""


_WEEKLY_SETTINGS = """
[run]
query_length = 2
batch_size = 1000
max_retries = 5

[schedule]
days = ["monday", "tuesday", "wednesday", "thursday", "friday", "sunday"]
query_length = { sunday = 3 }
"""


def scheduled_runs_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a weekly schedule with a longer query length on Sundays and summarize its log."""
    schedule_dir = generate_folder_path(spark, "schedule")
    settings_file = files.join(schedule_dir, "settings.toml")
    log_path = files.join(schedule_dir, "log")
    log_section = f"[log]\npath = {json.dumps(log_path, ensure_ascii=False)}\n"
    files.create_text(spark, settings_file, _WEEKLY_SETTINGS + log_section)
    hits = read_table(spark, data_dir, "search_hits")
    days = hits.agg(F.collect_set(to_utc_date("fetched_at"))).first()[0]
    store = create_working_dataset(spark, data_dir)
    run_schedule(spark, data_dir, days, settings_file, storage_path=store.root)
    return summarize_types(read_run_log(spark, log_path))


SCHEDULED_RUNS_LOGGED_SQL = f"""
WITH {MERGED_CTES}, {candidates_cte()},
scheduled AS (
    SELECT *, {utc_date_sql("fetched_at")} AS run_day, IF(isodow(run_day) = 7, 3, 2) AS query_length
    FROM search_hits WHERE isodow(run_day) != 6),
first_found AS (
    SELECT search_type AS type, symbol, min(run_day) AS run_day
    FROM scheduled WHERE length(query) <= query_length GROUP BY ALL),
saved AS (
    SELECT run_day, type, count(*) AS n FROM (SELECT DISTINCT {NULLIFY_EMPTY_VENUES_SQL} FROM {NEW_ROWS_SQL})
    JOIN first_found USING (type, symbol) GROUP BY ALL)
SELECT run_day, type, query_length, IF(query_length = 3, 57, 2)::BIGINT AS batches,
       coalesce(n, 0) AS new_rows, true AS finished
FROM (SELECT DISTINCT run_day, query_length, unnest({TYPE_LIST}) AS type FROM scheduled)
LEFT JOIN saved USING (run_day, type)
"""


def download_one_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new equities, enriched and sorted by symbol, without saving them."""
    stored = read_stored(spark, data_dir)
    return download(Feeds.read(spark, data_dir), stored, "equity", run_date=RUN_DATE)


DOWNLOAD_ONE_TYPE_SQL = f"""
WITH {MERGED_CTES}, {candidates_cte()}
SELECT * FROM {NEW_ROWS_SQL} WHERE type = 'equity'
"""


def download_listed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich watchlist symbols missing from the directory, without a keyword search."""
    watchlists = read_table(spark, data_dir, "watchlists")
    stored = read_stored(spark, data_dir)
    return download_watchlist_instruments(
        Feeds.read(spark, data_dir), stored, watchlists, RUN_DATE
    )


DOWNLOAD_LISTED_SYMBOLS_SQL = f"""
WITH {MERGED_CTES},
listed AS (
    SELECT unnest(coalesce(string_split(nullif(types, ''), ','), {TYPE_LIST})) AS type, symbol
    FROM (SELECT types, unnest(symbols) AS symbol FROM watchlists)),
candidates AS (
    SELECT type, symbol FROM listed WHERE symbol IN (SELECT symbol FROM symbol_checks WHERE valid)
    EXCEPT SELECT type, symbol FROM stored_instruments)
SELECT * FROM {NEW_ROWS_SQL}
"""


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the number of queries and new rows per run, type and keyword batch."""
    requests = read_table(spark, data_dir, "search_requests")
    metrics = MetricsLog(spark, generate_folder_path(spark, "metrics"))
    metrics.append(
        batch_metrics(
            requests, Feeds.read(spark, data_dir), read_stored(spark, data_dir)
        )
    )
    return metrics.read()


RUN_METRICS_SQL = f"""
WITH {MERGED_CTES}, {candidates_cte()},
sightings AS (
    SELECT *, row_number() OVER (PARTITION BY type, symbol ORDER BY run_id, batch) AS turn
    FROM (SELECT DISTINCT run_id, search_type AS type, batch, symbol FROM search_hits)
    SEMI JOIN candidates USING (type, symbol)),
row_counts AS (SELECT type, symbol, count(*) AS n FROM merged GROUP BY ALL),
fetched AS (
    SELECT run_id, type, batch, sum(coalesce(n, 0)) AS n
    FROM sightings LEFT JOIN row_counts USING (type, symbol)
    WHERE turn = 1 OR row_counts.n IS NULL GROUP BY ALL),
asked AS (
    SELECT run_id, search_type AS type, batch, count(DISTINCT query) AS lookup_queries
    FROM search_requests GROUP BY ALL)
SELECT run_id, type, batch, lookup_queries, coalesce(n, -1)::BIGINT AS new_data
FROM asked LEFT JOIN fetched USING (run_id, type, batch)
"""
