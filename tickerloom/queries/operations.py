"""Crawl monitoring queries over search requests, search hits and the run log."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.summaries import DailySymbolSketches, StoredSymbolFilter
from tickerloom.plans import crawl, requests, run_log
from tickerloom.plans.discovery import found_symbols
from tickerloom.queries.common import read_search_hits, read_stored
from tickerloom.queries.fragments import descriptions_cte, quotes_cte, utc_date_sql
from tickerloom.sources.tables import Feeds, read_table
from tickerloom.workspace import generate_folder_path

_STAGES_CTES = f"""{descriptions_cte()}, {quotes_cte()},
answers AS (SELECT type, symbol FROM descriptions UNION SELECT type, symbol FROM quotes),
stages AS (
    SELECT *,
        NOT EXISTS (SELECT 1 FROM stored_instruments AS s
                    WHERE s.type = h.search_type AND s.symbol = h.symbol) AS is_new,
        EXISTS (SELECT 1 FROM symbol_checks AS c WHERE c.symbol = h.symbol) AS is_checked,
        EXISTS (SELECT 1 FROM symbol_checks AS c WHERE c.symbol = h.symbol AND valid) AS is_valid,
        EXISTS (SELECT 1 FROM answers AS a WHERE a.symbol = h.symbol) AS is_answered,
        EXISTS (SELECT 1 FROM answers AS a
                WHERE a.symbol = h.symbol AND a.type = h.search_type) AS is_kept
    FROM search_hits AS h)"""

_RUN_RECORDS_CTE = """records AS (
    SELECT *, max(log_id) FILTER (query_length IS NOT NULL)
              OVER (PARTITION BY process_id ORDER BY log_id) AS run_log_id
    FROM (SELECT DISTINCT log_id, process_id, logged_at, level, extra.* FROM run_log)
    QUALIFY run_log_id IS NOT NULL)"""


def keywords_unanswered(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's searches with no successful response, so only those are retried."""
    return requests.unanswered_searches(read_table(spark, data_dir, "search_requests"))


KEYWORDS_UNANSWERED_SQL = """
SELECT run_id, search_type, query, count(*) OVER one_search AS tries, batch,
       status AS last_status, sent_at AS last_sent_at
FROM search_requests
WINDOW one_search AS (PARTITION BY run_id, search_type, query)
QUALIFY count(*) FILTER (status = 200) OVER one_search = 0
    AND row_number() OVER (one_search ORDER BY sent_at DESC, request_id DESC) = 1
"""


def request_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate search latency quantiles per type and keyword length."""
    return requests.latency_quantiles(read_table(spark, data_dir, "search_requests"))


def run_duration_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a run's search duration per type and query length at a concurrency of 10."""
    return requests.estimate_durations(
        read_table(spark, data_dir, "search_requests"), concurrency=10
    )


RUN_DURATION_ESTIMATE_SQL = """
WITH costs AS (
    SELECT search_type, avg(elapsed_ms) AS mean_ms,
           count(*) / nullif(count(*) FILTER (status = 200), 0) AS tries_per_answer
    FROM search_requests GROUP BY search_type),
sized AS (
    SELECT *, unnest([1, 2, 3, 4]) AS query_length,
           unnest([38, 1482, 56354, 2141490])::BIGINT AS keywords
    FROM costs)
SELECT search_type, query_length, keywords, tries_per_answer,
       keywords * tries_per_answer * mean_ms / 1000 / 10 AS seconds
FROM sized
"""


def request_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of failed requests in each run, for tuning concurrency and backoff."""
    return requests.failure_bursts(read_table(spark, data_dir, "search_requests"))


REQUEST_FAILURE_BURSTS_SQL = """
WITH gaps AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at))
              OVER (PARTITION BY run_id ORDER BY sent_at, request_id) AS gap
    FROM search_requests WHERE status IS DISTINCT FROM 200),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60000000)
              OVER (PARTITION BY run_id ORDER BY sent_at, request_id) AS burst
    FROM gaps)
SELECT run_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS failures,
       count(*) FILTER (status = 429) AS throttled, count(*) FILTER (status IS NULL) AS timed_out
FROM numbered GROUP BY run_id, burst HAVING failures >= 3
"""


def discovery_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count symbols per type at each funnel stage, from search hit to saved instrument."""
    return crawl.build_crawl_funnel(
        Feeds.read(spark, data_dir), read_stored(spark, data_dir)
    )


DISCOVERY_FUNNEL_SQL = f"""
WITH {_STAGES_CTES}
SELECT search_type, count(DISTINCT pos) AS hits, count(DISTINCT symbol) AS symbols,
       count(DISTINCT symbol) FILTER (is_new) AS new_symbols,
       count(DISTINCT symbol) FILTER (is_new AND is_valid) AS valid_symbols,
       count(DISTINCT symbol) FILTER (is_new AND is_valid AND is_answered) AS answered_symbols,
       count(DISTINCT symbol) FILTER (is_new AND is_valid AND is_kept) AS kept_symbols
FROM stages GROUP BY ALL
"""


def futile_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a skip list of symbols that were fetched in multiple runs but never saved."""
    return crawl.build_skip_list(
        Feeds.read(spark, data_dir), read_stored(spark, data_dir)
    )


FUTILE_SYMBOLS_SQL = f"""
WITH {_STAGES_CTES}
SELECT search_type, symbol, count(DISTINCT run_id) AS runs,
       CASE WHEN NOT is_checked THEN 'unchecked' WHEN NOT is_valid THEN 'invalid'
            WHEN NOT is_answered THEN 'unanswered' ELSE 'other_type' END AS reason,
       max(fetched_at) AS last_hit
FROM stages WHERE symbol IS NOT NULL AND is_new AND NOT (is_valid AND is_kept)
GROUP BY ALL HAVING runs >= 2
"""


def type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate searched and returned asset types to show what the type filter drops."""
    quote_types = read_table(spark, data_dir, "quote_types")
    return crawl.crosstab_asset_types(read_search_hits(spark, data_dir), quote_types)


TYPE_MISMATCHES_SQL = """
WITH latest AS (
    SELECT symbol, lower(quote_type) AS answered_type FROM quote_types
    QUALIFY 1 = row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, pos DESC))
SELECT search_type, answered_type, count(DISTINCT symbol) AS symbols,
       symbols / sum(symbols) OVER (PARTITION BY search_type) AS share
FROM search_hits JOIN latest USING (symbol) GROUP BY search_type, answered_type
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of search hits, for choosing an incremental run's watermark delay."""
    return crawl.arrival_lags(read_search_hits(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
WITH lags AS (
    SELECT {utc_date_sql("fetched_at")} AS day,
           greatest(0, epoch_us(max(fetched_at) OVER earlier) - epoch_us(fetched_at)) // 1000000
           AS seconds
    FROM (SELECT DISTINCT pos, fetched_at FROM search_hits)
    WINDOW earlier AS (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT day, count(*) AS hits, count(*) FILTER (seconds > 60) AS over_minute,
       count(*) FILTER (seconds > 3600) AS over_hour, count(*) FILTER (seconds > 86400) AS over_day,
       max(seconds) AS max_lag_seconds
FROM lags GROUP BY ALL
"""


def frequent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promoted symbols: heavy hitters that account for at least 0.25% of all hits."""
    return crawl.find_heavy_hitters(read_search_hits(spark, data_dir), min_share=0.0025)


FREQUENT_SYMBOLS_SQL = """
SELECT symbol, count(*) AS hits, (SELECT count(symbol) FROM search_hits) AS total_hits
FROM search_hits WHERE symbol IS NOT NULL
GROUP BY symbol HAVING 400 * count(*) >= (SELECT count(symbol) FROM search_hits)
"""


def approx_symbol_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct symbol counts from saved daily sketches."""
    sketches = DailySymbolSketches(spark, generate_folder_path(spark, "reach"))
    sketches.record(read_search_hits(spark, data_dir))
    return sketches.reach()


def approx_new_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify definitely new hits using a published Bloom filter instead of a directory lookup."""
    bloom_filter = StoredSymbolFilter(
        spark, generate_folder_path(spark, "stored-filter")
    )
    bloom_filter.publish(read_stored(spark, data_dir))
    return bloom_filter.screen(
        found_symbols(read_search_hits(spark, data_dir), types=None)
    )


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run from the log: duration, batches, new rows and outcome."""
    return run_log.summarize_runs(read_table(spark, data_dir, "run_log"))


RUN_LOG_SUMMARY_SQL = f"""
WITH {_RUN_RECORDS_CTE}
SELECT run_log_id, process_id, arg_min(logged_at, log_id) AS started_at, max(logged_at) AS ended_at,
       arg_min(query_length, log_id) AS query_length, count(new_data) AS batches,
       count(*) FILTER (new_data = -1) AS idle_batches,
       coalesce(sum(lookup_queries) FILTER (new_data IS NOT NULL), 0)::BIGINT AS lookup_queries,
       coalesce(sum(new_data) FILTER (new_data > 0), 0)::BIGINT AS new_rows,
       count(*) FILTER (level = 'ERROR') AS errors,
       bool_or(level = 'SUCCESS' AND batch IS NULL) AS finished
FROM records GROUP BY run_log_id, process_id
"""


def run_restart_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the remaining batches of each interrupted run, based on the log."""
    return run_log.remaining_batches(read_table(spark, data_dir, "run_log"))


RUN_RESTART_PLAN_SQL = f"""
WITH {_RUN_RECORDS_CTE},
stopped AS (
    SELECT run_log_id, unnest(types) AS type,
           ceil([38, 1482, 56354, 2141490][query_length] / batch_size)::INTEGER AS batches
    FROM records
    WHERE query_length BETWEEN 1 AND 4 AND batch_size >= 1 AND run_log_id NOT IN (
        SELECT run_log_id FROM records WHERE level = 'SUCCESS' AND batch IS NULL)),
remaining AS (
    SELECT run_log_id, type, unnest(generate_series(1, batches))::INTEGER AS batch
    FROM stopped WHERE type IS NOT NULL
    EXCEPT SELECT run_log_id, type, batch FROM records WHERE new_data IS NOT NULL)
SELECT *, EXISTS (SELECT 1 FROM records AS r WHERE r.run_log_id = p.run_log_id
                  AND r.type = p.type AND r.batch = p.batch) AS begun
FROM remaining AS p
"""
