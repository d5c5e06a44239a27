"""Plan keyword searches and measure their yield and coverage."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.models.keyword_forecast import forecast_yield
from tickerloom.plans import coverage, keywords
from tickerloom.queries.common import read_search_hits, read_stored
from tickerloom.queries.fragments import TYPE_LIST, ascii_lower_sql, utc_date_sql
from tickerloom.sources.tables import read_table
from tickerloom.storage.versions import publish_table
from tickerloom.workspace import generate_folder_path


def keyword_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a run's plan: all keywords of up to three characters, shuffled, in batches of 1,000."""
    plan = keywords.batched_keywords(spark, query_length=3, batch_size=1_000, seed=0)
    plan = keywords.with_last_answered(
        plan, read_table(spark, data_dir, "search_requests")
    )
    return publish_table(plan, generate_folder_path(spark, "keyword-plan"))


def keyword_query_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count required, successful and pending requests by type and maximum keyword length."""
    return keywords.request_budget(read_table(spark, data_dir, "search_requests"))


KEYWORD_QUERY_COUNTS_SQL = f"""
WITH sizes (query_length, requests) AS (VALUES (1, 38), (2, 1482), (3, 56354), (4, 2141490)),
budget AS (
    SELECT unnest({TYPE_LIST}) AS type, query_length, requests::BIGINT AS requests FROM sizes)
SELECT type, query_length, requests, count(DISTINCT query) AS answered,
       requests - count(DISTINCT query) AS pending
FROM budget LEFT JOIN search_requests
ON search_type = type AND status = 200 AND length(query) <= query_length
   AND regexp_full_match(query, '[a-z0-9.-]+')
GROUP BY type, query_length, requests
"""


def lookup_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix-match all keywords of up to two characters against the stored directory."""
    return keywords.match_keywords(read_stored(spark, data_dir), query_length=2)


LOOKUP_MATCH_SQL = f"""
WITH texts AS (
    SELECT type, symbol, unnest([symbol, short_name, long_name]) AS text,
           unnest([true, false, false]) AS is_symbol
    FROM stored_instruments WHERE type IN {TYPE_LIST}),
beginnings AS (SELECT *, {ascii_lower_sql("unnest([text[:1], text[:2]])")} AS query FROM texts)
SELECT type, query, symbol, bool_or(is_symbol) AS by_symbol, bool_or(NOT is_symbol) AS by_name
FROM beginnings WHERE regexp_full_match(query, '[a-z0-9.-]+') GROUP BY ALL
"""


def unreachable_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored instruments that no keyword matches, so they can be requested directly."""
    return keywords.unreachable_instruments(
        read_stored(spark, data_dir), read_search_hits(spark, data_dir)
    )


UNREACHABLE_SYMBOLS_SQL = """
SELECT type, symbol,
       EXISTS (SELECT 1 FROM search_hits AS h WHERE search_type = type AND h.symbol = s.symbol)
       AS ever_hit
FROM (
    SELECT type, symbol FROM stored_instruments
    EXCEPT
    SELECT type, symbol FROM stored_instruments
    WHERE regexp_matches(symbol, '^[A-Za-z0-9.-]') OR regexp_matches(short_name, '^[A-Za-z0-9.-]')
       OR regexp_matches(long_name, '^[A-Za-z0-9.-]')) AS s
"""


def adaptive_keyword_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a keyword plan that extends only the prefixes matching more than ten instruments."""
    return keywords.adaptive_keywords(read_stored(spark, data_dir), max_matches=10)


ADAPTIVE_KEYWORD_PLAN_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT DISTINCT type, symbol, {ascii_lower_sql("unnest([symbol, short_name])")} AS text
    FROM stored_instruments WHERE type IN {TYPE_LIST}),
tried (type, query, matches) AS (
    SELECT DISTINCT type, '', 11::BIGINT FROM texts
    UNION ALL
    SELECT texts.type, text[:length(query) + 1], count(DISTINCT symbol)
    FROM tried JOIN texts ON texts.type = tried.type AND starts_with(text, query)
    WHERE matches > 10 AND regexp_full_match(text[length(query) + 1], '[a-z0-9.-]')
    GROUP BY 1, 2)
SELECT type, query, matches, matches > 10 AS is_split FROM tried WHERE query != ''
"""


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols each keyword finds: total, new, and unique to that keyword."""
    return coverage.yield_per_keyword(
        read_search_hits(spark, data_dir), read_stored(spark, data_dir)
    )


KEYWORD_YIELD_SQL = """
WITH judged AS (
    SELECT *, count(DISTINCT query) OVER (PARTITION BY search_type, symbol) AS finders,
           EXISTS (SELECT 1 FROM stored_instruments AS s
                   WHERE s.type = h.search_type AND s.symbol = h.symbol) AS is_stored
    FROM search_hits AS h)
SELECT search_type, query, count(DISTINCT pos) AS hits, count(DISTINCT symbol) AS symbols,
       count(DISTINCT symbol) FILTER (NOT is_stored) AS new_symbols,
       count(DISTINCT symbol) FILTER (finders = 1) AS sole_symbols
FROM judged GROUP BY ALL
"""


def coverage_by_query_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure coverage by keyword length, to check if two characters find almost all symbols."""
    return coverage.coverage_by_length(read_search_hits(spark, data_dir))


COVERAGE_BY_QUERY_LENGTH_SQL = """
WITH lengths AS (
    SELECT search_type, symbol, length(query)::INTEGER AS query_length,
           min(length(query)) OVER (PARTITION BY search_type, symbol) AS shortest
    FROM search_hits WHERE symbol IS NOT NULL),
firsts AS (
    SELECT search_type, query_length,
           count(DISTINCT symbol) FILTER (query_length = shortest) AS first_found
    FROM lengths GROUP BY ALL)
SELECT *, (sum(first_found) OVER (PARTITION BY search_type ORDER BY query_length))::BIGINT AS found,
       found / sum(first_found) OVER (PARTITION BY search_type) AS share
FROM firsts
"""


def unseen_symbols_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many symbols of each type no search has found yet."""
    return coverage.estimate_unseen(read_search_hits(spark, data_dir))


UNSEEN_SYMBOLS_ESTIMATE_SQL = f"""
WITH symbols AS (
    SELECT search_type, symbol, count(DISTINCT {utc_date_sql("fetched_at")}) AS days
    FROM search_hits WHERE symbol IS NOT NULL GROUP BY ALL),
counts AS (
    SELECT search_type, count(*) AS observed, count(*) FILTER (days = 1) AS seen_once,
           count(*) FILTER (days = 2) AS seen_twice
    FROM symbols GROUP BY ALL)
SELECT *, seen_once * (seen_once - 1) / (2 * (seen_twice + 1)) AS unseen,
       observed / (observed + unseen) AS completeness
FROM counts
"""


def keyword_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of keywords per type that covers every known symbol."""
    return coverage.covering_keywords(read_search_hits(spark, data_dir))


def keyword_yield_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unsearched three-character keywords by their predicted number of new symbols."""
    requests = read_table(spark, data_dir, "search_requests")
    return forecast_yield(
        requests,
        read_search_hits(spark, data_dir),
        read_stored(spark, data_dir),
        length=3,
    )
