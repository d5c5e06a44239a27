"""Queries for individual pipeline steps: discovery, cleaning, merging and retries."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans import answers, discovery, enrichment, previews, retries
from tickerloom.queries.common import RUN_DATE, read_search_hits, read_stored
from tickerloom.queries.directory import CURRENT_DIRECTORY_SQL
from tickerloom.queries.fragments import (
    MERGE_CTE,
    MERGED_CTES,
    NULLIFY_EMPTY_VENUES_SQL,
    TYPE_LIST,
    candidates_cte,
    descriptions_cte,
    profiles_cte,
    quotes_cte,
    utc_date_sql,
)
from tickerloom.schemas import IDENTITY_COLUMNS, INSTRUMENT_KEY, PROFILE_COLUMNS
from tickerloom.sources.tables import RESPONSE_SOURCES, Responses, Feeds, read_table
from tickerloom.storage.versions import publish_table
from tickerloom.workspace import generate_folder_path


def lookup_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate search hits, keeping the first to arrive per listing and search type."""
    return discovery.first_hits(read_search_hits(spark, data_dir)).drop("pos")


LOOKUP_DEDUP_FIRST_SQL = """
SELECT search_type, symbol, exchange, short_name AS name, quote_type AS type FROM search_hits
QUALIFY 1 = row_number() OVER (PARTITION BY search_type, symbol, exchange ORDER BY pos)
"""


def new_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted symbols to validate: those found by search but not in the directory."""
    found = discovery.found_symbols(read_search_hits(spark, data_dir))
    return discovery.exclude_stored(found, read_stored(spark, data_dir)).orderBy(
        *INSTRUMENT_KEY
    )


NEW_SYMBOLS_SQL = f"""
SELECT search_type AS type, symbol FROM search_hits
WHERE search_type IN {TYPE_LIST} AND symbol IS NOT NULL
EXCEPT SELECT type, symbol FROM stored_instruments
"""


def valid_symbol_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each type's new, valid symbols into sorted chunks of 500, one per quote request."""
    candidates = discovery.find_candidates(
        Feeds.read(spark, data_dir), read_stored(spark, data_dir)
    )
    return discovery.assign_request_chunks(candidates)


VALID_SYMBOL_CHUNKS_SQL = f"""
WITH {candidates_cte()}
SELECT type, symbol, row_number() OVER (PARTITION BY type ORDER BY symbol) AS place,
       (place - 1) // 500 + 1 AS chunk
FROM candidates
"""


def quotes_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine quotes from all attempts into one table of trading venues and currencies."""
    return answers.clean_quotes(read_table(spark, data_dir, "market_quotes"))


QUOTES_CLEAN_SQL = f"WITH {quotes_cte()} SELECT * FROM quotes"


def quote_type_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine instrument descriptions from all attempts into one clean table."""
    return answers.clean_descriptions(read_table(spark, data_dir, "quote_types"))


QUOTE_TYPE_CLEAN_SQL = f"WITH {descriptions_cte()} SELECT * FROM descriptions"


def profile_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine company profiles from all attempts into one flat table."""
    return answers.clean_profiles(read_table(spark, data_dir, "company_profiles"))


PROFILE_CLEAN_SQL = f"WITH {profiles_cte()} SELECT * FROM profiles"


def merge_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all responses into directory rows with an added date, including stored symbols."""
    return enrichment.with_added_date(
        enrichment.enrich_all(Responses.read(spark, data_dir)), RUN_DATE
    )


MERGE_ENRICH_SQL = f"WITH {MERGED_CTES} SELECT * FROM merged WHERE type IN {TYPE_LIST}"


def merge_empty_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge responses when the quote source is empty, leaving its columns null."""
    responses = Responses(
        read_table(spark, data_dir, "quote_types"),
        read_table(
            spark,
            generate_folder_path(spark, "no-delivery"),
            "market_quotes",
            missing_ok=True,
        ),
        read_table(spark, data_dir, "company_profiles"),
    )
    return enrichment.with_added_date(enrichment.enrich_all(responses), RUN_DATE)


MERGE_EMPTY_SIDE_SQL = f"""
WITH {descriptions_cte()},
{quotes_cte("(SELECT * FROM market_quotes WHERE false)")},
{profiles_cte()},
{MERGE_CTE}
SELECT * FROM merged WHERE type IN {TYPE_LIST}
"""


def merge_quote_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join descriptions with quotes and give a reason for each unmatched row."""
    return previews.explain_pairing(Responses.read(spark, data_dir))


def _unmatched_reason_sql(row: str, others: str) -> str:
    symbol_match_sql = f"SELECT 1 FROM {others} AS o WHERE o.symbol = {row}.symbol"
    return f"""CASE WHEN NOT EXISTS ({symbol_match_sql}) THEN 'no_answer'
                WHEN NOT EXISTS ({symbol_match_sql} AND o.exchange = {row}.exchange) THEN 'exchange'
                ELSE 'type' END"""


MERGE_QUOTE_PAIR_SQL = f"""
WITH {descriptions_cte()}, {quotes_cte()}
SELECT DISTINCT coalesce(d.symbol, q.symbol) AS symbol,
       coalesce(d.exchange, q.exchange) AS exchange, coalesce(d.type, q.type) AS type,
       short_name, long_name, currency, market,
       CASE WHEN q.symbol IS NULL THEN 'quote_types'
            WHEN d.symbol IS NULL THEN 'market_quotes' ELSE 'both' END AS side,
       CASE WHEN q.symbol IS NULL THEN {_unmatched_reason_sql("d", "quotes")}
            WHEN d.symbol IS NULL THEN {_unmatched_reason_sql("q", "descriptions")} END AS reason
FROM descriptions AS d FULL JOIN quotes AS q
ON d.symbol = q.symbol AND d.exchange = q.exchange AND d.type = q.type
"""


def delta_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the identity keys a save would append, with the change type of each."""
    return previews.preview_save(
        Responses.read(spark, data_dir), read_stored(spark, data_dir)
    )


DELTA_ROWS_SQL = f"""
WITH {descriptions_cte()}, {quotes_cte()},
paired AS (SELECT * FROM descriptions FULL JOIN quotes USING (symbol, exchange, type)),
kept AS (SELECT {NULLIFY_EMPTY_VENUES_SQL} FROM stored_instruments),
fresh AS (
    SELECT {", ".join(IDENTITY_COLUMNS)}
    FROM (SELECT {NULLIFY_EMPTY_VENUES_SQL} FROM paired) WHERE type IN {TYPE_LIST}
    EXCEPT SELECT {", ".join(IDENTITY_COLUMNS)} FROM kept)
SELECT *, CASE
    WHEN symbol NOT IN (SELECT symbol FROM kept) THEN 'new_symbol'
    WHEN NOT EXISTS (SELECT 1 FROM kept AS k WHERE k.symbol = f.symbol AND k.type = f.type)
        THEN 'new_type'
    WHEN NOT EXISTS (SELECT 1 FROM kept AS k WHERE k.symbol = f.symbol AND k.type = f.type
                     AND k.exchange IS NOT DISTINCT FROM f.exchange)
        THEN 'new_exchange'
    ELSE 'changed' END AS kind
FROM fresh AS f
"""


def stale_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stale or missing stored values based on the latest responses; runs never update them."""
    return previews.find_stale_values(
        Responses.read(spark, data_dir), read_stored(spark, data_dir)
    )


def _compare_with_latest_sql(
    source: str, join_keys: str, columns: dict[str, str]
) -> str:
    join_condition = " AND ".join(
        f"a.{key} IS NOT DISTINCT FROM s.{key}" for key in join_keys.split(", ")
    )
    return f"""
    SELECT s.type, s.symbol, s.exchange, unnest({list(columns)}) AS column_name,
           nullif(unnest([{", ".join(f"s.{name}" for name in columns)}]), '') AS stored_value,
           unnest([{", ".join(f"a.{name}" for name in columns.values())}]) AS answered_value,
           fetched_at AS answered_at
    FROM listings AS s JOIN (
        SELECT * FROM {source}
        QUALIFY 1 = row_number() OVER (PARTITION BY {join_keys} ORDER BY fetched_at DESC, pos DESC)) AS a
    ON {join_condition} AND {utc_date_sql("fetched_at")} >= added"""


def _compare_listing_sql(
    table: str, *shared_columns: str, **renamed_columns: str
) -> str:
    source_sql = f"""(SELECT * REPLACE (nullif(exchange, '') AS exchange), lower(quote_type) AS type
        FROM {table})"""
    columns = {name: name for name in shared_columns} | renamed_columns
    return _compare_with_latest_sql(source_sql, "type, symbol, exchange", columns)


_COMPARISONS = (
    _compare_listing_sql(
        "quote_types",
        *("short_name", "long_name", "underlying_symbol"),
        timezone="time_zone_full_name",
    ),
    _compare_listing_sql(
        "market_quotes", "currency", "market", exchange_name="full_exchange_name"
    ),
    _compare_with_latest_sql(
        "company_profiles",
        "symbol",
        {name: name for name in PROFILE_COLUMNS if name != "full_time_employees"},
    ),
)

STALE_ATTRIBUTES_SQL = f"""
WITH listings AS ({CURRENT_DIRECTORY_SQL})
SELECT *, IF(stored_value IS NULL, 'gap', 'changed') AS kind
FROM ({" UNION ALL ".join(_COMPARISONS)})
WHERE answered_value != '' AND answered_value IS DISTINCT FROM stored_value
"""


def _first_attempts_sql(source: str) -> str:
    return f"""
    SELECT '{source}' AS source, symbol, min(attempt) AS first_attempt
    FROM candidates LEFT JOIN {source} USING (symbol) GROUP BY symbol"""


_ASKED_CTES = f"""{candidates_cte()},
asked AS ({" UNION ALL ".join(map(_first_attempts_sql, RESPONSE_SOURCES))})"""


def retry_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each source's symbols still unresolved after the last retry, for the next run."""
    feeds = Feeds.read(spark, data_dir)
    candidates = discovery.find_candidates(feeds, read_stored(spark, data_dir))
    return publish_table(
        retries.unresolved_symbols(feeds, candidates),
        generate_folder_path(spark, "unresolved"),
    )


RETRY_UNRESOLVED_SQL = f"""
WITH {_ASKED_CTES}
SELECT source, symbol, first_attempt AS late_attempt FROM asked
WHERE first_attempt IS NULL OR first_attempt > 4
"""


def retry_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resolved and pending symbols per source and attempt, for tuning the retry limit."""
    feeds = Feeds.read(spark, data_dir)
    candidates = discovery.find_candidates(feeds, read_stored(spark, data_dir))
    return retries.retry_progress(feeds, candidates)


RETRY_ROUNDS_SQL = f"""
WITH {_ASKED_CTES},
steps AS (
    SELECT source, unnest([1, 2, 3, 4]) AS attempt
    FROM (SELECT unnest({list(RESPONSE_SOURCES)}) AS source))
SELECT steps.source, attempt, count(symbol) AS asked,
       count(symbol) FILTER (first_attempt <= attempt) AS resolved,
       count(symbol) FILTER (first_attempt IS NULL OR first_attempt > attempt) AS pending
FROM steps LEFT JOIN asked
ON asked.source = steps.source
   AND (attempt = 1 OR first_attempt IS NULL OR first_attempt >= attempt)
GROUP BY steps.source, attempt
"""
