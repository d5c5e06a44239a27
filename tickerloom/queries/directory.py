"""History, data quality and market reports on the stored instrument directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans import history, markets, quality
from tickerloom.plans.successions import find_successors
from tickerloom.plans.underlyings import root_instruments
from tickerloom.plans.validity import verdict_periods
from tickerloom.plans.watchlists import resolve_watchlists
from tickerloom.queries.common import read_search_hits, read_stored
from tickerloom.queries.fragments import (
    NULLIFY_EMPTY_VENUES_SQL,
    TYPE_LIST,
    ascii_lower_sql,
    utc_date_sql,
)
from tickerloom.schemas import DIRECTORY_COLUMNS, IDENTITY_COLUMNS
from tickerloom.sources.tables import read_table
from tickerloom.storage.versions import publish_table
from tickerloom.workspace import generate_folder_path

# An instrument with no search hits since this cutoff counts as unseen.
SEEN_SINCE = dt.datetime(2025, 3, 17, tzinfo=dt.UTC)

_TRACKED = ", ".join(history.TRACKED_COLUMNS)


def current_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest version of each listing as a table."""
    latest = history.latest_versions(read_stored(spark, data_dir))
    return publish_table(latest, generate_folder_path(spark, "current"))


CURRENT_DIRECTORY_SQL = f"""
SELECT * FROM (SELECT {NULLIFY_EMPTY_VENUES_SQL} FROM stored_instruments)
QUALIFY 1 = row_number() OVER (
    PARTITION BY type, symbol, exchange ORDER BY added DESC, {", ".join(DIRECTORY_COLUMNS)})
"""


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each symbol's SCD Type 2 history, listing the columns changed in each version."""
    return history.version_periods(read_stored(spark, data_dir))


def _name_if_changed_sql(name: str) -> str:
    return (
        f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER by_date THEN '{name}' END"
    )


LISTING_HISTORY_SQL = f"""
WITH daily AS (
    SELECT type, symbol, added, {_TRACKED} FROM stored_instruments
    QUALIFY 1 = row_number() OVER (PARTITION BY type, symbol, added ORDER BY {_TRACKED})),
compared AS (
    SELECT *, CASE WHEN row_number() OVER by_date > 1
        THEN concat_ws(',', {", ".join(map(_name_if_changed_sql, history.TRACKED_COLUMNS))})
        END AS changed
    FROM daily WINDOW by_date AS (PARTITION BY type, symbol ORDER BY added))
SELECT type, symbol, (row_number() OVER in_order)::INTEGER AS version, added AS valid_from,
       lead(added) OVER in_order AS valid_to, {_TRACKED}, changed
FROM compared WHERE changed IS DISTINCT FROM ''
WINDOW in_order AS (PARTITION BY type, symbol ORDER BY added)
"""


def directory_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report directory growth per run, counting new and revised symbols separately."""
    return history.summarize_growth(read_stored(spark, data_dir))


DIRECTORY_GROWTH_SQL = """
WITH dated AS (
    SELECT *, min(added) OVER (PARTITION BY type, symbol) AS first_added FROM stored_instruments),
daily AS (
    SELECT type, added, count(*) AS added_rows,
           count(DISTINCT symbol) FILTER (added = first_added) AS new_symbols,
           count(DISTINCT symbol) FILTER (added > first_added) AS revised_symbols
    FROM dated GROUP BY ALL)
SELECT *, (sum(new_symbols) OVER (PARTITION BY type ORDER BY added))::BIGINT AS total_symbols
FROM daily
"""


def delisting_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely delisted instruments, which the append-only directory never removes."""
    checks = read_table(spark, data_dir, "symbol_checks")
    stored = read_stored(spark, data_dir)
    return history.likely_delisted(
        stored, read_search_hits(spark, data_dir), checks, SEEN_SINCE
    )


DELISTING_CANDIDATES_SQL = f"""
WITH facts AS (
    SELECT DISTINCT type, symbol,
        (SELECT max(fetched_at) FROM search_hits AS h WHERE h.symbol = s.symbol) AS last_hit,
        (SELECT valid FROM symbol_checks AS c WHERE c.symbol = s.symbol AND valid IS NOT NULL
         ORDER BY fetched_at DESC, pos DESC LIMIT 1) AS last_valid
    FROM stored_instruments AS s),
judged AS (SELECT *, last_hit IS NULL OR last_hit < TIMESTAMPTZ '{SEEN_SINCE}' AS unseen FROM facts)
SELECT type, symbol, last_hit, last_valid,
       CASE WHEN NOT unseen THEN 'invalid' WHEN NOT last_valid THEN 'both'
            ELSE 'unseen' END AS reason
FROM judged WHERE unseen OR NOT last_valid
"""


def validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each symbol's validation checks into valid and invalid periods."""
    return verdict_periods(read_table(spark, data_dir, "symbol_checks"))


VALIDITY_PERIODS_SQL = """
WITH flips AS (
    SELECT *, valid IS DISTINCT FROM
              lag(valid) OVER (PARTITION BY symbol ORDER BY fetched_at, pos) AS flipped
    FROM symbol_checks WHERE symbol IS NOT NULL AND valid IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (flipped)
              OVER (PARTITION BY symbol ORDER BY fetched_at, pos) AS period
    FROM flips)
SELECT symbol, period::INTEGER AS period, valid, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY symbol ORDER BY period) AS valid_to,
       count(*) AS checks
FROM numbered GROUP BY symbol, period, valid
"""


def symbol_successions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each symbol that is no longer valid to the successor symbol for the same listing."""
    checks = read_table(spark, data_dir, "sweep_checks")
    return find_successors(checks, read_table(spark, data_dir, "sweep_descriptions"))


SYMBOL_SUCCESSIONS_SQL = f"""
WITH RECURSIVE lives AS (
    SELECT symbol, min(fetched_at) FILTER (valid) AS since,
           max(fetched_at) FILTER (valid) AS last_valid_at,
           NOT last(valid ORDER BY fetched_at, pos) AS ended
    FROM sweep_checks WHERE symbol IS NOT NULL AND valid IS NOT NULL
    GROUP BY symbol HAVING since IS NOT NULL),
described AS (
    SELECT lives.*, nullif(exchange, '') AS exchange, nullif(lower(quote_type), '') AS type,
           first_trade_date_epoch_utc AS traded, nullif(message_board_id, '') AS board,
           nullif({ascii_lower_sql("trim(long_name, ' ')")}, '') AS name
    FROM sweep_descriptions JOIN lives USING (symbol)
    QUALIFY 1 = row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, pos DESC)),
links AS (
    SELECT o.symbol, n.symbol AS successor, n.since AS successor_since
    FROM described AS o JOIN described AS n USING (exchange, type, traded)
    WHERE o.ended AND n.since > o.last_valid_at AND (o.board = n.board OR o.name = n.name)
    QUALIFY 1 = row_number() OVER (PARTITION BY o.symbol ORDER BY n.since, n.symbol)),
chains AS (
    SELECT symbol, successor AS reached, 1 AS depth FROM links
    UNION ALL
    SELECT c.symbol, l.successor, depth + 1 FROM chains AS c JOIN links AS l ON l.symbol = reached)
SELECT symbol, last_valid_at, successor, successor_since, final_symbol
FROM lives LEFT JOIN links USING (symbol)
LEFT JOIN (SELECT symbol, arg_max(reached, depth) AS final_symbol FROM chains GROUP BY symbol)
USING (symbol) WHERE ended
"""


def watchlist_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each watchlist against the directory as of its submission date."""
    return resolve_watchlists(
        read_table(spark, data_dir, "watchlists"), read_stored(spark, data_dir)
    )


WATCHLIST_RESOLUTION_SQL = f"""
WITH entries AS (
    SELECT list_id, generate_subscripts(symbols, 1)::INTEGER AS place, unnest(symbols) AS symbol,
           coalesce(string_split(nullif(types, ''), ','), {TYPE_LIST}) AS wanted,
           {utc_date_sql("submitted_at")} AS day
    FROM watchlists)
SELECT list_id, place, e.symbol, type, exchange, long_name, added
FROM entries AS e LEFT JOIN stored_instruments AS s
ON s.symbol = e.symbol AND list_contains(wanted, type) AND added <= day
QUALIFY 1 = row_number() OVER (
    PARTITION BY list_id, place ORDER BY added DESC, type, exchange, long_name)
"""


def underlying_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each chain of underlying symbols to its root instrument."""
    return root_instruments(read_stored(spark, data_dir))


UNDERLYING_ROOTS_SQL = """
WITH RECURSIVE parents AS (
    SELECT symbol, coalesce(nullif(underlying_symbol, ''), symbol) AS parent FROM stored_instruments
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol ORDER BY added DESC, nullif(underlying_symbol, ''))),
reached (symbol, root, depth, root_stored) AS (
    SELECT DISTINCT parent, parent, 0, parent = symbol FROM parents
    WHERE parent = symbol OR parent NOT IN (SELECT symbol FROM parents)
    UNION ALL
    SELECT child.symbol, root, depth + 1, root_stored
    FROM reached JOIN parents AS child
    ON child.parent = reached.symbol AND child.parent != child.symbol)
SELECT symbol, root, depth, root_stored, root IS NULL AS cyclic
FROM parents LEFT JOIN reached USING (symbol)
"""


def directory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored directory and list the symbols that violate data quality rules."""
    return quality.audit_directory(read_stored(spark, data_dir))


DIRECTORY_AUDIT_SQL = f"""
WITH judged AS (
    SELECT type, symbol,
        type NOT IN {TYPE_LIST} AS unknown_type,
        coalesce(exchange, '') = '' AS no_exchange,
        coalesce(market, '') = '' AS no_market,
        concat(short_name, long_name) = '' AS no_name,
        count(*) OVER (PARTITION BY {", ".join(IDENTITY_COLUMNS)}) > 1 AS repeated_identity,
        count(DISTINCT type) OVER (PARTITION BY symbol) > 1 AS several_types,
        underlying_symbol != '' AND underlying_symbol NOT IN (SELECT symbol FROM stored_instruments)
            AS unknown_underlying
    FROM stored_instruments)
SELECT type, symbol, rule, count(*) AS bad_rows
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (type, symbol)) INTO NAME rule VALUE broken)
WHERE broken GROUP BY ALL
"""


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each directory column by asset type."""
    return quality.measure_completeness(read_stored(spark, data_dir))


def _completeness_sql(name: str) -> str:
    return f"""
SELECT type, '{name}' AS column_name, count(*) AS total_rows,
       count(*) FILTER ({name} IS NULL) AS null_rows,
       count(*) FILTER ({name}::VARCHAR = '') AS empty_rows,
       count(DISTINCT {name}) AS distinct_values,
       count(*) FILTER ({name}::VARCHAR != '') / count(*) AS filled_share
FROM stored_instruments GROUP BY type
"""


COLUMN_COMPLETENESS_SQL = "UNION ALL".join(
    _completeness_sql(name) for name in DIRECTORY_COLUMNS if name != "type"
)


def taxonomy_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the industry and sector keys and labels missing from older responses."""
    taxonomy_cols = [
        name for parent, names in quality.TAXONOMY.items() for name in (parent, *names)
    ]
    backfilled = quality.fill_taxonomy(read_stored(spark, data_dir))
    return backfilled.select(
        "type", "symbol", "exchange", "added", *taxonomy_cols, "filled"
    )


def _fill_value_sql(parent: str, name: str) -> str:
    return f"""CASE WHEN coalesce({name}, '') = '' THEN (
        SELECT o.{name} FROM stored_instruments AS o
        WHERE o.{parent} = s.{parent} AND o.{parent} != '' AND o.{name} != ''
        GROUP BY o.{name} ORDER BY count(*) DESC, o.{name} LIMIT 1) END AS new_{name}"""


TAXONOMY_BACKFILL_SQL = f"""
WITH replacements AS (
    SELECT *, {_fill_value_sql("industry", "industry_disp")},
           {_fill_value_sql("industry", "industry_key")},
           {_fill_value_sql("sector", "sector_disp")},
           {_fill_value_sql("sector", "sector_key")}
    FROM stored_instruments AS s)
SELECT type, symbol, exchange, added,
       industry, coalesce(new_industry_disp, industry_disp) AS industry_disp,
       coalesce(new_industry_key, industry_key) AS industry_key,
       sector, coalesce(new_sector_disp, sector_disp) AS sector_disp,
       coalesce(new_sector_key, sector_key) AS sector_key,
       list_count([new_industry_disp, new_industry_key, new_sector_disp, new_sector_key])::INTEGER
       AS filled
FROM replacements
"""


def profile_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing company profiles for equities from another listing of the same issuer."""
    return quality.find_fallback_profiles(read_stored(spark, data_dir))


PROFILE_BACKFILL_SQL = f"""
WITH listings AS (
    SELECT *, nullif({ascii_lower_sql("trim(long_name, ' ')")}, '') AS firm
    FROM stored_instruments WHERE type = 'equity')
SELECT n.symbol, d.symbol AS donor_symbol, d.sector, d.industry, d.country, d.website
FROM listings AS n LEFT JOIN listings AS d ON d.firm = n.firm AND d.sector != ''
WHERE n.symbol NOT IN (SELECT symbol FROM listings WHERE sector != '')
QUALIFY 1 = row_number() OVER (
    PARTITION BY n.symbol
    ORDER BY d.added DESC, d.symbol, d.sector, d.industry, d.country, d.website)
"""


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count directory rows and symbols by type, market and exchange, with subtotals."""
    return markets.summarize_inventory(read_stored(spark, data_dir))


PARTITION_INVENTORY_SQL = f"""
SELECT (3 - bit_count(grouping(type, market, exchange)))::INTEGER AS depth, type, market, exchange,
       count(*) AS stored_rows, count(DISTINCT symbol) AS symbols,
       min(added) AS first_added, max(added) AS last_added
FROM (SELECT {NULLIFY_EMPTY_VENUES_SQL} FROM stored_instruments) GROUP BY ROLLUP (type, market, exchange)
"""


def exchange_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each exchange with its most frequent name, market, time zone, currency and delay."""
    return markets.describe_exchanges(read_stored(spark, data_dir))


def _most_frequent_value_sql(name: str) -> str:
    return f"""(
    SELECT o.{name} FROM stored_instruments AS o
    WHERE o.exchange = e.exchange AND o.{name}::VARCHAR != ''
    GROUP BY o.{name} ORDER BY count(DISTINCT o.symbol) DESC, o.{name} LIMIT 1) AS {name}"""


EXCHANGE_CATALOG_SQL = f"""
SELECT exchange, symbols, {", ".join(map(_most_frequent_value_sql, markets.EXCHANGE_ATTRIBUTES))}, currencies
FROM (
    SELECT exchange, count(DISTINCT symbol) AS symbols,
           count(DISTINCT nullif(currency, '')) AS currencies
    FROM stored_instruments WHERE exchange != '' GROUP BY exchange) AS e
"""


def venue_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a listing's missing exchange from its symbol suffix, and market from its exchange."""
    return markets.infer_missing_venues(read_stored(spark, data_dir), min_share=0.8)


VENUE_BACKFILL_SQL = f"""
WITH listings AS (
    SELECT DISTINCT type, symbol, exchange, market, regexp_extract(symbol, '[.][^.]*$') AS suffix
    FROM (SELECT {NULLIFY_EMPTY_VENUES_SQL} FROM stored_instruments)),
by_suffix AS (
    SELECT type, suffix, exchange AS usual_exchange FROM listings WHERE exchange IS NOT NULL
    GROUP BY type, suffix, exchange
    QUALIFY count(*) / sum(count(*)) OVER (PARTITION BY type, suffix) >= 0.8),
by_exchange AS (
    SELECT exchange AS proposed_exchange, market AS usual_market FROM listings
    WHERE market IS NOT NULL GROUP BY exchange, market
    QUALIFY count(*) / sum(count(*)) OVER (PARTITION BY exchange) >= 0.8),
gaps AS (
    SELECT *, coalesce(exchange, usual_exchange) AS proposed_exchange
    FROM listings LEFT JOIN by_suffix USING (type, suffix) WHERE exchange IS NULL OR market IS NULL)
SELECT type, symbol, exchange, market, proposed_exchange,
       coalesce(market, usual_market) AS proposed_market
FROM gaps LEFT JOIN by_exchange USING (proposed_exchange)
"""
