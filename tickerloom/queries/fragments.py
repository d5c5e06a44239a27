"""DuckDB SQL fragments shared by the reference queries."""

from tickerloom.queries.common import RUN_DATE
from tickerloom.schemas import ASSET_TYPES, DIRECTORY_COLUMNS, PROFILE_COLUMNS

TYPE_LIST = str(list(ASSET_TYPES))
ALL_COLUMNS = ", ".join(DIRECTORY_COLUMNS)
ADDED_DATE_SQL = f"DATE '{RUN_DATE}'"
NULLIFY_EMPTY_VENUES_SQL = (
    "* REPLACE (nullif(market, '') AS market, nullif(exchange, '') AS exchange)"
)


def ascii_lower_sql(expr: str) -> str:
    """Return SQL that lowercases ASCII letters only."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def utc_date_sql(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"CAST(make_timestamp(epoch_us({timestamp_expr})) AS DATE)"


def _first_attempt_rows_sql(table: str) -> str:
    return f"""(
        SELECT * FROM {table} WHERE symbol IS NOT NULL
        QUALIFY attempt = min(attempt) OVER (PARTITION BY symbol) AND attempt <= 4)"""


def descriptions_cte(table: str = "quote_types") -> str:
    """Return the ``descriptions`` CTE of cleaned instrument descriptions."""
    return f"""descriptions AS (
    SELECT symbol, exchange, lower(quote_type) AS type, short_name, long_name,
           time_zone_full_name AS timezone, underlying_symbol, gmt_off_set_milliseconds,
           CASE WHEN first_trade_date_epoch_utc BETWEEN -62135596800 AND 253402300799
                THEN make_timestamptz(first_trade_date_epoch_utc * 1000000) END AS first_trade_date
    FROM {_first_attempt_rows_sql(table)})"""


def quotes_cte(table: str = "market_quotes") -> str:
    """Return the ``quotes`` CTE of cleaned quotes."""
    return f"""quotes AS (
    SELECT currency, exchange, market, exchange_data_delayed_by AS exchange_data_delay,
           full_exchange_name AS exchange_name, symbol, lower(quote_type) AS type
    FROM {_first_attempt_rows_sql(table)})"""


def profiles_cte(table: str = "company_profiles") -> str:
    """Return the ``profiles`` CTE of cleaned company profiles."""
    return f"""profiles AS (
    SELECT * REPLACE (try_cast(trunc(full_time_employees) AS BIGINT) AS full_time_employees)
    FROM (SELECT symbol, {", ".join(PROFILE_COLUMNS)} FROM {_first_attempt_rows_sql(table)}))"""


def candidates_cte(
    hits_table: str = "search_hits", checks_table: str = "symbol_checks"
) -> str:
    """Return the ``candidates`` CTE of new, valid (type, symbol) pairs in ``hits_table``."""
    return f"""candidates AS (
    SELECT search_type AS type, symbol FROM {hits_table}
    WHERE search_type IN {TYPE_LIST} AND symbol IN (SELECT symbol FROM {checks_table} WHERE valid)
    EXCEPT SELECT type, symbol FROM stored_instruments)"""


MERGE_CTE = f"""paired AS (
    SELECT * FROM (SELECT DISTINCT * FROM descriptions)
    FULL JOIN (SELECT DISTINCT * FROM quotes) USING (symbol, exchange, type)),
merged AS (
    SELECT DISTINCT {ALL_COLUMNS} FROM (
        SELECT *, {ADDED_DATE_SQL} AS added
        FROM paired LEFT JOIN (SELECT DISTINCT * FROM profiles) USING (symbol)))"""

MERGED_CTES = f"{descriptions_cte()},\n{quotes_cte()},\n{profiles_cte()},\n{MERGE_CTE}"

NEW_ROWS_SQL = "merged SEMI JOIN candidates USING (type, symbol)"


def dataset_after_append_sql(new_rows: str) -> str:
    """Return SQL for the partitioned dataset of stored instruments with ``new_rows`` appended."""
    return f"""SELECT {NULLIFY_EMPTY_VENUES_SQL} FROM stored_instruments
UNION ALL BY NAME
SELECT DISTINCT {NULLIFY_EMPTY_VENUES_SQL} FROM {new_rows}"""
