"""Explicit schemas for the input tables and the instrument directory.

Schemas are never inferred from files: inference would parse the exchange code ``02`` as a number
and drop any column missing from the sampled file.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ASSET_TYPES = (
    "equity",
    "etf",
    "mutualfund",
    "index",
    "cryptocurrency",
    "currency",
    "future",
)

# Composite key that identifies one version of a listing.
IDENTITY_COLUMNS = (
    "symbol",
    "exchange",
    "type",
    "short_name",
    "long_name",
    "market",
    "underlying_symbol",
)
PARTITION_COLUMNS = ("type", "market", "exchange")
INSTRUMENT_KEY = ("type", "symbol")
LISTING_KEY = ("type", "symbol", "exchange")

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Return a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _profile_fields(headcount_type: DataType) -> dict[str, DataType]:
    return {
        "address1": STRING,
        "address2": STRING,
        "city": STRING,
        "country": STRING,
        "fax": STRING,
        "full_time_employees": headcount_type,
        "industry": STRING,
        "industry_disp": STRING,
        "industry_key": STRING,
        "phone": STRING,
        "sector": STRING,
        "sector_disp": STRING,
        "sector_key": STRING,
        "state": STRING,
        "website": STRING,
        "zip": STRING,
    }


PROFILE_COLUMNS = tuple(_profile_fields(LONG))

SEARCH_REQUESTS = schema_of(
    request_id=LONG,
    run_id=LONG,
    search_type=STRING,
    batch=INT,
    query=STRING,
    sent_at=TIMESTAMP,
    status=INT,
    elapsed_ms=INT,
)

SEARCH_HITS = schema_of(
    pos=LONG,
    request_id=LONG,
    run_id=LONG,
    search_type=STRING,
    batch=INT,
    query=STRING,
    symbol=STRING,
    exchange=STRING,
    short_name=STRING,
    quote_type=STRING,
    regular_market_price=DOUBLE,
    fetched_at=TIMESTAMP,
)

SYMBOL_CHECKS = schema_of(pos=LONG, symbol=STRING, valid=BOOLEAN, fetched_at=TIMESTAMP)

QUOTE_TYPES = schema_of(
    pos=LONG,
    attempt=INT,
    symbol=STRING,
    exchange=STRING,
    quote_type=STRING,
    short_name=STRING,
    long_name=STRING,
    time_zone_full_name=STRING,
    time_zone_short_name=STRING,
    underlying_symbol=STRING,
    gmt_off_set_milliseconds=LONG,
    first_trade_date_epoch_utc=LONG,
    uuid=STRING,
    message_board_id=STRING,
    fetched_at=TIMESTAMP,
)

MARKET_QUOTES = schema_of(
    pos=LONG,
    attempt=INT,
    symbol=STRING,
    exchange=STRING,
    quote_type=STRING,
    currency=STRING,
    market=STRING,
    full_exchange_name=STRING,
    exchange_data_delayed_by=INT,
    two_hundred_day_average_change_percent=DOUBLE,
    fetched_at=TIMESTAMP,
)

COMPANY_PROFILES = schema_of(
    pos=LONG,
    attempt=INT,
    symbol=STRING,
    **_profile_fields(DOUBLE),
    company_officers=ArrayType(schema_of(name=STRING, title=STRING)),
    industry_dips=STRING,
    first_trade_date_epoch_utc=LONG,
    fetched_at=TIMESTAMP,
)

DIRECTORY = schema_of(
    symbol=STRING,
    exchange=STRING,
    first_trade_date=TIMESTAMP,
    gmt_off_set_milliseconds=LONG,
    long_name=STRING,
    short_name=STRING,
    timezone=STRING,
    underlying_symbol=STRING,
    currency=STRING,
    market=STRING,
    exchange_data_delay=INT,
    exchange_name=STRING,
    **_profile_fields(LONG),
    added=DATE,
    type=STRING,
)
DIRECTORY_COLUMNS = tuple(DIRECTORY.names)

# Minimal directory schema that records only which listing versions exist.
IDENTITY_DIRECTORY = StructType(
    [DIRECTORY[name] for name in (*IDENTITY_COLUMNS, "added")]
)

LANDED_LINES = schema_of(
    line_id=LONG, source=STRING, file_name=STRING, landed_at=TIMESTAMP, line=STRING
)

WATCHLISTS = schema_of(
    list_id=LONG, types=STRING, symbols=ArrayType(STRING), submitted_at=TIMESTAMP
)

RUN_LOG = schema_of(
    log_id=LONG,
    process_id=LONG,
    logged_at=TIMESTAMP,
    level=STRING,
    message=STRING,
    extra=schema_of(
        types=ArrayType(STRING),
        query_length=INT,
        batch_size=INT,
        concurrency=INT,
        type=STRING,
        batch=INT,
        lookup_queries=LONG,
        new_data=LONG,
    ),
)

# Schemas of the five response types returned by the quote service.
SOURCES = {
    "search_hits": SEARCH_HITS,
    "symbol_checks": SYMBOL_CHECKS,
    "quote_types": QUOTE_TYPES,
    "market_quotes": MARKET_QUOTES,
    "company_profiles": COMPANY_PROFILES,
}

TABLES = {
    **SOURCES,
    "search_requests": SEARCH_REQUESTS,
    "stored_instruments": DIRECTORY,
    "landed_lines": LANDED_LINES,
    "watchlists": WATCHLISTS,
    "run_log": RUN_LOG,
    "sweep_checks": SYMBOL_CHECKS,
    "sweep_descriptions": QUOTE_TYPES,
}
