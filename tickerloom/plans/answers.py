"""Cleaning of the three enrichment sources: descriptions, quotes and profiles.

Symbols with no response are retried, so a source contains responses from multiple attempts. Only
each symbol's first attempt that returned a response is used, provided it is below the retry
limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.conversions import timestamp_from_epoch, truncate_to_long
from tickerloom.operators.joins import splittable_join
from tickerloom.schemas import PROFILE_COLUMNS
from tickerloom.settings import DEFAULT_MAX_RETRIES

DESCRIPTION_COLUMNS = (
    "symbol",
    "exchange",
    "type",
    "short_name",
    "long_name",
    "timezone",
    "underlying_symbol",
    "gmt_off_set_milliseconds",
    "first_trade_date",
)
QUOTE_COLUMNS = (
    "currency",
    "exchange",
    "market",
    "exchange_data_delay",
    "exchange_name",
    "symbol",
    "type",
)


def as_descriptions(quote_types: DataFrame) -> DataFrame:
    """Add the directory's columns to raw instrument descriptions."""
    return quote_types.withColumns(
        {
            "type": F.lower("quote_type"),
            "timezone": F.col("time_zone_full_name"),
            "first_trade_date": timestamp_from_epoch("first_trade_date_epoch_utc"),
        }
    )


def as_quotes(market_quotes: DataFrame) -> DataFrame:
    """Add the directory's columns to raw quotes."""
    return market_quotes.withColumns(
        {
            "type": F.lower("quote_type"),
            "exchange_name": F.col("full_exchange_name"),
            "exchange_data_delay": F.col("exchange_data_delayed_by"),
        }
    )


def as_profiles(company_profiles: DataFrame) -> DataFrame:
    """Truncate the employee count in raw profiles to a long to match the directory schema."""
    return company_profiles.withColumn(
        "full_time_employees", truncate_to_long("full_time_employees")
    )


def filter_within_retry_limit(
    responses: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES
) -> DataFrame:
    """Keep responses with a non-null symbol and an attempt number below ``max_retries``."""
    return responses.filter(f"symbol IS NOT NULL AND attempt < {max_retries:d}")


def first_attempts(responses: DataFrame) -> DataFrame:
    """Return each symbol with the earliest ``attempt`` that returned a response."""
    return responses.groupBy("symbol").agg(F.min("attempt").alias("attempt"))


def keep_first_attempt(responses: DataFrame) -> DataFrame:
    """Keep all rows from each symbol's earliest attempt, using a skew-tolerant join."""
    return splittable_join(
        responses, first_attempts(responses), ["symbol", "attempt"], "left_semi"
    )


def clean_descriptions(
    quote_types: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES
) -> DataFrame:
    """Return cleaned instrument descriptions: names, type, time zone and first trade date."""
    first_responses = keep_first_attempt(
        filter_within_retry_limit(quote_types, max_retries)
    )
    return as_descriptions(first_responses).selectExpr(*DESCRIPTION_COLUMNS)


def clean_quotes(
    market_quotes: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES
) -> DataFrame:
    """Return cleaned market quotes: venue, currency and data delay."""
    first_responses = keep_first_attempt(
        filter_within_retry_limit(market_quotes, max_retries)
    )
    return as_quotes(first_responses).selectExpr(*QUOTE_COLUMNS)


def clean_profiles(
    profiles: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES
) -> DataFrame:
    """Return cleaned, flat company profiles, excluding officers and extra fields."""
    first_responses = keep_first_attempt(
        filter_within_retry_limit(profiles, max_retries)
    )
    return as_profiles(first_responses).selectExpr("symbol", *PROFILE_COLUMNS)
