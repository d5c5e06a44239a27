"""Type conversions that return null instead of failing and ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC, in Unix epoch seconds.
FIRST_EPOCH_SECOND = -62_135_596_800
LAST_EPOCH_SECOND = 253_402_300_799


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def timestamp_from_epoch(seconds_col: str) -> Column:
    """Convert Unix epoch seconds to a timestamp; return null outside the years 1 to 9999."""
    in_range = F.col(seconds_col).between(FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND)
    return F.timestamp_seconds(F.when(in_range, F.col(seconds_col)))


def truncate_to_long(col_name: str) -> Column:
    """Truncate a double to a long; return null for NaN or values outside the 64-bit range."""
    value = F.col(col_name)
    return F.when((value >= -(2.0**63)) & (value < 2.0**63), value).cast("long")
