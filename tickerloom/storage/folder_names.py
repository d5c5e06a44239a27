"""Encode market and exchange values that are unsafe in partition paths.

A value that is too long, contains a NUL or has special meaning in Spark's file listing would fail
the write or be lost on read, so one bad response could block every run. Such rows are partitioned
by the value's SHA-1 digest instead, and the original value is stored in an extra column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.schemas import STRING, schema_of

# Escaping can triple a value's length, and file systems limit names to 255 bytes.
MAX_NAME_BYTES = 80

_VENUE_COLUMNS = ("market", "exchange")

TEXT_COLUMNS = schema_of(**{f"{name}_text": STRING for name in _VENUE_COLUMNS})


def _is_unsafe_name_sql(name: str) -> str:
    return rf"""octet_length({name}) > {MAX_NAME_BYTES} OR contains({name}, '\u0000')
        OR endswith({name}, '._COPYING_') OR {name} = '__HIVE_DEFAULT_PARTITION__'"""


HAS_UNSAFE_NAME = " OR ".join(map(_is_unsafe_name_sql, _VENUE_COLUMNS))


def encode_partition_values(rows: DataFrame) -> DataFrame:
    """Replace unsafe partition values with digests, keeping the originals in ``<name>_text``."""
    original_cols = {
        f"{name}_text": F.when(F.expr(_is_unsafe_name_sql(name)), F.col(name))
        for name in _VENUE_COLUMNS
    }
    encoded_cols = {
        name: F.coalesce(F.sha1(f"{name}_text"), name) for name in _VENUE_COLUMNS
    }
    return rows.withColumns(original_cols).withColumns(encoded_cols)


def decode_partition_values(rows: DataFrame) -> DataFrame:
    """Restore the values replaced by :func:`encode_partition_values`.

    Unhashed partitions are scanned separately so that a market or exchange filter can prune them.
    """
    is_digest = " OR ".join(
        f"coalesce({name} RLIKE '^[0-9a-f]{{40}}$', false)" for name in _VENUE_COLUMNS
    )
    decoded_cols = {name: F.coalesce(f"{name}_text", name) for name in _VENUE_COLUMNS}
    return rows.filter(f"NOT ({is_digest})").union(
        rows.filter(is_digest).withColumns(decoded_cols)
    )
