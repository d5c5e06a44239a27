"""Text expressions. Comparisons in this library are exact unless one of these is applied."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def is_null_or_empty(col_name: str) -> Column:
    """Check whether a value is null or an empty string; the result is never null."""
    return F.expr(f"`{col_name}` IS NULL OR `{col_name}` = ''")


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters; return null if the result is empty."""
    return empty_to_null(ascii_lower(F.trim(text)))


def trigrams(text: Column | str) -> Column:
    """Extract the distinct trigrams (three consecutive code points) in a single pass."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))
