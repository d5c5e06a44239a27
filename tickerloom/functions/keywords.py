"""Column expressions for search keywords: strings of characters that the search accepts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.text import ascii_lower

# Characters allowed in a search keyword.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789.-"
_ALPHABET_PATTERN = f"[{ALPHABET}]"


def keyword_count(max_length: int) -> int:
    """Return the number of keywords with 1 to ``max_length`` characters."""
    return sum(len(ALPHABET) ** length for length in range(1, max_length + 1))


def is_keyword(query_col: str, max_length: int) -> Column:
    """Check whether a query has 1 to ``max_length`` characters, all from ``ALPHABET``."""
    return F.col(query_col).rlike(rf"\A{_ALPHABET_PATTERN}{{1,{max_length}}}\z")


def keyword_at(index_col: str, max_length: int) -> Column:
    """Return the keyword at a 0-based index, ordered like spreadsheet columns: a, ..., -, aa."""
    base = len(ALPHABET)
    characters = []
    for position in reversed(range(max_length)):
        offset = keyword_count(position)
        digit = F.expr(
            f"CAST(({index_col} - {offset}) DIV {base**position} % {base} AS INT)"
        )
        character = F.substring(F.lit(ALPHABET), digit + 1, 1)
        characters.append(F.when(F.col(index_col) >= offset, character))
    return F.concat_ws("", *characters)


def longest_keyword_prefix(text: Column | str, max_length: int | None = None) -> Column:
    """Return the longest keyword prefix of the ASCII-lowercased text, or an empty string."""
    if max_length is not None:
        text = F.substring(text, 1, max_length)
    return F.regexp_extract(ascii_lower(text), rf"\A{_ALPHABET_PATTERN}*", 0)


def prefixes(text_col: str, min_length: int, max_length: int) -> Column:
    """Return all prefixes in the inclusive length range, or null if the text is too short."""
    length = F.length(text_col)
    lengths = F.sequence(F.lit(min_length), F.least(length, F.lit(max_length)))
    return F.when(
        length >= min_length, F.transform(lengths, lambda n: F.left(F.col(text_col), n))
    )
