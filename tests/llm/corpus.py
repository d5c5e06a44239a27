"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column and variable names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "record",
        "copy",
        "copies",
        "size",
        "words",
        "bucket",
        "shard",
        "slot",
        "position",
    ),
    *(
        "fingerprint",
        "component",
        "quality",
        "language",
        "pii",
        "body",
        "found",
        "c",
        "s",
        "i",
    ),
    *("high", "start", "end", "row", "n", "score", "held_out", "part", "digest", "a.b"),
)

SYLLABLES = {
    "xa": ("th", "er", "ing", "wh", "ou", "ly", "sh"),
    "xb": ("sch", "ü", "keit", "pf", "zu", "ä", "ge"),
    "xc": ("ción", "ñ", "ll", "ado", "í", "rr", "os"),
}


def generate_text(seed: int, n_words: int, lang: str = "xa") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded = [(*row, None, None)[:4] for row in rows]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, row[1] and len(row[1]) or None) for row in padded],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows) -> list[tuple]:
    """Sort rows for order-independent comparison. Supports any value type, including nulls."""
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "xa", ""),
    (3, " \t\n\x0b\x0c\r", "xa", "a"),
    (4, "Word", "xa", "a"),
    (5, "wORD", None, "a"),
    (6, "Üb er \x00 \x1c\x85 😀 株式会社 İK", "xb", "😀"),
    (7, "12 34 !!", "xb", "b"),
    (8, generate_text(1, 120), "xa", "b"),
    (8, generate_text(1, 120), "xa", "b"),
    (8, generate_text(2, 120, "xb"), "xb", "b"),
    (None, generate_text(3, 90, "xc"), "xc", None),
    (None, None, None, None),
    (-9, generate_text(4, 60_000), "xa", "c"),
    (2**62, "ha " * 20_000, "xa", "c"),
    (11, "x" * 100_000, "xa", "c"),
]
