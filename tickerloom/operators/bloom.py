"""A Bloom filter stored as a table, so it can be built and probed without fitting on one machine.

This is a blocked Bloom filter: each key sets all its bits in one 64-bit word. Building is a bitwise
OR aggregation, and probing is one equi-join on the word index. Readers outside Spark need only
Spark's ``xxhash64`` and the two expressions below.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.schemas import LONG, schema_of

# These settings give a false positive rate of about 0.2%.
BITS_PER_KEY = 20
PROBES = 7

# All-zero words are not stored; ``words`` is the filter size and is the same in every row.
BLOOM_FILTER = schema_of(word=LONG, bits=LONG, words=LONG)


def _word_index_sql(keys: Sequence[str], n_words: int) -> str:
    return f"pmod(xxhash64({', '.join(keys)}), {n_words}L)"


def _bit_mask_sql(keys: Sequence[str]) -> str:
    """Return SQL for a key's bit mask; each probe takes six bits of a second hash as its index."""
    second_hash = f"xxhash64({', '.join(keys)}, 1)"
    bit_positions = (
        f"CAST(shiftright({second_hash}, {6 * probe}) & 63 AS INT)"
        for probe in range(PROBES)
    )
    return " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)


def build_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over the ``keys`` of ``df``, sized by approximate distinct count."""
    n_keys = df.agg(F.approx_count_distinct(F.xxhash64(*keys), rsd=0.02)).first()[0]
    n_words = max(1, math.ceil(n_keys * BITS_PER_KEY / 64))
    return (
        df.groupBy(F.expr(_word_index_sql(keys, n_words)).alias("word"))
        .agg(F.expr(f"bit_or({_bit_mask_sql(keys)}) AS bits"))
        .withColumn("words", F.lit(n_words).cast("long"))
        .orderBy("word")
    )


def probe_filter(
    df: DataFrame, keys: Sequence[str], bloom: DataFrame, flag: str
) -> DataFrame:
    """Add ``flag`` to rows with distinct keys: false if the key is definitely not in the filter."""
    first_row = bloom.select("words").first()
    n_words = first_row.words if first_row else 1
    return (
        df.withColumn("word", F.expr(_word_index_sql(keys, n_words)))
        .join(bloom, "word", "left")
        .selectExpr(
            *df.columns,
            f"(({_bit_mask_sql(keys)}) & ~coalesce(bits, 0L)) = 0 AS {flag}",
        )
    )
