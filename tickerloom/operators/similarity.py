"""Finding nearly equal texts by the Jaccard similarity of their trigrams.

MinHash bands put likely partners in the same bucket. Texts that merely share a common ending, such
as "Holdings Inc.", crowd a few buckets, so texts must also share one of their rarest trigrams. Two
texts at or above the threshold always do (prefix filtering with length and position bounds; Xiao et
al., 2008), so that loses no pair and nothing is capped. Every candidate is then measured exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.text import trigrams
from tickerloom.operators.joins import splittable_join
from tickerloom.session import default_parallelism
from tickerloom.workspace import materialize

HASHES_PER_BAND = 8

# The chance of missing a pair that lies exactly at the threshold; closer pairs are missed less.
MISS_RATE = 0.002

# Keeps rounding from tightening a bound that is met exactly.
_EPSILON = 1e-9


def band_count(threshold: float) -> int:
    """The number of bands that keeps misses at the threshold below ``MISS_RATE``."""
    band_misses = 1 - threshold**HASHES_PER_BAND
    return math.ceil(math.log(MISS_RATE, band_misses)) if band_misses else 1


def _lsh_buckets(texts: DataFrame, threshold: float) -> DataFrame:
    """One row (id, bucket, earlier_bucket) per text and band."""
    bands = band_count(threshold)
    shape = (bands, HASHES_PER_BAND)
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=shape, dtype=np.uint64) | 1
    )

    # Hundreds of minima per text are about ten times faster in numpy than in array expressions.
    @F.arrow_udf("array<bigint>")
    def signatures(hashes: pa.Array) -> pa.Array:
        values = hashes.flatten().to_numpy().view(np.uint64)
        offsets = hashes.offsets.to_numpy()
        buckets = np.zeros((bands, len(hashes)), np.uint64)
        for bucket, band in zip(buckets, multipliers):
            for multiplier in band:
                bucket += np.minimum.reduceat(
                    values * multiplier, offsets[:-1] - offsets[0]
                )
        ends = np.arange(len(hashes) + 1, dtype=np.int32) * bands
        return pa.ListArray.from_arrays(ends, buckets.T.ravel().view(np.int64))

    hashes = F.transform("grams", lambda gram: F.xxhash64(gram))
    return (
        texts.select("id", signatures(hashes).alias("buckets"))
        .select("*", F.posexplode_outer("buckets").alias("band", "bucket"))
        .selectExpr("id", "bucket", "get(buckets, band - 1) AS earlier_bucket")
    )


def _rare_trigrams(texts: DataFrame, threshold: float) -> DataFrame:
    """So many of each text's rarest trigrams that any partner must share one, a row for each.

    ``size`` counts the text's trigrams, and ``remaining`` this one and the commoner ones.
    """
    pieces = texts.select("id", F.explode("grams").alias("gram"))
    pieces = pieces.withColumn("gram", F.xxhash64("gram"))
    counted = splittable_join(pieces, pieces.groupBy("gram").count(), ["gram"])
    text = Window.partitionBy("id")
    rarest_first = text.orderBy("count", "gram")
    return counted.select(
        *("id", "gram"),
        F.lag("gram").over(rarest_first).alias("earlier_gram"),
        F.count("*").over(text).alias("size"),
        (F.count("*").over(text) - F.row_number().over(rarest_first) + 1).alias(
            "remaining"
        ),
    ).filter(F.col("remaining") >= F.col("size") * (threshold - _EPSILON))


def index_texts(texts: DataFrame) -> DataFrame:
    """Write out the distinct texts of three code points or more as (id, text, grams)."""
    distinct = texts.select("text").filter("length(text) >= 3").distinct()
    numbered = distinct.select(
        F.monotonically_increasing_id(), "text", trigrams("text")
    )
    return materialize(numbered.toDF("id", "text", "grams"), "texts")


def _prune_redundant_blocks(rows: DataFrame, place: str) -> DataFrame:
    """Drop the buckets or trigrams that hold one text, or only texts that shared the one before."""
    rows = materialize(rows, f"{place}s")
    earlier = f"earlier_{place}"
    mixed = f"count(*) > 1 AND (count({earlier}) < count(*) OR min({earlier}) < max({earlier}))"
    places = rows.groupBy(place).agg(F.expr(mixed).alias("mixed")).filter("mixed")
    return splittable_join(rows, places, [place], "left_semi")


def find_collisions(numbered: DataFrame, threshold: float) -> DataFrame:
    """Rows (a, b) for the texts that share a bucket and a rare trigram, some of them repeatedly.

    ``a`` is offered as the smaller of the two, which has to share more of itself, and so takes part
    with fewer of its trigrams.
    """
    buckets = _prune_redundant_blocks(_lsh_buckets(numbered, threshold), "bucket")
    entries = buckets.join(
        _prune_redundant_blocks(_rare_trigrams(numbered, threshold), "gram"), "id"
    )
    entry = F.struct("size", "id", "remaining", "earlier_bucket", "earlier_gram")
    entries = materialize(entries.select("bucket", "gram", entry.alias("a")), "entries")
    needed = 2 * threshold / (1 + threshold) - _EPSILON
    smaller = entries.filter(F.col("a.remaining") >= F.col("a.size") * needed)
    return splittable_join(
        smaller, entries.withColumnRenamed("a", "b"), ["bucket", "gram"]
    )


def _distinct_candidate_pairs(numbered: DataFrame, threshold: float) -> DataFrame:
    """Each pair once, spread over all cores: a pair is small, but measuring it need not be.

    A meeting that follows one in the band or at the trigram before is dropped on the spot, so near
    copies, which meet everywhere, are not shuffled over and over.
    """
    overlap = f"(a.size + b.size) * {threshold / (1 + threshold) - _EPSILON}D"
    met_before = (
        "a.earlier_bucket = b.earlier_bucket OR a.earlier_gram = b.earlier_gram"
    )
    pairs = (
        find_collisions(numbered, threshold)
        .filter(f"a < b AND least(a.remaining, b.remaining) >= {overlap}")
        .filter(f"({met_before}) IS NOT true")
        .selectExpr("a.id AS id_a", "b.id AS id_b")
        .distinct()
    )
    return pairs.repartition(
        default_parallelism(pairs.sparkSession), F.xxhash64("id_a", "id_b")
    )


def similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Return (text_a, text_b, similarity) for the pairs at or above ``threshold``, a before b.

    ``texts`` has a column ``text``; repeats and texts under three code points are ignored.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError("The threshold must lie between 0.5 and 1.")
    texts = index_texts(texts)
    pairs = _distinct_candidate_pairs(texts, threshold)
    pairs = splittable_join(pairs, texts.toDF("id_a", "a", "grams_a"), ["id_a"])
    pairs = splittable_join(pairs, texts.toDF("id_b", "b", "grams_b"), ["id_b"])
    # Behind a generator the intersection is computed once, not again for the filter.
    shared = F.explode(F.array(F.size(F.array_intersect("grams_a", "grams_b"))))
    measured = pairs.withColumn("shared", shared).selectExpr(
        "least(a, b) AS text_a",
        "greatest(a, b) AS text_b",
        "shared / (size(grams_a) + size(grams_b) - shared) AS similarity",
    )
    return measured.filter(F.col("similarity") >= threshold)
