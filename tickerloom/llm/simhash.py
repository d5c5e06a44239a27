"""Near-duplicate document detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.pigeonhole import BITS, to_bit_matrix, link_fingerprints
from tickerloom.llm.rows import row_key, text_bytes
from tickerloom.operators.graphs import connected_components
from tickerloom.operators.joins import splittable_join
from tickerloom.workspace import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Return the unsigned SimHash: the bits set in over half of the text's XXH64 shingle hashes.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle. A text with no words hashes to zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += to_bit_matrix(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            0, np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def _fingerprint_column(shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        values = np.array(
            [simhash(text.as_py(), shingle_words) for text in texts], np.uint64
        )
        return pa.array(values.view(np.int64))

    return simhash_udf(text_bytes()).alias("fingerprint")


def _with_component(hashed: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component``, the row's connected component in the graph of similar fingerprints."""
    edges = link_fingerprints(
        materialize(hashed.select("fingerprint").distinct(), "distinct"), max_distance
    )
    edges = materialize(edges, "links")
    nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    components = connected_components(nodes, edges).selectExpr(
        "node AS fingerprint", "component"
    )
    return splittable_join(hashed, components, ["fingerprint"], "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Null and empty texts have fingerprint zero and are linked as usual; long texts are not
    truncated. Each input row produces one output row, even if its id is null or duplicated. Other
    columns are ignored. Empty input produces empty output.
    """
    hashed = materialize(
        docs.select("doc_id", _fingerprint_column(shingle_words)), "fingerprints"
    )
    grouped = materialize(_with_component(hashed, max_distance), "groups")
    component_ids = grouped.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return splittable_join(grouped, component_ids, ["component"]).drop("component")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept (nulls last). Ties are broken by row digest.
    """
    key = row_key(docs).alias("key")
    hashed = materialize(
        docs.select(key, "doc_id", _fingerprint_column(shingle_words)), "fingerprints"
    )
    kept_keys = (
        _with_component(hashed, max_distance)
        .groupBy("component")
        .agg(F.expr("min(struct(doc_id IS NULL, doc_id, key)).key AS key"))
    )
    records = docs.select(key, F.struct("*").alias("record")).dropDuplicates(["key"])
    return records.join(materialize(kept_keys.select("key"), "keepers"), "key").select(
        "record.*"
    )
