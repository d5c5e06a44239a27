"""Exact substring deduplication: find and remove long passages that repeat within a corpus.

A corpus-wide suffix array does not fit on one machine, so it is split into independent buckets:

1. Each window of ``min_length`` bytes is assigned a content-defined anchor within it, a minimizer
   (Roberts et al., 2004). Identical windows have the same anchor, so they share a bucket.
2. Consecutive windows with the same anchor form an excerpt. Only excerpts with a repeated anchor
   are extracted, and they are deduplicated. Buckets that are still oversized are split again.
3. :mod:`tickerloom.llm.suffix_array` finds the maximal repeats in each bucket.

A repeat that extends beyond an excerpt is found as overlapping fragments. These are sufficient for
removal; :func:`find_repeat_groups` also merges them.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm.rows import row_key, text_bytes
from tickerloom.llm.suffix_array import Excerpt, maximal_repeats
from tickerloom.operators.joins import splittable_join
from tickerloom.workspace import materialize, releasing_shuffles

_RANKED_BYTES = 8
_WINDOW_BATCH_SIZE = 1 << 16
_ROW_BATCH_SIZE = 8192
_SPLIT_FACTOR = 8
_TEXT_KEY = ["high", "low"]
_EXCERPT_KEY = ["bucket", "digest"]

# An excerpt's location. In periodic text it has ``times`` occurrences, ``stride`` bytes apart.
_LOCATION_SCHEMA = "bucket long, start int, lead int, length int, times int, stride int"

# A matched byte range within an excerpt.
_MATCH_SCHEMA = "bucket long, digest long, first int, end int"


def _map_rows(rows: DataFrame, func, schema: str) -> DataFrame:
    """Apply ``func`` to each partition's iterator of tuples, using bounded Arrow batches."""
    result_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_partition(batches):
        input_rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), 256)
            for row in zip(*batch.slice(offset, 256).to_pydict().values())
        )
        for output_rows in batched(func(input_rows), _ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, result_type))

    return rows.mapInArrow(map_partition, schema)


def anchored_excerpts(
    text: bytes, min_length: int, anchor_length: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield excerpts as (start, lead, bytes), covering each window of the text exactly once.

    A window's anchor is the leftmost position with the lowest eight-byte hash, among those at least
    ``anchor_length`` bytes before the window's end. ``lead`` is the anchor's offset in the excerpt.
    """
    width = min_length - anchor_length + 1
    n_windows = len(text) - min_length + 1
    for base in range(0, n_windows, _WINDOW_BATCH_SIZE):
        batch_size = min(_WINDOW_BATCH_SIZE, n_windows - base)
        ranks = (
            np.ndarray(batch_size + width - 1, "<u8", text, base, (1,))
            * 0x9E3779B97F4A7C15
        )
        ranks = ranks >> 32 << 32 | np.arange(len(ranks), dtype=np.uint64)
        covered = 1
        while step := min(covered, width - covered):
            ranks = np.minimum(ranks[:-step], ranks[step:])
            covered += step
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for (start, end), rank in zip(
            pairwise([*starts, batch_size]), ranks[starts].tolist()
        ):
            data = text[base + start : base + end + min_length - 1]
            yield base + start, (rank & 0xFFFFFFFF) - start, data


def _locate_excerpts(texts: Iterator[tuple], min_length: int) -> Iterator[tuple]:
    anchor_length = max(_RANKED_BYTES, min_length // 4)
    for high, low, text in texts:
        excerpts = anchored_excerpts(text, min_length, anchor_length)
        for (lead, data), run in groupby(excerpts, itemgetter(1, 2)):
            start = next(run)[0]
            count = 1 + sum(1 for _ in run)
            bucket = xxhash.xxh3_64_intdigest(data[lead : lead + anchor_length]) >> 1
            yield high, low, bucket, start, lead, len(data), count, len(
                data
            ) - min_length + 1


def _extract_excerpts(texts: Iterator[tuple]) -> Iterator[tuple]:
    for high, low, text, locations in texts:
        for location in locations:
            start = location["start"]
            yield high, low, *location.values(), text[
                start : start + location["length"]
            ]


def _with_digest(excerpts: DataFrame) -> DataFrame:
    return materialize(
        excerpts.withColumn("digest", F.xxhash64("lead", "data")), "excerpts"
    )


def _split_excerpts(excerpts: DataFrame, min_length: int, width: int) -> DataFrame:
    """Split excerpts into chunks of ``width`` windows, bucketed by the bytes those windows share.

    Chunks are aligned to the anchor, so identical windows still share a bucket. At a width of one,
    a bucket contains only identical chunks.
    """
    min_lead = f"(lead - length + {min_length})"
    chunk_offsets = f"sequence({min_lead} - {min_lead} % {width}, lead, {width})"
    shared_bytes = f"substring(data, lead - near + 1, {min_length - width + 1})"
    return (
        excerpts.withColumn("near", F.expr(f"explode({chunk_offsets})"))
        .withColumn("far", F.expr(f"least(near + {width - 1}, lead)"))
        .withColumn("kept", F.expr(f"far - greatest(near, {min_lead}) + {min_length}"))
        .selectExpr(
            *_TEXT_KEY,
            f"xxhash64(bucket, near, {shared_bytes}) AS bucket",
            "start + lead - far AS start",
            "far AS lead",
            "kept AS length",
            *("times", "stride"),
            "substring(data, lead - far + 1, kept) AS data",
        )
    )


def _find_candidate_excerpts(
    texts: DataFrame, min_length: int, bucket_rows: int
) -> DataFrame:
    """Return excerpts that may contain a repeat, at most ``bucket_rows`` distinct per bucket."""
    if min_length < _RANKED_BYTES:
        raise ValueError(f"Repeats must be at least {_RANKED_BYTES} bytes long.")
    texts = texts.select(*_TEXT_KEY, "text")
    schema = f"high long, low long, {_LOCATION_SCHEMA}"
    locations = _map_rows(
        texts, partial(_locate_excerpts, min_length=min_length), schema
    )
    locations = materialize(locations, "anchors")
    repeated_anchors = (
        locations.groupBy("bucket").agg(F.sum("times").alias("n")).where("n > 1")
    )
    candidates = materialize(
        splittable_join(locations, repeated_anchors, ["bucket"], "left_semi")
        .groupBy(*_TEXT_KEY)
        .agg(
            F.expr(
                "collect_set(struct(bucket, start, lead, length, times, stride)) AS places"
            )
        ),
        "places",
    )
    extracted = _map_rows(
        splittable_join(texts, candidates, _TEXT_KEY),
        _extract_excerpts,
        f"{schema}, data binary",
    )
    excerpts = _with_digest(extracted)
    completed_dfs = []
    width = min_length
    while width > 1:
        width = max(1, width // _SPLIT_FACTOR)
        bucket_sizes = excerpts.groupBy("bucket").agg(
            F.count_distinct("digest").alias("n")
        )
        oversized_buckets = materialize(
            bucket_sizes.where(F.col("n") > bucket_rows), "crowded"
        )
        if oversized_buckets.isEmpty():
            break
        completed_dfs.append(
            splittable_join(excerpts, oversized_buckets, ["bucket"], "left_anti")
        )
        excerpts_to_split = splittable_join(
            excerpts, oversized_buckets, ["bucket"], "left_semi"
        )
        excerpts = _with_digest(_split_excerpts(excerpts_to_split, min_length, width))
    return reduce(DataFrame.unionByName, completed_dfs, excerpts)


def _partition_by_bucket(excerpts: DataFrame) -> DataFrame:
    deduplicated = excerpts.groupBy(*_EXCERPT_KEY, "lead", "data").agg(F.sum("times"))
    return deduplicated.repartition("bucket").sortWithinPartitions("bucket")


def _repeats_by_bucket(
    rows: Iterator[tuple], min_length: int
) -> Iterator[tuple[int, Iterator]]:
    for bucket, group in groupby(rows, itemgetter(0)):
        # Two copies of an excerpt are enough to detect a repeat, however often it occurs.
        excerpts = [
            Excerpt(*fields)
            for _, *fields, count in group
            for _ in range(min(count, 2))
        ]
        yield bucket, maximal_repeats(excerpts, min_length)


def _find_occurrences(rows: Iterator[tuple], min_length: int) -> Iterator[tuple]:
    for bucket, repeats in _repeats_by_bucket(rows, min_length):
        for length, suffixes in repeats:
            for digest, offset in {
                (suffix.digest, suffix.offset) for suffix in suffixes
            }:
                yield bucket, digest, offset, offset + length


def _find_covered_spans(rows: Iterator[tuple], min_length: int) -> Iterator[tuple]:
    """Yield the span covered by repeats in each excerpt.

    All occurrences in an excerpt overlap its anchor, so their union is one contiguous span.
    """
    for bucket, repeats in _repeats_by_bucket(rows, min_length):
        spans_by_digest = {}
        for length, suffixes in repeats:
            for _, _, digest, offset in suffixes:
                start, end = spans_by_digest.get(digest, (offset, offset))
                spans_by_digest[digest] = min(start, offset), max(end, offset + length)
        for digest, (start, end) in spans_by_digest.items():
            yield bucket, digest, start, end


def _remove_spans(
    text: bytes, spans: list[list[int]] | None
) -> tuple[bytes, list[tuple]]:
    merged = []
    for start, end in sorted(spans or []):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    gaps = pairwise([(0, 0), *merged, (len(text), len(text))])
    return (
        b"".join(text[prev_span[1] : next_span[0]] for prev_span, next_span in gaps),
        merged,
    )


def _with_text_key(docs: DataFrame) -> DataFrame:
    key = row_key(docs.select("doc_id", "text"))
    key_columns = [key[field].alias(field) for field in _TEXT_KEY]
    return docs.select(*key_columns, "doc_id", text_bytes().alias("text"))


def _describe_spans(texts: Iterator[tuple]) -> Iterator[tuple]:
    for high, low, text, spans in texts:
        for start, end in spans:
            group = xxhash.xxh3_128_hexdigest(text[start:end])
            yield high, low, group, start, end, text[max(start - 1, 0) : start], text[
                end : end + 1
            ]


def _with_repeat_boundaries(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a ``group`` digest and repeat boundary flags to each span.

    ``spans`` must include every occurrence of its substrings. ``opens`` is true if a repeat is
    left-maximal (the bytes before its occurrences differ), and ``closes`` if it is right-maximal.
    """
    spans_by_text = spans.groupBy(*_TEXT_KEY).agg(
        F.expr("collect_set(array(start, end))")
    )
    occurrences = _map_rows(
        splittable_join(texts.drop("doc_id"), spans_by_text, _TEXT_KEY),
        _describe_spans,
        "high long, low long, group string, start int, end int, before binary, after binary",
    )
    occurrences = materialize(occurrences, "occurrences")
    boundary_flags = occurrences.groupBy("group").agg(
        F.expr(
            "count(*) > 1 AND (min(before) != max(before) OR min(before) = X'') AS opens"
        ),
        F.expr(
            "count(*) > 1 AND (min(after) != max(after) OR min(after) = X'') AS closes"
        ),
    )
    return splittable_join(occurrences, boundary_flags, ["group"])


def _merge_repeat_spans(texts: Iterator[tuple], min_length: int) -> Iterator[tuple]:
    """Yield spans between a left and a right repeat boundary in which every window is repeated."""
    for high, low, fragments in texts:
        runs, max_end = [], -1
        for start, end, opens, closes in sorted(
            tuple(fragment.values()) for fragment in fragments
        ):
            if start + min_length > max_end + 1:
                runs.append((set(), set()))
            runs[-1][0].update([start] * opens)
            runs[-1][1].update([end] * closes)
            max_end = max(max_end, end)
        for starts, ends in runs:
            for start, end in product(starts, ends):
                if end - start >= min_length:
                    yield high, low, start, end


def find_repeat_groups(
    docs: DataFrame, min_length: int = 400, bucket_rows: int = 2048
) -> DataFrame:
    """Return every occurrence of every maximal repeat: ``group``, ``doc_id``, ``start``, ``end``.

    ``group`` is a digest of the repeated bytes. A repeat is maximal if extending it on either side
    would lose an occurrence. A substring that also occurs elsewhere therefore forms its own group,
    and many near-duplicates can produce a very large number of groups. Nulls, duplicate rows and
    other edge cases are handled as in :func:`remove_repeats`.
    """
    texts = _with_text_key(docs)
    with releasing_shuffles(docs.sparkSession):
        excerpts = _find_candidate_excerpts(texts, min_length, bucket_rows)
        find_matches = partial(_find_occurrences, min_length=min_length)
        starts_sql = "sequence(start, start + (times - 1) * stride, stride)"
        fragments = (
            splittable_join(
                excerpts,
                _map_rows(_partition_by_bucket(excerpts), find_matches, _MATCH_SCHEMA),
                _EXCERPT_KEY,
            )
            .withColumn("at", F.expr(f"explode({starts_sql})"))
            .selectExpr(*_TEXT_KEY, "at + first AS start", "at + end AS end")
        )
        fragments_by_text = (
            _with_repeat_boundaries(fragments, texts)
            .groupBy(*_TEXT_KEY)
            .agg(F.expr("collect_set(struct(start, end, opens, closes))"))
        )
        merge_spans = partial(_merge_repeat_spans, min_length=min_length)
        merged = _map_rows(
            fragments_by_text, merge_spans, "high long, low long, start int, end int"
        )
        maximal_spans = _with_repeat_boundaries(merged, texts).where("opens AND closes")
    doc_ids = texts.drop("text").distinct()
    return splittable_join(maximal_spans, doc_ids, _TEXT_KEY).select(
        "group", "doc_id", "start", "end"
    )


def remove_repeats(
    docs: DataFrame, min_length: int = 400, bucket_rows: int = 2048
) -> DataFrame:
    """Remove all occurrences of repeated substrings of at least ``min_length`` UTF-8 bytes.

    Returns ``doc_id``, the input size ``n_bytes``, the ``kept`` bytes and the removed ``spans``
    (merged, end exclusive). A span may split a multibyte character, so ``kept`` is binary. Repeats
    are detected on the original input. They may overlap or occur within a single document, but
    never cross document boundaries.

    Null text is treated as empty, and long texts are not truncated. Each input row produces one
    output row, even with a null id; duplicate rows count as repeats of each other. Other columns
    are ignored, and empty input gives empty output.
    """
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    result_type = pa.struct({"kept": pa.binary(), "spans": pa.list_(span_type)})

    @F.arrow_udf("kept binary, spans array<struct<start: int, end: int>>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [_remove_spans(t.as_py(), s.as_py()) for t, s in zip(texts, spans)],
            result_type,
        )

    texts = _with_text_key(docs)
    with releasing_shuffles(docs.sparkSession):
        excerpts = _find_candidate_excerpts(texts, min_length, bucket_rows)
        find_spans = partial(_find_covered_spans, min_length=min_length)
        covered_spans = _map_rows(
            _partition_by_bucket(excerpts), find_spans, _MATCH_SCHEMA
        )
        span_sql = "array(start + first, start + end + (times - 1) * stride)"
        spans_by_text = materialize(
            splittable_join(excerpts, covered_spans, _EXCERPT_KEY)
            .groupBy(*_TEXT_KEY)
            .agg(F.expr(f"collect_set({span_sql}) AS stretches")),
            "stretches",
        )
    return (
        splittable_join(texts, spans_by_text, _TEXT_KEY, "left")
        .withColumn("cut", remove_spans_udf("text", "stretches"))
        .selectExpr("doc_id", "bigint(length(text)) AS n_bytes", "cut.*")
    )
