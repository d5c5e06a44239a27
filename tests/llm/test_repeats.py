"""Tests for repeated-passage detection and removal against brute-force window counting."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.corpus import make_documents, sort_rows, generate_text
from tests.support import values
from tickerloom.llm.queries import repeated_passages
from tickerloom.llm.repeats import anchored_excerpts, remove_repeats, find_repeat_groups
from tickerloom.llm.suffix_array import Suffix, maximal_intervals


def reference_remove_repeats(rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                removal_mask[i : i + length] = b"\1" * length
        deduplicated = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield row[0], len(text), deduplicated, [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ]


def assert_repeats_removed(docs_df, rows, length, **options):
    actual = remove_repeats(docs_df, length, **options).collect()
    actual = [
        (*row[:2], bytes(row.kept), list(map(tuple, row.spans))) for row in actual
    ]
    assert sort_rows(actual) == sort_rows(reference_remove_repeats(rows, length))


@pytest.mark.parametrize("seed", range(20))
def test_maximal_intervals_match_brute_force(seed):
    text = bytes(random.Random(seed).choices(b"ab", k=60))
    offsets_by_substring = defaultdict(set)
    for start in range(len(text)):
        for end in range(start + 3, len(text) + 1):
            offsets_by_substring[text[start:end]].add(start)
    maximal_repeats = {
        substring: offsets
        for substring, offsets in offsets_by_substring.items()
        if len({text[:start][-1:] for start in offsets}) > 1
        and len({text[start + len(substring) :][:1] for start in offsets}) > 1
    }
    suffix_array = sorted(
        Suffix(text[i:], text[:i][-1:], 0, i) for i in range(len(text))
    )
    assert maximal_repeats == {
        suffix_array[interval][0].data[:length]: {
            suffix.offset for suffix in suffix_array[interval]
        }
        for length, interval in maximal_intervals(suffix_array, 3)
    }


def test_excerpts_cover_every_window_exactly_once():
    text = generate_text(0, 25_000).encode()
    window_starts = []
    for start, anchor_offset, excerpt in anchored_excerpts(text, 400, 100):
        assert text[start:].startswith(excerpt)
        assert len(excerpt) - 400 <= anchor_offset <= 300
        window_starts += range(start, start + len(excerpt) - 399)
    assert window_starts == list(range(len(text) - 399))


def test_sample_repeats_match_reference(spark, small_dir, sample_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, deduplicated, spans in reference_remove_repeats(
            sample_rows, 400
        )
    ]
    assert sort_rows(repeated_passages(spark, small_dir).collect()) == sort_rows(
        expected
    )


def test_edge_case_repeats_match_reference(odd_docs, odd_rows):
    assert_repeats_removed(odd_docs, odd_rows, 400)


@pytest.mark.parametrize(
    ("length", "bucket_rows"), [(8, 2048), (21, 2048), (21, 2), (90, 3)]
)
def test_removes_overlapping_repeats_with_and_without_bucket_splitting(
    spark, length, bucket_rows
):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("abcé", k=rng.randint(1, length))) for _ in range(25)
    ]
    texts = [
        "".join(rng.choices([*fragments, "ab" * 20], k=rng.randint(0, 7)))
        for _ in range(80)
    ]
    rows = list(enumerate(texts))
    assert_repeats_removed(
        make_documents(spark, rows), rows, length, bucket_rows=bucket_rows
    )


def test_ignores_repeats_one_byte_below_min_length(spark):
    passage = generate_text(1, 200)[:400]
    rows = [
        (1, f"1{passage[:-1]}1"),
        (2, f"2{passage}2"),
        (3, f"3{passage}3"),
        (4, passage[1:]),
    ]
    result_df = remove_repeats(make_documents(spark, rows)).selectExpr(
        "doc_id", "length(kept) AS kept"
    )
    assert values(result_df, "doc_id", "kept") == [(1, 401), (2, 2), (3, 2), (4, 399)]


def test_all_occurrences_of_long_passage_form_one_group(spark):
    passage = generate_text(1, 900)[:3_000]
    rows = [(n, f"{'-' * n}{n}{passage}{n}") for n in range(5)] + [
        (5, f"{passage}|{passage}")
    ]
    groups_df = find_repeat_groups(make_documents(spark, rows))
    starts = [(n, n + 1) for n in range(5)] + [(5, 0), (5, 3_001)]
    assert values(groups_df, "doc_id", "start", "end") == [
        (n, start, start + 3_000) for n, start in starts
    ]
    assert len(set(values(groups_df, "group"))) == 1


@pytest.mark.parametrize("bucket_rows", [2, 2048])
def test_repeat_groups_match_brute_force_maximal_repeats(spark, bucket_rows):
    rng = random.Random(0)
    fragments = [
        "".join(rng.choices("abc", k=rng.randint(1, 25))) for _ in range(12)
    ] + ["ab" * 15]
    rows = [(n, "".join(rng.choices(fragments, k=n % 6))) for n in range(40)]
    rows += [rows[5], (40, None)]
    texts = {doc_id: text or "" for doc_id, text in rows}
    occurrences = defaultdict(list)
    for doc_id, _ in rows:
        for start, end in combinations(range(len(texts[doc_id]) + 1), 2):
            occurrences[texts[doc_id][start:end]].append((doc_id, start, end))
    maximal_repeats = [
        sorted(spans)
        for substring, spans in occurrences.items()
        if len(substring) >= 16
        and len(spans) > 1
        and all(
            len(occurrences.get(extended, ())) < len(spans)
            for char in "abc"
            for extended in (char + substring, substring + char)
        )
    ]
    spans_by_group = defaultdict(list)
    for group, *span in find_repeat_groups(
        make_documents(spark, rows), 16, bucket_rows
    ).collect():
        spans_by_group[group].append(tuple(span))
    assert sorted(map(sorted, spans_by_group.values())) == sorted(maximal_repeats)
