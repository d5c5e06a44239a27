"""Tests for winnowing-based decontamination against a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    make_documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_final_plan, make_df, values
from tickerloom.llm.decontamination import drop_contaminated, find_contamination
from tickerloom.llm.queries import benchmark_overlap, read_corpus


def tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def expected_overlaps(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, min(len(words), 1))):
            ngram_index[words[start : start + 10]].add(item_id)
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[words[start : start + length]]
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, item_ids - {None})
        )


def make_benchmark(spark, items):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", items))


def assert_overlaps(docs, rows, items, **options):
    actual = []
    for row in find_contamination(
        docs, make_benchmark(docs.sparkSession, items), **options
    ).collect():
        hit_positions = [pos for start, end in row.spans for pos in range(start, end)]
        assert row.n_hit == len(hit_positions)
        actual.append((row.doc_id, row.n_words, hit_positions, row["items"]))
    assert sort_rows(actual) == sort_rows(expected_overlaps(rows, items))


def test_finds_sample_overlaps_without_python_udfs(spark, small_dir, sample_rows):
    items = read_corpus(spark, small_dir, "benchmark").collect()
    expected = []
    for doc_id, n_words, hit_positions, item_ids in expected_overlaps(
        sample_rows, items
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    overlap_df = benchmark_overlap(spark, small_dir)
    assert sort_rows(overlap_df.collect()) == sort_rows(expected)
    assert "Python" not in get_final_plan(overlap_df)


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_finds_all_ngram_matches_in_repetitive_text(
    spark, as_on_a_cluster, broadcast_rows
):
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(rng.choice("aABé") + rng.choice(" _,\n") for _ in range(n_words))

    items = [(n, make_text(4 + n % 12)) for n in range(48)] + [
        (50, "a " * 12),
        (51, "zz"),
        (52, "a zz"),
    ]
    rows = [
        (n, make_text(n) + rng.choice(items)[1] + " " + make_text(n % 3))
        for n in range(120)
    ]
    assert_overlaps(
        make_documents(spark, rows), rows, items, broadcast_rows=broadcast_rows
    )


def test_handles_edge_case_documents_and_benchmark_items(odd_docs, odd_rows):
    last_ngram = " ".join(generate_text(4, 60_000).split()[-10:])
    items = [
        (10, "WORD"),
        (9, "word!"),
        (9, "word!"),
        (1, None),
        (2, "?"),
        (None, "12 34"),
    ]
    items += [(3, last_ngram), (4, "ha " * 11), (5, generate_text(1, 10)), (6, "üb er")]
    assert_overlaps(odd_docs, odd_rows, items)
    clean_ids = [row[0] for row in expected_overlaps(odd_rows, items) if not row[2]]
    clean_df = drop_contaminated(odd_docs, make_benchmark(odd_docs.sparkSession, items))
    assert clean_df.columns == odd_docs.columns
    assert sort_rows(clean_df.select("doc_id").collect()) == sort_rows(zip(clean_ids))


def test_empty_benchmark_produces_no_matches(spark):
    overlap_df = find_contamination(
        make_documents(spark, [(1, generate_text(1, 30))]), make_benchmark(spark, [])
    )
    assert values(overlap_df, "n_words", "n_hit") == [(30, 0)]
