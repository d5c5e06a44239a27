"""Tests for block-based source mixing."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import make_documents, sort_rows
from tests.support import values
from tickerloom.llm.mixing import BlockSchedule, capped_targets, mix_sources, permute
from tickerloom.llm.queries import source_mix, build_standard_mix


def assert_mix_matches_targets(usage, rows):
    sizes = [(row[0], len((row[1] or "").encode().split()), row[3]) for row in rows]
    assert sort_rows((row.doc_id, row.size, row.source) for row in usage) == sort_rows(
        sizes
    )
    by_source = defaultdict(list)
    for row in usage:
        assert 0 <= row.taken <= 2 * row.size
        by_source[row.source, row.source_size, row.target].append(row)
    for (_, source_size, target), source_rows in by_source.items():
        assert sum(row.size for row in source_rows) == source_size
        assert sum(row.taken for row in source_rows) == round(target)
    total = sum(target for _, _, target in by_source)
    assert total == pytest.approx(1.5 * sum(row.size for row in usage))


@pytest.fixture
def numbered_words(spark):
    """Three sources of 1,830 words each, in which every word is unique."""
    rows = [
        (n, " ".join(f"{n}:{i}" for i in range(1 + n // 3)), None, "abc"[n % 3])
        for n in range(180)
    ]
    return make_documents(spark, rows)


def test_redistributes_excess_from_capped_sources():
    targets = capped_targets(
        [10, 60, 1_000, 1_000, 5, 0], [3, 3, 1, 2, 0, 1], 440, max_epochs=2
    )
    assert targets == [20, 120, 100, 200, 0, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_each_key_produces_valid_permutation(size):
    orders = [
        permute(np.arange(size), np.full(size, size), np.full(size, key))
        for key in (1, 2)
    ]
    assert [sorted(order) for order in orders] == [list(range(size))] * 2
    assert size < 16 or list(orders[0]) != list(orders[1])


def test_per_shard_counts_vary_but_sum_to_targets():
    schedule = BlockSchedule(
        np.array([9_000, 9_000, 0]), np.array([15_000, 5_050, 0]), 1, 100, seed=0
    )
    offsets, counts = np.array(
        [schedule.draws(shard) for shard in range(201)]
    ).swapaxes(0, 1)
    assert counts.sum(axis=0).tolist() == [15_000, 5_050, 0]
    assert counts.sum(axis=1).tolist() == [100] * 200 + [50]
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert 2 < counts[:200, 0].std() < 9


def test_sample_mix_meets_targets(spark, small_dir, sample_rows):
    assert_mix_matches_targets(source_mix(spark, small_dir).collect(), sample_rows)


def test_edge_case_mix_meets_targets(odd_docs, odd_rows):
    assert_mix_matches_targets(build_standard_mix(odd_docs).usage().collect(), odd_rows)


def test_blocks_match_usage_regardless_of_partitioning(numbered_words):
    def build_mix(docs):
        return mix_sources(
            docs, {"a": 5, "b": 4}, budget=0.6, block_words=16, shard_blocks=20
        )

    mix = build_mix(numbered_words)
    blocks = sorted(mix.blocks().collect())
    assert blocks == sorted(build_mix(numbered_words.repartition(3)).blocks().collect())
    assert [block[:2] for block in blocks] == [
        divmod(n, 20) for n in range(len(blocks))
    ]
    assert sum(len(block.words) != 16 for block in blocks) <= 3
    word_counts = Counter(word for block in blocks for word in block.words)
    assert Counter(word_counts.values()) == {1: 1_830 + 1_464}
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts)
    assert words_per_doc == Counter(dict(values(mix.usage(), "doc_id", "taken")))


def test_whole_document_mix_is_within_half_a_document_of_targets(numbered_words):
    mix = mix_sources(
        numbered_words, {"a": 3, "b": 1, "c": 2}, budget=1.5, block_words=16
    )
    rows = mix.whole_documents().collect()
    assert set(rows) <= set(numbered_words.collect())
    assert max(Counter(rows).values()) == 2
    for source, target in {"a": 3_660, "b": 1_525, "c": 3_050}.items():
        assert (
            abs(sum(len(r.text.split()) for r in rows if r.source == source) - target)
            <= 30
        )
