"""Tests for the class-based language model and exchange clustering."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents
from tests.support import make_df, values
from tickerloom.llm import class_model, exchange, packing
from tickerloom.llm.class_model import fit_class_model, score_documents
from tickerloom.llm.exchange import exchange_gains, log_likelihood
from tickerloom.llm.queries import class_model_scores

PARTS_OF_SPEECH = (
    ("the", "a", "my"),
    ("cat", "dog", "fox", "hen"),
    ("runs", "sits", "eats"),
)


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def expected_unigram_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for text in texts:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(math.log10((count + 0.1) / total) for count in token_counts)
        yield len(token_counts), sum(map(bool, token_counts)), score


@pytest.fixture(scope="module")
def grammar_model(spark):
    rng = random.Random(0)
    texts = [" ".join(map(rng.choice, PARTS_OF_SPEECH * 3)) for _ in range(300)]
    docs = make_documents(spark, [*enumerate(texts), (-1, "the vixen runs")])
    return fit_class_model(docs, n_classes=4)


def test_exchange_gains_match_full_recomputation():
    rng = np.random.default_rng(0)
    bigrams = rng.integers(0, 9, (12, 12))
    classes = rng.integers(0, 4, 12)

    def sum_by_class(assignment):
        one_hot = np.eye(4)[assignment]
        return one_hot.T @ bigrams @ one_hot

    is_other = np.arange(12) != 5
    outgoing, incoming = (
        np.bincount(classes, n * is_other, 4) for n in (bigrams[5], bigrams[:, 5])
    )
    gains = exchange_gains(
        sum_by_class(classes), classes[5], outgoing, incoming, bigrams[5, 5]
    )
    likelihoods = [
        log_likelihood(sum_by_class(np.where(is_other, classes, target)))
        for target in range(4)
    ]
    assert gains == pytest.approx(
        np.array(likelihoods) - log_likelihood(sum_by_class(classes))
    )


def test_rare_words_reuse_log_computations_with_exact_gains(monkeypatch):
    rng = np.random.default_rng(0)
    n_words = 2000
    n_classes = 64
    classes = rng.integers(0, n_classes, n_words)
    left, right = rng.integers(0, n_words, (2, 10 * n_words))
    left[:10] = right[:10] = np.arange(10)

    def compute_likelihood(assignment):
        counts = np.bincount(
            assignment[left] * n_classes + assignment[right], None, n_classes**2
        )
        return log_likelihood(counts.reshape(n_classes, n_classes))

    words = np.arange(n_words)
    likelihoods = [
        [
            compute_likelihood(np.where(words == word, target, classes))
            for target in range(n_classes)
        ]
        for word in range(30)
    ]
    expected = np.array(likelihoods) - compute_likelihood(classes)
    (outgoing, incoming), totals = np.zeros((2, n_words, n_classes)), np.zeros(
        (n_classes, n_classes)
    )
    np.add.at(outgoing, (left, classes[right]), left != right)
    np.add.at(incoming, (right, classes[left]), left != right)
    np.add.at(totals, (classes[left], classes[right]), 1)
    call_sizes, n_log_n = [], exchange._n_log_n
    monkeypatch.setattr(
        exchange, "_n_log_n", lambda n: call_sizes.append(n.size) or n_log_n(n)
    )
    gains = exchange_gains(
        totals, classes, outgoing, incoming, np.bincount(left, left == right)
    )
    assert gains[:30] == pytest.approx(expected, abs=1e-8)
    assert sum(call_sizes) < 3 * gains.size


def test_class_bigram_delta_matches_recomputation_across_blocks(spark):
    rng = np.random.default_rng(0)
    texts = [np.append(rng.integers(1, 30, n), 0).astype(np.int32) for n in range(60)]
    old, new = rng.integers(0, 4, (2, 30)).astype(np.uint8)
    expected = np.zeros((4, 4), np.int64)
    sequence = np.concatenate(texts)
    for classes, sign in ((new, 1), (old, -1)):
        np.add.at(expected, (np.roll(classes[sequence], 1), classes[sequence]), sign)
    packed_df = make_df(spark, "words binary", [(text.tobytes(),) for text in texts])
    delta = exchange._class_bigram_delta(
        exchange._build_adjacency_lists(packed_df, 7), old, new, 4
    )
    assert np.array_equal(delta, expected)


def test_clustering_recovers_parts_of_speech(grammar_model):
    word_to_class = dict(values(grammar_model.word_classes(), "word", "word_class"))
    class_sets = [{word_to_class[word] for word in words} for words in PARTS_OF_SPEECH]
    assert sorted(map(list, class_sets)) == [[1], [2], [3]]
    assert word_to_class["vixen"] == word_to_class["cat"]


def test_clusters_words_by_context_with_large_vocabulary(spark):
    # The synthetic words share a suffix, so only context distinguishes nouns from verbs.
    nouns, verbs = ([f"{n}{tag}ling" for n in range(2500)] for tag in "nv")
    texts = [
        f"the {noun} {verbs[n - offset]}"
        for n, noun in enumerate(nouns)
        for offset in range(5)
    ]
    model = fit_class_model(make_documents(spark, list(enumerate(texts))), n_classes=8)
    word_to_class = dict(values(model.word_classes(), "word", "word_class"))
    assert set(map(word_to_class.get, nouns)).isdisjoint(map(word_to_class.get, verbs))


def test_groups_rare_words_by_suffix_with_many_suffixes(spark):
    # Each synthetic word occurs once, with five words per suffix.
    texts = [f"the {stem}n{n:03} {stem}v{n:03}" for n in range(800) for stem in "abcde"]
    model = fit_class_model(
        make_documents(spark, list(enumerate(texts))), n_classes=8, sweeps=1
    )
    assert model.units.words.select("unit").distinct().count() == 2 + 1600
    docs = make_documents(spark, [(1, "the an799 av799"), (2, "the zn799 zv799")])
    seen, unseen = sorted(score_documents(docs, model, listed_words=1).collect())
    assert seen.score - unseen.score == pytest.approx(2 * math.log10(1.1 / 0.1))


def test_scores_are_products_of_transitions_and_emissions(spark, grammar_model):
    model = grammar_model
    assert model.transitions.sum(axis=-1) == pytest.approx(1)
    vocab = {word: stats for word, *stats in model.word_classes().collect()}
    history, expected = (0, 0), 0
    for count, word_class in map(vocab.get, ["my", "vixen", "eats", "a", ""]):
        emission = (count + 0.1) / model.masses[word_class]
        expected += math.log10(model.transitions[*history, word_class] * emission)
        history = history[1], word_class
    docs = make_documents(
        spark, [(1, "My vixen eats a"), (2, "a eats vixen my")]
    ).coalesce(1)
    for listed_words in (3, 100):
        scored_df = score_documents(docs, model, listed_words)
        (_, fluent_score), (_, scrambled_score) = values(scored_df, "doc_id", "score")
        assert fluent_score == pytest.approx(expected)
        assert scrambled_score < fluent_score


def test_model_outperforms_unigram_baseline_on_held_out_text(
    spark, small_dir, sample_rows
):
    rows = sorted(class_model_scores(spark, small_dir).collect())
    held_out = [zlib.crc32(str(row[0]).encode()) % 10 == 0 for row in sample_rows]
    train_texts = [
        row[1] for row, is_held_out in zip(sample_rows, held_out) if not is_held_out
    ]
    expected = list(
        expected_unigram_scores(train_texts, [row[1] for row in sample_rows])
    )
    assert np.allclose(
        [(r.n_tokens, r.n_known, r.base_score) for r in rows], expected, 1e-10
    )
    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {
        sum(len(tokenize(text)) for text in train_texts)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_fitting_and_scoring_share_one_vocabulary_lookup(odd_docs, monkeypatch):
    is_train = odd_docs.doc_id % 3 != 0
    options = {"n_classes": 4, "sweeps": 1}
    baseline_df = score_documents(
        odd_docs, fit_class_model(odd_docs.filter(is_train), **options)
    )
    calls, look_up = [], class_model._look_up
    monkeypatch.setattr(
        class_model, "_look_up", lambda *args: calls.append(1) or look_up(*args)
    )
    shared_df = score_documents(
        odd_docs, fit_class_model(odd_docs, training=is_train, **options)
    )
    assert len(calls) == 1
    actual, expected = (
        df.orderBy(*df.columns).collect() for df in (shared_df, baseline_df)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], 1e-10) for row in expected
    ]


def test_batched_lookup_returns_correct_indices_per_chunk(monkeypatch):
    monkeypatch.setattr(packing, "_BYTES_AT_ONCE", 1)
    batch = pa.record_batch({"text": [b"w%d x w%d" % (n, n + 1) for n in range(9)]})
    vocab = pa.array([b"w%d" % n for n in range(10)] + [class_model.END])
    chunks = class_model._tokenize_with_lookup([batch[:0], batch], vocab)
    assert [indices[chunk[2]].tolist() for chunk, indices in chunks] == [
        [n, 11, n + 1, 10] for n in range(9)
    ]


def test_edge_case_rows_get_finite_scores(spark, odd_docs, odd_rows):
    model = fit_class_model(odd_docs, n_classes=4, sweeps=1)
    rows = score_documents(odd_docs, model, listed_words=30).collect()
    texts = [row[1] for row in odd_rows]
    actual = sorted((row.n_tokens, row.n_known, row.unigram_score) for row in rows)
    assert np.allclose(actual, sorted(expected_unigram_scores(texts, texts)), 1e-10)
    rows += score_documents(make_documents(spark, [(1, "never seen")]), model).collect()
    assert all(-math.inf < row.score < 0 for row in rows)
