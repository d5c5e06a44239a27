"""Tests for the bidirectional GRU and language identification."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import SYLLABLES, make_documents, sort_rows, generate_text
from tests.support import values
from tickerloom.llm.gru import PADDING, BiGru
from tickerloom.llm.language import (
    _training_sample,
    fit_languages,
    identify_languages,
    keep_languages,
    label_positions,
)
from tickerloom.llm.queries import language_predictions


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["xa"] * 8 + list(SYLLABLES)
    return make_documents(
        spark,
        [(n, generate_text(n, 90, lang), lang) for n, lang in enumerate(languages * 9)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_languages(labelled, steps=80)


@pytest.fixture
def network():
    weights = BiGru.random(labels=3, units=4, rng=np.random.default_rng(0))
    return BiGru(*(array.astype(np.float64) for array in weights))


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    batch = rng.integers(0, 5, (7, 3))
    labels = np.array([0, 2, 1])
    batch[4:, 1] = PADDING

    def compute_loss(weights):
        return -np.log(weights.predict(batch)[:, labels, range(3)])[
            batch != PADDING
        ].mean()

    for name, grad in network.gradient(batch, labels)._asdict().items():
        step = 1e-6 * rng.normal(size=grad.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + s})
            for s in (step, -step)
        )
        assert (compute_loss(plus) - compute_loss(minus)) / 2 == pytest.approx(
            (grad * step).sum(), rel=1e-5
        )


def test_prediction_uses_bidirectional_context_and_ignores_padding(network):
    def predict_middle(*tokens):
        return network.predict(np.array(tokens)[:, None])[1, :, 0].tolist()

    assert predict_middle(1, 2, 3) == predict_middle(1, 2, 3, PADDING, PADDING)
    assert predict_middle(9, 2, 3) != predict_middle(1, 2, 3) != predict_middle(1, 2, 9)


def test_accuracy_on_held_out_sample_documents(spark, small_dir, sample_rows):
    rows = sorted(language_predictions(spark, small_dir).collect())
    assert [r.held_out for r in rows] == [
        zlib.crc32(b"%d" % r[0]) % 4 == 2 for r in sample_rows
    ]
    correct = [
        row.lang_pred == expected[2]
        for row, expected in zip(rows, sample_rows)
        if row.held_out
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_model_is_independent_of_partitioning_and_doc_ids(labelled, model):
    refitted = fit_languages(labelled.repartition(3).drop("doc_id"), steps=80)
    assert all(map(np.array_equal, refitted.network, model.network))


def test_duplicates_do_not_shrink_training_sample(spark):
    rows = [
        (n, generate_text(n, 20, lang), lang)
        for n, lang in enumerate(["xa", "xb"] * 100)
    ]
    baseline, with_duplicates = (
        _training_sample(make_documents(spark, rows + rows[:1] * n_copies), 100, 0)
        for n_copies in (0, 5000)
    )
    assert with_duplicates.equals(baseline)
    assert with_duplicates["lang"].to_pylist().count("xa") > 30


@pytest.mark.parametrize("sample_rows", [1, 20])
def test_small_training_sample_covers_every_language(spark, sample_rows):
    docs = make_documents(
        spark, [(n, generate_text(n, 20), f"x{n % 20}") for n in range(200)]
    )
    assert len(fit_languages(docs, sample_rows, steps=1).languages) == 20


def test_pools_over_full_text_and_drops_mixed_language_documents(spark, model):
    mostly_xc = generate_text(1, 20_000) + " " + generate_text(2, 60_000, "xc")
    mixed = " ".join(generate_text(3, 300, lang) for lang in SYLLABLES)
    docs = make_documents(
        spark, [(1, mostly_xc), (2, mixed), (3, generate_text(4, 30, "xb")), (4, "123")]
    )
    actual = values(
        keep_languages(docs, model), "doc_id", "language.label", "language.score"
    )
    assert actual == [
        (1, "xc", pytest.approx(0.78, abs=0.05)),
        (3, "xb", pytest.approx(1, abs=0.1)),
    ]
    assert values(keep_languages(docs, model, ["xb"]), "doc_id") == [3]


def test_labels_every_byte_and_detects_language_switch(spark, model):
    first = generate_text(1, 100)
    second = generate_text(2, 100, "xb")
    docs = make_documents(
        spark, [(1, generate_text(3, 70, "xc")), (2, None), (3, f"{first} {second}")]
    )
    rows = values(label_positions(docs.coalesce(1), model), "doc_id", "language_runs")
    labels = [label for start, end, label in rows[2][1] for _ in range(start, end)]
    expected = ["xa"] * len(first) + ["xb"] * (1 + len(second.encode()))
    assert np.mean([a == b for a, b in zip(labels, expected, strict=True)]) > 0.97
    assert rows[1] == (2, [])


def test_edge_case_rows_without_letters_are_undetermined(odd_docs, odd_rows):
    rows = identify_languages(odd_docs, fit_languages(odd_docs, steps=5)).collect()
    actual = [
        (row.doc_id, row.language.label != "und", 0 < row.language.score <= 1)
        for row in rows
    ]
    letter_flags = [(row[0], any(map(str.isalpha, row[1] or ""))) for row in odd_rows]
    assert sort_rows(actual) == sort_rows(
        (doc_id, flag, flag) for doc_id, flag in letter_flags
    )


def test_unlabelled_corpus_is_undetermined_and_drops_only_texts_without_letters(spark):
    docs = make_documents(spark, [(1, "words"), (2, "123")])
    filtered_df = keep_languages(docs, fit_languages(docs))
    assert values(filtered_df, "doc_id", "language.label", "language.score") == [
        (1, "und", 0)
    ]
