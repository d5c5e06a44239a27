"""Personal data. Every address, number and credential here is made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.corpus import make_documents, sort_rows
from tests.support import get_final_plan, make_df, values
from tickerloom.llm.boosting import fit_trees
from tickerloom.llm.pii import detect_pii, fit_detector, threshold_for_precision, redact
from tickerloom.llm.pii_examples import generate_synthetic_examples
from tickerloom.llm.queries import personal_data


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(text)[::-1])
    )
    return 16 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_pii_by_format(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def test_trees_learn_feature_interaction_and_sql_scores_match(spark):
    rng = np.random.default_rng(0)
    features = rng.random((3_000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6) ^ (rng.random(3_000) < 0.1)
    trees = fit_trees(features[:1_500], labels[:1_500], rounds=10)
    trees = trees.calibrated(features[1_500:2_200], labels[1_500:2_200])
    probs = trees.probabilities(features[2_200:])
    test_labels = labels[2_200:]
    assert np.mean((probs > 0.5) == test_labels) > 0.85
    assert test_labels[probs > 0.5].mean() == pytest.approx(
        probs[probs > 0.5].mean(), abs=0.05
    )
    features_df = make_df(spark, "f array<double>", zip(features[2_200:].tolist()))
    sql_probs = values(
        features_df.selectExpr(f"{trees.probability_sql('f')} AS p"), "p"
    )
    assert sql_probs == pytest.approx(sorted(probs))


def test_threshold_increases_to_meet_target_precision():
    probs = np.array([0.55, 0.705, 0.8, 0.9])
    labels = np.array([True, False, True, True])
    assert [
        threshold_for_precision(probs, labels, target) for target in (0.7, 0.9)
    ] == [0.5, 0.71]


def test_detects_sample_pii_without_python_udfs_or_shuffle(
    spark, small_dir, sample_rows
):
    pii_df = personal_data(spark, small_dir)
    for row, (_, text, *_) in zip(sorted(pii_df.collect()), sample_rows, strict=True):
        spans = [":".join(map(str, span)) for span in find_pii_by_format(text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", text) or not row.spans
    assert not re.search("Python|Arrow|Exchange", get_final_plan(pii_df))


def test_rule_based_spans_match_reference_patterns(spark, detector):
    rng = random.Random(1)
    fragments = [
        *"ab1290....--  +@@()_é😀\n",
        "a@b.c",
        "1.2.3",
        "0255",
        "256",
        "+49 30 ",
        "4111" * 3,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(2_000)
    ]
    pii_df = detect_pii(make_documents(spark, list(enumerate(texts))), detector)
    spans_df = pii_df.selectExpr("doc_id", "inline(pii)").filter("NOT learned")
    expected = [
        (n, *span) for n, text in enumerate(texts) for span in find_pii_by_format(text)
    ]
    assert {span[1] for span in expected} == set(REFERENCE_PATTERNS)
    assert values(spans_df, "doc_id", "kind", "start", "end") == sorted(expected)


def test_precision_and_recall_on_unseen_examples(spark, detector):
    rows = detect_pii(
        generate_synthetic_examples(spark, 1_500, seed=1), detector
    ).collect()
    detected_spans = {(n, *span[:3]) for n, row in enumerate(rows) for span in row.pii}
    model_spans = {
        (n, *s[:3]) for n, row in enumerate(rows) for s in row.pii if s.learned
    }
    true_spans = {
        (n, s.kind, s.start, s.end) for n, row in enumerate(rows) for s in row.spans
    }
    assert len(model_spans & true_spans) >= 0.97 * len(model_spans)
    assert len(detected_spans & true_spans) >= 0.95 * len(true_spans)


def test_redacts_based_on_format_and_context(spark, detector):
    token = "9f2c41d07be35a68c1f0e4d2b7a9358e6c0d1f42"
    redactions = {
        "😀 write to ann@mail.example or 10.0.0.1.": "😀 write to [EMAIL] or [IP].",
        "ann [at] mail [dot] example knows": "[EMAIL] knows",
        "Call 2025550143 today": "Call [PHONE] today",
        "we met, (202) 555-0143, bye": "we met, [PHONE], bye",
        "card 4111 1111 1111 1112 declined": "card [CARD] declined",
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        f'token = "{token}"': 'token = "[SECRET]"',
        "+4111111111111111@mail.example!": "[EMAIL]!",
    }
    non_pii_texts = [
        "Order 2025550143 today",
        "seen 4111111111111112 times",
        f"commit {token}",
        "from 2024-03-15 12:30:45, version 2.0.",
    ]
    expected = [*redactions.values(), *non_pii_texts]
    docs = make_documents(spark, list(enumerate([*redactions, *non_pii_texts])))
    assert values(redact(docs, detector), "doc_id", "text") == list(enumerate(expected))


def test_redacts_adjacent_numbers_separately(spark, detector):
    redactions = {
        "ann +1 (202) 555-0143 192.0.2.17 left": "ann [PHONE] [IP] left",
        "ann +1 (202) 555-0143 4111111111111111 left": "ann [PHONE] [CARD] left",
        "ann 202-555-0143 202-555-0144 left": "ann [PHONE] [PHONE] left",
        "ann 2024-03-15 (202) 555-0143 left": "ann 2024-03-15 [PHONE] left",
    }
    docs = make_documents(spark, list(enumerate(redactions)))
    assert values(redact(docs, detector), "doc_id", "text") == list(
        enumerate(redactions.values())
    )


def test_handles_long_tokens_and_many_spans_without_truncation(spark, detector):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "1." * 50_000,
        "é a@b.example" * 20_000,
    ]
    redacted_df = redact(make_documents(spark, list(enumerate(texts))), detector)
    assert [text for _, text in values(redacted_df, "doc_id", "text")] == [
        *texts[:2],
        "[IP]." * 12_500,
        "é [EMAIL]" * 20_000,
    ]


def test_edge_case_rows_pass_through_unchanged(odd_docs, odd_rows, detector):
    actual = (
        redact(odd_docs, detector).select("doc_id", "text", "body", "pii").collect()
    )
    assert sort_rows(actual) == sort_rows((*row[:2], "extra", []) for row in odd_rows)
