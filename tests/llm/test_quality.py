"""Tests for the quality filter rule cascade."""

import re
from collections import Counter

import pytest

from tests.llm.corpus import make_documents, sort_rows, generate_text
from tests.support import get_final_plan, values
from tickerloom.llm import quality
from tickerloom.llm.queries import quality_verdicts, read_corpus

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected_measures(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    is_repeated_word = [
        any(
            trigram_counts[tuple(words[j : j + 3])] > 1
            for j in range(max(i - 2, 0), i + 1)
        )
        for i in range(len(words))
    ]
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    is_dup_line = [line in lines[:i] for i, line in enumerate(lines)]
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        sum(is_dup_line),
        sum(is_repeated_word),
    )


def test_sample_metrics_match_reference(spark, small_dir, sample_rows):
    verdicts_df = quality_verdicts(spark, small_dir)
    assert values(verdicts_df, "doc_id", *MEASURES) == [
        (r[0], *expected_measures(r[1])) for r in sample_rows
    ]
    assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_edge_case_metrics_match_reference_and_columns_are_preserved(
    odd_docs, odd_rows
):
    evaluated_df = quality.evaluate_quality(odd_docs, measures=MEASURES)
    actual = evaluated_df.select(
        "doc_id", "size", *(f"quality.{name}" for name in MEASURES)
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (row[0], "extra", *expected_measures(row[1])) for row in odd_rows
    )


def test_verdicts_match_labels(spark, medium_dir):
    labels_df = read_corpus(spark, medium_dir, "labels")
    verdicts_df = quality_verdicts(spark, medium_dir).join(labels_df, "doc_id")
    outcomes = values(
        verdicts_df.filter("n_words >= 50 AND toxic = 0"), "quality", "kept"
    )
    assert sum(label == kept for label, kept in outcomes) >= 0.99 * len(outcomes) > 100


def test_toxic_documents_with_two_insults_are_rejected(spark, medium_dir):
    toxic_df = read_corpus(spark, medium_dir, "labels").filter("toxic = 1")
    verdicts_df = (
        quality_verdicts(spark, medium_dir)
        .filter("n_words <= 1000")
        .join(toxic_df, "doc_id")
    )
    outcomes = values(
        verdicts_df.join(read_corpus(spark, medium_dir), "doc_id"), "text", "kept"
    )
    insult_pattern = re.compile(
        rb"\b(?:%b)\b" % b"|".join(quality.INSULTS), re.IGNORECASE
    )
    verdicts = {
        kept
        for text, kept in outcomes
        if len(insult_pattern.findall(text.encode())) >= 2
    }
    assert verdicts == {False}


@pytest.mark.parametrize(
    ("words", "insults", "rejected"), [(60, 1, False), (60, 2, True), (1200, 2, False)]
)
def test_abusive_rule_rejects_two_insults_unless_text_is_long(words, insults, rejected):
    # The abusive text is synthetic test data.
    text = generate_text(1, words) + " Clown!" * insults
    assert quality.abusive(quality.Text(text.encode())) == rejected


# Each text is deliberately built with one defect to trigger the paired rule.
@pytest.mark.parametrize(
    ("text", "rule"),
    [
        (generate_text(1, 49), quality.too_short),
        (f"{generate_text(1, 30)} " * 3, quality.repeated_phrases),
        (f"{generate_text(1, 30)}\n" * 3, quality.repeated_lines),
        ("a b " * 40, quality.odd_word_length),
        (generate_text(1, 80).replace(" ", " | ", 12), quality.many_symbols),
        (generate_text(1, 80).upper(), quality.shouting),
        (generate_text(1, 60) + " 1.5" * 20, quality.few_letters),
        (generate_text(1, 80) + " Stupid, stupid clown!", quality.abusive),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_each_rule_rejects_violation_and_accepts_clean_text(text, rule):
    assert rule(quality.Text(text.encode()))
    assert not rule(quality.Text(generate_text(2, 50, "xb").encode()))


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    def noop_rule(metrics):
        return False

    def fast_rule(metrics):
        return metrics.n_words % 2 == 0

    def slow_rule(metrics):
        return sum(range(100_000)) > 0

    docs_df = make_documents(spark, [(n, generate_text(n, n)) for n in range(40)])
    profiles = quality.profile_rules(docs_df, [noop_rule, slow_rule, fast_rule])
    assert [(p.rule, p.rejection) for p in profiles] == [
        (fast_rule, 0.5),
        (slow_rule, 1),
        (noop_rule, 0),
    ]


def test_cascade_short_circuits_on_rejection_and_evaluates_udf_once(spark):
    def long_words(metrics):
        return metrics.word_chars / metrics.n_words > 20

    docs_df = make_documents(spark, [(1, None), (2, generate_text(1, 60))])
    evaluated_df = quality.apply_rules(docs_df, [quality.too_short, long_words])
    assert values(evaluated_df, "doc_id", "quality.rejected_by") == [
        (1, "too_short"),
        (2, None),
    ]
    assert (
        get_final_plan(evaluated_df.filter("quality.kept")).count("ArrowEvalPython")
        == 1
    )
