"""Finding and redacting personal data, with built-in functions only and without a shuffle.

Generous patterns propose overlapping spans. Those whose format leaves no doubt are taken as they
are. Boosted trees judge the others by their format and their context, and a calibrated threshold
per kind selects among them.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.array_sql import let, prefix_scan
from tickerloom.llm.boosting import BoostedTrees, fit_trees
from tickerloom.llm.pii_candidates import FEATURES_SQL, PII_KINDS, candidates_sql

_GREATEST_TEMPLATE = "greatest({}, {})"
_REDACTION_TAG_SQL = "'[' || upper(s.kind) || ']'"


@dataclass(frozen=True)
class PiiDetector:
    """Calibrated trees, and the probability from which a candidate of each kind is redacted."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def threshold_for_precision(
    chances: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """The lowest threshold, from one half, whose selection has the given precision."""
    for threshold in np.arange(50, 100) / 100:
        selected = labels[chances >= threshold]
        if selected.sum() >= precision * len(selected):
            break
    return float(threshold)


def fit_detector(
    labelled: DataFrame, precision: float = 0.98, sample_rows: int = 50_000
) -> PiiDetector:
    """Fit on at most ``sample_rows`` candidates of ``text``, given ``spans`` (kind, start, end).

    A candidate is right if it equals a true span. The candidates of a quarter of the texts are held
    back to calibrate the probabilities and to set each kind's threshold for ``precision``.
    """
    is_true = (
        "exists(spans, s -> s.kind = c.kind AND s.start = c.start AND s.end = c.end)"
    )
    described = f"""struct(c.kind AS kind, c.start AS start, {FEATURES_SQL} AS features,
        coalesce({is_true}, false) AS label)"""
    sample = (
        labelled.selectExpr(
            "xxhash64(text) AS lot", f"inline({candidates_sql(described)})"
        )
        .orderBy("lot", "start", "kind", "features")
        .limit(sample_rows)
        .toArrow()
    )
    kinds = sample["kind"].to_numpy()
    labels = sample["label"].to_numpy()
    held_back = sample["lot"].to_numpy() % 4 == 0
    if held_back.all() or not held_back.any():
        raise ValueError(
            "The labelled texts hold too few candidates to fit and calibrate on."
        )
    features = np.stack(sample["features"].to_numpy())
    trees = fit_trees(features[~held_back], labels[~held_back])
    trees = trees.calibrated(features[held_back], labels[held_back])
    chances = trees.probabilities(features)
    thresholds = {}
    for kind in PII_KINDS:
        rows = held_back & (kinds == kind)
        thresholds[kind] = threshold_for_precision(
            chances[rows], labels[rows], precision
        )
    return PiiDetector(trees, thresholds)


def _spans_sql(detector: PiiDetector) -> str:
    chance = let("features", FEATURES_SQL, detector.trees.probability_sql("features"))
    scored = candidates_sql(
        f"""struct(c.start AS start, -c.end AS longest, NOT certain AS learned,
            IF(certain, 0D, 1 - {chance}) AS doubt, c.end AS end, c.kind AS kind)"""
    )
    threshold = " ".join(
        f"WHEN '{kind}' THEN {at!r}D" for kind, at in detector.thresholds.items()
    )
    is_selected = f"NOT s.learned OR 1 - s.doubt >= CASE s.kind {threshold} END"
    outermost = "filter(selected, (s, i) -> NOT s.learned OR i = 0 OR s.end > get(reach, i - 1))"
    outermost = let("reach", prefix_scan("selected.end", _GREATEST_TEMPLATE), outermost)
    outermost = let(
        "selected", f"sort_array(filter({scored}, s -> {is_selected}))", outermost
    )
    return f"""transform({outermost}, s -> struct(s.kind AS kind, s.start AS start, s.end AS end,
        1 - s.doubt AS probability, s.learned AS learned))"""


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add ``pii``, the spans of personal data in ``text``, in the order of their starts.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive), ``probability``, and
    ``learned``, which is false where the format alone decided. Such spans always stay, even if they
    overlap; a learned span goes if it lies within another, and the likelier of two equal ones wins.

    Every row is searched on its own whole text, so repeated rows and null ids pass through. A null
    or empty text has no spans, an empty table stays empty, and a column called ``pii`` is replaced.
    """
    # Behind a generator, the search is not copied into every expression that uses its result.
    return docs.withColumn("pii", F.explode(F.array(F.expr(_spans_sql(detector)))))


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add ``pii`` as :func:`find_personal_data` does, and put a tag like ``[EMAIL]`` for each span.

    Overlapping spans become one tag, that of the first. A null text stays null.
    """
    done = "coalesce(get(reach, i - 1), 0)"
    gap = f"array_join(slice(chars, {done} + 1, s.start - {done}), '')"
    tagged = f"transform(pii, (s, i) -> IF(s.start < {done}, '', {gap} || {_REDACTION_TAG_SQL}))"
    rest = "slice(chars, array_max(reach) + 1, size(chars))"
    rebuilt = let(
        "reach",
        prefix_scan("pii.end", _GREATEST_TEMPLATE),
        f"concat_ws('', {tagged}, {rest})",
    )
    rebuilt = let("chars", "split(text, '')", rebuilt)
    redacted = F.expr(f"IF(size(pii) > 0, {rebuilt}, text)")
    return detect_pii(docs, detector).withColumn("text", redacted)
