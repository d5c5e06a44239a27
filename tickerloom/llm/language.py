"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample. Executors then classify every byte of every text and
average the probabilities. Texts are split into consecutive windows and processed in batches, so
memory usage does not depend on text length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.gru import PADDING, BiGru
from tickerloom.llm.rows import ragged_range, text_bytes, deterministic_uniform

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_EXCERPT_CHARS = 512
_TRAINING_WINDOW, _TRAINING_WIDTH = 64, 64
_READING_WINDOW, _READING_WIDTH = 256, 768
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.intp)


def has_letter() -> Column:
    """Return whether ``text`` contains a letter in any script; false for null."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and each text's start and end offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data or b"", np.uint8), bounds[:-1], bounds[1:]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a batch of ``length`` lowercased bytes from each start, padded past the text's end."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, _LOWERCASE_TABLE[data.take(positions, mode="clip")], PADDING
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their trained network, which is None if there was no training data."""

    languages: tuple[str, ...]
    network: BiGru | None

    def _read(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and per-byte probabilities for each batch of windows."""
        if self.network is None:
            return
        data, starts, ends = _flatten_texts(texts)
        text_indices, window_indices = ragged_range(
            -((starts - ends) // _READING_WINDOW)
        )
        for i in range(0, len(text_indices), _READING_WIDTH):
            text_idx, window_idx = (
                x[i : i + _READING_WIDTH] for x in (text_indices, window_indices)
            )
            window_starts = starts[text_idx] + window_idx * _READING_WINDOW
            batch = _extract_windows(
                data, window_starts, ends[text_idx], _READING_WINDOW
            )
            yield text_idx, self.network.predict(batch) * (batch != PADDING)[:, None]

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean probability per language; zeros for an empty text."""
        totals = np.zeros((len(texts), len(self.languages)))
        for text_idx, probs in self._read(texts):
            np.add.at(totals, text_idx, probs.sum(axis=0).T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def runs(self, texts: pa.Array) -> Iterator[list[tuple[int, int, str]]]:
        """Yield each text's runs of bytes with the same predicted label, as (start, end, label)."""
        windows = [
            probs.argmax(axis=1).T.astype(np.int16) for _, probs in self._read(texts)
        ]
        labels = np.concatenate(windows or [[]], axis=None)
        offset = 0
        for length in pc.binary_length(texts).to_pylist():
            text_labels = labels[offset : offset + length]
            bounds = [
                *np.flatnonzero(np.diff(text_labels, prepend=-1)).tolist(),
                length,
            ]
            yield [
                (start, end, self.languages[text_labels[start]])
                for start, end in pairwise(bounds)
            ]
            offset += length + -length % _READING_WINDOW


def _training_sample(docs: DataFrame, sample_rows: int, seed: int) -> pa.Table:
    """Return excerpts of at most ``sample_rows`` texts, roughly balanced across languages."""
    labelled = (
        docs.select(F.col("lang").cast("string"), "text").dropna().filter(has_letter())
    )
    # Duplicate texts get the same random draw, so counting distinct draws counts each text once.
    with_draws = labelled.withColumn("draw", deterministic_uniform(F.lit(seed), "text"))
    lang_stats = (
        with_draws.groupBy("lang")
        .agg(F.count_distinct("draw").alias("n"), F.min("draw").alias("lowest"))
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages.")
    lang_stats_df = docs.sparkSession.createDataFrame(lang_stats)
    max_offset = F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(0))
    start = (deterministic_uniform(F.lit(seed + 1), "text") * max_offset).cast(
        "int"
    ) + 1
    return (
        with_draws.join(F.broadcast(lang_stats_df), "lang")
        .withColumn("rank", F.expr("IF(draw = lowest, 0, draw * n)"))
        .filter(F.col("rank") <= sample_rows / max(len(lang_stats), 1))
        .select(
            "rank", "lang", F.substring("text", start, _EXCERPT_CHARS).alias("excerpt")
        )
        .distinct()
        .orderBy("rank", "lang", "excerpt")
        .limit(max(sample_rows, len(lang_stats)))
        .toArrow()
    )


def _training_batches(excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator):
    """Yield batches of random windows and their labels, sampling languages uniformly."""
    data, starts, ends = _flatten_texts(excerpts)
    weights = 1 / np.bincount(labels)[labels]
    while True:
        rows = rng.choice(len(labels), _TRAINING_WIDTH, p=weights / weights.sum())
        max_starts = np.maximum(starts[rows], ends[rows] - _TRAINING_WINDOW)
        window_starts = rng.integers(starts[rows], max_starts, endpoint=True)
        yield _extract_windows(
            data, window_starts, ends[rows], _TRAINING_WINDOW
        ), labels[rows]


def fit_languages(
    docs: DataFrame,
    sample_rows: int = 8000,
    units: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a ``lang`` classifier on 512-character ``text`` excerpts of up to ``sample_rows`` rows.

    Rows with no language or no letters are ignored, and duplicate texts count once. The sample
    depends only on content, not on ids, row order or partitioning. Every language gets at least
    one text, even if there are more languages than ``sample_rows``.
    """
    sample = _training_sample(docs, sample_rows, seed)
    languages = sorted(sample["lang"].unique().to_pylist())
    if not languages:
        return LanguageModel((), None)
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    rng = np.random.default_rng(seed)
    network = BiGru.random(len(languages), units, rng)
    batches = _training_batches(sample["excerpt"].combine_chunks(), labels, rng)
    network.train(batches, np.linspace(0.03, 0.001, steps))
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``language`` struct with the predicted ``label`` and its mean probability, ``score``.

    Each row is scored independently on its full text, without a shuffle, so duplicate rows and
    nulls in other columns pass through. A text that is null or has no letters gets ``und`` with
    score 0, as does every text if the model has no languages. Ties go to the first label in order.
    Empty input gives empty output, and an existing ``language`` column is replaced.
    """

    @F.arrow_udf("label string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        probs = np.column_stack([np.zeros(len(texts)), model.pool(texts)])
        labels = pa.array([UNDETERMINED, *model.languages]).take(probs.argmax(axis=1))
        scores = pa.array(probs.max(axis=1).round(5))
        return pa.StructArray.from_arrays([labels, scores], ["label", "score"])

    input_bytes = F.when(has_letter(), text_bytes()).otherwise(F.lit(b""))
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return docs.withColumn(
        "language", predict_language.asNondeterministic()(input_bytes)
    )


def label_positions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language_runs``: UTF-8 byte ranges (``start``, ``end``) and their predicted ``label``.

    The runs show where a multilingual text switches language. A null or empty text has no runs.
    """
    run_type = pa.struct({"start": pa.int32(), "end": pa.int32(), "label": pa.string()})

    @F.arrow_udf("array<struct<start: int, end: int, label: string>>")
    def predict_runs(texts: pa.Array) -> pa.Array:
        return pa.array(model.runs(texts), pa.list_(run_type))

    return docs.withColumn(
        "language_runs", predict_runs.asNondeterministic()(text_bytes())
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter :func:`identify_languages` to rows in ``languages`` that score at least ``min_score``.

    All of the model's languages are allowed by default. A model with no languages cannot classify
    anything, so in that case only texts without letters are dropped.
    """
    identified = identify_languages(docs, model)
    if not model.languages:
        return identified.filter(has_letter())
    is_allowed = F.col("language.label").isin(
        list(model.languages if languages is None else languages)
    )
    return identified.filter(is_allowed & (F.col("language.score") >= min_score))
