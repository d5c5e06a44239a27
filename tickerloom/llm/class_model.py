"""Score documents with a class-based trigram model (Brown et al., 1992).

P(word | history) = P(class | previous two classes) * P(word | class). Transition probabilities use
Witten-Bell interpolation, and emission probabilities use additive smoothing.

Every word that meets a minimum count is clustered individually, with no cap on vocabulary size.
Rarer words have too little context to cluster reliably, so they are grouped by suffix into shared
clustering units, which also gives out-of-vocabulary words a class. Every word still keeps its exact
count. The most frequent words are resolved through a fixed-size lookup table in each task, so the
remaining words can be joined to the vocabulary without hot keys.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.exchange import cluster_words
from tickerloom.llm.packing import pack, pieces, unpack
from tickerloom.llm.rows import collect_array, sum_over_tasks, text_bytes
from tickerloom.operators.joins import splittable_join
from tickerloom.workspace import materialize, releasing_shuffles, temporary_tables

# End-of-text token. Words are never empty, so it cannot collide with one.
END = b""

_ENDING = "substring(word, -4)"
_MAX_LISTED_BYTES = 48
_LISTED_WORDS = 1 << 18
_WORDS_PER_BUCKET = 1 << 16
_PIECES_AT_ONCE = 4
_UNLISTED = -1


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield (rows, distinct words, word index per token, row start offsets) for each chunk."""
    for chunk in pieces(batches, "text"):
        # Append a space so that splitting produces the empty END token.
        padded = pc.binary_join_element_wise(chunk["text"].cast(pa.binary()), END, b" ")
        normalized = pc.ascii_ltrim_whitespace(pc.ascii_lower(padded.view(pa.string())))
        tokens = pc.ascii_split_whitespace(normalized)
        words = tokens.values.view(pa.binary()).dictionary_encode()
        yield chunk, words.dictionary, words.indices.to_numpy(), tokens.offsets.to_numpy()[
            :-1
        ]


def _lookup_indices(values: pa.Array, table: pa.Array) -> np.ndarray:
    """Return each value's index in ``table``, or ``len(table)`` if it is missing."""
    return pc.index_in(values, table).fill_null(len(table)).to_numpy().astype(np.int64)


def _tokenize_with_lookup(
    batches: Iterator[pa.RecordBatch], table: pa.Array
) -> Iterator[tuple]:
    """Yield each chunk from :func:`_tokenize` with the indices of its distinct words in ``table``.

    Each lookup rehashes the whole table, so several chunks are batched into one lookup.
    """
    for batch in batches:
        for chunks in batched(_tokenize([batch]), _PIECES_AT_ONCE):
            words = [chunk[1] for chunk in chunks]
            indices = _lookup_indices(pa.concat_arrays(words), table)
            yield from zip(chunks, np.split(indices, np.cumsum(list(map(len, words)))))


def _schema_ddl_without(df: DataFrame, *excluded: str) -> str:
    return ", ".join(
        f"{name} {dtype}" for name, dtype in df.dtypes if name not in excluded
    )


def _encode_trigrams(classes: np.ndarray, n_classes: int) -> np.ndarray:
    """Return the flat index of the class trigram ending at each token; ``END`` resets history."""
    classes = classes.astype(np.int64)
    lag1 = np.roll(classes, 1)
    lag2 = np.where(lag1 == 0, 0, np.roll(classes, 2))
    return (lag2 * n_classes + lag1) * n_classes + classes


@dataclass(frozen=True)
class Vocabulary:
    """Clustering unit IDs for ``END`` (unit 0), words, and the suffixes of rare words."""

    words: DataFrame  # (word, n, unit) for every word in the corpus
    endings: DataFrame  # (ending, ending_unit)
    other: int  # last unit ID: the fallback for rare words whose suffix is also rare


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. Words stay in tables; only ``classes`` grows in memory, one byte per unit."""

    n_tokens: int
    n_distinct: int
    smoothing: float
    units: Vocabulary
    classes: np.ndarray  # class ID per unit
    masses: np.ndarray  # sum of smoothed word counts per class
    transitions: np.ndarray  # P(class | previous two classes), indexed by class trigram
    corpus: DataFrame | None = (
        None  # the documents from which the training rows were selected
    )
    looked_up: DataFrame | None = None  # all rows of ``corpus``, encoded for scoring

    def word_classes(self) -> DataFrame:
        """Return every ``word`` in the corpus with its count ``n`` and its ``word_class``."""
        classes = self.classes

        @F.arrow_udf("long")
        def word_class(units: pa.Array) -> pa.Array:
            return pa.array(classes[units.to_numpy()], pa.int64())

        return self.units.words.select(
            F.col("word").cast("string"), "n", word_class("unit").alias("word_class")
        )


def _most_frequent_words(word_counts: DataFrame, top_k: int) -> pa.Table:
    """Return the most frequent short words, prefiltering by count to limit data transfer."""
    eligible = word_counts.filter(F.length("word").between(1, _MAX_LISTED_BYTES))
    histogram = eligible.groupBy(F.length(F.bin("n")) - 1).count().collect()
    cutoff, n_selected = 1, 0
    for log2_count, n_words in sorted(histogram, reverse=True):
        if n_selected < top_k:
            cutoff = 1 << log2_count
            n_selected = n_selected + n_words
    return (
        eligible.filter(F.col("n") >= cutoff)
        .orderBy(F.desc("n"), "word")
        .limit(top_k)
        .toArrow()
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches):
        for _, words, tokens, _ in _tokenize(batches):
            yield pa.record_batch({"word": words, "n": np.bincount(tokens)})

    partial_counts = texts.mapInArrow(count_partition, "word binary, n long")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


@contextmanager
def _step() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Drop the block's temporary tables on exit; yield a ``materialize`` for the outer scope."""
    outer_context = copy_context()
    with temporary_tables():
        yield partial(outer_context.run, materialize)


def _apply_suffix_fallback(
    words: DataFrame, suffixes: DataFrame, default_unit: int
) -> DataFrame:
    """Fill each null ``unit`` with the unit of the word's suffix, or else ``default_unit``."""
    with_suffix = words.withColumn("ending", F.expr(_ENDING))
    joined = splittable_join(with_suffix, suffixes, ["ending"], "left")
    unit = F.coalesce("unit", "ending_unit", F.lit(default_unit))
    return joined.withColumn("unit", unit).select(*words.columns)


def _build_vocabulary(
    word_counts: DataFrame, n_distinct: int, min_count: int, persist: Callable
) -> Vocabulary:
    """Assign unit IDs to the words, and rare-word suffixes, that meet ``min_count``."""
    words = word_counts.filter(F.length("word") > 0)
    is_frequent = F.col("n") >= min_count
    suffixes = (
        words.filter(~is_frequent)
        .groupBy(F.expr(f"{_ENDING} AS word"))
        .agg(F.sum("n").alias("n"))
    )
    # IDs are assigned independently per bucket, so smaller buckets leave gaps in the ID range.
    n_buckets = 1 + n_distinct // _WORDS_PER_BUCKET
    bucket_window = Window.partitionBy("bucket").orderBy(
        "is_ending", F.desc("n"), "word"
    )
    unit_id = (F.row_number().over(bucket_window) - 1) * n_buckets + F.col("bucket") + 1
    units = materialize(
        words.filter(is_frequent)
        .withColumn("is_ending", F.lit(False))
        .union(suffixes.filter(is_frequent).withColumn("is_ending", F.lit(True)))
        .withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(n_buckets)))
        .select("word", "n", unit_id.cast("int").alias("unit"), "is_ending"),
        "units",
    )
    default_unit = 1 + (units.agg(F.max("unit")).first()[0] or 0)
    suffixes = units.filter("is_ending").selectExpr(
        "word AS ending", "unit AS ending_unit"
    )
    suffixes = persist(suffixes, "endings")
    rare_words = words.filter(~is_frequent).withColumn("unit", F.lit(None).cast("int"))
    vocabulary = (
        units.filter("NOT is_ending")
        .drop("is_ending")
        .union(_apply_suffix_fallback(rare_words, suffixes, default_unit))
        .union(
            word_counts.filter(F.col("word") == F.lit(END)).withColumn("unit", F.lit(0))
        )
    )
    return Vocabulary(persist(vocabulary, "vocabulary"), suffixes, default_unit)


def _lookup_frequent_words(
    texts: DataFrame, units: Vocabulary, smoothing: float, listed_words: int
):
    """Resolve each row's frequent words in memory and return the remaining words in ``rare``."""
    end_count = (
        units.words.filter(F.col("word") == F.lit(END)).agg(F.sum("n")).first()[0] or 0
    )
    frequent = _most_frequent_words(units.words, listed_words)
    lookup_words = pa.concat_arrays(
        [pa.array([END]), frequent["word"].combine_chunks()]
    )
    lookup_units = np.concatenate(
        [[0], frequent["unit"].to_numpy(), [_UNLISTED]]
    ).astype(np.int32)
    counts = np.concatenate([[end_count], frequent["n"].to_numpy()])

    def encode_partition(batches):
        is_known = np.append(counts > 0, 0)
        log_counts = np.append(np.log10(counts + smoothing), 0)
        for (chunk, words, tokens, starts), word_idx in _tokenize_with_lookup(
            batches, lookup_words
        ):
            token_idx = word_idx[tokens]
            rare_positions = np.flatnonzero(token_idx == len(lookup_words))
            offsets = np.searchsorted(rare_positions, [*starts, len(tokens)]).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    **{
                        name: chunk[name]
                        for name in chunk.column_names
                        if name != "text"
                    },
                    "known": np.add.reduceat(is_known[token_idx], starts),
                    "log_counts": np.add.reduceat(log_counts[token_idx], starts),
                    "units": pack(lookup_units[token_idx], starts),
                    "rare": pa.ListArray.from_arrays(
                        offsets, words.take(tokens[rare_positions])
                    ),
                }
            )

    schema = f"""{_schema_ddl_without(texts, "text")}, known long, log_counts double, units binary,
        rare array<binary>"""
    return texts.mapInArrow(encode_partition, schema)


def _look_up(
    texts: DataFrame, units: Vocabulary, smoothing: float, listed_words: int
) -> DataFrame:
    """Look up every token, replacing ``text`` with (n_known, log_counts, units, rare_units).

    :func:`_build_unit_sequence` merges the last two columns.
    """
    encoded = _lookup_frequent_words(texts, units, smoothing, listed_words)
    encoded = materialize(
        encoded.withColumn("row", F.monotonically_increasing_id()), "looked-up"
    )
    rare_words = encoded.select("row", F.posexplode("rare").alias("place", "word"))
    joined = splittable_join(rare_words, units.words, ["word"], "left")
    rare_by_row = (
        _apply_suffix_fallback(joined, units.endings, units.other)
        .selectExpr("row", "n", "shiftleft(bigint(place), 32) + unit AS placed_unit")
        .repartition("row")
        .groupBy("row")
        .agg(
            F.count("n").alias("rare_known"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + smoothing)).alias(
                "rare_log_counts"
            ),
            F.sort_array(F.collect_list("placed_unit")).alias("rare_units"),
        )
    )
    return encoded.join(rare_by_row.hint("merge"), "row", "left").selectExpr(
        *texts.drop("text").columns,
        "known + coalesce(rare_known, 0) AS n_known",
        "log_counts + coalesce(rare_log_counts, 0) AS log_counts",
        *("units", "rare_units"),
    )


def _build_unit_sequence(
    units: pa.Array, rare_units: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit ID of every token in a chunk, and each row's start offset."""
    partial_units, offsets = unpack(units, np.int32)
    sequence = partial_units.copy()
    sequence[partial_units == _UNLISTED] = rare_units.flatten().to_numpy() & 0xFFFFFFFF
    return sequence, offsets[:-1]


def _merge_unit_sequences(encoded: DataFrame) -> DataFrame:
    """Merge ``units`` and ``rare_units`` into ``words``, the packed unit IDs of all tokens."""
    unit_cols = ["units", "rare_units"]

    def merge_partition(batches):
        for chunk in pieces(batches, "units"):
            words = pack(*_build_unit_sequence(chunk["units"], chunk["rare_units"]))
            yield chunk.drop_columns(unit_cols).append_column("words", words)

    return encoded.mapInArrow(
        merge_partition, f"{_schema_ddl_without(encoded, *unit_cols)}, words binary"
    )


def _class_totals(units: Vocabulary, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """Count tokens and distinct words per class, reserving one unseen word per shared unit."""

    def count_partition(batches):
        token_counts, vocab_sizes = totals = np.zeros((2, n_classes), np.int64)
        for batch in batches:
            class_ids = classes[batch["unit"].to_numpy()]
            np.add.at(token_counts, class_ids, batch["n"].to_numpy())
            np.add.at(vocab_sizes, class_ids, 1)
        return totals

    members = units.words.select("unit", "n").union(
        units.endings.selectExpr("ending_unit", "0L")
    )
    _, vocab_sizes = totals = collect_array(
        sum_over_tasks(members, count_partition), (2, n_classes)
    )
    vocab_sizes[0] = 1
    vocab_sizes[classes[units.other]] += 1
    return totals


def _count_class_trigrams(
    sequences: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_partition(batches):
        counts = np.zeros(n_classes**3, np.int64)
        for chunk in pieces(batches, "words"):
            np.add.at(
                counts,
                _encode_trigrams(
                    classes[unpack(chunk["words"], np.int32)[0]], n_classes
                ),
                1,
            )
        return counts

    return collect_array(sum_over_tasks(sequences, count_partition), (n_classes,) * 3)


def witten_bell(counts: np.ndarray, lower_order: np.ndarray) -> np.ndarray:
    """Return Witten-Bell interpolated probabilities along the last axis.

    Histories with more distinct successors give more weight to ``lower_order``.
    """
    n_types = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_types * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_types
    )


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    min_count: int = 5,
    sweeps: int = 4,
    smoothing: float = 0.1,
    training: Column | None = None,
) -> ClassModel:
    """Fit a model by counting all tokens in ``text`` and clustering the words into ``n_classes``.

    Words that occur at least ``min_count`` times are evaluated individually in every exchange
    sweep. Rarer words are grouped by their last four bytes, and fall back to a single shared unit
    only if that suffix is also below ``min_count``.

    Text is split on ASCII whitespace, with A-Z lowercased and one ``END`` appended. Null text is
    treated as empty, and duplicate rows are each counted. Ties between words use byte order.

    If ``training`` is given, only rows where it is true are used for fitting. All rows are then
    encoded and materialized with their ``doc_id``, so scoring ``docs`` skips the vocabulary lookup.
    """
    if n_classes < 2:
        raise ValueError(
            "There must be a class for the end of a text and at least one for words."
        )
    if training is None:
        corpus = None
        extra_cols = [F.lit(True).alias("training")]
    else:
        corpus = docs
        extra_cols = ["doc_id", training.alias("training")]
    texts = docs.select(*extra_cols, text_bytes().alias("text"))
    encoded_corpus = None
    with releasing_shuffles(docs.sparkSession):
        with _step() as persist:
            word_counts = materialize(
                _count_words(texts.filter("training")), "word-counts"
            )
            n_tokens, n_distinct = word_counts.selectExpr(
                "coalesce(sum(n), 0)", "count(*)"
            ).first()
            units = _build_vocabulary(word_counts, n_distinct, min_count, persist)
        with _step() as persist_for_scoring:
            with _step() as persist:
                encoded = _merge_unit_sequences(
                    _look_up(texts, units, smoothing, _LISTED_WORDS)
                )
                if corpus is None:
                    encoded = persist(encoded, "sequences")
                else:
                    encoded = persist_for_scoring(encoded, "sequences")
                    encoded_corpus = encoded.selectExpr(
                        *("doc_id", "n_known", "log_counts"),
                        *(
                            "words AS units",
                            "CAST(array() AS array<long>) AS rare_units",
                        ),
                    )
            sequences = encoded.filter("training").select("words")
            classes = cluster_words(
                sequences, n_tokens, units.other + 1, n_classes, sweeps
            )
            trigrams = _count_class_trigrams(sequences, classes, n_classes)
    token_counts, vocab_sizes = _class_totals(units, classes, n_classes)
    masses = token_counts + smoothing * vocab_sizes
    transitions = witten_bell(
        trigrams, witten_bell(trigrams.sum(axis=0), masses / masses.sum())
    )
    return ClassModel(
        n_tokens,
        n_distinct,
        smoothing,
        units,
        classes,
        masses,
        transitions,
        corpus,
        encoded_corpus,
    )


def score_documents(
    docs: DataFrame, model: ClassModel, listed_words: int = _LISTED_WORDS
) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, unigram_score, score, perplexity) for every row.

    Scores are log10 probabilities of the whole text: ``unigram_score`` uses word counts only, and
    ``score`` uses the full model. ``listed_words`` caps the lookup table sent to each task and does
    not affect results. If ``docs`` is ``model.corpus``, the rows encoded during fitting are reused.

    Null or empty text is scored as a single ``END`` token. Each input row produces one output row,
    even with a null or duplicate ID. Other columns are ignored. Empty input returns empty output,
    and a model fitted on an empty table still produces finite scores.
    """
    classes = model.classes
    nonempty = model.masses > 0
    class_terms = np.zeros_like(model.transitions)
    class_terms[..., nonempty] = np.log10(
        model.transitions[..., nonempty] / model.masses[nonempty]
    )

    def score_partition(batches):
        for chunk in pieces(batches, "units"):
            sequence, starts = _build_unit_sequence(chunk["units"], chunk["rare_units"])
            trigrams = _encode_trigrams(classes[sequence], len(class_terms))
            yield pa.record_batch(
                {
                    **{
                        name: chunk[name]
                        for name in ("doc_id", "n_known", "log_counts")
                    },
                    "n_tokens": np.diff([*starts, len(sequence)]),
                    "class_terms": np.add.reduceat(
                        class_terms.ravel()[trigrams], starts
                    ),
                }
            )

    if docs is model.corpus:
        encoded = model.looked_up
    else:
        texts = docs.select("doc_id", text_bytes().alias("text"))
        encoded = _look_up(texts, model.units, model.smoothing, listed_words)
    schema = f"""doc_id {encoded.dtypes[0][1]}, n_known long, log_counts double, n_tokens long,
        class_terms double"""
    log_total = math.log10(model.n_tokens + model.smoothing * (model.n_distinct + 1))
    return (
        encoded.mapInArrow(score_partition, schema)
        .selectExpr(
            *("doc_id", "n_tokens", "n_known"),
            f"log_counts - n_tokens * {log_total!r}D AS unigram_score",
            "log_counts + class_terms AS score",
        )
        .withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
    )
