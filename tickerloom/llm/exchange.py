"""Distributed exchange clustering of words for a class bigram model.

Each word is reassigned to the class that maximizes the corpus likelihood (Kneser and Ney, 1993).
Following Uszkoreit and Brants (2008), each round evaluates a third of the words in parallel against
the same class counts. Words are integer IDs, and class 0 is reserved for word 0.

Bigrams stay in tables. The driver and tasks hold only the current class assignments (one byte per
word for up to 256 classes), and the driver also holds the candidate moves.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.packing import pack, pieces, unpack
from tickerloom.llm.rows import collect_array, sum_over_tasks
from tickerloom.workspace import materialize

_ROUNDS_PER_SWEEP = 3
_TOKENS_PER_BLOCK = 1 << 20
_WORDS_AT_ONCE = 2048
_BLOCKS = "block long, size long, planes binary"


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + added) - _n_log_n(counts)


def _n_log_n_delta_by_class(
    counts: np.ndarray, added: np.ndarray, source: np.ndarray
) -> np.ndarray:
    """Return the change in n log n from adding each word (row) to each class (column).

    The count of a word's ``source`` class already includes that word. Most words share a few small
    increments, so each distinct increment is computed only once.
    """
    increments, inverse = np.unique(added, return_inverse=True)
    deltas = _n_log_n_delta(counts, increments[:, None])[inverse]
    deltas[np.arange(len(source)), source] = _n_log_n_delta(
        counts[source] - added, added
    )
    return deltas


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the part of the corpus log-likelihood that depends on the class assignments."""
    marginal_terms = _n_log_n(class_bigrams.sum(axis=0)) + _n_log_n(
        class_bigrams.sum(axis=1)
    )
    return float(_n_log_n(class_bigrams).sum() - marginal_terms.sum())


def exchange_gains(
    class_bigrams: np.ndarray,
    source: int | np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_counts: float | np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood gain from moving a word from class ``source`` to each class.

    ``next_counts`` and ``prev_counts`` count its successors and predecessors by class, excluding
    the word itself; ``self_counts`` counts the word following itself. Multiple words may be passed,
    one per row; each move is evaluated independently.
    """
    shape = next_counts.shape
    totals = class_bigrams.astype(np.float64)
    (source, self_counts), (next_counts, prev_counts) = np.atleast_1d(
        source, self_counts
    ), np.atleast_2d(next_counts, prev_counts)
    gains = np.zeros(next_counts.shape)
    source_idx = (np.arange(len(source)), source)
    # Successor and predecessor counts both contribute to the target class's diagonal cell.
    words, targets = np.nonzero(next_counts * prev_counts + self_counts[:, None] > 0)
    n_next = next_counts[words, targets]
    n_prev = prev_counts[words, targets]
    n_self = self_counts[words]
    diag = totals[targets, targets] - (targets == source[words]) * (
        n_next + n_prev + n_self
    )
    gains[words, targets] = _n_log_n_delta(
        diag + n_next, n_prev + n_self
    ) - _n_log_n_delta(diag, n_prev)
    for matrix, counts, reverse_counts in (
        (totals.T.copy(), next_counts, prev_counts),
        (totals, prev_counts, next_counts),
    ):
        # Only classes that occur next to the word affect the gain.
        is_cross_class = counts > 0
        is_cross_class[source_idx] = False
        for neighbour in np.flatnonzero(is_cross_class.any(axis=0)):
            words = np.flatnonzero(is_cross_class[:, neighbour])
            gains[words] += _n_log_n_delta_by_class(
                matrix[neighbour], counts[words, neighbour], source[words]
            )
        # For the source class, also subtract the word's counts in the opposite direction.
        within_class = counts[source_idx]
        words = np.flatnonzero(within_class)
        remaining = matrix[source[words]] - reverse_counts[words]
        remaining[np.arange(len(words)), source[words]] -= (within_class + self_counts)[
            words
        ]
        gains[words] += _n_log_n_delta(remaining, within_class[words, None])
        gains -= _n_log_n_delta_by_class(
            matrix.sum(axis=0), counts.sum(axis=1) + self_counts, source
        )
    return (gains - gains[source_idx][:, None]).reshape(shape)


def _encode_blocks(
    pairs: np.ndarray, counts: np.ndarray, block_ids: np.ndarray
) -> pa.RecordBatch:
    """Return one row per block, with its pairs and counts byte-shuffled and compressed."""
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max())), kind="stable"
    )
    starts = np.flatnonzero(np.diff(block_ids[order], prepend=-1))
    records = np.column_stack([pairs[order], counts[order]]).view(np.uint8)
    parts = np.split(records, starts[1:])
    return pa.record_batch(
        {
            "block": block_ids[order[starts]],
            "size": [part.size for part in parts],
            "planes": [
                pa.compress(part.T.tobytes(), "zstd", asbytes=True) for part in parts
            ],
        }
    )


def _decode_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a block and return its pairs and counts, sorted by pair."""
    parts = [
        np.frombuffer(pa.decompress(planes, size, "zstd"), np.uint8).reshape(16, -1)
        for size, planes in zip(block["size"].to_pylist(), block["planes"].to_pylist())
    ]
    pairs, counts = np.hstack(parts).T.copy().view(np.int64).T
    order = np.argsort(pairs)
    return pairs[order], counts[order]


def _build_adjacency_lists(sequences: DataFrame, n_blocks: int) -> DataFrame:
    """Return one row per word with its neighbours (``others``) and bigram ``counts``.

    A negative count means the neighbour precedes the word. Bigrams are aggregated before grouping
    by word, so even a very frequent word receives each neighbour only once per direction and row
    size is bounded by the vocabulary size.
    """

    def count_partition(batches):
        for chunk in pieces(batches, "words"):
            words = unpack(chunk["words"], np.int32)[0].astype(np.int64)
            pairs, counts = np.unique(
                np.roll(words, 1) << 32 | words, return_counts=True
            )
            yield _encode_blocks(
                pairs, counts, ((pairs >> 32) + (pairs & 0xFFFFFFFF)) % n_blocks
            )

    def sum_counts(block):
        pairs, counts = _decode_block(block)
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        pairs = pairs[starts]
        counts = np.add.reduceat(counts, starts)
        pairs = np.append(pairs, (pairs & 0xFFFFFFFF) << 32 | pairs >> 32)
        return pa.table(
            _encode_blocks(pairs, np.append(counts, -counts), (pairs >> 32) % n_blocks)
        )

    def group_by_word(block):
        pairs, counts = _decode_block(block)
        words = (pairs >> 32).astype(np.int32)
        neighbours = pairs.astype(np.int32)
        starts = np.flatnonzero(np.diff(words, prepend=-1))
        packed = {"others": pack(neighbours, starts), "counts": pack(counts, starts)}
        return pa.table({"word": words[starts], **packed})

    bigrams = (
        sequences.mapInArrow(count_partition, _BLOCKS)
        .groupBy("block")
        .applyInArrow(sum_counts, _BLOCKS)
    )
    return bigrams.groupBy("block").applyInArrow(
        group_by_word, "word int, others binary, counts binary"
    )


def _unpack_edges(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten adjacency lists into parallel arrays of row indices, neighbours and counts."""
    (neighbours, offsets), (counts, _) = unpack(chunk[1], np.int32), unpack(
        chunk[2], np.int64
    )
    return np.repeat(np.arange(len(chunk)), np.diff(offsets)), neighbours, counts


def _class_bigram_delta(
    words: DataFrame, old_classes: np.ndarray, new_classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the change in class bigram counts; ``words`` must include every reassigned word."""

    def count_partition(batches):
        delta = np.zeros(n_classes**2, np.int64)
        is_moved = old_classes != new_classes
        for chunk in pieces(batches, "counts"):
            chunk = chunk.filter(is_moved[chunk["word"].to_numpy()])
            row_idx, neighbours, counts = _unpack_edges(chunk)
            word_ids = chunk["word"].to_numpy()[row_idx]
            is_first = counts > 0
            # If both words move, count the bigram only for the first to avoid double counting.
            counts = np.abs(counts) * (is_first | ~is_moved[neighbours])
            left = np.where(is_first, word_ids, neighbours)
            right = np.where(is_first, neighbours, word_ids)
            for classes, n in ((new_classes, counts), (old_classes, -counts)):
                np.add.at(
                    delta,
                    classes[left].astype(np.int64) * n_classes + classes[right],
                    n,
                )
        return delta

    return collect_array(sum_over_tasks(words, count_partition), (n_classes, n_classes))


def _find_best_moves(
    words: DataFrame, classes: np.ndarray, class_bigrams: np.ndarray
) -> pa.Table:
    """Return each word's best move if it improves the likelihood, sorted by descending gain."""
    n_classes = len(class_bigrams)

    def compute_gains(chunk):
        word_ids, (row_idx, neighbours, counts) = chunk[
            "word"
        ].to_numpy(), _unpack_edges(chunk)
        col_idx = np.where(
            neighbours == word_ids[row_idx],
            n_classes,
            classes[neighbours].astype(np.int64),
        )
        flat_idx = ((counts < 0) * len(word_ids) + row_idx) * (n_classes + 1) + col_idx
        histogram = np.bincount(
            flat_idx, np.abs(counts), 2 * len(word_ids) * (n_classes + 1)
        )
        next_counts, prev_counts = histogram.reshape(2, len(word_ids), n_classes + 1)
        context_counts = (
            next_counts[:, :n_classes],
            prev_counts[:, :n_classes],
            next_counts[:, n_classes],
        )
        return exchange_gains(class_bigrams, classes[word_ids], *context_counts)

    def propose_moves(batches):
        for chunk in pieces(batches, "counts"):
            bounds = pairwise([*range(0, len(chunk), _WORDS_AT_ONCE), len(chunk)])
            gains = np.concatenate(
                [compute_gains(chunk[start:end]) for start, end in bounds]
            )[:, 1:]
            targets = 1 + gains.argmax(axis=1)
            best_gains = gains.max(axis=1)
            moves = {
                "target": targets.astype(np.int16),
                "gain": best_gains.astype(np.float32),
            }
            yield pa.record_batch({"word": chunk["word"], **moves}).filter(
                best_gains > 1e-6
            )

    moves = words.mapInArrow(
        propose_moves, "word int, target short, gain float"
    ).toArrow()
    return moves.sort_by([("gain", "descending"), ("word", "ascending")])


def cluster_words(
    sequences: DataFrame, n_tokens: int, n_words: int, n_classes: int, sweeps: int
) -> np.ndarray:
    """Return the class of each word, given each text's ``words`` as packed int32 IDs ending in 0.

    ``n_tokens`` is the total token count. Moves that improve the likelihood individually may not
    when applied together. In that case the top half by gain is retried, repeatedly, so the
    likelihood never decreases. The result does not depend on the input partitioning.
    """
    adjacency = _build_adjacency_lists(sequences, 1 + n_tokens // _TOKENS_PER_BLOCK)
    adjacency = adjacency.withColumn("third", F.col("word") % _ROUNDS_PER_SWEEP)
    adjacency = materialize(adjacency, "neighbourhoods", ["third"])
    classes = np.zeros(n_words, np.min_scalar_type(n_classes - 1))
    classes[1:] = np.resize(np.arange(1, n_classes, dtype=classes.dtype), n_words - 1)
    # Compute the initial counts as the delta from having every word in class 0.
    class_bigrams = _class_bigram_delta(
        adjacency, np.zeros_like(classes), classes, n_classes
    )
    class_bigrams[0, 0] += n_tokens
    for _ in range(sweeps):
        previous_classes = classes
        for round_idx in range(_ROUNDS_PER_SWEEP):
            candidates = adjacency.filter(F.col("third") == round_idx)
            moves = _find_best_moves(candidates, classes, class_bigrams)
            while len(moves):
                new_classes = classes.copy()
                new_classes[moves["word"].to_numpy()] = moves["target"].to_numpy()
                new_bigrams = class_bigrams + _class_bigram_delta(
                    candidates, classes, new_classes, n_classes
                )
                if log_likelihood(new_bigrams) > log_likelihood(class_bigrams):
                    classes, class_bigrams = new_classes, new_bigrams
                    break
                moves = moves[: len(moves) // 2]
        if classes is previous_classes:
            break
    return classes
