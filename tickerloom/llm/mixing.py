"""Weighted mixing of sources, in blocks with a fixed number of words.

Each source's documents are concatenated and split into blocks. For every output shard, a
multinomial draw sets how many slots each source fills. A source's blocks are sampled in
pseudorandom order, with a new permutation per epoch, and slots are joined to blocks on block index.
Only sizes are shuffled until :meth:`Mix.blocks` or :meth:`Mix.whole_documents` fetches the texts.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.array_sql import let
from tickerloom.llm.rows import (
    expand_copies,
    ragged_range,
    row_key,
    deterministic_uniform,
)
from tickerloom.operators.joins import splittable_join
from tickerloom.operators.running import OrderedGroups
from tickerloom.workspace import materialize

# Sources are weighted individually, so the source table is treated as configuration and broadcast.
MAX_SOURCES = 100_000

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), r'[^\x20\x09-\x0D]+', 0)"
_SOURCES_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "stream": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
    }
)

Weights = Mapping[str | None, float]


def round_robin_weights(*pattern: float) -> Callable[[Sequence[str | None]], Weights]:
    """Return a function that assigns the given weights to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_epochs`` times a size."""
    caps = [Fraction(max_epochs) * size for size in sizes]
    active_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    targets = [0.0] * len(sizes)
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for i in sorted(active_weights, key=lambda i: caps[i] / active_weights[i]):
        target = min(caps[i], remaining * active_weights[i] / remaining_weight)
        targets[i] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - active_weights[i]
    return targets


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser (Steele, Lea and Flood, 2014)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range
    (Black and Rogaway, 2002), so no lookup table is needed. Out-of-range indices are unchanged.
    """
    values, sizes, keys = (array.astype(np.uint64) for array in (indices, sizes, keys))
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(values < sizes)
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(6):
            key = _splitmix64_finalize(key + 1)
            left, right = right, left ^ (_splitmix64_finalize(right ^ key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class BlockSchedule:
    """Assignment of source blocks to output slots. Each shard can be computed independently."""

    sizes: np.ndarray
    targets: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def source_blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_words)

    @property
    def quotas(self) -> np.ndarray:
        """The total number of blocks each source contributes."""
        epochs, remainder = np.divmod(self.targets, np.maximum(self.sizes, 1))
        return epochs * self.source_blocks - (-remainder // self.block_words)

    @property
    def n_shards(self) -> int:
        return math.ceil(self.quotas.sum() / self.shard_blocks)

    def draws(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts for all earlier shards and for this shard.

        Bisects the shard range down to one shard, with a multinomial draw for the first half at
        each step. Draws that exceed a source's quota are resampled, so the totals are exact.
        """
        start, end = 0, self.n_shards
        prior_counts = np.zeros_like(self.sizes)
        quotas = self.quotas
        while end - start > 1:
            middle = (start + end) // 2
            rng = np.random.default_rng([self.seed, start, end])
            counts = np.zeros_like(quotas)
            while missing := (middle - start) * self.shard_blocks - counts.sum():
                capacity = quotas - counts
                counts += np.minimum(
                    rng.multinomial(missing, capacity / capacity.sum()), capacity
                )
            if shard < middle:
                end, quotas = middle, counts
            else:
                start = middle
                prior_counts = prior_counts + counts
                quotas = quotas - counts
        return prior_counts, quotas

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return the shard's slots, each with its source ``block`` and word count (``fill``)."""
        prior_counts, counts = self.draws(shard)
        stream, position = ragged_range(counts)
        size = self.sizes[stream]
        epoch, index = np.divmod(
            prior_counts[stream] + position, self.source_blocks[stream]
        )
        keys = _splitmix64_finalize(
            (stream << 32 | epoch).astype(np.uint64)
        ) ^ np.uint64(self.seed)
        # A source's partial block comes last in each epoch, so all earlier draws are full blocks.
        epoch_words = np.minimum(size, self.targets[stream] - epoch * size)
        return pa.record_batch(
            {
                "shard": np.full(len(stream), shard),
                "slot": np.random.default_rng([self.seed, shard]).permutation(
                    len(stream)
                ),
                "stream": stream,
                "block": permute(index, size // self.block_words, keys),
                "fill": np.minimum(
                    epoch_words - index * self.block_words, self.block_words
                ),
            }
        )


@dataclass(frozen=True)
class Mix:
    """A sampled mix of sources.

    ``pieces`` maps each ``shard`` and ``slot`` to its document slices: ``n_words`` words of
    document ``doc_id``, starting at ``first_word`` and placed at ``offset`` in the block.
    """

    keyed: DataFrame
    sized: DataFrame
    pieces: DataFrame

    def _usage(self) -> DataFrame:
        sampled_words = self.pieces.groupBy("key", "copy").agg(
            F.sum("n_words").alias("taken")
        )
        return self.sized.join(sampled_words, ["key", "copy"], "left").fillna(
            {"taken": 0}
        )

    def usage(self) -> DataFrame:
        """Return each input row's size, source size and target, and words sampled (``taken``)."""
        return self._usage().select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``shard``, ``slot``, ``source`` and the ``words`` array."""
        slices = self.pieces.groupBy("key", "copy").agg(
            F.expr(
                "collect_list(struct(shard, slot, source, offset, first_word, n_words)) AS cuts"
            )
        )
        texts = self.keyed.select("key", "record.text").dropDuplicates(["key"])
        slice_words_sql = (
            "transform(cuts, c -> struct(c, slice(w, c.first_word + 1, c.n_words)))"
        )
        sorted_slices_sql = "sort_array(collect_list(struct(cut.offset, words)))"
        return (
            splittable_join(slices, texts, ["key"])
            .selectExpr(
                f"inline({let('w', _WORDS_SQL, slice_words_sql)}) AS (cut, words)"
            )
            .groupBy("cut.shard", "cut.slot", "cut.source")
            .agg(F.expr(f"flatten({sorted_slices_sql}.words) AS words"))
        )

    def whole_documents(self) -> DataFrame:
        """Return the input rows with their full texts, repeated as often as they were sampled.

        A partially sampled document is either included in full or dropped, with an inclusion
        probability close to the sampled fraction (Pareto sampling; Rosen, 1997). Each source stays
        within half a document of its target.
        """
        usage = materialize(
            self._usage()
            .filter("taken > 0")
            .selectExpr(
                "key", "copy", "stream", "size", "taken", "taken % size AS part"
            ),
            "usage",
        )
        uniform = deterministic_uniform("key", "copy")
        odds_ratio = (
            uniform / (1 - uniform) * (F.col("size") - F.col("part")) / F.col("part")
        )
        partial_docs = usage.filter("part > 0").withColumn("odds", odds_ratio)
        ordered = OrderedGroups.of(partial_docs, ["stream"], ["odds", "key", "copy"])
        partial_totals = F.broadcast(
            partial_docs.groupBy("stream").agg(F.sum("part").alias("owed"))
        )
        rounded_up = (
            ordered.running_sum("filled", F.col("size"))
            .rows.join(partial_totals, "stream")
            .filter("filled - size / 2 <= owed")
            .selectExpr("key", "1L AS times")
        )
        repeats = usage.selectExpr("key", "taken div size AS times").union(rounded_up)
        copy_counts = repeats.groupBy("key").agg(F.sum("times").alias("copies"))
        sampled_docs = self.keyed.dropDuplicates(["key"]).join(copy_counts, "key")
        return expand_copies(sampled_docs).select("record.*")


def _plan_sources(
    doc_stats: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    budget: float,
    max_epochs: float,
) -> pa.Table:
    totals = doc_stats.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")))
    size_by_source = dict(totals.limit(MAX_SOURCES + 1).collect())
    if len(size_by_source) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources; group them before mixing."
        )
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    weight_by_source = weights(names) if callable(weights) else weights
    sizes = [size_by_source[name] for name in names]
    source_weights = [weight_by_source.get(name, 0) for name in names]
    targets = capped_targets(sizes, source_weights, budget * sum(sizes), max_epochs)
    return pa.table(
        [names, list(range(len(names))), sizes, targets], schema=_SOURCES_SCHEMA
    )


def _pack_into_blocks(sized: DataFrame, block_words: int) -> DataFrame:
    """Return one row per block a document overlaps, with its ``start`` offset in that block.

    The offset is negative if the document began in an earlier block.
    """
    ordered = OrderedGroups.of(sized.filter("size > 0"), ["stream"], ["key", "copy"])
    blocks_sql = (
        f"sequence((end - size) div {block_words}, (end - 1) div {block_words})"
    )
    return (
        ordered.running_sum("end", F.col("size"))
        .rows.withColumn("block", F.expr(f"explode({blocks_sql})"))
        .withColumn("start", F.expr(f"end - size - block * {block_words}"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 512,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Sample a mix of ``budget`` times the word count of ``docs``, allocated to sources by weight.

    ``weights`` maps each ``source`` to its weight (0 if absent), or is a function that builds this
    mapping from the sorted sources (nulls last). No word is sampled more than ``ceil(max_epochs)``
    times. Each source meets its target word count exactly, so its last block and last draw may be
    partial. The mix depends on the rows and the seed, not on row order or partitioning.

    Words are delimited by ASCII whitespace. Null or empty texts are never sampled, and long texts
    span multiple blocks. Null is treated as a regular source, ids may be null, and duplicate rows
    count as separate documents. Other columns may have any names. Empty input gives an empty mix.
    """
    keyed = docs.select(row_key(docs).alias("key"), F.struct("*").alias("record"))
    doc_stats = materialize(
        keyed.select("key", "record.doc_id", "record.source", "record.text")
        .selectExpr(
            "key",
            "doc_id",
            "string(source) AS source",
            f"bigint(size({_WORDS_SQL})) AS size",
        )
        .groupBy("key", "doc_id", "source", "size")
        .agg(F.count("*").alias("copies")),
        "census",
    )
    sources = _plan_sources(doc_stats, weights, budget, max_epochs)
    sources_df = F.broadcast(docs.sparkSession.createDataFrame(sources))
    sized = splittable_join(
        expand_copies(doc_stats), sources_df, ["source"], match_nulls=True
    )

    targets = np.rint(sources["target"].to_numpy()).astype(np.int64)
    schedule = BlockSchedule(
        sources["source_size"].to_numpy(), targets, block_words, shard_blocks, seed
    )

    def generate_slots(batches):
        for batch in batches:
            yield from map(schedule.slots, batch["id"].to_pylist())

    slots = docs.sparkSession.range(schedule.n_shards).mapInArrow(
        generate_slots, "shard long, slot long, stream long, block long, fill long"
    )
    # Force a sort-merge join: Spark would estimate the size of the slots from the small shard
    # range and broadcast them.
    pieces = (
        slots.hint("merge")
        .join(_pack_into_blocks(sized, block_words), ["stream", "block"])
        .selectExpr(
            *("shard", "slot", "source", "doc_id", "key", "copy"),
            "greatest(start, 0) AS offset",
            "int(greatest(-start, 0)) AS first_word",
            "int(least(start + size, fill) - greatest(start, 0)) AS n_words",
        )
    )
    return Mix(keyed, sized, pieces.filter("n_words > 0"))
