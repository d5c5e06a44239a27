"""Hamming distance search over 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m parts and assign thresholds of at least -1 that sum to distance - m + 1. Two
fingerprints within the distance are then within the threshold in at least one part (Qin et al.,
2018). Any such allocation is valid, so each fingerprint uses the one with the fewest estimated
candidates, avoiding parts where it is close to many others. Correlated bits are grouped in the same
part, which makes these dense regions easy to avoid.

Each part's index is partitioned into cells by its leading bits. A probe is routed to the cells
within its threshold, where the remaining bits are enumerated and candidates are verified against
the full fingerprint.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.rows import collect_array, ragged_range, sum_over_tasks
from tickerloom.operators.joins import splittable_join
from tickerloom.workspace import materialize

BITS = 64

_INDEXED = -1  # sentinel radius marking a row as an index entry rather than a probe
_HALF_BITS = 16
_MIN_CELL_BITS = 6
_ENTRIES_PER_CELL = 8192
_PROBE_BATCH_SIZE = 1 << 10
_PAIR_BATCH_SIZE = 1 << 20


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Return one row of 64 bits per value, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _extract_bits(values: np.ndarray, bits: list[int]) -> np.ndarray:
    """Pack the given bits of each value into an integer key, least significant bit first."""
    keys = np.zeros(len(values), np.uint64)
    for position, bit in enumerate(bits):
        keys |= (values >> bit & 1) << position
    return keys.view(np.int64)


def _split_in_half(bits: list[int]) -> tuple[list[int], list[int]]:
    return bits[: len(bits) // 2], bits[len(bits) // 2 :]


def _bit_flip_masks(width: int, count: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``count`` bits set."""
    masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(width), count)
    ]
    return np.array(masks, np.int64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, count) for count in range(radius + 1))


def choose_part_count(n_fingerprints: int, distance: int) -> int:
    """Choose two or three parts, whichever has the lower estimated cost.

    Two parts need more probes than three, but each probe returns fewer false positives.
    """

    def estimate_cost(parts: int) -> float:
        width = BITS // parts
        probes = sum(
            _hamming_ball_size(width, (distance - part) // parts)
            for part in range(parts)
        )
        return probes * (1 + n_fingerprints / 2**width)

    return min((2, 3), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, n: int, parts: int
) -> list[list[int]]:
    """Split the bits into equal-width parts, given their pairwise ``cooccurrence`` counts.

    Each part greedily adds the unassigned bit that is most correlated with its current bits.
    """
    mean = np.diag(cooccurrence) / max(n, 1)
    std = np.sqrt(mean * (1 - mean)) + 1e-9
    correlation = np.abs(cooccurrence / max(n, 1) - np.outer(mean, mean)) / np.outer(
        std, std
    )
    unassigned, groups = list(range(BITS)), []
    for part in range(parts):
        group = []
        while len(group) < (BITS + part) // parts:
            scores = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds with full recall, indexed by (part, fingerprint).

    ``costs[part, t + 1]`` is the cost of threshold t, for t from -1 to the distance. Thresholds
    start at -1, and dynamic programming distributes distance + 1 increments across the parts.
    """
    _, steps, n = costs.shape
    best, choices = costs[0], []
    for cost in costs[1:]:
        options = [best[total::-1] + cost[: total + 1] for total in range(steps)]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        best = np.array([option.min(axis=0) for option in options])
    remaining, allocated = np.full(n, steps - 1), []
    for choice in reversed(choices):
        allocated.append(choice[remaining, np.arange(n)])
        remaining = remaining - allocated[-1]
    return np.array([remaining, *reversed(allocated)]) - 1


def _union_sets(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each (a, b) pair in place; ``labels`` maps a node to its set's minimum."""
    while (disjoint := labels[a] != labels[b]).any():
        a, b = labels[a[disjoint]], labels[b[disjoint]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots := labels[labels], labels):
            labels[:] = roots


def _iter_key_matches(
    query_keys: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs where ``query_keys`` match the sorted ``keys``."""
    starts = np.searchsorted(keys, query_keys)
    counts = np.searchsorted(keys, query_keys, "right") - starts
    split_points = np.flatnonzero(np.diff(np.cumsum(counts) // _PAIR_BATCH_SIZE)) + 1
    for batch in np.split(np.arange(len(query_keys)), split_points):
        query_idx, offsets = ragged_range(counts[batch])
        yield batch[query_idx], starts[batch][query_idx] + offsets


def _iter_candidate_pairs(
    labels, probes, query_keys, entries, keys
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe, entry) node pairs that have equal keys and may not be connected yet.

    The caller updates ``labels`` between yields. A dense cluster quickly merges into one set,
    after which its members are no longer compared with each other.
    """
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch, batch_keys = (
            x[start : start + _PROBE_BATCH_SIZE] for x in (probes, query_keys)
        )
        dominant_label = np.bincount(labels[batch]).argmax()
        in_dominant = labels[batch] == dominant_label
        outside_dominant = labels[entries] != dominant_label
        for probe_mask, entry_mask in (
            (in_dominant, outside_dominant),
            (~in_dominant, slice(None)),
        ):
            for probe_idx, entry_idx in _iter_key_matches(
                batch_keys[probe_mask], keys[entry_mask]
            ):
                yield batch[probe_mask][probe_idx], entries[entry_mask][entry_idx]


@dataclass(frozen=True)
class PigeonholeIndex:
    """Layout for indexing and probing fingerprints; its size is independent of their count."""

    parts: list[list[int]]
    neighbours: (
        np.ndarray
    )  # neighbour counts, indexed by (part, half, exact distance, value)
    n: int
    distance: int

    @property
    def cell_bits(self) -> int:
        target_bits = max(_MIN_CELL_BITS, (self.n // _ENTRIES_PER_CELL).bit_length())
        return min(target_bits, *map(len, self.parts))

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Estimate lookups plus candidates per threshold, assuming independent halves of a part."""
        costs = np.zeros((len(self.parts), self.distance + 2, len(values)))
        for cost, bits, tables in zip(costs, self.parts, self.neighbours):
            low, high = (
                t[:, _extract_bits(values, half)]
                for t, half in zip(tables, _split_in_half(bits))
            )
            for dist in range(self.distance + 1):
                candidates = (low[: dist + 1] * high[dist::-1]).sum(axis=0) / self.n
                cost[dist + 1] = cost[dist] + math.comb(len(bits), dist) + candidates
        return costs

    def _visits(
        self, values: np.ndarray, part: int, threshold: np.ndarray
    ) -> Iterator[tuple]:
        cells = _extract_bits(values, self.parts[part][-self.cell_bits :])
        signed = values.view(np.int64)
        yield cells, signed, np.full(len(values), _INDEXED)
        for dist in range(threshold.max(initial=-1) + 1):
            active = np.flatnonzero(threshold >= dist)
            for flip_mask in _bit_flip_masks(self.cell_bits, dist):
                yield cells[active] ^ flip_mask, signed[active], threshold[
                    active
                ] - dist

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entries, and its probes with their remaining radius."""
        for batch in batches:
            values = _to_uint64(batch["fingerprint"])
            for part, threshold in enumerate(allocate_thresholds(self.costs(values))):
                for cell, value, radius in self._visits(values, part, threshold):
                    columns = [np.full(len(cell), part), cell, value, radius]
                    yield pa.record_batch(
                        columns, ["part", "cell", "fingerprint", "radius"]
                    )

    def link(self, tile: pa.Table) -> pa.Table:
        """Find and verify candidates within a cell, and return a spanning forest of the matches."""
        values = _to_uint64(tile["fingerprint"])
        radius = tile["radius"].to_numpy()
        bits = self.parts[tile["part"][0].as_py()][: -self.cell_bits]
        keys = _extract_bits(values, bits)
        order = np.argsort(keys)
        keys, radius = keys[order], radius[order]
        nodes, node_ids = np.unique(values[order], return_inverse=True)
        entries = node_ids[radius == _INDEXED]
        entry_keys = keys[radius == _INDEXED]
        labels = np.arange(len(nodes))
        for dist in range(radius.max() + 1 if len(entries) else 0):
            probes = node_ids[radius >= dist]
            probe_keys = keys[radius >= dist]
            for flip_mask in _bit_flip_masks(len(bits), dist):
                query_keys = probe_keys ^ flip_mask
                matched = (
                    entry_keys.take(
                        np.searchsorted(entry_keys, query_keys), mode="clip"
                    )
                    == query_keys
                )
                for a, b in _iter_candidate_pairs(
                    labels, probes[matched], query_keys[matched], entries, entry_keys
                ):
                    within_distance = (
                        np.bitwise_count(nodes[a] ^ nodes[b]) <= self.distance
                    )
                    _union_sets(labels, a[within_distance], b[within_distance])
        nodes = nodes.view(np.int64)
        non_root = nodes != nodes[labels]
        return pa.table({"a": nodes[non_root], "b": nodes[labels][non_root]})


def build_index(
    fingerprints: DataFrame, distance: int, parts: int | None = None
) -> PigeonholeIndex:
    """Build the index layout from bit statistics of the distinct ``fingerprint`` values."""

    def count_bit_pairs(batches):
        cooccurrence = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            bits = to_bit_matrix(_to_uint64(batch["fingerprint"])).astype(np.float64)
            cooccurrence += (bits.T @ bits).astype(np.int64)
        return cooccurrence

    n = fingerprints.count()
    cooccurrence = collect_array(
        sum_over_tasks(fingerprints, count_bit_pairs), (BITS, BITS)
    )
    groups = group_correlated_bits(
        cooccurrence, n, parts or choose_part_count(n, distance)
    )
    half_bits = max(len(_split_in_half(bits)[1]) for bits in groups)
    if half_bits > _HALF_BITS:
        raise ValueError("The bits must be split into at least two parts.")
    shape = (len(groups), 2, 1 << half_bits)

    def build_half_histograms(batches):
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for histograms, bits in zip(counts, groups):
                for histogram, half in zip(histograms, _split_in_half(bits)):
                    np.add.at(
                        histogram,
                        _extract_bits(_to_uint64(batch["fingerprint"]), half),
                        1,
                    )
        return counts

    neighbours = np.zeros((len(groups), 2, distance + 1, 1 << half_bits))
    neighbours[:, :, 0] = collect_array(
        sum_over_tasks(fingerprints, build_half_histograms), shape
    )
    for bit in range(half_bits):
        neighbours[:, :, 1:] += neighbours[
            :, :, :-1, np.arange(1 << half_bits) ^ 1 << bit
        ]
    return PigeonholeIndex(groups, neighbours, max(n, 1), distance)


def link_fingerprints(
    fingerprints: DataFrame,
    distance: int,
    parts: int | None = None,
    tile_rows: int = 65_536,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within ``distance``.

    ``fingerprints`` must be materialized and deduplicated. A skewed cell with more than
    ``tile_rows`` entries or probes is split into tiles that together cover every probe-entry pair.
    """
    index = build_index(fingerprints, distance, parts)
    route_schema = "part long, cell long, fingerprint long, radius long"
    routed = fingerprints.mapInArrow(index.route, route_schema)
    skewed_cells = (
        routed.groupBy("part", "cell")
        .agg(
            F.expr(f"count_if(radius = {_INDEXED}) div {tile_rows} + 1 AS entry_tiles"),
            F.expr(f"count_if(radius > {_INDEXED}) div {tile_rows} + 1 AS probe_tiles"),
        )
        .filter("entry_tiles * probe_tiles > 1")
    )

    def assign_tiles(count_col: str, is_salted_side: str):
        salt_sql = f"array(pmod(xxhash64(fingerprint), {count_col}))"
        return F.expr(
            f"explode(IF({is_salted_side}, {salt_sql}, sequence(0, {count_col} - 1)))"
        )

    return (
        splittable_join(
            routed, materialize(skewed_cells, "crowded"), ["part", "cell"], "left"
        )
        .fillna(1, ["entry_tiles", "probe_tiles"])
        .withColumn("entry_tile", assign_tiles("entry_tiles", f"radius = {_INDEXED}"))
        .withColumn("probe_tile", assign_tiles("probe_tiles", f"radius > {_INDEXED}"))
        .drop("entry_tiles", "probe_tiles")
        .groupBy("part", "cell", "entry_tile", "probe_tile")
        .applyInArrow(lambda tile: index.link(tile), "a long, b long")
    )
