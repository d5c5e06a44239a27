"""Find maximal repeats in a few excerpts using the LCP interval tree of an enhanced suffix array.

In a suffix array with longest common prefix (LCP) lengths, suffixes that share a prefix form an
interval. The intervals nest as a tree that can be traversed in one pass with a stack (Abouelhoda,
Kurtz and Ohlebusch, 2004). An interval's prefix cannot be extended to the right. If the bytes
preceding its occurrences differ, it cannot be extended to the left either, so it is maximal.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple


class Excerpt(NamedTuple):
    """The bytes around an anchor at offset ``lead``. Repeats are aligned at the anchor."""

    digest: int
    lead: int
    data: bytes


class Suffix(NamedTuple):
    """An excerpt's suffix starting at ``offset``; ``before`` is the preceding byte, if any."""

    data: bytes
    before: bytes
    digest: int
    offset: int


def common_prefix(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(a), len(b))
    difference = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (difference.bit_length() + 7) // 8


def maximal_intervals(
    suffixes: Sequence[Suffix], min_length: int
) -> Iterator[tuple[int, slice]]:
    """Yield each maximal repeat's length and its interval in the sorted ``suffixes``."""
    lcp_array = [common_prefix(a.data, b.data) for a, b in pairwise(suffixes)]
    open_intervals = [(0, 0)]
    last_left_change = 0
    for end, lcp in enumerate([*lcp_array, 0], start=1):
        start = end - 1
        while lcp < open_intervals[-1][0]:
            length, start = open_intervals.pop()
            if length >= min_length and last_left_change > start:
                yield length, slice(start, end)
        if lcp > open_intervals[-1][0]:
            open_intervals.append((lcp, start))
        if lcp and not suffixes[end].before == suffixes[end - 1].before != b"":
            last_left_change = end


def _longest_matches(strings: list[bytes]) -> tuple[list[int], set[int]]:
    """Return each string's maximum LCP length with any other, and the set of all LCP lengths."""
    max_lcps, lcp_lengths = [0] * len(strings), set()
    for a, b in pairwise(sorted(range(len(strings)), key=strings.__getitem__)):
        lcp = common_prefix(strings[a], strings[b])
        max_lcps[a], max_lcps[b] = max(max_lcps[a], lcp), lcp
        lcp_lengths.add(lcp)
    return max_lcps, lcp_lengths


def maximal_repeats(
    excerpts: Sequence[Excerpt], min_length: int
) -> Iterator[tuple[int, list]]:
    """Yield the length and occurrences (as suffixes) of each maximal repeat spanning the anchor.

    The suffix array is sparse: a maximal repeat can only start where two excerpts diverge to the
    left of the anchor, and only in excerpts with long enough matches in both directions.
    """
    left_lengths, branch_distances = _longest_matches(
        [e.data[: e.lead][::-1] for e in excerpts]
    )
    right_lengths, _ = _longest_matches([e.data[e.lead :] for e in excerpts])
    for distance in branch_distances:
        suffixes = []
        for (digest, lead, data), left_len, right_len in zip(
            excerpts, left_lengths, right_lengths
        ):
            if min_length - right_len <= distance <= left_len:
                offset = lead - distance
                suffixes.append(
                    Suffix(data[offset:], data[:offset][-1:], digest, offset)
                )
        suffixes.sort()
        for length, interval in maximal_intervals(suffixes, min_length):
            yield length, suffixes[interval]
