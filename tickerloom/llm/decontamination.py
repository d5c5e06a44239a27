"""Finding benchmark passages in training documents by winnowing, with built-in functions only.

Of the k-word hashes inside each sliding window of words, winnowing (Schleimer, Wilkerson and Aiken,
2003) keeps the smallest. Equal windows keep the same one, so joining the fingerprints of documents
and benchmark finds every shared window while looking up only a fraction of the positions. Each hit
is then extended to the whole windows around it, which are compared word for word.
"""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.array_sql import index_range, let
from tickerloom.llm.rows import row_key
from tickerloom.operators.joins import anti_join, semi_join, splittable_join
from tickerloom.workspace import materialize

# Words are runs of ASCII letters, digits and anything beyond ASCII; only A to Z are lower-cased.
# Java looks listed characters up in a table, which is several times faster than testing ranges.
_SEPARATOR_CHARS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"r'[^{_SEPARATOR_CHARS}]+'"
_LOWERCASE_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_WORDS_SQL = (
    f"coalesce(regexp_extract_all({_LOWERCASE_SQL}, {_WORD_PATTERN}, 0), array())"
)


@dataclass(frozen=True)
class _Winnowing:
    """SQL over the array ``words`` for fingerprints that catch shared runs of ``span`` words."""

    span: int

    @property
    def gram(self) -> int:
        return (self.span + 1) // 2

    @property
    def grams_per_window(self) -> int:
        return self.span - self.gram + 1

    def hash_at(self, position: str) -> str:
        gram = ", ".join(f"words[{position} + {step}]" for step in range(self.gram))
        return f"xxhash64({self.span}, {gram})"

    def positions(self) -> str:
        """Where the smallest hash of each window lies; the first one wins a tie."""
        # The position takes the low half of the hash's bits, so that the minimum carries it along.
        grams = index_range(f"size(words) - {self.gram - 1}")
        ranks = f"transform({grams}, i -> shiftleft({self.hash_at('i')}, 32) + i)"
        windows = index_range(f"size(words) - {self.span - 1}")
        later = "".join(
            f", ranks[i + {step}]" for step in range(1, self.grams_per_window)
        )
        smallest = f"int(least(ranks[i]{later}) & 2147483647)" if later else "i"
        return let(
            "ranks", ranks, f"array_distinct(transform({windows}, i -> {smallest}))"
        )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct (item_id, passage), with the ``span`` of the winnowing that finds it.

    Short items need a shorter span. Spans are halved, so documents are winnowed only a few times.
    """
    starts = index_range(f"greatest(size(words) - {window - 1}, least(size(words), 1))")
    windows = f"transform({starts}, i -> slice(words, i + 1, {window}))"
    spans = ", ".join(
        str(window >> halvings) for halvings in range(window.bit_length())
    )
    return (
        benchmark.selectExpr(
            "item_id", f"explode({let('words', _WORDS_SQL, windows)}) AS words"
        )
        .selectExpr(
            "string(item_id) AS item_id",
            "array_join(words, ' ') AS passage",
            f"array_max(filter(array({spans}), span -> span <= size(words))) AS span",
        )
        .distinct()
    )


def _benchmark_fingerprints(windows: DataFrame, schemes: list[_Winnowing]) -> DataFrame:
    """Return each ``fingerprint`` with the few shapes (``lead``, ``length``) of its windows."""
    lead = " ".join(f"WHEN {s.span} THEN {s.positions()}[0]" for s in schemes)
    fingerprint = " ".join(f"WHEN {s.span} THEN {s.hash_at('lead')}" for s in schemes)
    return (
        windows.selectExpr("span", "split(passage, ' ') AS words")
        .withColumn("lead", F.expr(f"CASE span {lead} END"))
        .selectExpr(
            f"CASE span {fingerprint} END AS fingerprint",
            "lead",
            "size(words) AS length",
        )
        .distinct()
    )


def _document_fingerprints(
    keyed: DataFrame, schemes: list[_Winnowing], window: int
) -> DataFrame:
    """Return each ``fingerprint`` with its ``position`` and the words around it, from ``first``."""

    def fingerprints(scheme: _Winnowing) -> str:
        first = f"greatest(p - {scheme.grams_per_window - 1}, 0)"
        context = f"concat_ws(' ', slice(words, {first} + 1, p + {window} - {first}))"
        return (
            f"transform({scheme.positions()}, p -> struct({scheme.hash_at('p')} AS fingerprint, "
            f"p AS position, {first} AS first, {context} AS context))"
        )

    of_all_schemes = f"concat({', '.join(map(fingerprints, schemes))})"
    return keyed.selectExpr(
        "key", f"inline({let('words', _WORDS_SQL, of_all_schemes)})"
    )


def _find_overlaps(
    keyed: DataFrame, benchmark: DataFrame, window: int, broadcast_rows: int
):
    """Return the windows that occur, as (key, start, length, passage), and the benchmark's."""
    if window < 1:
        raise ValueError("A window must have at least one word.")
    windows = materialize(_benchmark_windows(benchmark, window), "windows")
    spans = sorted(row.span for row in windows.select("span").distinct().collect())
    schemes = [_Winnowing(span) for span in spans or [window]]
    index = materialize(_benchmark_fingerprints(windows, schemes), "fingerprints")
    if index.count() <= broadcast_rows:
        index = F.broadcast(index)
    extended = (
        splittable_join(
            _document_fingerprints(keyed, schemes, window), index, ["fingerprint"]
        )
        .withColumn("start", F.expr("position - lead"))
        .filter("start >= first")
        .selectExpr(
            *("key", "start", "length"),
            "concat_ws(' ', slice(split(context, ' '), start - first + 1, length)) AS passage",
        )
        .filter("size(split(passage, ' ')) = length")
    )
    return semi_join(extended, windows, ["passage"]), windows


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Return per document ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``items``.

    A window is any ``window`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or
    all words of a shorter item. ``spans`` are the maximal runs of words inside occurrences of
    windows (from 0, end exclusive), ``n_hit`` counts those words, and ``items`` lists the items
    concerned, as sorted strings. Up to ``broadcast_rows`` benchmark fingerprints are broadcast, at
    16 bytes of values each; more are joined by a shuffle.

    Null and empty texts have no words, and long ones are read whole. An item without an id hits
    words but is not listed. Every input row gives one row, also with a null or repeated id, and
    repeated items count once. Other columns are ignored. An empty benchmark hits nothing.
    """
    texts = docs.select("doc_id", "text")
    keyed = texts.withColumn("key", row_key(texts))
    hits, windows = _find_overlaps(keyed, benchmark, window, broadcast_rows)
    hits = materialize(hits, "hits")
    starts = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    lasts = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    covered = (
        hits.selectExpr("key", "explode(sequence(start, start + length - 1)) AS word")
        .groupBy("key")
        .agg(F.expr("sort_array(collect_set(word)) AS hit"))
        .selectExpr(
            "key",
            "bigint(size(hit)) AS n_hit",
            f"zip_with({starts}, {lasts}, (a, z) -> struct(a AS start, z + 1 AS end)) AS spans",
        )
    )
    items = (
        splittable_join(hits.select("key", "passage").distinct(), windows, ["passage"])
        .groupBy("key")
        .agg(F.expr("sort_array(collect_set(item_id)) AS items"))
    )
    counted = keyed.selectExpr(
        "key", "doc_id", f"regexp_count(text, {_WORD_PATTERN}) AS n_words"
    )
    return splittable_join(
        counted, covered.join(items, "key"), ["key"], "left"
    ).selectExpr(
        "doc_id",
        "greatest(n_words, 0L) AS n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(items, array()) AS items",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` hits no word, with all their columns."""
    key = row_key(docs.select("doc_id", "text")).alias("key")
    hits, _ = _find_overlaps(
        docs.select(key, "text"), benchmark, window, broadcast_rows
    )
    contaminated = materialize(hits.select("key").distinct(), "contaminated")
    records = docs.select(key, F.struct("*").alias("record"))
    return anti_join(records, contaminated, ["key"]).select("record.*")
