"""Forecast how many new symbols each untried keyword would find.

A search matches instruments whose symbol or short name starts with the keyword. New symbols fall
into two groups:

* *pending* symbols, returned by other searches but missing from the directory, are counted;
* *unseen* symbols, which no search has returned yet, are estimated per type and allocated to
  keywords following the distribution of known symbols. A keyword's share is smoothed towards its
  parent's share times the frequency of its last character. Both are in turn smoothed towards a
  uniform distribution, so every keyword has a nonzero share even if its parent has no matches.

A search returns only a fraction of its matches. This fraction, the capture rate, is estimated per
type from successfully queried keywords of the same length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.keywords import (
    ALPHABET,
    keyword_at,
    keyword_count,
    longest_keyword_prefix,
)
from tickerloom.operators.joins import (
    anti_join,
    flag_matching,
    semi_join,
    splittable_join,
)
from tickerloom.operators.running import OrderedGroups
from tickerloom.plans.coverage import estimate_unseen
from tickerloom.plans.directory import of_types
from tickerloom.plans.discovery import symbol_hits
from tickerloom.plans.requests import HTTP_OK
from tickerloom.schemas import ASSET_TYPES, INSTRUMENT_KEY
from tickerloom.settings import require_at_least
from tickerloom.workspace import materialize

# Weight of the character-frequency prior, as a pseudocount of symbols under the parent keyword.
SMOOTHING = 10

# Additive smoothing pseudocount for each parent keyword and each last character.
PRIOR = 0.1

_KEYWORD_KEY = ["type", "query"]


def _count_known_matches(hits: DataFrame, stored: DataFrame, length: int) -> DataFrame:
    """Count each keyword's ``known`` and ``pending`` matches, and the pending ones it ``found``."""
    seen = symbol_hits(hits).selectExpr(*INSTRUMENT_KEY, "short_name", "query AS asked")
    texts = seen.unionByName(
        stored.select(*INSTRUMENT_KEY, "short_name"), allowMissingColumns=True
    )
    matches = (
        of_types(texts, ASSET_TYPES)
        .withColumn("text", F.explode(F.array("symbol", "short_name")))
        .withColumn("query", longest_keyword_prefix("text", length))
        .filter(F.length("query") == length)
        .groupBy(*_KEYWORD_KEY, "symbol")
        .agg(F.expr("bool_or(asked <=> query) AS found"))
    )
    return (
        flag_matching(matches, stored, INSTRUMENT_KEY, "stored")
        .groupBy(*_KEYWORD_KEY)
        .agg(
            F.count("*").alias("known"),
            F.expr("count_if(NOT stored) AS pending"),
            F.expr("count_if(found AND NOT stored) AS found"),
        )
    )


def _with_shares(matches: DataFrame, length: int) -> DataFrame:
    """Return all keywords of ``length`` per type, with a ``share`` that sums to 1 per type."""
    indexes = matches.sparkSession.range(
        keyword_count(length - 1), keyword_count(length)
    )
    parts = {
        "parent": F.left("query", F.lit(length - 1)),
        "character": F.right("query", F.lit(1)),
    }
    keywords = (
        indexes.select(keyword_at("id", length).alias("query"))
        .withColumn("type", F.explode(F.lit(list(ASSET_TYPES))))
        .join(matches, _KEYWORD_KEY, "left")
        .withColumns(parts)
    )
    groupings = {"parent_known": ["parent"], "uses": ["character"], "type_known": []}
    for name, keys in groupings.items():
        totals = (
            matches.withColumns(parts)
            .groupBy("type", *keys)
            .agg(F.sum("known").alias(name))
        )
        keywords = splittable_join(keywords, totals, ["type", *keys], "left")
    p_parent = f"(parent_known + {PRIOR}D) / (type_known + {PRIOR * len(ALPHABET) ** (length - 1)}D)"
    p_char = f"(uses + {PRIOR}D) / (type_known + {PRIOR * len(ALPHABET)}D)"
    p_char_given_parent = (
        f"(known + {SMOOTHING} * {p_char}) / (parent_known + {SMOOTHING})"
    )
    counts = keywords.fillna(0, ["known", "pending", "found", *groupings])
    return counts.withColumn("share", F.expr(f"{p_parent} * {p_char_given_parent}"))


def forecast_yield(
    requests: DataFrame, hits: DataFrame, stored: DataFrame, length: int = 3
) -> DataFrame:
    """Rank the untried keywords of ``length`` within each type by ``expected_new_symbols``.

    The highest forecast ranks first. ``expected_total`` is the running sum in rank order, which is
    the expected yield for a budget of ``rank`` requests.
    """
    require_at_least(2, length=length)
    requests = requests.withColumnRenamed("search_type", "type")
    unseen = estimate_unseen(hits).selectExpr(
        "search_type AS type", "unseen AS type_unseen"
    )
    matches = materialize(_count_known_matches(hits, stored, length), "known-matches")
    keywords = materialize(
        splittable_join(
            _with_shares(matches, length), unseen, ["type"], "left"
        ).selectExpr(
            *_KEYWORD_KEY,
            "found",
            "pending",
            "coalesce(type_unseen, 0) * share AS unseen",
        ),
        "keyword-pools",
    )
    capture_rates = (
        semi_join(keywords, requests.filter(F.col("status") == HTTP_OK), _KEYWORD_KEY)
        .groupBy("type")
        .agg(F.expr("(sum(found) + 1) / (sum(pending) + 1) AS capture_rate"))
    )
    untried = splittable_join(
        anti_join(keywords, requests, _KEYWORD_KEY), capture_rates, ["type"], "left"
    )
    expected = F.expr("coalesce(capture_rate, 1) * (pending + unseen)")
    ordered = OrderedGroups.of(
        untried.withColumns({"expected": expected, "shortfall": -expected}),
        ["type"],
        ["shortfall", "query"],
    )
    ranked = (
        ordered.running_sum("rank", F.lit(1))
        .running_sum("total", F.col("expected"))
        .rows
    )
    return ranked.selectExpr(
        *_KEYWORD_KEY,
        "rank",
        "pending AS pending_symbols",
        "unseen AS unseen_symbols",
        "expected AS expected_new_symbols",
        "total AS expected_total",
    )
