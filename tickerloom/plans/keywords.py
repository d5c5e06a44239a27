"""Search planning: generate keywords and match them against the stored directory."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.functions.keywords import (
    ALPHABET,
    is_keyword,
    keyword_at,
    keyword_count,
    longest_keyword_prefix,
    prefixes,
)
from tickerloom.operators.joins import flag_matching, semi_join
from tickerloom.plans.directory import of_types
from tickerloom.plans.discovery import symbol_hits
from tickerloom.plans.requests import HTTP_OK
from tickerloom.schemas import ASSET_TYPES, INSTRUMENT_KEY
from tickerloom.settings import DEFAULT_BATCH_SIZE, require_at_least
from tickerloom.workspace import materialize

_SHUFFLE_STEPS = 4

# Maximum keyword length in the adaptive plan's first pass; doubles with each subsequent pass.
_INITIAL_DEPTH = 8


def _with_shuffled_position(df: DataFrame, count: int, seed: int) -> DataFrame:
    """Add ``place``, a seeded permutation of ``id``, without a sort or a Spark shuffle.

    The number of keywords is always a multiple of 19, so each index maps to a cell in a 19-column
    grid. Rotating each row by a hash of its index, then each column, is invertible and hence a
    permutation (a Feistel network).
    """
    width = len(ALPHABET) // 2
    height = count // width
    grid = df.withColumns(
        {"x": F.expr(f"id % {width}"), "y": F.expr(f"id DIV {width}")}
    )
    for step in range(_SHUFFLE_STEPS):
        grid = grid.withColumn(
            "x", F.expr(f"pmod(x + hash({seed}, {step}, y), {width})")
        )
        grid = grid.withColumn(
            "y", F.expr(f"pmod(y + xxhash64({seed}, {step}, x) % {height}, {height})")
        )
    return grid.selectExpr("id", f"y * {width} + x AS place")


def batched_keywords(
    spark: SparkSession,
    query_length: int,
    batch_size: int = DEFAULT_BATCH_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return every keyword up to ``query_length`` with its 1-based batch number.

    Only the last batch can be partial. Keyword order is randomized to balance search hits across
    batches and is deterministic for a given seed.
    """
    require_at_least(1, query_length=query_length, batch_size=batch_size)
    require_at_least(0, seed=seed)
    count = keyword_count(query_length)
    return _with_shuffled_position(spark.range(count), count, seed).select(
        keyword_at("id", query_length).alias("query"),
        F.expr(f"CAST(place DIV {batch_size} + 1 AS INT)").alias("batch"),
    )


def with_last_answered(keywords: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``last_answered``: when each keyword was last sent successfully, for any asset type."""
    successful_requests = requests.filter(F.col("status") == HTTP_OK)
    latest = successful_requests.groupBy("query").agg(
        F.max("sent_at").alias("last_answered")
    )
    return keywords.join(latest, "query", "left")


def request_budget(
    requests: DataFrame, max_length: int = 4, types: Sequence[str] = ASSET_TYPES
) -> DataFrame:
    """Count required, previously successful and pending searches per type and query length."""
    successful_queries = (
        requests.filter((F.col("status") == HTTP_OK) & is_keyword("query", max_length))
        .selectExpr("search_type AS type", "query")
        .transform(of_types, types)
        .distinct()
        .selectExpr("type", "length(query) AS query_length", "1 AS keywords")
    )
    zero_counts = (
        requests.sparkSession.range(1, max_length + 1, numPartitions=1)
        .withColumn("type", F.explode(F.lit(list(types))))
        .selectExpr("type", "CAST(id AS INT) AS query_length", "0 AS keywords")
    )
    keyword_counts = F.lit(
        [keyword_count(length) for length in range(1, max_length + 1)]
    )
    cumulative_window = Window.partitionBy("type").orderBy("query_length")
    return (
        zero_counts.union(successful_queries)
        .groupBy("type", "query_length")
        .agg(F.sum("keywords").alias("keywords"))
        .select(
            "type",
            "query_length",
            F.element_at(keyword_counts, F.col("query_length"))
            .cast("long")
            .alias("requests"),
            F.sum("keywords").over(cumulative_window).alias("answered"),
        )
        .withColumn("pending", F.expr("requests - answered"))
    )


def _searched_texts(directory: DataFrame, name_cols: Sequence[str]) -> DataFrame:
    """Explode each row into one row per searchable field: the symbol and ``name_cols``."""
    texts = F.posexplode(F.array("symbol", *name_cols)).alias("field", "text")
    return directory.select(*INSTRUMENT_KEY, texts).withColumn(
        "is_symbol", F.col("field") == 0
    )


def match_keywords(
    directory: DataFrame, query_length: int = 2, types: Sequence[str] = ASSET_TYPES
) -> DataFrame:
    """Simulate all keyword searches by prefix-matching symbols and names in the directory.

    Exploding each text into its prefixes avoids generating and joining the full keyword set.
    """
    return (
        _searched_texts(of_types(directory, types), ["short_name", "long_name"])
        .withColumn("keyword", longest_keyword_prefix("text", query_length))
        .withColumn("query", F.explode(prefixes("keyword", 1, query_length)))
        .groupBy("type", "query", "symbol")
        .agg(
            F.expr("bool_or(is_symbol) AS by_symbol"),
            F.expr("bool_or(NOT is_symbol) AS by_name"),
        )
    )


def unreachable_instruments(directory: DataFrame, hits: DataFrame) -> DataFrame:
    """List the instruments that no keyword matches, and whether a search returned them anyway."""
    unreachable = (
        _searched_texts(directory, ["short_name", "long_name"])
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.count_if(longest_keyword_prefix("text", 1) != "").alias("matching_texts")
        )
        .filter("matching_texts = 0")
        .select(*INSTRUMENT_KEY)
    )
    return flag_matching(unreachable, symbol_hits(hits), INSTRUMENT_KEY, "ever_hit")


def adaptive_keywords(
    directory: DataFrame, max_matches: int = 10, types: Sequence[str] = ASSET_TYPES
) -> DataFrame:
    """Plan keywords by extending only prefixes that match more than ``max_matches`` symbols.

    A keyword never has more matches than its parent prefix, so it is included exactly when its
    parent is split. This lets one pass count many lengths at once. Only texts whose longest counted
    prefix is still split enter the next pass, which doubles the maximum length.
    """
    texts = _searched_texts(of_types(directory, types), ["short_name"]).select(
        *INSTRUMENT_KEY, longest_keyword_prefix("text").alias("keyword")
    )
    counts_per_pass = []
    min_length, max_length = 1, _INITIAL_DEPTH
    while True:
        prefix_counts = materialize(
            texts.withColumn(
                "query", F.explode(prefixes("keyword", min_length, max_length))
            )
            .groupBy("type", "query")
            .agg(F.count_distinct("symbol").alias("matches"))
            .withColumn("is_split", F.col("matches") > max_matches),
            "keyword-counts",
        )
        counts_per_pass.append(prefix_counts)
        frontier = prefix_counts.filter(f"is_split AND length(query) = {max_length}")
        if frontier.isEmpty():
            break
        texts = texts.withColumn("query", F.substring("keyword", 1, max_length))
        texts = materialize(
            semi_join(texts, frontier, ["type", "query"]), "crowded-texts"
        )
        min_length = max_length + 1
        max_length = 2 * max_length

    counts = reduce(DataFrame.union, counts_per_pass)
    parents = counts.filter("is_split").withColumnRenamed("query", "parent")
    children = counts.withColumn("parent", F.expr("left(query, length(query) - 1)"))
    extensions = children.join(parents, ["type", "parent"], "left_semi").select(
        *counts.columns
    )
    return counts.filter("length(query) = 1").union(extensions)
