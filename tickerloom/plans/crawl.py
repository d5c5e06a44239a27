"""Crawl diagnostics: funnel drop-off from search hit to directory, and hit arrival metrics."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.conversions import MICROS_PER_SECOND, to_utc_date
from tickerloom.operators.joins import splittable_join
from tickerloom.operators.picking import descending, first_per_key, timestamp_descending
from tickerloom.operators.running import OrderedGroups
from tickerloom.plans import discovery
from tickerloom.plans.answers import filter_within_retry_limit
from tickerloom.plans.enrichment import merge_responses
from tickerloom.schemas import ASSET_TYPES, INSTRUMENT_KEY
from tickerloom.settings import DEFAULT_MAX_RETRIES
from tickerloom.sources.tables import Feeds
from tickerloom.workspace import materialize

# Sentinel new-row count for a batch that had no symbols to fetch.
NOTHING_TO_FETCH = -1


def _with_failure_reason(
    pairs: DataFrame, feeds: Feeds, directory: DataFrame, max_retries: int
):
    """Add ``stored`` and ``reason`` (the first failed stage) to distinct (type, symbol) pairs.

    Each table is scanned once and aggregated to one row per pair, with a null type for validation
    results. Each window partition therefore holds only the few types of one symbol.
    """
    response_key = ["symbol", "lower(quote_type) AS type"]
    statuses = [
        directory.selectExpr(*INSTRUMENT_KEY, "true AS stored"),
        feeds.symbol_checks.selectExpr("symbol", "valid IS NOT true AS refused"),
        filter_within_retry_limit(feeds.quote_types, max_retries).selectExpr(
            *response_key, "attempt AS described"
        ),
        filter_within_retry_limit(feeds.market_quotes, max_retries).selectExpr(
            *response_key, "attempt AS quoted"
        ),
        pairs.withColumn("asked", F.lit(True)),
    ]
    statuses = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), statuses
    )
    min_aggs = [
        F.min(name).alias(name)
        for name in statuses.columns
        if name not in INSTRUMENT_KEY
    ]
    symbol_minimums = {
        f"symbol_{name}": F.min(name).over(Window.partitionBy("symbol"))
        for name in ("refused", "described", "quoted")
    }
    return (
        statuses.groupBy(*INSTRUMENT_KEY)
        .agg(*min_aggs)
        .withColumns(symbol_minimums)
        .filter("asked")
        .selectExpr(
            *pairs.columns,
            "stored IS NOT NULL AS stored",
            """CASE WHEN symbol_refused IS NULL THEN 'unchecked'
                    WHEN symbol_refused THEN 'invalid'
                    WHEN coalesce(symbol_described, symbol_quoted) IS NULL THEN 'unanswered'
                    WHEN (described = symbol_described OR quoted = symbol_quoted) IS NOT true
                    THEN 'other_type' END AS reason""",
        )
    )


def build_crawl_funnel(
    feeds: Feeds, directory: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES
) -> DataFrame:
    """Count the symbols that pass each stage from hit to saved instrument, per search type."""
    hit_counts = feeds.search_hits.groupBy(
        F.col("search_type").alias("type"), "symbol"
    ).agg(F.count_distinct("pos").alias("hits"))
    return (
        _with_failure_reason(hit_counts, feeds, directory, max_retries)
        .withColumn("new", F.expr("symbol IS NOT NULL AND NOT stored"))
        .fillna({"reason": "none"})
        .groupBy(F.col("type").alias("search_type"))
        .agg(
            F.sum("hits").alias("hits"),
            F.count("symbol").alias("symbols"),
            F.count_if("new").alias("new_symbols"),
            F.expr(
                "count_if(new AND reason NOT IN ('unchecked', 'invalid')) AS valid_symbols"
            ),
            F.expr(
                "count_if(new AND reason IN ('other_type', 'none')) AS answered_symbols"
            ),
            F.expr("count_if(new AND reason = 'none') AS kept_symbols"),
        )
    )


def build_skip_list(
    feeds: Feeds, directory: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES
) -> DataFrame:
    """Return the symbols fetched in multiple runs but never saved, with the failure reason."""
    recurring_symbols = (
        discovery.symbol_hits(feeds.search_hits)
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.count_distinct("run_id").alias("runs"),
            F.max("fetched_at").alias("last_hit"),
        )
        .filter("runs >= 2")
    )
    return (
        _with_failure_reason(recurring_symbols, feeds, directory, max_retries)
        .filter("NOT stored AND reason IS NOT NULL")
        .selectExpr("type AS search_type", "symbol", "runs", "reason", "last_hit")
    )


def crosstab_asset_types(hits: DataFrame, quote_types: DataFrame) -> DataFrame:
    """Cross-tabulate the search type against the type in each symbol's latest description."""
    latest_types = first_per_key(
        quote_types.withColumn("answered_type", F.lower("quote_type")),
        ["symbol"],
        [timestamp_descending("fetched_at"), descending("pos")],
        ["answered_type"],
    )
    total = F.sum("symbols").over(Window.partitionBy("search_type"))
    return (
        discovery.found_symbols(hits, types=None)
        .join(latest_types, "symbol")
        .groupBy(F.col("type").alias("search_type"), "answered_type")
        .agg(F.count("*").alias("symbols"))
        .withColumn("share", F.col("symbols") / total)
    )


def candidates_with_first_batch(
    hits: DataFrame, batch_cols: Sequence[str], directory: DataFrame, checks: DataFrame
) -> DataFrame:
    """Materialize the candidates in symbol hits, each with the ``first`` batch it appeared in."""
    first_seen = hits.groupBy(*INSTRUMENT_KEY).agg(
        F.min(F.struct(*batch_cols)).alias("first")
    )
    return materialize(
        discovery.filter_candidates(first_seen, directory, checks), "candidates"
    )


def attribute_rows_to_batches(
    hits: DataFrame, candidates: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Return the new-row count (``new_data``) for each type and batch with candidates to fetch.

    A candidate's ``new_rows`` are attributed to the first batch that found it, since later batches
    see it as already stored. A candidate with no rows is never stored, so every batch that finds it
    fetches it again and counts zero rows.
    """
    batch_cols = candidates.schema["first"].dataType.names
    row_counts = new_rows.groupBy(*INSTRUMENT_KEY).count()
    outcomes = materialize(
        candidates.join(row_counts, list(INSTRUMENT_KEY), "left"), "outcomes"
    )
    empty_fetches = splittable_join(
        hits, outcomes.filter("count IS NULL"), INSTRUMENT_KEY, "left_semi"
    )
    return (
        outcomes.select("type", "first.*", "count")
        .union(empty_fetches.selectExpr("type", *batch_cols, "0 AS count"))
        .groupBy("type", *batch_cols)
        .agg(F.sum("count").alias("new_data"))
    )


def batch_metrics(
    requests: DataFrame,
    feeds: Feeds,
    directory: DataFrame,
    types: Sequence[str] = ASSET_TYPES,
    max_retries: int = DEFAULT_MAX_RETRIES,
) -> DataFrame:
    """Count the keywords queried and new rows produced per run, type and batch.

    A batch reports 0 if its fetches produced no rows, or ``NOTHING_TO_FETCH`` if it had no symbols
    to fetch.
    """
    batch_key = ["run_id", "type", "batch"]
    hits = discovery.symbol_hits(feeds.search_hits, types)
    candidates = candidates_with_first_batch(
        hits, ["run_id", "batch"], directory, feeds.symbol_checks
    )
    row_counts = attribute_rows_to_batches(
        hits, candidates, merge_responses(feeds, candidates, max_retries)
    )
    return (
        requests.withColumnRenamed("search_type", "type")
        .groupBy(*batch_key)
        .agg(F.count_distinct("query").alias("lookup_queries"))
        .join(row_counts, batch_key, "left")
        .fillna({"new_data": NOTHING_TO_FETCH})
    )


def arrival_lags(hits: DataFrame) -> DataFrame:
    """Compute daily statistics on how far hits lag behind the latest event time seen so far.

    This is the lateness that a watermark would have to allow.
    """
    arrivals = OrderedGroups.of(
        hits.select("pos", "fetched_at").distinct(), [], ["pos"]
    )
    lag_seconds = F.expr(
        f"(unix_micros(newest) - unix_micros(fetched_at)) DIV {MICROS_PER_SECOND}"
    )
    return (
        arrivals.running_max("newest", F.col("fetched_at"))
        .rows.withColumn("lag", lag_seconds)
        .groupBy(to_utc_date("fetched_at").alias("day"))
        .agg(
            F.count("*").alias("hits"),
            F.expr("count_if(lag > 60) AS over_minute"),
            F.expr("count_if(lag > 3600) AS over_hour"),
            F.expr("count_if(lag > 86400) AS over_day"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def find_heavy_hitters(hits: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Return the symbols that account for at least ``min_share`` of all hits, with exact counts.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives, and
    a second pass counts only those. Neither pass shuffles the long tail of rare symbols.
    """
    symbols = hits.filter("symbol IS NOT NULL").select("symbol")
    candidates = symbols.freqItems(["symbol"], min_share / 2).first()[0]
    return (
        symbols.groupBy(
            F.when(F.col("symbol").isin(candidates), F.col("symbol")).alias("symbol")
        )
        .agg(F.count("*").alias("hits"))
        .agg(
            F.expr("collect_list(struct(symbol, hits)) AS counts"),
            F.sum("hits").alias("total_hits"),
        )
        .select(F.inline("counts"), "total_hits")
        .filter(f"symbol IS NOT NULL AND hits >= total_hits * {min_share}")
    )
