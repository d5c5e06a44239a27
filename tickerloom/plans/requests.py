"""Latency and failure metrics for search requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.conversions import MICROS_PER_SECOND
from tickerloom.functions.keywords import keyword_count
from tickerloom.operators.picking import descending, first_per_key, timestamp_descending
from tickerloom.operators.running import OrderedGroups

# HTTP status codes; timed-out requests have a null status.
HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def unanswered_searches(requests: DataFrame) -> DataFrame:
    """List each run's searches that never succeeded, with details of the last attempt."""
    renamed = requests.withColumnsRenamed(
        {"status": "last_status", "sent_at": "last_sent_at"}
    )
    search_key = ["run_id", "search_type", "query"]
    last_attempt_cols = ["batch", "last_status", "last_sent_at"]
    searches = first_per_key(
        renamed,
        search_key,
        [timestamp_descending("last_sent_at"), descending("request_id")],
        last_attempt_cols,
        tries=F.count("*"),
        answers=F.count_if(F.col("last_status") == HTTP_OK),
    )
    return searches.filter("answers = 0").select(
        *search_key, "tries", *last_attempt_cols
    )


def latency_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency of successful searches per type and query length."""
    quantiles = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        requests.filter((F.col("status") == HTTP_OK) & F.isnotnull("elapsed_ms"))
        .groupBy("search_type", F.length("query").alias("query_length"))
        .agg(F.count("*").alias("requests"), quantiles.alias("ms"))
        .selectExpr(
            "search_type",
            "query_length",
            "requests",
            "ms[0] AS p50_ms",
            "ms[1] AS p95_ms",
            "ms[2] AS p99_ms",
        )
    )


def estimate_durations(
    requests: DataFrame, concurrency: int = 10, max_length: int = 4
) -> DataFrame:
    """Estimate a run's total search duration per type and query length.

    Failed searches are retried, so each success costs the mean latency of all attempts multiplied
    by the attempts per success. The estimate is null for types with no successful requests.
    """
    keyword_counts = F.lit(
        [keyword_count(length) for length in range(1, max_length + 1)]
    )
    attempts_per_success = F.try_divide(
        F.count("*"), F.count_if(F.col("status") == HTTP_OK)
    )
    return (
        requests.groupBy("search_type")
        .agg(
            attempts_per_success.alias("tries_per_answer"),
            F.avg("elapsed_ms").alias("mean_ms"),
        )
        .select("*", F.posexplode(keyword_counts).alias("offset", "keywords"))
        .selectExpr(
            "search_type",
            "offset + 1 AS query_length",
            "bigint(keywords) AS keywords",
            "tries_per_answer",
            f"keywords * tries_per_answer * mean_ms / 1000 / {concurrency:d} AS seconds",
        )
    )


def failure_bursts(
    requests: DataFrame, max_gap_seconds: int = 60, min_failures: int = 3
) -> DataFrame:
    """Sessionize each run's failed requests into bursts, split at gaps over ``max_gap_seconds``."""
    failures = requests.filter(~F.col("status").eqNullSafe(HTTP_OK))
    gap_micros = F.unix_micros("sent_at") - F.unix_micros("previous")
    is_burst_start = F.coalesce(
        gap_micros > max_gap_seconds * MICROS_PER_SECOND, F.lit(True)
    )
    order = ["sent_at", "request_id"]
    return (
        OrderedGroups.of(failures.select("run_id", "status", *order), ["run_id"], order)
        .previous("previous", F.col("sent_at"))
        .running_sum("burst", is_burst_start.cast("int"))
        .rows.groupBy("run_id", "burst")
        .agg(
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
            F.count("*").alias("failures"),
            F.count_if(F.col("status") == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
            F.count_if(F.isnull("status")).alias("timed_out"),
        )
        .filter(F.col("failures") >= min_failures)
        .drop("burst")
    )


def request_health(requests: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Count successful, throttled and timed-out requests per time window (batch or streaming)."""
    status = F.col("status")
    counts = requests.groupBy(F.window("sent_at", window), "search_type").agg(
        F.count("*").alias("requests"),
        F.count_if(status == HTTP_OK).alias("answered"),
        F.count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        F.count_if(status.isNull()).alias("timed_out"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
    )
    return counts.selectExpr("window.start AS window_start", "* EXCEPT (window)")
