"""Run the weekly schedule from a settings file and log every keyword batch.

An external scheduler supplies the run dates. Multiple dates (e.g. after an outage) are processed in
a single query plan. Each instrument is attributed to the first run and batch that found it, as if
the dates had run sequentially.
"""

import datetime as dt
import math
from collections.abc import Iterable
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.functions.conversions import to_utc_date
from tickerloom.functions.keywords import keyword_count
from tickerloom.jobs.refresh import open_store
from tickerloom.logs import PROCESS_ID, reserve_log_ids
from tickerloom.operators.joins import splittable_join
from tickerloom.plans.crawl import (
    NOTHING_TO_FETCH,
    attribute_rows_to_batches,
    candidates_with_first_batch,
)
from tickerloom.plans.discovery import hits_between, symbol_hits
from tickerloom.plans.enrichment import merge_responses
from tickerloom.plans.keywords import batched_keywords
from tickerloom.schemas import DIRECTORY_COLUMNS, INSTRUMENT_KEY
from tickerloom.settings import RunSettings, SettingsError, resolve_settings
from tickerloom.sources.tables import Feeds
from tickerloom.workspace import materialize, temporary_tables


def _plan_run(settings: RunSettings, day: dt.date) -> dict:
    """Compute a run's size and reserve log IDs for its start, its end and two records per batch."""
    if (query_length := settings.query_length_on(day)) is None:
        raise SettingsError("Missing settings: query_length.")
    n_batches = math.ceil(keyword_count(query_length) / settings.batch_size)
    n_records = 2 * n_batches * len(settings.types) + 2
    first_id = reserve_log_ids(n_records)
    sizes = {
        "query_length": query_length,
        "keywords": keyword_count(query_length),
        "batches": n_batches,
    }
    return {
        "run_day": day,
        **sizes,
        "first_id": first_id,
        "last_id": first_id + n_records - 1,
    }


def _batches(runs: DataFrame, settings: RunSettings) -> DataFrame:
    """Return one row per run, type and batch, with its keyword count and start record's log ID."""
    batch_size = settings.batch_size
    return (
        runs.select(
            "*", F.posexplode(F.lit(list(settings.types))).alias("turn", "type")
        )
        .withColumn("batch", F.expr("explode(sequence(1, int(batches)))"))
        .withColumn("begun_id", F.expr("first_id + 2 * (turn * batches + batch) - 1"))
        .withColumn(
            "lookup_queries",
            F.expr(f"least({batch_size}, keywords - (batch - 1L) * {batch_size})"),
        )
    )


def _assign_hits_to_batches(
    hits: DataFrame, run_plans: list[dict], settings: RunSettings
) -> DataFrame:
    """Return distinct (run_day, batch, type, symbol) rows; non-keyword queries go to batch 1."""
    length_by_day = {run["run_day"]: run["query_length"] for run in run_plans}
    length_map = F.map_from_arrays(
        F.lit(list(length_by_day)), F.lit(list(length_by_day.values()))
    )
    keyword_dfs = [
        batched_keywords(
            hits.sparkSession, query_length, settings.batch_size
        ).withColumn("query_length", F.lit(query_length))
        for query_length in set(length_by_day.values())
    ]
    scheduled_hits = (
        symbol_hits(
            hits_between(hits, min(length_by_day), max(length_by_day)), settings.types
        )
        .select(to_utc_date("fetched_at").alias("run_day"), "query", *INSTRUMENT_KEY)
        .withColumn("query_length", F.try_element_at(length_map, "run_day"))
        .filter("length(query) <= query_length")
    )
    keywords = reduce(DataFrame.union, keyword_dfs)
    batched_hits = splittable_join(
        scheduled_hits, keywords, ["query_length", "query"], "left"
    )
    return batched_hits.selectExpr(
        "run_day", "coalesce(batch, 1) AS batch", *INSTRUMENT_KEY
    ).distinct()


def _build_log_records(
    df: DataFrame, log_id: str, level: str, message: str, *extra_cols: str
) -> DataFrame:
    return df.selectExpr(
        f"{log_id} AS log_id",
        f"{PROCESS_ID}L AS process_id",
        "current_timestamp() AS logged_at",
        f"'{level}' AS level",
        f"'{message}' AS message",
        f"struct({', '.join(extra_cols)}) AS extra" if extra_cols else "NULL AS extra",
        "run_day",
    )


def _write_log(
    run_logs: DataFrame, batch_logs: DataFrame, log_path: files.Location
) -> None:
    records = run_logs.unionByName(batch_logs, allowMissingColumns=True)
    records.hint("rebalance").write.mode("append").json(files.join(log_path))


@temporary_tables()
def run_schedule(
    spark: SparkSession,
    inputs: files.Location,
    days: Iterable[dt.date],
    settings_file: files.Location | None = None,
    **options: Any,
) -> dict[str, int]:
    """Process each scheduled date in ``days`` on its own hits and return row counts per type.

    Run and batch start records are logged before any data is saved, and completion records
    afterwards, so an interruption appears in the log as incomplete runs.
    """
    settings = resolve_settings(spark, settings_file, **options)
    if settings.log_path is None:
        raise SettingsError("Missing settings: log_path.")
    store = open_store(
        spark, settings.storage_path, settings.storage_type, settings.database
    )
    run_plans = [
        _plan_run(settings, day)
        for day in sorted(set(days))
        if settings.is_scheduled(day)
    ]
    if not run_plans:
        return {}
    runs = spark.createDataFrame(pa.Table.from_pylist(run_plans)).withColumns(
        {"types": F.lit(list(settings.types)), "batch_size": F.lit(settings.batch_size)}
    )
    batches = _batches(runs, settings)
    _write_log(
        _build_log_records(
            runs,
            "first_id",
            "INFO",
            "Run opened",
            "types",
            "query_length",
            "batch_size",
        ),
        _build_log_records(batches, "begun_id", "INFO", "Batch begun", "type", "batch"),
        settings.log_path,
    )

    store.recover()
    feeds = Feeds.read(spark, inputs)
    existing = store.read(settings.types)
    hits = materialize(
        _assign_hits_to_batches(feeds.search_hits, run_plans, settings), "batched-hits"
    )
    candidates = candidates_with_first_batch(
        hits, ["run_day", "batch"], existing, feeds.symbol_checks
    )
    enriched = merge_responses(feeds, candidates, settings.max_retries)
    added_dates = candidates.selectExpr(*INSTRUMENT_KEY, "first.run_day AS added")
    new_rows = splittable_join(enriched, added_dates, INSTRUMENT_KEY).select(
        *DIRECTORY_COLUMNS
    )
    committed_rows, counts = store.commit(new_rows)
    batch_counts = attribute_rows_to_batches(hits, candidates, committed_rows)

    batch_results = batches.join(batch_counts, ["run_day", "type", "batch"], "left")
    batch_results = batch_results.fillna({"new_data": NOTHING_TO_FETCH})
    result_cols = ("type", "batch", "lookup_queries", "new_data")
    _write_log(
        _build_log_records(runs, "last_id", "SUCCESS", "Run finished"),
        _build_log_records(
            batch_results, "begun_id + 1", "SUCCESS", "Batch done", *result_cols
        ),
        settings.log_path,
    )
    return counts
