"""Reconstruct runs from the structured log, whose records have no run ID.

Within a process, a record with a query length starts a run, which lasts until the next start
record. A run is finished once it has logged a ``SUCCESS`` record with a null batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.keywords import keyword_count
from tickerloom.operators.running import OrderedGroups
from tickerloom.plans.crawl import NOTHING_TO_FETCH
from tickerloom.session import default_parallelism

MAX_PLANNED_LENGTH = 4

# Generate a run's batches in blocks of this size to distribute large plans across tasks.
_BATCHES_PER_BLOCK = 10_000

_FINISHED_SQL = "bool_or(level = 'SUCCESS' AND batch IS NULL) AS finished"


def records_by_run(run_log: DataFrame) -> DataFrame:
    """Flatten and deduplicate records, adding the ID of the run's start record as ``run_log_id``."""
    records = run_log.select("*", "extra.*").drop("extra", "message").distinct()
    start_id = F.when(F.isnotnull("query_length"), F.col("log_id"))
    ordered = OrderedGroups.of(records, ["process_id"], ["log_id"])
    return ordered.running_max("run_log_id", start_id).rows.filter(
        "run_log_id IS NOT NULL"
    )


def summarize_runs(run_log: DataFrame) -> DataFrame:
    """Return one row per run: its settings, duration, batches, new rows and whether it finished."""
    return (
        records_by_run(run_log)
        .groupBy("run_log_id", "process_id")
        .agg(
            F.expr("max(logged_at) FILTER (WHERE log_id = run_log_id) AS started_at"),
            F.max("logged_at").alias("ended_at"),
            F.max("query_length").alias("query_length"),
            F.count("new_data").alias("batches"),
            F.count_if(F.col("new_data") == NOTHING_TO_FETCH).alias("idle_batches"),
            F.expr(
                "sum(lookup_queries) FILTER (WHERE new_data IS NOT NULL) AS lookup_queries"
            ),
            F.expr("sum(new_data) FILTER (WHERE new_data > 0) AS new_rows"),
            F.expr("count_if(level = 'ERROR') AS errors"),
            F.expr(_FINISHED_SQL),
        )
        .fillna(0, ["lookup_queries", "new_rows"])
    )


def summarize_types(run_log: DataFrame) -> DataFrame:
    """Return one row per run and asset type. Start records must include ``run_day``."""
    records = records_by_run(run_log)
    runs = records.groupBy("run_log_id").agg(
        F.max("run_day").alias("run_day"),
        F.max("query_length").alias("query_length"),
        F.max("types").alias("types"),
        F.expr(_FINISHED_SQL),
    )
    type_totals = records.groupBy("run_log_id", "type").agg(
        F.count("new_data").alias("batches"),
        F.expr("sum(greatest(new_data, 0)) AS new_rows"),
    )
    return (
        runs.withColumn("type", F.explode("types"))
        .join(type_totals, ["run_log_id", "type"], "left")
        .fillna(0, ["batches", "new_rows"])
        .select("run_day", "type", "query_length", "batches", "new_rows", "finished")
    )


def _planned_batches(run_settings: DataFrame) -> DataFrame:
    """Expand each run's settings into one row per planned (run_log_id, type, batch)."""
    counts = F.lit(
        [keyword_count(length) for length in range(1, MAX_PLANNED_LENGTH + 1)]
    )
    batches = F.ceil(
        F.element_at(counts, F.col("query_length")) / F.col("batch_size")
    ).cast("int")
    block_end = f"least(block + {_BATCHES_PER_BLOCK - 1}, batches)"
    return (
        run_settings.filter(
            f"query_length BETWEEN 1 AND {MAX_PLANNED_LENGTH} AND batch_size >= 1"
        )
        .select(
            "run_log_id",
            batches.alias("batches"),
            F.explode(F.array_distinct("types")).alias("type"),
        )
        .filter("type IS NOT NULL")
        .withColumn(
            "block", F.expr(f"explode(sequence(1, batches, {_BATCHES_PER_BLOCK}))")
        )
        .repartition(
            default_parallelism(run_settings.sparkSession),
            "run_log_id",
            "type",
            "block",
        )
        .selectExpr(
            "run_log_id", "type", f"explode(sequence(block, {block_end})) AS batch"
        )
    )


def remaining_batches(run_log: DataFrame) -> DataFrame:
    """List the planned but incomplete batches of unfinished runs, and whether each was started."""
    records = records_by_run(run_log)
    unfinished_runs = (
        records.groupBy("run_log_id")
        .agg(
            F.expr(_FINISHED_SQL),
            F.expr(
                "max(struct(types, query_length, batch_size)) FILTER (WHERE log_id = run_log_id)"
            ).alias("opening"),
        )
        .filter("NOT finished")
        .select("run_log_id", "opening.*")
    )
    batch_key = ["run_log_id", "type", "batch"]
    progress = records.groupBy(*batch_key).agg(F.count("new_data").alias("completions"))
    return (
        _planned_batches(unfinished_runs)
        .join(progress, batch_key, "left")
        .filter("completions IS NULL OR completions = 0")
        .selectExpr(*batch_key, "completions IS NOT NULL AS begun")
    )
