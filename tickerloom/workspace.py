"""Working space in the cluster's shared folder, ``spark.checkpoint.dir``."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickerloom import files

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerloom-"))
    return sc.getCheckpointDir()


def generate_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return files.join(
        get_shared_root(spark), "tickerloom", f"{label}-{uuid.uuid4().hex}"
    )


class WorkTable:
    """An intermediate table that materializes ``rows`` to a new path under the shared directory.

    The enclosing :func:`temporary_tables` block deletes it on exit unless ``keep`` is set.
    """

    def __init__(self, rows: DataFrame, label: str, partition_by: Sequence[str] = ()):
        spark = rows.sparkSession
        self.folder = generate_folder_path(spark, label)
        self.keep = False
        rows.write.partitionBy(list(partition_by)).parquet(
            self.folder, mode="errorifexists"
        )
        if (exit_stack := _cleanup_stack.get()) is not None:
            exit_stack.callback(self._remove, spark)
        df = spark.read.schema(rows.schema).parquet(self.folder)
        self.rows = df.select(*rows.columns) if partition_by else df

    def _remove(self, spark: SparkSession) -> None:
        if not self.keep:
            file_system, path = files.resolve(spark, self.folder)
            file_system.delete(path, True)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to the shared directory and return a DataFrame backed by the written files.

    This truncates the lineage, and the result survives executor loss. Unlike a checkpoint, it also
    has accurate size statistics, so Spark plans broadcast joins from the actual size and estimation
    errors do not compound across loop iterations.
    """
    return WorkTable(rows, label, partition_by).rows


def materialize_and_count(
    rows: DataFrame, label: str, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same pass."""
    observation = Observation()
    df = materialize(
        rows.observe(observation, F.count_if(F.expr(condition)).alias("n")), label
    )
    return df, observation.get["n"]


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables created by :func:`materialize` inside the block.

    Results that depend on them must be written or collected first. Also works as a decorator.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup immediately after each action in the block.

    Otherwise, shuffle files remain until the next garbage collection, and disk usage accumulates
    over a multi-step job. Avoid collecting the same DataFrame twice inside the block.
    """
    with _shuffle_cleanup_lock:
        was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY) == "true"
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        if not was_enabled:
            with _shuffle_cleanup_lock:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "false")
