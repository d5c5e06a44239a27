"""Spark session defaults and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect only performance, memory use and open ports, never results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small append creates many files, which a single coalesced task would write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tickerloom",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def default_parallelism(spark: SparkSession) -> int:
    """Return the task count to use for compute-heavy steps with small inputs."""
    return spark.sparkContext.defaultParallelism


def with_conf(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Return a new session with ``conf`` applied over a copy of the config of ``spark``."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **conf}.items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session


def run_together(spark: SparkSession, actions: Iterable[Callable[[], object]]) -> None:
    """Run a few independent actions concurrently so that small ones do not leave the cluster idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
