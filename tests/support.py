"""Helpers for building small synthetic inputs and inspecting query plans and files."""

import datetime as dt
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.schemas import TABLES
from tickerloom.sources.tables import Feeds

DAY = dt.date(2025, 4, 1)
NOON = dt.datetime(2025, 3, 3, 12, tzinfo=dt.UTC)

# Disable auto-broadcast joins and partition coalescing so small inputs are planned like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}

# Lower the AQE thresholds so a key with a few thousand rows is treated as skewed.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}

_DEFAULTS = {
    "type": "equity",
    "search_type": "equity",
    "quote_type": "EQUITY",
    "exchange": "VLX",
    "market": "xa_market",
    "query": "a",
    "run_id": 1,
    "batch": 1,
    "attempt": 1,
    "valid": True,
    "added": dt.date(2024, 1, 1),
    "fetched_at": NOON,
    "sent_at": NOON,
    "landed_at": NOON,
    "file_name": "a.jsonl",
}


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_defaults(rows: Iterable[dict]) -> list[dict]:
    """Fill in sequential IDs and default values so tests only need to specify relevant fields."""
    return [
        {**_DEFAULTS, "pos": index, "line_id": index, "request_id": index, **row}
        for index, row in enumerate(rows)
    ]


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the named input table's schema, applying defaults to each row."""
    schema = TABLES[name]
    arrow_table = pa.Table.from_pylist(with_defaults(rows), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def make_directory_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create an instrument directory DataFrame with the `stored_instruments` schema."""
    return table(spark, "stored_instruments", *rows)


def make_feeds(spark: SparkSession, *instruments: dict) -> Feeds:
    """Create feeds with a search hit, a symbol check and all other responses per instrument."""
    rows = [
        {
            "search_type": row.get("type", "equity"),
            "quote_type": row.get("type", "equity").upper(),
            **row,
        }
        for row in instruments
    ]
    return Feeds(
        **{name: table(spark, name, *rows) for name in Feeds.__dataclass_fields__}
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or tuples for several, preserving duplicates."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def get_file_mtimes(root_dir: Path) -> dict[Path, int]:
    """Map every file under `root_dir` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in root_dir.rglob("*") if path.is_file()
    }


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return plan.toString().partition("== Initial Plan ==")[0]


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def corrupt_files(root_dir: Path, pattern: str) -> None:
    """Overwrite matching files with invalid content so that any attempt to read them fails."""
    paths = list(root_dir.glob(pattern))
    assert paths
    for path in paths:
        path.write_text("made unreadable for the test")
