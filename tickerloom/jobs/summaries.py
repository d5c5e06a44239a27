"""HyperLogLog sketches and Bloom filters for approximate queries without a full table scan."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickerloom import files
from tickerloom.functions.conversions import to_utc_date
from tickerloom.operators.bloom import BLOOM_FILTER, build_filter, probe_filter
from tickerloom.schemas import BINARY, DATE, INSTRUMENT_KEY, LONG, STRING, schema_of
from tickerloom.storage.versions import SnapshotTable

# 2^14 registers: at most 8 KB per sketch and a standard error of 0.8%.
_SKETCH_PRECISION = 14

_DAILY_SKETCHES_SCHEMA = schema_of(
    search_type=STRING, day=DATE, hits=LONG, sketch=BINARY, deliveries=ArrayType(LONG)
)


class DailySymbolSketches:
    """HyperLogLog sketches of the symbols in search hits, one per search type and UTC day."""

    def __init__(self, spark: SparkSession, root: files.Location):
        self.table = SnapshotTable(spark, root, _DAILY_SKETCHES_SCHEMA)

    def record(self, hits: DataFrame) -> None:
        """Merge a batch of hits, including late-arriving ones, into the daily sketches.

        Each daily row stores a digest of every merged batch, so replaying a batch is idempotent.
        """
        # Hash the symbols first because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(F.xxhash64("symbol"), _SKETCH_PRECISION)
        digest = F.xxhash64(
            F.sum(F.xxhash64("pos", "symbol", "fetched_at").cast("decimal(20)"))
        )
        key_cols = ["search_type", "day"]
        incoming = (
            hits.filter("symbol IS NOT NULL")
            .groupBy("search_type", to_utc_date("fetched_at").alias("day"))
            .agg(
                F.count("*").alias("hits"),
                sketch.alias("sketch"),
                digest.alias("delivery"),
            )
        )
        existing = self.table.read()
        seen_digests = existing.select(
            *key_cols, F.explode("deliveries").alias("delivery")
        )
        new_sketches = incoming.join(seen_digests, [*key_cols, "delivery"], "left_anti")
        self.table.replace(
            existing.union(
                new_sketches.select(*key_cols, "hits", "sketch", F.array("delivery"))
            )
            .groupBy(*key_cols)
            .agg(
                F.sum("hits").alias("hits"),
                F.hll_union_agg("sketch").alias("sketch"),
                F.flatten(F.collect_list("deliveries")).alias("deliveries"),
            )
        )

    def reach(self) -> DataFrame:
        """Estimate daily and cumulative distinct symbol counts from the sketches."""
        cumulative_sketch = F.hll_union_agg("sketch").over(
            Window.partitionBy("search_type").orderBy("day")
        )
        return self.table.read().select(
            "search_type",
            "day",
            "hits",
            F.hll_sketch_estimate("sketch").alias("day_symbols"),
            F.hll_sketch_estimate(cumulative_sketch).alias("total_symbols"),
        )


class StoredSymbolFilter:
    """A Bloom filter of the stored (type, symbol) keys, using less than three bytes per key."""

    def __init__(self, spark: SparkSession, root: files.Location):
        self.table = SnapshotTable(spark, root, BLOOM_FILTER)

    def publish(self, existing: DataFrame) -> str:
        """Summarise the directory and return the folder that holds the summary."""
        return self.table.replace(build_filter(existing, INSTRUMENT_KEY))

    def screen(self, keys: DataFrame) -> DataFrame:
        """Add a ``maybe_stored`` column to distinct keys; false means the key is definitely new."""
        return probe_filter(keys, INSTRUMENT_KEY, self.table.read(), "maybe_stored")
