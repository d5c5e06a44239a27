"""Running sum, min and max over groups of any size, including an entire table.

A standard window sorts each group in a single task. Here, rows are first range-partitioned by
(keys, order) into roughly equal partitions, so a large group spans many of them. The window runs
within each partition and is combined with a carry: the group's aggregate over preceding partitions.
Only a partition's first group can need a carry, so there are fewer carry rows than partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.joins import splittable_join
from tickerloom.workspace import materialize

_RANGE_COLUMN = "_range"


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order``, which must be unique within a group."""

    ranged: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Range-partition ``df`` and materialize it, since sampled bounds can vary on recompute."""
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
        return cls(materialize(partitioned, "ranges"), tuple(keys), tuple(order))

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added so far."""
        return self.ranged.drop(_RANGE_COLUMN)

    def running_sum(self, output_col: str, value: Column) -> Self:
        """Add the running sum of ``value``, including the current row."""
        return self._running(
            output_col, value, F.sum, _null_safe_add, Window.currentRow
        )

    def running_max(self, output_col: str, value: Column) -> Self:
        """Add the inclusive running maximum of ``value``; null until the first non-null value."""
        return self._running(output_col, value, F.max, F.greatest, Window.currentRow)

    def running_min(self, output_col: str, value: Column) -> Self:
        """Add the inclusive running minimum of ``value``; null until the first non-null value."""
        return self._running(output_col, value, F.min, F.least, Window.currentRow)

    def previous(self, output_col: str, value: Column) -> Self:
        """Add the preceding row's ``value``, like ``lag``; null for the first row of a group."""
        ordered_value = F.struct(*self.order, value.alias("_value"))
        lagged = self._running(output_col, ordered_value, F.max, F.greatest, -1).ranged
        return replace(
            self, ranged=lagged.withColumn(output_col, F.col(output_col)["_value"])
        )

    def _running(
        self,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        frame_end: int,
    ) -> Self:
        partition_cols = [_RANGE_COLUMN, *self.keys]
        carry_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_RANGE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carries = (
            self.ranged.groupBy(*partition_cols)
            .agg(aggregate(value).alias("_total"))
            .select(
                *partition_cols,
                aggregate(F.col("_total")).over(carry_window).alias("_carry")
            )
            .filter("_carry IS NOT NULL")
        )
        local_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        partials = self.ranged.withColumn(
            output_col, aggregate(value).over(local_window)
        )
        joined = splittable_join(
            partials, F.broadcast(carries), partition_cols, "left", match_nulls=True
        )
        combined = joined.withColumn(
            output_col, combine(F.col(output_col), F.col("_carry"))
        ).drop("_carry")
        return replace(self, ranged=combined)
