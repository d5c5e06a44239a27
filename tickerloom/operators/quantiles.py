"""Exact medians computed without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import splittable_join
from tickerloom.operators.running import OrderedGroups


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``keys`` with the ``median`` of ``value_col``, omitting all-null groups.

    Builds a cumulative histogram of the distinct values, then averages the one or two values whose
    rank range includes the midpoint.
    """
    non_null = df.filter(F.isnotnull(value_col))
    histogram = OrderedGroups.of(
        non_null.groupBy(*keys, value_col).count(), keys, [value_col]
    )
    cumulative_counts = histogram.running_sum("up_to", F.col("count")).rows
    group_sizes = non_null.groupBy(*keys).agg(F.count("*").alias("size"))
    return (
        splittable_join(cumulative_counts, group_sizes, keys, match_nulls=True)
        .filter("2 * (up_to - count) <= size AND size <= 2 * up_to")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )
