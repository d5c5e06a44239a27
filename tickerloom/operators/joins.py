"""Equi-joins that let adaptive query execution (AQE) split skewed partitions.

Spark splits a skewed partition only when both sides of a join come directly from a shuffle. A side
that was just aggregated by the join key keeps its partitioning, which silently disables skew
handling. That is common here, as tables are often joined to their own aggregates. Null-safe
equality hashes on derived keys, which forces a shuffle on both sides and lets AQE spread a hot key
over many tasks. Spark can still broadcast a side that is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join on ``keys``, keeping the key columns of ``left``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys match each other only
    if ``match_nulls`` is set.
    """
    if not match_nulls:
        right = right.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``, preserving duplicates."""
    return splittable_join(
        left, right.select(*keys).distinct(), keys, "left_semi", match_nulls
    )


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, preserving duplicates."""
    return splittable_join(
        left, right.select(*keys).distinct(), keys, "left_anti", match_nulls
    )


def flag_matching(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Add a non-null boolean column indicating whether each row's key exists in ``right``."""
    right_keys = right.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    joined = splittable_join(left, right_keys, keys, "left", match_nulls)
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def splittable_full_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a full outer join with merged key columns; null keys never match.

    Spark supports neither skew splitting nor broadcasting for a native full outer join, so this
    unions a left join with the unmatched right rows.
    """
    return splittable_join(left, right, keys, "left").unionByName(
        anti_join(right, left, keys), allowMissingColumns=True
    )
