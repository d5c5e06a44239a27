"""Distributed greedy set cover: cover every element with few sets, none of them redundant."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import anti_join, semi_join, splittable_join
from tickerloom.workspace import materialize

# A set is selected when at least this fraction of its uncovered elements vote for it. A value of 1
# matches the sequential greedy algorithm; lower values need fewer iterations.
_MIN_VOTE_SHARE = 0.5


def _largest_set_per_element(edges: DataFrame) -> DataFrame:
    """Return each element's largest set, its ``size`` and the candidate set count (``options``)."""
    sizes = edges.groupBy("set").agg(F.count("*").alias("size"))
    priority = F.expr("struct(size, xxhash64(set) AS luck, set)")
    return (
        splittable_join(edges, sizes, ["set"])
        .groupBy("element")
        .agg(F.max(priority).alias("best"), F.count("*").alias("options"))
        .select("element", "best.set", "best.size", "options")
    )


def _essential_sets(edges: DataFrame) -> DataFrame:
    """Return the sets that contain an element no other set covers."""
    counts = edges.groupBy("element").agg(
        F.min("set").alias("set"), F.count("*").alias("options")
    )
    return counts.filter("options = 1").select("set").distinct()


def _uncovered_edges(edges: DataFrame, selected: DataFrame) -> DataFrame:
    return anti_join(edges, semi_join(edges, selected, ["set"]), ["element"])


def _greedy_cover(edges: DataFrame) -> DataFrame:
    """Select the essential sets, then iteratively add all sets that reach the vote threshold.

    The largest remaining set is always selected, so every iteration makes progress.
    """
    selected = [materialize(_essential_sets(edges), "taken-sets")]
    while True:
        edges = materialize(_uncovered_edges(edges, selected[-1]), "uncovered")
        if edges.isEmpty():
            return reduce(DataFrame.union, selected)
        votes = _largest_set_per_element(edges).groupBy("set", "size").count()
        new_sets = votes.filter(
            F.col("count") >= _MIN_VOTE_SHARE * F.col("size")
        ).select("set")
        selected.append(materialize(new_sets, "taken-sets"))


def _prune_redundant_sets(edges: DataFrame) -> DataFrame:
    """Prune a cover until every remaining set covers an element that no other does.

    Essential sets are always retained. Each element they leave uncovered votes for its largest
    remaining set, and sets with no votes are dropped. The lowest-ranked set never gets a vote, so
    every iteration makes progress.
    """
    retained = []
    while True:
        retained.append(materialize(_essential_sets(edges), "kept-sets"))
        edges = materialize(_uncovered_edges(edges, retained[-1]), "contested")
        if edges.isEmpty():
            return reduce(DataFrame.union, retained)
        edges = semi_join(edges, _largest_set_per_element(edges), ["set"])


def minimal_cover(edges: DataFrame) -> DataFrame:
    """Return a minimal cover's ``set`` values, given distinct, non-null (set, element) pairs."""
    return _prune_redundant_sets(semi_join(edges, _greedy_cover(edges), ["set"]))
