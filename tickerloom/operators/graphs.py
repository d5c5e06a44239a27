"""Graph algorithms that converge in O(log n) iterations, each materialized to shared storage."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import splittable_join
from tickerloom.workspace import materialize, materialize_and_count

# Reuse each seed for a few iterations so that a low-ranked hub keeps absorbing its neighbours.
_PASSES_PER_SEED = 4


def _random_rank_sql(node_col: str, iteration: int = 0) -> str:
    """Return the SQL expression for a node's pseudorandom rank in the given iteration."""
    return f"xxhash64({iteration // _PASSES_PER_SEED}, {node_col})"


def link_by_key(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Return edges (a, b) that connect all nodes sharing a key, ignoring null keys.

    Each node is linked to a single hub per key, giving n - 1 edges instead of all pairs. The hub is
    the node that :func:`connected_components` will contract the others into.
    """
    members = df.select(F.col(node_col).alias("a"), *keys).dropna()
    hubs = members.groupBy(*keys).agg(
        F.expr(f"min_by(a, {_random_rank_sql('a')}) AS b"), F.count("*").alias("n")
    )
    shared_hubs = hubs.filter("n > 1").drop("n")
    return splittable_join(members, shared_hubs, keys).filter("a != b").select("a", "b")


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Map ``column`` through the (node, component) ``mapping``, keeping unmatched values."""
    lookup = mapping.selectExpr(f"node AS {column}", "component AS _moved")
    joined = splittable_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_moved", column)).drop("_moved")


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_and_count(undirected.distinct(), "edges")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` ID (the smallest node) and component ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration maps every node
    to the lowest-ranked node among itself and its neighbours, then relabels the edges. Each new
    seed shrinks the graph by a constant factor regardless of topology, even for long chains.
    """
    mappings = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count:
        iteration = len(mappings)
        target_sql = f"IF({_random_rank_sql('a', iteration)} <= {_random_rank_sql('b', iteration)}, a, b)"
        mapping = materialize(
            edges.selectExpr("explode(array(a, b)) AS node", f"{target_sql} AS target")
            .groupBy("node")
            .agg(
                F.expr(
                    f"min_by(target, {_random_rank_sql('target', iteration)}) AS component"
                )
            ),
            "moves",
        )
        mappings.append(mapping)
        edges, edge_count = _deduplicate_edges(
            _relabel(_relabel(edges, "a", mapping), "b", mapping)
        )

    # Compose the mappings in reverse, smallest first, so the full node set is joined only once.
    mappings.insert(0, nodes.selectExpr("node", "node AS component"))
    labels = reduce(lambda acc, df: _relabel(df, "component", acc), reversed(mappings))
    labels = materialize(labels, "components")
    stats = labels.groupBy("component").agg(
        F.min("node").alias("name"), F.count("*").alias("size")
    )
    return splittable_join(labels, stats, ["component"]).selectExpr(
        "node", "name AS component", "size"
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and ``depth``, both null if no root is reachable.

    ``parents`` has one (node, parent) row per node. A root has a null parent, is its own parent or
    appears only as a parent. Pointer jumping doubles the distance covered in each iteration. If any
    unresolved nodes can reach a root, the nearest one resolves in the next iteration, so once
    progress stops, all remaining nodes are in a cycle or lead into one.
    """
    pointers = parents.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "CAST(coalesce(parent, node) != node AS BIGINT) AS depth",
        "coalesce(parent, node) = node AS done",
    )
    pointers, unresolved_count = materialize_and_count(pointers, "pointers", "NOT done")
    resolved = pointers.filter("done")
    previous_count = None
    while unresolved_count not in (0, previous_count):
        unresolved = pointers.filter("NOT done")
        previous_count = unresolved_count
        targets = resolved.union(unresolved).toDF(
            "root", "next_root", "next_depth", "next_done"
        )
        pointers = splittable_join(unresolved, targets, ["root"], "left").selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "depth + coalesce(next_depth, 0) AS depth",
            "coalesce(next_done, true) AS done",
        )
        pointers, unresolved_count = materialize_and_count(
            pointers, "pointers", "NOT done"
        )
        resolved = resolved.union(pointers.filter("done"))
    rootless = pointers.filter("NOT done").select("node")
    return resolved.drop("done").unionByName(rootless, allowMissingColumns=True)
