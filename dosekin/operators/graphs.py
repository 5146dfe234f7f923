"""Shortest paths and connected components, with an iteration count logarithmic in graph depth.

Each iteration is materialized, so query plans stay small and losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosekin.operators.keyed import lookup, total
from dosekin.sources.workspace import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest ``distance`` from each ``source`` to every other reachable, wanted ``target``.

    ``edges`` has ``source``, ``target`` and ``wanted``, which flags the targets to include in the result.
    Uses path doubling: each iteration extends paths of exactly the current length with a known path.
    Paths to unflagged nodes are kept only as prefixes for the next iteration.
    """

    def materialize_shortest_paths(
        paths: DataFrame, length: int
    ) -> tuple[DataFrame, int]:
        is_frontier = F.col("distance") == length
        pruned_paths = (
            paths.filter("source != target")
            .groupBy("source", "target", "wanted")
            .agg(F.min("distance").alias("distance"))
            .filter(F.col("wanted") | is_frontier)
        )
        materialized, (n_frontier,) = materialize_with_metrics(
            pruned_paths, "paths", F.count_if(F.col("wanted") & is_frontier)
        )
        return materialized, n_frontier

    length = 1
    paths, n_frontier = materialize_shortest_paths(
        edges.withColumn("distance", F.lit(1)), length
    )
    while n_frontier:
        prefixes = paths.filter(F.col("distance") == length).selectExpr(
            "source", "target AS middle"
        )
        suffixes = paths.withColumnRenamed("source", "middle")
        extended_paths = lookup(prefixes, suffixes, ["middle"], how="inner")
        extended_paths = extended_paths.withColumn(
            "distance", F.col("distance") + length
        ).drop("middle")
        length *= 2
        previous = paths
        paths, n_frontier = materialize_shortest_paths(
            paths.unionByName(extended_paths), length
        )
        release_materialized(previous)
    return paths.filter("wanted").drop("wanted")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has ``high`` and ``low``, the larger and smaller endpoints. Large-star and small-star
    steps (Kiveris et al., Connected Components in MapReduce and Beyond, 2014) alternate until the
    edges form stars. Neither step collects adjacency lists, so high-degree nodes need no extra memory.
    """

    def find_parents(current_edges: DataFrame, node_column: str) -> DataFrame:
        return current_edges.groupBy(F.col("high").alias(node_column)).agg(
            F.min("low").alias("parent")
        )

    def contract_edges(current_edges: DataFrame) -> tuple[DataFrame, int]:
        large_star = lookup(
            current_edges, find_parents(current_edges, "low"), ["low"]
        ).selectExpr(
            "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
        )
        small_star = lookup(
            large_star, find_parents(large_star, "high"), ["high"]
        ).selectExpr(
            "if(low = parent, high, low) AS high",
            "parent AS low",
            "moved OR low != parent AS moved",
        )
        deduped_edges = small_star.groupBy("high", "low").agg(
            F.bool_or("moved").alias("moved")
        )
        materialized, (n_moved,) = materialize_with_metrics(
            deduped_edges, "stars", F.count_if("moved")
        )
        return materialized, n_moved

    stars, n_moved = contract_edges(edges)
    while n_moved:
        previous = stars
        stars, n_moved = contract_edges(stars)
        release_materialized(previous)
    return stars.selectExpr("high AS node", "low AS root")


def group_by_shared_keys(rows: DataFrame, member: str, key: str) -> DataFrame:
    """Group members that are transitively connected by shared keys. Neither column may be null.

    Returns ``member``, ``root`` (the group's smallest member), ``n_members`` and ``n_keys``. Each key's
    members are linked only to its smallest member, the anchor, which avoids generating all pairs.
    """
    memberships = rows.select(key, F.col(member).alias("node")).distinct()
    anchors = memberships.groupBy(key).agg(F.min("node").alias("anchor"))
    edges = materialize(
        lookup(memberships, anchors, [key])
        .groupBy("node", "anchor")
        .agg(F.count("*").alias("n_keys")),
        "links",
    )
    roots = connected_components(
        edges.filter("node != anchor").selectExpr("node AS high", "anchor AS low")
    )
    # Each key has exactly one anchor, so counting keys at their anchor avoids double counting.
    members = (
        edges.groupBy("node")
        .agg(total("n_keys", F.col("node") == F.col("anchor")).alias("n_anchored"))
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    group_sizes = members.groupBy("root").agg(
        F.count("*").alias("n_members"), F.sum("n_anchored").alias("n_keys")
    )
    return lookup(members, group_sizes, ["root"]).select(
        F.col("node").alias(member), "root", "n_members", "n_keys"
    )
