"""Connected components with the Large-Star / Small-Star algorithm (Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond", SoCC 2014).

Each round applies two steps to the edge list, written as (smaller, larger):

* large-star: every vertex ``u`` links each larger neighbour to the smallest
  vertex of its neighbourhood (``u`` included);
* small-star: every vertex ``v`` links itself and each smaller neighbour to
  the smallest of those smaller neighbours.

Both steps keep the components and only emit as many edges as there were
neighbours, so a vertex with a very large neighbourhood never produces pairs
of its neighbours. The edges converge to one star per component, centred on
its smallest vertex, in O(log^2 n) rounds; the loop runs until they do. Edges
are written to the work area each round, so lineage stays one round long. The
smallest neighbour per vertex is written before it is joined back: adaptive
execution can then split the join at a hot vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import materialize

_NODE, _GROUP = "0", "1"


def _large_star(edges: DataFrame, path: str) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = materialize(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), path)
    return both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("m").alias("u"), F.col("v"))


def _small_star(edges: DataFrame, path: str) -> DataFrame:
    smallest = materialize(edges.groupBy("v").agg(F.min("u").alias("m")), path)
    # Each edge (u, v) gives (m, u) and (m, v); the second is the same for all u.
    return (
        edges.join(smallest, "v")
        .select(F.col("m").alias("u"), F.explode(F.array("u", "v")).alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _only_stars(edges: DataFrame) -> bool:
    """Whether every larger end of the distinct ``edges`` has one edge and is no smaller end."""
    ends = edges.select(F.col("v").alias("vertex"), F.lit(1).alias("n")).unionByName(
        edges.select(F.col("u").alias("vertex"), F.lit(0).alias("n"))
    )
    seen = ends.groupBy("vertex").agg(F.sum("n").alias("above"), F.min("n").alias("least"))
    return seen.where("above > 1 OR (above = 1 AND least = 0)").isEmpty()


def components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges (u, v)``.

    ``u`` and ``v`` share one orderable type; the component is its smallest
    vertex. Edges with a NULL end are ignored, repeated edges and loops do no
    harm.
    """
    known = edges.where(F.col("u").isNotNull() & F.col("v").isNotNull())
    ordered = known.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    all_edges = materialize(ordered, f"{work_dir}/edges-0")
    current, round_no = all_edges.where(F.col("u") != F.col("v")), 0
    while not _only_stars(current):
        round_no += 1
        large = materialize(_large_star(current, f"{work_dir}/large-min-{round_no}"), f"{work_dir}/large-{round_no}")
        current = materialize(_small_star(large, f"{work_dir}/small-min-{round_no}"), f"{work_dir}/edges-{round_no}")
    centres = current.select(F.col("u").alias("vertex"), F.col("u").alias("component")).distinct()
    alone = all_edges.where(F.col("u") == F.col("v")).select(F.col("u").alias("vertex"), F.col("u").alias("component"))
    members = current.select(F.col("v").alias("vertex"), F.col("u").alias("component"))
    return members.unionByName(centres).unionByName(alone.join(members, "vertex", "left_anti")).distinct()


def connected_components(edges: DataFrame, node: str, group: str, work_dir: str) -> DataFrame:
    """``(node, component)`` for nodes that share groups (names on one link, say).

    The component is its smallest node in code point order. Vertices carry a
    prefix that sorts nodes before groups, so a component's smallest vertex is
    a node.
    """
    pairs = edges.where(F.col(node).isNotNull() & F.col(group).isNotNull()).select(
        F.concat(F.lit(_NODE), F.col(node)).alias("u"), F.concat(F.lit(_GROUP), F.col(group)).alias("v")
    )
    found = components(pairs, work_dir).where(F.col("vertex").startswith(_NODE))
    return found.select(F.expr("substring(vertex, 2)").alias(node), F.expr("substring(component, 2)").alias("component"))
