"""Centroid clustering with bounds that remember when they were measured.

Every vector keeps a lower bound of its distance to each centroid and the round
in which that distance was measured. A centroid that has moved since then can be
nearer by no more than the norm of its total displacement, which the history of
centroids gives. (Summing the drift of each round would loosen the bound more.)
A centroid whose loosened bound still exceeds the distance to the vector's own
centroid can't win; all others are measured again exactly. So the result equals
a comparison with every centroid.

Vectors are whole numbers, and only sums of those that changed their cluster
cross the network, so results don't depend on partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import materialize, new_run_dir
from .vectors import integer_vectors, packed, unpacked


class Clustering(NamedTuple):
    """``members (vec_id, cluster, distance)`` and the centroids, one a row."""

    members: DataFrame
    centroids: np.ndarray


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of whole numbers (held in float64)."""
    return (vectors**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * (vectors @ centroids.T)


def nearest(
    vectors: np.ndarray, history: np.ndarray, own: np.ndarray, bounds: np.ndarray, seen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """``(cluster, squared distance)`` under the last centroids of ``history``.

    ``own``: each vector's cluster so far. ``bounds`` and ``seen``, a column for each
    centroid, hold the lower bounds and their rounds; both are brought up to date.
    """
    now, rows = history[-1], np.arange(len(vectors))
    moved = np.sqrt(((history - now) ** 2).sum(axis=2))
    distance = np.full((len(vectors), len(now)), np.inf)
    distance[rows, own] = ((vectors - now[own]) ** 2).sum(axis=1)
    reach = np.sqrt(distance[rows, own])
    # The margin exceeds every rounding error, so a tie is always measured.
    near = bounds - moved[seen, np.arange(len(now))] <= (reach * (1 + 1e-6) + 1e-6)[:, None]
    near[rows, own] = False
    for k in np.flatnonzero(near.any(axis=0)):
        again = np.flatnonzero(near[:, k])
        distance[again, k] = ((vectors[again] - now[k]) ** 2).sum(axis=1)
    known = np.isfinite(distance)
    bounds[known] = lower(distance[known])
    seen[known] = len(history) - 1
    cluster = distance.argmin(axis=1)
    return cluster, distance[rows, cluster]


def lower(distance: np.ndarray) -> np.ndarray:
    """Roots of squared distances, rounded down to float32."""
    return np.nextafter(np.sqrt(distance).astype(np.float32), np.float32(-np.inf))


def _assigned(table: DataFrame, history: np.ndarray, kind: str) -> DataFrame:
    """Every vector with its cluster under the last centroids, the one before
    (``was``, -1 at first), and its bounds."""
    k, size, first = len(history[0]), history.shape[2], len(history) == 1

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = unpacked(batch.column("vector"), np.int32, size).astype(np.float64)
            if first:
                every = squared(vectors, history[0])
                own, seen, bounds = np.full(len(vectors), -1), np.zeros(every.shape, np.uint8), lower(every)
                cluster, distance = every.argmin(axis=1), every.min(axis=1)
            else:
                own = batch.column("cluster").to_numpy()
                bounds, seen = (unpacked(batch.column(c), t, k).copy() for c, t in (("bounds", np.float32), ("seen", np.uint8)))
                cluster, distance = nearest(vectors, history, own, bounds, seen)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("vector"),
                    pa.array(cluster, pa.int32()),
                    pa.array(own, pa.int32()),
                    pa.array(distance.astype(np.int64)),
                    packed(bounds),
                    packed(seen),
                ],
                ["vec_id", "vector", "cluster", "was", "distance", "bounds", "seen"],
            )

    return table.mapInArrow(
        assign, f"vec_id {kind}, vector binary, cluster int, was int, distance bigint, bounds binary, seen binary"
    )


def _changes(members: DataFrame, k: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """By how much the vectors that changed their cluster alter each cluster's sum and count."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, size + 1), np.int64)
        for batch in batches:
            vectors = np.ones((batch.num_rows, size + 1), np.int64)
            vectors[:, :size] = unpacked(batch.column("vector"), np.int32, size)
            np.add.at(total, batch.column("cluster").to_numpy(), vectors)
            np.subtract.at(total, batch.column("was").to_numpy(), vectors)  # -1 is the spare row
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(list(total[:k]))], ["cluster", "total"])

    changed = members.where("cluster != was").select("vector", "cluster", "was")
    parts = changed.mapInArrow(add, "cluster int, total array<bigint>").groupBy("cluster")
    found = np.zeros((k, size + 1), np.int64)
    for row in parts.agg(F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(size + 1)]).alias("total")).collect():
        found[row["cluster"]] = row["total"]
    return found[:, :size], found[:, size]


def cluster_vectors(
    table: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, size: int = 64
) -> Clustering:
    """Clusters the vectors of ``table (vec_id, embedding)``.

    Centroids start as the ``clusters`` vectors whose SHA-256 of ``seed:vec_id`` is
    smallest (all, if there are fewer). In every round each vector joins the nearest
    centroid, the lower number among equals, and each centroid moves to the floor of
    its vectors' mean; one without vectors stays. Vectors that
    :func:`~hirescope.llm.vectors.integer_vectors` leaves out have no cluster;
    repeated rows each get a row and count each time.
    """
    work, kind = new_run_dir(table.sparkSession, "clusters"), table.schema["vec_id"].dataType.simpleString()
    vectors = integer_vectors(table, size=size)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).toArrow().column("vector")
    if not len(starts):
        nothing = vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"))
        return Clustering(nothing, np.zeros((0, size), np.int64))
    history = unpacked(starts, np.int32, size).astype(np.float64)[None]
    total, count = np.zeros(history[0].shape, np.int64), np.zeros(len(starts), np.int64)
    members = vectors
    for number in range(rounds + 1):
        members = materialize(_assigned(members, history, kind), f"{work}/round-{number}")
        if number < rounds:
            more, joined = _changes(members, len(count), size)
            total, count = total + more, count + joined
            mean = np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], history[-1])
            history = np.concatenate((history, mean[None]))
    return Clustering(members.select("vec_id", "cluster", "distance"), history[-1].astype(np.int64))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector of ``embeddings``, its squared distance from the
    centroid, the sums of these distances, and a digest of the centroid."""
    members, centroids = cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    sums = {r["cluster"]: r["n"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digest = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    rows = [(k, sums.get(k, 0), sum(sums.values()), digest[k]) for k in range(len(digest))]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row for each cluster, whose number is a parameter.
    return members.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
