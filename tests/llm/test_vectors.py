"""Clusters and hard negatives of made-up vectors, against comparisons with every row."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.llm import centroids, negatives, vectors

ODD = [
    (900, None, 1), (901, [], 1), (902, [0.5] * 7, 1), (903, [math.nan] + [0.0] * 7, 1), (904, [None] + [0.0] * 7, 1),
    (905, [math.inf] + [0.0] * 7, 2), (906, [1e30] + [0.0] * 7, 2), (907, [0.0] * 8, None), (None, [0.25] * 8, 1),
]


def whole(vector, size=8):
    if vector is None or len(vector) != size or any(x is None or not abs(x) < 10000 for x in vector):
        return None
    return tuple(math.floor(256 * x) for x in vector)


def table(spark, n=300, groups=6, seed=1):
    """Vectors around a few centres, some of them equal, with columns whose names clash."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(groups, 8))
    rows = [(i, (centres[i % groups] + 0.3 * draw.normal(size=8)).tolist(), int(draw.integers(4))) for i in range(n)]
    rows += [(n + i, rows[0][1], i % 4) for i in range(60)] + ODD
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id bigint, embedding array<double>, label int, cluster string, score int")
    return rows, frame.repartition(5)


def brute_clusters(rows, k, rounds, seed=2):
    kept = [(i, whole(v)) for i, v, _ in rows if whole(v)]
    named = sorted((r for r in kept if r[0] is not None), key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    middle = [v for _, v in named[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(middle))
    for _ in range(rounds):
        groups = [[] for _ in middle]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        middle = [tuple(sum(x) // len(g) for x in zip(*g)) if g else c for g, c in zip(groups, middle)]
    return sorted((-1 if i is None else i, nearest(v)[1], nearest(v)[0]) for i, v in kept), middle


@pytest.mark.parametrize(("k", "rounds"), [(12, 5), (3, 1), (1, 0)])
def test_clusters_match_brute_force(spark, k, rounds):
    rows, frame = table(spark)
    found = centroids.cluster_vectors(frame, k, rounds, size=8)
    expected, middle = brute_clusters(rows, k, rounds)
    members = [(-1 if r["vec_id"] is None else r["vec_id"], r["cluster"], r["distance"]) for r in found.members.collect()]
    assert sorted(members) == expected
    assert found.centroids.tolist() == [list(c) for c in middle]


def test_more_clusters_than_vectors_and_none(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.0]), (2, [0.5, 0.0]), (2, [0.5, 0.0])], "vec_id int, embedding array<float>")
    found = centroids.cluster_vectors(frame, 40, size=2)
    assert sorted(tuple(r) for r in found.members.collect()) == [(1, 0, 0), (2, 0, 0), (2, 0, 0)]
    assert centroids.cluster_vectors(frame.limit(0), size=2).members.collect() == []


def test_bounds_spare_measurements_and_miss_nothing():
    draw = np.random.default_rng(3)
    points = draw.integers(-500, 500, (400, 6)).astype(float)
    history = draw.integers(-500, 500, (1, 15, 6)).astype(float)
    every = centroids.squared(points, history[0])
    own, bounds, seen = every.argmin(axis=1), centroids.lower(every), np.zeros(every.shape, np.uint8)
    for number in range(1, 8):
        # Back and forth: the displacement stays small while the sum of drifts grows.
        step = draw.integers(-4, 5, (15, 6)) if number % 2 else history[-2] - history[-1]
        history = np.concatenate((history, history[-1:] + step))
        own, distance = centroids.nearest(points, history, own, bounds, seen)
        every = centroids.squared(points, history[-1])
        assert (own == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
        assert (seen == number).mean() < 0.5


def brute_negatives(rows, is_anchor, positives, count, least, most):
    kept = {}
    for i, v, label in rows:
        if i is not None and label is not None and whole(v):
            kept[i] = max(kept.get(i, (label, whole(v))), (label, whole(v)))
    result = []
    for a in filter(is_anchor, kept):
        label, own = kept[a]
        scores = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in kept.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [(i, -s) for s, i, other in scores if other != label and least * -p <= -100 * s <= most * -p]
            result += [(a, positive, k, i, -p, s) for k, (i, s) in enumerate(fits[:count], 1)]
    return sorted(result)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 50)
    monkeypatch.setattr(negatives, "ANCHORS", 9)
    rows, frame = table(spark)
    rows = rows + [rows[5], (7, rows[3][1], 9)]
    frame = frame.unionByName(frame.where("vec_id = 5")).unionByName(
        frame.where("vec_id = 3").withColumns({"vec_id": F.lit(7).cast("bigint"), "label": F.lit(9)})
    )
    found = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0, 3, 4, size=8)
    expected = brute_negatives(rows, lambda i: i % 10 == 0, 3, 4, 30, 90)
    assert len(expected) > 100
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert negatives.hard_negatives(frame.limit(0), F.col("vec_id") > 0, size=8).collect() == []


def test_tree_bounds_spare_scores():
    draw = np.random.default_rng(5)
    points = np.repeat(draw.integers(-300, 300, (8, 16)), 50, axis=0) + draw.integers(-3, 4, (400, 16))
    anchors = points[::2].astype(float)
    order, parent, length = negatives.spanning_tree(anchors)
    assert sorted(order.tolist()) == list(range(200)) and (parent[1:] < np.arange(1, 200)).all()
    ids, labels = np.arange(400), np.arange(400) % 3
    windows = [[(0, -negatives._NO_LIMIT, negatives._NO_LIMIT)]] * 200
    found, scored = negatives.search_block(
        (ids, labels, points.astype(float)), (ids[::2][order], labels[::2][order], anchors[order]), (parent, length), windows, True, 5
    )
    assert len(found) == 1000 and scored < 0.5 * 200 * 133


def test_clusters_and_negatives_of_a_folder(spark, odd):
    stored = [(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    kept = np.array([whole(v, 64) for _, v, _ in stored if whole(v, 64)])
    found = centroids.vector_clusters(spark, odd).collect()
    assert len(found) == len(kept)
    assert {r["inertia"] for r in found} == {sum(r["distance"] for r in found)}
    changed = [(i, v, (label + 1) % 10 if i % 7 == 0 and label is not None else label) for i, v, label in stored]
    labelled = {i: (label, np.array(whole(v, 64))) for i, v, label in changed if label is not None and whole(v, 64)}
    rows = negatives.vector_negatives(spark, odd).collect()
    assert {r["anchor_id"] for r in rows} == {i for i in labelled if i % 100 == 0}
    for r in rows:
        assert r["negative_score"] == int(labelled[r["anchor_id"]][1] @ labelled[r["negative_id"]][1])
        assert labelled[r["positive_id"]][0] == labelled[r["anchor_id"]][0] != labelled[r["negative_id"]][0]
    assert vectors.LIMIT > np.abs(kept).max()
