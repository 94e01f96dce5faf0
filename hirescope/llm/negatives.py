"""Hard negatives for contrastive training, with bounds along a tree of anchors.

A row's score is its inner product with an anchor. Anchors are dealt into blocks,
and each block's anchors form a minimum spanning tree. The score of a row with a
child anchor differs from its score with the parent by no more than the edge's
length times the row's norm. So the parent's scores bound the child's, and only
rows whose bounds reach into a window that the child still looks for are scored
again, exactly.

Rows are dealt into blocks, too. Each pair of blocks is one unit of work of fixed
size, and gives at most ``count`` rows for each window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.workspace import materialize, new_run_dir
from .vectors import integer_vectors, unpacked

#: Rows in a block of rows, and about as many anchors in a block of anchors.
ROWS, ANCHORS = 2048, 256
_NO_LIMIT = 1 << 60
_WINDOWS = pa.list_(pa.list_(pa.struct([(name, pa.int64()) for name in ("key", "lowest", "highest")])))


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(order, parent, length)`` of a minimum spanning tree: the vectors from the root
    on, each after its parent; the parent's place in this order (-1: none) and the
    edge's length."""
    n = len(vectors)
    order, parent, length = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n)
    gap, link, left = np.full(n, np.inf), np.full(n, -1), np.ones(n, bool)
    for place in range(n):
        new = int(np.where(left, gap, np.inf).argmin()) if place else 0
        order[place], parent[place], left[new] = new, link[new], False
        length[place] = np.sqrt(gap[new]) if place else 0.0
        apart = ((vectors - vectors[new]) ** 2).sum(axis=1)
        nearer = left & (apart < gap)
        gap[nearer], link[nearer] = apart[nearer], place
    return order, parent, length


def contenders(
    low: np.ndarray, high: np.ndarray, window: tuple[int, int], count: int
) -> np.ndarray:
    """Rows that may be among the ``count`` best inside ``window``, when their scores lie
    between ``low`` and ``high``."""
    possible = (high >= window[0]) & (low <= window[1])
    sure = low[possible & (low >= window[0]) & (high <= window[1])]
    if len(sure) > count:
        possible &= high >= np.partition(sure, len(sure) - count)[len(sure) - count]
    return possible


def search_block(
    rows: tuple[np.ndarray, np.ndarray, np.ndarray],
    anchors: tuple[np.ndarray, np.ndarray, np.ndarray],
    tree: tuple[np.ndarray, np.ndarray],
    windows: list[list[tuple[int, int, int]]],
    same: bool,
    count: int,
) -> tuple[list[tuple[int, int, int, int]], int]:
    """``(anchor_id, key, vec_id, score)`` of the best rows in every window of every
    anchor, and how many scores were computed.

    ``rows`` and ``anchors``: ids, labels and vectors; ``tree``: the parents and edge
    lengths of the anchors; ``windows``: each anchor's ``(key, lowest, highest)``.
    Only rows of the anchor's label count if ``same``, else only those of others."""
    ids, labels, vectors = rows
    norm = np.sqrt((vectors**2).sum(axis=1))
    low, high = (np.empty((len(anchors[0]), len(ids))) for _ in range(2))
    found, scored = [], 0
    for a, (anchor_id, label, vector) in enumerate(zip(*anchors)):
        parent, length = tree[0][a], tree[1][a]
        if parent < 0:
            low[a] = high[a] = vectors @ vector
            scored += len(ids)
        else:
            # One more than the exact reach makes up for rounding.
            reach = length * norm * (1 + 1e-9) + 1
            low[a], high[a] = low[parent] - reach, high[parent] + reach
        allowed = np.flatnonzero(((labels == label) == same) & (ids != anchor_id))
        again = np.zeros(len(allowed), bool)
        for _, lowest, highest in windows[a]:
            again |= contenders(low[a, allowed], high[a, allowed], (lowest, highest), count)
        chosen = allowed[again]
        if parent >= 0:
            low[a, chosen] = high[a, chosen] = vectors[chosen] @ vector
            scored += len(chosen)
        score = low[a, chosen]
        ranked = np.lexsort((ids[chosen], -score))
        for key, lowest, highest in windows[a]:
            best = ranked[(score[ranked] >= lowest) & (score[ranked] <= highest)][:count]
            found += [(anchor_id, key, ids[chosen[i]], score[i]) for i in best]
    return found, scored


def _row_blocks(points: DataFrame, size: int) -> DataFrame:
    """``ids, labels, vectors``: up to ``ROWS`` rows of ``points`` in each row."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                vectors = unpacked(part.column("vector"), np.int32, size).tobytes()
                lists = [pa.array([part.column(c).to_pylist()], pa.list_(pa.int64())) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([vectors])], ["ids", "labels", "vectors"])

    return points.mapInArrow(pack, "ids array<bigint>, labels array<bigint>, vectors binary")


def _anchor_blocks(anchors: DataFrame, size: int) -> DataFrame:
    """Blocks of ``anchors (vec_id, label, vector, windows)``, each a row in the order of its tree."""
    blocks = max(1, -(-anchors.count() // ANCHORS))

    def plant(block: pa.Table) -> pa.Table:
        vectors = unpacked(block.column("vector"), np.int32, size)
        order, parent, length = spanning_tree(vectors.astype(np.float64))
        columns = [block.column(c).take(pa.array(order)).to_pylist() for c in ("vec_id", "label", "windows")]
        return pa.table(
            [
                pa.array([columns[0]], pa.list_(pa.int64())),
                pa.array([columns[1]], pa.list_(pa.int64())),
                pa.array([columns[2]], _WINDOWS),
                pa.array([vectors[order].tobytes()]),
                pa.array([parent]),
                pa.array([length]),
            ],
            ["anchor_ids", "anchor_labels", "windows", "anchor_vectors", "parents", "lengths"],
        )

    return (
        anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        .groupBy("block")
        .applyInArrow(
            plant,
            "anchor_ids array<bigint>, anchor_labels array<bigint>, "
            "windows array<array<struct<key:bigint,lowest:bigint,highest:bigint>>>, "
            "anchor_vectors binary, parents array<bigint>, lengths array<double>",
        )
    )


def _best(rows: DataFrame, anchors: DataFrame, same: bool, count: int, size: int) -> DataFrame:
    """``anchor_id, key, vec_id, score, rank``: the ``count`` best rows in every window."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in (batch.slice(i, 1) for i in range(batch.num_rows)):
                value = lambda name: pair.column(name)[0].as_py()
                vectors, others = (np.frombuffer(value(c), np.int32).reshape(-1, size).astype(np.float64) for c in ("vectors", "anchor_vectors"))
                found, _ = search_block(
                    (np.array(value("ids")), np.array(value("labels")), vectors),
                    (np.array(value("anchor_ids")), np.array(value("anchor_labels")), others),
                    (value("parents"), value("lengths")),
                    [[(w["key"], w["lowest"], w["highest"]) for w in own] for own in value("windows")],
                    same,
                    count,
                )
                columns = [np.array(c, np.int64) for c in zip(*found)] or [np.zeros(0, np.int64)] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "key", "vec_id", "score"])

    # Every anchor meets every row, in pairs of blocks.
    near = rows.crossJoin(anchors).mapInArrow(search, "anchor_id bigint, key bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    table: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    size: int = 64,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows of ``table (vec_id, label, embedding)`` where ``anchor`` holds.
    An anchor's positives are its ``positives`` best rows of the same label. For each,
    the result has the ``negatives`` best rows of other labels that score from ``least``
    to ``most`` percent of the positive (none if its score is negative). Equal scores go
    by the smaller ``vec_id``; ``vec_id`` and ``label`` are whole numbers.

    Rows with a NULL id or label take no part, nor do vectors that
    :func:`~hirescope.llm.vectors.integer_vectors` leaves out. Of several rows with one
    ``vec_id`` the one with the greatest label, then vector, counts.
    """
    work = new_run_dir(table.sparkSession, "negatives")
    usable = table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    points = integer_vectors(usable.withColumn("anchor", F.coalesce(anchor, F.lit(False))), ("label", "anchor"), size)
    one = points.groupBy("vec_id").agg(F.max(F.struct("label", "vector", "anchor")).alias("one"))
    points = materialize(one.select("vec_id", "one.*"), f"{work}/points")
    rows = materialize(_row_blocks(points.drop("anchor"), size), f"{work}/rows")
    window = lambda key, low, high: F.struct(key.alias("key"), low.cast("bigint").alias("lowest"), high.cast("bigint").alias("highest"))
    anchors = points.where("anchor").drop("anchor")
    everything = F.array(window(F.lit(0).cast("bigint"), F.lit(-_NO_LIMIT), F.lit(_NO_LIMIT)))
    blocks = materialize(_anchor_blocks(anchors.withColumn("windows", everything), size), f"{work}/anchors")
    best = materialize(_best(rows, blocks, True, positives, size), f"{work}/positives")
    # Whole numbers n with least * positive <= 100 * n <= most * positive.
    percent = lambda x: (x - F.pmod(x, F.lit(100))) / 100
    bounds = window(F.col("vec_id"), percent(F.col("score") * least + 99), percent(F.col("score") * most))
    wanted = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(bounds).alias("windows"))
    blocks = materialize(_anchor_blocks(anchors.join(wanted, "vec_id"), size), f"{work}/windows")
    found = _best(rows, blocks, False, negatives, size)
    scores = best.select("anchor_id", F.col("vec_id").alias("key"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "key"]).select(
        "anchor_id",
        F.col("key").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def vector_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector of ``embeddings``. Every seventh vector
    first takes the next label, so that some near rows carry a wrong one."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table.withColumn("label", label), F.col("vec_id") % 100 == 0)
