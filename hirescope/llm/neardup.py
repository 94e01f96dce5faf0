"""Near-duplicate documents by weighted MinHash (BagMinHash, Ertl 2018).

A document is the multiset of its 5-word shingles, words compared without case
and punctuation. Its signature comes from Poisson processes: every shingle
sends random points to the signature's registers at a rate equal to its count,
and a register keeps the earliest point. Two documents then agree in a register
with a probability equal to their weighted Jaccard similarity. Counts are
covered by a few independent processes over levels (0,1], (1,2], (2,4], (4,8]
and so on, so a shingle that occurs a thousand times costs eleven processes.

Documents that agree in a whole band of registers are candidates. Every pair of
candidates is settled: it is compared exactly, on the shingle multisets, or both
are already in one class, or short bitmaps of the two prove that they differ too
much. Large groups of candidates are dealt into blocks of pairs, so no task holds a
whole group. First each text is compared with a few neighbours, which links most
copies in time linear in the group. Then blocks propose the nearest pairs of texts
in different classes; while pairs stay open, classes are linked and more are proposed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import components
from ..sources.workspace import materialize, new_run_dir
from . import text as T

_WORDS = T.byte_table(T.PUNCTUATION, lower=True)
#: Groups of up to FEW texts give all their pairs; larger ones are dealt into blocks of about BLOCK texts.
FEW, BLOCK = 8, 256
#: 64-bit words in a text's bitmap.
_MARKS = 32


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, first, words)``: the shingle hashes of each document, sorted
    within it, and its word count. A document with fewer than ``size`` words
    has one shingle, all its words; without words it has none."""
    words = T.segments(data, offsets, _WORDS)
    count = np.diff(words.first)
    found, at = T.windows(words.hash, words.first, size)
    doc = np.searchsorted(words.first, at, "right") - 1
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        joined = np.full(len(short), n, np.uint64)
        for k in range(n):
            joined = T.mix(joined + words.hash[words.first[short] + k])
        found, doc = np.concatenate((found, joined)), np.concatenate((doc, short))
    order = np.lexsort((found, doc))
    return found[order], np.searchsorted(doc[order], np.arange(len(count) + 1)), count


def occurrences(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many equal values stand before each one in its document (values sorted)."""
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][first[:-1] < len(hashes)]] = True
    starts = np.flatnonzero(new)
    return np.arange(len(hashes)) - np.repeat(starts, np.diff(np.append(starts, len(hashes))))


def signatures(hashes: np.ndarray, first: np.ndarray, registers: int) -> np.ndarray:
    """BagMinHash signatures, one row of ``registers`` arrival times per document.

    Rows of documents without a shingle stay infinite."""
    docs = len(first) - 1
    earlier = occurrences(hashes, first)
    last = np.ones(len(hashes), bool)
    last[:-1] = earlier[1:] == 0
    element, weight, owner = hashes[last], earlier[last] + 1, T.owners(first)[last]
    # Level k of an element covers weights above low up to high; its rate is their difference.
    parts = []
    for k in range(int(weight.max(initial=1) - 1).bit_length() + 1):
        low, high = (0, 1) if k == 0 else (1 << (k - 1), 1 << k)
        at = np.flatnonzero(weight > low)
        parts.append((T.mix(element[at] + np.uint64(k + 1)), owner[at], weight[at] - low, np.full(len(at), high - low)))
    seed, owner, covered, rate = (np.concatenate(x) for x in zip(*parts))
    table = np.full(docs * registers, np.inf)
    total = np.maximum(1, np.diff(first))
    reach = np.zeros(docs)
    open_docs = np.diff(first) > 0
    goal = registers * (np.log(registers) + 4) / total
    state, clock = seed, np.zeros(len(seed))
    while open_docs.any():
        reach[open_docs] += goal[open_docs]
        # A process pauses at its first point beyond the reach and goes on from there if registers stay empty.
        waiting = [(state, clock, owner, covered, rate)]
        paused = []
        while waiting:
            s, t, o, c, r = waiting.pop()
            ready = open_docs[o]
            s, t, o, c, r = s[ready], t[ready], o[ready], c[ready], r[ready]
            after = T.mix(s + np.uint64(0x632BE59BD9B4E019))
            then = t - np.log(((after >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / r
            soon = then < reach[o]
            late = ~soon
            paused.append((s[late], t[late], o[late], c[late], r[late]))
            if soon.any():
                after, then, o, c, r = after[soon], then[soon], o[soon], c[soon], r[soon]
                place = T.mix(after ^ np.uint64(0xD1B54A32D192ED03))
                level = (place >> np.uint64(32)).astype(np.int64) * r >> 32
                hit = level < c
                register = (place[hit] & np.uint64(0xFFFFFFFF)).astype(np.int64) * registers >> 32
                np.minimum.at(table, o[hit] * registers + register, then[hit])
                waiting.append((after, then, o, c, r))
        state, clock, owner, covered, rate = (np.concatenate(x) for x in zip(*paused))
        open_docs &= np.isinf(table.reshape(docs, registers)).any(axis=1)
    return table.reshape(docs, registers)


def _text_keys(hashes: np.ndarray, first: np.ndarray, count: np.ndarray) -> pa.Array:
    """16 bytes for each document that are equal for equal shingle multisets."""
    halves = [
        np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(T.mix(hashes + np.uint64(k)))))[first]) for k in (5, 9)
    ]
    keys = np.stack([T.mix(h + count.astype(np.uint64)) for h in halves], axis=1)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(count), [None, pa.py_buffer(keys.tobytes())])


def _sketched(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, text_key, bands``; ``bands`` is empty for texts without words."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.chunks(batches):
            hashes, first, count = shingles(*T.buffer(batch.column("text")), size)
            times = signatures(hashes, first, bands * rows).view(np.uint64).reshape(batch.num_rows, bands, rows)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (batch.num_rows, bands))
            for k in range(rows):
                keys = T.mix(keys + times[:, :, k])
            filled = count > 0
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum(filled * bands))), pa.int32()),
                pa.array(keys[filled].ravel().view(np.int64)),
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _text_keys(hashes, first, count).cast(pa.binary()), lists],
                ["doc_id", "text_key", "bands"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, text_key binary, bands array<bigint>")


def bitmaps(items: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of bits per text: whether an odd number of its items falls on each.
    Two texts' bitmaps differ in no more bits than the texts differ in items."""
    table = np.zeros((len(first) - 1) * _MARKS, np.uint64)
    place = T.owners(first) * _MARKS + (items >> np.uint64(6)).astype(np.int64) % _MARKS
    np.bitwise_xor.at(table, place, np.uint64(1) << (items & np.uint64(63)))
    return table.reshape(-1, _MARKS)


def _multisets(docs: DataFrame, size: int) -> DataFrame:
    """``text_key, items, total, bits``: each text's shingles, repeats told apart by
    their number, how many there are, and their bitmap."""

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.chunks(batches):
            hashes, first, count = shingles(*T.buffer(batch.column("text")), size)
            items = T.mix(hashes + occurrences(hashes, first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(items.view(np.int64)))
            keys = _text_keys(hashes, first, count).cast(pa.binary())
            marks = pa.array([row.tobytes() for row in bitmaps(items, first)], pa.binary())
            total = pa.array(np.diff(first).astype(np.int64))
            yield pa.RecordBatch.from_arrays([keys, lists, total, marks], ["text_key", "items", "total", "bits"])

    return docs.select("text").mapInArrow(collect, "text_key binary, items array<bigint>, total bigint, bits binary")


def _similar(pairs: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs (u, v)`` whose multisets overlap by ``threshold`` or more."""
    a = items.select(F.col("text_key").alias("u"), F.col("items").alias("a"))
    b = items.select(F.col("text_key").alias("v"), F.col("items").alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    return (
        pairs.join(b, "v")
        .join(a, "u")
        .where(shared >= threshold * (F.size("a") + F.size("b") - shared))
        .select("u", "v")
    )


def _neighbours(members: DataFrame, orders: int = 2) -> DataFrame:
    """``u, v``: a few promising pairs of each text, from ``members (bucket, count,
    text_key, bands)``.

    Each text takes part in its two largest buckets. There it is paired with the next
    text in the order of another band, so that pairs tend to share two bands. Parts of a
    bucket hold about ``BLOCK`` texts and are dealt anew for each order."""
    by_size = Window.partitionBy("text_key").orderBy(F.desc("count"), "bucket")
    largest = members.withColumn("place", F.row_number().over(by_size)).where("place <= 2")
    found = []
    for k in range(orders):
        other = F.get("bands", F.pmod(F.array_position("bands", F.col("bucket")) + 5 * k, F.size("bands")))
        part = F.pmod(F.xxhash64("text_key", F.lit(k)), F.ceil(F.col("count") / BLOCK))
        placed = largest.select("bucket", part.alias("part"), other.alias("other"), F.col("text_key").alias("u"))
        after = F.lead("u").over(Window.partitionBy("bucket", "part").orderBy("other", "u"))
        found.append(placed.select("u", after.alias("v")).where("v IS NOT NULL"))
    return functools.reduce(DataFrame.unionByName, found)


def _nearest(members: DataFrame, threshold: float, nearest: int) -> DataFrame:
    """``bucket, u, v, more``: pairs that may be similar, from ``members (bucket,
    text_key, component, bands, total, bits)``.

    Texts of a bucket's largest component meet only those outside it, in blocks of
    pairs. A block gives all its pairs if they are no more than its texts, else the
    ``nearest`` ones of any two components. Pairs that share an earlier band are left to
    that band. ``more`` tells that the block holds further pairs."""
    classes = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    sizes = classes.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("inside"), F.sum("n").alias("all")
    )
    mixed = sizes.where("all > inside").select(
        "bucket", "main", F.ceil((F.col("all") - F.col("inside")) / BLOCK).alias("outer"), F.ceil(F.col("inside") / BLOCK).alias("inner")
    )
    # Parts 0 to outer - 1 hold the texts outside the main component, the next ones those inside.
    outside, place = F.col("component") != F.col("main"), F.xxhash64("text_key")
    own = members.join(mixed, "bucket").withColumn(
        "part", F.when(outside, F.pmod(place, F.col("outer"))).otherwise(F.col("outer") + F.pmod(place, F.col("inner")))
    )
    last = F.col("outer") + F.when(outside, F.col("inner")).otherwise(0) - 1
    dealt = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last))).select(
        "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "part", "text_key", "component", "bands", "total", "bits",
    )

    def propose(block: pa.Table) -> pa.Table:
        block = block.sort_by("text_key")
        part, bucket = block.column("part").to_numpy(), block.column("bucket")[0].as_py()
        low, high = block.column("low")[0].as_py(), block.column("high")[0].as_py()
        rows, columns = np.flatnonzero(part == low), np.flatnonzero(part == high)
        marks = np.frombuffer(b"".join(block.column("bits").to_pylist()), np.uint8).reshape(len(part), -1)
        bits = np.unpackbits(marks, axis=1).astype(np.float32)
        filled, total = bits.sum(axis=1), block.column("total").to_numpy()
        label = np.unique(np.array(block.column("component").to_pylist(), object), return_inverse=True)[1]
        apart = filled[rows, None] + filled[columns] - 2 * (bits[rows] @ bits[columns].T)
        apart = np.maximum(apart, np.abs(total[rows, None] - total[columns]))
        limit = (total[rows, None] + total[columns]) * ((1 - threshold) / (1 + threshold)) + 1e-6
        possible = (apart <= limit) & (label[rows, None] != label[columns])
        if low == high:
            possible &= rows[:, None] < columns
        bands = block.column("bands").combine_chunks().flatten().to_numpy().reshape(len(part), -1)
        for earlier in bands[:, : np.flatnonzero(bands[0] == bucket)[0]].T:
            possible &= earlier[rows, None] != earlier[columns]
        u, v = np.nonzero(possible)
        ends = np.sort(np.stack((label[rows[u]], label[columns[v]])), axis=0)
        order = np.lexsort((apart[u, v], ends[1], ends[0]))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(ends[:, order]) != 0).any(axis=0)
        starts = np.flatnonzero(new)
        rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
        chosen = order if len(order) <= len(part) else order[rank < nearest]
        keys = block.column("text_key")
        return pa.table(
            [
                pa.array(np.full(len(chosen), bucket, np.int64)),
                keys.take(pa.array(rows[u[chosen]])),
                keys.take(pa.array(columns[v[chosen]])),
                pa.array(np.full(len(chosen), len(chosen) < len(order))),
            ],
            ["bucket", "u", "v", "more"],
        )

    return dealt.groupBy("bucket", "low", "high").applyInArrow(propose, "bucket bigint, u binary, v binary, more boolean")


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, size: int = 5, bands: int = 32, rows: int = 5
) -> DataFrame:
    """``doc_id, class_id, class_size`` for every row of ``docs``.

    Rows share a class when their shingle multisets have weighted Jaccard
    similarity ``threshold`` or more, directly or through others. ``class_id``
    is the smallest ``doc_id`` of the class. With 32 bands of 5 registers a pair
    at 0.8 becomes a candidate with probability 0.999997. NULL, empty and
    wordless texts each keep a class of their own; repeated rows each get a row.
    """
    spark, work = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates")
    sketches = materialize(_sketched(docs, size, bands, rows), f"{work}/sketches")
    filled = sketches.where(F.size("bands") > 0)
    texts = materialize(
        filled.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")), f"{work}/texts"
    )
    placed = texts.select("text_key", F.explode("bands").alias("bucket"))
    shared = materialize(placed.groupBy("bucket").count().where("count > 1"), f"{work}/buckets")
    met = materialize(placed.join(shared, "bucket").distinct(), f"{work}/met")
    wanted = met.select("text_key").distinct().join(texts, "text_key").select(F.col("first_id").alias("doc_id"))
    items = materialize(
        _multisets(docs.select("doc_id", "text").join(wanted.distinct(), "doc_id", "left_semi"), size), f"{work}/items"
    )
    few = met.where(F.col("count") <= FEW)
    others = few.select("bucket", F.col("text_key").alias("v"))
    found = few.select("bucket", F.col("text_key").alias("u")).join(others, "bucket").where("u < v")
    members = met.where(F.col("count") > FEW).join(texts.select("text_key", "bands"), "text_key")
    near = _neighbours(members).unionByName(found.select("u", "v"))
    linked, nearest, round_no, more = spark.createDataFrame([], "text_key binary, component binary"), 1, 0, True
    while True:
        pairs = near.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
        links = materialize(_similar(pairs, items, threshold), f"{work}/links-{round_no}")
        ends = links.unionByName(linked.select(F.col("component").alias("u"), F.col("text_key").alias("v")))
        stars = components(ends, f"{work}/components-{round_no}").select(F.col("vertex").alias("text_key"), "component")
        linked = materialize(stars, f"{work}/linked-{round_no}")
        if not more:
            break
        labelled = members.join(linked, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
        still = materialize(labelled.join(items.drop("items"), "text_key"), f"{work}/members-{round_no}")
        near = materialize(_nearest(still, threshold, nearest), f"{work}/near-{round_no}")
        if near.isEmpty():
            break
        # Where no block held further pairs, comparing these settles the bucket.
        unsettled = near.where("more").select("bucket").distinct()
        members, more = members.join(unsettled, "bucket", "left_semi"), not unsettled.isEmpty()
        nearest, round_no = nearest * 4, round_no + 1
    classes = materialize(
        texts.select("text_key", "first_id")
        .join(linked, "text_key", "left")
        .select("text_key", "first_id", F.coalesce("component", "text_key").alias("component")),
        f"{work}/classes",
    )
    sizes = filled.groupBy("text_key").count()
    totals = materialize(
        classes.join(sizes, "text_key")
        .groupBy("component")
        .agg(F.min("first_id").alias("class_id"), F.sum("count").alias("class_size")),
        f"{work}/totals",
    )
    named = materialize(classes.join(totals, "component").select("text_key", "class_id", "class_size"), f"{work}/named")
    alone = sketches.where(F.size("bands") == 0).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return filled.select("doc_id", "text_key").join(named, "text_key").drop("text_key").unionByName(alone)


def keep_one_per_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the one with the
    smallest ``doc_id`` (any one of several rows that share that id)."""
    found = near_duplicates(docs, threshold)
    firsts = found.where("doc_id = class_id").select("doc_id").distinct()
    repeated = found.where("doc_id = class_id").groupBy("doc_id").count().where("count > 1")
    kept = docs.join(firsts, "doc_id", "left_semi")
    if repeated.isEmpty():
        return kept
    return kept.dropDuplicates(["doc_id"])


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
