"""Passages of benchmark items inside training documents.

Every run of ``size`` words of a benchmark item is a window. A set of the
windows' hashes goes to every task, which looks up each run of words of its
documents there. A hit is verified letter by letter, so equal hashes alone never
condemn a text. Words are compared without case and punctuation.

The set is bounded: beyond ``BLOCK_BYTES`` of benchmark text the items are split
into blocks, and the documents are scanned once for each, with the findings so
far written between the scans.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import materialize, new_run_dir
from . import text as T

_WORDS = T.byte_table(T.PUNCTUATION, lower=True)
#: Benchmark text in one set of windows; the set takes about ten times as much memory.
BLOCK_BYTES = 8 << 20
#: Windows whose letters are compared at once.
_SLICE = 20_000
_FOUND = "n_words bigint, spans array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>"


class Text(NamedTuple):
    """Several texts as letters (case folded, 0 between words) and words."""

    letters: np.ndarray
    words: T.Segments

    @classmethod
    def of(cls, column: pa.Array) -> Text:
        data, offsets = T.buffer(column)
        return cls(_WORDS[data], T.segments(data, offsets, _WORDS))

    def document(self, word: np.ndarray) -> np.ndarray:
        """The text that holds each word."""
        return np.searchsorted(self.words.first, word, "right") - 1


def same_words(a: Text, at: np.ndarray, b: Text, other: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` words from ``at`` in ``a`` equal those from ``other`` in ``b``."""
    same = np.ones(len(at), bool)
    for low in range(0, len(at), _SLICE):
        part = np.arange(low, min(len(at), low + _SLICE))
        i, j = (T.gather(x[part], np.full(len(part), size)) for x in (at, other))
        pair = np.repeat(part, size)
        length = a.words.end[i] - a.words.start[i]
        fits = length == b.words.end[j] - b.words.start[j]
        same[pair[~fits]] = False
        i, j, pair, length = i[fits], j[fits], pair[fits], length[fits]
        differ = a.letters[T.gather(a.words.start[i], length)] != b.letters[T.gather(b.words.start[j], length)]
        same[np.repeat(pair, length)[differ]] = False
    return same


class Windows(NamedTuple):
    """The distinct windows of one length: hashes in order, where each stands in
    ``text``, and its items (``item[first[k]:first[k + 1]]``)."""

    size: int
    text: Text
    hash: np.ndarray
    word: np.ndarray
    first: np.ndarray
    item: np.ndarray
    sieve: np.ndarray


def windows_of(texts: pa.Array, size: int) -> list[Windows]:
    """All windows of the texts, one entry for each length. A text with fewer than
    ``size`` words is one window; one without words has none."""
    text = Text.of(texts)
    length = np.minimum(np.diff(text.words.first), size)
    found = []
    for n in np.unique(length[length > 0]).tolist():
        hashes, at = T.windows(text.words.hash, text.words.first, n)
        own = length[text.document(at)] == n
        hashes, at = hashes[own], at[own]
        # Equal hashes with different words, should they occur, are windows of their own.
        window, chosen, left = np.zeros(len(at), np.int64), np.zeros(0, np.int64), np.arange(len(at))
        while len(left):
            _, first, inverse = np.unique(hashes[left], return_index=True, return_inverse=True)
            same = same_words(text, at[left], text, at[left[first]][inverse], n)
            window[left[same]] = len(chosen) + inverse[same]
            chosen, left = np.concatenate((chosen, left[first])), left[~same]
        order = np.argsort(hashes[chosen], kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        holders = np.unique(np.stack((place[window], text.document(at)), axis=1), axis=0)
        sieve = np.zeros(1 << max(10, (16 * len(chosen)).bit_length()), bool)
        sieve[hashes[chosen] & np.uint64(len(sieve) - 1)] = True
        first = np.searchsorted(holders[:, 0], np.arange(len(chosen) + 1))
        found.append(Windows(n, text, hashes[chosen][order], at[chosen][order], first, holders[:, 1], sieve))
    return found


def occurrences(text: Text, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """``(word, window)`` of every place where a window stands in ``text``."""
    hashes, at = T.windows(text.words.hash, text.words.first, windows.size)
    possible = windows.sieve[hashes & np.uint64(len(windows.sieve) - 1)]
    hashes, at = hashes[possible], at[possible]
    low = np.searchsorted(windows.hash, hashes)
    count = np.searchsorted(windows.hash, hashes, "right") - low
    window, at = T.gather(low, count), np.repeat(at, count)
    same = same_words(text, at, windows.text, windows.word[window], windows.size)
    return at[same], window[same]


def _lists(values: pa.Array, owner: np.ndarray, n: int) -> pa.Array:
    """``n`` lists of ``values``, which are in the order of their owners."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)


def _scan(docs: DataFrame, ids: pa.Array, windows: list[Windows]) -> DataFrame:
    """``docs (text, row, n_words, spans, item_ids)`` with the findings of more windows."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.chunks(batches):
            text, n = Text.of(batch.column("text")), batch.num_rows
            edge = np.zeros(len(text.words.hash) + 1, np.int64)
            earlier = batch.column("spans")
            base = text.words.first[:-1].repeat(earlier.value_lengths().to_numpy(zero_copy_only=False))
            for field, sign in (("first", 1), ("last", -1)):
                np.add.at(edge, base + earlier.flatten().field(field).to_numpy(zero_copy_only=False), sign)
            pairs = [np.zeros((0, 2), np.int64)]
            for w in windows:
                at, window = occurrences(text, w)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + w.size, -1)
                doc, window = np.unique(np.stack((text.document(at), window), axis=1), axis=0).T
                count = w.first[window + 1] - w.first[window]
                pairs.append(np.stack((doc.repeat(count), w.item[T.gather(w.first[window], count)]), axis=1))
            doc, item = np.unique(np.concatenate(pairs), axis=0).T
            known = batch.column("item_ids")
            doc = np.concatenate((np.arange(n).repeat(known.value_lengths().to_numpy(zero_copy_only=False)), doc))
            order = np.argsort(doc, kind="stable")
            items = pa.concat_arrays([known.flatten(), ids.take(pa.array(item)).cast(known.type.value_type)])
            low, high = T.runs(np.cumsum(edge[:-1]) > 0, text.words.first)
            owner = text.document(low)
            position = np.concatenate(([0], np.cumsum(T.characters(T.buffer(batch.column("text"))[0]))))
            begin = position[T.buffer(batch.column("text"))[1][owner]]
            spans = pa.StructArray.from_arrays(
                [
                    pa.array(low - text.words.first[owner], pa.int64()),
                    pa.array(high - text.words.first[owner], pa.int64()),
                    pa.array(position[text.words.start[low]] - begin, pa.int64()),
                    pa.array(position[text.words.end[high - 1]] - begin, pa.int64()),
                ],
                ["first", "last", "start", "end"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("text"),
                    batch.column("row"),
                    pa.array(np.diff(text.words.first), pa.int64()),
                    _lists(spans, owner, n),
                    _lists(items.take(pa.array(order)), doc[order], n),
                ],
                ["text", "row", "n_words", "spans", "item_ids"],
            )

    return docs.mapInArrow(scan, docs.schema)


def _found(docs: DataFrame, benchmark: DataFrame, size: int, block_bytes: int) -> DataFrame:
    """``text, row, n_words, spans, item_ids``; ``row`` holds all columns of ``docs`` but the text."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    kind = benchmark.schema["item_id"].dataType.simpleString()
    # A struct needs a field, even where the text is the only column.
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"] or [F.lit(None).cast("int").alias("none")]
    empty = [F.lit(0).cast("bigint").alias("n_words")] + [
        F.array().cast(t).alias(c)
        for c, t in (("spans", _FOUND.split("spans ")[1]), ("item_ids", f"array<{kind}>"))
    ]
    found, work = docs.select("text", F.struct(*others).alias("row"), *empty), new_run_dir(docs.sparkSession, "overlap")
    for k in range(blocks):
        if k:
            found = materialize(found, f"{work}/scan-{k}")
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow().combine_chunks()
        texts, ids = (part.column(c).combine_chunks() for c in ("text", "item_id"))
        found = _scan(found, ids, windows_of(texts, size))
    return found


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``doc_id, n_words, spans, item_ids`` for every row of ``docs (doc_id, text)``.

    ``spans`` are the longest runs of words that windows of ``benchmark (item_id,
    text)`` cover: ``first`` to ``last`` (exclusive) in words, ``start`` to ``end``
    in characters. ``item_ids`` lists each item with a window in the document
    once. NULL texts have no words; repeated rows each get a row; an item whose
    id is NULL marks words but isn't listed.
    """
    found = _found(docs.select("doc_id", "text"), benchmark, size, block_bytes)
    items = F.array_distinct(F.array_compact("item_ids"))
    return found.select("row.doc_id", "n_words", "spans", items.alias("item_ids"))


def remove_overlap(
    docs: DataFrame, benchmark: DataFrame, whole: bool = False, size: int = 10, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` without the passages that stand in ``benchmark``, or with ``whole``
    without the documents that hold any. Other columns and rows stay as they are."""
    found = _found(docs, benchmark, size, block_bytes)
    begins = F.concat(F.array(F.lit(0)), F.transform("spans", lambda span: span["end"].cast("int")))
    ends = F.concat(F.transform("spans", lambda span: span["start"].cast("int")), F.array(F.length("text")))
    parts = F.zip_with(begins, ends, lambda begin, end: F.substring("text", begin + 1, end - begin))
    clean = F.size("spans") == 0
    text = F.when(clean, F.col("text")).otherwise(F.array_join(parts, ""))
    kept = found.where(clean) if whole else found
    return kept.select(*[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns])


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which: words,
    words hit, items and a digest of their ids."""
    docs, benchmark = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda sum_, span: sum_ + span["last"] - span["first"])
    names = F.array_sort(F.transform("item_ids", lambda item: item.cast("string")))
    return benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )
