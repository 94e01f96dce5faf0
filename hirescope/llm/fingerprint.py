"""Lempel-Ziv phrase fingerprints.

A text is parsed as Lempel-Ziv 78 does: each phrase is the longest one seen
before plus one character. Texts that compress alike share phrases. The
fingerprint keeps the smallest hashes of the phrase set, from which the overlap
of two phrase sets can be estimated without the texts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import text as T

SIZE = 64
_BYTES = T.byte_table(b"")


def parse(text: str, phrases: set[str], current: str = "") -> str:
    """Adds the phrases of ``text`` to ``phrases``; returns the unfinished one,
    from which parsing can go on."""
    for character in text:
        current += character
        if current not in phrases:
            phrases.add(current)
            current = ""
    return current


def signature(phrases: set[str]) -> np.ndarray:
    """The ``SIZE`` smallest 32-bit hashes of the phrases, sorted."""
    if not phrases:
        return np.zeros(0, np.uint32)
    data, offsets = T.buffer(pa.array(phrases, pa.string()))
    hashes = T.span_hashes(_BYTES[data], offsets[:-1], offsets[1:]) >> np.uint64(32)
    if len(hashes) > 4 * SIZE:
        hashes = np.partition(hashes, 2 * SIZE)[: 2 * SIZE]
    return np.unique(hashes)[:SIZE].astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of the phrase sets behind two signatures."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.sort(np.concatenate((a, b)))
    same = both[1:] == both[:-1]
    distinct = np.append(True, ~same)
    rank = np.cumsum(distinct)
    size = min(SIZE, int(rank[-1]))
    return float((same & (rank[1:] <= size)).sum() / size)


def _written(values: np.ndarray) -> str:
    return values.astype(">u4").tobytes().hex()


def _with_next(docs: DataFrame, block_bytes: int) -> DataFrame:
    """``doc_id, text, block, guest`` in blocks of neighbouring ids; each block
    also holds, as its guest, the first row of the block after it."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    cuts = docs.approxQuantile("doc_id", [k / blocks for k in range(1, blocks)], 0.2 / blocks) if blocks > 1 else []
    placed = docs.select("doc_id", "text", F.lit(0.0).alias("block"))
    if cuts:
        splits = [-math.inf, *sorted(set(cuts)), math.inf]
        at = Bucketizer(splits=splits, inputCol="place", outputCol="block", handleInvalid="keep")
        placed = at.transform(docs.select("doc_id", "text", F.col("doc_id").cast("double").alias("place"))).drop("place")
    firsts = sorted(placed.groupBy("block").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").collect())
    kind = docs.schema["doc_id"].dataType.simpleString()
    guests = spark.createDataFrame(
        [(firsts[k]["doc_id"], firsts[k - 1]["block"]) for k in range(len(firsts))], f"doc_id {kind}, block double"
    )
    visiting = docs.select("doc_id", "text").join(F.broadcast(guests), "doc_id").withColumn("guest", F.lit(True))
    return placed.withColumn("guest", F.lit(False)).unionByName(visiting)


def fingerprints(docs: DataFrame, block_bytes: int = 8 << 20) -> DataFrame:
    """Fingerprint of every text and of its edited form, with their likeness.

    The edited form has the last quarter of the text replaced by the beginning
    of the next document's (ascending ``doc_id``, the first after the last), as
    many code points or all it has. ``near_edited`` and ``near_next`` compare the
    text with its edited form and with the next document. NULL and empty texts
    have an empty fingerprint, like only other empty ones. Among rows that share
    a ``doc_id`` the order follows the text's hash; rows without one are left out.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        out: list[tuple] = []
        for batch in T.chunks(batches):
            for doc_id, text, block, guest in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                cut = len(text) - len(text) // 4
                phrases: set[str] = set()
                state = parse(text[:cut], phrases)
                common = phrases.copy()
                parse(text[cut:], phrases, state)
                own = signature(phrases)
                if held and held[0] == block:
                    _, before, previous, old_cut, shared, old_state, old_own = held
                    tail = text[: len(previous) - old_cut]
                    parse(tail, shared, old_state)
                    edited = signature(shared)
                    digest = hashlib.sha256((previous[:old_cut] + tail).encode()).hexdigest()
                    marks = _written(old_own), _written(edited)
                    out.append((before, len(previous), digest, *marks, likeness(old_own, edited), likeness(old_own, own)))
                held = None if guest else (block, doc_id, text, cut, common, state, own)
            if out:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*out), result)]
                yield pa.RecordBatch.from_arrays(columns, schema=result)
                out = []

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = ("edited_sha256", "fingerprint", "edited_fingerprint")
    result = pa.schema(
        [("doc_id", pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()), ("n_chars", pa.int64())]
        + [(name, pa.string()) for name in texts]
        + [("near_edited", pa.float64()), ("near_next", pa.float64())]
    )
    rows = _with_next(docs.where(F.col("doc_id").isNotNull()), block_bytes)
    ordered = rows.repartition("block").sortWithinPartitions("block", "guest", "doc_id", F.xxhash64("text"))
    columns = ", ".join(f"{name} string" for name in texts)
    return ordered.select("doc_id", "text", "block", "guest").mapInArrow(
        scan, f"doc_id {kind}, n_chars bigint, {columns}, near_edited double, near_next double"
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, with how well they recognise an edited text."""
    return fingerprints(spark.read.parquet(f"{root}/documents.parquet"))
