"""Packing tokenised documents into training sequences by vector best-fit.

Each document becomes its subword ids and an end token. A sequence has three
capacities: tokens, pieces and attention cost (the sum of squared lengths).
Pieces are placed longest first, each into the open sequence that fits under
every capacity and whose weighted residual vector would be shortest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ..sources.workspace import materialize, new_run_dir
from . import text as T
from .subwords import subwords


class Capacity(NamedTuple):
    """What one sequence holds. The defaults for pieces and attention cost are
    what ``tokens`` allows at most, so that they never add a sequence."""

    tokens: int = 2048
    pieces: int = 2048
    attention: int = 2048 * 2048


WEIGHTS = (1.0, 0.01, 0.1)


def place(lengths: np.ndarray, capacity: Capacity = Capacity()) -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, offset)`` of each piece; no piece is longer than a sequence."""
    full = np.array(capacity, np.float64)
    scale = np.array(WEIGHTS) / full**2
    room = np.zeros((len(lengths), 3))
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, live = 0, np.zeros(0, np.int64)
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        need = np.array([length, 1.0, float(length) ** 2])
        left = room[live] - need
        fits = (left >= 0).all(axis=1)
        if fits.any():
            norm = np.where(fits, (left * left) @ scale, np.inf)
            best = live[int(norm.argmin())]
        else:
            best = opened
            room[best] = full
            opened += 1
            live = np.append(live, best)
        sequence[i], offset[i] = best, capacity.tokens - room[best, 0]
        room[best] -= need
        if room[best].min() < 1:
            live = live[live != best]
    return sequence, offset


def tokenised_pieces(docs: DataFrame, vocabulary: str, tokens: int, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: every document's ids and end
    token, cut into pieces of ``tokens`` ids when longer; only the first piece of
    a cut document may be shorter. ``ids_crc32`` covers the ids as little-endian
    32-bit numbers. A NULL or empty text is its end token alone."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subwords(vocabulary)
        for batch in T.chunks(batches):
            ids, first = encoder.encode(*T.buffer(batch.column("text")))
            rows: list[tuple[int, int, int, int, int]] = []
            for d in range(batch.num_rows):
                own = np.append(ids[first[d] : first[d + 1]], np.uint32(end_id)).astype("<u4")
                at, piece = 0, 0
                while at < len(own):
                    stop = at + ((len(own) - at - 1) % tokens + 1)
                    rows.append((d, piece, at, stop - at, zlib.crc32(own[at:stop])))
                    at, piece = stop, piece + 1
            columns = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(columns[0])),
                    pa.array(columns[1], pa.int32()),
                    *(pa.array(c) for c in columns[2:]),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), per_task: int = 20_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (gapless from 0 in each sequence).

    Pieces are dealt evenly into groups of about ``per_task``, each packed by
    one task, so that work and memory stay the same at any size; a group leaves
    about one sequence partly empty. An empty table gives an empty table.
    """

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            sequence, offset = place(table.column("length").to_numpy(), capacity)
            task = TaskContext.get().partitionId() << 32
            for name, values in (("sequence_id", sequence + task), ("offset", offset)):
                table = table.append_column(name, pa.array(values))
            yield from table.to_batches()

    groups = max(1, -(-pieces.count() // per_task))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return pieces.repartition(groups).mapInArrow(fill, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: Capacity = Capacity()) -> DataFrame:
    """All ``docs`` packed into as few sequences as best-fit finds, one row per piece.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = tokenised_pieces(docs, path, capacity.tokens)
    return pack(materialize(pieces, f"{new_run_dir(docs.sparkSession, 'pieces')}/pieces"), capacity)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
