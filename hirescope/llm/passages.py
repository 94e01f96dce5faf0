"""Passages repeated across documents, found by hashing sentence lines.

Texts are cut into units: lines, and the clauses inside a line, so that a passage
pasted into the middle of a line or sentence is seen too. Units are compared
without case, punctuation and white space. All units are grouped by digest over
the whole corpus; the occurrence in the document with the smallest id stays, all
later ones are repeats. Repeated units that follow one another form a passage,
reported with its offsets in the original text when it is long enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.workspace import materialize, new_run_dir
from . import text as T

_LETTERS = T.byte_table(T.PUNCTUATION, lower=True)
_SPACES = np.isin(np.arange(256), np.frombuffer(T.SPACE, np.uint8))
#: What ends a clause before white space, also when quotes, brackets or symbols follow.
_STOPS = np.isin(np.arange(256), np.frombuffer(b".!?,;:", np.uint8))
_CLOSERS = np.isin(np.arange(256), np.frombuffer(T.PUNCTUATION, np.uint8)) & ~_STOPS & ~_SPACES
_QUOTES = "”’»›"
#: Stops that need no white space behind them.
_WIDE_STOPS = "。！？，；：、．｡।॥؟،؛۔…"
_MARKS = re.compile(f"{'|'.join(_QUOTES)}|({'|'.join(_WIDE_STOPS)})".encode())


def _unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where units begin: at texts, lines, and behind the stops inside a line."""
    closers = _CLOSERS[data]
    begins = np.zeros(len(data) + 1, bool)
    if (data >= 0xC2).any():
        raw = data.tobytes()
        for mark in _MARKS.finditer(raw):
            closers[mark.start() : mark.end()] = True
            begins[mark.end()] |= mark[1] is not None
    # The last byte up to each one that isn't a closing mark.
    solid = np.maximum.accumulate(np.where(closers, 0, np.arange(len(data))))
    begins[1:-1] |= (data[:-1] == 10) | (_SPACES[data[1:]] & _STOPS[data[solid[:-1]]])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins[:-1])


def text_units(docs: DataFrame, min_words: int = 4) -> DataFrame:
    """``digest, doc_id, unit, start, end, words`` for each unit of ``min_words``
    words or more; ``unit`` numbers them in their text, offsets count code points.
    Shorter units are too common to mean anything alone: neighbouring ones make
    one unit together, and a single one belongs to what surrounds it."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.chunks(batches):
            data, offsets = T.buffer(batch.column("text"))
            if not len(data):
                continue
            start = _unit_starts(data, offsets)
            letters = _LETTERS[data]
            word_start, _ = T.runs(letters != 0, offsets)
            short = np.diff(np.searchsorted(word_start, np.append(start, len(data)))) < min_words
            joined = short & np.append(False, short[:-1]) & ~np.isin(start, offsets)
            start = start[~joined]
            end = np.append(start[1:], len(data))
            words = np.searchsorted(word_start, end) - np.searchsorted(word_start, start)
            # Digests cover the letters alone, so they are taken from the text without anything else.
            kept = np.concatenate(([0], np.cumsum(letters != 0)))
            digest = T.span_hashes(letters[letters != 0], kept[start], kept[end])
            long = np.flatnonzero(words >= min_words)
            doc = np.searchsorted(offsets, start[long], "right") - 1
            position = np.concatenate(([0], np.cumsum(T.characters(data))))
            number = np.arange(len(long)) - np.searchsorted(doc, doc)
            begin = position[offsets[doc]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(digest[long].view(np.int64)),
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array(number, pa.int32()),
                    pa.array(position[start[long]] - begin, pa.int32()),
                    pa.array(position[end[long]] - begin, pa.int32()),
                    pa.array(words[long], pa.int32()),
                ],
                ["digest", "doc_id", "unit", "start", "end", "words"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"digest bigint, doc_id {kind}, unit int, start int, end int, words int"
    )


def repeated_passages(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """``doc_id, start, end, words, first_doc_id`` of every repeated passage.

    A passage is a run of repeated units with ``min_words`` words or more; its
    first occurrence, in the document with the smallest id, isn't listed.
    ``first_doc_id`` is the smallest document that holds a part of it. Rows that
    share a ``doc_id`` count as one document; NULL and empty texts have none.
    """
    work = new_run_dir(docs.sparkSession, "passages")
    units = materialize(text_units(docs).where(F.col("doc_id").isNotNull()), f"{work}/units")
    firsts = materialize(
        units.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "unit")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", F.col("first.doc_id").alias("first_doc_id"), F.col("first.unit").alias("first_unit")),
        f"{work}/firsts",
    )
    again = units.join(firsts, "digest").where("doc_id != first_doc_id or unit != first_unit")
    again = materialize(again.drop("digest", "first_unit").distinct(), f"{work}/again")
    run = F.col("unit") - F.dense_rank().over(Window.partitionBy("doc_id").orderBy("unit"))
    return (
        again.withColumn("run", run)
        .groupBy("doc_id", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("words").alias("words"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
        .where(F.col("words") >= min_words)
        .drop("run")
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the given passages; ``removed`` lists their original
    ``start`` and ``end``, in place of any such column before. All rows stay, also
    those left without text."""
    spans = passages.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("removed"))
    begins = F.concat(F.array(F.lit(0)), F.transform("removed", lambda span: span["end"].cast("int")))
    ends = F.concat(F.transform("removed", lambda span: span["start"].cast("int")), F.array(F.length("text")))
    parts = F.zip_with(begins, ends, lambda begin, end: F.substring("text", begin + 1, end - begin))
    kept = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(parts, ""))
    return docs.drop("removed").join(spans, "doc_id", "left").withColumn("text", kept)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of ``documents`` that an earlier document already has."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
