"""Text quality rules: exact text statistics plus a learned verdict.

A document fails outright when it has too few words or repeats itself too
much. The others are judged by a logistic regression over hashed words and
hashed character 4-grams, fitted on labelled documents and calibrated on a
part of them that the fit did not see.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import text as T

BITS = 15
_WORDS = T.byte_table(T.SPACE)
_FOLDED = T.byte_table(T.SPACE, lower=True)
_LINES = T.byte_table(b"\n")
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Rules(NamedTuple):
    """Thresholds of the verdict."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


class Model(NamedTuple):
    """One weight per hashed word, then one per hashed character 4-gram; the
    calibrated probability is ``sigmoid(slope * score + offset)``."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts named in ``STATISTICS`` for every document.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` counts words standing in a 3-word window that the
    document holds at least twice, the first occurrence included.
    """
    words = T.segments(data, offsets, _WORDS)
    inside = _WORDS[data] != 0
    lines = T.segments(data, offsets, _LINES)
    filled = np.concatenate(([0], np.cumsum(inside)))
    filled = filled[lines.end] > filled[lines.start]
    _, again = T.repeats(T.mix(lines.hash + T.owners(lines.first).astype(np.uint64)))
    keys, at = T.windows(words.hash, words.first, 3)
    twice, _ = T.repeats(T.mix(keys + T.owners(words.first)[at].astype(np.uint64)))
    covered = np.zeros(len(words.start), bool)
    for k in range(3):
        covered[at[twice] + k] = True
    return {
        "n_words": np.diff(words.first),
        "word_chars": T.per_document(inside & T.characters(data), offsets),
        "n_symbols": T.per_document(_SYMBOLS[data], offsets),
        "n_dup_lines": T.per_document(again & filled, lines.first),
        "n_repeat_words": T.per_document(covered, words.first),
    }


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all words with their document bounds, and of all
    character 4-grams with the last start of each document."""
    words = T.segments(data, offsets, _FOLDED)
    folded = _FOLDED[data].astype(np.uint32)
    grams = np.zeros(len(data), np.uint32)
    n = max(0, len(data) - 3)
    for k in range(4):
        grams[:n] = grams[:n] * np.uint32(0x01000193) + folded[k : k + n]
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    return (words.hash >> np.uint64(64 - BITS)).astype(np.int64), words.first, grams + (1 << BITS), offsets[1:] - 3


def scores(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Calibrated probability that each document is good."""
    words, first, grams, last = _features(data, offsets)
    by_word = T.per_document(model.weights[words].astype(np.float64), first) / np.maximum(1, np.diff(first))
    by_gram = T.per_document(model.weights[grams].astype(np.float64), offsets, last)
    z = by_word + by_gram / np.maximum(1, last - offsets[:-1]) + model.bias
    return 1 / (1 + np.exp(-np.clip(model.slope * z + model.offset, -500, 500)))


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature numbers and relative frequencies of each labelled document."""
    for batch in T.chunks(batches):
        data, offsets = T.buffer(batch.column("text"))
        words, first, grams, last = _features(data, offsets)
        features, values = [], []
        for d in range(batch.num_rows):
            ids, counts = [], []
            for part in (words[first[d] : first[d + 1]], grams[offsets[d] : max(offsets[d], last[d])]):
                number, count = np.unique(part, return_counts=True)
                ids.append(number)
                counts.append(count / max(1, len(part)))
            features.append(np.concatenate(ids).astype(np.int32))
            values.append(np.concatenate(counts).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("good"), pa.array(features, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
            ["good", "features", "values"],
        )


def _logistic(x: list[np.ndarray], v: list[np.ndarray], y: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Weights of a ridge-penalised logistic regression with balanced classes."""
    # 32-bit numbers: these arrays are the most that fitting holds on the Spark driver.
    at, value = np.concatenate(x), np.concatenate(v)
    rows = np.repeat(np.arange(len(y), dtype=np.int32), [len(i) for i in x])
    size = 2 << BITS
    share = np.where(y, 0.5 / max(1, y.sum()), 0.5 / max(1, (~y).sum()))
    # Frequent features would otherwise take over: each is scaled by its own spread.
    scale = 1 / np.sqrt(np.bincount(at, value * value * share[rows], size) + 1e-6)
    value *= scale[at]
    w, bias, move, seen = np.zeros(size), 0.0, np.zeros(size + 1), np.full(size + 1, 1e-8)
    for k in range(1, rounds + 1):
        z = np.bincount(rows, value * w[at], len(y)) + bias
        error = (1 / (1 + np.exp(-np.clip(z, -50, 50))) - y) * share
        slope = np.append(np.bincount(at, value * error[rows], size) + 1e-4 * w, error.sum())
        move = 0.9 * move + 0.1 * slope
        seen = 0.99 * seen + 0.01 * slope * slope
        step = 0.02 * (move / (1 - 0.9**k)) / (np.sqrt(seen / (1 - 0.99**k)) + 1e-8)
        w, bias = w - step[:-1], bias - step[-1]
    return w * scale, bias


def _calibrated(z: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the sigmoid that fits held-out scores best."""
    a, b = 1.0, 0.0
    goal = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * z + b, -50, 50)))
        r, s = p - goal, p * (1 - p) + 1e-6
        h = np.array([[(s * z * z).sum() + 1e-3, (s * z).sum()], [(s * z).sum(), s.sum() + 1e-3]])
        step = np.linalg.solve(h, [(r * z).sum() + 1e-3 * (a - 1), r.sum()])
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -1, 1)
    return max(float(a), 1e-3), float(b)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 3000, rounds: int = 60) -> Model | None:
    """A model of ``labels`` (``doc_id, quality``: 1 good, 0 bad).

    Fits on at most ``per_class`` labelled documents of each class, those whose
    hashed ids are smallest; that bounds what reaches the Spark driver. Returns
    None when a class has no labelled document.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    known = known.select("doc_id", (F.col("quality") > 0).alias("good")).distinct()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = [known.where(F.col("good") == good).orderBy(*order).limit(per_class) for good in (True, False)]
    chosen = F.broadcast(sample[0].unionByName(sample[1]))
    rows = (
        docs.select("doc_id", "text")
        .join(chosen, "doc_id")
        .select("good", "text")
        .mapInArrow(_counted, "good boolean, features array<int>, values array<float>")
        .toArrow()
    )
    y = rows.column("good").to_numpy(zero_copy_only=False).astype(bool)
    if y.all() or not y.any():
        return None
    x, v = ([np.asarray(i.values) for i in rows.column(c)] for c in ("features", "values"))
    # The same order however the rows lie in files, as every fifth is set aside.
    order = np.lexsort((y, [zlib.crc32(i) for i in v], [zlib.crc32(i) for i in x]))
    x, v, y = [x[i] for i in order], [v[i] for i in order], y[order]
    held = np.arange(len(y)) % 5 == 0
    pick = lambda items, mask: [i for i, m in zip(items, mask) if m]
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        held = np.zeros(len(y), bool)
    w, bias = _logistic(pick(x, ~held), pick(v, ~held), y[~held], rounds)
    check = held if held.any() else ~held
    z = np.array([w[i] @ j for i, j in zip(pick(x, check), pick(v, check))]) + bias
    slope, offset = _calibrated(z, y[check])
    return Model(w.astype(np.float32), float(bias), slope, offset)


def _assess(batch: pa.RecordBatch, model: Model | None, rules: Rules) -> dict[str, np.ndarray]:
    data, offsets = T.buffer(batch.column("text"))
    found = statistics(data, offsets)
    failed = (found["n_words"] < rules.min_words) | (
        100 * found["n_repeat_words"] > rules.max_repeat_percent * found["n_words"]
    )
    good = scores(model, data, offsets) if model else np.ones(batch.num_rows)
    return found | {"base_failed": failed, "kept": ~failed & (good >= rules.min_probability), "probability": good}


def assess_quality(docs: DataFrame, model: Model | None, rules: Rules = Rules()) -> DataFrame:
    """``doc_id``, the counts of ``STATISTICS``, ``base_failed``, ``kept`` and
    the model's ``probability`` for every row of ``docs``.

    NULL and empty texts have no words and fail. Repeated rows are judged one
    by one. Without a model only the word and repetition rules decide.
    """

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.chunks(batches):
            found = _assess(batch, model, rules)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{name} bigint" for name in STATISTICS)
    schema = f"doc_id {kind}, {counts}, base_failed boolean, kept boolean, probability double"
    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def keep_good(docs: DataFrame, model: Model | None, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.chunks(batches):
            yield batch.filter(pa.array(_assess(batch, model, rules)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality statistics and verdict of every document, the model fitted on ``labels``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return assess_quality(docs, fit(docs, spark.read.parquet(f"{root}/labels.parquet")))
