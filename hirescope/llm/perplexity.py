"""Text probability under word counts and a small attention model.

Words and their counts come from all training documents. The attention model
learns from all their text, cut into windows: each task trains on its own
windows, and the weights are averaged between rounds. A word's probability mixes
its share of the corpus with what the attention model expects after the text
before it; all words that the corpus lacks count as one word there. How much each
side counts is settled by the text: its probability is the mean over a few mixing
weights.

Documents are dealt into blocks. Only the distinct words of a block meet the
corpus counts, so a frequent word costs one row for each block. Counting and
scoring read the same shuffle of the texts.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.workspace import materialize, new_run_dir
from . import attention as A
from . import text as T
from .subwords import subwords

_WORDS = T.byte_table(T.SPACE, lower=True)
_FOLDED = np.where(_WORDS == 0, 32, _WORDS - 1).astype(np.uint8)
#: Weights of the corpus counts against the attention model that a text may follow.
SHARES = (1.0, 0.95, 0.8, 0.6, 0.3)
#: Stands for a text's end among the word hashes.
_END = np.uint64(1)


class Model(NamedTuple):
    """``inputs`` maps subword ids to the attention model's smaller input set."""

    tree: A.Tree
    inputs: np.ndarray
    weights: dict[str, np.ndarray]
    vocabulary: str


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, T.Segments]:
    """Lower-cased bytes with plain blanks, document offsets, and the words."""
    data, offsets = T.buffer(texts)
    return _FOLDED[data], offsets, T.segments(data, offsets, _WORDS)


def _word_subwords(data: np.ndarray, offsets: np.ndarray, words: T.Segments, vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """All subword ids, and where each word's begin. A word is tokenised with the
    blank before it."""
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    encoder = subwords(vocabulary)
    begins = np.isin(words.start, offsets)
    rows = encoder.look_up(data, words.start - ~begins, words.end, T.mix(words.hash + begins.astype(np.uint64)))
    count = encoder.count[rows]
    return encoder.ids[T.gather(encoder.first[rows], count)].astype(np.int64), np.concatenate(([0], np.cumsum(count)))


def training_windows(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``ids``: consecutive windows that cover each of ``docs (text)`` and its end.

    A window's first ``BACK`` places repeat what stands before it, -1 before a
    text's beginning; every subword has one place behind them. -2 is a text's end,
    -3 fills the places after it."""
    length = 4 * A.STEP

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.chunks(batches):
            data, offsets, words = _words(batch.column("text"))
            ids, first = _word_subwords(data, offsets, words, vocabulary)
            size = np.diff(first[words.first])
            begin = np.concatenate(([0], np.cumsum(size // length + 1)))
            own = np.full(begin[-1] * length, -3, "<i4")
            own[T.gather(begin[:-1] * length, size)] = ids
            own[begin[:-1] * length + size] = -2
            own = own.reshape(-1, length)
            before = np.roll(own[:, -A.BACK :], 1, axis=0)
            before[begin[:-1]] = -1
            rows = np.concatenate((before, own), axis=1)
            raw = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(4 * rows.shape[1]), len(rows), [None, pa.py_buffer(rows.tobytes())]
            )
            yield pa.RecordBatch.from_arrays([raw.cast(pa.binary())], ["ids"])

    return docs.select("text").mapInArrow(cut, "ids binary")


def _samples(rows: Iterable[bytes], model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows as the attention model trains on them: inputs, targets, beginnings."""
    ids = np.frombuffer(b"".join(rows), "<i4").reshape(-1, A.BACK + 4 * A.STEP).astype(np.int64)
    end = len(model.inputs) - 1
    known = np.where(ids == -2, end, ids)
    before = np.concatenate((np.full((len(ids), 1), -1), known[:, :-1]), axis=1)
    inputs = np.where(before >= 0, model.inputs[np.maximum(before, 0)], 0)
    goals = np.where(known >= 0, known, -1)
    parts = [slice(A.BACK + k * A.STEP, A.BACK + (k + 1) * A.STEP) for k in range(4)]
    seen = np.concatenate([inputs[:, p.start - A.BACK : p.stop] for p in parts])
    first = np.concatenate([(ids[:, 0] == -1) & (k == 0) for k in range(4)])
    return seen, np.concatenate([goals[:, p] for p in parts]), first


def _averaged(parts: DataFrame, weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The mean of ``parts (n, weights)``, weighted by n, added up by 16 tasks."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, None
        for batch in batches:
            for n, raw in zip(batch.column("n").to_pylist(), batch.column("weights").to_pylist()):
                value = np.frombuffer(raw, np.float32) * np.float32(n)
                count, total = count + n, value if total is None else total + value
        if total is not None:
            mean = (total / count).astype(np.float32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([mean], pa.binary())], ["n", "weights"])

    rows = parts.repartition(16).mapInArrow(add, "n bigint, weights binary").collect()
    if not rows:
        return weights
    flat = sum(np.frombuffer(r["weights"], np.float32) * (r["n"] / sum(x["n"] for x in rows)) for r in rows)
    cuts = np.cumsum([w.size for w in weights.values()])[:-1]
    return {name: part.reshape(w.shape).astype(np.float32) for (name, w), part in zip(weights.items(), np.split(flat, cuts))}


def fit(docs: DataFrame, vocabulary: str, work: str, rounds: int = 1) -> Model:
    """An attention model of ``docs (text)``, trained where the windows are."""
    windows = materialize(training_windows(docs, vocabulary), f"{work}/windows")
    tokenizer = subwords(vocabulary).tokenizer
    size = tokenizer.get_vocab_size() + 1

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<i4").reshape(-1, A.BACK + 4 * A.STEP)
            ids = ids[:, A.BACK :].ravel().astype(np.int64)
            total += np.bincount(np.where(ids == -2, size - 1, ids)[(ids >= 0) | (ids == -2)], minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = np.zeros(size)
    for row in windows.mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    starts = np.array([(tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size - 1)] + [True])
    tree = A.build_tree(counts, starts)
    order = np.argsort(-counts, kind="stable")
    inputs = np.zeros(size, np.int64)
    frequent = A.INPUTS - 48
    inputs[order[:frequent]], inputs[order[frequent:]] = np.arange(frequent) + 48, order[frequent:] % 47 + 1
    model = Model(tree, inputs, A.initial_weights(tree.bias), vocabulary)
    for turn in range(rounds):

        def learn(batches: Iterable[pa.RecordBatch], model: Model = model, rate: float = 0.03 / (turn + 1)) -> Iterator[pa.RecordBatch]:
            state, n = A.Training(model.weights), 0
            for batch in batches:
                rows = batch.column("ids").to_pylist()
                if rows:
                    A.train(state, model.tree, *_samples(rows, model), rate=rate)
                    n += len(rows)
            if n:
                flat = np.concatenate([w.ravel() for w in state.weights.values()]).astype(np.float32).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([flat], pa.binary())], ["n", "weights"])

        model = model._replace(weights=_averaged(windows.mapInArrow(learn, "n bigint, weights binary"), model.weights))
    return model


def _block_words(docs: DataFrame) -> DataFrame:
    """``block, word, n``: the distinct words of each block of ``docs (text,
    block, training)`` and how often its training documents hold them."""

    def count(table: pa.Table) -> pa.Table:
        learned = table.column("training").to_numpy(zero_copy_only=False).astype(np.float64)
        hashes, weights = [np.full(len(learned), _END)], [learned]
        at = 0
        for batch in T.chunks(table.select(["text"]).combine_chunks().to_batches()):
            words = _words(batch.column("text"))[2]
            hashes.append(words.hash)
            weights.append(learned[at : at + batch.num_rows][T.owners(words.first)])
            at += batch.num_rows
        word, place = np.unique(np.concatenate(hashes), return_inverse=True)
        n = np.bincount(place, np.concatenate(weights)).astype(np.int64)
        block = pa.array(np.full(len(word), table.column("block")[0].as_py()))
        return pa.table([block, pa.array(word.view(np.int64)), pa.array(n)], ["block", "word", "n"])

    return docs.groupBy("block").applyInArrow(count, "block bigint, word bigint, n bigint")


def _text_scores(
    texts: pa.Array, word: np.ndarray, counts: np.ndarray, tokens: int, distinct: int, model: Model
) -> tuple[np.ndarray, ...]:
    """Words, known words, base score and model score of every text."""
    data, offsets, words = _words(texts)
    docs = len(offsets) - 1
    # One end stands behind each document's words.
    n_words = np.diff(words.first)
    ends = words.first[1:] + np.arange(docs)
    keys = np.insert(words.hash, words.first[1:], _END)
    c = counts[np.searchsorted(word, keys)]
    share = (c + 0.5) / (tokens + 0.5 * (distinct + 1))
    bounds = np.concatenate(([0], ends + 1))
    ids, first = _word_subwords(data, offsets, words, model.vocabulary)
    # Subwords and ends in one row, each text padded to whole blocks.
    size = first[words.first[1:]] - first[words.first[:-1]] + 1
    blocks = -(-size // A.STEP)
    begin = np.concatenate(([0], np.cumsum(blocks)))
    goal = np.full(begin[-1] * A.STEP, len(model.inputs) - 1)
    place = T.gather(begin[:-1] * A.STEP, size - 1)
    goal[place] = ids
    seen = np.zeros(len(goal), np.int64)
    seen[1:] = model.inputs[goal[:-1]]
    seen[begin[:-1] * A.STEP] = 0
    opening = np.zeros(begin[-1], bool)
    opening[begin[:-1]] = True
    total, start = A.log_probabilities(model.weights, model.tree, seen.reshape(-1, A.STEP), goal.reshape(-1, A.STEP), opening)
    total, start = total.ravel(), start.ravel()
    # A word is its subwords given that a word starts, and then a word or the end starting.
    at = np.zeros(len(keys), np.int64)
    is_end = np.zeros(len(keys), bool)
    is_end[ends] = True
    at[~is_end] = place[first[:-1]] if len(first) > 1 else 0
    at[ends] = begin[:-1] * A.STEP + size - 1
    sums = np.concatenate(([0], np.cumsum(total)))
    after = np.where(is_end, at + 1, np.append(at[1:], 0))
    log_model = sums[after] - sums[at] - start[at] + np.where(is_end, 0, start[np.minimum(after, len(start) - 1)])
    expected = np.exp(np.maximum(log_model, -700))
    mixed = np.stack([T.per_document(np.log10(s * share + (1 - s) * expected), bounds) for s in SHARES])
    best = mixed.max(axis=0)
    return (
        n_words + 1,
        T.per_document(c > 0, bounds),
        T.per_document(np.log10(share), bounds),
        best + np.log10(np.power(10.0, mixed - best).mean(axis=0)),
    )


def score_texts(docs: DataFrame, training: Column, vocabulary: str, block_bytes: int = 8 << 20) -> DataFrame:
    """Scores of every row of ``docs (doc_id, text)``, learned from the rows where
    ``training`` holds.

    ``n_tokens`` counts words and the text's end, ``n_known`` those seen in
    training, ``train_tokens`` all training tokens. ``base_score`` is the log10
    probability under smoothed word counts, ``score`` under the mixed model.
    NULL and empty texts consist of their end.
    """
    work = new_run_dir(docs.sparkSession, "perplexity")
    rows = docs.select("doc_id", "text", training.alias("training"))
    model = fit(rows.where("training"), vocabulary, work)
    blocks = max(1, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)))
    word = Window.partitionBy("word")
    counted = _block_words(rows).select(
        "block", "word", F.sum("n").over(word).alias("n"), (F.col("block") == F.min("block").over(word)).alias("once")
    )
    learned = F.col("once") & (F.col("n") > 0)
    totals = counted.agg(
        F.coalesce(F.sum(F.when(learned, F.col("n"))), F.lit(0)).alias("tokens"), F.count(F.when(learned, 1)).alias("distinct")
    )
    counted = counted.drop("once").crossJoin(F.broadcast(totals))

    def score(texts: pa.Table, words: pa.Table) -> pa.Table:
        tokens, distinct = words.column("tokens")[0].as_py(), words.column("distinct")[0].as_py()
        word = words.column("word").to_numpy().view(np.uint64)
        order = np.argsort(word)
        word, counts = word[order], words.column("n").to_numpy()[order]
        parts = [
            _text_scores(b.column("text"), word, counts, tokens, distinct, model)
            for b in T.chunks(texts.select(["text"]).combine_chunks().to_batches())
        ]
        columns = [np.concatenate(c) for c in zip(*parts)]
        n_tokens, n_known, base, scored = (pa.array(c) for c in columns)
        held = pc.invert(texts.column("training"))
        total = pa.array(np.full(len(texts), tokens))
        return pa.table(
            [texts.column("doc_id"), held, n_tokens, n_known, total, base, scored],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return rows.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability; a fifth of them, by the checksum of
    the id, is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return score_texts(docs, ~held, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
