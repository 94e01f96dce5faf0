"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long, with the
counts of the bytes that followed them in labelled texts. A byte's probability
comes from the longest known context; what that context has not seen goes to
the next shorter one with the context's escape probability, spread over the
bytes it has not seen, so that probabilities add up to one. The counts are
frozen after training, so a text's code length is a sum of table look-ups, and
the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import materialize, new_run_dir
from . import text as T

ORDER = 3


class Level(NamedTuple):
    """Contexts of one length: sorted ``context * 256 + byte`` keys with the code
    length in every language, and sorted contexts with their escape costs."""

    keys: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    levels: list[Level]


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the three before it as one number; a text begins after
    line feeds, and A-Z count as a-z."""
    folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    grams = folded.copy()
    starts = offsets[:-1][np.diff(offsets) > 0]
    for k in range(1, ORDER + 1):
        before = np.full(len(data), 10, np.uint32)
        before[k:] = folded[:-k] if k < len(data) else before[k:]
        for j in range(k):
            at = starts + j
            before[at[at < len(data)]] = 10
        grams |= before << np.uint32(8 * k)
    return grams


def count_contexts(docs: DataFrame) -> DataFrame:
    """``lang, gram, n`` over all of ``docs (text, lang)``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def add(lang: str, grams: np.ndarray, n: np.ndarray) -> None:
            parts = held.setdefault(lang, [])
            parts.append((grams, n))
            if len(parts) == 16:
                held[lang] = [merged(parts)]

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            grams, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            return grams, np.bincount(at, np.concatenate([p[1] for p in parts])).astype(np.int64)

        for batch in T.chunks(batches):
            langs = batch.column("lang").to_pylist()
            for lang in sorted(set(langs)):
                grams = _grams(*T.buffer(batch.column("text").filter(pa.array([x == lang for x in langs]))))
                add(lang, *np.unique(grams, return_counts=True))
        for lang, parts in held.items():
            grams, n = merged(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)],
                ["lang", "gram", "n"],
            )

    return (
        docs.select("text", "lang")
        .mapInArrow(count, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )


def compile_model(
    counts: dict[str, tuple[np.ndarray, np.ndarray]],
    shorter: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] | None = None,
) -> Model:
    """Code lengths from each language's grams and their counts. ``shorter`` has the
    counts for contexts of each lower order; without it they are summed from the grams."""
    languages = sorted(counts)
    levels: list[Level] = []
    for order in range(ORDER + 1):
        mask = np.int64((1 << 8 * (order + 1)) - 1)
        own = []
        for lang in languages:
            grams, n = shorter[lang, order] if shorter and order < ORDER else counts[lang]
            keys, at = np.unique(grams & mask, return_inverse=True)
            own.append((keys, np.bincount(at, n)))
        keys = np.unique(np.concatenate([k for k, _ in own]))
        contexts = np.unique(keys >> 8)
        parent = np.searchsorted(contexts, keys >> 8)
        lower = code_lengths(levels, keys, len(languages))
        bits, escape = np.zeros((len(keys), len(languages))), np.zeros((len(contexts), len(languages)))
        for i, (seen, n) in enumerate(own):
            count = np.zeros(len(keys))
            count[np.searchsorted(keys, seen)] = n
            total = np.bincount(parent, count, len(contexts))
            distinct = np.bincount(parent, count > 0, len(contexts))
            below = np.exp2(-lower[:, i])
            left = 1 - np.bincount(parent, below * (count > 0), len(contexts))
            with np.errstate(divide="ignore", invalid="ignore"):
                share = np.where(total > 0, distinct / (total + distinct) / np.maximum(left, 1e-9), 1.0)
                escape[:, i] = -np.log2(np.minimum(share, 1e6))
                direct = -np.log2(count / (total + distinct)[parent])
            bits[:, i] = np.where(count > 0, direct, lower[:, i] + escape[parent, i])
        levels.append(Level(keys, bits.astype(np.float32), contexts, escape.astype(np.float32)))
    return Model(languages, levels)


def code_lengths(levels: list[Level], grams: np.ndarray, languages: int) -> np.ndarray:
    """Bits of each gram's last byte in every language, by the longest context
    of ``levels`` that knows it."""
    if not levels:
        return np.full((len(grams), languages), 8.0)
    level = levels[-1]
    keys = grams & np.int64((1 << 8 * len(levels)) - 1)
    at = np.minimum(np.searchsorted(level.keys, keys), len(level.keys) - 1)
    bits = level.bits[at].astype(np.float64)
    rest = np.flatnonzero(level.keys[at] != keys)
    if len(rest):
        context = keys[rest] >> 8
        up = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
        known = (level.contexts[up] == context)[:, None]
        bits[rest] = code_lengths(levels[:-1], grams[rest], languages) + np.where(known, level.escape[up], 0)
    return bits


def fit(docs: DataFrame, grams: int = 400_000) -> Model | None:
    """A model of ``docs (text, lang)``; rows without a language are ignored.

    All texts are counted, once. Contexts of up to two bytes keep all their counts;
    of the longest ones each language keeps the ``grams`` most frequent grams, which
    bounds the model. Returns None without any text."""
    known = count_contexts(docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()))
    known = materialize(known, f"{new_run_dir(docs.sparkSession, 'language-counts')}/grams")
    cuts = F.array(*[F.col("gram").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1)) for order in range(ORDER)])
    parts = known.select("lang", "n", F.posexplode(cuts).alias("order", "gram")).groupBy("lang", "order", "gram")
    table = parts.agg(F.sum("n").alias("n")).toArrow()
    langs, order = np.array(table.column("lang").to_pylist(), object), table.column("order").to_numpy()
    counts, shorter = {}, {}
    for lang in sorted(set(langs.tolist())):
        for k in range(ORDER):
            own = pa.array(np.flatnonzero((langs == lang) & (order == k)))
            shorter[lang, k] = tuple(table.column(c).take(own).to_numpy() for c in ("gram", "n"))
        longest = known.where(F.col("lang") == lang).orderBy(F.desc("n"), "gram").limit(grams).toArrow()
        counts[lang] = tuple(longest.column(c).to_numpy() for c in ("gram", "n"))
    return compile_model(counts, shorter) if counts else None


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, lang_pred, score, bits_per_byte`` for every row of ``docs``.

    ``score`` is the language's share of the posterior when each text is as
    telling as 20 of its bytes. A text that is NULL or has no letter is ``und``
    with score 0, as is every text without a model.
    """

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.chunks(batches):
            data, offsets = T.buffer(batch.column("text"))
            letters = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False)
            names, score, rate = ["und"] * batch.num_rows, np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            if model and len(data):
                distinct, at = np.unique(_grams(data, offsets), return_inverse=True)
                table = code_lengths(model.levels, distinct.astype(np.int64), len(model.languages))
                length = np.maximum(1, np.diff(offsets))[:, None]
                bits = np.stack([T.per_document(column[at], offsets) for column in table.T], axis=1) / length
                best = bits.argmin(axis=1)
                rate = bits.min(axis=1)
                usable = letters.to_numpy(zero_copy_only=False).astype(bool)
                share = 1 / np.exp2(-20 * (bits - rate[:, None])).sum(axis=1)
                score, rate = np.where(usable, share, 0.0), np.where(usable, rate, 0.0)
                names = [model.languages[b] if u else "und" for b, u in zip(best.tolist(), usable.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(rate)],
                ["doc_id", "lang_pred", "score", "bits_per_byte"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, lang_pred string, score double, bits_per_byte double"
    )


def held_out(modulus: int, remainder: int):
    """True for documents set aside for evaluation, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters
    of ``documents``; ``held_out`` marks the rest, for measuring accuracy."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify(docs, fit(docs.where(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "bits_per_byte")
