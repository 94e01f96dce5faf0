"""Secrets in texts: credential patterns, and strings that look random.

Patterns find assignments such as ``password = ...``, access key ids and long
hexadecimal strings. Other secrets are found by two character Markov models,
one of random strings and one of ordinary identifiers and words: a long string
is a secret when its log-likelihood ratio favours the first clearly enough.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import text as T

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = ("password", "passwd", "secret", "token", "api")
_ALPHABET = (string.ascii_letters + string.digits + "+/_=-").encode()
_CODES = np.zeros(256, np.int64)
_CODES[np.frombuffer(_ALPHABET, np.uint8)] = np.arange(1, len(_ALPHABET) + 1)
_SIZE = len(_ALPHABET) + 1
_HEXDIGITS = np.isin(np.arange(256), np.frombuffer(b"0123456789abcdef", np.uint8))
MIN_LENGTH = 20


def pattern_spans(text: str, hexadecimal: bool = True) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all pattern matches, in code points; ``kind``
    numbers ``KINDS``. Each kind is matched on its own, left to right."""
    found = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if hexadecimal:
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return found


def random_strings(count: int = 3000, seed: int = 7) -> list[str]:
    """Reproducible random strings over the alphabets that keys are written in."""
    draw = random.Random(seed)
    alphabets = (string.ascii_letters + string.digits, _ALPHABET.decode(), string.ascii_uppercase + string.digits, string.hexdigits[:16])
    return ["".join(draw.choices(alphabets[i % 4], k=draw.randint(20, 64))) for i in range(count)]


def _long_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end = T.runs(_CODES[data] > 0, offsets)
    long = end - start >= MIN_LENGTH
    return start[long], end[long]


def ordinary_strings(docs: DataFrame, limit: int = 20_000) -> DataFrame:
    """``value``: up to ``limit`` distinct words and identifiers of 8 letters or
    more, outside all pattern matches, from documents chosen by hashed id."""

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column("text").to_pylist():
                text = text or ""
                for start, _, end in sorted(pattern_spans(text), reverse=True):
                    text = f"{text[:start]} {text[end:]}"
                found.update(re.findall(r"[A-Za-z_-]{8,}", text))
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["value"])

    # Only ids are put in order; the chosen documents' texts stay where they are.
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit // 10)
    chosen = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").select("text")
    return chosen.mapInArrow(words, "value string").distinct().orderBy(F.xxhash64("value"), "value").limit(limit)


def fit(samples: Iterable[tuple[str, bool]]) -> np.ndarray:
    """The log-likelihood ratio of every character pair, from ``(string, is
    random)`` samples; row and column 0 stand for the string's edge."""
    counts = np.full((2, _SIZE, _SIZE), 0.2)
    for value, is_random in samples:
        codes = _CODES[np.frombuffer(value.encode(), np.uint8)]
        codes = np.concatenate(([0], codes))
        np.add.at(counts[int(is_random)], (codes[:-1], codes[1:]), 1)
    logs = np.log(counts / counts.sum(axis=2, keepdims=True))
    return logs[1] - logs[0]


def secret_spans(texts: pa.Array, ratios: np.ndarray, threshold: float = 12.0) -> list[list[tuple[int, int, int]]]:
    """For each text its sorted ``(start, kind, end)``, in code points."""
    data, offsets = T.buffer(texts)
    start, end = T.runs(_HEXDIGITS[data], offsets)
    with_hex = set((np.searchsorted(offsets, start[end - start >= 24], "right") - 1).tolist())
    start, end = _long_strings(data, offsets)
    codes, length = _CODES[data], end - start
    at = T.gather(start, length)
    previous = codes[at - 1]
    first = np.cumsum(length) - length
    previous[first] = 0
    total = np.concatenate(([0], np.cumsum(ratios[previous, codes[at]])))
    hits = np.flatnonzero(total[first + length] - total[first] >= threshold)
    position = np.concatenate(([0], np.cumsum(T.characters(data))))
    owner = np.searchsorted(offsets, start[hits], "right") - 1
    random_like: dict[int, list[tuple[int, int]]] = {}
    for d, a, b in zip(owner.tolist(), start[hits].tolist(), end[hits].tolist()):
        begin = position[offsets[d]]
        random_like.setdefault(d, []).append((int(position[a] - begin), int(position[b] - begin)))
    spans = []
    for d, text in enumerate(texts.to_pylist()):
        found = pattern_spans(text or "", d in with_hex)
        covered = list(found)
        found += [(a, 3, b) for a, b in random_like.get(d, ()) if all(b <= s or a >= e for s, _, e in covered)]
        spans.append(sorted(found))
    return spans


def _written(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id``, counts ``n_assign, n_access, n_hex, n_random``, ``base_sha256``
    and ``spans`` for every row.

    ``spans`` joins ``kind:start:end`` by start, offsets in code points with the
    end exclusive; ``base_sha256`` hashes the same list without random strings,
    so that exports can be compared without showing where secrets stand. NULL
    and empty texts have none. Spans of different patterns may overlap.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.chunks(batches):
            spans = secret_spans(batch.column("text"), ratios)
            counts = [pa.array([sum(s[1] == k for s in x) for x in spans], pa.int64()) for k in range(4)]
            digests = [hashlib.sha256(_written(s for s in x if s[1] < 3).encode()).hexdigest() for x in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts[:3], pa.array(digests), pa.array([_written(x) for x in spans]), counts[3]],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_random bigint"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def redact_secrets(docs: DataFrame, ratios: np.ndarray, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; a column
    ``n_chars`` follows the new length. Other columns and all rows stay."""

    def clean(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, at = [], 0
        for start, _, end in spans:
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join(parts) + text[at:]

    def redact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.chunks(batches):
            spans = secret_spans(batch.column("text"), ratios)
            texts = [clean(x, s) if s else x for x, s in zip(batch.column("text").to_pylist(), spans)]
            columns = {"text": pa.array(texts, batch.schema.field("text").type)}
            if "n_chars" in batch.schema.names:
                lengths = [len(x) if s else n for x, s, n in zip(texts, spans, batch.column("n_chars").to_pylist())]
                columns["n_chars"] = pa.array(lengths, batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays([columns.get(n, batch.column(n)) for n in batch.schema.names], batch.schema.names)

    return docs.mapInArrow(redact, docs.schema)


def fit_on(docs: DataFrame) -> np.ndarray:
    """Ratios from generated random strings and the ordinary strings of ``docs``."""
    ordinary = ordinary_strings(docs).toArrow().column("value").to_pylist()
    return fit([(v, False) for v in ordinary] + [(v, True) for v in random_strings()])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """All secrets in ``documents``, the character models fitted on the same texts."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return find_secrets(docs, fit_on(docs))
