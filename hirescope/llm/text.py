"""Vectorised text primitives shared by the corpus operators.

A column of texts is handled as one UTF-8 byte buffer with document offsets,
so splitting, hashing and counting run as numpy operations over many texts at
once. NULL texts count as empty.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def process_cache() -> dict:
    """A dict that lives as long as this Python process. Tasks receive this
    package's functions with copies of their globals, so a plain global would be
    sent along with every task and forgotten after it."""
    return sys.__dict__.setdefault("_hirescope_cache", {})


class Segments(NamedTuple):
    """Runs of non-separator bytes: byte spans, hashes, and the index range of
    each document's runs (``first[d]`` to ``first[d + 1]``)."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def byte_table(separators: bytes, lower: bool = False) -> np.ndarray:
    """Byte -> symbol table for ``segments``: 0 for separators, else byte + 1,
    with A-Z folded to a-z when ``lower``."""
    table = np.arange(1, 257, dtype=np.uint16)
    if lower:
        table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


#: ASCII white space: tab to carriage return, and blank.
SPACE = b"\x09\x0a\x0b\x0c\x0d\x20"
#: Every ASCII byte that is neither a digit nor a letter.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def chunks(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``CHUNK_BYTES`` of text, so that memory
    is bounded by one slice or one text, whichever is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = buffer(batch.column(text))
        cuts = np.flatnonzero(np.diff(offsets // CHUNK_BYTES)) + 1
        for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if hi > lo:
                yield batch.slice(lo, hi - lo)


def buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)``: all texts as one byte array, and where each begins."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n (kept between calls up to a chunk's size)."""
    cache = process_cache()
    known = cache.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 2 * CHUNK_BYTES), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 2 * CHUNK_BYTES:
            cache[base] = known
    return known[:n]


def span_hashes(symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of ``symbols``; equal spans hash alike wherever they stand."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _power(_BASE, len(symbols)), out=sums[1:])
    inverse = _power(_BASE_INVERSE, len(symbols) + 1)
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of True bytes, never across documents."""
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(inside)]
    before[edges] = False
    after[edges[edges > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def segments(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Segments:
    """Maximal runs of bytes that ``table`` doesn't map to 0, never across documents."""
    symbols = table[data]
    start, end = runs(symbols != 0, offsets)
    return Segments(np.searchsorted(start, offsets), start, end, span_hashes(symbols, start, end))


def per_document(values: np.ndarray, first: np.ndarray, last: np.ndarray | None = None) -> np.ndarray:
    """Sum of ``values`` between each document's bounds."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(values) + 1, kind)
    np.cumsum(values, dtype=kind, out=sums[1:])
    last = first[1:] if last is None else last
    return sums[np.maximum(last, first[:-1])] - sums[first[:-1]]


def owners(first: np.ndarray) -> np.ndarray:
    """Document number of every item, given each document's index range."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def characters(data: np.ndarray) -> np.ndarray:
    """True at the first byte of every code point."""
    return (data & 0xC0) != 0x80


def gather(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The indices ``first[i] .. first[i] + count[i] - 1`` of all i, one after another."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive items inside a document, and
    where each run begins."""
    n = max(0, len(hashes) - size + 1)
    joined = np.zeros(n, np.uint64)
    for k in range(size):
        joined = joined * np.uint64(_BASE) + hashes[k : k + n]
    whole = np.ones(n, bool)
    for edge in first[1:-1].tolist():
        whole[max(0, edge - size + 1) : edge] = False
    at = np.flatnonzero(whole)
    return mix(joined[at]), at


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every key: whether it occurs more than once, and whether an equal
    key stands before it."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    more, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    more[order] = same[1:] | same[:-1]
    earlier[order] = same[:-1]
    return more, earlier
