"""Subword ids of many texts at once.

The byte-level vocabulary never joins what stands before a single blank with
what follows it, so a text is cut at such blanks and every distinct piece is
tokenised once; the rest is array look-ups. Each Python worker keeps the pieces
it has seen, up to a fixed number.
"""

from __future__ import annotations

import itertools
import os

import numpy as np
from tokenizers import Tokenizer

from . import text as T

_SPACES = np.isin(np.arange(256), np.frombuffer(T.SPACE + b"\x1c\x1d\x1e\x1f", np.uint8))
_BYTES = T.byte_table(b"")
_WIDE_SPACES = tuple(chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0x180E))


def _is_plain(piece: str) -> bool:
    """Whether a piece is ASCII text without control characters, behind a single
    blank and without one at its end, so that it may follow another such piece."""
    return piece[:1] == " " and piece.isascii() and piece.isprintable() and " " not in piece[1:2] + piece[-1:]


class Subwords:
    """Token ids under the vocabulary file ``path``."""

    def __init__(self, path: str, keep: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.keep = Tokenizer.from_file(path), keep
        # One character of a token's name stands for one byte.
        self.bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Adds pieces; ``hashes`` are sorted and new."""
        # Plain words behind a blank are tokenised many at a time; their bytes tell where each ends.
        plain = np.fromiter(map(_is_plain, pieces), bool, len(pieces))
        order = np.argsort(~plain, kind="stable")
        n = np.count_nonzero(plain)
        pieces = [pieces[i] for i in order.tolist()]
        ids, _ = self._encode(["".join(pieces[i : min(i + 64, n)]) for i in range(0, n, 64)])
        others, other_count = self._encode(pieces[n:])
        ends = np.cumsum(np.fromiter(map(len, pieces[:n]), np.int64, n))
        last = np.searchsorted(np.cumsum(self.bytes[ids]), ends)
        sizes = np.concatenate((np.diff(last + 1, prepend=0), other_count))
        count, first = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        count[order], first[order] = sizes, np.cumsum(sizes) - sizes
        at = np.searchsorted(self.known, hashes)
        self.first = np.insert(self.first, at, len(self.ids) + first)
        self.count = np.insert(self.count, at, count)
        self.known = np.insert(self.known, at, hashes)
        self.ids = np.concatenate((self.ids, ids, others))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        ids, count = [np.zeros(0, np.uint32)], []
        # What the tokenizer returns for a text is far larger than its ids, so it gets a few at a time.
        for i in range(0, len(texts), 10_000):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[i : i + 10_000], add_special_tokens=False)]
            count += map(len, found)
            ids.append(np.fromiter(itertools.chain.from_iterable(found), np.uint32))
        return np.concatenate(ids), np.array(count, np.int64)

    def look_up(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Row numbers, in ``first`` and ``count``, of the given spans."""
        if len(self.known) > self.keep:
            self._forget()
        distinct, example, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, distinct), max(0, len(self.known) - 1))
        new = self.known[at] != distinct if len(self.known) else np.ones(len(distinct), bool)
        if new.any():
            raw = data.tobytes()
            spans = zip(start[example[new]].tolist(), end[example[new]].tolist())
            self._learn(distinct[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.known, distinct)
        return at[inverse]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, first)``: all token ids, and where each document's begin."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        space = _SPACES[data]
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 32) & ~space[:-2] & ~space[2:]
        if (data >= 0xC2).any():
            raw = data.tobytes()
            if any(s in raw for s in _WIDE_SPACES):
                for d in range(len(offsets) - 1):
                    text = raw[offsets[d] : offsets[d + 1]]
                    if any(s in text for s in _WIDE_SPACES):
                        cut[offsets[d] : offsets[d + 1]] = False
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        rows = self.look_up(data, start, end, T.span_hashes(_BYTES[data], start, end))
        count = self.count[rows]
        total = np.concatenate(([0], np.cumsum(count)))
        return self.ids[T.gather(self.first[rows], count)], total[np.searchsorted(start, offsets)]


def subwords(path: str) -> Subwords:
    """The vocabulary of ``path``, loaded once in each Python process."""
    cache = T.process_cache()
    if path not in cache:
        cache[path] = Subwords(path)
    return cache[path]
