"""Licence mentions and licence texts inside documents.

Known licence names are found as phrases. Licence texts are found through a
positional index of rare words: for each licence text the words that fewest
documents of the corpus hold are indexed with their positions. When several of
them stand in a document at the right distances, the text is aligned there and
accepted if its mandatory key phrases stand in the aligned part.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import text as T

_WORDS = T.byte_table(T.PUNCTUATION, lower=True)

#: Licence names, and the label each gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


class Template(NamedTuple):
    """A passage that stands in every copy of a licence or its notice, and the
    phrases without which a similar passage is something else."""

    label: str
    passage: str
    keys: tuple[str, ...]


TEMPLATES = (
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
        ("source and binary forms",),
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        ("in compliance with the license",),
    ),
    Template(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation",
        ("free software foundation",),
    ),
    Template(
        "mpl",
        "this source code form is subject to the terms of the mozilla public license",
        ("mozilla public license",),
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted",
        ("with or without fee",),
    ),
    Template(
        "cc",
        "this work is licensed under a creative commons attribution international license",
        ("creative commons",),
    ),
    Template("cc", "licensed under cc by nc 4 0", ("cc by",)),
    Template(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ("into the public domain",),
    ),
)


def hashed(text: str) -> np.ndarray:
    """The word hashes of ``text``."""
    return T.segments(*T.buffer(pa.array([text])), _WORDS).hash


def document_frequencies(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> dict[int, int]:
    """For every distinct word of the templates (hashed), in how many documents
    it stands. The result is as small as the templates."""
    known = np.unique(np.concatenate([hashed(t.passage) for t in templates]))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in T.chunks(batches):
            words = T.segments(*T.buffer(batch.column("text")), _WORDS)
            at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
            hit = known[at] == words.hash
            pairs = np.unique(T.owners(words.first)[hit] * len(known) + at[hit])
            total += np.bincount(pairs % len(known), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(total)], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"] & (2**64 - 1): r["n"] for r in rows.collect()}


class Index(NamedTuple):
    """Rare words of all templates: sorted hashes with one row for each posting."""

    word: np.ndarray
    template: np.ndarray
    position: np.ndarray
    weight: np.ndarray


def build_index(
    frequencies: dict[int, int], documents: int, templates: tuple[Template, ...] = TEMPLATES, rare: int = 8
) -> Index:
    """The ``rare`` words of each template with the highest inverse document frequency."""
    rows = []
    for k, template in enumerate(templates):
        words = hashed(template.passage).tolist()
        idf = {w: math.log((documents + 1) / (frequencies.get(w, 0) + 0.5)) for w in words}
        chosen = set(sorted(idf, key=lambda w: (-idf[w], w))[:rare])
        rows += [(w, k, i, max(0.01, idf[w])) for i, w in enumerate(words) if w in chosen]
    rows.sort()
    kinds = (np.uint64, np.int64, np.int64, np.float64)
    return Index(*(np.array(column, kind) for column, kind in zip(zip(*rows), kinds)))


def _places(phrase: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` stand one after another."""
    n = max(0, len(hashes) - len(phrase) + 1)
    same = np.ones(n, bool)
    for k, word in enumerate(phrase):
        same &= hashes[k : k + n] == word
    return np.flatnonzero(same)


def licence_texts(
    words: T.Segments, index: Index, templates: tuple[Template, ...], least: float = 0.5, slack: int = 3
) -> list[tuple[int, str, float]]:
    """``(document, label, share)`` of every licence text found.

    ``share`` is the part of the template's indexed weight that stands at the
    right distance, up to ``slack`` words off from one rare word to the next;
    it must reach ``least``."""
    low, high = np.searchsorted(index.word, words.hash), np.searchsorted(index.word, words.hash, "right")
    at = np.flatnonzero(high > low)
    posting = T.gather(low[at], high[at] - low[at])
    place = np.repeat(at, high[at] - low[at])
    doc = np.searchsorted(words.first, place, "right") - 1
    shift = place - index.position[posting]
    order = np.lexsort((shift, index.template[posting], doc))
    doc, shift, posting = doc[order], shift[order], posting[order]
    template = index.template[posting]
    new = np.ones(len(doc), bool)
    new[1:] = (np.diff(doc) != 0) | (np.diff(template) != 0) | (np.diff(shift) > slack)
    group = np.cumsum(new) - 1
    whole = np.bincount(index.template, index.weight, len(templates))
    # A repeated rare word counts once in each alignment.
    _, once = np.unique(group * len(index.word) + posting, return_index=True)
    reached = np.bincount(group[once], index.weight[posting[once]], group[-1] + 1 if len(group) else 0)
    first = np.flatnonzero(new)
    found = []
    for g in np.flatnonzero(reached >= least * whole[template[first]] if len(first) else []).tolist():
        d, t, begin = int(doc[first[g]]), templates[template[first[g]]], int(shift[first[g]])
        length = len(hashed(t.passage))
        part = words.hash[max(words.first[d], begin - slack) : min(words.first[d + 1], begin + length + 4 * slack)]
        if all(len(_places(hashed(key), part)) for key in t.keys):
            found.append((d, t.label, float(reached[g] / whole[template[first[g]]])))
    return found


def find_licences(docs: DataFrame, index: Index, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licence labels of every row of ``docs``.

    ``n_words``; ``n_base``, ``first_word``, ``last_word``: how many licence
    names stand in the text, and the first and last word number where one
    begins (NULL without one); ``base_labels`` from names alone, ``labels`` with
    licence texts too, both sorted and comma-joined; ``score``: 1 with a name,
    else the best aligned share of a licence text. NULL texts count as empty.
    """
    phrases = [(hashed(p), label) for p, label in PHRASES.items()]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.chunks(batches):
            words = T.segments(*T.buffer(batch.column("text")), _WORDS)
            n = batch.num_rows
            places: list[list[int]] = [[] for _ in range(n)]
            base: list[set[str]] = [set() for _ in range(n)]
            for phrase, label in phrases:
                at = _places(phrase, words.hash)
                doc = np.searchsorted(words.first, at, "right") - 1
                inside = at + len(phrase) <= words.first[doc + 1]
                for d, i in zip(doc[inside].tolist(), at[inside].tolist()):
                    places[d].append(i - int(words.first[d]))
                    base[d].add(label)
            labels, score = [set(b) for b in base], [float(bool(b)) for b in base]
            for d, label, share in licence_texts(words, index, templates):
                labels[d].add(label)
                score[d] = max(score[d], min(1.0, share))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(words.first)),
                    pa.array(list(map(len, places)), pa.int64()),
                    pa.array([min(p, default=None) for p in places], pa.int64()),
                    pa.array([max(p, default=None) for p in places], pa.int64()),
                    pa.array([",".join(sorted(b)) for b in base], pa.string()),
                    pa.array([",".join(sorted(b)) for b in labels], pa.string()),
                    pa.array(score, pa.float64()),
                ],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double"
    )
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document, rarity measured on the same documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return find_licences(docs, build_index(document_frequencies(docs), docs.count()))
