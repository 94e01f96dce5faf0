"""Benchmark passages in documents, against a plain search for every window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from hirescope.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, size):
    """``(n_words, words hit, item ids)`` of each text."""
    found = []
    for text in texts:
        own, hit, ids = words(text), set(), set()
        for item_id, item in items:
            item_words = words(item)
            n = min(size, len(item_words))
            runs = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if n and tuple(own[i : i + n]) in runs:
                    hit.update(range(i, i + n))
                    ids.add(item_id)
        found.append((len(own), hit, ids))
    return found


@pytest.fixture(scope="module")
def made():
    """Made-up items and documents that quote them whole, in part and with changes."""
    draw = random.Random(4)
    prose = lambda n: " ".join(draw.choice("tor vex lin Éa mo9 sun kel dra").lower() + draw.choice("aeiou") for _ in range(n))
    items = [(i, prose(draw.randint(12, 40))) for i in range(8)]
    items += [(20, "Short one, here."), (21, "Word"), (22, ""), (23, None), (24, "?!"), (3, prose(15)), (25, items[0][1])]
    quote = [items[k][1].split() for k in range(8)]
    texts = [None, "", " ?! ", "word", "short ONE - here", "short one", "é" * 4, items[1][1], items[1][1].upper()]
    texts += [prose(60), f"{prose(20)} {' '.join(quote[2][1:11])} {prose(9)}", f"{prose(20)} {' '.join(quote[2][1:10])}"]
    texts += [f"é {', '.join(quote[0])}! {prose(5)}\n{items[4][1]} {items[5][1]}", items[13][1] + " " + items[13][1]]
    texts += [" ".join(quote[6][:9] + ["other"] + quote[6][9:]), "long " * 300_000 + items[7][1], items[1][1]]
    return texts, items


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 400])
def test_overlap_matches_brute_force(spark, made, block_bytes):
    texts, items = made
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, spans string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {r["doc_id"]: r for r in decontamination.benchmark_overlap(docs, benchmark, 10, block_bytes).collect()}
    assert sorted(found) == list(range(len(texts)))
    for i, (n, hit, ids) in enumerate(brute_force(texts, items, 10)):
        assert found[i]["n_words"] == n
        assert {w for s in found[i]["spans"] for w in range(s["first"], s["last"])} == hit, texts[i]
        assert sorted(found[i]["item_ids"]) == sorted(ids)
        for s in found[i]["spans"]:
            assert words(texts[i][s["start"] : s["end"]]) == words(texts[i])[s["first"] : s["last"]]


def test_passages_or_documents_are_removed(spark, made):
    texts, items = made
    docs = spark.createDataFrame([(t, i, None) for i, t in enumerate(texts)], "text string, row int, `a.b` string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = brute_force(texts, items, 10)
    cut = decontamination.remove_overlap(docs, benchmark)
    assert cut.columns == docs.columns
    for r in cut.collect():
        n, hit, _ = expected[r["row"]]
        assert words(r["text"]) == [w for i, w in enumerate(words(texts[r["row"]])) if i not in hit]
        assert hit or r["text"] == texts[r["row"]]
    kept = decontamination.remove_overlap(docs, benchmark, whole=True).collect()
    assert sorted(r["row"] for r in kept) == [i for i, (_, hit, _) in enumerate(expected) if not hit]


def test_equal_hashes_with_different_words_are_no_hit(spark, monkeypatch):
    real = decontamination.T.windows
    monkeypatch.setattr(decontamination.T, "windows", lambda h, f, n: (real(h, f, n)[0] % 2, real(h, f, n)[1]))
    import pyarrow as pa

    items, text = pa.array(["a b c d", "b c x y z"]), pa.array(["q a b c r b c x"])
    (found,) = decontamination.windows_of(items, 3)
    assert len(found.hash) == 5
    at, window = decontamination.occurrences(decontamination.Text.of(text), found)
    assert sorted(at.tolist()) == [1, 5]


def test_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id int, text string")
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r) for r in decontamination.benchmark_overlap(docs, nothing).collect()] == [(1, 2, [], [])] * 2
    assert decontamination.benchmark_overlap(docs.limit(0), nothing).collect() == []
    assert decontamination.remove_overlap(docs.select("text"), nothing).collect() == docs.select("text").collect()


def test_documents_of_a_folder(spark, sf0001, odd):
    for root in (sf0001, odd):
        docs = spark.read.parquet(f"{root}/documents.parquet").collect()
        items = [tuple(r) for r in spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").collect()]
        texts = {r["doc_id"]: r["text"] for r in docs}
        runs = {}
        for item_id, item in items:
            own = words(item)
            n = min(10, len(own))
            for i in range(len(own) - n + 1):
                runs.setdefault(tuple(own[i : i + n]), set()).add(item_id)
        found = decontamination.document_contamination(spark, root).collect()
        assert len(found) == len(docs)
        for r in found:
            own, hit, ids = words(texts[r["doc_id"]]), set(), set()
            for n in {len(run) for run in runs}:
                for i in range(len(own) - n + 1):
                    if some := runs.get(tuple(own[i : i + n])):
                        hit.update(range(i, i + n))
                        ids |= some
            digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
            assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (
                len(own), len(hit), len(ids), digest, bool(hit),
            )
