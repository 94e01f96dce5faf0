"""Corpus operators on small made-up texts, against brute-force versions."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.llm import (
    attention, fingerprint, language, licenses, mixing, neardup, packing, passages, perplexity, quality, secrets, subwords,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " \n\t", "word", "?!", "é" * 5, "a b c d e f " * 2000, "tie one two three four five.", "tie one two three four five."]


def prose(seed: int, words: int = 80, syllables: str = "ka lo mi ter sun vex ble in od ra") -> str:
    draw = random.Random(seed)
    made = ["".join(draw.choices(syllables.split(), k=draw.randint(1, 3))) for _ in range(words)]
    for at in range(9, words, 10):
        made[at] += "."
    return " ".join(made)


@pytest.fixture(scope="module")
def frame(spark):
    """Documents from texts, ids counted from 0, with columns whose names clash with
    those the operators use inside."""

    def build(texts):
        rows = [(i, t, "x", i) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id int, text string, bucket string, n int")

    return build


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_brute_force(frame):
    texts = list(ODD)
    for seed in range(6):
        words = prose(seed, 150).split()
        texts.append(" ".join(words))
        for change in (1, 2, 5, 20):
            copy = list(words)
            for k in range(change):
                copy[(k * 31 + 7) % len(copy)] = f"new{k}"
            texts.append(" ".join(copy))
    shingles = []
    for text in texts:
        w = WORD.findall(lower(text))
        shingles.append(collections.Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else collections.Counter())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both, either = (shingles[i] & shingles[j]).total(), (shingles[i] | shingles[j]).total()
            if either and both >= 0.8 * either:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = frame(texts)
    found = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(docs).collect()}
    assert found == dict(enumerate(group))
    kept = neardup.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


@pytest.mark.parametrize("block", [256, 40])
def test_large_group_of_edited_copies_is_linked_like_brute_force(frame, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK", block)
    draw = random.Random(10)
    words = [f"w{draw.randrange(10**6)}" for _ in range(100)]
    texts = [words]
    for _ in range(299):
        texts.append(list(words))
        for _ in range(draw.randint(1, 4)):
            texts[-1][draw.randrange(100)] = f"e{draw.randrange(10**6)}"
    shingles = [{tuple(t[i : i + 5]) for i in range(96)} for t in texts]
    group = list(range(300))
    for i in range(300):
        for j in range(i):
            both = len(shingles[i] & shingles[j])
            if group[i] != group[j] and both >= 0.8 * (len(shingles[i]) + len(shingles[j]) - both):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = neardup.near_duplicates(frame([" ".join(t) for t in texts])).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(group))


def test_bitmaps_never_differ_more_than_the_items():
    draw = np.random.default_rng(1)
    a = draw.integers(0, 2**63, 3000).astype(np.uint64)
    for kept in (0, 1500, 2900, 3000):
        b = np.concatenate((a[:kept], draw.integers(0, 2**63, 200).astype(np.uint64)))
        one, two = neardup.bitmaps(np.concatenate((a, b)), np.array([0, len(a), len(a) + len(b)]))
        assert np.bitwise_count(one ^ two).sum() <= len(a) - kept + 200


def test_signatures_estimate_weighted_similarity():
    a, b = {1: 5, 2: 1, 3: 40, 4: 2}, {1: 3, 2: 1, 3: 50, 5: 4}
    expected = sum(min(a.get(k, 0), b.get(k, 0)) for k in range(6)) / sum(max(a.get(k, 0), b.get(k, 0)) for k in range(6))
    rows = [np.sort(np.repeat(np.array(list(x), np.uint64) * np.uint64(77777), list(x.values()))) for x in (a, b)]
    found = neardup.signatures(np.concatenate(rows), np.array([0, len(rows[0]), len(rows[0]) + len(rows[1])]), 4096)
    assert abs((found[0] == found[1]).mean() - expected) < 0.04


def test_repeated_passages_are_removed_with_their_offsets(frame):
    passage = prose(1, 60)
    texts = [f"{prose(k + 10, 40)} {passage} {prose(k + 20, 40)}" for k in range(3)] + [prose(99), *ODD[:6]]
    docs = frame(texts)
    found = passages.repeated_passages(docs).collect()
    assert {(r["doc_id"], r["first_doc_id"]) for r in found} == {(1, 0), (2, 0)}
    for r in found:
        assert texts[r["doc_id"]][r["start"] : r["end"]].strip() == passage
    cleaned = {r["doc_id"]: r for r in passages.remove_passages(docs, passages.repeated_passages(docs)).collect()}
    assert passage not in cleaned[1]["text"] and cleaned[0]["text"] == texts[0] and len(cleaned) == len(texts)
    assert [tuple(s) for s in cleaned[1]["removed"]] == [(r["start"], r["end"]) for r in found if r["doc_id"] == 1]


@pytest.mark.parametrize("stop", [". ", ".” ", '!") ', ".%%% ", "。", "؟", ", ", "\n"])
def test_passages_inside_longer_sentences(frame, stop):
    # Made-up sentences without any other stops around and inside the passage.
    plain = [prose(k, 40).replace(".", "") for k in range(6)]
    passage = plain[0] + stop
    texts = [f"{plain[k]}{stop}{passage}{plain[k + 1]}" for k in (1, 3)]
    docs = frame(texts).withColumn("removed", F.lit("earlier"))
    (found,) = passages.repeated_passages(docs).collect()
    assert found["doc_id"] == 1 and texts[1][found["start"] : found["end"]].strip() == passage.strip()
    cleaned = passages.remove_passages(docs, passages.repeated_passages(docs)).where("doc_id = 1").first()
    assert plain[0] not in cleaned["text"] and plain[3] in cleaned["text"] and len(cleaned["removed"]) == 1


def test_text_probability(frame, tmp_path):
    import os

    texts = [prose(k, 60, "ka lo mi" if k % 2 else "ter sun vex") for k in range(60)] + ODD
    training = F.col("doc_id") % 5 != 1
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = perplexity.score_texts(frame(texts), training, vocabulary, block_bytes=4000).collect()
    split = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [None] for t in texts]
    counts = collections.Counter(w for i, t in enumerate(split) if i % 5 != 1 for w in t)
    total, distinct = counts.total(), len(counts)
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
    for r in found:
        own = split[r["doc_id"]]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] <= 0
        assert r["held_out"] == (r["doc_id"] % 5 == 1)


def test_text_probability_shuffles_the_texts_once(frame, capsys):
    import os

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    scored = perplexity.score_texts(frame([prose(k, 30) for k in range(20)]), F.lit(True), vocabulary)
    assert len(scored.collect()) == 20
    capsys.readouterr()
    scored.explain()
    final = capsys.readouterr().out.split("Initial Plan")[0]
    assert "ReusedExchange" in final and len(re.findall(r"FileScan|Scan ExistingRDD", final)) == 1


def test_training_windows_cover_whole_texts(frame):
    import os

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [prose(1, 3000), "", None, "word", prose(2, 33)]
    rows = perplexity.training_windows(frame(texts).coalesce(1), vocabulary).collect()
    windows = np.array([np.frombuffer(r["ids"], "<i4") for r in rows])
    own = windows[:, attention.BACK :].ravel()
    encode = subwords.subwords(vocabulary).tokenizer.encode
    expected = [i for t in texts for i in [*encode(t or "", add_special_tokens=False).ids, -2]]
    assert own[own != -3].tolist() == expected
    assert (windows[:, 0] == -1).sum() == len(texts)


@pytest.mark.parametrize("size", [-12, 12])
def test_attention_stays_finite_with_large_weights(size):
    draw = np.random.default_rng(7)
    tree = attention.build_tree(draw.integers(1, 50, 300).astype(float), np.arange(300) % 3 == 0)
    weights = attention.initial_weights(tree.bias)
    # Every token's attention to every other is far below or above what an exponential can hold.
    weights["query"][:], weights["key"][:] = abs(size), size
    seen, goals = draw.integers(0, 300, (64, attention.BACK + attention.STEP)), draw.integers(0, 300, (64, attention.STEP))
    state = attention.Training(weights)
    attention.train(state, tree, seen, goals, np.arange(64) % 4 == 0)
    assert all(np.isfinite(w).all() for w in state.weights.values())
    inputs, first = seen[:, attention.BACK :], np.arange(64) % 4 == 0
    total, start = attention.log_probabilities(weights, tree, inputs, goals, first)
    assert np.isfinite(total).all() and np.isfinite(start).all()
    # What follows a token stays hidden from it.
    changed = inputs.copy()
    changed[-1, -1] += 1
    again = attention.log_probabilities(weights, tree, changed, goals, first)[0]
    assert np.array_equal(again[-1, :-1], total[-1, :-1])


def test_attention_reads_only_what_stands_before():
    draw = np.random.default_rng(5)
    tree = attention.build_tree(draw.integers(0, 50, 300).astype(float), np.arange(300) % 3 == 0)
    weights = attention.initial_weights(tree.bias)
    inputs, targets = draw.integers(0, attention.INPUTS, (6, attention.STEP)), draw.integers(0, 300, (6, attention.STEP))
    first = np.array([True, False, False, True, False, False])
    before, _ = attention.log_probabilities(weights, tree, inputs, targets, first)
    changed = inputs.copy()
    changed[1, 4:] += 1
    changed[3] += 1
    after, _ = attention.log_probabilities(weights, tree, changed % attention.INPUTS, targets, first)
    assert np.array_equal(before[:1], after[:1]) and np.array_equal(before[1, :4], after[1, :4])
    assert (before[1, 4:] != after[1, 4:]).all() and (before[2] != after[2]).any()
    every = np.arange(300).reshape(-1, 1).repeat(attention.STEP, axis=1)
    total, _ = attention.log_probabilities(weights, tree, inputs[:1].repeat(300, axis=0), every, np.ones(300, bool))
    assert np.exp(total).sum(axis=0) == pytest.approx(np.ones(attention.STEP), abs=1e-4)


def test_languages_of_held_out_texts(spark):
    sounds = {"a": "ka lo mi ter", "b": "sun vex ble od", "c": "ähn öl üb schi"}
    rows = [(i, prose(i, 40, sounds[lang]), lang) for i, lang in enumerate(list(sounds) * 20)]
    docs = spark.createDataFrame([*rows, (90, None, "a"), (91, "", None), (92, "12 34 !", "b")], "doc_id int, text string, lang string")
    found = {r["doc_id"]: r for r in language.identify(docs, language.fit(docs.where("doc_id < 30"))).collect()}
    assert all(found[i]["lang_pred"] == lang and 0 <= found[i]["score"] <= 1 for i, _, lang in rows)
    assert [found[i]["lang_pred"] for i in (90, 91, 92)] == ["und"] * 3
    assert {r["lang_pred"] for r in language.identify(docs, language.fit(docs.limit(0))).collect()} == {"und"}


def test_short_contexts_count_all_texts(spark):
    sounds = {"a": "ka lo mi ter", "b": "sun vex ble od"}
    rows = [(i, prose(i, 40, sounds[lang]), lang) for i, lang in enumerate(list(sounds) * 10)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id int, text string, lang string")
    whole, cut = language.fit(docs), language.fit(docs, grams=30)
    for k in range(language.ORDER):
        for one, other in zip(whole.levels[k], cut.levels[k]):
            assert np.array_equal(one, other)
    assert len(cut.levels[-1].keys) < len(whole.levels[-1].keys)
    letters = collections.Counter(b for _, text, lang in [*rows, rows[0]] if lang == "a" for b in text.lower().encode())
    total, distinct = letters.total(), len(letters)
    at = np.searchsorted(whole.levels[0].keys, ord("k"))
    assert whole.levels[0].bits[at, 0] == pytest.approx(-np.log2(letters[ord("k")] / (total + distinct)), abs=1e-4)
    assert {r["lang_pred"] for r in language.identify(docs.where("lang = 'a'"), cut).collect()} == {"a"}


def test_code_lengths_are_probabilities():
    letters = np.random.default_rng(4).integers(97, 110, (500, 4)) << np.array([24, 16, 8, 0])
    grams = np.unique(letters.sum(axis=1))
    model = language.compile_model({"x": (grams, np.arange(len(grams)) % 5 + 1), "y": (grams[::3], np.ones(len(grams[::3]), int))})
    for context in (0, 98, int(grams[5]) >> 8, int(grams[9]) >> 8 & 0xFFFF):
        bits = language.code_lengths(model.levels, (context << 8) + np.arange(256), 2)
        assert np.exp2(-bits).sum(axis=0) == pytest.approx([1, 1], abs=1e-3)


def test_mixing_reaches_its_targets(spark):
    kinds = ["good"] * 300 + ["low"] * 150 + ["toxic"] * 90
    words = {"good": "ka lo mi", "low": "buy now cheap", "toxic": "awful hate mean"}
    texts = [f"{prose(i, 40)} {' '.join(random.Random(i).choices(words[k].split(), k=6))}" for i, k in enumerate(kinds)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id int, text string")
    domains = spark.createDataFrame([(i, k) for i, k in enumerate(kinds) if i % 2], "doc_id int, domain string")
    # 40 documents of 3 words mark every domain; words this common are used here, unlike in a large corpus.
    model = mixing.fit(docs, domains, most=0.9)
    targets = {"good": 0.8, "low": 0.15, "toxic": 0.05}
    members = mixing.with_posteriors(docs, model)
    rows = members.withColumn("rate", mixing.solve_rates(members, targets, "good")).collect()
    totals = {k: sum(r["rate"] * r["n_tokens"] * r[f"p_{k}"] for r in rows) for k in targets}
    assert len(rows) == len(kinds) + 2 and min(r["rate"] for r in rows) >= 0
    for name, share in targets.items():
        assert totals[name] / sum(totals.values()) == pytest.approx(share, abs=0.01)
    assert {r["rate"] for r in mixing.mixing_rates(docs, domains.limit(0)).collect()} == {1.0}


def test_mixing_with_a_short_and_an_absent_domain(spark):
    kinds = ["good"] * 200 + ["low"] * 60
    words = {"good": "ka lo mi", "low": "buy now cheap"}
    texts = [f"{prose(i, 40)} {' '.join(random.Random(i).choices(words[k].split(), k=6))}" for i, k in enumerate(kinds)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in enumerate(texts)], "doc_id int, text string, domain string, n int")
    labels = [(i, k) for i, k in enumerate(kinds)]
    model = mixing.fit(docs, spark.createDataFrame([*labels, (900, "toxic")], "doc_id int, domain string"), most=0.9)
    assert set(model.priors) == {"good", "low"}
    members = mixing.with_posteriors(docs, model)
    rows = members.withColumn("rate", mixing.solve_rates(members, {"good": 0.5, "low": 0.5}, "good")).collect()
    totals = [sum(r["rate"] * r["n_tokens"] * r[f"p_{k}"] for r in rows) for k in ("good", "low")]
    assert totals[1] / sum(totals) == pytest.approx(0.5, abs=0.01) and max(r["rate"] for r in rows) > 2
    # The anchor's only labels belong to other documents.
    absent = spark.createDataFrame([(900 + i, "good") for i in range(9)] + labels[200:], "doc_id int, domain string")
    assert {r["rate"] for r in mixing.mixing_rates(docs, absent).collect()} == {1.0}
    assert mixing.mix_documents(docs, absent).count() == len(texts)
    assert mixing.mix_documents(docs.limit(0), absent).collect() == []
    # No word tells these apart.
    same = spark.createDataFrame([(i, "one text") for i in range(20)], "doc_id int, text string")
    halves = spark.createDataFrame([(i, "good" if i % 2 else "low") for i in range(20)], "doc_id int, domain string")
    assert len({r["rate"] for r in mixing.mixing_rates(same, halves).collect()}) == 1


def test_licences(frame):
    texts = [
        "Released under the MIT License. Or the mit-license; GNU General Public License too.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the 'Software'), to deal in the Software without restriction",
        "permission granted to any person obtaining a free copy of the minutes", "the mit", "license", *ODD,
    ]
    docs = frame(texts)
    index = licenses.build_index(licenses.document_frequencies(docs), len(texts))
    found = {r["doc_id"]: r for r in licenses.find_licences(docs, index).collect()}
    first = found[0]
    assert (first["n_base"], first["first_word"], first["last_word"], first["labels"]) == (3, 3, 10, "gpl,mit")
    assert (found[1]["base_labels"], found[1]["labels"], found[1]["first_word"]) == ("", "mit", None)
    assert all(found[i]["labels"] == "" for i in range(2, len(texts)))
    assert [found[i]["n_words"] for i in found] == [len(WORD.findall(lower(texts[i]))) for i in found]


def test_quality_statistics_and_verdict(spark, frame):
    texts = ["one two three four one two three", "a b\na b\n \nc", "#*$ &|<>%", "é ß x y", *ODD]
    good = [prose(i, 70) for i in range(80)]
    bad = [" ".join(w + "###" for w in prose(i, 70).split()) for i in range(80, 160)]
    texts += good + bad
    docs = frame(texts)
    start = len(texts) - 160
    labels = spark.createDataFrame([(start + i, int(i < 80)) for i in range(0, 160, 2)] + [(0, None)], "doc_id int, quality int")
    found = {r["doc_id"]: r for r in quality.assess_quality(docs, quality.fit(docs, labels)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[i][name] for name in quality.STATISTICS) == expected
        assert found[i]["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
    held = [i for i in range(start, len(texts)) if (i - start) % 2]
    assert np.mean([found[i]["kept"] == (i - start < 80) for i in held]) > 0.95
    assert quality.fit(docs, labels.limit(0)) is None


def test_secrets(frame):
    # Made-up credentials.
    key = "AKIA" + "Q7ZX2M4K9P1R3T5V"
    texts = [
        f"é password: 'hunter22' and {key}", "api_key=abc token = abcdef", "0123456789abcdef01234567 end",
        "blob q8Zr2LwX9vKt4NpB7yHs3MdF6gJc1QaE", "incomprehensibilities-notwithstanding-everything", *ODD,
    ]
    docs = frame(texts)
    ratios = secrets.fit([(w, False) for w in prose(1, 3000).split() + ["incomprehensible", "notwithstanding", "everything"]]
                         + [(w, True) for w in secrets.random_strings()])
    found = {r["doc_id"]: r for r in secrets.find_secrets(docs, ratios).collect()}
    at = texts[0].index(key)
    assert found[0]["spans"] == f"assign:2:21,access:{at}:{at + 20}"
    assert found[0]["base_sha256"] == hashlib.sha256(found[0]["spans"].encode()).hexdigest()
    assert found[1]["spans"] == f"assign:12:{len(texts[1])}" and found[2]["spans"] == "hex:0:24"
    assert found[3]["spans"] == f"random:5:{len(texts[3])}"
    assert all(found[i]["spans"] == "" for i in range(4, len(texts)))
    redacted = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs, ratios).collect()}
    assert redacted[0] == "é [secret]' and [secret]" and all(redacted[i] == texts[i] for i in range(4, len(texts)))


@pytest.mark.parametrize("block_bytes", [3000, 1 << 20])
def test_fingerprints(frame, block_bytes):
    texts = [*ODD, *(prose(i, 120) for i in range(12)), prose(3, 120)]
    rows = {r["doc_id"]: r for r in fingerprint.fingerprints(frame(texts), block_bytes).collect()}
    plain = [t or "" for t in texts]
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(plain):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + plain[(i + 1) % len(plain)][:cut]
        own, other, following = (fingerprint.signature(s) for s in map(phrases, (text, edited, plain[(i + 1) % len(plain)])))
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["near_edited"] == fingerprint.likeness(own, other)
        assert rows[i]["near_next"] == fingerprint.likeness(own, following)
    assert rows[len(ODD) + 3]["fingerprint"] == rows[len(texts) - 1]["fingerprint"]


def phrases(text):
    found = set()
    fingerprint.parse(text, found)
    return found


def test_packing_round_trip(frame):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, "a  b c \n\n d", "x  y  ", *(prose(i, 10 + 40 * i) for i in range(40))]
    rows = packing.pack_documents(frame(texts), path).collect()
    pieces = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r["piece"]):
        pieces[r["doc_id"]].append(r)
    tokenizer, total = Tokenizer.from_file(path), 0
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        total += len(ids)
        for k, r in enumerate(pieces[i]):
            assert (r["piece"], r["start"]) == (k, at) and (k == 0 or r["length"] == 2048)
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= -(-total // 2048) + 1


def test_packing_respects_every_capacity():
    lengths = np.random.default_rng(2).integers(1, 90, 500)
    capacity = packing.Capacity(tokens=100, pieces=3, attention=6000 + 90 * 90)
    sequence, _ = packing.place(lengths, capacity)
    assert np.bincount(sequence, lengths).max() <= 100 and np.bincount(sequence).max() <= 3
    assert np.bincount(sequence, lengths.astype(float) ** 2).max() <= capacity.attention


def test_empty_tables(frame):
    import os

    docs = frame([])
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = licenses.build_index(licenses.document_frequencies(docs), 0)
    results = [
        neardup.near_duplicates(docs), neardup.keep_one_per_class(docs), passages.repeated_passages(docs),
        perplexity.score_texts(docs, F.lit(True), vocabulary), language.identify(docs, None),
        licenses.find_licences(docs, index), quality.assess_quality(docs, None), quality.keep_good(docs, None),
        secrets.find_secrets(docs, secrets.fit_on(docs)), fingerprint.fingerprints(docs), packing.pack_documents(docs, vocabulary),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_new_words_are_tokenised_many_at_a_time():
    import os

    import pyarrow as pa
    from hirescope.llm import text as T

    encoder = subwords.Subwords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    texts = [" ".join(f"w{k}{'x' * (k % 7)}'s {k}" for k in range(2000)), "a <|endoftext|> b  c \x1c d é f\u3000 g"]
    ids, first = encoder.encode(*T.buffer(pa.array(texts)))
    for i, text in enumerate(texts):
        assert ids[first[i] : first[i + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(given) < 200


def test_attention_learns_along_the_slope_of_the_probability():
    draw = np.random.default_rng(5)
    tree = attention.build_tree(draw.integers(1, 50, 300).astype(float), np.arange(300) % 3 == 0)
    weights = {name: w * 3 for name, w in attention.initial_weights(tree.bias).items()}
    inputs, goals = draw.integers(0, 9, (40, attention.STEP)), draw.integers(0, 300, (40, attention.STEP))
    first = np.arange(40) % 10 == 0
    state = attention.Training(weights)
    seen = np.concatenate((np.roll(inputs, 1, axis=0), inputs), axis=1)
    attention.train(state, tree, seen, goals, first)
    # After one step the running sums are the slope itself.
    slope = state.parts(state.mean)
    for name, w in weights.items():
        at = np.unravel_index(np.abs(slope[name]).argmax(), w.shape)
        loss = []
        for change in (0.02, -0.02):
            moved = {**weights, name: w.copy()}
            moved[name][at] += change
            loss.append(-attention.log_probabilities(moved, tree, inputs, goals, first)[0].mean())
        assert (loss[0] - loss[1]) / 0.04 == pytest.approx(slope[name][at], rel=0.03)


def test_tokens_of_repeated_pieces_match_the_tokenizer():
    import os

    from hirescope.llm import text as T
    import pyarrow as pa

    encoder = subwords.subwords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["it's  two\n three", " lead", "trail ", "a　b c", "\x1c x", "don't 12 34,5 !", "", "日本 語 text"] * 2
    ids, first = encoder.encode(*T.buffer(pa.array(texts)))
    for i, text in enumerate(texts):
        assert ids[first[i] : first[i + 1]].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
