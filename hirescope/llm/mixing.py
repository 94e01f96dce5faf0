"""Mixing a corpus to target domain weights with soft domain membership.

A naive Bayes classifier, fitted on labelled documents, gives each document a
probability for every domain. Document rates then come from least squares: the
expected tokens of each domain, summed over all documents as rate times tokens
times probability, shall equal the domain's target. Projected gradient steps
solve it; each is one aggregation over a compact table, and only one small
vector per step passes through the Spark driver. Everything runs in built-in
DataFrame functions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import materialize, new_run_dir

#: Share of the mixed corpus that each domain shall have.
TARGETS = {"good": 0.96, "low": 0.03, "toxic": 0.01}
_BLANKED = ".,;:!?\"()\t\r\n"


class Classifier(NamedTuple):
    """Log-probability of each domain for a document without a telling word,
    and what each telling word adds to it when present."""

    priors: dict[str, float]
    words: list[str]
    weights: dict[str, list[float]]


def words_of(text: str) -> Column:
    """Lower-case words of a text column, cut at white space and sentence marks."""
    plain = F.translate(F.lower(F.coalesce(F.col(text), F.lit(""))), _BLANKED, " " * len(_BLANKED))
    return F.array_remove(F.split(plain, " "), "")


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain``: toxic, else low or good by the quality label; rows
    without a usable label are left out."""
    domain = F.when(F.col("toxic") > 0, "toxic").when(F.col("quality") > 0, "good").when(F.col("quality") == 0, "low")
    return labels.select("doc_id", domain.alias("domain")).dropna()


def fit(
    docs: DataFrame,
    domains: DataFrame,
    sample: int = 20_000,
    per_domain: int = 200,
    least: float = 5.0,
    most: float = 0.05,
) -> Classifier:
    """A classifier from ``docs (doc_id, text)`` and ``domains (doc_id, domain)``.

    Fits on at most ``sample`` labelled rows, those with the smallest hashed
    ids; this bounds what is broadcast. A word is kept when it stands in more
    documents of some domain than chance allows by ``least`` standard
    deviations, the ``per_domain`` strongest for each domain. Words in more than
    a share ``most`` of all documents tell languages apart rather than domains
    and are left out.
    """
    chosen = domains.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = known.select("domain", F.explode(F.array_append(F.array_distinct(words_of("text")), F.lit(""))).alias("word"))
    labelled = sorted(r["domain"] for r in chosen.select("domain").distinct().collect())
    counts = found.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(F.col("domain") == name).alias(f"c{i}") for i, name in enumerate(labelled))
    )
    counts = materialize(counts, f"{new_run_dir(docs.sparkSession, 'mixing-words')}/counts")
    # Every document also holds the empty word once, which counts the documents.
    total = counts.where("word = ''").first()
    if total is None:
        return Classifier({}, [], {})
    # A label whose documents aren't in the table makes no domain.
    present = [i for i in range(len(labelled)) if total[f"c{i}"]]
    names = [labelled[i] for i in present]
    counts = counts.select("word", "n", *(F.col(f"c{i}").alias(f"n{k}") for k, i in enumerate(present)))
    total = counts.where("word = ''").first()
    kept: dict[str, list[float]] = {}
    for i, name in enumerate(names):
        share = total[f"n{i}"] / total["n"]
        spread = F.sqrt(F.col("n") * share * (1 - share) * (1 - F.col("n") / total["n"]) + 1e-9)
        excess = (F.col(f"n{i}") - F.col("n") * share) / spread
        strongest = counts.where(F.col("n").between(5, most * total["n"]) & (F.col("word") != "") & (excess > least))
        for row in strongest.orderBy(excess.desc(), "word").limit(per_domain).collect():
            # Smoothed towards the word's overall share, so that a small domain claims nothing it hasn't shown.
            share_of_all = row["n"] / total["n"]
            kept[row["word"]] = [
                (row[f"n{k}"] + 2 * share_of_all) / (total[f"n{k}"] + 2) for k in range(len(names))
            ]
    words = sorted(kept)
    present = np.clip(np.array([kept[w] for w in words]).reshape(len(words), len(names)), 1e-9, 1 - 1e-6)
    absent = np.log1p(-present)
    priors = np.log([total[f"n{i}"] / total["n"] for i in range(len(names))]) + absent.sum(axis=0)
    return Classifier(
        dict(zip(names, priors.tolist())), words, dict(zip(names, (np.log(present) - absent).T.tolist()))
    )


def with_posteriors(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words) and one probability ``p_<domain>`` each.

    NULL and empty texts have no tokens and the prior probabilities."""
    words = F.col("words")
    hits = F.array_intersect(words, F.lit(model.words)) if model.words else F.array().cast("array<string>")
    scored = docs.select("doc_id", words_of("text").alias("words")).select(
        "doc_id", F.size(words).cast("long").alias("n_tokens"), hits.alias("hits")
    )

    def log_odds(name: str) -> Column:
        if not model.words:
            return F.lit(model.priors[name])
        weight = F.map_from_arrays(F.lit(model.words), F.lit(model.weights[name]))
        return F.aggregate("hits", F.lit(model.priors[name]), lambda total, word: total + F.element_at(weight, word))

    logs = {name: log_odds(name) for name in model.priors}
    scored = scored.select("doc_id", "n_tokens", *(log.alias(f"l_{name}") for name, log in logs.items()))
    top = F.greatest(*(F.col(f"l_{name}") for name in logs)) if len(logs) > 1 else F.col(f"l_{next(iter(logs))}")
    parts = {name: F.exp(F.col(f"l_{name}") - top) for name in logs}
    whole = sum(parts.values(), F.lit(0.0))
    return scored.select("doc_id", "n_tokens", *((part / whole).alias(f"p_{name}") for name, part in parts.items()))


def solve_rates(members: DataFrame, targets: dict[str, float], anchor: str, rounds: int = 12) -> Column:
    """The rate of each row of ``members (n_tokens, p_<domain>...)``.

    The corpus size is set by ``anchor``, which keeps all its tokens; another
    domain gets its share of that size, with rates above 1 when it is short. Steps
    use the metric of the domains' Gram matrix, in which the problem is round,
    and stop when every domain is within 0.01 % of the corpus size.
    """
    names = list(targets)
    p = [F.col(f"p_{name}") for name in names]
    rate, goal = F.lit(1.0), None
    for _ in range(rounds):
        active = (rate > 0).cast("double") * F.col("n_tokens")
        pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
        row = members.agg(
            *(F.coalesce(F.sum(rate * F.col("n_tokens") * x), F.lit(0.0)) for x in p),
            *(F.coalesce(F.sum(active * p[i] * p[j]), F.lit(0.0)) for i, j in pairs),
        ).first()
        totals, gram = np.array(row[: len(names)]), np.zeros((len(names), len(names)))
        for (i, j), value in zip(pairs, row[len(names) :]):
            gram[i, j] = gram[j, i] = value
        if goal is None:
            size = totals[names.index(anchor)] / targets[anchor]
            goal = np.array([targets[name] * size for name in names])
        error = totals - goal
        if np.abs(error).max() <= 1e-4 * max(1.0, goal.sum()):
            break
        step = np.linalg.pinv(gram, rcond=1e-9) @ error
        rate = F.greatest(F.lit(0.0), rate - sum((x * float(s) for x, s in zip(p, step)), F.lit(0.0)))
    return rate


def mixing_rates(
    docs: DataFrame, domains: DataFrame, targets: dict[str, float] = TARGETS, anchor: str = "good"
) -> DataFrame:
    """``doc_id, n_tokens, p_<domain>..., rate`` for every row of ``docs``.

    ``rate`` is the expected number of times that a document enters the mixed
    corpus; above 1 it enters more than once. Domains that no labelled document of
    ``docs`` has are left out. Without any, or without the anchor domain, all rates
    are 1. Without a word that tells domains apart, all documents have the same
    probabilities and rates, so the shares stay as they are. Rows that share a
    ``doc_id`` each count and each get a row.
    """
    model = fit(docs, domains)
    goals = {name: share for name, share in targets.items() if name in model.priors}
    if anchor not in goals:
        return docs.select("doc_id", F.size(words_of("text")).cast("long").alias("n_tokens"), F.lit(1.0).alias("rate"))
    members = materialize(with_posteriors(docs, model), f"{new_run_dir(docs.sparkSession, 'mixing')}/members")
    return members.withColumn("rate", solve_rates(members, goals, anchor))


def mix_documents(docs: DataFrame, domains: DataFrame, targets: dict[str, float] = TARGETS, anchor: str = "good") -> DataFrame:
    """``docs`` thinned to the target mix: each row stays with the probability
    its rate gives, drawn from its hashed id. No document is repeated: one with a rate
    above 1 stays once, so a domain that is too small keeps all it has."""
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    dropped = mixing_rates(docs, domains, targets, anchor).where(draw >= F.col("rate")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rates that bring good, low-quality and toxic text to their target shares."""
    labels = labelled_domains(spark.read.parquet(f"{root}/labels.parquet"))
    return mixing_rates(spark.read.parquet(f"{root}/documents.parquet"), labels)
