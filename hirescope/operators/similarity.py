"""Exact set-similarity join on word sets (Jaccard), as distributed joins.

Prefix filtering (Chaudhuri et al. 2006; parallel form in Vernica, Carey and
Li, "Efficient Parallel Set-Similarity Joins Using MapReduce", SIGMOD 2010):
order every set's tokens by global frequency, rarest first. Two sets with
Jaccard similarity at least ``t`` must share a token among the first
``|s| - ceil(t*|s|) + 1`` tokens of each. Joining sets on those prefix tokens
finds every qualifying pair (no false negatives); each candidate is then
verified exactly. The join key also carries the partner's set size, restricted
to the sizes a qualifying partner can have, which splits a frequent prefix
token into several smaller groups.

Only distinct word sets are compared; texts sharing a word set are paired
afterwards with similarity 1.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import materialize, new_run_dir


def _ceil_times(n, t: Fraction):
    """ceil(t * n) for an integer column n, exactly."""
    return F.floor((n * F.lit(t.numerator) + F.lit(t.denominator - 1)) / F.lit(t.denominator))


def similar_set_pairs(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct sets with Jaccard similarity >= ``threshold``.

    ``sets`` has ``set_id`` (unique, orderable) and ``tokens`` (distinct, non
    empty array). Returns ``set_a < set_b``, ``similarity`` (exact).
    """
    t = Fraction(threshold).limit_denominator(10_000)
    tokens = sets.select("set_id", F.size("tokens").alias("n"), F.explode("tokens").alias("tok"))
    freq = tokens.groupBy("tok").agg(F.count(F.lit(1)).alias("df"))
    # Written out, the counts leave the join free to split a common token's sets over tasks.
    freq = materialize(freq, f"{new_run_dir(sets.sparkSession, 'token-frequencies')}/tokens")
    ranked = tokens.join(freq, "tok").groupBy("set_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("df", "tok"))).alias("ordered")
    )
    prefix_len = F.col("n") - _ceil_times(F.col("n"), t) + 1
    prefixes = ranked.select(
        "set_id", "n", F.explode(F.slice(F.col("ordered.tok"), 1, prefix_len.cast("int"))).alias("tok")
    )
    low = _ceil_times(F.col("n"), t)
    high = F.floor(F.col("n") * F.lit(t.denominator) / F.lit(t.numerator))
    probes = prefixes.select(
        F.col("set_id").alias("set_a"),
        F.col("n").alias("n_a"),
        "tok",
        F.explode(F.sequence(low.cast("int"), high.cast("int"))).alias("n_b"),
    )
    builds = prefixes.select(F.col("set_id").alias("set_b"), F.col("n").alias("n_b"), "tok")
    # Different sets of equal size n share at most n - 1 tokens.
    possible = (F.col("n_a") != F.col("n_b")) | (
        (F.col("n_a") - 1) * F.lit(t.denominator) >= (F.col("n_a") + 1) * F.lit(t.numerator)
    )
    candidates = (
        probes.where(possible)
        .join(builds, ["tok", "n_b"])
        .where(F.col("set_a") < F.col("set_b"))
        .select("set_a", "set_b")
        .distinct()
    )
    a = sets.select(F.col("set_id").alias("set_a"), F.col("tokens").alias("ta"))
    b = sets.select(F.col("set_id").alias("set_b"), F.col("tokens").alias("tb"))
    verified = candidates.join(a, "set_a").join(b, "set_b")
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size("ta") + F.size("tb") - inter
    return (
        verified.select("set_a", "set_b", inter.alias("i"), union.alias("u"))
        .where(F.col("i") * F.lit(t.denominator) >= F.col("u") * F.lit(t.numerator))
        .select("set_a", "set_b", (F.col("i") / F.col("u")).alias("similarity"))
    )


def similar_text_pairs(
    texts: DataFrame,
    words: str = "words",
    text: str = "text",
    threshold: float = 0.8,
    work_dir: str | None = None,
) -> DataFrame:
    """Pairs of distinct texts whose word sets have Jaccard >= ``threshold``.

    ``texts`` has one row per distinct text with its ``words`` array. Texts
    with an empty word set are left out. Returns ``text_a < text_b`` and
    ``similarity``. With ``work_dir`` the word sets are written there once,
    so costly word splitting is not repeated by each join that reads them.
    """
    keyed = texts.select(
        F.col(text).alias("text"), F.array_sort(F.array_distinct(F.col(words))).alias("tokens")
    ).where(F.size("tokens") > 0)
    keyed = keyed.withColumn("set_id", F.array_join("tokens", " "))
    if work_dir is not None:
        keyed = materialize(keyed, f"{work_dir}/word-sets")
    sets = keyed.select("set_id", "tokens").distinct()
    pairs = similar_set_pairs(sets, threshold)
    members = keyed.select("set_id", "text")
    across = (
        pairs.join(members.withColumnRenamed("set_id", "set_a").withColumnRenamed("text", "x"), "set_a")
        .join(members.withColumnRenamed("set_id", "set_b").withColumnRenamed("text", "y"), "set_b")
        .select(F.least("x", "y").alias("text_a"), F.greatest("x", "y").alias("text_b"), "similarity")
    )
    within = (
        members.alias("l")
        .join(members.alias("r"), "set_id")
        .where(F.col("l.text") < F.col("r.text"))
        .select(F.col("l.text").alias("text_a"), F.col("r.text").alias("text_b"), F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(within)
