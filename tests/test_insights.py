"""Analytics jobs checked against brute force, exact counts or held-out accuracy."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from hirescope.operators.cleaning import analysis_rows
from hirescope.operators.model import fit_title_model, predict_fields
from hirescope.plans import analysis as A
from hirescope.plans import insights as I

from .helpers import base_link


def _stored(root):
    return duckdb.sql(f"SELECT * FROM read_parquet('{root}/job_data.parquet')").df()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_name_clusters_equal_union_find(spark, request, folder):
    root = request.getfixturevalue(folder)
    df = _stored(root)
    df = df[df["company_name"].notna() & df["job_link"].notna()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = defaultdict(set)
    for name, link in zip(df["company_name"], df["job_link"]):
        by_link[base_link(link)].add(name)
        find(name)
    for names in by_link.values():
        names = sorted(names)
        for other in names[1:]:
            ra, rb = find(names[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(set)
    for name in parent:
        members[find(name)].add(name)
    rows = Counter(df["company_name"])
    want = {}
    for comp in members.values():
        smallest = min(comp)
        for name in comp:
            want[name] = (smallest, len(comp), rows[name])
    got = {r["company_name"]: (r["cluster"], r["cluster_names"], r["rows"]) for r in I.company_name_clusters(spark, root).collect()}
    assert got == want


def test_components_on_a_made_up_chain(spark, tmp_path):
    from hirescope.operators.components import connected_components

    # Made-up chain n0 - n1 - ... - n9 through shared groups, plus an isolated pair.
    edges = [(f"n{i}", f"g{i}") for i in range(10)] + [(f"n{i + 1}", f"g{i}") for i in range(9)]
    edges += [("x", "h"), ("y", "h")]
    df = spark.createDataFrame(edges, "node string, grp string")
    got = {r["node"]: r["component"] for r in connected_components(df, "node", "grp", str(tmp_path)).collect()}
    assert got == {**{f"n{i}": "n0" for i in range(10)}, "x": "x", "y": "x"}


def test_sketches_within_promised_error(spark, sf001):
    df = _stored(sf001)
    exact = df["company_name"].dropna().nunique()
    r = I.approx_distinct_companies(spark, sf001).collect()[0]
    assert abs(r["companies"] - exact) <= 0.05 * exact
    assert r["exact_rows"] == df["company_name"].notna().sum()
    linked = df[df["job_link"].notna()]
    per_month = linked.groupby([linked["as_of"].map(lambda d: d.year), linked["as_of"].map(lambda d: d.month)])
    want = {k: (len(g), g["job_link"].map(base_link).nunique()) for k, g in per_month}
    for r in I.approx_distinct_links_per_month(spark, sf001).collect():
        rows, distinct = want[(r["year"], r["month"])]
        assert r["rows"] == rows and r["postings"] <= rows
        assert abs(r["postings"] - distinct) <= 0.05 * distinct


def test_age_quantiles_within_rank_error(spark, sf001):
    ages = sorted(
        r[0] for r in A.stored_postings(spark, sf001)
        .select(F.datediff("as_of", F.try_to_date("posted_time", "yyyy-MM-dd"))).collect()
        if r[0] is not None
    )
    n = len(ages)
    for r in I.approx_posting_age_quantiles(spark, sf001).collect():
        target = math.ceil(r["q"] * n)
        lo, hi = max(1, target - 0.01 * n), min(n, target + 0.01 * n)
        ranks = [i + 1 for i, a in enumerate(ages) if a == r["age_days"]]
        assert ranks and ranks[0] <= hi and ranks[-1] >= lo


def test_approx_top_companies_are_exact(spark, odd):
    df = _stored(odd)
    counts = Counter(df["company_name"].dropna())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r["rank"], r["company_name"], r["postings"]) for r in I.approx_top_companies(spark, odd).orderBy("rank").collect()]
    assert got == [(i + 1, n, c) for i, (n, c) in enumerate(ranked)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_samples_are_reproducible_and_sized(spark, request, folder):
    root = request.getfixturevalue(folder)
    a = sorted(map(tuple, I.sample_titles_per_category(spark, root, seed=5).collect()))
    b = sorted(map(tuple, I.sample_titles_per_category(spark, root, seed=5).collect()))
    c = sorted(map(tuple, I.sample_titles_per_category(spark, root, seed=6).collect()))
    assert a == b and a != c
    sizes = {r["category"]: r["postings"] for r in A.postings_by_category(spark, root).collect()}
    per_cat = Counter(cat for _, cat, _ in a)
    assert per_cat == {k: min(50, v) for k, v in sizes.items()}
    ids = [i for i, _, _ in a]
    assert len(ids) == len(set(ids))


def test_title_model_held_out_accuracy(spark, sf001):
    from hirescope.functions.classify import classify_title

    titles = A.stored_postings(spark, sf001).where("job_title IS NOT NULL").select("job_title").distinct()
    labelled = titles.withColumn("category", classify_title("job_title")).where("category != 'Other'")
    keyed = labelled.withColumn("fold", F.abs(F.xxhash64("job_title")) % 5)
    train, test = keyed.where("fold != 0"), keyed.where("fold = 0")
    model = fit_title_model(train)
    scored = predict_fields(model, test).collect()
    accuracy = sum(r["predicted_category"] == r["category"] for r in scored) / len(scored)
    assert len(scored) > 20 and accuracy >= 0.8, accuracy


def test_learn_title_fields_scores_other_titles(spark, sf001):
    rows = I.learn_title_fields(spark, sf001).collect()
    others = {r["job_title"] for r in A.classify_titles(spark, sf001).collect() if r["category"] == "Other" and r["job_title"] is not None}
    assert {r["job_title"] for r in rows} == others
    assert all(0 < r["confidence"] <= 1 for r in rows)


def test_components_of_stars_need_no_round(spark, tmp_path):
    from hirescope.operators.components import components

    edges = spark.createDataFrame([(1, 2), (3, 1), (4, 5), (5, 4), (6, 6)], "u bigint, v bigint")
    found = components(edges, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6)]
    assert [p.name for p in tmp_path.iterdir()] == ["edges-0"]


def test_components_converge_in_few_rounds_on_a_long_chain(spark, tmp_path):
    from hirescope.operators.components import connected_components

    # Made-up chain of 200 names, each sharing a group with the next; the
    # smallest name sits in the middle of the chain.
    names = [f"n{(i * 7919) % 1000:04d}" for i in range(200)]
    edges = [(names[i], f"g{i}") for i in range(200)] + [(names[i + 1], f"g{i}") for i in range(199)]
    df = spark.createDataFrame(edges, "node string, grp string")
    got = connected_components(df, "node", "grp", str(tmp_path)).collect()
    assert {r["component"] for r in got} == {min(names)} and len(got) == 200


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 14)), min_size=1, max_size=60))
def test_components_on_generated_graphs(spark, edges):
    import tempfile

    from hirescope.operators.components import connected_components

    names = [(f"n{a:02d}", f"g{b:02d}") for a, b in edges]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for name, grp in names:
        ra, rb = find(name), find(grp)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for name, _ in names:
        members = [m for m, _ in names if find(m) == find(name)]
        want[name] = min(members)
    df = spark.createDataFrame(names, "node string, grp string")
    got = connected_components(df, "node", "grp", tempfile.mkdtemp(prefix="hirescope-cc-")).collect()
    assert {r["node"]: r["component"] for r in got} == want
