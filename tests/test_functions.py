"""Column functions on small made-up rows, edge cases included."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirescope.functions.classify import classify_title, rules_from_rows
from hirescope.functions.dates import posted_date, resolve_relative_date
from hirescope.functions.ids import content_id
from hirescope.functions.links import base_link
from hirescope.operators.cleaning import validate_postings
from hirescope.plans import analysis as A
from hirescope.schemas import STORED_POSTING

PHRASES = [
    ("0 days ago", date(2025, 3, 25), date(2025, 3, 25)),
    ("1 day ago", date(2025, 3, 1), date(2025, 2, 28)),
    ("5daysago", date(2025, 3, 25), date(2025, 3, 20)),
    ("2 days ago (edited)", date(2025, 3, 25), date(2025, 3, 23)),
    ("2 weeks ago", date(2025, 3, 25), date(2025, 3, 11)),
    ("3 months ago", date(2025, 3, 25), date(2024, 12, 25)),
    ("14 months ago", date(2025, 3, 25), date(2024, 1, 25)),
    ("1 month ago", date(2025, 4, 30), date(2025, 3, 30)),
    ("1 year ago", date(2025, 3, 25), date(2024, 3, 25)),
    ("1 month ago", date(2025, 3, 31), date(2025, 2, 28)),
    ("1 year ago", date(2024, 2, 29), date(2023, 2, 28)),
    ("3000 years ago", date(2025, 3, 25), None),
    ("999999999 weeks ago", date(2025, 3, 25), None),
    ("99999999999999999999999 days ago", date(2025, 3, 25), None),
    ("5 hours ago", date(2025, 3, 25), None),
    ("1 Week ago", date(2025, 3, 25), None),
    ("30+ days ago", date(2025, 3, 25), None),
    ("Reposted 1 week ago", date(2025, 3, 25), None),
    ("2025-03-01", date(2025, 3, 25), None),
    ("", date(2025, 3, 25), None),
    (None, date(2025, 3, 25), None),
]


def test_relative_dates(spark):
    df = spark.createDataFrame([(p, a) for p, a, _ in PHRASES], "p string, a date")
    got = [r[0] for r in df.select(resolve_relative_date("p", "a")).collect()]
    assert got == [want for _, _, want in PHRASES]


def test_posted_dates(spark):
    texts = ["2025-02-28", "2025-02-29", "2024-02-29", "2025-2-3", " 2025-01-01", "0000-01-01", "1 week ago", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(posted_date("t")).collect()]
    assert got == [date(2025, 2, 28), None, date(2024, 2, 29), None, None, None, None, None, None]


TITLES = [
    ("Machine Learning Lead", "AI"),
    ("Paid Search Manager", "AI"),
    ("Retail Data Analyst", "AI"),
    ("Database Administrator", "Data"),
    ("Backend Developer", "Software Development"),
    ("DevOps Engineer", "Backend & Cloud"),
    ("SQL Specialist", "Database & SQL"),
    ("Content Admin", "Network & System"),
    ("Studios Manager", "Mobile Development"),
    ("Product Owner", "Business & Product"),
    ("International Sales", "Internship & Entry-Level"),
    ("Full-Stack Engineer", "Other"),
    ("", "Other"),
    (None, "Other"),
]


def test_title_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in TITLES], "t string")
    assert [r[0] for r in df.select(classify_title("t")).collect()] == [c for _, c in TITLES]


def test_word_rules_from_table(spark, sf001):
    rules = spark.read.parquet(f"{sf001}/title_rules.parquet").where("rule_set = 'word'").collect()
    compiled = rules_from_rows(rules)
    titles = ["Paid Search Manager", "Database Administrator", "Full-Stack Engineer", "AI Engineer",
              "Kỹ sư data_x", "Back-End dev", "Internship 2025", "Senior Đata Engineer"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(classify_title("t", compiled, flags="(?iu)")).collect()]
    assert got == ["Other", "Database & SQL", "Software Development", "AI", "Other", "Backend & Cloud",
                   "Internship & Entry-Level", "Other"]


def test_substring_rule_set_equals_builtin_rules(spark, sf001):
    by_table = {r["job_title"]: r["category"] for r in A.classify_titles_by_rule_table(spark, sf001, "substring").collect()}
    builtin = {r["job_title"]: r["category"] for r in A.classify_titles(spark, sf001).collect()}
    assert by_table == builtin


def test_base_link(spark):
    links = ["https://x/a?b=1#c", "https://x/a#c?b", "https://x/a", "?only", "", None]
    df = spark.createDataFrame([(v,) for v in links], "v string")
    assert [r[0] for r in df.select(base_link("v")).collect()] == ["https://x/a", "https://x/a", "https://x/a", "", "", None]


text_or_null = st.one_of(st.none(), st.text(max_size=12), st.sampled_from(["", "null", "~", "1:a", "|"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(*[text_or_null] * 5), min_size=1, max_size=30))
def test_content_id_equal_exactly_for_equal_content(spark, rows):
    df = spark.createDataFrame(rows, "job_title string, company_name string, address string, posted_time string, job_link string")
    ids = [r[0] for r in df.select(content_id()).collect()]
    for i, a in enumerate(rows):
        assert len(ids[i]) == 36 and ids[i].count("-") == 4 and ids[i] == ids[i].lower()
        for j, b in enumerate(rows):
            assert (ids[i] == ids[j]) == (a == b)


def test_validation_rules(spark):
    # Made-up stored rows, one per rule, plus a clean row.
    rows = [
        ("1", "T", "C", "A", "2025-01-01", "https://x", 1, date(2025, 1, 2)),
        ("2", None, "C", "A", "2025-01-01", "https://x", 2, date(2025, 1, 2)),
        ("3", " T", "C ", "A", "1 week ago", "ftp://x", 3, date(2025, 1, 2)),
        ("4", "", "", "", "2025-02-01", "HTTPS://x", 4, date(2025, 1, 2)),
        ("5", None, None, None, None, None, 5, date(2025, 1, 2)),
    ]
    df = spark.createDataFrame(rows, STORED_POSTING)
    passing, failing = validate_postings(df)
    assert [r["id"] for r in passing.collect()] == ["1"]
    got = {r["id"]: r["reasons"] for r in failing.collect()}
    assert got == {
        "2": ["null_job_title"],
        "3": ["bad_date", "bad_link", "padded_company", "padded_title"],
        "4": ["bad_link", "date_after_seen"],
        "5": ["null_address", "null_company_name", "null_job_link", "null_job_title", "null_posted_time"],
    }


def test_cleaning_drops_before_dedup(spark):
    # Made-up repeats: the earlier copy lacks an address, so the later one stays.
    rows = [
        ("a", "T", "C", None, "2025-01-01", "L", 1, date(2025, 1, 1)),
        ("b", "T", "C", "X", "2025-01-01", "L", 2, date(2025, 1, 1)),
        ("c", "T", "C", "Y", "2025-01-01", "L", 3, date(2025, 1, 1)),
        ("d", "T", "C", "Y", "2025-01-02", "L", 4, date(2025, 1, 1)),
    ]
    from hirescope.operators.cleaning import prepare_postings

    df = spark.createDataFrame(rows, STORED_POSTING)
    assert sorted(r["id"] for r in prepare_postings(df).collect()) == ["b", "d"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_sums_equal_analysis_rows(spark, request, folder):
    root = request.getfixturevalue(folder)
    n = A.table_shape(spark, root).collect()[0]["rows"]
    for job in (A.postings_by_company, A.postings_by_category, A.postings_by_month, A.postings_by_day,
                A.postings_by_title, A.postings_by_weekday, A.postings_by_city):
        assert job(spark, root).agg(F.sum("postings")).collect()[0][0] == n, job.__name__


def test_deduplicate_is_idempotent(spark, odd, tmp_path):
    from hirescope.operators.cleaning import deduplicate

    once = A.deduplicate_postings(spark, odd)
    twice = deduplicate(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_conform_records_and_ids(spark):
    from hirescope.functions.ids import with_id
    from hirescope.operators.cleaning import conform_records

    # Made-up record with an extra column and two fields missing.
    df = spark.createDataFrame([("t", "c", 1)], "job_title string, company_name string, extra int")
    out = conform_records(df)
    assert out.columns == ["job_title", "company_name", "address", "posted_time", "job_link"]
    assert tuple(out.collect()[0]) == ("t", "c", None, None, None)
    a = with_id(out).collect()[0]["id"]
    assert a == with_id(out).collect()[0]["id"]
    assert with_id(out, "random").collect()[0]["id"] != a
    assert with_id(out).columns == [*out.columns, "id"]


def test_rule_table_matches_python_regex(spark, sf001):
    import re

    rules = sorted(
        spark.read.parquet(f"{sf001}/title_rules.parquet").where("rule_set = 'word'").collect(),
        key=lambda r: r["priority"],
    )

    def label(title):
        if title is None:
            return "Other"
        for r in rules:
            if re.search(r["pattern"], title, re.IGNORECASE):
                return r["label"]
        return "Other"

    got = {r["job_title"]: r["category"] for r in A.classify_titles_by_rule_table(spark, sf001).collect()}
    assert got == {t: label(t) for t in got}


def test_describe_columns_brute_force(spark, odd):
    import re
    import statistics

    rows = {(r["company_name"], r["job_link"], r["job_title"], r["posted_time"])
            for r in spark.read.parquet(f"{odd}/job_data.parquet").collect()
            if all(r[c] is not None for c in ("id", "job_title", "company_name", "address", "posted_time", "job_link"))}
    got = {r["summary"]: r for r in A.describe_columns(spark, odd).collect()}
    number = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
    for column, pos in (("company_name", 0), ("job_title", 2)):
        values = [k[pos] for k in rows]
        nums = [float(v.strip()) for v in values if number.fullmatch(v.strip())]
        assert got["count"][column] == str(len(values))
        assert got["min"][column] == min(values) and got["max"][column] == max(values)
        mean = got["mean"][column]
        assert (mean is None) == (not nums)
        if nums:
            assert abs(float(mean) - statistics.fmean(nums)) < 1e-9


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(*[text_or_null] * 5), min_size=1, max_size=20))
def test_decode_inverts_encode(spark, rows):
    from hirescope.functions.messages import encode_record, with_decoded_fields

    df = spark.createDataFrame(rows, "job_title string, company_name string, address string, posted_time string, job_link string")
    back = with_decoded_fields(df.select(encode_record().alias("value")), keep=())
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in rows]


def test_analysis_table_schema(spark, odd):
    from hirescope.schemas import ANALYSIS_POSTING

    got = A.prepare_analysis_postings(spark, odd).schema
    assert [(f.name, f.dataType) for f in got.fields] == [(f.name, f.dataType) for f in ANALYSIS_POSTING.fields]


def test_duplicate_groups_ignore_id_and_address(spark):
    from hirescope.operators.cleaning import duplicate_groups, prepare_postings

    # Made-up rows: a pair differing only in id and address, and a pair
    # differing only in the link's tracking parameter.
    rows = [
        ("a", "T", "C", "X", "2025-01-01", "https://x/j?t=1", 1, date(2025, 1, 1)),
        ("b", "T", "C", "Y", "2025-01-01", "https://x/j?t=1", 2, date(2025, 1, 1)),
        ("c", "T", "C", "X", "2025-01-01", "https://x/j?t=2", 3, date(2025, 1, 1)),
    ]
    df = spark.createDataFrame(rows, STORED_POSTING)
    groups = [tuple(r) for r in duplicate_groups(df).collect()]
    assert groups == [("C", "https://x/j?t=1", "T", "2025-01-01", 2)]
    assert sorted(r["id"] for r in prepare_postings(df).collect()) == ["a", "c"]


def test_category_report_with_a_rule_table_set(spark, sf001):
    builtin = sorted(map(tuple, A.postings_by_category(spark, sf001).collect()))
    assert sorted(map(tuple, A.postings_by_category(spark, sf001, rule_set="substring").collect())) == builtin
    word = {r["category"]: r["postings"] for r in A.postings_by_category(spark, sf001, rule_set="word").collect()}
    assert sum(word.values()) == sum(n for _, n in builtin)


phrases = st.builds(
    lambda n, gap1, unit, plural, gap2, tail: f"{n}{gap1}{unit}{plural}{gap2}ago{tail}",
    st.one_of(st.integers(0, 40), st.integers(0, 10**7), st.integers(0, 10**25)),
    st.sampled_from(["", " ", "  ", "\t", " "]),
    st.sampled_from(["day", "week", "month", "year", "hour", "Day"]),
    st.sampled_from(["", "s"]),
    st.sampled_from(["", " ", "\n"]),
    st.sampled_from(["", " (edited)", "!"]),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(phrases, st.dates(min_value=date(1, 1, 1), max_value=date(9999, 12, 31))), min_size=1, max_size=40))
def test_relative_dates_match_python_calendar(spark, rows):
    from .helpers import resolve_phrase

    df = spark.createDataFrame(rows, "p string, a date")
    got = [r[0] for r in df.select(resolve_relative_date("p", "a")).collect()]
    want = []
    for phrase, as_of in rows:
        resolved = resolve_phrase(phrase, datetime(as_of.year, as_of.month, as_of.day))
        want.append(resolved.date() if resolved else None)
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(
    st.builds(lambda n, unit, s: f"{n} {unit}{s} ago", st.integers(0, 10**6),
              st.sampled_from(["minute", "hour", "day", "week", "month", "year"]), st.sampled_from(["", "s"])),
    st.datetimes(min_value=datetime(1, 1, 1), max_value=datetime(9999, 12, 31)),
), min_size=1, max_size=30))
@example(rows=[("0 minute ago", datetime(1, 1, 1)), ("1 minute ago", datetime(1, 1, 1, 0, 1)), ("1 day ago", datetime(1, 1, 1))])
def test_relative_times_match_python(spark, rows):
    from datetime import timezone

    from hirescope.functions.dates import resolve_relative_time

    from .helpers import resolve_phrase

    units = ("minute", "hour", "day", "week", "month", "year")
    data = [(p, t.replace(microsecond=0, tzinfo=timezone.utc)) for p, t in rows]
    df = spark.createDataFrame(data, "p string, t timestamp")
    # Compared as UTC text formatted by Spark: PySpark cannot turn instants at
    # the very start of year 1 back into Python datetimes, Spark itself can.
    text = F.date_format(resolve_relative_time("p", "t"), "yyyy-MM-dd HH:mm:ss")
    got = [r[0] for r in df.select(text).collect()]

    def formatted(d):
        return None if d is None else (
            f"{d.year:04d}-{d.month:02d}-{d.day:02d} {d.hour:02d}:{d.minute:02d}:{d.second:02d}"
        )

    want = [formatted(resolve_phrase(p, t.replace(tzinfo=None), units)) for p, t in data]
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab/?#:.é ", max_size=12)), min_size=1, max_size=30))
def test_base_link_matches_python(spark, links):
    from .helpers import base_link as python_base_link

    df = spark.createDataFrame([(v,) for v in links], "v string")
    assert [r[0] for r in df.select(base_link("v")).collect()] == [python_base_link(v) for v in links]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(
    st.dates(min_value=date(1, 1, 1)).map(lambda d: d.isoformat()),
    st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fullmatch=True),
    st.text(alphabet="0123456789- ", max_size=11),
), min_size=1, max_size=30))
def test_posted_date_matches_python(spark, texts):
    import re as regex

    def python_date(text):
        if not regex.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return None
        try:
            return date.fromisoformat(text)
        except ValueError:
            return None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(posted_date("t")).collect()] == [python_date(t) for t in texts]


words_in_rules = ["ai", "Machine Learning", "DATA", "software", "Developer", "full stack", "Full-Stack", "backend",
                  "Cloud", "devops", "database", "SQL", "network", "System", "admin", "android", "iOS", "mobile",
                  "product", "business", "intern", "Fresher", "associate", "Engineer", "Lead", "Ärzt", "ı", "K"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(words_in_rules), max_size=4).map(" ".join),
                          st.text(max_size=10)), min_size=1, max_size=40))
def test_title_rules_match_python_regex(spark, titles):
    import re as regex

    from hirescope.functions.classify import SUBSTRING_RULES

    def python_label(title):
        if title is None:
            return "Other"
        for pattern, label in SUBSTRING_RULES:
            if regex.search(pattern, title, regex.IGNORECASE | regex.ASCII):
                return label
        return "Other"

    df = spark.createDataFrame([(t,) for t in titles], "t string")
    assert [r[0] for r in df.select(classify_title("t")).collect()] == [python_label(t) for t in titles]


cell = st.one_of(st.none(), st.sampled_from(["", "a", "A", "a ", "2025-02-28", "2025-02-30", "1 week ago"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(cell, cell, cell, cell, cell, st.booleans()), min_size=1, max_size=40))
def test_prepare_postings_matches_python(spark, rows):
    from hirescope.operators.cleaning import prepare_postings

    # Made-up stored rows: seq is the position, every second id may be NULL.
    data = [(None if (no_id and i % 2) else f"id{i}", t, c, a, p, l, i, date(2025, 3, 1))
            for i, (t, c, a, p, l, no_id) in enumerate(rows)]
    got = sorted(tuple(r) for r in prepare_postings(spark.createDataFrame(data, STORED_POSTING)).collect())
    best = {}
    for row in data:
        if any(v is None for v in row[:6]):
            continue
        key = (row[2], row[5], row[1], row[4])
        if key not in best or row[6] < best[key][6]:
            best[key] = row
    want = []
    for row in best.values():
        try:
            d = date.fromisoformat(row[4]) if len(row[4]) == 10 else None
        except ValueError:
            d = None
        want.append((row[0], row[2], row[1], d and d.year, d and d.month, d and d.day))
    assert got == sorted(want)


text_cell = st.one_of(st.none(), st.sampled_from(["", "Data", " Data", "Data ", "　x", "x\t"]))
date_cell = st.one_of(st.none(), st.sampled_from(["2025-03-01", "2025-03-02", "2025-02-30", "1 week ago", ""]))
link_cell = st.one_of(st.none(), st.sampled_from(["https://x", "http://x", "HTTPS://x", "ftp://x", "", "/jobs/1"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(text_cell, text_cell, text_cell, date_cell, link_cell), min_size=1, max_size=30))
def test_validation_matches_python_rules(spark, rows):
    def padded(v):
        return v is not None and v != "" and (v[0].isspace() or v[-1].isspace())

    def python_reasons(t, c, a, p, link):
        reasons = {f"null_{n}" for n, v in zip(("job_title", "company_name", "address", "posted_time", "job_link"),
                                                (t, c, a, p, link)) if v is None}
        d = None
        if p is not None:
            try:
                d = date.fromisoformat(p) if len(p) == 10 else None
            except ValueError:
                d = None
            if d is None:
                reasons.add("bad_date")
        if d is not None and d > date(2025, 3, 1):
            reasons.add("date_after_seen")
        if link is not None and not link.startswith(("http://", "https://")):
            reasons.add("bad_link")
        if padded(t):
            reasons.add("padded_title")
        if padded(c):
            reasons.add("padded_company")
        return sorted(reasons)

    data = [(f"id{i}", *row, i, date(2025, 3, 1)) for i, row in enumerate(rows)]
    _, failing = validate_postings(spark.createDataFrame(data, STORED_POSTING))
    got = {r["id"]: r["reasons"] for r in failing.collect()}
    want = {f"id{i}": python_reasons(*row) for i, row in enumerate(rows) if python_reasons(*row)}
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(
    st.one_of(st.none(), st.sampled_from(["T", "U"])),
    st.one_of(st.none(), st.sampled_from(["C"])),
    st.one_of(st.none(), st.sampled_from(["https://x/j?a=1", "https://x/j?a=2", "https://x/j#f", "https://x/k", "?q"])),
), min_size=1, max_size=30))
def test_dedup_by_base_link_matches_python(spark, rows):
    import tempfile

    from .helpers import base_link as python_base_link

    # Made-up stored rows written as a table folder for the job to read.
    root = tempfile.mkdtemp(prefix="hirescope-dedup-")
    data = [(f"id{i}", t, c, "A", "2025-03-01", link, i, date(2025, 3, 1)) for i, (t, c, link) in enumerate(rows)]
    spark.createDataFrame(data, STORED_POSTING).write.parquet(f"{root}/job_data.parquet")
    got = {r["id"]: r["sightings"] for r in A.deduplicate_by_base_link(spark, root).collect()}
    groups = {}
    for row in data:
        key = ("L", python_base_link(row[5])) if row[5] is not None else ("C", row[1], row[2], row[3], row[4])
        first, count = groups.get(key, (row, 0))
        groups[key] = (row if row[6] < first[6] else first, count + 1)
    assert got == {first[0]: count for first, count in groups.values()}


@pytest.mark.parametrize("links", [
    ["https://x/j?a=1", "https://x/j?a=2", "https://x/j#f", "https://x/j", "https://x/j", "https://x/J", "https://x/j "],
    [None, None, "", "?q", "#f", "https://x/é?q", "https://x/e\u0301?q"],
    [None],
], ids=["repeated", "odd", "missing"])
def test_link_counts_match_python(spark, tmp_path, links):
    from .helpers import base_link as python_base_link

    # Made-up stored rows written as a table folder for the job to read.
    data = [(f"id{i}", "T", "C", "A", "2025-03-01", link, i, date(2025, 3, 1)) for i, link in enumerate(links)]
    spark.createDataFrame(data, STORED_POSTING).write.parquet(f"{tmp_path}/job_data.parquet")
    known = [link for link in links if link is not None]
    want = (len(links), len(links) - len(known), len(set(known)), len(set(map(python_base_link, known))))
    assert [tuple(r) for r in A.sightings_vs_postings(spark, str(tmp_path)).collect()] == [want]


@settings(max_examples=20, deadline=None)
@given(st.dictionaries(st.text(alphabet="abAB é", min_size=1, max_size=4), st.integers(1, 5), min_size=1, max_size=30),
       st.integers(1, 25))
def test_top_k_orders_ties_by_code_point(spark, counts, k):
    from hirescope.operators.reports import top_k

    df = spark.createDataFrame(list(counts.items()), "company_name string, postings long")
    got = [(r["rank"], r["company_name"], r["postings"]) for r in top_k(df, k).orderBy("rank").collect()]
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    assert got == [(i + 1, n, c) for i, (n, c) in enumerate(ranked)]
