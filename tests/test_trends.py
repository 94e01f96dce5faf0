"""Stock, forecast, likely dates, collection health, repair and warehouse jobs,
against plain-Python versions over the stored tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hirescope.functions.classify import SUBSTRING_RULES
from hirescope.operators.cleaning import repair_postings
from hirescope.plans import tables, trends, warehouse
from hirescope.schemas import STORED_POSTING
from hirescope.sources.tables import read_table

from .conftest import assert_same, duck
from .helpers import _months_back, base_link, decode, fields_of, resolve_phrase

KEYS = ("company_name", "job_link", "job_title", "posted_time")


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def rows(spark, root, table="job_data"):
    return read_table(spark, root, table).collect()


def a_date(text):
    try:
        return date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "", re.ASCII) else None
    except ValueError:
        return None


def category(title):
    return next((label for rule, label in SUBSTRING_RULES if re.search(rule, title, re.I | re.A)), "Other")


def analysis(stored):
    """Complete rows, the first of each key."""
    first = {}
    for r in sorted(stored, key=lambda r: r["seq"]):
        if all(r[c] is not None for c in ("id", "address", *KEYS)):
            first.setdefault(tuple(r[k] for k in KEYS), r)
    return list(first.values())


def test_open_postings(spark, root):
    found = trends.open_postings_by_day(spark, root)
    assert_same(found, duck(root), trends.OPEN_POSTINGS_BY_DAY_SQL)
    links = {base_link(r["job_link"]) for r in rows(spark, root) if r["job_link"] is not None}
    total = found.agg(F.sum("appeared"), F.sum("last_seen")).first()
    assert tuple(total) == (len(links), len(links))


def test_forecast(spark, root):
    stored = rows(spark, root)
    latest = max(r["as_of"] for r in stored)
    now, counts = latest.year * 12 + latest.month, defaultdict(Counter)
    for r in analysis(stored):
        day = a_date(r["posted_time"])
        if day and 0 <= now - day.year * 12 - day.month <= 12:
            counts[category(r["job_title"])][12 - (now - day.year * 12 - day.month)] += 1
    expected = {}
    for name, n in counts.items():
        mean = sum(n[i] for i in range(12)) / 12
        slope = sum((i - 5.5) * (n[i] - mean) for i in range(12)) / 143
        expected[name] = (latest.year, latest.month, n[12], round(max(0.0, mean + 6.5 * slope), 2))
    found = trends.forecast_postings_by_category(spark, root).collect()
    assert {r["category"]: (r["year"], r["month"], r["so_far"], r["expected"]) for r in found} == expected


def test_forecast_counts_empty_months_as_zero(spark, tmp_path, sf0001):
    # Made-up postings: two in the month before the running one, none before that.
    made = [(str(i), "cook", f"c{i}", "x", "2025-03-01", f"l{i}", i, date(2025, 4, 2)) for i in range(2)]
    spark.createDataFrame(made, STORED_POSTING).write.parquet(str(tmp_path / "job_data.parquet"))
    read_table(spark, sf0001, "title_rules").write.parquet(str(tmp_path / "title_rules.parquet"))
    (row,) = trends.forecast_postings_by_category(spark, str(tmp_path)).collect()
    assert tuple(row) == ("Other", 2025, 4, 0, round(2 * 22 / 66, 2))


def phrase_span(phrase, day):
    """All days a phrase can mean, by trying each count's date."""
    last = resolve_phrase(phrase, day)
    if last is None:
        return None
    n, unit = re.match(r"(\d+)\s*(\w+?)s?\s*ago", phrase, re.ASCII).groups()
    if unit == "day":
        first = last
    elif unit == "week":
        first = last - timedelta(days=6) if last > datetime(1, 1, 6) else datetime(1, 1, 1)
    else:
        before = _months_back(day, int(n) + 1 if unit == "month" else 12 * int(n) + 12)
        first = before + timedelta(days=1) if before else datetime(1, 1, 1)
    return first, last


def test_likely_dates(spark, root):
    first = {}
    for r in rows(spark, root, "job_messages"):
        fields = fields_of(r["value"])
        order = (r["timestamp"], r["partition"], r["offset"])
        if fields[4] not in first or order < first[fields[4]][0]:
            first[fields[4]] = (order, fields[3])
    stated, likely = Counter(), defaultdict(float)
    for (ts, _, _), phrase in first.values():
        day = ts.astimezone(timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0, tzinfo=None)
        if span := phrase_span(phrase, day):
            stated[span[1].date()] += 1
            days = (span[1] - span[0]).days + 1
            for k in range(days):
                likely[(span[0] + timedelta(days=k)).date()] += 1 / days
    found = {r["posted_date"]: (r["stated"], r["likely"]) for r in trends.postings_by_likely_date(spark, root).collect()}
    assert set(found) == set(likely)
    for day, (n, share) in found.items():
        assert n == stated[day] and share == pytest.approx(likely[day])


def test_repair(spark, root, tmp_path):
    stored = rows(spark, root)
    fields = ("job_title", "company_name", "address", "posted_time")
    dated = {}
    for r in stored:
        text = r["posted_time"]
        if not a_date(text):
            day = resolve_phrase(text, datetime.combine(r["as_of"], datetime.min.time()))
            text = f"{day:%Y-%m-%d}" if day else None
        dated[r["id"]] = (r["job_title"], r["company_name"], r["address"], text)
    known = defaultdict(dict)
    for r in sorted(stored, key=lambda r: (r["seq"], r["id"])):
        for f, value in zip(fields, dated[r["id"]]):
            if r["job_link"] is not None and value is not None:
                known[base_link(r["job_link"])].setdefault(f, value)
    target = str(tmp_path / "repaired")
    found = {r["id"]: r for r in tables.repair_stored_postings(spark, root, target).collect()}
    assert len(found) == len(stored)
    for r in stored:
        other = known[base_link(r["job_link"])] if r["job_link"] is not None else {}
        want = tuple(value if value is not None else other.get(f) for f, value in zip(fields, dated[r["id"]]))
        got = found[r["id"]]
        assert tuple(got[f] for f in fields) == want
        assert got["changed"] == (want != tuple(r[f] for f in fields))
        assert all(got[c] == r[c] for c in ("job_link", "seq", "as_of"))
    again = repair_postings(spark.read.schema(STORED_POSTING).parquet(target))
    assert again.count() == len(stored) and again.where("changed").isEmpty()


def test_warehouse_keys_stay_over_loads(spark, root, tmp_path):
    folder, stored = str(tmp_path / "warehouse"), read_table(spark, root, "job_data")
    rules = read_table(spark, root, "title_rules")
    middle = stored.approxQuantile("seq", [0.5], 0.0)[0]
    warehouse.load_warehouse(stored.where(F.col("seq") <= middle), rules, folder)
    part = {r["id"]: r for r in warehouse.warehouse_postings(spark, folder).collect()}
    whole = {r["id"]: r for r in warehouse.build_posting_warehouse(spark, root, folder).collect()}
    again = {r["id"]: r for r in warehouse.build_posting_warehouse(spark, root, folder).collect()}
    assert whole == again and len(whole) > len(part) > 0
    assert all(whole[i] == r for i, r in part.items())
    expected = {r["id"]: r for r in analysis(stored.collect())}
    assert set(whole) == set(expected)
    for i, r in whole.items():
        e = expected[i]
        assert (r["company_name"], r["job_title"], r["address"]) == (e["company_name"], e["job_title"], e["address"])
        assert r["category"] == category(e["job_title"]) and r["posted_date"] == a_date(e["posted_time"])
        assert (r["date_key"] is None) == (r["posted_date"] is None)
    for key, member in (("company_key", "company_name"), ("title_key", "job_title"), ("address_key", "address"), ("date_key", "posted_date")):
        pairs = {(r[key], r[member]) for r in whole.values()}
        assert len(pairs) == len({k for k, _ in pairs}) == len({m for _, m in pairs})
        size = spark.read.parquet(f"{folder}/{dict(company_key='companies', title_key='titles', address_key='addresses', date_key='dates')[key]}").count()
        assert size == len({k for k, _ in pairs if k is not None})
