"""Message jobs: reference SQL where it states the result, otherwise plain
Python over the same rows as a brute-force check."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import duckdb
import pytest

from hirescope.plans import messages as M
from hirescope.sources.tables import table_path

from .conftest import assert_same, duck
from .helpers import FIELDS, decode, resolve_phrase, text


@pytest.mark.parametrize(
    "job,sql",
    [
        (M.redelivered_messages, M.REDELIVERED_MESSAGES_SQL),
        (M.message_lateness_report, M.MESSAGE_LATENESS_REPORT_SQL),
        (M.partition_offset_check, M.PARTITION_OFFSET_CHECK_SQL),
        (M.decode_messages, M.DECODE_MESSAGES_SQL),
        (M.quarantine_bad_messages, M.QUARANTINE_BAD_MESSAGES_SQL),
        (M.resolve_posted_dates, M.RESOLVE_POSTED_DATES_SQL),
    ],
    ids=["redelivered", "lateness", "offsets", "decode", "quarantine", "resolve"],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_message_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_lateness_blocks_do_not_change_the_answer(spark, sf001):
    whole = sorted(M.message_lateness_report(spark, sf001).collect())
    tiny_blocks = sorted(M.message_lateness_report(spark, sf001, block=7).collect())
    assert whole == tiny_blocks


def _envelopes(root):
    path = table_path(root, "job_messages")
    return duckdb.sql(f"SELECT partition, \"offset\", value, timestamp FROM read_parquet('{path}')").fetchall()


def _reason(value):
    if value is None:
        return "null"
    if len(value) == 0:
        return "empty"
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "malformed"
    return None if isinstance(obj, dict) else "not_object"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_matches_python_json(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r["partition"], r["offset"]): tuple(r[f] for f in FIELDS) for r in M.decode_messages(spark, root).collect()}
    want = {}
    for part, off, value, _ in _envelopes(root):
        obj = decode(value)
        want[(part, off)] = tuple(text(obj.get(f)) if obj else None for f in FIELDS)
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quarantine_matches_python_json(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r["partition"], r["offset"]): r["reason"] for r in M.quarantine_bad_messages(spark, root).collect()}
    want = {}
    for part, off, value, _ in _envelopes(root):
        reason = _reason(value)
        if reason:
            want[(part, off)] = reason
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_resolve_posted_dates_matches_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {(r["partition"], r["offset"]): (r["as_of"], r["posted_date"]) for r in M.resolve_posted_dates(spark, root).collect()}
    for part, off, value, ts in _envelopes(root):
        obj = decode(value)
        phrase = text(obj.get("posted_time")) if obj else None
        day = ts.astimezone(timezone.utc).date()
        midnight = datetime(day.year, day.month, day.day)
        resolved = resolve_phrase(phrase, midnight)
        assert got[(part, off)] == (day, resolved.date() if resolved else None), (phrase, day)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_resolve_phrases_with_hours_matches_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = M.resolve_phrases_with_hours(spark, root).collect()
    got = {(r["partition"], r["offset"]): (r["posted_at"], r["posted_date"]) for r in rows}
    units = ("minute", "hour", "day", "week", "month", "year")
    for part, off, value, ts in _envelopes(root):
        obj = decode(value)
        phrase = text(obj.get("posted_time")) if obj else None
        when = ts.astimezone(timezone.utc).replace(tzinfo=None)
        resolved = resolve_phrase(phrase, when, units)
        want = (resolved, resolved.date() if resolved else None)
        assert got[(part, off)] == want, (phrase, when)


def test_offset_check_strict_mode_fails_on_gaps(spark, tmp_path):
    # Made-up messages with a gap at offset 2 of partition 0.
    rows = [(None, b"{}", "job_data", 0, o, datetime(2025, 1, 1), 0) for o in (0, 1, 3)]
    from hirescope.schemas import MESSAGE_ENVELOPE

    spark.createDataFrame(rows, MESSAGE_ENVELOPE).write.parquet(str(tmp_path / "job_messages.parquet"))
    report = M.partition_offset_check(spark, str(tmp_path)).collect()
    assert report[0]["gaps"] == 1 and report[0]["repeated"] == 0
    with pytest.raises(Exception, match="offset check failed"):
        M.partition_offset_check(spark, str(tmp_path), strict=True).collect()


def test_publish_round_trip_keeps_nulls_and_unicode(spark, odd):
    from hirescope.plans.analysis import stored_postings

    published = M.publish_postings_as_messages(spark, odd)
    by_seq = {r["seq"]: r for r in published.collect()}
    stored = stored_postings(spark, odd).collect()
    assert len(by_seq) == len(stored)
    for row in stored:
        msg = by_seq[row["seq"]]
        assert msg["key"] is None and msg["topic"] == "job_data"
        obj = json.loads(bytes(msg["value"]).decode("utf-8"))
        assert set(obj) == set(FIELDS)
        assert tuple(obj[f] for f in FIELDS) == tuple(row[f] for f in FIELDS)


def test_append_postings_adds_every_message(spark, odd, tmp_path):
    from hirescope.plans.analysis import stored_postings

    target = str(tmp_path / "stored")
    stored_postings(spark, odd).write.parquet(target)
    before = spark.read.parquet(target).collect()
    records = M.message_records(M.messages(spark, odd))
    after = M.append_postings(spark, records, target)
    rows = after.collect()
    n_messages = M.messages(spark, odd).count()
    assert len(rows) == len(before) + n_messages
    ids = [r["id"] for r in rows]
    assert len(set(ids)) == len(ids)
    top = max(r["seq"] for r in before)
    new = [r for r in rows if r["seq"] > top]
    assert len(new) == n_messages
    # seq increases in arrival order
    env = {(r["partition"], r["offset"]): r for r in records.collect()}
    order = sorted(env.values(), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    assert [r["job_link"] for r in sorted(new, key=lambda r: r["seq"])] == [r["job_link"] for r in order]
