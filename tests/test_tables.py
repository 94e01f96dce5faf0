"""Table maintenance: creation, keyed merges and schema checks."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest

from hirescope.plans import tables as TB
from hirescope.schemas import STORED_POSTING
from hirescope.sources.sinks import merge_by_key
from hirescope.sources.tables import SchemaMismatch, read_table


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_ensure_table_adopts_existing_rows_and_is_idempotent(spark, sf0001):
    first = _sorted(TB.ensure_posting_table(spark, sf0001).collect())
    second = _sorted(TB.ensure_posting_table(spark, sf0001).collect())
    stored = _sorted(read_table(spark, sf0001, "job_data").collect())
    assert first == second == stored


def test_ensure_table_creates_an_empty_table(spark, tmp_path):
    df = TB.ensure_posting_table(spark, str(tmp_path), name="fresh_space.job_data", location=str(tmp_path / "t"))
    assert df.count() == 0 and df.schema == STORED_POSTING


def test_scan_rejects_wrong_schema(spark, tmp_path):
    # Made-up table whose seq column is text.
    spark.createDataFrame([("1", "x")], "id string, seq string").write.parquet(str(tmp_path / "job_data.parquet"))
    with pytest.raises(SchemaMismatch, match="seq"):
        read_table(spark, str(tmp_path), "job_data")


def test_upsert_by_content_id_is_idempotent(spark, odd, tmp_path):
    target = str(tmp_path / "t")
    once = _sorted(TB.upsert_by_content_id(spark, odd, target).collect())
    twice = _sorted(TB.upsert_by_content_id(spark, odd, previous=target).collect())
    assert once == twice
    stored = read_table(spark, odd, "job_data").collect()
    best = {}
    for r in stored:
        k = tuple(r[f] for f in ("job_title", "company_name", "address", "posted_time", "job_link"))
        if k not in best or r["seq"] > best[k][0]:
            best[k] = (r["seq"], r["as_of"])
    assert once == _sorted(k + v for k, v in best.items())


def test_latest_by_link(spark, odd):
    got = {r["job_link"]: (r["seq"], r["sightings"]) for r in TB.latest_posting_by_link(spark, odd).collect()}
    want = defaultdict(lambda: [0, 0])
    for r in read_table(spark, odd, "job_data").collect():
        if r["job_link"] is not None:
            want[r["job_link"]][0] = max(want[r["job_link"]][0], r["seq"])
            want[r["job_link"]][1] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_merge_applies_updates_in_order(spark):
    # Made-up rows: key "a" is updated by a later seq, key "b" is new.
    rows = [("a", 1, "old", date(2025, 1, 1)), ("a", 5, "new", date(2025, 1, 2)), ("b", 2, "b", date(2025, 1, 1))]
    first = spark.createDataFrame(rows[:1], "k string, seq long, v string, d date")
    later = spark.createDataFrame(rows[1:], "k string, seq long, v string, d date")
    merged = merge_by_key(merge_by_key(None, first, ["k"], "seq"), later, ["k"], "seq")
    out = {r["k"]: r["v"] for r in merged.collect()}
    assert out == {"a": "new", "b": "b"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merges_match_sql(spark, request, folder):
    from .conftest import assert_same, duck

    root = request.getfixturevalue(folder)
    assert_same(TB.latest_posting_by_link(spark, root), duck(root), TB.LATEST_POSTING_BY_LINK_SQL)
    assert_same(TB.upsert_by_content_id(spark, root), duck(root), TB.UPSERT_BY_CONTENT_ID_SQL)


def test_scan_a_catalog_table(spark, sf0001, tmp_path):
    from hirescope.sources.tables import ensure_table, scan_table

    ensure_table(spark, "scan_space.stored", STORED_POSTING, location=str(tmp_path / "stored"))
    read_table(spark, sf0001, "job_data").write.mode("append").saveAsTable("scan_space.stored")
    scanned = scan_table(spark, "scan_space.stored", STORED_POSTING, fmt="table")
    assert scanned.columns == [f.name for f in STORED_POSTING.fields]
    assert scanned.count() == read_table(spark, sf0001, "job_data").count()


def test_work_area_falls_back_to_the_warehouse(spark):
    from hirescope.sources.workspace import new_run_dir, work_root

    class _Conf:
        def __init__(self, values):
            self.values = values

        def get(self, key, default=None):
            return self.values.get(key, default)

    class _Context:
        def __init__(self, checkpoint):
            self.checkpoint = checkpoint

        def getCheckpointDir(self):
            return self.checkpoint

    class _Session:
        def __init__(self, values, checkpoint=None):
            self.conf = _Conf(values)
            self.sparkContext = _Context(checkpoint)

    assert work_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert work_root(_Session({"spark.checkpoint.dir": "s3://shared/ck/"})) == "s3://shared/ck"
    assert work_root(_Session({"spark.sql.warehouse.dir": "hdfs:///wh"}, checkpoint="hdfs:///ck/abc")) == "hdfs:///ck/abc"
    assert work_root(_Session({"spark.sql.warehouse.dir": "hdfs:///wh/"})) == "hdfs:///wh"
    first, second = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert first != second and first.startswith(work_root(spark) + "/hirescope/x-")
