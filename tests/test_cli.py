"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

from hirescope.__main__ import main
from hirescope.plans import analysis as A


def test_writes_a_result(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_companies", sf001, "--output", out]) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in A.top_companies(spark, sf001).collect())


def test_suggested_conf_scales_with_input():
    from hirescope.session import suggested_conf

    small = suggested_conf(10 << 30)
    big = suggested_conf(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == 819_200
    assert big["spark.sql.adaptive.enabled"] == "true"


def test_job_parameters(spark, sf001, tmp_path):
    from hirescope.__main__ import job_params

    assert job_params(A.top_companies, ["k=5"]) == {"k": 5}
    assert job_params(A.postings_by_category, ["rule_set=word"]) == {"rule_set": "word"}
    out = str(tmp_path / "top5")
    assert main(["top_companies", sf001, "--output", out, "--param", "k=5"]) == 0
    assert spark.read.parquet(out).count() == 5
