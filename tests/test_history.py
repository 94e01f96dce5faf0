"""Posting versions against a plain walk over each posting's sightings."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from hirescope.operators.history import TRACKED, posting_versions
from hirescope.plans import tables
from hirescope.schemas import STORED_POSTING
from hirescope.sources.postings import load_postings
from hirescope.sources.tables import read_table

from .helpers import base_link


def walk(rows):
    """``(link, version) -> (state, valid_from, valid_to, sightings)``."""
    seen = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["as_of"], r["seq"], r["id"])):
        if r["job_link"] is not None:
            seen[base_link(r["job_link"])].append((r["as_of"], [r[f] for f in TRACKED]))
    found = {}
    for link, sightings in seen.items():
        for k in range(len(TRACKED)):
            values = [state[k] for _, state in sightings]
            for i, (_, state) in enumerate(sightings):
                near = [v for v in values[i::-1] if v is not None] + [v for v in values[i:] if v is not None]
                state[k] = near[0] if near else None
        versions = []
        for day, state in sightings:
            if not versions or versions[-1][0] != tuple(state):
                versions.append([tuple(state), day, 0])
            versions[-1][2] += 1
        ends = [v[1] for v in versions[1:]] + [None]
        found |= {(link, i + 1): (s, day, end, n) for i, ((s, day, n), end) in enumerate(zip(versions, ends))}
    return found


def versions(df):
    rows = df.collect()
    found = {(r["base_link"], r["version"]): (tuple(r[f] for f in TRACKED), r["valid_from"], r["valid_to"], r["sightings"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("block", [1 << 16, 5])
def test_versions_of_often_seen_postings(spark, block):
    # Made-up sightings of three postings that change back and forth, with failed readings.
    draw = random.Random(7)
    some = lambda *values: draw.choice([None, *values])
    rows = [
        (str(i), some("cook", "chef", "chef"), some("A"), some("x", "x", "x", "y"), None, f"l{draw.randrange(3)}?{i}", i // 2,
         date(2025, 1, 1) + timedelta(days=draw.randrange(6)))
        for i in range(300)
    ]
    stored = spark.createDataFrame([*rows, ("z", "t", "c", "a", None, None, 1, date(2025, 1, 1))], STORED_POSTING)
    assert versions(posting_versions(stored, block)) == walk(stored.collect())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_history_is_the_same_in_two_loads(spark, request, folder, tmp_path):
    root, table = request.getfixturevalue(folder), str(tmp_path / "postings")
    stored = read_table(spark, root, "job_data")
    load_postings(stored.where(F.col("seq") % 3 == 0), table)
    expected = walk(stored.collect())
    assert versions(tables.posting_history(spark, root, table)) == expected
    assert versions(tables.posting_history(spark, root)) == expected
