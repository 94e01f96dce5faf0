"""Versions of postings over time.

A posting's sightings are put in order of ``(as_of, seq, id)``. One posting can hold
much of the table, so no window spans all its sightings: they are cut into blocks of
``BLOCK`` arrival numbers of a day. Windows run inside blocks, and over one summary
row for each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions.links import base_link
from ..sources.workspace import materialize, new_run_dir

#: Fields whose changes make a new version.
TRACKED = ("job_title", "company_name", "address")
BLOCK = 1 << 16

_KEY = ("base_link", "as_of", "part")
_START, _END = Window.unboundedPreceding, Window.unboundedFollowing


def _in_block() -> WindowSpec:
    return Window.partitionBy(*_KEY).orderBy("seq", "id")


def _over_blocks() -> WindowSpec:
    return Window.partitionBy("base_link").orderBy("as_of", "part")


def _without_gaps(sightings: DataFrame) -> DataFrame:
    """``sightings`` with NULL fields taken from the nearest earlier sighting of the
    posting that has one, else from the nearest later one."""
    order = F.struct("seq", "id")
    known = lambda f: F.when(F.col(f).isNotNull(), order)
    blocks = sightings.groupBy(*_KEY).agg(
        *[F.max_by(f, known(f)).alias(f"last_{f}") for f in TRACKED], *[F.min_by(f, known(f)).alias(f"first_{f}") for f in TRACKED]
    )
    around = blocks.select(
        *_KEY,
        *[F.last(f"last_{f}", True).over(_over_blocks().rowsBetween(_START, -1)).alias(f"before_{f}") for f in TRACKED],
        *[F.first(f"first_{f}", True).over(_over_blocks().rowsBetween(1, _END)).alias(f"after_{f}") for f in TRACKED],
    )

    def filled(f: str) -> Column:
        earlier = F.last(f, True).over(_in_block().rowsBetween(_START, 0))
        later = F.first(f, True).over(_in_block().rowsBetween(0, _END))
        return F.coalesce(earlier, f"before_{f}", later, f"after_{f}").alias(f)

    return sightings.join(around, list(_KEY)).select(*_KEY, "seq", "id", F.struct(*[filled(f) for f in TRACKED]).alias("state"))


def posting_versions(stored: DataFrame, block: int = BLOCK) -> DataFrame:
    """``base_link, version, job_title, company_name, address, valid_from, valid_to,
    sightings``: one row for each longest run of equal sightings of a posting.

    A posting is all rows with the same link without query string; rows without a link
    are left out. A missing field is a failed reading, not a change. A state that
    returns later is a new version. ``valid_to`` is NULL for the last version.
    """
    work = new_run_dir(stored.sparkSession, "posting-versions")
    linked = stored.where("job_link IS NOT NULL").select(
        base_link("job_link").alias("base_link"), "as_of", F.floor(F.col("seq") / block).alias("part"), "seq", "id", *TRACKED
    )
    before = F.lag("state").over(_in_block())
    changed = (before.isNotNull() & ~F.col("state").eqNullSafe(before)).cast("int")
    states = materialize(_without_gaps(linked).withColumn("changed", changed), f"{work}/states")
    order = F.struct("seq", "id")
    blocks = states.groupBy(*_KEY).agg(
        F.min_by("state", order).alias("first"), F.max_by("state", order).alias("last"), F.sum("changed").alias("inside")
    )
    # A block begins a version unless it goes on as the block before it ended.
    begins = blocks.withColumn("begins", (~F.col("first").eqNullSafe(F.lag("last").over(_over_blocks()))).cast("int"))
    earlier = F.coalesce(F.sum(F.col("begins") + F.col("inside")).over(_over_blocks().rowsBetween(_START, -1)), F.lit(0))
    numbers = begins.select(*_KEY, (earlier + F.col("begins")).alias("number"))
    version = F.col("number") + F.sum("changed").over(_in_block().rowsBetween(_START, 0))
    numbered = states.join(numbers, list(_KEY)).withColumn("version", version.cast("int"))
    versions = materialize(
        numbered.groupBy("base_link", "version").agg(
            F.min("state").alias("state"), F.min("as_of").alias("valid_from"), F.count(F.lit(1)).alias("sightings")
        ),
        f"{work}/versions",
    )
    following = versions.select("base_link", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["base_link", "version"], "left").select(
        "base_link", "version", *[f"state.{f}" for f in TRACKED], "valid_from", "valid_to", "sightings"
    )
