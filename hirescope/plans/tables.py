"""Maintenance of the stored posting table: creation, keyed merges.

On a cluster the table lives in the catalog or at a shared path; these jobs
take its name or location as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import content_id
from ..operators.cleaning import repair_postings
from ..operators.history import posting_versions
from ..schemas import POSTING_FIELDS, STORED_POSTING
from ..sources.postings import current_postings, load_postings
from ..sources.sinks import merge_by_key
from ..sources.tables import check_schema, ensure_table, name_for, read_table, table_path
from ..sources.workspace import materialize, new_run_dir


def ensure_posting_table(
    spark: SparkSession, root: str, name: str | None = None, location: str | None = None
) -> DataFrame:
    """Create the stored posting table (and its namespace) if absent.

    By default the table is the ``job_data`` table of ``root``, registered
    under a namespace named after that folder; an existing table keeps its
    rows and schema, and calling twice equals calling once. Returns the
    table's content, checked against the declared schema.
    """
    location = location or table_path(root, "job_data")
    name = name or name_for(location, "job_data")
    table = ensure_table(spark, name, STORED_POSTING, location)
    check_schema(table.schema, STORED_POSTING, name)
    return table.select(*[f.name for f in STORED_POSTING.fields])


def repair_stored_postings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Repair the stored postings, so that cleaning drops fewer of them, and write them to
    ``target`` as a table like the stored one. Returns the rows with ``changed``."""
    run = new_run_dir(spark, "repaired")
    repaired = materialize(repair_postings(read_table(spark, root, "job_data")), f"{run}/checked")
    repaired.select(*STORED_POSTING.names).write.mode("errorifexists").parquet(target or f"{run}/job_data.parquet")
    return repaired


def posting_history(
    spark: SparkSession, root: str, table: str | None = None, target: str | None = None
) -> DataFrame:
    """What each posting showed, from when to when.

    The stored postings are loaded into the posting table at ``table``, which may hold
    earlier loads, and the history of all its sightings is written to ``target``. So
    loading later sightings afterwards gives the same history as one load."""
    run = new_run_dir(spark, "posting-history")
    table = table or f"{run}/postings"
    load_postings(read_table(spark, root, "job_data"), table)
    return materialize(posting_versions(current_postings(spark, table)), target or f"{run}/history")


def _merged(
    spark: SparkSession, updates: DataFrame, keys: list[str], label: str, target: str | None, previous: str | None,
    counts: tuple[str, ...] = (),
) -> DataFrame:
    current = spark.read.parquet(previous) if previous else None
    return materialize(merge_by_key(current, updates, keys, "seq", counts), target or f"{new_run_dir(spark, label)}/table")


def upsert_by_content_id(
    spark: SparkSession, root: str, target: str | None = None, previous: str | None = None
) -> DataFrame:
    """Merge the stored rows into a table keyed by content id.

    Rows are applied in seq order, so per five-field tuple the highest seq wins.
    The merged table is written to ``target``; ``previous`` is the table that an
    earlier merge wrote. Applying the same rows again gives the same table.
    """
    stored = read_table(spark, root, "job_data")
    updates = stored.select(content_id().alias("content_id"), *POSTING_FIELDS, "seq", "as_of")
    merged = _merged(spark, updates, ["content_id"], "by-content-id", target, previous)
    return merged.select(*POSTING_FIELDS, "seq", "as_of")


def latest_posting_by_link(
    spark: SparkSession, root: str, target: str | None = None, previous: str | None = None
) -> DataFrame:
    """Merge the stored rows into a table keyed by link, the latest sighting
    winning, with the number of rows seen per link. Rows without a link are
    left out; ``target`` and ``previous`` as in :func:`upsert_by_content_id`."""
    stored = read_table(spark, root, "job_data").where(F.col("job_link").isNotNull())
    updates = stored.withColumn("sightings", F.lit(1).cast("bigint"))
    merged = _merged(spark, updates, ["job_link"], "latest-by-link", target, previous, ("sightings",))
    return merged.select(
        "job_link", "id", "job_title", "company_name", "address", "posted_time", "seq", "as_of", "sightings"
    )


LATEST_POSTING_BY_LINK_SQL = """
SELECT job_link, id, job_title, company_name, address, posted_time, seq, as_of, sightings FROM (
  SELECT *, row_number() OVER (PARTITION BY job_link ORDER BY seq DESC) AS rn,
         count(*) OVER (PARTITION BY job_link) AS sightings
  FROM job_data WHERE job_link IS NOT NULL)
WHERE rn = 1
"""

UPSERT_BY_CONTENT_ID_SQL = """
SELECT job_title, company_name, address, posted_time, job_link, seq, as_of FROM (
  SELECT *, row_number() OVER (
    PARTITION BY job_title, company_name, address, posted_time, job_link ORDER BY seq DESC) AS rn
  FROM job_data)
WHERE rn = 1
"""
