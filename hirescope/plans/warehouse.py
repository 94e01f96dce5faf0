"""The posting warehouse: a fact table and its dimensions.

The warehouse is a folder with the tables ``companies``, ``titles``, ``addresses``,
``dates`` and ``facts``. Every load appends the members and facts that are new. A
member keeps its key for good, so facts of earlier loads stay right, and a load
that failed half-way can simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.classify import classify_title, load_rule_set
from ..functions.dates import posted_date
from ..operators.cleaning import analysis_rows
from ..operators.numbering import add_members
from ..sources.sinks import append_rows
from ..sources.tables import read_table, table_exists
from ..sources.workspace import materialize, new_run_dir

#: What makes two facts the same posting.
_SAME = ("company_key", "title_key", "job_link", "posted_time")


def load_warehouse(stored: DataFrame, rules: DataFrame, folder: str) -> None:
    """Add the cleaned rows of ``stored`` to the warehouse at ``folder``.

    Titles are labelled by the rule set ``substring`` of ``rules`` when they are first
    seen. Dates are numbered as ``yyyymmdd``; a posting without a valid date has none.
    A posting that an earlier load brought keeps its fact.
    """
    spark = stored.sparkSession
    rows = materialize(
        analysis_rows(stored).withColumn("posted_date", posted_date("posted_time")),
        f"{new_run_dir(spark, 'warehouse-load')}/rows",
    )
    category = classify_title("job_title", load_rule_set(rules, "substring"))
    titles = rows.select("job_title").distinct().withColumn("category", category)
    companies = add_members(rows.select("company_name").distinct(), f"{folder}/companies", "company_key", "company_name")
    titles = add_members(titles, f"{folder}/titles", "title_key", "job_title")
    addresses = add_members(rows.select("address").distinct(), f"{folder}/addresses", "address_key", "address")
    date_key = F.date_format("posted_date", "yyyyMMdd").cast("bigint")
    dates = rows.select("posted_date").where("posted_date IS NOT NULL").distinct().select(
        date_key.alias("date_key"),
        "posted_date",
        F.year("posted_date").alias("year"),
        F.month("posted_date").alias("month"),
        F.dayofmonth("posted_date").alias("day"),
        (F.weekday("posted_date") + 1).alias("weekday"),
    )
    if table_exists(spark, f"{folder}/dates"):
        dates = dates.join(spark.read.parquet(f"{folder}/dates").select("date_key"), "date_key", "left_anti")
    append_rows(dates, f"{folder}/dates")
    facts = (
        rows.join(companies, "company_name")
        .join(titles, "job_title")
        .join(addresses, "address")
        .select("id", "company_key", "title_key", "address_key", date_key.alias("date_key"), "job_link", "posted_time")
    )
    if table_exists(spark, f"{folder}/facts"):
        facts = facts.join(spark.read.parquet(f"{folder}/facts").select(*_SAME), list(_SAME), "left_anti")
    append_rows(facts, f"{folder}/facts")


def warehouse_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact of the warehouse with its dimensions' values."""
    table = lambda name: spark.read.parquet(f"{folder}/{name}")
    return (
        table("facts")
        .join(table("companies"), "company_key")
        .join(table("titles"), "title_key")
        .join(table("addresses"), "address_key")
        .join(table("dates"), "date_key", "left")
        .select(
            "id", "company_key", "company_name", "title_key", "job_title", "category", "address_key", "address",
            "date_key", "posted_date",
        )
    )


def build_posting_warehouse(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load the cleaned postings into the warehouse at ``folder`` and return its
    facts joined with their dimensions."""
    folder = folder or new_run_dir(spark, "warehouse")
    load_warehouse(read_table(spark, root, "job_data"), read_table(spark, root, "title_rules"), folder)
    return warehouse_postings(spark, folder)
