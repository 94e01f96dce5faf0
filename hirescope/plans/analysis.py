"""Batch jobs over the stored posting table (``job_data``).

Each job takes a session and the folder holding the tables, reads only the
columns it needs (Catalyst prunes the Parquet scan) and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.classify import classify_title, classify_with_rule_table
from ..functions.dates import age_days, posted_date
from ..functions.ids import content_id, text_digest
from ..functions.links import base_link, posting_key
from ..functions.text import trim_blanks
from ..operators import cleaning, reports
from ..schemas import DEDUP_KEYS, POSTING_FIELDS, STORED_POSTING
from ..sources.tables import read_table
from ..sources.workspace import materialize, new_run_dir
from .sql import ANALYSIS_ROWS_SQL, BASE_LINK_SQL, CATEGORY_SQL, POSTED_DATE_SQL


def stored_postings(spark: SparkSession, root: str) -> DataFrame:
    """The stored posting table of ``root``, checked against its schema."""
    return read_table(spark, root, "job_data")


def _keys(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.analysis_keys(stored_postings(spark, root))


# ---------------------------------------------------------------- audits


def scan_stored_postings(spark: SparkSession, root: str) -> DataFrame:
    """All stored rows, unchanged, after checking the declared schema."""
    return stored_postings(spark, root)


SCAN_STORED_POSTINGS_SQL = "SELECT * FROM job_data"


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every stored column, in one row."""
    return cleaning.null_counts(stored_postings(spark, root))


NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count_if({f.name} IS NULL) AS {f.name}" for f in STORED_POSTING.fields
) + " FROM job_data"


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (company, link, title, posted text) combinations before cleaning."""
    return cleaning.duplicate_groups(stored_postings(spark, root))


DUPLICATE_GROUPS_SQL = """
SELECT company_name, job_link, job_title, posted_time, count(*) AS count
FROM job_data GROUP BY ALL HAVING count(*) > 1
"""


def audit_stored_postings(spark: SparkSession, root: str) -> DataFrame:
    """NULL count per column and the repeated key groups, as one audit table."""
    stored = stored_postings(spark, root)
    counts = cleaning.null_counts(stored)
    nulls = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("rows")) for c in stored.columns])
        ).alias("n")
    ).select(
        F.lit("nulls").alias("check"),
        F.col("n.name").alias("name"),
        *[F.lit(None).cast("string").alias(k) for k in DEDUP_KEYS],
        F.col("n.rows").cast("bigint").alias("rows"),
    )
    dups = cleaning.duplicate_groups(stored).select(
        F.lit("duplicates").alias("check"),
        F.lit(None).cast("string").alias("name"),
        *DEDUP_KEYS,
        F.col("count").alias("rows"),
    )
    return nulls.unionByName(dups)


AUDIT_STORED_POSTINGS_SQL = (
    " UNION ALL ".join(
        f"SELECT 'nulls' AS \"check\", '{f.name}' AS name, NULL::VARCHAR AS company_name, "
        f"NULL::VARCHAR AS job_link, NULL::VARCHAR AS job_title, NULL::VARCHAR AS posted_time, "
        f"count_if({f.name} IS NULL) AS rows FROM job_data"
        for f in STORED_POSTING.fields
    )
    + """ UNION ALL SELECT 'duplicates', NULL, company_name, job_link, job_title, posted_time, count(*)
FROM job_data GROUP BY company_name, job_link, job_title, posted_time HAVING count(*) > 1"""
)


def validate_stored_postings(
    spark: SparkSession, root: str, quarantine: str | None = None, passed: str | None = None
) -> DataFrame:
    """Rows breaking at least one rule, with the sorted names of the rules.

    The failing rows (whole row plus reasons) are written to the side table
    ``quarantine`` (a fresh work-area folder by default) and read back from
    there. With ``passed`` the rows breaking no rule are written there
    unchanged for analysis; :func:`hirescope.operators.cleaning.validate_postings`
    returns both sides lazily for callers that chain further steps.
    """
    passing, failing = cleaning.validate_postings(stored_postings(spark, root))
    quarantine = quarantine or f"{new_run_dir(spark, 'validation')}/quarantine"
    failing.write.mode("errorifexists").parquet(quarantine)
    if passed is not None:
        passing.write.mode("errorifexists").parquet(passed)
    return spark.read.parquet(quarantine).select("id", "reasons")


def drop_incomplete_postings(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows with no NULL in any column; empty strings stay."""
    return cleaning.drop_incomplete(stored_postings(spark, root))


DROP_INCOMPLETE_POSTINGS_SQL = "SELECT * FROM job_data WHERE " + " AND ".join(
    f"{f.name} IS NOT NULL" for f in STORED_POSTING.fields
)


def deduplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    """One stored row per (company, link, title, posted text), the lowest seq."""
    return cleaning.deduplicate(stored_postings(spark, root))


DEDUPLICATE_POSTINGS_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
  PARTITION BY company_name, job_link, job_title, posted_time ORDER BY seq) AS rn FROM job_data)
WHERE rn = 1
"""


def deduplicate_by_base_link(spark: SparkSession, root: str) -> DataFrame:
    """One row per posting recognised by its base link (content when the link
    is missing): the earliest row, with the number of sightings."""
    stored = stored_postings(spark, root)
    rest = [c for c in stored.columns if c != "seq"]
    grouped = stored.groupBy(posting_key().alias("_key")).agg(
        F.min(F.struct("seq", *rest)).alias("_first"), F.count(F.lit(1)).alias("sightings")
    )
    return grouped.select(*[F.col("_first").getField(c).alias(c) for c in stored.columns], "sightings")


DEDUPLICATE_BY_BASE_LINK_SQL = f"""
SELECT * EXCLUDE (rn, k) FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY seq) AS rn,
         count(*) OVER (PARTITION BY k) AS sightings
  FROM (SELECT *, CASE WHEN job_link IS NOT NULL THEN [{BASE_LINK_SQL}]
                       ELSE ['~', job_title, company_name, address, posted_time] END AS k
        FROM job_data))
WHERE rn = 1
"""


def assign_content_id(spark: SparkSession, root: str) -> DataFrame:
    """A content-derived UUID-shaped id for every stored row, keyed by seq."""
    return stored_postings(spark, root).select("seq", content_id().alias("content_id"))


ASSIGN_CONTENT_ID_SQL = """
SELECT seq, concat_ws('-', d[1:8], d[9:12], d[13:16], d[17:20], d[21:32]) AS content_id
FROM (SELECT seq, sha256(concat_ws('|', """ + ", ".join(
    f"coalesce(CAST(length({f}) AS VARCHAR) || ':' || {f}, '~')" for f in POSTING_FIELDS
) + """)) AS d FROM job_data)
"""


# ---------------------------------------------------------------- cleaning


def posted_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, month and day of every stored posting date; NULL for other text."""
    parts = cleaning.with_date_parts(stored_postings(spark, root))
    return parts.select("id", "posted_time", "posted_year", "posted_month", "posted_day")


POSTED_DATE_PARTS_SQL = f"""
SELECT id, posted_time, CAST(year(d) AS INT) AS posted_year, CAST(month(d) AS INT) AS posted_month,
       CAST(day(d) AS INT) AS posted_day
FROM (SELECT *, {POSTED_DATE_SQL} AS d FROM job_data)
"""


def prepare_analysis_postings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the analysis table to ``target`` (a fresh work-area folder by
    default) and return it as read back."""
    prepared = cleaning.prepare_postings(stored_postings(spark, root))
    target = target or f"{new_run_dir(spark, 'analysis-table')}/postings"
    prepared.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


PREPARE_ANALYSIS_POSTINGS_SQL = f"""
SELECT id, company_name, job_title, CAST(year(d) AS INT) AS posted_year,
       CAST(month(d) AS INT) AS posted_month, CAST(day(d) AS INT) AS posted_day
FROM (SELECT *, {POSTED_DATE_SQL} AS d FROM ({ANALYSIS_ROWS_SQL}))
"""


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the analysis table."""
    return cleaning.table_shape(_keys(spark, root))


TABLE_SHAPE_SQL = f"SELECT count(*) AS rows, 6 AS columns FROM ({ANALYSIS_ROWS_SQL})"


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, stddev, min and max of company and title, as text."""
    return reports.describe_strings(_keys(spark, root), ["company_name", "job_title"])


# ---------------------------------------------------------------- reports


def count_distinct_companies(spark: SparkSession, root: str) -> DataFrame:
    """How many exact company names recruit in the analysis rows."""
    return reports.count_distinct(_keys(spark, root), "company_name", "companies")


COUNT_DISTINCT_COMPANIES_SQL = f"SELECT count(DISTINCT company_name) AS companies FROM ({ANALYSIS_ROWS_SQL})"


def postings_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Analysis rows per exact company name."""
    return reports.postings_by(_keys(spark, root), "company_name")


POSTINGS_BY_COMPANY_SQL = f"SELECT company_name, count(*) AS postings FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ALL"


def postings_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Analysis rows per exact job title."""
    return reports.postings_by(_keys(spark, root), "job_title")


POSTINGS_BY_TITLE_SQL = f"SELECT job_title, count(*) AS postings FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ALL"


def _dated(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.with_date_parts(_keys(spark, root))


def postings_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Analysis rows per month of year, years pooled, ascending."""
    return reports.postings_by(_dated(spark, root), "posted_month").orderBy("posted_month")


POSTINGS_BY_MONTH_SQL = f"""
SELECT CAST(month({POSTED_DATE_SQL}) AS INT) AS posted_month, count(*) AS postings
FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ALL
"""


def postings_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Analysis rows per day of month, months pooled, ascending."""
    return reports.postings_by(_dated(spark, root), "posted_day").orderBy("posted_day")


POSTINGS_BY_DAY_SQL = f"""
SELECT CAST(day({POSTED_DATE_SQL}) AS INT) AS posted_day, count(*) AS postings
FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ALL
"""


def postings_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Analysis rows per calendar month, years apart."""
    return reports.postings_by(_dated(spark, root), "posted_year", "posted_month")


POSTINGS_BY_YEAR_MONTH_SQL = f"""
SELECT CAST(year({POSTED_DATE_SQL}) AS INT) AS posted_year,
       CAST(month({POSTED_DATE_SQL}) AS INT) AS posted_month, count(*) AS postings
FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ALL
"""


def postings_by_posted_date(spark: SparkSession, root: str) -> DataFrame:
    """Analysis rows per full posting date."""
    return reports.postings_by(_keys(spark, root), posted_date("posted_time").alias("posted_date"))


POSTINGS_BY_POSTED_DATE_SQL = f"""
SELECT {POSTED_DATE_SQL} AS posted_date, count(*) AS postings FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ALL
"""


def postings_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Analysis rows per ISO day of week (1 = Monday) of the posting date."""
    weekday = (F.weekday(posted_date("posted_time")) + 1).cast("int").alias("weekday")
    return reports.postings_by(_keys(spark, root), weekday)


POSTINGS_BY_WEEKDAY_SQL = f"""
SELECT CAST(isodow({POSTED_DATE_SQL}) AS INT) AS weekday, count(*) AS postings
FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ALL
"""


def postings_by_category(spark: SparkSession, root: str, rule_set: str | None = None) -> DataFrame:
    """Analysis rows per job field of the title; with ``rule_set`` the fields
    come from that rule set of the rule table (e.g. ``word``) instead of the
    built-in rules."""
    keys = _keys(spark, root)
    if rule_set is None:
        return reports.postings_by_category(keys)
    label = classify_with_rule_table("job_title", read_table(spark, root, "title_rules"), rule_set)
    per_title = reports.classified_counts(keys, category=label)
    return per_title.groupBy("category").agg(F.sum("postings").cast("bigint").alias("postings"))


POSTINGS_BY_CATEGORY_SQL = f"""
SELECT {CATEGORY_SQL} AS category, count(*) AS postings FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ALL
"""


def category_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Analysis rows per job field and calendar month."""
    per_title = reports.classified_counts(_dated(spark, root), extra=("posted_year", "posted_month"))
    return per_title.groupBy("category", "posted_year", "posted_month").agg(
        F.sum("postings").cast("bigint").alias("postings")
    )


CATEGORY_BY_MONTH_SQL = f"""
SELECT {CATEGORY_SQL} AS category, CAST(year({POSTED_DATE_SQL}) AS INT) AS posted_year,
       CAST(month({POSTED_DATE_SQL}) AS INT) AS posted_month, count(*) AS postings
FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ALL
"""


def top_companies(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` companies with most analysis rows, ties by name."""
    return reports.top_k(reports.postings_by(_keys(spark, root), "company_name"), k)


TOP_COMPANIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY postings DESC, company_name) AS INT) AS rank, company_name, postings
FROM (SELECT company_name, count(*) AS postings FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ALL)
QUALIFY rank <= 20
"""


def top_titles_per_category(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per job field, the ``k`` most frequent exact titles."""
    counts = reports.classified_counts(_keys(spark, root))
    return reports.top_k_per_group(counts, "category", k, name="job_title")


TOP_TITLES_PER_CATEGORY_SQL = f"""
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY postings DESC, job_title) AS INT) AS rank,
       job_title, postings
FROM (SELECT {CATEGORY_SQL} AS category, job_title, count(*) AS postings FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ALL)
QUALIFY rank <= 5
"""


def top_companies_per_category(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per job field, the ``k`` companies with most analysis rows."""
    per_title = reports.classified_counts(_keys(spark, root), extra=("company_name",))
    counts = per_title.groupBy("category", "company_name").agg(F.sum("postings").cast("bigint").alias("postings"))
    return reports.top_k_per_group(counts, "category", k, name="company_name")


TOP_COMPANIES_PER_CATEGORY_SQL = f"""
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY postings DESC, company_name) AS INT) AS rank,
       company_name, postings
FROM (SELECT {CATEGORY_SQL} AS category, company_name, count(*) AS postings FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ALL)
QUALIFY rank <= 3
"""


def top_company_month_matrix(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Month-of-year counts of the ``k`` biggest recruiters, one column per month.

    One aggregation per company yields its twelve month counts and its total;
    the ``k`` largest totals are then taken per task and merged
    (``TakeOrderedAndProject``). No join, one pass over the deduplicated rows.
    """
    dated = _dated(spark, root)
    months = [
        F.count_if(F.col("posted_month") == m).cast("bigint").alias(f"m{m:02d}") for m in range(1, 13)
    ]
    per_company = dated.groupBy("company_name").agg(*months, F.count(F.lit(1)).alias("total"))
    ranked = reports.top_k(per_company, k, by="total", name="company_name")
    return ranked.select("rank", "company_name", *[f"m{m:02d}" for m in range(1, 13)], "total")


TOP_COMPANY_MONTH_MATRIX_SQL = f"""
WITH a AS (SELECT company_name, CAST(month({POSTED_DATE_SQL}) AS INT) AS m FROM ({ANALYSIS_ROWS_SQL})),
top AS (SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, company_name) AS INT) AS rank, company_name
        FROM a GROUP BY company_name QUALIFY rank <= 20)
SELECT rank, top.company_name, """ + ", ".join(
    f"count_if(m = {m}) AS m{m:02d}" for m in range(1, 13)
) + """, count(*) AS total
FROM a JOIN top USING (company_name) GROUP BY rank, top.company_name
"""


def hiring_report(spark: SparkSession, root: str, k: int = 20, work_dir: str | None = None) -> DataFrame:
    """The four hiring questions in one table: ``companies``, ``top_companies``,
    ``category``, ``month`` and ``day`` rows of ``(report, item, rank, postings)``."""
    return hiring_report_of(stored_postings(spark, root), k, work_dir)


def hiring_report_of(stored: DataFrame, k: int = 20, work_dir: str | None = None) -> DataFrame:
    """The hiring report over any table with the stored postings' columns.

    The deduplicated rows are reduced once to counts per (company, title,
    month, day) and written to the work area; the five answers are read from
    that much smaller table, so the posting table is scanned and deduplicated
    once, not once per answer.
    """
    dated = cleaning.with_date_parts(cleaning.analysis_keys(stored))
    summary = reports.postings_by(dated, "company_name", "job_title", "posted_month", "posted_day")
    work_dir = work_dir or new_run_dir(stored.sparkSession, "hiring-report")
    return hiring_answers(materialize(summary, f"{work_dir}/summary"), k)


def hiring_answers(summary: DataFrame, k: int = 20) -> DataFrame:
    """The hiring report from counts per (company, title, month, day)."""
    no_rank = F.lit(None).cast("int").alias("rank")
    companies = reports.count_distinct(summary, "company_name", "postings").select(
        F.lit("companies").alias("report"), F.lit(None).cast("string").alias("item"), no_rank, "postings"
    )

    def total_by(column: str) -> DataFrame:
        return summary.groupBy(column).agg(F.sum("postings").cast("bigint").alias("postings"))

    top = reports.top_k(total_by("company_name"), k).select(
        F.lit("top_companies").alias("report"), F.col("company_name").alias("item"), "rank", "postings"
    )
    per_title = total_by("job_title")
    category = per_title.groupBy(classify_title("job_title").alias("category")).agg(
        F.sum("postings").cast("bigint").alias("postings")
    ).select(F.lit("category").alias("report"), F.col("category").alias("item"), no_rank, "postings")
    month = total_by("posted_month").select(
        F.lit("month").alias("report"), F.col("posted_month").cast("string").alias("item"), no_rank, "postings"
    )
    day = total_by("posted_day").select(
        F.lit("day").alias("report"), F.col("posted_day").cast("string").alias("item"), no_rank, "postings"
    )
    return companies.unionByName(top).unionByName(category).unionByName(month).unionByName(day)


def postings_by_company_title_month_day(spark: SparkSession, root: str) -> DataFrame:
    """Analysis rows per (company, title, month of year, day of month): the
    compact table every hiring answer can be computed from."""
    return reports.postings_by(_dated(spark, root), "company_name", "job_title", "posted_month", "posted_day")


HIRING_REPORT_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL}),
c AS (SELECT company_name, count(*) AS postings FROM a GROUP BY ALL)
SELECT 'companies' AS report, NULL::VARCHAR AS item, NULL::INT AS rank, count(DISTINCT company_name) AS postings FROM a
UNION ALL
SELECT 'top_companies', company_name,
       CAST(row_number() OVER (ORDER BY postings DESC, company_name) AS INT) AS r, postings
FROM c QUALIFY r <= 20
UNION ALL
SELECT 'category', {CATEGORY_SQL}, NULL, count(*) FROM a GROUP BY 2
UNION ALL
SELECT 'month', CAST(month({POSTED_DATE_SQL}) AS VARCHAR), NULL, count(*) FROM a GROUP BY 2
UNION ALL
SELECT 'day', CAST(day({POSTED_DATE_SQL}) AS VARCHAR), NULL, count(*) FROM a GROUP BY 2
"""


def classify_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct stored title with its job field and row count."""
    counts = reports.postings_by(stored_postings(spark, root), "job_title")
    return counts.select("job_title", classify_title("job_title").alias("category"), "postings")


CLASSIFY_TITLES_SQL = f"SELECT job_title, {CATEGORY_SQL} AS category, count(*) AS postings FROM job_data GROUP BY job_title"


def classify_titles_by_rule_table(spark: SparkSession, root: str, rule_set: str = "word") -> DataFrame:
    """Every distinct stored title labelled by a rule set from the rule table."""
    rules = read_table(spark, root, "title_rules")
    counts = reports.postings_by(stored_postings(spark, root), "job_title")
    label = classify_with_rule_table("job_title", rules, rule_set)
    return counts.select("job_title", label.alias("category"), "postings")


def posting_age_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows per posting age at observation, in days (NULL when undated)."""
    age = age_days("posted_time", "as_of").alias("age_days")
    return stored_postings(spark, root).groupBy(age).agg(F.count(F.lit(1)).alias("rows"))


POSTING_AGE_DISTRIBUTION_SQL = f"""
SELECT CAST(as_of - {POSTED_DATE_SQL} AS INT) AS age_days, count(*) AS rows FROM job_data GROUP BY ALL
"""


def company_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """Per company: first and last posting date, distinct posting days, postings."""
    dated = _keys(spark, root).withColumn("d", posted_date("posted_time")).where(F.col("d").isNotNull())
    return dated.groupBy("company_name").agg(
        F.min("d").alias("first_posted"),
        F.max("d").alias("last_posted"),
        F.count_distinct("d").alias("active_days"),
        F.count(F.lit(1)).alias("postings"),
    )


COMPANY_ACTIVITY_SPAN_SQL = f"""
SELECT company_name, min(d) AS first_posted, max(d) AS last_posted, count(DISTINCT d) AS active_days,
       count(*) AS postings
FROM (SELECT company_name, {POSTED_DATE_SQL} AS d FROM ({ANALYSIS_ROWS_SQL})) WHERE d IS NOT NULL GROUP BY ALL
"""


def postings_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Analysis rows per city, the second comma-separated part of the address."""
    rows = cleaning.analysis_rows(stored_postings(spark, root))
    city = trim_blanks(F.try_element_at(F.split("address", ","), F.lit(2))).alias("city")
    return reports.postings_by(rows, city)


POSTINGS_BY_CITY_SQL = f"""
SELECT CASE WHEN len(string_split(address, ',')) >= 2
            THEN regexp_replace(string_split(address, ',')[2], '^\\s+|\\s+$', '', 'g') END AS city,
       count(*) AS postings
FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ALL
"""


def sightings_vs_postings(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULL links, distinct full links and distinct base links.

    Links are counted by their digests, so the shuffle carries 16 bytes per
    distinct link instead of its text."""
    digests = stored_postings(spark, root).select(
        text_digest("job_link").alias("full"), text_digest(base_link("job_link")).alias("base")
    )
    links = digests.unpivot([], ["full", "base"], "kind", "digest").groupBy("kind", "digest").agg(
        F.count(F.lit(1)).alias("n")
    )
    full, missing = F.col("kind") == "full", F.col("digest").isNull()
    return links.agg(
        F.coalesce(F.sum(F.when(full, F.col("n"))), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(full & missing, F.col("n"))), F.lit(0)).alias("null_links"),
        F.count_if(full & ~missing).alias("full_links"),
        F.count_if(~full & ~missing).alias("base_links"),
    )


SIGHTINGS_VS_POSTINGS_SQL = f"""
SELECT count(*) AS rows, count_if(job_link IS NULL) AS null_links, count(DISTINCT job_link) AS full_links,
       count(DISTINCT {BASE_LINK_SQL}) AS base_links FROM job_data
"""


def daily_observed_postings(spark: SparkSession, root: str) -> DataFrame:
    """Per observation day: stored rows, distinct base links, distinct companies."""
    return stored_postings(spark, root).groupBy("as_of").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(base_link("job_link")).alias("postings"),
        F.count_distinct("company_name").alias("companies"),
    )


DAILY_OBSERVED_POSTINGS_SQL = f"""
SELECT as_of, count(*) AS rows, count(DISTINCT {BASE_LINK_SQL}) AS postings,
       count(DISTINCT company_name) AS companies FROM job_data GROUP BY ALL
"""


def company_repost_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per company: rows, distinct postings by base link, most rows of one posting."""
    stored = stored_postings(spark, root).where(F.col("company_name").isNotNull() & F.col("job_link").isNotNull())
    per_posting = stored.groupBy("company_name", base_link("job_link").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    return per_posting.groupBy("company_name").agg(
        F.sum("n").cast("bigint").alias("sightings"),
        F.count(F.lit(1)).alias("postings"),
        F.max("n").alias("max_sightings"),
    )


COMPANY_REPOST_RATE_SQL = f"""
SELECT company_name, sum(n)::BIGINT AS sightings, count(*) AS postings, max(n) AS max_sightings FROM (
  SELECT company_name, {BASE_LINK_SQL} AS b, count(*) AS n FROM job_data
  WHERE company_name IS NOT NULL AND job_link IS NOT NULL GROUP BY ALL) GROUP BY ALL
"""


def new_companies_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Companies first observed in each (year, month) of observation."""
    stored = stored_postings(spark, root).where(F.col("company_name").isNotNull())
    first = stored.groupBy("company_name").agg(F.min("as_of").alias("first_seen"))
    return first.groupBy(
        F.year("first_seen").alias("year"), F.month("first_seen").alias("month")
    ).agg(F.count(F.lit(1)).alias("new_companies"))


NEW_COMPANIES_BY_MONTH_SQL = """
SELECT CAST(year(f) AS INT) AS year, CAST(month(f) AS INT) AS month, count(*) AS new_companies
FROM (SELECT company_name, min(as_of) AS f FROM job_data WHERE company_name IS NOT NULL GROUP BY ALL) GROUP BY ALL
"""


def repost_intervals(spark: SparkSession, root: str) -> DataFrame:
    """How long postings stay listed: per base link, sightings, first and last
    observation day and the days between them."""
    stored = stored_postings(spark, root).where(F.col("job_link").isNotNull())
    per_posting = stored.groupBy(base_link("job_link").alias("base_link")).agg(
        F.count(F.lit(1)).alias("sightings"), F.min("as_of").alias("first_seen"), F.max("as_of").alias("last_seen")
    )
    return per_posting.withColumn("days_listed", F.datediff("last_seen", "first_seen"))


REPOST_INTERVALS_SQL = f"""
SELECT {BASE_LINK_SQL} AS base_link, count(*) AS sightings, min(as_of) AS first_seen, max(as_of) AS last_seen,
       CAST(max(as_of) - min(as_of) AS INT) AS days_listed
FROM job_data WHERE job_link IS NOT NULL GROUP BY 1
"""


def company_postings_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Analysis rows per company and calendar month of the posting date, to
    follow each company's hiring over time (undated rows as a NULL month)."""
    return reports.postings_by(_dated(spark, root), "company_name", "posted_year", "posted_month")


COMPANY_POSTINGS_BY_MONTH_SQL = f"""
SELECT company_name, CAST(year({POSTED_DATE_SQL}) AS INT) AS posted_year,
       CAST(month({POSTED_DATE_SQL}) AS INT) AS posted_month, count(*) AS postings
FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ALL
"""


def category_share_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Job-field mix per city: analysis rows per (city, field) and their share
    of the city's rows. Counted per (city, title) first; titles are classified
    once per group and the shares come from a window over at most ten rows per
    city."""
    rows = cleaning.analysis_rows(stored_postings(spark, root))
    city = trim_blanks(F.try_element_at(F.split("address", ","), F.lit(2))).alias("city")
    per_title = reports.postings_by(rows, city, "job_title")
    per_field = per_title.groupBy("city", classify_title("job_title").alias("category")).agg(
        F.sum("postings").cast("bigint").alias("postings")
    )
    share = F.col("postings") / F.sum("postings").over(Window.partitionBy("city"))
    return per_field.withColumn("share", share)


CATEGORY_SHARE_BY_CITY_SQL = f"""
SELECT city, category, postings, postings / sum(postings) OVER (PARTITION BY city) AS share FROM (
  SELECT CASE WHEN len(string_split(address, ',')) >= 2
              THEN regexp_replace(string_split(address, ',')[2], '^\\s+|\\s+$', '', 'g') END AS city,
         {CATEGORY_SQL} AS category, count(*) AS postings
  FROM ({ANALYSIS_ROWS_SQL}) GROUP BY ALL)
"""


def repost_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Reposting habits per company: postings (base links) seen more than
    once, and the median and largest number of days between consecutive
    sightings of the same posting.

    Sightings are first counted per (company, posting, day), combining
    map-side, so a posting seen very often still reaches the window as one row
    per distinct day. Consecutive days give the day gaps; the other sightings
    of a day add gaps of 0, entered as a frequency into the exact median
    (which keeps a count per distinct gap, not the gaps themselves).
    """
    stored = stored_postings(spark, root).where(F.col("company_name").isNotNull() & F.col("job_link").isNotNull())
    daily = stored.groupBy("company_name", base_link("job_link").alias("b"), "as_of").agg(
        F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy("company_name", "b").orderBy("as_of")
    day_gaps = daily.select(
        "company_name", "b", F.datediff("as_of", F.lag("as_of").over(order)).alias("gap"), F.lit(1).alias("freq")
    ).where(F.col("gap").isNotNull())
    same_day = daily.where(F.col("n") > 1).select("company_name", "b", F.lit(0).alias("gap"), (F.col("n") - 1).alias("freq"))
    gaps = day_gaps.unionByName(same_day)
    return gaps.groupBy("company_name").agg(
        F.count_distinct("b").alias("reseen_postings"),
        F.percentile("gap", 0.5, F.col("freq")).alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"),
    )


REPOST_GAP_DAYS_SQL = f"""
SELECT company_name, count(DISTINCT b) AS reseen_postings, median(gap)::DOUBLE AS median_gap_days,
       CAST(max(gap) AS INT) AS max_gap_days
FROM (SELECT company_name, b, as_of - lag(as_of) OVER (PARTITION BY company_name, b ORDER BY as_of, seq) AS gap
      FROM (SELECT company_name, {BASE_LINK_SQL} AS b, as_of, seq FROM job_data
            WHERE company_name IS NOT NULL AND job_link IS NOT NULL))
WHERE gap IS NOT NULL GROUP BY company_name
"""
