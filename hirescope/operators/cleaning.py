"""Audits and cleaning of the stored posting table.

The analysis rows are the stored rows with no NULL in ``id`` or any of the
five posting fields, then one row per equal ``(company_name, job_link,
job_title, posted_time)``, the lowest ``seq`` kept. Incomplete rows are
dropped *before* the duplicate check, so a duplicate whose earlier copy lacks
an address survives through its later copy.

Two forms exist: :func:`analysis_keys` when a report needs only the key
columns (a plain hash aggregation with map-side combining), and
:func:`analysis_rows` when it needs whole rows (a per-key ``row_number`` that
Spark plans with a partial ``WindowGroupLimit`` before the shuffle, so a
heavily repeated key is cut down on the map side).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import date_parts, posted_date, resolve_relative_date
from ..functions.links import base_link
from ..schemas import COMPLETE_COLUMNS, DEDUP_KEYS, POSTING_FIELDS

# Columns of the analysis table, in order.
ANALYSIS_COLUMNS = ("id", "company_name", "job_title", "posted_year", "posted_month", "posted_day")


def all_present(columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL in ``subset`` (all columns by default); empty strings stay."""
    return df.where(all_present(subset or df.columns))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)) -> DataFrame:
    """One whole row per key: the first in ``order``. NULL keys equal each other."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def deduplicate(df: DataFrame, keys: Sequence[str] = DEDUP_KEYS, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Keep the row with the lowest ``seq`` per ``keys``; idempotent."""
    return first_per_key(df, keys, order)


def analysis_rows(stored: DataFrame) -> DataFrame:
    """Whole stored rows that make up the analysis table (complete, deduplicated)."""
    return deduplicate(drop_incomplete(stored, COMPLETE_COLUMNS))


def analysis_keys(stored: DataFrame) -> DataFrame:
    """The distinct ``(company_name, job_link, job_title, posted_time)`` of the
    analysis rows; one row per analysis row."""
    return stored.where(all_present(COMPLETE_COLUMNS)).select(*DEDUP_KEYS).distinct()


#: Fields that another sighting of the same posting can supply.
_REPAIRED = ("job_title", "company_name", "address", "posted_time")


def repair_postings(stored: DataFrame) -> DataFrame:
    """``stored`` with leftover phrases turned into dates and missing fields filled in,
    and ``changed``: whether a row differs from what was stored.

    A phrase such as ``1 week ago`` is resolved against the row's observation day; other
    text that is no date counts as missing. A missing field takes the value of the
    posting's earliest sighting (lowest ``seq``) that has one. Sightings belong to one
    posting when their links are equal without query string; a row without a link is
    filled from nowhere. Repairing a repaired table changes nothing.
    """
    date = F.coalesce(posted_date("posted_time"), resolve_relative_date("posted_time", "as_of")).cast("string")
    dated = stored.withColumns({"_stored": F.struct(*_REPAIRED), "posted_time": date, "_link": base_link("job_link")})
    order = F.struct("seq", "id")
    known = dated.where("_link IS NOT NULL").groupBy("_link").agg(
        *[F.min_by(f, F.when(F.col(f).isNotNull(), order)).alias(f"_{f}") for f in _REPAIRED]
    )
    filled = dated.join(known, "_link", "left").withColumns({f: F.coalesce(f, f"_{f}") for f in _REPAIRED})
    return filled.select(*stored.columns, (~F.struct(*_REPAIRED).eqNullSafe(F.col("_stored"))).alias("changed"))


def with_date_parts(df: DataFrame, column: str = "posted_time") -> DataFrame:
    """Add ``posted_year``, ``posted_month`` and ``posted_day`` from a date text column."""
    year, month, day = date_parts(column)
    return df.withColumns({"posted_year": year, "posted_month": month, "posted_day": day})


def prepare_postings(stored: DataFrame) -> DataFrame:
    """The analysis table: complete, deduplicated rows with date parts, without
    address, link, posted text, seq and observation day."""
    return with_date_parts(analysis_rows(stored)).select(*ANALYSIS_COLUMNS)


def null_counts(df: DataFrame) -> DataFrame:
    """One row with the NULL count of every column (zeros for an empty table)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def duplicate_groups(df: DataFrame, keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """Key combinations held by more than one row, with their row count."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def table_shape(analysis: DataFrame, columns: int = len(ANALYSIS_COLUMNS)) -> DataFrame:
    """Row count and column count of a table."""
    return analysis.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(columns).cast("int"))


# Names of the row rules checked by validate_postings.
_WHITE = r"\p{IsWhite_Space}"


def rule_violations(df: DataFrame) -> Column:
    """Sorted array of the rules a stored row breaks (empty when none)."""
    checks = [F.when(F.col(f).isNull(), F.lit(f"null_{f}")) for f in POSTING_FIELDS]
    date = posted_date("posted_time")
    checks += [
        F.when(F.col("posted_time").isNotNull() & date.isNull(), F.lit("bad_date")),
        F.when(date > F.col("as_of"), F.lit("date_after_seen")),
        F.when(
            F.col("job_link").isNotNull()
            & ~(F.col("job_link").startswith("http://") | F.col("job_link").startswith("https://")),
            F.lit("bad_link"),
        ),
        F.when(F.col("job_title").rlike(f"^{_WHITE}|{_WHITE}$"), F.lit("padded_title")),
        F.when(F.col("company_name").rlike(f"^{_WHITE}|{_WHITE}$"), F.lit("padded_company")),
    ]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def validate_postings(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into ``(passing rows unchanged, failing rows with reasons)``."""
    checked = df.withColumn("reasons", rule_violations(df))
    failing = checked.where(F.size("reasons") > 0)
    passing = checked.where(F.size("reasons") == 0).drop("reasons")
    return passing, failing


def conform_records(df: DataFrame, fields: Sequence[str] = POSTING_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """The columns in ``keep`` and the posting fields as strings: absent fields
    become NULL and extra columns are dropped."""
    present = set(df.columns)
    return df.select(
        *keep, *[(F.col(f).cast("string") if f in present else F.lit(None).cast("string")).alias(f) for f in fields]
    )
