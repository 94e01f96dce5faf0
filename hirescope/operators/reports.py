"""Counts, rankings and summaries over posting rows.

All reports aggregate with Spark's two-phase hash aggregation: partial counts
are combined on the map side, so a company holding a large share of the rows
sends one partial row per task through the shuffle, not all of its rows.
Costly per-value work (regex classification, Unicode normalisation) runs on
the aggregated distinct values, never on every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.classify import SUBSTRING_RULES, classify_title


def postings_by(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Row count per value of ``columns`` (NULL as one group), named ``postings``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("postings"))


def _ordering(by: str, name: str) -> list[Column]:
    return [F.col(by).desc(), F.col(name).asc_nulls_last()]


def top_k(counts: DataFrame, k: int, by: str = "postings", name: str = "company_name") -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``name`` ascending,
    with ``rank`` 1..k.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top ``k`` and
    only those reach the final ordering.
    """
    top = counts.orderBy(*_ordering(by, name)).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_ordering(by, name))).cast("int"))
    return ranked.select("rank", *[c for c in counts.columns])


def top_k_per_group(
    counts: DataFrame, group: str, k: int, by: str = "postings", name: str = "company_name"
) -> DataFrame:
    """Per ``group``, the ``k`` rows with the largest ``by`` (ties by ``name``),
    with ``rank`` 1..k. A per-group ``row_number`` limit that Spark cuts down
    on the map side before the shuffle."""
    w = Window.partitionBy(group).orderBy(*_ordering(by, name))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(group, "rank", *[c for c in counts.columns if c != group])


def classified_counts(
    df: DataFrame,
    title: str = "job_title",
    rules: Sequence[tuple[str, str]] = SUBSTRING_RULES,
    category: Column | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Counts per ``(title, *extra)`` with the title's job field added as ``category``.

    The title is classified once per distinct group, after counting.
    """
    per_title = postings_by(df, title, *extra)
    label = category if category is not None else classify_title(title, rules)
    return per_title.withColumn("category", label)


def postings_by_category(df: DataFrame, rules: Sequence[tuple[str, str]] = SUBSTRING_RULES) -> DataFrame:
    """Postings per job field: count per title, classify titles, sum per field."""
    per_title = classified_counts(df, rules=rules)
    return per_title.groupBy("category").agg(F.sum("postings").cast("bigint").alias("postings"))


def count_distinct(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One row with the number of distinct non-NULL values of ``column``."""
    return df.agg(F.count_distinct(F.col(column)).alias(alias))


# Text that reads as a decimal number once surrounding blanks are trimmed.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TRIM = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def describe_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, stddev, min and max of text columns, as text.

    mean and (sample) stddev use only the values that read as numbers; min and
    max compare strings by code point. One pass over the data.
    """
    aggs = []
    for c in columns:
        trimmed = F.regexp_replace(F.col(c), _TRIM, "")
        number = F.when(trimmed.rlike(_NUMBER), trimmed.try_cast("double"))
        aggs += [
            F.count(F.col(c)).cast("string").alias(f"{c}__count"),
            F.avg(number).cast("string").alias(f"{c}__mean"),
            F.stddev_samp(number).cast("string").alias(f"{c}__stddev"),
            F.min(F.col(c)).alias(f"{c}__min"),
            F.max(F.col(c)).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    stats = ("count", "mean", "stddev", "min", "max")
    rows = [
        F.struct(F.lit(s).alias("summary"), *[F.col(f"{c}__{s}").alias(c) for c in columns]) for s in stats
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
