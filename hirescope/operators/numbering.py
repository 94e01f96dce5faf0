"""Row numbers and surrogate keys without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import append_rows
from ..sources.tables import table_exists
from ..sources.workspace import materialize, new_run_dir


def numbered(df: DataFrame, column: str, start: int) -> DataFrame:
    """``df`` with ``column``: the rows' numbers, from ``start`` on without gaps.

    Each row is written with its partition and its place there; the partitions'
    sizes, a few numbers for each task, then give every partition its first number.
    """
    placed = materialize(
        df.withColumn("_at", F.monotonically_increasing_id()), f"{new_run_dir(df.sparkSession, 'numbered')}/rows"
    )
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_first"))
    number = F.lit(start) + F.col("_first") + F.col("_place")
    rows = placed.select(*df.columns, part.alias("_part"), place.alias("_place")).join(firsts, "_part")
    return rows.select(number.cast("bigint").alias(column), *df.columns)


def add_members(values: DataFrame, table: str, key: str, member: str) -> DataFrame:
    """The dimension at ``table`` after adding the rows of ``values`` whose ``member``
    it lacks, numbered in ``key`` above the highest key so far.

    Existing members keep their keys, so adding the same values again adds nothing.
    ``values`` holds each member once and no NULL."""
    spark, top, new = values.sparkSession, 0, values
    if table_exists(spark, table):
        stored = spark.read.parquet(table)
        top = stored.agg(F.max(key)).first()[0] or 0
        new = values.join(stored.select(member), member, "left_anti")
    append_rows(numbered(new, key, top + 1), table)
    return spark.read.parquet(table)
