"""Reproducible per-group random samples.

Each row gets a pseudo-random key from a hash of the seed and its id, so the
draw is independent of partitioning and identical on every run. Keeping the
``size`` smallest keys per group takes a uniform sample without replacement.
Spark plans the per-group limit with a partial ``WindowGroupLimit`` on the
map side, so even a group holding a third of the rows ships at most ``size``
rows per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, group: str, size: int, seed: int, id_col: str = "id") -> DataFrame:
    """Up to ``size`` rows per ``group``, every row of a group equally likely."""
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    w = Window.partitionBy(group).orderBy(key, F.col(id_col))
    return df.withColumn("_draw", F.row_number().over(w)).where(F.col("_draw") <= size).drop("_draw")
