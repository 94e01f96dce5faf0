"""The shared work area for tables a job writes and reads back.

Jobs that materialise intermediate or output tables put them under the
folder the cluster names in ``spark.checkpoint.dir`` (shared storage on a
cluster), or else the session's checkpoint directory. Only local sessions fall
back to the warehouse directory, which may lie on one machine's own disk. Each run takes a fresh sub-folder, so runs never
overwrite each other and nothing needs deleting.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Root of the shared work area for this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        checkpoint = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a SparkContext handle (Spark Connect)
        checkpoint = None
    if checkpoint:
        return checkpoint.rstrip("/")
    if not spark.conf.get("spark.master", "local").startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder in the work area for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/hirescope/{label}-{stamp}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting lineage.

    Used between iterations of iterative jobs; a lost executor then recomputes
    from the written table, not from the start of the loop.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
