"""Suggested session settings for running the jobs on a cluster.

The jobs never change shuffle or memory settings themselves; a deployment
passes these to ``spark-submit --conf`` or the session builder. The numbers
follow from the input size: shuffle partitions near 128 MiB each before
adaptive execution coalesces them, file splits of the same size so scan tasks
fit executor memory, skew handling on for the hot-company joins and
aggregations, and RocksDB for streaming state.
"""

from __future__ import annotations

import math

MIB = 1 << 20


def suggested_conf(input_bytes: int, target_partition_bytes: int = 128 * MIB) -> dict[str, str]:
    """Session settings for jobs reading about ``input_bytes`` of tables."""
    partitions = max(200, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.ui.enabled": "false",
    }
