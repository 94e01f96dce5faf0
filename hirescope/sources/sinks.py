"""Sinks: appends, keyed merges and message publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import table_exists

DEFAULT_TOPIC = "job_data"


def append_rows(
    df: DataFrame,
    target: str | None,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> None:
    """Append ``df`` to the table stored at ``target``, or with ``fmt='table'`` to
    the catalog table of that name; either is created if absent."""
    writer = df.write.mode("append").options(**(options or {}))
    if fmt != "table":
        writer.partitionBy(*partition_by).format(fmt).save(target)
    elif df.sparkSession.catalog.tableExists(target):
        df.select(*df.sparkSession.table(target).columns).write.insertInto(target)
    else:
        writer.partitionBy(*partition_by).saveAsTable(target)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, counts: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order``; ``counts`` summed.

    An aggregation with map-side partial results, so a key holding a large
    share of the rows is combined before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c != order and c not in counts]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_best")
    sums = [F.sum(c).alias(c) for c in counts]
    merged = df.groupBy(*keys).agg(best, *sums)
    out = [F.col(k) for k in keys] + [F.col("_best").getField(c).alias(c) for c in [order] + rest]
    return merged.select(*out, *[F.col(c) for c in counts]).select(*df.columns)


def merge_by_key(
    current: DataFrame | None, updates: DataFrame, keys: Sequence[str], order: str, counts: Sequence[str] = ()
) -> DataFrame:
    """``current`` with ``updates`` merged in: the greatest ``order`` wins per key.

    Columns named in ``counts`` are added up over all rows ever merged; rows at or
    below a key's ``order`` in ``current`` were merged before and don't count again.
    """
    if current is None:
        return latest_per_key(updates, keys, order, counts)
    if counts:
        merged_to = current.select(*keys, F.col(order).alias("_merged_to"))
        updates = updates.join(merged_to, list(keys), "left")
        new = F.col("_merged_to").isNull() | (F.col(order) > F.col("_merged_to"))
        updates = updates.where(new).drop("_merged_to")
    return latest_per_key(current.unionByName(updates), keys, order, counts)


def envelope(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Give messages (``key``, ``value`` and any extra columns) the broker
    envelope: ``topic``, ``partition``, ``offset``, ``timestamp`` and
    ``timestampType`` (0, set by the producer).

    Each Spark partition becomes one message partition and a row's position in
    it its offset (contiguous from 0), both read from
    ``monotonically_increasing_id`` without a shuffle.
    """
    position = F.monotonically_increasing_id()
    return messages.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.shiftright(position, 33).cast("int").alias("partition"),
        position.bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *[c for c in messages.columns if c not in ("key", "value", "topic")],
    )


def write_messages(
    messages: DataFrame,
    target: str,
    topic: str = DEFAULT_TOPIC,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Publish messages with ``key`` and ``value`` columns.

    With ``fmt='kafka'`` each row is sent to ``topic`` on the brokers named in
    ``options`` (``kafka.bootstrap.servers``); a send error fails the job. Any
    other format appends the full envelope (see :func:`envelope`, plus the
    other columns) to the folder ``target``, from where a file stream reads it
    exactly as it would read the topic. Offsets go on from those stored there.
    """
    if fmt == "kafka":
        (
            messages.select("key", "value")
            .write.format("kafka")
            .options(**(options or {}))
            .option("topic", topic)
            .save()
        )
        return
    out = envelope(messages, topic)
    if table_exists(spark := messages.sparkSession, target, fmt):
        stored = spark.read.format(fmt).load(target).groupBy("topic", "partition")
        following = stored.agg((F.max("offset") + 1).alias("_following"))
        offset = F.col("offset") + F.coalesce("_following", F.lit(0))
        out = out.join(following, ["topic", "partition"], "left").withColumn("offset", offset).select(out.columns)
    out.write.mode("append").format(fmt).options(**(options or {})).save(target)
