"""Batch jobs over the posting topic's messages (``job_messages``) and
publishing of stored postings as messages.

Arrival order of messages is ``(timestamp, partition, offset)``; the
observation day of a message is the UTC date of its timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import resolve_relative_date, resolve_relative_time, utc_date
from ..functions.ids import random_id
from ..functions.messages import encode_record, payload_status, with_decoded_fields
from ..operators.cleaning import conform_records
from ..schemas import POSTING_FIELDS
from ..sources.sinks import DEFAULT_TOPIC, write_messages
from ..sources.tables import read_table
from ..sources.workspace import new_run_dir
from .sql import MESSAGE_PAYLOADS_SQL, PHRASE_REGEX_SQL, payload_field_sql

ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_messages")


def decode(envelope: DataFrame) -> DataFrame:
    """Envelope columns plus the five decoded posting fields."""
    return with_decoded_fields(envelope)


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message's payload decoded into the five posting fields."""
    return decode(messages(spark, root)).select("partition", "offset", *POSTING_FIELDS)


def resolve_posted_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every message's posted phrase resolved to a date against its UTC day."""
    decoded = decode(messages(spark, root))
    as_of = utc_date("timestamp")
    return decoded.select(
        "partition",
        "offset",
        F.col("posted_time").alias("phrase"),
        as_of.alias("as_of"),
        resolve_relative_date("posted_time", as_of).alias("posted_date"),
    )


def resolve_phrases_with_hours(spark: SparkSession, root: str) -> DataFrame:
    """Posted phrases in minutes to years resolved against the message time."""
    decoded = decode(messages(spark, root))
    posted_at = resolve_relative_time("posted_time", "timestamp")
    return decoded.select(
        "partition",
        "offset",
        F.col("posted_time").alias("phrase"),
        posted_at.alias("posted_at"),
        utc_date(posted_at).alias("posted_date"),
    )


def quarantine(envelope: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into ``(posting objects, set-aside messages with raw text
    and reason)``."""
    checked = envelope.withColumn("reason", payload_status("value"))
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull()).withColumn(
        "raw", F.make_valid_utf8(F.col("value").cast("string"))
    )
    return good, bad


def quarantine_bad_messages(
    spark: SparkSession, root: str, side_table: str | None = None, good: str | None = None
) -> DataFrame:
    """Messages whose payload is not a JSON object, with raw text and reason.

    They are written to ``side_table`` (a fresh work-area folder by default)
    and read back, so they wait for inspection instead of becoming all-NULL
    postings. With ``good`` the posting objects are written there for ingest.
    """
    ok, bad = quarantine(messages(spark, root))
    side_table = side_table or f"{new_run_dir(spark, 'quarantine')}/messages"
    bad.select("partition", "offset", "raw", "reason").write.mode("errorifexists").parquet(side_table)
    if good is not None:
        ok.write.mode("errorifexists").parquet(good)
    return spark.read.parquet(side_table)


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Payloads delivered more than once: first delivery, copies, last time.

    Payloads are grouped by their SHA-256 digest and length rather than by
    their bytes, so the shuffle carries 40 bytes per payload instead of the
    whole message (no SHA-256 collision is known).
    """
    msgs = messages(spark, root).where(F.col("value").isNotNull())
    digest = F.unhex(F.sha2(F.col("value"), 256))
    grouped = msgs.groupBy(digest.alias("digest"), F.length("value").alias("size")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "copies",
        "last_timestamp",
    )


REDELIVERED_MESSAGES_SQL = """
SELECT arg_min(partition, (timestamp, partition, "offset")) AS first_partition,
       arg_min("offset", (timestamp, partition, "offset")) AS first_offset,
       count(*) AS copies, max(timestamp) AS last_timestamp
FROM job_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""


# Offsets per block when computing running maxima; bounds each window
# partition so one large topic partition is spread over many tasks.
LATENESS_BLOCK = 1 << 16


def message_lateness_report(spark: SparkSession, root: str, block: int = LATENESS_BLOCK) -> DataFrame:
    """Per topic partition: messages, late messages and the greatest lateness.

    A message is late when a message with a lower offset in its partition has
    a later timestamp. The running maximum of earlier timestamps is computed
    in two levels: maxima of fixed-size offset blocks (a small table, prefix
    maxima by window), then running maxima inside each block. No window ever
    holds more than one block, however large a partition is.
    """
    msgs = messages(spark, root).select(
        "partition", "offset", F.unix_micros("timestamp").alias("t"), F.floor(F.col("offset") / block).alias("b")
    )
    blocks = msgs.groupBy("partition", "b").agg(F.max("t").alias("bt"))
    before = Window.partitionBy("partition").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("partition", "b", F.max("bt").over(before).alias("earlier_blocks"))
    inside = Window.partitionBy("partition", "b").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    running = msgs.join(prefix, ["partition", "b"]).withColumn(
        "earlier", F.greatest(F.col("earlier_blocks"), F.max("t").over(inside))
    )
    lateness = F.when(F.col("earlier") > F.col("t"), (F.col("earlier") - F.col("t")) / F.lit(1_000_000.0))
    return (
        running.withColumn("lateness", lateness)
        .groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.col("lateness")).alias("late"),
            F.coalesce(F.max("lateness"), F.lit(0.0)).alias("max_lateness_s"),
        )
    )


MESSAGE_LATENESS_REPORT_SQL = """
SELECT partition, count(*) AS messages, count(lateness) AS late, coalesce(max(lateness), 0.0) AS max_lateness_s
FROM (SELECT partition, CASE WHEN prev > timestamp THEN epoch_us(prev - timestamp) / 1e6 END AS lateness
      FROM (SELECT *, max(timestamp) OVER (PARTITION BY partition ORDER BY "offset"
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM job_messages))
GROUP BY partition
"""


def partition_offset_check(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Per (topic, partition): counts, offset range, repeats, gaps and times.

    With ``strict`` the result raises when any partition has repeats or gaps,
    so a load that depends on it fails instead of continuing.
    """
    msgs = messages(spark, root)
    stats = msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("_distinct"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    report = stats.select(
        "topic",
        "partition",
        "messages",
        "min_offset",
        "max_offset",
        (F.col("messages") - F.col("_distinct")).alias("repeated"),
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")).alias("gaps"),
        "first_time",
        "last_time",
    )
    if not strict:
        return report
    bad = (F.col("repeated") != 0) | (F.col("gaps") != 0)
    message = F.concat(
        F.lit("offset check failed for partition "), F.col("partition").cast("string"),
        F.lit(": repeated="), F.col("repeated").cast("string"), F.lit(", gaps="), F.col("gaps").cast("string"),
    )
    return report.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


PARTITION_OFFSET_CHECK_SQL = """
SELECT topic, partition, count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) - count(DISTINCT "offset") AS repeated,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM job_messages GROUP BY topic, partition
"""


def publish_postings_as_messages(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    topic: str = DEFAULT_TOPIC,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish every stored posting as one keyless JSON message.

    NULL fields are written as explicit ``null``. Messages go to ``topic``
    (``fmt='kafka'``) or to an envelope folder ``target`` in the work area; a
    failed write raises. Returns ``seq, key, topic, value`` per message.
    """
    stored = read_table(spark, root, "job_data")
    out = stored.select("seq", F.lit(None).cast("binary").alias("key"), encode_record().alias("value"))
    target = target or new_run_dir(spark, "published")
    write_messages(out, target, topic, fmt, options)
    if fmt == "kafka":
        return out.select("seq", "key", F.lit(topic).alias("topic"), "value")
    return spark.read.parquet(target).select("seq", "key", "topic", "value")


def message_records(envelope: DataFrame) -> DataFrame:
    """Decoded messages as posting records: five fields, the phrase kept,
    ``as_of`` the UTC day and the arrival-order columns."""
    return decode(envelope).select(
        *POSTING_FIELDS, utc_date("timestamp").alias("as_of"), *ARRIVAL_ORDER
    )


def append_postings(spark: SparkSession, records: DataFrame, target: str) -> DataFrame:
    """Append posting records to the stored table at ``target``.

    Each record gets a fresh random id and a ``seq`` above every stored seq,
    increasing in arrival order. The numbering needs no single-task window: the
    records are range-partitioned by arrival order, and each row's number is
    its partition index and position (``monotonically_increasing_id``), which
    increases with the order. Absent fields are stored as NULL. Returns the
    table after the append.
    """
    stored = spark.read.parquet(target)
    top = stored.agg(F.max("seq")).first()[0]
    base = -1 if top is None else int(top)
    fields = conform_records(records, POSTING_FIELDS, keep=(*ARRIVAL_ORDER, "as_of"))
    ordered = fields.repartitionByRange(*ARRIVAL_ORDER).sortWithinPartitions(*ARRIVAL_ORDER)
    rows = ordered.select(
        random_id().alias("id"),
        *POSTING_FIELDS,
        (F.lit(base + 1) + F.monotonically_increasing_id()).alias("seq"),
        "as_of",
    )
    rows.write.mode("append").parquet(target)
    return spark.read.parquet(target)


DECODE_MESSAGES_SQL = f"""
SELECT partition, "offset", {", ".join(f"{payload_field_sql(f)} AS {f}" for f in POSTING_FIELDS)}
FROM ({MESSAGE_PAYLOADS_SQL})
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT partition, "offset", txt AS raw,
       CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty'
            WHEN NOT is_json THEN 'malformed' ELSE 'not_object' END AS reason
FROM ({MESSAGE_PAYLOADS_SQL}) WHERE NOT is_object
"""

RESOLVE_POSTED_DATES_SQL = f"""
SELECT partition, "offset", phrase, as_of,
  CASE unit
    WHEN 'day' THEN CASE WHEN n <= as_of - DATE '0001-01-01' THEN as_of - CAST(n AS INTEGER) END
    WHEN 'week' THEN CASE WHEN n * 7 <= as_of - DATE '0001-01-01' THEN as_of - CAST(n * 7 AS INTEGER) END
    WHEN 'month' THEN CASE WHEN n <= (year(as_of) - 1) * 12 + month(as_of) - 1
                           THEN CAST(as_of - to_months(CAST(n AS INTEGER)) AS DATE) END
    WHEN 'year' THEN CASE WHEN n * 12 <= (year(as_of) - 1) * 12 + month(as_of) - 1
                          THEN CAST(as_of - to_months(CAST(n * 12 AS INTEGER)) AS DATE) END
  END AS posted_date
FROM (
  SELECT *, regexp_extract(phrase, {PHRASE_REGEX_SQL}, 2) AS unit,
         least(TRY_CAST(regexp_extract(phrase, {PHRASE_REGEX_SQL}, 1) AS BIGINT), 10000000000000) AS n
  FROM (SELECT partition, "offset", {payload_field_sql("posted_time")} AS phrase,
               CAST(timezone('UTC', "timestamp") AS DATE) AS as_of
        FROM ({MESSAGE_PAYLOADS_SQL})))
"""
