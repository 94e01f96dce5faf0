"""Declared schemas of every table and message the jobs read or write.

Each schema is declared once here; readers validate files against it and
writers conform their output to it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five fields a job card or posting message carries, in message order.
POSTING_FIELDS = ("job_title", "company_name", "address", "posted_time", "job_link")

# Columns that identify a repeated stored posting in the cleaning step.
DEDUP_KEYS = ("company_name", "job_link", "job_title", "posted_time")

# Columns that must be present for a stored row to count as complete.
COMPLETE_COLUMNS = ("id",) + POSTING_FIELDS

POSTING_RECORD = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in POSTING_FIELDS]
)

# The stored posting table: posted_time holds the resolved date as text.
STORED_POSTING = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("job_title", T.StringType(), True),
        T.StructField("company_name", T.StringType(), True),
        T.StructField("address", T.StringType(), True),
        T.StructField("posted_time", T.StringType(), True),
        T.StructField("job_link", T.StringType(), True),
        T.StructField("seq", T.LongType(), True),
        T.StructField("as_of", T.DateType(), True),
    ]
)

# A broker message as a streaming source presents it.
MESSAGE_ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

LISTING_PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("html", T.StringType(), True),
    ]
)

# General web pages: only the columns the extraction reads.
WEB_PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("html", T.StringType(), True),
    ]
)

TITLE_RULE = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType(), True),
        T.StructField("rule_set", T.StringType(), True),
        T.StructField("priority", T.IntegerType(), True),
        T.StructField("pattern", T.StringType(), True),
        T.StructField("label", T.StringType(), True),
    ]
)

# The cleaned table the reports read.
ANALYSIS_POSTING = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("company_name", T.StringType(), True),
        T.StructField("job_title", T.StringType(), True),
        T.StructField("posted_year", T.IntegerType(), True),
        T.StructField("posted_month", T.IntegerType(), True),
        T.StructField("posted_day", T.IntegerType(), True),
    ]
)

# Table name -> declared schema, for the folder readers.
TABLES = {
    "job_data": STORED_POSTING,
    "job_messages": MESSAGE_ENVELOPE,
    "listing_pages": LISTING_PAGE,
    "title_rules": TITLE_RULE,
    "pages": WEB_PAGE,
}
