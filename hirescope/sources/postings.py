"""The posting table that loads and streams share.

Rows are only ever appended. A row that came from the stream names its message,
a loaded one doesn't. What the table holds is read through one query, which
keeps every loaded row and, for each job link, the earliest streamed message. So
a repeated micro-batch, or a stream that begins again, adds rows but changes
nothing that a reader sees. :func:`posting_view` stores that query in the
catalog, where reports read it like any table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import STORED_POSTING
from .sinks import append_rows
from .tables import ensure_table, quoted_name, table_exists

POSTING_LOG = T.StructType(
    STORED_POSTING.fields
    + [
        T.StructField("msg_timestamp", T.TimestampType(), True),
        T.StructField("msg_partition", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
    ]
)

_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")
_READ = (*STORED_POSTING.names, "msg_partition", "msg_offset")

CURRENT_POSTINGS_SQL = f"""
SELECT {", ".join(_READ)} FROM {{log}} WHERE msg_offset IS NULL
UNION ALL
SELECT {", ".join(c if c == "job_link" else f"first.{c}" for c in _READ)}
FROM (SELECT job_link, min(struct({", ".join((*_ORDER, *(c for c in STORED_POSTING.names if c != "job_link")))})) AS first
      FROM {{log}} WHERE msg_offset IS NOT NULL GROUP BY job_link)
"""


def create_postings(spark: SparkSession, table: str) -> None:
    """Create the posting table at ``table`` if there is none."""
    if not table_exists(spark, table):
        append_rows(spark.createDataFrame([], POSTING_LOG), table)


def current_postings(spark: SparkSession, table: str) -> DataFrame:
    """What the posting table at ``table`` holds: the stored postings' columns and
    the message of each streamed row."""
    return spark.sql(CURRENT_POSTINGS_SQL, log=spark.read.schema(POSTING_LOG).parquet(table))


def load_postings(stored: DataFrame, table: str) -> None:
    """Append stored postings to the posting table at ``table``, without those whose
    ``id`` was loaded before."""
    spark = stored.sparkSession
    create_postings(spark, table)
    loaded = spark.read.schema(POSTING_LOG).parquet(table).where("msg_offset IS NULL").select("id")
    new = stored.select(*STORED_POSTING.names).join(loaded, "id", "left_anti")
    source = {f.name: F.lit(None).cast(f.dataType) for f in POSTING_LOG.fields if f.name in _ORDER}
    append_rows(new.withColumns(source).select(*POSTING_LOG.names), table)


def posting_view(spark: SparkSession, name: str, table: str) -> DataFrame:
    """The posting table at ``table`` as the catalog view ``name``, created if absent.

    The appended rows themselves are the catalog table ``<name>_log``."""
    ensure_table(spark, f"{name}_log", POSTING_LOG, table)
    spark.catalog.refreshTable(quoted_name(f"{name}_log"))
    query = CURRENT_POSTINGS_SQL.format(log=quoted_name(f"{name}_log"))
    spark.sql(f"CREATE VIEW IF NOT EXISTS {quoted_name(name)} AS {query}")
    return spark.table(quoted_name(name))
