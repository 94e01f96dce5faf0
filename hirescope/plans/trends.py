"""How postings develop over time: stock, forecast, likely dates, and whether
collection itself kept running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.classify import classify_title, load_rule_set
from ..functions.dates import phrase_days, posted_date, utc_date
from ..functions.links import base_link
from ..functions.messages import decode_payload
from ..operators.cleaning import analysis_keys
from ..operators.extract import count_items
from ..operators.reports import classified_counts, postings_by
from ..sources.tables import read_table
from ..streaming.ingest import decode_stream, earliest_per_key
from .pages import listing_pages


def open_postings_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per observation day, the postings still listed, new and seen for the last time.

    A posting (link without query string) is open from its first to its last sighting.
    Each adds one event to its first and one to its last day; running sums over the
    days then give the stock, without a row for every posting and day.
    """
    stored = read_table(spark, root, "job_data").select("job_link", "as_of")
    spans = stored.where("job_link IS NOT NULL").groupBy(base_link("job_link").alias("link")).agg(
        F.min("as_of").alias("first"), F.max("as_of").alias("last")
    )
    event = lambda day, appeared, last_seen: F.struct(
        F.col(day).alias("as_of"), F.lit(appeared).alias("appeared"), F.lit(last_seen).alias("last_seen")
    )
    events = spans.select(F.inline(F.array(event("first", 1, 0), event("last", 0, 1))))
    days = events.unionByName(stored.select(F.inline(F.array(event("as_of", 0, 0))))).groupBy("as_of").agg(
        F.sum("appeared").alias("appeared"), F.sum("last_seen").alias("last_seen")
    )
    until = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    # What was seen for the last time on a day is still open on it.
    open_postings = F.sum("appeared").over(until) - F.sum("last_seen").over(until) + F.col("last_seen")
    return days.select("as_of", open_postings.alias("open_postings"), "appeared", "last_seen")


OPEN_POSTINGS_BY_DAY_SQL = """
WITH spans AS (SELECT min(as_of) AS first, max(as_of) AS last FROM job_data
               WHERE job_link IS NOT NULL GROUP BY regexp_extract(job_link, '^[^?#]*', 0))
SELECT as_of, count_if(as_of BETWEEN first AND last) AS open_postings, count_if(as_of = first) AS appeared,
       count_if(as_of = last) AS last_seen
FROM (SELECT DISTINCT as_of FROM job_data) LEFT JOIN spans ON true GROUP BY as_of
"""


def forecast_postings_by_category(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Per job field, the postings so far in the running month and what the trend of the
    ``months`` before it leads to expect.

    The running month is that of the latest observation day. The trend is the
    least-squares line through the monthly counts, months without postings included.
    """
    stored = read_table(spark, root, "job_data")
    number = lambda day: F.year(day) * 12 + F.month(day) - 1
    latest = stored.agg(number(F.max("as_of"))).scalar()
    # 0 to months - 1 are the months of the trend, and months is the running one.
    dated = analysis_keys(stored).withColumn("at", number(posted_date("posted_time")) - latest + months)
    label = classify_title("job_title", load_rule_set(read_table(spark, root, "title_rules"), "substring"))
    counts = classified_counts(dated.where(F.col("at").between(0, months)), category=label, extra=("at",))
    counts = counts.groupBy("category", "at").agg(F.sum("postings").alias("postings"))
    calendar = counts.select("category").distinct().withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(months))))
    filled = calendar.join(counts, ["category", "at"], "left").fillna(0, ["postings"])
    past = lambda c: F.when(F.col("at") < months, F.col(c))
    lines = filled.groupBy("category").agg(
        F.sum(F.when(F.col("at") == months, F.col("postings")).otherwise(0)).alias("so_far"),
        (F.regr_intercept(past("postings"), past("at")) + months * F.regr_slope(past("postings"), past("at"))).alias("line"),
    )
    return lines.select(
        "category",
        F.floor(latest / 12).cast("int").alias("year"),
        (F.pmod(latest, F.lit(12)) + 1).cast("int").alias("month"),
        "so_far",
        F.round(F.greatest("line", F.lit(0.0)), 2).alias("expected"),
    )


def postings_by_likely_date(spark: SparkSession, root: str) -> DataFrame:
    """Postings per day, as stated and as likely.

    "2 weeks ago" states one day but can mean any of seven. ``likely`` splits each
    posting over all days that its phrase can mean, which removes the false peaks.
    Postings with the same days are counted first, so the number of rows that are
    spread over days depends on the phrases in use, not on the postings.
    """
    decoded = decode_stream(read_table(spark, root, "job_messages"))
    kept = earliest_per_key(decoded, F.col("job_link"), ["posted_time"])
    first, last = phrase_days("posted_time", utc_date("timestamp"))
    ranges = kept.select(first.alias("first"), last.alias("last")).where("last IS NOT NULL")
    ranges = ranges.groupBy("first", "last").agg(F.count(F.lit(1)).alias("n"))
    days = ranges.withColumn("posted_date", F.explode(F.sequence("first", "last")))
    return days.groupBy("posted_date").agg(
        F.sum(F.when(F.col("posted_date") == F.col("last"), F.col("n")).otherwise(0)).alias("stated"),
        F.sum(F.col("n") / (F.datediff("last", "first") + 1)).alias("likely"),
    )


#: The stages of collection, in the order in which a posting passes them.
STAGES = ("pages", "cards", "messages", "stored")


def collection_health_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Pages, cards, messages and stored rows of every calendar day, and the first
    stage (``stopped_at``) that has nothing on it."""
    pages = count_items(listing_pages(spark, root), carry=("fetched_at",))
    messages = read_table(spark, root, "job_messages").select("timestamp", decode_payload("value").isNotNull().alias("good"))
    one, good = F.count(F.lit(1)), F.count_if(F.col("good"))
    found = [
        pages.groupBy(utc_date("fetched_at").alias("day")).agg(one.alias("pages"), F.sum("cards").alias("cards")),
        messages.groupBy(utc_date("timestamp").alias("day")).agg(good.alias("messages"), (one - good).alias("bad_messages")),
        postings_by(read_table(spark, root, "job_data"), F.col("as_of").alias("day")).withColumnRenamed("postings", "stored"),
    ]
    counts = found[0].unionByName(found[1], True).unionByName(found[2], True)
    days = counts.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    columns = ("pages", "cards", "messages", "bad_messages", "stored")
    filled = days.join(counts, "day", "left").groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
    stopped = F.coalesce(*[F.when(F.col(stage) == 0, F.lit(stage)) for stage in STAGES])
    return filled.withColumn("stopped_at", stopped)
