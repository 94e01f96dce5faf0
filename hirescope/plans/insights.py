"""Analytics jobs over stored postings beyond the plain counts: name
normalisation, title vocabulary, sketches, near-duplicates, name clusters,
samples and a title model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.classify import DEFAULT_LABEL, classify_title
from ..functions.dates import age_days
from ..functions.links import base_link
from ..functions.text import normalized_name, words_of
from ..operators import cleaning, reports
from ..operators.components import connected_components
from ..operators.model import fit_title_model, predict_fields
from ..operators.sampling import sample_per_group
from ..operators.similarity import similar_text_pairs
from ..sources.tables import read_table
from ..sources.workspace import new_run_dir


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_data")


def postings_by_normalized_company(spark: SparkSession, root: str) -> DataFrame:
    """Analysis rows per company after merging case, blank and Unicode-form
    variants of its name, with the number of spellings merged.

    Rows are counted per exact name first; only the distinct names go through
    the normalisation UDF.
    """
    per_name = reports.postings_by(cleaning.analysis_keys(_stored(spark, root)), "company_name")
    named = per_name.withColumn("normalized", normalized_name("company_name"))
    return named.groupBy("normalized").agg(
        F.sum("postings").cast("bigint").alias("postings"), F.count(F.lit(1)).alias("spellings")
    )


def company_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Exact company names that share their normalised form with another name."""
    stored = _stored(spark, root).where(F.col("company_name").isNotNull())
    per_name = stored.groupBy("company_name").agg(F.count(F.lit(1)).alias("rows"))
    named = per_name.withColumn("normalized", normalized_name("company_name"))
    groups = named.groupBy("normalized").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
    return named.join(groups, "normalized").select("company_name", "normalized", "rows", "variants")


def title_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words of cleaned titles: titles containing each word and total uses.

    Titles are counted first; each distinct title is split into words once.
    """
    per_title = reports.postings_by(cleaning.analysis_keys(_stored(spark, root)), "job_title")
    words = per_title.select("job_title", "postings", F.explode(words_of("job_title")).alias("word"))
    per_title_word = words.groupBy("job_title", "postings", "word").agg(F.count(F.lit(1)).alias("uses"))
    return per_title_word.groupBy("word").agg(
        F.sum("postings").cast("bigint").alias("titles"),
        F.sum(F.col("postings") * F.col("uses")).cast("bigint").alias("occurrences"),
    )


# Relative standard deviation asked of the distinct-count sketches: well
# inside the 5% error these reports promise.
SKETCH_RSD = 0.01


def approx_distinct_companies(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct company names (HyperLogLog++), and the exact row count."""
    named = _stored(spark, root).where(F.col("company_name").isNotNull())
    return named.agg(
        F.approx_count_distinct("company_name", SKETCH_RSD).cast("bigint").alias("companies"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_distinct_links_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Per observation month: exact rows and estimated distinct base links."""
    linked = _stored(spark, root).where(F.col("job_link").isNotNull())
    per_month = linked.groupBy(F.year("as_of").alias("year"), F.month("as_of").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(base_link("job_link"), SKETCH_RSD).alias("estimate"),
    )
    return per_month.select("year", "month", "rows", F.least("estimate", "rows").cast("bigint").alias("postings"))


# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
AGE_QUANTILES = (0.5, 0.9, 0.99)


def approx_posting_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of posting age in days."""
    ages = _stored(spark, root).select(age_days("posted_time", "as_of").alias("age")).where(F.col("age").isNotNull())
    qs = F.percentile_approx("age", list(AGE_QUANTILES), QUANTILE_ACCURACY)
    row = ages.agg(qs.alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in AGE_QUANTILES]).alias("q"), F.col("v").alias("age_days"))
    return row.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.age_days").cast("int").alias("age_days")
    )


def approx_top_companies(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` companies with most stored rows, counted by a sketch of 10,000
    names: one pass, and memory that doesn't grow with the number of companies.
    A count is off by less than a thousandth of all rows."""
    named = _stored(spark, root).where(F.col("company_name").isNotNull())
    top = named.agg(F.call_function("approx_top_k", "company_name", F.lit(k), F.lit(10_000)).alias("top")).select(F.explode("top").alias("entry"))
    counted = top.select(F.col("entry.item").alias("company_name"), F.col("entry.count").alias("postings"))
    return reports.top_k(counted, k)


def near_duplicate_titles(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct titles whose word sets have Jaccard similarity at least
    ``threshold``, found by an exact prefix-filtering join."""
    titles = _stored(spark, root).where(F.col("job_title").isNotNull()).select("job_title").distinct()
    texts = titles.select(F.col("job_title").alias("text"), words_of("job_title").alias("words"))
    pairs = similar_text_pairs(texts, threshold=threshold, work_dir=new_run_dir(spark, "near-duplicates"))
    return pairs.select(F.col("text_a").alias("title_a"), F.col("text_b").alias("title_b"), "similarity")


def company_name_clusters(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Company spellings grouped by shared posting links (connected components)."""
    stored = _stored(spark, root).where(F.col("company_name").isNotNull() & F.col("job_link").isNotNull())
    edges = stored.select("company_name", base_link("job_link").alias("base_link"))
    work_dir = work_dir or new_run_dir(spark, "name-clusters")
    components = connected_components(edges, "company_name", "base_link", work_dir)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_names"))
    rows = stored.groupBy("company_name").agg(F.count(F.lit(1)).alias("rows"))
    return (
        components.join(sizes, "component")
        .join(rows, "company_name")
        .select("company_name", F.col("component").alias("cluster"), "cluster_names", "rows")
    )


def sample_titles_per_category(spark: SparkSession, root: str, size: int = 50, seed: int = 17) -> DataFrame:
    """A reproducible random sample of up to ``size`` analysis rows per job field."""
    rows = cleaning.analysis_rows(_stored(spark, root)).select("id", "job_title")
    labelled = rows.withColumn("category", classify_title("job_title"))
    return sample_per_group(labelled, "category", size, seed).select("id", "category", "job_title")


def learn_title_fields(spark: SparkSession, root: str) -> DataFrame:
    """Predicted job fields for the titles the rules leave as ``Other``.

    Trains on distinct rule-labelled titles of all stored rows (weighted by
    their row count) and scores every distinct ``Other`` title. Returns
    ``job_title, postings, predicted_category, confidence``.
    """
    stored = _stored(spark, root).where(F.col("job_title").isNotNull())
    titles = reports.postings_by(stored, "job_title").withColumn("category", classify_title("job_title"))
    labelled = titles.where(F.col("category") != DEFAULT_LABEL).withColumn("weight", F.col("postings").cast("double"))
    model = fit_title_model(labelled, weight="weight")
    others = titles.where(F.col("category") == DEFAULT_LABEL).select("job_title", "postings")
    return predict_fields(model, others).select("job_title", "postings", "predicted_category", "confidence")
