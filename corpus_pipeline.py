"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept, and its result is
written as Parquet before the next one starts, so losing an executor repeats no
earlier stage. Every run works in a folder of its own and starts from the documents.

NULL, empty and very short texts fail the quality rules. Of repeated rows one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.llm import mixing, neardup, packing, quality, secrets
from hirescope.sources.workspace import materialize, new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality.keep_good(docs, quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return neardup.keep_one_per_class(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets inside the texts by a mark."""
    return secrets.redact_secrets(docs, secrets.fit_on(docs))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thins out domains that exceed their share of the corpus."""
    return mixing.mix_documents(docs, mixing.labelled_domains(spark.read.parquet(f"{sf_dir}/labels.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokenised documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs, work = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{work}/{name}")
    return docs
