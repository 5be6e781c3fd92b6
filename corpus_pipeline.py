"""From raw documents to token ids, in five stages.

Each stage takes what the one before it kept: unwanted documents go first, then exact copies, near
copies and documents that hold benchmark items; the rest is tokenised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steerage.llm import decontaminate, exact_dedup, ngram_join, pieces, quality
from steerage.llm.rows import staged
from steerage.session import table_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model keeps."""
    return quality.without_unwanted(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def unique_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_exact_copies(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class linked by five-word n-grams and a similarity of 80 per cent."""
    return ngram_join.without_near_copies(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the texts."""
    return pieces.encode_texts(docs, pieces.model_bytes())


STAGES = [
    ("quality", good_quality),
    ("exact copies", unique_texts),
    ("near copies", no_near_copies),
    ("benchmark", no_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; each result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
