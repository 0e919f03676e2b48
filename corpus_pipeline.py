"""From raw documents to a training corpus.

Poor texts go, then exact copies, near copies and texts that hold items of the
evaluation benchmark; what is left is mixed to the sources' target weights.
Each stage reads what the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.llm.benchmark_leaks import without_leaks
from jobsift.llm.exact_duplicates import distinct_documents
from jobsift.llm.mixing import mix_sources
from jobsift.llm.near_duplicates import without_near_duplicates
from jobsift.llm.quality import fit_quality, good_documents
from jobsift.session import new_output_dir


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return good_documents(docs, fit_quality(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text, that with the largest id."""
    return distinct_documents(docs).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each class of near duplicates, that with the smallest id."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed documents in serving order, repeats included."""
    return mix_sources(docs)


STAGES = [
    ("quality", drop_poor_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; every stage's result is a table of its own."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
