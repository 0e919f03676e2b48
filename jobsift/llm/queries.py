"""The operators over whole tables: each job takes (spark, folder), where the
folder holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as
``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.benchmark_leaks import benchmark_leaks
from jobsift.llm.exact_duplicates import exact_duplicates
from jobsift.llm.filter_audit import filter_interactions
from jobsift.llm.frames import held_out
from jobsift.llm.language_model import fit_ngrams, perplexity_scores
from jobsift.llm.languages import LanguageModel, text_languages
from jobsift.llm.licences import licence_notices
from jobsift.llm.main_text import page_texts
from jobsift.llm.mixing import queued_documents, words_taken
from jobsift.llm.near_duplicates import near_duplicates
from jobsift.llm.quality import quality_scores
from jobsift.llm.repeated_passages import WINDOW, repeated_passages
from jobsift.llm.warc import lookup, write_archive


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, then look each one up in them."""
    pages = read_table(spark, folder, "pages")
    return (lookup(pages, write_archive(pages))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main languages, learned from three quarters of the documents."""
    documents = read_table(spark, folder, "documents")
    test = held_out("doc_id", 2, 4)
    found = text_languages(documents, LanguageModel.fit(documents.filter(~test)))
    return found.select("doc_id", test.alias("held_out"), "lang_pred", "score", "languages")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and expressions of every document."""
    return licence_notices(read_table(spark, folder, "documents"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(read_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores, learned from three quarters of the labels."""
    test = held_out("doc_id", 2, 4)
    scores = quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~test)
    return scores.select("doc_id", test.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return (queued_documents(read_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", words_taken().alias("taken"), "source"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores, learned from six sevenths of the documents."""
    documents = read_table(spark, folder, "documents")
    test = held_out("doc_id", 2, 7)
    scores = perplexity_scores(documents, fit_ngrams(documents.filter(~test)))
    return scores.select("doc_id", test.alias("held_out"), *[c for c in scores.columns if c != "doc_id"])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier one has, and a digest of the rest."""
    documents, shortened = repeated_passages(read_table(spark, folder, "documents"))
    short = shortened.select("place", "text_key", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
    gone = F.col("is_copy") & (F.col("n_words") >= WINDOW)
    return documents.join(short.dropDuplicates(["place", "text_key"]), ["place", "text_key"], "left").select(
        "doc_id", "n_words",
        F.when(gone, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "words_sha256")).alias("kept_sha256"))


def filter_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in every order of applying them."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
