"""Captured search pages and detail records, read as posting rows.

The search service returns pages of postings; each fetch of a page is kept as
one row with its raw JSON body.  These jobs turn the captures into one row per
posting copy (``search_page_scan``) and one typed row per detail record
(``job_detail_scan``), and list what cannot be used (``posting_quarantine``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.functions.text import strip_ws
from jobsift.session import saved, spread

SCAN_COLUMNS = ["run_id", "source_name", "page", "pos", "job_id", "total_results", "posting"]
#: Pages of a run whose results one task adds up in order.
PAGE_BLOCK = 10_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One captured table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _readable_page(body: Column) -> Column:
    """True when the body is a JSON object whose ``results`` is an array."""
    parsed = F.try_parse_json(body)
    return F.try_variant_get(parsed, "$.results", "array<variant>").isNotNull()


def _whole_number(text: Column) -> Column:
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def _page_meta(job_pages: DataFrame) -> DataFrame:
    """Per fetch: is it usable, how many postings does it hold, and how many exist."""
    # A column of its own: Spark would parse the body again for each field.
    body = F.col("_parsed")
    return job_pages.withColumn("_parsed", F.from_json("body", schemas.PAGE_BODY)).select(
        "page_fetch_id", "run_id", "page", "fetched_at", "http_status",
        ((F.col("http_status") == 200) & _readable_page(F.col("body"))).alias("usable"),
        F.size(body.getField("results")).alias("n_results"),
        _whole_number(body.getField("totalResults")).alias("total_results"),
    )


def chosen_fetches(job_pages: DataFrame) -> DataFrame:
    """One small row per run and page with the fetch to read: the latest usable
    one (greatest fetched_at, then page_fetch_id), or null without one.

    ``attempts``, ``last_status`` and ``total_results`` (the greatest that a usable
    fetch states) describe all fetches of the page.  The rows are written once, so
    that bodies are read for them a single time.
    """
    latest = F.struct("fetched_at", "page_fetch_id")
    return saved(_page_meta(job_pages).groupBy("run_id", "page")
                 .agg(F.max_by(F.struct("page_fetch_id", "n_results"), F.when(F.col("usable"), latest)).alias("f"),
                      F.count(F.lit(1)).alias("attempts"), F.max_by("http_status", latest).alias("last_status"),
                      F.max(F.when(F.col("usable"), F.col("total_results"))).alias("total_results"))
                 .select("run_id", "page", "f.*", "attempts", "last_status", "total_results"), "pages")


def run_ends(pages: DataFrame) -> DataFrame:
    """The page (``end_page``) that ends each run: the first without results after
    the run's lowest page.  ``pages`` is ``chosen_fetches``."""
    first = pages.groupBy("run_id").agg(F.min("page").alias("first_page"))
    return (pages.filter("n_results = 0").join(first, "run_id").filter("page > first_page")
            .groupBy("run_id").agg(F.min("page").alias("end_page")))


def scanned_fetches(job_pages: DataFrame) -> DataFrame:
    """The fetch chosen for every page that a run's scan reads: its usable pages,
    upward from the lowest, before the one that ends the run."""
    return fetches_before_end(chosen_fetches(job_pages))


def fetches_before_end(pages: DataFrame) -> DataFrame:
    """``scanned_fetches`` of pages that ``chosen_fetches`` gave."""
    return (
        pages.join(run_ends(pages), "run_id", "left")
        .filter(F.col("page_fetch_id").isNotNull()
                & (F.col("end_page").isNull() | (F.col("page") < F.col("end_page"))))
        .select("page_fetch_id", "run_id", "page", "n_results")
    )


def result_cap(fetches: DataFrame, search_runs: DataFrame) -> DataFrame:
    """Keep whole pages until a run's max_results is reached.

    ``fetches`` is ``scanned_fetches``.  The cap is checked between pages: a
    page is kept when the run's earlier pages hold fewer results than the cap,
    so the page that reaches it is kept whole.  A cap of 0 keeps everything.
    Results are added up in blocks of pages, so a long run is spread over tasks.
    """
    blocked = fetches.withColumn("block", F.floor(F.col("page") / PAGE_BLOCK))
    blocks = blocked.groupBy("run_id", "block").agg(F.sum("n_results").alias("held"))
    blocks = blocks.select("run_id", "block", (F.sum("held").over(
        Window.partitionBy("run_id").orderBy("block")) - F.col("held")).alias("held_before"))
    earlier = Window.partitionBy("run_id", "block").orderBy("page").rowsBetween(
        Window.unboundedPreceding, -1)
    cap = F.coalesce(F.col("max_results"), F.lit(0))
    return (
        blocked.withColumn("in_block", F.coalesce(F.sum("n_results").over(earlier), F.lit(0)))
        .join(blocks, ["run_id", "block"])
        .withColumn("before", F.col("held_before") + F.col("in_block"))
        .join(search_runs.select("run_id", "max_results").distinct(), "run_id", "left")
        .filter((cap == 0) | (F.col("before") < cap))
        .select(*fetches.columns)
    )


def _posting_rows(job_pages: DataFrame, fetches: DataFrame, search_runs: DataFrame) -> DataFrame:
    bodies = spread(job_pages.select("page_fetch_id", "body").join(
        fetches.select("page_fetch_id", "run_id", "page"), "page_fetch_id", "inner"), "page_fetch_id")
    # Each body is parsed once: a plain explode would parse it again to see if it has results.
    exploded = bodies.withColumn("body", F.from_json("body", schemas.PAGE_BODY)).select(
        "page_fetch_id", "run_id", "page",
        F.col("body.totalResults").alias("total_raw"),
        F.posexplode_outer("body.results").alias("pos", "posting"),
    ).filter("pos IS NOT NULL")
    runs = search_runs.select("run_id", "source_name")
    return exploded.join(runs, "run_id", "left").select(
        "page_fetch_id", "run_id", "source_name",
        F.col("page").cast("int").alias("page"),
        F.col("pos").cast("int").alias("pos"),
        F.from_json("posting", "jobId string").getField("jobId").alias("job_id"),
        _whole_number(F.col("total_raw")).alias("total_results"),
        "posting",
    )


def search_page_scan_with_fetch(job_pages: DataFrame, search_runs: DataFrame) -> DataFrame:
    """``search_page_scan`` plus the page_fetch_id each row came from."""
    return _posting_rows(job_pages, scanned_fetches(job_pages), search_runs)


def search_page_scan(job_pages: DataFrame, search_runs: DataFrame) -> DataFrame:
    """One row per posting copy on the scanned pages, keyed (run_id, page, pos).

    Failed or unreadable fetches are skipped, each run ends at its first empty
    page after its lowest page, and repeated postings are kept.  Each posting
    stays JSON text with every key it had.
    """
    return search_page_scan_with_fetch(job_pages, search_runs).select(*SCAN_COLUMNS)


def capped_page_scan(job_pages: DataFrame, search_runs: DataFrame) -> DataFrame:
    """``search_page_scan`` up to each run's max_results; bodies of pages
    beyond it are not read as postings."""
    fetches = result_cap(scanned_fetches(job_pages), search_runs)
    return _posting_rows(job_pages, fetches, search_runs).select(*SCAN_COLUMNS)


def readable_detail() -> Column:
    """True for a successful detail fetch whose body is a JSON object."""
    is_object = F.schema_of_variant(F.try_parse_json("body")).startswith("OBJECT")
    return F.coalesce((F.col("http_status") == 200) & is_object, F.lit(False))


def detail_description() -> Column:
    """The description in a detail fetch's body, without outer white space."""
    return strip_ws(F.from_json("body", schemas.DETAIL_BODY).getField("jobDescription"))


def job_detail_scan(job_details: DataFrame) -> DataFrame:
    """One typed row per successful detail fetch, keyed (run_id, job_id).

    A fetch with a status other than 200, or whose body is not a JSON object,
    gives no row, which downstream counts as a failed lookup.
    """
    parsed = job_details.select(
        "run_id", "job_id", "fetched_at", "http_status", "body",
        F.from_json("body", schemas.DETAIL_BODY).alias("d"),
    )
    return parsed.filter(readable_detail()).select(
        "run_id",
        strip_ws(F.col("job_id")).alias("job_id"),
        strip_ws(F.col("d.jobDescription")).alias("description"),
        F.col("d.contractType").alias("contract_type"),
        F.col("d.fullTime").try_cast("boolean").alias("full_time"),
        F.col("d.partTime").try_cast("boolean").alias("part_time"),
        F.col("d.salaryType").alias("salary_type"),
        "fetched_at",
    )


def posting_quarantine(job_pages: DataFrame, search_runs: DataFrame) -> DataFrame:
    """Every fetch and posting copy that ingestion rejects, with the reason.

    Page-level items carry pos -1: 'http_error' for a non-200 status,
    'unreadable_body' for a 200 whose body is not an object with a results
    array.  Posting copies without an advert id are 'missing_id'.  Failed
    fetches are listed even when a retry later succeeded.  ``rejected`` holds
    the page body or posting as it came.
    """
    pages = job_pages.select(
        "page_fetch_id", "run_id", F.col("page").cast("int").alias("page"),
        F.lit(-1).alias("pos"),
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~_readable_page(F.col("body")), F.lit("unreadable_body")).alias("reason"),
        F.col("body").alias("rejected"),
    ).filter(F.col("reason").isNotNull())
    postings = (
        search_page_scan_with_fetch(job_pages, search_runs)
        .filter(F.col("job_id").isNull())
        .select("page_fetch_id", "run_id", "page", "pos", F.lit("missing_id").alias("reason"),
                F.col("posting").alias("rejected"))
    )
    return pages.unionByName(postings)

