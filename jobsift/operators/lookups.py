"""What a run asked for and did not get, and whether detail lookups paid off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift import config
from jobsift.functions.text import strip_ws
from jobsift.operators.postings import truncation_flags
from jobsift.sources.captures import (chosen_fetches, detail_description, fetches_before_end, readable_detail,
                                      result_cap, run_ends, search_page_scan)

MISSING_COLUMNS = ["kind", "run_id", "item", "attempts", "last_status"]


def missing_pages(job_pages: DataFrame, search_runs: DataFrame) -> DataFrame:
    """Result pages that a run should have and no fetch of which can be used.

    A run should have every page it asked for and all pages up to the greatest total
    that it was told, but none after the empty page that ended it or after the page
    that reached its ``max_results``.
    """
    pages = chosen_fetches(job_pages)
    ends = run_ends(pages)
    kept = result_cap(fetches_before_end(pages), search_runs).groupBy("run_id").agg(
        F.sum("n_results").alias("held"), F.max("page").alias("cap_page"))
    last = (search_runs.select("run_id", "results_per_page", "max_results")
            .join(ends, "run_id", "left").join(kept, "run_id", "left")
            .select("run_id", "results_per_page", F.least("end_page", F.when(
                (F.col("max_results") > 0) & (F.col("held") >= F.col("max_results")), F.col("cap_page")))
                .alias("last_page")))
    # Only the numbers of pages grow here: a run's pages are listed up to its last one.
    totals = pages.groupBy("run_id").agg(F.max("total_results").alias("total")).join(last, "run_id")
    wanted = F.least(F.ceil(F.col("total") / F.col("results_per_page")), "last_page")
    listed = (totals.filter((F.col("results_per_page") > 0) & (wanted >= 1))
              .select("run_id", F.explode(F.sequence(F.lit(1).cast("long"), wanted)).alias("page")))
    found = pages.select("run_id", F.col("page").cast("long").alias("page"), "page_fetch_id", "attempts", "last_status")
    return (listed.join(found, ["run_id", "page"], "full_outer").filter("page_fetch_id is null")
            .join(last.select("run_id", "last_page"), "run_id", "left")
            .filter("last_page is null or page <= last_page")
            .select(F.lit("page").alias("kind"), "run_id", F.col("page").cast("string").alias("item"),
                    F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status"))


def missing_details(job_details: DataFrame) -> DataFrame:
    """Adverts that a run looked up in vain, but for those whose last answer was 404,
    since these adverts are gone."""
    looked_up = job_details.select(
        "run_id", strip_ws(F.col("job_id")).alias("item"), readable_detail().alias("found"),
        F.struct("fetched_at", "detail_fetch_id").alias("fetch"), "http_status")
    return (looked_up.groupBy("run_id", "item")
            .agg(F.max("found").alias("found"), F.count(F.lit(1)).alias("attempts"),
                 F.max_by("http_status", "fetch").alias("last_status"))
            .filter(~F.col("found") & (F.col("last_status") != 404))
            .withColumn("kind", F.lit("detail")).select(*MISSING_COLUMNS))


def refetch_list(job_pages: DataFrame, job_details: DataFrame, search_runs: DataFrame) -> DataFrame:
    """Every page and advert detail to fetch again: ``kind`` ('page' or 'detail'),
    ``run_id``, ``item`` (page number or advert id), ``attempts`` so far and the
    ``last_status``, null if it was never tried."""
    return missing_pages(job_pages, search_runs).unionByName(missing_details(job_details))


def length_band(length: Column) -> Column:
    """The band of a page copy's description length; 'none' without a copy."""
    return (F.when(length.isNull(), F.lit("none")).when(length == 0, F.lit("0"))
            .when(length < 50, F.lit("1-49")).when(length < 200, F.lit("50-199"))
            .when(length == config.STUB_LENGTH, F.lit(str(config.STUB_LENGTH)))
            .when(length < 500, F.lit("200-499")).otherwise(F.lit("500+")))


def detail_lookup_yield(job_details: DataFrame, job_pages: DataFrame, search_runs: DataFrame) -> DataFrame:
    """How often detail lookups returned a longer text, per run and length of the
    description on the result page.

    A lookup belongs to the run's last copy of its advert.  All lookups count, those
    without a copy in band 'none', where none can be longer.
    """
    copies = (truncation_flags(search_page_scan(job_pages, search_runs)).filter("job_id is not null")
              .groupBy("run_id", "job_id")
              .agg(F.max_by("desc_length", F.struct("page", "pos")).alias("desc_length")))
    lookups = job_details.select(
        "run_id", strip_ws(F.col("job_id")).alias("job_id"), readable_detail().alias("found"),
        F.length(detail_description()).alias("detail_length")).join(copies, ["run_id", "job_id"], "left")
    gain = F.col("detail_length") - F.col("desc_length")
    gained = F.when(F.col("found") & (gain > 0), gain)
    return (lookups.groupBy("run_id", length_band(F.col("desc_length")).alias("length_band"))
            .agg(F.count(F.lit(1)).alias("lookups"), F.count_if(~F.col("found")).alias("failed"),
                 F.count(gained).alias("longer"), F.avg(gained).alias("mean_gain"))
            .select("run_id", "length_band", "lookups", "failed", "longer",
                    (F.col("longer") / F.col("lookups")).alias("longer_share"), "mean_gain"))
