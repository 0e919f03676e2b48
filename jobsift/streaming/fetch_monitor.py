"""How many page and detail requests each board throttles or fails, hour by hour.

Both capture tables are followed as streams of files.  The counts live in the query's
state, one row per run, kind and hour, so they survive a restart and late requests still
count in their own hour; there is no watermark.  Every batch writes all counts so far to
a folder named by its id, and the report reads the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.session import complete_tables
from jobsift.sources.captures import _readable_page, readable_detail
from jobsift.streaming.incremental import _write_once

HOUR = ["run_id", "kind", "hour_start"]
OUTCOMES = ["usable", "gone", "throttled", "failed"]
COUNTS = ("run_id long, kind string, hour_start timestamp, requests long, "
          "usable long, gone long, throttled long, failed long")


def request_outcomes(job_pages: DataFrame, job_details: DataFrame) -> DataFrame:
    """One row per request with its run, kind, hour and ``outcome``.

    'throttled' is status 429, 'gone' an advert that was withdrawn, 'usable' an answer
    that can be read, and 'failed' everything else.
    """
    def requests(captures: DataFrame, kind: str, readable) -> DataFrame:
        status = F.col("http_status")
        return captures.select(
            "run_id", F.lit(kind).alias("kind"), F.date_trunc("hour", "fetched_at").alias("hour_start"),
            F.when(status == 429, F.lit("throttled"))
            .when((status == 404) & F.lit(kind == "detail"), F.lit("gone"))
            .when((status == 200) & readable, F.lit("usable"))
            .otherwise(F.lit("failed")).alias("outcome"))

    return requests(job_pages, "page", _readable_page(F.col("body"))).unionByName(
        requests(job_details, "detail", readable_detail()))


def hourly_report(counts: DataFrame, search_runs: DataFrame) -> DataFrame:
    """Counts of all runs of a board added up, with the share of throttled and failed
    requests.  ``source_name`` is null for requests of unknown runs."""
    boards = search_runs.select("run_id", "source_name").distinct()
    return (counts.join(boards, "run_id", "left").groupBy("source_name", "kind", "hour_start")
            .agg(*(F.sum(c).alias(c) for c in ["requests", *OUTCOMES]))
            .withColumn("failed_share", (F.col("throttled") + F.col("failed")) / F.col("requests")))


def fetch_monitor(spark: SparkSession, pages_path: str, details_path: str, search_runs: DataFrame,
                  state_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Count every request that has arrived and return the report per board, kind and hour.

    ``state_dir`` (in shared storage) holds the checkpoint and the counts; running again
    with the same folder adds only the files that are new.
    """
    pages, details = (
        spark.readStream.schema(spark.read.parquet(path).schema)
        .option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
        for path in (pages_path, details_path))
    counts = request_outcomes(pages, details).groupBy(*HOUR).agg(
        F.count(F.lit(1)).alias("requests"), *(F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES))
    store = f"{state_dir}/counts"
    query = (counts.writeStream.outputMode("complete")
             .foreachBatch(lambda batch, batch_id: _write_once(batch, store, batch_id))
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    versions = complete_tables(spark, store)
    newest = spark.read.parquet(f"{store}/{versions[-1]}") if versions else spark.createDataFrame([], COUNTS)
    return hourly_report(newest, search_runs)
