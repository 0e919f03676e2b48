"""What an advert said, and when: versions of its content over all observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.functions.dates import parse_posting_date
from jobsift.functions.text import first_nonempty
from jobsift.operators.postings import fields

KEY = ["source_name", "job_id"]
OBSERVED = ["at", "tier", "content_hash", "run_id"]
CONTENT = ["title", "employer", "location", "salary_min", "salary_max", "expires_at", "description"]


def advert_content(posting: Column) -> list[Column]:
    """The seven values whose change makes a new version, read from the posting."""
    p = fields(posting)
    return [
        first_nonempty(p.getField("jobTitle"), p.getField("title")).alias("title"),
        first_nonempty(p.getField("employerName"), p.getField("employer"), p.getField("company")).alias("employer"),
        first_nonempty(p.getField("locationName"), p.getField("location")).alias("location"),
        p.getField("minimumSalary").try_cast(schemas.MONEY).alias("salary_min"),
        p.getField("maximumSalary").try_cast(schemas.MONEY).alias("salary_max"),
        parse_posting_date(p.getField("expirationDate")).alias("expires_at"),
        p.getField("jobDescription").alias("description"),
    ]


def observations(landing: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Every time an advert was seen, with its posting (``raw``).

    ``landing`` rows were observed when they were ingested, ``run_rows`` (one per run
    and advert) when their run started.  ``OBSERVED`` puts an advert's observations in
    order: at equal times landing rows come first, by content hash, then runs by id.
    """
    return (landing.select(*KEY, F.col("ingested_at").alias("at"), F.lit(0).alias("tier"), "content_hash",
                           F.lit(None).cast("long").alias("run_id"), "raw")
            .unionByName(run_rows.select(*KEY, F.col("ingested_at").alias("at"), F.lit(1).alias("tier"),
                                         F.lit(None).cast("string").alias("content_hash"), "run_id", "raw")))


def posting_history(landing: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Every version of every advert, numbered from 1, over its ``observations``.

    A version starts with the first observation and wherever the content differs from
    the observation before, also when it returns to what it once was.  ``valid_to`` is the
    start of the next version, null for the last; ``observations`` counts all rows that
    showed the version.

    All steps share one shuffle, on the advert.
    """
    observed = observations(landing, run_rows).select(*KEY, *OBSERVED, *advert_content(F.col("raw")))
    advert = Window.partitionBy(*KEY)
    in_order = advert.orderBy(*OBSERVED)
    content = F.struct(*CONTENT)
    starts = (observed
              .withColumn("seen", F.row_number().over(in_order))
              .withColumn("before", F.lag(content).over(in_order))
              .withColumn("all_seen", F.count(F.lit(1)).over(advert))
              .filter((F.col("seen") == 1) | ~F.col("before").eqNullSafe(content)))
    by_start = advert.orderBy("seen")
    return starts.select(
        *KEY, F.row_number().over(by_start).alias("version"), F.col("at").alias("valid_from"),
        F.lead("at").over(by_start).alias("valid_to"),
        (F.coalesce(F.lead("seen").over(by_start), F.col("all_seen") + 1) - F.col("seen")).alias("observations"),
        *CONTENT)
