"""The daily ingest, for a scheduler to start:

    spark-submit --py-files jobsift.zip jobsift/plans/daily.py CAPTURES OUTPUT [--previous OUTPUT] [--title-model FOLDER]

``CAPTURES`` holds the day's ``search_runs``, ``job_pages``, ``job_details``
and ``blocked_jobs``.  ``--previous`` names the output of the day before, whose
tables are carried on; without it the landing table ``raw_jobs`` of the captures
is the start.  With ``--title-model`` the newest title model in that folder picks the
postings to keep, in place of the word rule.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from jobsift.operators.relevance import fit_or_load, load_model
from jobsift.plans.pipeline import IngestResult, ingest_run
from jobsift.session import build_session, write_table
from jobsift.sources.captures import read_table


def daily_ingest(spark: SparkSession, captures: str, output: str, previous: str | None = None,
                 title_model: str | None = None) -> IngestResult:
    """Ingest every captured run and write ``landing``, ``staging``, ``skills``,
    ``runs`` and ``quality-reports`` to ``output``, a folder that is new.  The rows
    derived from landing are written too, so that the next day derives only its own.

    ``title_model`` names a folder of title models.  While it holds none, one is fitted
    on the staging table of the day before; without postings there, the word rule decides.
    """
    pages = [read_table(spark, captures, name)
             for name in ("job_pages", "search_runs", "job_details", "blocked_jobs")]
    staging = skills = derived = model = None
    if previous:
        landing, staging, skills, *derived = (spark.read.parquet(f"{previous}/{name}") for name in (
            "landing", "staging", "skills", "derived", "derived-skills"))
    else:
        landing = read_table(spark, captures, "raw_jobs")
    if title_model:
        known = staging is not None and not staging.isEmpty()
        model = fit_or_load(staging, title_model) if known else load_model(spark, title_model)
    result = ingest_run(spark, *pages, landing, title_model=model, folder=output,
                        old_staging=staging, old_skills=skills, derived=derived)
    for name in ("landing", "staging", "skills", "runs"):
        write_table(getattr(result, name), f"{output}/{name}")
    for table, name in zip(result.derived, ("derived", "derived-skills")):
        write_table(table, f"{output}/{name}")
    return result


def main() -> None:
    parser = argparse.ArgumentParser(description="Ingest a day's captured job pages.")
    parser.add_argument("captures")
    parser.add_argument("output")
    parser.add_argument("--previous", help="output folder of the day before")
    parser.add_argument("--title-model", help="folder of title models")
    args = parser.parse_args()
    daily_ingest(build_session("jobsift-daily"), args.captures, args.output, args.previous, args.title_model)


if __name__ == "__main__":
    main()
