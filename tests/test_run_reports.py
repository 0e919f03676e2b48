"""Counts per search run and the daily ingest, on captures made up for the test."""

import datetime as dt
import json

import pytest
from jobsift.plans.daily import daily_ingest
from jobsift.session import new_output_dir

T0 = dt.datetime(2025, 12, 1, 9)
LONG = "SQL " * 200


def posting(job_id, title="Data Analyst", text=LONG, **more):
    return {"jobId": job_id, "jobTitle": title, "jobDescription": text, **more}


@pytest.fixture(scope="module")
def captures(spark):
    folder = new_output_dir(spark, "captures")
    first = [posting(1), posting(2, "Chef"), posting(3, expirationDate="2025-11-01"), posting(4),
             posting(5, text="Short"), posting(6, text="Short"), posting(None)]
    bodies = [json.dumps({"results": r}) for r in (first, [posting(1, text=None)], [posting(9)])]
    tables = {
        # Run 1 reads at most eight results, so its third page is left out.
        "search_runs": ([(1, "board", 0, 8, T0), (2, "board", 0, 0, T0)],
                        "run_id long, source_name string, posted_by_days int, max_results int, "
                        "started_at timestamp"),
        "job_pages": ([(n, 1, n, T0, 200, body) for n, body in enumerate(bodies, 1)]
                      + [(4, 2, 1, T0, 500, "busy")],
                      "page_fetch_id long, run_id long, page int, fetched_at timestamp, "
                      "http_status int, body string"),
        "job_details": ([(1, "5", T0, 200, json.dumps({"jobId": 5, "jobDescription": LONG}))],
                        "run_id long, job_id string, fetched_at timestamp, http_status int, body string"),
        "blocked_jobs": ([("4",)], "job_id string"),
        "raw_jobs": ([], "source_name string, job_id string, title string, employer string, "
                         "location string, posted_at timestamp, expires_at timestamp, "
                         "date_modified timestamp, raw string, content_hash string, "
                         "ingested_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


COUNTS = {"run_id": 1, "fetched": 8, "title_kept": 7, "expired": 1, "blocked": 1, "needs_detail": 3,
          "enriched": 1, "failed": 2, "missing_id": 1, "landed": 3, "staged": 2}


def test_daily_ingest_carries_on_from_the_day_before(spark, captures):
    first, second = (new_output_dir(spark, "day") for _ in range(2))
    daily_ingest(spark, captures, first)
    daily_ingest(spark, captures, second, previous=first)

    def ids(folder):
        table = spark.read.parquet(f"{folder}/staging")
        return sorted(tuple(r) for r in table.select("job_id", "staging_id").collect())

    assert ids(first) == ids(second) == [("5", 1), ("6", 2)]
    assert spark.read.parquet(f"{second}/landing").count() == 3
    assert [r.landed for r in spark.read.parquet(f"{second}/runs").orderBy("run_id").collect()] == [3, 0]
    assert spark.read.parquet(f"{second}/quality-reports").filter("report = 'uniqueness_audit'").count() > 0
