"""Invariants of the merges, the star schema and the plans, on the smallest
sample tables."""

import os

import pytest
from pyspark.sql import functions as F

from jobsift.operators import merge, postings, staging
from jobsift.plans import catalog
from jobsift.sources.captures import read_table, search_page_scan


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _dupes(df, key):
    return df.groupBy(*key).count().filter("count > 1").count()


def test_landing_upsert_one_row_per_key_and_idempotent(spark, folder):
    raw = read_table(spark, folder, "raw_jobs")
    runs = read_table(spark, folder, "search_runs")
    rows = postings.batch_dedupe(postings.landing_rows(
        search_page_scan(read_table(spark, folder, "job_pages"), runs), runs))
    once = merge.landing_upsert(raw, rows, runs)
    twice = merge.landing_upsert(once, rows, runs)
    assert _dupes(once, ["source_name", "job_id"]) == 0
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() >= raw.select("source_name", "job_id").distinct().count()


def test_batch_dedupe_keeps_last_arrival(spark, folder):
    runs = read_table(spark, folder, "search_runs")
    rows = postings.landing_rows(search_page_scan(read_table(spark, folder, "job_pages"), runs), runs)
    last = postings.batch_dedupe(rows)
    assert _dupes(last, ["run_id", "source_name", "job_id"]) == 0
    latest = rows.groupBy("run_id", "source_name", "job_id").agg(
        F.max(F.struct("page", "pos")).alias("m"))
    joined = last.join(latest, ["run_id", "source_name", "job_id"])
    assert joined.filter((F.col("m.page") != F.col("page")) | (F.col("m.pos") != F.col("pos"))).count() == 0


@pytest.mark.parametrize("name", ["staging_rows", "fact_jobs", "skill_context", "dim_location",
                                  "search_page_scan", "title_scores"])
def test_plans_stay_in_the_jvm(spark, folder, name):
    df = getattr(catalog, name)(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_results_do_not_depend_on_partitioning(spark, folder):
    raw = read_table(spark, folder, "raw_jobs")
    a = staging.staging_rows(raw)
    b = staging.staging_rows(raw.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
