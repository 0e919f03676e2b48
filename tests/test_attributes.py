"""Location, employment, work mode, seniority, role, job type, title rule,
truncation and date rules on hand-traced values."""

import datetime as dt

from pyspark.sql import functions as F
from jobsift.functions.text import title_case_runs
from jobsift.operators import postings


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["o"] for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_title_rule(spark):
    cases = {"Data Analyst": True, "Internal Data Analyst": True, "Fabric Technician": True,
             "Trainee Data Analyst": False, "Database Administrator": False,
             "Billing Clerk": False, "": False, None: False, "QA Data Tester": False}
    assert _one_col(spark, list(cases), postings.title_passes) == list(cases.values())


def test_truncation_flags(spark):
    descs = ["x" * 199, "y" * 453, "z" * 199 + ".", ("w " * 150)[:291] + " read more",
             "v" * 597 + "..."]
    rows = spark.createDataFrame(
        [(1, i, 0, "1", None, '{"jobDescription": "%s"}' % d) for i, d in enumerate(descs)],
        "run_id bigint, page int, pos int, job_id string, total_results bigint, posting string")
    out = postings.truncation_flags(rows.withColumn("source_name", F.lit("board_a")))
    got = [(r["is_truncated"], r["needs_detail"]) for r in out.orderBy("page").collect()]
    assert got == [(True, True), (True, True), (False, False), (True, True), (True, False)]


def test_title_case_runs(spark):
    got = _one_col(spark, ["stoke-on-trent", "LONDON", "st. albans 2", None], title_case_runs)
    assert got == ["Stoke-On-Trent", "London", "St. Albans 2", None]
