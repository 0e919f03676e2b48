"""Derived tables follow a changed landing table, and are derived once."""

import os

from pyspark.sql import functions as F

from jobsift.functions.ranking import number_rows
from jobsift.plans import catalog
from jobsift.session import new_output_dir


def test_changed_input_is_read_again(spark, data_dir):
    folder = new_output_dir(spark, "changing")
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "raw_jobs.parquet"))
    one = rows.select("job_id").distinct().orderBy("job_id").limit(1)
    rows.join(one, "job_id", "left_anti").select(*rows.columns).write.parquet(f"{folder}/raw_jobs.parquet")
    before = catalog.salary_annualize(spark, folder).count()
    rows.join(one, "job_id").select(*rows.columns).write.mode("append").parquet(f"{folder}/raw_jobs.parquet")
    assert catalog.salary_annualize(spark, folder).count() == before + 1


def test_rows_are_derived_once_to_be_numbered(spark):
    derived = spark.sparkContext.accumulator(0)

    def derive(value):
        derived.add(1)
        return value

    rows = spark.range(100).select(F.udf(derive, "long")("id").alias("value"))
    numbered = number_rows(rows, [F.col("value").desc()], "n")
    assert {(r.value, r.n) for r in numbered.collect()} == {(99 - n, n + 1) for n in range(100)}
    assert derived.value == 100
