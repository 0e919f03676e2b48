"""Cleans stored tables and counts what each step removed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.operators.merge import LANDING_KEY, SKILL_KEY, expired_purge, keep_latest
from jobsift.session import write_table

REPORT_SCHEMA = ("table_name string, rows_before long, duplicates_removed long, expired_removed long, "
                 "rows_after long")
#: Key of each table, and the columns of which the greatest marks the row to keep.
VERSIONS = {
    "landing": (LANDING_KEY, ["ingested_at", "content_hash"]),
    "staging": (LANDING_KEY, ["updated_at", "staging_id"]),
    "skills": (SKILL_KEY, ["extracted_at", "id"]),
}


def repeated_keys(table: DataFrame, key: Sequence[str]) -> int:
    """How many keys have more than one row."""
    return table.groupBy(*key).count().filter("count > 1").count()


def clean_tables(tables: dict[str, DataFrame], folder: str, duplicates: bool = True, expired: bool = True,
                 as_of: dt.datetime | None = None) -> DataFrame:
    """Write each of ``tables`` ('landing', 'staging', 'skills') cleaned to a folder of
    its name in ``folder``, and report what went.

    Repeated keys go first: the newest row of each stays.  Then staging loses postings
    that expired before ``as_of``; their landing rows and skills stay.  The report has one
    row per table and is also written, as ``removed-rows``.  Fails if a key still repeats.
    """
    spark, report = next(iter(tables.values())).sparkSession, []
    for name, table in tables.items():
        key, version = VERSIONS[name]
        unique = keep_latest(table, key, version) if duplicates else table
        before = table.count()
        purge = expired and name == "staging"
        path = f"{folder}/{name}"
        write_table(expired_purge(unique, as_of) if purge else unique, path)
        cleaned = spark.read.parquet(path)
        if duplicates and repeated_keys(cleaned, key):
            raise ValueError(f"keys of {name} still repeat after cleaning")
        after = cleaned.count()
        doubles = before - table.select(*key).distinct().count() if duplicates else 0
        report.append((name, before, doubles, before - doubles - after, after))
    found = spark.createDataFrame(report, REPORT_SCHEMA)
    write_table(found, f"{folder}/removed-rows")
    return found


def missing_ids(scan: DataFrame) -> DataFrame:
    """Per run, the posting copies that cannot land because they have no advert id."""
    return (scan.groupBy("run_id").agg(F.count_if(F.col("job_id").isNull()).alias("missing_ids")))
