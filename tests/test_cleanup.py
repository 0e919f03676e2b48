"""Cleaning stored tables, and rows assembled from landing payloads.  All rows are made up
for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from jobsift import schemas
from jobsift.operators.cleanup import clean_tables, missing_ids
from jobsift.operators.dimensions import dim_job_text, dim_jobtype
from jobsift.operators.staging import staging_flatten, staging_rows
from jobsift.session import new_output_dir

NOW = dt.datetime(2025, 12, 8, 12)


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows],
                                 "struct<" + ",".join(f"`{f.name}`:{f.dataType.simpleString()}"
                                                      for f in schema.fields) + ">")


def test_cleaning_counts_what_it_removes(spark):
    old, new = NOW - dt.timedelta(days=2), NOW - dt.timedelta(days=1)
    key = {"source_name": "a", "job_id": "1"}
    tables = {
        "landing": table(spark, schemas.LANDING, [
            {**key, "ingested_at": old, "content_hash": "z", "title": "old"},
            {**key, "ingested_at": new, "content_hash": "y", "title": "new"},
            {**key, "ingested_at": new, "content_hash": "y", "title": "new"},
            {"source_name": "A", "job_id": "1", "ingested_at": old, "content_hash": "x"}]),
        "staging": table(spark, schemas.STAGING, [
            {**key, "staging_id": 1, "updated_at": old, "expires_at": None},
            {**key, "staging_id": 1, "updated_at": new, "expires_at": old},
            {"source_name": "a", "job_id": "2", "staging_id": 2, "updated_at": new, "expires_at": NOW},
            {"source_name": "a", "job_id": "3", "staging_id": 3, "updated_at": new}]),
        "skills": table(spark, schemas.SKILLS, []),
    }
    folder = new_output_dir(spark, "cleanup")
    want = {"landing": (4, 2, 0, 2), "staging": (4, 1, 1, 2), "skills": (0, 0, 0, 0)}
    assert {r.table_name: tuple(r)[1:] for r in clean_tables(tables, folder, as_of=NOW).collect()} == want
    cleaned = {name: spark.read.parquet(f"{folder}/{name}") for name in tables}
    assert {(r.source_name, r.title) for r in cleaned["landing"].collect()} == {("a", "new"), ("A", None)}
    assert {r.job_id for r in cleaned["staging"].collect()} == {"2", "3"}
    assert spark.read.parquet(f"{folder}/removed-rows").count() == 3
    again = clean_tables(cleaned, new_output_dir(spark, "cleanup"), as_of=NOW)
    assert all(r.duplicates_removed == r.expired_removed == 0 for r in again.collect())


def test_copies_without_an_id_are_counted(spark):
    scan = spark.createDataFrame([(1, None), (1, None), (1, "7"), (2, "8")], "run_id long, job_id string")
    assert {tuple(r) for r in missing_ids(scan).collect()} == {(1, 2), (2, 0)}


@pytest.fixture(scope="module")
def landing(spark):
    posting = {"jobTitle": "Senior Data Analyst", "employerName": "Made Up Ltd", "employerId": "17",
               "locationName": "remote", "minimumSalary": 300, "maximumSalary": 400.5, "jobUrl": "u",
               "applications": "12", "fullTime": True, "contractType": "contract", "expirationDate": "x",
               "jobDescription": "Contract, work from home. Paying £300 - £400 per day. Full time."}
    rows = [("a", "1", NOW, "h", posting), ("a", "1", NOW - dt.timedelta(days=1), "h", posting | {"jobTitle": "Old data"}),
            ("a", "2", NOW, "h", {"jobTitle": "Data clerk"}), ("a", "3", NOW, "h", posting | {"jobTitle": "Chef"})]
    return table(spark, schemas.LANDING, [
        {"source_name": s, "job_id": i, "ingested_at": t, "content_hash": h, "raw": json.dumps(p), "posted_at": t}
        for s, i, t, h, p in rows])


def test_flat_rows_hold_typed_payload_fields(landing):
    found = {(r.job_title, r.ingested_at): r for r in staging_flatten(landing).collect()}
    assert sorted(t for t, _ in found) == ["Chef", "Old data", "Senior Data Analyst"]
    row = found["Senior Data Analyst", NOW]
    assert (row.employer_id, row.salary_min, row.salary_max, row.applications, row.full_time, row.part_time) == (
        17, Decimal("300"), Decimal("400.5"), 12, True, None)


def test_staged_row_is_assembled_from_the_newest_payload(spark, landing):
    [row] = staging_rows(landing).collect()
    assert row.asDict() == {
        "source_name": "a", "job_id": "1", "job_title": "Senior Data Analyst", "employer_name": "Made Up Ltd",
        "employer_id": 17, "location_name": "Remote/Flexible", "salary_min": Decimal("78000"), "salary_max": Decimal("104130"),
        "job_url": "u", "applications": 12, "job_description":
            "Contract, work from home. Paying £300 - £400 per day. Full time.", "posted_at": NOW, "expires_at": None,
        "work_location_type": "remote", "seniority_level": "senior", "job_role_category": "Analyst",
        "contract_type": "contract", "full_time": True, "part_time": False, "salary_type": "per day"}
