"""Page scans, posting rules and merges on captures made up for the tests,
failed fetches and cut-off bodies included."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.operators import merge, postings
from jobsift.sources import captures

T0 = dt.datetime(2025, 12, 8, 9)
HOUR = dt.timedelta(hours=1)
SCAN = "run_id long, source_name string, page int, pos int, job_id string, total_results long, posting string"


def text(value):
    return json.dumps(value, separators=(",", ":"))


def scan_of(spark, *found):
    """A page scan of run 1 with one posting per argument."""
    return spark.createDataFrame([(1, "board", 1, n, p.get("jobId"), None, text(p))
                                  for n, p in enumerate(found)], SCAN)


def positions(df):
    return sorted(r.pos for r in df.select("pos").collect())


@pytest.fixture(scope="module")
def runs(spark):
    return spark.createDataFrame(
        [(1, "board", 7, 3, T0), (2, "board", 0, 0, T0 + HOUR)],
        "run_id long, source_name string, posted_by_days int, max_results int, started_at timestamp")


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([
        (1, 1, 2, T0, 500, "busy"),
        (2, 1, 2, T0 + HOUR, 200, text({"results": [{"jobId": 1}, {"jobId": "2", "more": {"a": [1]}}],
                                        "totalResults": "7"})),
        (3, 1, 2, T0, 200, text({"results": [{"jobId": 99}]})),
        (4, 1, 3, T0, 200, text({"results": [{"jobId": 1}, {"jobId": None}], "totalResults": 9})),
        (5, 1, 4, T0, 200, text({"results": [{"jobId": 5}]})),
        (6, 1, 5, T0, 200, text({"results": []})),
        (7, 1, 6, T0, 200, text({"results": [{"jobId": 6}]})),
        (8, 2, 1, T0, 200, '{"results":[{"jobId":'),
        (9, 2, 2, T0, 200, text({"results": [{"jobId": 8}]})),
    ], "page_fetch_id long, run_id long, page int, fetched_at timestamp, http_status int, body string")


SCANNED = [(1, "board", 2, 0, "1", 7, '{"jobId":1}'),
           (1, "board", 2, 1, "2", 7, '{"jobId":"2","more":{"a":[1]}}'),
           (1, "board", 3, 0, "1", 9, '{"jobId":1}'), (1, "board", 3, 1, None, 9, '{"jobId":null}'),
           (1, "board", 4, 0, "5", None, '{"jobId":5}'), (2, "board", 2, 0, "8", None, '{"jobId":8}')]


def test_latest_usable_fetch_is_read_up_to_the_empty_page(pages, runs):
    scan = captures.search_page_scan(pages, runs).orderBy("run_id", "page", "pos")
    assert [tuple(r) for r in scan.collect()] == SCANNED


@pytest.mark.parametrize("block", [1, 2, 10_000])
def test_the_page_that_reaches_the_cap_stays_whole(pages, runs, block, monkeypatch):
    monkeypatch.setattr(captures, "PAGE_BLOCK", block)
    capped = captures.capped_page_scan(pages, runs).orderBy("run_id", "page", "pos")
    assert [tuple(r) for r in capped.collect()] == SCANNED[:4] + SCANNED[5:]


def test_rejected_input_is_kept_with_its_reason(pages, runs):
    found = captures.posting_quarantine(pages, runs).orderBy("page_fetch_id")
    assert [tuple(r) for r in found.collect()] == [
        (1, 1, 2, -1, "http_error", "busy"), (4, 1, 3, 1, "missing_id", '{"jobId":null}'),
        (8, 2, 1, -1, "unreadable_body", '{"results":[{"jobId":')]


def test_run_rules(spark, runs):
    scan = scan_of(spark, {"datePosted": "2025-12-01", "expirationDate": "2025-12-08"},
                   {"datePosted": "30/11/2025", "expirationDate": "09/12/2025", "jobId": "a"},
                   {"datePosted": "31/02/2025", "jobId": "A"})
    assert positions(postings.posted_window(scan, runs)) == [0]
    everything = scan.withColumn("run_id", F.lit(2).cast("long"))
    assert positions(postings.posted_window(everything, runs)) == [0, 1, 2]
    # A date without a time is midnight, which is before the run's start.
    assert positions(postings.expiry_filter(scan, runs)) == [1, 2]
    blocked = spark.createDataFrame([("a",), ("a",)], "job_id string")
    assert positions(postings.id_blocklist(scan, blocked)) == [0, 2]


def test_details_overlay_copies_that_need_them(spark):
    own = {"jobDescription": " ab ", "contractType": "temp", "fullTime": True, "extra": {"k": 1}}
    flagged = scan_of(spark, *({**own, "jobId": j} for j in "1234")).withColumn("needs_detail", F.col("pos") < 3)
    details = spark.createDataFrame(
        [(1, "1", "abc", None, False, True, "annual"), (1, "2", "ab", "perm", None, None, None),
         (1, "4", "abcdef", "perm", None, None, None)],
        "run_id long, job_id string, description string, contract_type string, full_time boolean, "
        "part_time boolean, salary_type string")
    merged = postings.detail_merge(flagged, details).orderBy("pos").collect()
    assert [(r.job_description, r.contract_type, r.full_time, r.part_time, r.salary_type, r.enriched)
            for r in merged] == [
        ("abc", None, False, True, "annual", True), (" ab ", "perm", None, None, None, True),
        (" ab ", "temp", True, None, None, False), (" ab ", "temp", True, None, None, False)]
    patched = json.loads(merged[0].posting)
    assert (patched["jobDescription"], patched["fullTime"], patched["extra"]) == ("abc", False, {"k": 1})
    assert json.loads(merged[3].posting) == {**own, "jobId": "4"}


def test_fingerprints_ignore_the_order_of_keys(spark):
    scan = scan_of(spark, {"a": 1, "b": {"c": 2, "d": 3}}, {"b": {"d": 3, "c": 2}, "a": 1}, {"a": 1})
    first, same, other = [r.content_hash for r in postings.content_fingerprint(scan).orderBy("pos").collect()]
    assert first == same != other and len(first) == 64


def test_skill_merge_keeps_ids_and_old_rows(spark):
    old = spark.createDataFrame(
        [(1, "board", "1", "tools", "SQL", T0, "required", None), (5, "board", "2", "tools", "Excel", T0, None, None)],
        schemas.SKILLS)
    new = spark.createDataFrame(
        [("board", "1", "SQL", "data", None, "expert", None), ("board", "1", "sql", "data", None, None, None),
         ("board", "0", "SQL", "data", None, None, None)], schemas.SKILL_ROW)
    now = T0 + HOUR
    merged = merge.skills_upsert(old, new, now).select(
        "id", "job_id", "skill", "category", "importance_level", "proficiency_level",
        F.date_format("extracted_at", "HH").alias("hour"))
    assert [tuple(r) for r in merged.orderBy("id").collect()] == [
        (1, "1", "SQL", "data", None, "expert", "10"), (5, "2", "Excel", "tools", None, None, "09"),
        (6, "0", "SQL", "data", None, None, "10"), (7, "1", "sql", "data", None, None, "10")]


def test_newest_version_of_a_key_stays(spark):
    rows = spark.createDataFrame([("a", 1, "old"), ("a", 2, "new"), ("b", 1, None)], "k string, v int, x string")
    assert sorted(map(tuple, merge.keep_latest(rows, ["k"], ["v"]).collect())) == [("a", 2, "new"), ("b", 1, None)]


def test_the_fields_of_a_posting_are_parsed_once(spark, runs):
    rows = postings.landing_rows(scan_of(spark, {"jobId": "1", "title": "Analyst"}), runs)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert [(r.title, r.employer) for r in rows.collect()] == [("Analyst", None)]


def test_the_body_of_a_page_is_parsed_once(pages):
    plan = captures._page_meta(pages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
