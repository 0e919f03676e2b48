"""Version histories, missing fetches and the yield of detail lookups, on captures made
up for the test."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from jobsift.operators.history import posting_history
from jobsift.operators.lookups import detail_lookup_yield, length_band, refetch_list
from jobsift.sources.captures import job_detail_scan, search_page_scan

T0 = dt.datetime(2025, 12, 1, 9)
RUNS = "run_id long, source_name string, results_per_page int, max_results int, started_at timestamp"
PAGES = "page_fetch_id long, run_id long, page int, fetched_at timestamp, http_status int, body string"
DETAILS = "detail_fetch_id long, run_id long, job_id string, fetched_at timestamp, http_status int, body string"


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_versions_start_where_content_changes(spark):
    def raw(**more):
        return json.dumps({"jobTitle": "Data Analyst", "minimumSalary": 30000, **more})

    landing = spark.createDataFrame([
        ("a", "1", at(0), "h2", raw(applications=4)), ("a", "1", at(0), "h1", raw(title="unused")),
        ("a", "1", at(5), "h1", raw(minimumSalary="oops")),
        ("A", "1", at(0), "h1", raw())], "source_name string, job_id string, ingested_at timestamp, content_hash string, raw string")
    runs = spark.createDataFrame([
        (2, "a", "1", at(5), raw()), (1, "a", "1", at(5), raw(minimumSalary=None)),
        (3, "a", "1", at(9), raw(jobDescription="New", employer="E", expirationDate="31/12/2025"))],
        "run_id long, source_name string, job_id string, ingested_at timestamp, raw string")
    found = posting_history(landing.repartition(3), runs).orderBy("source_name", "job_id", "version").collect()
    assert [tuple(r)[:6] for r in found] == [
        ("A", "1", 1, at(0), None, 1),
        ("a", "1", 1, at(0), at(5), 2),
        ("a", "1", 2, at(5), at(5), 2),  # an unreadable amount equals a missing one
        ("a", "1", 3, at(5), at(9), 1),  # back to what it was
        ("a", "1", 4, at(9), None, 1)]
    assert found[1].salary_min == Decimal("30000") and found[2].salary_min is None
    assert tuple(found[4])[6:] == ("Data Analyst", "E", None, Decimal("30000"), None, dt.datetime(2025, 12, 31), "New")


@pytest.fixture(scope="module")
def captures(spark):
    ids = iter(range(100))

    def page(run, number, status, results=None, total=None, hours=0):
        body = None if results is None else json.dumps({
            "results": [{"jobId": i, "jobDescription": "d" * n} for i, n in results], "totalResults": total})
        return next(ids), run, number, at(hours), status, body

    runs = [(1, "a", 2, 0, T0), (2, "a", 2, 3, T0), (3, "a", 0, 0, T0), (4, "b", 2, 0, T0)]
    pages = [
        page(1, 1, 200, [(1, 453), (2, 10)], "9"), page(1, 2, 500), page(1, 2, 429, hours=1),
        page(1, 4, 503), page(1, 4, 200, [(1, 60), (3, 0)], 7, hours=1),
        # The cap of three is reached on page 2, so page 3 is not wanted.
        page(2, 1, 200, [(5, 600), (6, 300)], 20), page(2, 2, 200, [(7, 1)], 20), page(2, 3, 500),
        page(3, 1, 200, [(1, 5)], 50), page(3, 2, 500),
        # The empty page 2 ends the run.
        page(4, 1, 200, [(1, 5)], 50), page(4, 2, 200, [], 50), page(4, 3, 500)]

    def detail(run, job_id, status, text=None, hours=0, body=None):
        return next(ids), run, job_id, at(hours), status, body or (text and json.dumps({"jobDescription": text}))

    details = [
        detail(1, " 1", 200, " " + "x" * 100), detail(1, "2", 429), detail(1, "2", 429, hours=1),
        detail(1, "3", 200, "y" * 8), detail(1, "9", 200, "z" * 8), detail(1, "8", 404),
        detail(2, "5", 200, "x" * 600), detail(2, "6", 200, body='{"jobDescription": "cut'), detail(2, "7", 404),
        detail(2, "7", 500, hours=-1)]
    return (spark.createDataFrame(pages, PAGES).repartition(3), spark.createDataFrame(details, DETAILS),
            spark.createDataFrame(runs, RUNS))


def test_lists_what_runs_never_got(captures):
    found = refetch_list(*captures).collect()
    assert sorted(tuple(r) for r in found) == [
        ("detail", 1, "2", 2, 429), ("detail", 2, "6", 1, 200),
        ("page", 1, "2", 2, 429), ("page", 1, "3", 0, None), ("page", 1, "5", 0, None),
        ("page", 3, "2", 1, 500)]


def test_yield_of_detail_lookups(captures):
    pages, details, runs = captures
    found = {(r.run_id, r.length_band): tuple(r)[2:] for r in detail_lookup_yield(details, pages, runs).collect()}
    # lookups, failed, longer, share of longer, mean gain
    assert found == {
        (1, "50-199"): (1, 0, 1, 1.0, 40.0),  # the last copy of advert 1 counts
        (1, "1-49"): (2, 2, 0, 0.0, None),
        (1, "0"): (1, 0, 1, 1.0, 8.0),
        (1, "none"): (2, 1, 0, 0.0, None),
        (2, "500+"): (1, 0, 0, 0.0, None),
        (2, "200-499"): (1, 1, 0, 0.0, None),
        (2, "1-49"): (2, 2, 0, 0.0, None)}
    assert sum(n for n, *_ in found.values()) == details.count()


def test_length_bands(spark):
    lengths = [None, 0, 1, 49, 50, 199, 200, 452, 453, 454, 499, 500]
    rows = spark.createDataFrame([(n,) for n in lengths], "n int")
    assert [r[0] for r in rows.select(length_band(rows.n)).collect()] == [
        "none", "0", "1-49", "1-49", "50-199", "50-199", "200-499", "200-499", "453", "200-499", "200-499", "500+"]


def test_scans_read_exact_rows(captures):
    pages, details, runs = captures
    assert {(r.run_id, r.page, r.pos, r.job_id, r.total_results) for r in search_page_scan(pages, runs).collect()} == {
        (1, 1, 0, "1", 9), (1, 1, 1, "2", 9), (1, 4, 0, "1", 7), (1, 4, 1, "3", 7), (2, 1, 0, "5", 20),
        (2, 1, 1, "6", 20), (2, 2, 0, "7", 20), (3, 1, 0, "1", 50), (4, 1, 0, "1", 50)}
    assert {(r.run_id, r.job_id, len(r.description)) for r in job_detail_scan(details).collect()} == {
        (1, "1", 100), (1, "3", 8), (1, "9", 8), (2, "5", 600)}
