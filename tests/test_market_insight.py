"""Competition, employers, skill combinations, unknown terms, pay estimates and the fetch
monitor, against plain Python or worked by hand, on rows made up for the test."""

import datetime as dt
import itertools
import json
import math
import random
import statistics

import pytest

from jobsift.operators.competition import competition_rank
from jobsift.operators.employers import employer_resolution, name_core
from jobsift.operators.pay_estimates import salary_estimate
from jobsift.streaming.fetch_monitor import fetch_monitor

T0 = dt.datetime(2025, 12, 1, 9)
LANDING = "source_name string, job_id string, title string, ingested_at timestamp, content_hash string, raw string"
RUN_ROWS = "run_id long, source_name string, job_id string, ingested_at timestamp, raw string"


def test_competition_counts_everyone_once_seen_at_the_same_age(spark):
    def raw(applications, title="Data Engineer", posted="2025-12-01", **more):
        return json.dumps({"jobTitle": title, "applications": applications, "datePosted": posted, **more})

    def seen(job_id, text, days=0):
        return "a", job_id, None, T0 + dt.timedelta(days=days), "h", text

    landing = spark.createDataFrame([
        seen("1", raw(5)), seen("2", raw(5)), seen("3", raw(9)),
        seen("4", raw(1, expirationDate="2025-12-02")),         # gone, yet a peer
        seen("5", raw(2)), seen("5", raw(7), days=5),           # seen in two bands
        seen("6", raw(3, title="Gardener")),                    # no peers
        seen("7", raw(None)), seen("8", raw(4, posted="oops")), seen("9", raw(4, posted="2025-12-03")),
    ], LANDING)
    runs = spark.createDataFrame([(1, "a", "3", T0, raw(4)), (1, "a", "5", T0 + dt.timedelta(days=6), raw("?"))],
                                 RUN_ROWS)
    found = {r.job_id: tuple(r)[3:] for r in competition_rank(landing, runs).collect()}
    # In the first band: applications 5, 5, 4 (the run's copy comes last), 1 and 2.
    assert found == {"1": (1, 5, 4, 3.5 / 4), "2": (1, 5, 4, 3.5 / 4), "3": (1, 4, 4, 2 / 4),
                     "5": (2, 7, 0, None), "6": (1, 3, 0, None)}
    assert competition_rank(landing.limit(0), runs.limit(0)).count() == 0


def test_employers_are_linked_by_id_and_by_name(spark):
    names = spark.createDataFrame([("ACME, Ltd.",), ("Acme plc Limited",), ("Ltd",), ("--",), (None,), ("Été_1 LLP",)],
                                  "n string")
    assert [r[0] for r in names.select(name_core(names.n)).collect()] == ["acme", "acme", "ltd", None, None, "été_1"]
    staging = spark.createDataFrame(
        [(2, "Acme Ltd")] * 2 + [(9, "ACME")] * 2 + [(9, "Roadrunner")] + [(None, "roadrunner plc")] * 4
        + [(3, None), (None, "!"), (None, None), (4, "?"), (None, "Solo")], "employer_id long, employer_name string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in employer_resolution(staging).collect()}
    whole = (2, "roadrunner plc")
    assert found == {
        (2, "Acme Ltd"): (*whole, 2, 9), (9, "ACME"): (*whole, 2, 9), (9, "Roadrunner"): (*whole, 1, 9),
        (None, "roadrunner plc"): (*whole, 4, 9), (3, None): (3, None, 1, 1), (4, "?"): (4, None, 1, 1),
        (None, "Solo"): (None, "Solo", 1, 1)}
    assert employer_resolution(staging.limit(0)).count() == 0


STAGED = "source_name string, job_id string, location_name string, job_role_category string, seniority_level string"
PAID = "source_name string, job_id string, salary_min decimal(18,4), salary_max decimal(18,4)"


def test_pay_is_estimated_from_other_postings(spark):
    from decimal import Decimal

    draw = random.Random(3)
    pays = {str(i): 20000 + 1000 * draw.randrange(60) for i in range(61)}
    roles = {k: "Analyst" if int(k) < 40 else "Other" for k in pays} | {"x": "Analyst", "y": "New"}
    staging = spark.createDataFrame([("a", k, None, r, "mid") for k, r in roles.items()], STAGED)
    payload = spark.createDataFrame([("a", k, Decimal(p - 500), Decimal(p + 500)) for k, p in pays.items()]
                                    + [("a", "x", Decimal(12), Decimal(90000))], PAID)
    found = {r.job_id: r for r in salary_estimate(staging, payload, min_peers=30).collect()}
    assert len(found) == 63
    for k, row in found.items():
        group = [j for j in pays if j != k and (roles[k] != "Analyst" or roles[j] == "Analyst")]
        others = sorted(pays[j] for j in group)
        assert row.stated_salary == pays.get(k)
        assert row.estimate == statistics.median_low(others)
        assert others[0] <= row.low <= row.estimate <= row.high <= others[-1]
    inside = [k for k in pays if found[k].low <= pays[k] <= found[k].high]
    assert 0.7 <= len(inside) / len(pays) <= 0.9

    one = salary_estimate(staging, payload.filter("job_id = '1'")).collect()
    assert all((r.estimate is None) == (r.job_id == "1") for r in one)
    none = salary_estimate(staging, payload.limit(0)).collect()
    assert len(none) == 63 and all(tuple(r)[2:] == (None,) * 4 for r in none)


def test_fetch_monitor_counts_each_request_once_over_restarts(spark, tmp_path):
    page_schema = "page_fetch_id long, run_id long, page int, fetched_at timestamp, http_status int, body string"
    detail_schema = "detail_fetch_id long, run_id long, job_id string, fetched_at timestamp, http_status int, body string"
    good, hour = '{"results": []}', dt.timedelta(hours=1)

    def arrive(pages, details):
        for kind, schema, rows in (("pages", page_schema, pages), ("details", detail_schema, details)):
            spark.createDataFrame([(0, run, None, T0 + late, status, body) for run, late, status, body in rows],
                                  schema).coalesce(1).write.mode("append").parquet(str(tmp_path / kind))

    def report():
        runs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "run_id long, source_name string")
        rows = fetch_monitor(spark, str(tmp_path / "pages"), str(tmp_path / "details"), runs,
                             str(tmp_path / "state"), max_files_per_trigger=1).collect()
        return {tuple(r)[:3]: tuple(r)[3:] for r in rows}

    now = dt.timedelta(minutes=59)
    arrive([(1, now, 200, good), (2, now, 200, "{cut"), (2, now, 429, None), (3, now, 404, None)],
           [(1, now, 404, None), (1, now, 200, "{}"), (9, hour, 503, None)])
    start = T0.replace(minute=0)
    first = {("a", "page", start): (3, 1, 0, 1, 1, 2 / 3), ("b", "page", start): (1, 0, 0, 0, 1, 1.0),
             ("a", "detail", start): (2, 1, 1, 0, 0, 0.0), (None, "detail", start + hour): (1, 0, 0, 0, 1, 1.0)}
    assert report() == first
    assert report() == first  # nothing new
    arrive([(1, now, 200, good)], [(3, -hour, 429, None)])  # late ones
    assert report() == first | {("a", "page", start): (4, 2, 0, 1, 1, 0.5),
                                ("b", "detail", start - hour): (1, 0, 0, 1, 0, 1.0)}
