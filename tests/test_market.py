"""Market subtotals, weekly skill demand, its forecast and vacancies, on postings made up
for the test."""

import datetime as dt
import json
import random
import re
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from jobsift.operators.market import (expected_level, forecast_level, market_summary, skill_demand_forecast,
                                      skill_trends)

NOW = dt.datetime(2025, 12, 8, 12)
MONDAY = dt.date(2025, 12, 8)


def test_market_subtotals_equal_plain_groups(spark):
    pick = random.Random(4)
    rows = [(pick.choice([" Leeds", "leeds", "York", None, " "]), pick.choice(["Analyst", "", None]),
             pick.choice(["mid", "lead"]), pick.choice([1, 2, 3, None]), pick.randint(0, 90),
             pick.choice([None, 30000.0, 41000.0, 52500.0]), pick.choice(["remote", "office", None]),
             pick.choice([None, NOW, NOW, NOW - dt.timedelta(seconds=1)])) for _ in range(200)]
    measured = spark.createDataFrame(rows, "location_name string, job_role_category string, seniority_level string, "
                                           "employer_id long, days_open int, salary_average double, "
                                           "work_location_type string, expires_at timestamp")
    want = {}
    for place, role, level, *values, expires in rows:
        if expires is None or expires >= NOW:
            names = ((place or "").strip().lower() or "unknown", role or "unknown", level)
            for n in range(4):
                for kept in combinations(range(3), n):
                    want.setdefault(tuple(v if i in kept else None for i, v in enumerate(names)), []).append(values)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in market_summary(measured, NOW).collect()}
    assert found.keys() == want.keys()
    for group, values in want.items():
        employers, days, pay, modes = zip(*values)
        pay = [p for p in pay if p is not None]
        assert found[group] == (
            len(values), len(set(employers) - {None}), pytest.approx(modes.count("remote") / len(modes)),
            pytest.approx(sum(days) / len(days)), len(pay), median(pay) if pay else None)
    assert market_summary(measured.limit(0), NOW).isEmpty()


def postings(spark, rows):
    """Staged postings and their skill rows from (id, week before NOW's, skills)."""
    staged = [("a", str(i), None if week is None else NOW - dt.timedelta(weeks=week)) for i, week, _ in rows]
    return (spark.createDataFrame(staged, "source_name string, job_id string, posted_at timestamp"),
            spark.createDataFrame([("a", str(i), s) for i, _, skills in rows for s in skills],
                                  "source_name string, job_id string, skill string"))


def test_weekly_shares_of_skills(spark):
    staged, skills = postings(spark, [
        (1, 1, ["SQL", "sql ", "Python"]), (2, 1, []), (3, 2, ["SQL"]), (4, 4, ["SQL"]), (5, None, ["R"])])
    found = {((MONDAY - r.week_start).days // 7, r.skill_name): tuple(r)[2:]
             for r in skill_trends(staged, skills).collect()}
    assert found == {(1, "sql"): (1, 0.5, -0.5), (1, "python"): (1, 0.5, 0.5), (2, "sql"): (1, 1.0, None),
                     (2, "python"): (0, 0.0, None), (4, "sql"): (1, 1.0, None), (4, "python"): (0, 0.0, None)}


def test_forecast_covers_four_weeks_and_beats_the_last_value(spark):
    pick = np.random.default_rng(6)
    rows, next_id = [], iter(range(10**6))
    for week in range(0, 31):
        for skill, mean in (("sql", 12), ("python", 9), ("rust", 0.2)):
            rows += [(next(next_id), week, [skill]) for _ in range(pick.poisson(mean))]
    found = skill_demand_forecast(*postings(spark, rows), NOW).collect()
    by_skill = {s: [r for r in found if r.skill_name == s] for s in ("sql", "python", "rust")}
    for skill, out in by_skill.items():
        assert sorted(r.week_start for r in out) == [MONDAY + dt.timedelta(weeks=i) for i in range(4)]
        assert all(0 <= r.low <= r.forecast <= r.high for r in out)
    assert 9 < by_skill["sql"][0].forecast < 15
    assert sum(o[0].backtest_error for o in by_skill.values()) <= sum(o[0].naive_error for o in by_skill.values())


def test_forecast_of_short_and_steady_histories(spark):
    found = skill_demand_forecast(*postings(spark, [(1, 1, ["sql"]), (2, 2, ["sql"])]), NOW).collect()
    assert len(found) == 4 and {(r.forecast, r.backtest_error, r.naive_error) for r in found} == {(1.0, None, None)}
    assert expected_level(np.array([0.0, 0.0, 4.0]), 0.0) == pytest.approx(4 / 3)
    rising = np.concatenate([np.zeros(10), np.full(10, 20.0)])
    assert forecast_level(rising)[0] > 15  # follows a lasting change
