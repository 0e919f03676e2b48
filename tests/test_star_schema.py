"""Dimensions, fact keys and quality reports on a few postings made up for the
tests, with every expected row worked out by hand."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest

from jobsift import schemas
from jobsift.operators import dimensions as dims
from jobsift.operators import facts, quality

NOW = dt.datetime(2025, 12, 8, 9)
DAY = dt.timedelta(days=1)


def staged(spark, rows):
    """Staged postings from dicts; columns not named are null."""
    full = [{"source_name": "board_a", "staging_id": n, "ingested_at": NOW, "updated_at": NOW, **row}
            for n, row in enumerate(rows, 1)]
    return spark.createDataFrame(
        [tuple(row.get(c) for c in schemas.STAGING_COLUMNS) for row in full], schemas.STAGING)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order or df.columns).collect()]


def place(location, mode):
    return hashlib.md5(f"{location}|{mode}".encode()).hexdigest()


@pytest.fixture(scope="module")
def postings(spark):
    return staged(spark, [
        {"job_id": "1", "employer_id": 7, "employer_name": "Acme", "location_name": "LEEDS",
         "work_location_type": "remote", "salary_min": Decimal(30000), "salary_max": Decimal(40000),
         "salary_type": "per annum", "seniority_level": "Senior", "contract_type": "Permanent",
         "full_time": True, "applications": 24, "posted_at": NOW - 4 * DAY, "expires_at": NOW + 3 * DAY,
         "job_title": "Data Analyst", "job_description": "x" * 453},
        {"job_id": "2", "employer_id": 7, "employer_name": "ACME", "location_name": " leeds ",
         "work_location_type": "remote", "salary_min": Decimal(60000), "seniority_level": " senior",
         "contract_type": "permanent ", "full_time": True, "part_time": True, "applications": 78,
         "posted_at": NOW + DAY, "expires_at": NOW - DAY, "job_description": "x" * 450},
        {"job_id": "3", "source_name": " ", "employer_id": 8, "location_name": "stoke-on-trent",
         "salary_min": Decimal(29999), "salary_max": Decimal(30000), "salary_type": "per hour",
         "contract_type": " ", "applications": -1, "posted_at": NOW - 31 * DAY},
        {"job_id": "4", "employer_name": "Nameless", "job_description": ""},
    ])


def test_dimensions_number_normalised_values(postings):
    assert rows(dims.dim_employer(postings)) == [(1, 7, "ACME"), (2, 7, "Acme")]
    assert rows(dims.dim_location(postings)) == [
        (1, place("leeds", "remote"), "Leeds", "remote"), (2, None, "Stoke-On-Trent", None)]
    assert rows(dims.dim_source(postings)) == [(1, "board_a")]
    assert rows(dims.dim_seniority(postings)) == [(1, "senior")]
    assert rows(dims.dim_contract(postings)) == [
        (1, "permanent", "full & part-time"), (2, "permanent", "full-time"), (3, None, "unspecified")]
    assert rows(dims.dim_salarytype(postings)) == [(1, "per annum"), (2, "per hour")]


def test_salary_bands_are_those_that_postings_occupy(postings):
    assert rows(dims.dim_salaryband(postings)) == [
        (1, 0, 9999, "£0–£9999", 1), (2, 20000, 29999, "£20000–£29999", 2),
        (3, 30000, 39999, "£30000–£39999", 3)]


def test_salaries_between_or_without_bands_have_no_key(postings):
    # The midpoint 29,999.5 lies between two bands; one bound alone has no midpoint.
    assert rows(facts.salary_band_join(postings), "job_id") == [
        ("board_a", "1", 35000.0, 3), ("board_a", "2", None, None),
        (" ", "3", 29999.5, None), ("board_a", "4", None, None)]


def test_measures(postings):
    got = {r.job_id: r.asDict() for r in facts.posting_measures(postings).collect()}
    assert got["1"] == {
        "source_name": "board_a", "job_id": "1", "salary_average": 35000.0,
        "posted_date": dt.date(2025, 12, 4), "expires_date": dt.date(2025, 12, 11), "days_open": 4,
        "days_to_expiry": 3, "is_active": True, "is_ending_soon": True, "apps_per_day": 6.0,
        "working_pattern": "full-time", "location_id": place("leeds", "remote")}
    assert [got["2"][c] for c in ("days_open", "days_to_expiry", "is_active", "apps_per_day")] == [
        0, -1, False, 78.0]
    assert got["2"]["location_id"] == got["1"]["location_id"]
    assert [got["4"][c] for c in ("days_open", "is_active", "is_ending_soon", "apps_per_day",
                                  "location_id")] == [0, None, None, None, None]


def test_every_posting_gets_one_row_of_keys(postings):
    assert rows(facts.dimension_keys(postings), "job_id") == [
        ("board_a", "1", 1, 1, 1, 1, 2, 1), ("board_a", "2", 1, 1, 1, 1, 1, None),
        (" ", "3", None, None, 1, None, None, 2), ("board_a", "4", None, None, 1, None, None, None)]


def test_age_and_demand_bands(postings):
    assert [r[3] for r in rows(facts.age_band_join(postings), "job_id")] == [2, 1, 5, 1]
    assert [r[2:] for r in rows(facts.demand_band_join(postings), "job_id")] == [
        (24, 2, True), (78, 5, False), (-1, None, None), (None, None, None)]


def test_band_counts_cover_live_postings(postings):
    counts = quality.salary_band_distribution(facts.fact_jobs(postings), dims.dim_salaryband(postings))
    assert rows(counts) == [(None, "unbanded", None, 2), (3, "£30000–£39999", 30000, 1)]


@pytest.fixture(scope="module")
def skill_rows(spark):
    made = [("board_a", "1", "SQL", "required", "expert"), ("board_a", "1", "sql", None, " "),
            ("board_a", "2", "Python", "preferred", "expert"), ("board_a", "9", "SQL", None, None),
            ("board_b", "1", " ", None, None)]
    return spark.createDataFrame(
        [(n, s, j, None, skill, NOW, imp, prof) for n, (s, j, skill, imp, prof) in enumerate(made, 1)],
        schemas.SKILLS)


def test_skill_facts_keep_repeats_and_postings_that_left(postings, skill_rows):
    assert rows(dims.dim_skill(skill_rows)) == [(1, "python"), (2, "sql")]
    assert rows(facts.fact_job_skill_pairs(skill_rows, postings)) == [
        ("1", "board_a", 2), ("1", "board_a", 2), ("2", "board_a", 1)]
    assert [r[:4] for r in rows(facts.fact_job_skill(skill_rows))] == [
        ("1", 2, 2, 1), ("1", 2, 3, 2), ("2", 1, 1, 1), ("9", 2, 3, 2)]


def test_description_reports(postings):
    assert rows(quality.enrichment_stats(postings)) == [(3, 1, 1, pytest.approx(100 / 3))]
    assert rows(quality.enrichment_stats(postings, "nowhere")) == [(0, 0, 0, None)]
    assert rows(quality.description_profile(postings)) == [(3, 1, 1, 1, 0, 0, 453, 301)]
    assert rows(quality.description_profile(postings, "nowhere")) == [(0, 0, 0, 0, 0, None, None, None)]


def test_lengths_shared_by_more_than_five_postings(spark):
    lengths = [453] * 6 + [10] * 7 + [20] * 5 + [None]
    table = staged(spark, [{"job_id": str(n), "job_description": length and "x" * length}
                           for n, length in enumerate(lengths)])
    assert rows(quality.truncation_spikes(table), "rank") == [(10, 7, 1, True, 6), (453, 6, 2, True, 6)]


def test_repeated_keys_are_reported(spark, postings, skill_rows):
    twice = postings.unionByName(postings.filter("job_id < '3'")).unionByName(postings.filter("job_id = '2'"))
    got = {r.table_name: tuple(r)[1:] for r in quality.duplicate_report(postings, twice, skill_rows).collect()}
    assert got == {"landing": (0, 0, []), "staging": (2, 3, ["board_a|2", "board_a|1"]),
                   "skills": (0, 0, [])}
    unique = {r.table_name: tuple(r)[1:] for r in quality.uniqueness_audit(postings, twice, skill_rows).collect()}
    assert unique == {"landing": (4, 4, 0), "staging": (7, 4, 3), "skills": (5, 5, 0)}


def test_employer_reports(postings):
    assert rows(quality.employer_consistency(postings)) == [(2, 1, 1)]
    # One posting of employer 7 has expired; ties go to the smaller id.
    assert rows(quality.top_employers(postings)) == [(1, 7, "Acme", 1), (2, 8, None, 1)]


def test_skill_reports(spark, skill_rows):
    assert rows(quality.skill_stats(skill_rows)) == [(3, 3, 4)]
    table = staged(spark, [
        {"job_id": "1", "job_role_category": "analyst", "salary_min": Decimal(20), "salary_max": Decimal(40)},
        {"job_id": "2", "job_role_category": "analyst"}])
    assert rows(quality.skill_demand_by_role(table, skill_rows)) == [
        ("analyst", "python", 1, 0.5), ("analyst", "sql", 1, 0.5)]
    assert rows(quality.skill_salary_profile(facts.with_measures(table), skill_rows)) == [
        ("python", 1, 0, None, None), ("sql", 1, 1, 30.0, 30.0)]
