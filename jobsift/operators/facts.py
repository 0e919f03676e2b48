"""Posting measures, dimension keys and the two fact tables.

Seniority levels, salary types and salary bands are broadcast: the rules that
write those columns know at most 55 values.  Other dimensions are written before
they are joined, so that the planner knows their sizes; postings are shuffled
only for a dimension that has outgrown the broadcast limit.
The salary band join is an equi-join on the band start with the range test kept
as a residual condition; age and demand bands are fixed five-row tables, applied
as ``when`` chains built from the same settings instead of a theta join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift import config
from jobsift.operators import dimensions as dims
from jobsift.operators.merge import instant
from jobsift.session import saved

FACT_COLUMNS = [
    "job_id", "job_title", "job_url", "employer_id", "location_id", "source_name",
    "seniority_label", "contract_type", "working_pattern", "salary_type", "employer_key",
    "location_key", "source_key", "seniority_key", "contract_key", "salarytype_key",
    "salaryband_key", "ageband_key", "demandband_key", "salary_min", "salary_max",
    "salary_average", "applications", "apps_per_day", "days_open", "days_to_expiry",
    "is_active", "is_ending_soon", "is_low_competition_ending_soon", "posted_date",
    "expires_date", "ingested_at", "updated_at", "staging_id", "employer_name",
    "location_name", "work_location_type", "job_description",
]
MEASURE_COLUMNS = ["salary_average", "posted_date", "expires_date", "days_open", "days_to_expiry",
                   "is_active", "is_ending_soon", "apps_per_day", "working_pattern", "location_id"]


def with_measures(staging: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Add salary midpoint, dates, age, expiry, status flags, applications per
    day, working pattern and location_id."""
    today = F.to_date(instant(as_of))
    posted = F.to_date("posted_at")
    expires = F.to_date("expires_at")
    age = F.datediff(today, posted)
    left = F.datediff(expires, today)
    return staging.select(
        "*",
        ((F.col("salary_min") + F.col("salary_max")) / 2).cast("double").alias("salary_average"),
        posted.alias("posted_date"),
        expires.alias("expires_date"),
        F.coalesce(F.greatest(F.lit(0), age), F.lit(0)).cast("int").alias("days_open"),
        left.cast("int").alias("days_to_expiry"),
        (left >= 0).alias("is_active"),
        ((left >= 0) & (left <= 3)).alias("is_ending_soon"),
        (F.col("applications").cast("double")
         / F.coalesce(F.greatest(F.lit(1), age), F.lit(1))).alias("apps_per_day"),
        dims.working_pattern(F.col("full_time"), F.col("part_time")).alias("working_pattern"),
        dims.location_id(F.trim("location_name"), F.trim("work_location_type")).alias("location_id"),
    )


def posting_measures(staging: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    return with_measures(staging, as_of).select("source_name", "job_id", *MEASURE_COLUMNS)


def _band_case(value, bands, key_of, lo_of, hi_of):
    out = None
    for band in bands:
        lo, hi = lo_of(band), hi_of(band)
        cond = value >= lo if hi is None else value.between(lo, hi)
        out = F.when(cond, F.lit(key_of(band))) if out is None else out.when(cond, F.lit(key_of(band)))
    return out.cast("int")


def age_band_key(days_open):
    return _band_case(days_open, config.AGE_BANDS, lambda b: b[0], lambda b: b[2], lambda b: b[3])


def demand_band_key(applications):
    return _band_case(applications, config.DEMAND_BANDS, lambda b: b[0], lambda b: b[1],
                      lambda b: b[2])


def with_band_keys(measured: DataFrame, salary_bands: DataFrame) -> DataFrame:
    """Add salaryband_key, ageband_key, demandband_key and the low-competition
    flag to rows carrying the measures."""
    width = config.SALARY_BAND_WIDTH
    bands = salary_bands.select(F.col("band_start").alias("_bs"), F.col("band_end").alias("_be"),
                                "salaryband_key")
    avg = F.col("salary_average")
    probe = measured.withColumn("_bucket", (F.floor(avg / width) * width))
    joined = probe.join(
        F.broadcast(bands),
        (probe["_bucket"] == bands["_bs"]) & (avg >= bands["_bs"]) & (avg <= bands["_be"]),
        "left",
    ).drop("_bucket", "_bs", "_be")
    demand = demand_band_key(F.col("applications"))
    return (joined
            .withColumn("ageband_key", age_band_key(F.col("days_open")))
            .withColumn("demandband_key", demand)
            .withColumn("is_low_competition_ending_soon",
                        F.col("is_ending_soon") & F.col("demandband_key").isin(1, 2)))


def with_dimension_keys(measured: DataFrame, staging: DataFrame,
                        default_source: str = config.DEFAULT_SOURCE) -> DataFrame:
    """Add the six equi-join keys; null natural keys never match and every
    posting keeps exactly one row."""
    employer = dims.dim_employer(staging).groupBy("employer_id").agg(
        F.min("employer_key").alias("employer_key"))
    location = dims.dim_location(staging).filter(F.col("location_id").isNotNull()) \
        .groupBy("location_id").agg(F.min("location_key").alias("location_key"))
    source = dims.dim_source(staging, default_source).withColumnRenamed("source_name", "_src")
    seniority = dims.dim_seniority(staging).withColumnRenamed("seniority_label", "_sen")
    contract = dims.dim_contract(staging).withColumnRenamed("contract_type", "_ct") \
        .withColumnRenamed("working_pattern", "_wp")
    stype = dims.dim_salarytype(staging).withColumnRenamed("salary_type", "_st")
    employer, location, source, contract = (
        saved(d, "dimension") for d in (employer, location, source, contract))
    keyed = (
        measured
        .withColumn("_src", dims.source_key_value(F.col("source_name"), default_source))
        .withColumn("_sen", dims.normalized(F.col("seniority_level")))
        .withColumn("_ct", dims.normalized(F.col("contract_type")))
        .withColumn("_wp", F.col("working_pattern"))
        .withColumn("_st", dims.normalized(F.col("salary_type")))
        .join(employer, "employer_id", "left")
        .join(location, "location_id", "left")
        .join(source, "_src", "left")
        .join(F.broadcast(seniority), "_sen", "left")
        .join(contract, ["_ct", "_wp"], "left")
        .join(F.broadcast(stype), "_st", "left")
    )
    return keyed


def dimension_keys(staging: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    measured = with_measures(staging, as_of)
    keyed = with_dimension_keys(measured, staging)
    return keyed.select("source_name", "job_id", "employer_key", "location_key", "source_key",
                        "seniority_key", "contract_key", "salarytype_key")


def salary_band_join(staging: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    measured = with_measures(staging, as_of)
    return with_band_keys(measured, dims.dim_salaryband(staging)).select(
        "source_name", "job_id", "salary_average", F.col("salaryband_key").cast("int"))


def age_band_join(staging: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    measured = with_measures(staging, as_of)
    return measured.select("source_name", "job_id", "days_open",
                           age_band_key(F.col("days_open")).alias("ageband_key"))


def demand_band_join(staging: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    measured = with_measures(staging, as_of)
    demand = demand_band_key(F.col("applications"))
    return measured.select(
        "source_name", "job_id", "applications", demand.alias("demandband_key"),
        (F.col("is_ending_soon") & demand.isin(1, 2)).alias("is_low_competition_ending_soon"))


def fact_jobs(staging: DataFrame, as_of: dt.datetime | None = None,
              default_source: str = config.DEFAULT_SOURCE) -> DataFrame:
    """One row per staged posting: measures, natural keys and nine keys."""
    measured = with_measures(staging, as_of)
    keyed = with_dimension_keys(measured, staging, default_source)
    banded = with_band_keys(keyed, dims.dim_salaryband(staging))
    return banded.select(
        "job_id", "job_title", "job_url", "employer_id", "location_id",
        F.col("_src").alias("source_name"),
        F.col("_sen").alias("seniority_label"),
        F.col("_ct").alias("contract_type"),
        "working_pattern",
        F.col("_st").alias("salary_type"),
        *[F.col(c).cast("int").alias(c) for c in (
            "employer_key", "location_key", "source_key", "seniority_key", "contract_key",
            "salarytype_key", "salaryband_key", "ageband_key", "demandband_key")],
        "salary_min", "salary_max", "salary_average", "applications", "apps_per_day",
        "days_open", "days_to_expiry", "is_active", "is_ending_soon",
        "is_low_competition_ending_soon", "posted_date", "expires_date", "ingested_at",
        "updated_at", "staging_id", "employer_name", "location_name", "work_location_type",
        "job_description",
    )


def fact_job_skill_pairs(skills: DataFrame, staging: DataFrame) -> DataFrame:
    """(job_id, source_name, skill_key) for skill rows whose posting is staged;
    case-folded repeats stay."""
    d = dims.dim_skill(skills)
    rows = (skills.filter(F.length(F.trim("skill")) > 0)
            .join(staging.select("source_name", "job_id"), ["source_name", "job_id"], "left_semi")
            .withColumn("skill_name", dims.normalized(F.col("skill"))))
    return rows.join(d, "skill_name", "inner").select("job_id", "source_name", "skill_key")


def fact_job_skill(skills: DataFrame) -> DataFrame:
    """Skill facts with skill, importance and proficiency keys; blank skills
    drop, skills of postings no longer staged stay."""
    rows = (skills.filter(F.length(F.trim("skill")) > 0)
            .withColumn("skill_name", dims.normalized(F.col("skill")))
            .withColumn("_imp", dims.level_value(F.col("importance_level")))
            .withColumn("_prof", dims.level_value(F.col("proficiency_level"))))
    imp = dims.dim_skill_importance(skills).withColumnRenamed("importance_level", "_imp")
    prof = dims.dim_skill_proficiency(skills).withColumnRenamed("proficiency_level", "_prof")
    return (rows.join(dims.dim_skill(skills), "skill_name", "left")
            .join(imp, "_imp", "left").join(prof, "_prof", "left")
            .select("job_id", "skill_key", "importance_key", "proficiency_key", "source_name",
                    F.col("extracted_at").cast("timestamp").alias("extracted_at")))
