"""From landing rows to staged postings: latest version per key, typed payload
fields, and every derived attribute.

The whole derivation is one projection per landing row after a single
aggregation that picks each key's latest version, so it scales with the number
of rows and needs one shuffle, on the key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift import config, schemas
from jobsift.operators import attributes as attr
from jobsift.operators.postings import fields, title_passes
from jobsift.functions.text import posting_text
from jobsift.operators.salary import salary_columns
from jobsift.session import spread

KEY = ["source_name", "job_id"]

FLAT_COLUMNS = [
    "source_name", "job_id", "job_title", "employer_name", "employer_id", "location_name",
    "salary_min", "salary_max", "job_url", "applications", "job_description", "contract_type",
    "full_time", "part_time", "salary_type", "posted_at", "expires_at", "ingested_at",
]


def latest_landing(landing: DataFrame) -> DataFrame:
    """One row per (source_name, job_id): the greatest ingested_at, ties by the
    greatest content_hash.  Exact copies collapse to one."""
    rest = [c for c in landing.columns if c not in KEY]
    return (
        landing.groupBy(*KEY)
        .agg(F.max_by(F.struct(*rest), F.struct("ingested_at", "content_hash")).alias("_v"))
        .select(*KEY, "_v.*")
        .select(*landing.columns)
    )


def flatten(landing: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Typed staging columns read from each landing payload's primary field
    names; rows without a payload title or description are dropped.  Values
    that do not convert become null."""
    p = fields(F.col("raw"))
    out = landing.withColumn("_p", p).filter(
        F.col("_p.jobTitle").isNotNull() & F.col("_p.jobDescription").isNotNull())
    cols = [
        "source_name", "job_id",
        F.col("_p.jobTitle").alias("job_title"),
        F.col("_p.employerName").alias("employer_name"),
        F.col("_p.employerId").try_cast("bigint").alias("employer_id"),
        F.col("_p.locationName").alias("location_name"),
        F.col("_p.minimumSalary").try_cast(schemas.MONEY).alias("salary_min"),
        F.col("_p.maximumSalary").try_cast(schemas.MONEY).alias("salary_max"),
        F.col("_p.jobUrl").alias("job_url"),
        F.col("_p.applications").try_cast("int").alias("applications"),
        F.col("_p.jobDescription").alias("job_description"),
        F.col("_p.contractType").alias("contract_type"),
        F.col("_p.fullTime").try_cast("boolean").alias("full_time"),
        F.col("_p.partTime").try_cast("boolean").alias("part_time"),
        F.col("_p.salaryType").alias("salary_type"),
        "posted_at", "expires_at", "ingested_at",
    ]
    if keep_payload:
        cols += [F.col("_p.minimumSalary").try_cast("decimal(30,10)").alias("payload_min"),
                 F.col("_p.maximumSalary").try_cast("decimal(30,10)").alias("payload_max")]
    return out.select(*cols)


def is_staged(raw: Column, include: Sequence[str] = config.TITLE_INCLUDE,
              exclude: Sequence[str] = config.TITLE_EXCLUDE) -> Column:
    """Whether a landing payload gives a staged posting."""
    p = fields(raw)
    return (p.getField("jobTitle").isNotNull() & p.getField("jobDescription").isNotNull()
            & title_passes(p.getField("jobTitle"), include, exclude))


def staging_flatten(landing: DataFrame) -> DataFrame:
    """Every landing row with a payload title and description, as typed
    columns; repeats included."""
    return flatten(landing).select(*FLAT_COLUMNS)


def derive(flat: DataFrame,
           include: Sequence[str] = config.TITLE_INCLUDE,
           exclude: Sequence[str] = config.TITLE_EXCLUDE,
           role_categories: Mapping[str, Sequence[str]] = config.ROLE_CATEGORIES,
           postcode_towns: Mapping[str, str] = config.POSTCODE_TOWNS,
           annual_factors: Mapping[str, int] = config.ANNUAL_FACTORS) -> DataFrame:
    """Staged postings from flattened rows (built with ``keep_payload``):
    title rule, then location, salary, work mode, seniority, role and
    employment attributes."""
    kept = spread(flat.filter(title_passes(F.col("job_title"), include, exclude)), *KEY)
    title, desc = F.col("job_title"), F.col("job_description")
    out = kept.withColumn("_text", posting_text(title, desc))
    text = F.col("_text")
    out = out.withColumn("_terms", attr.employment_terms(title, desc, text))
    out = out.withColumn("_emp", attr.employment_resolve(
        F.col("_terms"), F.col("contract_type"), F.col("full_time"), F.col("part_time")))
    out = (out
           .withColumn("location_name", attr.standardize_location(F.col("location_name"), postcode_towns))
           .withColumn("work_location_type", attr.work_mode(title, desc, text))
           .withColumn("seniority_level", attr.seniority(title, desc, text))
           .withColumn("job_role_category", attr.role_category(title, role_categories)))
    out = salary_columns(out.drop("salary_min", "salary_max", "salary_type", "_text"),
                         factors=annual_factors)
    out = (out.withColumn("contract_type", F.col("_emp.contract_type"))
           .withColumn("full_time", F.col("_emp.full_time"))
           .withColumn("part_time", F.col("_emp.part_time")))
    return out.select(*schemas.STAGING_ROW_COLUMNS, "ingested_at")


def staging_rows(landing: DataFrame, **rules) -> DataFrame:
    """One staged posting per landing key whose title passes the word rule."""
    flat = flatten(latest_landing(landing), keep_payload=True)
    return derive(flat, **rules).select(*schemas.STAGING_ROW_COLUMNS)


def staging_rows_with_time(landing: DataFrame, **rules) -> DataFrame:
    """``staging_rows`` plus the landing row's ingested_at."""
    flat = flatten(latest_landing(landing), keep_payload=True)
    return derive(flat, **rules)
