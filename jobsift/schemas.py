"""Declared schemas of the captures and of the landing, staging and skills
tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

# One captured search page: the body's two top-level fields.  Postings stay
# JSON text so that unknown and nested fields survive untouched.
PAGE_BODY = T.StructType([
    T.StructField("results", T.ArrayType(T.StringType())),
    T.StructField("totalResults", T.StringType()),
])

# Fields read from a posting.  Everything is read as text and converted
# afterwards, so a value of the wrong type becomes null instead of failing.
POSTING_FIELDS = T.StructType([
    T.StructField(name, T.StringType()) for name in (
        "jobId", "jobTitle", "title", "employerName", "employer", "company", "employerId",
        "locationName", "location", "minimumSalary", "maximumSalary", "currency", "jobUrl",
        "externalUrl", "jobDescription", "applications", "datePosted", "expirationDate",
        "dateModified", "contractType", "fullTime", "partTime", "salaryType",
    )
])

# One captured detail record.
DETAIL_BODY = T.StructType([
    T.StructField("jobId", T.StringType()),
    T.StructField("jobDescription", T.StringType()),
    T.StructField("contractType", T.StringType()),
    T.StructField("fullTime", T.StringType()),
    T.StructField("partTime", T.StringType()),
    T.StructField("salaryType", T.StringType()),
    T.StructField("employerName", T.StringType()),
    T.StructField("jobTitle", T.StringType()),
])

LANDING = T.StructType([
    T.StructField("source_name", T.StringType(), False),
    T.StructField("job_id", T.StringType(), False),
    T.StructField("title", T.StringType()),
    T.StructField("employer", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("expires_at", T.TimestampType()),
    T.StructField("date_modified", T.TimestampType()),
    T.StructField("raw", T.StringType(), False),
    T.StructField("content_hash", T.StringType(), False),
    T.StructField("ingested_at", T.TimestampType(), False),
])

STAGING_ROW_FIELDS = [
    T.StructField("source_name", T.StringType(), False),
    T.StructField("job_id", T.StringType(), False),
    T.StructField("job_title", T.StringType()),
    T.StructField("employer_name", T.StringType()),
    T.StructField("employer_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("salary_min", MONEY),
    T.StructField("salary_max", MONEY),
    T.StructField("job_url", T.StringType()),
    T.StructField("applications", T.IntegerType()),
    T.StructField("job_description", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("expires_at", T.TimestampType()),
    T.StructField("work_location_type", T.StringType()),
    T.StructField("seniority_level", T.StringType()),
    T.StructField("job_role_category", T.StringType()),
    T.StructField("contract_type", T.StringType()),
    T.StructField("full_time", T.BooleanType()),
    T.StructField("part_time", T.BooleanType()),
    T.StructField("salary_type", T.StringType()),
]
STAGING_ROW = T.StructType(STAGING_ROW_FIELDS)

STAGING = T.StructType(
    [T.StructField("staging_id", T.LongType(), False)]
    + STAGING_ROW_FIELDS[:13]
    + [T.StructField("ingested_at", T.TimestampType(), False),
       T.StructField("updated_at", T.TimestampType(), False)]
    + STAGING_ROW_FIELDS[13:]
)

SKILL_ROW = T.StructType([
    T.StructField("source_name", T.StringType(), False),
    T.StructField("job_id", T.StringType(), False),
    T.StructField("skill", T.StringType(), False),
    T.StructField("category", T.StringType()),
    T.StructField("importance_level", T.StringType()),
    T.StructField("proficiency_level", T.StringType()),
    T.StructField("matched_pattern", T.StringType()),
])

SKILLS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("source_name", T.StringType(), False),
    T.StructField("job_id", T.StringType(), False),
    T.StructField("category", T.StringType()),
    T.StructField("skill", T.StringType(), False),
    T.StructField("extracted_at", T.TimestampType(), False),
    T.StructField("importance_level", T.StringType()),
    T.StructField("proficiency_level", T.StringType()),
])

# The declared skills table keeps a column for the pattern that found a skill.
SKILLS_TABLE = T.StructType(SKILLS.fields + [T.StructField("matched_pattern", T.StringType())])

STAGING_COLUMNS = [f.name for f in STAGING.fields]
STAGING_ROW_COLUMNS = [f.name for f in STAGING_ROW.fields]
LANDING_COLUMNS = [f.name for f in LANDING.fields]
SKILLS_COLUMNS = [f.name for f in SKILLS.fields]
SKILL_ROW_COLUMNS = [f.name for f in SKILL_ROW.fields]
