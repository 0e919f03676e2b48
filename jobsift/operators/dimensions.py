"""Dimension tables of the reporting star schema.

Each dimension is the distinct set of a normalised natural key with a dense
integer key.  Enumerations (a handful of labels) are ranked with a window in
one task; the employer and location dimensions grow with the data and are
numbered with the range-partitioned ``number_rows`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift import config
from jobsift.functions.ranking import dense_keys, number_rows
from jobsift.functions.text import title_case_runs
from jobsift.operators.attributes import job_type


def normalized(col: Column) -> Column:
    """lower(trim(value)), with blank as null."""
    t = F.trim(col)
    return F.when(F.length(t) > 0, F.lower(t))


def source_key_value(col: Column, default_source: str = config.DEFAULT_SOURCE) -> Column:
    """Normalised source name; blank takes the default source."""
    t = F.trim(col)
    return F.lower(F.when(F.length(t) > 0, t).otherwise(F.lit(default_source)))


def working_pattern(full_time: Column, part_time: Column) -> Column:
    """Working pattern label; null flags count as false."""
    ft, pt = F.coalesce(full_time, F.lit(False)), F.coalesce(part_time, F.lit(False))
    return (F.when(ft & pt, F.lit("full & part-time")).when(ft, F.lit("full-time"))
            .when(pt, F.lit("part-time")).otherwise(F.lit("unspecified")))


def location_id(location: Column, work_type: Column) -> Column:
    """MD5 of lower(location) | lower(work type); null when either is null."""
    return F.md5(F.concat(F.lower(location), F.lit("|"), F.lower(work_type)))


def _ranked_enumeration(values: DataFrame, key: str, order: list[Column]) -> DataFrame:
    w = Window.orderBy(*order)
    return values.distinct().select(F.dense_rank().over(w).cast("int").alias(key), *values.columns)


def dim_employer(staging: DataFrame) -> DataFrame:
    """Distinct (employer_id, employer_name) pairs, both present, numbered
    from 1 by id then name."""
    pairs = (staging.select("employer_id", "employer_name")
             .filter(F.col("employer_id").isNotNull() & F.col("employer_name").isNotNull())
             .distinct())
    numbered = number_rows(pairs, [F.col("employer_id"), F.col("employer_name")], "employer_key")
    return numbered.select(F.col("employer_key").cast("int"), "employer_id", "employer_name")


def dim_location(staging: DataFrame) -> DataFrame:
    """Distinct staged places by work mode, keyed by location_id."""
    t_loc, t_wt = F.trim("location_name"), F.trim("work_location_type")
    loc = F.when(F.length(t_loc) > 0, t_loc)
    wt = F.when(F.length(t_wt) > 0, t_wt)
    rows = (staging.select(loc.alias("loc"), wt.alias("work_location_type"))
            .filter(F.col("loc").isNotNull())
            .select(location_id(F.col("loc"), F.col("work_location_type")).alias("location_id"),
                    title_case_runs(F.col("loc")).alias("location_name"),
                    "work_location_type")
            .distinct())
    keyed = dense_keys(rows, ["location_id"], "location_key")
    return keyed.select("location_key", "location_id", "location_name", "work_location_type")


def dim_source(staging: DataFrame, default_source: str = config.DEFAULT_SOURCE) -> DataFrame:
    values = staging.select(source_key_value(F.col("source_name"), default_source).alias("source_name"))
    return _ranked_enumeration(values, "source_key", [F.col("source_name")])


def dim_seniority(staging: DataFrame) -> DataFrame:
    values = staging.select(normalized(F.col("seniority_level")).alias("seniority_label")) \
        .filter(F.col("seniority_label").isNotNull())
    return _ranked_enumeration(values, "seniority_key", [F.col("seniority_label")])


def dim_contract(staging: DataFrame) -> DataFrame:
    values = staging.select(
        normalized(F.col("contract_type")).alias("contract_type"),
        working_pattern(F.col("full_time"), F.col("part_time")).alias("working_pattern"))
    return _ranked_enumeration(values, "contract_key", [
        F.col("contract_type").asc_nulls_last(), F.col("working_pattern").asc_nulls_last()])


def dim_salarytype(staging: DataFrame) -> DataFrame:
    values = staging.select(normalized(F.col("salary_type")).alias("salary_type")) \
        .filter(F.col("salary_type").isNotNull())
    return _ranked_enumeration(values, "salarytype_key", [F.col("salary_type")])


def band_start(salary_min: Column, salary_max: Column) -> Column:
    """The 10,000-wide band a posting occupies, capped at 540,000; postings
    without a salary occupy band 0."""
    lo = F.greatest(F.lit(0), F.coalesce(salary_min, F.lit(0)))
    hi = F.greatest(F.lit(0), F.coalesce(salary_max, F.lit(0)))
    avg = F.coalesce((salary_min + salary_max) / 2, F.lit(0))
    mid = F.greatest(avg, (lo + hi) / 2)
    width = config.SALARY_BAND_WIDTH
    return F.least(F.lit(config.SALARY_BAND_CAP), F.floor(mid / width) * width).cast("int")


def dim_salaryband(staging: DataFrame) -> DataFrame:
    starts = staging.select(band_start(F.col("salary_min"), F.col("salary_max")).alias("band_start"))
    ranked = _ranked_enumeration(starts, "salaryband_key", [F.col("band_start")])
    end = F.col("band_start") + (config.SALARY_BAND_WIDTH - 1)
    return ranked.select(
        "salaryband_key", "band_start", end.cast("int").alias("band_end"),
        F.concat(F.lit("£"), F.col("band_start").cast("string"), F.lit("–£"),
                 end.cast("string")).alias("band_label"),
        F.col("salaryband_key").alias("sort_order"),
    )


def dim_ageband(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(k, label, lo, hi, k) for k, label, lo, hi in config.AGE_BANDS],
        "ageband_key int, ageband_label string, min_days int, max_days int, sort_order int")


def dim_demandband(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(k, lo, hi, band, label, k) for k, lo, hi, band, label in config.DEMAND_BANDS],
        "demandband_key int, min_val int, max_val int, band_key string, band_label string, "
        "sort_order int")


def dim_jobtype(staging: DataFrame) -> DataFrame:
    titles = staging.select("job_title").filter(F.length(F.trim("job_title")) > 0)
    values = titles.select(job_type(F.col("job_title")).alias("job_type"))
    return _ranked_enumeration(values, "jobtype_key", [F.col("job_type")])


def dim_skill(skills: DataFrame) -> DataFrame:
    values = skills.select(normalized(F.col("skill")).alias("skill_name")) \
        .filter(F.col("skill_name").isNotNull())
    return _ranked_enumeration(values, "skill_key", [F.col("skill_name")])


def level_value(col: Column) -> Column:
    """Normalised level; blank or null is 'unknown'."""
    return F.coalesce(normalized(col), F.lit("unknown"))


def dim_skill_importance(skills: DataFrame) -> DataFrame:
    values = skills.select(level_value(F.col("importance_level")).alias("importance_level"))
    return _ranked_enumeration(values, "importance_key", [F.col("importance_level")])


def dim_skill_proficiency(skills: DataFrame) -> DataFrame:
    values = skills.select(level_value(F.col("proficiency_level")).alias("proficiency_level"))
    return _ranked_enumeration(values, "proficiency_key", [F.col("proficiency_level")])


def dim_job_text(staging: DataFrame) -> DataFrame:
    return staging.select("source_name", "job_id", "job_title", "job_description")
