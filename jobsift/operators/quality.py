"""Data-quality reports and summary views over the landing, staging and skills
tables.

Reports return small DataFrames.  Aggregations are global or grouped with
partial (map-side) aggregation; top-k lists use ``orderBy().limit()``, which
keeps a k-row heap per partition instead of sorting a table in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift import config
from jobsift.operators.dimensions import dim_employer, normalized
from jobsift.operators.merge import instant

LANDING_KEY = ["source_name", "job_id"]
SKILL_KEY = ["source_name", "job_id", "skill"]


def _desc_length():
    return F.length(F.coalesce(F.col("job_description"), F.lit("")))


def enrichment_stats(staging: DataFrame, source: str = config.DEFAULT_SOURCE) -> DataFrame:
    """Postings of one source with full descriptions, with none, and the
    enriched share."""
    rows = staging.filter(F.col("source_name") == source)
    L = _desc_length()
    agg = rows.agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(L > config.ENRICHED_MIN_LENGTH).alias("enriched"),
                   F.count_if(L == 0).alias("missing"))
    return agg.select("total", "enriched", "missing",
                      F.when(F.col("total") > 0, F.col("enriched") * 100.0 / F.col("total"))
                      .cast("double").alias("enriched_pct"))


def skill_stats(skills: DataFrame, source: str = config.DEFAULT_SOURCE) -> DataFrame:
    """Distinct skills, postings with skills, and skill rows of one source."""
    rows = skills.filter(F.col("source_name") == source)
    return rows.agg(F.count_distinct("skill").alias("unique_skills"),
                    F.count_distinct("job_id").alias("jobs_with_skills"),
                    F.count(F.lit(1)).alias("total_matches"))


def description_profile(staging: DataFrame, source: str = config.DEFAULT_SOURCE) -> DataFrame:
    """Description-length profile of one source; bands overlap on purpose."""
    rows = staging.filter(F.col("source_name") == source).withColumn("_L", _desc_length())
    L = F.col("_L")
    return rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(L == 0).alias("no_description"),
        F.count_if(L < 50).alias("very_short"),
        F.count_if(L < 200).alias("short"),
        F.count_if(L >= 500).alias("adequate"),
        F.min(L).cast("int").alias("min_length"),
        F.max(L).cast("int").alias("max_length"),
        F.round(F.avg(L)).cast("bigint").alias("avg_length"),
    )


def truncation_spikes(staging: DataFrame, source: str = config.DEFAULT_SOURCE) -> DataFrame:
    """The ten most shared description lengths (more than five postings each),
    with a truncation-risk flag and the count of 453-character stubs."""
    rows = staging.filter(F.col("source_name") == source)
    totals = rows.agg(F.count(F.lit(1)).alias("all_rows"),
                      F.count_if(_desc_length() == config.STUB_LENGTH).alias("count_453"))
    top = (rows.filter(F.col("job_description").isNotNull())
           .groupBy(F.length("job_description").cast("int").alias("desc_length"))
           .agg(F.count(F.lit(1)).alias("postings"))
           .filter(F.col("postings") > config.TRUNCATION_MIN_POSTINGS)
           .orderBy(F.col("postings").desc(), F.col("desc_length").asc())
           .limit(config.TOP_TRUNCATION_LENGTHS))
    all_rows, count_453 = totals.first()
    flagged = (F.col("desc_length").isin(*config.TRUNCATION_LENGTHS)
               & (F.col("postings") > F.lit(config.TRUNCATION_RISK_SHARE * all_rows)))
    ten = Window.orderBy(F.col("postings").desc(), F.col("desc_length").asc())
    return top.select(
        "desc_length", "postings", F.row_number().over(ten).cast("int").alias("rank"),
        (F.max(flagged.cast("int")).over(Window.partitionBy()) == 1).alias("risk"),
        F.lit(count_453).cast("bigint").alias("count_453"))


def _duplicates(df: DataFrame, key: list[str], name: str) -> DataFrame:
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    summary = counted.agg(F.count(F.lit(1)).alias("duplicate_keys"),
                          F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")
                          .alias("surplus_rows"))
    worst = (counted.withColumn("_k", F.concat_ws("|", *[F.col(c).cast("string") for c in key]))
             .orderBy(F.col("_n").desc(), *[F.col(c).asc() for c in key])
             .limit(config.DUPLICATE_WORST_KEYS))
    worst_list = worst.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("_n")).alias("n"), F.struct(*key).alias("parts"),
        F.col("_k").alias("k")))).alias("_w")).select(
        F.transform(F.coalesce(F.col("_w"), F.array()), lambda s: s.getField("k"))
        .cast("array<string>").alias("worst_keys"))
    return _side_by_side(summary, worst_list).select(
        F.lit(name).alias("table_name"), "duplicate_keys", "surplus_rows",
        F.coalesce(F.col("worst_keys"), F.array().cast("array<string>")).alias("worst_keys"))


def duplicate_report(landing: DataFrame, staging: DataFrame, skills: DataFrame) -> DataFrame:
    """Per table: keys that repeat, surplus rows, and the three worst keys."""
    return (_duplicates(landing, LANDING_KEY, "landing")
            .unionByName(_duplicates(staging, LANDING_KEY, "staging"))
            .unionByName(_duplicates(skills, SKILL_KEY, "skills")))


def employer_consistency(staging: DataFrame) -> DataFrame:
    """Distinct employer ids in staging against those in the employer dimension."""
    a = staging.agg(F.count_distinct("employer_id").alias("staging_employers"))
    b = dim_employer(staging).agg(F.count_distinct("employer_id").alias("dimension_employers"))
    return _side_by_side(a, b).select(
        "staging_employers", "dimension_employers",
        (F.col("staging_employers") - F.col("dimension_employers")).alias("missing"))


def _side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two one-row results next to each other."""
    one = F.lit(1).alias("_one")
    return a.select("*", one).join(b.select("*", one), "_one").drop("_one")


def _uniqueness(df: DataFrame, key: list[str], name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.count_distinct(F.struct(*key)).alias("distinct_keys")).select(
        F.lit(name).alias("table_name"), "row_count", "distinct_keys",
        (F.col("row_count") - F.col("distinct_keys")).alias("excess"))


def uniqueness_audit(landing: DataFrame, staging: DataFrame, skills: DataFrame) -> DataFrame:
    """Rows against exact distinct keys in the three tables."""
    return (_uniqueness(landing, LANDING_KEY, "landing")
            .unionByName(_uniqueness(staging, LANDING_KEY, "staging"))
            .unionByName(_uniqueness(skills, SKILL_KEY, "skills")))


def _approx_uniqueness(df: DataFrame, key: list[str], name: str) -> DataFrame:
    est = F.approx_count_distinct(F.xxhash64(*key), rsd=config.APPROX_DISTINCT_RSD)
    return df.agg(F.count(F.lit(1)).alias("row_count"), est.alias("approx_distinct_keys")).select(
        F.lit(name).alias("table_name"), "row_count", "approx_distinct_keys",
        F.greatest(F.col("row_count") - F.col("approx_distinct_keys"), F.lit(0))
        .alias("approx_excess"))


def uniqueness_audit_approx(landing: DataFrame, staging: DataFrame, skills: DataFrame) -> DataFrame:
    """Row counts against HyperLogLog estimates of the distinct keys (2% target
    error), for tables too large for exact distinct counts."""
    return (_approx_uniqueness(landing, LANDING_KEY, "landing")
            .unionByName(_approx_uniqueness(staging, LANDING_KEY, "staging"))
            .unionByName(_approx_uniqueness(skills, SKILL_KEY, "skills")))


def salary_band_distribution(fact: DataFrame, salary_bands: DataFrame) -> DataFrame:
    """Live fact rows per salary band; the null key is reported as 'unbanded'."""
    live = fact.filter(F.col("expires_date").isNull() | (F.col("days_to_expiry") >= 0))
    counts = live.groupBy("salaryband_key").agg(F.count(F.lit(1)).alias("postings"))
    bands = salary_bands.select("salaryband_key", "band_label", "band_start")
    return counts.join(bands, "salaryband_key", "left").select(
        F.col("salaryband_key").cast("int"),
        F.when(F.col("salaryband_key").isNull(), F.lit("unbanded")).otherwise(F.col("band_label"))
        .alias("band_label"),
        F.col("band_start").cast("int"), "postings")


def top_employers(staging: DataFrame, as_of: dt.datetime | None = None,
                  n: int = config.TOP_EMPLOYERS) -> DataFrame:
    """The n employers with the most live postings, ties by smaller id."""
    live = staging.filter((F.col("expires_at").isNull() | (F.col("expires_at") >= instant(as_of)))
                          & F.col("employer_id").isNotNull())
    per = live.groupBy("employer_id").agg(F.count(F.lit(1)).alias("postings"),
                                          F.min("employer_name").alias("employer_name"))
    order = [F.col("postings").desc(), F.col("employer_id").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "employer_id", "employer_name", "postings")


def skill_demand_by_role(staging: DataFrame, skill_rows: DataFrame) -> DataFrame:
    """Per role category and lower-cased skill: postings naming it and their
    share of the category's postings."""
    roles = staging.select("source_name", "job_id", "job_role_category")
    named = (skill_rows.select("source_name", "job_id", normalized(F.col("skill")).alias("skill_name"))
             .filter(F.col("skill_name").isNotNull())
             .join(roles, ["source_name", "job_id"], "inner")
             .distinct())
    counts = named.groupBy("job_role_category", "skill_name").agg(F.count(F.lit(1)).alias("postings"))
    totals = roles.groupBy("job_role_category").agg(F.count(F.lit(1)).alias("_all"))
    return counts.join(totals, "job_role_category", "left").select(
        "job_role_category", "skill_name", "postings",
        (F.col("postings") / F.col("_all")).cast("double").alias("share"))


def skill_salary_profile(measured: DataFrame, skill_rows: DataFrame) -> DataFrame:
    """Per lower-cased skill: postings naming it, how many have a salary
    midpoint, and the mean and greatest midpoint."""
    salaries = measured.select("source_name", "job_id", "salary_average")
    named = (skill_rows.select("source_name", "job_id", normalized(F.col("skill")).alias("skill_name"))
             .filter(F.col("skill_name").isNotNull())
             .distinct()
             .join(salaries, ["source_name", "job_id"], "inner"))
    return named.groupBy("skill_name").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("salary_average").alias("salaried"),
        F.avg("salary_average").cast("double").alias("avg_salary"),
        F.max("salary_average").cast("double").alias("max_salary"))


AUDIT_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()), T.StructField("scope", T.StringType()),
    T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType()),
])


def post_run_audit(spark: SparkSession, landing: DataFrame, staging: DataFrame,
                   skills: DataFrame, source: str = config.DEFAULT_SOURCE) -> DataFrame:
    """All quality reports as one long table of (report, scope, metric, value).

    Each report is computed on its own; one that fails is left out and the
    others still appear.  Report results are a few rows each, so they are
    gathered on the driver and returned as one small table.
    """
    reports = {
        "enrichment_stats": lambda: enrichment_stats(staging, source),
        "skill_stats": lambda: skill_stats(skills, source),
        "description_profile": lambda: description_profile(staging, source),
        "duplicate_report": lambda: duplicate_report(landing, staging, skills),
        "employer_consistency": lambda: employer_consistency(staging),
        "uniqueness_audit": lambda: uniqueness_audit(landing, staging, skills),
    }
    out = []
    for name, build in reports.items():
        try:
            df = build()
            numeric = [f.name for f in df.schema.fields
                       if isinstance(f.dataType, T.NumericType)]
            for row in df.collect():
                scope = row["table_name"] if "table_name" in df.columns else ""
                out.extend((name, scope, m, None if row[m] is None else float(row[m]))
                           for m in numeric)
        except Exception:  # a failing report must not stop the others
            continue
    return spark.createDataFrame(out, AUDIT_SCHEMA)
