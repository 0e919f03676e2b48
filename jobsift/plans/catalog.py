"""Named jobs over a folder of captured tables.

Every function here takes a session and the folder holding the Parquet
tables (``<folder>/<table>.parquet``) and returns the job's result as a
DataFrame.  Jobs that write tables put them under the session's shared
checkpoint folder, each in a folder of its own.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.operators import (attributes as attr, cleanup, competition, dimensions as dims, employers, facts,
                               history, lookups, market, merge, pay_estimates, postings, quality, relevance,
                               salary as sal, skill_discovery, skills, staging, vacancies)
from jobsift.plans import pipeline
from jobsift.session import ensure_utc, new_output_dir, saved, shared_root, write_table
from jobsift.sources import captures, landing as landing_source
from jobsift.streaming import fetch_monitor as monitor
from jobsift.streaming.incremental import incremental_ingest as stream_ingest

KEY = ["source_name", "job_id"]


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return captures.read_table(spark, folder, name)


def _scan(spark, folder):
    return captures.search_page_scan(_read(spark, folder, "job_pages"),
                                     _read(spark, folder, "search_runs"))


def _latest_flat(spark, folder):
    """Latest landing version per key, typed as staging reads it (no title rule)."""
    return _materialized(spark, folder, "latest-flat", lambda: staging.flatten(
        staging.latest_landing(_read(spark, folder, "raw_jobs")), keep_payload=True))


_WRITTEN: dict[tuple[str, str, str, str], str] = {}


def _materialized(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    """A derived table written once for each state of the landing table, then
    read back.  Later jobs read the written table, which keeps their plans
    small and stops filters on derived columns from re-running the derivation.
    The state is that of the files as Spark lists them, in any store."""
    files = _read(spark, folder, "raw_jobs").select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    stamp = str(files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(20,0)"))).first())
    key = (shared_root(spark), folder, name, stamp)
    path = _WRITTEN.get(key)
    if path is None:
        path = new_output_dir(spark, name)
        write_table(build(), path)
        _WRITTEN[key] = path
    return spark.read.parquet(path)


def _staged_with_time(spark, folder):
    return _materialized(spark, folder, "staging-rows",
                         lambda: staging.staging_rows_with_time(_read(spark, folder, "raw_jobs")))


def _staged(spark, folder):
    return _staged_with_time(spark, folder).drop("ingested_at")


def _skill_rows(spark, folder):
    return _materialized(spark, folder, "skill-rows",
                         lambda: skills.job_skill_rows(_staged(spark, folder)))


def _derived(spark, folder) -> tuple[DataFrame, DataFrame]:
    return _staged(spark, folder), _skill_rows(spark, folder)


def _initial_staging(spark, folder):
    """The staging table as first built from landing."""
    return _materialized(spark, folder, "staging-initial",
                         lambda: merge.initial_staging(_staged_with_time(spark, folder)))


def _initial_skills(spark, folder):
    """The skills table as first built from landing."""
    def build():
        times = _staged_with_time(spark, folder).select(*KEY, "ingested_at")
        return merge.initial_skills(_skill_rows(spark, folder).join(times, KEY, "left"),
                                    F.col("ingested_at"))

    return _materialized(spark, folder, "skills-initial", build)


# ------------------------------------------------------------ captures

def search_page_scan(spark, folder):
    return _scan(spark, folder)


def job_detail_scan(spark, folder):
    return captures.job_detail_scan(_read(spark, folder, "job_details"))


def posting_quarantine(spark, folder):
    q = captures.posting_quarantine(_read(spark, folder, "job_pages"),
                                    _read(spark, folder, "search_runs"))
    return saved(q, "quarantine").drop("rejected")


def conform_table(spark, folder):
    raw = _read(spark, folder, "raw_jobs")
    root = os.path.join(shared_root(spark), "tables", "declared-" + _tag(folder))
    landing_source.declare_tables(spark, root)
    return landing_source.conform_landing(raw)


def result_cap(spark, folder):
    return captures.capped_page_scan(_read(spark, folder, "job_pages"),
                                     _read(spark, folder, "search_runs"))


def posted_window(spark, folder):
    return postings.posted_window(_scan(spark, folder), _read(spark, folder, "search_runs"))


def title_filter(spark, folder):
    return postings.title_filter(_scan(spark, folder))


def expiry_filter(spark, folder):
    return postings.expiry_filter(_scan(spark, folder), _read(spark, folder, "search_runs"))


def id_blocklist(spark, folder):
    return postings.id_blocklist(_scan(spark, folder), _read(spark, folder, "blocked_jobs"))


def truncation_flags(spark, folder):
    return postings.truncation_flags(_scan(spark, folder))


def normalize_dates(spark, folder):
    return postings.normalize_dates(_scan(spark, folder))


def content_fingerprint(spark, folder):
    return postings.content_fingerprint(_scan(spark, folder))


def detail_merge(spark, folder):
    flagged = postings.truncation_flags(_scan(spark, folder))
    merged = postings.detail_merge(flagged, captures.job_detail_scan(_read(spark, folder, "job_details")))
    return merged.select("run_id", "page", "pos", "job_id", "job_description", "contract_type",
                         "full_time", "part_time", "salary_type", "enriched", "posting")


def landing_rows(spark, folder):
    """Landing rows of all copies; the copies without an id are counted in ``missing-ids``."""
    scan = saved(_scan(spark, folder), "scan")
    saved(cleanup.missing_ids(scan), "missing-ids")
    return postings.landing_rows(scan, _read(spark, folder, "search_runs"))


def batch_dedupe(spark, folder):
    rows = postings.landing_rows(_scan(spark, folder), _read(spark, folder, "search_runs"))
    return postings.batch_dedupe(rows)


def posting_history(spark, folder):
    return saved(history.posting_history(_read(spark, folder, "raw_jobs"), batch_dedupe(spark, folder)),
                 "posting-history")


def competition_rank(spark, folder):
    return competition.competition_rank(_read(spark, folder, "raw_jobs"), batch_dedupe(spark, folder))


def refetch_list(spark, folder):
    return lookups.refetch_list(*(_read(spark, folder, t) for t in ("job_pages", "job_details", "search_runs")))


def detail_lookup_yield(spark, folder):
    return lookups.detail_lookup_yield(
        *(_read(spark, folder, t) for t in ("job_details", "job_pages", "search_runs")))


def _merged_runs(spark, folder) -> tuple[DataFrame, DataFrame]:
    """The landing table with every run merged in, and the rows that the runs brought."""
    runs = _read(spark, folder, "search_runs")
    rows = saved(postings.batch_dedupe(postings.landing_rows(_scan(spark, folder), runs)), "batch")
    landing = saved(merge.landing_upsert(_read(spark, folder, "raw_jobs"), rows, runs), "landing")
    return landing, landing.join(rows.select(*KEY).distinct(), KEY, "left_semi")


def landing_upsert(spark, folder):
    return _merged_runs(spark, folder)[0]


def vacancy_groups(spark, folder):
    return vacancies.vacancy_groups(landing_upsert(spark, folder))


def vocabulary_gaps(spark, folder):
    return skill_discovery.vocabulary_gaps(landing_upsert(spark, folder))


def staging_upsert(spark, folder):
    """Staging with every run merged in; text rules run on the postings that runs brought."""
    _, changed = _merged_runs(spark, folder)
    fresh = saved(staging.staging_rows(changed), "staging-rows")
    rows = merge.replaced(_staged(spark, folder), changed, fresh)
    return saved(merge.staging_upsert(_initial_staging(spark, folder), rows), "staging")


def skills_upsert(spark, folder):
    """Skills with every run merged in.  A posting that staging keeps as it was keeps its skills."""
    _, changed = _merged_runs(spark, folder)
    _, rows = pipeline.with_changes(_derived(spark, folder), changed)
    return saved(merge.skills_upsert(_initial_skills(spark, folder), saved(rows, "skill-rows")), "skills")


def _stored_tables(spark, folder) -> dict[str, DataFrame]:
    return {"landing": _read(spark, folder, "raw_jobs"), "staging": _initial_staging(spark, folder),
            "skills": _initial_skills(spark, folder)}


def expired_purge(spark, folder):
    """Staging without expired postings; ``removed-rows`` beside it tells how many went."""
    path = new_output_dir(spark, "purge")
    cleanup.clean_tables({"staging": _initial_staging(spark, folder)}, path, duplicates=False)
    return spark.read.parquet(f"{path}/staging").select("source_name", "job_id", "job_title", "expires_at")


def duplicate_cleanup(spark, folder):
    """Landing, staging and skills without repeated keys; returns landing.  The number of
    rows that went from each is in ``removed-rows`` beside them."""
    path = new_output_dir(spark, "duplicates")
    cleanup.clean_tables(_stored_tables(spark, folder), path, expired=False)
    return spark.read.parquet(f"{path}/landing").select(*schemas.LANDING_COLUMNS)


def table_cleanup(spark, folder):
    return cleanup.clean_tables(_stored_tables(spark, folder), new_output_dir(spark, "cleanup"))


# ------------------------------------------------------------ attributes

def salary_extract(spark, folder):
    out = sal.with_parsed_salary(_latest_flat(spark, folder), "job_description", "pay")
    return out.select(*KEY, F.col("pay.lo").alias("salary_min"), F.col("pay.hi").alias("salary_max"),
                      "pay.currency", "pay.period")


def salary_period(spark, folder):
    out = sal.salary_columns(_latest_flat(spark, folder).drop("salary_min", "salary_max", "salary_type"))
    return out.select(*KEY, "salary_type")


def salary_annualize(spark, folder):
    out = sal.salary_columns(_latest_flat(spark, folder).drop("salary_min", "salary_max", "salary_type"))
    return out.select(*KEY, "salary_type", "salary_min", "salary_max")


def annual_salary(spark, folder):
    staged = _staged(spark, folder)
    return staged.select(*KEY, "salary_type", "salary_min", "salary_max",
                         ((F.col("salary_min") + F.col("salary_max")) / 2).cast("double")
                         .alias("salary_average"))


def salary_estimate(spark, folder):
    return pay_estimates.salary_estimate(_staged(spark, folder), _latest_flat(spark, folder))


def location_standardize(spark, folder):
    flat = _latest_flat(spark, folder)
    return flat.select(*KEY, attr.standardize_location(F.col("location_name")).alias("location_name"))


def employment_terms(spark, folder):
    flat = _latest_flat(spark, folder)
    t = attr.employment_terms(F.col("job_title"), F.col("job_description"))
    return flat.select(*KEY, t.getField("full_time").alias("full_time"),
                       t.getField("part_time").alias("part_time"),
                       t.getField("contract_type").alias("contract_type"))


def employment_resolve(spark, folder):
    flat = _latest_flat(spark, folder)
    t = attr.employment_terms(F.col("job_title"), F.col("job_description"))
    r = attr.employment_resolve(t, F.col("contract_type"), F.col("full_time"), F.col("part_time"))
    return flat.select(*KEY, r.getField("contract_type").alias("contract_type"),
                       r.getField("full_time").alias("full_time"),
                       r.getField("part_time").alias("part_time"))


def work_mode(spark, folder):
    flat = _latest_flat(spark, folder)
    return flat.select(*KEY, attr.work_mode(F.col("job_title"), F.col("job_description"))
                       .alias("work_location_type"))


def seniority(spark, folder):
    flat = _latest_flat(spark, folder)
    return flat.select(*KEY, attr.seniority(F.col("job_title"), F.col("job_description"))
                       .alias("seniority_level"))


def role_category(spark, folder):
    flat = _latest_flat(spark, folder)
    return flat.select(*KEY, attr.role_category(F.col("job_title")).alias("job_role_category"))


def job_type(spark, folder):
    flat = _latest_flat(spark, folder)
    return flat.select(*KEY, attr.job_type(F.col("job_title")).alias("job_type"))


def skill_extract(spark, folder):
    return skills.skill_extract(_latest_flat(spark, folder))


def skill_categorize(spark, folder):
    return skills.skill_categorize(skills.skill_extract(_latest_flat(spark, folder)))


def skill_context(spark, folder):
    return skills.skill_context(_latest_flat(spark, folder))


def job_skill_rows(spark, folder):
    return _skill_rows(spark, folder)


def staging_flatten(spark, folder):
    return staging.staging_flatten(_read(spark, folder, "raw_jobs"))


def staging_rows(spark, folder):
    return _staged(spark, folder)


# ------------------------------------------------------------ star schema

def dim_employer(spark, folder):
    return dims.dim_employer(_staged(spark, folder))


def dim_location(spark, folder):
    return dims.dim_location(_staged(spark, folder))


def dim_source(spark, folder):
    return dims.dim_source(_staged(spark, folder))


def dim_seniority(spark, folder):
    return dims.dim_seniority(_staged(spark, folder))


def dim_contract(spark, folder):
    return dims.dim_contract(_staged(spark, folder))


def dim_salarytype(spark, folder):
    return dims.dim_salarytype(_staged(spark, folder))


def dim_salaryband(spark, folder):
    return dims.dim_salaryband(_staged(spark, folder))


def dim_jobtype(spark, folder):
    return dims.dim_jobtype(_staged(spark, folder))


def dim_skill(spark, folder):
    return dims.dim_skill(_skill_rows(spark, folder))


def dim_skill_importance(spark, folder):
    return dims.dim_skill_importance(_skill_rows(spark, folder))


def dim_skill_proficiency(spark, folder):
    return dims.dim_skill_proficiency(_skill_rows(spark, folder))


def dim_job_text(spark, folder):
    return dims.dim_job_text(_staged(spark, folder))


def posting_measures(spark, folder):
    return facts.posting_measures(_staged(spark, folder))


def dimension_keys(spark, folder):
    return facts.dimension_keys(_staged(spark, folder))


def salary_band_join(spark, folder):
    return facts.salary_band_join(_staged(spark, folder))


def age_band_join(spark, folder):
    return facts.age_band_join(_staged(spark, folder))


def demand_band_join(spark, folder):
    return facts.demand_band_join(_staged(spark, folder))


def fact_jobs(spark, folder):
    return saved(facts.fact_jobs(_initial_staging(spark, folder)), "fact-jobs")


def fact_job_skill_pairs(spark, folder):
    return facts.fact_job_skill_pairs(_skill_rows(spark, folder), _staged(spark, folder))


def fact_job_skill(spark, folder):
    return facts.fact_job_skill(_initial_skills(spark, folder))


def salary_band_distribution(spark, folder):
    staged = _initial_staging(spark, folder)
    bands = dims.dim_salaryband(staged)
    return quality.salary_band_distribution(facts.with_band_keys(facts.with_measures(staged), bands), bands)


def star_schema_refresh(spark, folder):
    staged, skill_table = pipeline.restage(_read(spark, folder, "raw_jobs"))
    return pipeline.star_schema_refresh(spark, staged, skill_table)


def restage(spark, folder):
    staged, skill_table = pipeline.restage(_read(spark, folder, "raw_jobs"))
    out = new_output_dir(spark, "restage")
    write_table(staged, os.path.join(out, "staging"))
    write_table(skill_table, os.path.join(out, "skills"))
    return spark.read.parquet(os.path.join(out, "staging"))


# ------------------------------------------------------------ pipeline

def _captures(spark, folder):
    return (_read(spark, folder, "job_pages"), _read(spark, folder, "search_runs"),
            _read(spark, folder, "job_details"), _read(spark, folder, "blocked_jobs"))


def run_funnel(spark, folder):
    return pipeline.run_funnel(*_captures(spark, folder))


def ingest_run(spark, folder):
    result = pipeline.ingest_run(spark, *_captures(spark, folder), _read(spark, folder, "raw_jobs"),
                                 derived=_derived(spark, folder))
    return result.runs


# ------------------------------------------------------------ reports

def enrichment_stats(spark, folder):
    return quality.enrichment_stats(_staged(spark, folder))


def skill_stats(spark, folder):
    return quality.skill_stats(_skill_rows(spark, folder))


def description_profile(spark, folder):
    return quality.description_profile(_staged(spark, folder))


def truncation_spikes(spark, folder):
    return quality.truncation_spikes(_staged(spark, folder))


def duplicate_report(spark, folder):
    return quality.duplicate_report(_read(spark, folder, "raw_jobs"), _staged(spark, folder),
                                    _skill_rows(spark, folder))


def employer_consistency(spark, folder):
    return quality.employer_consistency(_staged(spark, folder))


def uniqueness_audit(spark, folder):
    return quality.uniqueness_audit(_read(spark, folder, "raw_jobs"), _staged(spark, folder),
                                    _skill_rows(spark, folder))


def uniqueness_audit_approx(spark, folder):
    return quality.uniqueness_audit_approx(_read(spark, folder, "raw_jobs"), _staged(spark, folder),
                                           _skill_rows(spark, folder))


def post_run_audit(spark, folder):
    raw = _read(spark, folder, "raw_jobs")
    staged, skill_table = pipeline.restage(raw)
    return quality.post_run_audit(spark, raw, staged, skill_table)


def top_employers(spark, folder):
    return quality.top_employers(_staged(spark, folder))


def skill_demand_by_role(spark, folder):
    staged = _staged(spark, folder)
    return quality.skill_demand_by_role(staged, skills.skill_extract(staged))


def skill_salary_profile(spark, folder):
    staged = _staged(spark, folder)
    return quality.skill_salary_profile(facts.with_measures(staged), skills.skill_extract(staged))


def market_summary(spark, folder):
    return market.market_summary(facts.with_measures(_staged(spark, folder)))


def skill_trends(spark, folder):
    return market.skill_trends(_staged(spark, folder), _skill_rows(spark, folder))


def skill_demand_forecast(spark, folder):
    return market.skill_demand_forecast(_staged(spark, folder), _skill_rows(spark, folder))


def employer_resolution(spark, folder):
    return employers.employer_resolution(_staged(spark, folder))


def skill_combinations(spark, folder):
    return skill_discovery.skill_combinations(_staged(spark, folder), _skill_rows(spark, folder))


def fetch_monitor(spark, folder):
    """Follow ``job_pages`` and ``job_details`` as streams of files, from the first one."""
    # As patterns, the paths may be files or folders of files.
    return monitor.fetch_monitor(spark, f"{folder}/job_pages.parque[t]", f"{folder}/job_details.parque[t]",
                                 _read(spark, folder, "search_runs"), new_output_dir(spark, "fetch-monitor"))


def incremental_ingest(spark, folder):
    """Ingest ``job_pages`` as a stream of files, from the first one."""
    # As a pattern, the path may be a file or a folder of files.
    return stream_ingest(
        spark, f"{folder}/job_pages.parque[t]", *(_read(spark, folder, t) for t in (
            "search_runs", "job_details", "blocked_jobs", "raw_jobs")),
        new_output_dir(spark, "incremental"))


# ------------------------------------------------------------ title model

def _tag(folder: str) -> str:
    return hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]


def _model_path(spark, folder, kind: str = "title") -> str:
    return os.path.join(shared_root(spark), "models", f"{kind}-{_tag(folder)}")


def _model(spark, folder):
    return relevance.fit_or_load(_staged(spark, folder), _model_path(spark, folder))


def title_training_set(spark, folder):
    return relevance.title_training_set(_staged(spark, folder))


def title_tfidf(spark, folder):
    return relevance.title_tfidf(relevance.title_training_set(_staged(spark, folder)))


def title_model_fit(spark, folder):
    model, _ = _model(spark, folder)
    return model


def title_scores(spark, folder):
    model, vocab = _model(spark, folder)
    return relevance.title_scores(_read(spark, folder, "title_labels"), model, vocab)


def title_model_evaluation(spark, folder):
    model, vocab = _model(spark, folder)
    return relevance.title_model_evaluation(_read(spark, folder, "title_labels"), model, vocab)


def title_model_retrain(spark, folder):
    return relevance.title_model_retrain(
        _model(spark, folder), _read(spark, folder, "title_labels"),
        _model_path(spark, folder, "candidate"), _model_path(spark, folder, "chosen"))


def title_drift(spark, folder):
    return relevance.title_drift(_scan(spark, folder), _read(spark, folder, "search_runs"), *_model(spark, folder))


def ml_ingest_filter(spark, folder):
    """Posting copies that the title model keeps; the word rule decides when
    no staged title exists to train a model on."""
    if _staged(spark, folder).isEmpty():
        return relevance.ml_ingest_filter(_scan(spark, folder), None, None)
    model, vocab = _model(spark, folder)
    return relevance.ml_ingest_filter(_scan(spark, folder), model, vocab, enabled=True)


# ------------------------------------------------------------ reference SQL

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating the result of the jobs plain SQL can express, by job
    name; tables are referred to by their names."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
