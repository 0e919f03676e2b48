"""Keyed merges into the landing, staging and skills tables, the expiry purge
and duplicate cleanup.

Parquet has no MERGE, so each merge is a join that produces the whole new
table; callers write it to a fresh folder and never overwrite a table while it
is being read.  Every merge shuffles once, on its key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift import config, schemas
from jobsift.functions.ranking import number_rows
from jobsift.operators.staging import latest_landing

LANDING_KEY = ["source_name", "job_id"]
SKILL_KEY = ["source_name", "job_id", "skill"]
SKILL_VALUES = ["category", "importance_level", "proficiency_level", "extracted_at"]


def instant(as_of: dt.datetime | None) -> Column:
    """A literal UTC timestamp for the as-of instant."""
    value = as_of or config.DEFAULT_AS_OF
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def max_id(table: DataFrame, column: str) -> int:
    """The table's largest id, 0 when empty: one scalar aggregate."""
    top = table.agg(F.max(column)).first()[0]
    return int(top or 0)


def landing_upsert(old: DataFrame, new_rows: DataFrame, search_runs: DataFrame) -> DataFrame:
    """Merge runs' landing rows into the landing table by (source_name, job_id).

    ``old`` may hold repeated keys; its latest version per key is the current
    row.  ``new_rows`` is ``batch_dedupe`` output (one row per run and key).
    Runs apply in order of started_at, then run_id, so each key ends with its
    copy from the last run holding it; other keys keep their old row.  One
    aggregation on the key does all runs at once.
    """
    current = latest_landing(old.select(*schemas.LANDING_COLUMNS)).select(
        *schemas.LANDING_COLUMNS,
        F.lit(0).alias("_tier"), F.lit(None).cast("timestamp").alias("_start"),
        F.lit(None).cast("bigint").alias("_run"))
    runs = search_runs.select("run_id", F.col("started_at").alias("_start"))
    incoming = new_rows.join(runs, "run_id", "left").select(
        *schemas.LANDING_COLUMNS, F.lit(1).alias("_tier"), "_start",
        F.col("run_id").alias("_run"))
    rest = [c for c in schemas.LANDING_COLUMNS if c not in LANDING_KEY]
    return (
        current.unionByName(incoming)
        .groupBy(*LANDING_KEY)
        .agg(F.max_by(F.struct(*rest), F.struct("_tier", "_start", "_run")).alias("_v"))
        .select(*LANDING_KEY, "_v.*")
        .select(*schemas.LANDING_COLUMNS)
    )


def initial_staging(rows: DataFrame, stamp: Column | None = None) -> DataFrame:
    """A staging table built from scratch: staging_id ranks the keys from 1;
    ingested_at and updated_at are ``stamp`` (default: each row's own
    ingested_at, which ``rows`` must then carry)."""
    ts = F.col("ingested_at") if stamp is None else stamp
    base = rows.withColumn("_ts", ts)
    numbered = number_rows(base, [F.col("source_name"), F.col("job_id")], "staging_id")
    return numbered.withColumn("ingested_at", F.col("_ts")).withColumn(
        "updated_at", F.col("_ts")).select(*schemas.STAGING_COLUMNS)


def staging_upsert(old: DataFrame, new_rows: DataFrame,
                   as_of: dt.datetime | None = None, top: int | None = None) -> DataFrame:
    """Merge derived staging rows into the staging table by key.

    A matched key keeps staging_id and ingested_at and takes every other
    column from the new row, nulls included, with updated_at = as_of.  A new
    key gets the old maximum id plus its rank among new keys, and
    ingested_at = updated_at = as_of.  Old keys without a new row stay.  ``top`` is
    the old maximum id where ``old`` is only a part of the table.
    """
    now = instant(as_of)
    o = old.select(*schemas.STAGING_COLUMNS).withColumn("_old", F.lit(True))
    n = new_rows.select(*schemas.STAGING_ROW_COLUMNS).withColumn("_new", F.lit(True))
    joined = o.alias("o").join(n.alias("n"), LANDING_KEY, "full_outer")
    value_cols = [c for c in schemas.STAGING_ROW_COLUMNS if c not in LANDING_KEY]
    picked = joined.select(
        *LANDING_KEY,
        F.col("o.staging_id").alias("staging_id"),
        *[F.when(F.col("n._new"), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
          for c in value_cols],
        F.when(F.col("o._old"), F.col("o.ingested_at")).otherwise(now).alias("ingested_at"),
        F.when(F.col("n._new"), now).otherwise(F.col("o.updated_at")).alias("updated_at"),
        F.coalesce(F.col("o._old"), F.lit(False)).alias("_had"),
    )
    kept = picked.filter("_had")
    fresh = picked.filter(~F.col("_had"))
    numbered = number_rows(fresh, [F.col("source_name"), F.col("job_id")], "_sid",
                           start=(max_id(old, "staging_id") if top is None else top) + 1)
    fresh = numbered.withColumn("staging_id", F.col("_sid"))
    return kept.select(*schemas.STAGING_COLUMNS).unionByName(fresh.select(*schemas.STAGING_COLUMNS))


def initial_skills(rows: DataFrame, stamp: Column) -> DataFrame:
    """A skills table built from scratch: id ranks (source_name, job_id,
    skill) from 1 and extracted_at is ``stamp``."""
    numbered = number_rows(rows.withColumn("extracted_at", stamp),
                           [F.col(c) for c in SKILL_KEY], "id")
    return numbered.select(*schemas.SKILLS_COLUMNS)


def skills_upsert(old: DataFrame, new_rows: DataFrame, as_of: dt.datetime | Column | None = None,
                  first: Sequence[str] = (), top: int | None = None) -> DataFrame:
    """Merge skill rows by (source_name, job_id, skill), never deleting.

    A matched key keeps its id and takes the new category and levels with
    extracted_at = as_of, an instant or a column of ``new_rows``; a new key gets the
    old maximum id plus its rank, by the columns ``first`` of ``new_rows`` before the key.
    ``top`` is the old maximum id where ``old`` is only a part of the table.
    """
    now = as_of if isinstance(as_of, Column) else instant(as_of)
    o = old.select(*schemas.SKILLS_COLUMNS).withColumn("_old", F.lit(True))
    n = new_rows.select(*SKILL_KEY, "category", "importance_level", "proficiency_level", now.alias("_now"), *first) \
        .withColumn("_new", F.lit(True))
    joined = o.alias("o").join(n.alias("n"), SKILL_KEY, "full_outer")
    picked = joined.select(
        F.col("o.id").alias("id"), *SKILL_KEY, *first,
        *[F.when(F.col("n._new"), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
          for c in ("category", "importance_level", "proficiency_level")],
        F.when(F.col("n._new"), F.col("_now")).otherwise(F.col("o.extracted_at")).alias("extracted_at"),
        F.coalesce(F.col("o._old"), F.lit(False)).alias("_had"),
    )
    kept = picked.filter("_had")
    fresh = picked.filter(~F.col("_had"))
    numbered = number_rows(fresh, [F.col(c) for c in (*first, *SKILL_KEY)], "_nid",
                           start=(max_id(old, "id") if top is None else top) + 1)
    fresh = numbered.withColumn("id", F.col("_nid"))
    return kept.select(*schemas.SKILLS_COLUMNS).unionByName(fresh.select(*schemas.SKILLS_COLUMNS))


def replaced(rows: DataFrame, keys: DataFrame, fresh: DataFrame) -> DataFrame:
    """``rows`` with those of the postings in ``keys`` replaced by ``fresh`` ones."""
    return rows.join(keys.select(*LANDING_KEY), LANDING_KEY, "left_anti").unionByName(fresh)


def expired_purge(staging: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Staging without rows that expired before the as-of instant; rows with
    no expiry stay.  The landing table is not touched."""
    return staging.filter(F.col("expires_at").isNull() | (F.col("expires_at") >= instant(as_of)))


def duplicate_cleanup(landing: DataFrame) -> DataFrame:
    """Landing with one row per key, the newest version (ties by the greatest
    content_hash)."""
    return latest_landing(landing.select(*schemas.LANDING_COLUMNS))


def keep_latest(df: DataFrame, key: list[str], version: list[str]) -> DataFrame:
    """One row per key, the greatest ``version``."""
    rest = [c for c in df.columns if c not in key]
    return (df.groupBy(*key)
            .agg(F.max_by(F.struct(*rest), F.struct(*version)).alias("_v"))
            .select(*key, "_v.*").select(*df.columns))
