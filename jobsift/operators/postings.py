"""Per-copy work on scanned postings: run rules, title and expiry filters,
blocklist, truncation flags, detail overlay, landing shape and dedupe.

Every function takes and returns a DataFrame keyed (run_id, page, pos) unless
it says otherwise, and only adds columns through native expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift import config, schemas
from jobsift.functions.dates import parse_posting_date
from jobsift.functions.text import first_nonempty, strip_ws, word_pattern

SCAN_COLUMNS = ["run_id", "source_name", "page", "pos", "job_id", "total_results", "posting"]
LANDING_ROW_COLUMNS = ["run_id", "page", "pos"] + schemas.LANDING_COLUMNS


def fields(posting: Column) -> Column:
    """The posting's known fields as a struct of text values."""
    return F.from_json(posting, schemas.POSTING_FIELDS)


# ----------------------------------------------------------------- run rules

def posted_window(scan: DataFrame, search_runs: DataFrame) -> DataFrame:
    """Keep copies posted within the run's look-back of N days (0 keeps all).

    The window ends on the UTC date of the run's start and reaches back N days
    inclusive; with N above 0 a missing or unreadable date drops the copy.
    """
    runs = search_runs.select("run_id", "posted_by_days", F.col("started_at").alias("_start"))
    posted = parse_posting_date(fields(F.col("posting")).getField("datePosted"))
    out = scan.join(runs, "run_id", "left").withColumn("posted_at", posted)
    n = F.coalesce(F.col("posted_by_days"), F.lit(0))
    keep = (n == 0) | (F.to_date("posted_at") >= F.date_sub(F.to_date("_start"), n))
    return out.filter(keep).select(*scan.columns, "posted_at")


def _title_rule(title_lower: Column, include: Sequence[str], exclude: Sequence[str]) -> Column:
    inc = [t.strip().lower() for t in include if t.strip()]
    exc = [t.strip().lower() for t in exclude if t.strip()]
    keep = title_lower != ""
    if exc:
        keep = keep & ~title_lower.rlike(word_pattern(exc))
    if inc:
        keep = keep & title_lower.rlike(word_pattern(inc))
    return keep


def title_passes(title: Column, include: Sequence[str] = config.TITLE_INCLUDE,
                 exclude: Sequence[str] = config.TITLE_EXCLUDE) -> Column:
    """Word rule on a title column: one include word, no exclude word."""
    return _title_rule(F.lower(F.coalesce(title, F.lit(""))), include, exclude)


def posting_title(posting: Column) -> Column:
    """First non-empty of jobTitle, title."""
    p = fields(posting)
    return first_nonempty(p.getField("jobTitle"), p.getField("title"))


def title_filter(scan: DataFrame, include: Sequence[str] = config.TITLE_INCLUDE,
                 exclude: Sequence[str] = config.TITLE_EXCLUDE) -> DataFrame:
    """Keep copies whose title holds an include word and no exclude word.

    Terms are trimmed, lower-cased literals matched as whole words ignoring
    case; an empty list imposes nothing; an empty title is always dropped.
    """
    out = scan.withColumn("job_title", posting_title(F.col("posting")))
    return out.filter(title_passes(F.col("job_title"), include, exclude))


def expiry_filter(scan: DataFrame, search_runs: DataFrame) -> DataFrame:
    """Drop copies that expired before their run started.

    Missing or unreadable expiry dates keep the copy; a date-only expiry is
    midnight UTC of that day.
    """
    runs = search_runs.select("run_id", F.col("started_at").alias("_start"))
    expires = parse_posting_date(fields(F.col("posting")).getField("expirationDate"))
    out = scan.join(runs, "run_id", "left").withColumn("expires_at", expires)
    keep = F.col("expires_at").isNull() | (F.col("expires_at") >= F.col("_start"))
    return out.filter(keep).select(*scan.columns, "expires_at")


def id_blocklist(scan: DataFrame, blocked_jobs: DataFrame) -> DataFrame:
    """Drop copies whose advert id is blocked, comparing ids exactly as text.

    Copies without an id are kept here; the blocklist is small and fixed, and
    the anti join lets the planner broadcast it by its measured size.
    """
    ids = blocked_jobs.select(F.col("job_id").alias("_blocked")).distinct()
    return scan.join(ids, scan["job_id"] == ids["_blocked"], "left_anti")


TRUNCATION_TAIL = r"(?U)(?:\.\.\.|…|\b(?:more|click|apply|read|view|visit|download|apply now))$"


def truncation_flags(scan: DataFrame) -> DataFrame:
    """Flag copies whose description looks cut off, and those worth a lookup.

    On the stripped description: truncated when its length is 453 or under 200,
    or it ends in an ellipsis or a call-to-action word; a lookup is worth it
    when truncated and shorter than 500 characters.
    """
    d = strip_ws(F.coalesce(fields(F.col("posting")).getField("jobDescription"), F.lit("")))
    out = scan.withColumn("_d", d).withColumn("desc_length", F.length("_d").cast("int"))
    truncated = ((F.col("desc_length") == config.STUB_LENGTH) | (F.col("desc_length") < 200)
                 | F.lower(F.col("_d")).rlike(TRUNCATION_TAIL))
    return (out.withColumn("is_truncated", truncated)
            .withColumn("needs_detail", F.col("is_truncated") & (F.col("desc_length") < 500))
            .drop("_d"))


# ----------------------------------------------------------- dates and hash

def normalize_dates(scan: DataFrame) -> DataFrame:
    """The three posting dates as UTC timestamps."""
    p = fields(F.col("posting"))
    return scan.select(
        "run_id", "page", "pos",
        parse_posting_date(p.getField("datePosted")).alias("posted_at"),
        parse_posting_date(p.getField("expirationDate")).alias("expires_at"),
        parse_posting_date(p.getField("dateModified")).alias("date_modified"),
    )


def fingerprint(payload: Column) -> Column:
    """SHA-256 of the payload's canonical JSON (keys sorted at every level,
    no insignificant white space); unparseable text is hashed as it is."""
    canonical = F.to_json(F.try_parse_json(payload))
    return F.sha2(F.coalesce(canonical, payload), 256)


def content_fingerprint(scan: DataFrame) -> DataFrame:
    """One SHA-256 fingerprint per copy, independent of key order."""
    return scan.select("run_id", "page", "pos", fingerprint(F.col("posting")).alias("content_hash"))


# ----------------------------------------------------------- detail overlay

DETAIL_KEYS = ("jobDescription", "contractType", "fullTime", "partTime", "salaryType")


def patch_posting(posting: Column, description: Column, contract_type: Column,
                  full_time: Column, part_time: Column, salary_type: Column) -> Column:
    """Replace the five detail fields of a posting's JSON, keeping every other
    key and nested value."""
    as_map = F.try_parse_json(posting).try_cast("map<string,variant>")
    others = F.map_filter(as_map, lambda k, v: ~k.isin(*DETAIL_KEYS))
    new = F.create_map(
        F.lit("jobDescription"), description.try_cast("variant"),
        F.lit("contractType"), contract_type.try_cast("variant"),
        F.lit("fullTime"), full_time.try_cast("variant"),
        F.lit("partTime"), part_time.try_cast("variant"),
        F.lit("salaryType"), salary_type.try_cast("variant"),
    )
    merged = F.to_json(F.to_variant_object(F.map_concat(others, new)))
    return F.coalesce(merged, posting)


def detail_merge(flagged: DataFrame, details: DataFrame) -> DataFrame:
    """Overlay detail records on copies that needed them.

    ``flagged`` carries ``needs_detail``; ``details`` is ``job_detail_scan``.
    A copy needing detail with a detail row is enriched: the four detail-only
    fields take the detail's values even when null, and the description
    becomes the detail text when that is strictly longer than the copy's
    stripped description.  Every other copy keeps its own values.
    """
    d = details.select(
        "run_id", "job_id", F.col("description").alias("_dd"),
        F.col("contract_type").alias("_dc"), F.col("full_time").alias("_dft"),
        F.col("part_time").alias("_dpt"), F.col("salary_type").alias("_dst"),
        F.lit(True).alias("_hit"),
    )
    joined = flagged.join(d, ["run_id", "job_id"], "left")
    p = fields(F.col("posting"))
    own_desc = p.getField("jobDescription")
    enriched = F.coalesce(F.col("needs_detail") & F.col("_hit"), F.lit(False))
    longer = F.coalesce(F.length("_dd") > F.length(strip_ws(F.coalesce(own_desc, F.lit("")))),
                        F.lit(False))
    desc = F.when(enriched & longer, F.col("_dd")).otherwise(own_desc)
    contract = F.when(enriched, F.col("_dc")).otherwise(p.getField("contractType"))
    full = F.when(enriched, F.col("_dft")).otherwise(p.getField("fullTime").try_cast("boolean"))
    part = F.when(enriched, F.col("_dpt")).otherwise(p.getField("partTime").try_cast("boolean"))
    stype = F.when(enriched, F.col("_dst")).otherwise(p.getField("salaryType"))
    out = joined.select(
        *[c for c in flagged.columns if c != "posting"],
        desc.alias("job_description"), contract.alias("contract_type"),
        full.alias("full_time"), part.alias("part_time"), stype.alias("salary_type"),
        enriched.alias("enriched"),
        F.when(enriched, patch_posting(F.col("posting"), desc, contract, full, part, stype))
        .otherwise(F.col("posting")).alias("posting"),
    )
    return out


# ------------------------------------------------------ landing and dedupe

def landing_rows(scan: DataFrame, search_runs: DataFrame, keep: Sequence[str] = (),
                 ingested_at: str | None = None) -> DataFrame:
    """Shape copies into landing columns; copies without an advert id drop.

    Title, employer and location take the first non-empty of their fallback
    field names, unchanged.  ``raw`` is the posting JSON and ``ingested_at``
    the run's start (or the column named by ``ingested_at``).  ``keep`` lists
    extra input columns to carry.  The run funnel counts the dropped copies.
    """
    runs = search_runs.select("run_id", F.col("started_at").alias("_run_start"))
    p = F.col("_fields")
    stamp = F.col(ingested_at) if ingested_at else F.col("_run_start")
    return (
        scan.filter(F.col("job_id").isNotNull())
        .join(runs, "run_id", "left")
        .withColumn("_stamp", stamp)
        # A column of its own: Spark would parse the posting again for each field.
        .withColumn("_fields", fields(F.col("posting")))
        .select(
            "run_id", "page", "pos", "source_name", "job_id",
            first_nonempty(p.getField("jobTitle"), p.getField("title")).alias("title"),
            first_nonempty(p.getField("employerName"), p.getField("employer"),
                           p.getField("company")).alias("employer"),
            first_nonempty(p.getField("locationName"), p.getField("location")).alias("location"),
            parse_posting_date(p.getField("datePosted")).alias("posted_at"),
            parse_posting_date(p.getField("expirationDate")).alias("expires_at"),
            parse_posting_date(p.getField("dateModified")).alias("date_modified"),
            F.col("posting").alias("raw"),
            fingerprint(F.col("posting")).alias("content_hash"),
            F.col("_stamp").alias("ingested_at"),
            *keep,
        )
    )


def batch_dedupe(rows: DataFrame) -> DataFrame:
    """Within each run keep the last-arriving copy of every key.

    The copy with the greatest (page, pos) wins.  ``max_by`` aggregates
    partially before the shuffle, so repeated copies collapse map-side.
    """
    key = ["run_id", "source_name", "job_id"]
    rest = [c for c in rows.columns if c not in key]
    return (
        rows.groupBy(*key)
        .agg(F.max_by(F.struct(*rest), F.struct("page", "pos")).alias("_last"))
        .select(*key, "_last.*")
        .select(*rows.columns)
    )
