"""What staging and skills hold after many runs, worked out for all runs at once.

Merging run by run writes every posting anew for each run, since each run refreshes
all of them and purges the expired ones.  A posting's course follows from its own
versions, though: each is derived again by every run until the next version comes, and
is purged by the runs that start after it expired.  So the versions of a posting are put
in order once, and runs are then told by their number, from 1; 0 stands for the tables
before the first run.  The tables equal those that merging run by run gives, ids included.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift import config, schemas
from jobsift.functions.ranking import number_rows
from jobsift.operators import merge, skills, staging
from jobsift.session import saved

KEY = merge.LANDING_KEY
DAY = 86_400_000_000
#: Postings whose places in a run are counted against each other one by one.
BLOCK = 512
#: Where a version comes from: the staging table, the landing table, a run.
STORED, LANDED, BROUGHT = 0, 1, 2


def _first_run_after(when: Column, versions: DataFrame, starts: Sequence[int], name: str) -> DataFrame:
    """Add ``name``, the first run that starts after ``when``, else one past the last.
    ``starts`` holds the runs' starts in microseconds, ascending."""
    by_day, none = defaultdict(list), len(starts) + 1
    for run, at in enumerate(starts, 1):
        by_day[at // DAY].append((at, run))
    first, last, later, days = min(by_day), max(by_day), none, []
    for day in range(last, first - 1, -1):
        runs = by_day.get(day, [])
        days.append((day, runs, later))
        later = runs[0][1] if runs else later
    table = versions.sparkSession.createDataFrame(days, "_day int, _runs array<struct<at:long,run:int>>, _later int")
    day = F.unix_date(F.to_date(when))
    same_day = F.get(F.filter("_runs", lambda r: r["at"] > F.unix_micros(when)), F.lit(0))["run"]
    return (versions.withColumn("_day", day).join(F.broadcast(table), "_day", "left")
            .withColumn(name, F.when(when.isNull() | (day > last), none).when(day < first, 1)
                        .otherwise(F.coalesce(same_day, "_later")))
            .drop("_day", "_runs", "_later"))


def posting_versions(brought: DataFrame, landed: DataFrame, stored: DataFrame, starts: Sequence[int]) -> DataFrame:
    """Every version of a posting that was staged for at least one run.

    ``brought`` has the landing rows of runs with ``run`` and ``passes``, ``landed`` the
    staging rows of the landing table before them, ``stored`` the staging table.  Runs from
    ``run`` to before ``until`` derive the version, ``next`` is the run of the next one, and
    ``dead`` the first run that purges it.  ``born`` is the run that gave the posting the
    staging row it has; ``old`` the id and time of a row stored before.
    """
    end = len(starts) + 1
    no_row = F.lit(None).cast("struct<staging_id:bigint,ingested_at:timestamp>")
    marks = [t.select(*KEY, run.cast("int").alias("run"), F.lit(origin).alias("origin"), passes.alias("passes"),
                      "expires_at", old.alias("old"))
             for t, run, origin, passes, old in (
                 (stored, F.lit(0), STORED, F.lit(True), F.struct("staging_id", "ingested_at")),
                 (landed, F.lit(1), LANDED, F.lit(True), no_row),
                 (brought, F.col("run"), BROUGHT, F.col("passes"), no_row))]
    order = Window.partitionBy(*KEY).orderBy("run", "origin")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = (marks[0].unionByName(marks[1]).unionByName(marks[2])
              .withColumn("until", F.coalesce(F.lead("run").over(order), F.lit(end)))
              .filter(F.col("passes") & (F.col("until") > F.col("run"))))
    return (_first_run_after(F.col("expires_at"), staged, starts, "dead")
            .withColumns({"next": F.coalesce(F.lead("run").over(order), F.lit(end)),
                          "found": F.coalesce(F.lag("dead").over(order) >= F.col("run"), F.lit(False))})
            .withColumn("born", F.max(F.when(~F.col("found"), F.col("run"))).over(so_far))
            .withColumn("old", F.when(F.col("born") == 0, F.max("old").over(so_far)))
            .drop("passes", "expires_at"))


def _spans(versions: DataFrame, *spans: tuple[Column, Column, Column]) -> DataFrame:
    """The beginnings (``change`` 1) and ends (-1) of spans of runs; each is given as its
    condition, first run and the run after its last.  Empty ones are left out."""
    found = F.array_compact(F.array(*(
        F.when(known & (start < stop), F.struct(start.alias("start"), stop.alias("stop")))
        for known, start, stop in spans)))
    spread = versions.select(*KEY, F.explode(found).alias("s"))
    return spread.select(*KEY, F.explode(F.array(
        F.struct(F.col("s.start").alias("run"), F.lit(1).alias("change")),
        F.struct(F.col("s.stop").alias("run"), F.lit(-1).alias("change")))).alias("c")).select(*KEY, "c.*")


def purged_per_run(versions: DataFrame, n_runs: int) -> list[int]:
    """How many staging rows each run purges: the expired postings that it derived, and
    those that it found expired in the table."""
    run, until, dead = F.col("run"), F.col("until"), F.col("dead")
    changes = _spans(versions, (F.lit(True), F.greatest(run, dead), until),
                     ((dead >= until) & (dead < F.col("next")), dead, dead + 1))
    steps = {r["run"]: r["n"] for r in changes.groupBy("run").agg(F.sum("change").alias("n")).collect()}
    return list(accumulate(steps.get(run, 0) for run in range(1, n_runs + 1)))


def _places(new: DataFrame, asked: DataFrame, n_runs: int) -> DataFrame:
    """``asked`` (key, ``born``) with ``place``: the posting's rank by key among those that
    are new to the table in that run.  ``new`` has the ``_spans`` in which postings are new.

    Keys are numbered and cut into blocks.  Blocks before a posting's own are added up per
    run; only within its block are postings compared.
    """
    keys = saved(number_rows(new.select(*KEY).distinct(), [F.col(c) for c in KEY], "x")
                 .withColumn("block", F.floor(F.col("x") / BLOCK)), "places")
    changes = saved(new.join(keys, KEY).select("block", "x", "run", "change"), "places")
    asked = asked.join(keys, KEY)
    runs = new.sparkSession.range(1, n_runs + 1).select(F.col("id").cast("int").alias("run"))
    held = (changes.select("block").distinct().crossJoin(F.broadcast(runs))
            .join(changes.groupBy("block", "run").agg(F.sum("change").alias("n")), ["block", "run"], "left")
            .withColumn("n", F.sum("n").over(Window.partitionBy("block").orderBy("run"))))
    before = held.select("block", F.col("run").alias("born"), F.coalesce(F.sum("n").over(
        Window.partitionBy("run").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = (asked.join(changes.withColumnRenamed("x", "_x"), "block")
              .filter((F.col("_x") <= F.col("x")) & (F.col("run") <= F.col("born")))
              .groupBy(*KEY, "block", "born").agg(F.sum("change").alias("inside")))
    return inside.join(before, ["block", "born"]).select(*KEY, "born", (F.col("before") + F.col("inside")).alias("place"))


def staging_ids(versions: DataFrame, n_runs: int) -> DataFrame:
    """The staging_id of every posting that is in the table after the last run and was not
    before the first: the greatest id that its first run found, plus its place there."""
    spark = versions.sparkSession
    run, dead, found = F.col("run"), F.col("dead"), F.col("found")
    # An expired posting that is still in landing is new again in each run, and purged again.
    again = F.when((dead <= run) & ~found, run).otherwise(F.greatest(run, dead) + 1)
    new = _spans(versions, ((run > 0) & ~found & (dead > run), run, run + 1), (F.lit(True), again, F.col("until")))
    # The greatest id belongs to the last key of the latest run of which a posting is left.
    lives = versions.filter(dead > run).groupBy(*KEY, "born").agg(
        F.max(F.least("dead", "next")).alias("gone"), F.max("old.staging_id").alias("old_id"))
    lasting = saved(lives.groupBy("born", "gone").agg(F.max(F.struct("old_id", *KEY)).alias("top")), "places")
    gone = {r["born"]: r["gone"] for r in lasting.groupBy("born").agg(F.max("gone").alias("gone")).collect()}
    left, holders = [], []
    for n in range(1, n_runs + 1):
        if n - 1 in gone:
            left.append(n - 1)
        while left and gone[left[-1]] < n:
            left.pop()
        if left:
            holders.append((n, left[-1]))
    tops = saved(lasting.join(F.broadcast(spark.createDataFrame(holders, "at int, born int")), "born")
                 .filter("gone >= at").groupBy("at", "born").agg(F.max("top").alias("top"))
                 .select("at", "born", "top.*"), "places")
    fresh = versions.filter((dead > n_runs) & (F.col("next") > n_runs) & (F.col("born") > 0)).select(*KEY, "born")
    places = saved(_places(new, fresh.unionByName(tops.filter("born > 0").select(*KEY, "born")).distinct(), n_runs),
                   "places")
    greatest = dict.fromkeys(range(1, n_runs + 1), 0)
    for top in tops.join(places, [*KEY, "born"], "left").orderBy("at").select("at", "born", "old_id", "place").collect():
        greatest[top["at"]] = greatest[top["born"]] + top["place"] if top["born"] else top["old_id"]
    found_ids = spark.createDataFrame(list(greatest.items()), "born int, greatest long")
    return (fresh.join(places, [*KEY, "born"]).join(F.broadcast(found_ids), "born")
            .select(*KEY, (F.col("greatest") + F.col("place")).alias("staging_id")))


def merge_runs(spark: SparkSession, batches: DataFrame, runs: Sequence[tuple[int, int]],
               derived: tuple[DataFrame, DataFrame], old_staging: DataFrame, old_skills: DataFrame,
               staging_rules: Mapping, skill_groups: Mapping[str, Sequence[str]] = config.SKILL_GROUPS,
               skill_aliases: Mapping[str, str] = config.SKILL_ALIASES
               ) -> tuple[DataFrame, DataFrame, tuple[DataFrame, DataFrame], list[int]]:
    """The staging table, the skills table and the derived rows after all ``runs``, and how
    many staging rows each run purged.

    ``runs`` has the id and start (in microseconds) of each run in order, ``batches`` their
    landing rows, one per run and key.  ``derived`` holds the staging and skill rows of the
    landing table before.  Text rules run on the last version of a posting that passes the
    title rule, skills are sought once in each text that a posting has had.
    """
    n_runs, starts = len(runs), [at for _, at in runs]
    steps = spark.createDataFrame([(run_id, n, at) for n, (run_id, at) in enumerate(runs, 1)],
                                  "run_id long, run int, at long")
    times = F.broadcast(steps.select("run", F.timestamp_micros("at").alias("at")))
    brought = batches.join(F.broadcast(steps.select("run_id", "run")), "run_id").withColumn(
        "passes", staging.is_staged(F.col("raw"), staging_rules["include"], staging_rules["exclude"]))
    versions = saved(posting_versions(brought, derived[0], old_staging, starts), "versions")
    passing = brought.filter("passes").select("run", *schemas.LANDING_COLUMNS)
    fresh = saved(staging.staging_rows(merge.keep_latest(passing, KEY, ["run"]).drop("run"), **staging_rules),
                  "staging-rows")

    # Staging: a posting's last version, unless it was purged.
    last = versions.filter((F.col("next") > n_runs) & (F.col("dead") > n_runs))
    rows = derived[0].select(*fresh.columns, F.lit(LANDED).alias("origin")).unionByName(
        fresh.withColumn("origin", F.lit(BROUGHT)))
    since, refreshed = (times.select(F.col("run").alias(run), F.col("at").alias(name)) for run, name in (
        ("born", "_since"), ("_last_run", "updated_at")))
    renewed = (rows.join(last.withColumn("_last_run", F.col("until") - 1), [*KEY, "origin"])
               .join(refreshed, "_last_run").join(since, "born", "left")
               .join(staging_ids(versions, n_runs), KEY, "left")
               .withColumns({"staging_id": F.coalesce("old.staging_id", "staging_id"),
                             "ingested_at": F.coalesce("old.ingested_at", "_since")}))
    kept = old_staging.join(last.filter(F.col("origin") == STORED), KEY, "left_semi")
    table = saved(renewed.select(*schemas.STAGING_COLUMNS).unionByName(kept.select(*schemas.STAGING_COLUMNS)), "staging")

    # Skills: a text's skills are refreshed while a posting with it is derived or still staged.
    seen_last = F.when(F.col("dead") < F.col("until"), F.col("until") - 1).otherwise(
        F.least(F.col("dead"), F.col("next") - 1, F.lit(n_runs)))
    active = versions.select(*KEY, "run", "origin", F.greatest("run", F.lit(1)).alias("first"),
                             seen_last.alias("last")).filter("last >= first")
    texts = (passing.select(*KEY, "run", staging.fields(F.col("raw")).getField("jobDescription").alias("job_description"))
             .join(active.filter(F.col("origin") == BROUGHT), [*KEY, "run"])
             .groupBy(*KEY, "job_description").agg(F.min("first").alias("first"), F.max("last").alias("last"))
             .withColumn("newest", F.col("last") == F.max("last").over(Window.partitionBy(*KEY))))
    found = saved(skills.job_skill_rows(texts, skill_groups, skill_aliases, carry=("first", "last", "newest")),
                  "skill-rows")
    known = derived[1].join(active.filter(F.col("origin") != BROUGHT).select(*KEY, "first", "last"), KEY)
    values = ["category", "importance_level", "proficiency_level"]
    seen = saved(known.select(*merge.SKILL_KEY, *values, "first", "last")
                 .unionByName(found.select(*merge.SKILL_KEY, *values, "first", "last"))
                 .groupBy(*merge.SKILL_KEY).agg(F.max_by(F.struct(*values), "last").alias("v"),
                                                F.min("first").alias("first"), F.max("last").alias("run"))
                 .join(times, "run").select(*merge.SKILL_KEY, "v.*", F.col("at").alias("extracted_at"), "first"),
                 "skill-rows")
    skill_table = saved(merge.skills_upsert(old_skills, seen, F.col("extracted_at"), first=("first",)), "skills")

    now = (saved(merge.replaced(derived[0], brought.select(*KEY).distinct(), fresh.join(
               last_derived(versions, n_runs), KEY, "left_semi")), "derived"),
           saved(merge.replaced(derived[1], fresh, found.filter("newest").drop("first", "last", "newest")),
                 "derived-skills"))
    return table, skill_table, now, purged_per_run(versions, n_runs)


def last_derived(versions: DataFrame, n_runs: int) -> DataFrame:
    """The postings whose version of the last run passes the title rule."""
    return versions.filter((F.col("until") > n_runs) & (F.col("origin") == BROUGHT)).select(*KEY)
