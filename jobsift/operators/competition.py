"""How many others apply: each live advert's applications against those of adverts of
the same role and age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.dates import parse_posting_date
from jobsift.operators.attributes import role_category
from jobsift.operators.facts import age_band_key
from jobsift.operators.history import KEY, OBSERVED, observations
from jobsift.operators.merge import instant
from jobsift.operators.postings import fields, posting_title
from jobsift.session import saved

PEERS = ["job_role_category", "ageband_key"]


def band_entries(landing: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Each advert's last observation (``seen``) in every age band it was observed in.

    Its age is that on the day of the observation.  Observations without a readable
    number of applications or posting date, or dated before the posting, don't count.
    """
    p = fields(F.col("raw"))
    posted = parse_posting_date(p.getField("datePosted"))
    observed = observations(landing, run_rows).select(
        *KEY, F.struct(*OBSERVED).alias("seen"),
        age_band_key(F.datediff(F.to_date("at"), F.to_date(posted))).alias("ageband_key"),
        p.getField("applications").try_cast("int").alias("applications"),
        posting_title(F.col("raw")).alias("title"),
        parse_posting_date(p.getField("expirationDate")).alias("expires_at"))
    last = F.max_by(F.struct("applications", "title", "expires_at"), "seen").alias("last")
    return (observed.filter("applications is not null and ageband_key is not null")
            .groupBy(*KEY, "ageband_key").agg(last, F.max("seen").alias("seen"))
            .select(*KEY, "ageband_key", "seen", "last.applications", "last.expires_at",
                    role_category(F.col("last.title")).alias("job_role_category")))


def competition_rank(landing: DataFrame, run_rows: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Each live advert's share of peers with fewer applications, equal ones counting half.

    Peers are the other adverts, live or not, that were once seen at the same age with
    the same role; without any, ``competition`` is null.  Low values mean few rivals.
    Adverts are counted by number of applications first, so only these few counts meet
    in one task however many adverts share a role.
    """
    entries = saved(band_entries(landing, run_rows), "age-band-entries")
    group = Window.partitionBy(*PEERS)
    tallies = (entries.groupBy(*PEERS, "applications").agg(F.count(F.lit(1)).alias("equal"))
               .withColumn("up_to", F.sum("equal").over(group.orderBy("applications")))
               .withColumn("entered", F.sum("equal").over(group)))
    latest = (entries.groupBy(*KEY)
              .agg(F.max_by(F.struct(*PEERS, "applications", "expires_at"), "seen").alias("last"))
              .select(*KEY, "last.*")
              .filter(F.col("expires_at").isNull() | (F.col("expires_at") >= instant(as_of))))
    peers = F.col("entered") - 1
    fewer = F.col("up_to") - F.col("equal") + (F.col("equal") - 1) / 2
    return latest.join(tallies, [*PEERS, "applications"]).select(
        *KEY, *PEERS, "applications", peers.alias("peers"), F.when(peers > 0, fewer / peers).alias("competition"))
