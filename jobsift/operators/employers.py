"""Which employer ids and name spellings mean the same employer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.components import connected_components
from jobsift.operators.vacancies import WORD
from jobsift.session import saved

#: Legal forms that end a company's name and don't tell it from others.
LEGAL_FORMS = ("ltd", "limited", "plc", "llp")


def name_core(name: Column) -> Column:
    """The name's words in lower case without the legal form at its end; null if the
    name has no word.  A name of nothing but a legal form keeps it."""
    words = F.lower(F.array_join(F.regexp_extract_all(name, F.lit(WORD), 0), " "))
    core = F.regexp_replace(words, f"(?: (?:{'|'.join(LEGAL_FORMS)}))+$", "")
    return F.when(core != "", core)


def employer_resolution(staging: DataFrame) -> DataFrame:
    """Every pair of employer id and name in use, with the employer that it means.

    Pairs that share an id or the core of their name mean one employer, directly or
    through other pairs.  ``main_id`` is the employer's smallest id and ``main_name`` its
    most frequent name; ``postings`` have this very pair, ``employer_postings`` any pair
    of the employer.  Pairs with neither an id nor a core are left out.

    Postings are counted by pair first, so an employer with very many postings is as
    quick to resolve as any other.
    """
    pairs = saved(
        staging.groupBy("employer_id", "employer_name").agg(F.count(F.lit(1)).alias("postings"))
        .withColumn("core", name_core(F.col("employer_name")))
        .filter("employer_id is not null or core is not null")
        .withColumn("a", F.when(F.col("employer_id").isNotNull(), F.xxhash64(F.lit("id"), "employer_id")))
        .withColumn("b", F.when(F.col("core").isNotNull(), F.xxhash64(F.lit("core"), "core")))
        .withColumn("node", F.coalesce("a", "b")), "employer-pairs")
    groups = connected_components(pairs.filter("a is not null and b is not null").select("a", "b"))
    resolved = saved(pairs.join(groups, "node", "left")
                     .withColumn("employer", F.coalesce("component", "node"))
                     .select("employer", "employer_id", "employer_name", "core", "postings"), "employers")
    # The most postings come first, then the smallest name.
    names = (resolved.filter("core is not null").groupBy("employer", "employer_name")
             .agg(F.sum("postings").alias("n")).groupBy("employer")
             .agg(F.min(F.struct((-F.col("n")).alias("rank"), "employer_name")).alias("first")))
    totals = resolved.groupBy("employer").agg(F.min("employer_id").alias("main_id"),
                                              F.sum("postings").alias("employer_postings"))
    return (resolved.join(totals, "employer").join(names, "employer", "left")
            .select("employer_id", "employer_name", "main_id", F.col("first.employer_name").alias("main_name"),
                    "postings", "employer_postings"))
