"""The yearly pay to expect of a posting, judged from what like postings state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["source_name", "job_id"]
#: Smaller amounts are hourly, daily or weekly pay.
LEAST_YEARLY = 5001
#: What like postings have in common, closest first; the last compares with all.
LIKENESS = (["location_name", "job_role_category", "seniority_level"], ["location_name", "job_role_category"],
            ["job_role_category", "seniority_level"], ["job_role_category"], [])
#: Fewer postings than these say too little, and the next wider group is used.
MIN_PEERS = 50


def stated_pay(low: Column, high: Column) -> Column:
    """The midpoint of two yearly amounts, null unless both are yearly."""
    return F.when((low >= LEAST_YEARLY) & (high >= LEAST_YEARLY), (low + high) / 2).cast("double")


def _ranks(peers: Column) -> dict[str, Column]:
    """Places, in the order of ``peers`` amounts, of the median and of the bounds between
    which a further amount falls in 80% of cases."""
    return {"low": F.greatest(F.floor((peers + 1) / 10), F.lit(1)), "estimate": F.ceil(peers / 2),
            "high": F.least(F.ceil((peers + 1) * 9 / 10), peers)}


def _pay_levels(stated: DataFrame, group: list[str]) -> DataFrame:
    """Per group, the number of amounts and those at the places that estimates need: for
    postings outside (``all_``) and, as one amount is then left out, for those inside
    (``kept_`` if the amount is beyond that place, else ``next_``).

    Equal amounts are counted first, so a group is as long as it has different ones.
    """
    within = Window.partitionBy(*group)
    tallies = (stated.groupBy(*group, "pay").agg(F.count(F.lit(1)).alias("equal"))
               .withColumn("up_to", F.sum("equal").over(within.orderBy("pay")))
               .withColumn("n", F.sum("equal").over(within)))

    def amount(rank: Column) -> Column:
        return F.min(F.when(F.col("up_to") >= rank, F.col("pay")))

    n = F.col("n")
    return tallies.groupBy(*group, "n").agg(
        *(amount(rank).alias(f"all_{name}") for name, rank in _ranks(n).items()),
        *(amount(rank).alias(f"kept_{name}") for name, rank in _ranks(n - 1).items()),
        *(amount(rank + 1).alias(f"next_{name}") for name, rank in _ranks(n - 1).items()))


def salary_estimate(staging: DataFrame, payload: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Each staged posting's expected yearly pay, with a range that holds 80% of cases.

    ``payload`` has the amounts (``salary_min``, ``salary_max``) as the boards gave them.
    The estimate is the median that the other postings of the closest group with at least
    ``min_peers`` of them state.  A posting's own pay never counts, so comparing
    ``stated_salary`` with ``estimate`` tells how good estimates are.  Without another
    posting that states its pay, the three figures are null.
    """
    pay = stated_pay(F.col("salary_min"), F.col("salary_max"))
    rows = staging.select(*KEY, *LIKENESS[0]).join(
        payload.select(*KEY, pay.alias("stated_salary")), KEY, "left").withColumn("pay", F.round("stated_salary"))
    stated = rows.filter("pay is not null")
    own = F.col("pay")
    figures = []
    for i, group in enumerate(LIKENESS):
        levels = _pay_levels(stated, group)
        levels = levels.select(*group, F.struct(*(c for c in levels.columns if c not in group)).alias(f"like_{i}"))
        rows = rows.join(levels, group, "left") if group else rows.join(F.broadcast(levels), F.lit(True), "left")
        of = F.col(f"like_{i}").getField
        peers = of("n") - own.isNotNull().cast("int")
        figures.append(F.when(peers >= (min_peers if group else 1), F.struct(*(
            F.when(own.isNull(), of(f"all_{name}")).when(own > of(f"kept_{name}"), of(f"kept_{name}"))
            .otherwise(of(f"next_{name}")).alias(name) for name in ("estimate", "low", "high")))))
    return rows.withColumn("pay", F.coalesce(*figures)).select(*KEY, "stated_salary", "pay.*")
