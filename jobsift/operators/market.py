"""The job market in figures: subtotals by place, role and level, and the demand for
each skill week by week, with a forecast."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift import config
from jobsift.operators.dimensions import normalized
from jobsift.operators.merge import instant

MARKET_GROUPS = ["location_name", "job_role_category", "seniority_level"]
POSTING_KEY = ["source_name", "job_id"]
#: Weeks that a forecast covers, and by which forecasts are judged.
HORIZON = 4
#: Shares of the newest week in the expected number; 0 gives the mean of all weeks.
SMOOTHING = (0.0, 0.05, 0.1, 0.2, 0.35, 0.6)
#: Standard deviations on each side that hold 80% of a normal distribution.
RANGE_80 = 1.2816
FORECAST_SCHEMA = ("skill_name string, week_start date, forecast double, low double, high double, "
                   "backtest_error double, naive_error double")


def market_summary(measured: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Live postings by location, role category and seniority, with all subtotals.

    ``measured`` has the posting measures.  One row for every combination that occurs
    of all three columns, of any two, of one and of none; a column that a row does not
    group by is null, while missing values are 'unknown'.  Employers are counted exactly
    and the median salary is exact.
    """
    live = measured.filter(F.col("expires_at").isNull() | (F.col("expires_at") >= instant(as_of)))
    place, role, level = (F.coalesce(F.when(F.trim(c) != "", F.col(c)), F.lit("unknown")) for c in MARKET_GROUPS)
    rows = live.select(
        F.lower(F.trim(place)).alias("location_name"), role.alias("job_role_category"),
        level.alias("seniority_level"), "employer_id", "days_open", "salary_average",
        F.coalesce(F.col("work_location_type") == "remote", F.lit(False)).cast("int").alias("remote"))
    return rows.cube(*MARKET_GROUPS).agg(
        F.count(F.lit(1)).alias("postings"), F.count_distinct("employer_id").alias("employers"),
        F.avg("remote").alias("remote_share"), F.avg("days_open").alias("avg_days_open"),
        F.count("salary_average").alias("salaried"),
        F.percentile("salary_average", F.lit(0.5)).alias("median_salary"))


def _week(instant_: Column | str) -> Column:
    """The Monday of an instant's week."""
    return F.date_trunc("week", instant_).cast("date")


def _dated(staging: DataFrame) -> DataFrame:
    return staging.filter("posted_at is not null").select(*POSTING_KEY, _week("posted_at").alias("week_start"))


def _weekly_mentions(dated: DataFrame, skill_rows: DataFrame) -> DataFrame:
    """Postings of each week that name each skill, where there are any."""
    named = skill_rows.select(*POSTING_KEY, normalized(F.col("skill")).alias("skill_name")) \
        .filter("skill_name is not null").distinct()
    return (named.join(dated, POSTING_KEY).groupBy("skill_name", "week_start")
            .agg(F.count(F.lit(1)).alias("postings")))


def skill_trends(staging: DataFrame, skill_rows: DataFrame) -> DataFrame:
    """Each skill's share of every week's new postings, and how it changed.

    One row for each week with a dated posting and each skill that any of them names;
    ``postings`` is 0 in weeks that don't name it.  ``change`` is against the calendar
    week before, null if that week has no posting.  Skills are few, as the vocabulary
    lists them, and so are weeks.
    """
    dated = _dated(staging)
    totals = F.broadcast(dated.groupBy("week_start").agg(F.count(F.lit(1)).alias("total"))
                         .agg(F.map_from_entries(F.collect_list(F.struct("week_start", "total"))).alias("totals"))
                         .withColumn("one", F.lit(1)))
    mentions = (_weekly_mentions(dated, skill_rows).groupBy("skill_name")
                .agg(F.map_from_entries(F.collect_list(F.struct("week_start", "postings"))).alias("mentions")))

    def share(week: Column) -> Column:
        return F.coalesce(F.try_element_at("mentions", week), F.lit(0)) / F.try_element_at("totals", week)

    week = F.col("week_start")
    return (mentions.withColumn("one", F.lit(1)).join(totals, "one")
            .withColumn("week_start", F.explode(F.map_keys("totals")))
            .select("week_start", "skill_name",
                    F.coalesce(F.try_element_at("mentions", week), F.lit(0)).alias("postings"),
                    share(week).alias("share"), (share(week) - share(F.date_sub(week, 7))).alias("change")))


def expected_level(counts: np.ndarray, smoothing: float) -> float:
    """The expected number in the weeks to come: the mean of all weeks, with newer ones
    weighing more the larger ``smoothing`` is."""
    weights = (1 - smoothing) ** np.arange(len(counts))[::-1]
    return float(counts @ weights / weights.sum())


def forecast_level(counts: np.ndarray) -> tuple[float, float]:
    """(level, spread) of the coming weeks.  The smoothing is the one that would have
    forecast the second half of the history best, each time from the weeks before."""
    if not len(counts):
        return 0.0, 1.0
    origins = range(max(1, len(counts) // 2), len(counts))
    errors = {s: np.concatenate([counts[i:i + HORIZON] - expected_level(counts[:i], s) for i in origins] or
                                [np.zeros(1)]) for s in SMOOTHING}
    best = min(SMOOTHING, key=lambda s: (np.abs(errors[s]).mean(), s))
    level = expected_level(counts, best)
    # Counts scatter by the root of their mean at least.
    return level, max(float(np.sqrt((errors[best] ** 2).mean())), level ** 0.5)


def _forecaster(first_week: dt.date):
    weeks = [first_week + dt.timedelta(weeks=i) for i in range(HORIZON)]

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        known = dict(zip(pd.to_datetime(rows["week_start"]).dt.date, rows["postings"]))
        length = (first_week - rows["first_week"].iloc[0]).days // 7
        counts = np.array([known.get(first_week - dt.timedelta(weeks=i), 0) for i in range(length, 0, -1)], float)
        level, spread = forecast_level(counts)
        backtest = naive = None
        if length > HORIZON:
            past, last = counts[:-HORIZON], counts[-HORIZON:]
            backtest = float(np.abs(last - forecast_level(past)[0]).mean())
            naive = float(np.abs(last - past[-1]).mean())
        return pd.DataFrame({
            "skill_name": rows["skill_name"].iloc[0], "week_start": weeks, "forecast": level,
            "low": max(0.0, level - RANGE_80 * spread), "high": level + RANGE_80 * spread,
            "backtest_error": backtest, "naive_error": naive})
    return forecast


def skill_demand_forecast(staging: DataFrame, skill_rows: DataFrame,
                          as_of: dt.datetime | None = None) -> DataFrame:
    """New postings expected to name each skill in the four weeks from that of ``as_of``.

    The history ends with the week before; weeks without a mention count 0.  ``low`` and
    ``high`` hold 80% of outcomes.  ``backtest_error`` is the mean error when the last
    four weeks are forecast from those before them, ``naive_error`` the same when each is
    taken to equal the week just before the four; both are null for a history of up to
    four weeks.  A skill's history is one number a week, so each fits one task.
    """
    now = as_of or config.DEFAULT_AS_OF
    first_week = now.date() - dt.timedelta(days=now.weekday())
    dated = _dated(staging).filter(F.col("week_start") < F.lit(first_week))
    mentions = _weekly_mentions(dated, skill_rows)
    start = F.broadcast(dated.agg(F.min("week_start").alias("first_week")).withColumn("one", F.lit(1)))
    return (mentions.withColumn("one", F.lit(1)).join(start, "one").drop("one")
            .groupBy("skill_name").applyInPandas(_forecaster(first_week), FORECAST_SCHEMA))
