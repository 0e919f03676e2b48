"""Pay read from descriptions.  All texts are made up for the tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from jobsift.operators import salary
from jobsift.operators.salary import salary_columns, with_parsed_salary

TEXTS = [
    ("Salary: £40,000 - £50,000 per annum.", 40000, 50000, "GBP", "per annum"),
    ("&#163;45k to &#163;55k plus benefits", 45000, 55000, "GBP", None),
    ("£40-50k depending on experience", 40000, 50000, "GBP", None),
    ("We offer between 60k and 50k.", 50000, 60000, None, None),
    ("Pay from 30k up to 35k.", 30000, 35000, None, None),
    ("Up to £60,000 DOE", 60000, 60000, "GBP", None),
    ("up to £50000", 50000, 50000, "GBP", None),
    ("Salary from 45k. Up to 25 days holiday", 45000, 45000, None, None),
    ("up to 25 days holiday", None, None, None, None),
    ("Lead Engineer x2 - £75,000 Must have SQL", 75000, 75000, "GBP", None),
    ("£70,000 base or £65,000 for the remote version.", 65000, 70000, "GBP", None),
    ("£55,000 plus 10% bonus", 55000, 55000, "GBP", None),
    ("£50 000 - £60 000.", 50000, 60000, "GBP", None),
    ("£82,000&nbsp;&ndash;&nbsp;£83,000 pa.", 82000, 83000, "GBP", "per annum"),
    ("£12.50 - £15.00 per hour.", 12.5, 15, "GBP", "per hour"),
    ("£57 p/h. Outside IR35", 57, 57, "GBP", "per hour"),
    ("Day rate £730. Learning budget of £1,500 a year.", 730, 730, "GBP", "per day"),
    ("Learning budget of £1,500 a year.", None, None, None, None),
    ("A £2,000 bonus and £3m turnover", None, None, None, None),
    ("x" * 5000 + ". £880 per day outside IR35.", 880, 880, "GBP", "per day"),
    ("£30,000 to £35,000 pro rata plus a £3,000 car allowance", 30000, 35000, "GBP", None),
    ("Our client, a £50,000,000 business, pays £40k", 40000, 40000, "GBP", None),
    ("£28,000 - £32,000 (OTE £60,000)", 28000, 32000, "GBP", None),
    ("OTE £60,000", 60000, 60000, "GBP", None),
    ("£1,200 per month rent. £450 per day", 450, 450, "GBP", "per day"),
    ("£45,000 plus bonus. £2,000 annual training budget", 45000, 45000, "GBP", None),
    ("£20,000 for juniors, £80,000 for leads", 20000, 20000, "GBP", None),
    ("£20,000 - £80,000", 20000, 80000, "GBP", None),
    ("Competitive salary, reviewed annually. Join 3 analysts in 2025", None, None, None, None),
]


def test_amounts_in_texts(spark):
    df = spark.createDataFrame([(i, t[0]) for i, t in enumerate(TEXTS)] + [(90, ""), (91, None)], "i int, d string")
    got = {r["i"]: r["s"] for r in with_parsed_salary(df, "d", "s").collect()}
    assert {TEXTS[i][0][-60:]: tuple(got[i]) for i in range(len(TEXTS))} == {t[0][-60:]: t[1:] for t in TEXTS}
    assert got[90] is None and got[91] is None


PERIODS = [
    ("£25 per hour", 25, "per hour", "48750"),
    ("£500 per day", 500, "per day", "130000"),
    ("£900 per week", 900, "per week", "46800"),
    ("£3,000 per month", 3000, "per month", "3000"),
    ("£300 per day", 60000, "per annum", "60000"),
    ("Join 3 analysts, reviewed annually", None, None, None),
    ("Great team", 50, "per hour", "97500"),
    ("Great team", 450, "per day", "117000"),
    ("Great team", 2500, "per month", "2500"),
    ("Great team", 30000, "per annum", "30000"),
    ("£20 per hour", 0, None, "0"),
    ("£20 per hour", None, "per hour", "39000"),
]


def test_periods_and_annual_amounts(spark):
    df = spark.createDataFrame([(i, "Data Analyst", t, a) for i, (t, a, *_) in enumerate(PERIODS)],
                               "i int, job_title string, job_description string, a int")
    df = df.select("*", F.col("a").cast("decimal(30,10)").alias("payload_min"),
                   F.col("a").cast("decimal(30,10)").alias("payload_max"))
    rows = {r["i"]: r for r in salary_columns(df).collect()}
    for i, (text, _, period, annual) in enumerate(PERIODS):
        annual = annual and Decimal(annual)
        assert (rows[i]["salary_type"], rows[i]["salary_min"], rows[i]["salary_max"]) == (period, annual, annual), text


def test_an_amount_is_matched_once(spark):
    """One match finds the amounts of a text, and one reads all parts of an amount."""
    df = spark.createDataFrame([("£40k",)], "job_description string")
    plan = with_parsed_salary(df, "job_description")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("million") == 2


def test_only_sentences_with_numbers_are_searched(spark):
    """The pattern for pay takes long, so it is not tried on prose; what it finds stays the same."""
    texts = {"We are kind. We are fun! Pay is £30k p.a. We like tea. Do you?": " ! Pay is £30k p.a. ",
             "Salary of £300 p. annum. Rate is good. 5000 a month": "Salary of £300 p. . 5000 a month",
             "Great! Fun?£40,000.50 per year; budget; of 20k": " ?£40,000.50 per year; ; of 20k",
             "No number at all": " ", "": " "}
    df = spark.createDataFrame([(t,) for t in texts], "t string")

    def found(text):
        return F.regexp_extract_all(text, F.lit(salary._FIND), F.lit(0))

    for r in df.select("t", salary._with_numbers(F.col("t")).alias("kept"), found(F.col("t")).alias("a"),
                       found(salary._with_numbers(F.col("t"))).alias("b")).collect():
        assert (r.kept, r.b) == (texts[r.t], r.a), r.t
