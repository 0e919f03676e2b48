"""Pay read from the text of postings: range, currency, period, annual amounts.

Every amount of money in the whole text is found together with the words that
say what it is for ("salary from", "learning budget of") and the unit after it
("per day").  Amounts for other things are set aside, and of the rest the one
with the most signs of being the pay is used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift import config
from jobsift.functions.text import decode_entities

#: Words before an amount that say it is pay, and that it is not.
PAY_CUES = ("salary", "salaries", "pay", "pays", "paying", "package", "remuneration", "rate", "earn", "earning", "offer",
            "compensation", "wage")
OTHER_CUES = ("budget", "bonus", "allowance", "voucher", "vouchers", "turnover", "revenue", "funding", "raised",
              "fee", "referral", "worth", "save", "saving", "savings", "discount", "pension", "rent", "deposit")
#: Words before an amount that holds extra earnings; it counts if there is no other.
EXTRA_CUES = ("ote", "on target earnings", "commission")
#: Words after an amount that say it is not pay, and words that may stand between.
OTHER_ENDS = ("bonus", "budget", "allowance", "voucher", "vouchers", "referral", "rent", "deposit", "turnover",
              "savings", "million", "billion", "bn", "m")
BEFORE_ENDS = ("in", "of", "car", "travel", "training", "learning", "personal", "development", "relocation", "annual",
               "monthly", "welcome", "joining", "signing", "sign-on", "retention", "performance", "flexible")
#: Spellings of each pay period after an amount or before "rate".
UNITS = {
    "per hour": ("hour", "hr", "h", "hourly"),
    "per day": ("day", "d", "daily"),
    "per week": ("week", "wk", "w", "weekly"),
    "per month": ("month", "mth", "m", "monthly", "pcm"),
    "per annum": ("annum", "year", "yr", "a", "annual", "yearly", "annually"),
}
#: The largest amount that makes sense for each period, smallest first.  An
#: amount without a stated period belongs to the first that it fits.
LARGEST = {"per hour": 100, "per day": 1_500, "per month": 8_000}
#: The largest yearly amount that is taken for pay.
LARGEST_PAY = 1_000_000
#: Separate amounts that differ by a larger factor are not one range of pay.
SPREAD = 2.5
#: The largest amount that is believed when the text states the period.
LARGEST_STATED = {"per hour": 500, "per day": 5_000, "per week": 15_000, "per month": 50_000}

_SPACE = r"[\s\x{A0}]"
_NUMBER = r"\d{1,3}(?:[,\s\x{A0}]\d{3})+(?!\d)(?:\.\d{1,2})?|\d+(?:\.\d{1,2})?"
_CURRENCY = r"£|gbp"
_WORDS = "|".join(sorted({w for names in UNITS.values() for w in names}, key=len, reverse=True))
# Groups: cue, currency, number, k, currency, number, k, unit, other end.
_AMOUNT = (
    rf"(?:\b((?:(?:{_WORDS})\s+)?(?:{'|'.join(PAY_CUES + OTHER_CUES + EXTRA_CUES)}))\b[^.;!?£\d]{{0,25}})?"
    rf"({_CURRENCY})?{_SPACE}?(?<![\w.,])({_NUMBER}){_SPACE}?(k\b)?"
    rf"(?:{_SPACE}*(?:-|–|—|\bup to\b|\bto\b|\band\b){_SPACE}*({_CURRENCY})?{_SPACE}?({_NUMBER}){_SPACE}?(k\b)?)?"
    rf"(?![\d%])(?:{_SPACE}*(?:\bper\b|\bp/|/|\ban?\b|\bp\.?(?=[ahdwm]\b)){_SPACE}*({_WORDS})\b|{_SPACE}*\b(pcm|hourly|daily|weekly|monthly|annually)\b)?"
    rf"(?:{_SPACE}*(?:(?:{'|'.join(BEFORE_ENDS)}){_SPACE}+){{0,2}}({'|'.join(OTHER_ENDS)})\b)?"
)
_FIND = "(?i)" + _AMOUNT
#: One match gives all groups of a mention, joined by a character that none of them can hold.
_GROUPS, _BETWEEN = 10, "\x01"
_WHOLE = f"(?is)^.*?{_AMOUNT}.*"
#: What every mention of pay holds: a currency, a number with k, or a number of 10,000 or more.
_MONEY = rf"(?i){_CURRENCY}|\d{_SPACE}?k\b|\d{{5}}|\d[,\s\x{{A0}}]\d{{3}}"
#: Whole sentences without a digit, as many as follow each other, and the mark that ends them.
_NO_NUMBERS = r"(?:^|(?<=[.;!?])\s)\D*([.;!?]|\z)"


def _unit(word: Column) -> Column:
    found = F.lit(None).cast("string")
    for period, names in UNITS.items():
        found = F.when(word.isin(*names), F.lit(period)).otherwise(found)
    return found


def _with_numbers(text: Column) -> Column:
    """The text without sentences that hold no number.  It has the same mentions of pay: none
    has the end of a sentence before its number, or goes on after such an end and a space."""
    return F.regexp_replace(text, F.lit(_NO_NUMBERS), F.lit(" $1"))


def _groups(mention: Column) -> Column:
    """The groups of ``_AMOUNT`` in a mention, lower-cased, '' for those without a match."""
    joined = _BETWEEN.join(f"${i}" for i in range(1, _GROUPS + 1))
    return F.split(F.lower(F.regexp_replace(mention, F.lit(_WHOLE), F.lit(joined))), _BETWEEN)


def _numbers(groups: Column) -> Column:
    """A mention's groups with its numbers, read once for all rules that use them."""
    def number(i: int) -> Column:
        return F.regexp_replace(groups[i - 1], r"[,\s\x{A0}]", "").try_cast("double")

    return F.struct(groups.alias("groups"), number(3).alias("first"), number(6).alias("second"))


def _amounts(read: Column) -> Column:
    """A mention's groups, its bounds, and the period and cue word that go with them."""
    def part(i: int) -> Column:
        return read["groups"][i - 1]

    cue, first, second = part(1), read["first"], read["second"]
    k_first, k_second = part(4) != "", part(7) != ""
    # In "40-50k" and "40k-50" the k counts for both.
    lo = first * F.when(k_first | (k_second & (first < 1000)), 1000).otherwise(1)
    hi = F.coalesce(second * F.when(k_second | (k_first & (second < 1000)), 1000).otherwise(1), lo)
    period = F.coalesce(_unit(part(8)), _unit(part(9)), _unit(F.regexp_extract(cue, r"^(\w+)\s", 1)))
    return F.struct(read["groups"].alias("groups"), lo.alias("lo"), hi.alias("hi"), period.alias("period"),
                    F.regexp_extract(cue, r"(\w+)$", 1).alias("cue_word"))


def _reading(amounts: Column) -> Column:
    """What one amount in the text says: rank, lo, hi, currency and period; a
    rank of null for amounts that are not pay."""
    def part(i: int) -> Column:
        return amounts["groups"][i - 1]

    cue, cue_word, period = part(1), amounts["cue_word"], amounts["period"]
    lo, hi = amounts["lo"], amounts["hi"]
    k_first, k_second = part(4) != "", part(7) != ""
    currency = (part(2) != "") | (part(5) != "")
    is_extra = cue.rlike(f"(?:{'|'.join(EXTRA_CUES)})$")
    is_pay_cue = cue_word.isin(*PAY_CUES)
    money = currency | k_first | k_second | (is_pay_cue & (lo >= 10_000))
    other = cue_word.isin(*OTHER_CUES) | (part(10) != "")
    rank = (is_pay_cue.cast("int") * 2 + period.isNotNull().cast("int") * 2 + currency.cast("int")
            - is_extra.cast("int") * 10)
    return F.struct(F.when(money & ~other & (hi > 0) & (hi <= LARGEST_PAY), rank).alias("rank"), F.least(lo, hi).alias("lo"),
                    F.greatest(lo, hi).alias("hi"), F.when(currency, F.lit("GBP")).alias("currency"),
                    period.alias("period"))


def with_parsed_salary(df: DataFrame, description: str, out: str = "parsed") -> DataFrame:
    """Add ``out`` = struct(lo, hi, currency, period) read from the whole text.

    A single amount is both bounds.  Where several amounts of like size rank alike
    for the same period, such as one for each place of work, the range spans them.
    All fields are null without an amount; the struct is null without a text.
    """
    staged = df.withColumn("_decoded", decode_entities(F.col(description)))
    text = F.col("_decoded")
    # The long pattern is tried only where the text holds money at all, and in sentences with numbers.
    mentions = F.filter(F.when(text.rlike(_MONEY), F.regexp_extract_all(_with_numbers(text), F.lit(_FIND), F.lit(0)))
                        .when(text.isNotNull(), F.array().cast("array<string>")), lambda m: m.rlike(_MONEY))
    read = mentions
    for step in (_groups, _numbers, _amounts, _reading):
        read = F.transform(read, step)
    staged = staged.withColumn("_found", F.filter(read, lambda r: r["rank"].isNotNull())).drop("_decoded")
    top = F.array_max(F.transform("_found", lambda r: r["rank"]))
    staged = staged.withColumn("_found", F.filter("_found", lambda r: r["rank"] == top))
    best = F.get("_found", F.lit(0))
    alike = F.filter("_found", lambda r: r["period"].eqNullSafe(best["period"])
                     & (r["hi"] <= SPREAD * best["lo"]) & (SPREAD * r["lo"] >= best["hi"])
                     | ((r["lo"] == best["lo"]) & (r["hi"] == best["hi"])))
    return staged.withColumn(out, F.when(
        F.length(description) > 0,
        F.struct(F.array_min(F.transform(alike, lambda r: r["lo"])).alias("lo"),
                 F.array_max(F.transform(alike, lambda r: r["hi"])).alias("hi"),
                 best["currency"].alias("currency"), best["period"].alias("period")))).drop("_found")


def pay_period(stated: Column, amount: Column) -> Column:
    """'per hour', 'per day', 'per week', 'per month', 'per annum' or null.

    The period that the text states with the pay holds unless the amount is
    far too large for it; otherwise the amount decides.  Without either, and
    for an amount of zero, the period is unknown.
    """
    too_large = F.lit(False)
    for period, most in LARGEST_STATED.items():
        too_large = F.when(stated == period, amount > most).otherwise(too_large)
    by_amount = F.lit("per annum")
    for period, most in reversed(LARGEST.items()):
        by_amount = F.when(amount <= most, F.lit(period)).otherwise(by_amount)
    return (F.when(stated.isNotNull() & ~F.coalesce(too_large, F.lit(False)), stated)
            .when(amount > 0, by_amount))


def annualize(amount: Column, period: Column,
              factors: Mapping[str, int] = config.ANNUAL_FACTORS) -> Column:
    """Amount times the period's factor (1 for any other period), as money."""
    factor = F.lit(1)
    for name, mult in factors.items():
        factor = F.when(period == name, F.lit(mult)).otherwise(factor)
    return (amount.try_cast("decimal(30,10)") * factor).try_cast("decimal(18,4)")


def salary_columns(df: DataFrame, title: str = "job_title", description: str = "job_description",
                   payload_min: str = "payload_min", payload_max: str = "payload_max",
                   factors: Mapping[str, int] = config.ANNUAL_FACTORS) -> DataFrame:
    """Add parsed_min, parsed_max, parsed_currency, salary_type and the annual
    salary_min and salary_max.

    Payload amounts must be decimal columns.  A bound is the payload value when
    that is not null (zero included), else the value read from the text.
    """
    out = with_parsed_salary(df, description, "_parsed")
    out = (out.withColumn("parsed_min", F.col("_parsed.lo"))
           .withColumn("parsed_max", F.col("_parsed.hi"))
           .withColumn("parsed_currency", F.col("_parsed.currency"))
           .withColumn("_stated", F.col("_parsed.period")).drop("_parsed"))

    def bound(payload: str, parsed: str) -> Column:
        return F.coalesce(F.col(payload).cast("decimal(30,10)"), F.col(parsed).try_cast("decimal(30,10)"))

    low, high = bound(payload_min, "parsed_min"), bound(payload_max, "parsed_max")
    amount = F.coalesce(F.when(low > 0, low), F.when(high > 0, high))
    zero = (F.coalesce(low, high) == 0) & amount.isNull()
    out = out.withColumn("salary_type", F.when(F.coalesce(zero, F.lit(False)), F.lit(None))
                         .otherwise(pay_period(F.col("_stated"), amount)))
    return (out.withColumn("salary_min", annualize(low, F.col("salary_type"), factors))
            .withColumn("salary_max", annualize(high, F.col("salary_type"), factors)).drop("_stated"))
