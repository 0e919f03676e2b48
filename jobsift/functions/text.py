"""Column helpers for free text: white space, entities, word patterns.

All of them build native Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when text is stripped: every Unicode
# white-space character plus the four information separators U+001C..U+001F,
# which common string libraries also treat as space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# HTML entities decoded before salary amounts are read: pound sign, dashes,
# no-break space, percent, ellipsis, quotes, angle brackets, and ampersand last
# so that a doubly escaped entity is decoded only once.
HTML_ENTITIES = (
    ("&#163;", "£"), ("&#xa3;", "£"), ("&#xA3;", "£"), ("&pound;", "£"),
    ("&#8211;", "–"), ("&ndash;", "–"), ("&#8212;", "—"), ("&mdash;", "—"),
    ("&#160;", "\xa0"), ("&nbsp;", "\xa0"),
    ("&#37;", "%"), ("&percnt;", "%"),
    ("&#8230;", "…"), ("&hellip;", "…"),
    ("&quot;", '"'), ("&#34;", '"'), ("&#39;", "'"), ("&apos;", "'"),
    ("&lt;", "<"), ("&gt;", ">"),
    ("&#38;", "&"), ("&amp;", "&"),
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def blank_as_null(col: Column) -> Column:
    """Null when the value is null or empty after stripping white space."""
    return F.when(F.length(F.trim(col)) > 0, col)


def decode_entities(col: Column) -> Column:
    """Decode the HTML entities that matter for reading amounts and dashes."""
    out = col
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return F.when(col.contains("&"), out).otherwise(col)


def first_nonempty(*cols: Column) -> Column:
    """First value that is neither null nor the empty string, else null."""
    return F.coalesce(*[F.when(c != "", c) for c in cols])


def regex_quote(term: str) -> str:
    """Escape a literal for use inside a Java regular expression."""
    return "".join(ch if ch.isalnum() or ch == "_" else "\\" + ch for ch in term)


def word_pattern(terms: Iterable[str]) -> str:
    """Pattern matching any of the literal terms as whole words."""
    alternation = "|".join(regex_quote(t) for t in terms)
    return r"(?U)\b(?:" + alternation + r")\b"


def posting_text(title: Column, description: Column) -> Column:
    """Lower-cased title, a space, and the description; null parts as ''."""
    return F.lower(F.concat(F.coalesce(title, F.lit("")), F.lit(" "),
                            F.coalesce(description, F.lit(""))))


def each(found: Column | str) -> Column:
    """A row for each element of an array, and one of null without any, to be filtered out.
    Before a plain ``explode`` Spark drops empty arrays, for which it searches every text twice."""
    return F.explode_outer(found)


def title_case_runs(col: Column) -> Column:
    """Upper-case the first character of every run of letters and digits and
    lower-case the rest, so 'stoke-on-trent' reads 'Stoke-On-Trent'."""
    pieces = F.regexp_extract_all(col, F.lit(r"(?U)([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)"), 1)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.when(col.isNotNull(), F.array_join(cased, ""))
