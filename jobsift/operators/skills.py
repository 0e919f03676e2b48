"""Skills named in job descriptions, their vocabulary group, and how strongly
and at what level each is asked for.

Every vocabulary term is tested on its own as a whole word, so overlapping
terms ("apache spark" and "spark") both count.  Terms that share a canonical
name are folded into one test per name while the plan is built, so each
posting yields one array of hits and one ``explode`` without any shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift import config
from jobsift.functions.text import each, regex_quote
from jobsift.session import spread

#: Words near a skill that say how much it matters and how well it must be
#: known, in the order the levels are tried.
IMPORTANCE_WORDS = {
    "essential": ("essential", "must have", "must", "required", "requires", "mandatory", "needed", "necessary"),
    "preferred": ("preferred", "preferably", "ideally", "desirable", "desired", "advantageous", "an advantage"),
    "nice_to_have": ("nice to have", "a plus", "bonus", "beneficial", "a benefit", "welcome", "helpful"),
}
PROFICIENCY_WORDS = {
    "expert": ("expert", "expertise", "advanced", "deep", "mastery", "guru"),
    "senior": ("senior", "strong", "extensive", "solid", "proven", "in-depth"),
    "intermediate": ("proficient", "proficiency", "knowledge", "experience", "experienced", "understanding", "competent"),
    "basic": ("basic", "familiar", "familiarity", "exposure", "awareness", "beginner", "introductory"),
}
#: Characters between such a word and the skill, before and after the skill.
#: Both stand in one sentence.
WORD_BEFORE, WORD_AFTER = 50, 30
SENTENCE_ENDS = ".;!?\n"


def searchable_terms(groups: Mapping[str, Sequence[str]] = config.SKILL_GROUPS,
                     aliases: Mapping[str, str] = config.SKILL_ALIASES,
                     min_length: int = config.MIN_SKILL_TERM_LENGTH) -> dict[str, list[str]]:
    """Canonical name -> the vocabulary terms that report it, in vocabulary
    order.  Terms shorter than ``min_length`` are never searched."""
    out: dict[str, list[str]] = {}
    seen: set[str] = set()
    for terms in groups.values():
        for term in terms:
            if term in seen or len(term) < min_length:
                continue
            seen.add(term)
            out.setdefault(aliases.get(term, term), []).append(term)
    return out


def _key_word(term: str) -> str | None:
    """The longest word of a term, which every text naming the term has as a word of its own.
    None for terms without one and for those beyond ASCII, where marks may join words."""
    return max(re.findall(r"\w+", term.lower()), key=len, default=None) if term.isascii() else None


def _term_hit(text_lower: Column, words: Column, term: str) -> Column:
    """Whether the text names the term.  ``words`` are the key words that the text has."""
    term, word = term.lower(), _key_word(term)
    if word == term:
        return F.array_contains(words, word)
    # Plain searches rule out most terms at a fraction of the pattern's cost.
    hit = text_lower.contains(term) & text_lower.rlike(r"(?U)\b" + regex_quote(term) + r"\b")
    return hit if word is None else F.array_contains(words, word) & hit


def _level(near: Column, skill: Column, levels: Mapping[str, Sequence[str]]) -> Column:
    """The first level with a word near the skill, else 'unknown'.  ``skill`` is the
    pattern of its terms.  Words and skill are whole words."""
    found = F.lit("unknown")
    for level, spellings in reversed(levels.items()):
        words = rf"\b(?:{'|'.join(spellings)})\b"
        together = F.concat(F.lit(rf"(?U){words}[^{SENTENCE_ENDS}]{{0,{WORD_BEFORE}}}"), skill, F.lit("|"),
                            skill, F.lit(rf"[^{SENTENCE_ENDS}]{{0,{WORD_AFTER}}}{words}"))
        # Most texts lack most words, which plain searches tell much faster than patterns.
        said = reduce(Column.__or__, map(near.contains, spellings))
        found = F.when(said & near.rlike(f"(?U){words}") & F.regexp_like(near, together), F.lit(level)).otherwise(found)
    return found


def with_skill_hits(df: DataFrame, description: str, out: str,
                    groups: Mapping[str, Sequence[str]] = config.SKILL_GROUPS,
                    aliases: Mapping[str, str] = config.SKILL_ALIASES,
                    with_context: bool = False) -> DataFrame:
    """Add ``out``: the distinct canonical skills found in the description.

    With ``with_context`` each element is struct(skill, importance_level,
    proficiency_level), the strongest level over the terms behind the name;
    the words around a skill are read only for skills that occur.
    """
    names = searchable_terms(groups, aliases)
    staged = df.withColumn("_sk_text", F.lower(F.coalesce(F.col(description), F.lit(""))))
    text, words = F.col("_sk_text"), F.col("_sk_words")
    key_words = sorted({w for terms in names.values() for w in map(_key_word, terms) if w})
    # The text is cut into words once; each term is then looked up among the few that matter.
    staged = staged.withColumn("_sk_words", F.array_intersect(
        F.split(text, r"(?U)\W+"), F.array(*map(F.lit, key_words)).cast("array<string>")))
    elements = []
    for canonical, terms in names.items():
        name = F.lit(canonical)
        if with_context:
            pattern = rf"\b(?:{'|'.join(regex_quote(t.lower()) for t in terms)})\b"
            name = F.struct(name.alias("skill"), F.lit(pattern).alias("pattern"),
                            F.array(*[F.lit(t.lower()) for t in terms]).alias("terms"))
        elements.append(F.when(reduce(Column.__or__, (_term_hit(text, words, t) for t in terms)), name))
    found = F.array_compact(F.array(*elements)) if elements else F.array().cast("array<string>")
    if not with_context or not names:
        return staged.withColumn(out, found).drop("_sk_text", "_sk_words")
    # A term that itself holds the end of a sentence needs the whole text.
    cut = any(end in term for terms in names.values() for term in terms for end in SENTENCE_ENDS)
    staged = staged.withColumn("_sk_sentences", F.array(text) if cut else F.split(text, f"[{SENTENCE_ENDS}]"))
    # Words around a skill are sought only in the sentences that name it.
    placed = F.transform(F.col("_sk_found"), lambda hit: F.struct(
        hit["skill"].alias("skill"), hit["pattern"].alias("pattern"),
        F.array_join(F.filter("_sk_sentences", lambda s: F.exists(hit["terms"], lambda t: s.contains(t))), "\n")
        .alias("near")))
    graded = F.transform(placed, lambda hit: F.struct(
        hit["skill"].alias("skill"),
        _level(hit["near"], hit["pattern"], IMPORTANCE_WORDS).alias("importance_level"),
        _level(hit["near"], hit["pattern"], PROFICIENCY_WORDS).alias("proficiency_level"),
    ))
    return (staged.withColumn("_sk_found", found).withColumn(out, graded)
            .drop("_sk_text", "_sk_words", "_sk_sentences", "_sk_found"))


def category_of(skill: Column, groups: Mapping[str, Sequence[str]] = config.SKILL_GROUPS) -> Column:
    """Name of the first group holding a term spelled exactly as the skill,
    else 'uncategorized'."""
    result = None
    for name, terms in groups.items():
        if not terms:
            continue
        hit = skill.isin(*terms)
        result = F.when(hit, F.lit(name)) if result is None else result.when(hit, F.lit(name))
    return F.lit("uncategorized") if result is None else result.otherwise(F.lit("uncategorized"))


def skill_extract(postings: DataFrame, description: str = "job_description",
                  groups: Mapping[str, Sequence[str]] = config.SKILL_GROUPS,
                  aliases: Mapping[str, str] = config.SKILL_ALIASES) -> DataFrame:
    """One row per posting and distinct canonical skill: (source_name, job_id, skill)."""
    hits = with_skill_hits(spread(postings.select("source_name", "job_id", description), "source_name", "job_id"),
                           description, "_skills", groups, aliases)
    return hits.select("source_name", "job_id", each("_skills").alias("skill")).filter("skill IS NOT NULL")


def skill_categorize(skills: DataFrame,
                     groups: Mapping[str, Sequence[str]] = config.SKILL_GROUPS) -> DataFrame:
    """Add the vocabulary group of each skill, case-sensitive."""
    return skills.withColumn("category", category_of(F.col("skill"), groups))


def skill_context(postings: DataFrame, description: str = "job_description",
                  groups: Mapping[str, Sequence[str]] = config.SKILL_GROUPS,
                  aliases: Mapping[str, str] = config.SKILL_ALIASES, carry: Sequence[str] = ()) -> DataFrame:
    """One row per posting and skill with importance and proficiency levels, and the
    posting's columns named in ``carry``."""
    kept = ["source_name", "job_id", *carry]
    hits = with_skill_hits(spread(postings.select(*kept, description), *kept),
                           description, "_skills", groups, aliases, with_context=True)
    return hits.select(*kept, each("_skills").alias("h")).filter("h IS NOT NULL").select(
        *kept, "h.skill", "h.importance_level", "h.proficiency_level")


def job_skill_rows(staged: DataFrame, groups: Mapping[str, Sequence[str]] = config.SKILL_GROUPS,
                   aliases: Mapping[str, str] = config.SKILL_ALIASES,
                   category_groups: Mapping[str, Sequence[str]] | None = None,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Skills-table rows for staged postings: skill, category and levels, and the
    posting's columns named in ``carry``.

    Categories come from ``category_groups`` (default: the built-in groups),
    independent of the vocabulary used for extraction.
    """
    cats = config.SKILL_GROUPS if category_groups is None else category_groups
    ctx = skill_context(staged, "job_description", groups, aliases, carry)
    return ctx.select(
        "source_name", "job_id", "skill",
        category_of(F.col("skill"), cats).alias("category"),
        "importance_level", "proficiency_level",
        F.lit(None).cast("string").alias("matched_pattern"), *carry,
    )
