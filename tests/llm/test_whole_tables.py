"""The jobs over whole tables and the corpus pipeline, on rows made up for the tests."""

import random
import zlib

import pytest

import corpus_pipeline
from jobsift.llm import queries
from jobsift.session import new_output_dir

WORDS = {"en": ["the", "house", "which", "should", "water", "thing", "with", "from", "they", "would"],
         "de": ["und", "nicht", "schön", "zwischen", "über", "wasser", "auch", "möchte", "haben", "straße"]}


def prose(pick, lang, n):
    return " ".join(pick.choice(WORDS[lang]) + pick.choice(["", "s", "en", "t"]) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    pick = random.Random(11)
    rows = [(i, prose(pick, "de" if i % 3 else "en", pick.randint(40, 90)) if i % 4 else "zz!! 11 $$ " * 30,
             "de" if i % 3 else "en", f"s{i % 3}") for i in range(240)]
    item = " ".join(f"question{i}" for i in range(30))
    rows += [(300, "— 12 £", "de", "s0"), (301, "“5” \U0001f600", None, None), (302, None, "en", "s1"),
             (303, "", None, "s2"), (304, rows[3][1].upper(), "en", "s1"), (None, rows[2][1], "de", "s1"),
             (305, f"{rows[5][1]} {item} {rows[7][1]}", "de", "s2"), (306, rows[9][1] + " zzz", "en", "s0")]
    path = new_output_dir(spark, "made-up")
    for name, data, schema in (
            ("documents", rows, "doc_id long, text string, lang string, source string"),
            ("labels", [(r[0], int(bool(r[0] % 4)), 0) for r in rows[:200]], "doc_id long, quality int, toxic int"),
            ("benchmark", [(1, item)], "item_id long, text string")):
        spark.createDataFrame(data, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def is_held_out(doc_id, folds):
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % folds == 2


def test_languages_of_held_out_texts(spark, folder):
    found = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert len(found) == 248 and all(r.held_out == is_held_out(i, 4) for i, r in found.items())
    assert {found[i].lang_pred for i in (300, 301, 302, 303)} == {"und"}
    judged = [r for i, r in found.items() if i is not None and i < 240 and i % 4 and r.held_out]
    assert judged and all(r.lang_pred == ("de" if r.doc_id % 3 else "en") for r in judged)


def test_quality_and_perplexity_of_held_out_texts(spark, folder):
    scores = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert len(scores) == 248 and all(r.held_out == is_held_out(i, 4) and 0 <= r.score <= 1 for i, r in scores.items())
    assert all(r.predicted == int(i % 4 > 0) for i, r in scores.items() if i is not None and i < 240 and r.held_out)
    perplexity = {r.doc_id: r for r in queries.document_perplexity(spark, folder).collect()}
    assert len(perplexity) == 248 and all(r.held_out == is_held_out(i, 7) for i, r in perplexity.items())


def test_pipeline_keeps_whole_clean_texts_once(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = {r.doc_id: r.text for r in docs.collect()}
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert len(names) == 5
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, folder)
        assert left.columns == docs.columns and left.count() <= before.count()
    kept = {r.doc_id for r in left.collect()}
    assert not kept & {i for i in range(0, 240, 4)}  # poor texts
    assert not {3, 304} <= kept and 305 not in kept  # a copy and a leak
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert mixed and all(r.text == given[r.doc_id] for r in mixed) and {r.doc_id for r in mixed} <= kept
