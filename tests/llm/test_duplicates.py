"""Exact and near duplicates against brute force.  All texts are made up."""

import hashlib
import random
from collections import Counter, defaultdict

from jobsift.functions.components import connected_components
from jobsift.llm.exact_duplicates import distinct_documents, exact_duplicates
from jobsift.llm import near_duplicates as near_duplicates_module
from jobsift.llm.near_duplicates import band_plan, near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, group_size string"
ODD = [(1, "Same text", "x"), (2, "same TEXT", "y"), (2, "same TEXT", "y"), (3, None, None), (4, "", "z"),
       (None, "lonely", "n"), (5, "É", "a"), (6, "é", "b"), (7, "w " * 60_000, "long"), (8, "w " * 60_000, "long")]


def test_exact_groups_on_odd_rows(spark):
    rows = exact_duplicates(spark.createDataFrame(ODD, SCHEMA)).collect()
    lower = {i: (t or "").encode().lower() for i, t, _ in ODD}
    assert len(rows) == len(ODD)
    assert all(r.text_sha256 == hashlib.sha256(lower[r.doc_id]).hexdigest() for r in rows)
    by_id = {r.doc_id: (r.keep_id, r.group_size) for r in rows}
    assert by_id == {1: (2, 3), 2: (2, 3), 3: (4, 2), 4: (4, 2), None: (None, 1), 5: (5, 1), 6: (6, 1),
                     7: (8, 2), 8: (8, 2)}
    assert Counter(r.doc_id for r in rows if r.kept) == Counter([2, 4, None, 5, 6, 8])


def test_spill_files_change_nothing(spark):
    texts = [(i, f"text {i % 300} " + "word " * (i % 300), None) for i in range(1500)]
    docs = spark.createDataFrame(texts, SCHEMA)
    got = {(r.doc_id, r.group_size) for r in distinct_documents(docs, memory_bytes=4000).collect()}
    assert got == {(1200 + i, 5) for i in range(300)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == near_duplicates(docs).count() == 0
    assert without_near_duplicates(docs).columns == docs.columns


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7), (101, 100), (50, 50)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_bands_reach_the_recall():
    bands, rows = band_plan(0.8, 0.9995, 160)
    assert bands * rows <= 160 and 1 - (1 - 0.8 ** rows) ** bands >= 0.9995


def grams(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    """Groups of copies with a changed word, compared pair by pair; blocks are
    small, so the largest group is split."""
    rng = random.Random(3)
    docs = [(None, "no id at all here"), (900, None), (901, ""), (902, " \n"), (903, "two words"), (904, "two words")]
    for group, size in enumerate([30, 5, 2, 1, 1]):
        base = [f"w{rng.randrange(5000)}" for _ in range(120)]
        for k in range(size):
            words = list(base)
            if k % 3:
                words[rng.randrange(120)] = "changed"
            docs.append((group * 100 + k, " ".join(words)))
    sets = [grams(t) for _, t in docs]
    links, near = Counter(), defaultdict(set)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and len(a & b) >= 0.8 * len(a | b):
                links[docs[i][0]] += 1
                near[docs[i][0]].add(docs[j][0])
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("text", "text")
    got = near_duplicates(table, block=8).collect()
    assert {r.doc_id: r.n_links for r in got} == {i: links[i] for i, _ in docs}
    classes = {r.doc_id: r.class_id for r in got}
    assert all(classes[i] == classes[j] for i in near for j in near[i])
    assert classes[900] == 900 and classes[902] == 902 and classes[904] == 903
    left = without_near_duplicates(table, block=8).collect()
    assert len(left) == len({(c, None if c is not None else i) for i, c in classes.items()})


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g", "k")] * 4 + [(1, "other words are in here", "k")],
                                 "doc_id long, text string, survivor string")
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 2


def test_long_texts_are_compared_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_BYTES", 2000)
    base = [f"w{i}" for i in range(300)]
    docs = [(i, " ".join(base[:-1] + [f"end{i % 10}"])) for i in range(40)]
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(got) == 40 and {(r.class_id, r.n_links) for r in got} == {(0, 39)}
