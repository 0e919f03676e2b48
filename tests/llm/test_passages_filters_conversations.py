"""Repeated passages, the filter audit and conversation repair against plain versions,
on rows made up for the tests."""

import hashlib
import random
import re
from itertools import permutations

import pytest

from jobsift.llm.conversation_repair import (audit_conversations, cheapest_edits, conversation_digests,
                                             repair_conversations)
from jobsift.llm.filter_audit import filter_interactions
from jobsift.llm.queries import documents_without_repeats, filter_overlaps
from jobsift.llm.repeated_passages import repeated_passages
from jobsift.session import new_output_dir

DOCS = "doc_id long, text string, source string, n_words string, first string"


def written(spark, **tables):
    folder = new_output_dir(spark, "made-up")
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


# ------------------------------------------------------------- passages

def plain_removal(rows):
    """Every word in a window of 50 that a smaller id has."""
    split = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    first = {}
    for d, words in split:
        for i in range(len(words) - 49):
            window = tuple(words[i:i + 50])
            first[window] = min(first.get(window, d), d)
    out = {}
    for d, words in split:
        gone = {i + k for i in range(len(words) - 49) if first[tuple(words[i:i + 50])] < d for k in range(50)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[d] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def passages():
    pick = random.Random(5)

    def words(n):
        return [f"Wört{pick.randint(0, 300)}" for _ in range(n)]

    shared = [words(n) for n in (49, 50, 51, 75, 200)]
    rows = []
    for doc_id in range(60):
        text = words(pick.randint(0, 60))
        for _ in range(pick.randint(0, 3)):
            passage = pick.choice(shared)
            text += passage[pick.randint(0, 4):] + words(pick.choice([0, 0, 3, 40]))
        rows.append((doc_id, pick.choice([" ", "\n", " \t "]).join(text)))
    rows += [(70, rows[7][1]), (71, rows[7][1]), (72, None), (73, ""), (74, "one"), (75, "a " * 20_000),
             (76, "A " * 60), (77, " ".join("ab" for _ in range(60)))]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [1000, 2])
def test_removes_exactly_the_words_of_repeated_windows(spark, passages, block):
    docs = spark.createDataFrame([(d, t, None, "x", "y") for d, t in passages], DOCS).repartition(3)
    documents, shortened = repeated_passages(docs, block_documents=block)
    left = {r.place: r for r in shortened.collect()}
    want = plain_removal(passages)
    for row in documents.collect():
        n_words, n_removed, digest = want[row.doc_id]
        assert row.n_words == n_words
        if row.is_copy and n_words >= 50:
            assert n_removed == n_words
        elif row.doc_id in left:
            assert left[row.doc_id].n_removed == n_removed
            assert hashlib.sha256(left[row.doc_id].kept_text.encode()).hexdigest() == digest
        else:
            assert (n_removed, row.words_sha256) == (0, digest)


def test_repeats_of_whole_tables(spark, passages):
    rows = passages + passages[:3]  # a repeated row is no copy of itself
    folder = written(spark, documents=spark.createDataFrame(rows, "doc_id long, text string"))
    want = plain_removal(passages)
    found = documents_without_repeats(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(d for d, _ in rows)
    assert all((r.n_words, r.n_removed, r.kept_sha256) == want[r.doc_id] for r in found)


def test_passages_of_odd_tables(spark):
    text = " ".join(map(str, range(60)))
    documents, shortened = repeated_passages(spark.createDataFrame(
        [(None, text + " x"), (None, text + " y"), (3, text)], "doc_id long, text string"))
    assert documents.count() == 3
    assert sorted(r.kept_text for r in shortened.collect()) == ["x", "y"]  # null ids come last
    documents, shortened = repeated_passages(spark.createDataFrame([], "doc_id long, text string"))
    assert documents.isEmpty() and shortened.isEmpty()


# --------------------------------------------------------------- filters

def plain_audit(rows, good, toxic):
    """Applies the filters one after the other, in every order."""
    first = {}
    for d, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", d), d)

    def fails(d, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {f for f, hit in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < d}.items() if hit}

    out, shapley = {}, {}
    for part in {r[2] or "" for r in rows}:
        docs = [(r[0], fails(r[0], r[1])) for r in rows if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [(d, f) for d, f in left if letter in f]
                left = [(d, f) for d, f in left if letter not in f]
                failing = [f for _, f in docs if letter in f]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), failing.count({letter}),
                    sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone)]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_filter_audit_equals_plain_runs_of_all_orders(spark):
    pick = random.Random(2)
    rows = [(None, " ", "s1", None, None)]
    for doc_id in range(150):
        words = [pick.choice(["Ab", "cd", "é", "EFG", "h#", "j"] if pick.random() < 0.3 else
                             [f"w{k}" for k in range(200)]) for _ in range(pick.choice([0, 3, 49, 50, 70]))]
        rows.append((doc_id, pick.choice([" ", "\n\n"]).join(words), pick.choice(["s1", "s2", None, ""]), "", ""))
    rows += [(200 + i, rows[1 + i % 7][1], "s2", "", "") for i in range(40)] + [(300, None, "s1", "", "")] + rows[5:8]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 240, 3)]
    found = filter_interactions(spark.createDataFrame(rows, DOCS).repartition(4),
                                spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()}
    known = [(10**9 if r[0] is None else r[0], *r[1:]) for r in rows]
    assert got == plain_audit(known, {i for i, q, _ in labels if q}, {i for i, _, t in labels if t})


def test_filter_audit_of_whole_tables(spark):
    docs = spark.createDataFrame([(1, "a", "s", "", "")], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = filter_overlaps(spark, written(spark, documents=docs, labels=labels))
    assert found.count() == 600 and found.filter("removed = 1").select("filter_order").distinct().count() == 120
    assert filter_interactions(docs.limit(0), labels).isEmpty()


# ---------------------------------------------------------- conversations

def plain_edits(turns):
    """The cheapest and then first edits among all with at most four inserted turns."""
    best = (float("inf"), "")

    def search(i, roles, cost, letters):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, letters))
        if letters.count("I") < 4:
            for role in "ua":
                search(i, roles + role, cost + 5, letters + "I")
        if i < len(turns):
            initial, fault = turns[i]
            search(i + 1, roles, cost + 2, letters + "D")
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                search(i + 1, roles + initial, cost, letters + "K")
                for role in "ua":
                    search(i + 1, roles + role, cost + 1, letters + "R")

    search(0, "", 0, "")
    return best


def test_cheapest_edits_equal_a_full_search():
    pick = random.Random(1)
    for _ in range(600):
        turns = [(pick.choice("uuuaaasx"), pick.choice([None] * 6 + ["blank", "duplicate", "truncated"]))
                 for _ in range(pick.randint(0, 6))]
        edits = cheapest_edits(turns)
        assert (edits.cost, edits.letters()) == plain_edits(turns), turns


def test_long_conversation_stays_legal():
    pick = random.Random(3)
    edits = cheapest_edits([(pick.choice("ua"), None) for _ in range(20_000)])
    assert len(edits.letters()) - edits.letters().count("I") == 20_000


def test_conversations_are_audited_and_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 1, "user", "One?"), (2, 4, "user", "Two?"), (2, 5, "assistant", "Both. \n"), (2, 5, "assistant", "Both. \n"),
        (3, 0, "user", " "), (3, None, None, None),
        (4, 0, "user", "Why?"), (4, 1, "assistant", "Because"),
        (None, 7, "assistant", "Yes."), (None, 8, "tool", "42!"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    audits = audit_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 0, 2, 4, "DKKD"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 1, 0, 4, "DD"),
        None: (0, 0, 0, 0, 1, 2, "RR"),
    }
    repaired = repair_conversations(turns, audits)
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts == {1: ["system:Be kind.", "user:Hello?", "assistant:Hi."],
                     2: ["user:Two?", "assistant:Both. \n"], None: ["user:Yes.", "assistant:42!"]}
    assert {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()} == {
        i: hashlib.sha256("\n".join(lines).encode()).hexdigest() for i, lines in texts.items()}


def test_conversations_of_an_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    audits = audit_conversations(turns)
    assert audits.isEmpty() and repair_conversations(turns, audits).isEmpty()
