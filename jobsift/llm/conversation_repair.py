"""Finds the cheapest edits that give a conversation a legal structure.

A legal conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn.  Turns may be kept (K), given another role (R) or deleted
(D), and empty turns may be inserted (I).  Among the cheapest ways the one whose
letters come first in ASCII order is taken.

The search goes through the turns once and holds the best edits for each of four
states.  Edit lists are linked nodes that share their beginnings, so a turn adds a few
nodes and no list is copied.  Each node has a hash of its letters and a second, far
ancestor; equal costs are settled by searching the longest common beginning in
logarithmic time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: After nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The user or assistant state that may follow each state.
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_LEGAL_PAIRS = {"su", "ua", "au"}
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Edits(NamedTuple):
    """The last letter of a list of edits, linked to the rest."""
    letter: str
    depth: int
    digest: int
    cost: int
    parent: Edits | None
    jump: Edits | None

    def then(self, letter: str, cost: int) -> Edits:
        far = self.jump
        # Jump lengths follow the depth alone: 1, 1, 3, 1, 1, 3, 7, ...
        if far is not None and far.jump is not None and self.depth - far.depth == far.depth - far.jump.depth:
            far = far.jump
        else:
            far = self
        return Edits(letter, self.depth + 1, (self.digest * _BASE + ord(letter)) % _PRIME,
                     self.cost + cost, self, far)

    def ancestor(self, depth: int) -> Edits:
        node = self
        while node.depth > depth:
            node = node.jump if node.jump.depth >= depth else node.parent
        return node

    def letters(self) -> str:
        node, out = self, []
        while node.parent is not None:
            out.append(node.letter)
            node = node.parent
        return "".join(reversed(out))


NO_EDITS = Edits("", 0, 0, 0, None, None)


def comes_first(a: Edits, b: Edits) -> bool:
    """True if the letters of ``a`` sort before those of ``b``."""
    depth = min(a.depth, b.depth)
    x, y = a.ancestor(depth), b.ancestor(depth)
    if x is y:
        return a.depth < b.depth
    while x.digest != y.digest and x.parent is not y.parent:
        if x.jump.digest != y.jump.digest:
            x, y = x.jump, y.jump
        elif x.parent.digest != y.parent.digest:
            x, y = x.parent, y.parent
        else:
            break
    if x.parent is y.parent and x.letter != y.letter:
        return x.letter < y.letter
    return a.letters() < b.letters()  # equal hashes of different lists


def _better(new: Edits, old: Edits | None) -> bool:
    return old is None or new.cost < old.cost or (new.cost == old.cost and comes_first(new, old))


def _with_inserts(best: list[Edits | None]) -> list[Edits | None]:
    """The states after any turns that may be inserted here."""
    best = list(best)
    for state in (START, SYSTEM, ASSISTANT, USER):  # a user turn may need an assistant's
        edits, to = best[state], _NEXT[state]
        if edits is not None and (best[to] is None or edits.cost + INSERT_COST <= best[to].cost):
            new = edits.then("I", INSERT_COST)
            if _better(new, best[to]):
                best[to] = new
    return best


def cheapest_edits(turns: Iterable[tuple[str, str | None]]) -> Edits:
    """The edits for turns given as (first letter of the role, fault)."""
    best: list[Edits | None] = [NO_EDITS, None, None, None]
    for initial, fault in turns:
        now: list[Edits | None] = [None] * 4
        for state, edits in enumerate(_with_inserts(best)):
            if edits is None:
                continue
            choices = [(state, "D", DELETE_COST)]
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST if fault == TRUNCATED else 0
                following = _NEXT[state]
                fits = initial == "ua"[following - USER]
                choices.append((following, "K", extra) if fits else (following, "R", RELABEL_COST + extra))
                if state == START and initial == "s":
                    choices.append((SYSTEM, "K", extra))
            for to, letter, cost in choices:
                old = now[to]
                if old is None or edits.cost + cost <= old.cost:
                    new = edits.then(letter, cost)
                    if _better(new, old):
                        now[to] = new
        best = now
    best = _with_inserts(best)
    if best[ASSISTANT] is not None and _better(best[ASSISTANT], best[START]):
        return best[ASSISTANT]
    return best[START]


def repaired_turns(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """(role, text) of the repaired conversation, from its edits and turns."""
    state, turns = START, iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter == "K" and state == START and role[:1] == "s":
            state = SYSTEM
        else:
            state = _NEXT[state]
            role = role if letter == "K" else _ROLES[state]
        yield role, text


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """Each conversation's id and rows, which follow each other in the input."""
    return groupby((row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id"))


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_pylist(some, schema)


def _audit(conv_id: object, rows: Iterable[dict]) -> dict:
    """Counts of faults and the cheapest edits of one conversation."""
    counts = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, "illegal"), 0)
    numbers, known = [], set()

    def turns() -> Iterator[tuple[str, str | None]]:
        before = None
        for row in rows:
            initial, last, fault = row["role"][:1], row["last"], None
            if row["turn"] is not None:
                numbers[:] = [numbers[0] if numbers else row["turn"], row["turn"],
                              numbers[2] + (row["turn"] != numbers[1]) if numbers else 1]
            if before is not None and before + initial not in _LEGAL_PAIRS:
                counts["illegal"] += 1
            before = initial
            if not last:
                fault = BLANK
            elif row["digest"] in known:
                fault = DUPLICATE
            elif last not in ".!?":
                fault = TRUNCATED
            known.add(row["digest"])
            if fault:
                counts[fault] += 1
            yield initial, fault

    edits = cheapest_edits(turns())
    gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
    return {"conv_id": conv_id, "gaps": gaps, **counts, "cost": edits.cost, "audit": edits.letters()}


def _ordered(turns: DataFrame, *first: str) -> DataFrame:
    """Conversations one after the other, turns by number, role and content."""
    return (turns.repartition("conv_id")
            .sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "digest"))


def _filled(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.sha2(F.concat(role, F.lit("\0"), text), 256).alias("digest"))


def _arrow_type(turns: DataFrame) -> pa.DataType:
    return turns.select("conv_id").limit(0).toArrow().schema.field(0).type


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``).

    Turns are taken by number, nulls first, then by role and content.  A turn is
    ``blank``, else a ``duplicate`` of an earlier one with its role and text, else
    ``truncated`` (its text does not end a sentence).  ``gaps`` counts missing turn
    numbers and ``illegal`` neighbours whose roles may not follow each other.  ``cost``
    and ``audit`` give the repair: blank and duplicate turns must go, and a truncated
    turn that stays costs extra.

    A null role or text counts as one space.  Only roles and digests are shuffled, and
    a conversation passes through one task row by row.  An empty table gives no rows.
    """
    id_type = _arrow_type(turns)
    counts = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    schema = pa.schema([("conv_id", id_type), *[(c, pa.int64()) for c in counts], ("audit", pa.string())])
    rows = _filled(turns).select("conv_id", "turn", "role", "digest", F.substring(
        F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1).alias("last"))

    def audits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_audit(conv_id, group) for conv_id, group in _conversations(batches)), schema)

    return _ordered(rows).mapInArrow(audits, ", ".join(
        [f"conv_id {turns.schema['conv_id'].dataType.simpleString()}", *[f"{c} long" for c in counts], "audit string"]))


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits of ``audit_conversations``: ``conv_id``, ``place``
    (from 0), ``role`` and ``text``.

    Conversations without a turn left have no rows.  The rows of a conversation lie
    together and in order, and none is held in memory for longer than it takes to
    write it.
    """
    schema = pa.schema([("conv_id", _arrow_type(turns)), ("place", pa.int64()),
                        ("role", pa.string()), ("text", pa.string())])
    rows = (_filled(turns).withColumn("audit", F.lit(None).cast("string"))
            .unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
            .withColumn("is_turn", F.col("audit").isNull()))

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(({"conv_id": conv_id, "place": place, "role": role, "text": text}
                         for conv_id, group in _conversations(batches)
                         for place, (role, text) in enumerate(repaired_turns(
                             next(group)["audit"], ((r["role"], r["text"]) for r in group)))), schema)

    return _ordered(rows, "is_turn").mapInArrow(
        repaired, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 (``sha256``) of each conversation of ``repair_conversations``, written as
    lines ``role:text``; it tells whether two runs gave the same conversation."""
    schema = pa.schema([("conv_id", _arrow_type(repaired)), ("sha256", pa.string())])

    def digest(rows: Iterable[dict]) -> str:
        found = hashlib.sha256()
        for row in rows:
            found.update(f"{chr(10) if row['place'] else ''}{row['role']}:{row['text']}".encode())
        return found.hexdigest()

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(({"conv_id": i, "sha256": digest(rows)} for i, rows in _conversations(batches)), schema)

    return repaired.mapInArrow(digests, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
