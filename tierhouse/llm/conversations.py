"""Repair of chat transcripts by their cheapest edits, with a record of every edit.

A sound transcript is empty, or an optional system turn and then user and assistant turns
in pairs. Each turn can be kept, given another role or deleted, and empty turns can be
inserted. A shortest-path search over the four states of that pattern finds the cheapest
edits; where two ways cost the same, the record whose letters sort first wins.

Records are persistent: each is a linked node that shares its prefix with the records it
grew from, so a turn adds a few nodes and copies nothing. Nodes know their ancestors 1, 2,
4, ... steps up and a rolling hash of their letters, so two records of any length are
compared by a search for their longest common prefix. Equal hashes are verified letter by
letter, back to the last place already verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.tables import ship_package

SPACE = " \t\n\x0b\x0c\r"
MODULUS, BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E687 % ((1 << 61) - 1)
DELETE, INSERT, KEEP, REROLE = "DIKR"
#: What each edit costs, and what a kept turn that breaks off adds.
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
BROKEN_OFF = 5
#: States: nothing yet, after system, after user, after assistant. A transcript may end in the first and last.
FOLLOWS = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("a", 2): 3, ("u", 3): 2}
ENDS = (0, 3)
#: Transcripts of up to this many turns share the edits found for others of the same shape.
REMEMBERED_TURNS, REMEMBERED_SHAPES = 32, 100_000


class Edit:
    """The last edit of a record; the edits before it are its ancestors."""

    __slots__ = ("letter", "depth", "hash", "up", "same_as")

    def __init__(self, letter: str, before: Edit | None) -> None:
        self.letter, self.same_as = letter, None
        if before is None:
            self.depth, self.hash, self.up = 0, 0, ()
            return
        self.depth = before.depth + 1
        self.hash = (before.hash * BASE + ord(letter)) % MODULUS
        up, at = [before], before
        while len(at.up) >= len(up):
            at = at.up[len(up) - 1]
            up.append(at)
        self.up = tuple(up)

    def at_depth(self, depth: int) -> Edit:
        at = self
        while at.depth > depth:
            at = at.up[(at.depth - depth).bit_length() - 1]
        return at

    def letters(self) -> str:
        out, at = [], self
        while at.depth:
            out.append(at.letter)
            at = at.up[0]
        return "".join(reversed(out))


def _verified(a: Edit, b: Edit) -> bool:
    """Whether two records of equal length and hash hold the same letters."""
    p, q = a, b
    while p is not q and p.same_as is not q and q.same_as is not p:
        if p.letter != q.letter:
            return False
        p, q = p.up[0], q.up[0]
    if a is not b:
        a.same_as = b
    return True


def sorts_before(a: Edit, b: Edit) -> bool:
    """Whether ``a``'s letters sort before ``b``'s."""
    depth = min(a.depth, b.depth)
    p, q = a.at_depth(depth), b.at_depth(depth)
    if p.hash == q.hash:
        return a.depth < b.depth if _verified(p, q) else a.letters() < b.letters()
    for k in range(len(p.up) - 1, -1, -1):
        if k < len(p.up) and p.up[k].hash != q.up[k].hash:
            p, q = p.up[k], q.up[k]
    # The letters before these two have one hash.
    return p.letter < q.letter if _verified(p.up[0], q.up[0]) else a.letters() < b.letters()


def cheapest_edits(shape: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, least in ASCII order among the cheapest.

    ``shape`` has a letter for each turn: its role's initial (``o`` for any role but system,
    user and assistant), in upper case if the text breaks off, or ``x`` if it must be deleted.
    """
    best: dict[int, tuple[int, Edit]] = {0: (0, Edit("", None))}

    def offer(found: dict, state: int, cost: int, letter: str, before: Edit) -> None:
        if state not in found or cost < found[state][0]:
            found[state] = cost, Edit(letter, before)
        elif cost == found[state][0] and sorts_before(edit := Edit(letter, before), found[state][1]):
            found[state] = cost, edit

    def with_inserts(found: dict) -> dict:
        for _ in range(2):  # two turns lead from any state to any other that inserts can reach
            for (role, state), to in FOLLOWS.items():
                if role != "s" and state in found:
                    offer(found, to, found[state][0] + COST[INSERT], INSERT, found[state][1])
        return found

    for turn in shape:
        found: dict[int, tuple[int, Edit]] = {}
        for state, (cost, edit) in with_inserts(best).items():
            offer(found, state, cost + COST[DELETE], DELETE, edit)
            if turn == "x":
                continue
            cost += BROKEN_OFF if turn.isupper() else 0
            for role in "sua":
                if (role, state) not in FOLLOWS:
                    continue
                if role == turn.lower():
                    offer(found, FOLLOWS[role, state], cost + COST[KEEP], KEEP, edit)
                elif role != "s":
                    offer(found, FOLLOWS[role, state], cost + COST[REROLE], REROLE, edit)
        best = found
    best = with_inserts(best)
    end = min((s for s in ENDS if s in best), key=lambda s: best[s][0])
    for s in ENDS:
        if s in best and s != end and best[s][0] == best[end][0] and sorts_before(best[s][1], best[end][1]):
            end = s
    return best[end][0], best[end][1].letters()


def apply_edits(audit: str, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """``turns`` (role, text) after the edits of ``audit``; new roles follow from their place."""
    out, rows = [], iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(rows)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = "assistant" if out and out[-1][0][:1] == "u" else "user"
        out.append((role, text))
    return out


def _repair(turns: list[tuple[int | None, str | None, str | None]], known: dict) -> tuple:
    seen, shape, initials = set(), [], []
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in turns:
        role, text = role or "", text or ""
        end = text.rstrip(SPACE)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated"
        seen.add((role, text))
        initial = role[:1]
        initials.append(initial)
        if fault:
            faults[fault] += 1
        letter = initial if initial and initial in "sua" else "o"
        shape.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
    shape = "".join(shape)
    if (edits := known.get(shape)) is None:
        edits = cheapest_edits(shape)
        if len(shape) <= REMEMBERED_TURNS and len(known) < REMEMBERED_SHAPES:
            known[shape] = edits
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    repaired = apply_edits(edits[1], [(r or "", t or "") for _, r, t in turns])
    return gaps, *faults.values(), illegal, *edits, [{"role": r, "text": t} for r, t in repaired]


#: Characters of text in one batch of results.
BATCH = 4 << 20


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text), and of ``ids`` (conv_id) if given.

    ``gaps`` counts turn numbers missing between the first and last. Each turn counts for its
    first fault: ``blank`` (no text but white space), ``duplicate`` (role and text seen earlier)
    or ``truncated`` (doesn't end in ``. ! ?``). ``illegal`` counts neighbours whose roles can't
    follow each other. ``cost`` and ``audit`` are the cheapest edits, a letter each: K keep,
    R give another role, D delete, I insert. ``repaired`` is the transcript after them.

    Turns are read in order of turn, null first, then role and text. Null roles and texts are
    empty; a role is known by its first letter, and others than s, u and a can't stay. Repeated
    rows are duplicates. A null conv_id is a conversation of its own. Ids without a turn give
    zeros and no text; an empty table gives no rows. Spark sorts the turns, and a task
    holds one conversation at a time: its repaired turns are one value of the result.
    """
    ship_package(turns.sparkSession)
    rows = turns.select("conv_id", F.lit(True).alias("present"), F.col("turn").cast("long").alias("turn"),
                        *(F.col(c).cast("string").alias(c) for c in ("role", "text")))
    kind = rows.schema["conv_id"].dataType.simpleString()
    if ids is not None:
        only = ids.select(F.col("conv_id").cast(kind).alias("conv_id")).distinct()
        rows = rows.unionByName(only.withColumn("present", F.lit(False)), allowMissingColumns=True)
    schema = (f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired array<struct<role: string, text: string>>")
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, str]] = {}
        id_type = None

        def stream() -> Iterator[tuple]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field(0).type
                yield from zip(*(c.to_pylist() for c in batch.columns))

        def packed(out: list[tuple]) -> pa.RecordBatch:
            kinds = [id_type, *[pa.int64()] * 6, pa.string(), turn_type]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                              ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])

        out, size = [], 0
        for conv_id, group in groupby(stream(), itemgetter(0)):
            mine = [r[2:] for r in group if r[1]]
            out.append((conv_id, *_repair(mine, known)))
            size += 100 + sum(len(t or "") for _, _, t in mine)
            if size > BATCH:
                yield packed(out)
                out, size = [], 0
        if out:
            yield packed(out)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.mapInArrow(repair, schema)
