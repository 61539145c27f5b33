"""Repairing the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Blank turns and repeats have to go; other turns
may be kept, given the role that fits, or deleted, and empty turns may be
inserted.  The possible repairs form a lattice: a node is the number of turns
dealt with and the role of the last turn kept, an edge is one edit.  Dijkstra's
search runs from both ends of it until no cheaper and no equally cheap meeting
is left; of all cheapest repairs the one whose edits read least wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
UNFINISHED = 3  # for keeping a turn that breaks off

#: Initial of the last turn kept ("" before the first) -> initials that may come next, and those an edit can make.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
MADE = {"": "u", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")

Node = tuple[int, str]


@lru_cache(10_000)
def edits_at(turn: tuple[str, str] | None, last: str) -> list[tuple[str, int, str, int]]:
    """The edits possible before a turn, or at the end, by letter: (letter, turns taken, last role then, cost)."""
    insert = (INSERT, 0, MADE[last], COST[INSERT])
    if turn is None:
        return [insert]
    (role, fault), edits = turn, [(DELETE, 1, last, COST[DELETE]), insert]
    if fault in ("", "truncated"):
        more = UNFINISHED if fault else 0
        if role and role in FOLLOWS[last]:
            edits.append((KEEP, 1, role, COST[KEEP] + more))
        edits.append((REROLE, 1, MADE[last], COST[REROLE] + more))
    return edits


@lru_cache(10_000)
def edits_to(turn: tuple[str, str] | None, last: str, taken: int) -> list[tuple[str, int]]:
    """The edits that take ``taken`` turns, this one at most, and end with a role: (last role before, cost)."""
    return [(before, cost) for before in FOLLOWS for _, n, after, cost in edits_at(turn, before) if (n, after) == (taken, last)]


def edits_from(node: Node, turns: list[tuple[str, str]]) -> list[tuple[str, Node, int]]:
    """The edits possible at a node, in the order of their letters: (edit, next node, cost)."""
    at, last = node
    return [(letter, (at + n, after), cost) for letter, n, after, cost in edits_at(turns[at] if at < len(turns) else None, last)]


def edits_into(node: Node, turns: list[tuple[str, str]]) -> list[tuple[Node, int]]:
    """The nodes from which one edit leads to ``node``, with its cost."""
    at, last = node
    inserted = [((at, before), cost) for before, cost in edits_to(None, last, 0)]
    return inserted + [((at - 1, before), cost) for before, cost in edits_to(turns[at - 1], last, 1)] if at else inserted


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the best repair of (initial of the role, fault) turns.

    ``fault`` is blank, duplicate, truncated or empty.
    """
    start, ends = (0, ""), {(len(turns), x) for x in ENDS}
    there, back = {start: 0}, dict.fromkeys(ends, 0)  # cost from the start, cost to an end
    ahead, behind = [(0, start)], [(0, x) for x in ends]
    best = min((there[x] + back[x] for x in there.keys() & back.keys()), default=None)
    # Whatever is cheaper than both heaps' tops is final, so once the tops together cost more than the best
    # meeting, each node of each cheapest repair is final on one side at least.
    while ahead and behind and (best is None or ahead[0][0] + behind[0][0] <= best):
        forward = ahead[0][0] <= behind[0][0]
        heap, known, other = (ahead, there, back) if forward else (behind, back, there)
        cost, node = heappop(heap)
        if cost > known[node]:
            continue
        steps = ((x, c) for _, x, c in edits_from(node, turns)) if forward else edits_into(node, turns)
        for near, step in steps:
            if near not in known or cost + step < known[near]:
                known[near] = cost + step
                heappush(heap, (cost + step, near))
                if near in other and (best is None or cost + step + other[near] < best):
                    best = cost + step + other[near]

    # Nodes of the forward half from which a cheapest repair goes on: those at a crossing, and all that lead to them.
    crossing = [x for x, c in there.items() if x in back and c + back[x] == best]
    crossing += [x for x, c in there.items() for _, y, step in edits_from(x, turns) if y in back and c + step + back[y] == best]
    good = set(crossing)
    while crossing:
        node = crossing.pop()
        for before, step in edits_into(node, turns):
            if before not in good and there.get(before, best + 1) + step == there[node]:
                good.add(before)
                crossing.append(before)

    # Letters fix the nodes they lead to, so taking the least letter each time gives the least text of edits.
    node, spent, letters = start, 0, []
    while node not in ends or spent < best:
        node, spent, letter = next(
            (after, spent + step, letter) for letter, after, step in edits_from(node, turns)
            if (after in good and there[after] == spent + step) or (after in back and spent + step + back[after] == best))
        letters.append(letter)
    return best, "".join(letters)


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text) turn, or an empty string."""
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].rstrip(SPACE)
        faults.append("blank" if not said else "duplicate" if turn in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add(turn)
    return faults


def apply_edits(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The (role, text) turns that the edits leave."""
    made, left, last = {"u": "user", "a": "assistant"}, iter(turns), ""
    repaired = []
    for letter in letters:
        role, text = ("", "") if letter == INSERT else next(left)
        if letter != DELETE:
            role = role if letter == KEEP else made[MADE[last]]
            repaired.append((role, text))
            last = role[0]
    return repaired


REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired array<struct<role:string,text:string>>")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, its edits and the repaired turns.

    Turns are taken by number, null numbers first, equal numbers by role and
    text.  Null roles and texts count as empty.  ``gaps`` counts the numbers missing
    between the least and the greatest.  ``audit`` holds one letter per edit: D
    deletes, I inserts, K keeps, R gives another role.  Turns without a conv_id
    belong to no conversation and are left out; other columns are ignored.  A
    conversation is one row of the result, so it has to fit into a row.
    """
    whole = (turns.where("conv_id is not null")
             .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"),
                                     (F.max("turn") - F.min("turn") + 1).alias("span")))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                numbers = {t["turn"] for t in row["turns"]} - {None}
                said = [(t["role"], t["text"]) for t in row["turns"]]
                faults, initials = faults_of(said), [role[:1] for role, _ in said]
                cost, audit = cheapest_edits(list(zip(initials, faults)))
                yield pa.RecordBatch.from_pylist([{
                    "conv_id": row["conv_id"], "gaps": (row["span"] or 0) - len(numbers),
                    **{x: faults.count(x) for x in ("blank", "duplicate", "truncated")},
                    "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                    "cost": cost, "audit": audit,
                    "repaired": [{"role": role, "text": text} for role, text in apply_edits(said, audit)]}], schema)

    schema = pa.schema([("conv_id", pa.int64()), *((x, pa.int64()) for x in
                        ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
                        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    return whole.mapInArrow(repair, REPAIRED)


def repair_report(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns for each conv_id of ``conversations``.

    Conversations that have no row in ``turns`` are sound and empty.  The digest is the
    SHA-256 of ``role:text`` of each repaired turn, joined by newlines.
    """
    said = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    repaired = repair_conversations(turns).withColumn("repaired_sha256", F.sha2(F.array_join(said, "\n"), 256)).drop("repaired")
    counts = [F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return (conversations.where("conv_id is not null").select("conv_id").distinct().join(repaired, "conv_id", "left")
            .select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
