"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation may start with a system turn and then alternates between user and
assistant, ending with the assistant; an empty one is sound as well. A turn can be kept,
given another role or deleted, and empty turns can be inserted. Blank and repeated turns
must go, and keeping a truncated one has its price (see ``Costs``).

The edits are a path through a lattice of turns done and roles seen so far. Two searches
run towards each other, one from the start and one from the end, each with its own heap.
They stop only when no other path of the same cost can cross between them; among the
cheapest paths the one whose letters (K, R, D, I) come first in ASCII order wins, so the
result does not depend on the order of work.

Conversations are spread over all tasks and each is repaired where it lies. Long ones are
searched in stretches of ``STRETCH`` turns, from every state to every state, so that time
grows in proportion to length. A conversation is one training example and so one row.

Turns are taken by number, nulls first; turns with the same number are ordered by role and
text. A null role or text counts as one space. A turn without a role cannot be kept as it is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
STRETCH = 64

# What has been said so far, and the state after a turn of each role that may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
SOUND_ENDS = (NOTHING, ASSISTANT)
PRECEDES = tuple([(before, role) for before in range(4) for role, after in FOLLOWS[before].items() if after == state]
                 for state in range(4))
SOUND_PAIRS = {"su", "ua", "au"}
GIVEN_ROLES = {"u": "user", "a": "assistant"}


class Costs(NamedTuple):
    """Prices of the edits; keeping costs nothing."""

    change_role: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


COSTS = Costs()


class Turn(NamedTuple):
    """A turn as the search sees it: its role's first letter and its fault, if any."""

    initial: str
    fault: str | None


def turn_edits(turn: Turn, role: str) -> Iterator[tuple[str, int]]:
    """Edits, with prices, that leave ``turn`` in place as one of ``role``."""
    if turn.fault in ("blank", "duplicate"):
        return
    price = COSTS.truncated if turn.fault == "truncated" else 0
    if turn.initial == role:
        yield "K", price
    elif role in GIVEN_ROLES:
        yield "R", price + COSTS.change_role


def steps(turns: list[Turn], at: int, state: int) -> Iterator[tuple[int, int, str, int]]:
    """Edits possible after ``at`` turns: turns done, state, letter and cost."""
    for role, after in FOLLOWS[state].items():
        if role in GIVEN_ROLES:
            yield at, after, "I", COSTS.insert
        if at < len(turns):
            for letter, cost in turn_edits(turns[at], role):
                yield at + 1, after, letter, cost
    if at < len(turns):
        yield at + 1, state, "D", COSTS.delete


def steps_back(turns: list[Turn], at: int, state: int) -> Iterator[tuple[int, int, str, int]]:
    """The same edits, seen from where they lead to."""
    for before, role in PRECEDES[state]:
        if role in GIVEN_ROLES:
            yield at, before, "I", COSTS.insert
        if at:
            for letter, cost in turn_edits(turns[at - 1], role):
                yield at - 1, before, letter, cost
    if at:
        yield at - 1, state, "D", COSTS.delete


def cheapest_edits(turns: list[Turn], start: int = NOTHING,
                   ends: tuple[int, ...] = SOUND_ENDS) -> tuple[int, str] | None:
    """Cost and letters of the best path over all turns, or None if there is none.

    Entries of a heap are (cost, turns passed, letters, turns done, state). Edits that cost
    nothing pass a turn, so a node comes up after all that can improve its letters.
    """
    forward = [(0, 0, "", 0, start)]
    back = [(0, 0, "", len(turns), state) for state in ends]
    heads: dict[tuple[int, int], tuple[int, str]] = {}
    tails: dict[tuple[int, int], tuple[int, str]] = {}
    best = (0, "") if not turns and start in ends else None

    def least() -> int:
        """No path that is still to cross costs less."""
        return sum(heap[0][0] for heap in (forward, back) if heap)
    # All crossings of the best cost are finished, as they may differ in their letters.
    while (forward or back) and (best is None or least() <= best[0]):
        ahead = bool(forward) and (not back or forward[0][0] <= back[0][0])
        cost, passed, letters, at, state = heapq.heappop(forward if ahead else back)
        own, other = (heads, tails) if ahead else (tails, heads)
        if (at, state) in own:
            continue
        own[at, state] = cost, letters
        for next_at, next_state, letter, price in (steps if ahead else steps_back)(turns, at, state):
            path = letters + letter if ahead else letter + letters
            if (next_at, next_state) in other:
                rest_cost, rest = other[next_at, next_state]
                whole = cost + price + rest_cost, path + rest if ahead else rest + path
                best = whole if best is None else min(best, whole)
            if (next_at, next_state) not in own:
                entry = cost + price, passed + abs(next_at - at), path, next_at, next_state
                heapq.heappush(forward if ahead else back, entry)
    return best


def plan_edits(turns: list[Turn]) -> tuple[int, str]:
    """The cheapest edits of a conversation of any length."""
    reached = {NOTHING: (0, "")}
    for begin in range(0, max(len(turns), 1), STRETCH):
        part = turns[begin:begin + STRETCH]
        if begin + STRETCH >= len(turns):
            ends = [SOUND_ENDS]
        else:
            ends = [(state,) for state in range(4)]
        after: dict[int, tuple[int, str]] = {}
        for state, (cost, letters) in reached.items():
            for wanted in ends:
                found = cheapest_edits(part, state, wanted)
                if found:
                    whole = cost + found[0], letters + found[1]
                    after[wanted[0]] = min(after.get(wanted[0], whole), whole)
        reached = after
    return reached[NOTHING]


def apply_edits(rows: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The repaired (role, text) turns."""
    out, state, left = [], NOTHING, iter(rows)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter != "K":
            role = GIVEN_ROLES["a" if state == USER else "u"]
        state = FOLLOWS[state][role[:1]]
        out.append((role, text))
    return out


def find_faults(rows: list[tuple[str, str]]) -> list[Turn]:
    """The first fault of each turn: blank, duplicate or truncated."""
    seen: set[tuple[str, str]] = set()
    turns = []
    for role, text in rows:
        bare = text.rstrip(WHITE_SPACE)
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                 else None if bare[-1] in SENTENCE_ENDS else "truncated")
        seen.add((role, text))
        turns.append(Turn(role[:1], fault))
    return turns


def repair(rows: list[tuple[str, str]], numbers: list[int]) -> dict:
    """Faults, edits and repaired turns of one conversation; ``numbers`` are its turns', without nulls."""
    turns = find_faults(rows)
    faults = [t.fault for t in turns]
    cost, audit = plan_edits(turns)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a.initial + b.initial not in SOUND_PAIRS for a, b in zip(turns, turns[1:])),
        "cost": cost, "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(rows, audit)]}


RESULT = pa.schema([
    *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Repair each conversation of ``rows`` (conv_id, turn, role, text).

    One row per ``conv_id``: missing turn numbers (``gaps``), faults by kind, neighbours whose
    roles may not follow each other (``illegal``), the ``cost`` and letters (``audit``) of the
    edits, and the ``repaired`` turns. Other columns are ignored.
    """
    space = F.lit(" ")
    turns = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, said, numbers, schema = None, [], [], None
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), *RESULT])
            done = []
            for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if said and conv_id != current:
                    done.append({"conv_id": current, **repair(said, numbers)})
                    said, numbers = [], []
                current = conv_id
                said.append((role, text))
                numbers += [turn] if turn is not None else []
            yield pa.RecordBatch.from_pylist(done, schema)
        if said:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, **repair(said, numbers)}], schema)

    result = T.StructType([rows.schema["conv_id"], *from_arrow_schema(RESULT)])
    ordered = turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.mapInArrow(run, result)


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns for every id of ``conversations``.

    An id without rows has an empty conversation, which needs no edits.
    """
    text = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    found = repair_conversations(rows).withColumn("repaired_sha256", F.sha2(text, 256)).drop("repaired")
    counts = [name for name in RESULT.names if name not in ("audit", "repaired")]
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(name, F.lit(0)).alias(name) for name in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
