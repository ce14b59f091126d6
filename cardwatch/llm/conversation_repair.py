"""Repair of chat conversations whose turns are damaged or out of order, with the fewest changes.

A sound conversation may open with a system turn, and then user and assistant alternate,
the assistant last. A turn is kept, given the other role or deleted, and turns without
text are inserted where nothing else fits; each edit has a cost. Among the cheapest
repairs, the one whose edits come first in ASCII order is taken (Delete, Insert, Keep,
Rerole), so the outcome is always the same.

The search is depth-first in that order, under a cost bound that rises until a repair is
found (iterative-deepening A*). Turns that must go give the estimate of what remains, and
a table of failed states replaces it by what a failed search has proven. Long
conversations are searched in stretches, the last one first: its costs are the goal of the
stretch before.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.batches import Rows, map_rows

DELETE, INSERT, REROLE, KEEP_TRUNCATED = 2, 5, 1, 5
NEVER = 1 << 60
STRETCH = 24  # turns searched at once
TEXT_BYTES = 16 << 20  # text of one conversation that a task holds in memory; more goes to a scratch file

FINE, MUST_GO, TRUNCATED = range(3)
# What stands before a turn: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_PLACES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_NEXT = (USER, USER, ASSISTANT, USER)  # the role that may follow each of them and can be made

Turn = tuple[str, int]  # initial of the role, fault


def _edits(turns: list[Turn], at: int, before: int, may_insert: bool) -> Iterator[tuple[str, int, int, int]]:
    """The edits that are possible ahead of turn ``at``, in ASCII order: name, cost, next turn, what then stands before it."""
    if at < len(turns):
        yield "D", DELETE, at + 1, before
    if at < len(turns) or may_insert:
        yield "I", INSERT, at, _NEXT[before]
    if at < len(turns) and turns[at][1] != MUST_GO:
        role, fault = turns[at]
        extra = KEEP_TRUNCATED if fault == TRUNCATED else 0
        place = _PLACES.get(role, START)
        if place == _NEXT[before] or (place == SYSTEM and before == START):
            yield "K", extra, at + 1, place
        yield "R", REROLE + extra, at + 1, _NEXT[before]


def search_stretch(turns: list[Turn], before: int, after: list[int], last: bool) -> tuple[int, str, int]:
    """Cost, edits and final state of the cheapest way through ``turns``, ``after`` being what each final state costs later.

    Only the last stretch may insert turns behind its own; elsewhere that's left to the next one.
    """
    ahead = [0] * (len(turns) + 1)
    for at in range(len(turns) - 1, -1, -1):
        ahead[at] = ahead[at + 1] + (DELETE if turns[at][1] else 0)
    least_after = min(after)
    proven: dict[tuple[int, int], int] = {}  # least remaining cost of states whose search failed

    def search(at: int, state: int, budget: int) -> tuple[str, int] | None:
        needed = after[state] if at == len(turns) else NEVER
        if needed <= budget:
            return "", state
        for name, cost, then, follows in _edits(turns, at, state, last):
            remaining = proven.get((then, follows), ahead[then] + least_after)
            if cost + remaining <= budget:
                found = search(then, follows, budget - cost)
                if found:
                    return name + found[0], found[1]
                remaining = proven[then, follows]
            needed = min(needed, cost + remaining)
        proven[at, state] = needed
        return None

    bound = ahead[0] + least_after
    while not (found := search(0, before, bound)):
        bound = proven[0, before]
    return bound, *found


def cheapest_edits(turns: list[Turn], stretch: int = STRETCH) -> tuple[int, str]:
    """Cost and edits (initials, in order) of the cheapest repair; of equally cheap ones, the first in ASCII order."""
    after = [0, NEVER, NEVER, 0]
    ways: list[list[tuple[int, str, int]]] = []
    starts = range(0, max(len(turns), 1), stretch)
    for start in reversed(starts):
        part = turns[start : start + stretch]
        ways.append([search_stretch(part, before, after, start == starts[-1]) for before in range(4)])
        after = [cost for cost, _, _ in ways[-1]]
    state, edits = START, []
    for options in reversed(ways):
        _, part, state = options[state]
        edits.append(part)
    return after[START], "".join(edits)


def repaired_turns(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The (role, text) turns that ``edits`` make of ``turns``."""
    before = START
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = "user" if _NEXT[before] == USER else "assistant"
        before = _PLACES[role[0]]
        yield role, text


def _repair(rows: Rows) -> Iterator[tuple]:
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        turns: list[Turn] = []
        counts, illegal, numbers = [0, 0, 0, 0], 0, [None, None, 0]
        with tempfile.SpooledTemporaryFile(TEXT_BYTES) as texts:
            for _, turn, role, text, fault in own:
                if turn is not None and turn != numbers[1]:
                    numbers = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
                if turns and turns[-1][0] + role[:1] not in ("su", "ua", "au"):
                    illegal += 1
                counts[fault] += 1
                turns.append((role[:1], (FINE, MUST_GO, MUST_GO, TRUNCATED)[fault]))
                for part in (role.encode(), text.encode()):
                    texts.write(len(part).to_bytes(8, "little") + part)
            cost, edits = cheapest_edits(turns)
            texts.seek(0)
            digest = sha256()
            stored = iter(lambda: (_read(texts), _read(texts)), None)
            for n, (role, text) in enumerate(repaired_turns(edits, stored)):
                digest.update(f"{'\n' if n else ''}{role}:{text}".encode())
        first, last, distinct = numbers
        gaps = last - first + 1 - distinct if distinct else 0
        yield conv_id, gaps, *counts[1:], illegal, cost, edits, digest.hexdigest()


def _read(file) -> str:
    return file.read(int.from_bytes(file.read(8), "little")).decode()


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault`` of every turn; a fault is 0 (none), 1 (blank), 2 (duplicate) or 3 (truncated).

    Blank turns have only white space. A duplicate has role and text of an earlier turn.
    A truncated one doesn't end in ``.``, ``!`` or ``?``. NULL roles and texts count as one space.
    """
    space = F.lit(" ")
    own = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
    )
    seen = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.col("turn").asc_nulls_first())
    words = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    fault = F.when(words == "", 1).when(F.row_number().over(seen) > 1, 2).when(~F.substring(words, -1, 1).isin(".", "!", "?"), 3)
    return own.withColumn("fault", F.coalesce(fault, F.lit(0)))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, and its cheapest repair.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and the last),
    the numbers of ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours
    whose roles don't follow each other), ``cost``, ``audit`` (the edits' initials in
    order) and ``repaired_sha256`` (of the repaired ``role:text`` lines).

    Turns are ordered by number, NULLs first, and those of one number by role and text, so
    the order of the rows plays no part. A repeated row is a duplicate turn. Rows with a NULL
    conv_id form one conversation. Without rows there are no conversations. Roles other
    than those starting with s, u or a never fit and are given another role or deleted.

    The digest needs a conversation's text in one piece and in order, so one task takes each
    conversation. It reads the turns as a stream that Spark has sorted, and holds a few bytes for each.
    """
    faults = find_faults(turns)
    ordered = faults.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "fault")
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long"
    return map_rows(ordered, _repair, f"conv_id long, {counts}, cost long, audit string, repaired_sha256 string")
