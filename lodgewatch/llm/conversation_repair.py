"""Repairing chat conversations with the fewest, cheapest edits.

A sound conversation is empty or reads (system)? (user assistant)+. Rows can be
kept, given another role or deleted, and turns without text inserted. The cheapest
edits are found by iterative-deepening A*: a depth-first search that tries edits in
the order of their initials and gives up beyond a cost bound, repeated with the next
higher bound until it gets through. What it learns about a state's remaining cost is
kept in a table, so no state fails twice under the same bound.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

SPACES = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

# Where the roles so far leave a conversation, and what the next role leads to.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = [
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
]
SOUND_ENDS = {START, AFTER_ASSISTANT}
# The role that an inserted or changed turn gets: the only one that may follow.
MISSING_ROLE = ["user", "user", "assistant", "user"]
LEGAL_PAIRS = {"su", "ua", "au"}
SECTION = 32

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def turn_faults(rows: list[tuple[str, str]]) -> list[str | None]:
    """First fault of each (role, text): blank, duplicate, truncated or None."""
    seen: set[tuple[str, str]] = set()
    faults: list[str | None] = []
    for row in rows:
        words = row[1].rstrip(SPACES)
        if not words:
            faults.append("blank")
        elif row in seen:
            faults.append("duplicate")
        else:
            faults.append(None if words[-1] in SENTENCE_ENDS else "truncated")
        seen.add(row)
    return faults


def cheapest_edits(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, the first in ASCII order among equals.

    Long conversations are searched in sections of ``SECTION`` rows: the last one first,
    which gives each state at its start an exact remaining cost to search towards.
    """
    n = len(initials)
    forced = [f in ("blank", "duplicate") for f in faults]
    extra = [TRUNCATED_COST if f == "truncated" else 0 for f in faults]
    # Least remaining cost known for each row and state; searches that fail raise it.
    least = [[0] * 4 for _ in range(n)] + [[0, 2 * INSERT_COST, INSERT_COST, 0]]

    def edits(i: int, q: int) -> Iterator[tuple[str, int, int, int]]:
        """(initial, cost, next row, next state) in ASCII order."""
        if i < n:
            yield DELETE, DELETE_COST, i + 1, q
        insert_to = NEXT[q][MISSING_ROLE[q][0]]
        yield INSERT, INSERT_COST, i, insert_to
        if i < n and not forced[i]:
            if initials[i] in NEXT[q]:
                yield KEEP, extra[i], i + 1, NEXT[q][initials[i]]
            yield REROLE, REROLE_COST + extra[i], i + 1, insert_to

    def search(i: int, q: int, upto: int) -> tuple[str, int] | None:
        """Edits from a row and state to row ``upto``, and the state there, on the first way
        that costs no more than the least known; if there is none, that least is raised."""
        bound, path = least[i][q], ""
        # Open rows and states: what was spent to get there, the edits left to try and
        # the least total seen among those tried.
        stack = [[i, q, 0, edits(i, q), None]]
        while stack:
            i, q, spent, left, best = stack[-1]
            step = next(left, None)
            if step is None:
                least[i][q] = max(least[i][q], best)
                stack.pop()
                path = path[:-1]
                if stack:
                    before = stack[-1]
                    total = spent - before[2] + least[i][q]
                    before[4] = total if before[4] is None else min(before[4], total)
                continue
            initial, cost, to_i, to_q = step
            total = cost + least[to_i][to_q]
            if spent + total > bound:
                stack[-1][4] = total if best is None else min(best, total)
                continue
            path += initial
            if to_i == upto:
                return path, to_q
            stack.append([to_i, to_q, spent + cost, edits(to_i, to_q), None])
        return None

    sections = [(max(end - SECTION, 0), end) for end in range(n, 0, -SECTION)]
    for start, end in sections:
        for i in range(end - 1, start - 1, -1):
            # What the rows cost whatever their roles.
            least[i] = [(DELETE_COST if forced[i] else extra[i]) + min(least[i + 1])] * 4
        for q in range(4):
            while search(start, q, end) is None:
                pass
    audit, q = [], START
    for start, end in reversed(sections):
        part, q = search(start, q, end)
        audit.append(part)
    # Turns may be missing after the last row.
    while q not in SOUND_ENDS:
        audit.append(INSERT)
        q = NEXT[q][MISSING_ROLE[q][0]]
    return least[0][START], "".join(audit)


def repaired_rows(rows: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) rows after the edits, in order."""
    left, state, result = iter(rows), START, []
    for edit in edits:
        row = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        role = row[0] if edit == KEEP else MISSING_ROLE[state]
        state = NEXT[state][role[0]]
        result.append((role, row[1]))
    return result


def _repair(turns: list[int | None], rows: list[tuple[str, str]]) -> dict[str, object]:
    faults = turn_faults(rows)
    initials = [role[:1] for role, _ in rows]
    cost, audit = cheapest_edits(initials, faults)
    known = {t for t in turns if t is not None}
    text = "\n".join(f"{role}:{text}" for role, text in repaired_rows(rows, audit))
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": text,
        "repaired_sha256": hashlib.sha256(text.encode()).hexdigest(),
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and what they leave.

    ``turns`` has conv_id, turn, role and text. Rows are taken by turn, nulls first;
    rows of one turn by role and text. Null roles and texts count as one space, and
    a null conv_id is a conversation of its own. ``gaps`` counts missing turn
    numbers, ``illegal`` neighbours whose roles may not follow each other. Each row
    counts under its first fault: ``blank`` and ``duplicate`` rows must be deleted,
    ``truncated`` ones (no sentence end) cost more to keep. ``audit`` holds the initial
    of each edit: Delete, Insert, Keep, Rerole. ``repaired`` is the result as
    role:text lines. A role counts by its first letter; an empty one fits nowhere.

    A conversation is repaired by one task and must fit in its memory; all else is
    spread. An empty table gives an empty result.
    """
    id_type = turns.schema["conv_id"].dataType
    longs = ", ".join(f"{c} long" for c in COUNTS)
    schema = f"conv_id {id_type.simpleString()}, {longs}, audit string, repaired string, repaired_sha256 string"
    fields = [("conv_id", to_arrow_type(id_type)), *[(c, pa.int64()) for c in COUNTS]]
    arrow = pa.schema([*fields, *[(c, pa.string()) for c in ("audit", "repaired", "repaired_sha256")]])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))

        def found() -> Iterator[dict[str, object]]:
            for conv_id, members in groupby(rows, itemgetter(0)):
                numbers, roles, texts = zip(*[m[1:] for m in members])
                yield {"conv_id": conv_id, **_repair(list(numbers), list(zip(roles, texts)))}

        results = found()
        while some := list(islice(results, 500)):
            yield pa.RecordBatch.from_pylist(some, arrow)

    blank = F.lit(" ")
    plain = turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    return plain.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(each, schema)
