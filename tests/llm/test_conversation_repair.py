"""Conversations made up for the tests, compared with a search over all edits."""

import hashlib
import heapq
import random

import pytest

from lodgewatch.llm import conversation_repair
from lodgewatch.llm.conversation_repair import cheapest_edits, repair_conversations, turn_faults

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def plain_edits(rows):
    """Cheapest edits by a uniform-cost search over whole edit strings."""
    faults = turn_faults(rows)
    open_ = [(0, "", 0, "")]
    while open_:
        cost, audit, i, roles = heapq.heappop(open_)
        body = roles[1:] if roles[:1] == "s" else roles
        if roles and roles[0] not in "su" or body != ("ua" * len(roles))[: len(body)]:
            continue
        if i == len(rows) and (not roles or body and body[-1] == "a"):
            return cost, audit
        if len(roles) < 2 * len(rows) + 2:
            for role in "ua":
                heapq.heappush(open_, (cost + 3, audit + "I", i, roles + role))
        if i == len(rows):
            continue
        heapq.heappush(open_, (cost + 4, audit + "D", i + 1, roles))
        if faults[i] in ("blank", "duplicate"):
            continue
        more = 3 if faults[i] == "truncated" else 0
        heapq.heappush(open_, (cost + more, audit + "K", i + 1, roles + (rows[i][0][:1] or "?")))
        for role in "ua":
            heapq.heappush(open_, (cost + more + 3, audit + "R", i + 1, roles + role))


@pytest.mark.parametrize("seed", range(60))
def test_edits_equal_a_plain_search(seed, monkeypatch):
    rng = random.Random(seed)
    roles = ["user", "assistant", "system", " ", "", "tool"]
    texts = ["Yes.", "No!", "Why", " ", "", "Well then?", "a.b"]
    rows = [(rng.choices(roles, [5, 5, 2, 1, 1, 1])[0], rng.choice(texts)) for _ in range(rng.randrange(7))]
    for section in (2, 32):
        monkeypatch.setattr(conversation_repair, "SECTION", section)
        assert cheapest_edits([r[:1] for r, _ in rows], turn_faults(rows)) == plain_edits(rows)


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "Hello?"), (2, 5, "user", "Hello?"), (2, 8, "assistant", "I was cut o"),
        (3, None, None, None), (None, 4, "assistant", "Who asked?"), (None, None, "user", "Me.\n"),
    ]
    turns = spark.createDataFrame([(*r, "clashes") for r in rows], SCHEMA)
    found = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    values = lambda i: tuple(found[i])[1:9]
    assert values(1) == (0, 0, 0, 0, 0, 0, "KKK", "system:Be kind.\nuser:Hello?\nassistant:Hello.")
    assert values(2) == (2, 0, 1, 1, 1, 7, "KDK", "user:Hello?\nassistant:I was cut o")
    assert values(3) == (0, 1, 0, 0, 0, 4, "D", "")
    assert values(None) == (0, 0, 0, 0, 0, 0, "KK", "user:Me.\n\nassistant:Who asked?")
    assert all(r["repaired_sha256"] == hashlib.sha256(r["repaired"].encode()).hexdigest() for r in found.values())
    assert repair_conversations(turns.limit(0)).count() == 0


def test_long_conversation(monkeypatch):
    rng = random.Random(3)
    rows = [(rng.choices(["user", "assistant"], [3, 2])[0], f"Turn {i}" + rng.choice([".", ".", ""])) for i in range(2_000)]
    initials, faults = [r[:1] for r, _ in rows], turn_faults(rows)
    cost, audit = cheapest_edits(initials, faults)
    # The edits add up to the cost, and shorter sections don't change them.
    kept = [i for i, e in enumerate(audit.replace("I", "")) if e in "KR"]
    extra = sum(3 for i in kept if faults[i] == "truncated")
    assert cost == 3 * audit.count("I") + 3 * audit.count("R") + 4 * audit.count("D") + extra
    monkeypatch.setattr(conversation_repair, "SECTION", 5)
    assert cheapest_edits(initials, faults) == (cost, audit)
