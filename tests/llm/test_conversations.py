"""Conversation repair against brute force. All turns here are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import product

import pytest

from cardwatch.llm.conversation_repair import FINE, MUST_GO, TRUNCATED, cheapest_edits, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, fault int"


def _every_repair(turns):
    """All repairs with up to two inserted turns at each place, as (cost, edits), by trying each."""
    def sound(roles):
        rest = roles[1:] if roles[:1] == "s" and len(roles) > 1 else roles
        return rest == "ua" * (len(rest) // 2)

    def options(role, fault):
        yield "D", 2, ""
        if fault != MUST_GO:
            extra = 5 * (fault == TRUNCATED)
            yield "K", extra, role
            yield "R", 1 + extra, "u"
            yield "R", 1 + extra, "a"

    inserts = [("", 0, ""), ("I", 5, "u"), ("I", 5, "a"), ("II", 10, "ua"), ("II", 10, "au")]
    steps = [inserts]
    for turn in turns:
        steps += [list(options(*turn)), inserts]
    for choice in product(*steps):
        if sound("".join(c[2] for c in choice)):
            yield sum(c[1] for c in choice), "".join(c[0] for c in choice)


def test_cheapest_edits_match_all_repairs():
    rng = random.Random(3)
    for _ in range(60):
        turns = [(rng.choice("suuaax"), rng.choice((FINE, FINE, MUST_GO, TRUNCATED))) for _ in range(rng.randrange(4))]
        want = min(_every_repair(turns))
        assert cheapest_edits(turns) == want, turns
        assert cheapest_edits(turns, stretch=1) == want, turns


def test_stretches_don_t_change_the_outcome():
    rng = random.Random(4)
    for n in (10, 40, 90):
        turns = [(rng.choice("suaux"), rng.choice((FINE, FINE, FINE, MUST_GO, TRUNCATED))) for _ in range(n)]
        assert len({cheapest_edits(turns, stretch) for stretch in (1, 7, 24, 200)}) == 1


def test_repaired_turns_alternate():
    turns = [("system", "s"), ("user", "a"), ("user", "b"), ("assistant", "c")]
    cost, edits = cheapest_edits([(role[0], FINE) for role, _ in turns])
    assert (cost, edits) == (2, "KDKK")
    assert list(repaired_turns(edits, iter(turns))) == [turns[0], turns[2], turns[3]]
    assert list(repaired_turns("KRII", iter([("user", "a"), ("user", "b")]))) == [("user", "a"), ("assistant", "b"), ("user", ""), ("assistant", "")]


def test_faults_and_digests(spark):
    rows = [
        (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, 5, "user", "cut of"), (1, 6, "assistant", " \t"),
        (2, None, None, None), (3, None, "user", "No number."), (3, 0, "assistant", "Fine. \n"), (None, 4, "tool", "x."), (None, 4, "user", "x."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns).collect()}

    def digest(text):
        return sha256(text.encode()).hexdigest()

    assert got[1] == (2, 1, 1, 1, 1, 6, "KKDDD", digest("user:Hello.\nassistant:Hi!"))
    assert got[2] == (0, 1, 0, 0, 0, 2, "D", digest(""))
    assert got[3] == (0, 0, 0, 0, 0, 0, "KK", digest("user:No number.\nassistant:Fine. \n"))
    assert got[None] == (0, 0, 0, 0, 1, 2, "RR", digest("user:x.\nassistant:x."))


def test_no_turns_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("role", ["user", "system"])
def test_one_very_long_conversation(spark, role):
    turns = spark.range(20_000).selectExpr("7L conv_id", "id turn", f"'{role}' role", "concat(id, '.') text")
    row = repair_conversations(turns).first()
    want = 10_000 if role == "user" else 19_999 + 2  # every other one gets a new role; one may stay a system turn
    assert row.cost <= want and len(row.audit) >= 20_000
