"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from chorus.llm.conversations import cheapest_edits, edited, faults, repair_conversations

LEGAL = re.compile(r"(s?(ua)+)?")


def every_repair(turns, found, inserts):
    """(cost, audit, turns) of every repair with up to so many inserted turns."""
    if inserts:
        for role in ("user", "assistant"):
            for cost, audit, rest in every_repair(turns, found, inserts - 1):
                yield cost + 5, "I" + audit, [(role, ""), *rest]
    if not turns:
        yield 0, "", []
        return
    (role, text), fault = turns[0], found[0]
    choices = [(2, "D", [])]
    if fault in ("", "truncated"):
        extra = 5 if fault else 0
        choices += [(extra, "K", [(role, text)]), *((extra + 1, "R", [(r, text)]) for r in ("user", "assistant"))]
    for cost, letter, new in choices:
        for more, audit, rest in every_repair(turns[1:], found[1:], inserts):
            yield cost + more, letter + audit, new + rest


@pytest.mark.parametrize("seed", range(60))
def test_cheapest_repair_with_the_least_audit(seed):
    pick = random.Random(seed)
    roles, texts = ["user", "assistant", "system", "", "tool"], ["Yes.", "No!", "so", " ", "Why?"]
    weights = [5, 5, 2, 1, 1]
    turns = [(pick.choices(roles, weights)[0], pick.choice(texts)) for _ in range(pick.randrange(6))]
    rows = [{"role": r, "text": t} for r, t in turns]
    found = faults(rows)
    legal = [r for r in every_repair(turns, found, 1) if all(role for role, _ in r[2]) and LEGAL.fullmatch("".join(role[0] for role, _ in r[2]))]
    want = min(legal)
    cost, audit = cheapest_edits([r[:1] for r, _ in turns], found)
    assert (cost, audit) == want[:2]
    assert [(t["role"], t["text"]) for t in edited(rows, audit)] == want[2]


def test_counts_and_order_of_turns(spark):
    rows = [
        (1, 3, "assistant", "Done."), (1, None, "system", "Be kind."), (1, 1, "user", "Help me?"), (1, 3, "assistant", "Done."),
        (1, 6, "user", "and then"), (2, None, None, None), (2, None, "user", "Hi!"), (None, 1, "user", "Alone."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns).collect()}
    assert got[1][:7] == (3, 0, 1, 1, 1, 4, "KKKDD")
    assert [tuple(t) for t in got[1][7]] == [("system", "Be kind."), ("user", "Help me?"), ("assistant", "Done.")]
    assert got[2] == (0, 1, 0, 0, 1, 4, "DD", []) and got[None] == (0, 0, 0, 0, 0, 2, "D", [])
    assert repair_conversations(turns.limit(0)).count() == 0


def test_long_conversations(spark):
    turns = spark.range(20_001).selectExpr(
        "7 as conv_id", "int(id) as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text"
    )
    row = repair_conversations(turns).first()
    assert row.cost == 2 and row.audit == "K" * 20_000 + "D" and len(row.repaired) == 20_000
