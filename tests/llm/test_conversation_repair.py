from __future__ import annotations

import random

import pytest

from churnkit.llm.conversation_repair import cheapest_edits, mark_turns, plan_repairs, repair_turns

TURNS = "conv_id long, turn long, role string, text string, position string, edit int"


def cheapest(turns: str) -> tuple[int, str]:
    """The cheapest repair by trying all edits from the end backwards, with whole costs and strings."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {state: (0, "") if state in ("", "a") else (10 ** 9, "") for state in after}
    for turn in [None, *reversed(turns)]:
        own = {}
        for state in after:
            talk, extra = after[state][-1], 5 if turn and turn.isupper() else 0
            ways = [best[state]] if turn is None else [(2 + best[state][0], "D" + best[state][1])]
            if turn and turn != "!":
                if turn.lower() in after[state]:
                    ways.append((extra + best[turn.lower()][0], "K" + best[turn.lower()][1]))
                ways.append((1 + extra + best[talk][0], "R" + best[talk][1]))
            own[state] = min(ways)
        for _ in range(3):
            own = {s: min(own[s], (5 + own[after[s][-1]][0], "I" + own[after[s][-1]][1])) for s in after}
        best = own
    return best[""]


@pytest.mark.parametrize("length", [0, 1, 2, 3, 5, 8, 15, 16, 17, 70, 400])
def test_repairs_are_the_cheapest_and_first_in_order(length):
    pick = random.Random(length)
    for sound in (0.0, 0.5, 0.9):
        for _ in range(60 if length < 100 else 5):
            turns = "".join("ua"[i % 2] if pick.random() < sound else pick.choice("suaxSUAX!") for i in range(length))
            assert cheapest_edits(turns) == cheapest(turns), turns


def test_a_conversation_of_many_turns_takes_time_in_proportion():
    pick = random.Random(1)
    turns = "".join(pick.choice("uauauaUA!s") for _ in range(20_000))
    cost, edits = cheapest_edits(turns)
    assert len(edits.replace("I", "")) == len(turns) and 0 < cost <= 2 * len(turns)


def test_odd_conversations(spark):
    # The turns are made up for this test.
    rows = [(1, 2, "assistant", "Hello."), (1, 1, "user", "Hi!"), (1, None, "system", "Be kind. "), (1, 2, "assistant", "Hello."),
            (2, 1, "user", "Where"), (2, 2, "user", "Where is it?"), (2, 3, None, "There."), (3, 1, "tool", None), (3, 1, None, " \n"),
            (None, 1, "user", "Yes?"), (None, 2, "user", "No."), (4, 1, "user", "One?\n"), (4, 2, "assistant", "Two.")]
    marked = mark_turns(spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS))
    faults = {(r.conv_id, r.position): r.fault for r in marked.collect()}
    assert faults[1, 4] == "duplicate" and faults[2, 1] == "truncated" and faults[3, 1] == faults[3, 2] == "blank"
    plans = plan_repairs(marked)
    got = repair_turns(marked, plans).where("edit <> 'D'").orderBy("conv_id", "step").collect()
    by_id: dict = {}
    for r in got:
        by_id.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    assert by_id == {1: [("K", "system", "Be kind. "), ("K", "user", "Hi!"), ("K", "assistant", "Hello.")],
                     2: [("K", "user", "Where is it?"), ("R", "assistant", "There.")],
                     4: [("K", "user", "One?\n"), ("K", "assistant", "Two.")],
                     None: [("K", "user", "Yes?"), ("R", "assistant", "No.")]}
    assert {r.conv_id: r.cost for r in plans.collect()} == {1: 2, 2: 3, 3: 4, 4: 0, None: 1}


def test_no_conversations(spark):
    marked = mark_turns(spark.createDataFrame([], TURNS))
    assert marked.count() == plan_repairs(marked).count() == repair_turns(marked, plan_repairs(marked)).count() == 0
