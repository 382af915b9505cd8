"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn.  Each turn can be kept, given the role user or assistant, or deleted, and
turns without text can be inserted.  The edits of a conversation are searched by
iterative-deepening A*: a depth-first search tries them in the order Delete, Insert, Keep,
Rerole under a growing bound on the cost, and remembers for every place and state the
largest budget that failed there.  The first path that ends in a sound conversation is the
cheapest one, and of equally cheap ones the first in ASCII order.

Long conversations are searched in segments, from every state a segment can start in to
every state it can end in, and the best paths are joined from left to right.  The work
therefore grows with the number of turns, however long one conversation is.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_TURNS = 16
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NOTHING, SYSTEM, USER, ASSISTANT = "-sua"
NEXT = {NOTHING: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
SOUND_ENDS = NOTHING + ASSISTANT
MUST_GO = "!"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_EDITS = "struct<cost: long, edits: array<struct<position: int, edit: string, role: string>>>"


@lru_cache(maxsize=1 << 16)
def search(turns: str, start: str, ends: str, closing: bool) -> tuple[int, str, str] | None:
    """Cost, edits and last state of the best path over ``turns`` from state ``start`` to one of ``ends``.

    A turn is the initial of its role (``x`` for an unknown one), in upper case if its text is
    truncated, or ``MUST_GO``.  Turns may be inserted behind the last one only if ``closing``.
    """
    if ends == NOTHING != start or ends == SYSTEM != start and (start != NOTHING or "s" not in turns.lower()):
        return None
    least = [0, *accumulate(DELETE if t == MUST_GO or t.isupper() else REROLE if t == "x" else 0 for t in reversed(turns))][::-1]
    failed: dict[tuple[int, str], int] = {}

    def walk(at: int, state: str, budget: int) -> tuple[str, str] | None:
        if at == len(turns) and state in ends:
            return "", state
        if budget < least[at] or failed.get((at, state), -1) >= budget:
            return None
        for edit, cost, after, role in moves(at, state):
            if cost <= budget and (rest := walk(after, role, budget - cost)):
                return edit + rest[0], rest[1]
        failed[at, state] = budget
        return None

    def moves(at: int, state: str):
        turn = turns[at] if at < len(turns) else None
        talk = NEXT[state][-1]
        if turn:
            yield "D", DELETE, at + 1, state
        if turn or closing:
            yield "I", INSERT, at, talk
        if turn and turn != MUST_GO:
            extra = TRUNCATED if turn.isupper() else 0
            if turn.lower() in NEXT[state]:
                yield "K", extra, at + 1, turn.lower()
            yield "R", REROLE + extra, at + 1, talk

    for bound in count(least[0]):
        if found := walk(0, start, bound):
            return bound, *found


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a whole conversation, coded as for ``search``."""
    segments = [turns[i:i + SEGMENT_TURNS] for i in range(0, len(turns), SEGMENT_TURNS)] or [""]
    best = {NOTHING: (0, 0)}  # for each state: the cost of the best path to it, and the path's rank in ASCII order
    steps = []
    for segment in segments:
        closing = len(steps) == len(segments) - 1
        reached: dict[str, tuple] = {}
        for start, (cost, rank) in best.items():
            for ends in [SOUND_ENDS] if closing else [NOTHING, SYSTEM, USER, ASSISTANT]:
                if found := search(segment, start, ends, closing):
                    path = (cost + found[0], rank, found[1], start)
                    reached[found[2]] = min(path, reached.get(found[2], path))
        order = sorted(reached, key=lambda state: reached[state][1:3])
        best = {state: (reached[state][0], order.index(state)) for state in order}
        steps.append({state: path[2:] for state, path in reached.items()})
    state = min(best, key=best.get)
    cost, edits = best[state][0], []
    for step in reversed(steps):
        path, state = step[state]
        edits.append(path)
    return cost, "".join(reversed(edits))


def _edit_rows(turns: str, edits: str) -> list[dict]:
    """The edits one by one: the turn each is about (null for inserted ones) and the role it gives, if any."""
    out, position, state = [], 0, NOTHING
    for edit in edits:
        position += edit != "I"
        role = None
        if edit in "IR":
            state = NEXT[state][-1]
            role = "user" if state == USER else "assistant"
        elif edit == "K":
            state = turns[position - 1].lower()
        out.append({"position": None if edit == "I" else position, "edit": edit, "role": role})
    return out


def _plan(turns: pa.Array) -> pa.Array:
    found = [(t, *cheapest_edits(t)) for t in turns.to_pylist()]
    kind = pa.list_(pa.struct([("position", pa.int32()), ("edit", pa.string()), ("role", pa.string())]))
    return pa.array([{"cost": cost, "edits": _edit_rows(t, edits)} for t, cost, edits in found],
                    pa.struct([("cost", pa.int64()), ("edits", kind)]))


def _initial(role: Column) -> Column:
    return F.coalesce(F.substring(role, 1, 1), F.lit(""))


def mark_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of every conversation and name the first fault of each.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  The result has these,
    ``position`` (from 1, by turn with nulls first, then by role and text), ``fault`` and
    ``illegal``: whether the role cannot follow the one before.  A turn is ``blank`` if its text is
    null or only ASCII white space, a ``duplicate`` if an earlier one has the same role and text, and
    ``truncated`` if it does not end in a full stop, exclamation or question mark.  Rows without a
    conv_id are one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    pair = F.concat(_initial(F.lag("role").over(order)), _initial(F.col("role")))
    numbered = turns.select("conv_id", "turn", "role", "text", F.row_number().over(order).alias("position"), pair.alias("pair"))
    fault = (F.when(~F.coalesce(F.col("text"), F.lit("")).rlike(WORD_CHARACTER), "blank")
             .when(F.row_number().over(seen) > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return numbered.select("conv_id", "position", "turn", "role", "text", fault.alias("fault"),
                           ((F.col("position") > 1) & ~F.col("pair").isin("su", "ua", "au")).alias("illegal"))


def plan_repairs(marked: DataFrame) -> DataFrame:
    """(conv_id, cost, edits) for every conversation of ``mark_turns``.

    Blank and duplicate turns must go; a truncated one that stays costs ``TRUNCATED``.  Only one
    character per turn is gathered for a conversation.
    """
    initial = F.when(_initial(F.col("role")).isin(SYSTEM, USER, ASSISTANT), _initial(F.col("role"))).otherwise("x")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
            .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))
    turns = F.array_sort(F.collect_list(F.struct("position", code.alias("code"))))
    coded = marked.groupBy("conv_id").agg(F.array_join(F.transform(turns, lambda t: t["code"]), "").alias("turns"))
    return coded.select("conv_id", F.arrow_udf(_plan, _EDITS)("turns").alias("plan")).select("conv_id", "plan.*")


def repair_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """Every edit of ``plan_repairs`` with its turn as it is afterwards; deleted turns have the edit ``D``.

    Returns conv_id, step (from 0, in the order of the conversation), edit, turn, role and text.
    """
    steps = plans.select(F.col("conv_id").alias("id"), F.posexplode("edits").alias("step", "made"))
    same = F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("made.position") == F.col("position"))
    text = F.when(F.col("made.edit") == "I", "").otherwise(F.col("text"))
    return (steps.join(marked, same, "left")
            .select(F.col("id").alias("conv_id"), "step", "made.edit", "turn", F.coalesce("made.role", "role").alias("role"),
                    text.alias("text")))
