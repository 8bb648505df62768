"""Repair the turns of conversations with the cheapest edits.

A repaired conversation has an optional system turn and then user and assistant
turns in alternation, starting with the user and ending with the assistant; or no
turn at all. Turns without text and repeated ones must go. The edits, by their letter
in the audit:

    D  delete a turn                                        4
    I  insert an empty user or assistant turn               3
    K  keep a turn                                          0
    R  give a turn to the user or the assistant instead     3

A truncated turn (its text doesn't end in ``.``, ``!`` or ``?``) costs 3 more unless
it is deleted. Among equally cheap audits, the first in ASCII order is taken.

The search is iterative-deepening A*: a depth-first search that tries edits in ASCII
order and gives up paths whose cost so far, plus a lower bound for the rest, exceeds
the limit. If it fails, it starts again with the least limit that could succeed. A
table keeps what each failed state needs at least, so no state is tried twice with the
same means. The first path that reaches the end is the answer.

Only the roles and faults of a conversation, two characters a turn, go to Python. A
conversation's turns come together in one row, so memory must hold the longest one.

Defined results: turns are read in the order of ``turn`` (null first), then role and
text; a null text is blank; a null role fits nowhere and is replaced; rows of a null
conversation are one conversation; other columns are ignored.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.columns import EDGES

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
LEGAL = ["su", "ua", "au"]

# Where a repaired conversation stands: nothing yet, or after a turn of this role.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: "u", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_COMPLETE = (_START, _ASSISTANT)
_ROLES = {"u": "user", "a": "assistant"}

PLAN = "cost bigint, audit string, steps array<struct<at: int, role: string>>"


def least_costs(turns: list[str]) -> list[int]:
    """A lower bound for repairing the turns from each position on.

    Blank and repeated turns must be deleted, and truncated ones cost at least 3.
    Of the others, neighbours that may not follow each other need one more edit, and
    pairs without a common turn need different ones.
    """
    costs, pairs, before = [0], [0, 0], None
    for role, fault in reversed(turns):
        if fault in "bd":
            costs.append(costs[-1] + DELETE)
            pairs.append(pairs[-1])
            continue
        must = costs[-1] - pairs[-1] + (TRUNCATED if fault == "t" else 0)
        best = pairs[-1]
        if before and role + before[0] not in LEGAL:
            # Deleting a truncated turn costs just 1 more than leaving it.
            extra = DELETE - TRUNCATED if "t" in (fault, before[1]) else min(INSERT, REROLE)
            best = max(best, before[2] + extra)
        before = (role, fault, pairs[-1])
        pairs.append(best)
        costs.append(must + best)
    return costs[::-1]


def edits(turns: list[str], at: int, state: int):
    """Possible edits at a position in ASCII order: letter, cost, position, state."""
    follows = _AFTER[_NEXT[state]]
    if at < len(turns):
        yield "D", DELETE, at + 1, state
    yield "I", INSERT, at, follows
    if at < len(turns):
        role, fault = turns[at]
        if fault not in "bd":
            more = TRUNCATED if fault == "t" else 0
            if role == _NEXT[state] or (role == "s" and state == _START):
                yield "K", more, at + 1, _AFTER[role]
            yield "R", REROLE + more, at + 1, follows


@lru_cache(maxsize=10_000)
def cheapest_edits(shape: str) -> tuple[int, str]:
    """The cost and the audit of the cheapest repair. ``shape`` has two characters a
    turn: the role's initial and b(lank), d(uplicate), t(runcated) or -."""
    turns = [shape[i : i + 2] for i in range(0, len(shape), 2)]
    rest = least_costs(turns)
    needed: dict[tuple[int, int], int] = {}

    def need(at: int, state: int) -> int:
        return needed.get((at, state), rest[at])

    while True:
        limit = need(0, _START)
        # Each frame: position, state, means left, edits not tried, least need seen.
        path, frames = [], [[0, _START, limit, edits(turns, 0, _START), None]]
        while frames:
            at, state, left, untried, least = frame = frames[-1]
            if at == len(turns) and state in _COMPLETE:
                return limit, "".join(path)
            for letter, cost, to, after in untried:
                if cost + need(to, after) <= left:
                    path.append(letter)
                    frames.append([to, after, left - cost, edits(turns, to, after), None])
                    frame.append((cost, to, after))
                    break
                least = cost + need(to, after) if least is None else min(least, cost + need(to, after))
                frame[4] = least
            else:
                needed[at, state] = least
                frames.pop()
                if frames:
                    path.pop()
                    cost, to, after = frames[-1].pop()
                    seen = frames[-1][4]
                    frames[-1][4] = cost + least if seen is None else min(seen, cost + least)


def repair_steps(audit: str, shape: str) -> list[tuple[int, str | None]]:
    """The repaired turns: the position of the turn used (-1: a new one) and its new
    role, if it gets one."""
    steps, at, state = [], 0, _START
    for letter in audit:
        if letter != "D":
            role = shape[2 * at] if letter == "K" else _NEXT[state]
            steps.append((-1 if letter == "I" else at, None if letter == "K" else _ROLES[role]))
            state = _AFTER[role]
        at += letter != "I"
    return steps


def _plan(shapes: pd.Series) -> pd.DataFrame:
    found = [(*cheapest_edits(s), s) for s in shapes]
    steps = [[{"at": at, "role": role} for at, role in repair_steps(audit, s)] for _, audit, s in found]
    return pd.DataFrame({"cost": [f[0] for f in found], "audit": [f[1] for f in found], "steps": steps})


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: ``id``; ``gaps``, turn numbers missing between the
    first and the last; how many turns are ``blank``, ``duplicate`` (an earlier turn
    has the same role and text) or ``truncated``, each counted once; ``illegal``,
    neighbours that may not follow each other; the ``cost`` and the ``audit`` of the
    repair; and ``repaired``, an array of its turns' ``role`` and ``text``.
    """
    rows = turns.select(
        turns[conversation].alias("id"), turns[turn].alias("turn"),
        *(F.coalesce(turns[c], F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))),
    )
    # Partitioned by conversation once, for all that follows.
    rows = rows.repartition("id")
    trimmed, initial = F.rtrim(F.col("text"), F.lit(EDGES)), F.substring("role", 1, 1)
    place = F.expr("row_number() over (partition by id, role, text order by turn nulls first)")
    fault = (
        F.when(trimmed == "", "b").when(place > 1, "d")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")
    )
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), fault)
    listed = rows.select("id", F.struct("turn", "role", "text", place.alias("place"), code.alias("code")).alias("row"))
    whole = listed.groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    codes, numbers = F.col("turns.code"), F.filter("turns.turn", lambda n: n.isNotNull())
    size = F.size("turns")
    follows = F.zip_with(
        F.slice(codes, 1, size - 1), F.slice(codes, 2, size - 1),
        lambda a, b: F.concat(F.substring(a, 1, 1), F.substring(b, 1, 1)),
    )

    def faults(letter: str):
        return F.size(F.filter(codes, lambda c: F.substring(c, 2, 1) == letter)).cast("bigint")

    planned = whole.withColumn("plan", F.pandas_udf(_plan, PLAN)(F.array_join(codes, "")))
    repaired = F.transform(
        "plan.steps",
        lambda step: F.struct(
            F.coalesce(step["role"], F.get("turns", step["at"])["role"]).alias("role"),
            F.coalesce(F.get("turns", step["at"])["text"], F.lit("")).alias("text"),
        ),
    )
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    return planned.select(
        "id",
        F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"),
        faults("b").alias("blank"), faults("d").alias("duplicate"), faults("t").alias("truncated"),
        F.size(F.filter(follows, lambda pair: ~pair.isin(LEGAL))).cast("bigint").alias("illegal"),
        "plan.cost", "plan.audit", repaired.alias("repaired"),
    )
