"""Conversation repair against a plain search. All turns are made up for the test."""

import heapq
import random

from rosterkit.llm.conversations import cheapest_edits, repair_conversations

SCHEMA = "conv_id bigint, turn int, role string, text string, audit string"


def cheapest_first(shape):
    """Uniform-cost search in the order of (cost, audit)."""
    follows, after = {"": "u", "s": "u", "u": "a", "a": "u"}, [(0, "", 0, "")]
    seen = set()
    while True:
        cost, audit, at, last = heapq.heappop(after)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if 2 * at == len(shape) and last in ("", "a"):
            return cost, audit
        heapq.heappush(after, (cost + 3, audit + "I", at, follows[last]))
        if 2 * at < len(shape):
            role, fault = shape[2 * at : 2 * at + 2]
            heapq.heappush(after, (cost + 4, audit + "D", at + 1, last))
            if fault in "-t":
                more = 3 * (fault == "t")
                heapq.heappush(after, (cost + 3 + more, audit + "R", at + 1, follows[last]))
                if role == follows[last] or (role, last) == ("s", ""):
                    heapq.heappush(after, (cost + more, audit + "K", at + 1, role))


def test_repairs_are_the_cheapest_and_first_in_order():
    rng = random.Random(1)
    for _ in range(2000):
        shape = "".join(rng.choice("suaua?") + rng.choice("-----btd") for _ in range(rng.randrange(9)))
        assert cheapest_edits(shape) == cheapest_first(shape)


def test_long_conversations_are_repaired():
    shape = "".join("ua"[i % 2] + ("-" if i % 7 else "t") for i in range(3000)) + "u-"
    cost, audit = cheapest_edits(shape)
    assert cost == 3 * 429 + 3 and audit == "K" * 3001 + "I"


def test_turns_faults_and_repaired_texts(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Yes!\n"),
        (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 4, "assistant", "cut of"), (2, 5, None, "Who."), (2, None, "user", " \t"),
        (3, 7, "assistant", None), (None, 1, "user", "Hi?"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = {r.id: tuple(r)[1:-1] + ([tuple(t) for t in r.repaired],) for r in repair_conversations(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Yes!\n")]),
        # The blank turn without a number comes first.
        2: (3, 1, 1, 1, 3, 15, "DKDDR", [("user", "Hi?"), ("assistant", "Who.")]),
        3: (0, 1, 0, 0, 0, 4, "D", []),
        None: (0, 0, 0, 0, 0, 3, "KI", [("user", "Hi?"), ("assistant", "")]),
    }
    assert repair_conversations(turns.limit(0)).count() == 0
