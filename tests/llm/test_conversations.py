"""Conversation repair against a search over every state of the grammar, row by row."""

import hashlib
import random

from carestar.llm import conversations
from carestar.llm.conversations import BLANK, DUPLICATE, TRUNCATED, cheapest_repair

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def repair_by_states(turns):
    """Least (cost, letters) of any way through the grammar, extended turn by turn."""
    def with_insertions(best):
        for _ in range(4):
            for state, (cost, letters) in list(best.items()):
                for initial in NEXT[state].keys() - {"s"}:
                    best[initial] = min(best.get(initial, (9e9, "")), (cost + 2, letters + "I"))
        return best

    best = with_insertions({"": (0, "")})
    for initial, fault in turns:
        new = {}
        for state, (cost, letters) in best.items():
            ways = [(state, cost + 3, "D")]
            if fault < DUPLICATE:
                ways += [(to, cost + (fault == TRUNCATED) + 2 * (to != initial), "K" if to == initial else "R")
                         for to in NEXT[state] if to == initial or to != "s"]
            for to, total, letter in ways:
                new[to] = min(new.get(to, (9e9, "")), (total, letters + letter))
        best = with_insertions(new)
    return min(best[state] for state in ("", "a") if state in best)


def test_cheapest_repair_of_random_conversations(monkeypatch):
    rnd = random.Random(1)
    for stretch in (3, 48):
        monkeypatch.setattr(conversations, "STRETCH", stretch)
        for _ in range(400):
            turns = [(rnd.choice("uuaas-"), rnd.choice([0, 0, 0, 0, TRUNCATED, DUPLICATE, BLANK])) for _ in range(rnd.randint(0, 14))]
            cost, letters, roles = cheapest_repair(turns)
            assert (cost, letters) == repair_by_states(turns)
            assert roles in ("", "ua" * (len(roles) // 2), "s" + "ua" * (len(roles) // 2)) and roles != "s"


def test_long_conversation_is_repaired_in_stretches():
    rnd = random.Random(2)
    turns = [("ua"[k % 2] if rnd.random() > 0.1 else "u", rnd.choice([0] * 12 + [TRUNCATED, BLANK])) for k in range(3000)]
    assert cheapest_repair(turns)[:2] == repair_by_states(turns)


def test_report_of_odd_conversations(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Bye"),
            (2, None, None, "What?"), (2, 3, "assistant", None), (None, 0, "system", "Be kind."), (None, 1, "user", " ")]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, place string")
    found = {r.conv_id: r for r in conversations.repair_report(turns).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert tuple(found[1])[1:] == (2, 0, 1, 1, 1, 3 + 3, "KKDD", digest("user:Hi there.", "assistant:Hello!"))
    assert tuple(found[2])[1:] == (0, 1, 0, 0, 1, 3 + 3, "DD", digest(""))
    assert tuple(found[None])[1:] == (0, 1, 0, 0, 0, 3 + 3, "DD", digest(""))
    assert conversations.repair_report(turns.limit(0)).count() == 0
