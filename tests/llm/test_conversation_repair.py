"""Conversation repair against a plain search that keeps whole edit strings.

All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random

from revora.llm.conversation_repair import Repair, repair_conversations, repair_report

COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def plain_repair(rows: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The least (cost, edits) over all ways to edit (role, fault) rows."""
    def inserted(states):
        for _ in range(2):
            for state, (cost, edits) in list(states.items()):
                new = "a" if state == "u" else "u"
                states[new] = min(states.get(new, (9**9, "")), (cost + 5, edits + "I"))
        return states

    states = inserted({"": (0, "")})
    for role, fault in rows:
        new: dict[str, tuple[int, str]] = {}

        def offer(state, cost, edits):
            new[state] = min(new.get(state, (9**9, "")), (cost, edits))

        for state, (cost, edits) in states.items():
            offer(state, cost + 2, edits + "D")
            if fault in ("blank", "duplicate"):
                continue
            more = 5 if fault == "truncated" else 0
            following = "a" if state == "u" else "u"
            if role[:1] == following:
                offer(following, cost + more, edits + "K")
            if state == "" and role[:1] == "s":
                offer("s", cost + more, edits + "K")
            offer(following, cost + more + 1, edits + "R")
        states = inserted(new)
    return min(states[s] for s in ("", "a") if s in states)


def repair(rows: list[tuple[str, str | None]]) -> tuple[list[tuple], int]:
    out: list[tuple] = []
    search = Repair(out)
    longest = 0
    for i, (role, fault) in enumerate(rows):
        search.add(role, fault, (i,))
        longest = max(longest, i + 1 - len({e[2] for e in out if e[2]}))
    search.finish()
    return out, longest


def test_equal_to_plain_search():
    rng = random.Random(11)
    for _ in range(3000):
        roles = rng.choice(["ua", "uuaas", "uas ", "a", "us"])
        rows = [({"u": "user", "a": "assistant", "s": "system"}.get(r := rng.choice(roles), r),
                 rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 14))]
        out, _ = repair(rows)
        cost, audit = plain_repair(rows)
        assert "".join(e[0][0] for e in out) == audit, rows
        assert [e[2][0] for e in out if e[0] != "Insert"] == list(range(len(rows)))
        kept = "".join(e[1][0] for e in out if e[0] != "Delete")
        assert kept.removeprefix("s") == "ua" * (len(kept) // 2) and kept != "s"
        assert cost == sum(COST[e[0][0]] + 5 * (e[0] in ("Keep", "Rerole") and rows[e[2][0]][1] == "truncated") for e in out)


def test_edits_leave_memory_early():
    rng = random.Random(2)
    rows = [(rng.choice(["user", "assistant"]), rng.choice([None, None, "truncated"])) for _ in range(5000)]
    out, longest = repair(rows)
    assert "".join(e[0][0] for e in out) == plain_repair(rows)[1]
    assert longest < 200


def test_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "Same."), (2, 0, "user", "Same."), (2, 3, "assistant", "Cut of"),
        (3, None, None, None), (3, None, "user", "Where?"),
        (None, 5, "assistant", "Lost."),
        (4, 1, "system", "Be kind."), (4, 2, "user", "?\n "), (4, 3, "user", "Well?"), (4, 4, "assistant", "x" * 200_000 + "."),
    ]
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING").selectExpr("*", "1 as edit", "2 as fault")
    others = turns.select("conv_id").unionAll(spark.range(9, 10).toDF("conv_id"))
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns, others).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi there.\nassistant:Hello!")),
        2: (2, 0, 1, 1, 1, 6, "DDD", digest("")),
        3: (0, 1, 0, 0, 1, 4, "DD", digest("")),
        None: (0, 0, 0, 0, 0, 2, "D", digest("")),
        4: (0, 0, 0, 0, 1, 2, "KDKK", digest(f"system:Be kind.\nuser:Well?\nassistant:{'x' * 200_000}.")),
        9: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    assert repair_conversations(turns.where("false")).count() == 0
    edits = [tuple(r) for r in repair_conversations(turns.where("conv_id = 4")).drop("text").collect()]
    assert edits[1] == (4, "Delete", "user", 2, "user", None)
