"""Conversation repair against a plain version; all turns are made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from salesvec.llm import conversations
from salesvec.llm.conversations import (
    AFTER,
    ASSISTANT,
    EMPTY,
    INSERT,
    cheapest_repair,
    conversation_digests,
    repair_conversations,
    turn_edges,
    written_turns,
)

SCHEMA = "conv_id long, turn long, role string, text string, part int, digest string"


def plain_repair(codes: str) -> tuple[int, str]:
    """All states after each turn, with up to three insertions between turns."""

    def inserted(best):
        for _ in range(3):
            for state, (cost, audit) in list(best.items()):
                then, label = AFTER[state][1], (cost + INSERT, audit + "I")
                best[then] = min(best.get(then, label), label)
        return best

    best = inserted({EMPTY: (0, "")})
    for code in codes:
        after = {}
        for state, (cost, audit) in best.items():
            for before, then, more, edit in turn_edges(code):
                if before == state:
                    label = (cost + more, audit + edit)
                    after[then] = min(after.get(then, label), label)
        best = inserted(after)
    return min(best[state] for state in (EMPTY, ASSISTANT) if state in best)


@pytest.mark.parametrize("layers", [64, 4])
def test_cheapest_repair_equals_plain_search(monkeypatch, layers):
    monkeypatch.setattr(conversations, "LAYERS", layers)
    cheapest_repair.cache_clear()
    rng = random.Random(layers)
    for _ in range(400):
        codes = "".join(rng.choices("suaoSUAOxuaua", k=rng.randrange(30)))
        assert cheapest_repair(codes) == plain_repair(codes), codes
    cheapest_repair.cache_clear()


def test_written_turns_follow_the_audit():
    assert written_turns(["sux", "u"], "KKDIK") == [[(0, None), (1, None)], [(None, "a"), (0, None)]]
    assert written_turns(["u"], "KI") == [[(0, None), (None, "a")]]
    assert written_turns(["aa"], "RK") == [[(0, "u"), (1, None)]]


def digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello?"),
        (1, 2, "assistant", "Hi!"),
        # No answer; a repeated turn; a gap of one.
        (2, 0, "user", "One."),
        (2, 0, "user", "One."),
        (2, 2, "user", "Two."),
        # Turns without number come first; a blank and a cut one.
        (3, 5, "assistant", "Done."),
        (3, None, "user", "Start."),
        (3, 6, "user", " \t\n"),
        (3, 7, "assistant", "cut shor"),
        (4, None, None, None),
        (None, 1, "user", "Who?"),
        (None, 2, "assistant", "Me."),
    ]
    found, written = repair_conversations(spark.createDataFrame([(*r, 1, "d") for r in rows], SCHEMA))
    got = {r["conv_id"]: tuple(r)[1:] for r in found.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 0, 1, 0, 2, 7, "KDR"),
        3: (0, 1, 0, 1, 0, 8, "KKDD"),
        4: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(written).collect()}
    assert digests == {
        1: digest("system:Be kind.", "user:Hello?", "assistant:Hi!"),
        2: digest("user:One.", "assistant:Two."),
        3: digest("user:Start.", "assistant:Done."),
        None: digest("user:Who?", "assistant:Me."),
    }


def test_long_conversation_in_parts(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PART_BITS", 3)
    rng = random.Random(7)
    rows = [(9, n, rng.choice(["user", "assistant", "tool"]), f"Turn {n % 150}" + rng.choice(["", "."]), 0, "") for n in range(400)]
    found, written = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    codes, seen = "", set()
    for _, _, role, text, *_ in rows:
        code = {"user": "u", "assistant": "a"}.get(role, "o")
        codes += "x" if (role, text) in seen else code if text.endswith(".") else code.upper()
        seen.add((role, text))
    cost, audit = plain_repair(codes)
    row = found.first()
    assert (row["cost"], row["audit"]) == (cost, audit)
    roles = [r["role"] for r in written.orderBy("part", "number").collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2) and len(roles) == len(audit) - audit.count("D")


def test_no_conversations(spark):
    found, written = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert found.count() == written.count() == conversation_digests(written).where(F.lit(True)).count() == 0
