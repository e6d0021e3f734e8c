"""Conversation repairs against a plain search over all edits."""

from __future__ import annotations

import hashlib
import itertools
import random

import pyarrow as pa
import pytest

from payerlake.llm import turn_repair
from payerlake.llm.queries import repaired_conversations

SPACE = " \t\n\x0b\x0c\r"


def brute_force(rows: list[tuple]) -> tuple:
    """All counts, the audit and the repaired text of one conversation's ``(turn, role, text)``."""
    rows = sorted(((t is not None, t or 0), r if r is not None else " ", x if x is not None else " ") for t, r, x in rows)
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.rstrip(SPACE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    # Best (cost, audit, lines) by the initial written last; up to three insertions in a row are tried.
    best = {"": (0, "", ())}

    def grow(ways: dict, state: str, cost: int, audit: str, lines: tuple) -> None:
        ways[state] = min(ways.get(state, (cost, audit, lines)), (cost, audit, lines))

    def inserted(ways: dict) -> dict:
        for _ in range(3):
            for state, (cost, audit, lines) in list(ways.items()):
                for role in ("user", "assistant"):
                    if state + role[0] in ("u", "su", "ua", "au"):
                        grow(ways, role[0], cost + 3, audit + "I", (*lines, f"{role}:"))
        return ways

    for (_, role, text), fault in zip(rows, faults):
        ways: dict = {}
        for state, (cost, audit, lines) in inserted(best).items():
            grow(ways, state, cost + 4, audit + "D", lines)
            if fault in ("blank", "duplicate"):
                continue
            extra = 3 if fault else 0
            for letter, new, step in (("K", role, 0), ("R", "user", 3), ("R", "assistant", 3)):
                if state + new[:1] in ("s", "u", "su", "ua", "au"):
                    grow(ways, new[0], cost + step + extra, audit + letter, (*lines, f"{new}:{text}"))
        best = ways
    cost, audit, lines = min(way for state, way in inserted(best).items() if state in ("", "a"))
    turns = {t for (known, t), _, _ in rows if known}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up(seed: int) -> list[tuple]:
    """Conversations made up for the test, with every kind of fault."""
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "cut", " \t", "", None, "Why?\n", "é…", "ok."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    return [
        (conv, rng.choice([None, *range(12)]) if rng.random() < 0.2 else turn, rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{turn}.")
        for conv in range(60) for turn in range(rng.randrange(1, 14))
    ]


@pytest.mark.parametrize("stretch", [512, 3])
def test_repairs_equal_a_search_over_all_edits(spark, stretch):
    rows = made_up(stretch)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS digest", "2 AS at")
    got = {r[0]: tuple(r[1:]) for r in repaired_conversations(turns, stretch).collect()}
    assert got == {c: brute_force([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_stretches_of_a_conversation_choose_as_one_search_does():
    rng = random.Random(5)
    for _ in range(300):
        rows = [{"role": rng.choice(["system", "user", "assistant", " "]), "text": "x", "fault": rng.choice([0, 0, 0, 1, 2])} for _ in range(rng.randrange(2, 12))]
        whole = turn_repair._stretch(1, 0, rows, True, True)["options"][0]
        cuts = sorted({0, len(rows), *rng.choices(range(1, len(rows)), k=2)})
        parts = [turn_repair._stretch(1, a, rows[a:b], False, False) for a, b in itertools.pairwise(cuts)]
        ways = turn_repair.choose_ways(pa.Table.from_pylist(parts)).to_pylist()
        assert sum(w["way"]["cost"] for w in ways) == whole["cost"]
        assert "".join(w["way"]["audit"] for w in ways) == whole["audit"]


def test_no_rows_give_no_rows(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repaired_conversations(turns).count() == 0
