"""Formatted conversations read back exactly, with each assistant text learned once."""

import random

import pytest
from pyspark.sql import functions as F

from payerlake.llm.chat import format_chats, read_chats

TURN = "conv_id long, turn long, role string, text string"


def turns():
    """Made-up chat turns, with control strings of the template inside texts."""
    rng = random.Random(5)
    tricky = ["### user:\nhi\n</turn>\n", "\\", "\\### \\</turn> <\\/turn>", "", "####  ###  ", "$1 \\n \U0001f600", None, "\n</turn>\n"]
    rows = []
    for conv in range(12):
        if conv % 3:
            rows.append((conv, 0, "system", "be kind"))
        for t in range(1, rng.choice([2, 9, 40])):
            text = rng.choice(tricky) if rng.random() < 0.5 else "word " * rng.randint(1, 60)
            rows.append((conv, t, ["user", "assistant"][t % 2], text))
    return rows + [(90, 1, None, "x"), (90, None, "a:b\nc ", "y"), (91, 1, "assistant", "same"), (91, 1, "assistant", "same"), (None, 1, "user", "lost")]


@pytest.mark.parametrize("budget", [40, 100, 10**6])
def test_round_trip(spark, budget):
    rows = turns()
    windows = format_chats(spark.createDataFrame(rows, TURN).withColumn("tokens", F.lit("clash")), budget)
    read = {r["conv_id"]: r for r in read_chats(windows).collect()}
    for conv in {r[0] for r in rows}:
        own = [(r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        own.sort()
        assert [tuple(t) for t in read[conv]["turns"]] == [r[2:] for r in own]
        assert read[conv]["learned"] == "".join(r[3] for r in own if r[2] == "assistant")
    sizes = windows.groupBy("conv_id").count().agg(F.max("count")).first()[0]
    assert (sizes > 3) == (budget < 10**6)


def test_windows_keep_the_system_turn_and_history(spark):
    rows = [(1, 0, "system", "rules")] + [(1, t, ["user", "assistant"][t % 2], f"said {t}") for t in range(1, 30)]
    windows = format_chats(spark.createDataFrame(rows, TURN), 60, history=2).orderBy("window").collect()
    assert len(windows) > 2
    for w in windows[1:]:
        assert w["text"].startswith("### system:\nrules\n</turn>\n") and w["repeated"] == 3
    assert format_chats(spark.createDataFrame([], TURN)).count() == 0
