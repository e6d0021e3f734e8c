"""Chat formatting: conversations as training windows of bounded length.

Prefix sums of turn tokens choose spans of whole turns. Each window repeats
the system turn and some turns of history; only assistant texts that no
earlier window had count towards the loss.

A turn is written as ``### role:``, its text and ``</turn>``, each with a line
end. Roles are percent-encoded and texts escaped, so no text can forge a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, TAIL = "### ", "</turn>\n"
# Words and single marks, close to what subword vocabularies give for plain prose.
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
TURN_TOKENS = 8  # of the marks around a text


def escape(text: Column) -> Column:
    """Double backslashes, and break the template's marks with one."""
    for mark, broken in (("\\", "\\\\"), ("### ", "##\\# "), ("</turn>", "<\\/turn>")):
        text = F.replace(text, F.lit(mark), F.lit(broken))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\s\S])", "$1")


def _numbers(first: Column, last: Column) -> Column:
    """first, ..., last; empty if last is smaller."""
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.expr("cast(array() as array<int>)"))


def format_chats(turns: DataFrame, budget: int = 1024, history: int = 2) -> DataFrame:
    """Format conversations (``conv_id, turn, role, text``) as training windows.

    Returns ``conv_id, window, text, repeated, targets``: ``repeated`` turns at
    the start were in earlier windows, ``targets`` lists the (start, length) of
    assistant texts under the loss mask, in code points of the window's text.

    Turns go by ``turn``, ties by role and text; repeated rows are turns of
    their own, null roles and texts are empty, and all null ``conv_id`` are one
    conversation. A window has at most ``budget`` tokens unless one turn alone,
    with what it repeats, is longer; turns are never cut.
    """
    rows = turns.select(
        turns["conv_id"].alias("conv_id"),
        F.struct(
            turns["turn"].alias("turn"),
            F.coalesce(turns["role"], F.lit("")).alias("role"),
            F.coalesce(turns["text"], F.lit("")).alias("text"),
        ).alias("t"),
    ).withColumn("tokens", F.regexp_count("t.text", F.lit(TOKEN)) + TURN_TOKENS)
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("t", "tokens"))).alias("turns"))

    # sums[i]: tokens of the first i turns; so any span's tokens are one subtraction.
    sums = F.aggregate("turns", F.array(F.lit(0)), lambda s, t: F.array_append(s, F.element_at(s, -1) + t["tokens"]))
    system = F.when(F.col("turns")[0]["t"]["role"] == "system", 1).otherwise(0)
    chats = chats.select("conv_id", "turns", sums.alias("sums"), system.alias("system"))

    def opens_window(starts: Column, i: Column) -> Column:
        """Whether turn i no longer fits the window that began with the last of ``starts``."""
        begin = F.element_at(starts, -1)
        repeated = F.greatest(begin - history, F.col("system"))
        kept = F.when(begin > 0, F.col("sums")[F.col("system")]).otherwise(0)
        used = kept + F.col("sums")[i + 1] - F.col("sums")[F.when(begin > 0, repeated).otherwise(0)]
        return (i > begin) & (used > budget)

    starts = F.aggregate(
        F.sequence(F.lit(0), F.size("turns") - 1),
        F.array(F.lit(0)),
        lambda s, i: F.when(opens_window(s, i), F.array_append(s, i)).otherwise(s),
    )
    chats = chats.withColumn("starts", starts)

    def window(begin: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("turns"))
        first = F.greatest(begin - history, F.col("system"))
        before = F.when(begin > 0, F.concat(_numbers(F.lit(0), F.col("system") - 1), _numbers(first, begin - 1))).otherwise(
            F.expr("cast(array() as array<int>)")
        )
        shown = F.transform(F.concat(before, _numbers(begin, end - 1)), lambda i: F.col("turns")[i]["t"])
        return F.struct(k.alias("window"), F.size(before).alias("repeated"), shown.alias("shown"))

    windows = chats.select("conv_id", F.inline(F.transform("starts", window)))
    written = F.transform(
        "shown",
        lambda t: F.struct(
            F.concat(F.lit(HEAD), F.url_encode(t["role"]), F.lit(":\n")).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == "assistant").alias("learned"),
        ),
    )
    windows = windows.select("conv_id", "window", "repeated", written.alias("written"))

    def add_target(state: Column, t: Column) -> Column:
        begin = state["at"] + F.char_length(t["head"])
        length = F.char_length(t["body"])
        target = F.struct(begin.alias("start"), length.alias("length"))
        new = t["learned"] & (state["n"] >= F.col("repeated"))
        return F.struct(
            (begin + length + 1 + len(TAIL)).alias("at"),
            (state["n"] + 1).alias("n"),
            F.when(new, F.array_append(state["targets"], target)).otherwise(state["targets"]).alias("targets"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.lit(0).alias("n"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("targets"))
    text = F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["body"], F.lit("\n" + TAIL))), "")
    return windows.select("conv_id", "window", text.alias("text"), "repeated", F.aggregate("written", nothing, add_target, lambda s: s["targets"]).alias("targets"))


def read_chats(windows: DataFrame) -> DataFrame:
    """Read conversations back from the windows of :func:`format_chats`.

    Returns ``conv_id, turns, learned, formatted_chars``: all turns (role,
    text) in order, all text under the loss mask, and the windows' total length.
    """
    parts = F.split("text", "\n" + TAIL)
    fresh = F.filter(parts, lambda part, i: (i >= F.col("repeated")) & (i < F.size(parts) - 1))
    turns = F.transform(
        fresh,
        lambda part: F.struct(
            F.url_decode(F.regexp_extract(part, r"^### ([^\n]*):\n", 1)).alias("role"),
            unescape(F.regexp_replace(part, r"^### [^\n]*:\n", "")).alias("text"),
        ),
    )
    learned = F.array_join(F.transform("targets", lambda t: unescape(F.substring(F.col("text"), t["start"] + 1, t["length"]))), "")
    read = windows.select("conv_id", F.struct("window", turns.alias("turns"), learned.alias("learned")).alias("w"), F.char_length("text").alias("chars"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", F.flatten("w.turns").alias("turns"), F.array_join("w.learned", "").alias("learned"), "formatted_chars")
