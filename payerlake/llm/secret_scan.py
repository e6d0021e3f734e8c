"""Secret scans over an inverted index of trigrams.

From each rule's pattern a Boolean query over trigrams is derived: at least
one of several sets of trigrams must occur in a text that matches. Postings
(trigram, document) are kept for the trigrams that rules ask for; a rule's
candidates come from intersecting them, and only candidates are matched.
Rules without mandatory trigrams are matched against every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as sre
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and the least length of one of its groups (0: the whole match).

    ``screen``, if given, is a cheaper pattern that every text with such a secret also matches.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    screen: str = ""


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32, screen=r"[0-9a-f]{32}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

SPAN = "struct<start:int,kind:int,end:int>"
MOST_WAYS = 64  # alternatives followed before a pattern's part counts as unknown


def _ways(items) -> list[tuple[str, ...]]:
    """What a match contains, as alternatives; each is the runs of known characters, in order."""
    ways = [("",)]

    def then(options: list[tuple[str, ...]]) -> None:
        nonlocal ways
        if len(ways) * len(options) > MOST_WAYS:
            options = [("", "")]
        ways = [(*w[:-1], w[-1] + o[0], *o[1:]) for w in ways for o in options]

    for kind, value in items:
        if kind is sre.LITERAL:
            then([(chr(value).lower(),)])
        elif kind is sre.IN and all(k is sre.LITERAL for k, _ in value):
            then([(chr(v).lower(),) for _, v in value])
        elif kind is sre.SUBPATTERN:
            then(_ways(value[-1]))
        elif kind is sre.BRANCH:
            then([way for branch in value[1] for way in _ways(branch)])
        elif kind in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[:2] == (0, 1):
            then([("",), *_ways(value[2])])
        elif kind in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[0]:
            then([(*way, "") for way in _ways(value[2])])
        else:
            then([("", "")])
    return ways


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The sets of lower-case trigrams of which a matching text holds at least one whole set.

    An empty list means that the pattern has no mandatory trigrams.
    """
    sets = {frozenset(run[i : i + 3] for run in way for i in range(len(run) - 2)) for way in _ways(parser.parse(pattern))}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def trigram_postings(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``id, trigram`` for each trigram that a rule's query asks for and a text (any case) holds."""
    asked = sorted({t for rule in rules for s in trigram_query(rule.pattern) for t in s})
    # transform() over a single element lower-cases each text once, not once per trigram.
    held = F.transform(F.array(F.lower("text")), lambda low: F.filter(F.array(*map(F.lit, asked)), lambda t: F.contains(low, t)))
    return docs.select("id", F.explode(held[0]).alias("trigram"))


def candidates(postings: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``id, kinds``: the indexes of the rules whose Boolean query a document meets."""
    asked = [(k, n, t, len(s)) for k, rule in enumerate(rules) for n, s in enumerate(trigram_query(rule.pattern)) for t in s]
    queries = postings.sparkSession.createDataFrame(asked, "rule int, clause int, trigram string, needed int")
    met = postings.join(F.broadcast(queries), "trigram").groupBy("id", "rule", "clause", "needed")
    met = met.agg(F.count_distinct("trigram").alias("found")).filter("found = needed")
    return met.groupBy("id").agg(F.collect_set("rule").alias("kinds"))


def _spans(text: Column, rule: Rule, kind: int) -> Column:
    """All leftmost non-overlapping matches of one rule, as spans in code points.

    Splitting a text at the matches gives what lies between them; the lengths
    of both, added up, give every position.
    """
    pattern = F.lit(rule.pattern)
    hits = F.transform(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda hit: F.struct(
            F.char_length(hit).alias("length"),
            (F.char_length(F.regexp_extract(hit, rule.pattern, rule.group)) >= rule.least).alias("good"),
        ),
    )
    gaps = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{SPAN}>)").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + pair["hit"]["length"]
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(pair["hit"]["good"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda p: p["hit"].isNotNull())
    return F.aggregate(pairs, start, step, lambda state: state["spans"])


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find all secrets in each whole text.

    Returns ``id, text, spans, others``, one row per input row; ``spans`` is an
    array of (start, kind, end), ordered by start and then kind, where ``kind``
    is the rule's index and positions count code points, the end exclusive.
    Texts that are null or empty have no spans. ``others`` holds the row's
    other columns.
    """
    others = F.struct(F.lit(None).alias("_"), *[docs[f"`{c}`"] for c in docs.columns if c not in (id_col, text_col)])
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), others.alias("others"))
    found = candidates(trigram_postings(texts, rules), rules).withColumnRenamed("id", "_id")
    joined = texts.join(found, texts["id"].eqNullSafe(found["_id"]), "left")
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    parts = []
    for k, rule in enumerate(rules):
        wanted = F.array_contains("kinds", k) if trigram_query(rule.pattern) else F.col("text").rlike(rule.screen or rule.pattern)
        parts.append(F.when(wanted, _spans(F.coalesce("text", F.lit("")), rule, k)).otherwise(none))
    return joined.select("id", "text", F.array_sort(F.flatten(F.array(*parts))).alias("spans"), "others")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """Replace each span of a text, overlapping ones together, with ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        kept = F.when(
            span["start"] >= state["at"],
            F.array_append(state["parts"], F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))),
        ).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), kept.alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.char_length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
