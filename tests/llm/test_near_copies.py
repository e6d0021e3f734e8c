"""Components of near copies equal those of comparing all pairs of full shingle sets."""

import random
import re

from pyspark.sql import functions as F

from payerlake.llm import near_copies as nc
from payerlake.llm.components import components
from payerlake.llm.wordsets import word_sets
from samples import documents, prose


def shingles(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute(texts, percent=85):
    sets, component = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nc, "BLOCK", 16)
    rng = random.Random(9)
    base, other = prose(rng, 150), prose(rng, 400)
    texts = [edited(rng, base, rng.choice([0, 1, 2, 2, 3, 4])) for _ in range(150)]
    texts += [edited(rng, other, rng.randint(4, 9)) for _ in range(60)]
    texts += [None, "", " \n", "one", "ONE", "one two\tthree", "one  two three", "é É", "É É", "é é", base.upper(), base + " " + other]
    texts += [prose(rng, rng.randint(1, 200)) for _ in range(40)] + ["x " * 30_000, "x " * 10]
    rng.shuffle(texts)
    docs = documents(spark, texts).withColumns({"id": F.lit(1), "component": F.lit(2), "set_a": F.lit(3)})
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in nc.near_copies(docs).collect()}
    assert found == brute(texts)


def test_long_words_that_power_sums_confuse_differ():
    flip, word = str.maketrans("ab", "ba"), "a"
    for _ in range(10):
        word += word.translate(flip)
    one, other = word_sets([word, word.translate(flip)], 5)
    assert len(one) == len(other) == 1 and one[0] != other[0]


def test_empty_table_and_repeated_rows(spark):
    assert nc.near_copies(documents(spark, [])).count() == 0
    docs = documents(spark, ["a b c d e f", None])
    assert nc.near_copies(docs.union(docs)).filter("kept").count() == 4


def test_components_of_a_long_chain(spark):
    ids = list(range(300))
    random.Random(1).shuffle(ids)
    rows = list(zip(ids, ids[1:])) + [(1000, 1001), (5, 5)]
    found = components(spark.createDataFrame(rows, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(300)] + [(1000, 1000), (1001, 1000)]
