"""Languages of held-out texts are told apart; texts without letters are not guessed."""

import random

from payerlake.llm.language import identify_languages, training_sample
from samples import documents, prose

SOUNDS = {"aa": "the and ing wh ea th", "bb": "sch ein ung der ich ü", "cc": "eau que les é oi un"}


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    langs = [rng.choice(["aa", "aa", "aa", "bb", "cc"]) for _ in range(240)]
    texts = [prose(rng, rng.choice([5, 40, 300]), SOUNDS[x]) for x in langs] + [None, "", "123 !? 45", "the thing " * 20_000]
    docs = documents(spark, texts, [*langs[:-5], *[None] * 5, "aa", None, "aa", None])
    docs = docs.withColumnRenamed("n_chars", "score")
    found = {r["doc_id"]: r for r in identify_languages(docs).collect()}
    assert len(found) == len(texts)
    held = [i for i in range(240) if found[i]["held_out"]]
    assert len(held) > 30
    assert sum(found[i]["lang_pred"] == langs[i] for i in held) >= 0.97 * len(held)
    assert [found[i]["lang_pred"] for i in range(240, 244)] == ["und", "und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_nothing_to_learn_from(spark):
    assert {r["lang_pred"] for r in identify_languages(documents(spark, ["some text", None])).collect()} == {"und"}
    assert identify_languages(documents(spark, [])).count() == 0


def test_every_language_is_learned(spark):
    langs = [f"l{i:03}" for i in range(230)]
    texts, labels = training_sample(documents(spark, [f"text {x}" for x in langs], langs))
    assert len(texts) == 230 and sorted(labels) == langs
