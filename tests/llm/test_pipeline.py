"""Stages keep clean documents, drop what they should, and pack all that is left."""

import random

from pyspark.sql import functions as F

import corpus_pipeline as cp
from samples import documents, prose


def test_stages_on_small_corpus(spark):
    rng = random.Random(3)
    texts = [prose(rng, 60) for _ in range(40)]
    # Made-up credentials for the test; none is real.
    texts += [texts[0], "?? 123 ..", None, "token=abcdefgh12345678 " + texts[1][::-1]]
    docs = documents(spark, texts, langs=["xx"] * 39 + [None] * 5)
    docs = docs.withColumn("extra", F.lit("kept"))
    known = cp.keep_known_languages(spark, docs, "")
    assert {r["doc_id"] for r in known.collect()} == set(range(44)) - {41, 42}
    assert known.columns == docs.columns and known.filter("lang is null").count() == 0
    single = cp.keep_one_of_near_copies(spark, known, "")
    assert {r["doc_id"] for r in single.collect()} == set(range(40)) | {43}
    clean = cp.redact_secrets(spark, single, "")
    rows = {r["doc_id"]: r for r in clean.collect()}
    assert clean.columns == docs.columns and rows[43]["text"] == "[secret] " + texts[1][::-1]
    assert all(rows[i]["text"] == texts[i] and rows[i]["extra"] == "kept" for i in range(40))
    assert rows[43]["n_chars"] == len(rows[43]["text"])
    mixed = cp.mix_sources(spark, clean, "")
    assert mixed.columns == docs.columns
    packed = cp.pack_sequences(spark, mixed, "")
    assert packed.select("doc_id").distinct().count() == mixed.select("doc_id").distinct().count()


def test_documents_stay_when_no_language_can_be_learned(spark):
    docs = documents(spark, ["some text", "?? 12", None, "more text"])
    assert {r["doc_id"] for r in cp.keep_known_languages(spark, docs, "").collect()} == {0, 3}


def test_near_copies_go_from_four_fifths_on(spark):
    words = prose(random.Random(5), 60).split()
    # One other word changes 5 of 56 shingles: 51 of 61 are shared, 84 percent. Two leave 46 of 66, 70 percent.
    one, two = [*words[:20], "other", *words[21:]], [*words[:30], "second", *words[31:45], "third", *words[46:]]
    docs = documents(spark, [" ".join(x) for x in (words, one, two)])
    assert {r["doc_id"] for r in cp.keep_one_of_near_copies(spark, docs, "").collect()} == {0, 2}


def test_documents_without_an_id_of_their_own_stay(spark):
    rng = random.Random(6)
    texts = [prose(rng, 40) for _ in range(12)]
    docs = documents(spark, [*texts, texts[5]], langs=["xx"] * 13)
    # Ids 8 and 9 are missing, 10 and 11 are shared; the last document is a copy of the sixth.
    docs = docs.withColumn("doc_id", F.expr("CASE WHEN doc_id IN (8, 9) THEN NULL WHEN doc_id = 11 THEN 10 ELSE doc_id END"))
    known = cp.keep_known_languages(spark, docs, "")
    assert known.count() == 13
    single = cp.keep_one_of_near_copies(spark, known, "").collect()
    assert sorted(r["text"] for r in single) == sorted(texts)
    assert [r["doc_id"] for r in single if r["text"] == texts[5]] == [5]
    clean = cp.redact_secrets(spark, spark.createDataFrame(single, known.schema), "")
    assert sorted(r["text"] for r in clean.collect()) == sorted(texts)
    mixed = [r["text"] for r in cp.mix_sources(spark, clean, "").collect()]
    assert set(mixed) == set(texts) and max(map(mixed.count, texts)) <= 2


def test_empty_corpus(spark):
    docs = documents(spark, [])
    for _, stage in cp.STAGES:
        out = stage(spark, docs, "")
        assert out.count() == 0
