"""Language identification with string kernels.

The kernel of two texts compares which byte n-grams (lengths 1 to 3) they
hold: shared n-grams over the geometric mean of both counts. Landmark texts
give a Nystroem approximation of it, on which one ridge regression per
language is fitted against all others. For prediction, landmarks and
regressions fold into one matrix of n-grams by languages, and whole batches
of texts are scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
SAMPLE, ALL_SAMPLES = 400, 80_000  # most labelled texts per language, and in all, that a model is fitted on
LANDMARKS, ALL_LANDMARKS = 64, 12_800  # of them, likewise
RIDGE = 1e-2
BATCH = 256  # texts scored by one product


def grams(text: str) -> np.ndarray:
    """All byte n-grams of length 1 to 3 of a lower-cased text, as numbers below 2**24 + 2**17; with repeats."""
    b = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.int32)
    pairs = (b[:-1] << 8) | b[1:]
    return np.concatenate([(pairs[:-1] << 8) | b[2:], pairs + (1 << 24), b + (1 << 24) + (1 << 16)])


@dataclass
class Model:
    languages: list[str]
    vocabulary: np.ndarray  # sorted n-grams of the landmarks
    weights: np.ndarray  # one row per n-gram, one column per language


def share(most: int, total: int, languages: int) -> int:
    """Texts that each language gets: fewer when there are many, but never none."""
    return max(min(most, total // max(languages, 1)), 1)


def fit(texts: list[np.ndarray], labels: list[str]) -> Model:
    """Fit on the distinct n-grams of labelled texts; the first texts of each language are landmarks."""
    languages = sorted(set(labels))
    y = np.array([languages.index(x) for x in labels])
    each = share(LANDMARKS, ALL_LANDMARKS, len(languages))
    marks = np.concatenate([np.flatnonzero(y == k)[:each] for k in range(len(languages))])
    vocabulary = np.unique(np.concatenate([texts[i] for i in marks]))

    def presence(rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), len(vocabulary)), np.float32)
        for row, i in enumerate(rows):
            out[row, np.flatnonzero(np.isin(vocabulary, texts[i], assume_unique=True))] = 1
        return out / np.sqrt(np.maximum(out.sum(1, keepdims=True), 1))

    landmarks = presence(marks)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = np.concatenate([presence(np.arange(i, min(i + BATCH, len(texts)))) @ landmarks.T @ root for i in range(0, len(texts), BATCH)])
    targets = np.eye(len(languages))[y]
    # Rare languages weigh as much as frequent ones.
    weight = 1 / np.bincount(y)[y][:, None]
    ridge = np.linalg.solve(features.T @ (features * weight) + RIDGE * len(languages) / features.shape[1] * np.eye(features.shape[1]), features.T @ (targets * weight))
    return Model(languages, vocabulary, (landmarks.T @ (root @ ridge)).astype(np.float32))


def training_sample(docs: DataFrame) -> tuple[list[np.ndarray], list[str]]:
    """Distinct n-grams and languages of at most SAMPLE texts of each language; fewer if there are many languages.

    Only these bounded lists of numbers reach the driver, not the texts.
    """
    labelled = docs.filter(docs["lang"].isNotNull() & docs["text"].rlike(r"\p{L}")).select("doc_id", "lang")
    each = share(SAMPLE, ALL_SAMPLES, docs.agg(F.countDistinct("lang")).first()[0])
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.withColumn("n", F.row_number().over(by_hash)).filter(F.col("n") <= each)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(grams(t.as_py())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["lang", "grams"])

    texts = docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").filter("lang is not null")
    found = texts.select("lang", "text").mapInArrow(distinct, "lang string, grams array<int>").toArrow()
    order = np.argsort(np.array(found.column("lang").to_pylist(), dtype=object), kind="stable") if found.num_rows else []
    lists, langs = found.column("grams").to_pylist(), found.column("lang").to_pylist()
    return [np.array(lists[i], np.int32) for i in order], [langs[i] for i in order]


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def lettered(text: Column) -> Column:
    """Whether a text has letters, without which no language is told."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learned(docs: DataFrame) -> Model | None:
    """A model of the labelled documents outside the held-out quarter; None if there are none."""
    texts, labels = training_sample(docs.filter(~held_out(docs["doc_id"])))
    return fit(texts, labels) if texts else None


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, lang_pred, score`` of each whole text, in any row order.

    Null texts and texts without letters, and all texts if there is no model,
    get ``und`` and 0. ``score`` is the winning regression's value, within 0
    and 1. Repeated rows are predicted one by one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        if model:
            column = np.full((1 << 24) + (1 << 16) + 256, len(model.vocabulary), np.int32)
            column[model.vocabulary] = np.arange(len(model.vocabulary))
            present = np.zeros((BATCH, len(model.vocabulary) + 1), np.float32)
        for batch in batches:
            langs, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            for start in range(0, len(batch) if model else 0, BATCH):
                rows = [i for i in range(start, min(start + BATCH, len(batch))) if batch.column(2)[i].as_py()]
                present[:] = 0
                for k, i in enumerate(rows):
                    present[k, column[grams(batch.column(1)[i].as_py())]] = 1
                used = present[: len(rows), :-1]
                values = used @ model.weights / np.sqrt(np.maximum(used.sum(1, keepdims=True), 1))
                for i, best, value in zip(rows, values.argmax(1), values.max(1, initial=0)):
                    langs[i], scores[i] = model.languages[best], min(max(float(value), 0.0), 1.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    texts = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text"), lettered(docs["text"]).alias("lettered"))
    return texts.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def identify_languages(docs: DataFrame) -> DataFrame:
    """Fit on labelled documents outside the held-out quarter, and predict the language of all.

    Takes ``doc_id, text, lang``; returns ``doc_id, held_out, lang_pred, score``.
    """
    found = predict(docs, learned(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
