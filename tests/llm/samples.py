"""Small invented corpora for the tests of corpus operators."""

from __future__ import annotations

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int, syllables: str = "ba ku len tor mi sha rek ol") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


def documents(spark, texts, langs=None, sources=None):
    """A documents table with these texts, numbered from 0."""
    rows = [
        (i, t, langs[i] if langs else None, sources[i] if sources else "s", None if t is None else len(t))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT)
