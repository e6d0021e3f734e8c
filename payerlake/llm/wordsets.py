"""Texts as sets of numbers, one for each distinct run of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

from payerlake.llm.hashing import mixed


def word_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words (A-Z in lower case).

    A shorter text is one run; one without words (or null) gives an empty set.
    """
    for text in texts:
        words = (text or "").encode("utf-8", "replace").lower().split()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        count = max(len(words) - width + 1, min(len(words), 1))
        runs = np.full(count, min(len(words), width), np.uint64)
        for i in range(min(len(words), width)):
            runs = mixed(runs + hashes[i : i + count])
        yield np.unique(runs)
