"""Packed pieces are the documents' ids, without gaps, in about as few sequences as possible."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from payerlake.llm.packing import best_fit, pack, pack_documents
from samples import documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_the_ids(spark):
    rng = random.Random(4)
    odd = [None, "", "a <|endoftext|> b", " \u2003\x1c\x85 x\u00a0 y\n\n  z'll", "\U0001f600é" * 40, "x" * 3000, "don't  stop\t\tnow ", "中文 ١٢٣ ½"]
    texts = odd + [prose(rng, rng.choice([3, 80, 300, 2500])) for _ in range(60)]
    rows = pack_documents(documents(spark, texts), FILE).collect()
    tokenizer, by_doc, sequences = Tokenizer.from_file(FILE), defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // 1024)))
        at = 0
        for r in own:
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids) and all(r["length"] == 1024 for r in own[1:])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= len(best_fit([r["length"] for r in rows], 1024))


@pytest.mark.parametrize("seed", range(5))
def test_bin_completion_is_never_worse_than_best_fit(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 100) if seed % 2 else rng.randint(25, 70) for _ in range(200)]
    bins = pack(lengths, 100)
    assert sorted(x for b in bins for x in b) == sorted(lengths) and all(sum(b) <= 100 for b in bins)
    assert len(bins) <= len(best_fit(lengths, 100))


def test_bin_completion_beats_best_fit():
    lengths = [6, 5, 5, 4, 4, 3, 3, 2, 2, 2, 2, 2]  # best fit needs five bins of 10; four are enough
    assert len(pack(lengths, 10, effort=50)) == 4


def test_large_ids_beside_a_missing_one(spark):
    docs = spark.createDataFrame([(2**60 + 1, "some text"), (None, "other")], "doc_id long, text string")
    assert {r["doc_id"] for r in pack_documents(docs, FILE).collect()} == {2**60 + 1, None}


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), FILE).count() == 0
