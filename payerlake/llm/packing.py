"""Best-fit packing: token sequences of a fixed length out of documents of any length.

Documents are tokenized once; only those longer than a sequence are cut.
Pieces are dealt at random into groups of bounded size, and each group is
packed by bin completion: around the largest piece left, fillings that no
other filling dominates are tried, least waste first, and a branch is left
once its waste shows that it can't beat the best packing known. The best-fit
packing is the first one known. A group leaves at most one sequence badly
filled, so groups cost next to nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payerlake.llm.tables import stored
from payerlake.llm.token_counts import byte_alphabet

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
GROUP = 8192  # pieces packed together
FILLINGS = 4  # fillings tried around one piece
PIECE_TYPE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Encoder:
    """Ids of a byte-level vocabulary file, as little-endian 32-bit numbers.

    Merge ranks are the vocabulary's ids, which lets the faster of two
    libraries encode; texts that hold a special token's string go to the other.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in t): i for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if t not in self.special}
        self.fast = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a first that may be shorter."""
    first = n_ids % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, n_ids, capacity))]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of each document: ``doc_id, piece, start, length, ids_crc32``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(tokenizer_json.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for k, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((doc_id, k, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text")).mapInArrow(pieces, PIECE_TYPE)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each length goes where it leaves the least room."""
    by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    bins = []
    for length in sorted(lengths, reverse=True):
        room = next((r for r in range(length, capacity) if by_room[r]), capacity)
        if room == capacity:
            bins.append([])
        target = bins[-1] if room == capacity else by_room[room].pop()
        target.append(length)
        by_room[room - length].append(target)
    return bins


def fillings(counts: np.ndarray, room: int, limit: int = FILLINGS) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room``, least waste first: no member could be longer, none be added.

    Of equal waste, the fewest and longest pieces come first, since short
    pieces are the easiest to place later.
    """
    sizes = np.flatnonzero(counts[: room + 1])
    if not len(sizes):
        return [()]
    # The longest partner that still fits beside each size; 0 where none does.
    at = np.searchsorted(sizes, room - sizes, side="right") - 1
    partner = np.where(at >= 0, sizes[at], 0)
    same = (partner == sizes) & (counts[sizes] < 2)
    partner = np.where(same, np.where(at > 0, sizes[np.maximum(at - 1, 0)], 0), partner)
    waste = room - sizes - partner
    found: list[tuple[int, tuple[int, ...]]] = []
    order = np.argsort((waste * 2 + (partner > 0)) * (room + 1) + room - sizes)
    for i in order[: 2 * limit]:
        chosen = [int(x) for x in (sizes[i], partner[i]) if x]
        left = int(waste[i])
        while left:  # more short pieces, the longest that fit
            more = [s for s in sizes[: np.searchsorted(sizes, left, side="right")][-3:] if counts[s] > chosen.count(s)]
            if not more:
                break
            chosen.append(int(more[-1]))
            left -= chosen[-1]
        filling = tuple(sorted(chosen, reverse=True))
        if (left, filling) not in found:
            found.append((left, filling))
    return [f for _, f in sorted(found, key=lambda x: (x[0], len(x[1])))[:limit]]


def pack(lengths: list[int], capacity: int, effort: int = 2) -> list[list[int]]:
    """Pack lengths (each at most ``capacity``) into few bins.

    Bin completion with at most ``effort`` steps for each bin of the best-fit
    packing; the best packing found by then is returned.
    """
    best = best_fit(lengths, capacity)
    total = sum(lengths)
    least = max(-(-total // capacity), sum(2 * x > capacity for x in lengths))
    counts = np.bincount(np.array(lengths, int), minlength=capacity + 1)
    steps, waste, chosen, open_ = effort * len(best), 0, [], []
    left = len(lengths)

    def place(filling: tuple[int, ...], sign: int) -> None:
        for x in filling:
            counts[x] -= sign

    while len(best) > least and steps > 0:
        if left and (len(chosen) + 1 < len(best)) and waste <= (len(best) - 1) * capacity - total:
            steps -= 1
            largest = int(np.flatnonzero(counts)[-1])
            counts[largest] -= 1
            ways = [(largest, *f) for f in fillings(counts, capacity - largest)]
            counts[largest] += 1
            open_.append(ways[::-1])
        else:
            if not left and len(chosen) < len(best):
                best = [list(f) for f in chosen]
            # Back to the last bin with an untried filling.
            while chosen:
                last = chosen.pop()
                place(last, -1)
                left += len(last)
                waste -= capacity - sum(last)
                if open_[-1]:
                    break
                open_.pop()
            else:
                break
        filling = open_[-1].pop()
        chosen.append(filling)
        place(filling, 1)
        left -= len(filling)
        waste += capacity - sum(filling)
    return best


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. A document is its ids and ``end_id``; null texts
    count as empty and give that one id. Repeated rows are packed once each.
    An empty table gives no rows. Other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, end_id), "token_pieces")
    groups = -(-pieces.count() // GROUP) or 1

    def packed(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["length", "doc_id", "piece", "start"], kind="stable", ignore_index=True)
        lengths = pdf["length"].to_numpy()
        rows = {int(x): list(range(*np.searchsorted(lengths, [x, x + 1]))) for x in np.unique(lengths)}
        sequence, offset = np.zeros(len(pdf), "i8"), np.zeros(len(pdf), "i8")
        for k, members in enumerate(pack(lengths.tolist(), capacity)):
            at = 0
            for x in members:
                row = rows[x].pop()
                sequence[row], offset[row] = k, at
                at += x
        return pdf.assign(sequence_id=(pdf["group"].to_numpy("i8") << 32) + sequence, offset=offset).drop(columns="group")

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("long"))
    # A missing id would turn the others of its group into rounded floating-point numbers.
    dealt = dealt.withColumn("missing", F.col("doc_id").isNull()).fillna(0, ["doc_id"])
    placed = dealt.groupBy("group").applyInPandas(packed, f"{PIECE_TYPE}, missing boolean, sequence_id long, offset long")
    return placed.withColumn("doc_id", F.when(~F.col("missing"), F.col("doc_id"))).drop("missing")
