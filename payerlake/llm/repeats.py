"""Removing long strings that occur more than once in a corpus, by suffix sorting.

Every place where a string of ``length`` bytes starts is owned by one anchor:
the place within it whose next bytes have the least hash. Equal strings have
equal anchors, so comparing stretches with equal anchor bytes finds every
repeat, and no stretch is compared that has no partner.

Stretches are compared by sorting their suffixes in two stages: only suffixes
smaller than the suffix after them are sorted directly; bucket scans induce
the order of the rest. Neighbours in that order with a common prefix of
``length`` bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlake.llm.hashing import RangeHashes
from payerlake.llm.tables import stored

GRAM = 40  # bytes that an anchor is chosen by
BUFFER = 1 << 19  # bytes hashed or sorted at once
CROWD = 4096  # different stretches of one anchor that are sorted at once with as many others
CROWDS = 16  # such crowds of one anchor that are sorted pair by pair; beyond, strings are matched one by one
ANCHOR_TYPE = "doc_id long, first long, n int, anchor long, content long"


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of one text: first start, number of starts, hash of the anchor's bytes and of all bytes."""
    starts = len(data) - length + 1
    if starts <= 0:
        return (np.zeros(0, "i8"),) * 4
    hashes, place = RangeHashes(data), np.arange(len(data) - GRAM + 1)
    grams = hashes.of(place, place + GRAM)
    # The hash above, the place below: the least is the leftmost of the smallest hashes.
    least = (grams >> np.uint64(32) << np.uint64(32)) | place.astype(np.uint64)
    size, span = 1, length - GRAM + 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    chosen = np.minimum(least[:starts], least[span - size :][:starts]) & np.uint64(0xFFFFFFFF)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    end = np.append(first[1:], starts)
    return first, end - first, grams[chosen[first].astype(int)], hashes.of(first, end - 1 + length)


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``data``, ordered by their first ``depth`` bytes."""
    n = len(data)
    after = np.append(data[1:].astype(np.int16), -1)
    # Equal to the next byte: smaller or greater as the next suffix is, so as the run's end is.
    differs = np.flatnonzero(data != after)
    smaller = (data < after)[differs[np.searchsorted(differs, np.arange(n))]]
    direct = np.flatnonzero(smaller)
    views = sliding_window_view(np.append(data, np.zeros(depth, np.uint8)), depth)
    direct = direct[np.argsort(np.ascontiguousarray(views[direct]).view(f"S{depth}")[:, 0], kind="stable")]
    split = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n:
        induced[data[-1]].append(np.array([n - 1]))  # the last suffix is greater than the empty one after it
    order = []

    for byte in range(256):
        bucket, at = induced[byte], 0
        while at < len(bucket):  # within a run of one byte, each suffix induces the one before it
            before = bucket[at] - 1
            before = before[before >= 0]
            before = before[data[before] == byte]
            if len(before):
                bucket.append(before)
            at += 1
        bucket.append(direct[split[byte] : split[byte + 1]])
        scanned = np.concatenate(bucket)
        order.append(scanned)
        before = scanned[scanned > 0] - 1
        before = before[data[before] > byte]
        before = before[np.argsort(data[before], kind="stable")]
        if len(before):
            cuts = np.flatnonzero(np.diff(data[before])) + 1
            for part in np.split(before, cuts):
                induced[data[part[0]]].append(part)
    return np.concatenate(order)


def repeated_starts(stretches: list[bytes], length: int) -> list[np.ndarray]:
    """For each stretch, the starts whose next ``length`` bytes also start elsewhere among the stretches."""
    data = np.frombuffer(b"".join(stretches), np.uint8)
    bounds = np.cumsum([0, *map(len, stretches)])
    real = np.zeros(len(data) + 1, bool)
    for first, end in zip(bounds, bounds[1:]):
        real[first : end - length + 1] = True
    order = suffix_order(data, length)
    order = order[real[order]]
    views = sliding_window_view(data, length)
    hit = np.zeros(len(data) + 1, bool)
    for at in range(0, len(order) - 1, BUFFER // 8):
        part = order[at : at + BUFFER // 8 + 1]
        rows = views[part]
        same = (rows[1:] == rows[:-1]).all(1)  # a common prefix of ``length`` bytes
        hit[part[1:][same]] = hit[part[:-1][same]] = True
    return [np.flatnonzero(hit[first:end]) for first, end in zip(bounds, bounds[1:])]


def runs(places: np.ndarray, reach: int = 1) -> list[tuple[int, int]]:
    """Sorted places as runs (first, end), each place covering ``reach``; touching ones join."""
    if not len(places):
        return []
    cut = np.flatnonzero(np.diff(places) > reach)
    return list(zip(places[np.append(0, cut + 1)].tolist(), (places[np.append(cut, len(places) - 1)] + reach).tolist()))


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), np.uint8)
                for at in range(0, max(len(data) - length + 1, 0), BUFFER):  # each start lies in one part
                    first, n, anchor, content = anchors(data[at : at + BUFFER + length - 1], length)
                    found.append((first + at, n, anchor.view("i8"), content.view("i8")))
                    ids.append(np.full(len(first), doc_id))
            if found:
                first, n, anchor, content = map(np.concatenate, zip(*found))
                columns = [np.concatenate(ids), first, n.astype("i4"), anchor, content]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "first", "n", "anchor", "content"])

    return docs.mapInArrow(rows, ANCHOR_TYPE)


def _stretches(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of each wanted stretch, from rows of a text and its list of stretches."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1)):
                data = text.as_py().encode("utf-8", "replace")
                wanted = wanted.as_py()
                columns = [[w[c] for w in wanted] for c in ("anchor", "content", "crowds")]
                columns.append([data[w["first"] : w["first"] + w["n"] - 1 + length] for w in wanted])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "crowds", "bytes"])

    return texts.mapInArrow(cut, "anchor long, content long, crowds long, bytes binary")


def _sorted_repeats(stretches: DataFrame, length: int) -> DataFrame:
    """Repeats among stretches with the same anchor, found in sorted suffixes.

    An anchor's stretches are dealt into crowds of bounded size, and each two crowds are sorted together.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(rows: list[tuple]) -> pa.RecordBatch:
            starts = repeated_starts([r[2] for r in rows], length)
            hits = [(r[0], r[1], [{"a": a, "b": b} for a, b in runs(s)]) for r, s in zip(rows, starts) if len(s)]
            columns = zip(*hits) if hits else ([], [], [])
            types = (pa.int64(), pa.int64(), pa.list_(pa.struct({"a": pa.int32(), "b": pa.int32()})))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "content", "hits"])

        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in range(5))):
                # All stretches of a pair of crowds stay together, and no stretch is there twice.
                if held and row[3:] + row[:1] != held[-1][3:] + held[-1][:1] and (size > BUFFER or row[3:] != (0, 0) or held[-1][3:] != (0, 0)):
                    yield solve(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield solve(held)

    own = F.pmod(F.xxhash64("content"), F.col("crowds")).cast("int").alias("own")
    dealt = stretches.select("anchor", "content", "bytes", own, F.explode(F.sequence(F.lit(0), F.col("crowds").cast("int") - 1)).alias("other"))
    dealt = dealt.select("anchor", "content", "bytes", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    together = dealt.repartition("anchor", "i", "j").sortWithinPartitions("i", "j", "anchor")
    return together.mapInArrow(search, "anchor long, content long, hits array<struct<a:int,b:int>>")


def _crowded_repeats(stretches: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many crowds: strings are matched one by one, by hash."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data in batch.column(2).to_pylist():
                start = np.arange(len(data) - length + 1)
                found.append(RangeHashes(np.frombuffer(data, np.uint8)).of(start, start + length).view("i8"))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))], ["anchor", "content", "strings"])

    rows = stretches.select("anchor", "content", "bytes").mapInArrow(strings, "anchor long, content long, strings array<long>")
    each = rows.select("anchor", "content", F.posexplode("strings").alias("a", "string"))
    often = each.groupBy("anchor", "string").agg(F.count("*").alias("times")).filter("times > 1")
    hits = each.join(often, ["anchor", "string"], "left_semi").select("anchor", "content", F.struct("a", (F.col("a") + 1).alias("b")).alias("hit"))
    return hits.groupBy("anchor", "content").agg(F.collect_list("hit").alias("hits"))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, spans``: for documents with repeats, the starts [a, b) of strings that also start elsewhere."""
    rows = stored(_anchor_rows(docs, length), "anchors")
    often = rows.groupBy("anchor").agg(F.count("*").alias("times")).filter("times > 1")
    rows = stored(rows.join(often, "anchor", "left_semi"), "repeated_anchors")
    # Equal stretches need no sorting: all their strings repeat. One of each meets the others of its anchor.
    where = F.col("first") * 4096 + F.col("n")
    kinds = rows.groupBy("anchor", "content").agg(F.count("*").alias("times"), F.max("doc_id").alias("doc_id"), F.max_by(where, "doc_id").alias("place"))
    kinds = stored(kinds, "stretches")
    crowds = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    wanted = kinds.join(crowds, "anchor").select(
        "doc_id",
        F.struct(
            "anchor", "content", F.ceil(F.col("kinds") / CROWD).cast("int").alias("crowds"),
            F.shiftright("place", 12).alias("first"), F.col("place").bitwiseAND(4095).cast("int").alias("n"),
        ).alias("w"),
    )
    wanted = wanted.groupBy("doc_id").agg(F.collect_list("w").alias("wanted"))
    stretches = stored(_stretches(docs.join(wanted, "doc_id").select("text", "wanted"), length), "stretch_bytes")
    found = _sorted_repeats(stretches.filter(F.col("crowds") <= CROWDS), length).unionByName(_crowded_repeats(stretches.filter(F.col("crowds") > CROWDS), length))
    whole = kinds.filter("times > 1").select("anchor", "content")
    copied = rows.join(whole, ["anchor", "content"], "left_semi").select("doc_id", F.col("first").alias("a"), (F.col("first") + F.col("n")).alias("b"))
    partly = found.join(whole, ["anchor", "content"], "left_anti").select("anchor", "content", F.explode("hits").alias("hit")).distinct()
    partly = rows.join(partly, ["anchor", "content"]).select("doc_id", (F.col("first") + F.col("hit.a")).alias("a"), (F.col("first") + F.col("hit.b")).alias("b"))
    return copied.unionByName(partly).groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere in the corpus.

    Takes ``doc_id`` (unique) and ``text``; returns ``doc_id, n_bytes,
    removed, kept``: the removed runs (first, end) in bytes of the UTF-8 text,
    and the bytes left, in order. Strings never cross documents. Null texts
    are empty. Rows that share an id get the same runs removed.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    spans = repeated_spans(texts, length)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                data, at, left, gone = text.as_py().encode("utf-8", "replace"), 0, [], []
                for span in sorted(spans or [], key=lambda s: s["a"]):
                    first, end = span["a"], min(span["b"] - 1 + length, len(data))
                    if gone and first <= gone[-1]["end"]:
                        gone[-1]["end"] = max(gone[-1]["end"], end)
                    else:
                        gone.append({"first": first, "end": end})
                for run in gone:
                    left.append(data[at : run["first"]])
                    at = run["end"]
                sizes.append(len(data))
                removed.append(gone)
                kept.append(b"".join([*left, data[at:]]))
            run_type = pa.list_(pa.struct({"first": pa.int64(), "end": pa.int64()}))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, run_type), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    joined = texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, removed array<struct<first:long,end:long>>, kept binary")
