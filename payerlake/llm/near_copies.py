"""Near-duplicate documents by SetSketch registers.

A document is its set of word shingles. Each of its registers holds the least
hash of the set on an exponential scale; registers of two sets agree the more
often the more the sets overlap. Documents that agree on all registers of a
band become candidates. For these, the registers' comparison gives the
likeliest overlap, and pairs that may reach the threshold are confirmed on
the full sets.

Documents with the same set are one class from the start. A cluster of
candidates is first compared within blocks that its first document joins, which
takes time in line with its size and mostly finds one large group. Only what
is still apart is then compared with the rest, again block by block. So neither
many copies nor a large group of near copies meets in one task or pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlake.llm.components import components
from payerlake.llm.hashing import mixed
from payerlake.llm.tables import stored
from payerlake.llm.wordsets import word_sets

REGISTERS, BAND = 192, 6  # 32 bands: one in 4 million pairs at 0.85 shares none
SCALE, RATE = 1.02, 20.0  # registers count steps of this factor, from hashes with this rate
MARGIN = 0.2  # how far below the threshold an estimate may lie: over 6 standard errors
BLOCK = 64  # sets compared at once with as many others
SKETCH_TYPE = "doc_id long, n_shingles long, set_a long, set_b long, registers binary, bands array<long>"


def sketch(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Registers and band keys of non-empty sets, one row each."""
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    factors = mixed(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.empty((len(sets), REGISTERS), np.uint64)
    for i in range(REGISTERS):
        least[:, i] = np.minimum.reduceat(values * factors[2 * i] + factors[2 * i + 1], starts)
    uniform = ((least >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)
    registers = np.clip(1 - np.log(-np.log1p(-uniform) / RATE) / np.log(SCALE), 0, 65535).astype(np.uint16)
    bands = registers.reshape(len(sets), -1, BAND).astype(np.uint64) @ factors[:BAND]
    return registers, mixed(bands + np.arange(bands.shape[1], dtype=np.uint64) * factors[BAND])


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """One row per document: its set's size, a 128-bit digest of the set, registers and band keys."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sets = list(word_sets(part.column(1).to_pylist(), width))
                full = [i for i, s in enumerate(sets) if len(s)]
                digests = np.zeros((len(sets), 2), np.uint64)
                registers, bands = [None] * len(sets), [[] for _ in sets]
                if full:
                    found, keys = sketch([sets[i] for i in full])
                    for row, i in enumerate(full):
                        registers[i], bands[i] = found[row].tobytes(), keys[row].view(np.int64)
                        digests[i] = sets[i].sum(), mixed(sets[i]).sum()
                digests = digests.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                     pa.array(registers, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "registers", "bands"],
                )

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text")).mapInArrow(rows, SKETCH_TYPE)


def may_overlap(sizes: np.ndarray, registers: np.ndarray, least: float) -> np.ndarray:
    """Pairs whose likeliest overlap, given all registers and set sizes, is at least ``least``.

    The likelihood is concave in the overlap, so its slope at ``least`` decides.
    """
    above = np.array([(r > registers).sum(1) for r in registers], float)
    below = above.T
    same = REGISTERS - above - below
    u = sizes[:, None] / (sizes[:, None] + sizes[None, :]).astype(float)
    v = 1 - u
    j = np.minimum(least, np.minimum(u / v, v / u) - 1e-9)

    def chance(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of a register being greater by what only one set holds, and its slope."""
        rest = 1 - x * (SCALE - 1) / SCALE
        return -np.log(rest) / np.log(SCALE) + 1e-12, (SCALE - 1) / SCALE / rest / np.log(SCALE)

    (p, dp), (q, dq) = chance(u - v * j), chance(v - u * j)
    slope = -above * v * dp / p - below * u * dq / q + same * (v * dp + u * dq) / np.maximum(1 - p - q, 1e-12)
    return (slope >= 0) & (np.minimum(u / v, v / u) >= least)


def confirmed(sets: list[np.ndarray], maybe: np.ndarray, percent: int) -> np.ndarray:
    """The pairs of ``maybe`` whose intersection is at least ``percent`` of their union."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.zeros((len(sets), len(sets)))
    for first in range(0, len(values), 1 << 16):  # bounds memory for very long texts
        part = (column >= first) & (column < first + (1 << 16))
        held = np.zeros((len(sets), min(1 << 16, len(values) - first)), np.float32)
        held[row[part], column[part] - first] = 1
        shared += held @ held.T
    sizes = np.array([len(s) for s in sets])
    return maybe & (100 * shared >= percent * (sizes[:, None] + sizes - shared))


def spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what ``linked`` connects, fewer than there are rows."""
    left, found = set(range(len(linked))), []
    while left:
        queue = [left.pop()]
        while queue:
            i = queue.pop()
            new = left.intersection(np.flatnonzero(linked[i]).tolist())
            left -= new
            queue += new
            found += [(i, j) for j in new]
    return found


def _place(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), blocks).cast("int")


def meet_in_blocks(members: DataFrame) -> DataFrame:
    """Deal each cluster's members into its blocks; its first member joins all of them."""
    own = _place(F.col("blocks"))
    met = F.when(F.col("id") == F.col("cluster"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    meetings = F.transform(met, lambda k: F.struct(k.alias("i"), k.alias("j")))
    return members.select("id", "cluster", own.alias("own"), F.col("id").alias("part"), "registers", meetings.alias("meetings"))


def meet_across(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Let members outside their cluster's largest part meet all members of other parts.

    ``parts`` has ``id, part`` of linked members. Clusters of one block, and
    those that are one part, are done.
    """
    apart = members.filter("blocks > 1").join(parts, "id", "left").withColumn("part", F.coalesce("part", "id"))
    counts = apart.groupBy("cluster", "part").agg(F.count("*").alias("n"))
    shapes = counts.groupBy("cluster").agg(
        F.max_by("part", F.struct("n", "part")).alias("largest"),
        F.ceil(F.max("n") / BLOCK).cast("int").alias("large_blocks"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK).cast("int").alias("other_blocks"),
    )
    apart = apart.join(shapes.filter("other_blocks > 0"), "cluster")
    # Blocks are numbered from the other parts' to the largest part's, which don't meet each other.
    is_large, others, large = F.col("part") == F.col("largest"), F.col("other_blocks"), F.col("large_blocks")
    apart = apart.withColumn("own", F.when(is_large, others + _place(large)).otherwise(_place(others)))
    met = F.sequence(F.lit(0), F.when(is_large, others).otherwise(others + large) - 1)
    meetings = F.transform(met, lambda k: F.struct(F.least("own", k).alias("i"), F.greatest("own", k).alias("j")))
    return apart.select("id", "cluster", "own", "part", "registers", meetings.alias("meetings"))


def compared(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b``: parts with a confirmed link between them, of members that meet in the same block or pair of blocks."""
    members = members.select("id", F.struct("cluster", "own", "part", "registers", "meetings").alias("m"))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = word_sets(batch.column(1).to_pylist(), width)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())], ["m", "shingles"])

    def links(group: pa.Table) -> pa.Table:
        own, part = group.column("own").to_numpy(), group.column("part").to_numpy()
        found = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        registers = np.stack([np.frombuffer(r, np.uint16) for r in group.column("registers").to_pylist()])
        maybe = may_overlap(np.array([len(s) for s in found]), registers, percent / 100 - MARGIN)
        maybe &= part[:, None] != part
        if group.column("i")[0] != group.column("j")[0]:
            maybe &= own[:, None] != own
        rows = np.flatnonzero(maybe.any(1))
        pairs = spanning(confirmed([found[r] for r in rows], maybe[np.ix_(rows, rows)], percent)) if len(rows) else []
        a, b = (part[rows[list(side)]] for side in zip(*pairs)) if pairs else (part[:0], part[:0])
        return pa.table({"a": a, "b": b})

    sets = texts.join(members, "id").select("m", "text")
    sets = sets.mapInArrow(with_sets, f"m {members.schema['m'].dataType.simpleString()}, shingles binary")
    dealt = sets.select("m.cluster", "m.own", "m.part", "m.registers", "shingles", F.inline("m.meetings"))
    return dealt.groupBy("cluster", "i", "j").applyInArrow(links, "a long, b long")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` percent.

    Takes ``doc_id`` and ``text``; returns ``doc_id, n_shingles, component_id,
    kept``, one row per input row. ``component_id`` is the smallest id that
    links lead to; that document is ``kept``. Texts shorter than ``width``
    words are one shingle; those without words (or null) link with nothing.
    Rows that share an id are one document for linking.
    """
    sketched = stored(sketches(docs, width), "sketches")
    full = sketched.filter("n_shingles > 0")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = stored(full.groupBy(*same_set).agg(F.min("doc_id").alias("first")), "copy_classes")
    firsts = full.join(classes.select(F.col("first").alias("doc_id"), *same_set), ["doc_id", *same_set], "left_semi").dropDuplicates(["doc_id", *same_set])

    # Band buckets tie candidates to their smallest member; what hangs together is a cluster.
    keys = firsts.select("doc_id", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    ties = keys.join(buckets, "key").filter("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    clusters = components(ties).withColumnRenamed("component", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = clusters.join(sizes, "cluster").join(firsts.select(F.col("doc_id").alias("id"), "registers"), "id")
    members = stored(members, "candidates")

    texts = docs.select(docs["doc_id"].cast("long").alias("id"), docs["text"].alias("text"))
    within = compared(texts, meet_in_blocks(members), width, percent)
    parts = stored(components(within).select("id", F.col("component").alias("part")), "linked")
    between = compared(texts, meet_across(members, parts), width, percent)
    merged = components(between).select(F.col("id").alias("part"), "component")
    joined = parts.join(merged, "part", "full").select(
        F.coalesce("id", "part").alias("first"), F.coalesce("component", "part").alias("component")
    )
    classes = classes.join(joined, "first", "left").select(*same_set, F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketched.select("doc_id", *same_set).join(classes, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
