"""Joining documents whose sets of word runs overlap, by enumerated parts of the sets.

Two sets that overlap enough differ in few elements, by a bound that follows
from their sizes. Each band of sizes cuts all possible elements into so many
parts that similar sets differ by at most one element in some part. Every part
is cut in three again, and each two of the three give a signature: at least one
of them is the same for both sets. So sets that share no signature need never
be compared, and no similar pair is missed.

Sets that share signatures are mostly alike as a group. They are first compared
in small blocks of neighbours. Members of a signature that are still apart are
then dealt into new blocks, so that a large group fills few of them, and only
blocks that hold such members meet: first with counts of each set's elements in
256 classes, which differ no more than the sets do, and then with the sets that
may be alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payerlake.llm.components import components
from payerlake.llm.hashing import mixed
from payerlake.llm.near_copies import confirmed, spanning
from payerlake.llm.tables import stored
from payerlake.llm.wordsets import word_sets

BLOCK_SETS, BLOCK_ELEMENTS = 64, 1 << 21  # compared at once, whichever comes first
CUTS = 3  # of every part


def _band_tops() -> np.ndarray:
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, tops[-1] * 5 // 4))
    return np.array(tops)


BAND_TOPS = _band_tops()  # the largest set size of each band


def signatures(found: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a non-empty sorted set, for its own band and those of larger sets it can be similar to."""
    size, sums = len(found), np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(found), dtype=np.uint64)])
    out = []
    for band in range(np.searchsorted(BAND_TOPS, size), np.searchsorted(BAND_TOPS, 100 * size // percent) + 1):
        most = 2 * int(BAND_TOPS[band]) * (100 - percent) // (100 + percent)  # elements that only one set holds
        parts = most // 2 + 1
        place = ((found >> np.uint64(32)) * np.uint64(parts * CUTS)) >> np.uint64(32)
        bounds = sums[np.searchsorted(place, np.arange(parts * CUTS + 1, dtype=np.uint64))]
        cuts = np.diff(bounds).reshape(parts, CUTS)
        left = cuts.sum(1, dtype=np.uint64)[:, None] - cuts if most else cuts.sum(1, dtype=np.uint64)[:, None]
        names = mixed(np.arange(left.size, dtype=np.uint64) + np.uint64(band << 40)).reshape(left.shape)
        out.append(mixed(left + names).ravel())
    return np.concatenate(out)


def describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """``doc_id, mark, n_shingles, digest`` of every text."""
    for batch in batches:
        sets = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest()) for s in word_sets(batch.column(1).to_pylist(), width)]
        sizes, digests = pa.array([n for n, _ in sets], pa.int64()), pa.array([d for _, d in sets], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), sizes, digests], ["doc_id", "mark", "n_shingles", "digest"])


def sign(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """``row, signature``: all signatures of every text that has words."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            found = [signatures(s, percent) if len(s) else s for s in word_sets(part.column(1).to_pylist(), width)]
            rows = np.repeat(part.column(0).to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.concatenate(found).view(np.int64))], ["row", "signature"])


def compare_neighbours(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Link similar sets within each block of neighbouring rows, and count elements by class."""
    nodes, sets = [], []

    def compared() -> pa.RecordBatch:
        column = pa.concat_arrays(nodes)
        linked_to = np.full(len(sets), -1)
        for parent, child in spanning(confirmed(sets, ~np.eye(len(sets), dtype=bool), percent)):
            linked_to[child] = parent
        links = column.take(pa.array(linked_to, mask=linked_to < 0))
        counts = [np.bincount((s & np.uint64(255)).astype(int), minlength=256).clip(max=255).astype(np.uint8).tobytes() for s in sets]
        sizes = pa.array([len(s) for s in sets], pa.int64())
        return pa.RecordBatch.from_arrays([column, links, sizes, pa.array(counts, pa.binary())], ["node", "linked_to", "size", "counts"])

    for batch in batches:
        for i, found in enumerate(word_sets(batch.column(1).to_pylist(), width)):
            if len(sets) == BLOCK_SETS or sum(map(len, sets)) > BLOCK_ELEMENTS:
                yield compared()
                nodes, sets = [], []
            nodes.append(batch.column(0).slice(i, 1))
            sets.append(found)
    if sets:
        yield compared()


def number_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, block`` for rows of ``node, size``: neighbours share a block."""
    block, sets, elements = TaskContext.get().partitionId() << 32, 0, 0
    for batch in batches:
        blocks = []
        for size in batch.column(1).to_pylist():
            if sets == BLOCK_SETS or elements > BLOCK_ELEMENTS:
                block, sets, elements = block + 1, 0, 0
            sets, elements = sets + 1, elements + size
            blocks.append(block)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(blocks, pa.int64())], ["node", "block"])


def _apart(group: pa.Table) -> np.ndarray:
    """Pairs of rows from different components and, where two blocks meet, from different blocks."""
    parts, own = group.column("component").to_numpy(), group.column("block").to_numpy()
    apart = parts[:, None] != parts
    return apart if group.column("i")[0] == group.column("j")[0] else apart & (own[:, None] != own)


def may_be_similar(group: pa.Table, percent: int) -> pa.Table:
    """Members of two blocks whose element counts are close enough to those of another member."""
    members = group.column("members").combine_chunks()
    group = group.select(["i", "j", "block"]).take(pc.list_parent_indices(members))
    for name, values in zip(("node", "component", "size", "counts"), members.flatten().flatten()):
        group = group.append_column(name, values)
    counts = np.stack([np.frombuffer(c, np.uint8) for c in group.column("counts").to_pylist()]).astype(np.int16)
    sizes = group.column("size").to_numpy()
    differ = np.array([np.abs(counts - c).sum(1) for c in counts])
    maybe = _apart(group) & (differ * (100 + percent) <= (sizes[:, None] + sizes) * (100 - percent))
    return group.filter(pa.array(maybe.any(1))).select(["i", "j", "node", "block", "component"])


def compare_blocks(group: pa.Table, percent: int) -> pa.Table:
    """Links between components, from sets of two blocks that meet."""
    sets = [np.frombuffer(s, np.uint64) for s in group.column("elements").to_pylist()]
    labels = group.column("component").combine_chunks()
    pairs = spanning(confirmed(sets, _apart(group), percent))
    return pa.table({side: labels.take(pa.array([p[k] for p in pairs], pa.int64())) for k, side in enumerate(("a", "b"))})


def to_elements(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """``node`` with its set instead of its text."""
    for batch in batches:
        sets = [s.tobytes() for s in word_sets(batch.column(1).to_pylist(), width)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "elements"])


def open_meetings(shared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of blocks that must meet, a block with itself included, and the ``block`` of each node concerned.

    ``shared`` has ``signature, node, component, size``. Where a signature's
    members are in several components, those outside its largest one meet all others.
    Blocks follow each node's most frequent signature, the largest component apart from the rest.
    """
    counts = shared.groupBy("signature", "component").agg(F.count("*").alias("n"))
    largest = F.max_by("component", F.struct("n", "component")).alias("largest")
    groups = counts.groupBy("signature").agg(largest, F.count("*").alias("parts"), F.sum("n").alias("members"))
    apart = shared.join(stored(groups.filter("parts > 1").drop("parts"), "open_signatures"), "signature")
    apart = stored(apart.withColumn("few", F.col("component") != F.col("largest")).drop("largest"), "open_members")
    places = apart.groupBy("node", "component", "size").agg(F.max(F.struct("members", "signature", "few")).alias("place"))
    order = ["place", "component", "node"]
    near = places.repartitionByRange(*order).sortWithinPartitions(*order).select("node", "size")
    blocks = stored(near.mapInArrow(number_blocks, "node long, block long"), "open_blocks")
    held = stored(apart.join(blocks, "node").groupBy("signature", "block").agg(F.max("few").alias("few")), "open_signature_blocks")
    met = held.filter("few").select("signature", F.col("block").alias("one")).join(held.select("signature", F.col("block").alias("other")), "signature")
    return stored(met.select(F.least("one", "other").alias("i"), F.greatest("one", "other").alias("j")).distinct(), "meetings"), blocks


def similar_documents(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Join documents whose sets of ``width``-word runs overlap by at least ``percent`` percent of their union.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id,
    n_shingles, component_id``, one row per input row: the smallest id that links
    lead to. A text without words, or null, links with nothing, and its own id is
    its component. Rows that repeat an id are told apart by their texts; a null id
    is never a component's if another one is there.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text")).withColumn("mark", F.xxhash64("text"))
    described = stored(docs.mapInArrow(partial(describe, width=width), "doc_id long, mark long, n_shingles long, digest binary"), "described_sets")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark")).alias("f")
    classes = described.filter("n_shingles > 0").groupBy("digest").agg(first)
    # A short number stands for each distinct set in all that follows; storing the table fixes it.
    classes = stored(classes.select(F.monotonically_increasing_id().alias("node"), "digest", "f.*"), "set_classes")

    row = F.coalesce("doc_id", "mark").alias("row")
    signed = docs.select(row, "text").mapInArrow(partial(sign, width=width, percent=percent), "row long, signature long")
    holders = F.count("*").over(Window.partitionBy("signature"))
    signed = stored(signed.withColumn("n", holders).filter("n > 1").drop("n"), "shared_signatures")
    firsts = signed.join(classes.select(row, "node"), "row").select("signature", "node")  # one document speaks for its copies
    group = Window.partitionBy("signature")
    several = F.min("node").over(group) < F.max("node").over(group)
    shared = firsts.repartition("signature").distinct().withColumn("several", several).filter("several").drop("several")
    shared = stored(shared, "candidates")

    places = shared.groupBy("node").agg(F.min("signature").alias("place")).join(classes.select("node", row, "mark"), "node")
    texts = docs.select(row, "mark", "text").join(places, ["row", "mark"]).select("node", "place", "text")
    texts = stored(texts.dropDuplicates(["node"]), "candidate_texts")
    near = texts.repartitionByRange("place", "node").sortWithinPartitions("place", "node").select("node", "text")
    blocks = stored(near.mapInArrow(
        partial(compare_neighbours, width=width, percent=percent), "node long, linked_to long, size long, counts binary"
    ), "compared_blocks")
    inner = components(blocks.filter("linked_to IS NOT NULL").select(F.col("node").alias("a"), F.col("linked_to").alias("b")))
    labels = blocks.join(inner.withColumnRenamed("id", "node"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), "size", "counts"
    )
    labels = stored(labels, "block_components")

    pairs, dealt = open_meetings(shared.join(labels.select("node", "component", "size"), "node"))
    sides = pairs.select("i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))

    def near_enough(group: pa.Table) -> pa.Table:
        return may_be_similar(group, percent)

    members = F.collect_list(F.struct("node", "component", "size", "counts")).alias("members")
    whole = stored(labels.join(dealt, "node").groupBy("block").agg(members), "open_block_members")
    met = stored(whole.join(sides, "block").groupBy("i", "j").applyInArrow(near_enough, "i long, j long, node long, block long, component long"), "likely_members")
    sets = texts.join(met.select("node").distinct(), "node").select("node", "text")
    sets = sets.mapInArrow(partial(to_elements, width=width), "node long, elements binary")

    def compare(group: pa.Table) -> pa.Table:
        return compare_blocks(group, percent)

    links = met.join(sets, "node").groupBy("i", "j").applyInArrow(compare, "a long, b long")
    outer = components(links).select(F.col("id").alias("component"), F.col("component").alias("outer"))

    linked = labels.join(outer, "component", "left").select("node", F.coalesce("outer", "component").alias("component"))
    linked = classes.join(linked, "node").select("digest", "component", F.struct("unnamed", "doc_id").alias("id"))
    least = linked.groupBy("component").agg(F.min("id").alias("least"))
    linked = linked.join(least, "component").select("digest", F.col("least.doc_id").alias("linked"))
    ids = classes.join(linked, "digest", "left").select("digest", F.coalesce("linked", "doc_id").alias("component_id"))
    return described.join(ids, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
