"""The trie of conversations that begin alike, with what training on shared prefixes once would save.

A conversation is a sequence of turn ids. Equal sequences are counted first;
distinct ones are ranged over shards by their ids. A shard holds its sequences
as matrices of turn ids, padded at the end: it sorts the rows, marks in each
column where anything up to there differs from the row above, and so finds
where every node of every depth begins. Sums between those marks give the
nodes' figures. Only prefixes of a shard's first and last sequence can go on in
other shards. These nodes are summed over shards; what lies below them reaches
them in steps of doubling length, so deep tries take few rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlake.llm.digests import joined_digests
from payerlake.llm.hashing import mixed
from payerlake.llm.tables import WORD, stored

TURN = np.dtype([("a", ">u8"), ("b", ">u8"), ("words", ">u8")])  # 128 bits of a digest, then the words
WINDOW = 32  # columns sorted at once
SHARD_BYTES = 1 << 26
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_TYPE = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, words long, ends binary, shared boolean"
)


def turn_id() -> Column:
    """24 bytes for a turn: a digest of role and text, and the text's words."""
    digest = F.unhex(F.substring(F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256), 1, 32))
    words = F.unhex(F.lpad(F.hex(F.regexp_count("text", F.lit(WORD)).cast("long")), 16, "0"))
    return F.concat(digest, words)


def sorted_order(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Order of distinct sequences, a prefix before what it begins; ``ids`` holds them one after the other.

    Sorts a window of padded columns at a time, and then only rows that still tie.
    """
    order, group, at = np.arange(len(starts)), np.zeros(len(starts), np.int64), 0
    active = order.copy()
    while len(active) > 1:
        rows, columns = order[active], at + np.arange(WINDOW)
        there = columns < lengths[rows][:, None]
        window = np.where(there, ids[np.minimum(starts[rows][:, None] + columns, len(ids) - 1)], -1)
        by = np.lexsort((*window.T[::-1], group[active]))
        order[active], window, before = rows[by], window[by], group[active][by]
        changed = np.concatenate([[True], (before[1:] != before[:-1]) | (window[1:] != window[:-1]).any(1)])
        group[active] = np.maximum.accumulate(np.where(changed, active, 0))
        active = active[~(changed & np.append(changed[1:], True))]
        at += WINDOW
    return order


def node_columns(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each depth from 1: the sorted rows that reach it, their turns there, and where a node begins.

    Once two neighbours differ in a column, they are apart in all later ones.
    """
    depth, rows = 0, np.flatnonzero(lengths > 0)
    apart = np.zeros(len(rows), bool)
    while len(rows):
        columns = depth + np.arange(WINDOW)
        there = columns < lengths[rows][:, None]
        window = np.where(there, ids[np.minimum(starts[rows][:, None] + columns, len(ids) - 1)], -1)
        marks = np.ones((len(rows), WINDOW), bool)
        marks[1:] = window[1:] != window[:-1]
        marks[:, 0] |= apart
        marks = np.logical_or.accumulate(marks, axis=1)
        for column in range(min(WINDOW, lengths[rows].max() - depth)):
            here = there[:, column]
            yield rows[here], window[here, column], _begins(marks[:, column], here)
        depth += WINDOW
        going = lengths[rows] > depth
        rows, apart = rows[going], _begins(marks[:, -1], going)


def _begins(marks: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which chosen rows are apart from the chosen row before them."""
    group = np.cumsum(marks)[chosen]
    return np.diff(group, prepend=-1) != 0


def shard_nodes(paths: list[bytes], n: np.ndarray, first: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """All nodes of one shard's distinct sequences, depth by depth, the root first."""
    turns = np.frombuffer(b"".join(paths), TURN)
    lengths = np.array([len(p) for p in paths], np.int64) // TURN.itemsize
    starts = np.cumsum(lengths) - lengths
    _, examples, ids = np.unique(turns.view("S24"), return_index=True, return_inverse=True)
    keys = turns[examples]
    order = sorted_order(ids, starts, lengths)
    starts, lengths, n, first, ends = starts[order], lengths[order], n[order], first[order], ends[order]
    mix = mixed(keys["a"].astype(np.uint64)), mixed(keys["b"].astype(np.uint64))
    words = keys["words"].astype(np.int64)

    name = np.zeros((2, len(paths)), np.uint64)  # of the node each row is in, so far
    above = np.zeros(len(paths), np.int64)  # and that node's number
    levels = [{
        "node": name[:, :1].T.copy(), "parent": name[:, :1].T.copy(), "conv_id": first.min(keepdims=True), "n_convs": n.sum(keepdims=True),
        "words": np.zeros(1, np.int64), "row": np.zeros(1, np.int64), "last": np.array([len(paths) - 1]), "above": np.array([-1]),
        "ends": np.array([ends[0] if lengths[0] == 0 else None], object),
    }]
    count = 1
    for rows, turn, begins in node_columns(ids, starts, lengths):
        at = np.flatnonzero(begins)
        top = rows[at]
        parent, up = name[:, top].T.copy(), above[top]
        for side in range(2):
            name[side, rows] = mixed(name[side, rows] * np.uint64(0x9E3779B97F4A7C15) + mix[side][turn] + np.uint64(side + 1))
        above[rows] = count + np.cumsum(begins) - 1
        done = lengths[top] == len(levels)
        levels.append({
            "node": name[:, top].T.copy(), "parent": parent, "conv_id": np.minimum.reduceat(first[rows], at),
            "n_convs": np.add.reduceat(n[rows], at), "words": words[turn[at]], "row": top,
            "last": rows[np.append(at[1:], len(rows)) - 1], "above": up, "ends": np.where(done, ends[top], None),
        })
        count += len(at)
    nodes = {c: np.concatenate([level[c] for level in levels]) for c in levels[0]}
    nodes["depth"] = np.repeat(np.arange(len(levels)), [len(level["row"]) for level in levels])
    return nodes


def add_upwards(nodes: dict[str, np.ndarray], shared: np.ndarray) -> None:
    """Children, leaves and savings below every node, without those of shared nodes, which other shards add to."""
    up, own = nodes["above"], ~shared
    children = np.bincount(up[1:][own[1:]], minlength=len(up))
    has_children = np.bincount(up[1:], minlength=len(up)) > 0
    leaves = (own & ~has_children).astype(np.int64)
    saved = np.where(own, (nodes["n_convs"] - 1) * nodes["words"], 0)
    bounds = np.searchsorted(nodes["depth"], np.arange(nodes["depth"][-1] + 2))
    for a, b in zip(bounds[-2:0:-1], bounds[:1:-1]):
        level = a + np.flatnonzero(own[a:b])
        np.add.at(leaves, up[level], leaves[level])
        np.add.at(saved, up[level], saved[level])
    nodes |= {"n_children": children, "n_leaves": leaves, "saved_tokens": saved}


def trie_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = [b for b in batches if len(b)]
    if not found:
        return
    table = pa.Table.from_batches(found)
    nodes = shard_nodes(
        table.column("path").to_pylist(), table.column("n").to_numpy(), table.column("first").to_numpy(),
        np.array(table.column("ends").to_pylist(), object),
    )
    shared = (nodes["row"] == 0) | (nodes["last"] == len(table) - 1)
    add_upwards(nodes, shared)
    up = np.maximum(nodes["above"], 0)
    parent_conv = pa.array(nodes["conv_id"][up], mask=shared[up] | shared)
    binary = {c: nodes[c].astype(">u8").tobytes() for c in ("node", "parent")}
    for a in range(0, len(shared), 1 << 16):
        part = slice(a, a + (1 << 16))
        size = len(shared[part])
        names = [pa.array([binary[c][16 * i : 16 * i + 16] for i in range(a, a + size)], pa.binary()) for c in ("node", "parent")]
        numbers = {c: pa.array(nodes[c][part], pa.int64()) for c in ("conv_id", "depth", *SUMS, "words")}
        yield pa.RecordBatch.from_arrays(
            [*names, numbers["conv_id"], numbers["depth"], parent_conv[part], *[numbers[c] for c in SUMS], numbers["words"],
             pa.array(nodes["ends"][part].tolist(), pa.binary()), pa.array(shared[part])],
            [f.split()[0] for f in NODE_TYPE.split(", ")],
        )


def join_shared(parts: DataFrame) -> DataFrame:
    """Nodes that shards share, summed over the shards, with all that lies below them."""
    key = ["node", "parent", "depth", "words"]
    sums = [F.sum(c).alias(c) for c in SUMS]
    whole = parts.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends"), *sums)
    is_root = F.col("depth") == 0
    kids = whole.filter(~is_root).groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    whole = whole.join(kids, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own_leaf = F.when(F.col("n_children") == 0, 1).otherwise(0)
    whole = stored(whole.select(
        *key, "conv_id", "ends", "n_convs", "n_children",
        (F.col("n_leaves") + own_leaf).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        F.when(~is_root, F.col("parent")).alias("up"),
    ), "trie_shared")
    # A node has the sums of what lies less than 2^k below it; "up" is the node 2^k above it.
    while not whole.filter("up IS NOT NULL").isEmpty():
        below = whole.filter("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(F.sum("n_leaves").alias("_l"), F.sum("saved_tokens").alias("_s"))
        further = whole.select(F.col("node").alias("up"), F.col("up").alias("_up"))
        whole = stored(whole.join(below, "node", "left").join(further, "up", "left").select(
            *key, "conv_id", "ends", "n_convs", "n_children", (F.col("n_leaves") + F.coalesce("_l", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("_s", F.lit(0))).alias("saved_tokens"), F.col("_up").alias("up"),
        ), "trie_shared")
    return whole.drop("up")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations as a node.

    ``turns`` has ``conv_id, turn, role, text`` (ordered by turn, unknown ones first,
    then role and a digest of both; null role or text is empty); ``conversations`` lists every
    ``conv_id``, also those without turns. Returns, for each node, the smallest
    ``conv_id`` that begins so and its ``depth`` in turns (together a key), the
    parent's conv_id, ``n_convs`` that begin so, ``n_children``, ``n_leaves``
    below or at it, ``saved_tokens``: words that need not be read again for all
    nodes from there on, and ``ends_sha256`` of the ids of conversations that end
    there. Nothing in gives nothing out. A conversation's turn ids, 24 bytes
    each, are kept in one row; its texts are not.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    listed = F.sort_array(F.collect_list(F.struct(F.col("turn").isNotNull(), "turn", "role", F.col("id").alias("id"))))
    rows = said.withColumn("id", turn_id()).groupBy("conv_id").agg(listed.alias("listed"))
    rows = rows.select("conv_id", F.unhex(F.array_join(F.transform("listed", lambda t: F.hex(t["id"])), "")).alias("path"))
    ids = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct()
    rows = ids.join(rows, "conv_id", "left").withColumn("path", F.coalesce("path", F.lit(b"")))
    rows = stored(rows.withColumn("key", F.unhex(F.sha2("path", 256))), "trie_paths")

    ended = joined_digests(rows.select("key", F.col("conv_id").alias("place"), F.col("conv_id").cast("string").alias("piece")), ",")
    paths = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("conv_id").alias("first")).join(ended, "key")
    paths = paths.join(rows.select("key", F.col("conv_id").alias("first"), "path"), ["key", "first"])
    paths = stored(paths.select("path", "n", "first", F.unhex("sha256").alias("ends")), "trie_sequences")
    size = paths.agg(F.sum(F.length("path") + 64)).first()[0] or 0
    shards = paths.repartitionByRange(size // SHARD_BYTES + 1, "path")
    nodes = stored(shards.mapInArrow(trie_shard, NODE_TYPE), "trie_nodes")

    shared = stored(join_shared(nodes.filter("shared")), "trie_joined")
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent"))
    found = nodes.filter("NOT shared").select(shared.columns + ["parent_conv_id"])
    found = found.unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("long")))
    known = found.filter("parent_conv_id IS NOT NULL")
    others = found.filter("parent_conv_id IS NULL").join(parents, "parent", "left").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("_parent")))
    return known.unionByName(others.drop("_parent")).select(
        "conv_id", "depth", "parent_conv_id", *SUMS,
        F.coalesce(F.lower(F.hex("ends")), F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
