"""Approximate nearest neighbours by NN-descent and greedy graph search.

A neighbour graph starts from exact neighbours within blocks of vectors on
the same sides of random planes. Each plane halves what the planes before it
left together, so that crowded places are split as often as others. Descent
rounds join the graph with itself: neighbours of a node meet, and pairs closer
than what either has replace it, until hardly any edge changes.
A query walks the graph from its own node, always on from the nearest nodes
seen, until those have no unseen neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payerlake.llm.tables import dense, stored

DEGREE = 20  # neighbours kept per node
PLANTINGS, BLOCK, BLOCK_DEGREE = 8, 2048, 10  # blockings, vectors per block, neighbours kept from each
SAMPLE, FEW = 12, 0.01  # neighbours of each direction that meet at a node; share of new edges at which descent ends
SAMPLED, PER_CELL = 1 << 22, 32  # numbers in all vectors that place the planes; vectors that place one
BEAM = 200  # nearest nodes from which a query's search goes on
VISIT = 4096  # nodes per partition that queries visit
EDGE_TYPE = "src long, dst long, d float"


def _closest(edges: DataFrame, degree: int) -> DataFrame:
    """The ``degree`` shortest distinct edges of each source."""
    order = Window.partitionBy("src").orderBy("d", "dst")
    distinct = edges.repartition("src").groupBy("src", "dst").agg(F.min("d").alias("d"), F.min("turn").alias("turn"))
    return distinct.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= degree).drop("n")


def _squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(-1)[..., :, None] + (y**2).sum(-1)[..., None, :] - 2 * x @ np.swapaxes(y, -1, -2), 0)


def sampled_vectors(nodes: DataFrame, width: int, n: int) -> np.ndarray:
    """Vectors of a random part of the nodes, few enough for one machine."""
    wanted = min(max(SAMPLED // width, 1024), PER_CELL * max(n // BLOCK, 32))
    drawn = F.pmod(F.xxhash64("node", F.lit(5)), F.lit(1 << 30)) < int(wanted / max(n, 1) * (1 << 30))
    return dense(nodes.filter(drawn).select("v").toArrow().column("v"), width)


def halvings(along: np.ndarray) -> list[np.ndarray]:
    """Where the planes of each level cut the cells that the levels before made, by their medians.

    ``along`` has a row per sampled vector and a column per level. Cells that
    few samples fall in are cut at the median of the cell they are part of.
    """
    cell, cuts, depth = np.zeros(len(along), "i8"), [], 0
    for values in along.T:
        order = np.lexsort([values, cell])
        bounds = np.searchsorted(cell[order], np.arange((1 << depth) + 1))
        cuts.append(values[order][np.minimum((bounds[:-1] + bounds[1:]) // 2, len(along) - 1)])
        if len(along) >= PER_CELL << (depth + 1):
            cell, depth = 2 * cell + (values > cuts[-1][cell]), depth + 1
    return cuts


def first_graph(nodes: DataFrame, sample: np.ndarray, n: int) -> DataFrame:
    """Exact neighbours within blocks of nodes, over several random blockings that ``sample`` places."""
    width = sample.shape[1]
    planes = np.random.default_rng(11).normal(size=(PLANTINGS, width, max(n // BLOCK, 1).bit_length()))
    cuts = [halvings(sample @ plane[:, 1:]) for plane in planes]

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = dense(batch.column(1), width)
            for k, plane in enumerate(planes):
                along, side = x @ plane, np.zeros(len(batch), "i8")
                for level, cut in enumerate(cuts[k]):
                    depth = len(cut).bit_length() - 1
                    side = 2 * side + (along[:, level + 1] > cut[side >> (level - depth)])
                columns = [pa.array(np.full(len(batch), k)), pa.array(side), pa.array(along[:, 0]), batch.column(0), batch.column(1)]
                yield pa.RecordBatch.from_arrays(columns, ["planting", "side", "along", "node", "v"])

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(k: np.ndarray, ids: np.ndarray, x: np.ndarray) -> Iterator[pa.RecordBatch]:
            for planting in np.unique(k):
                own, y = ids[k == planting], x[k == planting]
                degree = min(BLOCK_DEGREE, len(own) - 1)
                if degree > 0:
                    d = _squared(y, y)
                    np.fill_diagonal(d, np.inf)
                    best = np.argpartition(d, degree - 1, axis=1)[:, :degree]
                    edges = [np.repeat(own, degree), own[best].ravel(), np.take_along_axis(d, best, 1).ravel().astype("f4")]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in edges], ["src", "dst", "d"])

        held = [np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros((0, width))]
        for batch in batches:
            new = (batch.column(0).to_numpy(), batch.column(1).to_numpy(), dense(batch.column(2), width))
            held = [np.concatenate(pair) for pair in zip(held, new)]
            while len(held[0]) >= 2 * BLOCK:
                yield from block(*(h[:BLOCK] for h in held))
                held = [h[BLOCK:] for h in held]
        yield from block(*held)

    placed = nodes.mapInArrow(sides, "planting long, side long, along double, node long, v array<float>")
    order = ["planting", "side", "along", "node"]
    placed = placed.repartitionByRange(-(-n * PLANTINGS // (4 * BLOCK)) or 1, *order).sortWithinPartitions(*order)
    return _closest(placed.select("planting", "node", "v").mapInArrow(near, EDGE_TYPE).withColumn("turn", F.lit(0)), DEGREE)


def descend(edges: DataFrame, nodes: DataFrame, width: int, turn: int) -> DataFrame:
    """One round: sampled neighbours of each node meet, and closer pairs become edges of this ``turn``."""

    def sampled(pivot: str, other: str) -> DataFrame:
        order = Window.partitionBy(pivot).orderBy(F.xxhash64("src", "dst", F.lit(turn)))
        chosen = edges.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= SAMPLE)
        return chosen.select(F.col(pivot).alias("pivot"), F.col(other).alias("node"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, ids, far = (batch.column(c).to_numpy() for c in range(3))
            x = np.concatenate([dense(batch.column(3), width), np.zeros((1, width))]).astype("f4")
            start = np.flatnonzero(np.concatenate([[True], pivot[1:] != pivot[:-1]]))
            size = np.diff(np.append(start, len(pivot)))
            for at in range(0, len(start), 500):
                place = start[at : at + 500, None] + np.arange(size.max())
                place[np.arange(size.max()) >= size[at : at + 500, None]] = -1
                near = x[place] - x[place[:, :1]]  # short vectors, whose distances don't drown in rounding
                d = _squared(near, near)
                a, b = np.broadcast_to(place[:, :, None], d.shape), np.broadcast_to(place[:, None], d.shape)
                good = (a >= 0) & (b >= 0) & (a != b) & (d < np.append(far, 0)[a])
                a, b, d = a[good], b[good], d[good]
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b]), pa.array(d)], ["src", "dst", "d"])

    far = edges.groupBy("src").agg(F.max("d").alias("far")).withColumnRenamed("src", "node")
    met = sampled("src", "dst").unionByName(sampled("dst", "src")).distinct()
    met = met.join(nodes.join(far, "node"), "node").repartition("pivot").sortWithinPartitions("pivot")
    new = met.select("pivot", "node", "far", "v").mapInArrow(meet, EDGE_TYPE).filter("src <> dst").withColumn("turn", F.lit(turn))
    return _closest(edges.unionByName(new), DEGREE)


def neighbour_graph(nodes: DataFrame, width: int, n: int) -> DataFrame:
    """``src, dst, d``: the nearest nodes found for each node, after as many rounds as bring something."""
    # Around their centre, vectors keep their distances in single precision.
    sample = sampled_vectors(nodes, width, n)
    centre = sample.mean(0) if len(sample) else np.zeros(width)
    centred = F.zip_with("v", F.lit(centre), lambda x, c: F.coalesce(x, F.lit(0.0)) - c)
    light = nodes.select("node", centred.cast("array<float>").alias("v"))
    edges, turn, changed = stored(first_graph(light, sample - centre, n), "graph"), 0, 1.0
    while changed > FEW:
        turn += 1
        edges = stored(descend(edges, light, width, turn), "graph")
        changed = edges.agg(F.avg((F.col("turn") == turn).cast("double"))).first()[0] or 0.0
    return edges


def search(edges: DataFrame, nodes: DataFrame, starts: DataFrame, width: int, n: int) -> DataFrame:
    """``query, node, d`` of the nodes nearest to each query node that a greedy walk finds.

    All queries take a step at a time: what is next to their nearest open
    nodes is measured where those vectors lie, so only query vectors move.
    """
    parts = -(-n // VISIT) or 1
    part = F.pmod(F.xxhash64("node"), F.lit(parts)).alias("part")
    placed = nodes.select(part, "node", "v")
    around = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    around = stored(around, "neighbours")
    asked = starts.join(nodes, "node").select(F.col("node").alias("query"), F.col("v").alias("q"))

    def measure(queries: pa.Table, own: pa.Table) -> pa.Table:
        ids, x = own.column("node").to_numpy(), dense(own.column("v"), width)
        order = np.argsort(ids)
        out = [[], [], []]
        q = dense(queries.column("q"), width)
        for i, wanted in enumerate(queries.column("wanted").to_pylist()):
            rows = order[np.searchsorted(ids[order], wanted)]
            out[0].append(np.full(len(rows), queries.column("query")[i].as_py()))
            out[1].append(ids[rows])
            out[2].append(np.sqrt(((x[rows] - q[i]) ** 2).sum(1)))
        return pa.table({name: np.concatenate(c) if c else np.zeros(0, t) for name, c, t in zip(("query", "node", "d"), out, ("i8", "i8", "f8"))})

    seen = starts.select(F.col("node").alias("query"), "node", F.lit(0.0).alias("d"), F.lit(0).alias("step"))
    step, nearest = 0, Window.partitionBy("query").orderBy("d", "node")
    opened = stored(seen.select("query", "node"), "walk")
    seen = stored(seen, "walk")
    done = opened
    while True:
        step += 1
        new = opened.join(around, opened["node"] == around["src"]).select("query", F.col("dst").alias("node")).distinct()
        new = new.join(seen.select("query", "node"), ["query", "node"], "left_anti")
        wanted = new.groupBy("query", part).agg(F.collect_list("node").alias("wanted")).join(asked, "query")
        found = wanted.groupBy("part").cogroup(placed.groupBy("part")).applyInArrow(measure, "query long, node long, d double")
        seen = stored(seen.unionByName(found.withColumn("step", F.lit(step))), "walk")
        beam = seen.withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= BEAM)
        opened = stored(beam.join(done, ["query", "node"], "left_anti").select("query", "node"), "walk")
        if opened.isEmpty():
            return seen.select("query", "node", "d")
        done = done.unionByName(opened)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found for each query row, by Euclidean distance.

    ``vectors`` has ``id`` (unique) and ``v``, an array of numbers; rows whose
    ``v`` is null take no part, shorter vectors count as filled up with zeros.
    ``is_query`` is a condition on ``id``. Returns ``query_id, rank, vec_id,
    score``, nearest first, ties to the smaller id, a query's own row left
    out. Distances are exact, in double precision; which rows are found is
    approximate. Equal vectors are one node of the graph, so copies are never
    missed and never crowd out others.
    """
    vectors = vectors.filter("v is not null").select("id", F.col("v").cast("array<double>").alias("v"))
    firsts = vectors.groupBy("v").agg(F.min("id").alias("node"))
    nodes = stored(firsts.select("node", "v"), "vector_nodes")
    n, width = nodes.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(width or 1, 1)
    rows = stored(vectors.join(nodes, "v").select("id", "node"), "vector_copies")
    edges = neighbour_graph(nodes, width, n)
    queries = rows.filter(is_query).withColumnRenamed("id", "query_id")
    found = search(edges, nodes, queries.select("node").distinct(), width, n)
    best = Window.partitionBy("query").orderBy("d", "node")
    found = found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1).drop("n").withColumnRenamed("node", "near")
    by_id = Window.partitionBy("node").orderBy("id")
    copies = rows.withColumn("n", F.row_number().over(by_id)).filter(F.col("n") <= k + 1).select(F.col("node").alias("near"), F.col("id").alias("vec_id"))
    pairs = queries.join(found, queries["node"] == found["query"]).join(copies, "near").filter("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy("d", "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", F.col("d").alias("score"))
