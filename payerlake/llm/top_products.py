"""Exact top-k search by inner product.

Vectors are sorted by length into blocks. A first pass over the block of the
longest ones gives each query a score to beat. Other blocks are visited only
if length alone allows a better score; within one, vectors are rotated so
that the first coordinates hold most of the variance, partial sums are taken
over these, and the Cauchy-Schwarz bound on the rest rules most vectors out
before any exact score is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payerlake.llm.tables import dense, stored

BLOCK = 2048  # vectors per block
CHUNK = 1024  # vectors whose partial sums are taken at once
HEAD = 16  # rotated coordinates in the partial sums
NO_FLOOR = -(1 << 62)
FOUND_TYPE = "query_id long, vec_id long, score long"


def _chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, floors and zero-filled vectors of up to BLOCK rows (``id, floor, v``) at a time."""
    kept = [np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros((0, width), "i8")]
    for batch in chain(batches, [None]):
        if batch is not None and len(batch):
            new = (batch.column(0).to_numpy(), batch.column(1).to_numpy(), dense(batch.column(2), width, "i8"))
            kept = [np.concatenate(pair) for pair in zip(kept, new)]
        while len(kept[0]) >= BLOCK or batch is None and len(kept[0]):
            yield tuple(x[:BLOCK] for x in kept)
            kept = [x[BLOCK:] for x in kept]


def candidate_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """``block, longest, ids, vectors``: rows ``id, floor, v`` packed in the order they have in each partition."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, x in _chunks(batches, width):
            longest = float(np.sqrt((x.astype(float) ** 2).sum(1).max()))
            yield pa.RecordBatch.from_pylist([{"block": int(ids[0]), "longest": longest, "ids": ids.tobytes(), "vectors": x.tobytes()}])

    return vectors.select("id", "floor", "v").mapInArrow(packed, "block long, longest double, ids binary, vectors binary")


def query_blocks(queries: DataFrame, width: int, visited: list[tuple[int, float]]) -> DataFrame:
    """Packed queries, one row for each of the ``visited`` blocks that may hold a better score than their floors."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, floors, q in _chunks(batches, width):
            reach = np.sqrt((q.astype(float) ** 2).sum(1)) * (1 + 1e-9)
            for block, longest in visited:
                open_ = reach * longest + 1e-6 >= floors
                if open_.any():
                    yield pa.RecordBatch.from_pylist(
                        [{"block": block, "query_ids": ids[open_].tobytes(), "queries": q[open_].tobytes(), "floors": floors[open_].tobytes()}]
                    )

    return queries.select("id", "floor", "v").mapInArrow(packed, "block long, query_ids binary, queries binary, floors binary")


def rotation_of(blocks: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all candidates, strongest first, from summed ``width`` x ``width`` products."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for row in batch.column(0):
                x = np.frombuffer(row.as_py(), "i8").reshape(-1, width).astype(float)
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    sums = blocks.select("vectors").mapInArrow(products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    gram = np.zeros(width * width)
    for row in sums.collect():
        gram[row["cell"]] = row["value"]
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


def search_block(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, x: np.ndarray, ids: np.ndarray, rotation: np.ndarray, k: int):
    """The best ``k`` of one block for each query, as (query row, vector row, score), and none below ``floor``.

    ``x`` has falling lengths. A vector that merely equals the score to beat is kept: it may win by its id.
    """
    floats, q = x.astype(float) @ rotation, queries.astype(float) @ rotation
    rest_x = np.sqrt((floats[:, HEAD:] ** 2).sum(1))
    rest_q = np.sqrt((q[:, HEAD:] ** 2).sum(1))
    length_x, length_q = np.sqrt((floats**2).sum(1)), np.sqrt((q**2).sum(1))
    slack = 1e-9 * length_q * (length_x[0] if len(x) else 0) + 1e-6
    floor = floor.astype(float)
    best = [np.zeros((0, 2), "i8") for _ in queries]
    for start in range(0, len(x), CHUNK):
        part = slice(start, start + CHUNK)
        alive = np.flatnonzero(length_q * length_x[start] + slack >= floor)
        if not len(alive):
            break
        bound = q[alive, :HEAD] @ floats[part, :HEAD].T + np.outer(rest_q[alive], rest_x[part])
        for i, able in zip(alive, bound + slack[alive, None] >= floor[alive, None]):
            rows = np.flatnonzero(able) + start
            rows = rows[ids[rows] != query_ids[i]]
            if not len(rows):
                continue
            found = np.concatenate([best[i], np.stack([x[rows] @ queries[i], rows], 1)])
            best[i] = found[np.lexsort((ids[found[:, 1]], -found[:, 0]))][:k]
            if len(best[i]) == k:
                floor[i] = max(floor[i], best[i][-1, 0])
    return [(i, row, score) for i, found in enumerate(best) for score, row in found]


def _search(queries: DataFrame, blocks: DataFrame, rotation: np.ndarray, k: int) -> DataFrame:
    width = len(rotation)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(len(batch)):
                query_ids, q, floors, ids, x = (np.frombuffer(batch.column(c)[r].as_py(), "i8") for c in range(5))
                found = search_block(q.reshape(-1, width), query_ids, floors, x.reshape(-1, width), ids, rotation, k)
                i, row, score = (np.array(c, "i8") for c in (zip(*found) if found else ([], [], [])))
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[i]), pa.array(ids[row]), pa.array(score)], ["query_id", "vec_id", "score"])

    pairs = queries.join(blocks, "block").select("query_ids", "queries", "floors", "ids", "vectors")
    return pairs.mapInArrow(search, FOUND_TYPE)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner products for each query row, exactly.

    ``vectors`` has ``id`` and ``v``, an array of whole numbers; ``is_query`` is
    a condition on ``id``. Rows whose ``id`` or ``v`` is null take no part; rows
    that share an id count as one, with the least of their vectors. Shorter
    vectors count as filled up with zeros. Returns ``query_id, rank, vec_id,
    score``, ties to the smaller id, a query's own row left out.
    Scores must fit a 64-bit integer. The driver holds one id and one length
    for each block of 2,048 vectors.
    """
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    vectors = stored(vectors.filter("id is not null and v is not null").groupBy("id").agg(F.min("v").alias("v")), "vectors")
    vectors = vectors.select("id", "v", squares.alias("squares"), F.lit(NO_FLOOR).alias("floor"))
    n, width = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(width or 1, 1)
    order = [F.desc("squares"), F.col("id")]
    ranged = vectors.repartitionByRange(-(-n // BLOCK) or 1, *order).sortWithinPartitions(*order)
    blocks = stored(candidate_blocks(ranged, width), "vector_blocks")
    lengths = [tuple(r) for r in blocks.select("block", "longest").orderBy(F.desc("longest"), "block").collect()]
    rotation = rotation_of(blocks, width)
    queries = vectors.filter(is_query)
    first = stored(_best(_search(query_blocks(queries, width, lengths[:1]), blocks, rotation, k), k), "first_scores")
    beaten = first.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("beaten"))
    queries = queries.join(beaten, "id", "left").withColumn("floor", F.coalesce("beaten", "floor"))
    rest = _search(query_blocks(queries, width, lengths[1:]), blocks, rotation, k)
    return _best(first.drop("rank").unionByName(rest), k).select("query_id", "rank", "vec_id", "score")
