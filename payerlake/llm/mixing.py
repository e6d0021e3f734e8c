"""Mixing sources to target weights.

Each source's documents are dealt into blocks by a hash, which permutes them.
A source's target says how many of its blocks the mix draws, a second time
once all were drawn. A splitting tree shares these exact block quotas among
the output shards: each node halves its shards and draws the left half's
blocks from the node's by the multivariate hypergeometric distribution, so
every shard is a fair sample and all quotas add up. Shards then take disjoint
runs of the permuted blocks and shuffle their documents locally.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payerlake.llm.tables import WORD, stored


def target_sizes(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Share ``share * sum(sizes)`` by weight; none gets over ``most`` times its size.

    What a source can't take is shared again by weight among the others.
    """
    total, capped = share * sum(sizes), set()
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        rest = total - sum(most * sizes[i] for i in capped)
        unit = rest / sum(weights[i] for i in free) if free else 0.0
        over = {i for i in free if weights[i] * unit > most * sizes[i]}
        if not over:
            return [most * sizes[i] if i in capped else weights[i] * unit for i in range(len(sizes))]
        capped |= over


def split_quotas(quotas: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source that each shard takes: one row per shard, columns adding up to ``quotas``."""
    rng, out = np.random.default_rng(seed), np.zeros((shards, len(quotas)), "i8")
    nodes = [(0, shards, np.array(quotas, "i8"))]
    while nodes:
        first, last, blocks = nodes.pop()
        if last - first == 1:
            out[first] = blocks
            continue
        middle = (first + last) // 2
        drawn = int(blocks.sum()) * (middle - first) // (last - first)
        left = rng.multivariate_hypergeometric(blocks, drawn, method="marginals") if len(blocks) else blocks
        nodes += [(first, middle, left), (middle, last, blocks - left)]
    return out


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    shards: int = 64,
    blocks: int = 1024,
    seed: int = 7,
) -> DataFrame:
    """Decide how often, and into which shards, the mix takes each document.

    Takes ``doc_id, source, text``; returns ``doc_id, size, source, source_size,
    target, shards``, one row per input row. ``size`` counts words (null text:
    0). Sources in code-point order, null last, get ``weights`` in turn.
    ``shards`` lists the output shards that get a copy, at most ``most``
    rounded up. Whole documents are taken, so a source meets its target to
    within half a document. The same rows and seed give the same mix; of
    repeated rows each is taken on its own.

    Only one row per source reaches the driver: sources are what the weights
    are stated for, so they are few. Documents never do.
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select(
            docs["doc_id"].alias("doc_id"),
            docs["source"].cast("string").alias("source"),
            F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumns({"order": F.xxhash64("doc_id", F.lit(seed)), "block": F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(blocks))}),
        "mix_sizes",
    )
    sums = stored(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "mix_blocks")
    sources = sums.groupBy("source").agg(F.sum("words").alias("words"), F.count("*").alias("blocks")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = target_sizes([r["words"] for r in sources], [weights[i % len(weights)] for i in range(len(sources))], share, most)
    passes = [int(t / r["words"] + 1e-9) if r["words"] else 0 for r, t in zip(sources, targets)]
    rows = [(r["source"], r["words"], r["blocks"], t, p, t - p * r["words"]) for r, t, p in zip(sources, targets, passes)]
    kind = "source string, source_size long, n_blocks long, target double, passes int, rest double"
    by_source = spark.createDataFrame(rows, kind)

    # A source's blocks in order: drawn whole up to the rest of the target, one in part.
    in_order = Window.partitionBy("source").orderBy("block")
    ranked = sums.withColumns(
        {"rank": F.row_number().over(in_order) - 1, "before": F.sum("words").over(in_order) - F.col("words")}
    )
    ranked = ranked.join(by_source, ranked["source"].eqNullSafe(by_source["source"])).drop(by_source["source"])
    ranked = stored(ranked.withColumn("room", F.col("rest") - F.col("before")).drop("before", "rest"), "mix_ranks")
    partly = {r["source"]: r["n"] for r in ranked.filter("room > 0").groupBy("source").agg(F.count("*").alias("n")).collect()}
    quotas = split_quotas([p * r["blocks"] + partly.get(r["source"], 0) for r, p in zip(sources, passes)], shards, seed)
    ends = [(r["source"], [int(x) for x in np.cumsum(quotas[:, i])]) for i, r in enumerate(sources)]
    ends = spark.createDataFrame(ends, "source string, ends array<long>")
    ranked = ranked.join(ends, ranked["source"].eqNullSafe(ends["source"])).drop(ends["source"])

    def shard_of(draw: Column) -> Column:
        return F.size(F.filter("ends", lambda end: end <= draw))

    block = ranked.select(
        F.col("source").alias("s"), F.col("block").alias("b"), "words", "source_size", "target", "room",
        F.transform(F.expr("sequence(0, passes)"), lambda k: shard_of(k * F.col("n_blocks") + F.col("rank"))).alias("draws"),
    )
    placed = sized.join(block, sized["source"].eqNullSafe(block["s"]) & (sized["block"] == block["b"]))
    # Only the one block of each source that is drawn in part needs its documents in order.
    part = (F.col("room") > 0) & (F.col("room") < F.col("words"))
    within = Window.partitionBy("source", "block").orderBy("order", "doc_id", "size")
    cut = placed.filter(part).withColumn("taken", F.sum("size").over(within) - F.col("size") / 2 <= F.col("room"))
    whole = placed.filter(~part).withColumn("taken", F.col("room") >= F.col("words"))
    return whole.unionByName(cut).select(
        "doc_id", "size", "source", "source_size", "target",
        F.when(F.col("taken"), F.col("draws")).otherwise(F.slice("draws", 1, F.size("draws") - 1)).alias("shards"),
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as taken, shard after shard, shuffled within each.

    ``docs`` has one row per ``doc_id``; options are those of :func:`plan_mix`.
    """
    plan = plan_mix(docs, **options).select(F.col("doc_id").alias("_mix_id"), F.explode("shards").alias("_mix_shard"))
    rows = docs.join(plan, docs["doc_id"] == plan["_mix_id"])
    rows = rows.withColumn("_mix_order", F.xxhash64("_mix_id", "_mix_shard"))
    rows = rows.repartitionByRange("_mix_shard", "_mix_order").sortWithinPartitions("_mix_shard", "_mix_order")
    return rows.drop("_mix_id", "_mix_shard", "_mix_order")
