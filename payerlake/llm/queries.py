"""The corpus operators applied to the tables of one folder, with production parameters.

Each function takes a session and the folder of the tables, and returns one
row per document, conversation or result with digests of what its operator
made, so that runs can be compared without moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.llm.chat import format_chats, read_chats
from payerlake.llm.digests import joined_digests
from payerlake.llm.jaccard_join import similar_documents
from payerlake.llm.language import identify_languages
from payerlake.llm.mixing import plan_mix
from payerlake.llm.near_copies import near_copies
from payerlake.llm.neighbours import nearest_neighbours
from payerlake.llm.packing import pack_documents
from payerlake.llm.repeats import remove_repeats
from payerlake.llm.secret_scan import RULES, scan_secrets
from payerlake.llm.tables import read_table, stored
from payerlake.llm.token_counts import token_counts
from payerlake.llm.top_products import top_products
from payerlake.llm.turn_repair import repair_conversations


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts of the three basic kinds, and all spans as text."""
    found = scan_secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        kinds = F.array(*[F.lit(r.kind) for r in RULES])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        F.col("id").alias("doc_id"),
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def finite(vector: str) -> Column:
    """Whether an array is there and all its components are finite numbers."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner products for every twentieth one, in whole 64ths."""
    rows = read_table(spark, folder, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = rows.select(F.col("vec_id").alias("id"), F.when(finite("embedding"), whole).alias("v"))
    return top_products(vectors, F.col("id") % 20 == 0)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings found for every hundredth one."""
    rows = read_table(spark, folder, "embeddings")
    usable = finite("embedding") & F.exists("embedding", lambda x: x != 0)
    vectors = rows.select(F.col("vec_id").alias("id"), F.when(usable, F.col("embedding")).alias("v"))
    return nearest_neighbours(vectors, F.col("id") % 100 == 0)


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Conversations formatted, read back from the output, and digested."""
    read = read_chats(format_chats(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model fitted outside the held-out quarter."""
    return identify_languages(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    plan = plan_mix(read_table(spark, folder, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).cast("long").alias("taken"), "shards"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the strings of 200 bytes that occur more than once, as digests."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["first"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 percent or more."""
    return near_copies(read_table(spark, folder, "documents"))


def repaired_conversations(turns: DataFrame, stretch_rows: int = 512) -> DataFrame:
    """What is wrong with each conversation, the edits that repair it, and a digest of the result."""
    found = stored(repair_conversations(turns, stretch_rows), "repairs")
    counts = ["n_blank", "n_duplicate", "n_truncated", "n_illegal", "cost"]
    audits = F.sort_array(F.collect_list(F.struct("stretch", "audit")))
    totals = found.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in counts], F.array_join(F.transform(audits, lambda a: a["audit"]), "").alias("audit"))
    seen = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))

    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    pieces = found.filter(F.size("turns") > 0).select(F.col("conv_id").alias("key"), F.col("stretch").alias("place"), said.alias("piece"), "whole")
    digests = pieces.filter("whole").select("key", F.sha2("piece", 256).alias("sha256"))
    digests = digests.unionByName(joined_digests(pieces.filter("NOT whole"), "\n")).withColumnRenamed("key", "conv_id")
    return totals.join(seen, "conv_id").join(digests, "conv_id", "left").select(
        "conv_id",
        F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        *[F.col(c).alias(c.removeprefix("n_")) for c in counts],
        "audit",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 90 percent or more."""
    return similar_documents(read_table(spark, folder, "documents"))
