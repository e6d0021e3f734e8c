"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept; ``run`` stores
what each returns and hands that on. All but the last return documents with
their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.llm.language import UNKNOWN, learned, lettered, predict
from payerlake.llm.mixing import mix
from payerlake.llm.near_copies import near_copies
from payerlake.llm.packing import pack_documents
from payerlake.llm.queries import tokenizer_path
from payerlake.llm.secret_scan import redact, scan_secrets
from payerlake.llm.tables import read_table, stored


def row_key() -> Column:
    """A number for a document by which only real copies are alike; ids can be missing or shared."""
    return F.xxhash64("doc_id", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognizable language; fill in ``lang`` where it is missing.

    Without labelled documents to learn from, all texts with letters stay, and ``lang`` as it is.
    """
    model = learned(docs)
    if model is None:
        return docs.filter(lettered(docs["text"]))
    found = predict(docs.select(row_key().alias("doc_id"), "text"), model).filter(F.col("lang_pred") != UNKNOWN)
    found = found.select(F.col("doc_id").alias("_key"), F.col("lang_pred").alias("_lang")).dropDuplicates(["_key"])
    joined = docs.withColumn("_key", row_key()).join(found, "_key")
    return joined.withColumn("lang", F.coalesce("lang", "_lang")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    keyed = docs.withColumn("_key", row_key())
    groups = near_copies(keyed.select(F.col("_key").alias("doc_id"), "text"), percent=80)
    groups = groups.select(F.col("doc_id").alias("_key"), "component_id").join(keyed.select("_key", "doc_id"), "_key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first._key")
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key", "doc_id", "text"]).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts; the rest of each document stays as it is."""
    clean = scan_secrets(docs).withColumn("text", redact(F.col("text"), F.col("spans")))
    columns = {"doc_id": F.col("id"), "text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return clean.select([columns.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some twice, so that sources have their target weights."""
    keyed = docs.select(row_key().alias("doc_id"), F.col("doc_id").alias("_id"), *[c for c in docs.columns if c != "doc_id"])
    return mix(keyed).drop("doc_id").withColumnRenamed("_id", "doc_id").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
