"""From raw documents to packed training sequences.

The stages drop poor documents, keep one of each group of near-duplicates,
replace personal data, mix the sources to their weights and pack the result.
Each stage works on everything that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import mixing, packing, pii, quality, simhash
from marketlens.llm.storage import Scratch


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.without_poor(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, Scratch(spark, "simhash"), shingle=3, max_bits=3)


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data and secrets, and their new length."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", F.struct(F.lit(1), *[F.col(f"`{c}`") for c in others]).alias("others"))
    new = pii.with_surrogates(rows, Scratch(spark, "pii"), key=pii.session_key(spark), named=pii.session_people(spark))
    columns = {c: F.col(f"others.`{c}`") for c in others} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in others:
        columns["n_chars"] = F.when(F.col("n_replaced") > 0, F.length("text").cast("long")).otherwise(columns["n_chars"])
    return new.select(*[columns[c].alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources uses them."""
    return mixing.mixed(docs, Scratch(spark, "mix"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of training sequences, one row per piece of a document."""
    return packing.pack_documents(docs, ranks_path=packing.default_ranks())


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("personal data", private_documents),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stored before the next one reads it."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
