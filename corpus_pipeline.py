"""Corpus preparation in five stages, each reading what the one before has kept.

Toxic documents are dropped, one document stays of each group of near duplicates,
secrets are masked, small sources are repeated, and the texts are packed into
training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlake.llm import chosen_path, mixing, packing, secret_scan, toxicity
from sectorlake.llm.storage import Scratch
from sectorlake.llm.tokens import tokenizer_file

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below one half, or all if none has a label."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit(spark, docs, labels.select("doc_id", F.col("toxic").alias("label")))
    if not model.examples:
        return docs.select(*COLUMNS)
    scored = docs.select(*COLUMNS, toxicity.score(spark, model, "text").alias("toxicity"))
    return scored.where("toxicity < 0.5").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each near-duplicate class."""
    return chosen_path.without_near_duplicates(spark, docs.select(*COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and keys in the texts."""
    found = secret_scan.scan(spark, docs.select(*COLUMNS))
    text = secret_scan.masked(F.col("text"), F.col("secrets"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice."""
    return mixing.mix(spark, docs).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token ids of all texts in sequences of 2048."""
    return packing.pack_documents(spark, docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.table(stage(spark, docs, sf_dir), name)
    return docs
