"""The operators applied to a folder of corpus tables.

Each job takes ``(spark, tables_dir)``, reads whole tables and returns a digest of
the operator's result, one row per document, piece or query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlake.llm import chosen_path, cover_tree, gated_lm, language_id, line_frequency, mixing, packing, secret_scan, simple8b, toxicity
from sectorlake.llm.tokens import tokenizer_file


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 token ids."""
    return packing.pack_documents(spark, table(spark, tables_dir, "documents"),
                                  tokenizer_file("word_bpe_49k.json"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to compressed token files and read them back."""
    return simple8b.encode_documents(spark, table(spark, tables_dir, "documents"),
                                     tokenizer_file("byte_bpe_50k.json"))


def fold(folds: int) -> Column:
    """Remainder of the checksum of the document id, to set documents apart."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; those of fold 0 of 5 are held out of the fit."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(fold(5) != 0)
    model = toxicity.fit(spark, docs, labels.select("doc_id", F.col("toxic").alias("label")))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"),
                         toxicity.score(spark, model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; those of fold 2 of 4 are held out of the fit."""
    docs = table(spark, tables_dir, "documents")
    models = language_id.fit(docs.where(fold(4) != 2))
    return (language_id.identify(spark, docs, models)
            .select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score",
                    "cross_entropy", "accepted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best inner products for every 50th vector, over vectors scaled to integers."""
    scaled = F.transform("embedding", lambda x: 256 * x.cast("double"))
    vectors = (table(spark, tables_dir, "embeddings").select("vec_id", scaled.alias("vector"))
               .where(cover_tree.usable(F.col("vector")))
               .withColumn("vector", F.transform("vector", lambda x: F.floor(x))))
    return cover_tree.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return chosen_path.near_duplicates(spark, table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base rules, their digest and all spans."""
    found = secret_scan.scan(spark, table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "secrets")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda x: x["place"] < len(secret_scan.BASE_RULES))
    return found.select("doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
                        number("hex").alias("n_hex"), F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document, and whether it passes them and keeps its lines."""
    docs = table(spark, tables_dir, "documents")
    measured = docs.select("doc_id", line_frequency.document_key().alias("document"), line_frequency.text_measures(F.col("text")).alias("m")).select(
        "doc_id", "document", "m.of_words.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.of_words.n_repeat_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    verdicts = line_frequency.line_verdicts(spark, docs).select("document", "kept_share", "depleted")
    return (measured.withColumn("base_failed", failed).join(verdicts, "document", "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("depleted", F.lit(False)))
            .withColumn("kept_share", F.coalesce("kept_share", F.lit(1.0))).drop("depleted", "document"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents repeated so that small sources weigh more, in their order of reading."""
    docs = table(spark, tables_dir, "documents")
    return mixing.mix(spark, docs).select("doc_id", "source", "mix_epoch", "mix_turn",
                                          mixing.token_count().alias("tokens"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document; those of fold 1 of 5 are held out."""
    docs = table(spark, tables_dir, "documents")
    return (gated_lm.score_documents(spark, docs, docs.where(fold(5) != 1))
            .withColumn("held_out", fold(5) == 1))
