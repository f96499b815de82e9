"""The corpus jobs, one function per job: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seabound.llm import language_id, toxicity
from seabound.llm.fill_middle import fill_in_middle, restored
from seabound.llm.jaccard_join import similar_sets
from seabound.llm.license_scan import scan_licenses
from seabound.llm.line_dedup import drop_repeated_lines
from seabound.llm.mixture import mix
from seabound.llm.near_duplicates import near_duplicates
from seabound.llm.packing import pack, token_pieces
from seabound.llm.spot_signatures import as_text, likeness, signatures, with_next
from seabound.llm.token_counts import count_tokens, unigram_pieces
from seabound.llm.vector_search import top_k
from seabound.llm.whitening import whiten

BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def share_package(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package from where the driver found it."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table."""
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def turning_weights(sources: list[str | None]) -> list[int]:
    """Weights 3, 1, 2, repeating, in the order of the sources."""
    return [(3, 1, 2)[i % 3] for i in range(len(sources))]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from each document."""
    return mix(table(spark, folder, "documents").select("doc_id", "source", "text"), turning_weights).select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens, and a digest of its ids."""
    packed = pack(token_pieces(table(spark, folder, "documents"), tokenizer_file(BYTE_BPE)))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and which document of each group stays."""
    return near_duplicates(table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because many documents repeat them, and a digest of the rest."""
    cleaned = drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def held_out() -> Column:
    """Whether a document is kept out of training, to measure the models on it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model trained on the documents that are not held out."""
    docs = table(spark, folder, "documents")
    model = language_id.train(docs, ~held_out())
    return language_id.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model trained on the labels that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, folder, "labels"), ~held_out())
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar vectors of every fiftieth vector, over all vectors."""
    vectors = table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices that the documents contain."""
    return scan_licenses(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how like it stay an edited copy and the next document.

    The edited copy ends in the beginning of the next document, from half its length on.
    """
    edited = F.concat(F.expr("left(text, n_chars - n_chars div 2)"), F.expr("left(next_text, n_chars div 2)"))
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs, {"spots": signatures(F.col("text")), "n_chars": F.char_length("text")}).withColumn("edited", edited)
    rows = rows.withColumn("edited_spots", signatures(F.col("edited")))
    return rows.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("spots")).alias("fingerprint"),
        as_text(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document under a unigram vocabulary."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, unigram_pieces(tokenizer_file(PIECES))).select("doc_id", "n_tokens")


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and rearranged for fill-in-the-middle training, and digests of the new and restored text."""
    moved = fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the sixteen strongest principal directions, one row per direction."""
    white = whiten(table(spark, folder, "embeddings"))
    rows = white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")


def similar_document_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document over links between five-word shingle sets that are at least 80 % alike."""
    return similar_sets(table(spark, folder, "documents"))
