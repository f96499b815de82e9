"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns documents
with the same columns; the last one returns their pieces, as token ids, in training
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seabound.llm import language_id
from seabound.llm.line_dedup import drop_repeated_lines
from seabound.llm.mixture import mix, repeated
from seabound.llm.near_duplicates import near_duplicates
from seabound.llm.packing import pack, token_pieces
from seabound.llm.queries import BYTE_BPE, share_package, table, tokenizer_file, turning_weights
from seabound.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that have a language; those without text or letters go."""
    share_package(spark)
    model = language_id.train(docs, F.lit(True))
    return language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNDETERMINED).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many documents repeat out of all but one of them."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of equal rows."""
    gone = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample the documents of each source up to its share of the mix."""
    return repeated(mix(docs, turning_weights)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the tokenized documents into pieces and place them in training sequences."""
    return pack(token_pieces(docs, tokenizer_file(BYTE_BPE)))


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, storing what each one keeps."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
