"""From raw documents to packed training sequences.

``run(spark, data_dir)`` applies :data:`STAGES` to the folder's documents.  Each stage gets all
documents that the one before kept, as a table written and read again, and returns documents of
the same columns; the last returns the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import language, minhash, packing, repeats, toxicity
from fareline.llm.texts import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity lexicon rejects."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    scored = toxicity.with_toxicity(docs, toxicity.learn(docs, labels), "toxicity_score")
    return scored.where(F.col("toxicity_score") < toxicity.DECISION).select(*docs.columns)


def drop_unreadable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language; a document without a language gets the one it is found in.

    If no document has a language, none can be found: texts with a letter stay as they are."""
    filters = language.learn(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.with_language(docs, filters, "lang_found", "lang_found_score", strict=True)
    return (found.where(F.col("lang_found") != language.UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "lang_found")).select(*docs.columns))


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest row of each id; rows without an id are left out."""
    docs = docs.where("doc_id is not null")
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    others = [c for c in docs.columns if c != "doc_id"]
    first = docs.groupBy("doc_id").agg(F.min(F.struct(*others)).alias("row"))
    return Scratch(docs.sparkSession, "distinct-documents").keep(
        first.select("doc_id", "row.*").select(*docs.columns), "documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each document.

    The later stages join on the id, so a document without one is dropped here."""
    docs = one_row_per_id(docs)
    kept = minhash.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has out of the texts."""
    cut = repeats.without_repeats(docs, as_text=True).select("doc_id", F.col("kept").alias("text"))
    return (docs.drop("text").join(cut, "doc_id").withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.packed_documents(docs, file.read(), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of ``data_dir``'s documents."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    scratch = Scratch(spark, "corpus-pipeline")
    for name, stage in STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
