"""The operators applied to a data folder's tables, each with its production parameters.

Every function takes (spark, data_dir) and returns the whole result as a DataFrame.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import (
    alignment, binary_search, bpe, chat, collocations, context_tree, html_text, language, lattice, minhash, packing, repeats, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the fold that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"))


def document_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of all documents, and the text that they decode to, as digests."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = bpe.decode(bpe.encode(_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum
    of its token ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    packed = packing.packed_documents(_table(spark, data_dir, "documents"), tokenizer, end_id=1)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of two thirds of them."""
    docs, held_out = _table(spark, data_dir, "documents"), _held_out(3, 1)
    lexicon = toxicity.learn(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.with_toxicity(docs.select("doc_id", "text"), lexicon, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.DECISION).cast("int").alias("predicted"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents, learned from three quarters of them."""
    docs, held_out = _table(spark, data_dir, "documents"), _held_out(4, 2)
    filters = language.learn(docs.where(~held_out))
    found = language.with_language(docs.select("doc_id", "text"), filters, score="score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, learned in zip(batch.column("formatted").to_pylist(), batch.column("learned").to_pylist()):
            raw = text.encode()
            turns = chat.read_chat(raw)
            masked = b"".join(chat.unescape(raw[s["start"]:s["end"]]) for s in learned)
            rows.append((len(turns), hashlib.sha256(b"".join(b"%b\n%b\n" % t for t in turns)).hexdigest(),
                         len(masked.decode()), hashlib.sha256(masked).hexdigest(), len(text)))
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(types))],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the result back, and return digests of what was read."""
    return chat.format_chats(conversations).mapInArrow(
        _read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return lattice.near_vectors(_table(spark, data_dir, "embeddings"))


def document_log_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of all documents under a byte model learned from six sevenths of them,
    beside a unigram word model's."""
    held_out = _held_out(7, 2)
    scored = context_tree.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without passages that an earlier one has."""
    cleaned = repeats.without_repeats(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest binary codes among all embeddings for every hundredth one."""
    codes = binary_search.with_codes(_table(spark, data_dir, "embeddings"))
    found = binary_search.nearest_codes(codes, codes.where("id % 100 = 0"), k=10)
    return found.withColumnRenamed("id", "vec_id")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's strongest phrases of two and three words among all documents."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return html_text.with_main_text(_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in all documents, the groups as a digest."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as pieces:
        aligned = alignment.align(_table(spark, data_dir, "documents"),
                                  bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), pieces.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
