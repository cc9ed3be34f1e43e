"""Byte-level BPE encoding and decoding by a shuffle of distinct words.

A text is a sequence of words, each with the blank before it.  Every block of documents sends its
distinct words once; each word of the corpus is encoded once, where the messages about it meet;
the ids return to the block and are put together by the words' positions.  Decoding looks ids up
in the table of token bytes.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from fareline.llm.blocks import (
    buckets, expand, expand_words, finished, opened, packed_blocks, squeeze, squeeze_words)

#: How the rank files' vocabulary splits text before merging: contractions, then runs of letters,
#: digits or other signs with one blank before them, then blanks.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# No match of the pattern reaches across a blank that a visible sign follows, so texts can be cut
# there and each part encoded by itself.
_CUT = re.compile(r" (?=\S)")


def read_ranks(path: str) -> bytes:
    """The bytes of a rank file: one line per token, its bytes in base64 and its id."""
    with open(path, "rb") as file:
        return file.read()


def token_bytes(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


@lru_cache(2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=token_bytes(ranks), special_tokens={})


@lru_cache(2)
def _by_id(ranks: bytes) -> list[bytes]:
    table = token_bytes(ranks)
    out = [b""] * (max(table.values(), default=-1) + 1)
    for token, rank in table.items():
        out[rank] = token
    return out


def words_of(text: str) -> list[str]:
    """The parts of a text that are encoded alone; joined, they are the text."""
    first, *rest = _CUT.split(text)
    return [first, *[" " + part for part in rest]] if text else []


def _texts(block: pa.Table) -> tuple[np.ndarray, Iterator[list[str]]]:
    ids, starts, data = opened(block)
    raw = data.tobytes()
    return ids, (words_of(raw[a:b].decode()) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()))


def _by_bucket(texts: Iterator[list[str]], n: int) -> dict[int, list[str]]:
    """A block's distinct words by bucket, in order of first use."""
    distinct: dict[str, None] = {}
    for words in texts:
        distinct.update(dict.fromkeys(words))
    out: dict[int, list[str]] = {}
    for word in distinct:
        out.setdefault(zlib.crc32(word.encode()) % n, []).append(word)
    return out


def _asked(block: pa.Table, n: int) -> pa.Table:
    asked = _by_bucket(_texts(block)[1], n)
    return pa.table({"block": pa.array([block["block"][0].as_py()] * len(asked), pa.int64()),
                     "bucket": pa.array(list(asked), pa.int32()),
                     "words": pa.array(map(squeeze_words, asked.values()), pa.binary())})


def _encoded(messages: pa.Table, ranks, pattern: str) -> pa.Table:
    encode = _encoding(ranks.value, pattern).encode_ordinary
    known: dict[str, np.ndarray] = {}
    ids, lengths = [], []
    for message in messages["words"]:
        words = expand_words(message.as_py())
        for word in words:
            if word not in known:
                known[word] = encode(word)
        found = [known[word] for word in words]
        lengths.append(squeeze(np.fromiter(map(len, found), np.uint32, len(found))))
        ids.append(squeeze(np.fromiter((i for own in found for i in own), np.uint32)))
    return pa.table({"block": messages["block"], "bucket": messages["bucket"],
                     "lengths": pa.array(lengths, pa.binary()), "ids": pa.array(ids, pa.binary())})


def _assembled(block: pa.Table, answers: pa.Table, n: int) -> pa.Table:
    asked = _by_bucket(_texts(block)[1], n)
    known: dict[str, bytes] = {}
    for bucket, lengths, ids in zip(*(answers[c].to_pylist() for c in ("bucket", "lengths", "ids"))):
        raw = expand(ids).tobytes()
        ends = np.cumsum(expand(lengths, np.uint32), dtype=np.int64) * 4
        first = 0
        for word, end in zip(asked[bucket], ends.tolist()):
            known[word] = raw[first:end]
            first = end
    doc_ids, texts = _texts(block)
    return pa.table({"doc_id": pa.array(doc_ids),
                     "ids": pa.array([b"".join(map(known.__getitem__, words)) for words in texts], pa.binary())})


def encode(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids): each text's token ids as little-endian unsigned 32-bit integers, as the
    rank file's tokenizer gives them without special tokens.  Null and empty texts have none."""
    blocks, n = packed_blocks(docs, id_col, text_col), buckets(docs)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    asked = blocks.groupBy("block").applyInArrow(lambda block: _asked(block, n), "block long, bucket int, words binary")
    answers = asked.groupBy("bucket").applyInArrow(
        lambda messages: _encoded(messages, shared, pattern),
        "block long, bucket int, lengths binary, ids binary")
    return finished(blocks, answers, lambda block, answers: _assembled(block, answers, n), "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: bytes, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that each row's ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _by_id(shared.value)
        for batch in batches:
            texts = [None if ids is None else b"".join(map(table.__getitem__, np.frombuffer(ids, np.uint32).tolist()))
                     for ids in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decoded, f"{schema}, decoded binary")
