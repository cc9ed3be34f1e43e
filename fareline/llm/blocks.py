"""Blocks of documents that ask for facts about the whole corpus.

A fact about an item (a word, an n-gram) that depends on all documents cannot be broadcast, since
the items grow with the corpus, and one row per occurrence would be many times the input.  So
documents are packed into blocks of bounded size.  A block sends each of its distinct items once,
packed into one message per bucket of items; the bucket sees that item's messages from all blocks
and answers each; block and answers then meet to finish the block's documents.  No document and
no frequent item is ever a hot key: an item costs one entry per block that has it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.texts import spans, text_bytes

BLOCK_BYTES = 12 << 20
#: Finished documents leave a block in batches of so many rows, so that no step holds them all.
BATCH_ROWS = 512
BLOCK_SCHEMA = "block long, ids binary, marks binary, starts binary, data binary"


_CODEC = pa.Codec("zstd", 6)


def squeeze(values: np.ndarray | bytes) -> bytes:
    """Compressed bytes of an array, its length first."""
    raw = np.ascontiguousarray(values).tobytes() if isinstance(values, np.ndarray) else values
    return len(raw).to_bytes(8, "little") + _CODEC.compress(raw, asbytes=True)


def expand(packed: bytes, dtype=np.uint8) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True), dtype)


def squeeze_words(words: list[str]) -> bytes:
    """Compressed texts: their number, their lengths, then their bytes."""
    data, starts = text_bytes(pa.array(words, pa.large_string()))
    return squeeze(len(words).to_bytes(8, "little") + np.diff(starts).astype(np.uint32).tobytes()
                   + data.tobytes())


def expand_words(packed: bytes) -> list[str]:
    raw = expand(packed)
    n = int(raw[:8].view(np.int64)[0])
    offsets = np.zeros(n + 1, np.int64)
    np.cumsum(raw[8:8 + 4 * n].view(np.uint32), out=offsets[1:])
    return pa.LargeStringArray.from_buffers(
        n, pa.py_buffer(offsets), pa.py_buffer(raw[8 + 4 * n:])).to_pylist()


def _packed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    task, count = TaskContext.get().partitionId() << 32, 0
    held: list[tuple[np.ndarray, ...]] = []

    def block() -> pa.RecordBatch:
        ids, marks, sizes, data = (np.concatenate(parts) for parts in zip(*held))
        starts = np.append(0, np.cumsum(sizes)).astype(np.int64)
        packed = [pa.array([squeeze(part)], pa.binary()) for part in (ids, marks, starts, data)]
        return pa.RecordBatch.from_arrays([pa.array([task + count], pa.int64()), *packed],
                                          ["block", "ids", "marks", "starts", "data"])

    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
        marks = batch.column("mark").to_numpy(zero_copy_only=False).astype(bool)
        data, starts = text_bytes(batch.column("text"))
        for first, end in spans(starts, size):
            held.append((ids[first:end], marks[first:end], np.diff(starts[first:end + 1]),
                         data[starts[first]:starts[end]].copy()))
            if sum(len(h[3]) for h in held) >= size // 2:
                yield block()
                held, count = [], count + 1
    if held:
        yield block()


def packed_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  mark: Column | None = None, size: int = BLOCK_BYTES) -> DataFrame:
    """One row per block of about ``size`` bytes of text, dealt out by block.  ``mark`` is a
    condition that is kept for each document."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.lit(False) if mark is None else mark, F.lit(False)).alias("mark"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.mapInArrow(partial(_packed, size=size), BLOCK_SCHEMA).repartition(partitions, "block")


def opened(block: pa.Table, row: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, starts, bytes) of a block's documents."""
    return (expand(block["ids"][row].as_py(), np.int64), expand(block["starts"][row].as_py(), np.int64),
            expand(block["data"][row].as_py()))


def buckets(df: DataFrame) -> int:
    """Item buckets: a few per shuffle partition, which the session sizes for its data."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def finished(blocks: DataFrame, answers: DataFrame, finish: Callable[[pa.Table, pa.Table], pa.Table],
             schema: str) -> DataFrame:
    """Bring each block together with the answers to its messages."""

    def in_batches(block, own):
        rows = finish(block, own).combine_chunks()
        return pa.Table.from_batches(rows.to_batches(max_chunksize=BATCH_ROWS), rows.schema)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(in_batches, schema)
