"""Chat conversations as training text, assembled column by column.

A turn reads ``<|turn|>role<|text|>text<|end|>``.  Inside roles and texts every ``<|`` is written
``<\\|`` (with one backslash more if there are some already), so no text can end its own turn or
start another, and reading back restores each text exactly.  The assistant's texts are the parts
that a model learns from; their byte spans come with the formatted text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.texts import text_bytes

TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>"
LEARNED_ROLE = "assistant"

_TURN = re.compile(rb"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
_ESCAPED = re.compile(rb"<(\\*)\\\|")

FORMATTED = "conv_id long, formatted string, learned array<struct<start: long, end: long>>"
_LEARNED = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _escaped(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return text_bytes(pc.replace_substring_regex(pc.fill_null(column, ""), r"<(\\*)\|", r"<\1\\|"))


def unescape(text: bytes) -> bytes:
    return _ESCAPED.sub(rb"<\1|", text)


def assemble(rows: pa.Table) -> pa.RecordBatch:
    """Format whole conversations, whose rows stand together and in order.  All lengths and places
    are computed first; then every header and content is copied into one buffer."""
    n = len(rows)
    parts = [TURN, _escaped(rows["role"].combine_chunks()), TEXT, _escaped(rows["text"].combine_chunks()), END]
    sizes = np.stack([np.full(n, len(p)) if isinstance(p, bytes) else np.diff(p[1]) for p in parts], axis=1)
    ends = np.cumsum(sizes.ravel()).reshape(n, len(parts))
    begins = ends - sizes
    out = np.empty(int(ends[-1, -1]) if n else 0, np.uint8)
    for k, part in enumerate(parts):
        if isinstance(part, bytes):
            out[begins[:, k, None] + np.arange(len(part))] = np.frombuffer(part, np.uint8)
        else:
            data, starts = part
            out[np.arange(len(data)) + np.repeat(begins[:, k] - starts[:-1], sizes[:, k])] = data
    ids = rows["conv_id"].to_numpy()
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if n else np.zeros(0, np.int64)
    offsets = np.append(begins[first, 0], len(out))
    learned = np.flatnonzero(pc.fill_null(pc.equal(rows["role"], LEARNED_ROLE), False).to_numpy())
    shift = np.repeat(offsets[:-1], np.diff(np.append(first, n)))[learned]
    masks = pa.StructArray.from_arrays([begins[learned, 3] - shift, ends[learned, 3] - shift], ["start", "end"])
    texts = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[first]), texts.cast(pa.string()),
         pa.ListArray.from_arrays(np.searchsorted(learned, np.append(first, n)).astype(np.int32), masks).cast(_LEARNED)],
        ["conv_id", "formatted", "learned"])


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []  # rows of the conversation that the last batch ended in
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_numpy()
        last = int(np.searchsorted(ids, ids[-1]))
        if last or (held and held[-1].column("conv_id")[0].as_py() != ids[0]):
            yield assemble(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield assemble(pa.Table.from_batches(held))


def format_chats(conversations: DataFrame) -> DataFrame:
    """(conv_id, formatted, learned) for each conversation in columns conv_id, turn, role, text.

    Rows are ordered by turn; rows with the same turn by role and text, nulls first.  A null role
    or text is empty.  ``learned`` has the byte spans of the assistant's texts in ``formatted``,
    in order.  Other columns are ignored.
    """
    rows = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .drop("turn").mapInArrow(_formatted, FORMATTED))


def read_chat(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]
