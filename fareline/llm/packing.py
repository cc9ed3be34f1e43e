"""Token sequences of documents, packed into as few fixed-length training sequences as possible.

Packing is hierarchical.  Pieces are dealt into groups of bounded size, each group is packed
best fit, longest first, and bins that are full or nearly so are done.  The rest of the bins are
items themselves: fewer, so they fill fewer groups, which merges the groups' leftovers, and so on
until one group holds them all or nothing fits together any more.  No group grows with the data.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareline.llm.texts import Scratch

SEQUENCE_TOKENS = 4096
GROUP_ITEMS = 20_000
#: A bin with less room than this share of the sequence is not packed further.
NEARLY_FULL = 1 / 512
KNOWN_WORDS = 400_000


class _WordIds(dict):
    """Token ids of blank-separated words, as bytes, worked out on first use.

    The tokenizer lower-cases, drops blanks and marks word ends, so a text's ids are those of its
    words in turn.  Words of plain Latin letters and signs are merged by a table made from the
    tokenizer's own vocabulary, which is several times faster than one library call per word;
    words with other characters or special tokens go to the library.  The table forgets its words
    when it holds :data:`KNOWN_WORDS` of them.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        model = json.loads(tokenizer)
        self._library = Tokenizer.from_str(tokenizer)
        end = model["model"]["end_of_word_suffix"]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {
            chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {}
        for token, rank in model["model"]["vocab"].items():
            ended = token.endswith(end)
            text = token.removesuffix(end) if ended else token
            if all(c in byte_of for c in text):
                ranks[bytes(byte_of[c] for c in text) + b"\0" * ended] = rank
        self._merge = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self._parts = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        special = "|".join(re.escape(t["content"]) for t in model["added_tokens"]) or "(?!)"
        self._unusual = re.compile(rf"[^\t\r\x20-\x7e\xa1-\u024f]|{special}").search

    def __missing__(self, word: str) -> bytes:
        if self._unusual(word):
            ids = self._library.encode(word, add_special_tokens=False).ids
        else:
            parts = self._parts(word.lower())
            ids = self._merge("\0".join(parts) + "\0") if parts else []
        found = np.array(ids, np.uint32).tobytes()
        if len(word) <= 64:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = found
        return found


@lru_cache(1)
def _word_ids(tokenizer: str) -> _WordIds:
    return _WordIds(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids): each text's token ids and then ``end_id``, cut into
    pieces of ``length`` tokens if longer; ids are little-endian unsigned 32-bit integers.
    ``tokenizer`` is the JSON of a lower-casing BPE tokenizer with word ends.  Null and empty
    texts have the end alone."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end, width = np.uint32(end_id).tobytes(), 4 * length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _word_ids(shared.value).__getitem__
        for batch in batches:
            rows: tuple[list, ...] = ([], [], [], [], [])
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or "").replace("\n", " ").split(" ")
                ids = b"".join(map(ids_of, words)) + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    own = ids[at:at + width]
                    for column, value in zip(rows, (doc_id, piece, at // 4, len(own) // 4, own)):
                        column.append(value)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types)],
                                             ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset, fill): each item's bin and place there, and each bin's fill.  The longest
    item comes first, each into the bin where it leaves the least room."""
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fills: list[int] = []
    by_room: dict[int, list[int]] = {}
    open_rooms = 0  # bit r is set if a bin has room for r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            own, room = len(fills), capacity
            fills.append(0)
        place[i], offset[i] = own, capacity - room
        fills[own] += size
        room -= size
        if room:
            by_room.setdefault(room, []).append(own)
            open_rooms |= 1 << room
    return place, offset, np.array(fills, np.int64)


def _packing_of(level: int, capacity: int):
    """Pack one group's items; bins are numbered by level, group and place."""

    def packed(group):
        place, offset, fills = best_fit(group["length"].to_numpy(), capacity)
        first = (level << 56) + (group["group"][0].as_py() << 24) + (1 << 62)
        return pa.table({"item": group["item"], "bin": place + first, "offset": offset, "fill": fills[place]})

    return packed


def pack(pieces: DataFrame, keys: list[str], capacity: int = SEQUENCE_TOKENS,
         scratch: Scratch | None = None) -> DataFrame:
    """(*keys, sequence_id, offset) for each row of ``pieces``, whose column ``length`` is at
    least 1 and at most ``capacity``; ``keys`` name a row.  Sequences are filled without gaps."""
    spark = pieces.sparkSession
    scratch = scratch or Scratch(spark, "packing")
    placed = scratch.keep(pieces.select(*keys, "length", F.monotonically_increasing_id().alias("item")), "items")
    items, levels, level = placed.select("item", "length"), [], 0
    count = items.count()
    while count:
        groups = math.ceil(count / GROUP_ITEMS)

        dealt = items.withColumn("group", F.pmod(F.xxhash64("item", F.lit(level)), F.lit(groups)))
        now = scratch.keep(dealt.groupBy("group").applyInArrow(
            _packing_of(level, capacity), "item long, bin long, offset long, fill long"), f"level-{level}")
        levels.append(now)
        items = now.where(F.col("fill") <= capacity * (1 - NEARLY_FULL)).select(
            F.col("bin").alias("item"), F.col("fill").alias("length")).distinct()
        before, count = count, items.count()
        if groups == 1 or count == before:
            break
        level += 1
    placed = placed.drop("length").withColumn("offset", F.lit(0).cast("long"))
    for now in levels:
        placed = placed.join(now.select("item", "bin", F.col("offset").alias("inner")), "item", "left").select(
            *keys, F.coalesce("bin", "item").alias("item"),
            (F.col("offset") + F.coalesce("inner", F.lit(0))).alias("offset"))
    return placed.select(*keys, F.col("item").alias("sequence_id"), "offset")


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of :func:`token_pieces` with their place in a packed sequence: sequence_id and
    offset."""
    scratch = Scratch(docs.sparkSession, "packed-documents")
    pieces = scratch.keep(token_pieces(docs, tokenizer, end_id, length), "pieces")
    return pieces.join(pack(pieces, ["doc_id", "piece"], length, scratch), ["doc_id", "piece"])
