"""Which tokens of two tokenizers cover the same bytes.

Both tokenizers cut the same text, so their tokens end at byte offsets of one scale.  Where both have
an end, the tokens up to there form a group; every token of a group is linked with every token that the
other tokenizer has in it.  Common ends are found by a galloping search: the shorter list of ends
drives, and each of its ends is looked up in the longer list by steps that double, then by halving.

A text is cut at blanks between visible signs, where both tokenizers always begin a new token.  Blocks
of texts hold each such word many times but align it once.  How many documents link two token ids is
counted over all blocks by Spark and joined back to the blocks that have the pair.  A block is encoded once; its token ids are stored for both passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.blocks import expand, finished, opened, packed_blocks, squeeze
from fareline.llm.bpe import SPLIT_PATTERN, token_bytes
from fareline.llm.texts import Scratch, text_bytes

#: Bytes of text in a block, and words that are encoded per call.
BLOCK_BYTES = 5 << 20
ENCODED_AT_ONCE = 1000
#: An encoded block: its documents as codes of distinct words, and the words' ids by both tokenizers.
ENCODED = """block long, ids binary, marks binary, firsts binary, codes binary, whole binary, a binary, words_a binary,
    b binary, words_b binary"""
#: The sign that stands for a blank in a piece.
BLANK = "▁"

_WHITE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
# All white space beyond ASCII begins with one of these bytes and has two or three.
_MAY_BE_WHITE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


@lru_cache(2)
def _byte_level(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer, and the number of bytes of each id's token."""
    table = token_bytes(ranks)
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    sizes[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}), sizes


@lru_cache(2)
def _pieces(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes], np.ndarray]:
    """The tokenizer, each id's bytes, and their number."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    table = [bytes([int(tokenizer.id_to_piece(i)[1:-1], 16)]) if tokenizer.is_byte(i)
             else tokenizer.id_to_piece(i).replace(BLANK, " ").encode() for i in range(tokenizer.get_piece_size())]
    return tokenizer, table, np.array([len(token) for token in table], np.int64)


def _visible_before(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a visible sign surely ends before each place."""
    last, second, third = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    return (at > 0) & ~_WHITE[last] & ((last < 128) | ~((second == 0xC2) | _MAY_BE_WHITE[third]))


def _visible_from(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a visible sign surely begins at each place."""
    first = data[np.minimum(at, len(data) - 1)]
    return (at < len(data)) & ~(_WHITE | _MAY_BE_WHITE)[first]


def split_words(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """(words, firsts): texts cut at blanks between visible signs, and where each text's words begin."""
    at = np.flatnonzero(data == 32)
    at = at[_visible_before(data, at) & _visible_from(data, at + 1)]
    at = at[~np.isin(at, starts) & ~np.isin(at + 1, starts)]
    begins = np.sort(np.concatenate([starts[:-1][np.diff(starts) > 0], at + 1]))
    offsets = np.append(begins - np.searchsorted(at, begins), len(data) - len(at))
    left = np.ones(len(data), bool)
    left[at] = False
    words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(data[left]))
    return words, np.searchsorted(begins, starts)


def gallop(ends: np.ndarray, longer: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For each of ``ends``, the first place in ``longer`` (ascending) that holds no less, searched from
    ``begin`` on: in steps that double until passed, then by halving what lies between."""
    low, high, step = begin.copy(), begin.copy(), 1
    ahead = np.arange(len(ends))
    while len(ahead):
        ahead = ahead[(high[ahead] < len(longer)) & (longer[np.minimum(high[ahead], len(longer) - 1)] < ends[ahead])]
        low[ahead] = high[ahead] + 1
        high[ahead] = np.minimum(high[ahead] + step, len(longer))
        step *= 2
    low = np.minimum(low, high)
    between = np.flatnonzero(low < high)
    while len(between):
        middle = (low[between] + high[between]) // 2
        less = longer[middle] < ends[between]
        low[between[less]] = middle[less] + 1
        high[between[~less]] = middle[~less]
        between = between[low[between] < high[between]]
    return low


def common_ends(a: np.ndarray, b: np.ndarray, words_a: np.ndarray, words_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the ends that both lists have.  ``words_a`` and ``words_b`` tell
    where in each list each word begins, with the lists' lengths at the end."""
    if len(a) > len(b):
        return common_ends(b, a, words_b, words_a)[::-1]
    found = gallop(a, b, np.repeat(words_b[:-1], np.diff(words_a)))
    own = np.flatnonzero((found < len(b)) & (b[np.minimum(found, len(b) - 1)] == a)) if len(b) else found
    return own, found[own]


def _each_id(ids: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(groups, ids, times): each id of a group once, and how often the group has it."""
    keys, times = np.unique(group << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


@dataclass
class Side:
    """One tokenizer's tokens of all words in a row: ids, where each ends, and where each word begins."""

    ids: np.ndarray
    ends: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, ids: bytes, counts: bytes, sizes: np.ndarray) -> Side:
        own = expand(ids, np.uint32).astype(np.int64)
        return cls(own, np.cumsum(sizes[own]), np.append(0, np.cumsum(expand(counts, np.uint32), dtype=np.int64)))


def _encoded(words: pa.Array, ranks: bytes, model: bytes) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(order, whole, tokens): distinct words in the order in which they were encoded, whether both
    tokenizers give each back, and for each tokenizer all ids and how many each word has.  A word that
    is not given back has none."""
    (byte_level, sizes_a), (pieces, table, sizes_b) = _byte_level(ranks), _pieces(model)
    data, starts = text_bytes(words)
    # Words that white space begins or ends would merge with a neighbour's blank.
    plain = _visible_from(data, starts[:-1]) & _visible_before(data, starts[1:])
    order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
    whole, ids, counts = [], ([], []), ([], [])

    def add(part: list[str]) -> None:
        text = " ".join(part)
        a, b = byte_level.encode_to_numpy(" " + text, disallowed_special=()), np.array(pieces.encode(text), np.int64)
        good = b"".join(map(table.__getitem__, b.tolist())) == b" " + text.encode()
        if not good and len(part) > 1:
            for word in part:
                add([word])
            return
        whole.append(np.full(len(part), good))
        ends = np.cumsum([len(word.encode()) + 1 for word in part])
        for found, sizes, tokens, count in zip((a, b), (sizes_a, sizes_b), ids, counts):
            tokens.append(found if good else found[:0])
            count.append(np.diff(np.searchsorted(np.cumsum(sizes[found]), ends) + 1, prepend=0) if good else np.zeros(1, np.int64))

    for i in range(0, int(plain.sum()), ENCODED_AT_ONCE):
        add(words.take(pa.array(order[:plain.sum()][i:i + ENCODED_AT_ONCE])).to_pylist())
    for word in words.take(pa.array(order[plain.sum():])).to_pylist():
        add([word])
    return order, np.concatenate([np.zeros(0, bool), *whole]), [
        np.concatenate([np.zeros(0, np.uint32), *parts]).astype(np.uint32) for parts in (ids[0], counts[0], ids[1], counts[1])]


def _encoded_block(block: pa.Table, ranks, model) -> pa.Table:
    _, starts, data = opened(block)
    words, firsts = split_words(data, starts)
    coded = words.dictionary_encode()
    order, whole, tokens = _encoded(coded.dictionary, ranks.value, model.value)
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order), dtype=np.uint32)
    packed = map(squeeze, (firsts, place[coded.indices.to_numpy()], whole, *tokens))
    return pa.table({name: block[name] for name in ("block", "ids", "marks")} | {
        name: pa.array([value], pa.binary())
        for name, value in zip(("firsts", "codes", "whole", "a", "words_a", "b", "words_b"), packed)})


class Aligned:
    """A block's distinct words, aligned.  Links are rows (word, pair of ids, times), by word."""

    def __init__(self, row: dict, ranks, model):
        self.firsts, self.codes, whole = (expand(row[c], t) for c, t in (("firsts", np.int64), ("codes", np.uint32), ("whole", bool)))
        self.a = Side.of(row["a"], row["words_a"], _byte_level(ranks.value)[1])
        self.b = Side.of(row["b"], row["words_b"], _pieces(model.value)[2])
        wrong = np.append(0, np.cumsum(~whole[self.codes]))[self.firsts]
        self.valid = (np.diff(self.firsts) > 0) & (np.diff(wrong) == 0)

        a, b = self.a, self.b
        last_a, last_b = common_ends(a.ends, b.ends, a.words, b.words)
        # Tokens up to a common end share its group.
        self.groups = np.searchsorted(last_a, a.words)  # groups before each word
        self.group_a = np.searchsorted(last_a, np.arange(len(a.ids)))
        self.group_b = np.searchsorted(last_b, np.arange(len(b.ids)))
        group, id_a, times_a = _each_id(a.ids, self.group_a)
        other, id_b, times_b = _each_id(b.ids, self.group_b)
        first = np.searchsorted(other, group)
        count = np.searchsorted(other, group, "right") - first
        row = np.repeat(np.arange(len(group)), count)
        match = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
        self.pairs, self.pair = np.unique(id_a[row] << 32 | id_b[match], return_inverse=True)
        self.times = times_a[row] * times_b[match]
        self.links = np.searchsorted(group[row], self.groups)  # links before each word

    def per_doc(self, per_word: np.ndarray) -> np.ndarray:
        """A number of each word, summed over each valid document's words."""
        sums = np.append(0, np.cumsum(per_word[self.codes]))[self.firsts]
        return np.where(self.valid, np.diff(sums), 0)

    def per_word(self, per_link: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(per_link))[self.links])


def _links(batches: Iterator[pa.RecordBatch], ranks, model) -> Iterator[pa.RecordBatch]:
    """Each block's linked id pairs, and how many of its documents have each."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            pairs, documents = _documents_by_pair(Aligned(row, ranks, model))
            yield pa.RecordBatch.from_arrays([pa.array([row["block"]] * len(pairs), pa.int64()), pa.array(pairs), pa.array(documents)],
                                             ["block", "pair", "documents"])


def _documents_by_pair(own: Aligned) -> tuple[np.ndarray, np.ndarray]:
    documents = np.zeros(len(own.pairs), np.int64)
    for doc in np.flatnonzero(own.valid).tolist():
        words = np.unique(own.codes[own.firsts[doc]:own.firsts[doc + 1]])
        begin, count = own.links[words], own.links[words + 1] - own.links[words]
        rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - begin, count)
        documents[np.unique(own.pair[rows])] += 1
    found = np.flatnonzero(documents)
    return own.pairs[found], documents[found]


def _group_texts(own: Aligned) -> pa.Array:
    """Each document's groups as text, with a semicolon at the end."""
    a, b = own.a, own.b
    order = np.lexsort((np.repeat([0, 1], [len(a.ids), len(b.ids)]), np.concatenate([own.group_a, own.group_b])))
    ids = np.concatenate([a.ids, b.ids])[order]
    last_a, last_b = (np.append(g[1:] != g[:-1], True)[:len(g)] for g in (own.group_a, own.group_b))
    after = np.concatenate([np.where(last_a, 1, 0), np.where(last_b, 2, 0)])[order]
    signs = pa.array([",", "|", ";"]).take(pa.array(after))
    texts, at = text_bytes(pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), signs, ""))
    words = pa.LargeStringArray.from_buffers(
        len(a.words) - 1, pa.py_buffer(at[a.words + b.words].astype(np.int64)), pa.py_buffer(texts.copy()))
    joined, at = text_bytes(words.take(pa.array(own.codes)))
    return pa.LargeStringArray.from_buffers(len(own.valid), pa.py_buffer(at[own.firsts].astype(np.int64)), pa.py_buffer(joined.copy()))


def _described(block: pa.Table, counted: pa.Table, ranks, model) -> pa.Table:
    row = block.to_pylist()[0]
    own = Aligned(row, ranks, model)
    place = np.searchsorted(own.pairs, counted["pair"].to_numpy())
    documents, best = np.zeros(len(own.pairs), np.int64), np.zeros(len(own.pairs), np.int64)
    documents[place], best[place] = counted["documents"].to_numpy(), counted["best"].to_numpy().astype(np.int64)
    per_word = {"n_a": np.diff(own.a.words), "n_b": np.diff(own.b.words), "n_groups": np.diff(own.groups),
                "n_links": own.per_word(own.times), "n_best": own.per_word(own.times * best[own.pair]),
                "count_sum": own.per_word(own.times * documents[own.pair])}
    groups = pc.utf8_rtrim(_group_texts(own), characters=";")
    ids = pa.array(expand(row["ids"], np.int64), mask=expand(row["marks"], bool))
    return pa.table({"doc_id": ids} | {name: own.per_doc(value) for name, value in per_word.items()} | {
        "groups": pc.if_else(pa.array(own.valid), groups, pa.scalar("", pa.large_string())).cast(pa.string())})


def align(docs: DataFrame, ranks: bytes, pieces: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for each row of ``docs``.

    ``ranks`` is the rank file of a byte-level tokenizer (a), ``pieces`` the model of a piece tokenizer
    (b) that puts a blank before a text; a blank is put before the text for the other one, too.
    ``groups`` lists the ids that end together, ``a1,a2|b1;a3|b2,b3``.  ``n_links`` counts the links
    between token occurrences.  A link's count is the number of documents in which its two ids are linked:
    ``count_sum`` adds it up, ``n_best`` counts links whose count is the highest that their a-id has.

    A text that is null, empty, or not given back by both tokenizers has no tokens: zeros and empty
    groups.  Each row is a document of its own, whatever its id; a null id stays null.  Other columns
    are ignored, and without rows the result is empty."""
    spark = docs.sparkSession
    shared, model = spark.sparkContext.broadcast(ranks), spark.sparkContext.broadcast(pieces)
    # Blocks hold ids as plain integers, so null ones are marked beside them.
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("doc_id"), F.col(text_col).alias("text"),
                       F.col(id_col).isNull().alias("nameless"))
    scratch = Scratch(spark, "token-alignment")
    blocks = scratch.keep(packed_blocks(rows, mark=F.col("nameless"), size=BLOCK_BYTES).groupBy("block").applyInArrow(
        lambda block: _encoded_block(block, shared, model), ENCODED), "encoded")
    links = scratch.keep(blocks.drop("ids", "marks").mapInArrow(
        lambda batches: _links(batches, shared, model), "block long, pair long, documents long"), "links")
    counts = links.groupBy("pair").agg(F.sum("documents").alias("documents"))
    # One row for each id of the vocabulary at most.
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents").alias("highest"))
    counts = counts.join(F.broadcast(highest), F.shiftright("pair", 32) == F.col("a")).select(
        "pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    counted = links.select("block", "pair").join(counts, "pair")
    return finished(blocks, counted, lambda block, own: _described(block, own, shared, model),
                    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
