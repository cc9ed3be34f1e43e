"""Phrases whose words stand together more often than chance, mined as relations of occurrences.

An occurrence is a row (piece, position, group), kept in order of piece and position, where a group
is a word at first and a phrase later.  Each round extends the groups by one word:

1. the relation is joined with itself on neighbouring positions of a piece, which in sorted order is
   one pass over it;
2. the pairs of groups are counted over the whole corpus;
3. occurrences of pairs that are too rare leave the relation, so the next round starts from frequent
   groups only.  A phrase can be frequent only if its first and its last words are.

The relation is stored after every round, as one row of packed arrays per block of text.  A block
sends each distinct group once with its count, so a word that stands everywhere costs one entry per
block.  Groups are told apart by ids given out once, never by hashes: all counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.blocks import buckets, expand, expand_words, finished, squeeze, squeeze_words
from fareline.llm.texts import RollingHash, Scratch, mix, spans, text_bytes

#: Signs that end a piece; no phrase reaches across them.  Blanks and tabs part words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Bytes of text in a block.
BLOCK_BYTES = 6 << 20
UNKNOWN_LANGUAGE = "und"

_ENDS_PIECE = np.isin(np.arange(256), np.frombuffer(PIECE_ENDS, np.uint8))
_IN_WORD = ~(_ENDS_PIECE | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8)))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOW = np.uint64(0xFFFFFFFF)

RELATION = "block long, ids binary, codes binary, places binary"
ANSWER = "block long, bucket int, ranks binary"


def _cut_long(data: np.ndarray, starts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, rows): texts of more than ``limit`` bytes cut where a piece ends, and the text that
    each part comes from."""
    more = []
    for row in np.flatnonzero(np.diff(starts) > limit):
        after = starts[row] + 1 + np.flatnonzero(_ENDS_PIECE[data[starts[row]:starts[row + 1]]])
        wanted = np.searchsorted(after, np.arange(starts[row] + limit, starts[row + 1], limit))
        more.append(after[np.unique(wanted[wanted < len(after)])])
    parts = np.sort(np.concatenate([starts, *more]), kind="stable")
    return parts, np.searchsorted(starts, parts[:-1], "right") - 1 if more else np.arange(len(starts) - 1)


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(words, texts, places) of all words in order: the text that each stands in, and a number that
    grows by one from a word to the next in the same piece, and by more elsewhere."""
    data = _LOWER[data]
    inside = _IN_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    heads, tails = starts[:-1][np.diff(starts) > 0], starts[1:][np.diff(starts) > 0] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    offsets = np.append(0, np.cumsum(end - begin))
    words = pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    text = np.searchsorted(starts, begin, "right") - 1
    ended = np.searchsorted(np.flatnonzero(_ENDS_PIECE[data]), begin)
    return words, text, np.arange(len(begin)) + ended + text


def _occurrences(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """The relation of word occurrences.  A block's distinct words, each with its language before it,
    are in order of bucket."""
    task, count = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        data, starts = text_bytes(batch.column("text"))
        starts, rows = _cut_long(data, starts, BLOCK_BYTES)
        lang = batch.column("lang").dictionary_encode()
        names, langs = lang.dictionary, lang.indices.to_numpy().astype(np.int64)[rows]
        for first, end in spans(starts, BLOCK_BYTES):
            found, text, places = _words(data[starts[first]:starts[end]], starts[first:end + 1] - starts[first])
            if not len(found):
                continue
            coded = found.dictionary_encode()
            size = len(coded.dictionary)
            keys, codes = np.unique(langs[first:end][text] * size + coded.indices.to_numpy(), return_inverse=True)
            words = pc.binary_join_element_wise(names.take(pa.array(keys // size)).cast(pa.large_string()),
                                                coded.dictionary.take(pa.array(keys % size)), pa.scalar(" ", pa.large_string()))
            raw, at = text_bytes(words)
            bucket = (RollingHash(raw).of(at[:-1], at[1:]) % np.uint64(n)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            place = np.empty(len(order), np.uint32)
            place[order] = np.arange(len(order), dtype=np.uint32)
            per_lang = np.bincount(langs[first:end][text], minlength=len(names)).tolist()
            yield pa.RecordBatch.from_arrays([
                pa.array([task + count], pa.int64()),
                pa.array([[(k, v) for k, v in zip(names.to_pylist(), per_lang) if v]], pa.map_(pa.string(), pa.int64())),
                pa.array([squeeze_words(words.take(pa.array(order)).to_pylist())], pa.binary()),
                pa.array([squeeze(np.bincount(bucket, minlength=n))], pa.binary()),
                pa.array([squeeze(place[codes])], pa.binary()),
                pa.array([_packed_places(places)], pa.binary())],
                ["block", "totals", "words", "sizes", "codes", "places"])
            count += 1


def _packed_places(places: np.ndarray) -> bytes:
    return squeeze(np.diff(places, prepend=0).astype(np.uint32))


def _open(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return expand(row["codes"], np.uint32), np.cumsum(expand(row["places"], np.uint32), dtype=np.int64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _asked_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        words, ends = expand_words(row["words"]), np.cumsum(expand(row["sizes"], np.int64))
        counts = np.bincount(expand(row["codes"], np.uint32), minlength=len(words))
        asked = np.flatnonzero(np.diff(ends, prepend=0)).tolist()
        begin = [int(ends[b - 1]) if b else 0 for b in asked]
        yield pa.RecordBatch.from_arrays([
            pa.array([row["block"]] * len(asked), pa.int64()), pa.array(asked, pa.int32()),
            pa.array([squeeze_words(words[a:ends[b]]) for a, b in zip(begin, asked)], pa.binary()),
            pa.array([squeeze(counts[a:ends[b]]) for a, b in zip(begin, asked)], pa.binary())],
            ["block", "bucket", "words", "counts"])


def _answers(messages: pa.Table, ranks: np.ndarray, sizes: list[int], groups: dict[str, pa.Array]) -> pa.Table:
    """Rows that answer each message with the rank of each group it asked for (0: too rare), then a
    row for each frequent group."""
    answers = pa.table({"block": messages["block"], "bucket": messages["bucket"], "ranks": pa.array(
        [squeeze(part) for part in np.split(ranks.astype(np.uint32), np.cumsum(sizes)[:-1])], pa.binary())})
    found = pa.table(groups)
    names = ["block", "bucket", "ranks", *groups]
    return pa.concat_tables([answers, found], promote_options="default").select(names)


def _frequent_words(messages: pa.Table, least: int) -> pa.Table:
    asked = [expand_words(m.as_py()) for m in messages["words"]]
    coded = pa.array([w for words in asked for w in words], pa.large_string()).dictionary_encode()
    counts = np.concatenate([expand(m.as_py(), np.int64) for m in messages["counts"]])
    at, total = coded.indices.to_numpy(), np.zeros(len(coded.dictionary), np.int64)
    np.add.at(total, at, counts)
    order = pc.array_sort_indices(coded.dictionary).to_numpy().astype(np.int64)
    frequent = order[total[order] >= least]
    rank = np.zeros(len(total), np.int64)
    rank[frequent] = np.arange(1, len(frequent) + 1)
    return _answers(messages, rank[at], [len(words) for words in asked], {
        "id": pa.array((messages["bucket"][0].as_py() << 32) + rank[frequent]),
        "words": coded.dictionary.take(pa.array(frequent)).cast(pa.string()), "a": pa.array(total[frequent])})


class Pairs:
    """Neighbouring groups of a block's relation: where they stand, and each distinct pair once."""

    def __init__(self, row: dict, n: int):
        codes, places = _open(row)
        ids = expand(row["ids"], np.uint64)
        at = np.flatnonzero(places[1:] == places[:-1] + 1)
        self.places = places[at]
        pairs, self.codes, self.counts = np.unique(
            codes[at].astype(np.uint64) << np.uint64(32) | codes[at + 1], return_inverse=True, return_counts=True)
        self.first, self.second = ids[pairs >> np.uint64(32)], ids[pairs & _LOW]
        self.bucket = (mix(mix(self.first) + self.second) % np.uint64(n)).astype(np.int64)
        self.order = np.argsort(self.bucket, kind="stable")
        self.cuts = np.searchsorted(self.bucket[self.order], np.arange(n + 1))


def _asked_pairs(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        own = Pairs(row, n)
        asked = np.flatnonzero(np.diff(own.cuts)).tolist()
        parts = [own.order[own.cuts[b]:own.cuts[b + 1]] for b in asked]
        yield pa.RecordBatch.from_arrays([
            pa.array([row["block"]] * len(asked), pa.int64()), pa.array(asked, pa.int32()),
            *(pa.array([squeeze(values[p]) for p in parts], pa.binary()) for values in (own.first, own.second, own.counts))],
            ["block", "bucket", "first", "second", "counts"])


def _frequent_pairs(messages: pa.Table, least: int) -> pa.Table:
    first, second, counts = ([expand(m.as_py(), np.int64) for m in messages[c]] for c in ("first", "second", "counts"))
    sizes = [len(part) for part in first]
    first, second, counts = map(np.concatenate, (first, second, counts))
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
    heads = np.flatnonzero(new)
    total = np.add.reduceat(counts[order], heads)
    frequent = total >= least
    rank = np.where(frequent, np.cumsum(frequent), 0)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = rank[np.cumsum(new) - 1]
    return _answers(messages, ranks, sizes, {
        "id": pa.array((messages["bucket"][0].as_py() << 32) + rank[frequent]),
        "first": pa.array(first[heads][frequent]), "second": pa.array(second[heads][frequent]),
        "a": pa.array(total[frequent])})


def _kept(block: int, codes: np.ndarray, places: np.ndarray, answers: pa.Table, order: np.ndarray | None) -> pa.Table:
    """The relation with the frequent groups only.  ``order`` is the order in which the groups were
    asked for, if not their own."""
    answers = answers.sort_by("bucket")
    parts = [expand(r.as_py(), np.uint32).astype(np.uint64) for r in answers["ranks"]]
    ids = np.concatenate([np.zeros(0, np.uint64), *(
        np.where(part > 0, part + np.uint64(bucket << 32), np.uint64(0))
        for bucket, part in zip(answers["bucket"].to_pylist(), parts))])
    if order is not None:
        asked, ids = ids, np.zeros(len(ids), np.uint64)
        ids[order] = asked
    frequent = ids > 0
    left = frequent[codes]
    renumbered = (np.cumsum(frequent) - 1).astype(np.uint32)
    packed = squeeze(ids[frequent]), squeeze(renumbered[codes[left]]), _packed_places(places[left])
    return pa.table({"block": pa.array([block], pa.int64())} | {
        name: pa.array([value], pa.binary()) for name, value in zip(("ids", "codes", "places"), packed)})


def _kept_words(relation: pa.Table, answers: pa.Table) -> pa.Table:
    row = relation.to_pylist()[0]
    return _kept(row["block"], *_open(row), answers, None)


def _kept_pairs(relation: pa.Table, answers: pa.Table, n: int) -> pa.Table:
    row = relation.to_pylist()[0]
    own = Pairs(row, n)
    return _kept(row["block"], own.codes, own.places, answers, own.order)


def frequent_phrases(docs: DataFrame, max_words: int, least: int, scratch: Scratch, text_col: str = "text",
                     lang_col: str = "lang") -> tuple[list[DataFrame], DataFrame]:
    """(levels, totals).  Level k holds the phrases of k + 1 words that occur ``least`` times or more:
    id, lang, phrase, a (occurrences), first and second (ids of the phrase without its last and without
    its first word), heads and tails (occurrences of its beginnings and endings, shortest first).
    ``totals`` has the number of words of each language."""
    n = buckets(docs)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                        F.col(text_col).alias("text"))
    relation = scratch.keep(texts.mapInArrow(
        lambda batches: _occurrences(batches, n),
        "block long, totals map<string, long>, words binary, sizes binary, codes binary, places binary"), "words")
    totals = (relation.select(F.explode("totals").alias("lang", "n")).groupBy("lang").agg(F.sum("n").alias("n")))
    found = scratch.keep(
        relation.select("block", "words", "sizes", "codes")
        .mapInArrow(_asked_words, "block long, bucket int, words binary, counts binary")
        .groupBy("bucket").applyInArrow(lambda messages: _frequent_words(messages, least), f"{ANSWER}, id long, words string, a long"),
        "word-groups")
    none = F.array().cast("array<long>")
    levels = [found.where("id is not null").select(
        "id", F.expr("left(words, length(words) - length(substring_index(words, ' ', -1)) - 1)").alias("lang"),
        F.substring_index("words", " ", -1).alias("phrase"), "a", none.alias("heads"), none.alias("tails"))]
    finish = _kept_words
    relation = relation.select("block", "codes", "places")
    for words in range(2, max_words + 1):
        answers = found.where("block is not null").select("block", "bucket", "ranks")
        relation = scratch.keep(finished(relation, answers, finish, RELATION), f"groups-{words - 1}")
        found = scratch.keep(
            relation.mapInArrow(lambda batches: _asked_pairs(batches, n),
                                "block long, bucket int, first binary, second binary, counts binary")
            .groupBy("bucket").applyInArrow(lambda messages: _frequent_pairs(messages, least),
                                            f"{ANSWER}, id long, first long, second long, a long"), f"pair-groups-{words}")
        finish = partial(_kept_pairs, n=n)
        levels.append(scratch.keep(_extended(found.where("id is not null"), levels[-1]), f"phrases-{words}"))
    return levels, totals


def _extended(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases made of two shorter ones that overlap in all but one word."""
    begin = shorter.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("begin"), "heads", F.col("a").alias("l"))
    end = shorter.select(F.col("id").alias("second"), F.col("phrase").alias("end"), "tails", F.col("a").alias("r"))
    return pairs.join(begin, "first").join(end, "second").select(
        "id", "lang", F.concat_ws(" ", "begin", F.substring_index("end", " ", -1)).alias("phrase"), "a", "first", "second",
        F.concat("heads", F.array("l")).alias("heads"), F.concat("tails", F.array("r")).alias("tails"))


def _weakest_cut() -> Column:
    """Of the ways to cut a phrase in two, the one with the lowest score; the earliest of equals.
    Decimals hold the products exactly up to 10**15 occurrences."""
    return F.expr("""array_min(transform(heads, (l, i) -> struct(
        cast(1000000 * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))
             div (cast(l as decimal(15, 0)) * cast(tails[size(tails) - 1 - i] as decimal(15, 0))) as long) as score,
        i as cut, l as l, tails[size(tails) - 1 - i] as r)))""")


def collocations(docs: DataFrame, max_words: int = 3, least: int = 10, top: int = 2000, covered: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to ``max_words`` words.

    ``a`` is how often the phrase occurs, ``least`` times or more; ``l`` and ``r`` are the occurrences
    of its two parts at the cut with the lowest score, a * a / (l * r) in millionths; ``n`` counts the
    language's words.  A phrase is left out if ``covered`` percent of its occurrences or more lie in one
    longer phrase.  Equal scores go to the more frequent phrase, then to the first in byte order.

    A-Z are read as a-z.  Null texts count as empty, a null language as ``und``.  Repeated rows count
    each time, other columns are ignored, and without phrases the result is empty."""
    levels, totals = frequent_phrases(docs, max_words, least, Scratch(docs.sparkSession, "collocations"), text_col, lang_col)
    candidates = None
    for level, longer in zip(levels[1:], [*levels[2:], None]):
        if longer is not None:
            # Longer phrases are no more frequent than those in between, so one word more tells.
            most = (longer.select(F.explode(F.array_distinct(F.array("first", "second"))).alias("id"), F.col("a").alias("most"))
                    .groupBy("id").agg(F.max("most").alias("most")))
            level = level.join(most, "id", "left").where(F.coalesce(100 * F.col("most") < covered * F.col("a"), F.lit(True)))
        level = level.select("lang", "phrase", "a", _weakest_cut().alias("at")).select(
            "lang", "phrase", "a", "at.l", "at.r", "at.score")
        candidates = level if candidates is None else candidates.union(level)
    best = F.desc("score"), F.desc("a"), F.asc("phrase")
    # The first of a language are among the first of each share of it, so no task sorts a whole language.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("phrase"), F.lit(shares))
    ranked = (candidates.withColumn("share", share)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best))).where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top))
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
