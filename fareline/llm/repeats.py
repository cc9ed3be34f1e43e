"""Removal of passages that an earlier document already has.

A byte goes if it lies in a string of :data:`LENGTH` bytes that also starts in a document with a
smaller id.  Strings are told apart by ranks over growing lengths, as in prefix doubling, and what
is unique at one length is not looked at again.  Sorting every position would cost many times the
input, so the first ranks go to sampled positions only: in every string of the wanted length the
seed with the smallest hash, which two equal strings share at the same place.

1. Seeds are ranked by their own bytes; one that no other document has settles all strings around
   it as unique.
2. Equal seeds are ranked by all bytes that the strings around them cover.  If an earlier document
   has the same, all those strings are repeats.
3. What is left lies at the ends of shared passages.  There, single strings are compared, one
   document for each different surrounding.

Documents are judged as given, not as what is left of them.  Copies inside a block travel once,
so a passage in a million documents costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fareline.llm.blocks import buckets, expand, finished, opened, packed_blocks, squeeze
from fareline.llm.texts import RollingHash, mix, spans

LENGTH = 50
SEED = 20
#: Bytes of text in a block; finishing one takes about twenty times as much memory.
BLOCK_BYTES = 6 << 20
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)

EARLIER, OPEN = 1, 2


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


@dataclass
class Seeds:
    """The strings of a block's texts, in runs around one seed.  ``order`` sorts runs by seed,
    surroundings and document; ``heads`` are the places in that order where the surroundings
    change, ``group`` tells each sorted run's."""

    ids: np.ndarray
    starts: np.ndarray
    data: np.ndarray
    seed: np.ndarray
    whole: np.ndarray
    row: np.ndarray
    first: np.ndarray
    count: np.ndarray

    def __post_init__(self):
        self.order = np.lexsort((self.ids[self.row], self.whole, self.seed))
        seed, whole = self.seed[self.order], self.whole[self.order]
        new = np.append(True, (seed[1:] != seed[:-1]) | (whole[1:] != whole[:-1]))[:len(seed)]
        self.heads, self.group = np.flatnonzero(new), np.cumsum(new) - 1
        self.leads = self.order[self.heads]

    def by_bucket(self, n: int) -> Iterator[tuple[int, np.ndarray]]:
        """(bucket, groups of equal surroundings) by seed."""
        bucket = self.seed[self.leads] % np.uint64(n)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(n + 1, dtype=np.uint64))
        for b in np.flatnonzero(np.diff(cuts)).tolist():
            yield b, order[cuts[b]:cuts[b + 1]]


def seeds_of(block: pa.Table, length: int) -> Seeds:
    ids, starts, data = opened(block)
    parts: list[tuple[np.ndarray, ...]] = []
    for begin, end in spans(starts, 1 << 20):
        at = starts[begin:end + 1] - starts[begin]
        part, sizes = data[starts[begin]:starts[end]], np.maximum(np.diff(at) - length + 1, 0)
        if not sizes.any():
            continue
        hashes = RollingHash(part)
        grams = hashes.windows(SEED)
        least = _sliding_least(grams & _HIGH | np.arange(len(grams), dtype=np.uint64), length - SEED + 1)
        ahead = np.cumsum(sizes) - sizes
        string = np.arange(sizes.sum()) + np.repeat(at[:-1] - ahead, sizes)
        row = np.repeat(np.arange(begin, end), sizes)
        seed = (least[string] & _LOW).astype(np.int64)
        run = np.flatnonzero(np.append(True, (seed[1:] != seed[:-1]) | (row[1:] != row[:-1])))
        count, first, seed = np.diff(np.append(run, len(string))), string[run], seed[run]
        whole = mix(hashes.of(first, first + count - 1 + length) + (seed - first).astype(np.uint64))
        parts.append((grams[seed], whole, row[run], first + starts[begin], count))
    empty = (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    return Seeds(ids, starts, data, *(np.concatenate(p) for p in zip(*parts or [empty])))


def _messages(block: pa.Table, columns: dict[str, list]) -> pa.Table:
    n = len(columns["bucket"])
    return pa.table({"block": pa.array([block["block"][0].as_py()] * n, pa.int64())} | {
        name: pa.array(values, pa.int32() if name == "bucket" else pa.binary()) for name, values in columns.items()})


def _asked_surroundings(block: pa.Table, length: int, n: int) -> pa.Table:
    own = seeds_of(block, length)
    out: dict[str, list] = {"bucket": [], "seeds": [], "wholes": [], "docs": []}
    for bucket, groups in own.by_bucket(n):
        lead = own.leads[groups]
        for name, value in (("seeds", np.diff(own.seed[lead], prepend=np.uint64(0))), ("wholes", own.whole[lead]),
                            ("docs", own.ids[own.row[lead]])):
            out[name].append(squeeze(value))
        out["bucket"].append(bucket)
    return _messages(block, out)


def _answered_surroundings(messages: pa.Table) -> pa.Table:
    seeds = [np.cumsum(expand(m.as_py(), np.uint64), dtype=np.uint64) for m in messages["seeds"]]
    ends = np.cumsum([len(s) for s in seeds])
    seed = np.concatenate(seeds)
    whole = np.concatenate([expand(m.as_py(), np.uint64) for m in messages["wholes"]])
    doc = np.concatenate([expand(m.as_py(), np.int64) for m in messages["docs"]])
    flags = np.zeros(len(seed), np.uint8)
    order = np.argsort(seed)
    alone = np.append(True, seed[order][1:] != seed[order][:-1])
    alone &= np.append(alone[1:], True)
    order = order[~alone]  # seeds that occur once need no more
    if len(order):
        order = order[np.lexsort((doc[order], whole[order], seed[order]))]
        seed, whole = seed[order], whole[order]
        new_seed = np.append(True, seed[1:] != seed[:-1])
        new = new_seed | np.append(True, whole[1:] != whole[:-1])
        heads = np.flatnonzero(new)
        earliest = doc[order][heads][np.cumsum(new) - 1]
        kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_seed))[np.cumsum(new_seed) - 1]
        flags[order] = np.where(doc[order] > earliest, EARLIER, np.where(kinds > 1, OPEN, 0))
    answers = [squeeze(part) for part in np.split(flags, ends[:-1])]
    return pa.table({"block": messages["block"], "bucket": messages["bucket"], "flags": pa.array(answers, pa.binary()),
                     "masks": pa.array([None] * len(answers), pa.binary())})


def _flags(own: Seeds, answers: pa.Table, n: int) -> np.ndarray:
    """What was answered for each group of equal surroundings."""
    given = dict(zip(answers["bucket"].to_pylist(), answers["flags"].to_pylist()))
    flags = np.zeros(len(own.heads), np.uint8)
    for bucket, groups in own.by_bucket(n):
        flags[groups] = expand(given[bucket])
    return flags


def _asked_strings(block: pa.Table, answers: pa.Table, length: int, n: int) -> pa.Table:
    own = seeds_of(block, length)
    flags = _flags(own, answers, n)
    out: dict[str, list] = {"bucket": [], "counts": [], "docs": [], "texts": []}
    for bucket, groups in own.by_bucket(n):
        lead = own.leads[groups[flags[groups] == OPEN]]
        if len(lead):
            sizes = own.count[lead] + length - 1
            ahead = np.cumsum(sizes) - sizes
            texts = own.data[np.arange(sizes.sum()) + np.repeat(own.first[lead] - ahead, sizes)]
            for name, value in (("counts", own.count[lead].astype(np.uint8)), ("docs", own.ids[own.row[lead]]), ("texts", texts)):
                out[name].append(squeeze(value))
            out["bucket"].append(bucket)
    return _messages(block, out)


def _answered_strings(messages: pa.Table, length: int) -> pa.Table:
    hashes, docs, sizes, ends = [], [], [], []
    for counts, ids, texts in zip(*(messages[c].to_pylist() for c in ("counts", "docs", "texts"))):
        count = expand(counts).astype(np.int64)
        ahead = np.cumsum(count + length - 1) - (count + length - 1)
        start = np.arange(count.sum()) + np.repeat(ahead - (np.cumsum(count) - count), count)
        hashes.append(RollingHash(expand(texts)).of(start, start + length))
        docs.append(np.repeat(expand(ids, np.int64), count))
        sizes.append(count)
        ends.append(len(start))
    string, doc = np.concatenate(hashes), np.concatenate(docs)
    order = np.lexsort((doc, string))
    new = np.append(True, string[order][1:] != string[order][:-1])
    repeated = np.zeros(len(string), bool)
    repeated[order] = doc[order] > doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    masks = [squeeze(part) for part in np.split(repeated, np.cumsum(ends)[:-1])]
    return pa.table({"block": messages["block"], "bucket": messages["bucket"],
                     "flags": pa.array([None] * len(masks), pa.binary()), "masks": pa.array(masks, pa.binary())})


def _cleaned(block: pa.Table, answers: pa.Table, length: int, n: int, as_text: bool) -> pa.Table:
    own = seeds_of(block, length)
    second = answers["flags"].is_null().to_numpy()
    flags = _flags(own, answers.filter(pa.array(~second)), n)
    masks = answers.filter(pa.array(second))
    given = dict(zip(masks["bucket"].to_pylist(), masks["masks"].to_pylist()))
    at, repeated = np.zeros(len(own.heads), np.int64), [np.zeros(0, bool)]
    ahead = 0
    for bucket, groups in own.by_bucket(n):
        open_ = groups[flags[groups] == OPEN]
        if len(open_):
            counts = own.count[own.leads[open_]]
            at[open_] = ahead + np.cumsum(counts) - counts
            repeated.append(expand(given[bucket], bool))
            ahead += len(repeated[-1])
    repeated = np.concatenate(repeated)

    # A run goes whole if a smaller id has the same surroundings, in this block or elsewhere.
    run, flag = own.order, flags[own.group]
    whole = (own.ids[own.row[run]] != own.ids[own.row[own.leads[own.group]]]) | (flag == EARLIER)
    change = np.zeros(len(own.data) + 1, np.int32)
    np.add.at(change, own.first[run[whole]], 1)
    np.add.at(change, own.first[run[whole]] + own.count[run[whole]] - 1 + length, -1)
    part = np.flatnonzero(~whole & (flag == OPEN))
    counts = own.count[run[part]]
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    hit = repeated[np.repeat(at[own.group[part]], counts) + inside]
    strings = (np.repeat(own.first[run[part]], counts) + inside)[hit]
    np.add.at(change, strings, 1)
    np.add.at(change, strings + length, -1)
    gone = np.cumsum(change[:-1], dtype=np.int32) > 0
    del change

    starts = own.starts
    begins = gone & np.append(True, ~gone[:-1])[:len(gone)]
    heads = starts[:-1][starts[:-1] < len(gone)]
    begins[heads] = gone[heads]
    removed, runs = (np.append(np.int32(0), np.cumsum(x, dtype=np.int32)).astype(np.int32) for x in (gone, begins))
    kept = own.data[~gone].tobytes()
    left = (starts - removed[starts]).tolist()
    return pa.table({
        "doc_id": own.ids, "n_bytes": np.diff(starts), "n_removed": np.diff(removed[starts]).astype(np.int64),
        "n_spans": np.diff(runs[starts]).astype(np.int64),
        "kept": (pa.array([kept[a:b].decode(errors="ignore") for a, b in zip(left, left[1:])], pa.string()) if as_text
                 else pa.array([kept[a:b] for a, b in zip(left, left[1:])], pa.binary()))})


def without_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each document in columns doc_id and text:
    the UTF-8 size, how many bytes go and in how many runs, and the bytes that stay.

    A null text counts as empty; texts shorter than ``length`` (more than :data:`SEED`, less than
    250) stay whole.  Cuts fall between bytes, so ``kept`` can hold parts of a character; with
    ``as_text`` it is text without them.
    """
    blocks, n = packed_blocks(docs, size=BLOCK_BYTES), buckets(docs)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reply = "block long, bucket int, flags binary, masks binary"
    first = (blocks.groupBy("block").applyInArrow(
        lambda block: _asked_surroundings(block, length, n), "block long, bucket int, seeds binary, wholes binary, docs binary")
        .groupBy("bucket").applyInArrow(_answered_surroundings, reply).repartition(partitions, "block"))
    second = finished(blocks, first, lambda block, answers: _asked_strings(block, answers, length, n),
                      "block long, bucket int, counts binary, docs binary, texts binary")
    second = second.groupBy("bucket").applyInArrow(lambda messages: _answered_strings(messages, length), reply)
    return finished(blocks, first.union(second), lambda block, answers: _cleaned(block, answers, length, n, as_text),
                    f"doc_id long, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}")
