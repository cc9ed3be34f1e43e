"""Log probabilities of texts under a byte model by context-tree weighting.

Each byte is eight binary decisions.  Every context of up to :data:`DEPTH` preceding bytes keeps
Krichevsky-Trofimov estimates of those decisions, and a node's prediction mixes its own estimate
with that of the longer contexts, weighted by how well each has coded the training texts.  The
weights need the product over a node's longer contexts, so contexts that share their last two
bytes are handled in one bucket; only the nodes of the two shortest depths, 65,535 at most, are
summed over buckets and broadcast.

Texts learn what the corpus knows by messages from blocks of documents: each distinct context and
byte of a block travels once.  Counts of the block's words travel along for a unigram baseline.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.blocks import buckets, expand, finished, opened, packed_blocks, squeeze
from fareline.llm.texts import Scratch, mix, spans, word_hashes

DEPTH = 5
#: A byte that no text has: it stands before each text and ends it.
EDGE = 0xFF
_END_WORD = np.uint64(0x5E11)
BYTES, WORDS = 0, 1

Table = tuple[np.ndarray, np.ndarray]


def contexts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, firsts): for each byte of each text and for its end, the bytes before it, nearest
    first, then the byte itself, in one number; and where each text's begin."""
    n = len(starts) - 1
    padded = np.full(len(data) + DEPTH * (n + 1), EDGE, np.uint8)
    shift = DEPTH * np.arange(1, n + 1)
    padded[np.arange(len(data)) + np.repeat(shift, np.diff(starts))] = data
    firsts = starts + np.arange(n + 1)
    place = np.arange(firsts[-1]) + np.repeat(starts[:-1] + shift - firsts[:-1], np.diff(firsts))
    wide = padded.astype(np.uint64)
    keys = wide[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        keys |= wide[DEPTH - back:len(wide) - back] << np.uint64(8 * (DEPTH + 1 - back))
    return keys[place - DEPTH], firsts


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, firsts) of each text's words and its end."""
    hashes, firsts = word_hashes(data, starts)
    return np.insert(hashes >> np.uint64(1), firsts[1:], _END_WORD), firsts + np.arange(len(firsts))


def _distinct(keys: np.ndarray, counts: np.ndarray) -> Table:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[at], np.add.reduceat(counts, at) if len(at) else counts


def _block_counts(data: np.ndarray, starts: np.ndarray, learned: np.ndarray, items) -> Table:
    """Distinct items of all texts with their number in the learned ones."""
    parts = []
    for first, end in spans(starts, 1 << 20):
        keys, firsts = items(data[starts[first]:starts[end]], starts[first:end + 1] - starts[first])
        marked = np.sort(keys << np.uint64(1) | np.repeat(learned[first:end], np.diff(firsts)).astype(np.uint64))
        at = np.flatnonzero(np.append(True, marked[1:] != marked[:-1]))
        n = np.diff(np.append(at, len(marked)))
        parts.append((marked[at] >> np.uint64(1), np.where(marked[at] & np.uint64(1), n, 0)))
    return _distinct(*(np.concatenate(p) for p in zip(*parts)))


def _squeeze_sorted(keys: np.ndarray) -> bytes:
    return squeeze(np.diff(keys, prepend=keys.dtype.type(0)))


def _expand_sorted(packed: bytes, dtype=np.uint64) -> np.ndarray:
    return np.cumsum(expand(packed, dtype), dtype=dtype)


def _asked(block: pa.Table, n: int) -> pa.Table:
    _, starts, data = opened(block)
    learned = expand(block["marks"][0].as_py(), bool)
    rows: tuple[list, ...] = ([], [], [], [])
    for kind, items in ((BYTES, contexts), (WORDS, words)):
        keys, counts = _block_counts(data, starts, learned, items)
        bucket = (mix(keys >> np.uint64(8 * (DEPTH - 1))) if kind == BYTES else keys) % np.uint64(n)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(n + 1, dtype=np.uint64))
        for b in np.flatnonzero(np.diff(cuts)).tolist():
            own = order[cuts[b]:cuts[b + 1]]
            for column, value in zip(rows, (kind, b, _squeeze_sorted(keys[own]), squeeze(counts[own]))):
                column.append(value)
    return pa.table({"block": pa.array([block["block"][0].as_py()] * len(rows[0]), pa.int64()),
                     "kind": pa.array(rows[0], pa.int32()), "bucket": pa.array(rows[1], pa.int32()),
                     "keys": pa.array(rows[2], pa.binary()), "counts": pa.array(rows[3], pa.binary())})


def _merged(messages: pa.Table) -> pa.Table:
    """One row per bucket: its distinct items with their number in all learned texts, and which
    of them each block has."""
    parts = [_expand_sorted(k.as_py()) for k in messages["keys"]]
    keys, counts = _distinct(np.concatenate(parts), np.concatenate([expand(c.as_py(), np.int64) for c in messages["counts"]]))
    places = [_squeeze_sorted(np.searchsorted(keys, part).astype(np.int32)) for part in parts]
    return pa.table({"kind": messages["kind"][:1], "bucket": messages["bucket"][:1],
                     "keys": pa.array([_squeeze_sorted(keys)], pa.binary()), "counts": pa.array([squeeze(counts)], pa.binary()),
                     "learned": pa.array([int(counts.sum())]), "known": pa.array([int((counts > 0).sum())]),
                     "blocks": pa.array([messages["block"].to_pylist()], pa.list_(pa.int64())),
                     "places": pa.array([places], pa.list_(pa.binary()))})


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for x > 0, by Stirling's series beyond 8."""
    below = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - below


def kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with so many zeros and ones under the KT estimator."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


class Level:
    """The nodes of one depth and bit: sorted ids (context, then the bits already decided), the
    chance of a one, and the share of weight that stays with contexts of this length."""

    def __init__(self, ids: np.ndarray, total: np.ndarray, ones: np.ndarray, longer: np.ndarray | None):
        own = kt_log(total - ones, ones)
        self.ids, self.total, self.ones = ids, total, ones
        self.one = (ones + 0.5) / (total + 1)
        self.log = own if longer is None else np.logaddexp(own, longer) - np.log(2)
        self.stay = np.ones(len(ids)) if longer is None else np.exp(own - np.log(2) - self.log)

    def shorter(self, bit: int) -> tuple[np.ndarray, ...]:
        """(ids, total, ones, log) summed over contexts that differ in their farthest byte only."""
        decided = np.uint64((1 << bit) - 1)
        parent = self.ids >> np.uint64(bit + 8) << np.uint64(bit) | self.ids & decided
        ids, back = np.unique(parent, return_inverse=True)
        return ids, *(np.bincount(back, v, len(ids)) for v in (self.total, self.ones, self.log))


def _leaves(keys: np.ndarray, counts: np.ndarray, bit: int) -> Level:
    ids = keys >> np.uint64(8 - bit)
    at = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    one = (keys >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
    return Level(ids[at], np.add.reduceat(counts, at).astype(float), np.add.reduceat(counts * one, at).astype(float), None)


def subtree(keys: np.ndarray, counts: np.ndarray) -> list[list[Level]]:
    """For each bit, the levels of depths 2 to :data:`DEPTH`, from learned items only."""
    seen = counts > 0
    keys, counts = keys[seen], counts[seen]
    out = []
    for bit in range(8 if len(keys) else 0):
        levels = [_leaves(keys, counts, bit)]
        while len(levels) < DEPTH - 1:
            levels.insert(0, Level(*levels[0].shorter(bit)))
        out.append(levels)
    return out


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the contexts of one byte need to know of the longer ones in each bucket."""
    for batch in batches:
        for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
            for bit, levels in enumerate(subtree(_expand_sorted(keys), expand(counts, np.int64))):
                ids, total, ones, log = levels[0].shorter(bit)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bit] * len(ids), pa.int32()), pa.array(ids.astype(np.int64)), pa.array(total), pa.array(ones), pa.array(log)],
                    ["bit", "id", "total", "ones", "log"])


def _root_levels(rows) -> list[list[Level]]:
    """For each bit, the levels of depths 0 and 1."""
    out = []
    for bit in range(8):
        own = rows[rows["bit"] == bit].sort_values("id")
        one = Level(own["id"].to_numpy(np.uint64), *(own[c].to_numpy(float) for c in ("total", "ones", "log")))
        out.append([Level(*one.shorter(bit)), one])
    return out


def code_lengths(keys: np.ndarray, roots: list[list[Level]], longer: list[list[Level]]) -> np.ndarray:
    """Log10 probability of each item's byte after its context."""
    out = np.zeros(len(keys))
    for bit in range(8):
        levels = roots[bit] + (longer[bit] if longer else [])
        decided = keys >> np.uint64(8 - bit) & np.uint64((1 << bit) - 1)
        chance, left = np.zeros(len(keys)), np.ones(len(keys))
        one, stay, going = np.full(len(keys), 0.5), np.zeros(len(keys)), np.arange(len(keys))
        for depth, level in enumerate(levels):
            if not len(level.ids) or not len(going):
                break
            node = keys[going] >> np.uint64(8 * (DEPTH + 1 - depth)) << np.uint64(bit) | decided[going]
            at = np.minimum(np.searchsorted(level.ids, node), len(level.ids) - 1)
            found = level.ids[at] == node
            going, at = going[found], at[found]
            chance[going] += left[going] * stay[going] * one[going]
            left[going] *= 1 - stay[going]
            one[going], stay[going] = level.one[at], level.stay[at]
        chance += left * one  # the longest context that was seen keeps what is left
        out += np.log10(np.where(keys >> np.uint64(7 - bit) & np.uint64(1), chance, 1 - chance))
    return out


def _answers_of(roots):
    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts = _expand_sorted(row["keys"]), expand(row["counts"], np.int64)
                values = (code_lengths(keys, roots.value, subtree(keys, counts)) if row["kind"] == BYTES
                          else counts.astype(float))
                places = [_expand_sorted(p, np.int32) for p in row["places"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["blocks"], pa.int64()), pa.array([row["kind"]] * len(places), pa.int32()),
                     pa.array([_squeeze_sorted(keys[p]) for p in places], pa.binary()),
                     pa.array([squeeze(values[p].astype(np.float32 if row["kind"] == BYTES else np.float64)) for p in places], pa.binary())],
                    ["block", "kind", "keys", "values"])
    return answers


class _Lookup:
    """Values by key for many lookups: most keys have a slot of their own, the rest are searched."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self._keys, self._values = keys[order], values[order]
        self._shift = np.uint64(64 - max(2 * len(keys), 2).bit_length())
        slots = 1 << 64 - int(self._shift)
        self._owner = np.zeros(slots, np.int64)
        self._owner[self._slot(self._keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return keys * np.uint64(0x9E3779B97F4A7C15) >> self._shift

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self._owner[self._slot(keys)]
        other = np.flatnonzero(self._keys[at] != keys)
        at[other] = np.searchsorted(self._keys, keys[other])
        return self._values[at]


def _scored(block: pa.Table, answers: pa.Table) -> pa.Table:
    ids, starts, data = opened(block)
    known = []
    for kind, dtype in ((BYTES, np.float32), (WORDS, np.float64)):
        own = answers.filter(pa.array(answers["kind"].to_numpy() == kind))
        known.append(_Lookup(np.concatenate([_expand_sorted(k.as_py()) for k in own["keys"]]),
                             np.concatenate([expand(v.as_py(), dtype) for v in own["values"]])))
    out = {"score": np.zeros(len(ids)), "n_tokens": np.zeros(len(ids), np.int64),
           "n_known": np.zeros(len(ids), np.int64), "log_counts": np.zeros(len(ids))}
    for first, end in spans(starts, 1 << 20):
        part, at = data[starts[first]:starts[end]], starts[first:end + 1] - starts[first]
        keys, firsts = contexts(part, at)
        out["score"][first:end] = np.add.reduceat(known[BYTES](keys).astype(float), firsts[:-1])
        keys, firsts = words(part, at)
        counts = known[WORDS](keys)
        out["n_tokens"][first:end] = np.diff(firsts)
        out["n_known"][first:end] = np.add.reduceat((counts > 0).astype(np.int64), firsts[:-1])
        out["log_counts"][first:end] = np.add.reduceat(np.log10(counts + 1), firsts[:-1])
    return pa.table({"doc_id": ids} | out)


def score_texts(docs: DataFrame, learns: Column) -> DataFrame:
    """Score every text under a model of those documents for which ``learns`` holds.

    Returns doc_id, score (log10 probability of the whole text, its end included) and the figures
    of a unigram word model with add-one smoothing: n_tokens (words and the end), n_known (those
    that learned texts have), train_tokens and base_score.  Null texts count as
    empty.  Without learned texts every bit has a chance of one half.
    """
    scratch, n = Scratch(docs.sparkSession, "context-tree"), buckets(docs)
    blocks = packed_blocks(docs, mark=learns)
    merged = scratch.keep(blocks.groupBy("block").applyInArrow(
        lambda block: _asked(block, n), "block long, kind int, bucket int, keys binary, counts binary")
        .groupBy("kind", "bucket").applyInArrow(
            _merged, "kind int, bucket int, keys binary, counts binary, learned long, known long, "
                     "blocks array<long>, places array<binary>"), "merged")
    tops = (merged.where(f"kind = {BYTES}").select("keys", "counts")
            .mapInArrow(_tops, "bit int, id long, total double, ones double, log double")
            .groupBy("bit", "id").agg(*(F.sum(c).alias(c) for c in ("total", "ones", "log"))).toPandas())
    roots = docs.sparkSession.sparkContext.broadcast(_root_levels(tops))
    tokens, distinct = merged.where(f"kind = {WORDS}").agg(
        F.coalesce(F.sum("learned"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    answers = merged.drop("bucket", "learned", "known").mapInArrow(
        _answers_of(roots), "block long, kind int, keys binary, values binary")
    scored = finished(blocks, answers, _scored,
                      "doc_id long, score double, n_tokens long, n_known long, log_counts double")
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"), "score")
