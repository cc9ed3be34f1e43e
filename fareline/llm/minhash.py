"""Near-duplicate documents by circulant MinHash.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles is at
least 0.75.  Signatures come from two permutations of the shingle space: the first scatters the
shingles, the second, shifted by one place per coordinate, gives all coordinates.  Documents that
agree on a whole band of coordinates are candidates, and every candidate link is confirmed on
the full shingle sets.

Equal sets are one class from the start, so a text repeated a million times costs one row.
Within a band's bucket the members are first compared with its hub, the member that meets most
documents over all bands.  Edited copies of one text lie round that text, so the hub links most of
them.  Members that are then still in different components are compared if they share one of their
rarest shingles early enough, which linked sets must.  So no bucket emits all its pairs, and none
is cut short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.components import components
from fareline.llm.texts import Scratch, mix, powers, shingle_sets, spans, text_bytes

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, ROWS = 28, 4
CONFIRMED_AT_ONCE = 256
#: Shingles are counted in so many slots (a power of two) to tell rare ones from common ones.
RARITY_BITS = 18


def scatter(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = x ^ (x >> np.uint32(16))
    x = x * np.uint32(0x85EBCA6B)
    x = x ^ (x >> np.uint32(13))
    x = x * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def signatures(hashes: np.ndarray, firsts: np.ndarray, size: int) -> np.ndarray:
    """(sets, size) circulant MinHash coordinates of non-empty sets.  ``hashes`` are already
    scattered by a permutation; coordinate k is the smallest image under the second permutation
    shifted by k places."""
    places = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(firsts) - 1, size), np.uint32)
    for first, end in spans(firsts, 1 << 16):
        own, at = places[firsts[first]:firsts[end]], firsts[first:end] - firsts[first]
        for k in range(size):
            out[first:end, k] = np.minimum.reduceat(scatter(own + np.uint32(k)), at)
    return out


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = powers(0x9E3779B97F4A7C15, ROWS)
    for batch in batches:
        data, starts = text_bytes(batch.column("text"))
        hashes, firsts = shingle_sets(data, starts, SHINGLE_WORDS)
        sizes = np.diff(firsts)
        full = np.flatnonzero(sizes)
        keys = np.zeros((len(sizes), BANDS), np.uint64)
        low, high = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
        if len(full):
            at = np.append(firsts[:-1][full], firsts[-1])
            coordinates = signatures(hashes, at, BANDS * ROWS).astype(np.uint64)
            keys[full] = mix((coordinates.reshape(-1, BANDS, ROWS) * weights).sum(2, np.uint64)
                             + np.arange(BANDS, dtype=np.uint64))
            low[full] = np.add.reduceat(hashes, at[:-1])
            high[full] = np.add.reduceat(mix(hashes), at[:-1])
        bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32),
                                         keys.ravel().view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(low.view(np.int64)),
             pa.array(high.view(np.int64)), bands],
            ["doc_id", "n_shingles", "low", "high", "bands"])


def _similar(pairs: pa.RecordBatch) -> np.ndarray:
    (x, xs), (y, ys) = (shingle_sets(*text_bytes(pairs.column(c)), SHINGLE_WORDS) for c in ("text_a", "text_b"))
    linked = np.zeros(pairs.num_rows, bool)
    for i in range(pairs.num_rows):
        p, q = x[xs[i]:xs[i + 1]], y[ys[i]:ys[i + 1]]
        if 100 * min(len(p), len(q)) >= PERCENT * max(len(p), len(q)):
            both = np.sort(np.concatenate([p, q]))
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            linked[i] = 100 * common >= PERCENT * (len(both) - common)
    return linked


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, CONFIRMED_AT_ONCE):
            pairs = batch.slice(first, CONFIRMED_AT_ONCE)
            yield pa.RecordBatch.from_arrays(
                [pairs.column("a"), pairs.column("b"), pa.array(_similar(pairs))], ["a", "b", "linked"])


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    for batch in batches:
        hashes, _ = shingle_sets(*text_bytes(batch.column("text")), SHINGLE_WORDS)
        counts += np.bincount(_slots(hashes), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def _rarest_of(common):
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rarest shingles of each text, as many as a linked text must share one of, with
        their places from the rarest on and the size of the text's set."""
        for batch in batches:
            hashes, firsts = shingle_sets(*text_bytes(batch.column("text")), SHINGLE_WORDS)
            counts, kept = common.value[_slots(hashes)], []
            for a, b in zip(firsts.tolist(), firsts[1:].tolist()):
                need = b - a - -(-PERCENT * (b - a) // 100) + 1
                kept.append(a + np.lexsort((hashes[a:b], counts[a:b]))[:need])
            sizes = [len(k) for k in kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("doc_id").to_numpy(), sizes)),
                 pa.array(np.repeat(batch.column("component").to_numpy(), sizes)),
                 pa.array(hashes[np.concatenate(kept)].view(np.int64)),
                 pa.array(np.concatenate([np.arange(n) for n in sizes])),
                 pa.array(np.repeat(np.diff(firsts), sizes))],
                ["doc_id", "component", "shingle", "place", "size"])
    return rarest


def _left_over(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that could still be linked: members of buckets with
    more than two members and several components that share one of their rarest shingles.  All
    sets rank shingles alike, so two sets have in common at most what follows their first shared
    one; it must be enough for a link."""
    mixed = members.groupBy("band", "key").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low != high and n > 2").select("band", "key")
    open_ = members.join(mixed, ["band", "key"]).select("doc_id", "component").distinct().join(texts, "doc_id")
    table = np.zeros(1 << RARITY_BITS, np.int64)
    counts = open_.select("text").mapInArrow(_slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    table[counts["slot"]] = counts["n"]
    rare = open_.mapInArrow(_rarest_of(members.sparkSession.sparkContext.broadcast(table)),
                            "doc_id long, component long, shingle long, place long, size long")
    other = rare.select(F.col("doc_id").alias("b"), F.col("component").alias("other"), "shingle",
                        F.col("place").alias("other_place"), F.col("size").alias("other_size"))
    enough = (F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")) * (100 + PERCENT)
              >= PERCENT * (F.col("size") + F.col("other_size")))
    return (rare.withColumnRenamed("doc_id", "a").join(other, "shingle")
            .where("a > b and component != other").where(enough).select("a", "b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id reachable over
    links, itself included) and kept (it is that smallest one).

    Null and empty texts and texts of blanks only have no shingles and link with nothing; texts
    of under five words link when their words are the same.  Other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = scratch.keep(rows.mapInArrow(
        _signed, "doc_id long, n_shingles long, low long, high long, bands array<long>"), "signed")

    alike = ["n_shingles", "low", "high"]
    leaders = signed.where("n_shingles > 0").groupBy(*alike).agg(F.min("doc_id").alias("leader"))
    banded = (signed.join(leaders, alike).where("doc_id = leader")
              .select("doc_id", F.posexplode("bands").alias("band", "key")))
    shared = banded.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = scratch.keep(banded.join(shared, ["band", "key"]), "members")
    texts = scratch.keep(rows.join(members.select("doc_id").distinct(), "doc_id"), "texts")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        return scratch.keep(
            pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .mapInArrow(_confirmed, "a long, b long, linked boolean"), name)

    met = members.groupBy("doc_id").agg(F.sum("n").alias("met"))
    hubs = members.join(met, "doc_id").groupBy("band", "key").agg(
        F.max_by("doc_id", F.struct("met", "doc_id")).alias("hub"))
    stars = (members.join(hubs, ["band", "key"]).where("doc_id != hub")
             .select(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")).distinct())
    first = confirmed(stars, "stars")
    joined = components(first.where("linked").select("a", "b"), scratch, "joined")
    labelled = (members.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                .select("band", "key", "doc_id", F.coalesce("component_id", "doc_id").alias("component")))
    rest = confirmed(_left_over(labelled, texts).join(first, ["a", "b"], "left_anti"), "rest")
    joined = components(first.union(rest).where("linked").select("a", "b"), scratch, "components")

    classes = leaders.join(joined.withColumnRenamed("id", "leader"), "leader", "left").select(
        *alike, F.coalesce("component_id", "leader").alias("component_id"))
    return signed.drop("bands").join(classes, alike, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))
