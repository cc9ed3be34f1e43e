"""Exact nearest binary codes by incremental multi-index hashing.

A 64-bit code has four segments.  Two codes within a distance of 4 * (r + 1) - 1 agree up to r
bits in one segment at least, so looking up all segment values within r bits of the query's finds
every such code.  The radius r grows until the kth best verified distance is covered; the result
is exact, ties included, which go to the smaller id.

Codes are dealt into index blocks and queries into query blocks of bounded size; every pair of
blocks is one task that returns k codes per query at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS, SEGMENT_BITS = 4, 16
INDEX_BLOCK, QUERY_BLOCK = 1 << 14, 1 << 9


@lru_cache(SEGMENT_BITS + 1)
def flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)


def _segment(codes: np.ndarray, k: int) -> np.ndarray:
    return (codes >> np.uint64(SEGMENT_BITS * k) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)


class MultiIndex:
    """Codes by the value of each of their segments."""

    def __init__(self, codes: np.ndarray):
        self._codes, self._tables = codes, []
        for k in range(SEGMENTS):
            values = _segment(codes, k)
            order = np.argsort(values, kind="stable")
            self._tables.append((order, np.searchsorted(values[order], np.arange((1 << SEGMENT_BITS) + 1))))

    def nearest(self, code: np.uint64, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(places, distances) of the ``k`` nearest codes, nearest first, ties by id."""
        found, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            places = []
            for segment, (order, cuts) in enumerate(self._tables):
                values = int(_segment(code, segment)) ^ flips(radius)
                first, n = cuts[values], cuts[values + 1] - cuts[values]
                places.append(order[np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)])
            found = np.union1d(found, np.concatenate(places))
            distances = np.bitwise_count(self._codes[found] ^ code).astype(np.int64)
            best = np.lexsort((ids[found], distances))[:k]
            found, distances = found[best], distances[best]
            if len(found) == min(k, len(self._codes)) and distances[-1] <= SEGMENTS * (radius + 1) - 1:
                break
        return found, distances


def with_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, code): 64 signs of random projections of each vector, in one long.  Vectors that are
    null, empty or zero, or hold null or non-finite numbers, have no code and no row."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            lengths = vectors.value_lengths().to_numpy()
            for length in np.unique(lengths):
                own = pa.array(np.flatnonzero(lengths == length))
                x = vectors.take(own).flatten().to_numpy().reshape(len(own), length)
                planes = np.random.default_rng([64, length]).standard_normal((length, 64))
                signs = np.packbits(x @ planes > 0, axis=1, bitorder="little").view(np.int64).ravel()
                yield pa.RecordBatch.from_arrays([batch.column("id").take(own), pa.array(signs)], ["id", "code"])

    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(usable).mapInArrow(coded, "id long, code long")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, distance): for each row of ``queries`` the ``k`` rows of ``codes``
    (both id, code) with the smallest Hamming distance, a row itself included if it is among them.
    Fewer codes than ``k`` give fewer rows."""
    parts = max(1, math.ceil(codes.count() / INDEX_BLOCK))
    groups = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    index = (codes.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    asked = (queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))))

    def searched(block, questions):
        ids, own = block["id"].to_numpy(), MultiIndex(block["code"].to_numpy().view(np.uint64))
        found = [own.nearest(code, ids, k) for code in questions["code"].to_numpy().view(np.uint64)] if len(ids) else []
        return pa.table({
            "query_id": np.repeat(questions["id"].to_numpy()[:len(found)], [len(p) for p, _ in found]).astype(np.int64),
            "id": np.concatenate([ids[p] for p, _ in found] or [np.zeros(0, np.int64)]),
            "distance": np.concatenate([d for _, d in found] or [np.zeros(0, np.int64)])})

    best = index.groupBy("part", "group").cogroup(asked.groupBy("part", "group")).applyInArrow(
        searched, "query_id long, id long, distance long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
