"""Near-duplicate embeddings by lattice hashing.

A table projects unit vectors at random onto a few blocks of eight dimensions and takes the
nearest point of the E8 lattice in each; vectors in the same cell are compared.  A vector also
probes the next nearest cell of each block.  Cosines are computed in double precision for
everything that meets, inside the cell, so only counts and one link per vector leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.components import components
from fareline.llm.texts import Scratch, mix

COSINE = 0.95
TABLES, BLOCKS, SCALE = 20, 2, 5.0
#: Cells with more vectors are compared part against part, each pair of parts in its own task.
PART = 1_000


def _nearest_even(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest point with whole coordinates of even sum, and its squared distance."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(off[odd]).argmax(1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near, ((x - near) ** 2).sum(1)


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each row of eight numbers and the nearest one of the other coset,
    both doubled, so that they are whole."""
    whole, d = _nearest_even(x)
    half, e = _nearest_even(x - 0.5)
    first = (d <= e)[:, None]
    whole, half = 2 * whole, 2 * half + 1
    return np.where(first, whole, half).astype(np.int64), np.where(first, half, whole).astype(np.int64)


def _cell(points: list[np.ndarray], table: int) -> np.ndarray:
    out = np.full(len(points[0]), table + 1, np.uint64)
    for point in points:
        for k in range(8):
            out = mix(out ^ point[:, k].astype(np.uint64)) + np.uint64(k)
    return out.view(np.int64)


def cells(unit: np.ndarray, tables: int = TABLES, blocks: int = BLOCKS, scale: float = SCALE) -> np.ndarray:
    """(vectors, tables, 1 + blocks): each vector's own cell, then the ones that it probes."""
    size = unit.shape[1]
    out = np.empty((len(unit), tables, 1 + blocks), np.int64)
    for table in range(tables):
        axes = np.random.default_rng([table, size]).standard_normal((size, 8 * blocks))
        if size >= 8 * blocks:
            axes = np.linalg.qr(axes)[0]
        placed = unit @ axes * (scale * np.sqrt(size / 64))
        near = [nearest_e8(placed[:, 8 * b:8 * b + 8]) for b in range(blocks)]
        out[:, table, 0] = _cell([n[0] for n in near], table)
        for probe in range(blocks):
            out[:, table, 1 + probe] = _cell([n[int(b == probe)] for b, n in enumerate(near)], table)
    return out


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("embedding")
        lengths = vectors.value_lengths().to_numpy()
        keys = np.empty((len(lengths), TABLES, 1 + BLOCKS), np.int64)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            x = vectors.take(pa.array(own)).flatten().to_numpy().reshape(len(own), length).astype(np.float64)
            x /= np.abs(x).max(1, keepdims=True)
            keys[own] = cells(x / np.linalg.norm(x, axis=1, keepdims=True))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([k.tobytes() for k in keys], pa.binary()),
             pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys[0].size if len(keys) else 1, dtype=np.int32), keys.ravel())],
            [*batch.schema.names, "keys", "cells"])


def _meet(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether vectors (keys of one table) have a cell in common that is one's own."""
    own_a, own_b = a[:, None, 0], b[None, :, 0]
    out = own_a == own_b
    for probe in range(1, a.shape[1]):
        out |= (own_a == b[None, :, probe]) | (a[:, None, probe] == own_b)
    return out


def _linked(task: pa.Table) -> pa.Table:
    """Links among the vectors of one cell: for each, how many vectors it links with that it has
    met in no earlier table or cell, and the smallest id of its linked group."""
    table, cell, low, high = (task[c][0].as_py() for c in ("table", "cell", "low", "high"))
    ids, sizes, part = (task[c].to_numpy() for c in ("leader", "size", "part"))
    lengths = task["embedding"].combine_chunks().value_lengths().to_numpy()
    labels, links = ids.copy(), np.zeros(len(ids), np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        keys = np.stack([np.frombuffer(k.as_py(), np.int64) for k in task["keys"].take(pa.array(rows))]).reshape(
            len(rows), TABLES, 1 + BLOCKS)
        x = np.array(task["embedding"].take(pa.array(rows)).to_pylist(), np.float64)
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        a, b = np.flatnonzero(part[rows] == low), np.flatnonzero(part[rows] == high)
        if not len(a) or not len(b):
            continue
        near = x[a] @ x[b].T >= COSINE
        own = keys[:, table, 0] == cell
        near &= own[a][:, None] | own[b][None, :]
        if low == high:
            np.fill_diagonal(near, False)
        if not near.any():
            continue
        i, j = np.nonzero(near.any(1))[0], np.nonzero(near.any(0))[0]
        a, b, near = a[i], b[j], near[np.ix_(i, j)]
        new = near.copy()
        for earlier in range(table):
            new &= ~_meet(keys[a, earlier], keys[b, earlier])
        # Two vectors with different cells that probe each other's meet twice; the lower cell counts.
        other = np.where(own[a][:, None], keys[b, table, 0][None, :], keys[a, table, 0][:, None])
        here = np.where(own[a][:, None], (keys[a, table, 1:][:, None, :] == other[:, :, None]).any(2),
                        (keys[b, table, 1:][None, :, :] == other[:, :, None]).any(2))
        new &= ~(here & (other < cell))
        np.add.at(links, rows[a], new @ sizes[rows[b]])
        if low != high:
            np.add.at(links, rows[b], sizes[rows[a]] @ new)
        while True:
            before = labels[rows].copy()
            far = np.iinfo(np.int64).max
            labels[rows[a]] = np.minimum(labels[rows[a]], np.where(near, labels[rows[b]][None, :], far).min(1))
            labels[rows[b]] = np.minimum(labels[rows[b]], np.where(near, labels[rows[a]][:, None], far).min(0))
            if (before == labels[rows]).all():
                break
    return pa.table({"leader": ids, "links": links, "label": labels}).filter(pa.array((links > 0) | (labels != ids)))


def near_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors with a cosine of at least
    :data:`COSINE` that a table brought together with it), component_id (the smallest id reachable
    over links) and kept (it is that one).

    Null, empty and zero vectors and those with null or non-finite numbers link with nothing;
    vectors of different lengths are never linked.  Equal vectors are one class from the start.
    """
    scratch = Scratch(embeddings.sparkSession, "near-vectors")
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("embedding"))
    usable = F.coalesce(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    alike = ["one", "two"]
    keyed = rows.select("vec_id", "embedding", usable.alias("usable"), F.xxhash64("embedding").alias("one"),
                        F.xxhash64(F.lit(1), "embedding").alias("two"))
    classes = scratch.keep(keyed.where("usable").groupBy(*alike).agg(
        F.min("vec_id").alias("leader"), F.count("*").alias("size")), "classes")
    placed = scratch.keep(keyed.join(classes, alike).where("vec_id = leader").select("leader", "size", "embedding").mapInArrow(
        _placed, "leader long, size long, embedding array<double>, keys binary, cells array<long>"), "placed")
    entries = placed.select("leader", F.posexplode("cells").alias("place", "cell")).select(
        "leader", F.expr(f"place div {1 + BLOCKS}").cast("int").alias("table"), "cell",
        (F.col("place") % (1 + BLOCKS) == 0).alias("own"))
    met = (entries.groupBy("table", "cell").agg(F.count("*").alias("n"), F.max("own").alias("own"))
           .where("n > 1 and own").select("table", "cell", F.expr(f"cast(ceil(n / {PART}) as int)").alias("parts")))
    tasks = (entries.join(met, ["table", "cell"])
             .withColumn("part", F.pmod(F.xxhash64("leader"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("table", "cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "leader"))
    linked = scratch.keep(tasks.join(placed.drop("cells"), "leader").groupBy("table", "cell", "low", "high").applyInArrow(
        _linked, "leader long, links long, label long"), "linked")
    joined = components(linked.select(F.col("leader").alias("a"), F.col("label").alias("b")), scratch, "components")
    counts = linked.groupBy("leader").agg(F.sum("links").alias("links"))
    found = (classes.join(counts, "leader", "left").join(joined.withColumnRenamed("id", "leader"), "leader", "left")
             .select(*alike, F.lit(True).alias("usable"), (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component_id", "leader").alias("component_id")))
    return keyed.drop("embedding").join(found, [*alike, "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
