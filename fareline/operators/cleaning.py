"""Cleaning operators: whole-row deduplication, absolute values, imputation, column edits."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.joins import dimension_rows
from fareline.sources.trips import nan_to_null

#: Hashes of repeated rows that are sent to every task at most; beyond it all rows are shuffled.
REPEATED_LIMIT = 5_000_000


def same_zero(df: DataFrame) -> list[Column]:
    """The columns of ``df`` with -0.0 as 0.0, which deduplication takes for equal."""
    return [((F.col(f"`{f.name}`") + F.lit(0.0)).cast(f.dataType) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
             else F.col(f"`{f.name}`")).alias(f.name) for f in df.schema]


def row_key(df: DataFrame) -> Column:
    """128 bits that tell whole rows apart.  Missing values are left out of the text that is hashed,
    each other value stands behind its name, and -0.0 counts as 0.0, as in deduplication."""
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.unhex(F.md5(F.to_json(F.struct(*same_zero(df)), exact)))


def row_hashes(df: DataFrame) -> dict[str, Column]:
    """Two 64-bit hashes, by name, that together tell whole rows apart, as :func:`row_key` does but
    faster.  They depend on the order of the columns, so keep keys of stored tables in
    :func:`row_key`.  A hash passes over missing values, so it is told where they are."""
    parts = [*same_zero(df), *[F.col(f"`{c}`").isNull() for c in df.columns]]
    return {"_hash_a": F.xxhash64(*parts), "_hash_b": F.xxhash64(F.lit(1), *parts)}


def dealt_out(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` spread over the session's shuffle partitions by ``columns``.

    An aggregate over keys that hardly repeat then holds a partition's share of them, not all keys of the
    files that a task reads."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def repeated_apart(df: DataFrame, columns: Iterable[str], limit: int = REPEATED_LIMIT) -> tuple[DataFrame | None, DataFrame]:
    """(single, others): rows of ``df`` that surely have no equal in ``columns``, and the rest.

    Only a hash of each row is shuffled to find them, so whole rows can stay where they lie.  With more
    than ``limit`` repeated hashes, ``single`` is None and ``others`` is ``df``.
    """
    hashed = df.select(*same_zero(df)).withColumn("_hash", F.xxhash64(*[F.col(f"`{c}`") for c in columns]))
    repeated, n = dimension_rows(dealt_out(hashed.select("_hash"), "_hash")
                                 .groupBy("_hash").count().where("count > 1").select("_hash"))
    if n > limit:
        return None, df
    repeated = F.broadcast(repeated)
    return (hashed.join(repeated, "_hash", "left_anti").drop("_hash"), hashed.join(repeated, "_hash", "left_semi").drop("_hash"))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct row; NULL equals NULL and NaN is treated as NULL.

    Spark plans this as a hash aggregate keyed by every column: each map task first collapses
    the copies it holds (so a row repeated millions of times ships once per task), and only then
    shuffles by the whole-row hash.
    """
    return nan_to_null(df).dropDuplicates()


def distinct_rows(df: DataFrame, limit: int = REPEATED_LIMIT) -> DataFrame:
    """The rows of :func:`drop_duplicate_rows`, for large tables that are cheap to scan.

    Rows without an equal stay where they lie (see :func:`repeated_apart`), only the others are
    shuffled.  ``df`` is read once when this is called and twice for the result.
    """
    single, others = repeated_apart(nan_to_null(df), df.columns, limit)
    distinct = others.dropDuplicates()
    return distinct if single is None else single.unionByName(distinct)


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]


def abs_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Absolute value of the given columns (default: every double column), in place."""
    targets = set(columns) if columns is not None else set(double_columns(df))
    return df.select(*[
        F.abs(F.col(f"`{n}`")).alias(n) if n in targets else F.col(f"`{n}`")
        for n in df.columns])


def impute(df: DataFrame, fills: Mapping[str, float]) -> DataFrame:
    """Replace NULL (and NaN) in each named column by its fill value; nothing else changes."""
    missing = [c for c in fills if c not in df.columns]
    if missing:
        raise ValueError(f"cannot impute unknown columns {missing}")
    return df.fillna(dict(fills))


def drop_columns(df: DataFrame, columns: Iterable[str], must_exist: bool = True) -> DataFrame:
    """Drop columns; unlike ``DataFrame.drop`` an unknown name is an error by default."""
    columns = list(columns)
    if must_exist:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"cannot drop unknown columns {missing}")
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns (one projection)."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename unknown columns {missing}")
    return df.withColumnsRenamed(dict(mapping))


def drop_voided(distinct: DataFrame, amounts: Iterable[str], limit: int = REPEATED_LIMIT) -> DataFrame:
    """``distinct`` rows without pairs that void each other: all ``amounts`` of one are the negatives
    of the other's, and all other columns are equal (missing equal to missing).

    Both rows of a pair become equal when all amounts are turned so that the first one that is not 0
    is positive.  So one aggregate over the rows that have an equal then finds them.  Each amount keeps
    its sum.
    """
    amounts = list(amounts)
    signs = [F.when(F.col(f"`{c}`") != 0, F.signum(F.col(f"`{c}`"))) for c in amounts]
    turned = distinct.withColumn("_sign", F.coalesce(*signs, F.lit(1.0)))
    turned = turned.select("_sign", *[
        (F.col(f"`{c}`") * F.col("_sign")).alias(c) if c in amounts else F.col(f"`{c}`") for c in distinct.columns])
    single, others = repeated_apart(turned, distinct.columns, limit)
    alone = (others.groupBy(*[F.col(f"`{c}`") for c in distinct.columns])
             .agg(F.count("*").alias("_rows"), F.first("_sign").alias("_sign")).where("_rows = 1"))
    if single is not None:
        alone = alone.drop("_rows").unionByName(single)
    return alone.select(*[
        (F.col(f"`{c}`") * F.col("_sign")).alias(c) if c in amounts else F.col(f"`{c}`") for c in distinct.columns])
