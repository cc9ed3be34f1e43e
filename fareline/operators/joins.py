"""Joins of large trip tables to small dimension tables.

A dimension is broadcast only after its row count has been checked against a limit, so the
trips are joined where they lie.  Beyond the limit the join is salted: each trip gets a salt
from a hash of its whole row and the dimension is copied once per salt, so the trips of a hot
key (one zone holding a third of all trips) spread over ``salts`` tasks instead of one.  The
salt is a function of the row, so a re-run task assigns the same salts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is shipped to every task.  Dictionaries and coordinate tables
# are a few hundred rows; a few million short rows still broadcast comfortably.
BROADCAST_ROW_LIMIT = 2_000_000
# Copies of a too-large dimension in a salted join (the spread of a hot key).
JOIN_SALTS = 16


def checked_broadcast(dim: DataFrame, rows: int | None = None,
                      limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``F.broadcast(dim)`` if ``dim`` has at most ``limit`` rows, else ``dim`` unchanged.

    ``rows`` may be passed when the caller already knows the size.  Otherwise the dimension is
    cached and counted: the count fills the cache, so the joins that follow (often one per trip
    end) read the computed rows instead of recomputing the dimension.
    """
    if rows is None:
        dim = dim.cache()
        rows = dim.count()
    return F.broadcast(dim) if rows <= limit else dim


def dimension_rows(dim: DataFrame, rows: int | None = None) -> tuple[DataFrame, int]:
    """The dimension (cached when it has to be counted) and its row count."""
    if rows is None:
        dim = dim.cache()
        rows = dim.count()
    return dim, rows


def dimension_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT,
                   null_safe: bool = False, salts: int = JOIN_SALTS) -> DataFrame:
    """Left join ``facts`` to ``dim`` on ``facts[fact_key] = dim[dim_key]``.

    ``dim`` must be unique on its key and its other column names must not occur in ``facts``;
    ``dim_key`` is dropped from the result.  With ``null_safe`` a NULL key matches a NULL key.
    Small dimensions are broadcast; larger ones are joined with salting (see the module notes).
    """
    dim, n = dimension_rows(dim, rows)

    def matches(left: Column, right: Column) -> Column:
        return left.eqNullSafe(right) if null_safe else left == right

    if n <= limit:
        d = F.broadcast(dim)
        return facts.join(d, matches(F.col(f"`{fact_key}`"), d[dim_key]), "left").drop(dim_key)
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in facts.columns]), F.lit(salts))
    f = facts.withColumn("_fact_salt", salt)
    d = dim.withColumn("_dim_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    cond = matches(F.col(f"`{fact_key}`"), d[dim_key]) & (F.col("_fact_salt") == F.col("_dim_salt"))
    return f.join(d, cond, "left").drop("_fact_salt", "_dim_salt", dim_key)
