"""Connected components of a link table, computed by Spark joins.

Links are rows (a, b) of ids.  Each round every node adopts the smallest id among its
neighbours, and links are rewired towards those smallest ids (the alternating star method), so
the number of rounds grows with the logarithm of the longest chain, and no node's neighbours
are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.texts import Scratch


def _rewire(links: DataFrame, downward: bool) -> DataFrame:
    """One star step over links (a, b) with a > b.  Upward: each node sends its larger
    neighbours to its smallest one.  Downward: each node sends its smaller neighbours there."""
    if downward:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        sides = links
    else:
        both = links.union(links.select("b", "a"))
        least = (both.groupBy("a").agg(F.min("b").alias("m"))
                 .select("a", F.least("a", "m").alias("m")))
        sides = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    moved = sides.join(least, "a").select(F.col("b").alias("x"), "m")
    if downward:
        moved = moved.union(least.select(F.col("a").alias("x"), "m"))
    return (moved.where("x != m")
            .select(F.greatest("x", "m").alias("a"), F.least("x", "m").alias("b")).distinct())


def _settled(links: DataFrame) -> bool:
    """Every node has one link at most, and none leads on from there."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("root")).union(
        links.select("b", F.lit(0), F.lit(1)))
    uses = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("root").alias("root"))
    return uses.where("up + root > 1").isEmpty()


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(id, component_id) for every id that occurs in ``links`` (columns a, b); component_id is
    the smallest id reachable.  Self-links and repeated links change nothing; without links the
    result is empty."""
    now = scratch.keep(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0")
    step = 0
    while not _settled(now):
        step += 1
        after = scratch.keep(_rewire(_rewire(now, False), True), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        now = after
    return now.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        now.select("b", "b").distinct())
