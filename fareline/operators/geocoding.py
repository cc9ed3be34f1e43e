"""Geocoding trip addresses: known addresses, geocoder replies, the coordinate cache.

Only distinct known addresses are ever geocoded, never trips.  Replies are kept as a log
``(query, attempt, requested_at, reply)``; the coordinates of an address are those of the first
reply, in attempt order and within the retry bound, whose first hit has numeric coordinates.
A live geocoder writes the same log through :func:`fetch_replies`, so the selection logic is
shared, and a task that Spark re-runs never sends a second request for a logged query.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.columns import address_borough, geocode_query, reply_hit, reply_points
from fareline.operators.joins import dimension_join, dimension_rows
from fareline.sources.trips import GEOCODER_REPLIES_SCHEMA

# Boroughs whose addresses are never sent to the geocoder.
UNKNOWN_BOROUGH = "Unknown"
# Requests per address before giving up; a failing address ends with missing coordinates.
MAX_ATTEMPTS = 10
# The box around the city that geocoder hits are expected to fall in (inclusive bounds).
CITY_BOX = {"min_longitude": -74.30, "max_longitude": -73.65,
            "min_latitude": 40.45, "max_latitude": 40.95}

TRIP_ADDRESS_COLUMNS = ("pu_location", "do_location")


def trip_addresses(trips: DataFrame, columns: Iterable[str] = TRIP_ADDRESS_COLUMNS) -> DataFrame:
    """Distinct non-missing addresses of the given columns, as ``city`` (exact text)."""
    cols = [F.col(c) for c in columns]
    return (trips.select(F.explode(F.array(*cols)).alias("city"))
            .where(F.col("city").isNotNull()).distinct())


def known_addresses(trips: DataFrame, columns: Iterable[str] = TRIP_ADDRESS_COLUMNS,
                    unknown: str = UNKNOWN_BOROUGH) -> DataFrame:
    """Trip addresses whose borough is not exactly ``unknown``, each with its ``query`` text."""
    return (trip_addresses(trips, columns)
            .where(address_borough("city") != F.lit(unknown))
            .withColumn("query", geocode_query("city")))


def parse_replies(replies: DataFrame) -> DataFrame:
    """Each logged reply with ``hit`` and the coordinates of its first hit (or NULL)."""
    h = reply_hit("reply")
    return replies.select("query", "attempt", h.isNotNull().alias("hit"),
                          h["longitude"].alias("longitude"), h["latitude"].alias("latitude"))


def first_hits(replies: DataFrame) -> DataFrame:
    """Per query, the coordinates and attempt of its earliest hit, however late.

    ``min_by`` aggregates partially in the map tasks, so a query with many attempts is no
    hotter than any other.
    """
    hits = parse_replies(replies).where("hit")
    best = F.min_by(F.struct("longitude", "latitude", "attempt"), F.col("attempt"))
    return (hits.groupBy("query").agg(best.alias("_h"))
            .select("query", "_h.longitude", "_h.latitude", "_h.attempt"))


def geocode_from_log(addresses: DataFrame, replies: DataFrame) -> DataFrame:
    """``city, longitude, latitude, attempt`` for each address; NULLs when there is no hit.

    Both sides are distinct-address sized; the planner sizes the join at run time.
    """
    if "query" not in addresses.columns:
        addresses = addresses.withColumn("query", geocode_query("city"))
    return (addresses.join(first_hits(replies), "query", "left")
            .select("city", "longitude", "latitude", "attempt"))


def cache_misses(addresses: DataFrame, cache: DataFrame) -> DataFrame:
    """Addresses the cache lacks (exact text); a cached city with missing coordinates counts
    as present."""
    return addresses.join(cache.select("city"), "city", "left_anti")


def coordinates(addresses: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per address: cached values as stored, else the first logged hit, else NULL."""
    cached = addresses.join(cache, "city", "inner").select("city", "longitude", "latitude")
    fetched = geocode_from_log(cache_misses(addresses, cache), replies)
    return cached.unionByName(fetched.select("city", "longitude", "latitude"))


def merge_cache(cache: DataFrame, addresses: DataFrame, replies: DataFrame) -> DataFrame:
    """The cache plus every missing address that has a hit; addresses without one are left out,
    so a later run asks again.  Merging twice gives the same table."""
    fetched = geocode_from_log(cache_misses(addresses, cache), replies)
    new = fetched.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    return cache.select("city", "longitude", "latitude").unionByName(
        new.select("city", "longitude", "latitude"))


def address_coordinates(trips: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Coordinates for every address a trip may carry: the whole cache (whatever the borough)
    plus the known addresses it lacks, geocoded from the log.  Unique on ``city``."""
    misses = cache_misses(known_addresses(trips), cache)
    fetched = geocode_from_log(misses, replies)
    return cache.select("city", "longitude", "latitude").unionByName(
        fetched.select("city", "longitude", "latitude"))


def attach_coordinates(trips: DataFrame, coords: DataFrame, rows: int | None = None,
                       ends: dict[str, str] | None = None) -> DataFrame:
    """Add ``<end>_location_address`` and ``<end>_longitude/_latitude`` for each trip end.

    ``coords`` must be unique on ``city``; it is broadcast after a size check, so the trips are
    joined where they lie (no shuffle of trips), or joined with salting beyond the limit.  A
    missing or unmatched address gets NULLs.
    """
    ends = ends or {"pu": "pu_location", "do": "do_location"}
    dim, n = dimension_rows(coords.select("city", "longitude", "latitude"), rows)
    out = trips
    for end, column in ends.items():
        d = dim.select(F.col("city").alias(f"_{end}_city"),
                       F.col("longitude").alias(f"{end}_longitude"),
                       F.col("latitude").alias(f"{end}_latitude"))
        out = (dimension_join(out, d, column, f"_{end}_city", rows=n)
               .withColumn(f"{end}_location_address", F.col(f"`{column}`")))
    return out


def outside_box(cache: DataFrame, box: dict[str, float] = CITY_BOX) -> DataFrame:
    """Cached points with both coordinates present that lie outside the box."""
    lon, lat = F.col("longitude"), F.col("latitude")
    inside = (lon.between(box["min_longitude"], box["max_longitude"])
              & lat.between(box["min_latitude"], box["max_latitude"]))
    return cache.where(lon.isNotNull() & lat.isNotNull() & ~inside).select(
        "city", "longitude", "latitude")


def repair_cache(cache: DataFrame, replies: DataFrame, box: dict[str, float] = CITY_BOX) -> DataFrame:
    """The cache without points outside the box: ``city, longitude, latitude, outcome``.

    A city with a point in the box keeps it (``kept``).  Any other takes the first logged hit in the box,
    by attempt and then by place in the reply (``repaired``), or else loses its point (``cleared``).
    Repairing the result again changes nothing.
    """
    def inside(lon: Column, lat: Column) -> Column:
        return F.coalesce(lon.between(box["min_longitude"], box["max_longitude"])
                          & lat.between(box["min_latitude"], box["max_latitude"]), F.lit(False))

    hits = replies.select("query", "attempt", F.posexplode(reply_points("reply")).alias("place", "point"))
    best = hits.where(inside(F.col("point.longitude"), F.col("point.latitude"))).groupBy("query").agg(
        F.min_by("point", F.struct("attempt", "place")).alias("point"))
    kept = inside(F.col("longitude"), F.col("latitude"))
    joined = cache.withColumn("query", geocode_query("city")).join(best, "query", "left")
    return joined.select(
        "city", F.when(kept, F.col("longitude")).otherwise(F.col("point.longitude")).alias("longitude"),
        F.when(kept, F.col("latitude")).otherwise(F.col("point.latitude")).alias("latitude"),
        F.when(kept, "kept").when(F.col("point").isNotNull(), "repaired").otherwise("cleared").alias("outcome"))


def shared_points(cache: DataFrame) -> DataFrame:
    """Points given to two or more cities, with the number of cities."""
    return (cache.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
            .groupBy("longitude", "latitude").agg(F.count(F.lit(1)).alias("cities"))
            .where(F.col("cities") >= 2))


def stale_entries(cache: DataFrame, trips: DataFrame) -> DataFrame:
    """Cache rows whose city no trip uses (exact text, any borough)."""
    return cache.join(trip_addresses(trips), "city", "left_anti").select(
        "city", "longitude", "latitude")


def _strict(pairs: list[tuple[str, object]]) -> dict[str, object]:
    if len({name for name, _ in pairs}) < len(pairs):
        raise ValueError("a name is repeated")
    return dict(pairs)


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is no JSON number")


def is_hit(reply: str | None) -> bool:
    """Python twin of :func:`fareline.functions.columns.reply_hit`, used to stop retrying.

    Like it, this takes no reply with a repeated name, NaN or Infinity, so an address is asked for
    again until its reply can be used."""
    if reply is None:
        return False
    try:
        doc = json.loads(reply, object_pairs_hook=_strict, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return False
    data = doc.get("data") if isinstance(doc, dict) else None
    if not isinstance(data, list) or not data or not isinstance(data[0], dict):
        return False

    def number(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    return number(data[0].get("longitude")) and number(data[0].get("latitude"))


def fetch_replies(misses: DataFrame, provider: Callable[[str], str | None],
                  max_attempts: int = MAX_ATTEMPTS, partitions: int | None = None,
                  backoff_seconds: float = 0.0) -> DataFrame:
    """Ask ``provider`` for each distinct query of ``misses``, retrying up to ``max_attempts``.

    Returns one log row per request.  A provider error is logged as a missing reply and never
    fails the job; a provider that raises ``StopIteration`` has no more replies for the query.  ``partitions`` bounds the number of concurrent callers; after a reply without
    a hit a task waits ``backoff_seconds`` times 1, 2, 4, ... before the next attempt, so a
    rate-limited geocoder is not hammered.  The result should be written once and read back
    before use, since Spark may re-run tasks.
    """
    queries = misses.select("query").distinct()
    if partitions:
        queries = queries.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for query in batch["query"]:
                for attempt in range(1, max_attempts + 1):
                    try:
                        reply = provider(query)
                    except StopIteration:
                        break
                    except Exception:
                        reply = None
                    rows.append((query, attempt, datetime.now(timezone.utc), reply))
                    if is_hit(reply):
                        break
                    if backoff_seconds and attempt < max_attempts:
                        time.sleep(backoff_seconds * 2 ** (attempt - 1))
            yield pd.DataFrame(rows, columns=["query", "attempt", "requested_at", "reply"])

    return queries.mapInPandas(run, GEOCODER_REPLIES_SCHEMA).withColumn(
        "attempt", F.col("attempt").cast(T.IntegerType()))
