"""Geocoding and coordinate-cache queries over the trips, the cache and the reply log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.columns import address_borough
from fareline.operators import geocoding as G
from fareline.operators.trips import with_times
from fareline.plans.common import DISTINCT_TRIPS_SQL, distinct_trips, table
from fareline.sources.trips import read_raw_trips
from fareline.session import storage_dir
from fareline.sources.files import materialize_once, source_key


def trip_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct addresses of the trips, under the names of both address columns.

    They are stored once per input, so that one geocoding query scans the trips and the others do not."""
    key = source_key(spark, f"{data_dir.rstrip('/')}/green_trips.parquet")
    places = materialize_once(spark, f"{storage_dir(spark)}/trip-places-{key}", ["places"],
                              lambda: {"places": G.trip_addresses(read_raw_trips(spark, data_dir))})["places"]
    return places.select(*[F.col("city").alias(c) for c in G.TRIP_ADDRESS_COLUMNS])


def _inputs(spark: SparkSession, data_dir: str):
    """The addresses of the trips, the cache and the reply log."""
    return (trip_places(spark, data_dir), table(spark, data_dir, "geo_cache"),
            table(spark, data_dir, "geocoder_replies"))


# DuckDB reference SQL shared by the geocoding queries: known addresses with their query text,
# and the first hit of each query in attempt order.
GEOCODING_SQL = f"""
WITH addr AS (
  SELECT DISTINCT city FROM (SELECT pu_location AS city FROM green_trips
                             UNION ALL SELECT do_location FROM green_trips)
  WHERE city IS NOT NULL),
known AS (
  SELECT city, replace(replace(city, ' ', '%20'), '/', ',') AS query FROM addr
  WHERE split_part(city, ',', 1) <> 'Unknown'),
valid AS (
  SELECT query, attempt, CASE WHEN json_valid(reply) THEN reply END AS reply
  FROM geocoder_replies),
parsed AS (
  SELECT query, attempt,
    coalesce(json_type(reply) = 'OBJECT'
      AND json_type(reply, '$.data') = 'ARRAY' AND json_type(reply, '$.data[0]') = 'OBJECT'
      AND json_type(reply, '$.data[0].longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND json_type(reply, '$.data[0].latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false) AS hit,
    reply
  FROM valid),
coords AS (
  SELECT query, attempt, hit,
    CASE WHEN hit THEN json_extract(reply, '$.data[0].longitude')::DOUBLE END AS longitude,
    CASE WHEN hit THEN json_extract(reply, '$.data[0].latitude')::DOUBLE END AS latitude
  FROM parsed),
hits AS (
  SELECT query, arg_min(longitude, attempt) AS longitude, arg_min(latitude, attempt) AS latitude,
         min(attempt) AS attempt
  FROM coords WHERE hit GROUP BY query)
"""


def geocode_query_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known trip addresses (borough not ``Unknown``) with the geocoder query text."""
    return G.known_addresses(trip_places(spark, data_dir)).select("city", "query")


GEOCODE_QUERY_TEXT_SQL = GEOCODING_SQL + "SELECT city, query FROM known"


def parse_geocode_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged reply with ``hit`` and its first hit's coordinates."""
    parsed = G.parse_replies(table(spark, data_dir, "geocoder_replies"))
    return parsed.select("query", "attempt", "hit", "longitude", "latitude")


PARSE_GEOCODE_REPLIES_SQL = GEOCODING_SQL + """
SELECT query, attempt, hit, longitude, latitude FROM coords"""


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known address geocoded from the reply log alone (cache ignored)."""
    trips, _, replies = _inputs(spark, data_dir)
    return G.geocode_from_log(G.known_addresses(trips), replies)


GEOCODE_ADDRESSES_SQL = GEOCODING_SQL + """
SELECT k.city, h.longitude, h.latitude, h.attempt::INTEGER AS attempt
FROM known k LEFT JOIN hits h USING (query)"""


def geocode_cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known addresses the saved cache lacks: the only ones sent to the geocoder."""
    trips, cache, _ = _inputs(spark, data_dir)
    return G.cache_misses(G.known_addresses(trips), cache).select("city", "query")


GEOCODE_CACHE_MISSES_SQL = GEOCODING_SQL + """
SELECT city, query FROM known WHERE city NOT IN (SELECT city FROM geo_cache)"""


def saved_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered cache plus the missing known addresses that have a logged hit, stored under
    the shared folder once for each state of the trips, the cache and the reply log."""
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in ("green_trips", "geo_cache", "geocoder_replies")]
    folder = f"{storage_dir(spark)}/geo-cache-{'-'.join(source_key(spark, p) for p in paths)}"

    def build():
        trips, cache, replies = _inputs(spark, data_dir)
        return {"cache": G.merge_cache(cache, G.known_addresses(trips), replies)}
    return materialize_once(spark, folder, ["cache"], build)["cache"]


def build_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every known address: cached, else first logged hit, else missing.

    New hits are added to the saved cache, which a later call over the same tables reads.
    """
    known = G.known_addresses(trip_places(spark, data_dir)).select("city")
    return known.join(saved_cache(spark, data_dir), "city", "left").select(
        "city", "longitude", "latitude")


BUILD_COORDINATES_SQL = GEOCODING_SQL + """
SELECT k.city, c.longitude, c.latitude FROM known k JOIN geo_cache c USING (city)
UNION ALL
SELECT k.city, h.longitude, h.latitude FROM known k LEFT JOIN hits h USING (query)
WHERE k.city NOT IN (SELECT city FROM geo_cache)"""


def merge_geo_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cache plus the missing known addresses that have a hit, written back as the new
    saved cache and read from there."""
    return saved_cache(spark, data_dir)


MERGE_GEO_CACHE_SQL = GEOCODING_SQL + """
SELECT city, longitude, latitude FROM geo_cache
UNION ALL
SELECT k.city, h.longitude, h.latitude FROM known k JOIN hits h USING (query)
WHERE k.city NOT IN (SELECT city FROM geo_cache)"""


def flag_suspect_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached points outside the box around the city."""
    return G.outside_box(table(spark, data_dir, "geo_cache"))


FLAG_SUSPECT_COORDINATES_SQL = """
SELECT city, longitude, latitude FROM geo_cache
WHERE longitude IS NOT NULL AND latitude IS NOT NULL
  AND NOT (longitude BETWEEN -74.30 AND -73.65 AND latitude BETWEEN 40.45 AND 40.95)"""


def shared_coordinate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points that the cache gives to more than one place."""
    return G.shared_points(table(spark, data_dir, "geo_cache"))


SHARED_COORDINATE_POINTS_SQL = """
SELECT longitude, latitude, count(*)::BIGINT AS cities FROM geo_cache
WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""


def stale_cache_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached places that no trip uses."""
    trips, cache, _ = _inputs(spark, data_dir)
    return G.stale_entries(cache, trips)


STALE_CACHE_ENTRIES_SQL = GEOCODING_SQL + """
SELECT city, longitude, latitude FROM geo_cache WHERE city NOT IN (SELECT city FROM addr)"""


def attach_trip_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trip's typed times, both addresses and their coordinates."""
    trips, cache, replies = _inputs(spark, data_dir)
    coords = G.address_coordinates(trips, cache, replies)
    distinct = distinct_trips(spark, data_dir)
    out = G.attach_coordinates(with_times(distinct), coords)
    return out.select("lpep_pickup_datetime", "lpep_dropoff_datetime", "pu_location_address",
                      "do_location_address", "pu_longitude", "pu_latitude", "do_longitude",
                      "do_latitude")


# Coordinates for any address: the whole cache, then known addresses it lacks, from the log.
_ADDRESS_COORDS_SQL = """,
dim AS (
  SELECT city, longitude, latitude FROM geo_cache
  UNION ALL
  SELECT k.city, h.longitude, h.latitude FROM known k LEFT JOIN hits h USING (query)
  WHERE k.city NOT IN (SELECT city FROM geo_cache))
"""

ATTACH_TRIP_COORDINATES_SQL = (
    GEOCODING_SQL + DISTINCT_TRIPS_SQL.replace("WITH trips AS", ", trips AS")
    + _ADDRESS_COORDS_SQL + """
SELECT t.pickup_ts AS lpep_pickup_datetime, t.dropoff_ts AS lpep_dropoff_datetime,
       t.pu_location AS pu_location_address, t.do_location AS do_location_address,
       p.longitude AS pu_longitude, p.latitude AS pu_latitude,
       d.longitude AS do_longitude, d.latitude AS do_latitude
FROM timed t LEFT JOIN dim p ON p.city = t.pu_location LEFT JOIN dim d ON d.city = t.do_location""")


def geocode_coverage_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips per drop-off borough and how many end at a place with coordinates."""
    trips, cache, replies = _inputs(spark, data_dir)
    coords = G.address_coordinates(trips, cache, replies)
    attached = G.attach_coordinates(distinct_trips(spark, data_dir), coords,
                                    ends={"do": "do_location"})
    located = F.col("do_longitude").isNotNull() & F.col("do_latitude").isNotNull()
    return attached.groupBy(address_borough("do_location").alias("drop_off_borough")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(located).alias("located_trips"))


GEOCODE_COVERAGE_BY_BOROUGH_SQL = (
    GEOCODING_SQL + DISTINCT_TRIPS_SQL.replace("WITH trips AS", ", trips AS")
    + _ADDRESS_COORDS_SQL + """
SELECT split_part(t.do_location, ',', 1) AS drop_off_borough, count(*)::BIGINT AS trips,
       (count(*) FILTER (WHERE d.longitude IS NOT NULL AND d.latitude IS NOT NULL))::BIGINT
         AS located_trips
FROM trips t LEFT JOIN dim d ON d.city = t.do_location GROUP BY 1""")


def repair_geo_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cache with points outside the city replaced from the reply log, stored where later runs
    read it."""
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in ("geo_cache", "geocoder_replies")]
    folder = f"{storage_dir(spark)}/repaired-cache-{'-'.join(source_key(spark, p) for p in paths)}"
    return materialize_once(spark, folder, ["cache"], lambda: {"cache": G.repair_cache(
        table(spark, data_dir, "geo_cache"), table(spark, data_dir, "geocoder_replies"))})["cache"]


REPAIR_GEO_CACHE_SQL = """
WITH hits AS (
  SELECT query, attempt, i, json_extract(reply, '$.data[' || i || ']') AS hit
  FROM (SELECT query, attempt, CASE WHEN json_valid(reply) THEN reply END AS reply FROM geocoder_replies), range(0, 50) t(i)
  WHERE json_type(reply) = 'OBJECT' AND json_type(reply, '$.data') = 'ARRAY' AND i < json_array_length(reply, '$.data')),
points AS (
  SELECT query, attempt, i, (hit->'$.longitude')::DOUBLE AS longitude, (hit->'$.latitude')::DOUBLE AS latitude FROM hits
  WHERE json_type(hit, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(hit, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')),
best AS (
  SELECT query, first(longitude ORDER BY attempt, i) AS longitude, first(latitude ORDER BY attempt, i) AS latitude FROM points
  WHERE longitude BETWEEN -74.30 AND -73.65 AND latitude BETWEEN 40.45 AND 40.95 GROUP BY query),
judged AS (SELECT *, coalesce(longitude BETWEEN -74.30 AND -73.65 AND latitude BETWEEN 40.45 AND 40.95, false) AS kept FROM geo_cache)
SELECT city, CASE WHEN kept THEN j.longitude ELSE b.longitude END AS longitude,
  CASE WHEN kept THEN j.latitude ELSE b.latitude END AS latitude,
  CASE WHEN kept THEN 'kept' WHEN b.query IS NOT NULL THEN 'repaired' ELSE 'cleared' END AS outcome
FROM judged j LEFT JOIN best b ON b.query = replace(replace(j.city, ' ', '%20'), '/', ',')"""
