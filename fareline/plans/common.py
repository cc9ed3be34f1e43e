"""Shared inputs of the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.cleaning import distinct_rows, drop_duplicate_rows
from fareline.session import storage_dir
from fareline.sources.files import materialize_once, source_key
from fareline.sources.trips import read_table, read_trips


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct raw trip records of ``green_trips`` (NaN read as NULL).

    Deduplication compares whole trip rows, so it runs once per input: the result
    is stored under the shared folder, keyed by the input's path, size and modification time,
    and every later query reads just the columns it needs from there.  Set
    ``spark.fareline.reuseDistinctTrips`` to ``false`` to deduplicate on every call instead.
    """
    path = f"{data_dir.rstrip('/')}/green_trips.parquet"
    if spark.conf.get("spark.fareline.reuseDistinctTrips", "true").lower() != "true":
        return drop_duplicate_rows(read_trips(spark, path))
    folder = f"{storage_dir(spark)}/distinct-trips-{source_key(spark, path)}"
    stored = materialize_once(
        spark, folder, ["trips"],
        lambda: {"trips": distinct_rows(read_trips(spark, path))})
    return stored["trips"]


def table_name(spark: SparkSession, data_dir: str, name: str) -> str:
    """``name`` with a key of the delivery that fills the table: tables are created once, so another
    month's trips need a table of their own."""
    return f"{name}_{source_key(spark, f'{data_dir.rstrip("/")}/green_trips.parquet')}"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# DuckDB reference SQL: the distinct trips of green_trips with NaN read as NULL.  The report
# references below are written against this common table expression.
DISTINCT_TRIPS_SQL = """
WITH trips AS (
  SELECT DISTINCT vendor, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
    rate_type, pu_location, do_location,
    CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS passenger_count,
    CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
    CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
    CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra,
    CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax,
    CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
    CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
    CASE WHEN isnan(ehail_fee) THEN NULL ELSE ehail_fee END AS ehail_fee,
    CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END
      AS improvement_surcharge,
    CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
    payment_type, trip_type,
    CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END
      AS congestion_surcharge
  FROM green_trips),
timed AS (
  SELECT *, strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_ts,
    strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_ts
  FROM trips)
"""
