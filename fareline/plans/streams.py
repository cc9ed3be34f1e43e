"""Streaming queries over the trip table replayed as a feed.

Each query streams ``green_trips`` with an available-now trigger through a fresh checkpoint in
the shared folder and returns the table it keeps.  The final result equals the batch query of
the same name, since deduplication state spans all micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import encoding as E
from fareline.session import scratch_path
from fareline.sources.trips import read_raw_trips
from fareline.streaming import trips as S


def _source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/green_trips.parquet"


def _keep(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    folder = scratch_path(spark, name)
    result = build(S.read_trip_stream(spark, _source(data_dir)))
    S.run_until_caught_up(lambda: S.keep_current(result, f"{folder}/result",
                                                 f"{folder}/checkpoint"))
    return S.read_current(spark, f"{folder}/result")


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trip records emitted once each, appended to a file table."""
    folder = scratch_path(spark, "stream-dedup")
    stream = S.distinct_stream(S.read_trip_stream(spark, _source(data_dir)))
    S.run_until_caught_up(lambda: S.append_to_files(stream, f"{folder}/trips",
                                                    f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/trips")


def stream_avg_tip_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keep(spark, data_dir, "stream-avg-tip-by-day", S.avg_tip_by_day)


def stream_tip_rate_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keep(spark, data_dir, "stream-tip-rate", S.tip_rate_by_passengers)


def stream_trip_count_by_dropoff_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keep(spark, data_dir, "stream-borough-count", S.trip_count_by_dropoff_borough)


def stream_clean_trips_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed as it arrives and append to the cleaned trips table.

    The dictionary and the vendor columns are fixed before the stream starts (fitted on the
    table as it stands), so the table's schema and codes never shift mid-stream.
    """
    raw = read_raw_trips(spark, data_dir)
    dictionary, sizes = E.fit_dictionary(raw, {**E.TRIP_DICTIONARY_SOURCES, "vendor": ("vendor",)})
    vendors = E.dictionary_values(dictionary, sizes, "vendor")
    dictionary = dictionary.where(F.col(E.ATTRIBUTE) != "vendor")
    folder = scratch_path(spark, "stream-clean")
    cleaned = S.clean_stream(S.read_trip_stream(spark, _source(data_dir)), dictionary, sizes,
                             vendors)
    S.run_until_caught_up(lambda: S.append_to_files(cleaned, f"{folder}/trips",
                                                    f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/trips")
