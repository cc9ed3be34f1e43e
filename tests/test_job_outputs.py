"""Queries without reference SQL, checked by round trips and by equivalent queries that have it."""

import os

import pytest
from pyspark.sql import functions as F

from fareline.plans import geocoding, jobs, reports, streams
from fareline.plans.common import distinct_trips, table_name
from fareline.sources.database import load_table, session_sink


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_csv_round_trips_the_cleaned_trips(spark, data_root):
    d = os.path.join(data_root, "odd")
    _same(jobs.export_cleaned_csv(spark, d), jobs.cleaned_outputs(spark, d)["trips"])


def test_cleaning_is_built_once_per_input(spark, data_root):
    d = os.path.join(data_root, "odd")
    first = set(jobs.materialize_cleaned_once(spark, d).inputFiles())
    again = set(jobs.clean_trips_query(spark, d).inputFiles())
    assert first == again


def test_integrated_trips_decode_and_locate_every_trip(spark, data_root):
    d = os.path.join(data_root, "odd")
    integrated = jobs.integrate_trips(spark, d)
    distinct = distinct_trips(spark, d)
    assert integrated.count() == distinct.count()
    # Decoding the location codes gives back the raw addresses of the distinct trips.
    _same(integrated.select("pu_location_address", "do_location_address"),
          distinct.select(F.col("pu_location").alias("pu_location_address"),
                          F.col("do_location").alias("do_location_address")))
    # Coordinates agree with the enrichment query that is checked against reference SQL.
    cols = ["pu_location_address", "do_location_address", "pu_longitude", "pu_latitude",
            "do_longitude", "do_latitude"]
    _same(integrated.select(*cols), geocoding.attach_trip_coordinates(spark, d).select(*cols))
    lookup = session_sink(spark).read(spark, table_name(spark, d, jobs.LOOKUP_TABLE))
    assert {r[0] for r in lookup.select("column_name").distinct().collect()} == {"location"}


def test_loads_create_a_table_once(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    first = jobs.load_parquet_table(spark, d).count()
    raw = spark.read.parquet(os.path.join(d, "green_trips.parquet"))
    assert first == raw.count()
    # A second load leaves the existing table as it was, whatever data it brings.
    name = table_name(spark, d, "green_trips")
    load_table(spark.read.parquet(os.path.join(data_root, "odd", "green_trips.parquet")), name)
    again = jobs.load_parquet_table(spark, d)
    assert again.count() == first
    _same(again, raw)
    # Another delivery gets a table of its own.
    other = os.path.join(data_root, "odd")
    _same(jobs.load_parquet_table(spark, other), spark.read.parquet(os.path.join(other, "green_trips.parquet")))


def test_streaming_cleaner_matches_the_batch_cleaner(spark, data_root):
    d = os.path.join(data_root, "odd")
    _same(streams.stream_clean_trips_to_table(spark, d), jobs.cleaned_outputs(spark, d)["trips"])


def test_loaded_trips_are_the_integrated_ones(spark, data_root):
    d = os.path.join(data_root, "odd")
    _same(jobs.load_integrated_trips(spark, d), jobs.integrate_trips(spark, d))


def test_report_table_holds_the_reports(spark, data_root):
    d = os.path.join(data_root, "odd")
    table = {(r.section, r.key): r.value for r in jobs.trip_report_query(spark, d).collect()}
    assert table["trips", None] == distinct_trips(spark, d).count()
    days = {str(r.day): r.avg_tip for r in reports.avg_tip_by_day(spark, d).collect()}
    shown = {key: value for (section, key), value in table.items() if section == "avg_tip_by_day"}
    assert shown == pytest.approx(days)


def test_coordinates_are_saved_once_and_read_again(spark, data_root):
    d = os.path.join(data_root, "odd")
    assert set(geocoding.saved_cache(spark, d).inputFiles()) == set(geocoding.merge_geo_cache(spark, d).inputFiles())
