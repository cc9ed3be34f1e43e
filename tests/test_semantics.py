"""Behaviour chosen where the original pipeline was ambiguous or fragile."""

import os

from pyspark.sql import functions as F

from fareline.functions.columns import address_borough
from fareline.operators import geocoding as G
from fareline.operators import reports as R
from fareline.operators.cleaning import abs_columns
from fareline.sources.trips import read_trips
from tests.test_edge_fixture import EDGE_SCHEMA


def test_absolute_values_touch_only_double_columns(spark):
    df = spark.createDataFrame([(-1, -2.5, "-3")], "i int, d double, s string")
    assert tuple(abs_columns(df).first()) == (-1, 2.5, "-3")


def test_csv_missing_tokens_and_nan_become_null(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tokens.csv")
    with open(path, "w") as f:
        # Made-up rows for the test: missing values spelled in several ways.
        f.write("Vendor,lpep pickup datetime,lpep dropoff datetime,Store And Fwd Flag,Rate Type,"
                "PU Location,DO Location,Passenger Count,Extra,Tip Amount,Payment Type,"
                "Trip Type,Congestion Surcharge\n")
        f.write('NA,2017-11-01 08:00:00,,N,JFK,"Bronx,A",NA,NaN,N/A,1.5,,Dispatch,\n')
    row = read_trips(spark, path, fmt="csv", schema=EDGE_SCHEMA).first()
    assert row.vendor is None and row.do_location is None and row.lpep_dropoff_datetime is None
    assert row.passenger_count is None and row.extra is None and row.payment_type is None
    assert row.tip_amount == 1.5 and row.pu_location == "Bronx,A"


def test_excluding_an_absent_group_changes_nothing(spark):
    df = spark.createDataFrame([("Bronx", 1.0), (None, 2.0)], "b string, v double")
    assert R.exclude_groups(df, "b", ["EWR"]).count() == 2
    assert R.exclude_groups(df, "b", ["Bronx"]).collect()[0][0] is None


def test_missing_address_is_missing_and_never_geocoded(spark):
    trips = spark.createDataFrame([(None, "Unknown,NV"), ("queens,X ", "Unknown,Unknown")],
                                  "pu_location string, do_location string")
    assert [r[0] for r in trips.select(address_borough("pu_location")).collect()] == [None, "queens"]
    known = sorted(r.city for r in G.known_addresses(trips).collect())
    assert known == ["queens,X "]


def test_tip_rate_counts_zero_passengers_and_skips_missing_tips(spark):
    trips = spark.createDataFrame([(0.0, 1.0), (0.0, None), (None, 2.0), (8.0, 1.0)],
                                  "passenger_count double, tip_amount double")
    got = {r.passenger_count: r.tip_rate for r in R.tip_rate_by_passengers(trips).collect()}
    assert got == {0.0: 50.0, 1.0: 100.0}
    assert R.global_means(trips).first().mean_tip == (1.0 + 2.0 + 1.0) / 3


def test_distance_bands_are_closed_below_and_skip_missing(spark):
    values = [0.0, 0.999, 1.0, -1.5, 2.0, 4.99, 5.0, 10.0, 250.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "trip_distance double")
    got = [r[0] for r in df.select(R.distance_band(F.col("trip_distance"))).collect()]
    assert got == ["0-1", "0-1", "1-2", "1-2", "2-5", "2-5", "5-10", "10+", "10+", None, None]


def test_store_and_forward_counts_only_an_exact_y(spark):
    trips = spark.createDataFrame([("A", "Y"), ("A", "N"), ("A", None), ("A", "y"), (None, "Y")],
                                  "vendor string, store_and_fwd_flag string")
    got = {r.vendor: (r.trips, r.held_trips, r.held_rate)
           for r in R.store_and_forward_by_vendor(trips).collect()}
    assert got == {"A": (4, 1, 25.0), None: (1, 1, 100.0)}
