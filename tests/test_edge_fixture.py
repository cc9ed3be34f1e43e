"""The cleaning job and the report on a seven-row edge case table, in two session time zones."""

import os

import pytest
from pyspark.sql import types as T

from fareline.plans.jobs import clean_once, clean_trips, trip_report
from fareline.sources.trips import read_trips

# Made-up trips for the test: exact repeats, a sign-flipped twin, missing values, a repeated
# daylight-saving hour, a month rollover and a case-sensitive sort order.
EDGE_CSV = '''Vendor,lpep pickup datetime,lpep dropoff datetime,Store And Fwd Flag,Rate Type,PU Location,DO Location,Passenger Count,Extra,Tip Amount,Payment Type,Trip Type,Congestion Surcharge
Metro Inc.,2017-11-01 08:00:00,2017-11-01 08:10:00,N,Standard rate,"Bronx,Belmont","Queens,Astoria",1,0.5,2.0,Credit card,Street-hail,
Metro Inc.,2017-11-01 08:00:00,2017-11-01 08:10:00,N,Standard rate,"Bronx,Belmont","Queens,Astoria",1,0.5,2.0,Credit card,Street-hail,
Metro Inc.,2017-11-01 08:00:00,2017-11-01 08:10:00,N,Standard rate,"Bronx,Belmont","Queens,Astoria",1,-0.5,-2.0,Credit card,Street-hail,
"Acme Cabs, LLC",2017-11-05 01:50:00,2017-11-05 01:10:00,Y,JFK,"Queens,Astoria","EWR,Newark Airport",,,10.0,Cash,Dispatch,
,2017-11-07 23:55:00,2017-11-08 00:05:00,N,Standard rate,"Unknown,Unknown","Brooklyn,Downtown Brooklyn/MetroTech",2,0.0,0.0,,Street-hail,
Metro Inc.,2017-11-11 12:00:00,2017-11-11 12:30:00,N,Newark,"Bronx,Belmont","Brooklyn,DUMBO/Vinegar Hill",7,1.0,3.0,Uknown,Street-hail,
Metro Inc.,2017-11-30 23:50:00,2017-12-01 00:20:00,N,Standard rate,"Queens,Astoria","Unknown,NV",1,0.5,0.0,Cash,,
'''

EDGE_SCHEMA = T.StructType([
    T.StructField(n, T.DoubleType() if n in ("passenger_count", "extra", "tip_amount",
                                              "congestion_surcharge") else T.StringType())
    for n in ["vendor", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
              "rate_type", "pu_location", "do_location", "passenger_count", "extra",
              "tip_amount", "payment_type", "trip_type", "congestion_surcharge"]])


@pytest.fixture(params=["UTC", "America/New_York"])
def edge(spark, scratch_dir, request):
    path = os.path.join(scratch_dir, "edge.csv")
    with open(path, "w") as f:
        f.write(EDGE_CSV)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    raw = read_trips(spark, path, fmt="csv", schema=EDGE_SCHEMA)
    cleaned, lookup = clean_trips(raw)
    yield cleaned, lookup
    spark.conf.set("spark.sql.session.timeZone", before)


def test_rows_and_features(edge):
    cleaned, _ = edge
    rows = sorted((r.lpep_pickup_datetime.isoformat(), r.passenger_count, r.tip_amount, r.weekend,
                   r.week_number, r.date_range, r.store_and_fwd_flag,
                   r.ordered_through_phone_or_app) for r in cleaned.collect())
    assert rows == [
        ("2017-11-01T08:00:00", 1.0, 2.0, False, 1, 600.0, 0, 0),
        ("2017-11-01T08:00:00", 1.0, 2.0, False, 1, 600.0, 0, 0),
        ("2017-11-05T01:50:00", 1.0, 10.0, True, 1, -2400.0, 1, 1),
        ("2017-11-07T23:55:00", 2.0, 0.0, False, 1, 600.0, 0, 0),
        ("2017-11-11T12:00:00", 7.0, 3.0, True, 2, 1800.0, 0, 0),
        ("2017-11-30T23:50:00", 1.0, 0.0, False, 5, 1800.0, 0, None),
    ]


def test_schema_and_one_hot(edge):
    cleaned, _ = edge
    types = dict(cleaned.dtypes)
    assert types["lpep_pickup_datetime"] == "timestamp_ntz"
    assert types["store_and_fwd_flag"] == "int"
    for c in ("rate_type", "pu_location", "do_location", "payment_type"):
        assert types[c] == "bigint"
    assert "vendor" not in types and "trip_type" not in types
    assert "congestion_surcharge" not in types
    assert cleaned.columns[-3:] == ["Acme Cabs, LLC", "Metro Inc.", "ordered_through_phone_or_app"]
    sums = sorted(int(r[0]) + int(r[1]) for r in
                  cleaned.select("`Acme Cabs, LLC`", "`Metro Inc.`").collect())
    assert sums == [0, 1, 1, 1, 1, 1]


def test_lookup_codes(edge):
    _, lookup = edge
    rows = {(r[0], r[1]): r[2] for r in lookup.collect()}
    assert lookup.count() == 18
    assert rows[("location", "Bronx,Belmont")] == 0
    assert rows[("location", "Brooklyn,DUMBO/Vinegar Hill")] == 1
    assert rows[("location", "Brooklyn,Downtown Brooklyn/MetroTech")] == 2
    assert rows[("location", "EWR,Newark Airport")] == 3
    assert rows[("location", "Queens,Astoria")] == 4
    assert rows[("location", "Unknown,NV")] == 5
    assert rows[("location", "Unknown,Unknown")] == 6
    assert [rows[("payment_type", v)] for v in ("Cash", "Credit card", "Uknown", None)] == [0, 1, 2, 3]
    assert [rows[("rate_type", v)] for v in ("JFK", "Newark", "Standard rate")] == [0, 1, 2]


def test_report(edge):
    cleaned, _ = edge
    rep = trip_report(cleaned)
    assert rep["trip_count"].first()[0] == 6
    means = rep["global_means"].first()
    assert means.mean_passengers == pytest.approx(13 / 6)
    assert means.mean_tip == pytest.approx(17 / 6)
    assert [r[0] for r in rep["top_dropoff_borough"].collect()] == ["Brooklyn", "Queens"]
    assert [r[0] for r in rep["avg_tip_by_day"].collect()] == [1, 5, 8, 11]
    assert [tuple(r) for r in rep["tip_rate_by_passengers"].collect()] == [(1.0, 75.0)]
    assert {r[0]: r[1] for r in rep["avg_tip_by_borough"].collect()} == pytest.approx(
        {"Brooklyn": 1.5, "EWR": 10.0, "Queens": 2.0, "Unknown": 0.0})
    assert {r[0]: r[1] for r in rep["avg_tip_by_day"].collect()} == pytest.approx(
        {1: 4 / 3, 5: 10.0, 8: 0.0, 11: 3.0})
    no_ewr = trip_report(cleaned, exclude_boroughs=["EWR"])["avg_tip_by_borough"]
    assert sorted(r[0] for r in no_ewr.collect()) == ["Brooklyn", "Queens", "Unknown"]


def test_clean_a_csv_file_into_csv_outputs_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "edge-once.csv")
    with open(src, "w") as f:
        f.write(EDGE_CSV)
    out = os.path.join(scratch_dir, "edge-once-out")
    first = clean_once(spark, src, out, fmt="csv", input_format="csv", schema=EDGE_SCHEMA)
    assert first["trips"].count() == 6 and first["lookup"].count() == 18
    trips_dir = os.path.join(out, "trips")
    part = next(n for n in sorted(os.listdir(trips_dir)) if n.endswith(".csv"))
    with open(os.path.join(trips_dir, part)) as f:
        assert f.readline().startswith("lpep_pickup_datetime,lpep_dropoff_datetime,")
    before = sorted(os.listdir(trips_dir))
    again = clean_once(spark, src, out, fmt="csv", input_format="csv", schema=EDGE_SCHEMA)
    assert sorted(os.listdir(trips_dir)) == before and again["trips"].count() == 6
