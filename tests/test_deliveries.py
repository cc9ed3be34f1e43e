"""Overlapping deliveries, dictionaries carried forward, and files of different layouts."""

import json
import uuid

import pytest
from pyspark.sql import functions as F

from fareline.functions.columns import reply_hit
from fareline.operators.cleaning import drop_voided
from fareline.operators.geocoding import is_hit
from fareline.operators.reports import under_way
from fareline.plans import models
from fareline.plans.reports import DOLLAR_COLUMNS
from fareline.sources.trips import RAW_TRIP_SCHEMA, read_layouts, read_trips

TEXTS = ["Metro", "METRO", " a, b ", 'say "hi"', "two\nlines", "two\r\nlines", "back\\slash", '\\"', "é", None]


def trips(spark, rows):
    """Raw trips from dictionaries; what a row does not name is missing."""
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_TRIP_SCHEMA.names) for r in rows], RAW_TRIP_SCHEMA)


def trip(day, **values):
    return {"lpep_pickup_datetime": day and f"2017-11-{day:02d} 10:00:00", "fare_amount": 5.0, "tip_amount": 1.0, **values}


@pytest.fixture
def folder(scratch_dir):
    return f"{scratch_dir}/{uuid.uuid4().hex}"


def test_files_of_a_folder_may_differ_in_columns(spark, folder):
    rows = trips(spark, [trip(1, ehail_fee=2.0), trip(2, vendor="V")])
    for order in (("a", "b"), ("b", "a")):
        path = f"{folder}/{order[0]}"
        for name in order:
            (rows if name == "a" else rows.drop("ehail_fee")).coalesce(1).write.mode("append").parquet(path)
        found = read_trips(spark, path)
        assert found.count() == 4 and found.where("ehail_fee = 2").count() == 1


def test_layouts_are_read_into_one_table(spark, folder):
    rows = trips(spark, [trip(1, extra=0.1, vendor=" V ")])
    rows.write.parquet(f"{folder}/1")
    rows.select(*[F.col(c).alias(c.upper().replace("_", " ")) for c in reversed(rows.columns)]).write.parquet(f"{folder}/2")
    texts = rows.drop("ehail_fee").select(*[F.col(c).cast("string") for c in rows.columns if c != "ehail_fee"])
    texts.withColumn("airport_fee", F.lit(1.25)).write.parquet(f"{folder}/3")
    paths = [f"{folder}/{n}" for n in (1, 2, 3)]
    for order in (paths, paths[::-1]):
        found = read_layouts(spark, order)
        assert found.columns == [*RAW_TRIP_SCHEMA.names, "airport_fee"]
        assert found.drop("airport_fee").distinct().collect() == rows.collect()
        assert sorted(r[0] or 0 for r in found.select("airport_fee").collect()) == [0, 0, 1.25]
    texts.withColumn("extra", F.lit("much")).write.parquet(f"{folder}/4")
    with pytest.raises(Exception, match="much"):
        read_layouts(spark, [f"{folder}/4"]).collect()
    rows.withColumn("PU Location", F.lit("x")).write.parquet(f"{folder}/5")
    with pytest.raises(ValueError, match="normalise"):
        read_layouts(spark, [f"{folder}/5"])


def test_voided_pairs_go_and_all_else_stays(spark):
    rows = [trip(1), trip(1, fare_amount=-5.0, tip_amount=-1.0),  # a pair
            trip(2), trip(2, fare_amount=-5.0),  # the tip is not negated
            trip(3, fare_amount=-5.0, tip_amount=-1.0),  # no counterpart
            trip(4, fare_amount=0.0, tip_amount=None), trip(5, fare_amount=0.0, tip_amount=-2.0), trip(5, fare_amount=0.0, tip_amount=2.0)]
    left = drop_voided(trips(spark, rows), DOLLAR_COLUMNS)
    assert left.columns == RAW_TRIP_SCHEMA.names
    assert sorted((r.lpep_pickup_datetime[8:10], r.fare_amount, r.tip_amount) for r in left.where("tip_amount is not null").collect()) == [
        ("02", -5.0, 1.0), ("02", 5.0, 1.0), ("03", -5.0, -1.0)]
    assert left.where("tip_amount is null").count() == 1


def test_retries_stop_at_the_replies_that_are_used(spark):
    # Made-up reply bodies.
    point = '{"longitude":-73.9,"latitude":40.7}'
    replies = [f'{{"data":[{point}]}}', '{"data":[{"longitude":NaN,"latitude":1}]}', '{"data":[{"longitude":Infinity,"latitude":1}]}',
               '{"data":[{"longitude":1,"longitude":2,"latitude":1}]}', f'{{"data":[],"data":[{point}]}}', f'{{"data":[{point}],"x":{{"a":1,"a":2}}}}',
               f'{{"data":[{point},NaN]}}', '{"data":[{"longitude":true,"latitude":1}]}', '{"data":[{"longitude":1e2,"latitude":-0}]}', "[]", "1", None]
    found = spark.createDataFrame([(json.dumps(i), r) for i, r in enumerate(replies)], "i string, reply string").select(
        "i", reply_hit("reply").isNotNull().alias("hit")).collect()
    assert {int(r.i): r.hit for r in found} == {i: is_hit(r) for i, r in enumerate(replies)}


def test_tip_chances_of_later_trips(spark, data_root):
    scored = models.predict_tipped_trips(spark, f"{data_root}/sf0.01").withColumn("right", (F.col("probability") >= 0.5) == F.col("tipped"))
    assert scored.where("probability is null or probability < 0 or probability > 1").isEmpty()
    by_type = scored.groupBy("payment_type").agg(F.count("*").alias("n"), F.avg("probability").alias("p"),
                                                 F.avg(F.col("tipped").cast("int")).alias("tipped"), F.avg(F.col("right").cast("int")).alias("right"))
    for row in by_type.where("n >= 1000").collect():
        assert abs(row.p - row.tipped) < 0.05 and row.right > max(row.tipped, 1 - row.tipped) - 0.02


def test_expected_durations_of_later_trips(spark, data_root):
    scored = models.predict_trip_duration(spark, f"{data_root}/sf0.1")
    assert scored.where("not coalesce(0 <= low and low <= expected and expected <= high, false)").isEmpty()
    held = F.avg(F.col("duration").between(F.col("low"), F.col("high")).cast("int"))
    assert 0.75 <= scored.agg(held).first()[0] <= 0.85
    places = scored.groupBy("pu_location").agg(F.count("*").alias("n"), held.alias("held")).where("n >= 1000").collect()
    assert places and all(0.75 <= r.held <= 0.85 for r in places)


def test_a_trip_over_midnight_is_under_way_in_each_hour(spark):
    times = [("2017-11-01 22:30:00", "2017-11-02 01:00:00"), ("2017-11-01 22:45:00", "2017-11-01 23:00:00"),
             ("2017-11-01 23:00:00", "2017-11-01 23:15:00"), ("2017-11-01 23:15:00", "2017-11-01 23:15:00"), (None, "2017-11-01 23:00:00"),
             ("2017-11-02 05:00:00", "2017-11-02 05:00:30")]
    rides = spark.createDataFrame(times, "a string, b string").selectExpr(
        "cast(a as timestamp_ntz) lpep_pickup_datetime", "cast(b as timestamp_ntz) lpep_dropoff_datetime")
    found = [(str(r.hour_start)[8:13], r.peak_trips, str(r.peak_at)[11:16], round(r.busy_hours * 3600)) for r in under_way(rides).collect()]
    assert sorted(found) == [("01 22", 2, "22:45", 2700), ("01 23", 2, "23:00", 4500), ("02 00", 1, "00:00", 3600), ("02 05", 1, "05:00", 30)]
