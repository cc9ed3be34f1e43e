"""Job-level behaviour: cache refresh with a live geocoder, plan shapes, partition independence."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareline.operators import encoding as E
from fareline.plans import jobs, reports
from fareline.plans.common import distinct_trips
from fareline.sources.database import TableSink


def _fake_geocoder(query):
    """A made-up geocoder for the test: one fixed point, nothing for one zone."""
    if query.endswith("Nowhere"):
        return '{"data":[]}'
    return '{"data":[{"longitude":-73.9,"latitude":40.7}]}'


def test_refresh_fetches_only_misses_and_a_warm_cache_fetches_nothing(spark, scratch_dir):
    trips = spark.createDataFrame(
        [("Bronx,A B", "Queens,C/D"), ("Unknown,NV", "Bronx,Nowhere"), (None, "Bronx,A B")],
        "pu_location string, do_location string")
    cache = spark.createDataFrame([("Queens,C/D", 1.0, 2.0)],
                                  "city string, longitude double, latitude double")
    log1 = os.path.join(scratch_dir, "log1")
    first = jobs.refresh_geo_cache(spark, trips, cache, _fake_geocoder, log1,
                                   os.path.join(scratch_dir, "cache1"), max_attempts=3)
    # Each logged row is one request: only the two misses were asked, the empty one 3 times.
    requests = sorted((r.query, r.attempt)
                      for r in spark.read.parquet(os.path.join(log1, "replies")).collect())
    assert requests == [("Bronx,A%20B", 1), ("Bronx,Nowhere", 1), ("Bronx,Nowhere", 2),
                        ("Bronx,Nowhere", 3)]
    assert sorted(map(tuple, first.collect())) == [("Bronx,A B", -73.9, 40.7),
                                                  ("Queens,C/D", 1.0, 2.0)]
    warm = spark.createDataFrame([("Bronx,A B", 0.0, 0.0), ("Queens,C/D", 1.0, 2.0),
                                  ("Bronx,Nowhere", None, None)],
                                 "city string, longitude double, latitude double")
    log2 = os.path.join(scratch_dir, "log2")
    again = jobs.refresh_geo_cache(spark, trips, warm, _fake_geocoder, log2,
                                   os.path.join(scratch_dir, "cache2"))
    assert spark.read.parquet(os.path.join(log2, "replies")).count() == 0
    assert again.count() == 3


def test_failing_geocoder_terminates_with_missing_coordinates(spark, scratch_dir):
    def broken(query):
        raise TimeoutError("geocoder down")

    trips = spark.createDataFrame([("Bronx,A", "Bronx,B")], "pu_location string, do_location string")
    cache = spark.createDataFrame([], "city string, longitude double, latitude double")
    out = jobs.refresh_geo_cache(spark, trips, cache, broken, os.path.join(scratch_dir, "log3"),
                                 os.path.join(scratch_dir, "cache3"), max_attempts=2,
                                 backoff_seconds=0.01)
    assert out.count() == 0
    assert spark.read.parquet(os.path.join(scratch_dir, "log3", "replies")).count() == 4


def test_refresh_restart_reuses_the_stored_log_and_asks_no_one(spark, scratch_dir):
    trips = spark.createDataFrame([("Bronx,A", "Queens,B")], "pu_location string, do_location string")
    cache = spark.createDataFrame([], "city string, longitude double, latitude double")
    log = os.path.join(scratch_dir, "log4")
    first = jobs.refresh_geo_cache(spark, trips, cache, _fake_geocoder, log,
                                   os.path.join(scratch_dir, "cache4"))
    expected = sorted(map(tuple, first.collect()))

    def down(query):
        raise AssertionError("a complete log must not be asked again")

    # A second run into a new cache folder (as after a crash before the cache was committed)
    # takes its replies from the stored log.
    again = jobs.refresh_geo_cache(spark, trips, cache, down, log,
                                   os.path.join(scratch_dir, "cache5"))
    assert sorted(map(tuple, again.collect())) == expected == [("Bronx,A", -73.9, 40.7),
                                                               ("Queens,B", -73.9, 40.7)]
    # A complete cache folder is returned as stored.
    kept = jobs.refresh_geo_cache(spark, trips, cache, down, log,
                                  os.path.join(scratch_dir, "cache5"))
    assert sorted(map(tuple, kept.collect())) == expected


def test_a_later_refresh_asks_only_for_new_places(spark, scratch_dir):
    cache = spark.createDataFrame([], "city string, longitude double, latitude double")
    log, saved = os.path.join(scratch_dir, "log6"), os.path.join(scratch_dir, "cache6")
    places = "pu_location string, do_location string"
    jobs.refresh_geo_cache(spark, spark.createDataFrame([("Bronx,A", "Queens,B")], places), cache,
                           _fake_geocoder, log, saved)
    later = spark.createDataFrame([("Bronx,A", "Bronx,New")], places)
    out = jobs.refresh_geo_cache(spark, later, cache, _fake_geocoder, log, saved)
    assert {r.city for r in out.collect()} == {"Bronx,A", "Queens,B", "Bronx,New"}
    asked = spark.read.parquet(os.path.join(log, "000001", "replies")).collect()
    assert [r["query"] for r in asked] == ["Bronx,New"]
    again = jobs.refresh_geo_cache(spark, later, cache, _fake_geocoder, log, saved)
    assert again.count() == 3 and not os.path.exists(os.path.join(log, "000002"))


def test_more_than_a_thousand_vendors_are_encoded(spark):
    rows = spark.range(1100).select(F.format_string("v%04d", "id").alias("vendor"))
    assert len(E.one_hot(rows, "vendor").columns) == 1100


def test_two_months_load_into_tables_of_their_own(spark, scratch_dir):
    sink = TableSink(folder=os.path.join(scratch_dir, "months"))
    for month in (1, 2):
        trips = spark.createDataFrame([(month,)], "pu_location int")
        lookup = spark.createDataFrame([("location", f"Bronx,{month}", month)],
                                       "column_name string, original_value string, imputed_value int")
        jobs.integrate_and_load(trips, lookup, sink, trips_table=f"trips_{month}", lookup_table=f"lookup_{month}")
    assert sink.read(spark, "trips_2").first()[0] == sink.read(spark, "lookup_2").first().imputed_value == 2


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plan_is_native_and_broadcasts_dimensions(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    trips = distinct_trips(spark, d)
    cleaned, _ = jobs.clean_trips(trips, deduplicated=True)
    plan = _plan(cleaned)
    _, lookup = jobs.clean_trips(trips, deduplicated=True)
    for python_node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                        "ExistingRDD"):
        assert python_node not in plan
        assert python_node not in _plan(lookup)
    assert "SortMergeJoin" not in plan
    trip_side = _outside_broadcasts(plan)
    assert sum("BroadcastHashJoin" in line for line in trip_side) == 4
    assert not any("Exchange" in line for line in trip_side)
    assert "FileScan parquet [vendor" in trip_side[-1]


def _outside_broadcasts(plan):
    """The trip path of a plan: the tree prints the streamed side of every join first, so the
    lines before the first broadcast build run from the root down to the trip scan."""
    lines = plan.splitlines()
    first = next(i for i, line in enumerate(lines) if "BroadcastExchange" in line)
    return lines[:first]


def test_reports_push_down_columns(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = _plan(reports.avg_tip_by_borough(spark, d))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "do_location" in scan and "tip_amount" in scan and "vendor" not in scan


def test_results_do_not_depend_on_partitioning(spark, data_root):
    d = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        spark.conf.set("spark.fareline.reuseDistinctTrips", "false")
        results.append(sorted(map(str, reports.borough_flow_counts(spark, d).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.unset("spark.fareline.reuseDistinctTrips")
    assert results[0] == results[1]


def test_unmapped_fixed_code_can_raise(spark):
    df = spark.createDataFrame([("N",), ("y",)], "f string")
    with pytest.raises(Exception):
        df.select(E.fixed_code("f", E.STORE_AND_FWD_MAPPING, on_unmapped="raise")).collect()


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=6)), min_size=1, max_size=30))
def test_codes_are_dense_and_in_code_point_order(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    numbered, sizes = E.number_values(df.distinct(), group=None, value="v", code="c")
    got = {r.v: r.c for r in numbered.collect()}
    distinct = set(values)
    ordered = sorted(v for v in distinct if v is not None)
    ordered = sorted(ordered, key=lambda s: s.encode("utf-8")) + ([None] if None in distinct else [])
    assert got == {v: i for i, v in enumerate(ordered)}
    assert sizes == {None: len(distinct)}


def test_one_pass_report_equals_the_separate_reports(spark, data_root):
    from tests.helpers import assert_same_rows, rows_of_spark
    d = os.path.join(data_root, "odd")
    report = jobs.trip_report(jobs.cleaned_outputs(spark, d)["trips"])
    pairs = {
        "trip_count": reports.trip_count,
        "global_means": reports.global_trip_means,
        "top_dropoff_borough": reports.top_dropoff_borough,
        "tip_rate_by_passengers": reports.tip_rate_by_passengers,
        "avg_tip_by_borough": reports.avg_tip_by_borough,
        "avg_tip_by_day": reports.avg_tip_by_day,
    }
    for section, query in pairs.items():
        want = query(spark, d)
        got = report[section]
        assert got.columns == want.columns, section
        assert_same_rows(rows_of_spark(got), rows_of_spark(want))
