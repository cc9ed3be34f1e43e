"""Unit tests of operators on small frames built in the tests, odd rows included."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from fareline.functions.columns import duration_seconds, geocode_query, reply_hit, week_of_month
from fareline.operators import encoding as E
from fareline.operators import geocoding as G
from fareline.operators.cleaning import drop_duplicate_rows
from fareline.sources.database import TableSink, load_table
from fareline.sources.files import CSV_FILE_ROWS, is_complete, materialize_once, read_csv, write_csv
from fareline.sources.trips import normalized_names, parse_times


def test_dedup_treats_nan_as_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "a"), (None, "a"), (None, "a"),
                                (-1.0, "a")], "x double, s string")
    assert sorted(r.x if r.x is not None else 9 for r in drop_duplicate_rows(df).collect()) == [
        -1.0, 1.0, 9]


def test_normalized_names_collide():
    assert normalized_names(["PU Location", "Tip Amount"]) == ["pu_location", "tip_amount"]
    with pytest.raises(ValueError):
        normalized_names(["PU Location", "pu_location"])


def test_unparseable_time_fails(spark):
    df = spark.createDataFrame([("2017-11-01 08:00:00",), (None,), ("01/11/2017 08:00",)],
                               "lpep_pickup_datetime string")
    with pytest.raises(Exception):
        parse_times(df, ["lpep_pickup_datetime"]).collect()
    ok = parse_times(df.where(~F.col("lpep_pickup_datetime").startswith("01/")
                              | F.col("lpep_pickup_datetime").isNull()),
                     ["lpep_pickup_datetime"]).collect()
    assert sorted(str(r[0]) for r in ok) == ["2017-11-01 08:00:00", "None"]


def test_scalar_features(spark):
    df = spark.createDataFrame(
        [("2017-11-05 01:50:00", "2017-11-05 01:10:00", "Staten Island,A/B C")],
        "p string, d string, a string")
    df = parse_times(df, ["p", "d"])
    row = df.select(duration_seconds("p", "d"), week_of_month("p"), geocode_query("a")).first()
    assert tuple(row) == (-2400.0, 1, "Staten%20Island,A,B%20C")
    days = spark.range(1, 32).select(F.make_date(F.lit(2017), F.lit(10), F.col("id").cast("int"))
                                     .alias("d"))
    weeks = [r[0] for r in days.select(week_of_month("d")).collect()]
    assert weeks[:8] == [1] * 7 + [2] and weeks[-3:] == [5, 5, 5]


REPLIES = [
    ('{"data":[{"longitude":1.5,"latitude":2}]}', (1.5, 2.0)),
    ('{"data":[{"longitude":-74,"latitude":40},{"longitude":1,"latitude":1}]}', (-74.0, 40.0)),
    ('{"data":[]}', None), ('{"data":[[]]}', None), ('{"error":{"code":"x"}}', None),
    ("<html>502</html>", None), (None, None), ('{"data":[{"longitude":"1","latitude":2}]}', None),
    ('{"data":[{"longitude":true,"latitude":2}]}', None), ('[1, 2]', None),
]


def test_reply_parsing_in_spark_and_python_agree(spark):
    df = spark.createDataFrame([(r,) for r, _ in REPLIES], "reply string")
    got = [None if h is None else (h.longitude, h.latitude)
           for (h,) in df.select(reply_hit("reply")).collect()]
    assert got == [want for _, want in REPLIES]
    assert [G.is_hit(r) for r, _ in REPLIES] == [w is not None for _, w in REPLIES]


def test_fetch_replies_retries_a_bounded_number_of_times(spark):
    calls = {"Bronx,Good": ['{"data":[]}', '{"data":[{"longitude":1,"latitude":2}]}'],
             "Bronx,Bad": []}

    def provider(query):
        answers = calls[query]
        if not answers:
            raise ConnectionError("no route")
        return answers.pop(0) if len(answers) > 1 else answers[0]

    misses = spark.createDataFrame([("Bronx,Good",), ("Bronx,Bad",)], "query string")
    log = G.fetch_replies(misses, provider, max_attempts=3, partitions=2).collect()
    attempts = sorted((r.query, r.attempt) for r in log)
    assert attempts == [("Bronx,Bad", 1), ("Bronx,Bad", 2), ("Bronx,Bad", 3),
                        ("Bronx,Good", 1), ("Bronx,Good", 2)]
    replies = spark.createDataFrame(log)
    hits = {r.query: (r.longitude, r.latitude, r.attempt)
            for r in G.first_hits(replies).collect()}
    assert hits == {"Bronx,Good": (1.0, 2.0, 2)}


def test_merge_cache_is_idempotent(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    trips = spark.read.parquet(f"{d}/green_trips.parquet")
    cache = spark.read.parquet(f"{d}/geo_cache.parquet")
    replies = spark.read.parquet(f"{d}/geocoder_replies.parquet")
    known = G.known_addresses(trips)
    once = G.merge_cache(cache, known, replies).cache()
    twice = G.merge_cache(once, known, replies)
    assert once.count() == twice.count() == once.select("city").distinct().count()
    assert once.exceptAll(twice).count() == 0


def test_distributed_numbering_matches_local(spark):
    values = spark.createDataFrame(
        [("a", v) for v in ["DUMBO", "Downtown", None, "b", "B", "é", " x"]]
        + [("b", str(i)) for i in range(50)], "column_name string, original_value string")
    local, sizes = E.number_values(values)
    dist, _ = E.number_values(values.repartition(5), local_limit=0)
    assert sizes == {"a": 7, "b": 50}
    assert sorted(local.collect(), key=str) == sorted(dist.collect(), key=str)
    codes = {r.original_value: r.imputed_value for r in local.where("column_name = 'a'").collect()}
    assert codes == {" x": 0, "B": 1, "DUMBO": 2, "Downtown": 3, "b": 4, "é": 5, None: 6}


def test_apply_dictionary_null_class_and_unseen(spark):
    d = spark.createDataFrame([("p", "Cash", 0), ("p", None, 1), ("p", "Cash", 0)],
                              "column_name string, original_value string, imputed_value long")
    trips = spark.createDataFrame([("Cash",), (None,), ("Card",)], "payment string")
    out = E.apply_dictionary(trips, d, "p", {"payment": "code"}, dedupe=True)
    assert sorted(out.collect(), key=str) == sorted(
        [("Cash", 0), (None, 1), ("Card", None)], key=str)


def test_fixed_code_and_one_hot(spark):
    df = spark.createDataFrame([("N", "A.b"), ("y", None), (None, "A, c")], "f string, v string")
    assert [r[0] for r in df.select(E.fixed_code("f", E.STORE_AND_FWD_MAPPING)).collect()] == [
        0, None, None]
    hot = E.one_hot(df, "v")
    assert hot.columns == ["f", "A, c", "A.b"]
    assert [tuple(r[1:]) for r in hot.collect()] == [(False, True), (False, False), (True, False)]
    with pytest.raises(ValueError):
        E.one_hot(df.withColumn("a.b", F.lit(1)), "v")
    with pytest.raises(ValueError):
        E.one_hot(df, "v", max_categories=1)


def test_materialize_once_builds_once_and_repairs(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "once")
    calls = []

    def build():
        calls.append(1)
        return {"trips": spark.range(3), "lookup": spark.range(2)}

    materialize_once(spark, folder, ["trips", "lookup"], build)
    materialize_once(spark, folder, ["trips", "lookup"], build)
    assert len(calls) == 1
    # An interrupted earlier run: the lookup lost its completion marker.
    os.remove(os.path.join(folder, "lookup", "_SUCCESS"))
    assert not is_complete(spark, os.path.join(folder, "lookup"))
    out = materialize_once(spark, folder, ["trips", "lookup"], build)
    assert len(calls) == 2 and out["lookup"].count() == 2


def test_load_table_creates_once(spark, scratch_dir):
    sink = TableSink(folder=os.path.join(scratch_dir, "db"))
    load_table(spark.range(3), "t", sink)
    load_table(spark.range(5), "t", sink)
    assert sink.read(spark, "t").count() == 3
    load_table(spark.range(5), "t", sink, mode="overwrite")
    assert sink.read(spark, "t").count() == 5


def test_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("a,b", None, 1.5), ('say "hi"', "x", None)],
                               "s string, t string, v double")
    path = os.path.join(scratch_dir, "csv")
    write_csv(df, path)
    back = spark.read.schema(df.schema).option("header", True).option("escape", '"').csv(path)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path))
                   if f.endswith(".csv"))
    assert '"a,b",,1.5' in text


def test_write_csv_never_replaces_an_existing_output(spark, scratch_dir):
    path = os.path.join(scratch_dir, "csv-kept")
    write_csv(spark.createDataFrame([("first",)], "s string"), path)
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        write_csv(spark.createDataFrame([("second",)], "s string"), path)
    back = spark.read.option("header", True).csv(path)
    assert [r.s for r in back.collect()] == ["first"]


def test_drop_unknown_column_fails(spark):
    from fareline.operators.cleaning import drop_columns
    with pytest.raises(ValueError):
        drop_columns(spark.range(1), ["nope"])


def test_catalog_sink_creates_a_table_once(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS fareline_sink_test")
    sink = TableSink(catalog_database="fareline_sink_test")
    load_table(spark.range(4), "trips_once", sink)
    load_table(spark.range(9), "trips_once", sink)
    assert sink.read(spark, "trips_once").count() == 4


def test_jdbc_sink_quotes_the_table_and_passes_options(spark, monkeypatch):
    calls = []

    def fake_jdbc(self, url, table, mode=None, properties=None):
        calls.append((url, table, mode, dict(properties)))

    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.jdbc", fake_jdbc)
    # Made-up connection settings for the test; nothing connects to them.
    sink = TableSink(url="jdbc:postgresql://db.example/trips", properties={"user": "etl"},
                     batch_size=500, max_connections=4)
    load_table(spark.range(1), "M4_green_taxis_11_2017", sink)
    assert calls == [("jdbc:postgresql://db.example/trips", '"M4_green_taxis_11_2017"', "ignore",
                      {"user": "etl", "batchsize": "500", "numPartitions": "4"})]


def test_csv_files_stay_small(spark, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    write_csv(spark.range(0, 2 * CSV_FILE_ROWS + 1, 1, 1), path)
    back = read_csv(spark, path)
    assert len(back.inputFiles()) == 3 and back.count() == 2 * CSV_FILE_ROWS + 1
