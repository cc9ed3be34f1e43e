"""Streaming queries resume after a stop without losing or repeating rows."""

import os
import tempfile

from pyspark.sql import functions as F

from fareline.operators import reports as R
from fareline.operators.cleaning import drop_duplicate_rows, row_hashes
from fareline.session import STREAM_CONF
from fareline.sources.trips import read_trips
from fareline.streaming import trips as S


def _landing(spark, data_root):
    """A landing folder receiving the small trip table in two deliveries; the second one also
    repeats part of the first, as a late copy would."""
    raw = read_trips(spark, os.path.join(data_root, "sf0.001", "green_trips.parquet"))
    ordered = raw.withColumn("_i", F.monotonically_increasing_id())
    first = ordered.where(F.col("_i") % 2 == 0).drop("_i")
    second = ordered.where(F.col("_i") % 2 == 1).drop("_i").unionByName(first.limit(200))
    return raw, first, second


def test_dedup_stream_resumes_exactly_once(spark, data_root):
    raw, first, second = _landing(spark, data_root)
    work = tempfile.mkdtemp(prefix="stream-dedup-")
    src, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "checkpoint"))
    first.write.parquet(src, mode="append")
    S.run_until_caught_up(lambda: S.append_to_files(
        S.distinct_stream(S.read_trip_stream(spark, src)), out, ckpt))
    after_first = spark.read.parquet(out).count()
    second.write.parquet(src, mode="append")
    S.run_until_caught_up(lambda: S.append_to_files(
        S.distinct_stream(S.read_trip_stream(spark, src)), out, ckpt))
    got = spark.read.parquet(out)
    want = drop_duplicate_rows(raw)
    assert after_first == drop_duplicate_rows(first).count()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_count_resumes_without_double_counting(spark, data_root):
    raw, first, second = _landing(spark, data_root)
    work = tempfile.mkdtemp(prefix="stream-count-")
    src, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "checkpoint"))
    for part in (first, second):
        part.write.parquet(src, mode="append")
        result = S.trip_count_by_dropoff_borough(S.read_trip_stream(spark, src, max_files_per_trigger=1))
        S.run_until_caught_up(lambda: S.keep_current(result, out, ckpt))
    got = {r[0]: r[1] for r in S.read_current(spark, out).collect()}
    want = {r[0]: r[1] for r in R.count_by(
        drop_duplicate_rows(raw), {"drop_off_borough": F.substring_index("do_location", ",", 1)}
    ).collect()}
    assert got == want


def test_bounded_delay_dedup_drops_copies_within_the_bound(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("t", T.TimestampNTZType()), T.StructField("v", T.StringType())])
    work = tempfile.mkdtemp(prefix="stream-bounded-")
    src, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "checkpoint"))
    rows = spark.createDataFrame([("2017-11-01 08:00:00", "a"), ("2017-11-01 08:00:00", "a"),
                                  ("2017-11-01 09:00:00", "b")], "t string, v string")
    rows.select(F.to_timestamp_ntz("t").alias("t"), "v").write.parquet(src)
    stream = spark.readStream.schema(schema).parquet(src)
    S.run_until_caught_up(lambda: S.append_to_files(
        S.distinct_stream(stream, event_time="t", max_delay="1 day"), out, ckpt))
    assert sorted(r.v for r in spark.read.parquet(out).collect()) == ["a", "b"]


def test_streaming_cleaner_resumes_without_repeating_rows(spark, data_root):
    from fareline.operators import encoding as E
    from fareline.plans.jobs import clean_trips
    raw, first, second = _landing(spark, data_root)
    work = tempfile.mkdtemp(prefix="stream-clean-")
    src, out, ckpt = (os.path.join(work, n) for n in ("landing", "out", "checkpoint"))
    sources = {**E.TRIP_DICTIONARY_SOURCES, "vendor": ("vendor",)}
    dictionary, sizes = E.fit_dictionary(raw, sources)
    vendors = E.dictionary_values(dictionary, sizes, "vendor", 1000)
    dictionary = dictionary.where(F.col(E.ATTRIBUTE) != "vendor")
    for part in (first, second):
        part.write.parquet(src, mode="append")
        cleaned = S.clean_stream(S.read_trip_stream(spark, src), dictionary, sizes, vendors)
        S.run_until_caught_up(lambda: S.append_to_files(cleaned, out, ckpt))
    got = spark.read.parquet(out)
    want, _ = clean_trips(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_state_is_on_disk_in_sessions_without_the_setting(spark):
    plain = spark.newSession()
    for key in STREAM_CONF:
        plain.conf.unset(key)
    work = tempfile.mkdtemp(prefix="stream-state-")
    rows = plain.range(100).select("id", F.timestamp_micros("id").cast("timestamp_ntz").alias("at"))
    rows.unionByName(rows).write.parquet(f"{work}/in")
    stream = S.distinct_stream(plain.readStream.schema(rows.schema).parquet(f"{work}/in"))
    query = S.append_to_files(stream.drop("id"), f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    assert plain.read.parquet(f"{work}/out").distinct().count() == plain.read.parquet(f"{work}/out").count() == 100
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert plain.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_a_committed_partition_leaves_no_state_in_memory(spark):
    work = tempfile.mkdtemp(prefix="stream-commit-")
    spark.range(1000).write.parquet(f"{work}/in")
    stream = S.distinct_stream(spark.readStream.schema("id long").parquet(f"{work}/in"))
    S.run_until_caught_up(lambda: S.append_to_files(stream, f"{work}/out", f"{work}/checkpoint"))
    partitions = [p for p in os.listdir(f"{work}/checkpoint/state/0") if p.isdigit()]
    assert len(partitions) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The state as files, not a log of changes to what memory holds.
    assert all(os.path.exists(f"{work}/checkpoint/state/0/{p}/1.zip") for p in partitions)


def test_hashes_tell_rows_apart_that_differ_in_where_a_value_is_missing(spark):
    rows = spark.createDataFrame([("a", None, 0.0), (None, "a", 0.0), ("a", "a", None), ("a", None, -0.0), (None, None, None)],
                                 "s string, t string, v double")
    for name, value in row_hashes(rows).items():
        found = [r[0] for r in rows.select(value.alias(name)).collect()]
        assert found[0] == found[3] and len(set(found)) == 4
    a, b = (value for value in row_hashes(rows).values())
    assert rows.where(a == b).count() == 0


def test_a_stream_keeps_two_numbers_for_each_row(spark):
    work = tempfile.mkdtemp(prefix="stream-key-")
    spark.range(3).write.parquet(f"{work}/in")
    stream = S.distinct_stream(spark.readStream.schema("id long").parquet(f"{work}/in"))
    plan = stream._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate [_hash_a" in plan and "md5" not in plan
