"""Outputs follow their input and recover from interrupted runs."""

import json
import uuid

from fareline.functions.columns import reply_hit
from fareline.operators.geocoding import first_hits
from fareline.sources.database import TableSink
from fareline.sources.files import fs_path, materialize_once, read_output, source_key, write_csv
from fareline.streaming.trips import keep_current, read_current


def test_source_key_sees_files_in_subfolders(spark, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    spark.range(3).selectExpr("id", "1 AS part").write.partitionBy("part").parquet(path)
    before = source_key(spark, path)
    assert source_key(spark, path) == before
    spark.range(2).write.mode("append").parquet(f"{path}/part=1")
    assert source_key(spark, path) != before


def test_an_empty_target_is_filled_once(spark, scratch_dir):
    path, built = f"{scratch_dir}/{uuid.uuid4().hex}", []
    fs, folder = fs_path(spark, path)
    fs.mkdirs(folder)

    def build():
        built.append(1)
        return {"numbers": spark.range(3)}

    for _ in range(3):
        assert materialize_once(spark, path, ["numbers"], build)["numbers"].count() == 3
    assert len(built) == 1 and read_output(spark, f"{path}/numbers").count() == 3


def test_an_interrupted_load_is_repeated(spark, scratch_dir):
    sink = TableSink(folder=f"{scratch_dir}/{uuid.uuid4().hex}")
    fs, folder = fs_path(spark, sink.table_path("t"))
    fs.mkdirs(folder)
    for rows in (3, 5):
        sink.load(spark.range(rows), "t")
        assert sink.read(spark, "t").count() == 3


def test_csv_keeps_blanks_at_the_ends(spark, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    values = [" a", "a ", "a", None]
    write_csv(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string"), path)
    assert [r.v for r in read_output(spark, path, "csv").orderBy("i").collect()] == values


def test_a_replayed_batch_is_written_again(spark, scratch_dir):
    source, out = f"{scratch_dir}/{uuid.uuid4().hex}", f"{scratch_dir}/{uuid.uuid4().hex}"
    spark.range(10).write.parquet(source)
    for _ in range(2):  # the second run has lost its checkpoint and replays batch 0
        stream = spark.readStream.schema("id long").parquet(source).groupBy().count()
        keep_current(stream, out, f"{scratch_dir}/{uuid.uuid4().hex}").awaitTermination()
        assert read_current(spark, out).first()[0] == 10


def test_late_attempts_and_odd_replies(spark):
    hit = json.dumps({"data": [{"longitude": -73, "latitude": 40.5}]})
    log = spark.createDataFrame([("q", i, '{"data":[]}') for i in range(1, 11)] + [("q", 11, hit)],
                                "query string, attempt int, reply string")
    assert first_hits(log).first().attempt == 11
    # Made-up reply bodies.
    replies = {hit: True, '{"data":[{"longitude":1,"latitude":2},5]}': True, '{"data":[{"longitude":1,"latitude":2},[]]}': True,
               '{"data":[{"longitude":"NaN","latitude":2}]}': False, "{'data':[{'longitude':1,'latitude':2}]}": False,
               f"{hit} busy": False, f"{hit}{hit}": False, f"{hit},{hit}": False, f"{hit}] x": False, f"{hit}}} x": False, f" {hit} ": True,
               '{"data":[[]]}': False, "": False, "busy": False}
    rows = spark.createDataFrame([(r,) for r in replies], "reply string").select("reply", reply_hit("reply").alias("hit"))
    assert {r.reply: r.hit is not None for r in rows.collect()} == replies
