"""Outputs that later runs find, add to or replace."""

import os
import subprocess
import sys
import uuid

import pytest
from fareline.sources.files import source_key


@pytest.fixture
def folder(scratch_dir):
    return f"{scratch_dir}/{uuid.uuid4().hex}"


def numbers(spark, *values, name="n"):
    return spark.createDataFrame([(v,) for v in values], f"{name} long")


SECOND_RUN = """
import sys
from fareline.plans import deliveries, geocoding, jobs
from fareline.session import build_session
spark = build_session("local[4]", shuffle_partitions=4, conf={"spark.checkpoint.dir": sys.argv[1]})
folder = sys.argv[2]
for query in (jobs.clean_trips_query, jobs.build_trip_lookup, geocoding.merge_geo_cache, jobs.load_integrated_trips,
              deliveries.extend_saved_lookup):
    print("READ", query.__name__, *sorted(query(spark, folder).inputFiles()))
"""


def test_an_input_has_a_new_key_when_a_file_below_it_changes(spark, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    spark.range(5).write.parquet(f"{path}/a/b")
    keys = [source_key(spark, path), source_key(spark, f"{path}/")]
    spark.range(5).write.parquet(f"{path}/a/c")
    keys.append(source_key(spark, path))
    spark.range(5).write.mode("overwrite").parquet(f"{path}/a/c")
    keys += [source_key(spark, path), source_key(spark, path)]
    assert keys[0] == keys[1] and keys[3] == keys[4] and len(set(keys)) == 3
    file = next(f for f in spark.read.parquet(f"{path}/a/b").inputFiles())
    assert source_key(spark, file) == source_key(spark, file) not in keys
