"""Hot groups: results stay exact and aggregation is partial before every shuffle."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fareline.operators import encoding as E
from fareline.operators import reports as R
from fareline.operators.cleaning import distinct_rows, drop_duplicate_rows, drop_voided, repeated_apart
from fareline.sources.trips import read_trips


@pytest.fixture(scope="module")
def hot(spark, data_root):
    """The small trip table plus copies of one of its rows amounting to a third of all rows."""
    raw = read_trips(spark, os.path.join(data_root, "odd", "green_trips.parquet"))
    n = raw.count()
    row = raw.where("do_location IS NOT NULL").limit(1)
    copies = row.select(F.explode(F.array_repeat(F.struct(*row.columns), n // 2)).alias("r"))
    return raw.unionByName(copies.select("r.*"))


def test_hot_copies_collapse_exactly(spark, hot):
    pdf = hot.toPandas()
    want = pdf.astype(object).where(pdf.notna(), None).drop_duplicates()
    got = drop_duplicate_rows(hot)
    assert got.count() == len(want)
    by_borough = {r[0]: r[1] for r in R.count_by(
        got, {"b": R.address_borough("do_location")}).collect()}
    boroughs = want["do_location"].map(lambda v: None if v is None else v.split(",", 1)[0])
    assert by_borough == boroughs.value_counts(dropna=False).rename(
        index=lambda k: None if pd.isna(k) else k).to_dict()


def test_deduplication_and_reports_pre_aggregate(spark, hot):
    for df in (drop_duplicate_rows(hot), R.avg_tip_by_dropoff_borough(hot)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        lines = plan.splitlines()
        exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
        assert any("HashAggregate" in line for line in lines[exchange + 1:])


def test_distributed_numbering_on_trip_data(spark, data_root):
    raw = read_trips(spark, os.path.join(data_root, "odd", "green_trips.parquet"))
    local, local_sizes = E.fit_dictionary(raw)
    dist, dist_sizes = E.fit_dictionary(raw, local_limit=0)
    assert local_sizes == dist_sizes
    assert local.exceptAll(dist).count() == 0 and dist.exceptAll(local).count() == 0


def test_dimension_joins_without_broadcast_give_the_same_rows(spark, data_root):
    raw = read_trips(spark, os.path.join(data_root, "odd", "green_trips.parquet"))
    trips = drop_duplicate_rows(raw)
    dictionary, sizes = E.fit_dictionary(raw)
    columns = {"pu_location": "pu_code", "do_location": "do_code"}
    small = E.apply_dictionary(trips, dictionary, "location", columns, rows=sizes["location"])
    large = E.apply_dictionary(trips, dictionary, "location", columns, rows=sizes["location"],
                               limit=0)
    plan = large._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "broadcast" not in plan and "xxhash64" in plan and "explode(" in plan
    cols = ["pu_location", "pu_code", "do_location", "do_code"]
    assert small.select(*cols).exceptAll(large.select(*cols)).count() == 0
    assert large.count() == trips.count()


def test_coordinates_join_without_broadcast_gives_the_same_rows(spark, data_root):
    from fareline.operators import geocoding as G
    d = os.path.join(data_root, "odd")
    raw = read_trips(spark, os.path.join(d, "green_trips.parquet"))
    coords = G.address_coordinates(raw, spark.read.parquet(os.path.join(d, "geo_cache.parquet")),
                                   spark.read.parquet(os.path.join(d, "geocoder_replies.parquet")))
    trips = drop_duplicate_rows(raw)
    n = coords.count()
    small = G.attach_coordinates(trips, coords, rows=n)
    salted = G.attach_coordinates(trips, coords, rows=10 ** 9)
    assert salted.count() == trips.count()
    assert small.exceptAll(salted).count() == 0 and salted.exceptAll(small).count() == 0


def test_rows_without_an_equal_are_not_shuffled(spark):
    rows = spark.createDataFrame([(1, 0.0, "a"), (1, -0.0, "a"), (2, None, "a"), (None, 2.0, "a"), (3, 1.0, None), (3, 1.0, None)],
                                 "k int, v double, t string")
    single, others = repeated_apart(rows, rows.columns)
    assert sorted(r.v or 0 for r in single.collect()) == [0, 2.0] and others.count() == 4
    assert "Exchange hashpartitioning(k" not in single._jdf.queryExecution().executedPlan().toString()
    for limit in (0, 10):
        assert sorted(map(str, distinct_rows(rows, limit).collect())) == [
            "Row(k=1, v=0.0, t='a')", "Row(k=2, v=None, t='a')", "Row(k=3, v=1.0, t=None)", "Row(k=None, v=2.0, t='a')"]


def test_voided_pairs_go_whichever_way_they_are_found(spark):
    rows = spark.createDataFrame([(1, 5.0), (1, -5.0), (2, -5.0), (3, 0.0)], "k int, v double")
    for limit in (0, 10):
        assert sorted((r.k, r.v) for r in drop_voided(rows, ["v"], limit).collect()) == [(2, -5.0), (3, 0.0)]
