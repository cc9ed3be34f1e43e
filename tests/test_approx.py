"""Approximate reports stay within their stated error bounds of the exact answers."""

import bisect
import os

import pytest

from fareline.plans import encoding, reports
from tests.helpers import duck_connect

DISTINCT = """
WITH t AS (SELECT DISTINCT vendor, lpep_pickup_datetime, lpep_dropoff_datetime,
  store_and_fwd_flag, rate_type, pu_location, do_location,
  CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS passenger_count,
  CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
  CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
  CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra,
  CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax,
  CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
  CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
  CASE WHEN isnan(ehail_fee) THEN NULL ELSE ehail_fee END AS ehail_fee,
  CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS isur,
  CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
  payment_type, trip_type,
  CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS cs
  FROM green_trips)
"""


def _rank_ok(sorted_values, value, q):
    """True if some rank of ``value`` in the sorted group lies within 1 % of q * n."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target, slack = q * n, 0.01 * n
    return lo <= target + slack and hi >= target - slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_locations(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = duck_connect(d).execute(
        "SELECT count(DISTINCT v) FROM (SELECT pu_location v FROM green_trips "
        "UNION ALL SELECT do_location FROM green_trips)").fetchone()[0]
    approx = reports.approx_distinct_locations(spark, d).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_duration_by_week(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    groups = dict(duck_connect(d).execute(DISTINCT + """
        , x AS (SELECT ceil(day(strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) / 7.0)::INT AS w,
          date_diff('second', strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                    strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'))::DOUBLE AS dur FROM t)
        SELECT w, list(dur ORDER BY dur) FROM x WHERE dur IS NOT NULL GROUP BY w""").fetchall())
    got = reports.approx_median_duration_by_week(spark, d).collect()
    assert {r.week_number for r in got} == set(groups)
    for r in got:
        assert r.trips == len(groups[r.week_number])
        assert _rank_ok(groups[r.week_number], r.median_duration, 0.5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_tip_quantiles_by_borough(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    groups = {b: v for b, v in duck_connect(d).execute(DISTINCT + """
        SELECT split_part(do_location, ',', 1), list(abs(tip_amount) ORDER BY abs(tip_amount))
        FROM t WHERE tip_amount IS NOT NULL GROUP BY 1""").fetchall()}
    got = reports.approx_tip_quantiles_by_borough(spark, d).collect()
    assert {r.drop_off_borough for r in got} == set(groups)
    for r in got:
        values = groups[r.drop_off_borough]
        assert r.trips == len(values)
        assert _rank_ok(values, r.tip_p50, 0.5) and _rank_ok(values, r.tip_p90, 0.9)


def test_vendor_one_hot(spark, data_root):
    d = os.path.join(data_root, "odd")
    hot = encoding.vendor_one_hot(spark, d)
    vendors = [r.vendor for r in encoding.vendor_categories(spark, d).orderBy("position").collect()]
    assert hot.columns[-len(vendors):] == vendors and "vendor" not in hot.columns
    trips = {r.vendor: r.trips for r in encoding.vendor_categories(spark, d).collect()}
    for v in vendors:
        assert hot.where(hot[f"`{v}`"]).count() == trips[v]
    total = sum(trips.values())
    none = hot.where(" AND ".join(f"NOT `{v}`" for v in vendors)).count()
    assert none + total == hot.count()
