"""The trip reports agree with their DuckDB reference SQL on the small and the odd tables."""

import os

import pytest

from fareline.plans import reports as Q
from tests.helpers import assert_matches_sql

CASES = [
    (Q.trip_count, Q.TRIP_COUNT_SQL),
    (Q.global_trip_means, Q.GLOBAL_TRIP_MEANS_SQL),
    (Q.top_dropoff_borough, Q.TOP_DROPOFF_BOROUGH_SQL),
    (Q.passenger_count_distribution, Q.PASSENGER_COUNT_DISTRIBUTION_SQL),
    (Q.tip_rate_by_passengers, Q.TIP_RATE_BY_PASSENGERS_SQL),
    (Q.tip_rate_by_payment_type, Q.TIP_RATE_BY_PAYMENT_TYPE_SQL),
    (Q.avg_tip_by_borough, Q.AVG_TIP_BY_BOROUGH_SQL),
    (Q.avg_tip_by_borough_without_ewr, Q.AVG_TIP_BY_BOROUGH_WITHOUT_EWR_SQL),
    (Q.avg_tip_by_day, Q.AVG_TIP_BY_DAY_SQL),
    (Q.avg_tip_by_day_and_borough, Q.AVG_TIP_BY_DAY_AND_BOROUGH_SQL),
    (Q.avg_tip_by_pickup_borough, Q.AVG_TIP_BY_PICKUP_BOROUGH_SQL),
    (Q.avg_tip_by_vendor, Q.AVG_TIP_BY_VENDOR_SQL),
    (Q.borough_flow_counts, Q.BOROUGH_FLOW_COUNTS_SQL),
    (Q.trips_by_week_and_weekend, Q.TRIPS_BY_WEEK_AND_WEEKEND_SQL),
    (Q.avg_duration_by_dropoff_borough, Q.AVG_DURATION_BY_DROPOFF_BOROUGH_SQL),
    (Q.trips_outside_month, Q.TRIPS_OUTSIDE_MONTH_SQL),
    (Q.negative_duration_trips, Q.NEGATIVE_DURATION_TRIPS_SQL),
    (Q.cleaning_summary, Q.CLEANING_SUMMARY_SQL),
    (Q.voided_twin_summary, Q.VOIDED_TWIN_SUMMARY_SQL),
    (Q.fare_total_mismatches, Q.FARE_TOTAL_MISMATCHES_SQL),
    (Q.hourly_tip_profile, Q.HOURLY_TIP_PROFILE_SQL),
    (Q.trips_by_distance_band, Q.TRIPS_BY_DISTANCE_BAND_SQL),
    (Q.store_and_forward_by_vendor, Q.STORE_AND_FORWARD_BY_VENDOR_SQL),
    (Q.trip_count_by_dropoff_borough, Q.TRIP_COUNT_BY_DROPOFF_BOROUGH_SQL),
    (Q.settle_voided_trips, Q.SETTLE_VOIDED_TRIPS_SQL),
    (Q.pickup_demand_profile, Q.PICKUP_DEMAND_PROFILE_SQL),
    (Q.trips_under_way, Q.TRIPS_UNDER_WAY_SQL),
    (Q.release_private_trips, Q.RELEASE_PRIVATE_TRIPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
