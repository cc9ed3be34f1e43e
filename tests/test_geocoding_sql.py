"""Geocoding and cache queries agree with their DuckDB reference SQL."""

import os

import pytest

from fareline.plans import geocoding as Q
from tests.helpers import assert_matches_sql

CASES = [
    (Q.geocode_query_text, Q.GEOCODE_QUERY_TEXT_SQL),
    (Q.parse_geocode_replies, Q.PARSE_GEOCODE_REPLIES_SQL),
    (Q.geocode_addresses, Q.GEOCODE_ADDRESSES_SQL),
    (Q.geocode_cache_misses, Q.GEOCODE_CACHE_MISSES_SQL),
    (Q.build_coordinates, Q.BUILD_COORDINATES_SQL),
    (Q.merge_geo_cache, Q.MERGE_GEO_CACHE_SQL),
    (Q.flag_suspect_coordinates, Q.FLAG_SUSPECT_COORDINATES_SQL),
    (Q.shared_coordinate_points, Q.SHARED_COORDINATE_POINTS_SQL),
    (Q.stale_cache_entries, Q.STALE_CACHE_ENTRIES_SQL),
    (Q.attach_trip_coordinates, Q.ATTACH_TRIP_COORDINATES_SQL),
    (Q.geocode_coverage_by_borough, Q.GEOCODE_COVERAGE_BY_BOROUGH_SQL),
    (Q.repair_geo_cache, Q.REPAIR_GEO_CACHE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_geocoding_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
