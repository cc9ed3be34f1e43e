"""Job-level queries agree with their DuckDB reference SQL."""

import os

import pytest

from fareline.plans import jobs as Q
from tests.helpers import assert_matches_sql

CASES = [
    (Q.ingest_raw_trips, Q.INGEST_RAW_TRIPS_SQL),
    (Q.dedup_trips, Q.DEDUP_TRIPS_SQL),
    (Q.clean_trip_measures, Q.CLEAN_TRIP_MEASURES_SQL),
    (Q.derive_trip_features, Q.DERIVE_TRIP_FEATURES_SQL),
    (Q.build_trip_lookup, Q.BUILD_TRIP_LOOKUP_SQL),
    (Q.normalize_column_names, Q.NORMALIZE_COLUMN_NAMES_SQL),
    (Q.restore_trips_from_csv, Q.RESTORE_TRIPS_FROM_CSV_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_query_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
