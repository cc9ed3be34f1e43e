"""The command line finds every named query."""

from fareline.__main__ import named_queries


def test_named_queries_cover_the_jobs_and_reports():
    names = named_queries()
    for expected in ("clean_trips", "trip_report", "integrate_trips", "avg_tip_by_borough",
                     "stream_dedup_trips", "build_coordinates", "apply_saved_lookup"):
        assert expected in names
    assert "cleaned_outputs" not in names and "distinct_trips" not in names
