"""Each core query against its reference SQL run by DuckDB over the same tables."""

import pytest

from tests.compare import assert_same_rows, duck
from tideline.plans import cross_source_jobs as XJ
from tideline.plans import operations as O
from tideline.plans import reference_sql as R
from tideline.plans import request_jobs as RJ
from tideline.plans import crash_places, request_status, scorecard
from tideline.plans import source_jobs as SJ

CASES = [
    (RJ.land_typed_rows, R.TYPED_LANDING_ROWS_SQL),
    (RJ.typed_request_ingest, R.TYPED_LANDING_TABLE_SQL),
    (RJ.stage_requests, R.STAGED_REQUESTS_TABLE_SQL),
    (RJ.request_resolution, R.REQUEST_RESOLUTION_SQL),
    (RJ.daily_type_counts, R.DAILY_TYPE_COUNTS_SQL),
    (RJ.type_resolution_quantiles, R.TYPE_RESOLUTION_QUANTILES_SQL),
    (RJ.monthly_overdue_rate, R.MONTHLY_OVERDUE_RATE_SQL),
    (RJ.complaints_daily_build, R.COMPLAINTS_DAILY_SQL),
    (RJ.materialize_mart, R.COMPLAINTS_DAILY_SQL),
    (RJ.null_violations, R.NULL_VIOLATIONS_SQL),
    (RJ.borough_domain_violations, R.BOROUGH_DOMAIN_VIOLATIONS_SQL),
    (RJ.window_extract, R.WINDOW_EXTRACT_NOISE_SQL),
    (RJ.ordered_page_of_extract, R.ORDERED_PAGE_SQL),
    (RJ.stale_replay_keys, R.STALE_REPLAY_KEYS_SQL),
    (RJ.reopened_requests, R.REOPENED_REQUESTS_SQL),
    (RJ.unparseable_times, R.UNPARSEABLE_TIMES_SQL),
    (SJ.stage_noise, R.STAGED_NOISE_TABLE_SQL),
    (SJ.stage_crashes, R.STAGED_CRASHES_TABLE_SQL),
    (SJ.stage_trips, R.STAGED_TRIPS_TABLE_SQL),
    (SJ.crash_landing, R.CRASH_LANDING_TABLE_SQL),
    (SJ.land_envelopes, R.LAND_ENVELOPES_SQL),
    (SJ.key_presence_by_run, R.KEY_PRESENCE_BY_RUN_SQL),
    (SJ.repeated_keys, R.REPEATED_KEYS_SQL),
    (SJ.run_lateness, R.RUN_LATENESS_SQL),
    (SJ.source_window_report, R.SOURCE_WINDOW_REPORT_SQL),
    (scorecard.agency_scorecard, R.AGENCY_SCORECARD_SQL),
    (request_status.daily_counts_as_known, R.DAILY_COUNTS_AS_KNOWN_SQL),
    (crash_places.locate_crashes, R.LOCATED_CRASHES_SQL),
    (RJ.validated_request_ingest, R.VALIDATED_REQUESTS_SQL),
    (O.failure_summary, R.FAILURE_SUMMARY_SQL),
    (XJ.source_daily, R.SOURCE_DAILY_SQL),
    (XJ.crash_severity_daily, R.CRASH_SEVERITY_DAILY_SQL),
    (XJ.publication_frontier, R.PUBLICATION_FRONTIER_SQL),
    (XJ.key_spine, R.KEY_SPINE_SQL),
    (XJ.spine_coverage, R.SPINE_COVERAGE_SQL),
    (XJ.cross_source_daily_build, R.CROSS_SOURCE_DAILY_SQL),
    (XJ.latest_mart_rows, R.LATEST_MART_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, job, sql, scale):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), scale)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root()), scale)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
