"""Every job with a plain-SQL statement of its result, checked on real samples.

The statements run in DuckDB over the same Parquet files; they build sessions
with ordinary journey windows and state each report directly.
"""

import pytest

from compare import duck, rows_of_duck, rows_of_spark, same_rows
from pathflow.operators.sessions_sql import SESSIONS_TABLE_SQL
from pathflow.plans import flows_sql as FS
from pathflow.plans import jobs
from pathflow.plans import reports_sql as R
from pathflow.sources import clean_sql as C

PAIRS = [
    (jobs.flows_keep_entire, FS.FLOWS_KEEP_ENTIRE_SQL),
    (jobs.flows_keep_entire_end, FS.FLOWS_KEEP_ENTIRE_END_SQL),
    (jobs.flows_delete, FS.FLOWS_DELETE_SQL),
    (jobs.flows_delete_end, FS.FLOWS_DELETE_END_SQL),
    (jobs.flows_keep, FS.FLOWS_KEEP_SQL),
    (jobs.flows_keep_end, FS.FLOWS_KEEP_END_SQL),
    (jobs.flows_generate, FS.FLOWS_GENERATE_SQL),
    (jobs.flows_generate_end, FS.FLOWS_GENERATE_END_SQL),
    (jobs.flows_generate_all, FS.FLOWS_GENERATE_ALL_SQL),
    (jobs.flows_generate_all_end, FS.FLOWS_GENERATE_ALL_END_SQL),
    (jobs.flows_no_lanes, FS.FLOWS_NO_LANES_SQL),
    (jobs.events_clean, C.CLEAN_EVENTS_SQL),
    (jobs.sessions_table, SESSIONS_TABLE_SQL),
    (jobs.event_dates, C.EVENT_DATES_SQL),
    (jobs.events_dedup, C.DEDUP_EVENTS_SQL),
    (jobs.devices_current, C.DEVICES_CURRENT_SQL),
    (jobs.time_format_profile, R.TIME_FORMAT_PROFILE_SQL),
    (jobs.device_activity, R.DEVICE_ACTIVITY_SQL),
    (jobs.event_name_profile, R.EVENT_NAME_PROFILE_SQL),
    (jobs.path_length_histogram, R.PATH_LENGTH_HISTOGRAM_SQL),
    (jobs.session_summary, R.SESSION_SUMMARY_SQL),
    (jobs.gap_histogram, R.GAP_HISTOGRAM_SQL),
    (jobs.sessions_by_threshold, R.SESSIONS_BY_THRESHOLD_SQL),
    (jobs.sessions_per_day, R.SESSIONS_PER_DAY_SQL),
    (jobs.heavy_devices, R.HEAVY_DEVICES_SQL),
    (jobs.late_arrivals, R.LATE_ARRIVALS_SQL),
    (jobs.session_start_reconcile, R.SESSION_START_RECONCILE_SQL),
    (jobs.name_variants, R.NAME_VARIANTS_SQL),
    (jobs.time_to_purchase, R.TIME_TO_PURCHASE_SQL),
    (jobs.top_paths, R.TOP_PATHS_SQL),
    (jobs.purchase_paths_top, R.PURCHASE_PATHS_TOP_SQL),
    (jobs.first_session_paths, R.FIRST_SESSION_PATHS_SQL),
    (jobs.edges_distinct_devices, R.EDGES_DISTINCT_DEVICES_SQL),
    (jobs.edges_by_segment, R.EDGES_BY_SEGMENT_SQL),
    (jobs.edges_by_country, R.EDGES_BY_COUNTRY_SQL),
    (jobs.dropoff_by_step, R.DROPOFF_BY_STEP_SQL),
    (jobs.edges_daily, R.EDGES_DAILY_SQL),
    (jobs.funnel_conversion_by_version, R.FUNNEL_CONVERSION_BY_VERSION_SQL),
    (jobs.install_cohort_activity, R.INSTALL_COHORT_ACTIVITY_SQL),
    (jobs.flows_compare_periods, R.FLOWS_COMPARE_PERIODS_SQL),
    (jobs.sessions_with_profile, R.SESSIONS_WITH_PROFILE_SQL),
    (jobs.session_skew_report, R.SESSION_SKEW_SQL),
    (jobs.edges_restated, R.EDGES_RESTATED_SQL),
    (jobs.flows_narrowed, FS.FLOWS_NARROWED_SQL),
    (jobs.flow_chart_tables, FS.FLOW_CHART_NODES_SQL),
]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, data_dir, sample, job, sql):
    import os
    base = os.path.join(data_dir, sample)
    if not os.path.isdir(base):
        pytest.skip(f"no {sample} sample")
    ok, msg = same_rows(rows_of_spark(job(spark, base)), rows_of_duck(duck(base), sql))
    assert ok, msg
