"""Test every built-in query on realistic, edge-case and empty tables, against reference SQL where available."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugebook.queries import (
    all_queries,
    downtime,
    loads,
    maintenance,
    models,
    production,
    quality,
    reports,
    streams,
)
from gaugebook.schema import ERROR_LOG, FACT_DOWNTIME
from tests.compare import assert_same_rows, run_sql

REFERENCE_SQL = {
    streams.stream_feed_files: streams.LINES_PER_FILE_SQL,
    streams.stream_production_upsert: streams.UPSERTED_READINGS_SQL,
    streams.stream_daily_kpis: streams.KPIS_OF_STAGED_ROWS_SQL,
    streams.stream_reject_rates: streams.REJECT_RATES_SQL,
    streams.stream_drop_resent_incidents: streams.DISTINCT_MESSAGES_SQL,
    streams.stream_reporting_sessions: streams.REPORTING_SESSIONS_SQL,
    streams.stream_readings_in_downtime: streams.DOWNTIME_ALERTS_SQL,
    loads.stage_production_files: loads.STAGED_READINGS_SQL,
    loads.stage_downtime_files: loads.STAGED_INCIDENTS_SQL,
    loads.load_production_hourly: loads.LOADED_READINGS_SQL,
    loads.load_production_strict: loads.DUPLICATE_READING_KEYS_SQL,
    loads.run_etl: loads.TABLE_GROWTH_SQL,
    loads.feeds_to_daily_kpis: loads.REPORT_FROM_FEEDS_SQL,
    loads.rerun_etl: loads.KPIS_AFTER_TWO_RUNS_SQL,
    loads.resume_etl_after_stop: loads.TABLE_TOTALS_SQL,
    loads.incremental_load: loads.KPIS_AFTER_LOAD_SQL,
    loads.backfill_calendar_days: loads.BACKFILLED_KPIS_SQL,
    loads.validate_production: loads.READING_OUTCOMES_SQL,
    loads.validate_downtime: loads.INCIDENT_OUTCOMES_SQL,
    maintenance.create_warehouse: maintenance.COLUMN_PROFILE_SQL,
    maintenance.load_dim_field: maintenance.LOADED_FIELDS_SQL,
    maintenance.load_dim_asset: maintenance.LOADED_ASSETS_SQL,
    maintenance.extend_dim_date: maintenance.MISSING_DAYS_SQL,
    maintenance.cluster_production_facts: maintenance.READINGS_PER_ASSET_DAY_SQL,
    maintenance.cluster_downtime_facts: maintenance.INCIDENTS_PER_ASSET_SQL,
    maintenance.replace_production_range: maintenance.RESTATED_READINGS_SQL,
    maintenance.replay_rejected_readings: maintenance.RECOVERED_READINGS_SQL,
    maintenance.remove_duplicate_incidents: maintenance.DEDUPLICATED_INCIDENTS_SQL,
    reports.rebuild_kpi_daily: reports.KPI_LISTING_SQL,
    reports.refresh_kpi_daily: reports.PARTLY_REFRESHED_KPIS_SQL,
    reports.kpi_daily_report: reports.KPI_REPORT_SQL,
    reports.downtime_reason_daily: reports.DOWNTIME_PER_DAY_AND_REASON_SQL,
    reports.production_hourly_report: reports.PRODUCTION_VIEW_SQL,
    reports.dashboard_totals: reports.SUMMARY_METRICS_SQL,
    reports.daily_oil_trend: reports.DAILY_OIL_SQL,
    reports.downtime_by_reason: reports.DOWNTIME_PER_REASON_SQL,
    reports.daily_downtime_trend: reports.DAILY_DOWNTIME_SQL,
    reports.dashboard_asset_filter: reports.ACTIVE_WELL_METRICS_SQL,
    reports.kpi_restatements: reports.KPI_RESTATEMENTS_SQL,
    maintenance.load_whole_warehouse: maintenance.REPORT_AFTER_ALL_LOADS_SQL,
    reports.publish_reports: reports.PUBLISHED_EDITIONS_SQL,
    maintenance.merge_duplicate_assets: maintenance.ASSETS_AFTER_MERGING_SQL,
    downtime.deferred_revenue: downtime.DEFERRED_REVENUE_SQL,
    reports.dashboard_filtered_charts: reports.ACTIVE_WELL_CHARTS_SQL,
    quality.table_row_counts: quality.ROW_COUNTS_SQL,
    quality.check_primary_keys: quality.KEY_VIOLATIONS_SQL,
    quality.check_unique_asset_names: quality.DUPLICATE_ASSET_NAMES_SQL,
    quality.check_foreign_keys: quality.ORPHAN_COUNTS_SQL,
    quality.check_allowed_values: quality.DISALLOWED_VALUES_SQL,
    quality.check_required_values: quality.MISSING_VALUES_SQL,
    quality.check_value_widths: quality.OVERSIZED_VALUES_SQL,
    quality.load_reconciliation: quality.OUTCOME_SHARES_SQL,
    quality.production_change_feed: quality.READING_CHANGES_SQL,
    quality.error_log_summary: quality.ERROR_COUNTS_SQL,
    quality.unknown_asset_suggestions: quality.NAME_SUGGESTIONS_SQL,
    quality.late_arrival_profile: quality.ARRIVAL_LAGS_SQL,
    quality.asset_status_history: quality.ASSET_VERSIONS_SQL,
    production.reading_gaps: production.READING_GAPS_SQL,
    production.hourly_resample: production.HOURLY_GRID_SQL,
    production.fill_missing_days: production.FILLED_DAYS_SQL,
    production.stuck_meter_runs: production.STUCK_RUNS_SQL,
    production.production_anomalies: production.ANOMALIES_SQL,
    production.rolling_production: production.ROLLING_OIL_SQL,
    production.monthly_production_rollup: production.MONTHLY_ROLLUP_SQL,
    production.top_wells_by_field: production.TOP_WELLS_SQL,
    production.well_fluid_ratios: production.FLUID_RATIOS_SQL,
    production.asset_status_mismatches: production.STATUS_MISMATCHES_SQL,
    production.incomplete_reporting_days: production.INCOMPLETE_DAYS_SQL,
    production.well_type_curves: production.TYPE_CURVES_SQL,
    production.weekly_oil_bridge: production.OIL_BRIDGE_SQL,
    production.allocate_facility_volumes: production.ALLOCATED_VOLUMES_SQL,
    production.volumes_by_field_at_the_time: production.POINT_IN_TIME_VOLUMES_SQL,
    downtime.downtime_without_production: downtime.DOWNTIME_WITHOUT_PRODUCTION_SQL,
    downtime.merge_overlapping_downtime: downtime.OUTAGES_SQL,
    downtime.calendar_day_uptime: downtime.CALENDAR_UPTIME_SQL,
    downtime.production_during_downtime: downtime.PRODUCTION_DURING_DOWNTIME_SQL,
    downtime.readings_around_incidents: downtime.READINGS_AROUND_INCIDENTS_SQL,
    downtime.deferred_oil: downtime.DEFERRED_OIL_SQL,
    downtime.asset_reliability: downtime.RELIABILITY_SQL,
    downtime.downtime_pareto: downtime.DOWNTIME_PARETO_SQL,
    downtime.field_peak_outages: downtime.PEAK_OUTAGES_SQL,
    downtime.co_failing_asset_groups: downtime.CO_FAILURE_GROUPS_SQL,
    downtime.chronic_failures: downtime.CHRONIC_FAILURES_SQL,
    downtime.maintenance_effect: downtime.MAINTENANCE_EFFECT_SQL,
    downtime.deferred_oil_by_reason: downtime.DEFERRED_OIL_BY_REASON_SQL,
    downtime.close_open_incidents: downtime.PROPOSED_END_TIMES_SQL,
    models.decline_curve_fit: models.EXPONENTIAL_DECLINE_SQL,
}

# Queries that assign IDs in nondeterministic order, mapped to reference SQL for the other columns and the target table.
GENERATED_ID_QUERIES = {
    loads.production_reject_log: (loads.READING_REJECTS_WITHOUT_IDS_SQL, ERROR_LOG),
    loads.downtime_reject_log: (loads.INCIDENT_REJECTS_WITHOUT_IDS_SQL, ERROR_LOG),
    loads.load_downtime_events: (loads.LOADED_INCIDENTS_WITHOUT_IDS_SQL, FACT_DOWNTIME),
    streams.stream_downtime_load: (
        streams.APPENDED_INCIDENTS_WITHOUT_IDS_SQL,
        FACT_DOWNTIME,
    ),
}

# Queries whose values are checked in `test_models` and `test_sketches`, mapped to their unique key columns.
APPROX_QUERY_KEYS = {
    production.approx_volume_quantiles: ["asset_type", "month_start", "product"],
    production.approx_producing_assets: ["period_type", "period_start"],
    quality.approx_frequent_feed_names: ["name_key"],
    models.remaining_reserves: ["asset_id"],
    models.forecast_daily_oil: ["asset_id", "forecast_date"],
    models.production_level_shifts: ["asset_id", "first_date"],
    models.asset_peer_groups: ["asset_id"],
    models.failure_interval_weibull: ["field_id", "asset_type"],
    models.failure_risk_scores: ["asset_id", "score_date"],
    models.infer_reason_codes: ["event_id"],
}

SORT_KEYS = {
    reports.rebuild_kpi_daily: ["date_key", "asset_id"],
    reports.kpi_daily_report: ["full_date", "asset_name"],
    loads.feeds_to_daily_kpis: ["full_date", "asset_name"],
}

VIEWS = {
    reports.kpi_daily_report: "vw_kpi_daily",
    reports.downtime_reason_daily: "vw_downtime_reason_daily",
    reports.production_hourly_report: "vw_production_hourly",
}


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


parametrize_data_sets = pytest.mark.parametrize(
    "data_set", ["sample_dir", "awkward_dir", "empty_dir"]
)


@pytest.fixture(scope="module")
def running_queries(request, spark):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle on small data."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "answer" in item.fixturenames
    )
    cases = dict.fromkeys(
        (params["query"], params["data_set"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (query, name): pool.submit(run_query, query, request.getfixturevalue(name))
        for query, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def answer(running_queries, query, data_set):
    return running_queries[query, data_set].result()


@pytest.fixture
def data_dir(request, data_set):
    return request.getfixturevalue(data_set)


def test_all_queries_are_covered():
    assert {*REFERENCE_SQL, *GENERATED_ID_QUERIES, *APPROX_QUERY_KEYS} == set(
        all_queries().values()
    )


@parametrize_queries(VIEWS)
def test_report_is_registered_as_view(spark, small_dir, query):
    assert (
        query(spark, small_dir).count()
        == spark.sql(f"SELECT count(*) FROM {VIEWS[query]}").first()[0]
        > 0
    )


@parametrize_data_sets
@parametrize_queries(REFERENCE_SQL)
def test_query_matches_reference_sql(query, answer, data_dir):
    assert_same_rows(answer, run_sql(REFERENCE_SQL[query], data_dir))


@parametrize_data_sets
@parametrize_queries(GENERATED_ID_QUERIES)
def test_generated_ids_continue_sequence_without_gaps(query, answer, data_dir):
    reference_sql, table = GENERATED_ID_QUERIES[query]
    (id_col,) = table.key
    assert_same_rows(answer.drop_columns(id_col), run_sql(reference_sql, data_dir))
    existing_by_id = {
        row[id_col]: row for row in run_sql(f"FROM {table.name}", data_dir).to_pylist()
    }
    new_ids = sorted(
        row[id_col]
        for row in answer.to_pylist()
        if row != existing_by_id.get(row[id_col])
    )
    next_id = max(existing_by_id, default=0) + 1
    assert new_ids == list(range(next_id, next_id + len(new_ids)))


@parametrize_data_sets
@parametrize_queries(APPROX_QUERY_KEYS)
def test_estimates_are_finite_and_have_unique_keys(query, answer):
    assert (
        answer.group_by(APPROX_QUERY_KEYS[query]).aggregate([]).num_rows
        == answer.num_rows
    )
    values = (value for row in answer.to_pylist() for value in row.values())
    assert all(math.isfinite(value) for value in values if isinstance(value, float))


@parametrize_data_sets
@parametrize_queries(SORT_KEYS)
def test_report_rows_are_sorted(query, answer):
    keys = list(zip(*answer.select(SORT_KEYS[query]).to_pydict().values()))
    assert keys == sorted(keys)
