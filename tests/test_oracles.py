"""Each job against its reference SQL, run by DuckDB over the same Parquet tables.

Runs on the dirtiest table set (nulls, repeated rows and keys) and on the
smallest regular one.
"""

import pytest

from roadsight.plans import associations, classify, forecast, ingest, outlook, profile, series, sites, validity
from tests.compare import assert_same
from tests.conftest import data_dir

PAIRS = [
    (ingest.ingest_offence_reports, ingest.INGEST_OFFENCE_REPORTS_SQL),
    (ingest.quarantine_rejected_reports, ingest.QUARANTINE_REJECTED_REPORTS_SQL),
    (ingest.rejection_reason_counts, ingest.REJECTION_REASON_COUNTS_SQL),
    (ingest.decode_clock_times, ingest.DECODE_CLOCK_TIMES_SQL),
    (ingest.export_clean_incidents_csv, ingest.INGEST_OFFENCE_REPORTS_SQL),
    (sites.location_risk_ranking, sites.LOCATION_RISK_RANKING_SQL),
    (sites.hotspot_threshold, sites.HOTSPOT_THRESHOLD_SQL),
    (sites.top_risk_locations, sites.TOP_RISK_LOCATIONS_SQL),
    (sites.location_risk_bands, sites.LOCATION_RISK_BANDS_SQL),
    (sites.hotspot_labels, sites.HOTSPOT_LABELS_SQL),
    (sites.location_pattern_vote, sites.LOCATION_PATTERN_VOTE_SQL),
    (classify.hotspot_feature_table, sites.HOTSPOT_FEATURE_TABLE_SQL),
    (profile.column_info, profile.COLUMN_INFO_SQL),
    (profile.describe_columns, profile.DESCRIBE_COLUMNS_SQL),
    (profile.null_counts, profile.NULL_COUNTS_SQL),
    (profile.value_counts, profile.VALUE_COUNTS_SQL),
    (profile.distinct_counts, profile.DISTINCT_COUNTS_SQL),
    (profile.top_values, profile.TOP_VALUES_SQL),
    (profile.id_histograms, profile.ID_HISTOGRAMS_SQL),
    (profile.earliest_incidents, profile.EARLIEST_INCIDENTS_SQL),
    (profile.officer_workload, profile.OFFICER_WORKLOAD_SQL),
    (profile.calendar_features, profile.CALENDAR_FEATURES_SQL),
    (profile.day_part_counts, profile.DAY_PART_COUNTS_SQL),
    (profile.hour_distribution, profile.HOUR_DISTRIBUTION_SQL),
    (profile.weekday_distribution, profile.WEEKDAY_DISTRIBUTION_SQL),
    (profile.modal_values, profile.MODAL_VALUES_SQL),
    (profile.non_numeric_offence_codes, profile.NON_NUMERIC_OFFENCE_CODES_SQL),
    (profile.incident_summary_statistics, profile.INCIDENT_SUMMARY_STATISTICS_SQL),
    (series.network_daily_counts, series.NETWORK_DAILY_COUNTS_SQL),
    (series.daily_counts_by_location, series.DAILY_COUNTS_BY_LOCATION_SQL),
    (series.weekly_counts_top_locations, series.WEEKLY_COUNTS_TOP_LOCATIONS_SQL),
    (series.history_bounds, series.HISTORY_BOUNDS_SQL),
    (series.trailing_history, series.TRAILING_HISTORY_SQL),
    (series.network_decomposition, series.NETWORK_DECOMPOSITION_SQL),
    (series.location_decomposition, series.LOCATION_DECOMPOSITION_SQL),
    (series.decomposition_summary, series.DECOMPOSITION_SUMMARY_SQL),
    (series.unusual_days, series.UNUSUAL_DAYS_SQL),
    (series.hourly_offence_counts, series.HOURLY_OFFENCE_COUNTS_SQL),
    (series.peak_hours_by_location, series.PEAK_HOURS_BY_LOCATION_SQL),
    (classify.random_test_split, classify.RANDOM_TEST_SPLIT_SQL),
    (classify.target_label_dictionary, classify.TARGET_LABEL_DICTIONARY_SQL),
    (classify.validate_hotspot_queries, classify.VALIDATE_HOTSPOT_QUERIES_SQL),
    (classify.resolve_time_scenarios, classify.RESOLVE_TIME_SCENARIOS_SQL),
    (classify.confusion_matrix_hourly_mode, classify.CONFUSION_MATRIX_HOURLY_MODE_SQL),
    (classify.classification_report_hourly_mode, classify.CLASSIFICATION_REPORT_HOURLY_MODE_SQL),
    (classify.accuracy_by_split_hourly_mode, classify.ACCURACY_BY_SPLIT_HOURLY_MODE_SQL),
    (forecast.build_forecast_features, forecast.BUILD_FORECAST_FEATURES_SQL),
    (forecast.forecast_scaler_statistics, forecast.FORECAST_SCALER_STATISTICS_SQL),
    (forecast.forecast_request_dates, forecast.FORECAST_REQUEST_DATES_SQL),
    (forecast.asof_lag_features, forecast.ASOF_LAG_FEATURES_SQL),
    (forecast.holdout_error_metrics, forecast.HOLDOUT_ERROR_METRICS_SQL),
    (forecast.issued_forecast_accuracy, forecast.ISSUED_FORECAST_ACCURACY_SQL),
    (outlook.rule_based_daily_outlook, outlook.RULE_BASED_DAILY_OUTLOOK_SQL),
    (outlook.pattern_daily_outlook, outlook.PATTERN_DAILY_OUTLOOK_SQL),
    (outlook.dashboard_display_feed, outlook.DASHBOARD_DISPLAY_FEED_SQL),
    (forecast.forecast_history_completeness, forecast.FORECAST_HISTORY_COMPLETENESS_SQL),
    (associations.column_associations, associations.COLUMN_ASSOCIATIONS_SQL),
    (associations.site_box_plots, associations.SITE_BOX_PLOTS_SQL),
    (validity.reports_during_forecasts, validity.REPORTS_DURING_FORECASTS_SQL),
    (series.rolling_statistics, series.ROLLING_STATISTICS_SQL),
    (sites.site_risk_history, sites.SITE_RISK_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_reference_sql(spark, job, sql, folder):
    tables = data_dir(folder)
    assert_same(job(spark, tables), sql, tables)
