"""Names of the runnable jobs, for the command line."""

from __future__ import annotations

from roadsight.plans import approx, associations, classify, forecast, ingest, outlook, profile, series, sites, stream, validity

JOBS = {
    # ingest and data quality
    "ingest_offence_reports": ingest.ingest_offence_reports,
    "quarantine_rejected_reports": ingest.quarantine_rejected_reports,
    "rejection_reason_counts": ingest.rejection_reason_counts,
    "decode_clock_times": ingest.decode_clock_times,
    "export_clean_incidents_csv": ingest.export_clean_incidents_csv,
    "upsert_report_revisions": stream.upsert_report_revisions,
    # profiling
    "profile_raw_reports": profile.profile_raw_reports,
    "column_info": profile.column_info,
    "describe_columns": profile.describe_columns,
    "null_counts": profile.null_counts,
    "value_counts": profile.value_counts,
    "distinct_counts": profile.distinct_counts,
    "top_values": profile.top_values,
    "id_histograms": profile.id_histograms,
    "earliest_incidents": profile.earliest_incidents,
    "officer_workload": profile.officer_workload,
    "calendar_features": profile.calendar_features,
    "day_part_counts": profile.day_part_counts,
    "hour_distribution": profile.hour_distribution,
    "weekday_distribution": profile.weekday_distribution,
    "modal_values": profile.modal_values,
    "non_numeric_offence_codes": profile.non_numeric_offence_codes,
    "incident_summary_statistics": profile.incident_summary_statistics,
    "column_associations": associations.column_associations,
    "site_box_plots": associations.site_box_plots,
    # sites
    "location_risk_ranking": sites.location_risk_ranking,
    "hotspot_threshold": sites.hotspot_threshold,
    "top_risk_locations": sites.top_risk_locations,
    "location_risk_bands": sites.location_risk_bands,
    "hotspot_labels": sites.hotspot_labels,
    "location_pattern_vote": sites.location_pattern_vote,
    "site_risk_history": sites.site_risk_history,
    # series
    "network_daily_counts": series.network_daily_counts,
    "daily_counts_by_location": series.daily_counts_by_location,
    "weekly_counts_top_locations": series.weekly_counts_top_locations,
    "history_bounds": series.history_bounds,
    "trailing_history": series.trailing_history,
    "network_decomposition": series.network_decomposition,
    "location_decomposition": series.location_decomposition,
    "decomposition_summary": series.decomposition_summary,
    "rolling_statistics": series.rolling_statistics,
    "unusual_days": series.unusual_days,
    "hourly_offence_counts": series.hourly_offence_counts,
    "peak_hours_by_location": series.peak_hours_by_location,
    # classifiers
    "random_test_split": classify.random_test_split,
    "target_label_dictionary": classify.target_label_dictionary,
    "hotspot_feature_table": classify.hotspot_feature_table,
    "train_hotspot_classifier": classify.train_hotspot_classifier,
    "validate_hotspot_queries": classify.validate_hotspot_queries,
    "score_hotspot_queries": classify.score_hotspot_queries,
    "train_target_classifiers": classify.train_target_classifiers,
    "target_classifier_report": classify.target_classifier_report,
    "resolve_time_scenarios": classify.resolve_time_scenarios,
    "predict_time_scenarios": classify.predict_time_scenarios,
    "hourly_load_curve": classify.hourly_load_curve,
    "feature_importance_report": classify.feature_importance_report,
    "hours_from_importances": classify.hours_from_importances,
    "confusion_matrix_hourly_mode": classify.confusion_matrix_hourly_mode,
    "classification_report_hourly_mode": classify.classification_report_hourly_mode,
    "accuracy_by_split_hourly_mode": classify.accuracy_by_split_hourly_mode,
    "train_joint_classifier": classify.train_joint_classifier,
    "save_and_reload_models": classify.save_and_reload_models,
    # forecasting
    "build_forecast_features": forecast.build_forecast_features,
    "forecast_scaler_statistics": forecast.forecast_scaler_statistics,
    "forecast_request_dates": forecast.forecast_request_dates,
    "asof_lag_features": forecast.asof_lag_features,
    "train_daily_forecaster": forecast.train_daily_forecaster,
    "fit_series_networks": forecast.fit_series_networks,
    "forecaster_backtest": forecast.forecaster_backtest,
    "serve_forecast_requests": forecast.serve_forecast_requests,
    "holdout_error_metrics": forecast.holdout_error_metrics,
    "issued_forecast_accuracy": forecast.issued_forecast_accuracy,
    "series_network_backtest": forecast.series_network_backtest,
    "forecaster_loss_history": forecast.forecaster_loss_history,
    # outlook
    "rule_based_daily_outlook": outlook.rule_based_daily_outlook,
    "pattern_daily_outlook": outlook.pattern_daily_outlook,
    "daily_risk_outlook": outlook.daily_risk_outlook,
    "train_linear_forecasters": forecast.train_linear_forecasters,
    "choose_series_forecaster": forecast.choose_series_forecaster,
    "forecast_history_completeness": forecast.forecast_history_completeness,
    "reports_during_forecasts": validity.reports_during_forecasts,
    "site_patrol_plan": outlook.site_patrol_plan,
    "dashboard_display_feed": outlook.dashboard_display_feed,
    # streaming
    "stream_ingest_offence_reports": stream.stream_ingest_offence_reports,
    "stream_daily_location_counts": stream.stream_daily_location_counts,
    "stream_location_risk": stream.stream_location_risk,
    "stream_rejection_counts": stream.stream_rejection_counts,
    "stream_hourly_counts": stream.stream_hourly_counts,
    "incident_cube": stream.incident_cube,
    # bounded-error estimates
    "approx_distinct_officers_per_location": approx.approx_distinct_officers_per_location,
    "approx_hotspot_threshold": approx.approx_hotspot_threshold,
    "approx_column_quartiles": approx.approx_column_quartiles,
    "approx_top_offence_codes": approx.approx_top_offence_codes,
}
