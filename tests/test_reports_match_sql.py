"""Every report with a DuckDB statement of its result matches it, on small and on odd data
(nulls, repeated rows, repeated keys, odd spellings)."""

import pytest
from compare import assert_same_rows
from conftest import ODD, SMALL

from modelwright.plans import (
    log_reports,
    manifest_reports,
    name_reports,
    project_models,
    run_reports,
    source_reports,
    sql_models,
)
from modelwright.streaming import runs_hourly

PAIRS = {
    "align_by_key": (source_reports.align_by_key_frame, source_reports.ALIGN_BY_KEY_SQL),
    "align_by_key_model": (project_models.align_by_key_job, source_reports.ALIGN_BY_KEY_SQL),
    "align_by_position": (source_reports.align_by_position_job, source_reports.ALIGN_BY_POSITION_SQL),
    "pandas_batch_model": (source_reports.pandas_batch_model, source_reports.PANDAS_BATCH_MODEL_SQL),
    "pandas_group_model": (source_reports.pandas_group_model, source_reports.PANDAS_GROUP_MODEL_SQL),
    "column_arithmetic": (source_reports.column_arithmetic, source_reports.COLUMN_ARITHMETIC_SQL),
    "replace_column": (source_reports.replace_column, source_reports.REPLACE_COLUMN_SQL),
    "source_key_checks": (source_reports.source_key_checks, source_reports.SOURCE_KEY_CHECKS_SQL),
    "dedupe_source_rows": (source_reports.dedupe_source_rows, source_reports.DEDUPE_SOURCE_ROWS_SQL),
    "quarantine_bad_rows": (source_reports.quarantine_bad_rows, source_reports.QUARANTINE_BAD_ROWS_SQL),
    "value_histogram": (name_reports.value_histogram, name_reports.VALUE_HISTOGRAM_SQL),
    "log_row_counts": (log_reports.log_row_counts, log_reports.LOG_ROW_COUNTS_SQL),
    "log_error_summary": (log_reports.log_error_summary, log_reports.LOG_ERROR_SUMMARY_SQL),
    "log_lines_during_runs": (log_reports.log_lines_during_runs, log_reports.LOG_LINES_DURING_RUNS_SQL),
    "sql_scalar_functions": (log_reports.sql_scalar_functions, log_reports.SQL_SCALAR_FUNCTIONS_SQL),
    "latest_run_per_model": (run_reports.latest_run_per_model, run_reports.LATEST_RUN_PER_MODEL_SQL),
    "model_run_summary": (run_reports.model_run_summary, run_reports.MODEL_RUN_SUMMARY_SQL),
    "run_failure_rate_daily": (run_reports.run_failure_rate_daily, run_reports.RUN_FAILURE_RATE_DAILY_SQL),
    "slowest_models_top_k": (run_reports.slowest_models_top_k, run_reports.SLOWEST_MODELS_TOP_K_SQL),
    "rows_written_drift": (run_reports.rows_written_drift, run_reports.ROWS_WRITTEN_DRIFT_SQL),
    "empty_output_models": (run_reports.empty_output_models, run_reports.EMPTY_OUTPUT_MODELS_SQL),
    "invocation_summary": (run_reports.invocation_summary, run_reports.INVOCATION_SUMMARY_SQL),
    "late_arriving_runs": (run_reports.late_arriving_runs, run_reports.LATE_ARRIVING_RUNS_SQL),
    "stale_models": (run_reports.stale_models, run_reports.STALE_MODELS_SQL),
    "tables_replaced_while_read": (run_reports.tables_replaced_while_read,
                                   run_reports.TABLES_REPLACED_WHILE_READ_SQL),
    "disabled_model_runs": (run_reports.disabled_model_runs, run_reports.DISABLED_MODEL_RUNS_SQL),
    "timeout_overruns": (run_reports.timeout_overruns, run_reports.TIMEOUT_OVERRUNS_SQL),
    "tag_failure_rates": (run_reports.tag_failure_rates, run_reports.TAG_FAILURE_RATES_SQL),
    "owner_failure_rates": (run_reports.owner_failure_rates, run_reports.OWNER_FAILURE_RATES_SQL),
    "invocation_peak_concurrency": (run_reports.invocation_peak_concurrency,
                                    run_reports.INVOCATION_PEAK_CONCURRENCY_SQL),
    "relation_row_drift": (log_reports.relation_row_drift, log_reports.RELATION_ROW_DRIFT_SQL),
    "run_duration_trend": (run_reports.run_duration_trend, run_reports.RUN_DURATION_TREND_SQL),
    "run_duration_anomalies": (run_reports.run_duration_anomalies, run_reports.RUN_DURATION_ANOMALIES_SQL),
    "sql_aggregate": (run_reports.sql_aggregate, run_reports.SQL_AGGREGATE_SQL),
    "model_failure_streaks": (run_reports.model_failure_streaks, run_reports.MODEL_FAILURE_STREAKS_SQL),
    "sql_filter": (sql_models.sql_filter, sql_models.SQL_FILTER_SQL),
    "sql_join": (sql_models.sql_join, sql_models.SQL_JOIN_SQL),
    "sql_set_ops": (sql_models.sql_set_ops, sql_models.SQL_SET_OPS_SQL),
    "sql_top_k": (sql_models.sql_top_k, sql_models.SQL_TOP_K_SQL),
    "sql_window": (sql_models.sql_window, sql_models.SQL_WINDOW_SQL),
    "resolve_model_settings": (manifest_reports.resolve_model_settings, manifest_reports.RESOLVE_MODEL_SETTINGS_SQL),
    "invalid_model_settings": (manifest_reports.invalid_model_settings, manifest_reports.INVALID_MODEL_SETTINGS_SQL),
    "resolve_model_targets": (manifest_reports.resolve_model_targets, manifest_reports.RESOLVE_MODEL_TARGETS_SQL),
    "models_by_tag": (manifest_reports.models_by_tag, manifest_reports.MODELS_BY_TAG_SQL),
    "build_view_model": (project_models.build_view_model, project_models.BUILD_VIEW_MODEL_SQL),
    "build_table_model": (project_models.build_table_model, project_models.BUILD_TABLE_MODEL_SQL),
    "build_python_model": (project_models.build_python_model, project_models.BUILD_PYTHON_MODEL_SQL),
    "build_python_model_with_import": (project_models.build_python_model_with_import,
                                       project_models.BUILD_PYTHON_MODEL_WITH_IMPORT_SQL),
    "build_python_model_function_import": (project_models.build_python_model_function_import,
                                           project_models.BUILD_PYTHON_MODEL_FUNCTION_IMPORT_SQL),
    "config_parameter": (project_models.config_parameter, project_models.CONFIG_PARAMETER_SQL),
    "switch_table_to_view": (project_models.switch_table_to_view, project_models.BUILD_TABLE_MODEL_SQL),
    "failed_rebuild_keeps_table": (project_models.failed_rebuild_keeps_table, project_models.BUILD_TABLE_MODEL_SQL),
    "none_result_keeps_table": (project_models.none_result_keeps_table, project_models.BUILD_TABLE_MODEL_SQL),
    "overwrite_with_fewer_columns": (project_models.overwrite_with_fewer_columns,
                                     project_models.OVERWRITE_WITH_FEWER_COLUMNS_SQL),
    "row_count_metrics": (project_models.row_count_metrics, project_models.ROW_COUNT_METRICS_SQL),
    "zero_column_result": (project_models.zero_column_result, project_models.ZERO_COLUMN_RESULT_SQL),
    "manifest_snapshot": (project_models.manifest_snapshot, project_models.MANIFEST_SNAPSHOT_SQL),
    "pandas_style_model": (project_models.pandas_style_model, project_models.PANDAS_STYLE_MODEL_SQL),
    "read_ref_chain": (project_models.read_ref_chain, project_models.READ_REF_CHAIN_SQL),
    "scan_relation": (project_models.scan_relation, project_models.SCAN_RELATION_SQL),
    "run_model_project": (project_models.run_model_project, project_models.RUN_MODEL_PROJECT_SQL),
    "read_source": (project_models.read_source, project_models.SCAN_RELATION_SQL),
    "aliased_target": (project_models.aliased_target, project_models.SCAN_RELATION_SQL),
    "zero_row_result": (project_models.zero_row_result, project_models.ZERO_ROW_RESULT_SQL),
    "sql_projection": (project_models.sql_projection, project_models.SQL_PROJECTION_SQL),
}


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql(spark, name, data_dir):
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_hourly_sql_is_a_batch_statement_of_the_stream():
    assert "count(DISTINCT run_id)" in runs_hourly.RUNS_HOURLY_SQL
