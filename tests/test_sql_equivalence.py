"""Each query equals its equivalent SQL (run by DuckDB) on the sample tables."""

from __future__ import annotations

import pytest

from wardline.plans import queries as q
from wardline.plans import sql as ref
from tests.conftest import assert_same_rows, data_dir, duck

PAIRS = {
    "stg_ed_events": (q.stg_ed_events, ref.STG_ED_EVENTS_SQL),
    "normalize_events": (q.normalize_events, ref.NORMALIZE_EVENTS_SQL),
    "dedup_latest": (q.dedup_latest, ref.DEDUP_LATEST_SQL),
    "exclude_test_data": (q.exclude_test_data, ref.EXCLUDE_TEST_DATA_SQL),
    "dim_patient": (q.dim_patient, ref.DIM_PATIENT_SQL),
    "scd2_current_flag": (q.scd2_current_flag, ref.SCD2_CURRENT_FLAG_SQL),
    "scd2_null_safe": (q.scd2_null_safe, ref.SCD2_NULL_SAFE_SQL),
    "patient_name_changes": (q.patient_name_changes, ref.PATIENT_NAME_CHANGES_SQL),
    "patient_as_of": (q.patient_as_of, ref.PATIENT_AS_OF_SQL),
    "fact_ed_events": (q.fact_ed_events, ref.FACT_ED_EVENTS_SQL),
    "point_in_time_half_open": (q.point_in_time_half_open, ref.POINT_IN_TIME_HALF_OPEN_SQL),
    "fact_ed_attendances": (q.fact_ed_attendances, ref.FACT_ED_ATTENDANCES_SQL),
    "attendance_snapshot_as_of": (q.attendance_snapshot_as_of, ref.ATTENDANCE_SNAPSHOT_AS_OF_SQL),
    "attendance_spine": (q.attendance_spine, ref.ATTENDANCE_SPINE_SQL),
    "milestone_pivot": (q.milestone_pivot, ref.MILESTONE_PIVOT_SQL),
    "milestone_modified_ts": (q.milestone_modified_ts, ref.MILESTONE_MODIFIED_TS_SQL),
    "latest_arrival": (q.latest_arrival, ref.LATEST_ARRIVAL_SQL),
    "latest_triage": (q.latest_triage, ref.LATEST_TRIAGE_SQL),
    "latest_review": (q.latest_review, ref.LATEST_REVIEW_SQL),
    "latest_discharge": (q.latest_discharge, ref.LATEST_DISCHARGE_SQL),
    "discharge_any_method": (q.discharge_any_method, ref.DISCHARGE_ANY_METHOD_SQL),
    "milestone_revisions": (q.milestone_revisions, ref.MILESTONE_REVISIONS_SQL),
    "event_lineage": (q.event_lineage, ref.EVENT_LINEAGE_SQL),
    "scan_json_lines": (q.scan_json_lines, ref.SCAN_JSON_LINES_SQL),
    "coerce_schema": (q.coerce_schema, ref.COERCE_SCHEMA_SQL),
    "split_quarantine": (q.split_quarantine, ref.SPLIT_QUARANTINE_SQL),
    "quarantine_long_strings": (q.quarantine_long_strings, ref.QUARANTINE_LONG_STRINGS_SQL),
    "validate_event_type": (q.validate_event_type, ref.VALIDATE_EVENT_TYPE_SQL),
    "discover_new_files": (q.discover_new_files, ref.DISCOVER_NEW_FILES_SQL),
    "check_batch_guards": (q.check_batch_guards, ref.CHECK_BATCH_GUARDS_SQL),
    "convert_landing_files": (q.convert_landing_files, ref.CONVERT_LANDING_FILES_SQL),
    "sink_parquet_by_date": (q.sink_parquet_by_date, ref.SINK_PARQUET_BY_DATE_SQL),
    "sink_quarantine": (q.sink_quarantine, ref.SINK_QUARANTINE_SQL),
    "commit_file_ledger": (q.commit_file_ledger, ref.COMMIT_FILE_LEDGER_SQL),
    "replay_quarantine": (q.replay_quarantine, ref.REPLAY_QUARANTINE_SQL),
    "scan_parquet_partition": (q.scan_parquet_partition, ref.SCAN_PARQUET_PARTITION_SQL),
    "load_file_inventory": (q.load_file_inventory, ref.LOAD_FILE_INVENTORY_SQL),
    "stamp_lineage": (q.stamp_lineage, ref.STAMP_LINEAGE_SQL),
    "append_raw": (q.append_raw, ref.APPEND_RAW_SQL),
    "load_converted_files": (q.load_converted_files, ref.LOAD_CONVERTED_FILES_SQL),
    "reconcile_by_file": (q.reconcile_by_file, ref.RECONCILE_BY_FILE_SQL),
    "incremental_merge": (q.incremental_merge, ref.INCREMENTAL_MERGE_SQL),
    "scheduled_ed_refresh": (q.scheduled_ed_refresh, ref.SCHEDULED_ED_REFRESH_SQL),
    "resume_after_stop": (q.resume_after_stop, ref.RESUME_AFTER_STOP_SQL),
    "build_ed_marts": (q.build_ed_marts, ref.BUILD_ED_MARTS_SQL),
    "check_not_null": (q.check_not_null, ref.CHECK_NOT_NULL_SQL),
    "check_unique": (q.check_unique, ref.CHECK_UNIQUE_SQL),
    "check_not_empty": (q.check_not_empty, ref.CHECK_NOT_EMPTY_SQL),
    "check_discharge_order": (q.check_discharge_order, ref.CHECK_DISCHARGE_ORDER_SQL),
    "check_no_future_events": (q.check_no_future_events, ref.CHECK_NO_FUTURE_EVENTS_SQL),
    "check_report": (q.check_report, ref.CHECK_REPORT_SQL),
    "error_log": (q.error_log, ref.ERROR_LOG_SQL),
    "daily_attendance_summary": (q.daily_attendance_summary, ref.DAILY_ATTENDANCE_SUMMARY_SQL),
    "union_batches": (q.union_batches, ref.UNION_BATCHES_SQL),
    "hourly_occupancy": (q.hourly_occupancy, ref.HOURLY_OCCUPANCY_SQL),
    "reconcile_landing_to_raw": (q.reconcile_landing_to_raw, ref.RECONCILE_LANDING_TO_RAW_SQL),
    "attendance_pathways": (q.attendance_pathways, ref.ATTENDANCE_PATHWAYS_SQL),
    "patient_reattendances": (q.patient_reattendances, ref.PATIENT_REATTENDANCES_SQL),
    "retire_mart_versions": (q.retire_mart_versions, ref.RETIRE_MART_VERSIONS_SQL),
    "attendance_change_feed": (q.attendance_change_feed, ref.ATTENDANCE_CHANGE_FEED_SQL),
    "delivery_effects": (q.delivery_effects, ref.DELIVERY_EFFECTS_SQL),
    "materialize_view": (q.materialize_view, ref.MATERIALIZE_VIEW_SQL),
    "compact_raw_table": (q.compact_raw_table, ref.COMPACT_RAW_TABLE_SQL),
    "attendance_versions": (q.attendance_versions, ref.ATTENDANCE_VERSIONS_SQL),
    "arrival_count_revisions": (q.arrival_count_revisions, ref.ARRIVAL_COUNT_REVISIONS_SQL),
    "latency_target_report": (q.latency_target_report, ref.LATENCY_TARGET_REPORT_SQL),
    "patient_version_attendances": (q.patient_version_attendances, ref.PATIENT_VERSION_ATTENDANCES_SQL),
}



@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_equivalent_sql(spark, name, sample):
    query, sql = PAIRS[name]
    assert_same_rows(query(spark, data_dir(sample)), duck(sample).execute(sql).fetchall())
