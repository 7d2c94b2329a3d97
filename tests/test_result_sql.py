"""Each job against the SQL statement of its result, run by DuckDB over the same stored tables."""

import pytest

from eventloom.plans import feeds, feeds_sql, logs, logs_sql, records, records_sql
from eventloom.testing import compare

CASES = {
    "source_conform": (feeds.source_conform, feeds_sql.SOURCE_CONFORM),
    "union_streams": (feeds.union_streams, feeds_sql.UNION_STREAMS),
    "keyed_tumbling_window": (feeds.keyed_tumbling_window, feeds_sql.KEYED_TUMBLING_WINDOW),
    "feed_validate": (feeds.feed_validate, feeds_sql.FEED_VALIDATE),
    "timestamp_normalize": (feeds.timestamp_normalize, feeds_sql.TIMESTAMP_NORMALIZE),
    "merge_ordered": (feeds.merge_ordered, feeds_sql.MERGE_ORDERED),
    "merged_timeline": (feeds.merged_timeline, feeds_sql.MERGE_ORDERED),
    "invalid_feed_rows": (feeds.invalid_feed_rows, feeds_sql.FEED_VALIDATE),
    "late_rows": (feeds.late_rows, feeds_sql.LATE_ROW_REPORT),
    "output_tap_lines": (lambda spark, d: feeds.output_tap_lines(spark, d).select("vin", "eventTime", "message"),
                         feeds_sql.STAGE_AUDIT_TAP_OUTPUT),
    "merge_ordered_range": (feeds.merge_ordered_range, feeds_sql.MERGE_ORDERED_RANGE),
    "merge_ordered_upsert": (feeds.merge_ordered_upsert, feeds_sql.MERGE_ORDERED),
    "drain_sink": (feeds.drain_sink, feeds_sql.DRAIN_SINK),
    "dedup_last_wins": (feeds.dedup_last_wins, feeds_sql.DEDUP_LAST_WINS),
    "dedup_losers": (feeds.dedup_losers, feeds_sql.DEDUP_LOSERS),
    "dedup_loss_by_feed": (feeds.dedup_loss_by_feed, feeds_sql.DEDUP_LOSS_BY_FEED),
    "window_sequence": (feeds.window_sequence, feeds_sql.WINDOW_SEQUENCE),
    "window_sort": (feeds.window_sort, feeds_sql.WINDOW_SORT),
    "window_distinct_count": (feeds.window_distinct_count, feeds_sql.WINDOW_DISTINCT_COUNT),
    "window_size_histogram": (feeds.window_size_histogram, feeds_sql.WINDOW_SIZE_HISTOGRAM),
    "window_size_tap": (feeds.window_size_tap, feeds_sql.WINDOW_SIZE_TAP),
    "stage_audit_tap": (feeds.stage_audit_tap, feeds_sql.STAGE_AUDIT_TAP),
    "stage_audit_tap_output": (feeds.stage_audit_tap_output, feeds_sql.STAGE_AUDIT_TAP_OUTPUT),
    "watermark_bounded": (feeds.watermark_bounded, feeds_sql.WATERMARK_BOUNDED),
    "late_row_report": (feeds.late_row_report, feeds_sql.LATE_ROW_REPORT),
    "late_rows_by_feed": (feeds.late_rows_by_feed, feeds_sql.LATE_ROWS_BY_FEED),
    "late_rows_by_vehicle": (feeds.late_rows_by_vehicle, feeds_sql.LATE_ROWS_BY_VEHICLE),
    "vehicle_trips": (feeds.vehicle_trips, feeds_sql.VEHICLE_TRIPS),
    "vehicle_state_timeline": (feeds.vehicle_state_timeline, feeds_sql.VEHICLE_STATE_TIMELINE),
    "audit_log_roundtrip": (feeds.audit_log_roundtrip, feeds_sql.AUDIT_LOG_ROUNDTRIP),
    "feed_clock_offset": (feeds.feed_clock_offset, feeds_sql.FEED_CLOCK_OFFSET),
    "feed_outages": (feeds.feed_outages, feeds_sql.FEED_OUTAGES),
    "external_stream_cutover_check": (feeds.external_stream_cutover_check, records_sql.EXTERNAL_STREAM_CUTOVER_CHECK),
    "log_latency_by_hour": (logs.log_latency_by_hour, logs_sql.LOG_LATENCY_BY_HOUR),
    "log_merge_replay_check": (logs.log_merge_replay_check, logs_sql.LOG_MERGE_REPLAY_CHECK),
    "watermark_delay_sweep": (feeds.watermark_delay_sweep, feeds_sql.WATERMARK_DELAY_SWEEP),
    "window_close_latency": (feeds.window_close_latency, feeds_sql.WINDOW_CLOSE_LATENCY),
    "out_of_order_rows": (feeds.out_of_order_rows, feeds_sql.OUT_OF_ORDER_ROWS),
    "running_distance": (feeds.running_distance, feeds_sql.RUNNING_DISTANCE),
    "bounded_running_total": (feeds.bounded_running_total, feeds_sql.BOUNDED_RUNNING_TOTAL),
    "event_time_assign": (records.event_time_assign, records_sql.EVENT_TIME_ASSIGN),
    "json_corrupt_quarantine": (records.json_corrupt_quarantine, records_sql.JSON_CORRUPT_QUARANTINE),
    "rejected_records": (records.rejected_records, records_sql.JSON_CORRUPT_QUARANTINE),
    "json_sent_time_normalize": (records.json_sent_time_normalize, records_sql.JSON_SENT_TIME_NORMALIZE),
    "json_records_typed": (records.json_records_typed, records_sql.JSON_STREAM_INGEST),
    "merge_ordered_json_backfill": (records.merge_ordered_json_backfill, records_sql.MERGE_ORDERED_JSON_BACKFILL),
    "log_marker_filter": (logs.log_marker_filter, logs_sql.LOG_MARKER_FILTER),
    "log_field_extract": (logs.log_field_extract, logs_sql.LOG_FIELD_EXTRACT),
    "ordered_limit": (logs.ordered_limit, logs_sql.ORDERED_LIMIT),
    "log_input_trace": (logs.log_input_trace, logs_sql.LOG_INPUT_TRACE),
    "log_output_trace": (logs.log_output_trace, logs_sql.LOG_OUTPUT_TRACE),
    "log_window_trace": (logs.log_window_trace, logs_sql.LOG_WINDOW_TRACE),
    "log_window_sizes": (logs.log_window_sizes, logs_sql.LOG_WINDOW_SIZES),
    "log_input_output_diff": (logs.log_input_output_diff, logs_sql.LOG_INPUT_OUTPUT_DIFF),
    "log_output_duplicates": (logs.log_output_duplicates, logs_sql.LOG_OUTPUT_DUPLICATES),
    "log_parse_all": (logs.log_parse_all, logs_sql.LOG_PARSE_ALL),
    "parsed_log": (logs.parsed_log, logs_sql.LOG_PARSE_ALL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, sf001, name):
    job, sql = CASES[name]
    ok, msg = compare(job(spark, sf001), sf001, sql)
    assert ok, msg


# The small copy of the tables with nulls, repeated rows and repeated keys.
ODD_CASES = sorted(CASES)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_result_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    ok, msg = compare(job(spark, odd_dir), odd_dir, sql)
    assert ok, msg
