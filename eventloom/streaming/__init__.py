"""Structured Streaming jobs: the merge (watermark after the union or per feed), the JSON
record stream, late-row filtering, per-window streams and a counting sink."""

from eventloom.streaming.jobs import (
    dedup_last_wins_stream, drain_sink_stream, json_backfill_then_stream, json_stream_ingest, late_data_drop,
    merge_ordered_feed_watermark, merge_ordered_json_stream, merge_ordered_stream, merge_stream_audit_log,
    merge_stream_late_repair, union_streams_stream, vehicle_latest_stream, vehicle_trips_stream, window_distinct_count_stream,
    window_sort_stream,
)

__all__ = [
    "dedup_last_wins_stream", "drain_sink_stream", "json_backfill_then_stream", "json_stream_ingest", "late_data_drop",
    "merge_ordered_feed_watermark", "merge_ordered_json_stream", "merge_ordered_stream", "merge_stream_audit_log",
    "merge_stream_late_repair", "union_streams_stream", "vehicle_latest_stream", "vehicle_trips_stream", "window_distinct_count_stream",
    "window_sort_stream",
]
