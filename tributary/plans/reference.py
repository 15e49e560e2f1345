"""Reference SQL for the jobs whose result plain SQL can state.

Each entry maps a job name to the job and a DuckDB query over the same
tables (registered as views under their table names).  The SQL lives beside
each job; this table only collects it so the test suite can compare the two.
Jobs that decode Protobuf or Avro, hash keys or estimate are checked against
plain-Python versions in the tests instead.
"""

from __future__ import annotations

from tributary.plans import monitoring, ordering, produce, progress, routing, schemas, topics

REFERENCE_SQL = {
    "partition_skew": (monitoring.partition_skew, monitoring.PARTITION_SKEW_SQL),
    "hot_key_report": (monitoring.hot_key_report, monitoring.HOT_KEY_REPORT_SQL),
    "topic_volume_by_hour": (monitoring.topic_volume_by_hour, monitoring.TOPIC_VOLUME_BY_HOUR_SQL),
    "dedupe_redeliveries": (monitoring.dedupe_redeliveries, monitoring.DEDUPE_REDELIVERIES_SQL),
    "partition_end_offsets": (monitoring.partition_end_offsets, monitoring.PARTITION_END_OFFSETS_SQL),
    "decode_error_summary": (monitoring.decode_error_summary, monitoring.DECODE_ERROR_SUMMARY_SQL),
    "schema_usage": (monitoring.schema_usage, monitoring.SCHEMA_USAGE_SQL),
    "unframe_values": (monitoring.unframe_values, monitoring.UNFRAME_VALUES_SQL),
    "quarantine_bad_frames": (monitoring.quarantine_bad_frames, monitoring.QUARANTINE_BAD_FRAMES_SQL),
    "frame_values": (monitoring.frame_values, monitoring.FRAME_VALUES_SQL),
    "tag_schema": (schemas.tag_schema, schemas.TAG_SCHEMA_SQL),
    "latest_schema_per_subject": (schemas.latest_schema_per_subject, schemas.LATEST_SCHEMA_PER_SUBJECT_SQL),
    "read_topic": (topics.read_topic, topics.READ_TOPIC_SQL),
    "read_topics_matching": (topics.read_topics_matching, topics.READ_TOPICS_MATCHING_SQL),
    "with_key": (topics.with_key, topics.WITH_KEY_SQL),
    "apply_retention": (topics.apply_retention, topics.APPLY_RETENTION_SQL),
    "header_values": (topics.header_values, topics.HEADER_VALUES_SQL),
    "assign_offsets": (topics.assign_offsets, topics.ASSIGN_OFFSETS_SQL),
    "partition_fixed": (routing.partition_fixed, routing.PARTITION_FIXED_SQL),
    "merge_streams": (routing.merge_streams, routing.MERGE_STREAMS_SQL),
    "produce_string_records": (produce.produce_string_records, produce.PRODUCE_STRING_RECORDS_SQL),
    "read_ledger": (progress.read_ledger, progress.READ_LEDGER_SQL),
    "last_processed": (progress.last_processed, progress.LAST_PROCESSED_SQL),
    "resume_positions": (progress.resume_positions, progress.RESUME_POSITIONS_SQL),
    "commit_gap": (progress.commit_gap, progress.COMMIT_GAP_SQL),
    "skip_processed": (progress.skip_processed, progress.SKIP_PROCESSED_SQL),
    "write_with_ledger": (progress.write_with_ledger, progress.WRITE_WITH_LEDGER_SQL),
    "read_from_offsets": (progress.read_from_offsets, progress.READ_FROM_OFFSETS_SQL),
    "ledger_coverage": (progress.ledger_coverage, progress.LEDGER_COVERAGE_SQL),
    "resume_after_restart": (progress.resume_after_restart, progress.RESUME_AFTER_RESTART_SQL),
    "consumer_lag": (progress.consumer_lag, progress.CONSUMER_LAG_SQL),
    "resume_commit_offsets": (progress.resume_commit_offsets, progress.RESUME_COMMIT_OFFSETS_SQL),
    "offsets_to_commit_per_group": (progress.offsets_to_commit_per_group, progress.OFFSETS_TO_COMMIT_PER_GROUP_SQL),
    "lag_history": (progress.lag_history, progress.LAG_HISTORY_SQL),
    "compact_ledger": (progress.compact_ledger, progress.COMPACT_LEDGER_SQL),
    "reorder_delay_needed": (ordering.reorder_delay_needed, ordering.REORDER_DELAY_NEEDED_SQL),
    "drop_request_retries": (topics.drop_request_retries, topics.DROP_REQUEST_RETRIES_SQL),
}
