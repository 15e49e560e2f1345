"""Every batch job by name, for the command line and for schedulers that call jobs by name."""

from __future__ import annotations

from tributary.plans import codec, documents, monitoring, ordering, produce, progress, registry, routing, schemas, topics

JOBS = {
    # frames, codecs and schemas
    "unframe_values": monitoring.unframe_values,
    "frame_values": monitoring.frame_values,
    "quarantine_bad_frames": monitoring.quarantine_bad_frames,
    "decode_error_summary": monitoring.decode_error_summary,
    "schema_usage": monitoring.schema_usage,
    "tag_schema": schemas.tag_schema,
    "latest_schema_per_subject": schemas.latest_schema_per_subject,
    "schema_compatibility": schemas.schema_compatibility,
    "decode_evolved": codec.decode_evolved,
    "encode_protobuf_bare": codec.encode_protobuf_bare,
    # decoding and landing
    "project_event": codec.project_event,
    "filter_valid": codec.filter_valid,
    "unwrap_or_drop": codec.unwrap_or_drop,
    "user_records_dropped": codec.unwrap_dropped_counts,
    "consume_sensor_readings": codec.consume_sensor_readings,
    "consume_mixed_records": codec.consume_mixed_records,
    "sensor_reading_timeline": codec.sensor_reading_timeline,
    "latest_reading_per_device": codec.latest_reading_per_device,
    "sensor_outages": codec.sensor_outages,
    "people_from_log": codec.people_from_log,
    "land_documents_json": documents.land_documents_json,
    "land_documents_string": documents.land_documents_string,
    "land_documents_avro": documents.land_documents_avro,
    "land_documents_protobuf": documents.land_documents_protobuf,
    "landing_skip_report": documents.skipped_counts,
    # topics
    "read_topic": topics.read_topic,
    "read_topics_matching": topics.read_topics_matching,
    "log_topic_messages": topics.log_topic_messages,
    "write_topic": topics.write_topic,
    "with_headers": topics.with_headers,
    "header_values": topics.header_values,
    "with_key": topics.with_key,
    "apply_retention": topics.apply_retention,
    "ingest_http_bodies": topics.ingest_http_bodies,
    "assign_offsets": topics.assign_offsets,
    "repartition_topic": topics.repartition_topic,
    "drop_request_retries": topics.drop_request_retries,
    # producers
    "produce_sensor_readings": produce.produce_sensor_readings,
    "produce_person_records": produce.produce_person_records,
    "produce_json_people": produce.produce_json_people,
    "produce_user_json_schema": produce.produce_user_json_schema,
    "produce_avro_records": produce.produce_avro_records,
    "produce_string_records": produce.produce_string_records,
    "produce_mixed_records": produce.produce_mixed_records,
    # partitioning and routing
    "partition_by_key": routing.partition_by_key,
    "produce_reserved_partitions": routing.produce_reserved_partitions,
    "partition_fixed": routing.partition_fixed,
    "partition_spread": routing.partition_spread,
    "route_messages": routing.route_messages,
    "unrouted_messages": routing.unrouted_messages,
    "merge_streams": routing.merge_streams,
    "route_and_reorder": routing.route_and_reorder,
    # schemas from the tables and the catalog
    "publish_orders": registry.publish_orders,
    "land_registered_records": registry.land_registered_records,
    # ordering
    "reorder_by_time": ordering.reorder_by_time,
    "late_events": ordering.late_events,
    "resequence": ordering.resequence,
    "pending_sequence": ordering.pending_sequence,
    "reorder_delay_needed": ordering.reorder_delay_needed,
    "sequence_gap_report": ordering.sequence_gap_report,
    "resequence_past_lost": ordering.resequence_past_lost,
    # progress
    "read_ledger": progress.read_ledger,
    "compact_ledger": progress.compact_ledger,
    "last_processed": progress.last_processed,
    "resume_positions": progress.resume_positions,
    "commit_gap": progress.commit_gap,
    "resume_commit_offsets": progress.resume_commit_offsets,
    "skip_processed": progress.skip_processed,
    "write_with_ledger": progress.write_with_ledger,
    "read_from_offsets": progress.read_from_offsets,
    "ledger_coverage": progress.ledger_coverage,
    "resume_after_restart": progress.resume_after_restart,
    "consumer_lag": progress.consumer_lag,
    "offsets_to_commit_per_group": progress.offsets_to_commit_per_group,
    "lag_history": progress.lag_history,
    "ordered_resumable_consume": progress.ordered_resumable_consume,
    # monitoring
    "partition_skew": monitoring.partition_skew,
    "hot_key_report": monitoring.hot_key_report,
    "approx_hot_keys": monitoring.approx_hot_keys,
    "approx_distinct_keys": monitoring.approx_distinct_keys,
    "topic_volume_by_hour": monitoring.topic_volume_by_hour,
    "dedupe_redeliveries": monitoring.dedupe_redeliveries,
    "partition_end_offsets": monitoring.partition_end_offsets,
}
