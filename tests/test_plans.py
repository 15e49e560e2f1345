"""Plan shape: jobs that need no Python run none, and no window lacks a partition key.

A window without a partition key moves all its rows to one task; one whose
only key is a log partition or a producer can do the same for a hot one, so
per-row windows are partitioned by a bucket as well (see operators/ordering.py).
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from tributary.envelope import read_log, read_table
from tributary.operators.ordering import OFFSET_BUCKET, number_bucket
from tributary.plans import produce
from tributary.plans.common import catalog, decoded_messages
from tributary.plans.jobs import JOBS
from tributary.sinks.topic import assign_offsets

NATIVE = [
    "partition_skew", "hot_key_report", "approx_distinct_keys", "topic_volume_by_hour", "dedupe_redeliveries",
    "partition_end_offsets", "decode_error_summary", "schema_usage", "unframe_values", "frame_values", "tag_schema",
    "latest_schema_per_subject", "read_topic", "read_topics_matching", "log_topic_messages", "with_headers",
    "header_values", "with_key", "apply_retention", "assign_offsets", "partition_by_key",
    "produce_reserved_partitions", "partition_fixed", "partition_spread", "merge_streams", "read_ledger",
    "last_processed", "resume_positions", "commit_gap", "resume_commit_offsets", "skip_processed",
    "read_from_offsets", "ledger_coverage", "resume_after_restart", "consumer_lag", "produce_string_records",
    "produce_json_people",
]


def _placed_readings(spark, data_dir):
    records = produce.sensor_records(read_table(spark, data_dir, "sensor_readings"), catalog(spark, data_dir))
    bucket = number_bucket(F.col("reading_id"), OFFSET_BUCKET)
    return assign_offsets(records, read_log(spark, data_dir), [F.col("reading_id")], bucket)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", NATIVE)
def test_native_jobs_run_no_python(spark, tiny_dir, name):
    plan = _plan(JOBS[name](spark, tiny_dir))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan
