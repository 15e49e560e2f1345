"""Monitoring jobs: volumes, skew, hot keys, redeliveries, frame health, schema use.

* ``partition_skew``         largest partition's share against an even split
* ``hot_key_report``         per topic, the key with most records
* ``approx_hot_keys``        heavy hitters in one bounded-memory pass
* ``approx_distinct_keys``   HyperLogLog estimate of distinct keys per topic
* ``topic_volume_by_hour``   records and value bytes per topic and hour
* ``dedupe_redeliveries``    positions delivered more than once
* ``partition_end_offsets``  earliest and end offsets, records and holes
* ``decode_error_summary``   frame-check outcomes per topic
* ``schema_usage``           records per schema id and topic
* ``unframe_values``         schema id, header length and payload of each frame
* ``quarantine_bad_frames``  frames that fail a check, written aside
* ``frame_values``           Protobuf frames rewritten to the long header form
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.envelope import UNFRAMED_TOPICS, read_log
from tributary.functions.frame import INDEX_LONG, binary_lit, catalog_ids, frame, schema_id_of, unframe
from tributary.operators import monitoring
from tributary.plans.common import catalog, topic_records
from tributary.sinks.tables import read_stored, write_table
from tributary.session import run_dir


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: partitions, records, largest partition and its share against an even split."""
    return monitoring.partition_skew(topic_records(spark, data_dir, None, []))


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: the key with the most records and its share of the topic's keyed records."""
    keyed = topic_records(spark, data_dir, None, ["key"], where=F.col("key").isNotNull())
    return monitoring.hot_key_report(keyed)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with at least 1% of keyed deliveries, counts within 0.5% of all keyed rows."""
    return monitoring.approx_hot_keys(read_log(spark, data_dir).where(F.col("key").isNotNull()))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: HyperLogLog estimate of distinct keys (1% relative standard deviation)."""
    return monitoring.approx_distinct_keys(read_log(spark, data_dir).select("topic", "key"))


def topic_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and value bytes per topic and event-time hour."""
    records = topic_records(spark, data_dir, None, ["timestamp", F.octet_length("value").alias("value_len")])
    return monitoring.topic_volume_by_hour(records)


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions delivered more than once, with the number of deliveries."""
    return monitoring.redeliveries(read_log(spark, data_dir).select("topic", "partition", "offset"))


def partition_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: earliest and end offsets, records held and offset holes."""
    return monitoring.partition_end_offsets(topic_records(spark, data_dir, None, []))


def _framed(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    records = topic_records(spark, data_dir, None, columns)
    return records.where(~F.col("topic").isin(list(UNFRAMED_TOPICS)))


def decode_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic and frame-check outcome ('ok' when the frame is valid).

    The frame is checked on every delivered row before the de-duplication,
    so only the outcome, not the value, travels through the shuffle.
    """
    log = read_log(spark, data_dir).where(~F.col("topic").isin(list(UNFRAMED_TOPICS)))
    checked = unframe(log.select("topic", "partition", "offset", "value"), catalog(spark, data_dir))
    outcomes = checked.select("topic", "partition", "offset", F.coalesce(F.col("error"), F.lit("ok")).alias("outcome"))
    per_position = outcomes.dropDuplicates(["topic", "partition", "offset"])
    return per_position.groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("records"))


def schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (topic, schema id) of magic-byte values, with subject and version when registered."""
    framed = (F.octet_length("value") >= 5) & (F.col("value").substr(1, 1) == binary_lit(b"\x00"))
    records = topic_records(spark, data_dir, None, [schema_id_of("value").alias("schema_id")], where=framed)
    ids = catalog_ids(catalog(spark, data_dir))
    checked = records.join(ids, records["schema_id"] == ids["_frame_id"], "left")
    return checked.groupBy("topic", "schema_id").agg(
        F.first("subject", ignorenulls=True).alias("subject"),
        F.first("schema_version", ignorenulls=True).alias("version"),
        F.count(F.lit(1)).alias("records"),
    )


def unframe_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema id, header length and payload of each framed value, or why it is not a valid frame."""
    checked = unframe(_framed(spark, data_dir, ["value"]), catalog(spark, data_dir))
    return checked.select("topic", "partition", "offset", "schema_id", "header_len", "payload", "error")


def bad_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Framed records that fail a frame check, with the reason and the original bytes."""
    checked = unframe(_framed(spark, data_dir, ["value"]), catalog(spark, data_dir))
    return checked.where(F.col("error").isNotNull() & F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "error", "value"
    )


def quarantine_bad_frames(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write framed records that fail a frame check, with the reason and original bytes, to their own table."""
    path = target or run_dir(spark, "quarantine", "bad-frames")
    bad = bad_frames(spark, data_dir)
    write_table(bad, path, key=["topic", "partition", "offset"], partition_by=["topic"])
    return read_stored(spark, path, bad.schema).select("topic", "partition", "offset", "error", "value")


def frame_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid Protobuf frames rewritten to ``00 | id | 02 00 | payload``."""
    checked = unframe(topic_records(spark, data_dir, None, ["value"]), catalog(spark, data_dir))
    valid = checked.where(F.col("error").isNull() & (F.col("schema_type") == "PROTOBUF"))
    return valid.select(
        "topic",
        "partition",
        "offset",
        F.col("schema_id").cast("int").alias("schema_id"),
        frame(F.col("payload"), F.col("schema_id"), INDEX_LONG).alias("value"),
    )


# Reference SQL (DuckDB, tables registered as views under their names) for the
# jobs above whose result plain SQL can state.  Tests compare each job with it.

DISTINCT_FRAMED_SQL = """
WITH d AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM log_records
  WHERE topic NOT IN ('person-json', 'person-text', 'raw-ingest')),
h AS (SELECT d.*, hex(value) AS h, octet_length(value) AS len FROM d),
c AS (SELECT h.*, CASE WHEN len >= 5 THEN ('0x' || substr(h, 3, 8))::BIGINT END AS sid FROM h),
j AS (SELECT c.*, s.schema_type FROM c LEFT JOIN schema_catalog s ON s.schema_id = c.sid),
checked AS (
  SELECT j.*,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN len < 5 THEN 'too_short'
         WHEN substr(h, 1, 2) <> '00' THEN 'bad_magic'
         WHEN schema_type IS NULL THEN 'unknown_schema'
         WHEN schema_type = 'PROTOBUF' AND NOT (substr(h, 11, 2) = '00' OR substr(h, 11, 4) = '0200') THEN 'bad_index'
    END AS error,
    CASE WHEN schema_type = 'PROTOBUF' THEN CASE WHEN substr(h, 11, 2) = '00' THEN 6 ELSE 7 END ELSE 5 END AS hl
  FROM j)
"""

PARTITION_SKEW_SQL = """
WITH p AS (SELECT topic, "partition", count(DISTINCT "offset") AS n FROM log_records GROUP BY topic, "partition")
SELECT topic, count(*)::INTEGER AS partitions, sum(n)::BIGINT AS records, max(n)::BIGINT AS max_records,
       (max(n) * count(*) / sum(n))::DOUBLE AS skew
FROM p GROUP BY topic
"""

HOT_KEY_REPORT_SQL = """
WITH k AS (
  SELECT topic, key, count(DISTINCT ("partition", "offset")) AS n
  FROM log_records WHERE key IS NOT NULL GROUP BY topic, key),
r AS (
  SELECT topic, key, n, sum(n) OVER (PARTITION BY topic) AS keyed,
         row_number() OVER (PARTITION BY topic ORDER BY n DESC, key ASC) AS rn FROM k)
SELECT topic, key AS top_key, n::BIGINT AS top_records, (n / keyed)::DOUBLE AS share FROM r WHERE rn = 1
"""

TOPIC_VOLUME_BY_HOUR_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", octet_length(value) AS len FROM log_records)
SELECT topic, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour, count(*)::BIGINT AS records,
       coalesce(sum(len), 0)::BIGINT AS value_bytes
FROM d GROUP BY ALL
"""

DEDUPE_REDELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*)::BIGINT AS deliveries
FROM log_records GROUP BY topic, "partition", "offset" HAVING count(*) >= 2
"""

PARTITION_END_OFFSETS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records)
SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS end_offset, count(*)::BIGINT AS records,
       (max("offset") + 1 - min("offset") - count(*))::BIGINT AS holes
FROM d GROUP BY topic, "partition"
"""

DECODE_ERROR_SUMMARY_SQL = DISTINCT_FRAMED_SQL + """
SELECT topic, coalesce(error, 'ok') AS outcome, count(*)::BIGINT AS records FROM checked GROUP BY ALL
"""

SCHEMA_USAGE_SQL = """
WITH d AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM log_records
  WHERE octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'),
c AS (SELECT topic, ('0x' || substr(hex(value), 3, 8))::BIGINT AS schema_id FROM d)
SELECT c.topic, c.schema_id, s.subject, s.version, count(*)::BIGINT AS records
FROM c LEFT JOIN schema_catalog s ON s.schema_id = c.schema_id
GROUP BY c.topic, c.schema_id, s.subject, s.version
"""

UNFRAME_VALUES_SQL = DISTINCT_FRAMED_SQL + """
SELECT topic, "partition", "offset", sid AS schema_id,
       CASE WHEN error IS NULL THEN hl END::INTEGER AS header_len,
       CASE WHEN error IS NULL THEN unhex(substr(h, 2 * hl + 1)) END AS payload,
       error
FROM checked
"""

QUARANTINE_BAD_FRAMES_SQL = DISTINCT_FRAMED_SQL + """
SELECT topic, "partition", "offset", error, value FROM checked WHERE value IS NOT NULL AND error IS NOT NULL
"""

FRAME_VALUES_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", value FROM log_records WHERE octet_length(value) >= 5),
h AS (SELECT d.*, hex(value) AS h, ('0x' || substr(hex(value), 3, 8))::BIGINT AS sid FROM d),
p AS (
  SELECT h.*, CASE WHEN substr(h, 11, 2) = '00' THEN 6 WHEN substr(h, 11, 4) = '0200' THEN 7 END AS hl
  FROM h JOIN schema_catalog s ON s.schema_id = h.sid
  WHERE substr(h, 1, 2) = '00' AND s.schema_type = 'PROTOBUF')
SELECT topic, "partition", "offset", sid::INTEGER AS schema_id,
       unhex('00' || substr(h, 3, 8) || '0200' || substr(h, 2 * hl + 1)) AS value
FROM p WHERE hl IS NOT NULL
"""
