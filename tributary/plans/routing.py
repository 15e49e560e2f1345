"""Partitioning and routing jobs over the log.

* ``partition_by_key``            CRC32 placement: equal keys share a partition
* ``produce_reserved_partitions`` one hot key owns partition 0, FNV-1a for the rest
* ``partition_fixed``             every record to one named partition
* ``partition_spread``            spread whatever the key, stable per record
* ``route_messages``              re-publish by envelope key per the route table
* ``unrouted_messages``           the router's dropped (and logged) records
* ``merge_streams``               union of the two producers' partitions
* ``route_and_reorder``           merge, decode, route, validate, time order
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.envelope import HEADERS, POSITION, read_log, read_table, utf8_text
from tributary.functions import partitioning
from tributary.operators import ordering
from tributary.operators.routing import route, valid_events
from tributary.plans.common import decoded_messages, topic_records
from tributary.session import materialize, run_dir
from tributary.sinks import topic as topic_sink
from tributary.sinks.tables import read_stored, write_table

# The device key that carries a large share of the log, and the partition count
# used when isolating it.
HOT_KEY = b"a9e4c2d0-57b1-4f3e-8c6a-1d2b3e4f5a60"
RESERVED_PARTITIONS = 3


def _records_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = topic_records(spark, data_dir, None, ["key"], where=F.col("key").isNotNull())
    return keyed.groupBy("key").agg(F.count(F.lit(1)).alias("records"))


def partition_by_key(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Per distinct key: its CRC32 partition and the records it holds."""
    counts = _records_per_key(spark, data_dir)
    return counts.select("key", partitioning.crc32_partition("key", partitions).alias("partition"), "records")


def produce_reserved_partitions(
    spark: SparkSession, data_dir: str, reserved_key: bytes = HOT_KEY, partitions: int = RESERVED_PARTITIONS
) -> DataFrame:
    """Per distinct key: partition with the hot key isolated on partition 0."""
    counts = _records_per_key(spark, data_dir)
    return counts.select(
        "key", partitioning.reserved_partition("key", reserved_key, partitions).alias("partition"), "records"
    )


def partition_fixed(spark: SparkSession, data_dir: str, partition: int = 0) -> DataFrame:
    """Every raw-ingest record goes to the partition the caller names."""
    records = topic_records(spark, data_dir, ["raw-ingest"], [])
    return records.select("topic", "partition", "offset", partitioning.fixed_partition(partition).alias("target_partition"))


def partition_spread(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Spread every record over ``partitions`` by a hash of its position."""
    records = topic_records(spark, data_dir, None, [])
    return records.select(
        "topic",
        "partition",
        "offset",
        partitioning.spread_partition(partitions, "topic", "partition", "offset").alias("target_partition"),
    )


SOURCE_TOPIC = "keyed-messages"


def _routed(spark: SparkSession, data_dir: str, log_unrouted: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Decoded keyed-messages with their target, and those without one, which ``log_unrouted`` gets if given."""
    rules = read_table(spark, data_dir, "route_rules")
    messages = decoded_messages(spark, data_dir)
    if log_unrouted is None:
        return route(messages, rules, SOURCE_TOPIC)
    routed, unrouted = route(materialize(messages), rules, SOURCE_TOPIC)
    write_table(unrouted.select(*POSITION, "envelope_key"), log_unrouted, key=POSITION)
    return routed, unrouted


def route_messages(
    spark: SparkSession, data_dir: str, target: str | None = None, unrouted: str | None = None
) -> DataFrame:
    """Re-publish keyed-messages by the route table and return what was appended.

    Values and event times are kept, the key becomes the payload key.  Records
    that the target folder holds already are left out; those without a route
    are logged in the ``unrouted`` table.
    """
    routed, _ = _routed(spark, data_dir, unrouted or run_dir(spark, "tables", "unrouted"))
    records = routed.select(
        F.encode("key", "UTF-8").alias("key"),
        "value",
        F.col("target_topic").alias("topic"),
        F.col("target_partition").alias("partition"),
        F.col("ts").alias("timestamp"),
        F.lit(None).cast(HEADERS).alias("headers"),
        F.col("partition").alias("from_partition"),
        F.col("offset").alias("from_offset"),
    )
    targets = read_table(spark, data_dir, "route_rules").select(F.col("target_topic").alias("topic")).distinct()
    log = read_log(spark, data_dir).join(targets, "topic", "left_semi")
    placed = topic_sink.append_new(records, target or run_dir(spark, "topics"), "from_offset", "from_partition", log)
    return placed.select(
        "source_partition",
        F.col("source_id").alias("source_offset"),
        F.col("topic").alias("target_topic"),
        F.col("partition").alias("target_partition"),
        F.col("key").cast("string").alias("key"),
        "value",
        "timestamp",
    )


def unrouted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable keyed-messages whose envelope key matches no route."""
    _, unrouted = _routed(spark, data_dir)
    return unrouted.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "envelope_key"
    )


def merge_streams(spark: SparkSession, data_dir: str, partitions: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Union of the producers writing keyed-messages partitions 0 and 1, each record once."""
    written = F.col("partition").isin(*partitions)
    merged = topic_records(spark, data_dir, ["keyed-messages"], ["key", "timestamp"], where=written)
    return merged.select(
        F.col("partition").alias("source_partition"), "offset", utf8_text("key").alias("key"), "timestamp"
    )


def events_in_order(routed: DataFrame) -> DataFrame:
    """Valid routed events, numbered per target partition by event time, then source partition and offset."""
    ordered = ordering.row_number_in_scope(
        valid_events(routed).drop("value", "envelope_key"),
        ["target_topic", "target_partition"],
        [F.col("ts"), F.col("partition"), F.col("offset")],
        ordering.time_bucket(F.col("ts")),
        "emit_seq",
    )
    return ordered.select(
        "target_partition",
        "emit_seq",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "key",
        "name",
        "ts",
    )


def route_and_reorder(
    spark: SparkSession, data_dir: str, target: str | None = None, unrouted: str | None = None
) -> DataFrame:
    """Merge both producers, decode, route keys to partitions, drop invalid events, order by time.

    The events are written to a folder for each target partition; a rerun into
    the same ``target`` adds nothing.  Records without a route are logged in
    the ``unrouted`` table.
    """
    routed, _ = _routed(spark, data_dir, unrouted or run_dir(spark, "tables", "unrouted"))
    events = events_in_order(routed)
    path = target or run_dir(spark, "tables", "ordered-events")
    write_table(events, path, key=["source_partition", "source_offset"], partition_by=["target_partition"])
    return read_stored(spark, path, events.schema).select(*events.columns)


# Reference SQL (DuckDB) for the jobs above whose result plain SQL can state.

PARTITION_FIXED_SQL = """
SELECT DISTINCT topic, "partition", "offset", 0 AS target_partition FROM log_records WHERE topic = 'raw-ingest'
"""

MERGE_STREAMS_SQL = """
SELECT DISTINCT "partition" AS source_partition, "offset", decode(key) AS key, "timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM log_records WHERE topic = 'keyed-messages' AND "partition" IN (0, 1)
"""
