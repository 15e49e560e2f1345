"""Reading, rendering, writing and annotating topics.

* ``read_topic``            envelope rows of named topics from the earliest position
* ``read_topics_matching``  record counts of topics picked by literal names and regexes
* ``log_topic_messages``    each delivered record rendered as a log line
* ``write_topic``           append envelope rows to a topic folder, idempotently
* ``with_headers``          carry the event time in a binary header
* ``header_values``         content type and trace ids read from headers
* ``with_key``              counter keys ``key-N`` for keyless records
* ``apply_retention``       drop records older than the retention limit
* ``ingest_http_bodies``    landed request bodies as keyless records
* ``assign_offsets``        delivery receipts for new records
* ``repartition_topic``     seq-data rewritten to more partitions, producers' order kept
* ``drop_request_retries``  client retries of a request collapsed into one send
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.envelope import HEADERS, position_text, read_log, read_table, utf8_text
from tributary.functions import headers as hdr
from tributary.functions.keys import counter_key
from tributary.functions import partitioning
from tributary.operators import ordering
from tributary.plans.common import topic_records
from tributary.session import run_dir
from tributary.sinks import topic as topic_sink
from tributary.sources.topics import read_topics, topic_selector

RETENTION_HOURS = 72


def read_topic(spark: SparkSession, data_dir: str, topics=("sensor-readings", "seq-data"), start: str = "earliest") -> DataFrame:
    """Envelope rows of the named topics from the earliest position, one per position."""
    return read_topics(read_log(spark, data_dir), list(topics), start)


def read_topics_matching(
    spark: SparkSession, data_dir: str, entries=("person-json", "^mixed-.*", "no-such-topic")
) -> DataFrame:
    """Record counts of topics selected by literal names and ``^`` regexes."""
    selected = read_log(spark, data_dir).where(topic_selector(list(entries)))
    positions = selected.select("topic", "partition", "offset").distinct()
    return positions.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))


def render_log_lines(records: DataFrame) -> DataFrame:
    """``Message on topic[p]@o: value`` with the value as UTF-8 text (invalid bytes replaced)."""
    line = F.concat(
        F.lit("Message on "),
        position_text("topic", "partition", "offset"),
        F.lit(": "),
        F.coalesce(utf8_text("value"), F.lit("")),
    )
    return records.select("topic", "partition", "offset", line.alias("line"))


def log_topic_messages(spark: SparkSession, data_dir: str, entries=("person-json", "^mixed-.*")) -> DataFrame:
    """Every delivered row of the subscribed topics, redelivered copies included."""
    return render_log_lines(read_log(spark, data_dir).where(topic_selector(list(entries))))


def write_topic(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append the log to a topic folder partitioned by topic and partition (idempotent)."""
    path = target or run_dir(spark, "topics")
    return topic_sink.write_topic(read_log(spark, data_dir), path)


def with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """keyed-messages headers with the event time appended as an 8-byte header."""
    records = topic_records(spark, data_dir, ["keyed-messages"], ["timestamp", "headers"])
    appended = hdr.append_header("headers", hdr.EVENT_TIME_HEADER, hdr.event_time_bytes("timestamp"))
    return records.select("topic", "partition", "offset", appended.alias("headers"))


def header_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content type and trace ids read from each record's headers."""
    derived = [
        hdr.first_text("headers", hdr.CONTENT_TYPE).alias("content_type"),
        hdr.count_of("headers", hdr.TRACE_ID).cast("int").alias("trace_ids"),
        F.lower(F.hex(hdr.first_value("headers", hdr.TRACE_ID))).alias("first_trace_id"),
    ]
    records = topic_records(spark, data_dir, None, derived, where=F.size("headers") > 0)
    return records.select("topic", "partition", "offset", "content_type", "trace_ids", "first_trace_id")


def counter_keys(records: DataFrame, bucket_width: int = ordering.OFFSET_BUCKET) -> DataFrame:
    """Number records per topic from 1 in partition, then offset order; key = ``key-N``."""
    numbered = ordering.row_number_in_scope(
        records,
        ["topic"],
        [F.col("partition"), F.col("offset")],
        F.struct(F.col("partition"), ordering.number_bucket(F.col("offset"), bucket_width)),
        "n",
    )
    return numbered.withColumn("key", counter_key("n"))


def with_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter keys key-N for raw-ingest records, in partition and offset order."""
    records = topic_records(spark, data_dir, ["raw-ingest"], [])
    return counter_keys(records).select("topic", "partition", "offset", "n", "key")


def apply_retention(spark: SparkSession, data_dir: str, hours: int = RETENTION_HOURS) -> DataFrame:
    """Positions whose own timestamp is within ``hours`` of the newest record's."""
    log = read_log(spark, data_dir)
    as_of = log.agg(F.max("timestamp")).scalar()
    cutoff = F.timestamp_micros(F.unix_micros(as_of) - F.lit(hours * 3_600_000_000))
    records = topic_records(spark, data_dir, None, ["timestamp"], where=F.col("timestamp") >= cutoff)
    return records.select("topic", "partition", "offset", "timestamp")


def request_records(requests: DataFrame, topic: str = "raw-ingest", partitions: int = 4) -> DataFrame:
    """Each request body as one keyless record, bytes unchanged, content type in a header."""
    content_type = F.when(
        F.col("content_type").isNotNull(),
        F.array(hdr.header(hdr.CONTENT_TYPE, F.encode(F.col("content_type"), "UTF-8"))),
    ).cast(HEADERS)
    return requests.select(
        "request_id",
        F.lit(None).cast("binary").alias("key"),
        F.col("body").alias("value"),
        F.lit(topic).alias("topic"),
        partitioning.spread_partition(partitions, "request_id").alias("partition"),
        F.col("received_ts").alias("timestamp"),
        content_type.alias("headers"),
    )


def ingest_http_bodies(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append landed request bodies to the raw-ingest topic folder; return the new records.

    A request that the folder holds already is left out, so a rerun adds nothing.
    """
    records = request_records(read_table(spark, data_dir, "http_requests"))
    log = read_log(spark, data_dir).where(F.col("topic") == "raw-ingest")
    placed = topic_sink.append_new(records, target or run_dir(spark, "topics"), "request_id", log=log)
    return placed.select(F.col("source_id").alias("request_id"), "key", "value", "topic", "partition", "timestamp", "headers")


def assign_offsets(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Receipts for new raw-ingest records: partition = request_id mod 4, offsets after the end."""
    requests = read_table(spark, data_dir, "http_requests").select(
        "request_id",
        F.lit("raw-ingest").alias("topic"),
        F.pmod(F.col("request_id"), F.lit(partitions)).cast("int").alias("partition"),
    )
    placed = topic_sink.assign_offsets(
        requests,
        read_log(spark, data_dir).where(F.col("topic") == "raw-ingest"),
        [F.col("request_id")],
        ordering.number_bucket(F.col("request_id"), ordering.OFFSET_BUCKET),
    )
    return placed.select("request_id", "topic", "partition", "offset")


def repartition_topic(spark: SparkSession, data_dir: str, partitions: int = 8, target: str | None = None) -> DataFrame:
    """Rewrite seq-data to more partitions by key, with offsets from 0, keeping each producer's order.

    Keyless records keep their partition.  A rerun into the same folder adds
    only records that it lacks, behind the others.
    """
    records = topic_records(spark, data_dir, ["seq-data"], ["key", "value", "timestamp", "headers"])
    moved = records.withColumns({
        "from_partition": F.col("partition"),
        "partition": F.coalesce(partitioning.crc32_partition("key", partitions), F.col("partition")),
    })
    placed = topic_sink.append_new(moved, target or run_dir(spark, "topics"), "offset", "from_partition")
    return placed.select(
        "source_partition", F.col("source_id").alias("source_offset"), "partition", "offset", "key", "value", "timestamp", "headers"
    )


def sends(requests: DataFrame, within_seconds: int = 30) -> DataFrame:
    """One row per send: its first request, how many requests it took, and when the last one came.

    Requests with equal bytes and content type belong to one send as long as
    each follows the one before within ``within_seconds``.  Bodies are
    compared by digest and fetched again for the first requests only.
    """
    alike = ["digest", "content_type"]
    order = [F.col("received_ts"), F.col("request_id")]
    bucket = ordering.time_bucket(F.col("received_ts"))
    rows = requests.select("request_id", "received_ts", "content_type", F.sha2("body", 256).alias("digest"))
    timed = ordering.running_max_in_scope(rows, alike, order, "received_ts", bucket, "previous", before=True)
    gap = F.unix_micros("received_ts") - F.unix_micros("previous")
    begins = F.when(F.col("previous").isNull() | (gap > within_seconds * 1_000_000), F.struct("received_ts", "request_id"))
    sent = ordering.running_max_in_scope(timed.withColumn("begins", begins), alike, order, "begins", bucket, "first")
    sent = sent.groupBy(*alike, "first").agg(F.count("*").alias("attempts"), F.max("received_ts").alias("last_received_ts"))
    firsts = requests.select("request_id", "received_ts", "content_type", "body")
    return firsts.join(sent.select(F.col("first.request_id").alias("request_id"), "attempts", "last_received_ts"), "request_id")


def drop_request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed request bodies with client retries collapsed: one row per send."""
    return sends(read_table(spark, data_dir, "http_requests"))


# Reference SQL (DuckDB) for the jobs above whose result plain SQL can state.

READ_TOPIC_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", headers
FROM log_records WHERE topic IN ('sensor-readings', 'seq-data')
"""

READ_TOPICS_MATCHING_SQL = """
SELECT topic, count(DISTINCT ("partition", "offset"))::BIGINT AS records FROM log_records
WHERE topic IN ('person-json', 'no-such-topic') OR regexp_matches(topic, '^mixed-.*')
GROUP BY topic
"""

WITH_KEY_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records WHERE topic = 'raw-ingest'),
n AS (SELECT d.*, row_number() OVER (ORDER BY "partition", "offset") AS n FROM d)
SELECT topic, "partition", "offset", n::BIGINT AS n, encode('key-' || n::VARCHAR) AS key FROM n
"""

APPLY_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records),
a AS (SELECT max("timestamp") AS as_of FROM log_records)
SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM d, a WHERE "timestamp" >= as_of - INTERVAL 72 HOUR
"""

HEADER_VALUES_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", headers FROM log_records WHERE len(headers) > 0)
SELECT topic, "partition", "offset",
       decode(list_filter(headers, lambda h: h.key = 'content-type')[1].value) AS content_type,
       len(list_filter(headers, lambda h: h.key = 'trace-id'))::INTEGER AS trace_ids,
       lower(hex(list_filter(headers, lambda h: h.key = 'trace-id')[1].value)) AS first_trace_id
FROM d
"""

ASSIGN_OFFSETS_SQL = """
WITH r AS (SELECT request_id, ((request_id % 4) + 4) % 4 AS p FROM http_requests),
e AS (SELECT "partition", max("offset") + 1 AS end_offset FROM log_records WHERE topic = 'raw-ingest' GROUP BY "partition")
SELECT request_id, 'raw-ingest' AS topic, p::INTEGER AS "partition",
       (coalesce(e.end_offset, 0) + row_number() OVER (PARTITION BY p ORDER BY request_id) - 1)::BIGINT AS "offset"
FROM r LEFT JOIN e ON e."partition" = r.p
"""

DROP_REQUEST_RETRIES_SQL = """
WITH timed AS (
  SELECT *, lag(received_ts) OVER w AS previous FROM http_requests
  WINDOW w AS (PARTITION BY body, content_type ORDER BY received_ts, request_id)
), numbered AS (
  SELECT *, sum(CASE WHEN previous IS NULL OR received_ts - previous > INTERVAL 30 SECOND THEN 1 ELSE 0 END) OVER (
    PARTITION BY body, content_type ORDER BY received_ts, request_id) AS send
  FROM timed
)
SELECT arg_min(request_id, (received_ts, request_id)) AS request_id, min(received_ts) AS received_ts, content_type, body,
       count(*) AS attempts, max(received_ts) AS last_received_ts
FROM numbered GROUP BY body, content_type, send
"""
