"""Appending records to a topic folder.

The folder is Parquet partitioned by ``topic`` and ``partition``, holding the
envelope columns.  Appends are idempotent on the position, so a retried or
repeated write adds nothing.  New records get offsets after the current end
of their partition (the delivery receipt a broker would return).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.envelope import ENVELOPE, ENVELOPE_COLUMNS, POSITION
from tributary.operators import ordering
from tributary.sinks.tables import append, read_stored, write_table


def write_topic(records: DataFrame, path: str) -> DataFrame:
    """Append envelope rows to the topic folder at ``path``; return the folder's contents."""
    write_table(records.select(*ENVELOPE_COLUMNS), path, key=POSITION, partition_by=["topic", "partition"])
    return read_stored(records.sparkSession, path, ENVELOPE).select(*ENVELOPE_COLUMNS)


def end_offsets(log: DataFrame) -> DataFrame:
    """``topic, partition, end`` = highest offset + 1 of each partition in ``log``."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))


def assign_offsets(new: DataFrame, log: DataFrame, order: list[Column], order_bucket: Column) -> DataFrame:
    """Give new rows (with ``topic`` and ``partition``) consecutive offsets after their partition's end.

    Offsets follow ``order`` within each partition, from the partition's end
    in ``log`` (0 for an empty partition).  ``order_bucket`` must not decrease
    along ``order``; it spreads a large partition over many tasks.
    """
    ranked = ordering.row_number_in_scope(new, ["topic", "partition"], order, order_bucket, "_rank")
    ends = end_offsets(log.select("topic", "partition", "offset")).select(
        F.col("topic").alias("_t"), F.col("partition").alias("_p"), "end"
    )
    joined = ranked.join(ends, (ranked["topic"] == ends["_t"]) & (ranked["partition"] == ends["_p"]), "left")
    return joined.withColumn("offset", F.coalesce(F.col("end"), F.lit(0)) + F.col("_rank") - 1).drop(
        "_t", "_p", "end", "_rank"
    )


SOURCE = T.StructType([
    *ENVELOPE.fields, T.StructField("source_id", T.LongType()), T.StructField("source_partition", T.IntegerType()), T.StructField("append_id", T.StringType())
])


def append_new(
    records: DataFrame,
    path: str,
    source_id: str,
    source_partition: str | None = None,
    log: DataFrame | None = None,
    changing: bool = False,
) -> DataFrame:
    """Append records made from source rows, each source row once; return what was appended.

    A source row is named by a number ``source_id``, within ``source_partition``
    where it is itself a log record.  Both are stored beside the envelope
    columns, and rows that the topic folder at ``path`` holds already are left
    out.  The others get offsets in order of their number, after the end of
    ``log`` and of the folder.  Where source rows are ``changing``, the
    record's timestamp is part of the name: each state is appended once.
    """
    spark = records.sparkSession
    part = F.col(source_partition) if source_partition else F.lit(0)
    named = records.withColumns({"source_id": F.col(source_id).cast("long"), "source_partition": part.cast("int")})
    source = ["topic", "source_id", "source_partition"]
    stored = read_stored(spark, path, SOURCE)
    held = stored
    if changing:
        # As text, so that a missing time equals itself.
        time = F.coalesce(F.unix_micros(F.col("timestamp").cast("timestamp")).cast("string"), F.lit(""))
        named, held, source = named.withColumn("_time", time), stored.withColumn("_time", time), [*source, "_time"]
    fresh = named.dropDuplicates(source).join(held.select(*source), source, "left_anti")
    taken = stored.select(*POSITION)
    if log is not None:
        taken = taken.unionByName(log.select(*POSITION))
    bucket = ordering.number_bucket(F.col("source_id"), ordering.OFFSET_BUCKET)
    placed = assign_offsets(fresh, taken, [F.col("source_id"), F.col("source_partition")], bucket)
    # The rows of this append are told by its own id, so they are computed and written once.
    append_id = uuid.uuid4().hex
    append(placed.withColumn("append_id", F.lit(append_id)).select(*SOURCE.names), path, ["topic", "partition"])
    return read_stored(spark, path, SOURCE).where(F.col("append_id") == append_id)


def kafka_writer_options(
    bootstrap_servers: str,
    acks: str = "all",
    retries: int = 6,
    security: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``df.write[Stream].format("kafka")``.

    Rows must carry ``topic`` (or set the ``topic`` option), ``key``, ``value``,
    ``headers`` and an explicit ``partition``: the connector would otherwise
    hash keys with its own partitioner.  Event time has no column in the
    connector's write schema, so carry it in a header
    (:func:`tributary.functions.headers.event_time_bytes`).
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": acks, "kafka.retries": str(retries)}
    for k, v in (security or {}).items():
        opts[k if k.startswith("kafka.") else f"kafka.{k}"] = v
    return opts
