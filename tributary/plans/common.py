"""Table access shared by the jobs in this package.

Every job takes the folder that holds the Parquet tables; nothing here names
a particular folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.envelope import POSITION, distinct_positions, read_log, read_table, utf8_text
from tributary.functions import protobuf
from tributary.operators import serde


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered schemas table."""
    return read_table(spark, data_dir, "schema_catalog")


def topic_records(
    spark: SparkSession,
    data_dir: str,
    topics: Sequence[str] | None,
    columns: Sequence[str | Column],
    where: Column | None = None,
) -> DataFrame:
    """Distinct positions of ``topics`` (all topics when None) with ``columns``.

    The topic filter and the column list reach the Parquet scan; only the
    selected columns travel through the de-duplicating shuffle.  ``columns``
    may hold expressions (with aliases), computed before the shuffle, and
    ``where`` is applied before it: copies of a position are identical, so
    deriving and filtering first gives the same rows while shuffling less,
    for example a value's length instead of the value.
    """
    log = read_log(spark, data_dir)
    if topics is not None:
        log = log.where(F.col("topic").isin(list(topics)))
    if where is not None:
        log = log.where(where)
    names = [c for c in columns if isinstance(c, str)]
    exprs = [c for c in columns if not isinstance(c, str)]
    cols = list(dict.fromkeys([*POSITION, *names]))
    return distinct_positions(log.select(*cols, *exprs))


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable records of ``keyed-messages``: payload key and text with event time."""
    records = topic_records(spark, data_dir, ["keyed-messages"], ["key", "value", "timestamp"])
    decoded = serde.decode_protobuf(records, catalog(spark, data_dir), protobuf.KEYED_MESSAGE)
    return decoded.where(F.col("error").isNull()).select(
        "topic",
        "partition",
        "offset",
        utf8_text("key").alias("envelope_key"),
        F.col("record.key").alias("key"),
        F.col("record.text").alias("name"),
        F.col("timestamp").alias("ts"),
        "value",
    )


def decoded_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable records of ``seq-data``: producer scope, sequence number and name."""
    records = topic_records(spark, data_dir, ["seq-data"], ["key", "value", "timestamp"])
    decoded = serde.decode_protobuf(records, catalog(spark, data_dir), protobuf.DATA)
    return decoded.where(F.col("error").isNull()).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8_text("key").alias("scope"),
        F.col("record.offset").alias("seq"),
        F.col("record.name").alias("name"),
    )
