"""The envelope: the one record schema every operator shares.

A record is identified by its position ``(topic, partition, offset)``.  A log
delivered at least once may hold the same position more than once; the copies
are identical, so keeping any one of them is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]
)
HEADERS = T.ArrayType(HEADER)

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("headers", HEADERS),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
POSITION = ["topic", "partition", "offset"]

# Topics whose values carry no registry frame.
UNFRAMED_TOPICS = ("person-json", "person-text", "raw-ingest")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered log in the envelope schema (copies included)."""
    return read_table(spark, data_dir, "log_records").select(*ENVELOPE_COLUMNS)


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per position.

    Copies of a position are identical, so which one survives does not matter.
    Select only the needed columns before calling this: the shuffle carries
    what is left.
    """
    return df.dropDuplicates(POSITION)


def utf8_text(col: Column | str) -> Column:
    """Binary as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def utc_hour(timestamp: str) -> Column:
    """The start of a timestamp's hour in UTC, whatever the session's time zone."""
    hour = 3_600_000_000
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(hour)))


def position_text(topic: Column | str, partition: Column | str, offset: Column | str) -> Column:
    """The text form of a position, ``topic[partition]@offset``."""
    t = F.col(topic) if isinstance(topic, str) else topic
    p = F.col(partition) if isinstance(partition, str) else partition
    o = F.col(offset) if isinstance(offset, str) else offset
    return F.concat(t, F.lit("["), p.cast("string"), F.lit("]@"), o.cast("string"))
