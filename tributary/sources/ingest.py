"""Raw ingest: landed request bodies or text as keyless records, bytes unchanged.

An HTTP front end that lands each request body as a file (or a table row)
replaces a producer that sends one record per request.  The functions here
turn those landings into envelope rows; offsets are assigned when the rows
are appended to a topic (:func:`tributary.sinks.topic.assign_offsets`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.envelope import HEADERS
from tributary.functions.partitioning import spread_partition


def read_landed_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Each landed file as one body: ``path, received_ts, body`` (``binaryFile`` source).

    Spark's file listing skips zero-byte files, so an empty body must be
    landed as a table row (as ``http_requests`` does), not as an empty file.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    return files.select("path", F.col("modificationTime").alias("received_ts"), F.col("content").alias("body"))


def words_as_records(lines: DataFrame, text: str = "value") -> DataFrame:
    """Each whitespace-separated word of a text column as its own record value."""
    words = lines.select(F.explode(F.split(F.col(text), r"\s+")).alias("word")).where(F.col("word") != "")
    return words.select(F.encode("word", "UTF-8").alias("value"))


def bodies_as_records(bodies: DataFrame, topic: str, partitions: int, identity: str) -> DataFrame:
    """Keyless envelope rows (no offset yet) for ``body`` values, spread over ``partitions``."""
    content = (
        F.when(
            F.col("content_type").isNotNull(),
            F.array(F.struct(F.lit("content-type").alias("key"), F.encode("content_type", "UTF-8").alias("value"))),
        ).cast(HEADERS)
        if "content_type" in bodies.columns
        else F.lit(None).cast(HEADERS)
    )
    return bodies.select(
        F.col(identity),
        F.lit(None).cast("binary").alias("key"),
        F.col("body").alias("value"),
        F.lit(topic).alias("topic"),
        spread_partition(partitions, identity).alias("partition"),
        F.col("received_ts").alias("timestamp"),
        content.alias("headers"),
    )
