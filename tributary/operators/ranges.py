"""Sets of processed offsets in little room: ranges for a saved ledger, bitmaps for looking positions up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.ordering import OFFSET_BUCKET, number_bucket

SCOPE = ["topic", "partition"]


def offset_ranges(positions: DataFrame) -> DataFrame:
    """Runs of consecutive offsets (``first_offset`` to ``last_offset``), found within blocks of offsets, then joined."""
    blocks = positions.select(*SCOPE, "offset").distinct().withColumn("_block", number_bucket(F.col("offset"), OFFSET_BUCKET))
    place = F.row_number().over(Window.partitionBy(*SCOPE, "_block").orderBy("offset"))
    runs = blocks.withColumn("_run", F.col("offset") - place).groupBy(*SCOPE, "_block", "_run")
    return merge_ranges(runs.agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")).drop("_block", "_run"))


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges that overlap or touch."""
    order = Window.partitionBy(*SCOPE).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = ranges.withColumn("_new", F.when(F.col("first_offset") - 1 <= reached, 0).otherwise(1))
    numbered = opens.withColumn("_range", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*SCOPE, "_range").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("_range")


def offset_bitmaps(positions: DataFrame) -> DataFrame:
    """One bitmap for each block of 32,768 offsets of a partition: ``topic, partition, block, offsets``."""
    one = F.col("offset") + 1  # the bitmap functions count from 1
    return positions.groupBy(*SCOPE, F.bitmap_bucket_number(one).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(one)).alias("offsets"))


def not_in_bitmaps(records: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The records whose offset is in none of the bitmaps; these are few rows, which Spark can broadcast by their size."""
    one = F.col("offset") + 1
    bit = F.bitmap_bit_position(one)
    byte = F.conv(F.hex(F.substring(F.col("_offsets"), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    known = bitmaps.select(*[F.col(c).alias(f"_{c}") for c in (*SCOPE, "block", "offsets")])
    same = (records["topic"] == known["_topic"]) & (records["partition"] == known["_partition"]) & (F.bitmap_bucket_number(one) == known["_block"])
    joined = records.join(known, same, "left")
    seen = F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1
    return joined.where(F.col("_offsets").isNull() | ~seen).select(*records.columns)
