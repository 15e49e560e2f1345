"""Monitoring aggregates over a delivered log.

All of these are grouped aggregates with partial (map-side) aggregation, so a
hot key or topic is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.envelope import utc_hour
from pyspark.sql import types as T

from tributary.session import materialize


def partition_skew(positions: DataFrame) -> DataFrame:
    """Per topic: partitions with records, records, largest partition and its share against even."""
    per_partition = positions.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    return per_partition.groupBy("topic").agg(
        F.count(F.lit(1)).cast("int").alias("partitions"),
        F.sum("n").alias("records"),
        F.max("n").alias("max_records"),
        (F.max("n") * F.count(F.lit(1)) / F.sum("n")).cast("double").alias("skew"),
    )


def hot_key_report(positions: DataFrame) -> DataFrame:
    """Per topic: the key with most records (ties: smallest key bytes) and its share of keyed records."""
    per_key = positions.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n"))
    best = per_key.groupBy("topic").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("key").alias("key"))).alias("top"),
        F.sum("n").alias("keyed"),
    )
    return best.select(
        "topic",
        F.col("top.key").alias("top_key"),
        (-F.col("top.neg")).alias("top_records"),
        ((-F.col("top.neg")) / F.col("keyed")).cast("double").alias("share"),
    )


def topic_volume_by_hour(positions: DataFrame) -> DataFrame:
    """Records and value bytes per topic and event-time hour (UTC); needs ``value_len`` per position."""
    return positions.groupBy("topic", utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("value_len"), F.lit(0)).cast("bigint").alias("value_bytes"),
    )


def partition_end_offsets(positions: DataFrame) -> DataFrame:
    """Per topic partition: earliest offset, end offset, records held and offset holes."""
    agg = positions.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("records"),
    )
    return agg.withColumn("holes", F.col("end_offset") - F.col("earliest") - F.col("records"))


def redeliveries(log: DataFrame) -> DataFrame:
    """Positions delivered more than once, with the number of deliveries."""
    return (
        log.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") >= 2)
    )


def approx_distinct_keys(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys per topic (relative SD ``rsd``)."""
    return log.groupBy("topic").agg(F.approx_count_distinct("key", rsd).cast("double").alias("est_keys"))


def _misra_gries(keys: pd.Series, counters: int, summary: dict) -> None:
    """Fold a batch of keys into a Misra-Gries summary of at most ``counters`` keys."""
    counts = keys.value_counts(sort=False)
    for key, n in counts.items():
        summary[key] = summary.get(key, 0) + int(n)
    if len(summary) > counters:
        cut = np.partition(np.fromiter(summary.values(), dtype=np.int64), -(counters + 1))[-(counters + 1)]
        for key in [k for k, v in summary.items() if v <= cut]:
            del summary[key]
        for key in summary:
            summary[key] -= cut


def approx_hot_keys(log: DataFrame, report_fraction: float = 0.01, error_fraction: float = 0.005) -> DataFrame:
    """Heavy-hitter keys over all keyed rows in one pass with bounded memory.

    Each task keeps a Misra-Gries summary of ``k = ceil(1 / error_fraction)``
    counters (memory bounded by ``k`` whatever the data).  Summaries are
    mergeable: summing them per key undercounts each key by at most
    ``N / (k + 1)`` over all tasks, which is below ``error_fraction * N``.
    Keys whose summed estimate reaches ``report_fraction - error_fraction``
    of ``N`` are reported, so every key with a true share of at least
    ``report_fraction`` is in, and none below ``report_fraction - error_fraction``.
    """
    counters = int(np.ceil(1.0 / error_fraction))
    schema = T.StructType(
        [T.StructField("key", T.BinaryType()), T.StructField("est", T.LongType()), T.StructField("rows", T.LongType())]
    )

    def summarize(batches):
        summary: dict = {}
        rows = 0
        for batch in batches:
            keys = batch["key"].dropna()
            rows += len(keys)
            if len(keys):
                _misra_gries(keys.map(bytes), counters, summary)
        out = pd.DataFrame({"key": list(summary.keys()), "est": list(summary.values()), "rows": 0})
        marker = pd.DataFrame({"key": [None], "est": [0], "rows": [rows]})
        yield pd.concat([out, marker], ignore_index=True).astype({"est": "int64", "rows": "int64"})

    # The summaries (at most k + 1 rows per task) are written once, so the log
    # is read in a single pass by both the merge and the total.
    summaries = materialize(log.select("key").mapInPandas(summarize, schema))
    merged = summaries.groupBy("key").agg(F.sum("est").alias("est"), F.sum("rows").alias("rows"))
    total = merged.where(F.col("key").isNull()).agg(F.sum("rows")).scalar()
    threshold = (F.lit(report_fraction) - F.lit(error_fraction)) * total
    return merged.where(F.col("key").isNotNull() & (F.col("est") >= threshold)).select(
        "key", F.col("est").alias("est_count")
    )

