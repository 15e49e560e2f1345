"""Gapless sequence release per producer scope.

Records carry a producer sequence number (from 0).  A record is released
once every number from 0 up to its own has arrived; later copies of a number
are duplicates.  The first missing number of a scope is looked for only in its
first incomplete bucket of numbers, so no task ever sees a whole producer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators import ordering


def first_arrivals(records: DataFrame, scope: str = "scope", seq: str = "seq") -> DataFrame:
    """One row per (scope, seq): the earliest arrival (lowest offset, then partition)."""
    rest = [c for c in records.columns if c not in (scope, seq, "offset", "partition")]
    firsts = records.groupBy(scope, seq).agg(F.min(F.struct("offset", "partition", *rest)).alias("_first"))
    return firsts.select(scope, seq, "_first.*")


def first_missing(present: DataFrame, scope: str = "scope", seq: str = "seq", bucket: int = ordering.SEQ_BUCKET) -> DataFrame:
    """Per scope, the lowest sequence number >= 0 that has not arrived (``waiting_for``).

    ``present`` holds each number of a scope once.  Counts per bucket tell
    which is the first one with a gap; only its numbers are put in order.
    """
    slot = ordering.number_bucket(F.col(seq), bucket)
    counts = present.groupBy(scope, F.greatest(slot, F.lit(-1)).alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    # Full buckets 0, 1, ... k - 1 stand at places 1, 2, ... k of their scope; the next one has the gap.
    full = (F.col("_bucket") >= 0) & (F.col("_n") == bucket)
    place = F.row_number().over(Window.partitionBy(scope, full).orderBy("_bucket"))
    leading = counts.withColumn("_leads", full & (F.col("_bucket") == place - 1))
    gaps = leading.groupBy(scope).agg(F.count_if("_leads").alias("_bucket")).select(F.col(scope).alias("_s"), "_bucket")
    inside = present.select(scope, seq).join(gaps, F.col(scope).eqNullSafe(F.col("_s")) & (slot == F.col("_bucket")))
    expected = F.col("_bucket") * bucket + F.row_number().over(Window.partitionBy("_s", "_bucket").orderBy(seq)) - 1
    in_place = inside.select("_s", (F.col(seq) == expected).alias("_ok")).groupBy("_s").agg(F.count_if("_ok").alias("_before"))
    found = gaps.join(in_place.withColumnRenamed("_s", "_t"), F.col("_s").eqNullSafe(F.col("_t")), "left")
    return found.select(F.col("_s").alias(scope), (F.col("_bucket") * bucket + F.coalesce("_before", F.lit(0))).alias("waiting_for"))


def _with_cursor(firsts: DataFrame, scope: str, seq: str) -> DataFrame:
    cursors = first_missing(firsts, scope, seq).select(F.col(scope).alias("_s"), "waiting_for")
    return firsts.join(cursors, F.col(scope).eqNullSafe(F.col("_s")), "left").drop("_s")


def resequence(records: DataFrame, scope: str = "scope", seq: str = "seq", bucket: int = ordering.SEQ_BUCKET) -> DataFrame:
    """Released records: earliest arrival of each number 0..k with 0..k all present.

    ``release_offset`` is the greatest offset among numbers 0..seq (the arrival
    that freed the record); ``emit_seq = seq + 1``.
    """
    firsts = _with_cursor(first_arrivals(records, scope, seq), scope, seq)
    released = firsts.where((F.col(seq) >= 0) & (F.col(seq) < F.col("waiting_for")))
    with_release = ordering.running_max_in_scope(
        released, [scope], [F.col(seq)], "offset", ordering.number_bucket(F.col(seq), bucket), "release_offset"
    )
    return with_release.withColumn("emit_seq", F.col(seq) + 1).drop("waiting_for")


def pending(records: DataFrame, scope: str = "scope", seq: str = "seq") -> DataFrame:
    """Held records (earliest arrival per number) above the first gap, with the number awaited."""
    firsts = _with_cursor(first_arrivals(records, scope, seq), scope, seq)
    return firsts.where(F.col(seq) > F.col("waiting_for") - 1)


def gap_report(records: DataFrame, scope: str = "scope", seq: str = "seq") -> DataFrame:
    """Per scope: max and distinct numbers, missing count, duplicates, released, pending, first gap."""
    firsts = _with_cursor(first_arrivals(records, scope, seq), scope, seq)
    per_scope = firsts.groupBy(scope).agg(
        F.max(seq).alias("max_seq"),
        F.count(F.lit(1)).alias("distinct_seqs"),
        F.sum(F.when((F.col(seq) >= 0) & (F.col(seq) < F.col("waiting_for")), 1).otherwise(0)).alias("released"),
        F.sum(F.when(F.col(seq) >= F.col("waiting_for"), 1).otherwise(0)).alias("pending"),
        F.first("waiting_for").alias("waiting_for"),
    )
    arrivals = records.groupBy(scope).agg(F.count(F.lit(1)).alias("decoded"))
    joined = per_scope.join(
        arrivals.select(F.col(scope).alias("_s"), "decoded"), F.col(scope).eqNullSafe(F.col("_s")), "left"
    )
    return joined.select(
        scope,
        "max_seq",
        "distinct_seqs",
        (F.col("max_seq") + 1 - F.col("distinct_seqs")).alias("missing"),
        (F.col("decoded") - F.col("distinct_seqs")).alias("duplicates"),
        F.col("released").cast("bigint").alias("released"),
        F.col("pending").cast("bigint").alias("pending"),
        F.when(F.col("waiting_for") <= F.col("max_seq"), F.col("waiting_for")).alias("first_missing"),
    )


def resequence_past_lost(
    records: DataFrame, patience_us: int = 5_000_000, scope: str = "scope", seq: str = "seq", bucket: int = ordering.SEQ_BUCKET
) -> DataFrame:
    """Every first arrival, released in order per scope without waiting for a number longer than ``patience_us``.

    A scope's clock is the newest ``timestamp`` that arrived so far.  A record
    is late once a higher number arrived over ``patience_us`` earlier on that
    clock: it has been given up by then.  Adds ``is_late``, ``emit_seq`` (1, 2,
    ... over the others) and ``skipped``, the numbers given up just before it;
    both are null for late records.
    """
    firsts = first_arrivals(records, scope, seq).where(F.col(seq) >= 0)
    arrival = [F.col("offset"), F.col("partition")]
    timed = ordering.running_max_in_scope(
        firsts, [scope], arrival, "timestamp", ordering.number_bucket(F.col("offset"), ordering.OFFSET_BUCKET), "clock"
    )
    # Along the clock: what had arrived by a moment, and each record asking about the moment before its patience.
    clock = F.unix_micros("clock")
    arrived = timed.groupBy(scope, clock.alias("at")).agg(F.max(seq).alias("arrived"))
    asked = timed.select(scope, (clock - patience_us - 1).alias("at"), F.struct(*[c for c in timed.columns if c not in (scope, "clock")]).alias("row"))
    both = arrived.unionByName(asked, allowMissingColumns=True)
    known = ordering.running_max_in_scope(
        both, [scope], [F.col("at"), F.col("row").isNotNull()], "arrived", ordering.number_bucket(F.col("at"), ordering.TIME_BUCKET_US), "highest"
    ).where("row is not null")
    judged = known.select(scope, "row.*", F.coalesce(F.col("highest") > F.col(f"row.{seq}"), F.lit(False)).alias("is_late"))
    # Late records are numbered in a scope of their own, which is dropped.
    group, order, slot = [scope, "is_late"], [F.col(seq)], ordering.number_bucket(F.col(seq), bucket)
    numbered = ordering.row_number_in_scope(judged, group, order, slot, "emit_seq")
    numbered = ordering.running_max_in_scope(numbered, group, order, seq, slot, "previous", before=True)
    skipped = F.col(seq) - F.coalesce("previous", F.lit(-1)) - 1
    on_time = ~F.col("is_late")
    return numbered.withColumns({"emit_seq": F.when(on_time, F.col("emit_seq")), "skipped": F.when(on_time, skipped)}).drop("previous")


def given_up(released: DataFrame, scope: str = "scope", seq: str = "seq") -> DataFrame:
    """Per scope, the ranges of numbers that :func:`resequence_past_lost` gave up: ``first`` to ``last``."""
    gaps = released.where(F.col("skipped") > 0)
    return gaps.select(scope, (F.col(seq) - F.col("skipped")).alias("first"), (F.col(seq) - 1).alias("last"))
