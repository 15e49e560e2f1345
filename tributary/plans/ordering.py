"""Order restoration jobs.

* ``reorder_by_time``      hold keyed-messages events 5 s and release them in event-time order
* ``late_events``          events arriving more than the delay behind the newest seen
* ``resequence``           release seq-data per producer in gapless sequence order
* ``pending_sequence``     records still held and the number each producer waits for
* ``resequence_past_lost`` the same without waiting for numbers that are lost for good
* ``reorder_delay_needed`` how long the delay must be for few events to come too late
* ``sequence_gap_report``  per producer: released, held, missing and duplicate numbers
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import ordering, sequencing
from tributary.operators.routing import valid_events
from tributary.plans.common import decoded_messages, decoded_sequence, topic_records
from tributary.session import materialize, run_dir
from tributary.sinks.tables import write_table

DELAY_US = 5_000_000


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(valid_events(decoded_messages(spark, data_dir)).drop("value", "envelope_key"))


def _sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(decoded_sequence(spark, data_dir))


def reorder_by_time(spark: SparkSession, data_dir: str, delay_us: int = DELAY_US) -> DataFrame:
    """Decoded keyed-messages events released per partition in event-time order after the delay."""
    released = ordering.reorder_by_time(_events(spark, data_dir), delay_us)
    return released.select("partition", "offset", "key", "name", "ts", "release_ts", "is_late", "emit_seq")


def late_events(spark: SparkSession, data_dir: str, delay_us: int = DELAY_US) -> DataFrame:
    """Events arriving more than the delay behind the newest event already seen in their partition."""
    late = ordering.late_events(_events(spark, data_dir), delay_us)
    return late.select("partition", "offset", "ts", "seen_ts", "lateness_us")


def resequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq-data records released per producer in gapless sequence order from 0."""
    released = sequencing.resequence(_sequence(spark, data_dir))
    return released.select("scope", "seq", "partition", "offset", "name", "release_offset", "emit_seq")


def pending_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq-data records still held behind a gap, and the number each producer waits for."""
    held = sequencing.pending(_sequence(spark, data_dir))
    return held.select("scope", "seq", "partition", "offset", "waiting_for")


def sequence_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer: released, held, missing and duplicate sequence numbers."""
    return sequencing.gap_report(_sequence(spark, data_dir).select("scope", "seq", "partition", "offset"))


def resequence_past_lost(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """seq-data in order per producer, giving up a missing number after 5 seconds; ``report`` lists what was given up."""
    records = materialize(decoded_sequence(spark, data_dir).where(F.col("scope").isNotNull()))
    released = materialize(sequencing.resequence_past_lost(records.drop("topic"), DELAY_US))
    write_table(sequencing.given_up(released), report or run_dir(spark, "tables", "given-up"), key=["scope", "first", "last"])
    return released.select("scope", "seq", "partition", "offset", "name", "is_late", "emit_seq", "skipped")


def reorder_delay_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, the delay after which at most 5 %, 1 %, 0.1 % or none of its records come too late."""
    shares = {"delay_95_us": 50, "delay_99_us": 10, "delay_999_us": 1, "delay_all_us": 0}
    return ordering.delays_needed(topic_records(spark, data_dir, None, ["timestamp"]), DELAY_US, shares).withColumnRenamed("late_in_use", "late_at_5s")


REORDER_DELAY_NEEDED_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts FROM log_records),
late AS (SELECT topic, epoch_us(max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset")) - epoch_us(ts) AS late FROM p),
ranked AS (SELECT *, count(*) OVER (PARTITION BY topic) AS n, row_number() OVER (PARTITION BY topic ORDER BY late) AS place FROM late)
SELECT topic, count(*) AS records, count(*) FILTER (late > 5000000) AS late_at_5s,
       min(late) FILTER (place * 1000 >= n * 950) AS delay_95_us, min(late) FILTER (place * 1000 >= n * 990) AS delay_99_us,
       min(late) FILTER (place * 1000 >= n * 999) AS delay_999_us, max(late) AS delay_all_us
FROM ranked GROUP BY topic
"""
