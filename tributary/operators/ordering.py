"""Order restoration over whole scopes without putting a scope on one task.

A window partitioned only by the ordering scope (a log partition, a producer)
sends the whole scope to one task, and a log may have few, very large scopes.
The helpers here split each scope into *buckets* that are monotone in the
ordering (a time range, an offset range, a sequence range):

* prefix results per bucket are computed on a small ``(scope, bucket)``
  aggregate (one row per bucket), and
* the per-row work runs in windows partitioned by ``(scope, bucket)``,

so a hot scope is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket widths.
TIME_BUCKET_US = 60 * 1_000_000  # one minute of event time
OFFSET_BUCKET = 100_000  # offsets per bucket
SEQ_BUCKET = 100_000  # sequence numbers per bucket


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def row_number_in_scope(
    df: DataFrame,
    scope: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within ``scope`` in ``order``.

    ``bucket`` must never decrease along ``order`` (e.g. a time floor of the
    first ordering column).  Rows of earlier buckets are counted on the
    ``(scope, bucket)`` aggregate; rows are numbered inside their bucket.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*scope, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*scope).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select(*scope, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    joined = _null_safe_join(b, base, [*scope, "_bucket"])
    inner = Window.partitionBy(*scope, "_bucket").orderBy(*order)
    return joined.withColumn(name, (F.row_number().over(inner) + F.col("_base")).cast("bigint")).drop(
        "_bucket", "_base"
    )


def running_max_in_scope(
    df: DataFrame,
    scope: Sequence[str],
    order: Sequence[Column],
    value: str,
    bucket: Column,
    name: str,
    before: bool = False,
) -> DataFrame:
    """Add ``name`` = greatest ``value`` over rows of the scope up to this one in ``order``, or only over those before it."""
    b = df.withColumn("_bucket", bucket)
    maxima = b.groupBy(*scope, "_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*scope).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = maxima.select(*scope, "_bucket", F.max("_bmax").over(earlier).alias("_prior"))
    joined = _null_safe_join(b, prior, [*scope, "_bucket"])
    inner = Window.partitionBy(*scope, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    return joined.withColumn(name, F.greatest(F.col("_prior"), F.max(value).over(inner))).drop(
        "_bucket", "_prior"
    )


def _plus_us(ts: Column, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(micros))


def time_bucket(ts: Column, width_us: int = TIME_BUCKET_US) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("bigint")


def number_bucket(n: Column, width: int) -> Column:
    return F.floor(n / F.lit(width)).cast("bigint")


def reorder_by_time(
    events: DataFrame,
    delay_us: int = 5_000_000,
    scope: str = "partition",
    arrival: str = "offset",
    ts: str = "ts",
    time_bucket_us: int = TIME_BUCKET_US,
    arrival_bucket: int = OFFSET_BUCKET,
) -> DataFrame:
    """Release events in event-time order after a hold of ``delay_us``.

    ``seen`` is the newest event time among events of the scope that arrived
    up to this one.  An event is released at ``greatest(seen, ts + delay)``;
    one that arrives after its own release time is late and passes at once,
    never dropped.  ``emit_seq`` numbers releases per scope by release time,
    then event time, then arrival.
    """
    seen = running_max_in_scope(
        events,
        [scope],
        [F.col(arrival)],
        ts,
        number_bucket(F.col(arrival), arrival_bucket),
        "seen_ts",
    )
    due = _plus_us(F.col(ts), delay_us)
    released = seen.withColumn("release_ts", F.greatest(F.col("seen_ts"), due)).withColumn(
        "is_late", F.col("seen_ts") > due
    )
    return row_number_in_scope(
        released,
        [scope],
        [F.col("release_ts"), F.col(ts), F.col(arrival)],
        time_bucket(F.col("release_ts"), time_bucket_us),
        "emit_seq",
    )


def late_events(
    events: DataFrame,
    delay_us: int = 5_000_000,
    scope: str = "partition",
    arrival: str = "offset",
    ts: str = "ts",
    arrival_bucket: int = OFFSET_BUCKET,
) -> DataFrame:
    """Events that arrive more than the delay behind the newest event already seen."""
    seen = running_max_in_scope(
        events, [scope], [F.col(arrival)], ts, number_bucket(F.col(arrival), arrival_bucket), "seen_ts"
    )
    return seen.where(F.col("seen_ts") > _plus_us(F.col(ts), delay_us)).withColumn(
        "lateness_us", F.unix_micros("seen_ts") - F.unix_micros(ts)
    )


def delays_needed(records: DataFrame, in_use_us: int, shares: dict[str, int]) -> DataFrame:
    """Per topic, how long a reorder delay must be so that at most a share of the records comes later.

    ``shares`` maps column names to records per thousand that may be late (0:
    none).  A record's lateness is how far it lies behind the newest one of
    its partition up to its offset.  Records are counted by lateness first, so
    what is ordered is the distinct values, most of them 0.
    """
    bucket = number_bucket(F.col("offset"), OFFSET_BUCKET)
    seen = running_max_in_scope(records, ["topic", "partition"], [F.col("offset")], "timestamp", bucket, "_seen")
    late = (F.unix_micros("_seen") - F.unix_micros("timestamp")).alias("late")
    counts = seen.select("topic", late).groupBy("topic", "late").agg(F.count("*").alias("n"))
    later = Window.partitionBy("topic").orderBy(F.desc("late")).rowsBetween(Window.unboundedPreceding, -1)
    above = counts.withColumn("above", F.coalesce(F.sum("n").over(later), F.lit(0)))
    totals = counts.groupBy("topic").agg(F.sum("n").alias("records"))
    enough = {name: F.min(F.when(F.col("above") * 1000 <= F.col("records") * per_thousand, F.col("late"))) for name, per_thousand in shares.items()}
    return above.join(totals, "topic").groupBy("topic", "records").agg(
        F.coalesce(F.sum(F.when(F.col("late") > in_use_us, F.col("n"))), F.lit(0)).alias("late_in_use"), *[column.alias(name) for name, column in enough.items()]
    )
