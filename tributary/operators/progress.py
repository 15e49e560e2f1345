"""Progress tracking: ledgers of processed positions, commits and resume points.

A ledger lists processed positions in release order (not offset order), so
its last line need not hold the highest offset and held records leave holes
below it.  Everything here is a grouped aggregate or an equi-join on the
position or partition; the small per-partition tables are left for the
planner (and AQE) to broadcast by their measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.envelope import POSITION
from tributary.functions.ledger import parse_line
from tributary.operators import ordering, ranges

# With no commit, a resume scan starts this far below the last processed offset.
UNCOMMITTED_LOOKBACK = 20
# Offsets to commit that one row holds while they are listed.
COMMIT_BLOCK = 10_000
# Width of the time buckets that commits are compared with the log in.
LAG_BUCKET_US = 10 * 60 * 1_000_000


def parse_ledger(lines: DataFrame) -> DataFrame:
    """Ledger lines with ``topic, partition, offset, valid`` (parts null when invalid)."""
    parsed = lines.withColumn("_pos", parse_line("line"))
    return parsed.select(
        *[c for c in lines.columns if c != "line"],
        F.col("_pos.topic").alias("topic"),
        F.col("_pos.partition").alias("partition"),
        F.col("_pos.offset").alias("offset"),
        F.col("_pos.valid").alias("valid"),
    )


def ledger_positions(lines: DataFrame) -> DataFrame:
    """Valid ledger entries (``line_no`` and ``entry_id`` kept when present)."""
    return parse_ledger(lines).where(F.col("valid")).drop("valid")


def last_processed(positions: DataFrame) -> DataFrame:
    """Per topic partition: highest offset, offset of the newest line, and line count."""
    return positions.groupBy("topic", "partition").agg(
        F.max("offset").alias("last_offset"),
        F.max_by("offset", F.struct("line_no", "entry_id")).alias("newest_offset"),
        F.count(F.lit(1)).alias("lines"),
    )


def ledger_last(positions: DataFrame) -> DataFrame:
    """``topic, partition, last`` = highest processed offset per partition."""
    return positions.groupBy("topic", "partition").agg(F.max("offset").alias("last"))


def newest_commits(commits: DataFrame) -> DataFrame:
    """Per group and partition, the committed offset of the newest commit (time, then id)."""
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("commit_ts", "commit_id")).alias("committed")
    )


def _on_partition(left: DataFrame, right: DataFrame, how: str, extra: list[str] | None = None) -> DataFrame:
    keys = ["topic", "partition", *(extra or [])]
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond: Column | None = None
    for k in keys:
        c = left[k] == r[f"_r_{k}"]
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def resume_positions(assignments: DataFrame, positions: DataFrame) -> DataFrame:
    """Assigned partitions found in the ledger, resuming one past the highest processed offset."""
    last = ledger_last(positions)
    joined = _on_partition(assignments, last, "inner")
    return joined.select("group_id", "member_id", "topic", "partition", (F.col("last") + 1).alias("resume_offset"))


def commit_gap(assignments: DataFrame, positions: DataFrame, commits: DataFrame) -> DataFrame:
    """How far processing runs ahead of the group's newest commit, and where to resume."""
    with_last = _on_partition(assignments, ledger_last(positions), "inner")
    joined = _on_partition(with_last, newest_commits(commits), "left", ["group_id"])
    start_used = F.coalesce(F.col("committed"), F.greatest(F.col("last") - UNCOMMITTED_LOOKBACK, F.lit(0)))
    return joined.select(
        "group_id",
        "topic",
        "partition",
        "last",
        "committed",
        start_used.alias("start_used"),
        F.greatest(F.col("last") - start_used, F.lit(0)).alias("gap"),
        (F.col("last") + 1).alias("resume_at"),
    )


def offsets_to_commit(gaps: DataFrame, block: int = COMMIT_BLOCK) -> DataFrame:
    """The offsets a resume commits: ``start_used + 1 .. last`` then ``last + 1`` (empty range when no gap).

    A long gap is cut into blocks of offsets first, which are dealt out over
    the tasks, so no row ever holds the offsets of a whole gap.
    """
    end = F.col("last") + 1
    first = F.when(F.col("gap") > 0, F.col("start_used") + 1).otherwise(end)
    scope = ["group_id", "topic", "partition"]
    blocks = gaps.select(*scope, end.alias("_end"), F.explode(F.sequence(first, end, F.lit(block).cast("long"))).alias("_first"))
    dealt = blocks.repartition(*scope, "_first")
    return dealt.select(*scope, F.explode(F.sequence("_first", F.least("_end", F.col("_first") + block - 1))).alias("offset"))


def skip_processed(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records whose exact position is not in the ledger (holes below the last offset are kept)."""
    return ranges.not_in_bitmaps(records, ranges.offset_bitmaps(positions))


def group_starts(assignments: DataFrame, commits: DataFrame) -> DataFrame:
    """Where each group goes on in its partitions: its newest commit, or 0 where it has none."""
    owned = assignments.select("group_id", "topic", "partition").distinct()
    joined = _on_partition(owned, newest_commits(commits), "left", ["group_id"])
    return joined.select("group_id", "topic", "partition", F.coalesce("committed", F.lit(0)).cast("long").alias("start"))


def resume_after_restart(
    assignments: DataFrame, positions: DataFrame, commits: DataFrame, log_positions: DataFrame
) -> DataFrame:
    """Per assignment: after the ledger, else the newest commit, else the partition's start."""
    with_last = _on_partition(assignments, ledger_last(positions), "left")
    with_commit = _on_partition(with_last, newest_commits(commits), "left", ["group_id"])
    earliest = log_positions.groupBy("topic", "partition").agg(F.min("offset").alias("earliest"))
    joined = _on_partition(with_commit, earliest, "left")
    resume = (
        F.when(F.col("last").isNotNull(), F.col("last") + 1)
        .when(F.col("committed").isNotNull(), F.col("committed"))
        .otherwise(F.col("earliest"))
    )
    source = (
        F.when(F.col("last").isNotNull(), F.lit("ledger"))
        .when(F.col("committed").isNotNull(), F.lit("commit"))
        .when(F.col("earliest").isNotNull(), F.lit("earliest"))
        .otherwise(F.lit("empty"))
    )
    return joined.select("group_id", "topic", "partition", resume.alias("resume_offset"), source.alias("source"))


def consumer_lag(assignments: DataFrame, commits: DataFrame, log_positions: DataFrame) -> DataFrame:
    """Offsets between the newest commit (or the partition start) and the partition's end."""
    bounds = log_positions.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("end_offset")
    )
    joined = _on_partition(_on_partition(assignments, bounds, "left"), newest_commits(commits), "left", ["group_id"])
    lag = F.when(F.col("committed").isNotNull(), F.col("end_offset") - F.col("committed")).otherwise(
        F.col("end_offset") - F.col("earliest")
    )
    return joined.select("group_id", "member_id", "topic", "partition", "end_offset", "committed", lag.alias("lag"))


def ledger_coverage(positions: DataFrame, log_positions: DataFrame) -> DataFrame:
    """Per ledger partition: last offset, recorded and unknown ledger offsets, and log holes below last.

    One full outer join of ledger and log positions (shuffled on the position)
    and one aggregate; the per-partition ``last`` is a small table joined back.
    """
    ledger = positions.select(*POSITION).distinct().withColumn("_in_ledger", F.lit(True))
    last = ledger.groupBy("topic", "partition").agg(F.max("offset").alias("last"))
    log = _on_partition(log_positions.select(*POSITION).distinct(), last.select("topic", "partition"), "left_semi")
    both = ledger.join(log.withColumn("_in_log", F.lit(True)), POSITION, "full_outer")
    with_last = _on_partition(both, last, "inner")
    in_ledger = F.coalesce(F.col("_in_ledger"), F.lit(False))
    in_log = F.coalesce(F.col("_in_log"), F.lit(False))
    return with_last.groupBy("topic", "partition").agg(
        F.first("last").alias("last"),
        F.count_if(in_ledger & in_log).alias("recorded"),
        F.count_if(in_log & ~in_ledger & (F.col("offset") <= F.col("last"))).alias("holes"),
        F.count_if(in_ledger & ~in_log).alias("unknown"),
    )


def offsets_before_held(log_positions: DataFrame, held: DataFrame) -> DataFrame:
    """Per partition of the log, the offset up to which nothing is held: ``topic, partition, offset``."""
    ends = log_positions.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    first_held = held.groupBy("topic", "partition").agg(F.min("offset").alias("held"))
    joined = _on_partition(ends, first_held, "left")
    return joined.select("topic", "partition", F.coalesce("held", "end").alias("offset"))


def owned_offsets(assignments: DataFrame, positions: DataFrame) -> DataFrame:
    """Per group and partition its newest owner and one past the last processed offset; unprocessed partitions are left out."""
    owners = assignments.groupBy("group_id", "topic", "partition").agg(
        F.max_by("member_id", F.struct("assigned_ts", "assignment_id")).alias("member_id")
    )
    joined = _on_partition(owners, ledger_last(positions), "inner")
    return joined.select("group_id", "member_id", "topic", "partition", (F.col("last") + 1).alias("offset"))


def lag_at_commit(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Each commit with ``lag``: the offsets between it and the partition's end at that time.

    The end is the lowest offset with a later timestamp, else one past the
    highest.  Going back in time over log and commits together, it is the
    lowest offset met so far; commits come before records of the same moment.
    Commits for partitions without records are left out.
    """
    scope = ["topic", "partition"]
    log = _on_partition(log, commits.select(*scope).distinct(), "left_semi")
    ends = log.groupBy(*scope).agg((F.max("offset") + 1).alias("end"))
    # Greatest values are looked for, so offsets are negative.
    moments = log.groupBy(*scope, F.col("timestamp").alias("at")).agg((-F.min("offset")).alias("met"))
    asked = commits.select(*scope, F.col("commit_ts").alias("at"), F.struct("group_id", "commit_id", "committed_offset").alias("commit"))
    both = moments.unionByName(asked, allowMissingColumns=True)
    back = -ordering.time_bucket(F.col("at"), LAG_BUCKET_US)
    order = [F.desc("at"), F.col("commit").isNull()]
    met = ordering.running_max_in_scope(both, scope, order, "met", back, "later").where("commit is not null")
    lag = F.greatest(F.coalesce(-F.col("later"), F.col("end")) - F.col("commit.committed_offset"), F.lit(0))
    return _on_partition(met, ends, "inner").select(*scope, F.col("at").alias("commit_ts"), "commit.*", lag.alias("lag"))
