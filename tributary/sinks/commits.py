"""Saved consumer progress: one committed offset per group and partition.

Commits are an upserted table, so the newest commit of a partition counts,
also when it goes back.  Reading resumes at the committed offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.sinks.tables import latest_version, merge_latest
from tributary.sources.topics import read_from_offsets

COMMIT = ("group_id", "topic", "partition")


def save_commits(commits: DataFrame, path: str) -> DataFrame:
    """Save ``group_id, topic, partition, offset``; rows without an offset commit nothing.  Returns the whole table."""
    rows = commits.where(F.col("offset").isNotNull()).select(*COMMIT, "offset", F.current_timestamp().alias("commit_ts"))
    return merge_latest(rows, path, key=COMMIT, order=["commit_ts"])


def read_from_commits(log: DataFrame, path: str, group_id: str) -> DataFrame:
    """The records of ``log`` from the group's committed offsets on, from the start where it has none."""
    commits, _ = latest_version(log.sparkSession, path)
    if commits is None:
        return log
    starts = commits.where(F.col("group_id") == group_id).select("topic", "partition", F.col("offset").alias("start"))
    return read_from_offsets(log, starts)
