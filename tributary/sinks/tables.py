"""Idempotent table writes on plain Parquet folders.

* :func:`write_table` appends only rows whose key is not stored yet, so a
  rerun, a replay or redelivered copies add nothing.
* :func:`merge_latest` keeps an upserted table as numbered snapshots: each
  merge writes the next ``version=N`` folder holding the newest row per key,
  and readers take the highest version.  Nothing is overwritten or deleted.

Spark's file commit protocol makes each write atomic per job, and a lost
executor's tasks are simply re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"


# What Spark reports where a folder is missing or holds no files yet; any other error is passed on.
_NOTHING_STORED = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in _NOTHING_STORED:
            raise
        return None


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by :func:`write_table` with its known schema (empty when nothing was stored)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in _NOTHING_STORED:
            raise
        return spark.createDataFrame([], schema)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to a folder.

    Rows are brought together by folder first, large folders split over
    several tasks, so that the number of files follows the data and not tasks
    times folders.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def write_table(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Append the rows of ``df`` whose ``key`` is not yet in ``path``.

    Rows of ``df`` that repeat a key are written once.
    """
    spark = df.sparkSession
    fresh = df.dropDuplicates(list(key))
    stored = read_if_exists(spark, path)
    if stored is not None:
        stored_keys = stored.select(*key)
        folders = [c for c in partition_by if c in key]
        if folders:
            # Only the stored partitions the new rows fall in can hold their keys;
            # the semi-join lets dynamic partition pruning skip the others.
            touched = fresh.select(*folders).distinct()
            stored_keys = stored_keys.join(touched, folders, "left_semi")
        fresh = fresh.join(stored_keys, list(key), "left_anti")
    append(fresh, path, partition_by)


def write_outcomes(df: DataFrame, path: str, key: Sequence[str], partition_by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Store good rows and failed ones (those with an ``error``) in one pass; return both as stored.

    They lie in folders of their own, ``status=kept`` and ``status=skipped``,
    so failures are counted without decoding again.  Reruns add nothing, but a
    row that failed before and is good now is kept, and no longer counts as
    failed.
    """
    rows = df.withColumn("status", F.when(F.col("error").isNull(), "kept").otherwise("skipped"))
    fresh, stored = rows.dropDuplicates(list(key)), read_if_exists(df.sparkSession, path)
    if stored is not None:
        known = stored.groupBy(*key).agg(F.bool_or(F.col("status") == "kept").alias("_kept"))
        fresh = fresh.join(known, list(key), "left").where(F.col("_kept").isNull() | (~F.col("_kept") & F.col("error").isNull()))
    append(fresh.select(*rows.columns), path, ["status", *partition_by])
    outcomes = read_stored(df.sparkSession, path, rows.schema)
    kept = outcomes.where(F.col("status") == "kept")
    skipped = outcomes.where(F.col("status") == "skipped").join(kept.select(*key), list(key), "left_anti")
    return kept.select(*[c for c in df.columns if c != "error"]), skipped.select(*df.columns)


def latest_version(spark: SparkSession, path: str, below: int | None = None) -> tuple[DataFrame | None, int]:
    """The newest snapshot of a versioned table (below ``below`` if given) and its number (0 when none)."""
    stored = read_if_exists(spark, path)
    if stored is None or VERSION not in stored.columns:
        return None, 0
    if below is not None:
        stored = stored.where(F.col(VERSION) < below)
    version = stored.agg(F.max(VERSION)).first()[0]
    if version is None:
        return None, 0
    return stored.where(F.col(VERSION) == version).drop(VERSION), int(version)


def merge_latest(
    updates: DataFrame,
    path: str,
    key: Sequence[str],
    order: Sequence[str],
    version: int | None = None,
) -> DataFrame:
    """Upsert ``updates`` into the versioned table at ``path``, keeping the newest row per key.

    "Newest" is the greatest ``order`` tuple.  Merging the same rows again, or
    older ones, leaves every key's row unchanged.  With ``version`` given (a
    micro-batch id), the snapshot is built from the newest version below it
    and replaces that version if it exists, so a replayed batch writes the same
    snapshot again.  Returns the new snapshot.
    """
    spark = updates.sparkSession
    current, latest = latest_version(spark, path, below=version)
    version = latest + 1 if version is None else version
    columns = updates.columns
    combined = updates if current is None else updates.unionByName(current.select(*columns))
    rest = [c for c in columns if c not in key]
    newest = combined.groupBy(*key).agg(
        F.max_by(F.struct(*rest), F.struct(*order)).alias("_row")
    ).select(*key, "_row.*")
    newest.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{VERSION}={version}")
    stored = read_stored(spark, path, newest.withColumn(VERSION, F.lit(version)).schema)
    return stored.where(F.col(VERSION) == version).drop(VERSION)
