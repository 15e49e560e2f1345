"""Resumable, at-least-once consumption: ledgers, commits and resume points.

* ``read_ledger``               parse ledger lines, flag the ones that do not parse
* ``compact_ledger``            the ledger as ranges of offsets, merged with those saved before
* ``last_processed``            highest and newest ledger offset per partition
* ``resume_positions``          resume one past the highest processed offset
* ``commit_gap``                processing ahead of the newest commit, and where to resume
* ``skip_processed``            drop records already in the ledger
* ``write_with_ledger``         store records with their position; the ledger derives from them
* ``resume_commit_offsets``     the offsets a restart commits, one row each
* ``read_from_offsets``         read each partition from its resume offset
* ``ledger_coverage``           how much of the log below the last offset is recorded
* ``resume_after_restart``      resume offset and its source per assignment
* ``consumer_lag``              offsets between the newest commit and the end
* ``ordered_resumable_consume`` skip, decode, resequence and store with positions
* ``offsets_to_commit_per_group`` what each member commits after a rebalance
* ``lag_history``               how far behind the log each group was when it committed, by hour
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.envelope import POSITION, distinct_positions, position_text, read_log, read_table, utc_hour
from tributary.operators import progress, ranges, sequencing
from tributary.plans.common import decoded_sequence, topic_records
from tributary.session import materialize, run_dir
from tributary.sinks.commits import save_commits
from tributary.sinks.tables import VERSION, latest_version, read_stored, write_table
from tributary.sources.topics import read_from_offsets as read_from_starts


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.ledger_positions(read_table(spark, data_dir, "ledger_lines"))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines parsed into positions, with invalid lines flagged."""
    parsed = progress.parse_ledger(read_table(spark, data_dir, "ledger_lines"))
    return parsed.select("entry_id", "member_id", "line_no", "topic", "partition", "offset", "valid")


def compact_ledger(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The ledger as ranges of processed offsets, merged with those saved in ``target`` before.

    Each run saves a new snapshot there; lines that aren't valid are stored in
    its ``invalid`` folder, each once.
    """
    target = target or run_dir(spark, "tables", "ledger")
    lines = read_table(spark, data_dir, "ledger_lines")
    parsed = materialize(progress.parse_ledger(lines.withColumn("text", F.col("line"))))
    write_table(parsed.where("not valid").select("entry_id", "member_id", "line_no", "text"), f"{target}/invalid", key=["entry_id"])
    found = ranges.offset_ranges(parsed.where("valid"))
    saved, version = latest_version(spark, f"{target}/ranges")
    merged = found if saved is None else ranges.merge_ranges(found.unionByName(saved))
    merged.write.parquet(f"{target}/ranges/{VERSION}={version + 1}")
    return latest_version(spark, f"{target}/ranges")[0].select("topic", "partition", "first_offset", "last_offset")


def last_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: highest ledger offset, offset of the newest line, and line count."""
    return progress.last_processed(_ledger(spark, data_dir))


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assignment found in the ledger: resume one past the highest processed offset."""
    return progress.resume_positions(read_table(spark, data_dir, "partition_assignments"), _ledger(spark, data_dir))


def commit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assignment in the ledger: how far processing runs ahead of the newest commit."""
    return progress.commit_gap(
        read_table(spark, data_dir, "partition_assignments"),
        _ledger(spark, data_dir),
        read_table(spark, data_dir, "commit_log"),
    )


def skip_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq-data records whose exact position is not in the ledger."""
    records = topic_records(spark, data_dir, ["seq-data"], ["key", "value", "timestamp"])
    return progress.skip_processed(records, _ledger(spark, data_dir)).select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )


def store_with_ledger(records: DataFrame, path: str) -> DataFrame:
    """Store records with their position and ledger line in the same row (idempotent on position).

    The ledger is the ``ledger_line`` column of the stored rows, so data and
    ledger can never disagree.
    """
    rows = records.withColumn("ledger_line", position_text("topic", "partition", "offset"))
    write_table(rows, path, key=POSITION, partition_by=["topic"])
    return read_stored(records.sparkSession, path, rows.schema).select(*rows.columns)


def write_with_ledger(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store unprocessed seq-data records with their position; the ledger derives from them."""
    records = topic_records(spark, data_dir, ["seq-data"], ["value"])
    fresh = progress.skip_processed(records, _ledger(spark, data_dir)).select("topic", "partition", "offset", "value")
    stored = store_with_ledger(fresh, target or run_dir(spark, "tables", "seq-data-stored"))
    return stored.select("topic", "partition", "offset", "value", "ledger_line")


def resume_commit_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offsets a restart commits per assignment: ``start_used + 1 .. last``, then ``last + 1``."""
    return progress.offsets_to_commit(commit_gap(spark, data_dir))


def read_from_offsets(spark: SparkSession, data_dir: str, topic: str = "seq-data") -> DataFrame:
    """seq-data from each partition's resume offset (after the ledger), or from 0."""
    ledger = _ledger(spark, data_dir).where(F.col("topic") == topic)
    starts = progress.ledger_last(ledger).select("topic", "partition", (F.col("last") + 1).alias("start"))
    log = read_log(spark, data_dir).where(F.col("topic") == topic).select(*POSITION, "timestamp", "value")
    return distinct_positions(read_from_starts(log, starts).select(*POSITION, "timestamp", "value"))


def ledger_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger partition: last offset, recorded and unknown offsets, and holes below last."""
    return progress.ledger_coverage(_ledger(spark, data_dir), read_log(spark, data_dir).select(*POSITION))


def resume_after_restart(spark: SparkSession, data_dir: str, commits: str | None = None) -> DataFrame:
    """Per assignment: resume after the ledger, else at the newest commit, else at the start.

    The offsets are saved in the ``commits`` table, where
    :func:`tributary.sinks.commits.read_from_commits` starts reading.
    """
    resume = progress.resume_after_restart(
        read_table(spark, data_dir, "partition_assignments"),
        _ledger(spark, data_dir),
        read_table(spark, data_dir, "commit_log"),
        read_log(spark, data_dir).select(*POSITION),
    )
    save_commits(resume.withColumnRenamed("resume_offset", "offset"), commits or run_dir(spark, "tables", "commits"))
    return resume


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assignment: offsets between the newest commit (or the start) and the partition's end."""
    return progress.consumer_lag(
        read_table(spark, data_dir, "partition_assignments"),
        read_table(spark, data_dir, "commit_log"),
        read_log(spark, data_dir).select(*POSITION),
    )


def ordered_resumable_consume(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    commits: str | None = None,
    group_id: str = "ordered-consumer",
) -> DataFrame:
    """Resequence seq-data per producer and store released records not yet in the ledger.

    Rows are stored with their position and ledger line in one write; a rerun
    stores nothing twice.  Then each partition is committed up to its first
    record that is still held, so that a restart reads no less than it needs.
    """
    records = materialize(decoded_sequence(spark, data_dir))
    fresh = progress.skip_processed(sequencing.resequence(records), _ledger(spark, data_dir))
    rows = fresh.select("scope", "seq", "topic", "partition", "offset", "name", "emit_seq")
    stored = store_with_ledger(rows, target or run_dir(spark, "tables", "seq-data-ordered"))
    log = read_log(spark, data_dir).where(F.col("topic") == "seq-data").select(*POSITION)
    done = progress.offsets_before_held(log, sequencing.pending(records))
    save_commits(done.withColumn("group_id", F.lit(group_id)), commits or run_dir(spark, "tables", "commits"))
    return stored.select("scope", "seq", "topic", "partition", "offset", "name", "emit_seq")


def offsets_to_commit_per_group(spark: SparkSession, data_dir: str, commits: str | None = None) -> DataFrame:
    """Per group and member, what to commit after a rebalance: one past the last processed offset of each owned partition.

    The offsets are saved in the ``commits`` table.
    """
    owned = materialize(progress.owned_offsets(read_table(spark, data_dir, "partition_assignments"), _ledger(spark, data_dir)))
    save_commits(owned, commits or run_dir(spark, "tables", "commits"))
    entries = F.sort_array(F.collect_list(F.struct("topic", "partition", "offset")))
    return owned.groupBy("group_id", "member_id").agg(entries.alias("offsets"))


def lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, partition and hour: number of commits, the greatest lag and the last one."""
    log = read_log(spark, data_dir).select(*POSITION, "timestamp")
    lags = progress.lag_at_commit(read_table(spark, data_dir, "commit_log"), log)
    return lags.groupBy("group_id", "topic", "partition", utc_hour("commit_ts").alias("hour")).agg(
        F.count("*").alias("commits"),
        F.max("lag").alias("max_lag"),
        F.max_by("lag", F.struct("commit_ts", "commit_id")).alias("last_lag"),
    )


# Reference SQL (DuckDB) for the jobs above.  PARSED_LEDGER_SQL parses the
# ledger the same way as ``read_ledger``.

PARSED_LEDGER_SQL = """
WITH t AS (SELECT entry_id, member_id, line_no, rtrim(line, ' ' || chr(9) || chr(13)) AS l FROM ledger_lines),
p AS (
  SELECT t.*,
    regexp_full_match(l, '[^\\[\\]]+\\[[0-9]+\\]@[0-9]+') AS m,
    regexp_extract(l, '^([^\\[\\]]+)\\[([0-9]+)\\]@([0-9]+)$', 1) AS t_part,
    try_cast(regexp_extract(l, '^([^\\[\\]]+)\\[([0-9]+)\\]@([0-9]+)$', 2) AS INTEGER) AS p_part,
    try_cast(regexp_extract(l, '^([^\\[\\]]+)\\[([0-9]+)\\]@([0-9]+)$', 3) AS BIGINT) AS o_part
  FROM t),
parsed AS (
  SELECT entry_id, member_id, line_no,
    CASE WHEN v THEN t_part END AS topic, CASE WHEN v THEN p_part END AS "partition",
    CASE WHEN v THEN o_part END AS "offset", v AS valid
  FROM (SELECT p.*, coalesce(m AND p_part IS NOT NULL AND o_part IS NOT NULL, false) AS v FROM p)),
ledger AS (SELECT * FROM parsed WHERE valid)
"""

READ_LEDGER_SQL = PARSED_LEDGER_SQL + """
SELECT entry_id, member_id, line_no, topic, "partition", "offset", valid FROM parsed
"""

LAST_PROCESSED_SQL = PARSED_LEDGER_SQL + """
, r AS (SELECT ledger.*, row_number() OVER (PARTITION BY topic, "partition" ORDER BY line_no DESC, entry_id DESC) AS rn
        FROM ledger)
SELECT topic, "partition", max("offset") AS last_offset, max(CASE WHEN rn = 1 THEN "offset" END) AS newest_offset,
       count(*)::BIGINT AS lines
FROM r GROUP BY topic, "partition"
"""

COMPACT_LEDGER_SQL = PARSED_LEDGER_SQL + """
, spots AS (SELECT DISTINCT topic, "partition", "offset" FROM ledger),
runs AS (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM spots)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset FROM runs GROUP BY topic, "partition", run
"""

RESUME_POSITIONS_SQL = PARSED_LEDGER_SQL + """
, last AS (SELECT topic, "partition", max("offset") AS last FROM ledger GROUP BY ALL)
SELECT a.group_id, a.member_id, a.topic, a."partition", last.last + 1 AS resume_offset
FROM partition_assignments a JOIN last ON last.topic = a.topic AND last."partition" = a."partition"
"""

NEWEST_COMMIT_SQL = """
, newest AS (
  SELECT group_id, topic, "partition", committed_offset AS committed FROM (
    SELECT c.*, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_ts DESC, commit_id DESC) AS rn
    FROM commit_log c) WHERE rn = 1)
"""

COMMIT_GAP_SQL = PARSED_LEDGER_SQL + NEWEST_COMMIT_SQL + """
, last AS (SELECT topic, "partition", max("offset") AS last FROM ledger GROUP BY ALL),
g AS (
  SELECT a.group_id, a.topic, a."partition", last.last, n.committed,
         coalesce(n.committed, greatest(last.last - 20, 0)) AS start_used
  FROM partition_assignments a
  JOIN last ON last.topic = a.topic AND last."partition" = a."partition"
  LEFT JOIN newest n ON n.group_id = a.group_id AND n.topic = a.topic AND n."partition" = a."partition")
SELECT group_id, topic, "partition", last, committed, start_used, greatest(last - start_used, 0) AS gap,
       last + 1 AS resume_at
FROM g
"""

SKIP_PROCESSED_SQL = PARSED_LEDGER_SQL + """
SELECT DISTINCT l.key, l.value, l.topic, l."partition", l."offset", l."timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM log_records l
WHERE l.topic = 'seq-data' AND NOT EXISTS (
  SELECT 1 FROM ledger g WHERE g.topic = l.topic AND g."partition" = l."partition" AND g."offset" = l."offset")
"""

WRITE_WITH_LEDGER_SQL = PARSED_LEDGER_SQL + """
SELECT DISTINCT l.topic, l."partition", l."offset", l.value,
       l.topic || '[' || l."partition"::VARCHAR || ']@' || l."offset"::VARCHAR AS ledger_line
FROM log_records l
WHERE l.topic = 'seq-data' AND NOT EXISTS (
  SELECT 1 FROM ledger g WHERE g.topic = l.topic AND g."partition" = l."partition" AND g."offset" = l."offset")
"""

READ_FROM_OFFSETS_SQL = PARSED_LEDGER_SQL + """
, s AS (SELECT "partition", max("offset") + 1 AS start FROM ledger WHERE topic = 'seq-data' GROUP BY ALL)
SELECT DISTINCT l.topic, l."partition", l."offset", l."timestamp" AT TIME ZONE 'UTC' AS "timestamp", l.value
FROM log_records l LEFT JOIN s ON s."partition" = l."partition"
WHERE l.topic = 'seq-data' AND l."offset" >= coalesce(s.start, 0)
"""

LEDGER_COVERAGE_SQL = PARSED_LEDGER_SQL + """
, lp AS (SELECT DISTINCT topic, "partition", "offset" FROM ledger),
logp AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
last AS (SELECT topic, "partition", max("offset") AS last FROM lp GROUP BY ALL),
rec AS (
  SELECT lp.topic, lp."partition",
         count(logp."offset")::BIGINT AS recorded, (count(*) - count(logp."offset"))::BIGINT AS unknown
  FROM lp LEFT JOIN logp ON logp.topic = lp.topic AND logp."partition" = lp."partition" AND logp."offset" = lp."offset"
  GROUP BY ALL),
holes AS (
  SELECT logp.topic, logp."partition", count(*)::BIGINT AS holes
  FROM logp JOIN last ON last.topic = logp.topic AND last."partition" = logp."partition"
  WHERE logp."offset" <= last.last AND NOT EXISTS (
    SELECT 1 FROM lp WHERE lp.topic = logp.topic AND lp."partition" = logp."partition" AND lp."offset" = logp."offset")
  GROUP BY ALL)
SELECT last.topic, last."partition", last.last, rec.recorded, coalesce(holes.holes, 0) AS holes, rec.unknown
FROM last JOIN rec ON rec.topic = last.topic AND rec."partition" = last."partition"
LEFT JOIN holes ON holes.topic = last.topic AND holes."partition" = last."partition"
"""

RESUME_AFTER_RESTART_SQL = PARSED_LEDGER_SQL + NEWEST_COMMIT_SQL + """
, last AS (SELECT topic, "partition", max("offset") AS last FROM ledger GROUP BY ALL),
earliest AS (SELECT topic, "partition", min("offset") AS earliest FROM log_records GROUP BY ALL)
SELECT a.group_id, a.topic, a."partition",
       CASE WHEN last.last IS NOT NULL THEN last.last + 1 WHEN n.committed IS NOT NULL THEN n.committed
            ELSE e.earliest END AS resume_offset,
       CASE WHEN last.last IS NOT NULL THEN 'ledger' WHEN n.committed IS NOT NULL THEN 'commit'
            WHEN e.earliest IS NOT NULL THEN 'earliest' ELSE 'empty' END AS source
FROM partition_assignments a
LEFT JOIN last ON last.topic = a.topic AND last."partition" = a."partition"
LEFT JOIN newest n ON n.group_id = a.group_id AND n.topic = a.topic AND n."partition" = a."partition"
LEFT JOIN earliest e ON e.topic = a.topic AND e."partition" = a."partition"
"""

CONSUMER_LAG_SQL = """
WITH x AS (SELECT 1)
""" + NEWEST_COMMIT_SQL + """
, b AS (SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS end_offset FROM log_records GROUP BY ALL)
SELECT a.group_id, a.member_id, a.topic, a."partition", b.end_offset, n.committed,
       CASE WHEN n.committed IS NOT NULL THEN b.end_offset - n.committed ELSE b.end_offset - b.earliest END AS lag
FROM partition_assignments a
LEFT JOIN b ON b.topic = a.topic AND b."partition" = a."partition"
LEFT JOIN newest n ON n.group_id = a.group_id AND n.topic = a.topic AND n."partition" = a."partition"
"""

RESUME_COMMIT_OFFSETS_SQL = COMMIT_GAP_SQL.replace(
    "SELECT group_id, topic, \"partition\", last, committed, start_used, greatest(last - start_used, 0) AS gap,\n"
    "       last + 1 AS resume_at\nFROM g",
    "SELECT group_id, topic, \"partition\",\n"
    "       unnest(CASE WHEN last - start_used > 0 THEN range(start_used + 1, last + 2) ELSE [last + 1] END) AS \"offset\"\n"
    "FROM g",
)

OFFSETS_TO_COMMIT_PER_GROUP_SQL = PARSED_LEDGER_SQL + """
, last AS (SELECT topic, "partition", max("offset") AS last FROM ledger GROUP BY ALL),
owner AS (
  SELECT group_id, topic, "partition", arg_max(member_id, (assigned_ts, assignment_id)) AS member_id
  FROM partition_assignments GROUP BY ALL
)
SELECT group_id, member_id,
       list({'topic': topic, 'partition': "partition", 'offset': last + 1} ORDER BY topic, "partition") AS offsets
FROM owner JOIN last USING (topic, "partition") GROUP BY group_id, member_id
"""

LAG_HISTORY_SQL = """
WITH bounds AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM log_records GROUP BY ALL),
lags AS (
  SELECT c.*, greatest(coalesce((
    SELECT min(l."offset") FROM log_records l
    WHERE l.topic = c.topic AND l."partition" = c."partition" AND l."timestamp" > c.commit_ts), b.end_offset) - c.committed_offset, 0) AS lag
  FROM commit_log c JOIN bounds b ON b.topic = c.topic AND b."partition" = c."partition"
)
SELECT group_id, topic, "partition", date_trunc('hour', commit_ts) AS hour, count(*) AS commits, max(lag) AS max_lag,
       arg_max(lag, (commit_ts, commit_id)) AS last_lag
FROM lags GROUP BY ALL
"""
