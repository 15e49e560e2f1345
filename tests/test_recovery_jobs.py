"""Jobs that rebuild, repartition or resume a log, against plain-Python versions and across reruns."""

from __future__ import annotations

import os
import random
import zlib
from datetime import datetime, timedelta

import plain
import pytest
from pyspark.sql import functions as F

from tributary.envelope import ENVELOPE
from tributary.operators import sequencing
from tributary.plans import  ordering, produce, progress, routing, topics
from tributary.sinks import commits
from tributary.sinks.tables import read_if_exists

START = datetime(2026, 3, 2)


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, small_dir):
    return os.path.join(os.path.dirname(small_dir), request.param)


def _distinct(data_dir, topic):
    rows = {(r["partition"], r["offset"]): r for r in plain.rows(data_dir, "log_records") if r["topic"] == topic}
    return list(rows.values())


def test_repartitioned_topic_keeps_order_and_reruns_add_nothing(spark, data_dir, tmp_path):
    want, ends = {}, {}
    for r in sorted(_distinct(data_dir, "seq-data"), key=lambda r: (r["offset"], r["partition"])):
        p = r["partition"] if r["key"] is None else zlib.crc32(r["key"]) % 8
        want[r["partition"], r["offset"]] = (p, ends.get(p, 0), r["key"], r["value"])
        ends[p] = ends.get(p, 0) + 1
    target = str(tmp_path / "topics")
    got = topics.repartition_topic(spark, data_dir, target=target).collect()
    assert {(r.source_partition, r.source_offset): (r.partition, r.offset, r.key, r.value) for r in got} == want
    assert topics.repartition_topic(spark, data_dir, target=target).count() == 0
    assert spark.read.parquet(target).count() == len(want)


def test_resequence_past_lost_matches_its_definition(spark):
    """Random arrivals with lost, late and repeated numbers, judged record by record."""
    dice = random.Random(5)
    rows = []
    for scope in ("a", "b"):
        clock = 0
        for offset in range(120):
            clock += dice.choice([0, 0, 1, 1, 2, 9])
            rows.append((scope, max(0, offset // 2 + dice.randint(-8, 8)), dice.randint(0, 1), offset, "n", START + timedelta(seconds=clock - dice.randint(0, 3))))
    df = spark.createDataFrame(rows, "scope string, seq bigint, partition int, offset bigint, name string, timestamp timestamp")
    got = {(r.scope, r.seq): (r.offset, r.is_late, r.emit_seq, r.skipped) for r in sequencing.resequence_past_lost(df, seq="seq", bucket=7).collect()}
    want = {}
    for scope in ("a", "b"):
        seen, now, counted = set(), datetime.min, []
        for r in sorted((r for r in rows if r[0] == scope), key=lambda r: (r[3], r[2])):
            if r[1] not in seen:
                seen.add(r[1])
                now = max(now, r[5])
                late = any(seq > r[1] and now - clock > timedelta(seconds=5) for seq, clock, *_ in counted)
                counted.append((r[1], now, r[3], late))
        last, n = -1, 0
        for seq, _, offset, late in sorted(counted):
            if late:
                want[scope, seq] = (offset, True, None, None)
            else:
                n += 1
                want[scope, seq] = (offset, False, n, seq - last - 1)
                last = seq
    assert got == want
    assert any(w[1] for w in want.values()) and any(w[3] for w in want.values())


def test_past_lost_job_reports_what_it_gave_up(spark, small_dir, tmp_path):
    report = str(tmp_path / "report")
    rows = ordering.resequence_past_lost(spark, small_dir, report).collect()
    lost = spark.read.parquet(report).selectExpr("sum(last - first + 1)").first()[0]
    assert lost == sum(r.skipped or 0 for r in rows) > 0


def test_producers_and_router_append_once(spark, small_dir, tmp_path):
    folder, side = str(tmp_path / "topics"), str(tmp_path / "unrouted")
    first = [
        produce.produce_sensor_readings(spark, small_dir, folder).count(),
        produce.produce_person_records(spark, small_dir, folder).count(),
        routing.route_messages(spark, small_dir, folder, side).count(),
    ]
    assert min(first) > 0
    assert produce.produce_sensor_readings(spark, small_dir, folder).count() == 0
    assert routing.route_messages(spark, small_dir, folder, side).count() == 0
    stored = spark.read.parquet(folder)
    assert stored.count() == sum(first) == stored.select("topic", "partition", "offset").distinct().count()
    assert spark.read.parquet(side).count() == routing.unrouted_messages(spark, small_dir).count() > 0


def test_changed_people_are_appended_again(spark, small_dir, tmp_path):
    folder, changed = str(tmp_path / "topics"), tmp_path / "changed"
    n = produce.produce_person_records(spark, small_dir, folder).count()
    assert produce.produce_person_records(spark, small_dir, folder).count() == 0
    changed.mkdir()
    for table in ("schema_catalog", "log_records"):
        (changed / f"{table}.parquet").symlink_to(f"{small_dir}/{table}.parquet")
    people = spark.read.parquet(f"{small_dir}/people.parquet")
    one = people.where("updated_ts is not null").orderBy(F.desc("updated_ts"), "person_id").limit(1)
    newer = one.withColumns({"updated_ts": F.col("updated_ts") + F.expr("interval 1 hour"), "name": F.lit("Renamed")})
    people.unionByName(newer).write.parquet(str(changed / "people.parquet"))
    again = produce.produce_person_records(spark, str(changed), folder).collect()
    assert [bytes(r.key).decode() for r in again] == [str(one.first().person_id)] and b"Renamed" in again[0].value
    assert produce.produce_person_records(spark, str(changed), folder).count() == 0
    stored = spark.read.parquet(folder)
    assert stored.count() == n + 1 == stored.select("topic", "partition", "offset").distinct().count()


def test_ordered_events_lie_in_a_folder_per_target(spark, small_dir, tmp_path):
    path = str(tmp_path / "events")
    n = routing.route_and_reorder(spark, small_dir, path, str(tmp_path / "side")).count()
    assert routing.route_and_reorder(spark, small_dir, path, str(tmp_path / "side")).count() == n
    assert {d for d in os.listdir(path) if "=" in d} == {"target_partition=0", "target_partition=1"}


def test_reading_starts_at_saved_commits(spark, tmp_path):
    path = str(tmp_path / "commits")
    log = spark.createDataFrame([(None, None, "t", p, o, None, None) for p in (0, 1) for o in range(10)], ENVELOPE)
    assert commits.read_from_commits(log, path, "g").count() == 20
    schema = "group_id string, topic string, partition int, offset bigint"
    commits.save_commits(spark.createDataFrame([("g", "t", 0, 8), ("h", "t", 1, 9), ("g", "u", 0, None)], schema), path)
    assert commits.read_from_commits(log, path, "g").count() == 12
    commits.save_commits(spark.createDataFrame([("g", "t", 0, 5)], schema), path)
    assert commits.read_from_commits(log, path, "g").count() == 15


def test_restart_and_ordered_consumer_save_commits(spark, small_dir, tmp_path):
    path = str(tmp_path / "commits")
    resume = progress.resume_after_restart(spark, small_dir, path).where("resume_offset is not null")
    progress.ordered_resumable_consume(spark, small_dir, str(tmp_path / "rows"), path, "ordered")
    newest = spark.read.parquet(path).where("version = 2")
    assert newest.where("group_id != 'ordered'").count() == resume.count()
    held = {}
    for r in ordering.pending_sequence(spark, small_dir).collect():
        held[r.partition] = min(held.get(r.partition, r.offset), r.offset)
    saved = {r.partition: r.offset for r in newest.where("group_id = 'ordered'").collect()}
    assert held and all(saved[p] == offset for p, offset in held.items())


def test_missing_tables_are_empty_and_broken_ones_are_not(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    # Deliberately not a Parquet file.
    (tmp_path / "broken" / "part.parquet").write_bytes(b"not a table at all")
    with pytest.raises(Exception):
        read_if_exists(spark, str(tmp_path / "broken"))
