"""Producer encodings, estimates, and idempotent sinks."""

from __future__ import annotations

import json
import math
import os
import tempfile
import zlib
from collections import Counter

import pytest

import plain
from pyspark.sql import functions as F

from tributary.envelope import ENVELOPE
from tributary.operators import serde
from tributary.plans import  monitoring, produce, progress, routing, topics


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, small_dir):
    return os.path.join(os.path.dirname(small_dir), request.param)


def _latest_people(data_dir):
    best = {}
    for r in plain.rows(data_dir, "people"):
        cur = best.get(r["person_id"])
        if cur is None or r["updated_ts"] > cur["updated_ts"]:
            best[r["person_id"]] = r
    return best


def _same_float(a, b, single=False):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return (plain.f32(a) == plain.f32(b)) if single else a == b


def test_produce_sensor_readings(spark, data_dir):
    source = {r["reading_id"]: r for r in plain.rows(data_dir, "sensor_readings")}
    ends = {}
    for r in plain.rows(data_dir, "log_records"):
        if r["topic"] == "sensor-readings":
            ends[r["partition"]] = max(ends.get(r["partition"], -1), r["offset"])
    out = produce.produce_sensor_readings(spark, data_dir).collect()
    assert len(out) == len(source)
    per_partition = {}
    sid = max((c for c in plain.rows(data_dir, "schema_catalog") if c["subject"] == "sensor-readings-value"),
              key=lambda c: c["version"])["schema_id"]
    for r in out:
        value = bytes(r.value)
        assert value[:7] == b"\x00" + sid.to_bytes(4, "big") + b"\x02\x00"
        msg = plain.parse("SensorReading", value[7:])
        dev = msg.device.deviceID if msg.HasField("device") else None
        if r.key is not None:
            assert zlib.crc32(bytes(r.key)) % 4 == r.partition and bytes(r.key).decode() == dev
        per_partition.setdefault(r.partition, []).append(r.offset)
        assert [(h.key, bytes(h.value)) for h in r.headers] == [("content-type", b"application/x-protobuf")]
    for p, offsets in per_partition.items():
        start = ends.get(p, -1) + 1
        assert sorted(offsets) == list(range(start, start + len(offsets)))


def test_produce_person_records(spark, data_dir):
    latest = _latest_people(data_dir)
    out = produce.produce_person_records(spark, data_dir).collect()
    assert len(out) == len(latest)
    for r in out:
        person = latest[int(bytes(r.key).decode())]
        msg = plain.parse("Person", bytes(r.value)[7:])
        assert msg.name == (person["name"] or "") and msg.address == (person["address"] or "")
        assert msg.code_postal == (person["code_postal"] or 0) and msg.firstname == (person["firstname"] or "")
        assert _same_float(msg.age, person["age"] if person["age"] is not None else 0.0, single=True)
        assert msg.HasField("mytest") == (person["mytest"] is not None)
        assert zlib.crc32(bytes(r.key)) % 4 == r.partition


def test_produce_json_people(spark, data_dir):
    def place(r: dict) -> tuple:
        name, age = r["name"], r["age"]
        missing = age is None or math.isnan(age)
        return r["person_id"], r["updated_ts"], name is not None, (name or "").encode(), (age is not None) + (age is not None and missing), 0 if missing else age

    people = sorted(plain.rows(data_dir, "people"), key=place)
    out = sorted(produce.produce_json_people(spark, data_dir).collect(), key=lambda r: r.n)
    assert [r.n for r in out] == list(range(1, len(people) + 1))
    for r, person in zip(out, people):
        assert r.key == f"key-{r.n}" and r.partition == zlib.crc32(r.key.encode()) % 4
        age = person["age"]
        assert list(json.loads(bytes(r.value)).items()) == [("name", person["name"]), ("age", None if age is None or not math.isfinite(age) else pytest.approx(age, rel=1e-7))]


def test_json_ages_and_the_order_of_like_rows(spark, tmp_path):
    ages = [9.0, None, float("nan"), 2.5, 1.0, 1e16, -0.0, 3e38]
    rows = [(1, "a", age, None) for age in ages]
    spark.createDataFrame(rows, "person_id bigint, name string, age float, updated_ts timestamp").write.parquet(f"{tmp_path}/people.parquet")
    out = sorted(produce.produce_json_people(spark, str(tmp_path)).collect(), key=lambda r: r.n)
    texts = [bytes(r.value).decode().removeprefix('{"name":"a","age":').removesuffix("}") for r in out]
    assert texts[:6] == ["null", "0", "1", "2.5", "9", "10000000272564224"] and float(texts[6]) == pytest.approx(3e38) and texts[7:] == ["null"]


def test_produce_avro_and_mixed(spark, data_dir):
    latest = _latest_people(data_dir)
    avro_rows = {r.person_id: bytes(r.value) for r in produce.produce_avro_records(spark, data_dir).collect()}
    for pid, person in latest.items():
        ok = person["name"] is not None and person["age"] is not None and not math.isnan(person["age"])
        assert (pid in avro_rows) == ok
        if ok:
            rec = plain.avro_decode(avro_rows[pid][5:], [("name", "string"), ("age", "long")])
            assert rec == {"name": person["name"], "age": int(person["age"])}
    mixed = produce.produce_mixed_records(spark, data_dir).collect()
    assert len(mixed) == 2 * len(latest)
    for r in mixed:
        kind = "PersonShort" if r.record_name.endswith("Person") else "Address"
        msg = plain.parse(kind, bytes(r.value)[7:])
        person = latest[r.person_id]
        if kind == "Address":
            assert msg.street == (person["address"] or "") and msg.city == ""
        else:
            assert msg.name == (person["name"] or "")


def test_approximate_keys(spark, data_dir):
    keyed = [bytes(r["key"]) for r in plain.rows(data_dir, "log_records") if r["key"] is not None]
    n = len(keyed)
    truth = Counter(keyed)
    got = {bytes(r.key): r.est_count for r in monitoring.approx_hot_keys(spark, data_dir).collect()}
    for key, count in truth.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - truth[key]) <= 0.005 * n
    distinct = {}
    for r in plain.rows(data_dir, "log_records"):
        distinct.setdefault(r["topic"], set())
        if r["key"] is not None:
            distinct[r["topic"]].add(bytes(r["key"]))
    for r in monitoring.approx_distinct_keys(spark, data_dir).collect():
        exact = len(distinct[r.topic])
        assert (r.est_keys == 0) if exact == 0 else abs(r.est_keys - exact) <= 0.05 * exact


def test_partition_spread_balance_and_stability(spark, small_dir):
    first = {(r.topic, r.partition, r.offset): r.target_partition for r in routing.partition_spread(spark, small_dir).collect()}
    second = {(r.topic, r.partition, r.offset): r.target_partition for r in routing.partition_spread(spark, small_dir).collect()}
    assert first == second
    shares = Counter(first.values())
    for p in range(4):
        assert 0.23 <= shares[p] / len(first) <= 0.27


def test_ingest_http_bodies(spark, small_dir):
    requests = {r["request_id"]: r for r in plain.rows(small_dir, "http_requests")}
    out = topics.ingest_http_bodies(spark, small_dir, tempfile.mkdtemp(prefix="tributary-ingest-")).collect()
    assert len(out) == len(requests)
    for r in out:
        src = requests[r.request_id]
        assert bytes(r.value) == bytes(src["body"]) and r.key is None and r.topic == "raw-ingest"
        assert 0 <= r.partition <= 3
        if src["content_type"] is None:
            assert r.headers is None
        else:
            assert [(h.key, bytes(h.value)) for h in r.headers] == [("content-type", src["content_type"].encode())]


def test_second_batch_into_a_topic_folder_is_kept(spark, tmp_path):
    """Two batches of requests into one folder: each stored once, with offsets of its own; a rerun adds nothing."""
    schema = "request_id bigint, received_ts timestamp, content_type string, body binary"
    log = spark.createDataFrame([], ENVELOPE)
    folder = str(tmp_path / "topics")
    for first, last in ((0, 10), (5, 20), (0, 20)):
        requests = spark.createDataFrame([(i, None, None, b"x%d" % i) for i in range(first, last)], schema)
        topics.topic_sink.append_new(topics.request_records(requests), folder, "request_id", log=log)
    stored = spark.read.parquet(folder).collect()
    assert sorted(r["source_id"] for r in stored) == list(range(20))
    assert len({(r["partition"], r["offset"]) for r in stored}) == 20


def test_json_object_takes_exactly_one_object(spark):
    texts = {
        '{"a":1}': True, ' {"a":1}\n': True, '{"a":1,"a":2}': True, "{}": True, '{"a":1} junk': False, '{"a":1}{"b":2}': False,
        '{"a":1},{"b":2}': False, "[1]": False, '"a"': False, "": False, '{"a":1': False, '{"a":1}]': False,
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r[0]: r[1] for r in df.select("text", serde.json_object(F.col("text")).isNotNull()).collect()}
    assert got == texts
