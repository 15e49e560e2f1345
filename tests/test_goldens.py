"""Byte-level goldens for the codecs and partitioners, and small hand-traced scenarios.

A round trip alone would hide a mistake made the same way in both
directions, so encoders are checked against fixed bytes.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tributary.functions import protobuf
from tributary.functions.frame import INDEX_LONG, frame, unframe
from tributary.functions.partitioning import crc32_partition, reserved_partition
from tributary.operators import ordering, progress, sequencing

# Tag, length and text for strings; tag 15 and four bytes for floats; tag 10 and a varint for numbers.
PROTO_GOLDENS = [
    (protobuf.PERSON_SHORT, {"name": "ab", "age": 2.5}, "0a026162" + "1500002040"),
    (protobuf.ADDRESS, {"street": "é", "city": "xyz"}, "0a02c3a9" + "120378797a"),
    (protobuf.DATA, {"name": "q", "offset": 0}, "0a0171"),
    (protobuf.DATA, {"name": "q", "offset": 300}, "0a0171" + "10ac02"),
    (protobuf.KEYED_MESSAGE, {"key": "7", "text": "hi"}, "0a0137" + "12026869"),
]


@pytest.mark.parametrize("msg,row,hexed", PROTO_GOLDENS)
def test_protobuf_goldens(msg, row, hexed):
    assert protobuf.encode_dict(row, msg).hex() == hexed
    assert protobuf.decode_bytes(bytes.fromhex(hexed), msg) == row


def test_protobuf_edge_cases():
    # Negative int32 is a 10-byte varint; a present empty message is written with length 0.
    encoded = protobuf.encode_dict({"name": "", "age": 0.0, "address": "", "code_postal": -1, "firstname": "",
                                    "mytest": {"text": ""}}, protobuf.PERSON_V2)
    assert encoded.hex() == "20ffffffffffffffffff013200"
    back = protobuf.decode_bytes(encoded, protobuf.PERSON_V2)
    assert back["code_postal"] == -1 and back["mytest"] == {"text": ""} and back["name"] == ""
    # Absent nested message decodes as null; absent scalars as defaults.
    assert protobuf.decode_bytes(b"", protobuf.SENSOR_READING) == {"device": None, "dateTime": 0, "reading": 0.0}
    # Corrupted payloads made up for the test.
    # A cut-off payload, a bad varint, an unbalanced group and invalid UTF-8 are not complete wire format;
    # a balanced group is skipped like an unknown field.
    for bad in ["0a0672", "10ffffffffffffffffffff01", "0b", "0a02ff61", "0b14", "0c"]:
        assert protobuf.decode_bytes(bytes.fromhex(bad), protobuf.PERSON_V2) is None, bad
    for ok in ["0b0c", "0a01780b08010c", "0a0178"]:
        assert protobuf.decode_bytes(bytes.fromhex(ok), protobuf.PERSON_V2) is not None, ok
    # Unknown fields are skipped.
    assert protobuf.decode_bytes(bytes.fromhex("0a01311801"), protobuf.KEYED_MESSAGE) == {"key": "1", "text": ""}
    nan = protobuf.encode_dict({"device": None, "dateTime": 5, "reading": float("nan")}, protobuf.SENSOR_READING)
    assert nan.hex() == "1005" + "19" + "000000000000f87f"


def test_frame_and_unframe(spark):
    catalog = spark.createDataFrame(
        [(1, "s-value", 1, "PROTOBUF", "demo.domain.v1.Person", "", dt.datetime(2026, 1, 1)),
         (6, "u-value", 1, "JSON", "User", "", dt.datetime(2026, 1, 1))],
        "schema_id int, subject string, version int, schema_type string, record_name string, definition string, "
        "registered_ts timestamp",
    )
    # Frames made up for the test, valid and deliberately broken.
    cases = [
        ("00000000010200" + "0a01", None, 7),
        ("000000000100" + "0a01", None, 6),
        ("0000000006" + "7b7d", None, 5),
        ("010000000100", "bad_magic", None),
        ("00000001", "too_short", None),
        ("00000023290200", "unknown_schema", None),
        ("00000000010300", "bad_index", None),
        ("0000000001", "bad_index", None),
        (None, "null_value", None),
    ]
    df = spark.createDataFrame(
        [(i, None if h is None else bytearray.fromhex(h)) for i, (h, _, _) in enumerate(cases)], "i int, value binary"
    )
    got = {r.i: r for r in unframe(df, catalog).collect()}
    for i, (h, error, header_len) in enumerate(cases):
        assert got[i].error == error, h
        assert got[i].header_len == header_len, h
    assert bytes(got[0].payload) == b"\x0a\x01" and bytes(got[1].payload) == b"\x0a\x01"
    framed = spark.range(1).select(frame(F.lit(bytearray(b"\x0a\x01")), F.lit(1), INDEX_LONG).alias("v")).first().v
    assert bytes(framed).hex() == "000000000102000a01"


def test_reserved_and_crc32_partitions(spark):
    # Keys of the hot-key demo, three partitions; pear and citron catch an unsigned hash.
    expected = {"apple": 2, "banane": 0, "pear": 1, "carotte": 1, "citron": 2}
    df = spark.createDataFrame([(bytearray(k.encode()),) for k in expected], "key binary")
    got = {bytes(r.key).decode(): r.p for r in df.select("key", reserved_partition("key", b"banane", 3).alias("p")).collect()}
    assert got == expected
    import zlib

    crc = {bytes(r.key): r.p for r in df.select("key", crc32_partition("key", 4).alias("p")).collect()}
    assert crc == {k.encode(): zlib.crc32(k.encode()) % 4 for k in expected}
    with pytest.raises(ValueError):
        reserved_partition("key", b"banane", 1)


def test_resequencer_scenario(spark):
    # One producer; number 3 arrives last and frees 4 and 5.
    schema = "scope string, seq bigint, name string, partition int, offset bigint"
    rows = [("p", seq, f"n{seq}", 0, offset) for offset, seq in enumerate([1, 0, 2, 5, 4, 3])]
    released = sequencing.resequence(spark.createDataFrame(rows, schema)).orderBy("emit_seq").collect()
    assert [(r.name, r.release_offset) for r in released] == [("n0", 1), ("n1", 1), ("n2", 2), ("n3", 5), ("n4", 5), ("n5", 5)]
    without = spark.createDataFrame(rows[:-1], schema)
    assert sorted(r.seq for r in sequencing.resequence(without).collect()) == [0, 1, 2]
    assert sorted((r.seq, r.waiting_for) for r in sequencing.pending(without).collect()) == [(4, 3), (5, 3)]


def test_resequencer_duplicates_and_missing_zero(spark):
    schema = "scope string, seq bigint, name string, partition int, offset bigint"
    rows = [("a", 1, "x", 0, 0), ("a", 2, "y", 0, 1), ("b", 0, "z", 0, 2), ("b", 0, "dup", 0, 3), ("b", 1, "w", 0, 4)]
    df = spark.createDataFrame(rows, schema)
    released = {(r.scope, r.seq): r.name for r in sequencing.resequence(df).collect()}
    assert released == {("b", 0): "z", ("b", 1): "w"}
    held = {(r.scope, r.seq): r.waiting_for for r in sequencing.pending(df).collect()}
    assert held == {("a", 1): 0, ("a", 2): 0}


@pytest.mark.parametrize("bucket", [1, 7, 10, 100_000])
def test_first_missing_number(spark, bucket):
    rng = random.Random(2)
    arrived = {None: {0, 1, 2}, "late start": {3, 4}, "negative only": {-1}}
    for i in range(60):
        arrived[f"p{i}"] = set(range(-(i % 3), rng.randrange(1, 40))) - {rng.randrange(45) for _ in range(i % 4)} or {0}
    df = spark.createDataFrame([(scope, n) for scope, numbers in arrived.items() for n in numbers], "scope string, seq bigint")
    found = {r.scope: r.waiting_for for r in sequencing.first_missing(df, bucket=bucket).collect()}
    assert found == {scope: next(n for n in range(100) if n not in numbers) for scope, numbers in arrived.items()}


def test_time_reorder_scenario(spark):
    # Seconds: a (ts 2), b (1), c (6), d (0) arrive in that order.  Released at
    # greatest(newest seen, ts + 5): d 6, b 6, a 7, c 11; only d is late.
    base = dt.datetime(2026, 3, 2)
    events = [("a", 2, 0), ("b", 1, 1), ("c", 6, 2), ("d", 0, 3)]
    df = spark.createDataFrame(
        [(0, off, name, base + dt.timedelta(seconds=ts)) for name, ts, off in events],
        "partition int, offset bigint, name string, ts timestamp",
    )
    out = ordering.reorder_by_time(df, delay_us=5_000_000).orderBy("emit_seq").collect()
    assert [r.name for r in out] == ["d", "b", "a", "c"]
    assert [r.is_late for r in out] == [True, False, False, False]
    assert [(r.release_ts - base).seconds for r in out] == [6, 6, 7, 11]


def test_commit_gap_scenario(spark):
    assignments = spark.createDataFrame(
        [("g", "m", "t", p) for p in range(4)], "group_id string, member_id string, topic string, partition int"
    )
    ledger = spark.createDataFrame(
        [("t", 0, 14, 1, 1), ("t", 1, 14, 1, 2), ("t", 2, 7, 1, 3), ("t", 3, 100, 1, 4)],
        "topic string, partition int, offset bigint, line_no bigint, entry_id bigint",
    )
    commits = spark.createDataFrame(
        [(1, "g", "t", 0, 10, dt.datetime(2026, 1, 1)), (2, "g", "t", 1, 15, dt.datetime(2026, 1, 1))],
        "commit_id long, group_id string, topic string, partition int, committed_offset long, commit_ts timestamp",
    )
    got = {r.partition: (r.start_used, r.gap, r.resume_at) for r in progress.commit_gap(assignments, ledger, commits).collect()}
    assert got == {0: (10, 4, 15), 1: (15, 0, 15), 2: (0, 7, 8), 3: (80, 20, 101)}


def test_offsets_of_a_gap_are_listed_in_blocks(spark):
    columns = "group_id string, topic string, partition int, last long, start_used long, gap long"
    gaps = spark.createDataFrame([("g", "t", 0, 29, 4, 25), ("g", "t", 1, 7, 9, 0), ("g", "t", 2, 9, 8, 1)], columns)
    got = sorted((r.partition, r.offset) for r in progress.offsets_to_commit(gaps, block=10).collect())
    assert got == [(0, o) for o in range(5, 31)] + [(1, 8), (2, 9), (2, 10)]
    # More offsets than an array can hold.
    long = spark.createDataFrame([("g", "t", 0, 3_000_000_000, 0, 3_000_000_000)], columns)
    assert len(progress.offsets_to_commit(long).take(3)) == 3


def test_running_helpers_split_hot_scopes(spark):
    # Buckets much smaller than the scope: results equal a plain per-scope window.
    n = 500
    df = spark.createDataFrame([("s", i, (i * 37) % 101) for i in range(n)], "scope string, o bigint, v bigint")
    out = ordering.running_max_in_scope(df, ["scope"], [F.col("o")], "v", ordering.number_bucket(F.col("o"), 7), "m")
    out = ordering.row_number_in_scope(out, ["scope"], [F.col("v"), F.col("o")], ordering.number_bucket(F.col("v"), 3), "rn")
    rows = sorted(out.collect(), key=lambda r: r.o)
    running = 0
    for r in rows:
        running = max(running, r.v)
        assert r.m == running
    ranks = sorted(rows, key=lambda r: (r.v, r.o))
    assert [r.rn for r in ranks] == list(range(1, n + 1))

