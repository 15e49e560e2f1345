"""Avro under registered schemas, derived schemas, and jobs that take their types from the catalog."""

from __future__ import annotations

import json
import os
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.envelope import read_table
from tributary.functions import avro_schema, derive
from tributary.operators import schemas
from tributary.plans import  registry
from tributary.plans.common import catalog, topic_records

INNER = {"type": "record", "name": "Inner", "fields": [{"name": "x", "type": "int"}, {"name": "next", "type": ["null", "Inner"]}]}
ALL = {"type": "record", "name": "All", "namespace": "demo", "fields": [
    {"name": "b", "type": "boolean"}, {"name": "i", "type": "int"}, {"name": "l", "type": "long"}, {"name": "f", "type": "float"},
    {"name": "d", "type": "double"}, {"name": "s", "type": ["string", "null"]}, {"name": "r", "type": "bytes"},
    {"name": "e", "type": {"type": "enum", "name": "Colour", "symbols": ["RED", "BLUE"]}}, {"name": "h", "type": {"type": "fixed", "name": "Two", "size": 2}},
    {"name": "a", "type": {"type": "array", "items": INNER}}, {"name": "m", "type": {"type": "map", "values": ["null", "long"]}}, {"name": "again", "type": "demo.Colour"},
]}
VALUE = {"b": True, "i": -65, "l": 2**40, "f": 1.5, "d": -0.25, "s": None, "r": b"\x00\xff", "e": "BLUE", "h": b"ab",
         "a": [{"x": 1, "next": {"x": 2, "next": None}}], "m": {"é": 3, "n": None}, "again": "RED"}
# Worked out by hand from the format's description.
BYTES = bytes.fromhex("01 8101 808080808040 0000c03f 000000000000d0bf 02 0400ff 02 6162 02 02 02 04 00 00 04 04c3a9 02 06 026e 00 00 00")


def written(schema, value) -> bytes:
    out = bytearray()
    avro_schema.writer(schema)(value, out)
    return bytes(out)


def read(old, new, data: bytes):
    return avro_schema.decode_values([data], avro_schema.reader(old, new))[0]


def record(*fields, name="R", **more):
    return {"type": "record", "name": name, "fields": list(fields)} | more


def test_every_avro_type_has_its_bytes():
    assert written(ALL, VALUE) == BYTES and read(ALL, ALL, BYTES) == VALUE
    assert all(read(ALL, ALL, BYTES[:n]) is None for n in range(len(BYTES))) and read(ALL, ALL, BYTES + b"\0") is None
    # An array in blocks with their sizes in bytes, as other writers may send it.
    longs = record({"name": "a", "type": {"type": "array", "items": "long"}})
    assert read(longs, longs, bytes.fromhex("03 04 02 04 02 06 00")) == {"a": [1, 2, 3]}


def test_old_records_are_read_under_new_schemas():
    old = record({"name": "n", "type": "int"}, {"name": "gone", "type": {"type": "array", "items": INNER}}, {"name": "f", "type": "float"}, {"name": "kind", "type": "string"})
    new = record(
        {"name": "f", "type": ["null", "double"]}, {"name": "type", "type": ["null", "bytes"], "aliases": ["kind"]}, {"name": "n", "type": "long"},
        {"name": "in", "type": record({"name": "q", "type": "double", "default": 2}, name="In"), "default": {}}, {"name": "c", "type": "string", "default": "unknown"},
        name="New", aliases=["R"],
    )
    data = written(old, {"n": 7, "gone": [{"x": 1, "next": None}], "f": 0.5, "kind": "k"})
    assert read(old, new, data) == {"n": 7, "f": 0.5, "type": b"k", "in": {"q": 2.0}, "c": "unknown"}
    for bad in (
        record({"name": "n", "type": "string"}), record({"name": "other", "type": "int"}), record({"name": "n", "type": "int"}, name="X"),
        record({"name": "kind", "type": {"type": "enum", "name": "E", "symbols": ["k"]}}),
    ):
        with pytest.raises(avro_schema.Incompatible):
            avro_schema.reader(old, bad)
    with pytest.raises(avro_schema.Incompatible):
        avro_schema.reader(["null", "int"], "int")


def test_versions_are_decoded_in_one_column(spark):
    one, two = record({"name": "a", "type": "int"}), record({"name": "a", "type": ["null", "double"]}, {"name": "b", "type": "string", "default": "-"})
    rows = [(1, written(one, {"a": 3})), (2, written(two, {"a": None, "b": "x"})), (3, b"\0"), (1, b""), (1, None), (None, b"\2")]
    df = spark.createDataFrame(rows, "version int, data binary")
    decoded = avro_schema.decode_versions(F.col("data"), F.col("version"), {1: json.dumps(one), 2: json.dumps(two)}, 2)
    assert [r[0] and r[0].asDict() for r in df.select(decoded).collect()] == [{"a": 3.0, "b": "-"}, {"a": None, "b": "x"}, None, None, None, None]
    with pytest.raises(avro_schema.Incompatible):
        avro_schema.decode_versions(F.col("data"), F.col("version"), {1: json.dumps(one), 2: json.dumps(two)}, 1)


def test_registering_adds_only_compatible_changes(spark, tiny_dir):
    known = catalog(spark, tiny_dir)
    text = known.where("schema_id = 8").first()["definition"]
    same = json.dumps(json.loads(text), indent=1)
    number, added = schemas.register(known, "demo.avro.Record", "AVRO", "demo.avro.Record", same)
    assert number == 8 and added.count() == 0
    changed = json.loads(text)
    changed["fields"].append({"name": "more", "type": ["null", {"type": "array", "items": "string"}], "default": None})
    number, added = schemas.register(known, "demo.avro.Record", "AVRO", "demo.avro.Record", json.dumps(changed))
    row = added.first()
    assert (number, row["schema_id"], row["version"]) == (13, 13, 2) and added.columns == known.columns
    assert schemas.register(known.union(added), "demo.avro.Record", "AVRO", "demo.avro.Record", json.dumps(changed))[0] == 13
    for fields in (changed["fields"][1:], [{"name": "name", "type": "bytes"}, *changed["fields"][1:]]):
        with pytest.raises(schemas.SchemaRefused):
            schemas.register(known, "demo.avro.Record", "AVRO", "demo.avro.Record", json.dumps(changed | {"fields": fields}))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_orders_are_published_once_with_their_lines(spark, tiny_dir, tmp_path, folder):
    data, target = os.path.join(os.path.dirname(tiny_dir), folder), str(tmp_path)
    sent = registry.publish_orders(spark, data, target).collect()
    assert registry.publish_orders(spark, data, target).count() == 0
    schema = spark.read.parquet(f"{target}/schemas").collect()
    assert [(r["schema_id"], r["subject"], r["version"]) for r in schema] == [(13, "orders-value", 1)]
    definition = json.loads(schema[0]["definition"])

    def plain(df):
        stamps = [f.name for f in df.schema if f.dataType.typeName().startswith("timestamp")]
        return [r.asDict() for r in df.withColumns({c: F.unix_micros(F.col(c).cast("timestamp")) for c in stamps}).collect()]

    lines: dict = {}
    for line in plain(read_table(spark, data, "lineitem")):
        lines.setdefault(line["l_orderkey"], []).append(line)

    wanted = {o["o_orderkey"]: o | {"lines": lines.get(o["o_orderkey"], [])} for o in plain(read_table(spark, data, "orders"))}
    assert len(sent) == len(wanted)
    for r in sent:
        assert r["key"] == str(r["o_orderkey"]).encode() and r["partition"] == crc32(r["key"]) % 4 and r["value"][:5] == b"\0\0\0\0\x0d"
        found, want = read(definition, definition, bytes(r["value"][5:])), wanted[r["o_orderkey"]]
        parts = [(x["l_partkey"] is not None, x["l_partkey"] or 0) for x in found["lines"]]
        assert parts == sorted(parts)
        assert sorted(map(repr, found.pop("lines"))) == sorted(map(repr, want.pop("lines"))) and repr(found) == repr(want)


def test_skipped_values_land_once_their_schema_is_registered(spark, tiny_dir, tmp_path):
    records, known = topic_records(spark, tiny_dir, ["mixed-avro"], ["value"]), catalog(spark, tiny_dir)
    target = str(tmp_path / "documents")
    kept, skipped = registry.land_registered(records, known.where("schema_id != 9"), target)
    before, missing = kept.count(), skipped.where("error = 'unknown_schema'").count()
    for _ in range(2):
        kept, skipped = registry.land_registered(records, known, target)
        assert kept.count() == kept.select("topic", "partition", "offset").distinct().count() > before
        assert kept.count() + skipped.count() == records.count() and skipped.where("error = 'unknown_schema'").count() < missing


def test_nested_columns_become_the_same_python_values():
    line = pa.struct([("n", pa.int64()), ("x", pa.float64()), ("s", pa.string())])
    lines = [[{"n": 1, "x": 0.5, "s": "a"}, None], None, [], [{"n": None, "x": None, "s": None}], [{"n": -7, "x": 2.0, "s": "é"}] * 3]
    rows = pa.array([{"id": i, "lines": many} for i, many in enumerate(lines)] + [None], pa.struct([("id", pa.int32()), ("lines", pa.list_(line))]))
    for part in (rows, rows[1:], rows[2:5], rows[:0]):
        assert avro_schema.python_values(part) == part.to_pylist()
