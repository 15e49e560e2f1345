"""Plain-Python versions of the jobs, written straight from their definitions.

They read the Parquet tables with pyarrow and decode Protobuf with the
``protobuf`` package (messages built from descriptors at run time), so they
share no code with the Spark jobs they check.
"""

from __future__ import annotations

import json
import math
import os
import struct

import pyarrow.parquet as pq
from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from google.protobuf.message import DecodeError

_T = descriptor_pb2.FieldDescriptorProto


def _build_pool():
    fd = descriptor_pb2.FileDescriptorProto(name="plain_check.proto", package="demo.domain.v1", syntax="proto3")

    def message(name, fields, parent=None):
        m = (parent.nested_type.add() if parent is not None else fd.message_type.add())
        m.name = name
        for number, fname, ftype, type_name in fields:
            f = m.field.add(name=fname, number=number, type=ftype, label=_T.LABEL_OPTIONAL)
            if type_name:
                f.type_name = type_name
        return m

    sr = message(
        "SensorReading",
        [(1, "device", _T.TYPE_MESSAGE, ".demo.domain.v1.SensorReading.Device"), (2, "dateTime", _T.TYPE_INT64, None),
         (3, "reading", _T.TYPE_DOUBLE, None)],
    )
    message("Device", [(1, "deviceID", _T.TYPE_STRING, None), (2, "enabled", _T.TYPE_BOOL, None)], parent=sr)
    message("Note", [(1, "text", _T.TYPE_STRING, None)])
    message(
        "Person",
        [(1, "name", _T.TYPE_STRING, None), (2, "age", _T.TYPE_FLOAT, None), (3, "address", _T.TYPE_STRING, None),
         (4, "code_postal", _T.TYPE_INT32, None), (5, "firstname", _T.TYPE_STRING, None),
         (6, "mytest", _T.TYPE_MESSAGE, ".demo.domain.v1.Note")],
    )
    message("PersonShort", [(1, "name", _T.TYPE_STRING, None), (2, "age", _T.TYPE_FLOAT, None)])
    message("Address", [(1, "street", _T.TYPE_STRING, None), (2, "city", _T.TYPE_STRING, None)])
    message("Message", [(1, "key", _T.TYPE_STRING, None), (2, "text", _T.TYPE_STRING, None)])
    message("Data", [(1, "name", _T.TYPE_STRING, None), (2, "offset", _T.TYPE_INT64, None)])
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fd)
    return pool


_POOL = _build_pool()


def message_class(name: str):
    return message_factory.GetMessageClass(_POOL.FindMessageTypeByName(f"demo.domain.v1.{name}"))


def parse(name: str, payload: bytes):
    msg = message_class(name)()
    try:
        msg.ParseFromString(payload)
    except (DecodeError, RuntimeError, ValueError):
        return None
    return msg


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def positions(data_dir: str, topic: str | None = None) -> list[dict]:
    seen = {}
    for r in rows(data_dir, "log_records"):
        if topic is None or r["topic"] == topic:
            seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def catalog(data_dir: str) -> dict[int, dict]:
    return {r["schema_id"]: r for r in rows(data_dir, "schema_catalog")}


def unframe(value, cat, types=("PROTOBUF",), record_names=None):
    """(schema_id, catalog row, payload) of a valid frame, else None."""
    if value is None or len(value) < 5 or value[0] != 0:
        return None
    sid = int.from_bytes(value[1:5], "big")
    entry = cat.get(sid)
    if entry is None or entry["schema_type"] not in types:
        return None
    if record_names is not None and entry["record_name"] not in record_names:
        return None
    if entry["schema_type"] == "PROTOBUF":
        if value[5:6] == b"\x00":
            payload = value[6:]
        elif value[5:7] == b"\x02\x00":
            payload = value[7:]
        else:
            return None
    else:
        payload = value[5:]
    return sid, entry, payload


def text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def decoded_messages(data_dir: str) -> list[dict]:
    cat = catalog(data_dir)
    out = []
    for r in positions(data_dir, "keyed-messages"):
        framed = unframe(r["value"], cat, record_names={"demo.domain.v1.Message"})
        if framed is None:
            continue
        msg = parse("Message", framed[2])
        if msg is None:
            continue
        out.append(
            {"partition": r["partition"], "offset": r["offset"], "envelope_key": text(r["key"]), "key": msg.key,
             "name": msg.text, "ts": r["timestamp"], "value": r["value"]}
        )
    return out


def valid(e) -> bool:
    return bool(e["key"]) and bool(e["name"]) and e["ts"] is not None


def reorder(events: list[dict], delay_us: int = 5_000_000) -> list[dict]:
    """Per partition in offset order: seen, release time, lateness, emit order."""
    out = []
    by_part: dict = {}
    for e in events:
        by_part.setdefault(e["partition"], []).append(e)
    for part, evs in by_part.items():
        evs.sort(key=lambda e: e["offset"])
        seen = None
        rel = []
        for e in evs:
            seen = e["ts"] if seen is None or e["ts"] > seen else seen
            due = e["ts"].timestamp() * 1_000_000 + delay_us
            seen_us = seen.timestamp() * 1_000_000
            rel.append((max(seen_us, due), e, seen, seen_us > due))
        rel.sort(key=lambda x: (x[0], x[1]["ts"], x[1]["offset"]))
        for i, (release, e, seen, late) in enumerate(rel, start=1):
            out.append({**e, "release_us": int(round(release)), "is_late": late, "emit_seq": i, "seen_ts": seen})
    return out


def decoded_sequence(data_dir: str) -> list[dict]:
    cat = catalog(data_dir)
    out = []
    for r in positions(data_dir, "seq-data"):
        framed = unframe(r["value"], cat, record_names={"demo.domain.v1.Data"})
        if framed is None:
            continue
        msg = parse("Data", framed[2])
        if msg is None:
            continue
        out.append({"scope": text(r["key"]), "seq": msg.offset, "name": msg.name, "partition": r["partition"],
                    "offset": r["offset"]})
    return out


def resequence(records: list[dict]) -> tuple[list[dict], list[dict], dict]:
    """Released and held records per scope, plus each scope's awaited number."""
    firsts: dict = {}
    for r in sorted(records, key=lambda r: (r["offset"], r["partition"])):
        firsts.setdefault((r["scope"], r["seq"]), r)
    by_scope: dict = {}
    for (scope, seq), r in firsts.items():
        by_scope.setdefault(scope, {})[seq] = r
    released, held, waiting = [], [], {}
    for scope, seqs in by_scope.items():
        k = -1
        while k + 1 in seqs:
            k += 1
        waiting[scope] = k + 1
        top = -1
        for seq in sorted(seqs):
            r = seqs[seq]
            if 0 <= seq <= k:
                top = max(top, r["offset"])
                released.append({**r, "release_offset": top, "emit_seq": seq + 1})
            elif seq > k:
                held.append({**r, "waiting_for": k + 1})
    return released, held, waiting


def fnv1a32(data: bytes) -> int:
    h = 2166136261
    for b in data:
        h = ((h ^ b) * 16777619) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def json_object(value):
    if value is None:
        return None
    try:
        doc = json.loads(bytes(value).decode("utf-8"), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, UnicodeDecodeError):
        return None
    return doc if isinstance(doc, dict) else None


def avro_decode(payload: bytes, fields):
    pos = 0
    out = {}

    def varint():
        nonlocal pos
        shift = result = 0
        while True:
            if pos >= len(payload):
                raise ValueError
            b = payload[pos]
            pos += 1
            result |= (b & 0x7F) << shift
            if not b & 0x80:
                return (result >> 1) ^ -(result & 1)
            shift += 7

    try:
        for name, kind in fields:
            if kind == "long":
                out[name] = varint()
            else:
                n = varint()
                if n < 0 or pos + n > len(payload):
                    raise ValueError
                out[name] = payload[pos : pos + n].decode("utf-8")
                pos += n
    except (ValueError, UnicodeDecodeError):
        return None
    return out if pos == len(payload) else None


def f32(x: float) -> float:
    return struct.unpack("<f", struct.pack("<f", x))[0]


def is_nan(x) -> bool:
    return isinstance(x, float) and math.isnan(x)
