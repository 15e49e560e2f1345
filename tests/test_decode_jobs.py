"""Decoding, routing and ordering jobs against plain-Python versions of the same definitions."""

from __future__ import annotations

import os
import re
import tempfile
import zlib
from collections import Counter

import pytest

import plain
from rows import normalized_rows
from tributary.plans import  ordering, progress, routing, topics

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def data_dir(request, small_dir):
    return os.path.join(os.path.dirname(small_dir), request.param)


def _keyed(rows, cols):
    return normalized_rows([tuple(r[c] for c in cols) for r in rows])


def test_route_and_unrouted(spark, data_dir):
    events = plain.decoded_messages(data_dir)
    rules = {r["match_key"]: r for r in plain.rows(data_dir, "route_rules") if r["source_topic"] == "keyed-messages"}
    routed = [e for e in events if e["envelope_key"] in rules]
    unrouted = [e for e in events if e["envelope_key"] not in rules]
    got = routing.route_messages(spark, data_dir).collect()
    want = [
        (e["partition"], e["offset"], rules[e["envelope_key"]]["target_topic"],
         rules[e["envelope_key"]]["target_partition"], e["key"], e["value"], e["ts"])
        for e in routed
    ]
    assert normalized_rows(got) == normalized_rows(want)
    got_un = routing.unrouted_messages(spark, data_dir).collect()
    assert normalized_rows(got_un) == normalized_rows([(e["partition"], e["offset"], e["envelope_key"]) for e in unrouted])


def test_route_and_reorder(spark, data_dir):
    events = plain.decoded_messages(data_dir)
    rules = {r["match_key"]: r for r in plain.rows(data_dir, "route_rules") if r["source_topic"] == "keyed-messages"}
    kept = [e for e in events if e["envelope_key"] in rules and plain.valid(e)]
    want = []
    by_target: dict = {}
    for e in kept:
        by_target.setdefault(rules[e["envelope_key"]]["target_partition"], []).append(e)
    for target, evs in by_target.items():
        evs.sort(key=lambda e: (e["ts"], e["partition"], e["offset"]))
        want += [(target, i, e["partition"], e["offset"], e["key"], e["name"], e["ts"]) for i, e in enumerate(evs, 1)]
    got = routing.route_and_reorder(spark, data_dir).collect()
    assert normalized_rows(got) == normalized_rows(want)


def test_reorder_by_time_and_late_events(spark, data_dir):
    want = plain.reorder([e for e in plain.decoded_messages(data_dir) if plain.valid(e)])
    got = ordering.reorder_by_time(spark, data_dir).collect()
    got_rows = [
        (r.partition, r.offset, r.key, r.name, int(r.release_ts.timestamp() * 1_000_000 + 0.5) // 1, r.is_late, r.emit_seq)
        for r in got
    ]
    want_rows = [(e["partition"], e["offset"], e["key"], e["name"], e["release_us"], e["is_late"], e["emit_seq"]) for e in want]
    assert sorted(got_rows) == sorted(want_rows)
    late = ordering.late_events(spark, data_dir).collect()
    assert sorted((r.partition, r.offset) for r in late) == sorted(
        (e["partition"], e["offset"]) for e in want if e["is_late"]
    )


def test_resequence_pending_and_gaps(spark, data_dir):
    records = plain.decoded_sequence(data_dir)
    released, held, waiting = plain.resequence(records)
    got = ordering.resequence(spark, data_dir).collect()
    want = [(r["scope"], r["seq"], r["partition"], r["offset"], r["name"], r["release_offset"], r["emit_seq"]) for r in released]
    assert normalized_rows(got) == normalized_rows(want)
    got_held = ordering.pending_sequence(spark, data_dir).collect()
    want_held = [(r["scope"], r["seq"], r["partition"], r["offset"], r["waiting_for"]) for r in held]
    assert normalized_rows(got_held) == normalized_rows(want_held)
    report = {r.scope: r for r in ordering.sequence_gap_report(spark, data_dir).collect()}
    per_scope = Counter(r["scope"] for r in records)
    for scope, n in per_scope.items():
        seqs = {r["seq"] for r in records if r["scope"] == scope}
        row = report[scope]
        assert row.max_seq == max(seqs)
        assert row.distinct_seqs == len(seqs)
        assert row.duplicates == n - len(seqs)
        assert row.released == sum(1 for r in released if r["scope"] == scope)
        assert row.pending == sum(1 for r in held if r["scope"] == scope)
        gaps = [s for s in range(0, max(seqs) + 1) if s not in seqs]
        assert row.first_missing == (gaps[0] if gaps else None)


def test_partitioners(spark, data_dir):
    counts = Counter(bytes(r["key"]) for r in plain.positions(data_dir) if r["key"] is not None)
    got = {bytes(r.key): (r.partition, r.records) for r in routing.partition_by_key(spark, data_dir).collect()}
    assert got == {k: (zlib.crc32(k) % 4, n) for k, n in counts.items()}
    hot = routing.HOT_KEY
    reserved = {bytes(r.key): r.partition for r in routing.produce_reserved_partitions(spark, data_dir).collect()}
    for k in counts:
        p = 0 if k == hot else (plain.fnv1a32(k) % 3 or 1)
        assert reserved[k] == p, k


def test_with_headers_and_log_lines(spark, data_dir):
    got = {(r.partition, r.offset): r.headers for r in topics.with_headers(spark, data_dir).collect()}
    for r in plain.positions(data_dir, "keyed-messages"):
        hs = got[(r["partition"], r["offset"])]
        existing = r["headers"] or []
        assert [(h.key, bytes(h.value)) for h in hs[:-1]] == [(h["key"], bytes(h["value"])) for h in existing]
        micros = int(r["timestamp"].timestamp() * 1_000_000 + 0.5)
        assert hs[-1].key == "event-ts-us" and bytes(hs[-1].value) == micros.to_bytes(8, "big", signed=True)
    lines = Counter(r.line for r in topics.log_topic_messages(spark, data_dir).collect())
    want = Counter(
        f"Message on {r['topic']}[{r['partition']}]@{r['offset']}: {plain.text(r['value']) or ''}"
        for r in plain.rows(data_dir, "log_records")
        if r["topic"] == "person-json" or r["topic"].startswith("mixed-")
    )
    assert lines == want
