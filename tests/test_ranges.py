"""Ranges and bitmaps of processed offsets against plain sets."""

from __future__ import annotations

import random

from tributary.operators import ranges
from tributary.plans import progress

SCHEMA = "topic string, partition int, offset bigint"


def made_up_positions(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    near = [(t, p, o) for t in "aA" for p in (0, 1) for o in range(99_900, 100_100) if rng.random() < 0.8]
    return near + [("a", 0, o) for o in (0, 1, 7, 32_767, 32_768, 32_769, 2**40, 2**40 + 1)] + near[:50]


def test_ranges_cover_exactly_the_positions(spark):
    first, second = made_up_positions(1), made_up_positions(2)
    saved, found = (ranges.offset_ranges(spark.createDataFrame(p, SCHEMA)) for p in (first, second))
    for rows, wanted in ((found.collect(), set(second)), (ranges.merge_ranges(saved.union(found)).collect(), {*first, *second})):
        assert {(r[0], r[1], o) for r in rows for o in range(r[2], r[3] + 1)} == wanted
        ends = {(r[0], r[1], r[3] + 1) for r in rows}
        assert not ends & {tuple(r[:3]) for r in rows} and sum(r[3] - r[2] + 1 for r in rows) == len(wanted)


def test_bitmaps_find_the_same_records_as_a_join(spark):
    done, log = spark.createDataFrame(made_up_positions(1), SCHEMA), spark.createDataFrame([*made_up_positions(2), ("b", 0, 1)], SCHEMA)
    bitmaps = ranges.offset_bitmaps(done)
    assert bitmaps.count() < 15
    got, want = ranges.not_in_bitmaps(log, bitmaps), log.join(done.distinct(), ["topic", "partition", "offset"], "left_anti")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []


def test_later_lines_join_the_saved_ledger(spark, tmp_path):
    schema = "entry_id bigint, member_id string, line_no bigint, line string"
    for day, lines in enumerate((["t[0]@1", "t[0]@2 ", "t[0]@x", "t[0]@5"], ["t[0]@3", "t[0]@4", "t[1]@1"])):
        rows = [(10 * day + i, "m", i, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{day}/ledger_lines.parquet")
        compact = progress.compact_ledger(spark, f"{tmp_path}/{day}", f"{tmp_path}/saved")
    assert sorted(map(tuple, compact.collect())) == [("t", 0, 1, 5), ("t", 1, 1, 1)]
    assert [r["text"] for r in spark.read.parquet(f"{tmp_path}/saved/invalid").collect()] == ["t[0]@x"]
