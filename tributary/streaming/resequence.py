"""Streaming resequencer: records of each producer in order of their sequence numbers.

A record is released once all lower numbers have been released or given up.
State is one small row per producer, one entry per record on hold and one per
range of numbers given up, so a micro-batch reads and writes only the entries
of records that arrive or leave.

Without a patience, a missing number is waited for without end.  With one, a
number is given up once a higher one arrived more than the patience ago on the
producer's clock (its newest timestamp so far), as in
:func:`tributary.operators.sequencing.resequence_past_lost`.  A number that
comes after it was given up is passed on as ``late``; repeats are dropped.
When a producer's input ends, all its waiting records are released.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

# kind: released, late, or held (put on hold in this batch and still waiting at its end).
OUTPUT = "kind string, scope string, seq bigint, partition int, offset bigint, name string, emit_seq bigint, skipped bigint"
PROGRESS = "cursor bigint, emitted bigint, held bigint, clock bigint, highest bigint, first_mark bigint, next_mark bigint"

# Stands for the number in a row that ends a producer's input; records are numbered from 0.
END = -1


class InOrder(StatefulProcessor):
    """Releases one producer's records; see the module for the rules."""

    def __init__(self, patience_us: int | None) -> None:
        self.patience_us = patience_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.progress = handle.getValueState("progress", PROGRESS)
        self.waiting = handle.getMapState("waiting", "seq bigint", "partition int, offset bigint, name string")
        # Arrivals that raised the highest number, oldest first: they tell what has been outrun for how long.
        self.marks = handle.getMapState("marks", "number bigint", "clock bigint, seq bigint")
        self.given_up = handle.getMapState("given_up", "first bigint", "last bigint")

    def _load(self) -> None:
        kept = self.progress.get() if self.progress.exists() else (0, 0, 0, -(2**62), -1, 0, 0)
        self.cursor, self.emitted, self.held, self.clock, self.highest, self.first_mark, self.next_mark = kept
        self.fresh: dict[int, tuple] = {}
        self.lost: dict[int, int] | None = None
        self.out: list[tuple] = []

    def _save(self, scope: str | None) -> pd.DataFrame:
        for seq, record in self.fresh.items():
            self.waiting.updateValue((seq,), record)
            self.out.append(("held", seq, *record, None, None))
        self.held += len(self.fresh)
        self.progress.update((self.cursor, self.emitted, self.held, self.clock, self.highest, self.first_mark, self.next_mark))
        rows = pd.DataFrame(self.out, columns=["kind", "seq", "partition", "offset", "name", "emit_seq", "skipped"])
        rows.insert(1, "scope", scope)
        return rows.astype({"seq": "Int64", "partition": "Int32", "offset": "Int64", "emit_seq": "Int64", "skipped": "Int64"})

    def _take(self, seq: int) -> tuple | None:
        """Remove a waiting record and return it."""
        if seq in self.fresh:
            return self.fresh.pop(seq)
        if not self.held or not self.waiting.containsKey((seq,)):
            return None
        record = tuple(self.waiting.getValue((seq,)))
        self.waiting.removeKey((seq,))
        self.held -= 1
        return record

    def _release(self, seq: int, record: tuple) -> None:
        self.emitted += 1
        self.out.append(("released", seq, *record, self.emitted, seq - self.cursor))
        self.cursor = seq + 1

    def _release_run(self) -> None:
        while (record := self._take(self.cursor)) is not None:
            self._release(self.cursor, record)

    def _release_up_to(self, last: int) -> None:
        """Release what waits up to a number, giving up those missing between."""
        waiting = [k[0] for k in self.waiting.keys()] if self.held else []
        for seq in sorted(s for s in (*waiting, *self.fresh) if s <= last):
            if seq > self.cursor:
                self.given_up.updateValue((self.cursor,), (seq - 1,))
                self.lost = None
            self._release(seq, self._take(seq))
        self._release_run()

    def _lost_range(self, seq: int) -> tuple[int, int] | None:
        if self.lost is None:
            self.lost = {k[0]: v[0] for k, v in self.given_up.iterator()}
        return next(((first, last) for first, last in self.lost.items() if first <= seq <= last), None)

    def _pass_late(self, seq: int, record: tuple) -> None:
        first, last = self._lost_range(seq)
        self.given_up.removeKey((first,))
        for part in ((first, seq - 1), (seq + 1, last)):
            if part[0] <= part[1]:
                self.given_up.updateValue(part[:1], part[1:])
        self.lost = None
        self.out.append(("late", seq, *record, None, None))

    def _tick(self, timestamp: int | None) -> None:
        """Move the clock on and give up what has been outrun for longer than the patience."""
        self.clock = max(self.clock, self.clock if timestamp is None else timestamp)
        outrun = -1
        while self.first_mark < self.next_mark:
            clock, seq = self.marks.getValue((self.first_mark,))
            if clock >= self.clock - self.patience_us:
                break
            self.marks.removeKey((self.first_mark,))
            self.first_mark, outrun = self.first_mark + 1, seq
        if outrun >= self.cursor:
            self._release_up_to(outrun)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        self._load()
        arrived = pd.concat(list(rows), ignore_index=True).sort_values(["offset", "partition"])
        ends = arrived["seq"] == END
        arrived = arrived[~ends]
        columns = (arrived[c].tolist() for c in ("seq", "partition", "offset", "name", "clock"))
        for seq, partition, offset, name, clock in zip(*columns, strict=True):
            record = (partition, offset, name)
            if seq < self.cursor:
                known = self.patience_us is None or self._lost_range(seq) is None
            else:
                known = seq in self.fresh or (self.held > 0 and self.waiting.containsKey((seq,)))
            if known:
                continue
            if self.patience_us is not None:
                self._tick(None if pd.isna(clock) else int(clock))
                if seq < self.cursor:
                    self._pass_late(seq, record)
                    continue
                if seq > self.highest:
                    self.marks.updateValue((self.next_mark,), (self.clock, seq))
                    self.highest, self.next_mark = seq, self.next_mark + 1
            self.fresh[seq] = record
            self._release_run()
        if ends.any():
            self._release_up_to(self.highest)
        yield self._save(key[0])

    def close(self) -> None:
        pass


def resequence_stream(records: DataFrame, patience_us: int | None = None) -> DataFrame:
    """Release a stream of ``scope, seq, partition, offset, name`` in order of ``seq`` per scope.

    ``patience_us`` is how long a missing number is waited for, by the records'
    ``timestamp``; records without a scope are then left out, as in the batch
    job.  Negative and null numbers always are.  With a patience, a row whose
    ``end_of_input`` is true releases all that its scope still holds.
    """
    ends = F.lit(False)
    if patience_us is not None and "end_of_input" in records.columns:
        ends = F.coalesce("end_of_input", F.lit(False))
    clock = F.lit(None).cast("bigint") if patience_us is None else F.unix_micros("timestamp")
    place = [F.when(ends, F.lit(END)).otherwise(F.col(c)).alias(c) for c in ("seq", "partition", "offset")]
    prepared = records.where(ends | (F.col("seq") >= 0)).select("scope", *place, "name", clock.alias("clock"))
    if patience_us is not None:
        prepared = prepared.where(F.col("scope").isNotNull())
    return prepared.groupBy("scope").transformWithStateInPandas(InOrder(patience_us), OUTPUT, "append", "none")
