"""Record headers: a list of ``(key string, value binary)``, keys may repeat."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.envelope import HEADERS, utf8_text
from tributary.functions.frame import int_to_bytes

EVENT_TIME_HEADER = "event-ts-us"
CONTENT_TYPE = "content-type"
TRACE_ID = "trace-id"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def header(key: str, value: Column) -> Column:
    return F.struct(F.lit(key).alias("key"), value.cast("binary").alias("value"))


def append_header(headers: Column | str, key: str, value: Column) -> Column:
    """Existing headers in order (null as empty), then one new entry."""
    existing = F.coalesce(_col(headers), F.array().cast(HEADERS))
    return F.concat(existing, F.array(header(key, value)))


def event_time_bytes(ts: Column | str) -> Column:
    """Microseconds since 1970 UTC as 8 bytes, big-endian two's complement."""
    return int_to_bytes(F.unix_micros(_col(ts)), 8)


def values_of(headers: Column | str, key: str) -> Column:
    """All values of entries named ``key``, in order."""
    return F.transform(F.filter(_col(headers), lambda h: h["key"] == F.lit(key)), lambda h: h["value"])


def first_value(headers: Column | str, key: str) -> Column:
    return F.try_element_at(values_of(headers, key), F.lit(1))


def first_text(headers: Column | str, key: str) -> Column:
    return utf8_text(first_value(headers, key))


def count_of(headers: Column | str, key: str) -> Column:
    return F.size(F.filter(_col(headers), lambda h: h["key"] == F.lit(key)))
