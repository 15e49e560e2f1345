"""Registry frames: ``00 | schema id (4 bytes, big-endian) | [message index] | payload``.

Protobuf frames carry a message index after the id: the list ``02 00``
(length 1, index 0 as zigzag varints) or its short form, the single byte
``00``.  Avro and JSON frames carry no index.  All checks here are native
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MAGIC = b"\x00"
INDEX_LONG = b"\x02\x00"
INDEX_SHORT = b"\x00"

# Frame check outcomes, in the order they are tested.
NULL_VALUE = "null_value"
TOO_SHORT = "too_short"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_INDEX = "bad_index"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binary_lit(b: bytes) -> Column:
    return F.lit(bytearray(b))


def schema_id_of(value: Column | str) -> Column:
    """Big-endian unsigned id in bytes 2 to 5, null when the value is shorter."""
    v = _col(value)
    return F.when(
        F.octet_length(v) >= 5,
        F.conv(F.hex(v.substr(2, 4)), 16, 10).cast("bigint"),
    )


def int_to_bytes(n: Column | str, width: int) -> Column:
    """Big-endian two's complement of a bigint in ``width`` bytes (1 to 8)."""
    c = _col(n).cast("bigint")
    hex16 = F.lpad(F.hex(c), 16, "0")  # hex() of a negative bigint is its 64-bit form
    return F.unhex(F.substring(hex16, 17 - 2 * width, 2 * width))


def frame(payload: Column | str, schema_id: Column | str, index: bytes | None = INDEX_LONG) -> Column:
    """Prefix a payload with magic byte, big-endian id and optional message index."""
    parts = [binary_lit(MAGIC), int_to_bytes(schema_id, 4)]
    if index:
        parts.append(binary_lit(index))
    parts.append(_col(payload))
    return F.concat(*parts)


def catalog_ids(catalog: DataFrame) -> DataFrame:
    """Catalog columns needed to check and decode a frame, keyed by ``_frame_id``."""
    return catalog.select(
        F.col("schema_id").cast("bigint").alias("_frame_id"),
        F.col("schema_type").alias("schema_type"),
        F.col("record_name").alias("record_name"),
        F.col("subject").alias("subject"),
        F.col("version").alias("schema_version"),
    )


def unframe(df: DataFrame, catalog: DataFrame, value: str = "value") -> DataFrame:
    """Check and split the frame of ``value``.

    Adds ``schema_id`` (bigint, kept whenever bytes 2 to 5 exist),
    ``schema_type``, ``record_name``, ``subject``, ``schema_version`` (null
    unless the id is registered), ``header_len`` and ``payload`` (null on
    error) and ``error`` (null when the frame is valid).

    The catalog is a small registry table, which Spark broadcasts by its size.
    """
    v = F.col(value)
    length = F.octet_length(v)
    ids = catalog_ids(catalog)
    with_id = df.withColumn("schema_id", schema_id_of(v))
    joined = with_id.join(ids, with_id["schema_id"] == ids["_frame_id"], "left")
    byte6 = v.substr(6, 1)
    bytes67 = v.substr(6, 2)
    is_proto = F.col("schema_type") == "PROTOBUF"
    index_ok = (byte6 == binary_lit(INDEX_SHORT)) | (bytes67 == binary_lit(INDEX_LONG))
    error = (
        F.when(v.isNull(), F.lit(NULL_VALUE))
        .when(length < 5, F.lit(TOO_SHORT))
        .when(v.substr(1, 1) != binary_lit(MAGIC), F.lit(BAD_MAGIC))
        .when(F.col("_frame_id").isNull(), F.lit(UNKNOWN_SCHEMA))
        .when(is_proto & ~index_ok, F.lit(BAD_INDEX))
    )
    header_len = F.when(
        error.isNull(),
        F.when(is_proto, F.when(byte6 == binary_lit(INDEX_SHORT), F.lit(6)).otherwise(F.lit(7))).otherwise(
            F.lit(5)
        ),
    )
    out = joined.withColumn("error", error).withColumn("header_len", header_len)
    out = out.withColumn(
        "payload",
        F.when(F.col("header_len").isNotNull(), v.substr(F.col("header_len") + 1, F.lit(2147483647))),
    )
    return out.drop("_frame_id")


def frame_valid(df: DataFrame, catalog: DataFrame, value: str = "value") -> DataFrame:
    """Rows of ``df`` with a valid frame (see :func:`unframe`)."""
    return unframe(df, catalog, value).where(F.col("error").isNull())
