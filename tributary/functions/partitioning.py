"""Partition functions as column expressions.

Each returns the *logical* log partition a record is written to.  They are
plain native expressions, so a caller can pass any of them (or its own
``Column``) wherever a partitioner is expected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 32-bit FNV-1a parameters (offset basis and prime).
FNV_OFFSET_BASIS = 2166136261
FNV_PRIME = 16777619


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def crc32_partition(key: Column | str, partitions: int) -> Column:
    """Unsigned CRC-32 (IEEE) of the key bytes modulo ``partitions``; null for a null key."""
    return F.pmod(F.crc32(_col(key)), F.lit(partitions)).cast("int")


def fnv1a32_signed(key: Column | str) -> Column:
    """32-bit FNV-1a of the key bytes, read as a signed int32 (as a bigint column)."""
    k = _col(key)
    hx = F.hex(k)
    step = F.aggregate(
        F.sequence(F.lit(1), F.octet_length(k)),
        F.lit(FNV_OFFSET_BASIS).cast("bigint"),
        lambda h, i: F.pmod(
            (h.bitwiseXOR(F.conv(F.substring(hx, 2 * i - 1, 2), 16, 10).cast("bigint"))) * F.lit(FNV_PRIME),
            F.lit(1 << 32),
        ),
    )
    unsigned = F.when(F.octet_length(k) == 0, F.lit(FNV_OFFSET_BASIS).cast("bigint")).otherwise(step)
    return F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(1 << 32)).otherwise(unsigned)


def reserved_partition(key: Column | str, reserved_key: bytes, partitions: int) -> Column:
    """The reserved key owns partition 0; other keys go by FNV-1a to 1..n-1.

    ``p = pmod(fnv1a32_signed(key), n)`` with 0 moved to 1, so partition 1
    takes a double share.  Needs at least two partitions.
    """
    if partitions < 2:
        raise ValueError("a reserved partition needs at least two partitions")
    k = _col(key)
    p = F.pmod(fnv1a32_signed(k), F.lit(partitions))
    return (
        F.when(k.isNull(), F.lit(None))
        .when(k == F.lit(bytearray(reserved_key)), F.lit(0))
        .when(p == 0, F.lit(1))
        .otherwise(p)
        .cast("int")
    )


def spread_partition(partitions: int, *identity: Column | str, seed: int = 42) -> Column:
    """Spread records evenly whatever their key, as a stable function of ``identity``."""
    return F.pmod(F.xxhash64(F.lit(seed), *[_col(c) for c in identity]), F.lit(partitions)).cast("int")


def fixed_partition(partition: int) -> Column:
    """Every record to the one partition the caller names."""
    return F.lit(partition).cast("int")
