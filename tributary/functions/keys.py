"""Record keys: an entity id, a constant, or a counter ``key-N``.

Equal keys share a partition, so the key decides which records keep their
relative order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entity_key(entity: Column | str) -> Column:
    """An entity id (any type) as UTF-8 key bytes; null stays null."""
    c = F.col(entity) if isinstance(entity, str) else entity
    return F.encode(c.cast("string"), "UTF-8")


def constant_key(text: str) -> Column:
    """The same key for every record, so all of them share one partition."""
    return F.lit(bytearray(text.encode("utf-8")))


def counter_key(n: Column | str, prefix: str = "key-") -> Column:
    """``key-N`` from a counter column (numbered from 1 by the caller)."""
    c = F.col(n) if isinstance(n, str) else n
    return F.encode(F.concat(F.lit(prefix), c.cast("string")), "UTF-8")
