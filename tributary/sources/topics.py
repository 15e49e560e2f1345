"""Reading topics.

Offline, a topic is a folder (or table) of envelope rows; with a Kafka
connector on the classpath the same selection is expressed as reader options
(:func:`kafka_options`).  Topic lists may mix literal names and regexes: an
entry starting with ``^`` is a regex that selects every topic in which it
finds a match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.envelope import ENVELOPE_COLUMNS, distinct_positions

EARLIEST = "earliest"
LATEST = "latest"


def topic_selector(entries: Sequence[str]) -> Column:
    """Predicate on ``topic`` for a mixed list of literal names and ``^``-regexes."""
    literals = [e for e in entries if not e.startswith("^")]
    patterns = [e for e in entries if e.startswith("^")]
    cond = F.col("topic").isin(literals) if literals else F.lit(False)
    for p in patterns:
        cond = cond | F.col("topic").rlike(p)
    return cond


def read_topics(log: DataFrame, topics: Sequence[str], start: str = EARLIEST) -> DataFrame:
    """Envelope rows of ``topics`` (literal or ``^``-regex), one per position.

    ``start='latest'`` reads from the end of each partition: a bounded read
    returns nothing.
    """
    if start not in (EARLIEST, LATEST):
        raise ValueError(f"start must be {EARLIEST!r} or {LATEST!r}")
    selected = log.where(topic_selector(topics)).select(*ENVELOPE_COLUMNS)
    if start == LATEST:
        selected = selected.where(F.lit(False))
    return distinct_positions(selected)


def read_from_offsets(log: DataFrame, starts: DataFrame, default_start: int = 0) -> DataFrame:
    """Rows at or after each partition's start offset.

    ``starts`` holds ``topic, partition, start``; partitions without a start
    begin at ``default_start``.  Joined on the partition, so it works for any
    number of partitions (the planner broadcasts ``starts`` when it is small).
    """
    s = starts.select(F.col("topic").alias("_t"), F.col("partition").alias("_p"), F.col("start").alias("_start"))
    joined = log.join(s, (log["topic"] == s["_t"]) & (log["partition"] == s["_p"]), "left")
    return joined.where(F.col("offset") >= F.coalesce(F.col("_start"), F.lit(default_start))).drop("_t", "_p", "_start")


def kafka_options(
    bootstrap_servers: str,
    topics: Sequence[str],
    start: str = EARLIEST,
    security: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``spark.read[Stream].format("kafka")`` selecting the same topics.

    Literal names become ``subscribe``; a single ``^``-regex becomes
    ``subscribePattern``.  TLS or SASL settings pass through as ``kafka.*``.
    """
    patterns = [t for t in topics if t.startswith("^")]
    literals = [t for t in topics if not t.startswith("^")]
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "startingOffsets": start}
    if patterns and literals:
        escaped = [t.replace(".", r"\.") for t in literals]
        opts["subscribePattern"] = "|".join([f"^{e}$" for e in escaped] + [f"(?:{p})" for p in patterns])
    elif patterns:
        opts["subscribePattern"] = "|".join(f"(?:{p})" for p in patterns)
    else:
        opts["subscribe"] = ",".join(literals)
    for k, v in (security or {}).items():
        opts[k if k.startswith("kafka.") else f"kafka.{k}"] = v
    return opts
