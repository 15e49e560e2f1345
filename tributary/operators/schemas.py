"""Schema registry operations over the catalog table.

The catalog (``schema_id, subject, version, schema_type, record_name,
definition``) is a small table; these are ordinary DataFrame jobs over it.
Field lists are read from the schema texts by a short Arrow UDF and compared
with higher-order array functions, so no row is exploded or self-joined.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import protobuf, schema_text

FIELD = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("type", T.StringType()), T.StructField("number", T.IntegerType())]
)
FIELDS = T.ArrayType(FIELD)
_ARROW_FIELDS = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string()), ("number", pa.int32())]))


@F.arrow_udf(FIELDS)
def _fields_udf(types: pa.Array, texts: pa.Array, names: pa.Array) -> pa.Array:
    rows = []
    for schema_type, text, name in zip(types.to_pylist(), texts.to_pylist(), names.to_pylist()):
        fields = schema_text.schema_fields(schema_type or "", text or "", name or "")
        rows.append([{"path": p, "type": t, "number": n} for p, t, n in fields])
    return pa.array(rows, type=_ARROW_FIELDS)


def with_fields(catalog: DataFrame) -> DataFrame:
    """Catalog rows with ``fields``: array of (path, type, number)."""
    return catalog.withColumn("fields", _fields_udf("schema_type", "definition", "record_name"))


def _same(a: Column, b: Column) -> Column:
    return (a["type"] == b["type"]) & a["number"].eqNullSafe(b["number"])


def compare_fields(new: Column, old: Column) -> Column:
    """Struct (added, removed, changed, compatible) of ``new`` against ``old``."""
    added = F.size(F.filter(new, lambda n: ~F.exists(old, lambda o: o["path"] == n["path"])))
    removed = F.size(F.filter(old, lambda o: ~F.exists(new, lambda n: n["path"] == o["path"])))
    changed = F.size(
        F.filter(old, lambda o: F.exists(new, lambda n: (n["path"] == o["path"]) & ~_same(n, o)))
    )
    return F.struct(
        added.cast("int").alias("added"),
        removed.cast("int").alias("removed"),
        changed.cast("int").alias("changed"),
        ((removed == 0) & (changed == 0)).alias("compatible"),
    )


def compatibility(catalog: DataFrame) -> DataFrame:
    """Each version above a subject's lowest, checked against the next lower version."""
    fields = with_fields(catalog)
    w = Window.partitionBy("subject").orderBy("version")
    paired = fields.withColumn("_prev", F.lag("fields").over(w)).where(F.col("_prev").isNotNull())
    cmp = paired.withColumn("_cmp", compare_fields(F.col("fields"), F.col("_prev")))
    return cmp.select(
        "subject",
        "version",
        "schema_id",
        F.col("_cmp.compatible").alias("compatible"),
        F.col("_cmp.added").alias("added"),
        F.col("_cmp.removed").alias("removed"),
        F.col("_cmp.changed").alias("changed"),
    )


def compatible_versions(catalog: DataFrame, subject: str) -> DataFrame:
    """Versions of ``subject`` that only add fields to every lower version (the lowest always counts)."""
    fields = with_fields(catalog.where(F.col("subject") == subject))
    new = fields.alias("new")
    old = fields.select(
        F.col("subject").alias("o_subject"), F.col("version").alias("o_version"), F.col("fields").alias("o_fields")
    )
    pairs = new.join(
        old, (F.col("subject") == F.col("o_subject")) & (F.col("o_version") < F.col("version")), "left"
    )
    ok = F.when(F.col("o_version").isNull(), F.lit(True)).otherwise(
        compare_fields(F.col("fields"), F.col("o_fields"))["compatible"]
    )
    return (
        pairs.groupBy("schema_id", "subject", "version", "schema_type", "record_name", "definition")
        .agg(F.bool_and(ok).alias("compatible"))
        .where(F.col("compatible"))
        .drop("compatible")
    )


def reader_schema(catalog: DataFrame, subject: str) -> tuple[int, str, protobuf.Message]:
    """The newest compatible version of a Protobuf subject and its decoding layout.

    Only this one schema row is brought to the driver: the decoder's output
    type must be known when the plan is built.
    """
    row = (
        compatible_versions(catalog, subject)
        .orderBy(F.col("version").desc())
        .select("version", "record_name", "definition")
        .first()
    )
    if row is None:
        raise ValueError(f"subject {subject!r} has no registered version")
    return int(row["version"]), row["record_name"], schema_text.proto_message(row["definition"], row["record_name"])


def latest_per_subject(catalog: DataFrame) -> DataFrame:
    """Each subject with its newest version, that version's id, type and record, and the version count."""
    newest = F.max_by(F.struct("schema_id", "schema_type", "record_name"), "version")
    return catalog.groupBy("subject").agg(
        F.max("version").alias("latest_version"),
        newest.alias("_n"),
        F.count(F.lit(1)).alias("versions"),
    ).select(
        "subject",
        "latest_version",
        F.col("_n.schema_id").alias("schema_id"),
        F.col("_n.schema_type").alias("schema_type"),
        F.col("_n.record_name").alias("record_name"),
        "versions",
    )


def tag_topics(topics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach to each topic the latest id and version of its ``<topic>-value`` subject."""
    latest = latest_per_subject(catalog).select(
        F.col("subject").alias("_subject"), "schema_id", F.col("latest_version").alias("version")
    )
    named = topics.withColumn("subject", F.concat(F.col("topic"), F.lit("-value")))
    return named.join(latest, named["subject"] == latest["_subject"], "left").select(
        "topic", "subject", "schema_id", "version"
    )


def tag_records(records: DataFrame, catalog: DataFrame, record_name: str = "record_name") -> DataFrame:
    """Attach the latest id and version of the subject named after each row's record type.

    The record-name strategy: a topic may carry several record types, each
    registered under a subject equal to its fully qualified record name.
    """
    latest = latest_per_subject(catalog).select(
        F.col("subject").alias("_subject"), "schema_id", F.col("latest_version").alias("schema_version")
    )
    joined = records.join(latest, records[record_name] == latest["_subject"], "left")
    return joined.drop("_subject")


class SchemaRefused(ValueError):
    """A new version that drops or changes fields of the one before."""


def register(catalog: DataFrame, subject: str, schema_type: str, record_name: str, definition: str) -> tuple[int, DataFrame]:
    """Find or add a schema: its id and the catalog rows to add (none if the subject's newest version equals it).

    A changed schema gets the next version and the next free id.  It may only
    add fields; otherwise it is refused.  Only the subject's newest row is
    brought to the driver.
    """
    def content(text: str):
        return text if schema_type == "PROTOBUF" else json.loads(text)

    newest = catalog.where(F.col("subject") == subject).orderBy(F.desc("version")).first()
    if newest is not None:
        if newest["schema_type"] == schema_type and content(newest["definition"]) == content(definition):
            return newest["schema_id"], catalog.limit(0)
        fields = {p: (t, n) for p, t, n in schema_text.schema_fields(schema_type, definition, record_name)}
        for path, kind, number in schema_text.schema_fields(newest["schema_type"], newest["definition"], newest["record_name"]):
            if fields.get(path) != (kind, number):
                raise SchemaRefused(f"{subject}: field {path!r} is {'changed' if path in fields else 'gone'}")
    schema_id = (catalog.agg(F.max("schema_id")).first()[0] or 0) + 1
    version = newest["version"] + 1 if newest is not None else 1
    row = (schema_id, subject, version, schema_type, record_name, definition)
    added = catalog.sparkSession.createDataFrame([row], "schema_id int, subject string, version int, schema_type string, record_name string, definition string")
    return schema_id, added.withColumn("registered_ts", F.current_timestamp()).select(*catalog.columns)
