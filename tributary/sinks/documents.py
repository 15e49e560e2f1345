"""Document-store landing.

Documents are written keyed by position with :func:`tributary.sinks.tables.write_table`
to a Parquet collection.  When a MongoDB Spark connector is on the classpath,
:func:`mongodb_options` gives the writer options for the same rows; the
connector upserts on ``_id``, which :func:`with_document_id` derives from the
position so that a rerun replaces documents instead of adding them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tributary.envelope import position_text


def with_document_id(docs: DataFrame) -> DataFrame:
    """Add ``_id`` = ``topic[partition]@offset``, stable across reruns."""
    return docs.withColumn("_id", position_text("topic", "partition", "offset"))


def mongodb_options(uri: str, database: str, collection: str) -> dict[str, str]:
    """Writer options for ``df.write.format("mongodb")`` upserting by ``_id``."""
    return {
        "connection.uri": uri,
        "database": database,
        "collection": collection,
        "operationType": "replace",
        "idFieldList": "_id",
    }
