"""Jobs that take their schemas from the tables and the catalog instead of from code.

* ``publish_orders``           orders with their lines as nested Avro records, schema derived and registered
* ``land_registered_records``  every framed record of the log as a document, by its schema id
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.envelope import HEADERS, POSITION, read_table
from tributary.functions import avro_schema, derive
from tributary.functions.frame import frame
from tributary.functions.partitioning import crc32_partition
from tributary.operators import schemas, serde
from tributary.plans.common import catalog, topic_records
from tributary.session import run_dir
from tributary.sinks import topic as topic_sink
from tributary.sinks.tables import append, read_stored, write_outcomes

PARTITIONS = 4


def publish_orders(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append every order with its lines to topic orders as one Avro record; return what was appended.

    The schema follows from the tables' columns.  It is registered under
    ``orders-value`` in the target's ``schemas`` table when it is new or has
    more fields than before; one that drops or changes fields is refused.  An
    order that the topic holds already isn't sent again.
    """
    target = target or run_dir(spark, "published")
    orders, items = read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem")
    row = T.StructType([*orders.schema.fields, T.StructField("lines", T.ArrayType(items.schema))])
    definition = derive.avro_schema(row, "Order")
    registered = catalog(spark, data_dir)
    registered = registered.unionByName(read_stored(spark, f"{target}/schemas", registered.schema))
    schema_id, added = schemas.register(registered, "orders-value", "AVRO", "Order", definition)
    append(added, f"{target}/schemas")

    line = F.struct(*derive.as_written(items.schema))
    lines = items.where("l_orderkey is not null").groupBy(F.col("l_orderkey").alias("_order")).agg(F.sort_array(F.collect_list(line)).alias("lines"))
    whole = orders.join(lines, orders["o_orderkey"] == lines["_order"], "left")
    record = F.struct(*derive.as_written(orders.schema), F.coalesce("lines", F.array().cast(lines.schema["lines"].dataType)).alias("lines"))
    key = F.encode(F.col("o_orderkey").cast("string"), "UTF-8")
    records = whole.select(
        "o_orderkey", key.alias("key"), frame(avro_schema.encode(record, definition), F.lit(schema_id), None).alias("value"),
        F.lit("orders").alias("topic"), crc32_partition(key, PARTITIONS).alias("partition"),
        F.col("o_orderdate").cast("timestamp").alias("timestamp"), F.lit(None).cast(HEADERS).alias("headers"),
    )
    sent = topic_sink.append_new(records, f"{target}/topics", "o_orderkey")
    return sent.select(F.col("source_id").alias("o_orderkey"), "key", F.lit(schema_id).cast("int").alias("schema_id"), "value", "partition")


def land_registered_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store one document for every record of the log whose frame and payload fit a registered schema.

    Types come from the catalog alone.  What can't be decoded is stored as
    skipped, with the reason, and lands in a later run once its schema is
    registered.  Unframed and null values are skipped too.
    """
    return land_registered(topic_records(spark, data_dir, None, ["value"]), catalog(spark, data_dir), target or run_dir(spark, "documents", "registered"))[0]


def land_registered(records: DataFrame, schema_catalog: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Documents of framed records as stored in ``target``, and the skipped positions with their ``error``."""
    decoded = serde.decode_registered(records, schema_catalog)
    documents = decoded.select(
        *POSITION, F.col("schema_id").try_cast("int").alias("schema_id"), "record_name", F.col("schema_version").cast("int").alias("schema_version"), "document", "error"
    )
    kept, skipped = write_outcomes(documents, target, key=POSITION, partition_by=["topic"])
    return kept, skipped.select(*POSITION, "error")
