"""Decoding and encoding jobs over whole topics.

Frame checks and catalog lookups are native expressions and a broadcast join
with the (size-checked) registry table; only the payload bytes go through an
Arrow-batched codec.  Each function returns the input rows with the decoded
struct and an ``error`` column, so callers can split good rows from
quarantined ones without a second pass over the data.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import avro, avro_schema, protobuf, schema_text
from tributary.functions.frame import unframe

BAD_PAYLOAD = "bad_payload"
WRONG_SCHEMA = "wrong_schema"


def decode_protobuf(
    df: DataFrame,
    catalog: DataFrame,
    msg: protobuf.Message,
    record_names: Sequence[str] | None = None,
    value: str = "value",
    column: str = "record",
) -> DataFrame:
    """Unframe ``value`` and decode Protobuf payloads as ``msg``.

    Only ids registered as PROTOBUF with a record name in ``record_names``
    (default: the message's own name) are decoded; other registered ids get
    error ``wrong_schema``.  Frames that pass but whose payload is not complete
    wire format get ``bad_payload``.
    """
    names = list(record_names or [msg.name])
    u = unframe(df, catalog, value)
    wrong = (F.col("schema_type") != "PROTOBUF") | ~F.col("record_name").isin(names)
    u = u.withColumn("error", F.when(F.col("error").isNull() & wrong, F.lit(WRONG_SCHEMA)).otherwise(F.col("error")))
    u = u.withColumn("_payload", F.when(F.col("error").isNull(), F.col("payload")))
    u = u.withColumn(column, protobuf.decode("_payload", msg)).drop("_payload")
    return u.withColumn(
        "error",
        F.when(F.col("error").isNull() & F.col(column).isNull(), F.lit(BAD_PAYLOAD)).otherwise(F.col("error")),
    )


def decode_protobuf_by_type(
    df: DataFrame,
    catalog: DataFrame,
    messages: dict[str, protobuf.Message],
    value: str = "value",
) -> DataFrame:
    """Demultiplex a topic carrying several Protobuf record types.

    The frame's schema id names the record type through the catalog; each
    type in ``messages`` (record name -> layout) decodes into its own nullable
    struct column named after the record's short name in lower case.  An id
    of a type not in ``messages`` is an error (``wrong_schema``).
    """
    u = unframe(df, catalog, value)
    known = (F.col("schema_type") == "PROTOBUF") & F.col("record_name").isin(list(messages))
    u = u.withColumn("error", F.when(F.col("error").isNull() & ~known, F.lit(WRONG_SCHEMA)).otherwise(F.col("error")))
    decoded_ok = None
    for name, msg in messages.items():
        col = short_name(name)
        selected = F.when(F.col("error").isNull() & (F.col("record_name") == name), F.col("payload"))
        u = u.withColumn(col, protobuf.decode(selected, msg))
        ok = F.col(col).isNotNull()
        decoded_ok = ok if decoded_ok is None else decoded_ok | ok
    return u.withColumn(
        "error", F.when(F.col("error").isNull() & ~decoded_ok, F.lit(BAD_PAYLOAD)).otherwise(F.col("error"))
    )


def decode_avro_by_type(
    df: DataFrame,
    catalog: DataFrame,
    records: dict[str, avro.AvroRecord],
    value: str = "value",
) -> DataFrame:
    """Decode framed Avro values by the record type their schema id names."""
    u = unframe(df, catalog, value)
    known = (F.col("schema_type") == "AVRO") & F.col("record_name").isin(list(records))
    u = u.withColumn("error", F.when(F.col("error").isNull() & ~known, F.lit(WRONG_SCHEMA)).otherwise(F.col("error")))
    decoded_ok = None
    for name, rec in records.items():
        col = short_name(name)
        selected = F.when(F.col("error").isNull() & (F.col("record_name") == name), F.col("payload"))
        u = u.withColumn(col, avro.decode(selected, rec))
        ok = F.col(col).isNotNull()
        decoded_ok = ok if decoded_ok is None else decoded_ok | ok
    return u.withColumn(
        "error", F.when(F.col("error").isNull() & ~decoded_ok, F.lit(BAD_PAYLOAD)).otherwise(F.col("error"))
    )


def decode_registered(df: DataFrame, catalog: DataFrame, value: str = "value") -> DataFrame:
    """Decode every framed value by the schema that its id names, whatever types the catalog holds.

    Adds the columns of :func:`tributary.functions.frame.unframe` and
    ``document``, a variant object with the definition's fields (for JSON the
    payload's members).  ``error`` is ``bad_payload`` where a payload isn't
    complete under its definition.  The catalog, a small table, comes to the
    driver, as the decoder's columns follow from it.
    """
    decoders: dict[int, tuple[T.DataType, Callable[[pa.Array], pa.Array]]] = {}
    for row in catalog.where("schema_type in ('PROTOBUF', 'AVRO')").select("schema_id", "schema_type", "definition").collect():
        if row["schema_type"] == "PROTOBUF":
            layout = schema_text.proto_message(row["definition"], next(iter(schema_text.proto_messages(row["definition"]))))
            decoders[row["schema_id"]] = layout.spark_type(), partial(protobuf.decode_column, msg=layout)
        else:
            decoders[row["schema_id"]] = avro_schema.spark_type(json.loads(row["definition"])), partial(avro_schema.decode_column, definition=row["definition"])
    u = unframe(df, catalog, value)
    ok = F.col("error").isNull()
    text = F.when(ok & (F.col("schema_type") == "JSON"), F.col("payload").cast("string"))
    document = json_object(F.when(F.is_valid_utf8(text), text))
    if decoders:
        types = T.StructType([T.StructField(f"id{number}", kind) for number, (kind, _) in decoders.items()])

        @F.arrow_udf(types)
        def decode(ids: pa.Array, payloads: pa.Array) -> pa.Array:
            columns = []
            for number, (_, run) in decoders.items():
                at = pc.indices_nonzero(pc.fill_null(pc.equal(ids, number), False))
                places = np.full(len(ids), -1)
                places[at.to_numpy()] = np.arange(len(at))
                columns.append(run(payloads.take(at)).take(pa.array(places, mask=places < 0)))
            return pa.StructArray.from_arrays(columns, names=types.names)

        u = u.withColumn("_decoded", decode.asNondeterministic()("schema_id", F.when(ok, F.col("payload"))))
        document = F.coalesce(document, *[F.to_variant_object(F.col("_decoded")[name]) for name in types.names])
    u = u.withColumn("document", document).drop("_decoded")
    return u.withColumn("error", F.when(ok & F.col("document").isNull(), F.lit(BAD_PAYLOAD)).otherwise(F.col("error")))


def short_name(record_name: str) -> str:
    return record_name.rsplit(".", 1)[-1].lower()


def json_object(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one complete JSON object, else null.

    The parser stops after the first value, so the text is parsed as the first
    of two array elements, the second being its own digest: anything behind
    the object breaks the pair.  Of a repeated member the last one counts;
    the session is set to accept them.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    digest = F.md5(text.cast("binary"))
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    first = F.try_variant_get(pair, "$[0]", "variant")
    whole = F.startswith(F.schema_of_variant(first), F.lit("OBJECT")) & (F.try_variant_get(pair, "$[1]", "string") == digest)
    return F.when(whole, first)


def json_member(doc: Column, name: str, kind: str) -> Column:
    """A member of a JSON object by its JSON type, null when absent or of another type.

    ``kind`` is ``string``, ``integer`` (whole numbers, as bigint) or
    ``number`` (any number, as double).
    """
    member = F.try_variant_get(doc, f"$.{name}", "variant")
    member_type = F.schema_of_variant(member)
    if kind == "string":
        return F.when(member_type == "STRING", F.try_variant_get(member, "$", "string"))
    if kind == "integer":
        return F.when(member_type == "BIGINT", F.try_variant_get(member, "$", "bigint"))
    if kind == "number":
        numeric = (
            (member_type == "BIGINT")
            | (member_type == "DOUBLE")
            | (member_type == "FLOAT")
            | F.startswith(member_type, F.lit("DECIMAL"))
        )
        return F.when(numeric, F.try_variant_get(member, "$", "double"))
    raise ValueError(f"unknown JSON member kind {kind!r}")
