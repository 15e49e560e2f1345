"""Proto3 payloads for the message types the log carries.

Message layouts are declared as :class:`Message` values (the equivalent of the
compiled classes a producer links against) and turned into Spark types.  The
``protobuf`` package does the byte work, through message classes built from
the layouts, in Arrow-batched UDFs.  When the ``spark-protobuf`` package is on
the classpath, ``from_protobuf`` / ``to_protobuf`` can replace these UDFs.

Decoding follows proto3: absent strings read as ``""``, absent numbers as 0,
absent booleans as false, absent lists as empty and an absent message as
null.  Unknown fields are skipped.  A payload that is not complete wire format
decodes to null.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import pyarrow as pa
from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from google.protobuf.message import DecodeError
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Scalar types: their number in a field descriptor, Spark type and Arrow type.
SCALARS = {
    "double": (1, T.DoubleType(), pa.float64()),
    "float": (2, T.FloatType(), pa.float32()),
    "int64": (3, T.LongType(), pa.int64()),
    "uint64": (4, T.DecimalType(20, 0), pa.decimal128(20, 0)),
    "int32": (5, T.IntegerType(), pa.int32()),
    "fixed64": (6, T.DecimalType(20, 0), pa.decimal128(20, 0)),
    "fixed32": (7, T.LongType(), pa.int64()),
    "bool": (8, T.BooleanType(), pa.bool_()),
    "string": (9, T.StringType(), pa.string()),
    "bytes": (12, T.BinaryType(), pa.binary()),
    "uint32": (13, T.LongType(), pa.int64()),
    "sfixed32": (15, T.IntegerType(), pa.int32()),
    "sfixed64": (16, T.LongType(), pa.int64()),
    "sint32": (17, T.IntegerType(), pa.int32()),
    "sint64": (18, T.LongType(), pa.int64()),
}
_MESSAGE = 11


@dataclass(frozen=True)
class Field:
    """``kind`` is a scalar type or ``message``."""

    number: int
    name: str
    kind: str
    message: "Message | None" = None
    repeated: bool = False

    def spark_type(self) -> T.DataType:
        one = self.message.spark_type() if self.message else SCALARS[self.kind][1]
        return T.ArrayType(one) if self.repeated else one

    def arrow_type(self) -> pa.DataType:
        one = self.message.arrow_type() if self.message else SCALARS[self.kind][2]
        return pa.list_(one) if self.repeated else one


@dataclass(frozen=True)
class Message:
    name: str
    fields: tuple[Field, ...] = field(default_factory=tuple)

    def spark_type(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type()) for f in self.fields])

    def arrow_type(self) -> pa.StructType:
        return pa.struct([(f.name, f.arrow_type()) for f in self.fields])


# Message layouts of the log's Protobuf topics (field numbers as registered).
DEVICE = Message("demo.domain.v1.SensorReading.Device", (Field(1, "deviceID", "string"), Field(2, "enabled", "bool")))
SENSOR_READING = Message(
    "demo.domain.v1.SensorReading",
    (Field(1, "device", "message", DEVICE), Field(2, "dateTime", "int64"), Field(3, "reading", "double")),
)
NOTE = Message("demo.domain.v1.Note", (Field(1, "text", "string"),))
PERSON_V1 = Message(
    "demo.domain.v1.Person",
    (
        Field(1, "name", "string"),
        Field(2, "age", "float"),
        Field(3, "address", "string"),
        Field(4, "code_postal", "int32"),
        Field(5, "firstname", "string"),
    ),
)
PERSON_V2 = Message("demo.domain.v1.Person", PERSON_V1.fields + (Field(6, "mytest", "message", NOTE),))
PERSON_SHORT = Message("demo.domain.v1.Person", (Field(1, "name", "string"), Field(2, "age", "float")))
ADDRESS = Message("demo.domain.v1.Address", (Field(1, "street", "string"), Field(2, "city", "string")))
KEYED_MESSAGE = Message("demo.domain.v1.Message", (Field(1, "key", "string"), Field(2, "text", "string")))
DATA = Message("demo.domain.v1.Data", (Field(1, "name", "string"), Field(2, "offset", "int64")))


def compiled_class(msg: Message):
    """A generated message class for ``msg``, built from a descriptor without ``protoc``.

    Building a class takes about a millisecond, so the column codecs build
    one per Arrow batch; nothing is kept between calls, which keeps every
    function here shippable to executors by value.
    """
    package = "layout_" + hashlib.sha1(repr(msg).encode()).hexdigest()[:16]
    fd = descriptor_pb2.FileDescriptorProto(name=f"{package}.proto", package=package, syntax="proto3")
    names: dict = {}

    def add(m: Message) -> str:
        if m in names:
            return names[m]
        local = f"M{len(names)}"
        names[m] = local
        proto = fd.message_type.add(name=local)
        for f in m.fields:
            number = _MESSAGE if f.message else SCALARS[f.kind][0]
            entry = proto.field.add(name=f.name, number=f.number, type=number, label=3 if f.repeated else 1)
            if f.message:
                entry.type_name = f".{package}.{add(f.message)}"
        return local

    top = add(msg)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fd)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{package}.{top}"))


def _fill(target, value: dict, msg: Message) -> None:
    for f in msg.fields:
        v = value.get(f.name)
        if v is None:
            continue
        if f.message and f.repeated:
            for item in v:
                _fill(getattr(target, f.name).add(), item, f.message)
        elif f.message:
            child = getattr(target, f.name)
            child.SetInParent()
            _fill(child, v, f.message)
        elif f.repeated:
            getattr(target, f.name).extend(v)
        else:
            setattr(target, f.name, int(v) if f.kind in ("uint64", "fixed64") else v)


def _parse_all(values: list, cls) -> list:
    parsed = [None] * len(values)
    for i, value in enumerate(values):
        if value is None:
            continue
        m = cls()
        try:
            m.ParseFromString(value)
        except (DecodeError, RuntimeError, ValueError):
            continue
        parsed[i] = m
    return parsed


def _field_column(objs: list, f: Field) -> pa.Array:
    """One field of parsed messages (None entries become null)."""
    if f.repeated:
        lists = [None if o is None else list(getattr(o, f.name)) for o in objs]
        items = [x for one in lists if one for x in one]
        flat = _struct_column(items, f.message) if f.message else pa.array(items, f.arrow_type().value_type)
        at, offsets = 0, []
        for one in lists:
            offsets.append(None if one is None else at)
            at += len(one or ())
        return pa.ListArray.from_arrays(pa.array([*offsets, at], pa.int32()), flat, type=f.arrow_type())
    if f.message:
        return _struct_column([getattr(o, f.name) if o is not None and o.HasField(f.name) else None for o in objs], f.message)
    name = f.name
    return pa.array([None if o is None else getattr(o, name) for o in objs], f.arrow_type())


def _struct_column(objs: list, msg: Message) -> pa.StructArray:
    """Field-by-field Arrow columns of parsed messages (None entries become null structs)."""
    arrays = [_field_column(objs, f) for f in msg.fields]
    mask = pa.array([o is None for o in objs], type=pa.bool_())
    return pa.StructArray.from_arrays(arrays, fields=list(msg.arrow_type()), mask=mask)


def decode_column(payloads: pa.Array, msg: Message) -> pa.Array:
    """Decode a column of payloads into a struct column (null where undecodable)."""
    return _struct_column(_parse_all(payloads.to_pylist(), compiled_class(msg)), msg)


def encode_column(rows: pa.Array, msg: Message) -> pa.Array:
    """Encode a struct column shaped like ``msg`` into proto3 bytes (null rows stay null)."""
    cls = compiled_class(msg)
    out = []
    for value in rows.to_pylist():
        if value is None:
            out.append(None)
            continue
        built = cls()
        _fill(built, value, msg)
        out.append(built.SerializeToString(deterministic=True))
    return pa.array(out, type=pa.binary())


def decode_bytes(data: bytes | None, msg: Message) -> dict | None:
    """Decode one payload; None when absent or not complete wire format."""
    return decode_column(pa.array([data], pa.binary()), msg)[0].as_py()


def encode_dict(value: dict | None, msg: Message) -> bytes | None:
    """Proto3 encoding of one row, fields in number order, defaults omitted."""
    return encode_column(pa.array([value], msg.arrow_type()), msg)[0].as_py()


def decoder(msg: Message):
    """An Arrow UDF mapping payload bytes to the message struct (null if undecodable)."""

    @F.arrow_udf(msg.spark_type())
    def decode(payloads: pa.Array) -> pa.Array:
        return decode_column(payloads, msg)

    # Marked non-deterministic only so the optimizer never copies the call into
    # a pushed-down filter, which would decode every payload twice.
    return decode.asNondeterministic()


def encoder(msg: Message):
    """An Arrow UDF mapping a struct shaped like the message to proto3 bytes."""

    @F.arrow_udf(T.BinaryType())
    def encode(rows: pa.Array) -> pa.Array:
        return encode_column(rows, msg)

    return encode.asNondeterministic()


def decode(payload: Column | str, msg: Message) -> Column:
    """Column of the decoded message struct; null when the payload is incomplete."""
    return decoder(msg)(F.col(payload) if isinstance(payload, str) else payload)


def encode(row: Column, msg: Message) -> Column:
    """Column of proto3 bytes for a struct column shaped like ``msg``."""
    return encoder(msg)(row)
