"""Schema texts made from column types: Avro, JSON Schema and Protobuf."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_AVRO = {
    T.BooleanType: "boolean", T.ByteType: "int", T.ShortType: "int", T.IntegerType: "int", T.LongType: "long", T.FloatType: "float",
    T.DoubleType: "double", T.StringType: "string", T.BinaryType: "bytes", T.TimestampType: "long", T.TimestampNTZType: "long",
}
_JSON = {"boolean": "boolean", "int": "integer", "long": "integer", "float": "number", "double": "number", "string": "string", "bytes": "string"}
_PROTO = {"boolean": "bool", "int": "int32", "long": "int64", "float": "float", "double": "double", "string": "string", "bytes": "bytes"}


def _scalar(kind: T.DataType) -> str:
    if type(kind) not in _AVRO:
        raise ValueError(f"no schema type for {kind.simpleString()}")
    return _AVRO[type(kind)]


def _type_name(column: str) -> str:
    """A record name for a nested column: ``order_lines`` gives ``OrderLine``."""
    name = "".join(part[:1].upper() + part[1:] for part in column.split("_"))
    return name[:-1] if name.endswith("s") and not name.endswith("ss") else name


def avro_schema(row: T.StructType, name: str, namespace: str | None = None) -> str:
    """An Avro record with the columns of ``row``: scalars and structs may be null, arrays may not, times are microseconds."""
    def of(kind: T.DataType, column: str):
        if isinstance(kind, T.ArrayType):
            inner = of(kind.elementType, column)
            return {"type": "array", "items": inner}
        return record(kind, _type_name(column)) if isinstance(kind, T.StructType) else _scalar(kind)

    def record(row: T.StructType, name: str) -> dict:
        fields = [
            {"name": f.name, "type": of(f.dataType, f.name)} if isinstance(f.dataType, T.ArrayType)
            else {"name": f.name, "type": ["null", of(f.dataType, f.name)], "default": None}
            for f in row.fields
        ]
        return {"type": "record", "name": name, "fields": fields}

    made = record(row, name)
    return json.dumps(made if namespace is None else {"type": "record", "name": name, "namespace": namespace, "fields": made["fields"]})


def json_schema(row: T.StructType, title: str) -> str:
    """A JSON Schema for objects with the columns of ``row``, none of them required."""
    def of(kind: T.DataType) -> dict:
        if isinstance(kind, T.StructType):
            return {"type": "object", "properties": {f.name: of(f.dataType) for f in kind.fields}}
        if isinstance(kind, T.ArrayType):
            return {"type": "array", "items": of(kind.elementType)}
        return {"type": _JSON[_scalar(kind)]}

    return json.dumps({"type": "object", "title": title, "properties": of(row)["properties"]})


def proto_schema(row: T.StructType, name: str, package: str) -> str:
    """A proto3 file whose first message has the columns of ``row``, numbered in their order."""
    def message(row: T.StructType, name: str, indent: str) -> list[str]:
        lines, inner = [], []
        for number, f in enumerate(row.fields, 1):
            repeated = isinstance(f.dataType, T.ArrayType)
            kind = f.dataType.elementType if repeated else f.dataType
            if isinstance(kind, T.StructType):
                inner += message(kind, _type_name(f.name), f"{indent}  ")
            named = _type_name(f.name) if isinstance(kind, T.StructType) else _PROTO[_scalar(kind)]
            lines.append(f"{indent}  {'repeated ' if repeated else ''}{named} {f.name} = {number};")
        return [f"{indent}message {name} {{", *inner, *lines, f"{indent}}}"]

    return "\n".join(['syntax = "proto3";', f"package {package};", *message(row, name, ""), ""])


def as_written(row: T.StructType, of=F.col) -> list[Column]:
    """The top-level columns of ``row`` with times as microseconds since 1970, as derived Avro schemas have them."""
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    return [
        (
            F.timestamp_diff("MICROSECOND", start, of(f.name)) if isinstance(f.dataType, T.TimestampNTZType)
            else F.unix_micros(of(f.name)) if isinstance(f.dataType, T.TimestampType)
            else of(f.name)
        ).alias(f.name)
        for f in row.fields
    ]
