"""Avro binary by any registered schema, read under another version of it.

``writer`` and ``reader`` turn schemas (parsed JSON) into functions once per
Arrow batch; values are then written and read without looking at the schema
again.  Reading follows Avro's resolution rules: fields are matched by name or
alias, missing ones take their default, numbers widen, unions pick the first
branch that fits.  Schemas that don't fit are refused when the reader is made.

Unions are supported as "null or one type", which is what a nullable column
is; values are plain Python ones (records as dicts).
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.avro import AvroError, _zigzag_bytes, _zigzag_read

_TYPES = {
    "boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
    "bytes": T.BinaryType(), "string": T.StringType(),
}
# What a written primitive may be read as, besides itself.
_WIDER = {"int": ("long", "float", "double"), "long": ("float", "double"), "float": ("double",), "string": ("bytes",), "bytes": ("string",)}
_FLOATS = {"float": "<f", "double": "<d"}


class Incompatible(ValueError):
    """A written schema that the reader's one can't read."""


class _Names:
    """Named types of a schema, so that later uses by name find them."""

    def __init__(self) -> None:
        self.known: dict[str, dict] = {}

    def kind(self, schema, space: str = "") -> tuple[str, dict | list | str, str]:
        """The kind of a schema, its definition and the namespace inside it."""
        if isinstance(schema, list):
            return "union", schema, space
        if isinstance(schema, str):
            if schema in _TYPES or schema == "null":
                return schema, schema, space
            named = self.known.get(schema) or self.known.get(f"{space}.{schema}")
            if named is None:
                raise ValueError(f"unknown Avro type {schema!r}")
            return named["type"], named, named["\0space"]
        kind = schema["type"]
        if kind in ("record", "enum", "fixed"):
            own = schema.get("namespace", schema["name"].rpartition(".")[0] or space)
            full = schema["name"] if "." in schema["name"] or not own else f"{own}.{schema['name']}"
            self.known[full] = schema | {"\0space": own, "\0full": full}
            return kind, self.known[full], own
        return (kind, schema, space) if kind in ("array", "map") else self.kind(kind, space)


def _nullable(union: list) -> tuple[int | None, int]:
    """The places of null and of the other type in a union."""
    others = [i for i, t in enumerate(union) if t != "null"]
    if len(others) != 1 or len(union) > 2:
        raise ValueError("only unions of null and one type are supported")
    return (union.index("null") if "null" in union else None), others[0]


def writer(schema) -> Callable[[object, bytearray], None]:
    """A function that appends a value's binary form to a buffer."""
    names, made = _Names(), {}

    def make(schema, space: str) -> Callable[[object, bytearray], None]:
        kind, found, space = names.kind(schema, space)
        if kind == "union":
            null, other = _nullable(found)
            write, marks = make(found[other], space), {True: _zigzag_bytes(null or 0), False: _zigzag_bytes(other)}

            def union(value, out):
                if value is None and null is None:
                    raise ValueError("no value for a field that needs one")
                out += marks[value is None]
                if value is not None:
                    write(value, out)

            return union
        if kind == "record":
            if found["\0full"] in made:
                return lambda value, out: made[found["\0full"]](value, out)
            made[found["\0full"]] = None
            fields = [(f["name"], make(f["type"], space)) for f in found["fields"]]

            def record(value, out):
                for name, write in fields:
                    write(value[name], out)

            made[found["\0full"]] = record
            return record
        if kind in ("array", "map"):
            write = make(found["items" if kind == "array" else "values"], space)

            def block(values, out):
                if values:
                    out += _zigzag_bytes(len(values))
                    for item in dict(values).items() if kind == "map" else values:
                        if kind == "map":
                            key = item[0].encode()
                            out += _zigzag_bytes(len(key)) + key
                        write(item[1] if kind == "map" else item, out)
                out.append(0)

            return block
        if kind in _FLOATS:
            return lambda value, out: out.extend(struct.pack(_FLOATS[kind], value))
        if kind == "string":
            def text(value, out):
                data = value.encode()
                out += _zigzag_bytes(len(data)) + data

            return text
        if kind == "enum":
            places = {s: _zigzag_bytes(i) for i, s in enumerate(found["symbols"])}
            return lambda value, out: out.extend(places[value])
        return {
            "null": lambda value, out: None,
            "boolean": lambda value, out: out.append(bool(value)),
            "int": lambda value, out: out.extend(_zigzag_bytes(value)),
            "long": lambda value, out: out.extend(_zigzag_bytes(value)),
            "bytes": lambda value, out: out.extend(_zigzag_bytes(len(value)) + value),
            "fixed": lambda value, out: out.extend(value),
        }[kind]

    return make(schema, "")


def _take(data: bytes, at: int, size: int) -> tuple[bytes, int]:
    if size < 0 or at + size > len(data):
        raise AvroError("a value goes on past the end")
    return data[at : at + size], at + size


def _primitive(written: str, read: str) -> Callable[[bytes, int], tuple[object, int]]:
    if written in ("int", "long"):
        if read in _FLOATS:
            def widened(data, at):
                value, at = _zigzag_read(data, at)
                return float(value), at

            return widened
        return _zigzag_read
    if written in _FLOATS:
        layout, size = _FLOATS[written], struct.calcsize(_FLOATS[written])

        def number(data, at):
            value, at = _take(data, at, size)
            return struct.unpack(layout, value)[0], at

        return number
    if written in ("string", "bytes"):
        def text(data, at):
            size, at = _zigzag_read(data, at)
            value, at = _take(data, at, size)
            return (value.decode() if read == "string" else value), at

        return text
    if written == "boolean":
        def flag(data, at):
            value, at = _take(data, at, 1)
            if value not in (b"\0", b"\1"):
                raise AvroError("not a boolean")
            return value == b"\1", at

        return flag
    return lambda data, at: (None, at)


def _default(schema, value, names: _Names, space: str):
    """A field's default as a value of its type."""
    kind, found, space = names.kind(schema, space)
    if kind == "union":
        return _default(found[0], value, names, space)
    if kind == "record":
        return {f["name"]: _default(f["type"], value.get(f["name"], f.get("default")), names, space) for f in found["fields"]}
    if kind in ("bytes", "fixed"):
        return value.encode("latin-1")
    if kind == "array":
        return [_default(found["items"], v, names, space) for v in value]
    if kind == "map":
        return {k: _default(found["values"], v, names, space) for k, v in value.items()}
    return float(value) if kind in _FLOATS else value


def reader(written, read) -> Callable[[bytes, int], tuple[object, int]]:
    """A function that reads a value written as ``written`` under ``read``: data and place to value and next place."""
    old, new, made = _Names(), _Names(), {}

    def make(written, read, old_space: str, new_space: str) -> Callable[[bytes, int], tuple[object, int]]:
        kind, w, old_space = old.kind(written, old_space)
        target, r, new_space = new.kind(read, new_space)
        if kind == "union":
            branches = [make(branch, read, old_space, new_space) for branch in w]

            def union(data, at):
                branch, at = _zigzag_read(data, at)
                if not 0 <= branch < len(branches):
                    raise AvroError("no such branch")
                return branches[branch](data, at)

            return union
        if target == "union":
            null, other = _nullable(r)
            if kind == "null" and null is None:
                raise Incompatible("null where a value is needed")
            return _primitive("null", "null") if kind == "null" else make(written, r[other], old_space, new_space)
        if kind in _TYPES or kind == "null":
            if kind != target and target not in _WIDER.get(kind, ()):
                raise Incompatible(f"{kind} can't be read as {target}")
            return _primitive(kind, target)
        if kind != target:
            raise Incompatible(f"{kind} can't be read as {target}")
        if kind in ("array", "map"):
            part = "items" if kind == "array" else "values"
            item, key = make(w[part], r[part], old_space, new_space), _primitive("string", "string")

            def blocks(data, at):
                found = []
                while True:
                    count, at = _zigzag_read(data, at)
                    if count == 0:
                        return (found if kind == "array" else dict(found)), at
                    if count < 0:
                        count, (_, at) = -count, _zigzag_read(data, at)
                    for _ in range(count):
                        if kind == "map":
                            name, at = key(data, at)
                        value, at = item(data, at)
                        found.append(value if kind == "array" else (name, value))

            return blocks
        names = {n.rpartition(".")[2] for n in [r["name"], *r.get("aliases", [])]}
        if w["name"].rpartition(".")[2] not in names:
            raise Incompatible(f"{w['name']} can't be read as {r['name']}")
        if kind == "fixed":
            if w["size"] != r["size"]:
                raise Incompatible("sizes differ")
            return lambda data, at: _take(data, at, w["size"])
        if kind == "enum":
            known = [s if s in r["symbols"] else r.get("default") for s in w["symbols"]]
            if None in known:
                raise Incompatible("a symbol is gone")

            def symbol(data, at):
                place, at = _zigzag_read(data, at)
                if not 0 <= place < len(known):
                    raise AvroError("no such symbol")
                return known[place], at

            return symbol
        pair = w["\0full"], r["\0full"]
        if pair in made:
            return lambda data, at: made[pair](data, at)
        made[pair] = None
        targets = {name: f for f in r["fields"] for name in [f["name"], *f.get("aliases", [])]}
        fields = []
        for f in w["fields"]:
            goal = targets.get(f["name"])
            # A field that the reader lacks is read as it was written and dropped.
            fields.append((goal and goal["name"], make(f["type"], goal["type"], old_space, new_space) if goal else _skipper(f["type"], old, old_space)))
        filled = {}
        for f in r["fields"]:
            if f["name"] not in {name for name, _ in fields}:
                if "default" not in f:
                    raise Incompatible(f"field {f['name']!r} has no default")
                filled[f["name"]] = _default(f["type"], f["default"], new, new_space)

        def record(data, at):
            value = dict(filled)
            for name, get in fields:
                found, at = get(data, at)
                if name is not None:
                    value[name] = found
            return value, at

        made[pair] = record
        return record

    return make(written, read, "", "")


def _skipper(schema, names: _Names, space: str) -> Callable[[bytes, int], tuple[object, int]]:
    """Reads a value in the types it was written with, also where these were named before."""
    if isinstance(schema, list):
        branches = [_skipper(branch, names, space) for branch in schema]

        def union(data, at):
            branch, at = _zigzag_read(data, at)
            if not 0 <= branch < len(branches):
                raise AvroError("no such branch")
            return branches[branch](data, at)

        return union
    found = names.kind(schema, space)[1]
    return reader(found, found)


def spark_type(schema) -> T.DataType:
    """The column type of a schema's values; a record inside itself has none."""
    names = _Names()

    def of(schema, space: str, inside: tuple = ()) -> T.DataType:
        kind, found, space = names.kind(schema, space)
        if kind == "union":
            return of(found[_nullable(found)[1]], space, inside)
        if kind == "record":
            if found["\0full"] in inside:
                raise ValueError(f"{found['\0full']} contains itself")
            return T.StructType([T.StructField(f["name"], of(f["type"], space, (*inside, found["\0full"]))) for f in found["fields"]])
        if kind == "array":
            return T.ArrayType(of(found["items"], space, inside))
        if kind == "map":
            return T.MapType(T.StringType(), of(found["values"], space, inside))
        return {"enum": T.StringType(), "fixed": T.BinaryType(), "null": T.NullType()}.get(kind) or _TYPES[kind]

    return of(schema, "")


def python_values(array: pa.Array) -> list:
    """What ``to_pylist`` gives, made column by column: nested values take it an object for every field."""
    kind = array.type
    if pa.types.is_struct(kind) and kind.num_fields:
        names = [field.name for field in kind]
        values = [dict(zip(names, row, strict=True)) for row in zip(*map(python_values, array.flatten()), strict=True)]
    elif pa.types.is_list(kind):
        ends = array.offsets.to_numpy()
        items = python_values(array.values.slice(ends[0], ends[-1] - ends[0]))
        ends = (ends - ends[0]).tolist()
        values = [items[first:last] for first, last in zip(ends, ends[1:])]
    elif (pa.types.is_integer(kind) or pa.types.is_floating(kind)) and not array.null_count:
        return array.to_numpy(zero_copy_only=False).tolist()
    else:
        return array.to_pylist()
    if array.null_count:
        return [value if there else None for value, there in zip(values, array.is_valid().to_pylist(), strict=True)]
    return values


def encode(row: Column, definition: str) -> Column:
    """The Avro binary of a struct column with the schema's fields; null rows stay null."""

    @F.arrow_udf(T.BinaryType())
    def _encode(rows: pa.Array) -> pa.Array:
        write, out = writer(json.loads(definition)), []
        for value in python_values(rows):
            data = bytearray()
            if value is not None:
                write(value, data)
            out.append(None if value is None else bytes(data))
        return pa.array(out, pa.binary())

    return _encode.asNondeterministic()(row)


def decode_values(payloads: list[bytes | None], read: Callable[[bytes, int], tuple[object, int]]) -> list:
    """Values of whole payloads; None for those that aren't complete or have bytes left over."""
    out = []
    for data in payloads:
        try:
            value, end = read(data, 0) if data is not None else (None, 0)
        except (AvroError, UnicodeDecodeError):
            value, end = None, 0
        out.append(value if data is not None and end == len(data) else None)
    return out


def decode_column(payloads: pa.Array, definition: str) -> pa.Array:
    """A column of payloads as values of their own schema (null where undecodable)."""
    from pyspark.sql.pandas.types import to_arrow_type

    schema = json.loads(definition)
    return pa.array(decode_values(payloads.to_pylist(), reader(schema, schema)), to_arrow_type(spark_type(schema)))


def decode_versions(payload: Column, version: Column, definitions: dict[int, str], newest: int) -> Column:
    """Payloads written under several versions of a schema, read under one of them.

    ``version`` names the definition each payload was written with.  Unknown
    versions and incomplete payloads give null; a version that ``newest``
    can't read raises ``Incompatible`` here, before anything runs.
    """
    parsed = {number: json.loads(text) for number, text in definitions.items()}
    for written in parsed.values():
        reader(written, parsed[newest])
    result = spark_type(parsed[newest])

    @F.arrow_udf(result)
    def _decode(payloads: pa.Array, versions: pa.Array) -> pa.Array:
        from pyspark.sql.pandas.types import to_arrow_type

        numbers, values = versions.to_pylist(), payloads.to_pylist()
        out: list = [None] * len(values)
        for number in set(numbers) & set(parsed):
            at = [i for i, n in enumerate(numbers) if n == number]
            for i, value in zip(at, decode_values([values[i] for i in at], reader(parsed[number], parsed[newest])), strict=True):
                out[i] = value
        return pa.array(out, to_arrow_type(result))

    return _decode.asNondeterministic()(payload, version.cast("bigint"))
