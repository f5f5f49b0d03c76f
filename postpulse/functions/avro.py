"""Reading Avro binary values by the schema they were written with."""

from __future__ import annotations

import json
import struct
from collections.abc import Callable
from functools import lru_cache

Reader = Callable[[bytes, int], tuple[object, int]]  # (bytes, position) -> (value, next position)


class Malformed(ValueError):
    """The bytes do not hold a complete value of the schema."""


def _long(data: bytes, at: int) -> tuple[int, int]:
    raw = 0
    for shift in range(0, 70, 7):
        if at >= len(data):
            break
        byte = data[at]
        at += 1
        raw |= (byte & 0x7F) << shift
        if byte < 0x80:
            raw &= (1 << 64) - 1
            return (raw >> 1) ^ -(raw & 1), at
    raise Malformed("number")


def _bytes(data: bytes, at: int, size: int | None = None) -> tuple[bytes, int]:
    if size is None:
        size, at = _long(data, at)
    if not 0 <= size <= len(data) - at:
        raise Malformed("length")
    return data[at : at + size], at + size


def _string(data: bytes, at: int) -> tuple[str, int]:
    value, at = _bytes(data, at)
    try:
        return value.decode(), at
    except UnicodeDecodeError as e:
        raise Malformed("text") from e


def _boolean(data: bytes, at: int) -> tuple[bool, int]:
    value, at = _bytes(data, at, 1)
    if value > b"\x01":
        raise Malformed("boolean")
    return value == b"\x01", at


def _packed(layout: str) -> Reader:
    size = struct.calcsize(layout)

    def read(data: bytes, at: int):
        value, at = _bytes(data, at, size)
        return struct.unpack(layout, value)[0], at

    return read


PRIMITIVES: dict[str, Reader] = {
    "null": lambda data, at: (None, at),
    "boolean": _boolean,
    "int": _long,
    "long": _long,
    "float": _packed("<f"),
    "double": _packed("<d"),
    "bytes": _bytes,
    "string": _string,
}


def _choice(options: list, data: bytes, at: int):
    index, at = _long(data, at)
    if not 0 <= index < len(options):
        raise Malformed("choice")
    return options[index], at


def _blocks(item: Reader, data: bytes, at: int) -> tuple[list, int]:
    """The items of an array or map, stored in counted blocks up to an empty one."""
    items = []
    while True:
        count, at = _long(data, at)
        if count == 0:
            return items, at
        if count < 0:  # followed by the block's size in bytes
            count, (_, at) = -count, _long(data, at)
        if count > len(data):
            raise Malformed("count")
        for _ in range(count):
            value, at = item(data, at)
            items.append(value)


def _compile(schema, named: dict[str, Reader], space: str) -> Reader:
    if isinstance(schema, list):
        branches = [_compile(s, named, space) for s in schema]

        def union(data, at):
            branch, at = _choice(branches, data, at)
            return branch(data, at)

        return union
    if isinstance(schema, str):
        return PRIMITIVES.get(schema) or named[schema if "." in schema else f"{space}.{schema}"]
    kind = schema["type"]
    if kind in ("array", "map"):
        item = _compile(schema["items" if kind == "array" else "values"], named, space)
        if kind == "array":
            return lambda data, at: _blocks(item, data, at)

        def entry(data, at):
            key, at = _string(data, at)
            value, at = item(data, at)
            return (key, value), at

        return lambda data, at: _blocks(entry, data, at)
    if kind not in ("record", "error", "enum", "fixed"):
        return _compile(kind, named, space)  # a type with notes, such as a logical type

    name = schema["name"]
    space = name.rpartition(".")[0] or schema.get("namespace", space)
    full = name if "." in name else f"{space}.{name}"
    if kind == "enum":
        named[full] = lambda data, at: _choice(schema["symbols"], data, at)
    elif kind == "fixed":
        named[full] = lambda data, at: _bytes(data, at, schema["size"])
    else:
        fields: list[tuple[str, Reader]] = []

        def record(data, at):
            values = {}
            for field, read in fields:
                values[field], at = read(data, at)
            return values, at

        named[full] = record  # before its fields, which may hold the record itself
        fields += [(f["name"], _compile(f["type"], named, space)) for f in schema["fields"]]
    return named[full]


@lru_cache(maxsize=256)
def reader(schema: str) -> Reader:
    """A function that reads one value of a schema given as JSON; with a broken schema it reads none."""
    try:
        return _compile(json.loads(schema), {}, "")
    except (KeyError, TypeError, ValueError, AttributeError, RecursionError):

        def unreadable(data, at):
            raise Malformed("schema")

        return unreadable


def read(schema: str, data: bytes, start: int = 0):
    """The value that begins at ``start``, or None if it is not complete; later bytes are ignored."""
    try:
        return reader(schema)(data, start)[0]
    except (Malformed, RecursionError):
        return None
