"""JSON of any shape as a flat list of its leaves."""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F


class _Number(str):
    """A number as it was written."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def leaves(value: bytes) -> list[dict] | None:
    """``path`` (a JSON Pointer), ``type`` and ``value`` of every string, number, true,
    false, null, empty object and empty array; None for bytes that aren't one JSON text
    in UTF-8, or whose values are nested too deeply for the parser. A field that comes
    twice counts once, with its last value. Half a surrogate pair becomes ``?``."""
    try:
        todo = [("", json.loads(value.decode(), parse_int=_Number, parse_float=_Number, parse_constant=_refuse))]
    except (ValueError, RecursionError):
        return None
    found = []
    text = lambda s: s.encode("utf-8", "replace").decode()
    while todo:
        path, item = todo.pop()
        if isinstance(item, dict) and item:
            todo += [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", inner) for name, inner in item.items()]
        elif isinstance(item, list) and item:
            todo += [(f"{path}/{i}", inner) for i, inner in enumerate(item)]
        else:
            kind, shown = {dict: ("object", None), list: ("array", None), type(None): ("null", None)}.get(type(item), ("", None))
            if isinstance(item, bool):
                kind, shown = "boolean", str(item).lower()
            elif isinstance(item, str):
                kind, shown = "number" if isinstance(item, _Number) else "string", text(item)
            found.append({"path": text(path), "type": kind, "value": shown})
    return found


def _leaves_of_all(values: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string()), ("value", pa.string())]))
    return pa.array([None if v is None else leaves(v) for v in values.to_pylist()], kind)


def json_leaves(value: Column | str) -> Column:
    """The leaves of a binary JSON value; null where it isn't JSON."""
    return F.arrow_udf(_leaves_of_all, "array<struct<path:string,type:string,value:string>>")(value)


# Python workers then need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
