"""Exact JSON record parsing, flattening and stringifying (per-record helper).

Spark's JSON functions re-render numbers (``1.50`` becomes ``1.5``), accept
trailing text and reject duplicate keys, so one record's text is parsed here
with Python's strict parser, keeping each number's original text and each
object's key order.  The helper runs inside an Arrow-batched pandas UDF; the
splitting into records and everything after it happens in Spark.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

FIELD_LIST = T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("value", T.StringType())]))
PARSED_SCHEMA = T.StructType([T.StructField("kind", T.StringType()), T.StructField("flat", FIELD_LIST),
                              T.StructField("top", FIELD_LIST)])


# Ship this module's code with the UDF so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Num(str):
    """A JSON number, kept as its original text."""


class _Obj(list):
    """A JSON object as its (key, value) pairs in document order."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def loads(text: str):
    """Strict parse of exactly one JSON value; raises ValueError otherwise."""
    return json.loads(text, object_pairs_hook=_Obj, parse_int=_Num, parse_float=_Num,
                      parse_constant=_reject_constant)


def compact(v) -> str:
    """Compact JSON text: no spaces, keys in original order, numbers as written."""
    if isinstance(v, _Obj):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(x) for k, x in v) + "}"
    if isinstance(v, list):
        return "[" + ",".join(compact(x) for x in v) + "]"
    if isinstance(v, _Num):
        return str(v)
    if v is True:
        return "true"
    if v is False:
        return "false"
    if v is None:
        return "null"
    return json.dumps(v, ensure_ascii=False)


def scalar_text(v) -> str:
    if v is None:
        return ""
    if v is True:
        return "true"
    if v is False:
        return "false"
    return str(v)


def leaf_fields(record):
    """(name, text) of every leaf of a record, in document order.

    A leaf's name is its keys joined with '_'. A list of objects stands for its
    first object; any other list is a leaf, as compact JSON or '' if empty.
    """
    waiting = [((), record)]
    while waiting:
        path, node = waiting.pop()
        if type(node) is list and node and isinstance(node[0], _Obj):
            node = node[0]
        if isinstance(node, _Obj):
            waiting += [((*path, key), child) for key, child in reversed(node)]
        elif isinstance(node, list):
            yield "_".join(path), compact(node) if node else ""
        else:
            yield "_".join(path), scalar_text(node)


def flatten(record) -> dict:
    """A record's leaves by name; of leaves with one name the last in the document counts."""
    return dict(leaf_fields(record))


def storable(text: str) -> str:
    """The text with halves of cut character pairs, which UTF-8 cannot hold, replaced by U+FFFD."""
    return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def stringify(pairs) -> dict:
    """Top-level keys only; objects and lists as compact JSON; later key wins."""
    out: dict = {}
    for k, v in pairs:
        out.pop(k, None)
        out[k] = compact(v) if isinstance(v, list) else scalar_text(v)
    return out


def parse_record(text: str | None):
    """(kind, flattened fields, top-level fields) of one JSON text.

    kind is 'object', 'array', 'scalar' or 'invalid'; fields are given for
    objects only.
    """
    if text is None:
        return ("invalid", None, None)
    try:
        v = loads(text)
    except (ValueError, RecursionError):
        return ("invalid", None, None)
    if isinstance(v, _Obj):
        flat = [{"field": storable(k), "value": storable(x)} for k, x in flatten(v).items()]
        top = [{"field": storable(k), "value": storable(x)} for k, x in stringify(v).items()]
        return ("object", flat, top)
    if isinstance(v, list):
        return ("array", None, None)
    return ("scalar", None, None)


@pandas_udf(PARSED_SCHEMA)
def _parse_json_udf(texts: pd.Series) -> pd.DataFrame:
    rows = [parse_record(t) for t in texts]
    return pd.DataFrame(rows, columns=["kind", "flat", "top"])


def parse_json_record(text: Column) -> Column:
    """Struct ``kind, flat, top`` for a JSON text column (see :func:`parse_record`)."""
    return _parse_json_udf(text)


STRUCTURE = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[{}\[\],]')


def cut_members(text: str, depth: int) -> tuple[str, list[str]]:
    """Cut one line of a JSON document at the members of its outermost array or object.

    ``depth`` counts the brackets open before the line. Gives the text outside
    the members (the outermost brackets, when all is well) and the texts between
    the separators; the first one goes on with the member of the line before.
    """
    outside, members, start = "", [""], 0
    for token in STRUCTURE.finditer(text):
        mark = token.group()
        if mark in "{[":
            depth += 1
            if depth == 1:
                outside += text[start:token.end()]
                start = token.end()
        elif mark in "}]":
            depth -= 1
            if depth == 0:
                members[-1] += text[start:token.start()]
                outside += mark
                start = token.end()
        elif mark == "," and depth == 1:
            members[-1] += text[start:token.start()]
            members.append("")
            start = token.end()
    if depth > 0:
        members[-1] += text[start:]
    else:
        outside += text[start:]
    return outside.strip(" \t\r"), members


@pandas_udf(T.StructType([T.StructField("outside", T.StringType()),
                          T.StructField("members", T.ArrayType(T.StringType()))]))
def cut_json_line(texts: pd.Series, depths: pd.Series) -> pd.DataFrame:
    """:func:`cut_members` of a text column and a depth column."""
    return pd.DataFrame([cut_members(t, d) for t, d in zip(texts, depths)], columns=["outside", "members"])
