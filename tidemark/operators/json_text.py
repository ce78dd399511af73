"""Work on JSON text of any shape: which fields it has, and masking some of them.

Built-in JSON expressions need a schema, or keep numbers only to a double's digits.
These helpers read each text once in Python, inside Arrow batches, and keep
repeated keys and every digit of a number.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELEMENT = "[]"


class Members(list):
    """An object's (key, value) pairs, in order."""


class Number(str):
    """A number as it was written."""


def _parse(text: str):
    return json.loads(text, object_pairs_hook=Members, parse_int=Number, parse_float=Number, parse_constant=Number)


def _render(value) -> str:
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, Members):
        return "{" + ", ".join(f"{json.dumps(k)}: {_render(v)}" for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(_render, value)) + "]"
    return json.dumps(value)


def _type(value) -> str:
    if value is None:
        return "null"
    names = {Members: "object", list: "array", Number: "number", bool: "boolean"}
    return names.get(type(value), "string")


def _fields(record) -> set[tuple[str, str]]:
    """Path and type of every value inside a record, the record itself left out."""
    found, waiting = set(), [(None, record)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, Members):
            inside = [(k if path is None else f"{path}.{k}", v) for k, v in value]
        elif isinstance(value, list):
            inside = [((path or "") + ELEMENT, v) for v in value]
        else:
            continue
        found.update((p, _type(v)) for p, v in inside)
        waiting += inside
    return found


def field_days(records: DataFrame) -> DataFrame:
    """How many records of each source and day hold a field of each path and type.

    ``records`` has ``source, day, value``. A path joins object keys with ``.`` and
    adds ``[]`` for an array's elements. Every batch is counted before the shuffle,
    so a group may have several rows; sum them. Null texts and text that isn't JSON
    count nothing.
    """

    def fields(text: str | None) -> set[tuple[str, str]]:
        try:
            return set() if text is None else _fields(_parse(text))
        except json.JSONDecodeError:
            return set()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter()
            for source, day, value in batch.itertuples(index=False):
                seen.update((source, day, *field) for field in fields(value))
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["source", "day", "path", "type", "records"])

    return records.select("source", "day", "value").mapInPandas(count, "source string, day date, path string, type string, records bigint")


def _masked(value, paths: Sequence[tuple[str, ...]], secret: str):
    if not paths:
        return value
    if isinstance(value, Members):
        return Members((k, _masked(v, [p[1:] for p in paths if p and p[0] == k], secret)) for k, v in value)
    if isinstance(value, list):
        return [_masked(v, [p[1:] for p in paths if p and p[0] == ELEMENT], secret) for v in value]
    if isinstance(value, str) and not isinstance(value, Number) and () in paths:
        return hashlib.sha256((secret + value).encode("utf-8", "surrogatepass")).hexdigest()
    return value


def mask_fields(text: Column, paths: Sequence[tuple[str, ...]], secret: str) -> Column:
    """JSON text with the texts at ``paths`` replaced by the SHA-256 of secret and text.

    A path is a tuple of keys, ``[]`` for every element of an array. Equal texts
    stay equal; everything else keeps its value. Text that isn't JSON becomes null,
    since what it holds can't be told.
    """

    def one(value: str | None) -> str | None:
        try:
            return None if value is None else _render(_masked(_parse(value), paths, secret))
        except json.JSONDecodeError:
            return None

    return F.pandas_udf(lambda texts: texts.map(one).astype(object), "string")(text)
