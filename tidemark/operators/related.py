"""Nested JSON records as related flat tables: one for the records, one for each array.

Exploding the arrays of a record side by side multiplies its rows. Here every array gets a
table of its own instead, whose rows say which record they belong to and where they stood.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.envelope import infer_json_schema
from tidemark.operators.nested import flatten_structs

# Ship this module's code with the splitting function, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_SCHEMA = "table_name string, record_id bigint, position string, value string"
ROWS_AT_ONCE = 10_000

Part = tuple[str, str, str | None]


def _without_arrays(item, path: str, position: str) -> Iterator[Part]:
    """Yield the elements of all arrays inside ``item``, and take these arrays out of it."""
    if isinstance(item, dict):
        for key, inner in list(item.items()):
            inner_path = f"{path}.{key}" if path else key
            if isinstance(inner, list):
                yield from _elements(item.pop(key), inner_path, position)
            else:
                yield from _without_arrays(inner, inner_path, position)


def _elements(items: list, path: str, position: str) -> Iterator[Part]:
    for number, item in enumerate(items):
        here = f"{position}.{number}" if position else str(number)
        if isinstance(item, list):
            yield path, here, None
            yield from _elements(item, f"{path}[]", here)
        else:
            yield from _without_arrays(item, f"{path}[]", here)
            yield path, here, json.dumps(item)


def split_record(text: str, table: str) -> Iterator[Part]:
    """The rows that one record has in all tables: ``table_name, position, value``.

    A text that isn't JSON has one row without a value.
    """
    try:
        record = json.loads(text)
    except ValueError:
        yield table, "", None
        return
    yield from _without_arrays(record, "", "")
    yield table, "", json.dumps(record)


def related_rows(records: DataFrame, table: str) -> DataFrame:
    """Split ``records`` (``id, value``) into the rows of ``table`` and of one table per array.

    An array's table is named by the keys that lead to it, with ``[]`` after each array on
    the way, as in ``orders[].lines``. ``position`` has the places of the outer elements and
    the element itself, as in ``2.0``. ``value`` is the record or element without the
    arrays in it; elements that are arrays have none.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, names = [], ["table_name", "record_id", "position", "value"]
        for batch in batches:
            for record_id, text in zip(batch["id"], batch["value"]):
                for name, position, value in split_record(text, table):
                    rows.append((name, record_id, position, value))
                    if len(rows) == ROWS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
        yield pd.DataFrame(rows, columns=names)

    return records.select("id", "value").filter(F.col("value").isNotNull()).mapInPandas(split, PART_SCHEMA)


def typed_table(rows: DataFrame) -> DataFrame:
    """The rows of one table with a typed column for every field, named by its path.

    ``_record_id`` and ``_position`` say where a row belongs. Elements that aren't objects
    are in a column ``value``. Types are inferred from all rows.
    """
    wrapped = rows.withColumn("value", F.concat(F.lit('{"value":'), F.coalesce("value", F.lit("null")), F.lit("}")))
    parsed = wrapped.select(F.col("record_id").alias("_record_id"), F.col("position").alias("_position"), F.from_json("value", infer_json_schema(wrapped, "value")).alias("_row"))
    if isinstance(parsed.schema["_row"].dataType["value"].dataType, T.StructType):
        return flatten_structs(parsed.select("_record_id", "_position", "_row.value.*"))
    return parsed.select("_record_id", "_position", "_row.value")
