"""Reading many spreadsheet workbooks (.xlsx) as one table.

Workbooks are listed with the ``binaryFile`` source and decoded on the
executors with the standard library's ``zipfile`` and XML parser, one row
of the first sheet at a time. Every file's first row names its columns, so
files may have them in any order or lack some. The decoded cells are stored,
and column types are then chosen for the whole table with one aggregate: a
column is BIGINT if every value is a whole number that fits, DOUBLE if every
value is a number, BOOLEAN if every value is TRUE/FALSE, else STRING. Whole
numbers that are too long, or written with leading zeros, stay text.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import stored

# Ship this module's code with the decoder, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(_REL_NS) if sheet is not None else None
    if rel_id and "xl/_rels/workbook.xml.rels" in book.namelist():
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rel_id:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    value = cell.find("m:v", _NS)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return value.text


def _elements(part, tag: str) -> Iterator[ElementTree.Element]:
    """The elements of one kind in an XML file, each freed after its use."""
    for _, element in ElementTree.iterparse(part):
        if element.tag == f"{{{_NS['m']}}}{tag}":
            yield element
            element.clear()


def read_sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Cell text of the first sheet of one .xlsx workbook, row by row."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            with book.open("xl/sharedStrings.xml") as part:
                shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in _elements(part, "si")]
        with book.open(_first_sheet_path(book)) as part:
            for row in _elements(part, "row"):
                cells = {_column_index(cell.get("r")): _cell_text(cell, shared) for cell in row.findall("m:c", _NS)}
                yield [cells.get(i) for i in range(max(cells) + 1 if cells else 0)]


def column_names(header: list[str | None]) -> list[str]:
    """The names in a header row; blank ones are ``_c`` and their place, repeated ones get a number."""
    seen, names = Counter(), []
    for i, name in enumerate(header):
        name = name or f"_c{i}"
        names.append(f"{name}.{seen[name]}" if seen[name] else name)
        seen[name] += 1
    return names


def _decode(batches: Iterator[pd.DataFrame], size: int = 10_000) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            rows = read_sheet_rows(bytes(content))
            names = column_names(next(rows, []))
            while part := list(islice(rows, size)):
                # Cells to the right of the header row belong to columns without a name.
                names += [f"_c{i}" for i in range(len(names), max(map(len, part)))]
                yield pd.DataFrame({"path": path, "names": None, "cells": [dict(zip(names, cells, strict=False)) for cells in part]})
            yield pd.DataFrame({"path": [path], "names": [names], "cells": [None]})


def workbook_cells(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Every workbook's first sheet: one row per sheet row with ``cells`` by name, then one with all its column ``names``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    return files.mapInPandas(_decode, "path string, names array<string>, cells map<string, string>")


def _typed(value: Column, kind: str) -> Column:
    if kind == "boolean":
        return F.upper(value) == "TRUE"
    return value if kind == "string" else value.try_cast(kind)


def _best_type(value: Column) -> Column:
    """The narrowest type that holds every value of a column."""
    whole, number = F.regexp_like(value, F.lit(r"^[+-]?\d+$")), value.try_cast("double").isNotNull()
    fits = value.try_cast("bigint").isNotNull() & ~F.regexp_like(value, F.lit(r"^[+-]?0\d"))
    all_ = lambda condition: F.coalesce(F.bool_and(F.when(value.isNotNull(), condition)), F.lit(True))
    return F.when(all_(whole & fits), "bigint").when(all_(number & (~whole | fits)), "double").when(all_(F.upper(value).isin("TRUE", "FALSE")), "boolean").otherwise("string")


def scan_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Workbooks of a folder as one typed table, with the columns of all their header rows.

    Columns come in the order of the first file, then those that only later ones have. Cells
    that a file lacks are NULL, as are empty ones unless the column is text.
    """
    cells = stored(workbook_cells(spark, folder, glob))
    # One row per different header reaches the driver.
    headers = cells.filter("names is not null").groupBy("names").agg(F.min("path").alias("path")).orderBy("path").collect()
    names = list(dict.fromkeys(name for header in headers for name in header["names"]))
    if not names:
        return spark.createDataFrame([], "path string")
    values = [F.try_element_at("cells", F.lit(name)) for name in names]
    body = cells.filter("cells is not null")
    kinds = body.agg(*[_best_type(F.when(value != "", value)).alias(f"_{i}") for i, value in enumerate(values)]).first()
    return body.select(*[_typed(value if kind == "string" else F.when(value != "", value), kind).alias(name) for name, value, kind in zip(names, values, kinds, strict=True)])
