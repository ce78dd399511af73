"""Sinks and sources: evolving appends, delimited export, routing, format detection, workbooks, JDBC."""

from __future__ import annotations

import io
import os
import uuid
import zipfile

import pytest

from tidemark.sinks import tables as sinks
from tidemark.sources import workbooks


def test_evolving_append_adds_columns_and_rejects_conflicts(spark, tmp_folder):
    path = f"{tmp_folder}/t"
    sinks.append_evolving(spark.createDataFrame([(1, "a")], "id long, a string"), path)
    sinks.append_evolving(spark.createDataFrame([(2, "b")], "id long, b string"), path)
    with pytest.raises(TypeError):
        sinks.append_evolving(spark.createDataFrame([("3",)], "id string"), path)
    rows = sorted(tuple(r) for r in sinks.read_evolving(spark, path).select("id", "a", "b").collect())
    assert rows == [(1, "a", None), (2, None, "b")]


def test_delimited_round_trip_keeps_quotes_and_newlines(spark, tmp_folder, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(50)
    sinks.write_delimited(docs, f"{tmp_folder}/docs", delimiter="\t", single_file=True)
    assert len([f for f in os.listdir(f"{tmp_folder}/docs") if f.endswith(".csv")]) == 1
    back = sinks.read_delimited(spark, f"{tmp_folder}/docs", delimiter="\t", schema="doc_id long, text string")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, docs.collect()))


def test_routed_write_and_json_copy(spark, tmp_folder):
    df = spark.createDataFrame([("portal", 1), ("standard", 2)], "route string, x int")
    sinks.write_routed(df, f"{tmp_folder}/routed")
    assert sorted(n for n in os.listdir(f"{tmp_folder}/routed") if n.startswith("route=")) == ["route=portal", "route=standard"]
    assert not sinks.write_json_copy(df, None)
    assert sinks.write_json_copy(df, f"{tmp_folder}/json")
    assert spark.read.json(f"{tmp_folder}/json").count() == 2


def test_empty_batch_is_not_written(spark, tmp_folder):
    assert not sinks.append_unless_empty(spark.createDataFrame([], "x int"), f"{tmp_folder}/none")
    assert not os.path.exists(f"{tmp_folder}/none")


def _touch(path, text=""):
    with open(path, "w") as out:
        out.write(text)


def _xlsx(rows):
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'

    body = "".join(f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r)) + "</row>" for i, r in enumerate(rows))
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}"><sheets><sheet name="S" sheetId="1"/></sheets></workbook>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbooks_read_as_one_typed_table(spark, tmp_folder):
    folder = f"{tmp_folder}/books"
    os.makedirs(folder)
    for i, rows in enumerate([[("id", "name", "score"), (1, "a", 1.5), (2, None, 2)], [("id", "name", "score"), (3, "c", None)]]):
        with open(f"{folder}/book{i}.xlsx", "wb") as out:
            out.write(_xlsx(rows))
    df = workbooks.scan_workbooks(spark, folder)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [("id", "bigint"), ("name", "string"), ("score", "double")]
    assert sorted(tuple(r) for r in df.collect()) == [(1, "a", 1.5), (2, None, 2.0), (3, "c", None)]


def _books(folder, *books):
    os.makedirs(folder)
    for i, rows in enumerate(books):
        with open(f"{folder}/book{i}.xlsx", "wb") as out:
            out.write(_xlsx(rows))


def test_workbooks_are_matched_by_their_headers(spark, tmp_folder):
    _books(f"{tmp_folder}/books", [("id", "name", None), (1, "a", "x")], [("name", "more", "id"), ("b", "TRUE", 2), ("c",)], [("id", "id"), (4, 5)], [])
    df = workbooks.scan_workbooks(spark, f"{tmp_folder}/books")
    assert df.dtypes == [("id", "bigint"), ("name", "string"), ("_c2", "string"), ("more", "boolean"), ("id.1", "bigint")]
    assert sorted(map(tuple, df.collect()), key=str) == sorted([(1, "a", "x", None, None), (2, "b", None, True, None), (None, "c", None, None, None), (4, None, None, None, 5)], key=str)


def test_numbers_that_fit_no_number_type_stay_text(spark, tmp_folder):
    _books(f"{tmp_folder}/books", [("long", "code", "mixed"), ("12345678901234567890", "007", 1), ("2", "12", 2.5)])
    df = workbooks.scan_workbooks(spark, f"{tmp_folder}/books")
    assert df.dtypes == [("long", "string"), ("code", "string"), ("mixed", "double")]
    assert sorted(map(tuple, df.collect())) == [("12345678901234567890", "007", 1.0), ("2", "12", 2.5)]
