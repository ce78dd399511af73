"""Related flat tables: putting them together again gives the records."""

from __future__ import annotations

import json

import pytest
from oracle import duck

from tidemark.operators.related import related_rows, typed_table
from tidemark.plans.issue_tables import issue_tables, table_folder
from tidemark.plans.issues import ISSUES_CURRENT_SQL
from tidemark.sinks.tables import read_current


def _place(record, path, position, element):
    """Put an element back where its table and position say."""
    places, steps = [int(p) for p in position.split(".")], path.split("[]")
    at = record
    for depth, step in enumerate(steps):
        for key in [k for k in step.split(".") if k][:-1]:
            at = at[key]
        if step:
            at = at.setdefault(step.split(".")[-1], [])
        if depth == len(steps) - 1:
            assert len(at) == places[depth]
            at.append(element)
        else:
            at = at[places[depth]]


def _rebuilt(rows, table):
    records = {r[1]: json.loads(r[3]) for r in rows if r[0] == table}
    inner = [r for r in rows if r[0] != table]
    for name, record, position, value in sorted(inner, key=lambda r: (r[0].count("[]"), [int(p) for p in r[2].split(".")])):
        _place(records[record], name, position, [] if value is None else json.loads(value))
    return records


def _no_empty_arrays(item):
    if isinstance(item, dict):
        return {k: _no_empty_arrays(v) for k, v in item.items() if v != []}
    return [_no_empty_arrays(v) for v in item] if isinstance(item, list) else item


def test_every_kind_of_element_keeps_its_place(spark):
    record = {"a": [1, None, 1, {"b": [{"c": None}, {}], "d": {"e": ["x"]}}, [[2], 3]], "f": {"g": []}, "h": None, "i": 1.5, "j": "\ud800é"}
    frame = spark.createDataFrame([(1, json.dumps(record)), (2, "{}"), (3, "no json"), (4, None)], "id bigint, value string")
    rows = [tuple(r) for r in related_rows(frame, "top").collect()]
    assert ("top", 3, "", None) in rows and not [r for r in rows if r[1] == 4]
    assert ("a[].b", 1, "3.1", "{}") in rows and ("a[]", 1, "4.1", "3") in rows and ("a", 1, "4", None) in rows
    assert _rebuilt([r for r in rows if r[1] != 3], "top") == {1: _no_empty_arrays(record) | {"f": {}}, 2: {}}
    assert related_rows(frame.limit(0), "top").count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_issue_tables_give_back_every_issue(spark, data_root, tmp_folder, tables):
    rows = [tuple(r) for r in issue_tables(spark, f"{data_root}/{tables}", tmp_folder).collect()]
    expected = {i: _no_empty_arrays(json.loads(v)) for i, v in duck(f"{data_root}/{tables}", f"SELECT id, value FROM ({ISSUES_CURRENT_SQL})")[1]}
    assert _rebuilt(rows, "issue") == expected
    items = read_current(spark, table_folder(tmp_folder, "changelog.histories[].items"))
    assert items.count() == sum(r[0] == "changelog.histories[].items" for r in rows)
    assert {"_record_id", "_position", "field", "fromString", "toString"} <= set(items.columns)
    labels = {(r["_record_id"], r["_position"], r["value"]) for r in read_current(spark, table_folder(tmp_folder, "fields.labels")).collect()}
    assert labels == {(r[1], r[2], json.loads(r[3])) for r in rows if r[0] == "fields.labels"}


def test_typed_tables_hold_elements_of_any_kind(spark):
    rows = spark.createDataFrame([("t", 1, "0", '{"a": {"b": 1}}'), ("t", 1, "1", '{"a": null, "c": "x"}')], "table_name string, record_id bigint, position string, value string")
    assert [(r["_position"], r["a_b"], r["c"]) for r in typed_table(rows).orderBy("_position").collect()] == [("0", 1, None), ("1", None, "x")]
