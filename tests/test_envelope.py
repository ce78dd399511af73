"""JSON envelopes: wrapping rows, splitting bodies, typed structs, key upper-casing."""

from __future__ import annotations

import datetime as dt
import json

from tidemark.operators import envelope


def _bodies(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "page_id long, body string")


def test_envelope_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    row = envelope.json_envelope(df, dt.datetime(2024, 2, 1)).first()
    assert json.loads(row.value) == {"a": 1, "b": None}
    assert row.extract_date == dt.datetime(2024, 2, 1)


def test_split_document_and_typed_rows(spark):
    texts = ['[{"a": 1}, {"a": 2}]', '{"a": 1, "b": null}', "[]"]
    bodies = _bodies(spark, texts)
    split = envelope.split_response(bodies).collect()
    assert [(r.page_id, r.position, json.loads(r.value)) for r in sorted(split)] == [(0, 0, {"a": 1}), (0, 1, {"a": 2}), (1, 0, {"a": 1, "b": None})]
    docs = envelope.document_rows(bodies).collect()
    assert [json.loads(r.value) for r in sorted(docs)] == [json.loads(t) for t in texts]
    typed = envelope.typed_envelope(_bodies(spark, ['{"a": 1, "b": null}', '{"a": 2, "c": "x"}']), extract_date=dt.datetime(2024, 2, 1))
    assert typed.schema["results"].dataType.simpleString() == "struct<a:bigint,b:string,c:string>"
    assert [tuple(r.results) for r in typed.collect()] == [(1, None, None), (2, None, "x")]


def test_upper_keys_nested_and_colliding(spark):
    # Made-up records: nested lists of objects, and two keys that collide once upper-cased.
    df = spark.createDataFrame([('{"a": [{"b": "c"}]}',), ('{"a": 1, "A": 2}',), ('{"straße": {"ß": "ß"}}',)], "value string")
    got = [json.loads(r.value) for r in envelope.upper_keys(df).collect()]
    assert got == [{"A": [{"B": "c"}]}, {"A": 2}, {"STRASSE": {"SS": "ß"}}]
