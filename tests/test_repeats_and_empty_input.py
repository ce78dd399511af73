"""Loads that are repeated or were interrupted, and jobs without input rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.operators.envelope import split_response, typed_envelope
from tidemark.operators.latest import merge_latest
from tidemark.plans import api, layers, packs
from tidemark.sinks.tables import read_delimited, write_delimited


@pytest.mark.parametrize("load", [api.boards_load, api.sla_records_load, api.projects_load, api.accounts_load, api.visitors_load])
def test_a_second_run_adds_nothing(spark, sf001, tmp_folder, load):
    first = load(spark, sf001, warehouse=tmp_folder).count()
    assert first > 0
    assert load(spark, sf001, warehouse=tmp_folder).count() == first


@pytest.mark.parametrize("failing", [1, 2, 3])
def test_an_interrupted_pack_load_is_completed_once(spark, sf001, tmp_folder, monkeypatch, failing):
    clean = packs.intent_ingest(spark, sf001, warehouse=f"{tmp_folder}/clean").count()
    append, calls = packs.append, []

    def dies(*args, **kwargs):
        calls.append(1)
        if len(calls) == failing:
            raise RuntimeError("lost")
        append(*args, **kwargs)

    monkeypatch.setattr(packs, "append", dies)
    with pytest.raises(RuntimeError, match="lost"):
        packs.intent_ingest(spark, sf001, warehouse=f"{tmp_folder}/retried")
    monkeypatch.setattr(packs, "append", append)
    assert packs.intent_ingest(spark, sf001, warehouse=f"{tmp_folder}/retried").count() == clean


def test_json_copy_holds_one_run(spark, sf001, tmp_folder):
    first = layers.sink_json_copy(spark, sf001, warehouse=tmp_folder).count()
    assert layers.sink_json_copy(spark, sf001, warehouse=tmp_folder).count() == first


def test_merging_nothing_gives_an_empty_table(spark, tmp_folder):
    batch = spark.createDataFrame([], "id long, at long")
    assert merge_latest(batch, f"{tmp_folder}/table", ["id"], ["at"]).count() == 0
    merged = merge_latest(spark.createDataFrame([(1, 2)], "id long, at long"), f"{tmp_folder}/table", ["id"], ["at"])
    assert merged.collect() == [(1, 2)]


def test_bodies_with_repeated_keys_and_no_bodies(spark):
    bodies = [(1, '[{"a":1,"a":2},{"b":1}]'), (2, '{"a":1,"a":2}'), (3, '[{"c":null}]'), (4, "[]")]
    frame = spark.createDataFrame(bodies, "page_id long, body string")
    found = [(r.page_id, r.position, r.value) for r in split_response(frame).orderBy("page_id", "position").collect()]
    assert [f[:2] for f in found] == [(1, 0), (1, 1), (2, 0), (3, 0)]
    assert found[1][2] == '{"b":1}'
    assert found[3][2] == '{"c":null}'
    assert typed_envelope(frame.filter(F.lit(False))).count() == 0


def test_exported_text_keeps_spaces_at_its_edges(spark, tmp_folder):
    rows = [(" a ", "\tb"), ("c  ", "d")]
    write_delimited(spark.createDataFrame(rows, "x string, y string"), f"{tmp_folder}/out")
    assert sorted(map(tuple, read_delimited(spark, f"{tmp_folder}/out").collect())) == sorted(rows)
