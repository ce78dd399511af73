"""Plan shape: built-in expressions on the hot paths, pushdown into scans."""

from __future__ import annotations

import contextlib
import io
import re

from tidemark.operators import integrity
from tidemark.plans import issues, layers, packs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_checksums_stay_in_the_jvm_with_one_scan_per_table(spark, sf001):
    objects = layers.layer_objects(spark, sf001, "bronze")
    text = plan_text(integrity.layer_checksums(objects))
    assert not any(node in text for node in PYTHON_NODES)
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == len(objects)
    assert "* Project" in text


def test_pack_lines_split_once_and_push_the_suffix_into_the_scan(spark, sf001):
    text = plan_text(packs.intent_rows(spark, sf001))
    assert text.count("regexp_extract_all") == 1
    assert "StringEndsWith(file_name,intent.csv)" in text
    assert "ReadSchema: struct<file_name:string,line:string>" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_staging_and_flattening_have_no_python(spark, sf001):
    raw = packs.intent_rows(spark, sf001)
    staged = packs.staging_frame(raw.toDF(*packs.INTENT.headers, "file_name"), packs.INTENT, None, "etl")
    for df in (staged, issues.flatten_structs(spark, sf001), issues.flatten_all(spark, sf001)):
        assert not any(node in plan_text(df) for node in PYTHON_NODES)


def test_latest_per_key_combines_before_the_shuffle(spark, sf001):
    text = plan_text(issues.current_issue_rows(spark.read.parquet(f"{sf001}/raw_issues.parquet")))
    assert "partial_max(struct(" in text
    assert "max_by" not in text


def test_page_bodies_are_not_shuffled(spark, sf001):
    from tidemark.plans import api

    for query in (api.page_run_check, api.page_record_counts, api.extract_page_records):
        text = plan_text(query(spark, sf001))
        shuffled = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]$", text, flags=re.M)
        assert not any("body#" in columns for columns in shuffled)
        assert query is api.extract_page_records or shuffled


def test_page_and_line_scans_read_only_needed_columns(spark, sf001):
    from tidemark.plans import api, intent

    visitors = plan_text(api.visitor_records(spark.read.parquet(f"{sf001}/api_pages.parquet")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", visitors)
    assert schemas and all("page_size" not in s for s in schemas)
    assert "EqualTo(endpoint,visitor)" in visitors
    daily = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan_text(intent.intent_keyword_daily(spark, sf001)))
    assert sorted(daily) == ["struct<file_name:string,line:string>", "struct<file_name:string>"]
