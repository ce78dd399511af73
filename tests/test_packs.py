"""Pack files: CSV line parsing, line classes, load-once ingestion and delivery checks."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from oracle import assert_same
from pyspark.sql import functions as F

from tidemark.functions.csv_text import parse_fields, strip_trailing_cr
from tidemark.operators import packs
from tidemark.plans import packs as pack_jobs


def _python_fields(line: str):
    text = line[:-1] if line.endswith("\r") else line
    return [v if v != "" else None for v in next(csv.reader(io.StringIO(text)))] if text else [None]


ODD_LINES = [
    'a,"b,""c""",,d,',
    ",a",
    "a,",
    '"x"',
    "plain\r",
    "",
    '"",x',
    "ünï,cödé,漢字",
    '"long ' + "y" * 5000 + '",z',
]


def test_split_matches_csv_module(spark):
    df = spark.createDataFrame([(s,) for s in ODD_LINES], "line string")
    got = df.select(parse_fields(strip_trailing_cr(F.col("line"))).alias("f")).collect()
    assert [r.f for r in got] == [_python_fields(s) for s in ODD_LINES]


def test_text_after_a_closing_quote_is_kept(spark):
    got = spark.createDataFrame([('"a"b,c,"d"',)], "line string").select(parse_fields(F.col("line")).alias("f")).first().f
    assert got == ['"a"b', "c", "d"]


field = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n"), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(field, min_size=1, max_size=6))
def test_split_round_trips_written_rows(spark, values):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(values)
    line = buf.getvalue()
    got = spark.createDataFrame([(line,)], "line string").select(parse_fields(F.col("line")).alias("f")).first().f
    expected = [v if v != "" else None for v in values]
    if values == [""]:
        expected = [None]
    assert got == expected


def _classes(spark, lines, spec=packs.INTENT):
    df = spark.createDataFrame([("f_intent.csv", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")
    return [r.line_class for r in packs.classify_lines(df, spec.width, spec.header_key).orderBy("line_no").collect()]


def test_line_classes(spark):
    header = ",".join(packs.INTENT.headers)
    good = ",".join(["id"] + ["v"] * 11)
    lines = [header, good, good + "\r", "", "\r", ",".join([""] + ["v"] * 11), good + ",extra", ",".join(["id"] * 11), '"CRM Account ID",x', header]
    assert _classes(spark, lines) == ["header", "loaded", "loaded", "blank", "blank", "null_key", "bad_width", "bad_width", "header", "header"]


def _tables(spark, listing, lines, ledger=()):
    listing_df = spark.createDataFrame(
        [(n, s, dt.datetime(2024, 1, i + 1)) for i, (n, s) in enumerate(listing)], "file_name string, size_bytes long, modified_at timestamp"
    )
    lines_df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    ledger_df = spark.createDataFrame([(n, "intent", dt.datetime(2024, 1, 1), 1) for n in ledger], "file_name string, pack string, loaded_at timestamp, run_id long")
    return listing_df, lines_df, ledger_df


def test_ingest_loads_each_file_once(spark, tmp_folder):
    header = ",".join(packs.INTENT.headers)

    def row(k):
        return ",".join([k] + [f"{k}-{i}" for i in range(11)])

    listing = [("a b+c_intent.csv", 10), ("old_intent.csv", 10), ("x_intent.CSV", 10), ("x_intent.csv.bak", 10), ("empty_intent.csv", 0)]
    lines = [
        ("a b+c_intent.csv", 1, header),
        ("a b+c_intent.csv", 2, row("k1")),
        ("a b+c_intent.csv", 3, row("k1")),
        ("a b+c_intent.csv", 4, header),
        ("a b+c_intent.csv", 5, row("k2") + ",x"),
        ("old_intent.csv", 1, row("k3")),
        ("x_intent.CSV", 1, row("k4")),
        ("x_intent.csv.bak", 1, row("k5")),
    ]
    listing_df, lines_df, ledger_df = _tables(spark, listing, lines, ledger=["old_intent.csv", "a b+c_intent.csv "])
    targets = pack_jobs.PackTargets(tmp_folder, packs.INTENT)
    when = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    first = pack_jobs.ingest_pack(spark, packs.INTENT, listing_df, lines_df, targets, ledger_df, when, "etl").collect()
    assert sorted(r.crm_account_id for r in first) == ["k1", "k1"]
    assert {r.loaded_by for r in first} == {"etl"}
    assert spark.read.parquet(targets.quarantine).count() == 1
    assert sorted(r.file_name for r in spark.read.parquet(targets.ledger).collect()) == ["a b+c_intent.csv", "empty_intent.csv"]
    again = pack_jobs.ingest_pack(spark, packs.INTENT, listing_df, lines_df, targets, ledger_df, when, "etl")
    assert again.count() == 2
    assert spark.read.parquet(targets.raw).count() == 2


def test_wrong_width_is_quarantined_not_loaded(spark):
    header = ",".join(packs.LEADS.headers)
    listing_df, lines_df, _ = _tables(spark, [("p_predictiveleads.csv", 1)], [("p_predictiveleads.csv", 1, header), ("p_predictiveleads.csv", 2, "a,b")])
    bad = packs.bad_width_lines(listing_df, lines_df).collect()
    assert [(r.pack, r.field_count, r.line) for r in bad] == [("predictiveleads", 2, "a,b")]
    assert packs.pack_rows(listing_df, lines_df, packs.LEADS).count() == 0


def test_audit_matches_reference_sql(spark, sf001):
    assert_same(pack_jobs.pack_load_audit(spark, sf001), sf001, pack_jobs.PACK_LOAD_AUDIT_SQL)


def test_bad_rows_match_reference_sql(spark, sf001):
    assert_same(pack_jobs.pack_bad_rows(spark, sf001), sf001, pack_jobs.PACK_BAD_ROWS_SQL)


def test_redelivered_match_reference_sql(spark, sf001):
    assert_same(pack_jobs.redelivered_files(spark, sf001), sf001, pack_jobs.REDELIVERED_FILES_SQL)


def test_intent_rows_match_reference_sql(spark, sf001):
    rows = pack_jobs.intent_rows(spark, sf001, with_position=True)
    assert_same(rows, sf001, pack_jobs.INTENT_ROWS_SQL)


def test_ingest_on_odd_tables_runs_twice(spark, odd_dir, tmp_folder):
    first = pack_jobs.intent_ingest(spark, odd_dir, warehouse=tmp_folder).count()
    second = pack_jobs.intent_ingest(spark, odd_dir, warehouse=tmp_folder).count()
    assert first == second
    assert spark.read.parquet(f"{tmp_folder}/raw_intent").count() == first


@pytest.mark.parametrize("sql_name", ["INTENT_ROWS_SQL", "LEAD_ROWS_SQL"])
def test_rows_on_odd_tables_match_reference_sql(spark, odd_dir, sql_name):
    spec = packs.INTENT if sql_name == "INTENT_ROWS_SQL" else packs.LEADS
    listing = spark.read.parquet(f"{odd_dir}/drop_listing.parquet")
    lines = spark.read.parquet(f"{odd_dir}/drop_lines.parquet")
    assert_same(packs.pack_rows(listing, lines, spec, with_position=True), odd_dir, getattr(pack_jobs, sql_name))


def test_folder_ingest_lists_and_loads_new_files_once(spark, tmp_folder):
    import os

    from tidemark.sources.drop_folder import list_files, scan_csv_raw

    folder = f"{tmp_folder}/drop"
    os.makedirs(folder)
    header = ",".join(packs.INTENT.headers)
    body = ",".join(["k"] + ["v"] * 11)
    files = {"20240101 a+b_intent.csv": [header, body, body], "20240102_intent.CSV": [header, body], "20240103_intent.csv": [], "notes.txt": ["x"]}
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w") as out:
            out.write("".join(line + "\n" for line in lines))
    listed = sorted((r.file_name, r.size_bytes) for r in list_files(spark, folder, "intent.csv").collect())
    assert listed == [("20240101 a+b_intent.csv", len(header) + 2 * len(body) + 3), ("20240103_intent.csv", 0)]
    raw = scan_csv_raw(spark, f"{folder}/20240101 a+b_intent.csv", packs.INTENT.columns)
    assert raw.count() == 3 and raw.first().crm_account_id == "CRM Account ID"
    when = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    first = pack_jobs.ingest_pack_folder(spark, packs.INTENT, folder, f"{tmp_folder}/wh", run_time=when, loaded_by="etl")
    assert first.count() == 2
    again = pack_jobs.ingest_pack_folder(spark, packs.INTENT, folder, f"{tmp_folder}/wh", run_time=when, loaded_by="etl")
    assert again.count() == 2
    assert spark.read.parquet(f"{tmp_folder}/wh/raw_intent").count() == 2


def test_a_load_skips_raw_rows_of_earlier_deliveries(spark, tmp_folder):
    from tidemark.plans.packs import _not_in

    for day in "123":
        spark.createDataFrame([(day, "x")], "file_name string, a string").write.mode("append").parquet(f"{tmp_folder}/raw")
    rows = spark.createDataFrame([("3", "x"), ("4", "y")], "file_name string, a string")
    fresh = _not_in(spark, rows, f"{tmp_folder}/raw", ("3", "4"))
    assert [r.a for r in fresh.collect()] == ["y"]
    plan = fresh._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(file_name,3)" in plan and "LessThanOrEqual(file_name,4)" in plan


def test_load_keeps_no_parsed_lines_in_memory(spark, tmp_folder, monkeypatch):
    # Invented lines: a header, two rows and one of a wrong width.
    row = ",".join(f"v{i}" for i in range(packs.INTENT.width))
    texts = [",".join(packs.INTENT.headers), row, row, row + ",x"]
    lines = spark.createDataFrame([("20240101_intent.csv", i + 1, text) for i, text in enumerate(texts)], "file_name string, line_no long, line string")
    kept = []
    for name in ("cache", "persist"):
        monkeypatch.setattr(type(lines), name, lambda df, *_: kept.append(df) or df)
    targets = pack_jobs.PackTargets(tmp_folder, packs.INTENT)
    fact = pack_jobs.ingest_pack(spark, packs.INTENT, lines.select("file_name").distinct(), lines, targets)
    assert fact.count() == 2 and spark.read.parquet(targets.quarantine).count() == 1
    assert not kept
