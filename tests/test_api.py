"""Landed API pages: counted pages, run checks, loads, snapshots and rollups."""

from __future__ import annotations

import pytest
from oracle import assert_same, duck

from tidemark.plans import api
from tidemark.sinks.tables import read_current

EXACT = [
    ("page_record_counts", "PAGE_RECORD_COUNTS_SQL"),
    ("page_run_check", "PAGE_RUN_CHECK_SQL"),
    ("extract_page_records", "EXTRACT_PAGE_RECORDS_SQL"),
    ("boards_load", "BOARDS_LOAD_SQL"),
    ("sla_records_load", "SLA_RECORDS_LOAD_SQL"),
    ("projects_load", "PROJECTS_LOAD_SQL"),
    ("active_issue_keys", "ACTIVE_ISSUE_KEYS_SQL"),
    ("deleted_issues", "DELETED_ISSUES_SQL"),
    ("accounts_load", "ACCOUNTS_LOAD_SQL"),
    ("visitors_load", "VISITORS_LOAD_SQL"),
    ("visitors_current", "VISITORS_CURRENT_SQL"),
    ("account_visitor_rollup", "ACCOUNT_VISITOR_ROLLUP_SQL"),
    ("boards_current", "BOARDS_CURRENT_SQL"),
    ("boards_high_water_mark", "BOARDS_HIGH_WATER_MARK_SQL"),
    ("visitors_incremental", "VISITORS_INCREMENTAL_SQL"),
    ("document_rows", "DOCUMENT_ROWS_SQL"),
]


@pytest.mark.parametrize("query, sql", EXACT)
def test_job_matches_reference_sql(spark, sf001, query, sql):
    assert_same(getattr(api, query)(spark, sf001), sf001, getattr(api, sql))


@pytest.mark.parametrize("query, sql", [("page_run_check", "PAGE_RUN_CHECK_SQL"), ("extract_page_records", "EXTRACT_PAGE_RECORDS_SQL"), ("visitors_current", "VISITORS_CURRENT_SQL")])
def test_job_matches_on_odd_tables(spark, odd_dir, query, sql):
    assert_same(getattr(api, query)(spark, odd_dir), odd_dir, getattr(api, sql))


def test_daily_active_within_error_bound(spark, sf001):
    _, exact = duck(sf001, api.DAILY_ACTIVE_EXACT_SQL)
    truth = {(str(d), a): (n, v) for d, a, n, v in exact}
    got = api.visitor_daily_active_approx(spark, sf001).collect()
    assert len(got) == len(truth)
    for r in got:
        records, visitors = truth[(str(r.day), r.account_id)]
        assert r.records == records
        bound = 3 if visitors < 60 else 0.05 * visitors
        assert abs(r.visitors_approx - visitors) <= bound


def test_split_response_and_typed_envelope(spark, sf001):
    split = api.split_response(spark, sf001)
    assert split.filter("position <> 0").count() == 0
    assert split.count() == duck(sf001, f"SELECT count(*) FROM ({api.COUNTED_PAGES_SQL})")[1][0][0]
    typed = api.typed_envelope(spark, sf001)
    fields = typed.schema["results"].dataType.fieldNames()
    assert fields == ["results"]
    assert typed.count() == duck(sf001, f"SELECT count(*) FROM ({api.COUNTED_PAGES_SQL}) WHERE endpoint = 'account'")[1][0][0]


def test_upper_keys_changes_only_keys(spark, sf001):
    import json

    rows = api.upper_keys(spark, sf001).collect()
    _, expected = duck(sf001, f"SELECT page_id, position, value FROM ({api.VISITOR_RECORDS_SQL})")
    originals = {(p, i): json.loads(v) for p, i, v in expected}

    def upper(value):
        if isinstance(value, dict):
            return {k.upper(): upper(v) for k, v in value.items()}
        if isinstance(value, list):
            return [upper(v) for v in value]
        return value

    assert len(rows) == len(originals)
    for r in rows:
        assert json.loads(r.value) == upper(originals[(r.page_id, r.position)])


def test_replace_snapshot_rejects_short_run_and_keeps_old(spark, tmp_folder):
    import datetime as dt

    target = f"{tmp_folder}/snapshot"
    old = spark.createDataFrame([(1, "A-1")], "id long, key string")
    when = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    assert api.replace_snapshot(old, "COMPLETE", when, target)
    with pytest.raises(ValueError):
        api.replace_snapshot(spark.createDataFrame([(2, "A-2")], "id long, key string"), "SHORT", when, target)
    assert not api.replace_snapshot(spark.createDataFrame([], "id long, key string"), "EMPTY", when, target)
    assert [r.key for r in read_current(spark, target).collect()] == ["A-1"]


def test_loads_without_complete_runs_land_nothing(spark, tmp_folder, sf001):
    pages = spark.read.parquet(f"{sf001}/api_pages.parquet")
    # Made-up landing: only error responses, so no run is complete.
    errors = pages.withColumn("http_status", pages.http_status * 0 + 502)
    errors.write.parquet(f"{tmp_folder}/tables/api_pages.parquet")
    spark.read.parquet(f"{sf001}/raw_issues.parquet").write.parquet(f"{tmp_folder}/tables/raw_issues.parquet")
    tables = f"{tmp_folder}/tables"
    for load in (api.boards_load, api.sla_records_load, api.projects_load, api.accounts_load, api.visitors_load, api.active_issue_keys, api.deleted_issues):
        assert load(spark, tables).count() == 0
    assert api.boards_high_water_mark(spark, tables).first().high_water_mark == "2014-01-01"


def test_weekly_rollup_from_daily_sketches(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/api_pages.parquet")
    weekly = api.rollup_active(api.visitor_daily_sketches(pages), "week").collect()
    _, exact = duck(
        sf001,
        f"SELECT CAST(date_trunc('week', timezone('UTC', last_visit)) AS DATE), account_id, count(*), count(DISTINCT visitor_id) FROM ({api.VISITOR_RECORDS_SQL}) GROUP BY 1, 2",
    )
    truth = {(str(p), a): (n, v) for p, a, n, v in exact}
    assert len(weekly) == len(truth)
    for r in weekly:
        records, visitors = truth[(str(r.period), r.account_id)]
        assert r.records == records
        assert abs(r.visitors_approx - visitors) <= max(3, 0.05 * visitors)
