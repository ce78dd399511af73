import hashlib
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidemark.operators import json_text
from tidemark.plans import api, intent, issues, landings, layers, packs
from tidemark.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_issue_history_matches_reference(spark, tables):
    assert_same(issues.issue_history_scd2(spark, tables), tables, issues.ISSUE_HISTORY_SQL)


def test_late_and_repeated_rows_correct_issue_history(spark, sf001, tmp_folder):
    history = read_table(spark, sf001, "raw_issues")
    late = F.pmod(F.xxhash64("value", "extract_date"), F.lit(3)) == 0
    for batch in (history.filter(~late), history.filter(late), history):
        found = issues.merge_issue_states(batch, f"{tmp_folder}/states")
    assert_same(found, sf001, issues.ISSUE_HISTORY_SQL)


def test_text_that_is_not_json_has_no_fields(spark):
    rows = [("s", '{"a": [1]}'), ("s", "not json"), ("s", None)]
    found = json_text.field_days(spark.createDataFrame(rows, "source string, value string").withColumn("day", F.to_date(F.lit("2024-01-01"))))
    assert sorted((r.path, r.type, r.records) for r in found.collect()) == [("a", "array", 1), ("a[]", "number", 1)]


def test_retention_matches_reference(spark, tables):
    assert_same(api.visitor_retention_weekly(spark, tables), tables, api.VISITOR_RETENTION_SQL)


def test_keyword_influence_matches_reference(spark, tables):
    assert_same(intent.keyword_stage_influence(spark, tables), tables, intent.KEYWORD_STAGE_INFLUENCE_SQL)


def test_exposure_matches_plain_count(spark, tables):
    parent = {r.account_id: r.ultimate_parent_id for r in layers.account_parent_rollup(spark, tables).collect()}
    silver = {r.account_id: r for r in layers.accounts_silver_build(spark, tables).collect()}
    groups = defaultdict(lambda: (set(), set()))
    for row in issues.issues_current(spark, tables).collect():
        fields = json.loads(row.value)["fields"]
        if ((fields.get("status") or {}).get("statusCategory") or {}).get("key") != "done":
            for account in set(fields.get("customfield_10050") or []) - {None}:
                of_group = groups[parent.get(account) or account]
                of_group[0].add(account)
                of_group[1].add(row.id)
    revenue = defaultdict(list)
    for account, row in silver.items():
        if row.annual_revenue is not None:
            revenue[parent.get(account) or account].append(row.annual_revenue)
    order = sorted(groups, key=lambda g: (-len(groups[g][1]), g))
    found = sorted(issues.account_issue_exposure(spark, tables).collect(), key=lambda r: r.exposure_rank)
    assert [(r.group_id, r.accounts, r.open_issues, r.exposure_rank) for r in found] == [
        (g, len(groups[g][0]), len(groups[g][1]), i + 1) for i, g in enumerate(order)
    ]
    for r in found:
        assert r.group_name == (silver[r.group_id].account_name if r.group_id in silver else None)
        assert r.annual_revenue == (pytest.approx(sum(revenue[r.group_id])) if revenue[r.group_id] else None)


def test_fields_of_json_text(spark):
    texts = ['{"a": {"b": [1, "x", null]}, "c": true}', '{"c" : 1e2, "a": {}}', "[]", None]
    rows = spark.createDataFrame([("s", t) for t in texts], "source string, value string").withColumn("day", F.current_date())
    found = Counter()
    for r in json_text.field_days(rows).collect():
        found[r.path, r.type] += r.records
    assert found == {
        ("a", "object"): 2, ("a.b", "array"): 1, ("a.b[]", "number"): 1, ("a.b[]", "string"): 1, ("a.b[]", "null"): 1,
        ("c", "boolean"): 1, ("c", "number"): 1,
    }


def test_field_drift_covers_every_landed_issue(spark, tables):
    found = landings.json_field_drift(spark, tables).filter("source = 'raw_issues' AND path = 'id'").collect()
    assert sum(r.records for r in found) == read_table(spark, tables, "raw_issues").count()


def test_masking_keeps_all_but_the_named_texts(spark):
    # Made-up values.
    text = '{"who": ["Zoë", null, 7], "n": 12345678901234567890.12345678901234567890, "who2": "Zoë"}'
    rows = spark.createDataFrame([(text,), (None,), ("<html>",)], "value string")
    masked = [r[0] for r in rows.select(json_text.mask_fields(F.col("value"), [("who", "[]")], "salt")).collect()]
    digest = hashlib.sha256("saltZoë".encode()).hexdigest()
    assert json.loads(masked[0], parse_float=str) == {"who": [digest, None, 7], "n": "12345678901234567890.12345678901234567890", "who2": "Zoë"}
    assert masked[1:] == [None, None]


def test_masked_copies_name_nobody(spark, tables):
    copies = landings.personal_data_mask(spark, tables)
    raw, pages = read_table(spark, tables, "raw_issues"), read_table(spark, tables, "api_pages").filter("endpoint = 'visitor'")
    assert copies.count() == raw.count() + pages.count()
    assert copies.filter(F.col("value").contains("@example.com")).isEmpty()
    assert copies.filter("value IS NULL").count() == pages.filter("body IS NULL").count()


def test_published_views_serve_other_sessions_and_repeats(spark, tables, tmp_folder):
    first = Counter(packs.marts_publish(spark, tables, tmp_folder).collect())
    assert Counter(packs.marts_publish(spark, tables, tmp_folder).collect()) == first
    other = spark.newSession()
    assert sum(r.intent_rows for r in first) == other.table("marts.fact_intent").count() > 0
    assert sum(r.lead_rows for r in first) == other.table("marts.fact_predictive_leads").count() > 0
