"""Engagement view, keyword anomalies and the next-stage model."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from oracle import duck

from tidemark.operators.packs import INTENT, LEADS
from tidemark.plans import engagement, models
from tidemark.plans.packs import INTENT_ROWS_SQL, LEAD_ROWS_SQL


def test_engagement_intent_counts(spark, sf001):
    _, expected = duck(sf001, f"SELECT crm_account_id, count(*), count(DISTINCT keyword_researched) FROM ({INTENT_ROWS_SQL}) WHERE crm_account_id IS NOT NULL GROUP BY 1")
    got = {r.crm_account_id: (r.intent_rows, r.keywords) for r in engagement.account_engagement(spark, sf001).collect() if r.intent_rows}
    assert got == {a: (n, k) for a, n, k in expected}


def test_anomaly_statistics_match_python(spark, sf001):
    _, daily = duck(
        sf001,
        f"SELECT keyword_researched, CAST(try_strptime(date_researched, '%Y-%m-%d') AS DATE) AS d, count(*) FROM ({INTENT_ROWS_SQL}) "
        "WHERE try_strptime(date_researched, '%Y-%m-%d') IS NOT NULL GROUP BY 1, 2",
    )
    days = (max(d for _, d, _ in daily) - min(d for _, d, _ in daily)).days + 1
    per = defaultdict(list)
    for k, _, n in daily:
        per[k].append(n)
    stats = {k: (sum(v) / days, math.sqrt(max(0.0, sum(x * x for x in v) / days - (sum(v) / days) ** 2))) for k, v in per.items()}
    got = models.intent_volume_anomaly(spark, sf001).collect()
    assert len(got) == len(daily)
    for r in got:
        mean, std = stats[r.keyword_researched]
        assert r.mean == pytest.approx(mean) and r.stddev == pytest.approx(std)
        assert r.is_anomaly == (std > 0 and (r.rows - mean) / std > 3.0 and r.rows >= 5)


def test_stage_model_beats_staying_put_on_held_out_leads(spark, sf001):
    rows = models.lead_stage_model(spark, sf001).collect()
    _, leads = duck(sf001, f"SELECT count(*) FROM ({LEAD_ROWS_SQL}) WHERE crm_lead_id IS NOT NULL")
    assert len(rows) == leads[0][0]
    test = [r for r in rows if r.split == "test"]
    train_leads = {r.crm_lead_id for r in rows if r.split == "train"}
    assert test and not train_leads & {r.crm_lead_id for r in test}
    assert all(r.next_stage is None for r in rows if r.split == "score")
    accuracy = sum(r.predicted_stage == r.next_stage for r in test) / len(test)
    assert rows[0].test_accuracy == pytest.approx(accuracy)
    staying = sum(r.buying_stage == r.next_stage for r in test) / len(test)
    assert accuracy >= staying - 0.02


def _lead(lead, stage, day, domain):
    values = {"crm_lead_id": lead, "crm_account_domain": domain, "buying_stage": stage, "date": day, "intent_score": "5"}
    return ",".join(values.get(c, "x") for c in LEADS.columns)


def test_features_are_made_once_for_all_steps_of_the_model(spark, tmp_path, monkeypatch):
    # Invented leads, delivered twice, and research of their companies.
    lines = [(f"2024010{n}_predictiveleads.csv", i + 1, _lead(f"L{i}", ("Target", "Decision")[(i + n) % 2], f"2024-01-1{n}", f"d{i % 3}.com")) for n in (1, 2) for i in range(60)]
    research = {"crm_account_id": "A", "crm_account_domain": "www.D1.com", "total": "7", "date_researched": "2024-01-05"}
    lines.append(("20240101_intent.csv", 1, ",".join(research.get(c, "x") for c in INTENT.columns)))
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/drop_lines.parquet")
    files = [(name, i) for i, name in enumerate(sorted({line[0] for line in lines}))]
    spark.createDataFrame(files, "file_name string, at long").selectExpr("file_name", "timestamp_seconds(at) AS modified_at").write.parquet(f"{tmp_path}/drop_listing.parquet")
    read, lead_rows = spark.sparkContext.accumulator(0), models.lead_rows

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def counted_rows(*args, **kwargs):
        rows = lead_rows(*args, **kwargs)
        return rows.mapInArrow(counted, rows.schema)

    monkeypatch.setattr(models, "lead_rows", counted_rows)
    assert len(models.lead_stage_model(spark, str(tmp_path)).collect()) == 120
    # Once for the leads and once for the dates that they ask for.
    assert read.value <= 2 * 120


def test_recent_intent_sums_the_days_before_each_lead(spark):
    # Invented leads and research.
    leads = spark.createDataFrame(
        [("a", "f", 1, "www.X.com", "2024-02-01"), ("b", "f", 2, "x.com ", "2024-02-01"), ("c", "f", 3, "x.com", "2024-02-02"), ("d", "f", 4, None, "2024-02-01"), ("e", "f", 5, "x.com", "soon")],
        "crm_lead_id string, file_name string, line_no long, crm_account_domain string, date string",
    )
    intent = spark.createDataFrame([("x.com", "2024-01-04", "1"), ("X.com", "2024-01-31", "10"), ("x.com", "2024-02-01", "100")], "crm_account_domain string, date_researched string, total string")
    assert {r.crm_lead_id: r.recent_intent for r in models.recent_intent(leads, intent).collect()} == {"a": 11.0, "b": 11.0, "c": 110.0, "d": 0.0, "e": 0.0}
