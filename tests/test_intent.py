"""Intent and lead reports against reference SQL, exact and approximate."""

from __future__ import annotations

import pytest
from oracle import assert_same, duck

from tidemark.plans import intent
from tidemark.plans.packs import INTENT_ROWS_SQL

EXACT = [
    ("intent_keyword_daily", "KEYWORD_DAILY_SQL"),
    ("intent_top_keywords_per_account", "TOP_KEYWORDS_PER_ACCOUNT_SQL"),
    ("intent_latest_signal", "LATEST_SIGNAL_SQL"),
    ("leads_current", "LEADS_CURRENT_SQL"),
    ("leads_stage_changes", "LEAD_STAGE_CHANGES_SQL"),
    ("intent_late_rows", "LATE_ROWS_SQL"),
    ("intent_account_weekly", "ACCOUNT_WEEKLY_SQL"),
    ("intent_surge_accounts", "SURGE_ACCOUNTS_SQL"),
    ("vendor_crm_mismatch", "VENDOR_MISMATCH_SQL"),
    ("intent_top_keywords_approx", "TOP_KEYWORDS_SQL"),
]


@pytest.mark.parametrize("query, sql", EXACT)
def test_report_matches_reference_sql(spark, sf001, query, sql):
    assert_same(getattr(intent, query)(spark, sf001), sf001, getattr(intent, sql))


@pytest.mark.parametrize("query, sql", [("intent_keyword_daily", "KEYWORD_DAILY_SQL"), ("leads_current", "LEADS_CURRENT_SQL"), ("intent_account_weekly", "ACCOUNT_WEEKLY_SQL")])
def test_report_matches_on_odd_tables(spark, odd_dir, query, sql):
    assert_same(getattr(intent, query)(spark, odd_dir), odd_dir, getattr(intent, sql))


def test_reach_is_within_error_bound(spark, sf001):
    _, exact = duck(sf001, f"SELECT keyword_researched, count(*), count(DISTINCT crm_account_id) FROM ({INTENT_ROWS_SQL}) GROUP BY 1")
    truth = {k: (n, d) for k, n, d in exact}
    got = intent.intent_keyword_reach_approx(spark, sf001).collect()
    assert len(got) == len(truth)
    for r in got:
        rows, distinct = truth[r.keyword_researched]
        assert r.rows == rows
        assert abs(r.accounts_approx - distinct) <= max(0.05 * distinct, 10)


def test_quantiles_are_within_rank_error(spark, sf001):
    _, exact = duck(
        sf001,
        f"SELECT keyword_category, list_sort(list(CAST(total AS BIGINT))) FROM ({INTENT_ROWS_SQL}) "
        r"WHERE regexp_full_match(total, '\s*[+-]?[0-9]+\s*') GROUP BY 1",
    )
    truth = dict(exact)
    for r in intent.intent_total_quantiles_approx(spark, sf001).collect():
        values = truth[r.keyword_category]
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not a total of {r.keyword_category}"
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1
