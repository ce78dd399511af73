"""Company identities against a brute-force search over all records."""

from __future__ import annotations

import json

import pytest
from oracle import duck

from tidemark.operators.identity import identities
from tidemark.plans.api import ACCOUNTS_LOAD_SQL
from tidemark.plans.identity import account_identity_map
from tidemark.plans.packs import INTENT_ROWS_SQL, LEAD_ROWS_SQL


def _merge(records):
    """Join groups that share an id or attribute until none do."""
    groups = []
    for ids, attributes in records:
        ids = {i for i in ids if i is not None}
        if not ids:
            continue
        new = (ids, {a for a in attributes if a is not None})
        apart = []
        for group in groups:
            if group[0] & new[0] or group[1] & new[1]:
                new = (group[0] | new[0], group[1] | new[1])
            else:
                apart.append(group)
        groups = [*apart, new]
    return {(i, min(ids), len(ids)) for ids, _ in groups for i in ids}


def test_ids_are_joined_through_records_and_attributes(spark):
    records = [
        (["a", "b"], ["x"]),
        (["c"], ["x", "y"]),
        ([None, "d"], ["y", None]),
        ([None, None], ["y", "z"]),
        (["e"], ["z"]),
        (["x"], []),
        (["f"], [None]),
        (["f"], [None]),
    ]
    frame = spark.createDataFrame(records, "ids array<string>, attributes array<string>")
    got = [tuple(r) for r in identities(frame).collect()]
    assert len(got) == len(set(got)) and set(got) == _merge(records)
    assert identities(frame.limit(0)).count() == 0


def _domain(text):
    text = (text or "").strip().lower()
    return text.removeprefix("www.") or None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_identities_match_a_search_over_all_records(spark, data_root, tables):
    folder = f"{data_root}/{tables}"

    def of(source, found):
        return None if found is None else f"{source}:{found}"

    records = [([of("crm", a)], [_domain(d)]) for a, d in duck(folder, "SELECT account_id, domain FROM bronze_accounts")[1]]
    pairs = "crm_account_domain, vendor_account_domain"
    for crm, vendor, *domains in duck(folder, f"SELECT DISTINCT crm_account_id, vendor_mid, {pairs} FROM ({INTENT_ROWS_SQL})")[1]:
        records.append(([of("crm", crm), of("vendor", vendor)], [_domain(d) for d in domains]))
    for vendor, *domains in duck(folder, f"SELECT DISTINCT vendor_mid, {pairs} FROM ({LEAD_ROWS_SQL})")[1]:
        records.append(([of("vendor", vendor)], [_domain(d) for d in domains]))
    for (value,) in duck(folder, f"SELECT value FROM ({ACCOUNTS_LOAD_SQL})")[1]:
        account = json.loads(value)
        agent = (account.get("metadata") or {}).get("agent") or {}
        records.append(([of("crm", agent.get("crm_id")), of("analytics", account.get("accountId"))], [_domain(agent.get("domain"))]))
    got = [(f"{r.source}:{r.source_id}", r.identity_id, r.identity_size) for r in account_identity_map(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == _merge(records)
