"""Issue history: current state, flattening, durations, link clusters, daily counts."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from tidemark.operators import graph, nested
from tidemark.plans import issues

TIME_FORMAT = "%Y-%m-%dT%H:%M:%S.%f%z"


def _history(spark, path):
    rows = spark.read.parquet(f"{path}/raw_issues.parquet").collect()
    return [(json.loads(r.value), r.extract_date, r.load_date, r.value) for r in rows]


def _current(history):
    best = {}
    for rec, extract, load, text in history:
        key = int(rec["id"])
        order = (extract, load, text)
        if key not in best or order > best[key][0]:
            best[key] = (order, rec)
    return {k: v[1] for k, v in best.items()}


def _ts(text):
    return dt.datetime.strptime(text, TIME_FORMAT).astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module")
def history(spark, sf001):
    return _history(spark, sf001)


def test_current_matches_python(spark, sf001, history):
    expected = {k: (r["key"], r["fields"]["status"]["name"], _ts(r["fields"]["updated"])) for k, r in _current(history).items()}
    got = {r.id: (r.key, r.status, r.updated) for r in issues.issues_current(spark, sf001).collect()}
    assert got == expected


def test_status_durations_match_python(spark, sf001, history):
    expected = defaultdict(float)
    for key, rec in _current(history).items():
        changes = []
        for h_pos, h in enumerate(rec["changelog"]["histories"]):
            for i_pos, item in enumerate(h["items"]):
                if item["field"] == "status":
                    changes.append((_ts(h["created"]), h_pos, i_pos, item["fromString"], item["toString"]))
        changes.sort(key=lambda c: c[:3])
        if not changes:
            continue
        expected[(key, changes[0][3])] += (changes[0][0] - _ts(rec["fields"]["created"])).total_seconds() / 3600
        for a, b in zip(changes, changes[1:]):
            expected[(key, a[4])] += (b[0] - a[0]).total_seconds() / 3600
    got = {(r.id, r.status): r.hours for r in issues.issue_status_durations(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


def _python_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_link_components_match_python(spark, sf001, history):
    current = _current(history)
    nodes, edges = set(current), []
    for key, rec in current.items():
        for link in rec["fields"]["issuelinks"]:
            target = link.get("outwardIssue") or {}
            if target.get("id") is not None:
                nodes.add(int(target["id"]))
                edges.append((key, int(target["id"])))
    expected = _python_components(nodes, edges)
    got = {r.id: (r.component_id, r.component_size) for r in issues.issue_link_components(spark, sf001).collect()}
    assert got == expected


def test_components_on_a_long_chain_and_isolated_nodes(spark):
    # Made-up graph: a 40-node path given in shuffled order, a self-loop and two isolated nodes.
    chain = [(i, i + 1) for i in range(100, 139)]
    edges = spark.createDataFrame(chain[::2] + chain[1::2] + [(500, 500)], "src long, dst long")
    nodes = spark.createDataFrame([(7,), (8,), (500,)], "id long")
    got = {r.id: (r.component_id, r.component_size) for r in graph.connected_components(edges, nodes).collect()}
    assert got == _python_components(set(range(100, 140)) | {7, 8, 500}, chain)


def test_daily_status_counts_match_python(spark, sf001, history):
    days = sorted({e.date() for _, e, _, _ in history})
    by_issue = defaultdict(list)
    for rec, extract, load, text in history:
        by_issue[int(rec["id"])].append(((extract, load, text), rec))
    expected = Counter()
    day = days[0]
    while day <= days[-1]:
        end = dt.datetime.combine(day, dt.time.max)
        for versions in by_issue.values():
            seen = [v for v in versions if v[0][0] <= end]
            if seen:
                rec = max(seen, key=lambda v: v[0])[1]
                expected[(day, rec["fields"]["project"]["key"], rec["fields"]["status"]["name"])] += 1
        day += dt.timedelta(days=1)
    got = {(r.day, r.project, r.status): r.issues for r in issues.issue_daily_status_counts(spark, sf001).collect()}
    assert got == dict(expected)


def test_writeback_counts_and_requests(spark, sf001, tmp_folder, history):
    current = _current(history)
    expected = {k: len({x for x in r["fields"]["customfield_10050"] if x is not None}) for k, r in current.items() if r["fields"]["customfield_10050"] is not None}
    got = issues.issue_account_count_writeback(spark, sf001, warehouse=tmp_folder).collect()
    assert {r.issue_id: r["count"] for r in got} == expected
    assert all(json.loads(r.payload) == {"fields": {"customfield_10060": r["count"]}} for r in got)
    sent = spark.read.json(f"{tmp_folder}/sent_requests").collect()
    assert sorted(s.endpoint for s in sent) == sorted(r.endpoint for r in got)
    issues.issue_account_count_writeback(spark, sf001, warehouse=f"{tmp_folder}/w2", base_url=f"file://{tmp_folder}/api")
    import glob

    posted = [json.loads(line) for path in glob.glob(f"{tmp_folder}/api/*.jsonl") for line in open(path)]
    assert sorted(p["endpoint"] for p in posted) == sorted(r.endpoint for r in got)


def test_flatten_structs_order_and_collision(spark):
    df = spark.createDataFrame([(1, ("x", ("y",)), ("z",))], "id int, a struct<x: string, b: struct<y: string>>, c struct<z: string>")
    assert nested.flatten_structs(df).columns == ["id", "c_z", "a_x", "a_b_y"]
    clash = spark.createDataFrame([("v", ("w",))], "a_b string, a struct<b: string>")
    with pytest.raises(ValueError):
        nested.flatten_structs(clash)


def test_flatten_all_cases(spark):
    product = spark.createDataFrame([([1, 2], [3, 4, 5])], "p array<int>, q array<int>")
    assert nested.flatten_all(product).count() == 6
    empty = spark.createDataFrame([([], None)], "p array<int>, q array<int>")
    assert [tuple(r) for r in nested.flatten_all(empty).collect()] == [(None, None)]
    deep = spark.createDataFrame([([[1, 2], [3]],)], "p array<array<int>>")
    assert sorted(r.p for r in nested.flatten_all(deep).collect()) == [1, 2, 3]
    with_map = spark.createDataFrame([({"k": 1},)], "m map<string, int>")
    assert nested.flatten_all(with_map).schema == with_map.schema


def test_flatten_all_row_counts(spark, sf001, history):
    expected = 0
    for rec, *_ in history:
        labels = max(1, len(rec["fields"]["labels"] or []))
        components = max(1, len(rec["fields"]["components"] or []))
        hist = rec["changelog"]["histories"] or []
        h = sum(max(1, len(x["items"] or [])) for x in hist) or 1
        expected += labels * components * h
    flat = issues.flatten_all(spark, sf001)
    assert flat.count() == expected
    assert all(not f.dataType.typeName() in ("array", "struct") for f in flat.schema.fields)


def test_typed_upper_keys(spark):
    df = spark.createDataFrame(
        [([{"b": "c"}], {"k": 1, "K": 2}, ("x", "y"))],
        "a array<struct<b: string>>, m map<string, int>, s struct<p: string, P: string>",
    )
    out = nested.upper_keys(df)
    assert out.schema.simpleString() == "struct<A:array<struct<B:string>>,M:map<string,int>,S:struct<P:string>>"
    row = out.first()
    assert row.A[0].B == "c" and list(row.M) == ["K"] and row.S.P == "y"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_current_matches_reference_sql(spark, data_root, tables):
    from oracle import assert_same

    path = f"{data_root}/{tables}"
    assert_same(issues.issues_current(spark, path), path, issues.ISSUES_CURRENT_SQL)
