"""Tables that switch from one complete version to the next, and the changes between snapshots."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.operators.latest import merge_latest
from tidemark.plans import api, issues, packs, snapshots
from tidemark.sinks import versions
from tidemark.sinks.tables import read_current, read_or_none, replace
from tidemark.sources.tables import read_table


def ids(frame):
    return sorted(r[0] for r in frame.collect())


def failing(frame):
    """The rows of a frame, of which the last one can't be computed."""
    return frame.select(F.when(F.col("id") < frame.count() - 1, F.col("id")).otherwise(F.raise_error(F.lit("lost half-way")).cast("bigint")).alias("id"))


def test_failed_writes_leave_the_old_rows(spark, tmp_folder):
    path = f"{tmp_folder}/table"
    assert read_or_none(spark, path) is None
    replace(spark.range(3), path)
    old = read_current(spark, path)
    with pytest.raises(Exception, match="lost half-way"):
        replace(failing(spark.range(0, 50, numPartitions=5)), path)
    assert ids(read_current(spark, path)) == [0, 1, 2]
    replace(read_current(spark, path).select((F.col("id") + 10).alias("id")), path)
    assert ids(read_current(spark, path)) == [10, 11, 12]
    # A reader that started before goes on with what it had.
    assert ids(old) == ids(versions.read_version(spark, path, 1)) == [0, 1, 2]


def test_upserts_keep_untouched_parts_and_survive_failures(spark, tmp_folder, monkeypatch):
    path = f"{tmp_folder}/table"
    frame = lambda rows: spark.createDataFrame(rows, "id long, at long")
    merge_latest(frame([(i, 0) for i in range(200)]), path, ["id"], ["at"])
    before = versions.version_parts(spark, path)
    monkeypatch.setattr(versions, "list_folder", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        merge_latest(frame([(5, 1)]), path, ["id"], ["at"])
    monkeypatch.undo()
    assert Counter(r.at for r in read_current(spark, path).collect()) == {0: 200}
    found = merge_latest(frame([(5, 1), (900, 1)]), path, ["id"], ["at"])
    after = versions.version_parts(spark, path)
    assert sum(after[name] != before.get(name) for name in after) <= 2
    assert Counter(r.at for r in found.collect()) == {0: 199, 1: 2}


def test_two_writers_cannot_take_the_same_version(spark, tmp_folder):
    versions.write_version(spark.range(1), tmp_folder)
    with pytest.raises(versions.VersionConflict):
        versions.commit(spark, tmp_folder, {}, 1)


def test_published_views_show_whole_loads_only(spark, sf001, tmp_folder, monkeypatch):
    packs.marts_publish(spark, sf001, tmp_folder, "staging_v", "marts_v")
    view = f"marts_v.{packs.PackTargets(tmp_folder, packs.INTENT).fact_view}"
    rows = spark.table(view).count()
    with pytest.raises(Exception, match="lost half-way"):
        replace(failing(spark.range(0, 50, numPartitions=5)), packs.PackTargets(tmp_folder, packs.INTENT).staging)
    assert spark.newSession().table(view).count() == rows > 0


def test_issue_periods_are_made_up_after_a_stop_between_both_tables(spark, sf001, tmp_folder, monkeypatch):
    history = read_table(spark, sf001, "raw_issues")
    first = F.pmod(F.xxhash64("value"), F.lit(2)) == 0
    issues.merge_issue_states(history.filter(first), f"{tmp_folder}/issues")
    monkeypatch.setattr(issues, "write_parts", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        issues.merge_issue_states(history, f"{tmp_folder}/issues")
    monkeypatch.undo()
    found = issues.merge_issue_states(history.limit(0), f"{tmp_folder}/issues")
    assert Counter(found.collect()) == Counter(issues.merge_issue_states(history, f"{tmp_folder}/new").collect())


def test_a_landed_search_run_replaces_the_keys_or_raises(spark, tmp_folder):
    # Made-up pages: run 1 is whole, run 2 lacks its second page, run 3 is empty.
    page = lambda start, total, n: json.dumps({"startAt": start, "total": total, "issues": [{"id": str(i), "key": f"A-{i}"} for i in range(start, start + n)]})
    rows = [(1, 1, 0, page(0, 4, 2)), (2, 1, 2, page(2, 4, 2)), (3, 2, 0, page(0, 4, 2)), (4, 3, 0, page(0, 0, 0))]
    pages = spark.createDataFrame(rows, "page_id long, run_id long, request_offset long, body string").selectExpr(
        "*", "'search' as endpoint", "200 as http_status", "timestamp'2024-01-01' + make_interval(0, 0, 0, cast(run_id as int)) as fetched_at", "cast(null as string) as subscription"
    )
    target = f"{tmp_folder}/keys"
    assert api.land_issue_keys(pages, 1, target)
    with pytest.raises(ValueError, match="short"):
        api.land_issue_keys(pages, 2, target)
    assert not api.land_issue_keys(pages, 3, target)
    assert ids(read_current(spark, target).select("id")) == [0, 1, 2, 3]


def plain_feed(runs):
    """Changes between snapshots given as (order, {id: value}), in plain Python."""
    out, before = {}, {}
    for version, (at, now) in enumerate(sorted(runs, key=lambda r: r[0]), 1):
        for i in before.keys() | now.keys():
            if i not in now:
                out[version, i] = (at[0], "delete", before[i])
            elif i not in before or before[i] != now[i]:
                out[version, i] = (at[0], "update" if i in before else "insert", now[i])
        before = now
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_feed_matches_plain_comparison(spark, data_root, tmp_folder, folder):
    tables = f"{data_root}/{folder}"
    feed = snapshots.snapshot_change_feed(spark, tables, tmp_folder).collect()
    for name, records in snapshots.snapshot_runs(read_table(spark, tables, "api_pages")).items():
        runs = defaultdict(dict)
        for r in sorted(records.collect(), key=lambda r: (r.request_offset, r.position)):
            own = runs[r.extract_date, r.run_id]
            if r.id is not None:
                own[r.id] = json.loads(r.value)
        found = {(r.version, r.id): (r.extract_date, r.change, json.loads(r.value)) for r in feed if r.table_name == name}
        assert found == plain_feed(list(runs.items()))
        assert len(found) == sum(r.table_name == name for r in feed)
    assert Counter(snapshots.snapshot_change_feed(spark, tables, tmp_folder).collect()) == Counter(feed)


def test_versions_without_rows_and_spelling_of_json(spark, tmp_folder):
    # Made-up runs: spacing and key order differ, then a value, then all records go.
    values = ['{"id": 1, "a": "é", "b": null}', '{"b":null,"a":"\\u00e9","id":1}', '{"id": 1, "a": "e", "b": null}', None]
    rows = [(run, run, 0, 0, None if v is None else 1, v or "{}") for run, v in enumerate(values)]
    records = spark.createDataFrame(rows, "run_id long, at long, request_offset long, position int, id long, value string").withColumn("extract_date", F.timestamp_seconds("at"))
    snapshots.add_versions(records, tmp_folder)
    assert sorted((r.version, r.change) for r in snapshots.changes(spark, tmp_folder).collect()) == [(1, "insert"), (3, "update"), (4, "delete")]
