"""The paged API reader against recorded responses under a file: URL."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tidemark.sources.api import read_pages


def _record(folder, endpoint, records, page_size, total_key="total", short_at=None, drop_after=None):
    """Write recorded responses for every offset a pager would ask for.

    Made-up server behaviour: pages of ``page_size`` records, except the
    page at ``short_at`` which holds fewer; responses stop after
    ``drop_after`` records when given.
    """
    os.makedirs(f"{folder}/{endpoint}", exist_ok=True)
    offset, limit = 0, len(records) if drop_after is None else drop_after
    offsets = []
    while True:
        take = page_size - 7 if offset == short_at else page_size
        page = records[offset : min(offset + take, limit)]
        body = {"startAt": offset, "maxResults": page_size, "values": page}
        if total_key:
            body[total_key] = len(records)
        with open(f"{folder}/{endpoint}/{offset}.json", "w") as out:
            json.dump(body, out)
        offsets.append(offset)
        if not page:
            break
        offset += len(page)
    for start in range(0, len(records) + page_size, page_size):
        if not os.path.exists(f"{folder}/{endpoint}/{start}.json"):
            with open(f"{folder}/{endpoint}/{start}.json", "w") as out:
                json.dump({"startAt": start, "values": records[start : start + page_size], **({total_key: len(records)} if total_key else {})}, out)
    return offsets


def _records(pages):
    return pages.select(F.explode(F.from_json("body", "struct<values: array<struct<id: long>>>")["values"]).alias("r")).select("r.id")


@pytest.mark.parametrize("page_size, parts", [(50, 1), (50, 3), (20, 16)])
def test_every_record_once_at_any_split(spark, tmp_folder, page_size, parts):
    records = [{"id": i} for i in range(120)]
    _record(tmp_folder, "board", records, page_size)
    pages = read_pages(spark, f"file:{tmp_folder}", "board", page_size=page_size, max_partitions=parts)
    assert sorted(r.id for r in _records(pages).collect()) == list(range(120))


def test_short_pages_and_no_total(spark, tmp_folder):
    records = [{"id": i} for i in range(120)]
    _record(tmp_folder, "issues", records, 50, short_at=50)
    got = read_pages(spark, f"file:{tmp_folder}", "issues", page_size=50, max_partitions=1)
    assert sorted(r.id for r in _records(got).collect()) == list(range(120))
    _record(tmp_folder, "project", records, 50, total_key=None)
    got = read_pages(spark, f"file:{tmp_folder}", "project", total_key="none", page_size=50)
    assert sorted(r.id for r in _records(got).collect()) == list(range(120))


def test_pages_ending_before_the_total_raise(spark, tmp_folder):
    records = [{"id": i} for i in range(120)]
    _record(tmp_folder, "sla", records, 50, drop_after=60)
    with pytest.raises(Exception, match="ended at offset"):
        read_pages(spark, f"file:{tmp_folder}", "sla", page_size=50, max_partitions=1).collect()


def test_empty_endpoint_gives_no_rows(spark, tmp_folder):
    _record(tmp_folder, "search", [], 50)
    assert _records(read_pages(spark, f"file:{tmp_folder}", "search", page_size=50)).count() == 0


def test_oversized_pages_do_not_overlap_ranges(spark, tmp_folder):
    records = [{"id": i} for i in range(100)]
    os.makedirs(f"{tmp_folder}/wide")
    for start in range(0, 101):
        with open(f"{tmp_folder}/wide/{start}.json", "w") as out:
            json.dump({"total": 100, "values": records[start : start + 80]}, out)
    pages = read_pages(spark, f"file:{tmp_folder}", "wide", page_size=25, max_partitions=4)
    assert sorted(r.id for r in _records(pages).collect()) == list(range(100))


def test_landed_endpoint_feeds_the_page_jobs(spark, tmp_folder):
    import datetime as dt

    from tidemark.operators import pages as pg
    from tidemark.plans import api

    records = [{"id": i, "name": f"board {i}"} for i in range(70)]
    _record(tmp_folder, "board", records, 25)
    target = f"{tmp_folder}/landed"
    when = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    landed = api.land_endpoint(spark, f"file:{tmp_folder}", "board", target, run_id=7, page_size=25, fetched_at=when, max_partitions=3)
    assert landed.count() == 3
    check = pg.run_check(spark.read.parquet(target)).first()
    assert (check.run_id, check.expected, check.received, check.status) == (7, 70, 70, "COMPLETE")
    boards = api.complete_run_records(spark.read.parquet(target))
    assert boards.count() == 70


def test_records_added_after_the_first_answer_are_read(spark, tmp_folder):
    os.makedirs(f"{tmp_folder}/grown")
    for start in range(0, 80, 10):
        # Made-up server that still announces 40 of its 65 records.
        with open(f"{tmp_folder}/grown/{start if start < 70 else 65}.json", "w") as out:
            json.dump({"total": 40, "values": [{"id": i} for i in range(start, min(start + 10, 65))] if start < 70 else []}, out)
    pages = read_pages(spark, f"file:{tmp_folder}", "grown", page_size=10, max_partitions=3)
    assert sorted(r.id for r in _records(pages).collect()) == list(range(65))


def test_single_call_endpoints_are_asked_once(spark, tmp_folder):
    os.makedirs(f"{tmp_folder}/account")
    for start in (0, 2):
        with open(f"{tmp_folder}/account/{start}.json", "w") as out:
            json.dump({"values": [{"id": 1}, {"id": 2}]}, out)
    assert read_pages(spark, f"file:{tmp_folder}", "account", single="true").count() == 1
    with pytest.raises(Exception, match="repeats its page"):
        read_pages(spark, f"file:{tmp_folder}", "account").collect()


def test_neighbouring_pages_may_hold_equal_records(spark, tmp_folder):
    _record(tmp_folder, "tags", [{"id": 5}] * 30, 10)
    assert _records(read_pages(spark, f"file:{tmp_folder}", "tags", page_size=10, max_partitions=1)).count() == 30
    # A made-up server that always answers with its first page.
    for start in (0, 1):
        with open(f"{tmp_folder}/tags/{start}.json", "w") as out:
            json.dump({"startAt": 0, "values": [{"id": 1}]}, out)
    with pytest.raises(Exception, match="repeats its page"):
        read_pages(spark, f"file:{tmp_folder}", "tags", total_key="none").collect()
