"""Many endpoints read in one job, against a plain pager over the same answers."""

from __future__ import annotations

import json
import urllib.error

import duckdb
import pytest

from tidemark.plans.api import scan_api_pages
from tidemark.sources import endpoints
from tidemark.sources.endpoints import HttpServer, IncompleteEndpoints, RecordedServer, endpoint_outcomes, endpoint_records, follow, land_endpoints, require_complete


def plain_reading(rows):
    """Follow every endpoint from offset 0, one request after the other."""
    answers = {(e, o): (s, json.loads(b)) for e, _, o, s, b in rows}
    records = {}
    for endpoint, paging in {r[:2] for r in rows}:
        at, own, announced, failed = 0, [], None, False
        while True:
            status, body = answers.get((endpoint, at), (200, {"values": []}))
            found = next((body[k] for k in ("issues", "results", "values") if k in body), None) if status == 200 else None
            if at == 0:
                announced = body.get("total", body.get("size"))
            failed = found is None
            if not found:
                break
            own += found
            at += len(found)
            if paging == "single":
                break
        if not failed and len(own) >= (announced or 0):
            records |= {(endpoint, i): r for i, r in enumerate(own)}
    return records


@pytest.mark.parametrize("folder, length", [("sf0.01", 1000), ("odd", 10), ("sf0.01", 50)])
def test_recorded_endpoints(spark, data_root, folder, length):
    tables = f"{data_root}/{folder}"
    rows = duckdb.sql(f"select endpoint, paging, request_offset, http_status, body from '{tables}/api_recordings.parquet'").fetchall()
    found = scan_api_pages(spark, tables, range_length=length).collect()
    assert {(r.endpoint, r.position): json.loads(r.value) for r in found} == plain_reading(rows)
    assert len(found) == len({(r.endpoint, r.position) for r in found}) > 5000


def made_up_server(spark):
    page = lambda first, stop, **more: json.dumps({**more, "values": [{"id": i, "note": None} for i in range(first, stop)]})
    rows = [("long", "open", i, 200, page(i, i + 10)) for i in range(0, 230, 10)]
    rows += [("short", "total", i, 200, page(i, i + 10, total=35)) for i in (0, 10)]
    rows += [("grown", "size", i, 200, page(i, i + 10, size=5, start=i)) for i in (0, 10)]
    rows += [("broken", "total", 0, 200, page(0, 10, total=10)), ("broken", "total", 10, 502, "Bad gateway")]
    rows += [("no list", "open", 0, 200, '{"other": 1}'), ("not json", "open", 0, 200, "<html>"), ("none", "total", 0, 200, '{"total": 0, "issues": []}')]
    rows += [("once", "single", 0, 200, page(0, 70))]
    return spark.createDataFrame(rows, "endpoint string, paging string, request_offset long, http_status int, body string")


def test_bad_endpoints_leave_the_others_alone(spark, tmp_folder):
    answers = made_up_server(spark)
    landed = land_endpoints(answers.select("endpoint", "paging"), RecordedServer(answers), f"{tmp_folder}/landed", range_length=20)
    outcomes = {r.endpoint: (r.status, r.received) for r in endpoint_outcomes(landed).collect()}
    assert outcomes == {
        "long": ("complete", 230),
        "short": ("short", 20),
        "grown": ("complete", 20),
        "broken": ("failed", 10),
        "no list": ("failed", 0),
        "not json": ("failed", 0),
        "none": ("complete", 0),
        "once": ("complete", 70),
    }
    records = endpoint_records(landed).collect()
    assert sorted((r.endpoint, r.position) for r in records) == sorted((e, i) for e, n in (("long", 230), ("grown", 20), ("once", 70)) for i in range(n))
    assert {r.value for r in records if r.position == 7} == {'{"id":7,"note":null}'}
    with pytest.raises(IncompleteEndpoints, match="short: short, 20 of 35"):
        require_complete(landed)
    require_complete(landed.filter("endpoint in ('long', 'once')"))


def test_pages_longer_than_a_range_give_each_record_once(spark, tmp_folder):
    # A made-up server that answers any offset with up to 30 records of 100.
    rows = [("wide", "total", i, 200, json.dumps({"total": 100, "values": list(range(i, min(i + 30, 100)))})) for i in range(100)]
    answers = spark.createDataFrame(rows, "endpoint string, paging string, request_offset long, http_status int, body string")
    landed = land_endpoints(answers.select("endpoint", "paging"), RecordedServer(answers), f"{tmp_folder}/landed", range_length=20)
    assert sorted((r.position, r.value) for r in endpoint_records(landed).collect()) == [(i, str(i)) for i in range(100)]
    assert endpoint_outcomes(landed).first().received == 100


def test_no_endpoints(spark, tmp_folder):
    answers = made_up_server(spark).limit(0)
    assert endpoint_records(land_endpoints(answers, RecordedServer(answers), f"{tmp_folder}/landed")).count() == 0


def test_requests_carry_the_settings_of_their_way_of_paging():
    server = HttpServer("https://host/api/", page_size=25, query="jql=project%20%3D%20A")
    assert server.url("board/1/issue", "total", 50) == "https://host/api/board/1/issue?startAt=50&maxResults=25&jql=project%20%3D%20A"
    assert server.url("queue/1/sla", "size", 50) == "https://host/api/queue/1/sla?start=50&jql=project%20%3D%20A"
    assert HttpServer("https://host").url("/account", "single", 0) == "https://host/account"


def test_requests_are_tried_again_while_the_server_is_busy(monkeypatch):
    asked = []

    class Answer:
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *_):
            pass

        def read(self):
            return b'{"values": []}'

    def urlopen(request, timeout):
        asked.append(request.full_url)
        if len(asked) < 3:
            raise urllib.error.HTTPError(request.full_url, 429, "busy", {}, None) if len(asked) == 1 else ConnectionResetError("gone")
        return Answer()

    monkeypatch.setattr(endpoints.urllib.request, "urlopen", urlopen)
    server = HttpServer("https://host", wait=0)
    assert list(follow(lambda offset: server.get(server.url("a", "open", offset)), 0, 10)) == [(0, 200, '{"values": []}', 0)]
    assert len(asked) == 3
