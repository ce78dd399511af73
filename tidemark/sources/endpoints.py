"""Reading many API endpoints at once, whatever way each one pages.

An endpoint is read in offset ranges that tasks follow side by side: from a range's start,
each next request goes to the offset plus the records received, until the range is full or
the list empty. Where an endpoint ends is not known before, as announced totals are often
wrong and some endpoints announce none. So ranges are asked for in waves. The first wave asks
for one range of every endpoint, which also tells the announced number; each later one covers
that number or doubles what was asked, for the endpoints that have not ended yet.

Every response is landed with its endpoint and offset. An endpoint that answers with an error
or without a record list, or ends before the number it announced, gives no records; the
others are unaffected.

Who answers is up to a server object: :class:`HttpServer` sends requests, and
:class:`RecordedServer` answers from a table of earlier responses.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_LISTS = ("issues", "results", "values")
# How offset and page length are called, by way of paging; sized endpoints choose their own length.
PARAMETERS = {"total": ("startAt", "maxResults"), "open": ("startAt", "maxResults"), "size": ("start", None), "single": (None, None)}

RESPONSES = "endpoint string, paging string, range_start bigint, range_end bigint, request_offset bigint, http_status int, body string, received bigint"
BODY = "struct<total: bigint, size: bigint, issues: array<string>, results: array<string>, values: array<string>>"


def record_count(status: int, body: str | None) -> int | None:
    """The length of a response's record list; None if it has no such list."""
    try:
        page = json.loads(body) if status == 200 and body else None
    except ValueError:
        return None
    lists = [page[key] for key in RECORD_LISTS if isinstance(page.get(key), list)] if isinstance(page, dict) else []
    return len(lists[0]) if lists else None


def follow(answer: Callable[[int], tuple[int, str | None]], start: int, end: int, single: bool = False) -> Iterator[tuple[int, int, str | None, int | None]]:
    """Offset, status, body and record count of each response of one range."""
    while start < end:
        status, body = answer(start)
        received = record_count(status, body)
        yield start, status, body, received
        if not received or single:
            return
        start += received


def _rows(found: list[tuple]) -> pa.RecordBatch:
    names = ["endpoint", "paging", "range_start", "range_end", "request_offset", "http_status", "body", "received"]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int64()]
    columns = zip(*found, strict=True) if found else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


class HttpServer:
    """Answers by GET requests to ``base_url/endpoint``.

    ``query`` is added to every request unparsed, for example a filter or a field list.
    Responses that ask to try again later (429, 502, 503, 504) and broken connections are
    tried ``tries`` times, waiting twice as long each time.
    """

    def __init__(self, base_url: str, page_size: int = 50, query: str = "", authorization: str | None = None, timeout: float = 60, tries: int = 4, wait: float = 1, tasks: int = 64) -> None:
        self.base_url, self.page_size, self.query, self.timeout = base_url.rstrip("/"), page_size, query, timeout
        self.headers = {"Accept": "application/json"} | ({"Authorization": authorization} if authorization else {})
        self.tries, self.wait, self.tasks = tries, wait, tasks

    def url(self, endpoint: str, paging: str, offset: int) -> str:
        values = zip(PARAMETERS[paging], (offset, self.page_size), strict=True)
        query = "&".join(filter(None, [urllib.parse.urlencode({name: value for name, value in values if name}), self.query]))
        return f"{self.base_url}/{endpoint.strip('/')}" + (f"?{query}" if query else "")

    def get(self, url: str) -> tuple[int, str | None]:
        for attempt in range(1, self.tries + 1):
            try:
                with urllib.request.urlopen(urllib.request.Request(url, headers=self.headers), timeout=self.timeout) as response:
                    return response.status, response.read().decode("utf-8")
            except urllib.error.HTTPError as error:
                status, body = error.code, error.read().decode("utf-8", "replace")
            except OSError as error:
                status, body = 503, str(error)
            if status not in (429, 502, 503, 504) or attempt == self.tries:
                break
            time.sleep(self.wait * 2 ** (attempt - 1))
        return status, body

    def answer(self, ranges: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for r in batch.to_pylist():
                    name = (r["endpoint"], r["paging"], r["range_start"], r["range_end"])
                    ask = lambda offset, r=r: self.get(self.url(r["endpoint"], r["paging"], offset))
                    for response in follow(ask, r["range_start"], r["range_end"], r["paging"] == "single"):
                        yield _rows([(*name, *response)])

        return ranges.repartition(self.tasks, "endpoint", "range_start").mapInArrow(run, RESPONSES)


class RecordedServer:
    """Answers from a table ``endpoint, request_offset, http_status, body`` of earlier responses.

    An offset without a response gets an empty list. Each range meets only the responses that
    were recorded inside it, so no task holds a whole endpoint.
    """

    def __init__(self, responses: DataFrame) -> None:
        self.responses = responses.select("endpoint", "request_offset", "http_status", "body")

    def answer(self, ranges: DataFrame) -> DataFrame:
        # Stored, as the endpoints may have been listed from the responses themselves.
        ranges = stored(ranges)
        length = ranges.select(F.max(F.col("range_end") - F.col("range_start"))).first()[0] or 1
        recorded = self.responses.withColumn("range_start", F.floor(F.col("request_offset") / length) * length)
        recorded = recorded.join(ranges.select("endpoint", "range_start"), ["endpoint", "range_start"], "left_semi")

        def run(asked: pa.Table, held: pa.Table) -> pa.Table:
            answers = {r["request_offset"]: (r["http_status"], r["body"]) for r in held.to_pylist()}
            found = []
            for r in asked.to_pylist():
                name = (r["endpoint"], r["paging"], r["range_start"], r["range_end"])
                ask = lambda offset: answers.get(offset, (200, '{"values": []}'))
                found += [(*name, *response) for response in follow(ask, r["range_start"], r["range_end"], r["paging"] == "single")]
            return pa.Table.from_batches([_rows(found)])

        return ranges.groupBy("endpoint", "range_start").cogroup(recorded.groupBy("endpoint", "range_start")).applyInArrow(run, RESPONSES)


def land_endpoints(endpoints: DataFrame, server: HttpServer | RecordedServer, target: str, range_length: int = 1000) -> DataFrame:
    """Read all ``endpoints`` (``endpoint``, ``paging``) to their ends and land every response under ``target``.

    ``paging`` is ``total``, ``size``, ``open`` (no number announced) or ``single`` (one
    request gets everything). Each wave of ranges is written as a whole before the next is
    planned, in a folder of its own. Returns the landed responses.
    """
    spark = endpoints.sparkSession
    first = endpoints.select("endpoint", "paging").distinct()
    ranges, wave = first.select("endpoint", "paging", F.lit(0).cast("bigint").alias("range_start"), F.lit(range_length).cast("bigint").alias("range_end")), 0
    while True:
        server.answer(ranges).write.parquet(f"{target}/wave={wave}")
        landed = spark.read.schema(RESPONSES).parquet(target)
        state = landed.groupBy("endpoint", "paging").agg(
            F.bool_or(F.coalesce(F.col("received") == 0, F.lit(True)) | (F.col("paging") == "single")).alias("ended"),
            (F.max("range_end") / range_length).cast("bigint").alias("asked"),
            F.max(_announced()).alias("announced"),
        )
        open_ = state.filter("not ended")
        if open_.isEmpty():
            return landed
        # The range after the announced number shows that there is no more.
        until = F.greatest(2 * F.col("asked") - 1, F.coalesce(F.floor(F.col("announced") / range_length), F.lit(0)))
        numbered = open_.select("endpoint", "paging", F.explode(F.sequence("asked", until)).alias("number"))
        ranges = numbered.select("endpoint", "paging", (F.col("number") * range_length).alias("range_start"), ((F.col("number") + 1) * range_length).alias("range_end"))
        wave += 1


def _announced():
    """The number of records that the first response of an endpoint announces."""
    body = F.from_json("body", BODY)
    return F.when(F.col("request_offset") == 0, F.coalesce(body["total"], body["size"]))


def endpoint_outcomes(landed: DataFrame) -> DataFrame:
    """One row per endpoint: ``announced``, ``received``, where it ``stops``, and its ``status``.

    An endpoint stops at its first response without records. ``failed`` means that this
    response is an error or has no record list, ``short`` that fewer records came than
    announced, ``complete`` that all is well.
    """
    stops = F.min(F.when(F.coalesce("received", F.lit(0)) == 0, F.struct("request_offset", F.col("received").isNull().alias("failed"))))
    ends = landed.groupBy("endpoint").agg(stops.alias("stop"), F.max(_announced()).alias("announced"))
    # Of a page that reaches into the next range only the part before it counts.
    taken = F.least("received", F.col("range_end") - F.col("request_offset"))
    taken = F.when(F.col("paging") == "single", F.col("received")).otherwise(taken)
    inside = F.col("stop").isNull() | (F.col("request_offset") < F.col("stop.request_offset"))
    sums = landed.select("endpoint", "paging", "request_offset", "range_end", "received").join(ends, "endpoint")
    sums = sums.groupBy("endpoint").agg(F.first("announced").alias("announced"), F.coalesce(F.sum(F.when(inside, taken)), F.lit(0)).alias("received"), F.first("stop").alias("stop"))
    status = F.when(F.col("stop.failed"), "failed").when(F.col("received") < F.col("announced"), "short").otherwise("complete")
    return sums.select("endpoint", "announced", "received", F.col("stop.request_offset").alias("stops"), status.alias("status"))


def endpoint_records(landed: DataFrame) -> DataFrame:
    """Every record of the complete endpoints: ``endpoint``, ``position`` from 0, and ``value``, its JSON."""
    complete = endpoint_outcomes(landed).filter("status = 'complete'").select("endpoint", "stops")
    pages = landed.filter("received > 0").join(complete, "endpoint").filter("stops is null or request_offset < stops")
    body = F.from_json("body", BODY)
    records = pages.select("endpoint", "paging", "request_offset", "range_end", F.posexplode(F.coalesce(body["issues"], body["results"], body["values"])).alias("place", "value"))
    position = F.col("request_offset") + F.col("place")
    return records.filter((position < F.col("range_end")) | (F.col("paging") == "single")).select("endpoint", position.alias("position"), "value")


class IncompleteEndpoints(ValueError):
    """Some endpoints ended early or gave no records."""


def require_complete(landed: DataFrame, shown: int = 20) -> None:
    """Raise for endpoints that are not complete, naming up to ``shown`` of them."""
    bad = endpoint_outcomes(landed).filter("status <> 'complete'").orderBy("endpoint").limit(shown).collect()
    if bad:
        raise IncompleteEndpoints("; ".join(f"{r.endpoint}: {r.status}, {r.received} of {r.announced} records" for r in bad))
