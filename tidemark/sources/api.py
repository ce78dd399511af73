"""Reading a paged JSON API in parallel: the ``tidemark_paged_api`` data source.

One request (the probe) asks for the first page and the announced total.
The offset range up to the total is then cut into page-aligned ranges, one
per input partition, and each executor task pages through its own range,
advancing by the records each response actually holds (servers may return
fewer than asked) until the range is full. An endpoint that announces no
total is read by one task until an empty page. Every response becomes a
row ``page_offset, body`` (the JSON text), ready for the record splitting
in :mod:`tidemark.operators.pages`.

Failures are loud: a page without its record list, or pages that end
before the announced total, raise, so nothing partial is written
downstream. ``file:`` base URLs read recorded responses named
``<endpoint>/<offset>.json``, for tests and replays.

Options: ``base_url``, ``endpoint``, ``record_key`` (``values``),
``total_key`` (``total``; ``none`` when the endpoint reports no total),
``single`` (``true`` for an endpoint that answers everything in one call),
``offset_param`` (``startAt``), ``size_param`` (``maxResults``),
``page_size`` (50), ``max_partitions`` (64), ``query`` (extra query
string, passed through unparsed, for example a filter or a field list),
``authorization`` (header value).
"""

from __future__ import annotations

import json
import math
import sys
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Ship this module's code with the reader, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = "page_offset long, body string"


@dataclass
class OffsetRange(InputPartition):
    start: int
    end: int | None
    announced: int = 0


class PageFetcher:
    """GET one page by offset and length, from HTTP(S) or recorded files."""

    def __init__(self, options: dict[str, str]):
        self.base_url = options["base_url"].rstrip("/")
        self.endpoint = options["endpoint"].strip("/")
        self.offset_param = options.get("offset_param", "startAt")
        self.size_param = options.get("size_param", "maxResults")
        self.query = options.get("query", "")
        self.auth = options.get("authorization")
        self.timeout = float(options.get("timeout", "60"))

    def get(self, offset: int, size: int) -> tuple[str, dict]:
        if self.base_url.startswith("file:"):
            path = f"{urllib.parse.urlparse(self.base_url).path}/{self.endpoint}/{offset}.json"
            with open(path, encoding="utf-8") as f:
                text = f.read()
            return text, json.loads(text)
        params = {self.offset_param: offset, self.size_param: size}
        query = urllib.parse.urlencode(params) + (f"&{self.query}" if self.query else "")
        request = urllib.request.Request(f"{self.base_url}/{self.endpoint}?{query}", headers={"Accept": "application/json", **({"Authorization": self.auth} if self.auth else {})})
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            text = response.read().decode("utf-8")
        return text, json.loads(text)


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)
        self.record_key = options.get("record_key", "values")
        self.total_key = options.get("total_key", "total")
        self.page_size = int(options.get("page_size", "50"))
        self.single = options.get("single", "false").lower() == "true"
        self.max_partitions = int(options.get("max_partitions", "64"))

    def partitions(self):
        if self.total_key == "none" or self.single:
            return [OffsetRange(0, None)]
        _, probe = PageFetcher(self.options).get(0, self.page_size)
        total = int(probe.get(self.total_key) or 0)
        pages = max(1, math.ceil(total / self.page_size))
        per_part = math.ceil(pages / min(self.max_partitions, pages)) * self.page_size
        starts = range(0, pages * self.page_size, per_part)
        # The last range reads on until an empty page, as records may have been added since.
        return [OffsetRange(start, start + per_part if start != starts[-1] else None, total) for start in starts]

    def read(self, partition: OffsetRange):
        fetcher = PageFetcher(self.options)
        offset, before = partition.start, None
        while partition.end is None or offset < partition.end:
            size = self.page_size if partition.end is None else min(self.page_size, partition.end - offset)
            text, page = fetcher.get(offset, size)
            records = page.get(self.record_key) if isinstance(page, dict) else None
            if not isinstance(records, list):
                raise ValueError(f"page at offset {offset} of {fetcher.endpoint} has no '{self.record_key}' list")
            if len(records) > size and partition.end is not None:
                # More than asked would overlap the next range: keep what was asked.
                records = records[:size]
                page[self.record_key] = records
                text = json.dumps(page, ensure_ascii=False)
            if not records:
                if offset < partition.announced:
                    raise ValueError(f"{fetcher.endpoint} ended at offset {offset}, before the announced {partition.announced}")
                if not partition.announced:
                    # Without a total, the empty page is what shows that the pass is complete.
                    yield (offset, text)
                break
            said = page.get("startAt", page.get("start"))
            if said != offset if isinstance(said, int) else records == before:
                raise ValueError(f"{fetcher.endpoint} repeats its page at offset {offset}; does it page at all?")
            yield (offset, text)
            if self.single:
                break
            offset, before = offset + len(records), records


class PagedApiDataSource(DataSource):
    """Read-only data source: landed pages of one paged API endpoint."""

    @classmethod
    def name(cls) -> str:
        return "tidemark_paged_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> PagedApiReader:
        return PagedApiReader(self.options)


def read_pages(spark: SparkSession, base_url: str, endpoint: str, **options: str) -> DataFrame:
    """Landed pages ``page_offset, body`` of one endpoint, fetched in parallel."""
    spark.dataSource.register(PagedApiDataSource)
    reader = spark.read.format(PagedApiDataSource.name()).option("base_url", base_url).option("endpoint", endpoint)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
