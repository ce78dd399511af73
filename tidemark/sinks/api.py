"""Sending per-row updates to a REST API from executors.

``tidemark_api_update`` is a Python data source writer: each task sends
the ``(endpoint, payload)`` rows of its partition, so updates go out in
parallel and nothing is funnelled through the driver. Delivery is
at-least-once: a retried task sends its partition again, which is safe
for idempotent updates such as setting a field.

A ``file:`` base URL records the requests as JSON lines instead of sending
them (one file per task attempt), for dry runs and tests.
"""

from __future__ import annotations

import json
import os
import sys
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

# Ship this module's code with the writer, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class SentBatch(WriterCommitMessage):
    partition: int
    requests: int


class ApiUpdateWriter(DataSourceWriter):
    def __init__(self, options: dict[str, str]):
        self.base_url = options["base_url"].rstrip("/")
        self.method = options.get("method", "PUT")
        self.auth = options.get("authorization")
        self.timeout = float(options.get("timeout", "30"))

    def _record(self, rows, partition: int, attempt: int) -> int:
        folder = urllib.parse.urlparse(self.base_url).path
        os.makedirs(folder, exist_ok=True)
        sent = 0
        with open(os.path.join(folder, f"part-{partition:05d}-attempt-{attempt}.jsonl"), "w", encoding="utf-8") as out:
            for row in rows:
                out.write(json.dumps({"method": self.method, "endpoint": row.endpoint, "payload": json.loads(row.payload)}) + "\n")
                sent += 1
        return sent

    def _send(self, rows) -> int:
        sent = 0
        for row in rows:
            request = urllib.request.Request(
                f"{self.base_url}/{row.endpoint}",
                data=row.payload.encode("utf-8"),
                method=self.method,
                headers={"Content-Type": "application/json", **({"Authorization": self.auth} if self.auth else {})},
            )
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                if response.status >= 300:
                    raise RuntimeError(f"{self.method} {row.endpoint} answered {response.status}")
            sent += 1
        return sent

    def write(self, iterator) -> SentBatch:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        partition = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        if self.base_url.startswith("file:"):
            return SentBatch(partition, self._record(iterator, partition, attempt))
        return SentBatch(partition, self._send(iterator))


class ApiUpdateDataSource(DataSource):
    """Write-only data source: one API update request per row."""

    @classmethod
    def name(cls) -> str:
        return "tidemark_api_update"

    def schema(self) -> str:
        return "endpoint string, payload string"

    def writer(self, schema, overwrite: bool) -> ApiUpdateWriter:
        return ApiUpdateWriter(self.options)


def record_updates(updates: DataFrame, path: str, method: str = "PUT") -> None:
    """Write the requests that would be sent as JSON lines, without sending them.

    A dry run for any file system the session can write to.
    """
    from pyspark.sql import functions as F

    updates.select(F.lit(method).alias("method"), "endpoint", "payload").write.mode("append").json(path)


def send_updates(updates: DataFrame, base_url: str, method: str = "PUT", authorization: str | None = None) -> None:
    """Send one request per ``(endpoint, payload)`` row, from the executors."""
    spark = updates.sparkSession
    spark.dataSource.register(ApiUpdateDataSource)
    writer = updates.select("endpoint", "payload").write.format(ApiUpdateDataSource.name()).mode("append").option("base_url", base_url).option("method", method)
    if authorization:
        writer = writer.option("authorization", authorization)
    writer.save()
