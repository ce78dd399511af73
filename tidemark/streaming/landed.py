"""Streams over landed tables: issue history, visitor records and API pages.

A landed table is read as a file stream (new Parquet files as they
appear). Updates are merged into current tables per micro-batch.

Records that come again are dropped by looking into the target itself: it is
partitioned by the day of fetching, and a micro-batch reads the keys of the
last days only. What a batch adds depends on nothing but its rows and that
table, so a batch that is repeated after a crash adds just what is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.values import epoch_millis_to_timestamp
from tidemark.operators.latest import latest_per_key
from tidemark.operators.pages import BODY_SCHEMA, is_good, page_records
from tidemark.sinks.tables import append
from tidemark.sinks.versions import read_parts
from tidemark.sources.tables import list_folder, table_path


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of a tables folder as a stream of its Parquet files."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    is_folder = any(entry == f"{name}.parquet" and is_dir for entry, is_dir in list_folder(spark, tables_dir))
    if is_folder:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def start_issue_merge(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of issue history into the current issue table.

    The merge keeps the latest version per id, so replaying a batch after
    a restart changes nothing.
    """
    from tidemark.plans.issues import merge_issue_batch

    return _start_batches(stream, lambda batch: merge_issue_batch(batch, target), checkpoint, available_now)


def _start_batches(stream: DataFrame, land: Callable[[DataFrame], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Call ``land`` with every micro-batch; it may get one again after a crash."""
    writer = stream.writeStream.foreachBatch(lambda batch, _: land(batch)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def visitor_record_stream(pages: DataFrame) -> DataFrame:
    """Visitor records of good visitor pages in a stream of landed pages."""
    good = pages.filter((F.col("endpoint") == "visitor") & is_good(pages))
    records = good.select("page_id", "fetched_at", F.posexplode(F.from_json("body", BODY_SCHEMA)["results"]).alias("position", "value"))
    return records.select(
        F.get_json_object("value", "$.visitorId").alias("visitor_id"),
        epoch_millis_to_timestamp(F.get_json_object("value", "$.metadata.auto.lastvisit")).alias("last_visit"),
        F.get_json_object("value", "$.accountId").alias("account_id"),
        "fetched_at",
        "page_id",
        F.col("position").cast("int").alias("position"),
    ).filter(F.col("visitor_id").isNotNull())


FIRST_FETCH_SCHEMA = "visitor_id string, last_visit timestamp, account_id string, fetched_at timestamp"
PAGE_RECORD_SCHEMA = "page_id bigint, run_id bigint, endpoint string, position int, value string"
PAGE_KEY_SCHEMA = "run_id bigint, request_offset bigint"

# Partition column of the tables that streams land in.
DAY = "fetched_on"
STATE_DAYS = 7


def _landed_since(spark: SparkSession, path: str, first: DataFrame, schema: str, days: int) -> DataFrame:
    """Rows fetched at most ``days`` days before the earliest of ``first``, or later.

    Folders of earlier days are neither listed nor read.
    """
    since = first.agg(F.date_sub(F.min(DAY), days).cast("string")).first()[0]
    folders = [name for name, _ in list_folder(spark, path) if name.startswith(f"{DAY}=") and since and name >= f"{DAY}={since}"]
    return read_parts(spark, path, folders, schema)


def _not_landed(rows: DataFrame, landed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose keys no landed row has; NULL equals NULL."""
    there = landed.select(*[F.col(k).alias(f"_there_{k}") for k in keys])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_there_{k}")) for k in keys])
    return rows.join(there, same, "left_anti")


def _append_by_day(rows: DataFrame, path: str) -> None:
    append(rows.hint("rebalance", DAY), path, partition_by=[DAY])


def land_first_visits(records: DataFrame, target: str, days: int = STATE_DAYS) -> None:
    """Add the first-fetched record of each (visitor, last visit) that ``target`` doesn't have yet."""
    keys = ["visitor_id", "last_visit"]
    order = [-F.unix_micros("fetched_at"), -F.col("page_id"), -F.col("position")]
    firsts = latest_per_key(records, keys, order).select(*keys, "account_id", "fetched_at", F.to_date("fetched_at").alias(DAY)).persist()
    try:
        landed = _landed_since(records.sparkSession, target, firsts, FIRST_FETCH_SCHEMA, days)
        _append_by_day(_not_landed(firsts, landed, keys), target)
    finally:
        firsts.unpersist()


def land_first_pages(pages: DataFrame, target: str, counted: str, days: int = STATE_DAYS) -> None:
    """Add the records of the first good page at each run's offset to ``target``.

    ``counted`` lists the pages that were taken, also those without records. It is written
    last: a page that has records but isn't listed yet was landed by a batch that broke off.
    Only page numbers are compared and shuffled; bodies stay where they are read.
    """
    spark, keys = pages.sparkSession, ["run_id", "request_offset"]
    narrow = pages.select(*keys, "page_id", F.to_date("fetched_at").alias(DAY))
    firsts = latest_per_key(narrow, keys, [-F.col("page_id")]).persist()
    try:
        taken = _not_landed(firsts, _landed_since(spark, counted, firsts, PAGE_KEY_SCHEMA, days), keys)
        written = _landed_since(spark, target, firsts, "page_id bigint", days).distinct()
        bodies = pages.join(_not_landed(taken, written, ["page_id"]).select("page_id", DAY), "page_id")
        _append_by_day(page_records(bodies, keep=("page_id", "run_id", "endpoint", DAY)), target)
        _append_by_day(taken, counted)
    finally:
        firsts.unpersist()


def start_first_visits(pages: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land the visitor records of a stream of pages, each (visitor, last visit) once."""
    return _start_batches(visitor_record_stream(pages), lambda batch: land_first_visits(batch, target), checkpoint, available_now)


def start_page_records(pages: DataFrame, target: str, counted: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land the records of a stream of pages, each run's offset once."""
    good = pages.filter(is_good(pages)).select("page_id", "run_id", "endpoint", "request_offset", "fetched_at", "body")
    return _start_batches(good, lambda batch: land_first_pages(batch, target, counted), checkpoint, available_now)


def error_page_stream(pages: DataFrame) -> DataFrame:
    """Responses that are errors (status other than 200, or no body)."""
    return pages.filter(~is_good(pages))


def start_parquet_sink(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once (file sink log)."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
