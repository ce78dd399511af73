"""Streaming jobs over landed tables, run to completion with ``availableNow``.

Each job keeps its progress in a checkpoint folder beside its target, so
running it again (after a stop, a failure or new data) continues where
it left off without repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.issues import current_columns
from tidemark.session import apply_defaults, new_run_folder
from tidemark.sinks.tables import read_or_none
from tidemark.streaming import landed


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def issue_changes_stream(spark: SparkSession, tables_dir: str, warehouse: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current issue table up to date from the issue history stream."""
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "issue_changes_stream")
    stream = landed.table_stream(spark, tables_dir, "raw_issues", max_files_per_trigger)
    _run(landed.start_issue_merge(stream, f"{root}/issues_current", f"{root}/_checkpoints/issues_current"))
    current = read_or_none(spark, f"{root}/issues_current")
    if current is None:
        return spark.createDataFrame([], "id bigint, key string, status string, updated timestamp, extract_date timestamp, value string")
    return current_columns(current)


def visitor_stream_dedup(spark: SparkSession, tables_dir: str, warehouse: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land visitor records from the page stream once per (visitor, last visit)."""
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "visitor_stream_dedup")
    pages = landed.table_stream(spark, tables_dir, "api_pages", max_files_per_trigger)
    _run(landed.start_first_visits(pages, f"{root}/visitors_first_seen", f"{root}/_checkpoints/visitors_first_seen"))
    out = read_or_none(spark, f"{root}/visitors_first_seen", landed.FIRST_FETCH_SCHEMA)
    if out is None:
        return spark.createDataFrame([], landed.FIRST_FETCH_SCHEMA)
    return out.select("visitor_id", "last_visit", "account_id", "fetched_at")


def api_pages_stream(spark: SparkSession, tables_dir: str, warehouse: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land records of good pages as they arrive, and error responses to a side table."""
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "api_pages_stream")
    pages = landed.table_stream(spark, tables_dir, "api_pages", max_files_per_trigger)
    _run(landed.start_parquet_sink(landed.error_page_stream(pages), f"{root}/error_pages", f"{root}/_checkpoints/error_pages"))
    again = landed.table_stream(spark, tables_dir, "api_pages", max_files_per_trigger)
    _run(landed.start_page_records(again, f"{root}/page_records", f"{root}/counted_pages", f"{root}/_checkpoints/page_records"))
    out = read_or_none(spark, f"{root}/page_records", landed.PAGE_RECORD_SCHEMA)
    if out is None:
        return spark.createDataFrame([], landed.PAGE_RECORD_SCHEMA)
    return out.select("page_id", "run_id", "endpoint", "position", "value")
