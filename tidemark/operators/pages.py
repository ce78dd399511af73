"""Landed API responses: which pages count, their record lists, and run checks.

A landed page is a row ``page_id, run_id, endpoint, subscription,
request_offset, page_size, fetched_at, http_status, body``. A page
*counts* when it is a 200 response with a body and it is the smallest
``page_id`` among the run's pages at the same ``request_offset`` (a page
stored twice counts once).

Bodies are parsed once with ``from_json`` against a schema that declares
each record list as ``array<string>``: Spark then hands back every record
as its own JSON text (null fields kept), so records are split without
knowing their shape and without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.running import running_sum
from tidemark.session import stored

# The envelope fields read from any page body; records stay JSON text.
BODY_SCHEMA = (
    "struct<startAt: bigint, maxResults: bigint, total: bigint, size: bigint, start: bigint, "
    "values: array<string>, issues: array<string>, results: array<string>>"
)

# Endpoint -> key of its record list; any other endpoint uses "values".
RECORD_KEYS = {"search": "issues", "account": "results", "visitor": "results"}
DEFAULT_RECORD_KEY = "values"


def record_key(endpoint: Column) -> Column:
    """The record-list key of an endpoint."""
    out = None
    for ep, key in RECORD_KEYS.items():
        out = F.when(endpoint == ep, key) if out is None else out.when(endpoint == ep, key)
    return out.otherwise(DEFAULT_RECORD_KEY)


def is_good(pages: DataFrame) -> Column:
    return (F.col("http_status") == 200) & F.col("body").isNotNull()


def counted_pages(pages: DataFrame) -> DataFrame:
    """Good pages, one per (run, request offset): the smallest page id.

    Surplus copies are found on their ids alone and stored. They are few, so
    Spark, which then knows their size, can drop them without moving any body.
    """
    good = pages.filter(is_good(pages))
    copies = Window.partitionBy("run_id", "request_offset").orderBy("page_id")
    numbered = good.select("page_id", F.rank().over(copies).alias("_copy"))
    surplus = stored(numbered.filter(F.col("_copy") > 1).select("page_id"))
    return good.join(surplus, "page_id", "left_anti")


def with_records(pages: DataFrame) -> DataFrame:
    """Add ``records`` (the endpoint's record list as JSON texts, NULL when
    missing), ``total`` and ``size`` parsed from the body."""
    parsed = F.from_json(F.col("body"), BODY_SCHEMA)
    ep = F.col("endpoint")
    records = F.when(ep == "search", parsed["issues"]).when(ep.isin("account", "visitor"), parsed["results"]).otherwise(parsed["values"])
    return pages.withColumns({"records": records, "total": parsed["total"], "size": parsed["size"]})


def page_records(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "run_id", "endpoint")) -> DataFrame:
    """One row per record on each page: ``*keep, position, value``."""
    parsed = with_records(pages)
    return parsed.select(*keep, F.posexplode("records").alias("position", "value")).withColumn("position", F.col("position").cast("int"))


def page_facts(pages: DataFrame) -> DataFrame:
    """What checks need of every counted page, as a few numbers.

    Bodies are parsed where they are read; only the numbers are shuffled to
    let the smallest page id of each (run, request offset) count.
    """
    parsed = with_records(pages.filter(is_good(pages))).select(
        "run_id",
        "request_offset",
        F.struct(
            "page_id",
            "endpoint",
            "fetched_at",
            "total",
            "size",
            F.coalesce(F.size("records"), F.lit(0)).cast("bigint").alias("n_records"),
            F.col("records").isNull().alias("missing_list"),
        ).alias("_page"),
    )
    return parsed.groupBy("run_id", "request_offset").agg(F.min("_page").alias("_page")).select("run_id", "request_offset", "_page.*")


def run_summary(pages: DataFrame) -> DataFrame:
    """Per run: first page's total and size, received records, list checks.

    One aggregate over narrow per-page values, combined on the map side, so a
    run with very many pages is never gathered into one task.
    """
    first = F.struct("request_offset", "page_id")
    return page_facts(pages).groupBy("run_id").agg(
        F.first("endpoint").alias("endpoint"),
        F.min_by("total", first).alias("first_total"),
        F.min_by("size", first).alias("first_size"),
        F.sum("n_records").cast("bigint").alias("received"),
        F.count_if("missing_list").cast("bigint").alias("missing_list_pages"),
        F.count(F.lit(1)).cast("bigint").alias("counted_pages"),
        F.min("fetched_at").alias("extract_date"),
    )


def run_check(pages: DataFrame) -> DataFrame:
    """Per run: page counts by kind, expected vs received records, and a status.

    Status is the first of MALFORMED (a counted page lacks its record
    list), SHORT (fewer records than announced), EMPTY (none), COMPLETE.
    """
    all_pages = pages.groupBy("run_id").agg(
        F.first("endpoint").alias("endpoint"),
        F.first("subscription", ignorenulls=True).alias("subscription"),
        F.count(F.lit(1)).cast("bigint").alias("pages"),
        F.count_if(~is_good(pages)).cast("bigint").alias("error_pages"),
        F.count_if(is_good(pages)).cast("bigint").alias("_good"),
    )
    summary = run_summary(pages).drop("endpoint")
    joined = all_pages.join(summary, "run_id", "left")
    expected = F.when(F.col("endpoint") == "sla", F.col("first_size")).otherwise(F.col("first_total"))
    received = F.coalesce(F.col("received"), F.lit(0))
    missing = F.coalesce(F.col("missing_list_pages"), F.lit(0))
    status = (
        F.when(missing > 0, "MALFORMED")
        .when(received < expected, "SHORT")
        .when(received == 0, "EMPTY")
        .otherwise("COMPLETE")
    )
    return joined.select(
        "run_id",
        "endpoint",
        "subscription",
        "pages",
        "error_pages",
        (F.col("_good") - F.coalesce(F.col("counted_pages"), F.lit(0))).cast("bigint").alias("duplicate_pages"),
        missing.cast("bigint").alias("missing_list_pages"),
        expected.cast("bigint").alias("expected"),
        received.cast("bigint").alias("received"),
        status.alias("status"),
    )


def record_counts(pages: DataFrame) -> DataFrame:
    """Per counted page: its record count and the run's running offset.

    ``next_offset`` sums records over the run's counted pages at or below
    the page's request offset. The running sum is computed in two passes
    so a run with very many pages is split across tasks: pages are range
    partitioned by (run, offset), each task sums its own slice, and the
    slices' totals (one row per task and run) give each slice its carry.
    """
    counted = page_facts(pages).select("page_id", "run_id", "endpoint", "request_offset", F.col("n_records").alias("records"))
    return running_sum(counted, "run_id", ["request_offset", "page_id"], "records", "next_offset")
