"""Structured Streaming jobs: exactly-once file loads, merges and stateful de-duplication."""

from __future__ import annotations

import os

from oracle import duck, rows_of

from tidemark.operators.packs import INTENT
from tidemark.plans import api, issues
from tidemark.streaming import jobs


def _write(path, lines, mtime):
    with open(path, "w", newline="") as out:
        out.write("".join(line + "\n" for line in lines))
    os.utime(path, (mtime, mtime))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_issue_merge_stream_equals_batch_current(spark, sf001, tmp_folder):
    streamed = jobs.issue_changes_stream(spark, sf001, warehouse=f"{tmp_folder}/s")
    batch = issues.issues_current(spark, sf001, warehouse=f"{tmp_folder}/b")
    cols = ["id", "key", "status", "updated", "extract_date", "value"]
    assert rows_of(streamed.select(*cols).collect()) == rows_of(batch.select(*cols).collect())


def test_issue_merge_stream_in_batches_with_restart(spark, sf001, tmp_folder):
    source = f"{tmp_folder}/landing"
    history = spark.read.parquet(f"{sf001}/raw_issues.parquet")
    parts = history.randomSplit([0.3, 0.3, 0.4], seed=11)
    parts[0].write.parquet(f"{source}/raw_issues.parquet")
    jobs.issue_changes_stream(spark, source, warehouse=f"{tmp_folder}/w")
    for part in parts[1:]:
        part.write.mode("append").parquet(f"{source}/raw_issues.parquet")
        streamed = jobs.issue_changes_stream(spark, source, warehouse=f"{tmp_folder}/w", max_files_per_trigger=1)
    batch = issues.issues_current(spark, sf001, warehouse=f"{tmp_folder}/b")
    cols = ["id", "key", "status", "extract_date", "value"]
    assert rows_of(streamed.select(*cols).collect()) == rows_of(batch.select(*cols).collect())


def test_page_stream_equals_batch_records(spark, sf001, tmp_folder):
    streamed = jobs.api_pages_stream(spark, sf001, warehouse=tmp_folder)
    cols, expected = duck(sf001, api.EXTRACT_PAGE_RECORDS_SQL)
    positions = [cols.index("value")]
    assert rows_of(streamed.select(*cols).collect(), positions) == rows_of(expected, positions)
    errors = spark.read.parquet(f"{tmp_folder}/error_pages").count()
    assert errors == duck(sf001, "SELECT count(*) FROM api_pages WHERE NOT (http_status = 200 AND body IS NOT NULL)")[1][0][0]


def test_visitor_stream_keeps_first_fetch_per_visit(spark, sf001, tmp_folder):
    got = jobs.visitor_stream_dedup(spark, sf001, warehouse=tmp_folder).collect()
    _, expected = duck(
        sf001,
        f"SELECT visitor_id, last_visit, account_id, fetched_at FROM ({api.VISITOR_RECORDS_SQL}) WHERE visitor_id IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY visitor_id, last_visit ORDER BY fetched_at, page_id, position) = 1",
    )
    assert rows_of(got) == rows_of(expected)


def test_page_streams_across_restarts(spark, sf001, tmp_folder):
    from pyspark.sql import functions as F

    source = f"{tmp_folder}/landing"
    pages = spark.read.parquet(f"{sf001}/api_pages.parquet")
    cuts = ["2024-02-01", "2024-03-15"]
    parts = [
        pages.filter(F.col("fetched_at") < F.lit(cuts[0])),
        pages.filter((F.col("fetched_at") >= F.lit(cuts[0])) & (F.col("fetched_at") < F.lit(cuts[1]))),
        pages.filter(F.col("fetched_at") >= F.lit(cuts[1])),
    ]
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(f"{source}/api_pages.parquet")
        visitors = jobs.visitor_stream_dedup(spark, source, warehouse=f"{tmp_folder}/v", max_files_per_trigger=1)
        records = jobs.api_pages_stream(spark, source, warehouse=f"{tmp_folder}/p", max_files_per_trigger=1)
    _, expected_visitors = duck(
        sf001,
        f"SELECT visitor_id, last_visit, account_id, fetched_at FROM ({api.VISITOR_RECORDS_SQL}) WHERE visitor_id IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY visitor_id, last_visit ORDER BY fetched_at, page_id, position) = 1",
    )
    assert rows_of(visitors.collect()) == rows_of(expected_visitors)
    cols, expected_records = duck(sf001, api.EXTRACT_PAGE_RECORDS_SQL)
    positions = [cols.index("value")]
    assert rows_of(records.select(*cols).collect(), positions) == rows_of(expected_records, positions)


def test_repeated_and_broken_off_batches_add_only_what_is_missing(spark, tmp_folder):
    from pyspark.sql import functions as F

    from tidemark.streaming import landed

    def at(day):
        return F.lit(f"2024-01-{day:02d} 10:00:00").cast("timestamp")

    target, counted = f"{tmp_folder}/records", f"{tmp_folder}/counted"
    rows = [(1, 10, 0, '{"values":[{"a":1},{"a":2}]}'), (2, 10, 0, '{"values":[{"a":3}]}'), (3, 10, 50, '{"values":[]}')]
    pages = spark.createDataFrame(rows, "page_id bigint, run_id bigint, request_offset bigint, body string")
    pages = pages.select("*", F.lit("board").alias("endpoint"), at(9).alias("fetched_at"))
    landed.land_first_pages(pages, target, f"{tmp_folder}/lost")
    landed.land_first_pages(pages, target, counted)
    late = pages.withColumns({"page_id": F.col("page_id") + 10, "fetched_at": at(12), "body": F.lit('{"values":[{"a":9}]}')})
    for batch in (pages, late, pages.limit(0)):
        landed.land_first_pages(batch, target, counted)
    assert sorted((r.page_id, r.value) for r in spark.read.parquet(target).collect()) == [(1, '{"a":1}'), (1, '{"a":2}')]

    visits = f"{tmp_folder}/visits"
    seen = [("v", "2024-01-01 00:00:00", "first", 1, 0), ("v", "2024-01-01 00:00:00", "again", 1, 1), ("v", None, "none", 1, 2), ("w", None, "w", 2, 0)]
    records = spark.createDataFrame(seen, "visitor_id string, last_visit string, account_id string, page_id bigint, position int")
    records = records.withColumns({"last_visit": F.col("last_visit").cast("timestamp"), "fetched_at": at(9)})
    landed.land_first_visits(records.filter("visitor_id = 'v'"), visits)
    for batch in (records, records.withColumn("fetched_at", at(11)), records.limit(0)):
        landed.land_first_visits(batch, visits)
    assert sorted(r.account_id for r in spark.read.parquet(visits).collect()) == ["first", "none", "w"]
