"""Jobs over everything that was landed as JSON, whichever service it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import json_text, pages as pg
from tidemark.session import apply_defaults, new_run_folder
from tidemark.sinks.tables import read_current, replace
from tidemark.sources.tables import read_table

# Where people are named in issues and in visitor responses.
ISSUE_PERSON = (("fields", "assignee", "accountId"), ("fields", "assignee", "displayName"))
VISITOR_PERSON = (("results", "[]", "visitorId"), ("results", "[]", "metadata", "agent", "email"))


def json_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and type found in landed records, with its first and last day.

    A field that begins late, ends early or has two types is one that changed:
    flattening jobs and their targets need a look before the next load.
    """
    apply_defaults(spark)
    pages = pg.page_records(pg.counted_pages(read_table(spark, tables_dir, "api_pages")), keep=("endpoint", "fetched_at"))
    issues = read_table(spark, tables_dir, "raw_issues")
    records = pages.select(F.col("endpoint").alias("source"), F.to_date("fetched_at").alias("day"), "value").unionByName(
        issues.select(F.lit("raw_issues").alias("source"), F.to_date("extract_date").alias("day"), "value")
    )
    return json_text.field_days(records).groupBy("source", "path", "type").agg(
        F.sum("records").alias("records"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


def personal_data_mask(spark: SparkSession, tables_dir: str, warehouse: str | None = None, secret: str = "demo") -> DataFrame:
    """Copy raw issues and visitor responses with people masked, for development.

    Copies go to tables of their own; the landed tables are only read. Pass a secret
    of your own: who knows it can test guesses of a masked value.
    """
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "personal_data_mask")
    issues = read_table(spark, tables_dir, "raw_issues").select(
        F.lit("raw_issues").alias("source"),
        F.lit(None).cast("bigint").alias("page_id"),
        F.col("extract_date").alias("landed_at"),
        json_text.mask_fields(F.col("value"), ISSUE_PERSON, secret).alias("value"),
    )
    visitors = read_table(spark, tables_dir, "api_pages").filter(F.col("endpoint") == "visitor").select(
        F.lit("api_pages").alias("source"),
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("fetched_at").alias("landed_at"),
        json_text.mask_fields(F.col("body"), VISITOR_PERSON, secret).alias("value"),
    )
    copies = []
    for name, masked in (("masked_issues", issues), ("masked_visitor_pages", visitors)):
        replace(masked, f"{root}/{name}")
        copies.append(read_current(spark, f"{root}/{name}", masked.schema))
    return copies[0].unionByName(copies[1])
