"""The issue history's current records as related flat tables."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.related import PART_SCHEMA, related_rows, typed_table
from tidemark.plans.issues import current_issue_rows
from tidemark.session import apply_defaults, new_run_folder
from tidemark.sinks.tables import read_current, replace
from tidemark.sources.tables import read_table

ISSUE_TABLE = "issue"


def table_folder(root: str, name: str) -> str:
    """Where a table is written; its name may hold characters that paths can't."""
    return f"{root}/tables/{quote(name, safe='')}"


def issue_tables(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Split the current issues into a table ``issue`` and one per array, each written with typed columns.

    Returns the rows of all tables as JSON. The written ones are read with
    ``read_current(spark, table_folder(warehouse, name))``.
    """
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "issue_tables")
    replace(related_rows(current_issue_rows(read_table(spark, tables_dir, "raw_issues")), ISSUE_TABLE), f"{root}/rows", partition_by=["table_name"])
    rows = read_current(spark, f"{root}/rows", PART_SCHEMA)
    # As many names as the records have arrays in their schema.
    for (name,) in rows.select("table_name").distinct().collect():
        replace(typed_table(rows.filter(F.col("table_name") == name)), table_folder(root, name))
    return rows.select("table_name", F.col("record_id").alias("issue_id"), "position", "value")
