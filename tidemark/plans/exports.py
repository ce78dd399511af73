"""Exports of tables as delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import apply_defaults, new_run_folder
from tidemark.sinks.tables import read_delimited, write_delimited
from tidemark.sources.tables import read_table

ACCOUNT_EXPORT_COLUMNS = ("account_id", "account_name", "domain", "country", "industry", "parent_account_id", "employees", "annual_revenue", "updated_at")


def sink_delimited(spark: SparkSession, tables_dir: str, warehouse: str | None = None, delimiter: str = "\t", single_file: bool = False) -> DataFrame:
    """Export bronze accounts as delimited text with a header, and read it back.

    Returns the export as read back with the same settings: every column
    as text, empty fields as NULL.
    """
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "sink_delimited")
    accounts = read_table(spark, tables_dir, "bronze_accounts").select(*ACCOUNT_EXPORT_COLUMNS)
    write_delimited(accounts, f"{root}/accounts_export", delimiter=delimiter, single_file=single_file)
    schema = ", ".join(f"{c} string" for c in ACCOUNT_EXPORT_COLUMNS)
    return read_delimited(spark, f"{root}/accounts_export", delimiter=delimiter, schema=schema)
