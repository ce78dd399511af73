"""Tests of the published marts, run after each load.

A load keeps the delivered text as it is, so wrong values reach the marts. These tests
count them per field, and keep the rows concerned for whoever has to ask the vendor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import expectations as ex
from tidemark.operators.packs import INTENT, LEADS, PackSpec
from tidemark.plans.packs import INTENT_ROWS_SQL, LEAD_ROWS_SQL, PackTargets, ingest_pack
from tidemark.session import apply_defaults, new_run_folder
from tidemark.sinks.tables import read_current, replace
from tidemark.sources.tables import read_table

# The stages of a purchase that leads are delivered with.
BUYING_STAGES = ("Target", "Awareness", "Consideration", "Decision", "Purchase")


def column_tests(spec: PackSpec) -> list[ex.ColumnTest]:
    """What the fields of a mart must hold, by their names."""
    tests = [ex.not_null(c) for c in spec.columns]
    tests += [ex.whole_number(c) for c in spec.columns if c == "total" or c.endswith("_score")]
    tests += [ex.existing_date(c) for c in spec.columns if c in ("date", "date_researched")]
    return tests + [ex.accepted(c, BUYING_STAGES) for c in spec.columns if c == "buying_stage"]


def check_mart(mart: DataFrame, spec: PackSpec, account_ids: DataFrame, failures_path: str) -> DataFrame:
    """Test a mart's file fields, write the failing rows, and count them per test and field."""
    tests = column_tests(spec)
    known = {c: account_ids for c in spec.columns if c == "crm_account_id"}
    replace(ex.failing_rows(mart, spec.columns, tests, known), failures_path)
    run = [(t.name, t.column) for t in tests] + [("unique", "*")] + [("known", c) for c in known]
    return ex.summary(mart, read_current(mart.sparkSession, failures_path), run)


def mart_tests(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load both packs and test their marts: one row per mart, test and field.

    The failing rows of each mart are in ``<warehouse>/failures_<mart>``, with the test and
    field they failed. A row that repeats is there once, with the number of its repeats.
    """
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "mart_tests")
    listing, lines = read_table(spark, tables_dir, "drop_listing"), read_table(spark, tables_dir, "drop_lines")
    accounts = read_table(spark, tables_dir, "bronze_accounts").select("account_id")
    reports = []
    for spec in (INTENT, LEADS):
        targets = PackTargets(root, spec)
        mart = ingest_pack(spark, spec, listing, lines, targets)
        report = check_mart(mart, spec, accounts, f"{root}/failures_{targets.fact_view}")
        reports.append(report.select(F.lit(targets.fact_view).alias("mart"), "*"))
    return reduce(DataFrame.unionByName, reports)


# Reference SQL (DuckDB dialect) over the drop-folder and account tables registered as views.
_DIGITS = "NOT regexp_full_match({c}, '[0-9]+')"
_DATE = "NOT (regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast({c} AS DATE) IS NOT NULL)"
_STAGE = f"{{c}} NOT IN {BUYING_STAGES}"


def _tests_sql(view: str, rows: str, columns: tuple[str, ...], checks: list[tuple[str, str, str]]) -> str:
    fields = ", ".join(columns)
    one = "SELECT '{v}' AS mart, '{t}' AS test, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {w}) AS failures FROM ({r})"
    parts = [one.format(v=view, t="not_null", c=c, w=f"{c} IS NULL", r=rows) for c in columns]
    parts += [one.format(v=view, t=test, c=c, w=wrong.format(c=c), r=rows) for test, c, wrong in checks]
    parts.append(f"SELECT '{view}', 'unique', '*', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT {fields} FROM ({rows}))) FROM ({rows})")
    return " UNION ALL ".join(parts)


MART_TESTS_SQL = " UNION ALL ".join(
    [
        _tests_sql(
            "fact_intent",
            INTENT_ROWS_SQL,
            INTENT.columns,
            [
                ("whole_number", "total", _DIGITS),
                ("date", "date_researched", _DATE),
                ("known", "crm_account_id", "{c} NOT IN (SELECT account_id FROM bronze_accounts)"),
            ],
        ),
        _tests_sql(
            "fact_predictive_leads",
            LEAD_ROWS_SQL,
            LEADS.columns,
            [("whole_number", c, _DIGITS) for c in ("intent_score", "profile_fit_score", "contact_intent_score", "contact_profile_fit_score")]
            + [("date", "date", _DATE), ("accepted", "buying_stage", _STAGE)],
        ),
    ]
)
