"""Tests of a table's values, and the rows that fail them.

A test of a column is a condition that its value meets; NULL fails only the test that
forbids it. All of a table's column tests run in one pass. Whether whole rows repeat, and
whether values are known to another table, takes an aggregate each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored


@dataclass(frozen=True)
class ColumnTest:
    """``passes`` says if a value that isn't NULL is right; without it, NULL is what fails."""

    name: str
    column: str
    passes: Column | None = None

    @property
    def failed(self) -> Column:
        value = F.col(f"`{self.column}`")
        return value.isNull() if self.passes is None else value.isNotNull() & ~self.passes


def not_null(column: str) -> ColumnTest:
    return ColumnTest("not_null", column)


def whole_number(column: str) -> ColumnTest:
    """Only digits, no sign and no space."""
    return ColumnTest("whole_number", column, F.regexp_like(F.col(f"`{column}`"), F.lit(r"\A[0-9]+\z")))


def existing_date(column: str) -> ColumnTest:
    """A day of the calendar, written ``yyyy-MM-dd``."""
    value = F.col(f"`{column}`")
    return ColumnTest("date", column, F.regexp_like(value, F.lit(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")) & value.try_cast("date").isNotNull())


def accepted(column: str, values: Sequence[str]) -> ColumnTest:
    return ColumnTest("accepted", column, F.col(f"`{column}`").isin(*values))


def column_failures(rows: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """One row per failing row and test: the row, ``test``, ``column_name`` and ``times`` (1)."""
    found = [F.when(t.failed, F.struct(F.lit(t.name).alias("test"), F.lit(t.column).alias("column_name"), F.lit(1).cast("bigint").alias("times"))) for t in tests]
    return rows.select("*", F.inline(F.array_compact(F.array(*found))))


def repeat_failures(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows that repeat an earlier one in all ``columns``; ``times`` says how often.

    Repeats are counted, not listed, so a row that makes up much of a table is no more
    work than any other.
    """
    counts = rows.groupBy(*[F.col(f"`{c}`") for c in columns]).agg((F.count(F.lit(1)) - 1).alias("times")).filter("times > 0")
    return counts.select(*[F.col(f"`{c}`") for c in columns], F.lit("unique").alias("test"), F.lit("*").alias("column_name"), "times")


def unknown_failures(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Rows whose ``column`` is not a value of ``known``'s only column.

    Distinct values are looked up, not rows, so a value that many rows hold is looked up once.
    """
    value = F.col(f"`{column}`")
    values = rows.filter(value.isNotNull()).select(value.alias("_value")).distinct()
    unknown = stored(values.join(known.toDF("_value").distinct(), "_value", "left_anti"))
    failing = rows.join(unknown, value == F.col("_value"), "left_semi")
    return failing.select("*", F.lit("known").alias("test"), F.lit(column).alias("column_name"), F.lit(1).cast("bigint").alias("times"))


def failing_rows(rows: DataFrame, columns: Sequence[str], tests: Sequence[ColumnTest], known: dict[str, DataFrame]) -> DataFrame:
    """All failures of a table: its ``columns``, ``test``, ``column_name`` and ``times``."""
    rows = rows.select(*[F.col(f"`{c}`") for c in columns])
    parts = [column_failures(rows, tests), repeat_failures(rows, columns)]
    parts += [unknown_failures(rows, column, values) for column, values in known.items()]
    return reduce(DataFrame.unionByName, parts)


def summary(rows: DataFrame, failures: DataFrame, run: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows tested and failures for every ``(test, column_name)`` that was run, also those without."""
    counts = failures.groupBy("test", "column_name").agg(F.sum("times").alias("failures"))
    listed = rows.sparkSession.createDataFrame(list(run), "test string, column_name string")
    total = rows.agg(F.count(F.lit(1)).alias("rows"))
    filled = listed.join(counts, ["test", "column_name"], "left").crossJoin(total)
    return filled.select("test", "column_name", "rows", F.coalesce("failures", F.lit(0).cast("bigint")).alias("failures"))
