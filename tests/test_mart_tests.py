"""Tests of mart values: counts against reference SQL, and the failing rows that are kept."""

from __future__ import annotations

import pytest
from oracle import assert_same

from tidemark.operators import expectations as ex
from tidemark.plans.mart_tests import MART_TESTS_SQL, mart_tests


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_counts_match_reference_sql(spark, data_root, tmp_folder, tables):
    report = mart_tests(spark, f"{data_root}/{tables}", tmp_folder)
    assert report.count() == 41
    assert_same(report, f"{data_root}/{tables}", MART_TESTS_SQL)


def test_failing_rows_are_kept_with_their_test(spark):
    values = [("1", "2024-02-29"), ("1", "2024-02-29"), ("1", "2024-02-29"), ("1\n", "2023-02-29"), ("-2", "2024-1-05"), (None, None), ("", "x")]
    rows = spark.createDataFrame(values, "n string, d string")
    tests = [ex.not_null("n"), ex.whole_number("n"), ex.existing_date("d")]
    known = {"n": spark.createDataFrame([("1",), ("1",), (None,)], "k string")}
    failures = ex.failing_rows(rows, ["n", "d"], tests, known)
    got = {(r.test, r.column_name, r.n, r.times) for r in failures.collect()}
    assert got == {
        ("not_null", "n", None, 1),
        *[("whole_number", "n", n, 1) for n in ("1\n", "-2", "")],
        *[("date", "d", n, 1) for n in ("1\n", "-2", "")],
        *[("known", "n", n, 1) for n in ("1\n", "-2", "")],
        ("unique", "*", "1", 2),
    }
    counts = {(r.test, r.failures, r.rows) for r in ex.summary(rows, failures, [("unique", "*"), ("accepted", "n")]).collect()}
    assert counts == {("unique", 2, 7), ("accepted", 0, 7)}
