"""Comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import os
import decimal
import json
from collections import Counter

TABLES = ("drop_listing", "drop_lines", "file_ledger", "api_pages", "raw_issues", "bronze_accounts", "silver_accounts")


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    return value


def _json_value(text):
    if text is None:
        return None
    return json.dumps(json.loads(text), sort_keys=True)


def rows_of(values, json_positions=()) -> Counter:
    """Order-insensitive multiset of normalised rows; JSON columns by value."""
    out = Counter()
    for row in values:
        row = list(row)
        for i in json_positions:
            row[i] = _json_value(row[i])
        out[tuple(_norm(v) for v in row)] += 1
    return out


def duck(tables_dir: str, sql: str, tables=TABLES):
    """Run reference SQL in DuckDB over the tables registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{os.environ.get("ORACLE_TZ", "UTC")}'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, tables_dir: str, sql: str, json_columns=("value", "payload")):
    """The Spark result equals the reference SQL's, as multisets, column by column."""
    cols, expected = duck(tables_dir, sql)
    got = spark_df.select(*cols).collect()
    positions = [i for i, c in enumerate(cols) if c in json_columns]
    assert rows_of(got, positions) == rows_of(expected, positions)
