"""Row checksums, table digests, layer comparison and account jobs."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
from collections import Counter

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from tidemark.operators import integrity
from tidemark.plans import layers


def _double_text(x: float) -> str:
    """Shortest round-trip digits, in d.dE±n form outside [1e-3, 1e7)."""
    if x != 0 and (abs(x) >= 1e7 or abs(x) < 1e-3):
        d = decimal.Decimal(repr(x))
        sign, digits, exp = d.as_tuple()
        digits = list(digits)
        exp10 = exp + len(digits) - 1
        while len(digits) > 1 and digits[-1] == 0:
            digits.pop()
        mantissa = f"{digits[0]}." + ("".join(map(str, digits[1:])) or "0")
        return ("-" if sign else "") + mantissa + f"E{exp10}"
    text = repr(x)
    return text if "." in text else text + ".0"


def _value_texts(v):
    if v is None:
        return []
    if isinstance(v, list):
        return [t for e in v for t in _value_texts(e)]
    if isinstance(v, float):
        return [_double_text(v)]
    if isinstance(v, dt.datetime):
        text = v.strftime("%Y-%m-%d %H:%M:%S")
        if v.microsecond:
            text += "." + f"{v.microsecond:06d}".rstrip("0")
        return [text]
    return [str(v)]


def _python_checksum(row: dict) -> str:
    parts = [t for name in sorted(row) for t in _value_texts(row[name])]
    return hashlib.sha256("|".join(parts).encode("utf-8")).hexdigest()


def test_known_row_checksum(spark):
    df = spark.createDataFrame([("x", None, 1)], "a string, b string, c int")
    got = integrity.row_checksums(df, "t").first().checksum
    assert got == "12b2dcf367df3b4ade776d5727ccc2f03c45ca10e19a483c4c30336613e98d10"


def test_concat_collides_and_strict_does_not(spark):
    df = spark.createDataFrame([(None, "x"), ("x", None), ("a|b", "c"), ("a", "b|c")], "p string, q string")
    concat = [r.checksum for r in integrity.row_checksums(df, "t").collect()]
    strict = [r.checksum for r in integrity.row_checksums(df, "t", mode="strict").collect()]
    assert concat[0] == concat[1] and concat[2] == concat[3]
    assert len(set(strict)) == 4


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_checksums_match_python_rendering(spark, data_root, tables):
    path = f"{data_root}/{tables}"
    got = Counter(r.checksum for r in layers.checksum_schema(spark, path).collect())
    bronze = spark.read.parquet(f"{path}/bronze_accounts.parquet").collect()
    expected = Counter(_python_checksum(r.asDict()) for r in bronze)
    assert got == expected


def test_digest_ignores_order_and_partitioning_but_not_duplicates(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/orders.parquet")
    sums = integrity.row_checksums(orders, "orders", keep_columns=False)
    base = integrity.object_digest(sums, "orders").first()
    shuffled = integrity.object_digest(sums.repartition(7).orderBy(F.rand(3)), "orders").first()
    doubled = integrity.object_digest(sums.unionByName(sums.limit(1)), "orders").first()
    assert base.digest == shuffled.digest and base.row_count == shuffled.row_count
    assert doubled.digest != base.digest


def test_reconcile_statuses(spark, tmp_folder):
    def write(name, rows, schema="k int, v string"):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_folder}/{name}.parquet")

    write("bronze_same", [(1, "a"), (2, "b")])
    write("silver_same", [(2, "b"), (1, "a")])
    write("bronze_edit", [(1, "a")])
    write("silver_edit", [(1, "A")])
    write("bronze_short", [(1, "a"), (2, "b")])
    write("silver_short", [(1, "a")])
    write("bronze_empty", [])
    write("silver_empty", [])
    write("bronze_gone", [(1, "a")])
    write("silver_new", [(1, "a")])
    report = {r.object_name: r for r in layers.reconcile_layers(spark, tmp_folder, warehouse=f"{tmp_folder}/wh").collect()}
    assert report["same"].status == "MATCH"
    assert report["edit"].status == "CHECKSUM_MISMATCH"
    assert report["short"].status == "CHECKSUM_MISMATCH"
    assert (report["empty"].status, report["empty"].bronze_row_count, report["empty"].silver_row_count) == ("MATCH", 0, 0)
    assert (report["gone"].status, report["gone"].silver_row_count) == ("MISSING", None)
    assert (report["new"].status, report["new"].bronze_row_count) == ("MISSING", None)
    swapped = {r.object_name: r.status for r in layers.reconcile_layers(spark, tmp_folder, warehouse=f"{tmp_folder}/wh2", count_first=True).collect()}
    assert swapped["short"] == "ROW_COUNT_MISMATCH"


def test_reconcile_accounts(spark, sf001):
    rows = layers.reconcile_layers(spark, sf001).collect()
    assert [(r.object_name, r.bronze_row_count, r.silver_row_count, r.status) for r in rows] == [("accounts", 304, 300, "CHECKSUM_MISMATCH")]


def test_row_diff_matches_python(spark, sf001):
    def sums(name):
        return Counter(_python_checksum(r.asDict()) for r in spark.read.parquet(f"{sf001}/{name}.parquet").collect())

    b, s = sums("bronze_accounts"), sums("silver_accounts")
    expected = {(k, b[k], s[k]) for k in set(b) | set(s) if b[k] != s[k]}
    got = {(r.checksum, r.bronze_rows, r.silver_rows) for r in layers.row_diff(spark, sf001).collect()}
    assert got == expected


def test_row_diff_compares_only_rows_near_a_difference(spark, tmp_folder):
    from pyspark.sql import functions as F

    from tidemark.operators import integrity

    rows = spark.range(60_000).select(F.lit("o").alias("object_name"), F.sha2(F.col("id").cast("string"), 256).alias("checksum"), "id")
    left = rows.unionByName(rows.filter("id = 7"))
    right = rows.filter("id <> 9").unionByName(rows.filter("id = 11")).unionByName(rows.filter("id = 11"))
    sums = left.withColumn("layer", F.lit("bronze")).unionByName(right.withColumn("layer", F.lit("silver"))).drop("id")
    sums.write.parquet(f"{tmp_folder}/sums")
    sums = spark.read.parquet(f"{tmp_folder}/sums")
    got = {(r.checksum, r.bronze_rows, r.silver_rows) for r in integrity.checksum_count_diff(sums).collect()}
    ids = {r.id: r.checksum for r in rows.filter("id IN (7, 9, 11)").collect()}
    assert got == {(ids[7], 2, 1), (ids[9], 1, 0), (ids[11], 1, 3)}
    assert integrity.differing_buckets(sums, 3).count() == 3
    assert integrity.checksum_count_diff(sums.filter("layer = 'bronze'")).count() == 60_000
    assert integrity.checksum_count_diff(sums.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        ("row_diff_strict", "ROW_DIFF_STRICT_SQL"),
        ("layer_column_profile", "LAYER_COLUMN_PROFILE_SQL"),
        ("accounts_silver_build", "ACCOUNTS_SILVER_BUILD_SQL"),
        ("account_key_diff", "ACCOUNT_KEY_DIFF_SQL"),
    ],
)
def test_account_jobs_match_reference_sql(spark, data_root, tables, query, sql):
    path = f"{data_root}/{tables}"
    assert_same(getattr(layers, query)(spark, path), path, getattr(layers, sql))


def test_silver_build_is_order_independent(spark, sf001, tmp_folder):
    from tidemark.operators.latest import merge_latest

    bronze = spark.read.parquet(f"{sf001}/bronze_accounts.parquet").select(*layers.ACCOUNT_COLUMNS)
    order = ["updated_at", *layers.ACCOUNT_COLUMNS]
    halves = bronze.randomSplit([0.5, 0.5], seed=7)
    merge_latest(halves[1], f"{tmp_folder}/t", ["account_id"], order)
    batched = merge_latest(halves[0], f"{tmp_folder}/t", ["account_id"], order)
    whole = layers.accounts_silver_build(spark, sf001)
    def rows(df):
        return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())

    assert rows(batched.select(*layers.ACCOUNT_COLUMNS)) == rows(whole)


def _python_rollup(parents: dict) -> dict:
    out = {}
    for start in parents:
        seen, node, steps = {start}, start, 0
        while True:
            parent = parents[node]
            if parent is None:
                out[start] = (node, steps, "root")
                break
            if parent not in parents:
                out[start] = (node, steps, "dangling")
                break
            if parent in seen:
                out[start] = (None, None, "cycle")
                break
            seen.add(parent)
            node, steps = parent, steps + 1
    return out


def test_parent_rollup_on_made_up_chains(spark, tmp_folder):
    # Made-up hierarchy: a chain, a self-parent, a 3-cycle with a tail, a dangling link.
    links = {"a": None, "b": "a", "c": "b", "d": "c", "s": "s", "x": "y", "y": "z", "z": "x", "t": "x", "u": "missing", "v": "u"}
    rows = [(k, "n", None, None, None, p, None, None, None, dt.datetime(2024, 1, 1)) for k, p in links.items()]
    schema = "account_id string, account_name string, domain string, country string, industry string, parent_account_id string, employees long, annual_revenue double, tags array<string>, updated_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_folder}/bronze_accounts.parquet")
    got = {r.account_id: (r.ultimate_parent_id, r.depth, r.outcome) for r in layers.account_parent_rollup(spark, tmp_folder).collect()}
    assert got == _python_rollup(links)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_parent_rollup_matches_python(spark, data_root, tables):
    path = f"{data_root}/{tables}"
    bronze = spark.read.parquet(f"{path}/bronze_accounts.parquet").collect()
    latest = {}
    for r in bronze:
        key = (r.updated_at is not None, r.updated_at or dt.datetime.min, r.parent_account_id is not None, r.parent_account_id or "")
        if r.account_id not in latest or key > latest[r.account_id][0]:
            latest[r.account_id] = (key, r.parent_account_id)
    expected = _python_rollup({k: v[1] for k, v in latest.items()})
    got = {r.account_id: (r.ultimate_parent_id, r.depth, r.outcome) for r in layers.account_parent_rollup(spark, path).collect()}
    assert got == expected


def test_layer_without_tables_makes_every_object_missing(spark, tmp_folder):
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(f"{tmp_folder}/bronze_only.parquet")
    rows = layers.reconcile_layers(spark, tmp_folder, warehouse=f"{tmp_folder}/wh").collect()
    assert [(r.object_name, r.bronze_row_count, r.silver_row_count, r.status) for r in rows] == [("only", 1, None, "MISSING")]


def test_checksum_folders_of_mixed_formats(spark, tmp_folder):
    rows = [(1, "a", None), (2, "b|c", 2.5)]
    df = spark.createDataFrame(rows, "k long, v string, x double")
    df.write.parquet(f"{tmp_folder}/bronze/as_parquet")
    df.write.json(f"{tmp_folder}/bronze/as_json")
    df.write.options(header="true").csv(f"{tmp_folder}/bronze/as_csv")
    sums = layers.checksum_folders(spark, f"{tmp_folder}/bronze", warehouse=f"{tmp_folder}/wh").collect()
    by_object = {}
    for r in sums:
        by_object.setdefault(r.object_name, []).append(r.checksum)
    assert sorted(by_object) == ["as_csv", "as_json", "as_parquet"]
    expected = sorted(_python_checksum({"k": k, "v": v, "x": x}) for k, v, x in rows)
    assert sorted(by_object["as_parquet"]) == expected
    assert all(len(v) == 2 for v in by_object.values())


def test_reconcile_strict_mode_and_excluded_columns(spark, tmp_folder):
    spark.createDataFrame([(None, "x", "2024-01-01")], "p string, q string, loaded string").write.parquet(f"{tmp_folder}/bronze_t.parquet")
    spark.createDataFrame([("x", None, "2024-02-01")], "p string, q string, loaded string").write.parquet(f"{tmp_folder}/silver_t.parquet")
    loose = layers.reconcile_layers(spark, tmp_folder, warehouse=f"{tmp_folder}/a", exclude=["loaded"]).first().status
    strict = layers.reconcile_layers(spark, tmp_folder, warehouse=f"{tmp_folder}/b", mode="strict", exclude=["loaded"]).first().status
    stamped = layers.reconcile_layers(spark, tmp_folder, warehouse=f"{tmp_folder}/c").first().status
    assert (loose, strict, stamped) == ("MATCH", "CHECKSUM_MISMATCH", "CHECKSUM_MISMATCH")
