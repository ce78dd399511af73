"""Bronze/silver reconciliation jobs.

A layer is the set of tables in a tables folder named ``<layer>_<object>``
(for example ``bronze_accounts`` is object ``accounts`` of layer
``bronze``). The jobs checksum every row, reduce each object to a
manifest row (row count and an order-independent digest), and compare
the layers object by object; row-level diffs explain a mismatch.

Each job writes its targets under a run folder (``warehouse``), by
default a fresh folder in the cluster's shared folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import integrity
from tidemark.session import apply_defaults, new_run_folder, stored
from tidemark.sinks.tables import read_current, replace, write_json_copy
from tidemark.sinks.versions import append_version
from tidemark.sources.tables import read_table, tables_with_prefix

BRONZE = "bronze"
SILVER = "silver"

# Column order of the CRM account table in the bronze layer.
ACCOUNT_COLUMNS = (
    "account_id",
    "account_name",
    "domain",
    "country",
    "industry",
    "parent_account_id",
    "employees",
    "annual_revenue",
    "tags",
    "updated_at",
)


def layer_objects(spark: SparkSession, tables_dir: str, layer: str) -> dict[str, DataFrame]:
    """Object name -> DataFrame for every table of one layer.

    Tables named like checksum tables (``checksums_*``) are not objects.
    """
    found = tables_with_prefix(spark, tables_dir, f"{layer}_")
    return {name: spark.read.parquet(path) for name, path in found.items() if not name.startswith("checksums")}


def write_layer_checksums(objects: dict[str, DataFrame], target: str, mode: str = "concat") -> DataFrame:
    """Replace the layer's checksum table with ``object_name, checksum`` rows."""
    spark = next(iter(objects.values())).sparkSession
    replace(integrity.layer_checksums(objects, mode=mode), target)
    return read_current(spark, target)


def append_checksums(objects: dict[str, DataFrame], target: str, json_path: str | None = None, mode: str = "concat") -> None:
    """Append ``object_name, checksum`` rows to a layer's checksum table, with a JSON copy if it has a path."""
    sums = stored(integrity.layer_checksums(objects, mode=mode))
    append_version(sums, target)
    write_json_copy(sums, json_path)


MANIFEST_SCHEMA = "object_name string, digest string, row_count bigint"


def _hashed_columns(df: DataFrame, exclude: Sequence[str]) -> list[str] | None:
    """All columns but the excluded ones (for example audit stamps), or all."""
    return [c for c in df.columns if c not in set(exclude)] if exclude else None


def _layer_sums(objects: dict[str, DataFrame], mode: str, exclude: Sequence[str]) -> DataFrame:
    parts = [integrity.row_checksums(df, name, _hashed_columns(df, exclude), mode, keep_columns=False) for name, df in sorted(objects.items())]
    return reduce(DataFrame.unionByName, parts)


LAYER_SUMS_SCHEMA = "object_name string, checksum string, layer string"


def _write_layer_sums(spark: SparkSession, tables_dir: str, run: str, mode: str = "concat", exclude: Sequence[str] = ()) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Checksum both layers into one table, partitioned by layer; also list every layer's objects."""
    parts, listed = [], []
    for layer in (BRONZE, SILVER):
        objects = layer_objects(spark, tables_dir, layer)
        listed += [(layer, name) for name in sorted(objects)]
        if objects:
            parts.append(_layer_sums(objects, mode, exclude).withColumn("layer", F.lit(layer)))
    if not parts:
        return spark.createDataFrame([], LAYER_SUMS_SCHEMA), listed
    replace(reduce(DataFrame.unionByName, parts), f"{run}/checksums", partition_by=["layer"])
    return read_current(spark, f"{run}/checksums", LAYER_SUMS_SCHEMA), listed


def _manifests(spark: SparkSession, tables_dir: str, run: str, mode: str = "concat", exclude: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Reduce the checksums of both layers to a manifest each.

    The manifests are one table, partitioned by layer like that of the checksums.
    """
    sums, listed = _write_layer_sums(spark, tables_dir, run, mode, exclude)
    if listed:
        replace(integrity.manifests(sums, listed), f"{run}/manifest", partition_by=["layer"])
        written = read_current(spark, f"{run}/manifest", "object_name string, digest string, row_count bigint, layer string")
    else:
        written = spark.createDataFrame([], MANIFEST_SCHEMA + ", layer string")
    return {layer: written.filter(F.col("layer") == layer).select("object_name", "digest", "row_count") for layer in (BRONZE, SILVER)}


def reconcile_layers(
    spark: SparkSession,
    tables_dir: str,
    warehouse: str | None = None,
    count_first: bool = False,
    mode: str = "concat",
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Status per object between the bronze and silver layers.

    Steps: checksum each layer into its checksum table, reduce each to a
    manifest (one row per object), then join the manifests and classify:
    CHECKSUM_MISMATCH, ROW_COUNT_MISMATCH, MISSING or MATCH. Only
    manifest rows are joined, so the comparison's cost does not grow with
    table size beyond the single checksum scan. ``mode="strict"`` tells
    NULLs and separators apart; ``exclude`` leaves columns (such as load
    stamps that differ between layers by design) out of the checksums.
    """
    apply_defaults(spark)
    run = warehouse or new_run_folder(spark, "reconcile_layers")
    m = _manifests(spark, tables_dir, run, mode, exclude)
    report = integrity.classify_status(integrity.join_layers(m[BRONZE], m[SILVER]), count_first=count_first)
    replace(report, f"{run}/report")
    return read_current(spark, f"{run}/report")


def object_manifest(spark: SparkSession, tables_dir: str, warehouse: str | None = None, mode: str = "concat", exclude: Sequence[str] = ()) -> DataFrame:
    """Manifest rows ``layer, object_name, row_count, digest`` of both layers."""
    apply_defaults(spark)
    run = warehouse or new_run_folder(spark, "object_manifest")
    m = _manifests(spark, tables_dir, run, mode, exclude)
    parts = [df.select(F.lit(layer).alias("layer"), "object_name", "row_count", "digest") for layer, df in m.items()]
    return reduce(DataFrame.unionByName, parts)


def checksum_schema(spark: SparkSession, tables_dir: str, warehouse: str | None = None, json_path: str | None = None, layer: str = BRONZE) -> DataFrame:
    """Checksum every row of every table of one layer into its checksum table.

    The checksum table is dropped and rewritten. A JSON copy is written
    only when ``json_path`` is given.
    """
    apply_defaults(spark)
    run = warehouse or new_run_folder(spark, "checksum_schema")
    sums = write_layer_checksums(layer_objects(spark, tables_dir, layer), f"{run}/checksums_{layer}")
    write_json_copy(sums, json_path)
    return sums


def sink_json_copy(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append the bronze layer's row checksums to its checksum table, and land them as JSON files too.

    Returns what reading the JSON folder of this run back gives.
    """
    apply_defaults(spark)
    run = warehouse or new_run_folder(spark, "sink_json_copy")
    json_path = f"{run}/checksums_json/{uuid.uuid4().hex}"
    append_checksums(layer_objects(spark, tables_dir, BRONZE), f"{run}/checksums_{BRONZE}", json_path)
    return spark.read.schema("object_name string, checksum string").json(json_path)


def row_diff(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Row checksums that occur a different number of times per layer."""
    apply_defaults(spark)
    sums, _ = _write_layer_sums(spark, tables_dir, warehouse or new_run_folder(spark, "row_diff"))
    return integrity.checksum_count_diff(sums, BRONZE, SILVER)


def _accounts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    bronze = read_table(spark, tables_dir, "bronze_accounts").select(*ACCOUNT_COLUMNS)
    silver = read_table(spark, tables_dir, "silver_accounts").select(*ACCOUNT_COLUMNS)
    return bronze, silver


def row_diff_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact account rows that occur more often in one layer than the other."""
    apply_defaults(spark)
    bronze, silver = _accounts(spark, tables_dir)
    return integrity.exact_row_diff(bronze, silver)


def account_key_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account id: added, removed or changed in silver, and which columns."""
    apply_defaults(spark)
    bronze, silver = _accounts(spark, tables_dir)
    return integrity.key_diff(bronze, silver, "account_id")


def layer_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of each account column, both layers."""
    apply_defaults(spark)
    bronze, silver = _accounts(spark, tables_dir)
    return integrity.column_profile(bronze, BRONZE).unionByName(integrity.column_profile(silver, SILVER))


def accounts_silver_build(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the silver account table from bronze by upsert on account_id.

    The kept row per id has the latest ``updated_at``; rows tied on it are
    ordered column by column in table order (NULL lowest) and the greatest
    wins, so merging bronze in any order or in batches gives one table.
    """
    from tidemark.operators.latest import merge_latest

    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "accounts_silver_build")
    bronze = read_table(spark, tables_dir, "bronze_accounts").select(*ACCOUNT_COLUMNS)
    merged = merge_latest(bronze, f"{root}/silver_accounts", ["account_id"], ["updated_at", *ACCOUNT_COLUMNS])
    return merged.select(*ACCOUNT_COLUMNS)


def account_parent_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's ultimate parent, following parent links repeatedly.

    An account's parent comes from its bronze row with the latest
    ``updated_at`` (ties: greatest parent id). Outcomes are 'root',
    'dangling' (a parent that is not an account) and 'cycle'.
    """
    from tidemark.operators.graph import resolve_parents
    from tidemark.operators.latest import latest_per_key

    apply_defaults(spark)
    bronze = read_table(spark, tables_dir, "bronze_accounts").select("account_id", "parent_account_id", "updated_at")
    latest = latest_per_key(bronze, ["account_id"], ["updated_at", "parent_account_id"])
    links = latest.select(F.col("account_id").alias("id"), F.col("parent_account_id").alias("parent"))
    resolved = resolve_parents(links)
    return resolved.select(F.col("id").alias("account_id"), "ultimate_parent_id", "depth", "outcome")


def checksum_folders(spark: SparkSession, bronze_root: str, warehouse: str | None = None, mode: str = "concat") -> DataFrame:
    """Checksum every row of bronze objects stored as folders of mixed formats.

    Each child folder of ``bronze_root`` is one object, read in the format
    detected for it; the rows of all objects go to one checksum table
    (``object_name, checksum``).
    """
    from tidemark.sources.files import scan_folder
    from tidemark.sources.tables import list_folder

    apply_defaults(spark)
    run = warehouse or new_run_folder(spark, "checksum_folders")
    objects = {
        name: scan_folder(spark, f"{bronze_root.rstrip('/')}/{name}")
        for name, is_dir in list_folder(spark, bronze_root)
        if is_dir and not name.startswith(("_", "."))
    }
    return write_layer_checksums(objects, f"{run}/checksums_bronze", mode=mode)


# Reference SQL (DuckDB dialect) over the account tables registered as
# views under their own names.
_ACCOUNT_LIST = ", ".join(ACCOUNT_COLUMNS)

ROW_DIFF_STRICT_SQL = f"""
WITH tagged AS (
    SELECT {_ACCOUNT_LIST}, 1 AS b, 0 AS s FROM bronze_accounts
    UNION ALL
    SELECT {_ACCOUNT_LIST}, 0, 1 FROM silver_accounts
), counts AS (SELECT {_ACCOUNT_LIST}, sum(b) AS b, sum(s) AS s FROM tagged GROUP BY ALL)
SELECT CASE WHEN b > s THEN 'bronze' ELSE 'silver' END AS side, abs(b - s) AS excess, {_ACCOUNT_LIST}
FROM counts WHERE b <> s
"""

LAYER_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM {layer}_accounts"
    for layer in (BRONZE, SILVER)
    for c in ACCOUNT_COLUMNS
)

ACCOUNTS_SILVER_BUILD_SQL = f"""
SELECT {_ACCOUNT_LIST} FROM bronze_accounts
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST,
    {", ".join(f"{c} DESC NULLS LAST" for c in ACCOUNT_COLUMNS)}) = 1
"""

ACCOUNT_KEY_DIFF_SQL = f"""
WITH b AS (SELECT DISTINCT {_ACCOUNT_LIST} FROM bronze_accounts),
s AS (SELECT DISTINCT {_ACCOUNT_LIST} FROM silver_accounts),
only_b AS (SELECT * FROM b EXCEPT SELECT * FROM s),
only_s AS (SELECT * FROM s EXCEPT SELECT * FROM b),
nb AS (SELECT account_id, count(*) AS n FROM b GROUP BY 1),
ns AS (SELECT account_id, count(*) AS n FROM s GROUP BY 1),
keys AS (SELECT account_id FROM only_b UNION SELECT account_id FROM only_s)
SELECT k.account_id,
       CASE WHEN ns.n IS NULL THEN 'removed' WHEN nb.n IS NULL THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN nb.n = 1 AND ns.n = 1 THEN list_sort(list_filter([
            {", ".join(f"CASE WHEN x.{c} IS DISTINCT FROM y.{c} THEN '{c}' END" for c in sorted(ACCOUNT_COLUMNS) if c != "account_id")}
       ], lambda v: v IS NOT NULL)) END AS changed_columns
FROM keys k LEFT JOIN nb USING (account_id) LEFT JOIN ns USING (account_id)
LEFT JOIN b x ON x.account_id = k.account_id AND nb.n = 1
LEFT JOIN s y ON y.account_id = k.account_id AND ns.n = 1
"""
