"""Keeping the latest version of each key, and merging batches by key.

``latest_per_key`` picks one row per key by an ordering. It takes the
greatest struct of the ordering columns followed by the others, so every
column travels once and Spark combines on the map side: a hot key is reduced
within each task before the shuffle and never gathered whole into one task.

``merge_latest`` is the upsert used for "current" tables: it combines the
stored rows of the keys a batch touches with the batch and keeps the
latest row per key. Because the choice depends only on the ordering,
merging in any order or in batches gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.versions import read_parts, version_parts, versions, write_parts

# Partition column of merged tables: a hash bucket of the merge keys.
BUCKET = "_key_bucket"
BUCKETS = 64


def key_bucket(keys: Sequence[str], buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(buckets)).cast("int")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest, NULL lowest.

    Rows that are equal in these are told apart by their other columns, so the
    choice never depends on how the input is split.
    """
    leading, placed = [], set(keys)
    for i, column in enumerate(order):
        if not isinstance(column, str):
            leading.append(column.alias(f"_order_{i}"))
        elif column not in placed:
            placed.add(column)
            leading.append(F.col(f"`{column}`"))
    others = [F.col(f"`{c}`") for c in df.columns if c not in placed]
    picked = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.max(F.struct(*leading, *others)).alias("_row"))
    return picked.select(*[F.col(f"`{c}`") if c in keys else F.col("_row").getField(c).alias(c) for c in df.columns])


def merge_latest(
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[Column | str],
    buckets: int = BUCKETS,
    within: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert ``batch`` into the table at ``path``; return the merged table.

    The table is partitioned into ``buckets`` by a hash of the keys, or of those in ``within``. A
    merge reads only the buckets the batch touches (partition pruning),
    reduces them with the batch to the latest row per key, and writes a
    version of the table that keeps the files of all other buckets. So a
    small batch does not rewrite a large table, and a failure leaves it as
    it was.
    """
    spark = batch.sparkSession
    bucket = key_bucket(within or keys, buckets)
    keyed = batch.withColumn(BUCKET, bucket)
    before = max(versions(spark, path), default=0)
    parts = version_parts(spark, path, before) if before else {}
    if parts:
        # One small integer per touched bucket reaches the driver, at most ``buckets``.
        touched = {f"{BUCKET}={r[0]}" for r in keyed.select(BUCKET).distinct().collect()}
        if not touched:
            return read_parts(spark, path, sorted(parts.values()), batch.schema)
        old = read_parts(spark, path, [folder for name, folder in sorted(parts.items()) if name in touched], batch.schema)
        batch = old.unionByName(batch)
    merged = latest_per_key(batch, keys, order).withColumn(BUCKET, bucket)
    # Rebalance on the bucket: about one file per bucket, while adaptive
    # execution still splits a bucket that grew too large for one task.
    merged = merged.hint("rebalance", BUCKET)
    write_parts(merged, path, BUCKET, parts, before + 1)
    return read_parts(spark, path, sorted(version_parts(spark, path).values()), batch.schema)
