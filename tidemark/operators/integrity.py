"""Checksums, table digests and layer comparison.

Row checksums are computed per row in the JVM. Table digests are sums of
checksum slices, which are order-independent, sensitive to duplicates,
partially aggregated on the map side and constant in memory: a whole
table never lands in one task. Layer comparison joins one manifest row
per object, never per-row checksums.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.checksums import DIGEST_SLICES, checksum, checksum_slices
from tidemark.session import stored

STATUS_CHECKSUM_MISMATCH = "CHECKSUM_MISMATCH"
STATUS_ROW_COUNT_MISMATCH = "ROW_COUNT_MISMATCH"
STATUS_MISSING = "MISSING"
STATUS_MATCH = "MATCH"


def row_checksums(
    df: DataFrame,
    object_name: str,
    columns: Sequence[str] | None = None,
    mode: str = "concat",
    keep_columns: bool = True,
) -> DataFrame:
    """Add ``checksum`` and a constant ``object_name`` to every row.

    With ``keep_columns=False`` only ``object_name, checksum`` remain,
    which is what layer-wide checksum tables store.
    """
    out = df.withColumns({"checksum": checksum(df, columns, mode), "object_name": F.lit(object_name)})
    if keep_columns:
        return out
    return out.select("object_name", "checksum")


def layer_checksums(objects: Mapping[str, DataFrame], columns: Sequence[str] | None = None, mode: str = "concat") -> DataFrame:
    """``object_name, checksum`` for every row of every object of a layer."""
    parts = [row_checksums(df, name, columns, mode, keep_columns=False) for name, df in sorted(objects.items())]
    if not parts:
        raise ValueError("a layer needs at least one object")
    return reduce(DataFrame.unionByName, parts)


def _digest_aggregates() -> list:
    slices = checksum_slices(F.col("checksum"))
    return [F.count(F.lit(1)).alias("row_count")] + [
        F.coalesce(F.sum(s), F.lit(0).cast(T.DecimalType(38, 0))).alias(f"_s{i}") for i, s in enumerate(slices)
    ]


def _digest_column(n_slices: int) -> F.Column:
    parts = [F.col("row_count").cast("string")] + [F.col(f"_s{i}").cast("string") for i in range(n_slices)]
    return F.sha2(F.concat_ws("|", *parts), 256)


def object_digest(checksums: DataFrame, object_name: str) -> DataFrame:
    """One manifest row for one object's checksums, also when it is empty.

    A global aggregate always yields a row, so an empty table gets
    ``row_count`` 0 and the digest of zero sums.
    """
    agg = checksums.agg(*_digest_aggregates())
    n = len(agg.columns) - 1
    return agg.select(
        F.lit(object_name).alias("object_name"),
        _digest_column(n).alias("digest"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def layer_manifest(checksums: DataFrame, object_names: Sequence[str]) -> DataFrame:
    """Manifest ``object_name, digest, row_count`` of a layer's checksum table.

    Objects listed but without rows still get a row (count 0), so an
    emptied table is told apart from a missing one.
    """
    spark = checksums.sparkSession
    grouped = checksums.groupBy("object_name").agg(*_digest_aggregates())
    names = spark.createDataFrame([(n,) for n in object_names], "object_name string")
    zero = F.lit(0).cast(T.DecimalType(38, 0))
    filled = names.join(grouped, "object_name", "left").select(
        "object_name",
        F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
        *[F.coalesce(F.col(f"_s{i}"), zero).alias(f"_s{i}") for i in range(DIGEST_SLICES)],
    )
    n = len(filled.columns) - 2
    return filled.select(
        "object_name",
        _digest_column(n).alias("digest"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def manifests(checksums: DataFrame, objects: Sequence[tuple[str, str]]) -> DataFrame:
    """Manifests of several layers from one checksum table, in one aggregate.

    ``checksums`` has ``layer, object_name, checksum``; ``objects`` lists
    every ``(layer, object_name)`` so that empty objects get a row too.
    Returns ``layer, object_name, digest, row_count``.
    """
    spark = checksums.sparkSession
    grouped = checksums.groupBy("layer", "object_name").agg(*_digest_aggregates())
    listed = spark.createDataFrame(list(objects), "layer string, object_name string")
    zero = F.lit(0).cast(T.DecimalType(38, 0))
    filled = listed.join(grouped, ["layer", "object_name"], "left").select(
        "layer",
        "object_name",
        F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
        *[F.coalesce(F.col(f"_s{i}"), zero).alias(f"_s{i}") for i in range(DIGEST_SLICES)],
    )
    return filled.select("layer", "object_name", _digest_column(DIGEST_SLICES).alias("digest"), F.col("row_count").cast("bigint").alias("row_count"))


def join_layers(left: DataFrame, right: DataFrame, left_name: str = "bronze", right_name: str = "silver") -> DataFrame:
    """Full outer join of two manifests on ``object_name``, columns prefixed by layer."""
    lhs = left.select(
        "object_name",
        F.col("digest").alias(f"{left_name}_checksum"),
        F.col("row_count").alias(f"{left_name}_row_count"),
    )
    rhs = right.select(
        "object_name",
        F.col("digest").alias(f"{right_name}_checksum"),
        F.col("row_count").alias(f"{right_name}_row_count"),
    )
    return lhs.join(rhs, "object_name", "full_outer")


def classify_status(joined: DataFrame, left_name: str = "bronze", right_name: str = "silver", count_first: bool = False) -> DataFrame:
    """Status per object, first match wins.

    Checksums differ -> CHECKSUM_MISMATCH; counts differ ->
    ROW_COUNT_MISMATCH; one side absent -> MISSING; else MATCH. With
    ``count_first`` the count test runs before the checksum test.
    """
    lc, rc = F.col(f"{left_name}_checksum"), F.col(f"{right_name}_checksum")
    ln, rn = F.col(f"{left_name}_row_count"), F.col(f"{right_name}_row_count")
    tests = [(lc != rc, STATUS_CHECKSUM_MISMATCH), (ln != rn, STATUS_ROW_COUNT_MISMATCH)]
    if count_first:
        tests.reverse()
    status = F.when(tests[0][0], tests[0][1]).when(tests[1][0], tests[1][1])
    status = status.when(lc.isNull() | rc.isNull(), STATUS_MISSING).otherwise(STATUS_MATCH)
    return joined.select(
        "object_name",
        ln.cast("bigint").alias(f"{left_name}_row_count"),
        rn.cast("bigint").alias(f"{right_name}_row_count"),
        status.alias("status"),
    )


# Leading hex digits of a checksum that name its bucket: coarse buckets first, then
# finer ones inside those that differ.
BUCKET_DIGITS = (3, 6)


def differing_buckets(sums: DataFrame, digits: int, left_name: str = "bronze") -> DataFrame:
    """Buckets of checksums, per object, that do not hold the same rows in both layers.

    Every task first adds up its own rows, so what is shuffled is one row per bucket and
    task. Rows of the left layer count up and those of the other count down: a bucket with
    equal rows ends at zero in all sums.
    """
    is_left = F.col("layer") == left_name
    totals = [F.sum(F.when(is_left, 1).otherwise(-1)).alias("_rows")]
    totals += [F.sum(F.when(is_left, part).otherwise(-part)).alias(f"_s{i}") for i, part in enumerate(checksum_slices(F.col("checksum")))]
    grouped = sums.groupBy("object_name", F.substring("checksum", 1, digits).alias("_bucket")).agg(*totals)
    unequal = reduce(lambda a, b: a | b, [F.col(c) != 0 for c in grouped.columns[2:]])
    return grouped.filter(unequal).select("object_name", "_bucket")


def checksum_count_diff(sums: DataFrame, left_name: str = "bronze", right_name: str = "silver", digits: Sequence[int] = BUCKET_DIGITS) -> DataFrame:
    """Checksums whose number of occurrences differs between two layers.

    ``sums`` is a written table ``object_name, checksum, layer``; it is read once per step.
    Each step drops the buckets that are equal in both layers, so that only rows near a
    difference are compared one by one. Layers that differ everywhere are compared whole.
    """
    for n in digits:
        found = stored(differing_buckets(sums, n, left_name))
        sums = sums.withColumn("_bucket", F.substring("checksum", 1, n)).join(found, ["object_name", "_bucket"], "left_semi").drop("_bucket")
    counts = sums.groupBy("object_name", "checksum").agg(
        F.count_if(F.col("layer") == left_name).alias(f"{left_name}_rows"),
        F.count_if(F.col("layer") == right_name).alias(f"{right_name}_rows"),
    )
    return counts.filter(F.col(f"{left_name}_rows") != F.col(f"{right_name}_rows"))


def exact_row_diff(left: DataFrame, right: DataFrame, left_name: str = "bronze", right_name: str = "silver") -> DataFrame:
    """Distinct rows whose counts differ, compared on every column.

    Columns are matched by name. NULL equals only NULL and arrays are
    compared element by element, since rows are grouped on the values
    themselves, not on a rendering of them.
    """
    cols = sorted(left.columns)
    if sorted(right.columns) != cols:
        raise ValueError("both sides need the same column names")
    out_cols = list(left.columns)
    tagged = left.select(*out_cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*out_cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counts = tagged.groupBy(*out_cols).agg(F.sum("_l").alias("_b"), F.sum("_r").alias("_s"))
    return counts.filter(F.col("_b") != F.col("_s")).select(
        F.when(F.col("_b") > F.col("_s"), F.lit(left_name)).otherwise(F.lit(right_name)).alias("side"),
        F.abs(F.col("_b") - F.col("_s")).cast("bigint").alias("excess"),
        *out_cols,
    )


def key_diff(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Per key: 'removed', 'added' or 'changed', and which columns changed.

    Compares the sets of distinct rows per key without gathering a key's
    rows anywhere: each distinct row is tagged with the sides holding it,
    then per key only sums and one sample row per side are kept.
    ``changed_columns`` is filled when each side has exactly one distinct
    row for the key.
    """
    cols = list(left.columns)
    others = sorted(c for c in cols if c != key)
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    rows = tagged.groupBy(*cols).agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    packed = F.struct(*[F.col(f"`{c}`") for c in others])
    per_key = rows.groupBy(key).agg(
        F.sum("_l").alias("_ln"),
        F.sum("_r").alias("_rn"),
        F.sum(F.when(F.col("_l") != F.col("_r"), 1).otherwise(0)).alias("_odd"),
        F.first(F.when(F.col("_l") == 1, packed), ignorenulls=True).alias("_lrow"),
        F.first(F.when(F.col("_r") == 1, packed), ignorenulls=True).alias("_rrow"),
    )
    change = (
        F.when(F.col("_rn") == 0, F.lit("removed"))
        .when(F.col("_ln") == 0, F.lit("added"))
        .when(F.col("_odd") > 0, F.lit("changed"))
    )
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"_lrow.`{c}`").eqNullSafe(F.col(f"_rrow.`{c}`")), F.lit(c)) for c in others]),
        lambda x: x.isNotNull(),
    )
    single = (F.col("_ln") == 1) & (F.col("_rn") == 1)
    return (
        per_key.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select(
            key,
            "change",
            F.when((F.col("change") == "changed") & single, diffs).alias("changed_columns"),
        )
    )


def column_profile(df: DataFrame, layer: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column, one pass.

    Each column's distinct count is computed from a separate exact
    ``count(DISTINCT)``; Spark plans them together with one expand.
    """
    names = list(columns) if columns is not None else list(df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(names):
        aggs.append(F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}"))
        aggs.append(F.count_distinct(F.col(f"`{c}`")).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"), F.col(f"_d{i}").alias("distinct_values"))
                for i, c in enumerate(names)
            ]
        )
    )
    return wide.select(F.col("_rows").alias("rows"), stacked.alias("_c")).select(
        F.lit(layer).alias("layer"),
        F.col("_c.column_name").alias("column_name"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("_c.nulls").cast("bigint").alias("nulls"),
        F.col("_c.distinct_values").cast("bigint").alias("distinct_values"),
    )
