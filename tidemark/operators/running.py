"""Running sums that stay distributed when one group is huge.

A plain ``sum() OVER (PARTITION BY g ORDER BY o)`` sends a whole group to
one task. Here rows are range partitioned on ``(g, o)`` so a big group is
cut into ordered slices; each slice sums its own rows, and a small table
of slice totals (one row per slice and group) gives each slice the carry
from the slices before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def running_sum(df: DataFrame, group: str, order: Sequence[str], value: str, out: str, slices: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``group`` up to
    and including this row in ``order`` (which must be unique per group)."""
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed so both branches below see the same slice boundaries.
    sliced = cut_lineage(df.repartitionByRange(n, group, *order).withColumn("_slice", F.spark_partition_id()))
    local_w = Window.partitionBy("_slice", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.withColumn("_local", F.sum(value).over(local_w))
    totals = sliced.groupBy(group, "_slice").agg(F.sum(value).alias("_slice_total"))
    carry_w = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.withColumn("_carry", F.coalesce(F.sum("_slice_total").over(carry_w), F.lit(0))).select(group, "_slice", "_carry")
    joined = local.join(carries, [group, "_slice"], "left")
    total = (F.col("_local") + F.col("_carry")).cast("bigint").alias(out)
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], total)
