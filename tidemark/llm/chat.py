"""Formatting logged chats, where each request logs the conversation so far again.

Such logs hold every conversation many times, as ever longer snapshots. A rolling
hash of each conversation's turns tells which snapshots are the beginning of a
longer one; only the longest are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def _turn_hash(seed: int) -> Column:
    """A turn's hash by its place in the conversation; nulls differ from empty texts."""
    parts = [F.lit(seed), F.col("_place"), F.col("role").isNull(), F.col("role"), F.lit(0), F.col("text").isNull(), F.col("text")]
    return F.xxhash64(*parts).cast("decimal(38,0)")


def _running(turns: DataFrame, values: dict[str, Column], block: int) -> DataFrame:
    """Add running sums over each conversation's turns; long conversations are summed in blocks of turns."""
    keys = ["conv_id", "_block"]
    turns = turns.withColumn("_block", F.floor(F.coalesce(F.col("turn"), F.lit(0)) / block))
    inside = Window.partitionBy(*keys).orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    local = turns.withColumns({name: F.sum(value).over(inside) for name, value in values.items()})
    sums = turns.groupBy(*keys).agg(*[F.sum(value).alias(f"_{name}") for name, value in values.items()])
    carried = sums.select(*keys, *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in values])
    joined = local.join(carried, keys)
    return joined.withColumns({name: F.col(name) + F.col(f"_{name}") for name in values}).drop("_block", *[f"_{name}" for name in values])


def longest_conversations(turns: DataFrame, block: int = 1024) -> DataFrame:
    """The turns of conversations that are no beginning of a longer one, each once.

    ``turns`` has ``conv_id, turn, role, text``. Returns these columns and ``place``, the
    turn's number from 1. Turns are ordered by ``turn`` (nulls first), then ``role`` and
    ``text``; repeated rows count once, and rows without ``conv_id`` belong to no
    conversation. Of equal conversations the one with the smallest id stays.
    """
    distinct = turns.select("conv_id", "turn", "role", "text").filter("conv_id is not null").distinct()
    placed = cut_lineage(_running(distinct, {"_place": F.lit(1)}, block))
    prefixes = _running(placed, {"_first": _turn_hash(1), "_second": _turn_hash(2)}, block)
    prefixes = cut_lineage(prefixes.select("conv_id", "_place", "_first", "_second"))
    lengths = prefixes.groupBy("conv_id").agg(F.max("_place").alias("_length"))
    marked = prefixes.join(lengths, "conv_id")
    hashes = ["_place", "_first", "_second"]
    whole = marked.filter("_place = _length").groupBy(*hashes).agg(F.min("conv_id").alias("conv_id"))
    begun = marked.filter("_place < _length").select(*hashes).distinct()
    return placed.join(whole.join(begun, hashes, "left_anti").select("conv_id"), "conv_id", "left_semi").withColumnRenamed("_place", "place")


def render(turns: DataFrame, block: int = 1024, part_chars: int = 1 << 20) -> DataFrame:
    """Render conversations as marked-up text: ``conv_id, part, n_turns, text``.

    A turn is ``<|role|>``, a line feed, its text and a line feed; a null role is
    written ``unknown`` and a null text is empty. A conversation is one row, or
    several ``part`` rows of about ``part_chars`` characters to be read in turn.
    """
    written = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n"))
    written = turns.withColumn("_written", written)
    measured = _running(written, {"_end": F.length("_written").cast("decimal(38,0)")}, block)
    part = F.floor((F.col("_end") - F.length("_written")) / part_chars).cast("bigint")
    grouped = measured.groupBy("conv_id", part.alias("part")).agg(F.sort_array(F.collect_list(F.struct("place", "_written"))).alias("_turns"))
    return grouped.select("conv_id", "part", F.size("_turns").alias("n_turns"), F.array_join(F.col("_turns._written"), "").alias("text"))
