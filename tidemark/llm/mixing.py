"""Mixing sources to target weights by drawing blocks of words.

The words of each source, taken in a fixed pseudorandom order of its documents,
form a stream that is cut into blocks of one length. Every output shard draws
how many blocks each source gives it; the draws together meet each source's
target. A source's n-th slot takes the n-th block of its own pseudorandom
permutation, going round again when the target is larger than the source. Slots
and documents are then joined by block index.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import WORD, widened
from tidemark.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICES = 4096

# Rows up to which the table of sources is sent to every task.
SMALL = 100_000


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> np.ndarray:
    """Share the total size by weight; what a source can't use, at ``most`` times its size, goes to the others."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    out, open_, left = np.zeros(len(sizes)), sizes > 0, sizes.sum()
    while open_.any():
        share = np.where(open_, left * weights / weights[open_].sum(), 0)
        over = open_ & (share > most * sizes)
        if not over.any():
            return np.where(open_, share, out)
        out[over] = most * sizes[over]
        left -= out[over].sum()
        open_ &= ~over
    return out


def stream_positions(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Add ``size`` (words) and ``start``, the words before this document in its source's stream.

    The stream's order is that of a hash of key and text, so it is the same in every
    run. The hash also cuts each source into slices: no task holds a whole source.
    """
    order = F.xxhash64(key, text)
    placed = documents.withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint"))
    placed = placed.withColumn("_order", order).withColumn("_slice", F.pmod("_order", F.lit(SLICES)))
    totals = placed.groupBy(F.col(source).alias("_source"), F.col("_slice").alias("_part")).agg(F.sum("size").alias("_sum"))
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_source", "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(source, "_slice").orderBy("_order", key).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_local", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = local.join(carried, F.col(source).eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_part")))
    return joined.withColumn("start", F.col("_local") + F.col("_before")).drop("_order", "_slice", "_local", "_source", "_part", "_before")


def plan(sizes: DataFrame, source: str = "source", weights: Sequence[float] = (1, 2, 3), most: float = 3.0, block: int = 1024) -> DataFrame:
    """One row per source: its size, target, block length, blocks and slots.

    Sources are put in order of their code points, nulls last, and take the weights
    in turn. The table has a row per source and is made on the driver. A source
    of under ``block`` squared words has shorter blocks, about ``block`` of them, so
    that whole blocks come near its target too.
    """
    found = sizes.groupBy(source).agg(F.sum("size")).collect()
    found.sort(key=lambda r: (r[0] is None, (r[0] or "").encode()))
    totals = [int(r[1]) for r in found]
    rows = []
    for i, (size, aim) in enumerate(zip(totals, targets(totals, [weights[i % len(weights)] for i in range(len(found))], most).tolist(), strict=True)):
        length = max(1, min(block, size // block))
        blocks = -(-size // length)
        rows.append((i, found[i][0], size, aim, length, blocks, min(round(aim / size * blocks), int(most * blocks)) if size else 0))
    sources = sizes.sparkSession.createDataFrame(rows, "source_no int, _source string, source_size bigint, target double, block_words bigint, blocks bigint, slots bigint")
    return F.broadcast(sources) if len(rows) <= SMALL else sources


def _shares(rng: np.random.Generator, left: np.ndarray, size: int) -> np.ndarray:
    """Draw ``size`` of the slots left, multinomially by what each source has left."""
    counts = np.zeros(len(left), np.int64)
    while short := size - int(counts.sum()):
        spare = left - counts
        counts += np.minimum(rng.multinomial(short, spare / spare.sum()), spare)
    return counts


def draw(sources: DataFrame, shards: int = 256, seed: int = 42) -> DataFrame:
    """The mixed corpus as ``shard``, ``source_no``, ``slot`` and ``block``, one row per block drawn.

    A shard's counts by source are a multinomial draw, given that all shards
    together use up each source's slots. Block ``slot`` of a source's permutation
    comes from a Feistel network over its block numbers.
    """
    rng = np.random.default_rng(seed)
    planned = sources.select("source_no", "blocks", "slots").orderBy("source_no").collect()
    left, used, runs = np.array([r.slots for r in planned], np.int64), np.zeros(len(planned), np.int64), []
    for shard in range(shards):
        counts = _shares(rng, left, int(left.sum()) // (shards - shard))
        runs += [(shard, r.source_no, r.blocks, int(used[i]), int(used[i] + counts[i])) for i, r in enumerate(planned) if counts[i]]
        used, left = used + counts, left - counts
    slots = sources.sparkSession.createDataFrame(runs, "shard int, source_no int, blocks bigint, first bigint, end bigint")
    for step in (1 << 16, 1):
        slots = slots.withColumn("first", F.explode(F.sequence(F.col("first"), F.col("end") - 1, F.lit(step).cast("bigint"))))
        slots = slots.withColumn("end", F.least("end", F.col("first") + step)).repartition("shard", "source_no", "first") if step > 1 else slots
    slots = slots.select("shard", "source_no", "blocks", F.col("first").alias("slot"))
    return slots.mapInArrow(lambda batches: _permuted(batches, seed), "shard int, source_no int, slot bigint, block bigint")


def _permuted(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        number, blocks, slot = (batch.column(c).to_numpy().astype(np.uint64) for c in ("source_no", "blocks", "slot"))
        block = permute(slot % np.maximum(blocks, 1), blocks, number + np.uint64(seed << 32))
        yield pa.RecordBatch.from_arrays([batch.column("shard"), batch.column("source_no"), batch.column("slot"), pa.array(block.astype(np.int64))], ["shard", "source_no", "slot", "block"])


def permute(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Map each index below its ``size`` to another one, a permutation for each seed.

    A four-round Feistel network permutes the next power of four; results past
    the size are fed back until they fall below it.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2).astype(float))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.copy(), np.ones(len(index), bool)
    while todo.any():
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for r in range(4):
            key = (right + seed[todo] * np.uint64(8) + np.uint64(r + 1)) * np.uint64(0x9E3779B97F4A7C15)
            key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((key ^ (key >> np.uint64(32))) & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo &= out >= size
    return out


def _named(positions: DataFrame, sources: DataFrame, source: str) -> DataFrame:
    return positions.join(sources, F.col(source).eqNullSafe(F.col("_source"))).drop("_source", "blocks", "slots")


def words_taken(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """How much of each document the mix takes: ``key``, ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` counts repeats and is at most ``most`` times the size. Null and
    blank texts have size 0 and give nothing; a null source is one of its own.
    Repeated rows count like different documents.
    """
    placed = stream_positions(documents.select(key, text, source), key, text, source)
    placed = cut_lineage(placed.select(key, source, "size", "start"))
    sources = plan(placed, source, weights, most)
    times = draw(sources).groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("_times"))
    named = _named(placed, sources, source)
    length, end = F.col("block_words"), F.col("start") + F.col("size")
    cut = named.filter("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((end - 1) / length))))
    share = F.least(end, (F.col("block") + 1) * length) - F.greatest(F.col("start"), F.col("block") * length)
    cut = cut.select("source_no", "block", "start", share.alias("_share"))
    taken = cut.join(times, ["source_no", "block"]).groupBy("source_no", "start").agg(F.sum(F.col("_share") * F.col("_times")).alias("taken"))
    joined = named.join(taken, ["source_no", "start"], "left")
    return joined.select(key, "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("bigint").alias("taken"))


def _cut(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut texts at the block bounds of their source; white space stays with the word before it."""
    for batch in batches:
        rows, blocks, texts = [], [], []
        spans = zip(*(batch.column(c).to_pylist() for c in ("start", "size", "block_words")), strict=True)
        for row, (start, size, length) in enumerate(spans):
            value = batch.column(text)[row].as_py()
            cuts = range((start // length + 1) * length - start, size, length)
            at = [0, *_word_starts(value, cuts), len(value)]
            rows += [row] * (len(at) - 1)
            blocks += range(start // length, start // length + len(at) - 1)
            texts += [value[a:b] for a, b in zip(at, at[1:], strict=False)]
        kept = batch.take(pa.array(rows, pa.int64()))
        kept = kept.set_column(kept.schema.get_field_index(text), text, pa.array(texts, pa.string()))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(blocks, pa.int64())], [*kept.schema.names, "block"])


def _word_starts(text: str, numbers: range) -> list[int]:
    """Where the words of these numbers begin."""
    if not numbers:
        return []
    starts = [m.start() for m in re.finditer(WORD, text)]
    return [starts[n] for n in numbers]


def mix(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """The mixed corpus: one row for each piece of a document in each block drawn.

    The columns of ``documents`` stay, with ``text`` holding the piece, and
    ``shard`` and ``slot`` say where its block lies in the mix. Texts without words
    are left out; an empty table gives an empty mix.
    """
    sizes = documents.select(source, F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).alias("size"))
    sources = plan(sizes, source, weights, most)
    columns = [F.col(f"`{c}`").alias(f"doc_{i}") for i, c in enumerate(documents.columns)]
    names = {c: f"doc_{i}" for i, c in enumerate(documents.columns)}
    placed = _named(stream_positions(documents.select(*columns), names[key], names[text], names[source]), sources, names[source]).filter("size > 0")
    placed = placed.drop("source_size", "target")
    cut = placed.mapInArrow(lambda batches: _cut(batches, names[text]), widened(placed.schema, "block bigint"))
    mixed = cut.join(draw(sources), ["source_no", "block"])
    return mixed.select(*[F.col(new).alias(old) for old, new in names.items()], "shard", "slot")
