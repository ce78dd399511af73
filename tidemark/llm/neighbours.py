"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are cut into halves, and each half is quantised with centroids of its own.
A pair of centroids is a cell, so few centroids make many fine cells. A query
visits cells in order of their summed distance, found with a heap, until they hold
enough vectors; these are then ranked by exact cosine.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null or empty, all numbers finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 15) -> np.ndarray:
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) in order of ``first[i] + second[j]``, found with a heap as they are asked for."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap = [(float(first[a[0]] + second[b[0]]), 0, 0)]
    done = [0] * len(a)  # of each row, the pairs already given
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        done[i] += 1
        if i + 1 < len(a) and done[i + 1] == j:
            heapq.heappush(heap, (float(first[a[i + 1]] + second[b[j]]), i + 1, j))
        if j + 1 < len(b) and (i == 0 or done[i - 1] > j + 1):
            heapq.heappush(heap, (float(first[a[i]] + second[b[j + 1]]), i, j + 1))


def _packed(rows: DataFrame, most: int, name: str) -> DataFrame:
    """Gather the rows of each cell into packs of about ``most`` vectors."""
    packs = rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / most).alias("_packs"))
    dealt = rows.join(packs, "cell").withColumn("_pack", F.pmod(F.xxhash64("id"), "_packs"))
    return dealt.groupBy("cell", "_pack").agg(F.collect_list(F.struct("id", "vector")).alias(name)).drop("_pack")


def _best(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """Each query's ``top`` nearest entries among the pairs of packs in a batch."""
    for batch in batches:
        found = []
        for queries, entries in zip(batch.column("queries"), batch.column("entries"), strict=True):
            (query_ids, q), (entry_ids, e) = ((p.field("id").to_numpy(), _unit(_matrix(p.field("vector")))) for p in (queries.values, entries.values))
            near = np.where(query_ids[:, None] == entry_ids, -np.inf, q @ e.T)
            least = np.partition(near, -top, axis=1)[:, -top] if near.shape[1] > top else np.full(len(q), -2.0)
            row, column = np.nonzero(near >= np.maximum(least - 1e-12, -2)[:, None])
            scores = (q[row] * e[column]).sum(axis=1)  # summed alike for equal vectors, so ties stay ties
            found.append((query_ids[row], entry_ids[column], scores))
        # Packs of one batch are reduced together, so few rows of a query are left to shuffle.
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        columns = [c[np.lexsort((columns[1], -columns[2], columns[0]))] for c in columns]
        first = np.arange(len(columns[0])) - np.searchsorted(columns[0], columns[0]) < top
        columns = [c[first] for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", top: int = 5, candidates: int = 8000, share: float = 0.6, sample: int = 20_000, seed: int = 42) -> DataFrame:
    """Each query's ``top`` nearest other rows by cosine: ``query_id, rank, vec_id, score``.

    ``queries`` is a condition that picks the query rows. All rows are indexed; the
    centroids are fitted on at most ``sample`` of them. A query ranks all vectors of
    the cells it visits and visits cells until they hold ``candidates`` vectors and that
    ``share`` of all. The defaults find over nine in ten true neighbours even among
    vectors without clusters; clustered ones need far fewer. Ties go to the smaller key. Vectors that are null, empty or zero,
    hold a null or non-finite number, or differ in length from most take no part.
    """
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"), queries.alias("asks")).filter(usable("vector")).filter("id is not null")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    out = "query_id bigint, rank int, vec_id bigint, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], out)
    rows = rows.filter(F.size("vector") == length.n)
    # Of equal vectors only the smallest keys can be among a query's nearest.
    alike = Window.partitionBy("vector").orderBy("id")
    index = rows.withColumn("_copy", F.row_number().over(alike)).filter(F.col("_copy") <= top + 1).drop("_copy")

    fitted = rows.select("vector", F.xxhash64("id").alias("_order")).orderBy("_order").limit(sample).toArrow().column("vector").combine_chunks()
    points, rng = _unit(_matrix(fitted)), np.random.default_rng(seed)
    total = rows.count()
    half, k = (length.n + 1) // 2, min(256, max(2, math.isqrt(total // 64)))
    centres = [_kmeans(points[:, :half], k, rng), _kmeans(points[:, half:], k, rng)]
    width = len(centres[1])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch.column("vector")))
                first, second = (_distances(u, c).argmin(axis=1) for u, c in zip((unit[:, :half], unit[:, half:]), centres, strict=True))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first * width + second)], [*batch.schema.names, "cell"])

    kind = rows.schema["vector"].dataType.simpleString()
    index = cut_lineage(index.select("id", "vector").mapInArrow(assign, f"id bigint, vector {kind}, cell bigint"))
    # At most 256 x 256 cells, whatever the number of vectors.
    held = {r.cell: r["count"] for r in index.groupBy("cell").count().collect()}
    enough = max(candidates, math.ceil(share * total))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(_matrix(batch.column("vector")))
            first, second = (_distances(u, c) for u, c in zip((unit[:, :half], unit[:, half:]), centres, strict=True))
            asking, visited = [], []
            for row in range(batch.num_rows):
                seen = 0
                for i, j in cells_by_distance(first[row], second[row]):
                    if n := held.get(i * width + j, 0):
                        asking.append(row)
                        visited.append(i * width + j)
                        seen += n
                        if seen >= enough:
                            break
            part = batch.take(pa.array(asking, pa.int64()))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(visited, pa.int64())], [*part.schema.names, "cell"])

    asked = cut_lineage(rows.filter("asks").select("id", "vector").mapInArrow(visit, f"id bigint, vector {kind}, cell bigint"))
    pairs = _packed(asked, 256, "queries").join(_packed(index, 1024, "entries"), "cell").select("queries", "entries")
    found = pairs.mapInArrow(lambda batches: _best(batches, top), "query_id bigint, vec_id bigint, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
