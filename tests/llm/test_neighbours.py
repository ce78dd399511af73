"""Neighbour search against brute force."""

from __future__ import annotations

import heapq

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.neighbours import cells_by_distance, nearest


def test_cells_come_in_order():
    rng = np.random.default_rng(6)
    first, second = rng.random(7), rng.random(5)
    cells = list(cells_by_distance(first, second))
    sums = [first[i] + second[j] for i, j in cells]
    assert len(set(cells)) == 35
    assert sums == sorted(sums)
    assert heapq.nsmallest(1, sums)[0] == pytest.approx(first.min() + second.min())


def brute_force(vectors, queries, top=5):
    ids = np.array(sorted(vectors))
    unit = np.array([vectors[i] for i in ids], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    out = {}
    for q in queries:
        scores = np.round(unit @ unit[np.searchsorted(ids, q)], 12)
        order = [int(ids[k]) for k in np.lexsort((ids, -scores)) if ids[k] != q]
        out[q] = order[:top]
    return out


def test_small_table_is_searched_whole(spark):
    rng = np.random.default_rng(7)
    vectors = {i: rng.normal(size=8).tolist() for i in range(300)}
    for i in range(40, 60):
        vectors[i] = vectors[40]
    odd = [(900, None), (950, [0.0] * 8), (1000, [float("nan")] * 8), (1050, [None] * 8), (1100, [1.0]), (1150, []), (1200, [float("inf")] * 8)]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == brute_force(vectors, range(0, 300, 50))


def test_recall_on_the_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/../sf0.1/embeddings.parquet")
    vectors = {r.vec_id: r.embedding for r in table.collect()}
    wanted = brute_force(vectors, [i for i in vectors if i % 50 == 0])
    found = {}
    for r in nearest(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert np.mean([len(found[q] & set(ids)) / 5 for q, ids in wanted.items()]) >= 0.9


def test_empty_table(spark):
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
