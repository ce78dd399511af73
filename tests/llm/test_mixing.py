"""Mixing: targets, permutations, words taken and the texts of the mix."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tidemark.llm.mixing import mix, permute, targets, words_taken


def test_targets_stop_at_three_times_the_size():
    assert targets([100, 100, 100], [1, 2, 3]).tolist() == pytest.approx([50, 100, 150])
    assert targets([1, 100, 100], [1, 2, 3]).tolist() == pytest.approx([3, 79.2, 118.8])
    assert targets([0, 10], [1, 2]).tolist() == pytest.approx([0, 10])


def test_permutation_of_every_size():
    for size in [1, 2, 3, 4, 5, 17, 1000]:
        index = np.arange(size, dtype=np.uint64)
        assert sorted(permute(index, np.full(size, size, np.uint64), np.full(size, 7, np.uint64))) == index.tolist()


def corpus(spark):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(f"{i}.{k}" for k in range(rng.integers(1, 90))), "big" if i % 3 else f"s{i % 7}", i) for i in range(600)]
    rows += [(600, None, "big", 0), (601, " \n", "big", 0), (602, "lone null source", None, 0), (603, "long " * 9000, "s0", 0), (604, "same", "s1", 0), (604, "same", "s1", 0), (None, "no key", "s1", 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_words_taken_meet_the_targets(spark):
    rows, frame = corpus(spark)
    found = words_taken(frame).collect()
    assert sorted((r.doc_id or -1, r.size) for r in found) == sorted((i if i else -1 if i is None else -1, len((t or "").split())) for i, t, _, _ in rows)
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    aims = dict(zip(order, targets([sizes[s] for s in order], [1 + i % 3 for i in range(len(order))]).tolist(), strict=True))
    taken = Counter()
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source_size, round(r.target, 6)] += r.taken
    for source, aim in aims.items():
        assert taken[sizes[source], round(aim, 6)] == pytest.approx(aim, rel=0.02, abs=1)
    again = words_taken(frame.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_mixed_texts_are_the_words_taken(spark):
    rows, frame = corpus(spark)
    taken = Counter()
    for r in words_taken(frame).collect():
        taken[r.doc_id] += r.taken
    mixed = mix(frame).collect()
    texts = {i: t for i, t, _, _ in rows}
    counted = Counter()
    for r in mixed:
        assert r.text in texts[r.doc_id]
        counted[r.doc_id] += len(r.text.split())
    assert {k: v for k, v in taken.items() if v} == counted


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert words_taken(empty).count() == 0
    assert mix(empty).count() == 0
