"""Importance resampling against a plain version that scores and sorts in Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from tidemark.llm import importance


def features(text, buckets):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % buckets for r in runs]


def plain(documents, target, percent, buckets=10_000):
    found = {key: features(text, buckets) for key, text in documents}
    s, t = Counter(), Counter()
    for _, runs in found.values():
        s.update(runs)
    for text in target:
        t.update(features(text, buckets)[1])
    in_s, in_t = s.total() + buckets, t.total() + buckets
    out = {}
    for key, (n_words, runs) in found.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * in_s / ((s[b] + 1) * in_t))) for b in runs)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        out[key] = [n_words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((k for k in out if out[k][0] >= 20), key=lambda k: (-out[k][3], k))
    for rank, key in enumerate(able[: percent * len(able) // 100], 1):
        out[key][4] = rank
    return out


def corpus():
    # Invented word salad with odd separators, characters and lengths.
    rng = np.random.default_rng(12)
    words = ["Alpha", "beta", "été", "x1", "Straße", "don't", "…", "delta", "ÉCOLE", "7", "\x00", "_", "omega"]
    texts = [" ".join(rng.choice(words, rng.integers(0, 60))) for _ in range(300)]
    return [*texts, None, "", "...", texts[5], texts[5], "a\nb\tc" * 9, "word " * 70_000]


def test_matches_plain_version(spark):
    texts = corpus()
    rows = [(i * 7 - 900, t, "x") for i, t in enumerate(texts)]
    target = ["alpha beta omega delta", None, "omega omega x1"]
    frame = spark.createDataFrame(rows, "doc_id long, text string, weight string").repartition(5)
    found = importance.draw_like(frame, spark.createDataFrame([(t,) for t in target], "text string"), 20).collect()
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r.rank] for r in found} == plain([r[:2] for r in rows], target, 20)
    assert len(found) == len(rows)


def test_ranks_are_those_of_a_sort(spark):
    rng = np.random.default_rng(3)
    rows = [(int(a), int(b)) for a, b in zip(rng.integers(-(2**40), 2**40, 3000), rng.integers(0, 50, 3000), strict=True)]
    rows += [(7, 7)] * 40 + [(-(2**63), 1), (2**63 - 1, 2)]
    found = importance.add_rank(spark.createDataFrame(rows, "a long, b long").repartition(6), ["b", "a"], block_bits=6).orderBy("rank").collect()
    assert [(r.a, r.b) for r in found] == sorted(rows, key=lambda r: (r[1], r[0]))
    assert [r.rank for r in found] == list(range(1, len(rows) + 1))


def test_equal_keys_repeated_rows_and_missing_ids(spark):
    same = spark.createDataFrame([(5,)] * 30, "a long")
    assert sorted(r.rank for r in importance.add_rank(same, ["a"]).collect()) == list(range(1, 31))
    text = "one two three four five six seven eight nine ten " * 2
    frame = spark.createDataFrame([(1, text)] * 4 + [(None, text), (None, None)], "doc_id long, text string")
    found = importance.draw_like(frame, frame.limit(0), 50).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2]
    assert all(r.score is None and r.rank is None for r in found if r.doc_id is None)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw_like(empty, empty, 5).count() == 0
