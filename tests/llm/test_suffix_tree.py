"""Suffix-tree scores: the base against a plain count, the tree on held-out texts."""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.llm.suffix_tree import BUCKET, END, Weights, count_pairs, fit, followed_by, score_texts
from tidemark.llm.text import Powers, lower_words
from tidemark.session import shared_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + [None]


def base_scores(rows):
    training = Counter(t for i, text in rows if i % 5 for t in tokens(text))
    total, kinds = sum(training.values()), len(training)
    score = lambda text: sum(math.log10((training[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens(text))
    return {i: (len(tokens(text)), sum(training[t] > 0 for t in tokens(text)), total, pytest.approx(score(text))) for i, text in rows}


def written(n):
    # Invented prose in two made-up languages, so that a word tells much about the next.
    rng = np.random.default_rng(10)
    rows = []
    for i in range(n):
        letter = "ab"[i % 2]
        rows.append((i, " ".join(f"{letter.upper() if k == 0 else letter}{w}" for k, w in enumerate(rng.zipf(1.3, 60) % 300))))
    return rows


@pytest.mark.parametrize("share", [1e-6, 0.004])
def test_scores(spark, share):
    rows = [*written(400), (1001, None), (1002, " \t"), (1003, "É É é Ab"), (1005, "never seen words"), (1006, "b1 " * 30_000)]
    frame = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, score int").repartition(3)
    found = score_texts(frame, F.col("doc_id") % 5 == 0, common_share=share).collect()
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found} == base_scores(rows)
    held_out = [r for r in found if r.held_out and r.doc_id < 1000]
    assert len(held_out) == 80
    assert sum(r.score for r in held_out) > 0.97 * sum(r.base_score for r in held_out)
    assert all(r.score < 0 for r in found)


def test_every_state_has_a_distribution(spark):
    # Invented texts of four words, each of which tells much about the next.
    rng = np.random.default_rng(11)
    texts = [" ".join("abcd"[(i + k * k + (rng.random() < 0.2)) % 4] for k in range(30)) for i in range(400)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    words = {w: lower_words(pa.array([w]), Powers()).hashes[0] for w in "abcd"}
    seen = {words[w]: sum(t.count(w) for t in texts) for w in "abcd"} | {np.uint64(END): len(texts)}
    counts = spark.createDataFrame([(int(np.int64(w.view(np.int64))), n) for w, n in seen.items()], "word long, n long")
    total = sum(seen.values())
    weights, states = fit(frame, counts, total, len(seen), depth=2)
    found = {r.key: r.weight for r in weights.collect()}
    key = lambda context, symbol: int(followed_by(np.array([context]), np.uint64(symbol)).view(np.int64)[0])
    root = {s: (n + 0.1) / (total + 0.1 * (len(seen) + 1)) for s, n in seen.items()} | {np.uint64(7): 0.1 * 1 / (total + 0.1 * (len(seen) + 1))}
    assert len(states) == 2
    for context in words.values():
        assert key(context, 0) in found
        assert sum(p * 10 ** (found[key(context, 0)] + found.get(key(context, s), 0)) for s, p in root.items()) == pytest.approx(1, abs=1e-4)


def test_each_length_of_context_reads_the_texts_once(spark):
    # Invented texts of few words, so that contexts of three words occur often.
    frame = spark.createDataFrame([("a b c d " * 40,) for _ in range(50)], "text string")
    reads = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    words = {lower_words(pa.array([w]), Powers()).hashes[0]: 2000 for w in "abcd"} | {np.uint64(END): 50}
    counts = spark.createDataFrame([(int(w.view(np.int64)), n) for w, n in words.items()], "word long, n long")
    _, states = fit(frame.mapInArrow(watched, "text string"), counts, 8050, 5)
    assert len(states) == 3
    assert reads.value == 3 * 50


def test_pairs_found_more_than_once_are_counted(spark):
    rng = np.random.default_rng(13)
    values = rng.integers(0, 2**63, 40, np.uint64)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 40, 20)) for _ in range(90)]
    pairs = Counter((values[int(a[1:])], values[int(b[1:])]) for t in texts for a, b in zip(t.split(), t.split()[1:]))
    known = {lower_words(pa.array([f"w{k}"]), Powers()).hashes[0]: values[k] for k in range(40)}

    def follow(found, _):
        symbols = np.array([known[h] for h in found.hashes], np.uint64)
        same = found.rows[1:] == found.rows[:-1]
        context, symbol = symbols[:-1][same], symbols[1:][same]
        return [followed_by(context, symbol), context, context + np.uint64(1), symbol]

    frame = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    found = count_pairs(frame, follow, 5 * BUCKET).collect()
    assert all(r.parent == r.context + 1 for r in found)
    assert {(r.context, r.symbol): r.n for r in found} == {pair: n for pair, n in pairs.items() if n > 1}


def test_rare_words_and_longer_contexts_count(spark):
    # Invented texts: each of 3,000 words is followed by its own partner, 60 times; the word
    # after "y" depends on the word before it.
    rng = np.random.default_rng(12)
    pairs = [f"w{i} v{i}" for i in rng.permutation(np.repeat(np.arange(3000), 60))]
    rows = [(i, " ".join(pairs[i * 100 : i * 100 + 100])) for i in range(1800)]
    rows += [(2000 + i, " ".join(f"{'pq'[k]} y {'rs'[k]}" for k in rng.integers(0, 2, 50))) for i in range(400)]
    rows += [(5000, "w7 v7"), (5001, "w7 v8"), (5002, "p y r"), (5003, "p y s")]
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 5000).filter("held_out").collect()}
    assert found[5000] > found[5001] + 2
    assert found[5002] > found[5003] + 1


def test_keys_of_texts_leave_the_disk(spark):
    folder = Path(urlparse(shared_dir(spark)).path)
    before = set(folder.rglob("*.parquet"))
    frame = spark.createDataFrame(written(200), "doc_id long, text string")
    assert score_texts(frame, F.col("doc_id") % 5 == 0, common_share=0.004).count() == 200
    left = set(folder.rglob("*.parquet")) - before
    assert left
    assert not [f for f in left if any(pa.types.is_list(c.type) for c in pq.read_schema(f))]


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_weights_are_found_by_hash(size):
    rng = np.random.default_rng(14)
    keys = np.unique(np.concatenate([rng.integers(0, 2**64, size, np.uint64), np.arange(size // 10, dtype=np.uint64)]))
    known, weights = Weights(keys[::-1], np.arange(len(keys))[::-1]).find(asked := np.concatenate([keys, keys + np.uint64(1), np.array([0, 2**64 - 1], np.uint64)]))
    assert known.tolist() == np.isin(asked, keys).tolist()
    assert weights.tolist() == np.searchsorted(keys, asked[known]).tolist()


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0
    alone = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(True)).first()
    assert (alone.n_tokens, alone.n_known, alone.train_tokens) == (3, 0, 0)
