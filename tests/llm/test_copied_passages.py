"""Passages copied from earlier documents against a brute-force search, and the index below it."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tidemark.llm.copied_passages import remove_copied, search_shards
from tidemark.llm.fm_index import FmIndex, WaveletTree, sorted_suffixes


def plain(documents, window):
    words = [re.findall("[^\x20\x09-\x0d]+", text or "") for _, text in documents]
    first = {}
    for (key, _), own in zip(documents, words, strict=True):
        for i in range(len(own) - window + 1):
            passage = tuple(own[i : i + window])
            first[passage] = min(first.get(passage, key), key)
    out = []
    for (key, _), own in zip(documents, words, strict=True):
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < key:
                gone.update(range(i, i + window))
        out.append((key, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(out)


def documents():
    # Invented word salad in which passages of many lengths recur, some next to different words.
    rng = np.random.default_rng(13)
    fresh = lambda n: [str(w) for w in rng.choice(["a", "B", "b", "ça", "d.", "ee", "\x00", "…"], n)]
    common = [fresh(n) for n in (5, 6, 7, 8, 20, 60)]
    texts = [" \n\t\x0b"[i % 4].join(fresh(rng.integers(0, 30)) + common[rng.integers(0, 6)][rng.integers(0, 3) :] + fresh(rng.integers(0, 30)) + common[rng.integers(0, 6)]) for i in range(150)]
    texts += [texts[0], texts[0], None, "", " ", "same " * 40, "same " * 7, "a b " * 9, texts[3] + " " + texts[4], " ".join(common[5] * 2)]
    keys = rng.permutation(len(texts)) - 20
    rows = [(int(k), t) for k, t in zip(keys, texts, strict=True)]
    return [*rows, rows[0], rows[7], (rows[8][0], texts[9])]


@pytest.mark.parametrize("most", [4096, 2])
def test_removed_words_match_brute_force(spark, most):
    rows = documents()
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int").repartition(5)
    found = remove_copied(frame, window=7, gram=2, most=most).collect()
    assert sorted(tuple(r) for r in found) == plain(rows, 7)


def test_missing_keys_count_as_the_largest(spark):
    text = "one two three four five six seven eight"
    frame = spark.createDataFrame([(None, text), (4, text), (None, None)], "doc_id long, text string")
    found = remove_copied(frame, window=7, gram=2).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [(0, 0, 0), (0, 8, 8), (4, 8, 0)]


def test_shards_hold_whole_runs(spark, monkeypatch):
    rows = documents()
    monkeypatch.setattr(search_shards, "__defaults__", (60,))
    found = remove_copied(spark.createDataFrame(rows, "doc_id long, text string"), window=7, gram=2).collect()
    assert sorted(tuple(r) for r in found) == plain(rows, 7)


def test_empty_table(spark):
    assert remove_copied(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_finds_the_longest_match_before_every_place():
    rng = np.random.default_rng(1)
    sequence, text = np.append(rng.integers(0, 5, 700), 0), rng.integers(1, 6, 90)
    held, asked = sequence.astype(np.uint8).tobytes(), text.astype(np.uint8).tobytes()
    lengths, low, high = (index := FmIndex(sequence, 6, 6)).matches(text, np.arange(91))
    for end in range(91):
        known = [n for n in range(min(6, end) + 1) if asked[end - n : end] in held]
        assert lengths[end] == max(known)
        pattern = asked[end - lengths[end] : end]
        assert sorted(index.suffixes[low[end] : high[end]]) == [i for i in range(701) if held[i:].startswith(pattern)]


def test_wavelet_tree_counts_symbols():
    rng = np.random.default_rng(2)
    sequence, at, symbols = rng.integers(0, 9, 500), rng.integers(0, 501, 300), rng.integers(0, 9, 300)
    assert WaveletTree(sequence, 9).before(symbols, at).tolist() == [int((sequence[:i] == s).sum()) for i, s in zip(at, symbols, strict=True)]
    assert sorted_suffixes(np.array([2, 1, 2, 1]), 4).tolist() == [3, 1, 2, 0]
