"""Repeated passages against a brute-force search for equal windows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tidemark.llm.repeats import Suffixes, remove_repeats, repeated_spans
from tidemark.llm.text import Powers


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append((len(d), int(gone.sum()), int((gone[:-1] < gone[1:]).sum() + gone[0]), bytes(np.frombuffer(d, np.uint8)[~gone[:-1]])))
    return out


def passages():
    # Invented text of random letters in which passages of many lengths recur.
    rng = np.random.default_rng(8)
    fresh = lambda n: "".join(rng.choice(list("abcdé \n"), n))
    common = [fresh(n) for n in (25, 39, 40, 41, 60, 200, 90)]
    texts = [fresh(rng.integers(0, 80)) + common[rng.integers(0, 7)][rng.integers(0, 9) :] + fresh(rng.integers(0, 80)) + common[rng.integers(0, 7)] for _ in range(120)]
    texts += [texts[0], texts[0][5:-5], common[5] * 3, "a" * 300, "ab" * 30, "xyz" * 14, None, "", "short", texts[3] + texts[4] + texts[5]]
    return texts


@pytest.mark.parametrize("most", [4096, 3])
def test_removed_bytes_match_brute_force(spark, most, monkeypatch):
    texts = passages()
    monkeypatch.setattr(repeated_spans, "__defaults__", (*repeated_spans.__defaults__[:-1], most))
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(frame, length=40, gram=12).collect()}
    assert [found[i] for i in range(len(texts))] == plain(texts, 40)


def test_suffixes_are_sorted_within_groups():
    rng = np.random.default_rng(9)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    starts, groups = rng.permutation(2900), np.sort(rng.integers(0, 40, 2900))
    found = Suffixes(data, Powers(), 60).sort(starts, groups)
    text = data.tobytes()
    for g in range(40):
        own = starts[groups == g].tolist()
        assert found[groups == g].tolist() == sorted(own, key=lambda s: text[s : s + 60])


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
