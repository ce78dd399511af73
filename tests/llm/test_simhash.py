"""SimHash groups against a brute-force search over small texts."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tidemark.llm.simhash import close_links, drop_near_duplicates, near_duplicates
from tidemark.operators.graph import connected_components


def fingerprint(text):
    upper = bytes(range(65, 91))
    words = (text or "").encode().translate(bytes.maketrans(upper, upper.lower())).split()
    parts = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    label = dict(nodes)
    changed = True
    while changed:
        changed = False
        for a, b in combinations(label, 2):
            if linked(a, b) and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def sample_texts():
    # Invented sentences: a base text, copies with one word changed, odd ones.
    rng = np.random.default_rng(1)
    base = [f"w{i}" for i in rng.integers(0, 500, 400)]
    texts = [" ".join(base)]
    for i in range(12):
        edited = list(base)
        edited[30 * i] = f"new{i}"
        texts.append("\t".join(edited))
    texts += [" ".join(f"v{i}" for i in rng.integers(0, 500, 60)) for _ in range(15)]
    return [*texts, None, "", " \n", "One", "one", "One Two", "one two three", "É é \x85 x", texts[0], "long " * 50_000]


def test_groups_match_brute_force(spark):
    texts = sample_texts()
    rows = [(100 - i, t, "x") for i, t in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = {i: fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in found} == prints
    expected = smallest_reachable({i: i for i in prints}, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in found} == expected


def test_links_survive_tiling_and_dense_groups(spark):
    rng = np.random.default_rng(2)
    centre = int(rng.integers(0, 1 << 62))
    dense = {centre ^ sum(1 << int(b) for b in rng.choice(63, 2, replace=False)) for _ in range(150)}
    values = sorted(dense | {int(x) for x in rng.integers(0, 1 << 62, 100)})
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = close_links(frame, tile=16)
    pairs = links.collect()
    assert all((r.src ^ r.dst).bit_count() <= 3 for r in pairs)
    got = {r.id: r.component_id for r in connected_components(links, frame.select(F.col("fingerprint").alias("id"))).collect()}
    assert got == smallest_reachable({v: v for v in values}, lambda a, b: (a ^ b).bit_count() <= 3)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    other = " ".join(f"u{i}" for i in range(80))
    rows = [(3, text, "a"), (2, text, "b"), (2, text, "b"), (7, other, None), (None, text, "c"), (None, "x y z", "d"), (9, None, "e")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, note string")).collect()
    assert sorted((r.doc_id or 0, r.note or "") for r in kept) == [(0, "d"), (2, "b"), (7, ""), (9, "e")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    assert drop_near_duplicates(empty).count() == 0
