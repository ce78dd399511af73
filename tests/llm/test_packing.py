"""Packing: every id in exactly one piece, windows gapless, little left empty."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm.packing import best_fit, load_encoding, pack

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_ranks_encode_like_the_tokenizer_file():
    tokenizer, encoding = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), load_encoding(RANKS)
    chars = [chr(c) for c in range(0x3400) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}b {c}1{c}{c} {c}\n" for c in chars] + ["", "<|endoftext|>x <|endoftext|>", "don't  we'LL\r\n\r\n  x", "é🙂‍🙂" * 9]
    assert [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)] == [encoding.encode(t, allowed_special="all") for t in texts]


def test_best_fit_takes_the_tightest_window():
    lengths = np.array([5, 7, 4, 3, 10, 2])
    windows, offsets, used = best_fit(lengths, 10)
    expected, free = {}, []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        fits = [w for w, room in enumerate(free) if room >= lengths[piece]]
        window = min(fits, key=lambda w: free[w]) if fits else len(free)
        if not fits:
            free.append(10)
        expected[piece] = (window, 10 - free[window])
        free[window] -= lengths[piece]
    assert used == len(free)
    assert {i: (int(w), int(o)) for i, (w, o) in enumerate(zip(windows, offsets, strict=True))} == expected


def test_round_trip(spark):
    encoding = load_encoding(RANKS)
    rows = [(i, f"text {i} " * (i * 7 % 60), i) for i in range(200)] + [(200, None, 0), (201, "", 0), (202, "word " * 20_000, 0), (None, "no key", 0), (5, "again", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(2)
    pieces = pack(frame, RANKS, window=256, batch_tokens=20_000).collect()
    documents, sequences = {}, {}
    for p in pieces:
        assert p.length == len(p.ids) // 4
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        documents.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, np.frombuffer(p.ids, "<u4")))
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(p.length for p in pieces) > 0.97 * 256 * len(sequences)
    got = sorted(np.concatenate([ids for _, ids in sorted(d, key=lambda x: x[0])]).tolist() for d in documents.values() if len({s for s, _ in d}) == len(d))
    wanted = sorted([*encoding.encode(t or ""), 1] for _, t, _ in rows)
    assert all(ids in wanted for ids in got)
    assert sum(p.length for p in pieces) == sum(map(len, wanted))


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0


def test_very_long_white_space(spark):
    # A text that the fast encoder refuses.
    text = "Words before" + " " * 1_100_000 + "and after"
    pieces = pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), RANKS).orderBy("start").collect()
    found = np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces])
    assert found.tolist() == [*Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids, 1]
