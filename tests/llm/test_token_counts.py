"""Token counts against encoding each text at once."""

from __future__ import annotations

import os
import random

from sentencepiece import SentencePieceProcessor

from tidemark.llm.token_counts import TokenCounter, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    rng = random.Random(3)
    alphabet = ["a", "the", " ", "  ", "\n", "\t", "é", "▁", "漢", "🙂", "<s>", "ing", ".", " ", "0"]
    return [None, "", " ", "  ", " a", "a ", "a  b", *("".join(rng.choices(alphabet, k=rng.randint(1, 300))) for _ in range(400))]


def test_counts_match_the_model(spark):
    plain = SentencePieceProcessor(model_file=MODEL)
    texts = [*odd_texts(), "word " * 30_000, "x" * 5_000]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(frame, MODEL).collect()}
    counts = [len(plain.encode(t or "")) for t in texts]
    assert found == {i: (len((t or "").encode()), n, n > 4096) for i, (t, n) in enumerate(zip(texts, counts, strict=True))}


def test_chunks_splice_to_the_whole_encoding():
    plain, counter = SentencePieceProcessor(model_file=MODEL), TokenCounter(MODEL, chunk=40, overlap=4)
    for text in odd_texts():
        assert counter.count(text or "") == len(plain.encode(text or ""))


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
