"""Packing tokenised documents into windows of one length by best-fit decreasing.

A document is first cut into full windows; what is left of it goes, longest
first, into the open window that it fits most tightly. A segment tree indexed by
remaining capacity finds that window. Each task packs the documents it reads, so
token ids never move between machines.
"""

from __future__ import annotations

import base64
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks are listed in a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


class Encoder:
    """Token ids of a text by the vocabulary of a ``.tiktoken`` file.

    The pattern that splits texts into words gives up on very long runs of white space.
    Texts with such runs are encoded with the slower tokenizer of the same name, a
    ``.json`` file in the same folder.
    """

    def __init__(self, ranks_path: str) -> None:
        self.fast, self.path, self.slow = load_encoding(ranks_path), ranks_path.removesuffix(".tiktoken") + ".json", None

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            self.slow = self.slow or Tokenizer.from_file(self.path)
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree that counts them."""

    def __init__(self, window: int) -> None:
        self.size = 1 << window.bit_length()
        self.counts = [0] * (2 * self.size)
        self.windows: dict[int, list[int]] = defaultdict(list)

    def _add(self, capacity: int, change: int) -> None:
        node = capacity + self.size
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, window: int, capacity: int) -> None:
        if capacity:
            self.windows[capacity].append(window)
            self._add(capacity, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return a window of the least capacity that is ``need`` or more, with that capacity."""
        node = need + self.size
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.size
        self._add(capacity, -1)
        return self.windows[capacity].pop(), capacity


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Place pieces no longer than ``window``: each one's window and offset there, and the windows used."""
    places, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    windows = OpenWindows(window)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = windows.take_tightest(length)
        if found is None:
            found, used = (used, window), used + 1
        places[piece], offsets[piece] = found[0], window - found[1]
        windows.put(found[0], found[1] - length)
    return places, offsets, used


def pack(documents: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", window: int = 2048, end_id: int = 1, batch_tokens: int = 1 << 24) -> DataFrame:
    """Pack every document's token ids, and ``end_id`` after them, into windows.

    Returns one row per piece: ``key``, ``start`` (ids of its document before
    it), ``length``, ``ids`` (binary, little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (where it begins in its window). A null or
    empty text is the end id alone; repeated rows are packed like different
    documents. A task packs about ``batch_tokens`` ids at a time.
    """
    kind = documents.schema[key].dataType.simpleString()

    def placed(pieces: list[tuple], first: int, keys: pa.DataType) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(ids) for _, _, ids, _ in pieces], np.int64)
        windows, offsets, _ = best_fit(lengths, window)
        for at in range(0, len(pieces), 4096):
            docs, starts, ids, totals = zip(*pieces[at : at + 4096], strict=True)
            part = slice(at, at + 4096)
            columns = [pa.array(docs, keys), starts, lengths[part], [x.tobytes() for x in ids], totals, first + windows[part], offsets[part]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks_path)
        first = TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []
        held, keys = 0, pa.null()
        for batch in batches:
            keys = batch.schema.field(0).type
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encoder.ids(value.as_py() or ""), end_id).astype("<u4")
                pieces.extend((doc, at, ids[at : at + window], len(ids)) for at in range(0, len(ids), window))
                held += len(ids)
                if held >= batch_tokens:
                    yield from placed(pieces, first, keys)
                    first, pieces, held = first + len(pieces), [], 0
        yield from placed(pieces, first, keys)

    out = f"key {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return documents.select(key, text).mapInArrow(run, out).withColumnRenamed("key", key)
