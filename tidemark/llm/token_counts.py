"""Counting tokens of whole texts, huge ones in overlapping chunks.

A text that is too long to encode at once is encoded in chunks that overlap.
Neighbours are spliced at a position in their overlap where both have a token
boundary and where no token of the vocabulary could span it, so the spliced
encoding is that of the whole text. Without such a position the overlap grows.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tidemark.llm.text import widened

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "▁"  # how pieces write a space
CACHED = 1 << 19


class TokenCounter:
    """Counts a SentencePiece model's tokens in texts of any length.

    Pieces hold spaces only in front. So no token spans the place between a
    character and a space after it, and what stands on either side is encoded
    as if it stood alone. A model without this property is refused.
    """

    def __init__(self, model: str, chunk: int = 1 << 16, overlap: int = 1 << 10) -> None:
        self.model = SentencePieceProcessor(model_file=model)
        self.chunk, self.overlap = chunk, overlap
        self.lengths = np.ones(self.model.get_piece_size(), np.int64)
        for i in range(len(self.lengths)):
            piece = self.model.id_to_piece(i)
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"{model}: {piece!r} has a space after another character")
            if not self.model.is_byte(i):
                self.lengths[i] = len(piece.replace(SPACE, " ").encode())
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        text = text.replace(SPACE, " ")
        return self._count_chunks(text) if len(text) > self.chunk else self._count_words(text)

    def _count_words(self, text: str) -> int:
        """Sum the counts of the parts between stable boundaries, each encoded once."""
        if not text:
            return 0
        parts = re.findall(" +[^ ]*|^[^ ]+", text) if "  " in text or text[0] == " " or text[-1] == " " else text.split(" ")
        if parts[0][:1] == " ":
            parts[0] = f" {parts[0]}"
        known = self.known
        try:
            return sum([known[p] for p in parts])
        except KeyError:
            new = list({p for p in parts if p not in known})
        if len(known) > CACHED:
            known.clear()
            new = list(set(parts))
        for part, ids in zip(new, self.model.encode([p[1:] if p[:1] == " " else p for p in new], num_threads=1), strict=True):
            known[part] = len(ids) or 1
        return sum([known[p] for p in parts])

    def _boundaries(self, text: str, start: int, end: int) -> np.ndarray:
        """Byte positions in ``text[start:]`` where a token of ``text[start:end]`` ends."""
        ends = np.cumsum(self.lengths[self.model.encode(text[start:end], num_threads=1)])
        return ends - 1  # the model puts a space in front

    def _count_chunks(self, text: str) -> int:
        total, start, overlap = 0, 0, self.overlap
        ends = self._boundaries(text, 0, self.chunk)
        end = self.chunk
        while end < len(text):
            begin = max(start + 1, end - overlap)
            following = self._boundaries(text, begin, begin + self.chunk + overlap)
            shift = len(text[start:begin].encode())
            splice = self._stable(text, begin, end, ends - shift, following)
            if splice is None:
                if begin == start + 1:  # nowhere to cut: take a longer chunk
                    end = min(len(text), end + self.chunk + overlap)
                    ends = self._boundaries(text, start, end)
                overlap *= 2
                continue
            total += int(np.searchsorted(ends - shift, splice, "right"))
            start, end, overlap = begin, begin + self.chunk + overlap, self.overlap
            total -= int(np.searchsorted(following, splice, "right"))
            ends = following
        return total + len(ends)

    def _stable(self, text: str, begin: int, end: int, left: np.ndarray, right: np.ndarray) -> int | None:
        """The last position in the overlap that both encodings share and no token could span."""
        common = np.intersect1d(left[left > 0], right, assume_unique=True)
        shared = text[begin:end].encode()
        for at in common[::-1].tolist():
            if 0 < at < len(shared) and shared[at] == 32 and shared[at - 1] != 32:
                return at
        return None


def count_tokens(documents: DataFrame, model: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` (no begin, end or other special tokens) and ``over_limit``.

    ``model`` is a SentencePiece model file that every executor can open. Null and
    empty texts have no tokens. Columns of these names are replaced.
    """
    names = ("n_bytes", "n_tokens", "over_limit")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model)
        for batch in batches:
            texts = [value.as_py() or "" for value in batch.column(text)]
            counts = [counter.count(x) for x in texts]
            columns = [pa.array([len(x.encode()) for x in texts], pa.int64()), pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names])

    documents = documents.drop(*names)
    return documents.mapInArrow(add, widened(documents.schema, "n_bytes bigint, n_tokens bigint, over_limit boolean"))
