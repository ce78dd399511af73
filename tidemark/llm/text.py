"""Words and rolling hashes of Arrow text columns, computed with numpy.

All functions work on the UTF-8 bytes of a whole batch of texts at once.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Space, tab, line feed, vertical tab, form feed, carriage return: also what bytes.split() splits on.
SPACES = b" \t\n\r\x0b\x0c"
WORD = "[^\\x20\\x09-\\x0D]+"

SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES)] = True

# Odd multiplier of the polynomial hashes (modulo 2**64) and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def widened(schema: StructType, ddl: str) -> StructType:
    """A schema with the columns of ``ddl`` after its own."""
    return StructType([*schema.fields, *StructType.fromDDL(ddl).fields])


def plainly_named(documents: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """A table with columns that no helper column can clash with, and what each one is called now."""
    names = {c: f"doc_{i}" for i, c in enumerate(documents.columns)}
    return documents.toDF(*names.values()), names


def lower_ascii(text: bytes) -> bytes:
    """Lower-case A-Z and nothing else."""
    return text.translate(LOWER.tobytes())


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column as one byte array and the n + 1 bounds of its texts; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str, size: int = 1 << 20):
    """Cut a batch into runs of rows with about ``size`` bytes of text each, one row at least."""
    _, bounds = utf8(batch.column(text))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


class Powers:
    """Powers of the hash base and of its inverse, extended as longer inputs come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> Powers:
        if len(self.up) < n:
            for name, factor in (("up", BASE), ("down", INVERSE)):
                steps = np.full(max(n, 2 * len(self.up)), factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self


class PrefixHashes:
    """Polynomial prefix hashes of a byte array: any substring's hash in constant time."""

    def __init__(self, data: np.ndarray, powers: Powers) -> None:
        self.powers = powers.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers.up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.powers.down[starts]


@dataclass
class Words:
    """The words of a batch of texts, in order: their hashes, texts and byte spans."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def lower_words(column: pa.Array, powers: Powers) -> Words:
    """All words of a text column, hashed with A-Z lower-cased."""
    return hashed_words(column, powers, LOWER)


def hashed_words(column: pa.Array, powers: Powers, letters: np.ndarray = SAME) -> Words:
    """All words of a text column; ``letters`` says as what byte each byte is hashed."""
    data, bounds = utf8(column)
    inside = ~IS_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = PrefixHashes(letters[data], powers).of(starts, ends)
    rows = np.searchsorted(bounds, starts, "right") - 1
    return Words(mixed(hashes), rows, starts, ends)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash over all 64 bits (a bijection)."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))
