"""Removing passages that occur anywhere else, found by sorting suffixes.

A passage of ``length`` bytes is repeated if sorting all suffixes puts one with the
same beginning next to it. Sorting every suffix of a corpus in one place is out of
reach, so suffixes are first brought together by content: each window of ``length``
bytes is filed under the gram in it with the smallest hash. Equal windows hold equal
grams and so meet. Runs of windows that share a gram form a cell. Cells that equal
another one are repeated as a whole, found by counting; only suffixes of cells that
share their gram with different ones are sorted.

Suffixes are compared by polynomial prefix hashes: a binary search finds how far two
of them agree, and the byte after that decides. Equal neighbours are verified by bytes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import Powers, PrefixHashes, mixed, plainly_named, utf8, widened
from tidemark.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How many windows are hashed at a time, and how many cells are looked at together: these bound a task's memory.
SECTION = 1 << 18
CELLS = 1024
TEXT_ID = ("_id1", "_id2")


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    out, have = values, 1
    while 2 * have <= width:
        out, have = np.minimum(out[:-have], out[have:]), 2 * have
    return np.minimum(out[: len(values) - width + 1], out[width - have :]) if have < width else out


def find_cells(data: np.ndarray, bounds: np.ndarray, powers: Powers, length: int, gram: int) -> list[np.ndarray]:
    """Cells of a batch of texts: row, gram hash, cell hash, first window, windows, and bytes before the gram."""
    found = []
    place = np.uint64((1 << 23) - 1)
    for begin in range(0, len(data) - length + 1, SECTION):
        part = data[begin : begin + SECTION + length - 1]
        hashes = PrefixHashes(part, powers)
        at = np.arange(len(part) - gram + 1)
        grams = mixed(hashes.of(at, at + gram))
        # The low bits hold the place, so that of equal grams the first is the least.
        least = _sliding_min((grams & ~place) | at.astype(np.uint64), length - gram + 1)
        start = np.arange(len(least))
        row = np.searchsorted(bounds, start + begin, "right") - 1
        inside = start + begin + length <= bounds[row + 1]
        start, row, anchor = start[inside], row[inside], (least[inside] & place).astype(np.int64)
        if len(start):
            new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
            first, last = start[new], start[np.append(new[1:], True)]
            row, anchor = row[new], anchor[new]
            whole = mixed(hashes.of(first, last + length) + (anchor - first).astype(np.uint64))
            found.append((row, grams[anchor], whole, first + begin - bounds[row], last - first + 1, anchor - first))
    return [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 6


class Suffixes:
    """Suffixes of a byte array, compared up to ``length`` bytes."""

    def __init__(self, data: np.ndarray, powers: Powers, length: int) -> None:
        self.data, self.length, self.hashes = data, length, PrefixHashes(data, powers)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes two suffixes share at their beginning, by binary search over prefix hashes."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes.of(a, a + middle) == self.hashes.of(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix ``b`` comes before ``a``; where they are equal, ``ties``."""
        shared = self.common(a, b)
        equal = shared == self.length
        shared[equal] = 0
        return np.where(equal, ties, self.data[b + shared] < self.data[a + shared])

    def sort(self, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Merge sort the suffixes of every group; ``groups`` is ascending."""
        begin, end = np.searchsorted(groups, groups, "left"), np.searchsorted(groups, groups, "right")
        starts, width, size = starts.copy(), 1, int((end - begin).max(initial=0))
        while width < size:
            at = np.flatnonzero(end - begin > width)
            run = (at - begin[at]) // width
            right = run % 2 == 1
            other = np.minimum(begin[at] + (run ^ 1) * width, end[at])
            low, high = other.copy(), np.minimum(other + width, end[at])
            open_ = np.flatnonzero(low < high)
            while len(open_):
                middle = (low[open_] + high[open_]) // 2
                less = self.before(starts[at[open_]], starts[middle], right[open_])
                low[open_], high[open_] = np.where(less, middle + 1, low[open_]), np.where(less, high[open_], middle)
                open_ = open_[low[open_] < high[open_]]
            place = np.where(right, other, begin[at] + run * width) + (at - begin[at]) % width + low - other
            starts[place] = starts[at]
            width *= 2
        return starts

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffixes agree over the whole length, by hash and then byte for byte."""
        out = self.hashes.of(a, a + self.length) == self.hashes.of(b, b + self.length)
        windows = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        for part in np.array_split(np.flatnonzero(out), out.sum() // 10_000 + 1):
            out[part] = (windows[a[part]] == windows[b[part]]).all(axis=1)
        return out


def _expanded(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of cells, and of each of their windows the cell, number and start."""
    data, bounds = (utf8(cells.column("bytes").combine_chunks()))
    windows = cells.column("windows").to_numpy().astype(np.int64)
    cell = np.repeat(np.arange(len(windows)), windows)
    number = np.arange(len(cell)) - np.repeat(np.cumsum(windows) - windows, windows)
    return data, cell, number, bounds[cell] + number


def _repeated(cells: pa.Table, powers: Powers, length: int) -> pa.RecordBatch:
    """The spans of windows that another cell has too, by sorting the suffixes of each gram."""
    data, cell, number, start = _expanded(cells)
    # Equal windows have their gram at the same distance.
    gram, ahead = np.unique(cells.column("gram").to_numpy(), return_inverse=True)[1], cells.column("lead").to_numpy()
    group = gram[cell] * (2 * length) + ahead[cell] - number + length
    order = np.argsort(group, kind="stable")
    group, suffixes = group[order], Suffixes(data, powers, length)
    ordered = suffixes.sort(start[order], group)
    pair = np.flatnonzero(group[1:] == group[:-1])
    pair = pair[suffixes.equal(ordered[pair], ordered[pair + 1])]
    hit = np.unique(np.concatenate([ordered[pair], ordered[pair + 1]]))
    place = np.searchsorted(start, hit)
    return _spans(cells, cell[place], number[place], length)


def _spans(cells: pa.Table, cell: np.ndarray, number: np.ndarray, length: int) -> pa.RecordBatch:
    """From the first to the last repeated window of each cell: these overlap, so all between is covered."""
    hit, first = np.unique(cell, return_index=True)
    last = np.append(first[1:], len(cell)) - 1 if len(hit) else first
    kept = cells.take(pa.array(hit))
    begin = kept.column("first").to_numpy()
    columns = [*(kept.column(c).combine_chunks() for c in TEXT_ID), pa.array(begin + number[first]), pa.array(begin + number[last] + length)]
    return pa.RecordBatch.from_arrays(columns, [*TEXT_ID, "begin", "end"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of cells in smaller ones, as each cell expands to hundreds of windows."""
    for batch in batches:
        for at in range(0, batch.num_rows, CELLS):
            yield batch.slice(at, CELLS)


def _by_gram(batches: Iterator[pa.RecordBatch], length: int, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Search rows that come ordered by gram, a few whole grams at a time."""
    powers, held = Powers(), []
    for batch in _parts(batches):
        held.append(batch)
        if sum(b.nbytes for b in held) < size:
            continue
        cells = pa.Table.from_batches(held)
        grams = cells.column("gram").to_numpy()
        whole = int(np.searchsorted(grams, grams[-1]))
        if whole:
            yield _repeated(cells.slice(0, whole), powers, length)
            held = cells.slice(whole).combine_chunks().to_batches()
    if held and (cells := pa.Table.from_batches(held)).num_rows:
        yield _repeated(cells, powers, length)


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row per window of each cell, with the window's hash."""
    powers = Powers()
    for batch in _parts(batches):
        cells = pa.Table.from_batches([batch])
        data, cell, number, start = _expanded(cells)
        begin = cells.column("first").to_numpy()[cell] + number
        ids = [cells.column(c).combine_chunks().take(pa.array(cell)) for c in TEXT_ID]
        yield pa.RecordBatch.from_arrays([*ids, pa.array(begin), pa.array(mixed(PrefixHashes(data, powers).of(start, start + length)).view(np.int64))], [*TEXT_ID, "begin", "window"])


def _cell_bytes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut the bytes of the wanted cells out of each text."""
    for batch in batches:
        for text, wanted, *ids in zip(batch.column("_text"), batch.column("wanted"), *(batch.column(c) for c in TEXT_ID), strict=True):
            value, cells = text.cast(pa.binary()).as_py(), wanted.values
            spans = zip(cells.field("first").to_pylist(), cells.field("windows").to_pylist(), strict=True)
            parts = pa.array([value[first : first + windows + length - 1] for first, windows in spans], pa.binary())
            columns = [*(pa.repeat(i, len(cells)) for i in ids), *(cells.field(c) for c in ("gram", "first", "windows", "lead")), parts]
            yield pa.RecordBatch.from_arrays(columns, [*TEXT_ID, "gram", "first", "windows", "lead", "bytes"])


def _identified(documents: DataFrame, text: str) -> DataFrame:
    """Add a 128-bit hash of the text."""
    return documents.withColumns({TEXT_ID[0]: F.xxhash64(text), TEXT_ID[1]: F.xxhash64(F.lit(1), text)})


def repeated_spans(documents: DataFrame, text: str = "text", length: int = 400, gram: int = 100, most: int = 4096) -> DataFrame:
    """Byte spans covered by strings of ``length`` bytes that also start elsewhere.

    One row per distinct text that has any: its hash and ``spans``, an array of
    ``begin, end`` that may overlap. Suffixes are sorted for grams with up to ``most``
    different cells; a more frequent gram's windows are counted one by one instead, so
    that no task holds all its cells.
    """
    texts = _identified(documents.select(F.col(text).alias("_text")), "_text").filter(F.octet_length("_text") >= length)
    names = ("gram", "cell", "first", "windows", "lead")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            row, *values = find_cells(*utf8(batch.column("_text")), powers, length, gram)
            bounds = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            kinds = [np.int64, np.int64, np.int64, np.int32, np.int32]
            lists = [pa.ListArray.from_arrays(bounds, pa.array(v.astype(k))) for v, k in zip(values, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in TEXT_ID), *lists], [*TEXT_ID, *names])

    schema = "_id1 bigint, _id2 bigint, gram array<bigint>, cell array<bigint>, first array<bigint>, windows array<int>, lead array<int>"
    cells = cut_lineage(texts.mapInArrow(mark, schema)).select(*TEXT_ID, F.inline(F.arrays_zip(*names)))

    grams = cells.groupBy("gram").agg(F.count(F.lit(1)).alias("_n"), (F.min("cell") == F.max("cell")).alias("_alike")).filter("_n > 1")
    # Stored first, so that the join has exchanges of its own and can split a frequent gram.
    shared = cells.join(cut_lineage(grams.drop("_n")), "gram")
    alike = shared.filter("_alike")
    different = cut_lineage(shared.filter("not _alike").drop("_alike"))
    kinds = different.groupBy("gram", "cell").agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*TEXT_ID, "first", "windows", "lead")).alias("_one"))
    kinds = cut_lineage(kinds)
    again = different.join(kinds.filter("_n > 1").select("gram", "cell"), ["gram", "cell"], "left_semi")

    frequent = kinds.groupBy("gram").agg((F.count(F.lit(1)) > most).alias("_frequent"))
    wanted = kinds.join(frequent, "gram").select("_one.*", "gram", "_frequent")
    wanted = wanted.groupBy(*TEXT_ID, "_frequent").agg(F.collect_list(F.struct("gram", "first", "windows", "lead")).alias("wanted"))
    once = texts.join(wanted, list(TEXT_ID)).dropDuplicates([*TEXT_ID, "_frequent"])
    fields = "_id1 bigint, _id2 bigint, gram bigint, first bigint, windows int, lead int, bytes binary"
    span = "_id1 bigint, _id2 bigint, begin bigint, end bigint"
    sorted_ = once.filter("not _frequent").mapInArrow(lambda b: _cell_bytes(b, length), fields).repartition("gram").sortWithinPartitions("gram")
    found = sorted_.mapInArrow(lambda b: _by_gram(b, length), span)
    windows = once.filter("_frequent").mapInArrow(lambda b: _cell_bytes(b, length), fields).mapInArrow(lambda b: _windows(b, length), "_id1 bigint, _id2 bigint, begin bigint, window bigint")
    twice = windows.groupBy("window").count().filter("count > 1").select("window")
    counted = windows.join(twice, "window", "left_semi").select(*TEXT_ID, "begin", (F.col("begin") + length).alias("end"))

    end = (F.col("first") + F.col("windows") + length - 1).alias("end")
    whole = alike.unionByName(again, allowMissingColumns=True).select(*TEXT_ID, F.col("first").alias("begin"), end)
    return whole.unionByName(found).unionByName(counted).groupBy(*TEXT_ID).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))


def remove_repeats(documents: DataFrame, text: str = "text", length: int = 400, gram: int = 100, whole_characters: bool = False) -> DataFrame:
    """Add what is left of each text without repeated passages.

    Every byte covered by a string of ``length`` bytes that also starts elsewhere, in the
    same document or another, is removed; strings are judged on the input. Adds
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the bytes left:
    binary, as a run may begin inside a character, or a string without such broken
    characters if ``whole_characters`` is set. Null texts are empty. Copies of a text lose
    all of it if it is long enough. Columns of these names are replaced.
    """
    names = ("n_bytes", "n_removed", "n_spans", "kept")
    documents = documents.drop(*names)
    columns = documents.columns
    documents, plain = plainly_named(documents)
    text = plain[text]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text_, spans in zip(batch.column(text), batch.column("spans"), strict=True):
                value = (text_.as_py() or "").encode()
                parts, at, runs = [], 0, 0
                for begin, end in sorted((s["begin"], s["end"]) for s in spans.as_py() or ()):
                    if begin > at or not runs:
                        parts.append(value[at:begin])
                        runs += 1
                    at = max(at, end)
                kept = b"".join([*parts, value[at:]])
                rows.append((len(value), len(value) - len(kept), runs, kept.decode(errors="ignore") if whole_characters else kept))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            added = [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string() if whole_characters else pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["spans"]).columns, *added], [*batch.drop_columns(["spans"]).schema.names, *names])

    spans = repeated_spans(documents, text, length, gram)
    joined = _identified(documents, text).join(spans, list(TEXT_ID), "left").drop(*TEXT_ID)
    left = joined.mapInArrow(cut, widened(documents.schema, f"n_bytes bigint, n_removed bigint, n_spans bigint, kept {'string' if whole_characters else 'binary'}"))
    return left.toDF(*columns, *names)
