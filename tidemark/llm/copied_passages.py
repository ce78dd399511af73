"""Removing passages that an earlier document has already, found with FM-indexes.

A passage is a window of consecutive words. To be compared at all, equal windows must meet
in one index, so each is filed under the run of ``gram`` words in it that has the least
hash; neighbouring windows under the same run form a cell. Most runs occur once in a
corpus, and their cells need no more work. The others are dealt out by their runs into
shards. Equal cells are reduced to the one of the earliest document before that.

Each shard is an FM-index over the words of its cells. The cells are then streamed through
it by backward search. Where the longest match reaches a whole window, the range of
suffixes found names all documents that hold it, and the least of them decides.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.fm_index import FmIndex
from tidemark.llm.text import Powers, PrefixHashes, hashed_words, mixed, slices
from tidemark.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL = "gram bigint, cell bigint"
PLACE = "key bigint, tag int, first int, windows int"
# About how many words one shard's index holds: this bounds a task's memory.
SHARD = 1 << 19


def find_cells(batch: pa.RecordBatch, powers: Powers, window: int, gram: int) -> pa.RecordBatch:
    """The cells of a batch of texts: their run's and own hash, document, first window and number of windows."""
    words = hashed_words(batch.column("text"), powers)
    n = len(words.rows) - window + 1
    if n <= 0:
        return pa.RecordBatch.from_arrays([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())], ["gram", "cell", "key", "tag", "first", "windows"])
    hashes, at = PrefixHashes(words.hashes, powers), np.arange(len(words.rows) - gram + 1)
    grams = mixed(hashes.of(at, at + gram))
    anchor = np.lib.stride_tricks.sliding_window_view(grams, window - gram + 1).argmin(axis=1) + np.arange(n)
    start = np.flatnonzero(words.rows[:n] == words.rows[window - 1 :])
    anchor, row = anchor[start], words.rows[start]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))[: len(start)]
    first, last = start[new], start[np.append(new[1:], True)[: len(start)]]
    row, anchor = row[new], anchor[new]
    cell = mixed(hashes.of(first, last + window) + (anchor - first).astype(np.uint64))
    numbers = (first - np.searchsorted(words.rows, row), last - first + 1)
    columns = [grams[anchor].view(np.int64), cell.view(np.int64), *(batch.column(c).take(pa.array(row)) for c in ("key", "tag")), *(x.astype(np.int32) for x in numbers)]
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["gram", "cell", "key", "tag", "first", "windows"])


def cell_words(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The word hashes of the wanted cells of each text."""
    powers = Powers()
    for batch in batches:
        for part in slices(batch, "text"):
            words = hashed_words(part.column("text"), powers)
            begins, wanted = np.searchsorted(words.rows, np.arange(part.num_rows)), part.column("wanted")
            cells = wanted.flatten()
            owner = np.repeat(np.arange(part.num_rows), wanted.value_lengths().to_numpy())
            start, sizes = begins[owner] + cells.field("first").to_numpy(), cells.field("windows").to_numpy() + window - 1
            bounds = np.append(0, np.cumsum(sizes))
            inside = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - start, sizes)
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(words.hashes[inside].view(np.int64)))
            columns = [cells.field("gram"), cells.field("cell"), cells.field("often"), part.column("key").take(pa.array(owner)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "cell", "often", "key", "words"])


def search(cells: pa.Table, window: int) -> pa.RecordBatch:
    """For each cell of a shard, its windows that a document with a smaller key has too."""
    lists = cells.column("words").combine_chunks()
    sizes, keys = lists.value_lengths().to_numpy().astype(np.int64), cells.column("key").to_numpy()
    # Symbol 0 follows each cell, so that no match runs into the next.
    cell = np.repeat(np.arange(len(sizes)), sizes + 1)
    ends = np.cumsum(sizes + 1) - 1
    is_word = np.ones(len(cell), bool)
    is_word[ends] = False
    names, symbols = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    sequence = np.zeros(len(cell), np.int64)
    sequence[is_word] = symbols + 1
    index = FmIndex(sequence, len(names) + 1, window)
    number = np.arange(len(cell)) - (ends - sizes)[cell]
    stops = np.flatnonzero(number >= window)
    lengths, low, high = index.matches(sequence, stops, least=2)
    whole = lengths == window
    stops, low, high = stops[whole], low[whole], high[whole]
    low, first, place = np.unique(low, return_index=True, return_inverse=True)
    ranges = np.stack([low, high[first]], axis=1).ravel()
    owners = np.append(keys[cell[index.suffixes]], 0)
    earliest = np.minimum.reduceat(owners, ranges)[::2] if len(ranges) else low
    stops = stops[earliest[place] < keys[cell[stops]]]
    hit, first = np.unique(cell[stops], return_index=True)
    last = np.append(first[1:], len(stops))[: len(hit)] - 1
    found = cells.select(["gram", "cell"]).take(pa.array(hit)).combine_chunks()
    spans = [pa.array(x.astype(np.int32)) for x in (number[stops[first]] - window, number[stops[last]])]
    return pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in found.columns), *spans], ["gram", "cell", "begin", "end"])


def search_shards(batches: Iterator[pa.RecordBatch], window: int, size: int = SHARD) -> Iterator[pa.RecordBatch]:
    """Search cells that come ordered by run, as many whole runs at a time as fill a shard."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            held.append(batch.slice(at, 4096))
            if sum(len(b.column("words").flatten()) for b in held) < size:
                continue
            cells = pa.Table.from_batches(held)
            grams = cells.column("gram").to_numpy()
            whole = int(np.searchsorted(grams, grams[-1]))
            if whole:
                yield search(cells.slice(0, whole), window)
                held = cells.slice(whole).combine_chunks().to_batches()
    if held and (cells := pa.Table.from_batches(held)).num_rows:
        yield search(cells, window)


def copied_spans(texts: DataFrame, window: int, gram: int, most: int) -> DataFrame:
    """Which words of ``texts`` (``key``, ``tag``, ``text``) lie in a window that a smaller key has: arrays of ``begin, end``.

    Runs with over ``most`` different cells are too frequent for one index. The windows of
    their cells are dealt out one by one instead, by hashes of all their words.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for part in slices(batch, "text"):
                yield find_cells(part, powers, window, gram)

    cells = texts.mapInArrow(mark, f"{CELL}, {PLACE}")
    again = cells.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("gram")
    shared = stored(cells.join(again, "gram"))
    # Of equal cells, that of the smallest key stands for all.
    kinds = stored(shared.groupBy("gram", "cell").agg(F.min(F.struct("key", "tag", "first", "windows")).alias("one")))

    several = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("gram", (F.col("n") > most).alias("often"))
    wanted = kinds.join(several, "gram").groupBy("one.key", "one.tag").agg(F.collect_list(F.struct("gram", "cell", "one.first", "one.windows", "often")).alias("wanted"))
    words = texts.join(stored(wanted), ["key", "tag"]).select("key", "text", "wanted").mapInArrow(lambda b: cell_words(b, window), f"{CELL}, often boolean, key bigint, words array<bigint>")
    words = stored(words)
    dealt = words.filter("not often").select("gram", "cell", "key", "words").repartition("gram").sortWithinPartitions("gram")
    found = dealt.mapInArrow(lambda b: search_shards(b, window), f"{CELL}, begin int, end int")

    hashes = F.transform(F.sequence(F.lit(1), F.size("words") - window + 1), lambda at: F.xxhash64(F.slice("words", at, window)))
    single = words.filter("often").select("gram", "cell", "key", F.posexplode(hashes).alias("begin", "hash"))
    earliest = single.groupBy("hash").agg(F.min("key").alias("earliest"))
    later = single.join(earliest, "hash").filter("key > earliest").select("gram", "cell", "begin", (F.col("begin") + window).alias("end"))
    # Windows of one cell overlap, so all words from the first to the last found are covered.
    found = found.unionByName(later).groupBy("gram", "cell").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))

    kinds = kinds.select("gram", "cell", F.col("one.key").alias("earliest")).join(found, ["gram", "cell"], "left")
    copy = F.col("key") > F.col("earliest")
    begin = F.col("first") + F.when(copy, 0).otherwise(F.col("begin"))
    end = F.col("first") + F.when(copy, F.col("windows") + window - 1).otherwise(F.col("end"))
    spans = shared.join(kinds, ["gram", "cell"]).select("key", "tag", begin.alias("begin"), end.alias("end")).filter("begin is not null")
    return spans.groupBy("key", "tag").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))


def remove_copied(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13, gram: int = 4, most: int = 4096) -> DataFrame:
    """Remove from every text the passages that a document with a smaller key has too.

    Each word goes that lies in ``window`` consecutive words which also stand in such a
    document; windows are judged on the input. Words are compared as they are, whatever
    stands between them. Returns ``key``, ``n_words``, ``n_removed`` and ``kept``, the
    words left with one space between them. Null and blank texts have no words. Keys are
    whole numbers, and a missing key counts as the largest. Rows that share a key are never
    copies of each other.
    """
    rows = documents.select(F.col(key).cast("bigint").alias("own"), F.col(text).alias("text"))
    # Rows may share a key, so a hash of the text tells them apart.
    rows = rows.withColumns({"key": F.coalesce("own", F.lit((1 << 63) - 1)), "tag": F.hash("text")})
    spans = stored(copied_spans(rows.select("key", "tag", "text"), window, gram, most))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, found in zip(batch.column("text"), batch.column("spans"), strict=True):
                # Bytes are split at the six ASCII spaces only.
                words, at, kept = (value.as_py() or "").encode().split(), 0, []
                for span in found.as_py() or ():
                    kept += words[at : span["begin"]]
                    at = max(at, span["end"])
                kept += words[at:]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            columns = zip(*out, strict=True) if out else [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column("own"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True))], ["own", "n_words", "n_removed", "kept"])

    joined = rows.join(spans, ["key", "tag"], "left").select("own", "text", "spans")
    return joined.mapInArrow(cut, "own bigint, n_words bigint, n_removed bigint, kept string").withColumnRenamed("own", key)
