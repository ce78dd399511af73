"""Scoring texts with a probabilistic suffix tree over words.

The tree's symbols are all words of the corpus and the end of a text. A context (the last
one or more symbols) becomes a state if it occurs often enough to tell and what follows it
differs significantly from what follows its longest shorter state. A state's next-symbol
distribution is smoothed towards that state's. A text's probability is the product over
its tokens, each given the longest suffix of the text so far that is a state.

The tree is a table. With n(c, s) occurrences of symbol s after state c, n(c) of c, and
p the probability of s in the shorter state, that in c is (n(c, s) + P p) / (n(c) + P) if s
followed c more than once, and p times a scale of c's own if not. So a text's log probability
is that of its words by frequency, plus one weight for each state and one for each state and
known follower that it holds, and these are joined by their hashes.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import Powers, Words, lower_words, mixed, slices
from tidemark.session import stored_lean, stored_meanwhile

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Weight of the shorter state's distribution in a state's, in occurrences.
PRIOR = 50.0
# What an unseen word counts as.
UNSEEN = 0.1
# The symbol of a text's end; before its first word, a text holds ends too.
END = 1
# Joins that the weights of rare keys are looked up in, and parts of the texts whose rare keys
# are on disk one after the other.
SHARES = 4
PARTS = 2
# A context's hash is that of the symbols before its last one, times this, plus its last one.
STEP = 0xA0761D6478BD642F
# About how many tokens' pairs are counted together.
BUCKET = 1 << 19
# Text that a Python worker gets at once; it is held beside what is counted.
BATCH = "4m"


def first_of_each(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts in a sorted array."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


class Weights:
    """Weights by their keys' hashes, found by a hash's first bits rather than by halving."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.weights = keys[order], weights[order]
        bits = max(1, (2 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(self.keys, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the weights of those."""
        if not len(self.keys):
            return np.zeros(len(hashes), bool), np.zeros(0)
        last = len(self.keys) - 1
        at = np.minimum(self.starts[hashes >> self.shift], last)
        behind = np.flatnonzero(self.keys[at] < hashes)
        while len(behind):
            behind = behind[at[behind] < last]
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < hashes[behind]]
        known = self.keys[at] == hashes
        return known, self.weights[at[known]]


def followed_by(contexts: np.ndarray, symbols: np.ndarray | np.uint64) -> np.ndarray:
    """The key of a context and the symbol after it; symbol 0 stands for the context alone."""
    return mixed(contexts * np.uint64(0xD6E8FEB86659FD93) + symbols)


def contexts_of(found: Words, texts: int, longest: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The symbols of a batch of texts with their ends, each one's text, and the hashes of the 0 to ``longest`` symbols before it."""
    symbols = np.full(len(found.hashes) + texts, END, np.uint64)
    symbols[np.arange(len(found.hashes)) + found.rows] = found.hashes
    rows = np.repeat(np.arange(texts), np.bincount(found.rows, minlength=texts) + 1)
    contexts = [np.zeros(len(symbols), np.uint64)]
    for back in range(1, longest + 1):
        before = np.full(len(symbols), END, np.uint64)
        same = rows[back:] == rows[:-back]
        before[back:][same] = symbols[:-back][same]
        contexts.append(contexts[-1] + before * np.uint64(pow(STEP, back - 1, 1 << 64)))
    return symbols, rows, contexts


def longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts with the symbols after them, as contexts of their own."""
    for batch in batches:
        context, symbol = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "symbol"))
        yield pa.RecordBatch.from_arrays([pa.array((context * np.uint64(STEP) + symbol).view(np.int64)), batch.column("n")], ["context", "total"])


def ends_alone(length: int) -> int:
    """The hash of the context before a text's first word, as a signed number."""
    value = END * sum(pow(STEP, k, 1 << 64) for k in range(length)) % (1 << 64)
    return value - (value >> 63 << 64)


def tallies(batches: Iterator[pa.RecordBatch], values: Callable[[Words, int], list[np.ndarray]], names: list[str], held: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Count what ``values`` makes of the words of texts, about ``held`` values at a time.

    ``values`` gives columns, of which the first tells values apart.
    """

    def counted() -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*waiting, strict=True)]
        waiting.clear()
        order = np.argsort(columns[0])
        first = first_of_each(columns[0][order])
        counts = np.diff(np.append(first, len(order)))
        first = order[first]
        columns = [c[first] for c in columns[-len(names) :]]
        # Rows with equal first columns next to each other take less room on their way.
        order = np.argsort(columns[0]) if len(names) > 1 else slice(None)
        return pa.RecordBatch.from_arrays([*(pa.array(c[order].view(np.int64)) for c in columns), pa.array(counts[order])], [*names, "n"])

    powers, waiting, size = Powers(), [], 0
    for batch in batches:
        for part in slices(batch, "text"):
            waiting.append(values(lower_words(part.column("text"), powers), part.num_rows))
            size += len(waiting[-1][0])
            if size >= held:
                # Nothing of a batch is held while the next one is read.
                ready = [counted()]
                size = 0
                yield ready.pop()
    if waiting:
        yield counted()


PAIR = ["context", "parent", "symbol", "n"]


def count_pairs(texts: DataFrame, follow: Callable[[Words, int], list[np.ndarray]], tokens: int) -> DataFrame:
    """Count the contexts and following symbols that ``follow`` finds in ``texts``; those found once are left out.

    Most pairs occur once. They travel packed, many to a row, and are counted a bucket at a
    time: equal pairs share a bucket, and a batch of texts holds each pair once.
    """
    buckets = np.uint64(tokens // BUCKET + 1)

    def packed(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [c.to_numpy() for c in batch.columns]
        bucket = (followed_by(columns[0].view(np.uint64), columns[2].view(np.uint64)) % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket, kind="stable")
        starts = first_of_each(bucket[order])
        found = bucket[order[starts]].astype(np.int32)
        bounds = pa.array(np.append(starts, len(order)).astype(np.int32) * 8)
        parts = [pa.Array.from_buffers(pa.binary(), len(found), [None, bounds.buffers()[1], pa.py_buffer(c[order])]) for c in columns]
        return pa.RecordBatch.from_arrays([pa.array(found), *parts], ["bucket", *PAIR])

    def summed(table: pa.Table) -> pa.Table:
        columns = [np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in PAIR]
        keys = followed_by(columns[0].view(np.uint64), columns[2].view(np.uint64))
        order = np.argsort(keys)
        keys = keys[order]
        starts = first_of_each(keys)
        counts = np.add.reduceat(columns[3][order], starts)
        often = counts > 1
        return pa.table([*(c[order[starts[often]]] for c in columns[:3]), counts[often]], PAIR)

    rows = texts.mapInArrow(lambda batches: map(packed, tallies(batches, follow, PAIR[:-1], 1 << 20)), "bucket int, context binary, parent binary, symbol binary, n binary")
    return rows.groupBy("bucket").applyInArrow(summed, "context bigint, parent bigint, symbol bigint, n bigint")


class Filter:
    """A set of hashes that lets all its members pass and few others.

    It has about 16 bits for each member, and ``most`` (2**26 bits, or 8 MB) at most. Beyond
    some ten million members it lets more and more others through, which costs time, not
    correctness.
    """

    def __init__(self, hashes: DataFrame, name: str, most: int = 26) -> None:
        self.size = hashes.count()
        self.bits = min(most, max(15, (16 * self.size).bit_length()))
        slot = F.shiftrightunsigned(name, 64 - self.bits)
        blocks = hashes.groupBy(F.shiftright(slot, 15).alias("block")).agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("bits")).toArrow()
        self.table = np.zeros((1 << self.bits - 15, 4096), np.uint8)
        for block, bits in zip(blocks.column("block").to_pylist(), blocks.column("bits").to_pylist(), strict=True):
            self.table[block] = np.frombuffer(bits, np.uint8)
        self.table = self.table.ravel()

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - self.bits)
        return (self.table[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        context, symbol = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "symbol"))
        yield pa.RecordBatch.from_arrays([pa.array(followed_by(context, symbol).view(np.int64)), batch.column("weight"), batch.column("n")], ["key", "weight", "n"])


def fit(texts: DataFrame, counts: DataFrame, tokens: int, kinds: int, least: int = 50, depth: int = 3) -> tuple[DataFrame | None, list[Filter]]:
    """Grow a tree on ``texts`` (column ``text``), whose symbols occur as ``counts`` (``word``, ``n``) tells.

    Contexts of up to ``depth`` symbols that occur ``least`` times are tested. What follows a
    context once only says nothing of how often it does, so its probability is that in the
    shorter state, scaled to what the others leave. Returns the weights (``key``, ``weight``,
    ``n``: occurrences) and a filter of the states of each length.
    """
    share = (F.col("n") + UNSEEN) / (tokens + UNSEEN * (kinds + 1))
    above = counts.select(F.lit(0).cast("bigint").alias("parent"), F.col("word").alias("symbol"), share.alias("above"))
    totals, weights, states = counts.select(F.col("word").alias("context"), F.col("n").alias("total")), None, []
    for length in range(1, depth + 1):
        totals = stored_lean(totals.filter(F.col("total") >= least))
        frequent = Filter(totals, "context")
        if not frequent.size:
            break

        def follow(found: Words, rows: int, length: int = length, frequent: Filter = frequent) -> list[np.ndarray]:
            symbols, _, contexts = contexts_of(found, rows, length)
            kept = frequent.passing(contexts[length])
            context, parent, symbols = contexts[length][kept], contexts[length - 1][kept], symbols[kept]
            return [followed_by(context, symbols), context, parent, symbols]

        pairs = stored_lean(count_pairs(texts, follow, tokens).join(above, ["parent", "symbol"]).select("context", "symbol", "n", "above"), BATCH)
        # What follows once only counts as one kind of symbol. The divergence test is a G-test against the shorter state.
        sums = pairs.groupBy("context").agg(F.sum("n").alias("seen"), F.sum("above").alias("likely"), F.sum(F.col("n") * F.log(F.col("n") / F.col("above"))).alias("gain"), F.count(F.lit(1)).alias("free"))
        rest, other = F.col("total") - F.col("seen"), F.greatest(1 - F.col("likely"), F.lit(1e-9))
        gain = 2 * (F.col("gain") + F.when(rest > 0, rest * F.log(rest / other)).otherwise(0.0) - F.col("total") * F.log("total"))
        state = (gain > F.col("free") + 3 * F.sqrt(2 * F.col("free"))).alias("state")
        tested = stored_lean(sums.join(totals, "context").select("context", "total", state, ((rest + PRIOR * other) / ((F.col("total") + PRIOR) * other)).alias("scale")))
        level = pairs.join(tested, "context")
        smoothed = (F.col("n") + PRIOR * F.col("above")) / (F.col("total") + PRIOR)
        own = level.filter("state").select("context", "symbol", F.log10(smoothed / (F.col("above") * F.col("scale"))).alias("weight"), "n")
        scales = tested.filter("state").select("context", F.lit(0).cast("bigint").alias("symbol"), F.log10("scale").alias("weight"), F.col("total").alias("n"))
        found = own.unionByName(scales).mapInArrow(keyed, "key bigint, weight double, n bigint")
        weights = found if weights is None else weights.unionByName(found)
        states.append(Filter(scales, "context"))
        # A frequent pair is a context of the next length; so are the ends before a text's first word.
        first = counts.filter(F.col("word") == END).select(F.lit(ends_alone(length + 1)).cast("bigint").alias("context"), F.col("n").alias("total"))
        next_contexts = pairs.filter((F.col("n") >= least) & (F.col("symbol") != END))
        totals = next_contexts.mapInArrow(longer, "context bigint, total bigint").unionByName(first)
        above = level.select(F.col("context").alias("parent"), "symbol", F.when(F.col("state"), smoothed).otherwise(F.col("above")).alias("above"))
    return weights, states


def score_texts(documents: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", common_share: float = 1e-6) -> DataFrame:
    """Score every text with a tree fitted on those that are not ``held_out``.

    Tokens are a text's words with A-Z lower-cased, and its end. Returns ``key``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score``, the log10 probability by the tokens' own frequencies, and ``score``,
    that by the tree. Null and blank texts are an end alone; a null ``held_out`` is false.
    Weights of what makes up ``common_share`` of all tokens are sent to every task; all
    others are joined.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.filter("not held_out").select("text")
    counts = stored_lean(training.mapInArrow(lambda batches: tallies(batches, lambda found, _: [found.hashes], ["word"]), "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), BATCH)
    seen, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    texts = training.count()
    train_tokens, kinds = seen + texts, kinds + (texts > 0)
    ends = documents.sparkSession.range(1 if texts else 0).select(F.lit(END).cast("bigint").alias("word"), F.lit(texts).cast("bigint").alias("n"))
    weights, states = fit(training, counts.unionByName(ends), train_tokens, kinds)
    weights = stored_lean(weights) if weights is not None else documents.sparkSession.createDataFrame([], "key bigint, weight double, n bigint")
    known_weights = Filter(weights, "key")
    # A word's weight is what it has over an unseen one.
    words = counts.select(F.col("word").alias("key"), F.log10((F.col("n") + UNSEEN) / UNSEEN).alias("weight"), "n", F.lit(True).alias("is_word"))
    weights = words.unionByName(weights.withColumn("is_word", F.lit(False)))
    common = weights.filter(F.col("n") >= F.greatest(F.lit(2.0), F.lit(common_share * train_tokens))).select("key", "weight").toArrow()
    common = Weights(common.column("key").to_numpy().view(np.uint64), common.column("weight").to_numpy())

    shares = [f"others_{i}" for i in range(SHARES)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                n = part.num_rows
                found = lower_words(part.column("text"), powers)
                symbols, row, contexts = contexts_of(found, n, len(states))
                keys, owners = [found.hashes], [found.rows]
                for state, context in zip(states, contexts[1:], strict=True):
                    kept = state.passing(context)
                    for key in (followed_by(context[kept], np.uint64(0)), followed_by(context[kept], symbols[kept])):
                        there = known_weights.passing(key)
                        keys.append(key[there])
                        owners.append(row[kept][there])
                sums, rest = [], []
                for k, owner in zip(keys, owners, strict=True):
                    known, weight = common.find(k)
                    sums.append(np.bincount(owner[known], weight, n))
                    rest.append((k[~known], owner[~known]))
                    if len(sums) == 1:
                        n_known = np.bincount(owner[known], minlength=n) + (texts > 0)
                others, owner = (np.concatenate(c) for c in zip(*rest, strict=True))
                share = others.view(np.int64) % SHARES
                order = np.argsort(share * n + owner)
                bounds = np.append(0, np.cumsum(np.bincount(share * n + owner, minlength=SHARES * n))).astype(np.int32)
                others = pa.array(others[order].view(np.int64))
                base = sums[0] + np.bincount(found.rows, minlength=n) * np.log10(UNSEEN) + np.log10(texts + UNSEEN)
                columns = [np.bincount(row, minlength=n), n_known, base, np.sum(sums[1:], axis=0) + np.zeros(n)]
                lists = [pa.ListArray.from_arrays(pa.array(bounds[i * n : i * n + n + 1]), others) for i in range(SHARES)]
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("held_out"), *map(pa.array, columns), *lists], ["key", "held_out", "n_tokens", "n_known", "base", "gain", *shares])

    kind = rows.schema["key"].dataType.simpleString()
    measured_as = f"key {kind}, held_out boolean, n_tokens bigint, n_known bigint, base double, gain double, {', '.join(f'{c} array<bigint>' for c in shares)}"
    sums = [
        F.sum(F.when(F.col("is_word"), F.col("weight")).otherwise(0.0)).alias("_base"),
        F.sum(F.when(F.col("is_word"), 0.0).otherwise(F.col("weight"))).alias("_gain"),
        F.count_if("is_word").alias("_known"),
    ]
    scored = []
    for i in range(PARTS):
        part = rows.filter(F.pmod(F.xxhash64("key"), F.lit(PARTS)) == i).mapInArrow(measure, measured_as)
        with stored_meanwhile(part.withColumn("row", F.monotonically_increasing_id()), BATCH) as measured:
            # One share of the keys after the other, so that only a share of them is on disk for the join.
            found = [
                stored_lean(measured.select("row", F.explode(c).alias("key")).join(weights.filter(F.pmod("key", F.lit(SHARES)) == k), "key").groupBy("row").agg(*sums))
                for k, c in enumerate(shares)
            ]
            others = reduce(DataFrame.unionByName, found).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("_base", "_gain", "_known")])
            scored.append(stored_lean(measured.drop(*shares).join(others, "row", "left").na.fill(0, ["_base", "_gain", "_known"])))
    joined = reduce(DataFrame.unionByName, scored)
    total = float(np.log10(train_tokens + UNSEEN * (kinds + 1)))
    base = F.col("base") + F.col("_base") - F.col("n_tokens") * total
    return joined.select(
        F.col("key").alias(key),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.col("_known")).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain") + F.col("_gain")).alias("score"),
    )
