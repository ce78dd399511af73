"""Drawing the documents of a corpus that are most like a target collection.

Runs of one to three words are counted in a fixed number of buckets, over the corpus and
over the target. A bucket's gain is the logarithm of how much more frequent it is in the
target; a document's weight is the sum of the gains of its runs. Adding Gumbel noise to the
weights and taking the highest draws without replacement in proportion to them.

The highest scores are found by sorting with a least-significant-digit radix sort that
stays distributed: each pass is a stable counting sort by one digit, in which a row's
destination is the number of rows with a smaller digit, or with the same digit and an
earlier place. Only counts are brought together for it, never the rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = 32
# A-Z in lower case; all other ASCII characters but digits and letters are spaces.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[:128] = [ord(chr(c).lower()) if chr(c).isalnum() else SPACE for c in range(128)]

LONGEST_RUN = 3


def plain_words(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """A text's words with one space between them, and where each word starts and ends there."""
    data = PLAIN[np.frombuffer(text, np.uint8)]
    word = data != SPACE
    kept = word.copy()
    kept[1:] |= word[:-1]
    data = data[kept]
    data = data[int(len(data) > 0 and data[0] == SPACE) :]
    ends = np.flatnonzero(data == SPACE)
    if len(data) and data[-1] != SPACE:
        ends = np.append(ends, len(data))
    return data.tobytes(), np.append(0, ends[:-1] + 1) if len(ends) else ends, ends


def run_buckets(text: bytes, buckets: int, size: int = 1 << 16) -> tuple[int, Iterator[np.ndarray]]:
    """The number of words of a text, and the buckets of its runs of words, up to ``size`` at a time."""
    joined, starts, ends = plain_words(text)

    def hashed() -> Iterator[np.ndarray]:
        for words in range(1, LONGEST_RUN + 1):
            for at in range(0, len(starts) - words + 1, size):
                last = ends[at + words - 1 : at + words - 1 + size].tolist()
                runs = map(joined.__getitem__, map(slice, starts[at : at + len(last)].tolist(), last))
                yield np.fromiter(map(crc32, runs), np.int64, len(last)) % buckets

    return len(starts), hashed()


def bucket_counts(texts: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket: one number per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                for found in run_buckets((value.as_py() or "").encode(), buckets)[1]:
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = texts.select(F.col(text)).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[counts.column("bucket").to_numpy()] = counts.column("n").to_numpy()
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, rounded down; every bucket counts once more than seen."""
    in_corpus, in_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def add_rank(rows: DataFrame, keys: Sequence[str], digit_bits: int = 12, block_bits: int = 16) -> DataFrame:
    """Add ``rank``, each row's place from 1 in ascending order of the BIGINT columns ``keys``.

    Rows are counted in blocks of ``2**block_bits`` neighbouring places, so a digit that all
    rows share is spread over tasks like any other. Keys may not be null; rows with equal
    keys get neighbouring ranks.
    """
    rows = cut_lineage(rows.withColumn("_at", F.monotonically_increasing_id()))
    bounds = rows.agg(*[f(k) for k in keys for f in (F.min, F.max)]).first()
    if bounds[0] is None:
        return rows.select("*", F.lit(0).cast("bigint").alias("rank")).drop("_at")
    for number in reversed(range(len(keys))):
        low, high = bounds[2 * number], bounds[2 * number + 1]
        wide = high - low >= 1 << 63
        value = F.col(keys[number]).bitwiseXOR(F.lit(-(1 << 63))) if wide else F.col(keys[number]) - low
        # The last pass always runs, as it is what makes places gapless.
        for shift in range(0, 64 if wide else max((high - low).bit_length(), number == 0), digit_bits):
            digit = F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << digit_bits) - 1))
            dealt = rows.withColumns({"_digit": digit, "_block": F.shiftright("_at", block_bits)})
            counts = dealt.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_n"))
            # One row per digit, whatever the number of rows.
            smaller = counts.groupBy("_digit").agg(F.sum("_n").alias("_n"))
            smaller = smaller.select("_digit", (F.sum("_n").over(Window.orderBy("_digit")) - F.col("_n")).alias("_smaller"))
            earlier = F.sum("_n").over(Window.partitionBy("_digit").orderBy("_block")) - F.col("_n")
            starts = counts.withColumn("_earlier", earlier).join(smaller, "_digit").select("_digit", "_block", (F.col("_earlier") + F.col("_smaller")).alias("_start"))
            within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_at"))
            placed = dealt.withColumn("_within", within).join(starts, ["_digit", "_block"])
            rows = cut_lineage(placed.withColumn("_at", F.col("_start") + F.col("_within") - 1).select(*rows.columns))
    return rows.withColumn("rank", F.col("_at") + 1).drop("_at")


def draw_like(documents: DataFrame, target: DataFrame, percent: int, key: str = "doc_id", text: str = "text", seed: int = 42, buckets: int = 10_000, least_words: int = 20) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words``, in proportion to their likeness to ``target``.

    Returns one row per document: ``key``, ``n_words``, ``n_features`` (runs of words,
    repeats counted), ``weight``, ``score`` and ``rank`` (from 1 by descending score, ties
    to the smaller key; null if not drawn). A seed always draws the same documents. Null and
    blank texts have no words and weigh 0. ``key`` is a whole number; rows without one are
    never drawn and have no score. Repeated rows are drawn like different documents.
    """
    rows = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    gain = gains(bucket_counts(rows, "text", buckets), bucket_counts(target, text, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column("text"):
                n_words, runs = run_buckets((value.as_py() or "").encode(), buckets)
                sums = [(len(run), int(gain[run].sum())) for run in runs]
                found.append((n_words, sum(n for n, _ in sums), sum(w for _, w in sums)))
            columns = zip(*found, strict=True) if found else [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column("key"), *(pa.array(c, pa.int64()) for c in columns)], ["key", "n_words", "n_features", "weight"])

    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = rows.mapInArrow(weigh, "key bigint, n_words bigint, n_features bigint, weight bigint")
    scored = cut_lineage(scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    able = (F.col("n_words") >= least_words) & F.col("key").isNotNull()
    drawn = percent * scored.filter(able).count() // 100
    ranked = add_rank(scored.filter(able).withColumn("_order", -F.col("score")), ["_order", "key"]).drop("_order")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.filter(~F.coalesce(able, F.lit(False))).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).withColumnRenamed("key", key)
