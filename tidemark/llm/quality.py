"""Quality rules whose cutoffs adapt to each language and source.

Fixed cutoffs suit one kind of text and punish others. Here every measure's
cutoff comes from the spread that the measure has among texts of the same
language and source, read from mergeable quantile (KLL) sketches.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import SPACES, widened

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))
_CONTINUATION = bytes(range(0x80, 0xC0))

# Measures, the outer quantile that bounds their ordinary values, and the least spread
# that counts as one. Junk may make up a tenth of a group, so the quantile lies further in
# for what marks junk; good texts repeat themselves too, a few of them much more than most.
MEASURES = {
    "word_length": ("try_divide(word_chars, n_words)", 0.85, 0.1),
    "symbol_share": ("try_divide(n_symbols, n_words)", 0.85, 0.02),
    "dup_line_share": ("try_divide(n_dup_lines, n_words)", 0.98, 0.005),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", 0.98, 0.01),
}


def _count(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    chars = len(text.translate(None, SPACES + _CONTINUATION))
    symbols = len(text.translate(None, _NOT_SYMBOLS))
    lines = Counter(line for line in text.split(b"\n") if line and not line.isspace())
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeats = 0
    if len(set(windows)) < len(windows):
        seen, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeats += i + 3 - max(i, covered)
                covered = i + 3
    return len(words), chars, symbols, lines.total() - len(lines), repeats


def add_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add what the rules count in each whole text (null: all zero), as bigint columns.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters
    of ``#*$%&|<>``; ``n_dup_lines``: lines holding a word that equal an earlier
    line; ``n_repeat_words``: words inside three-word windows that the text has
    twice or more, the first included. Columns of these names are replaced.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).cast(pa.binary())
            counts = zip(*(_count(x.as_py() or b"") for x in texts), strict=True) if len(texts) else [[]] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.int64()) for c in counts)], [*batch.schema.names, *COUNTS])

    documents = documents.drop(*COUNTS)
    return documents.mapInArrow(add, widened(documents.schema, ", ".join(f"{c} bigint" for c in COUNTS)))


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def limits(counted: DataFrame, groups: tuple[str, ...] = ("lang", "source"), reach: float = 4.0, least: int = 100) -> DataFrame:
    """Each group's range of ordinary values, one row per group.

    A range lies between two outer quantiles of the group's values, widened by ``reach``
    times their distance on both sides. Texts that fail the base rules don't count. Sketches
    merge, so a group of under ``least`` texts uses the merged sketch of its first
    group column (its language), and that of all texts if this is small too.
    """
    measured = counted.filter(~base_failed()).select(*groups, *[F.expr(f"cast({sql} as double)").alias(m) for m, (sql, _, _) in MEASURES.items()])
    fine = measured.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])

    def merged(by: tuple[str, ...], suffix: str) -> DataFrame:
        return fine.groupBy(*[F.col(c).alias(f"{c}{suffix}") for c in by]).agg(F.sum("_n").alias(f"_n{suffix}"), *[F.kll_merge_agg_double(m).alias(f"{m}{suffix}") for m in MEASURES])

    wide = fine.join(merged(groups[:1], "_1"), F.col(groups[0]).eqNullSafe(F.col(f"{groups[0]}_1")), "left").crossJoin(F.broadcast(merged((), "_all")))
    ranges = []
    for measure, (_, outer, spread) in MEASURES.items():
        sketch = F.when(F.col("_n") >= least, F.col(measure)).when(F.col("_n_1") >= least, F.col(f"{measure}_1")).otherwise(F.col(f"{measure}_all"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (1 - outer, outer))
        room = reach * F.greatest(high - low, F.lit(spread))
        ranges += [(low - room).alias(f"{measure}_low"), (high + room).alias(f"{measure}_high")]
    return wide.select(*[F.col(g).alias(f"_{g}") for g in groups], *ranges)


def judge(counted: DataFrame, ranges: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Add ``base_failed`` and ``kept``: the base rules pass and every measure is in its group's range."""
    same = F.lit(True)
    for g in groups:
        same &= counted[g].eqNullSafe(ranges[f"_{g}"])
    ordinary = F.lit(True)
    for measure, (sql, _, _) in MEASURES.items():
        ordinary &= F.coalesce(F.expr(sql).between(ranges[f"{measure}_low"], ranges[f"{measure}_high"]), F.lit(True))
    joined = counted.join(ranges, same, "left")
    kept = [counted[f"`{c}`"] for c in counted.columns if c not in ("base_failed", "kept")]
    return joined.select(*kept, base_failed().alias("base_failed"), (~base_failed() & ordinary).alias("kept"))
