"""SimHash near-duplicates: fingerprints that differ in few bits are linked.

Close fingerprints are found by the pigeonhole principle. The 64 bits are cut
into blocks; two fingerprints that differ in at most ``max_bits`` bits agree on
all but ``max_bits`` of the blocks, so they share the value of at least one
choice of the others. Fingerprints are joined on those values and each pair's
Hamming distance is then verified.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import lower_ascii, plainly_named, slices, widened
from tidemark.operators.graph import connected_components
from tidemark.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def _votes(texts: list[bytes | None], shingle: int) -> np.ndarray:
    """The fingerprint of each text: the bits set in over half of its shingles' hashes."""
    hashes, counts = [], []
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for text in texts:
        words = lower_ascii(text or b"").split()
        if len(words) > shingle:
            parts = [digest(join(part), 42) for part in zip(*(words[i:] for i in range(shingle)), strict=False)]
        else:
            parts = [digest(join(words), 42)] if words else []
        hashes.append(np.array(parts, np.uint64))
        counts.append(len(parts))
    total = np.array(counts, np.int64)
    rows = np.repeat(np.arange(len(texts)), total) * 256
    octets = np.concatenate([*hashes, np.zeros(0, np.uint64)]).astype(">u8").view(np.uint8).reshape(-1, 8)
    bits = np.empty((len(texts), 8, 8), np.uint8)
    for i in range(8):
        seen = np.bincount(rows + octets[:, i], minlength=len(texts) * 256).reshape(-1, 256)
        bits[:, i] = 2 * (seen @ BYTE_BITS.astype(np.int64)) > total[:, None]
    return np.packbits(bits.reshape(len(texts), 64), axis=1).view(">u8").ravel().astype(np.uint64).view(np.int64)


def fingerprints(documents: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Add ``fingerprint`` (bigint), the SimHash of a text's lower-cased word shingles.

    A text with fewer words than ``shingle`` has one shingle, all its words; a
    null or blank text has fingerprint 0.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = _votes(part.column(text).cast(pa.binary()).to_pylist(), shingle)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], [*part.schema.names, "fingerprint"])

    documents = documents.drop("fingerprint")
    return documents.mapInArrow(add, widened(documents.schema, "fingerprint bigint"))


def _spanning_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """For each list of fingerprints, links that connect all which chains of close pairs connect."""
    for batch in batches:
        groups, links = batch.column("fingerprints"), []
        values, bounds = groups.flatten().to_numpy().view(np.uint64), np.append(0, np.cumsum(groups.value_lengths().to_numpy()))
        sizes = np.diff(bounds)
        pairs = bounds[:-1][sizes == 2]
        close = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_bits]
        links.append(np.column_stack([values[close], values[close + 1]]))
        for k in np.flatnonzero(sizes > 2):
            rest = values[bounds[k] : bounds[k + 1]]
            while len(rest):
                reached, rest = [rest[0]], rest[1:]
                while reached and len(rest):
                    at = reached.pop()
                    near = np.bitwise_count(rest ^ at) <= max_bits
                    found = rest[near]
                    links.append(np.column_stack([np.full(len(found), at), found]))
                    reached.extend(found)
                    rest = rest[~near]
        found = np.concatenate(links).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["src", "dst"])


def close_links(distinct: DataFrame, max_bits: int = 3, blocks: int = 6, tile: int = 4096) -> DataFrame:
    """Links ``src, dst`` between different fingerprints that differ in at most ``max_bits`` bits.

    ``distinct`` has one row per fingerprint. Links within one shared value are
    a spanning forest, not all pairs, so components are exact while a dense
    group of near copies yields as many links as members. A value shared by more
    than ``tile`` fingerprints is cut into tiles and every pair of tiles is
    searched as a group of its own, which bounds what one group holds. Groups are
    sorted, so a task that runs again after a lost executor gives the same links.
    """
    widths = [64 * (i + 1) // blocks - 64 * i // blocks for i in range(blocks)]
    starts = [sum(widths[:i]) for i in range(blocks)]
    masks = []
    for shared in combinations(range(blocks), blocks - max_bits):
        mask = sum(((1 << widths[i]) - 1) << starts[i] for i in shared)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    values = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")).alias("value")) for i, m in enumerate(masks)])
    keyed = distinct.select("fingerprint", F.inline(values))
    large = keyed.groupBy("choice", "value").count().filter(F.col("count") > tile).withColumn("tiles", F.ceil(F.col("count") / tile).cast("int")).drop("count")
    tiled = keyed.join(large, ["choice", "value"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    tiled = tiled.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    groups = tiled.groupBy("choice", "value", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).agg(F.sort_array(F.collect_list("fingerprint")).alias("fingerprints"))
    return groups.filter(F.size("fingerprints") > 1).select("fingerprints").mapInArrow(lambda batches: _spanning_links(batches, max_bits), "src bigint, dst bigint")


def _grouped(documents: DataFrame, key: str, text: str, shingle: int, max_bits: int) -> DataFrame:
    """Each row's key, text hash and fingerprint with its group and the group's smallest key."""
    marked = fingerprints(documents.select(key, text), text, shingle)
    marked = cut_lineage(marked.select(key, F.xxhash64(text).alias("_text"), "fingerprint"))
    distinct = marked.groupBy("fingerprint").agg(F.min(key).alias("_least"))
    labels = connected_components(close_links(distinct.select("fingerprint"), max_bits))
    labels = labels.select(F.col("id").alias("fingerprint"), F.col("component_id").alias("_group"))
    placed = distinct.join(labels, "fingerprint", "left").withColumn("_group", F.coalesce("_group", "fingerprint"))
    least = placed.groupBy("_group").agg(F.min("_least").alias("component_id"))
    return marked.join(placed.drop("_least").join(least, "_group"), "fingerprint")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest key among all documents that chains of
    close fingerprints reach, the document itself included. Null and blank texts
    share fingerprint 0 and are linked like any other. Rows with a null key stay
    in the result; ``component_id`` is null only if every key it covers is. An
    empty table gives an empty result.
    """
    return _grouped(documents, key, text, shingle, max_bits).select(key, "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest key.

    All columns stay. Rows that repeat the key and text are copies too, so one of
    them stays; so does one row of a group without any key.
    """
    columns = documents.columns
    documents, plain = plainly_named(documents)
    key, text = plain[key], plain[text]
    groups = _grouped(documents, key, text, shingle, max_bits).filter(F.col(key).eqNullSafe(F.col("component_id")))
    first = groups.groupBy("_group").agg(F.min("_text").alias("_text"), F.first(key).alias("_key")).drop("_group")
    same = documents[key].eqNullSafe(first["_key"]) & (F.xxhash64(documents[text]) == first["_text"])
    kept = documents.join(first, same, "left_semi").withColumn("_text", F.xxhash64(text))
    return kept.dropDuplicates([key, "_text"]).drop("_text").toDF(*columns)
