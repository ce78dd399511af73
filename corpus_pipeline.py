"""From raw documents to packed training sequences.

Documents go through quality rules, near-duplicate and repeated-passage removal and the
mixing of sources, and are then tokenised and packed. Every stage is a function of
``(spark, docs, tables_dir)``; its result is written as Parquet before the next one reads
it, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, packing, quality, repeats, simhash
from tidemark.session import BATCH_BYTES, new_run_folder, settings
from tidemark.sources.tables import read_table


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """Put a new text in its column, and its length in ``n_chars``."""
    return docs.withColumns({"text": F.col(text), "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}).select(*columns)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the base rules and are ordinary for their language and source."""
    ranges = quality.limits(quality.add_counts(docs.select("lang", "source", "text")))
    return quality.judge(quality.add_counts(docs), ranges).filter("kept").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of about 50 words and more out that occur elsewhere; a document with no word left goes."""
    left = repeats.remove_repeats(docs, length=200, gram=50, whole_characters=True)
    return _with_text(left, "kept", docs.columns).filter(F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw blocks of every source until the mix has its target weights; a row is a document's part of a block."""
    return _with_text(mixing.mix(docs), "text", docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 2048 ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("suffix-array dedup", repeated_passages),
    ("mixing sources to target weights", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages.

    Python workers outlive a stage and keep the memory that their largest batch took, so
    batches are small.
    """
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_folder(spark, "corpus_pipeline")
    with settings(spark, {BATCH_BYTES: "4m"}):
        for number, (_, stage) in enumerate(STAGES):
            path = f"{folder}/{number}"
            stage(spark, docs, tables_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
