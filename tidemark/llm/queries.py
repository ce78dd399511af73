"""The corpus operators applied to whole tables, one function each.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. Operators keep
their own outputs; digests of them are derived here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import chat, copied_passages, importance, mixing, neighbours, packing, quality, repeats, simhash, suffix_tree, token_counts, url_filters
from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table

URL_RULES = (
    url_filters.Rule("allow", "com"),
    url_filters.Rule("block", "example.com", "/en/"),
    url_filters.Rule("allow", "www.example.com", "/en/"),
    url_filters.Rule("block", "net", "/es/"),
    url_filters.Rule("block", "net", "/fr/"),
)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation that no longer one begins with, rendered as text."""
    return chat.render(chat.longest_conversations(read_table(spark, tables_dir, "conversations")))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log probability by a model of nine tenths of them."""
    return suffix_tree.score_texts(read_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 10 == 0)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page by its url: by rule, else by its host's reputation."""
    judged = url_filters.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_low")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules count in each document, and whether they keep it."""
    documents = read_table(spark, tables_dir, "documents")
    counted = cut_lineage(quality.add_counts(documents.select("doc_id", "lang", "source", "text")).drop("text"))
    judged = quality.judge(counted, quality.limits(counted))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens, and whether it is over 4096."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, _tokenizer("piece_bpe_32k.model")).drop("text")


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at set weights takes."""
    return mixing.words_taken(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing all repeated 400-byte passages takes from each document."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and which twentieth is drawn by it."""
    drawn = importance.draw_like(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), percent=5)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def copied_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing all 13-word passages that an earlier document has takes from each document."""
    cut = copied_passages.remove_copied(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
