"""Quality counts against a plain count, and limits that follow each group."""

from __future__ import annotations

import re

from tidemark.llm.quality import add_counts, judge, limits

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            duplicates += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated)


def test_counts_match_a_plain_count(spark):
    texts = [None, "", "  \n\t", "a", "a b c a b c a b c d", "é ü#1 <b>\né ü#1 <b>\n \n \nx", "a a a a a", "x\r\nx\r\nx\x0b\x0cy\x85z q", "|" * 30_000]
    rows = [(i, t, -1) for i, t in enumerate(texts)]
    found = add_counts(spark.createDataFrame(rows, "doc_id long, text string, n_words long")).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found} == {i: plain_counts(t) for i, t, _ in rows}


def test_limits_follow_the_group(spark):
    # Invented texts: in source "code" every word carries a symbol, in "prose" none does but one text's.
    def text(i, mark):
        return " ".join(f"w{i}x{k}{mark}" for k in range(60))

    rows = [(i, text(i, "#"), "en", "code") for i in range(150)] + [(1000 + i, text(i, ""), "en", "prose") for i in range(150)]
    rows += [(2000, text(5, "#"), "en", "prose"), (2001, text(6, ""), None, None), (2002, None, "en", "prose"), (2003, "too short", "xx", "prose")]
    counted = add_counts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    dropped = {r.doc_id for r in judge(counted, limits(counted)).filter("not kept").collect()}
    assert dropped == {2000, 2002, 2003}


def test_limits_follow_the_spread(spark):
    # Invented texts of 100 words, some with a symbol: none in "clean", up to ten in "varied".
    def text(i, marked):
        return " ".join(f"w{100 + i}x{k}{'#' if k < marked else ''}" for k in range(100))

    rows = [(i, text(i, 0), "en", "clean") for i in range(200)] + [(1000 + i, text(i, i % 11), "en", "varied") for i in range(200)]
    rows += [(2000, text(300, 35), "en", "clean"), (2001, text(301, 35), "en", "varied")]
    counted = add_counts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    ranges = limits(counted)
    high = {r._source: r.symbol_share_high for r in ranges.collect()}
    assert high["varied"] > 2 * high["clean"]
    assert {r.doc_id for r in judge(counted, ranges).filter("not kept").collect()} == {2000}


def test_empty_table(spark):
    counted = add_counts(spark.createDataFrame([], "doc_id long, text string, lang string, source string"))
    assert judge(counted, limits(counted)).count() == 0
