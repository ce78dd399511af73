"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames and covers whole tables and whole
texts. Word-based operators share one notion of a word: a run of characters
other than space, tab, line feed, vertical tab, form feed and carriage return.
"""
