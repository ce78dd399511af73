"""Parsing comma-separated lines that are already rows of a table.

A drop folder's files arrive as one row per line. Splitting them with a
regular expression keeps the work in the JVM and lets each line's field
count be inspected, which a fixed-schema CSV reader silently pads or cuts.

Rules: fields are separated by commas; a field may be wrapped in double
quotes, inside which commas are literal and a doubled quote stands for
one quote; one trailing carriage return is removed first; an empty field
is NULL. A field with text after its closing quote is kept as it is written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match: a comma, then a quoted field (possessive, so long
# values do not recurse in the regex engine) or a run of non-comma
# characters. Lines are matched with a comma put in front, so every match
# is non-empty and an empty first field is not skipped.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


def strip_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def unquote(field: Column) -> Column:
    """Field text without its wrapping quotes; doubled quotes undone; empty is NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def split_fields(text: Column) -> Column:
    """Raw (still quoted) fields of a line, as an array."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def parse_fields(text: Column) -> Column:
    """Unquoted field values of a line (NULL for empty fields)."""
    return F.transform(split_fields(text), unquote)
