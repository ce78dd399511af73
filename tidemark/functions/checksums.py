"""Column expressions that render a row as text and hash it.

Two text forms exist:

``concat`` (default)
    Columns sorted by name in binary order, each non-NULL value's text
    joined with ``|``. NULLs are skipped and arrays contribute their
    non-NULL elements in order, so ``(NULL, 'x')`` and ``('x', NULL)``
    render alike. Values are Spark's own text casts: timestamps
    ``yyyy-MM-dd HH:mm:ss[.f]`` in the session zone (UTC), doubles in
    shortest round-trip form with ``d.dE±n`` outside ``[1e-3, 1e7)``.
``strict``
    Every column is rendered, NULL as a marker distinct from any value,
    each value prefixed by its length, and nested values as JSON, so no
    two different rows share a text.

All of it is built-in expressions: hashing stays inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "|"


def sorted_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Columns to hash, sorted by name in binary (code point) order."""
    names = list(columns) if columns is not None else list(df.columns)
    return sorted(names)


def value_text(df: DataFrame, name: str) -> Column:
    """Text of one column for the ``concat`` form (arrays stay arrays)."""
    dtype = df.schema[name].dataType
    col = F.col(f"`{name}`")
    if isinstance(dtype, T.ArrayType):
        element = dtype.elementType
        if isinstance(element, T.StringType):
            return col
        if isinstance(element, (T.StructType, T.MapType, T.ArrayType)):
            return F.transform(col, lambda x: F.to_json(x))
        return col.cast(T.ArrayType(T.StringType()))
    if isinstance(dtype, (T.StructType, T.MapType)):
        return F.to_json(col)
    if isinstance(dtype, T.BinaryType):
        return F.hex(col)
    return col.cast("string")


def row_text(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """The ``concat`` text of each row: sorted columns, NULLs skipped."""
    parts = [value_text(df, c) for c in sorted_columns(df, columns)]
    return F.concat_ws(SEPARATOR, *parts)


def _strict_part(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(f"`{name}`")
    if isinstance(dtype, (T.ArrayType, T.StructType)):
        text = F.to_json(col, {"ignoreNullFields": "false"})
    elif isinstance(dtype, T.MapType):
        text = F.to_json(F.map_from_entries(F.array_sort(F.map_entries(col))), {"ignoreNullFields": "false"})
    elif isinstance(dtype, T.BinaryType):
        text = F.hex(col)
    else:
        text = col.cast("string")
    # "N" marks NULL; "V<length>:" prefixes every present value.
    return F.when(col.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text))


def strict_row_text(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Unambiguous text of each row: NULLs marked, values length-prefixed."""
    parts = [_strict_part(df, c) for c in sorted_columns(df, columns)]
    return F.concat(*parts) if parts else F.lit("")


def checksum(df: DataFrame, columns: Sequence[str] | None = None, mode: str = "concat") -> Column:
    """Lower-case hex SHA-256 of the row text."""
    if mode == "concat":
        text = row_text(df, columns)
    elif mode == "strict":
        text = strict_row_text(df, columns)
    else:
        raise ValueError(f"unknown checksum mode {mode!r}; use 'concat' or 'strict'")
    return F.sha2(text, 256)


# Number of 15-hex-digit (60-bit) slices of a checksum that the table
# digest sums. Four slices keep 240 bits of each row checksum.
DIGEST_SLICES = 4


def checksum_slices(checksum_col: Column) -> list[Column]:
    """The first slices of a hex checksum as exact DECIMAL(38,0) numbers."""
    return [
        F.conv(F.substring(checksum_col, 1 + 15 * i, 15), 16, 10).cast(T.DecimalType(38, 0))
        for i in range(DIGEST_SLICES)
    ]
