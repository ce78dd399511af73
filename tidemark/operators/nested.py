"""Flattening nested records into flat columns.

``flatten_structs`` lifts struct leaves into columns named by their path
joined with ``_``; arrays and maps stay whole and the row count is
unchanged. ``flatten_all`` also explodes arrays (keeping rows whose array
is NULL or empty) until only scalar and map columns remain; sibling
arrays multiply.

Both walk the schema on the driver and emit one projection per level,
so the work itself is plain column expressions and generators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _struct_columns(dtype: T.StructType, path: list[str], expr: Column | None, out: list[tuple[str, Column]]) -> None:
    """Plain fields first in field order, then structs expanded last-first."""
    plain = [f for f in dtype.fields if not isinstance(f.dataType, T.StructType)]
    structs = [f for f in dtype.fields if isinstance(f.dataType, T.StructType)]
    for f in plain:
        col = F.col(f"`{f.name}`") if expr is None else expr.getField(f.name)
        out.append(("_".join([*path, f.name]), col))
    for f in reversed(structs):
        col = F.col(f"`{f.name}`") if expr is None else expr.getField(f.name)
        _struct_columns(f.dataType, [*path, f.name], col, out)


def flattened_columns(schema: T.StructType) -> list[tuple[str, Column]]:
    """(name, expression) of every leaf of ``schema``, in flattening order.

    Raises when two paths give the same name (for example ``a_b`` and
    ``a.b``).
    """
    out: list[tuple[str, Column]] = []
    _struct_columns(schema, [], None, out)
    seen: set[str] = set()
    for name, _ in out:
        if name in seen:
            raise ValueError(f"flattening gives the column name {name!r} twice")
        seen.add(name)
    return out


def flatten_structs(df: DataFrame) -> DataFrame:
    """Lift every struct leaf to a top-level column; arrays stay whole."""
    return df.select(*[col.alias(name) for name, col in flattened_columns(df.schema)])


def _expand_structs_in_place(df: DataFrame) -> DataFrame:
    """Replace each struct column by its fields, where it stood, one level deep."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            cols.extend(F.col(f"`{f.name}`").getField(sub.name).alias(f"{f.name}_{sub.name}") for sub in f.dataType.fields)
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def flatten_all(df: DataFrame, max_levels: int = 64) -> DataFrame:
    """Explode every array and lift every struct until none is left.

    Each array is exploded with ``explode_outer`` in its own projection,
    so sibling arrays give their Cartesian product and a NULL or empty
    array keeps its row with NULL. Struct fields replace their struct
    where it stood, so columns keep the record's field order. No position
    column is added.
    """
    out = df
    for _ in range(max_levels):
        arrays = [f.name for f in out.schema.fields if isinstance(f.dataType, T.ArrayType)]
        structs = [f for f in out.schema.fields if isinstance(f.dataType, T.StructType)]
        if not arrays and not structs:
            return out
        for name in arrays:
            others = [F.col(f"`{c}`") for c in out.columns if c != name]
            out = out.select(*others, F.explode_outer(F.col(f"`{name}`")).alias(name)).select(*[F.col(f"`{c}`") for c in out.columns])
        if any(isinstance(f.dataType, T.StructType) for f in out.schema.fields):
            out = _expand_structs_in_place(out)
    raise ValueError(f"records nest deeper than {max_levels} levels")


def _upper_value(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        # Fields are addressed by position: names differing only in case
        # are ambiguous to a case-insensitive analyzer.
        positional = col.cast(T.StructType([T.StructField(f"_f{i}", f.dataType, True) for i, f in enumerate(dtype.fields)]))
        kept: dict[str, tuple[int, T.DataType]] = {}
        order: list[str] = []
        for i, f in enumerate(dtype.fields):
            upper = f.name.upper()
            if upper not in kept:
                order.append(upper)
            kept[upper] = (i, f.dataType)
        return F.struct(*[_upper_value(positional.getField(f"_f{kept[u][0]}"), kept[u][1]).alias(u) for u in order])
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda e: _upper_value(e, dtype.elementType))
    if isinstance(dtype, T.MapType):
        entries = F.transform(F.map_entries(col), lambda e: F.struct(F.upper(e["key"]).alias("key"), _upper_value(e["value"], dtype.valueType).alias("value")))
        later_wins = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda x: x["key"] == e["key"]))
        return F.when(col.isNull(), F.lit(None)).otherwise(F.map_from_entries(later_wins))
    return col


def upper_keys(df: DataFrame) -> DataFrame:
    """Upper-case every key at every depth of typed columns, values untouched.

    Struct fields are renamed (of two fields that become equal, the later
    wins), arrays are walked element by element and map keys are rewritten
    keeping one of colliding entries (the later in the map's own order;
    maps carry no order of their own). Pure column expressions; JSON
    text without a schema goes through :func:`tidemark.operators.envelope.upper_keys`.
    """
    seen: dict[str, T.StructField] = {}
    for f in df.schema.fields:
        seen[f.name.upper()] = f
    return df.select(*[_upper_value(F.col(f"`{f.name}`"), f.dataType).alias(name) for name, f in seen.items()])
