"""Writing DataFrames to Parquet tables and delimited or JSON files.

Targets are folders. Appends add files to a table's folder. A table that is
replaced keeps its versions side by side (:mod:`tidemark.sinks.versions`) and
is read with :func:`read_current` or :func:`read_or_none`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import cut_lineage
from tidemark.sinks.versions import VERSIONS, read_version, write_version
from tidemark.sources.tables import path_exists


def is_empty(df: DataFrame | None) -> bool:
    """True for ``None`` or a frame without rows (fetches at most one row)."""
    return df is None or df.isEmpty()


def append(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Append rows to a Parquet table; no keys, no de-duplication."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_unless_empty(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> bool:
    """Append only when there is something to write; report whether it did."""
    if is_empty(df):
        return False
    append(df, path, partition_by)
    return True


def replace(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace a table with ``df``, which may read it.

    Readers switch once all rows are written; a write that fails leaves them
    the old ones.
    """
    write_version(df, path, partition_by)


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """Read a table's current rows, or ``None`` when it does not exist yet.

    Only a missing table counts as "none"; any other read error
    propagates instead of silently looking like an empty table.
    """
    if not path_exists(spark, path):
        return None
    if path_exists(spark, f"{path}/{VERSIONS}"):
        return read_version(spark, path, schema=schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_current(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a table's current rows; raises when it does not exist."""
    found = read_or_none(spark, path, schema)
    if found is None:
        raise FileNotFoundError(path)
    return found


def write_routed(df: DataFrame, root: str, route: str = "route") -> None:
    """Append each row to the table of its route, in one write.

    Rows land in ``<root>/<route>=<value>``; each such folder is one
    target table (for example ``route=portal`` and ``route=standard``).
    """
    df.write.mode("append").partitionBy(route).parquet(root)


def _field_types(schema: T.StructType) -> dict[str, T.DataType]:
    return {f.name.lower(): f.dataType for f in schema.fields}


def append_evolving(df: DataFrame, path: str) -> None:
    """Append to a table that may gain columns; reject type conflicts first.

    New columns are allowed (older files read them as NULL through
    ``mergeSchema``). A column whose type differs from the table's raises
    before anything is written, leaving the table as it was.
    """
    spark = df.sparkSession
    existing = read_or_none(spark, path)
    if existing is not None:
        current = _field_types(spark.read.option("mergeSchema", "true").parquet(path).schema)
        conflicts = [
            f"{f.name}: table has {current[f.name.lower()].simpleString()}, batch has {f.dataType.simpleString()}"
            for f in df.schema.fields
            if f.name.lower() in current and current[f.name.lower()] != f.dataType
        ]
        if conflicts:
            raise TypeError("batch conflicts with the table's column types: " + "; ".join(conflicts))
    df.write.mode("append").parquet(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`append_evolving` with all its columns."""
    return spark.read.option("mergeSchema", "true").parquet(path)


DELIMITED_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(df: DataFrame, path: str, delimiter: str = ",", single_file: bool = False, timestamp_format: str | None = None) -> None:
    """Export delimited text with one header line per file and no index.

    Quotes inside values are doubled, NULL is an empty field. Output is
    one file per partition; ``single_file`` funnels it into one file and
    is meant for small exports only.
    """
    out = df
    if timestamp_format is None:
        # Timestamps as their plain text (UTC, fraction digits only as needed).
        out = out.select(
            *[
                F.col(f"`{f.name}`").cast("string").alias(f.name) if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) else F.col(f"`{f.name}`")
                for f in df.schema.fields
            ]
        )
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode("overwrite").options(sep=delimiter, **DELIMITED_OPTIONS)
    if timestamp_format is not None:
        writer = writer.option("timestampFormat", timestamp_format)
    writer.csv(path)


def read_delimited(spark: SparkSession, path: str, delimiter: str = ",", schema: T.StructType | str | None = None) -> DataFrame:
    """Read delimited text written by :func:`write_delimited`; values may span lines."""
    reader = spark.read.options(sep=delimiter, multiLine="true", **DELIMITED_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_json_copy(df: DataFrame, path: str | None, mode: str = "append") -> bool:
    """Write ``df`` as JSON lines when a path is given; no path, no files."""
    if not path:
        return False
    df.write.mode(mode).json(path)
    return True


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict[str, str] | None = None, column_types: str | None = None) -> None:
    """Write to a database table over JDBC, one connection per task.

    ``mode="overwrite"`` replaces the rows with ``truncate`` (the table and
    its grants stay); the result is checkpointed first, so the database is
    only touched once the whole batch is computed.
    """
    out = cut_lineage(df) if mode == "overwrite" else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode).options(**(properties or {}))
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()
