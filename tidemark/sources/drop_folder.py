"""A drop folder read directly: listing pack files and reading their lines.

The listing asks the folder's file system for names, sizes and
modification times only; contents are never opened, and zero-byte files
(which Spark's file scans skip) are listed too. Lines of many files are
read in one text scan; each line keeps its file's exact base name (Spark
reports names URL-encoded).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def base_name(path_name):
    """A file's exact base name from the URL-encoded name Spark reports."""
    return F.url_decode(F.replace(path_name, F.lit("+"), F.lit("%2B")))


def list_files(spark: SparkSession, folder: str, suffix: str | None = None) -> DataFrame:
    """``file_name, size_bytes, modified_at`` of the files directly in ``folder``.

    With ``suffix`` only names ending exactly in it (case counts) are kept.
    Not recursive; hidden names (leading ``.`` or ``_``) are skipped.
    """
    import datetime as dt

    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() or name.startswith((".", "_")) or (suffix and not name.endswith(suffix)):
            continue
        when = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, tz=dt.timezone.utc)
        rows.append((name, int(status.getLen()), when))
    return spark.createDataFrame(rows, "file_name string, size_bytes bigint, modified_at timestamp")


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``file_name, line`` for every line of the given files, in one scan."""
    if not paths:
        return spark.createDataFrame([], "file_name string, line string")
    lines = spark.read.text(list(paths), lineSep="\n")
    return lines.select(base_name(F.col("_metadata.file_name")).alias("file_name"), F.col("value").alias("line"))


def scan_csv_raw(spark: SparkSession, paths: Sequence[str] | str, columns: Sequence[str]) -> DataFrame:
    """CSV read with no header handling and no inference: every column a string.

    The header line comes back as a data row (drop it by its first field).
    Quotes inside quoted values are doubled. Rows wider or narrower than
    ``columns`` are padded or cut by the reader, so checking the width
    needs the line-level parser in :mod:`tidemark.operators.packs`.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(header="false", quote='"', escape='"', mode="PERMISSIVE").csv(paths)
