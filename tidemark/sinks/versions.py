"""Tables whose readers switch from one complete version to the next.

A write puts its files into a new folder inside the table's folder, and never touches those
of earlier versions. When all of them are there, one small file is added to the table's list of
versions, which says what folders the new version consists of. Readers take the last version
listed. So a write that fails leaves the table as it was, a reader never sees half of one, and
earlier versions stay readable.

A version may keep folders of the one before it. Upserts use this to write only the
parts of a table that they change.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import hadoop_path, list_folder

VERSIONS = "_versions"


class VersionConflict(RuntimeError):
    """Another job wrote this version first."""


def versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of a table's versions, in order; empty if it has none."""
    return [int(name) for name, _ in list_folder(spark, f"{path}/{VERSIONS}") if name.isdigit()]


def _entry(spark: SparkSession, path: str, version: int) -> dict | None:
    """What the list says of a version; ``None`` if it was never finished being listed."""
    fs, entry = hadoop_path(spark, f"{path}/{VERSIONS}/{version:012d}")
    stream = fs.open(entry)
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text) if text else None


def version_parts(spark: SparkSession, path: str, version: int | None = None) -> dict[str, str] | None:
    """The folders that make up a version, by the names of its parts; by default the last one's."""
    for number in [version] if version is not None else reversed(versions(spark, path)):
        if entry := _entry(spark, path, number):
            return entry["parts"]
    return None


def commit(spark: SparkSession, path: str, parts: dict[str, str], version: int | None = None, about: dict | None = None) -> int:
    """List a new version that consists of these folders, and return its number.

    ``about`` is kept with it, for :func:`described`.
    """
    number = version or max(versions(spark, path), default=0) + 1
    fs, entry = hadoop_path(spark, f"{path}/{VERSIONS}/{number:012d}")
    try:
        stream = fs.create(entry, False)
    except Exception as error:
        if fs.exists(entry):
            raise VersionConflict(f"version {number} of {path} exists already") from error
        raise
    try:
        stream.write(bytearray(json.dumps({"parts": parts, "about": about}).encode()))
    finally:
        stream.close()
    return number


def read_parts(spark: SparkSession, path: str, folders: Sequence[str], schema: T.StructType | str | None = None) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*[f"{path}/{folder}" for folder in folders])


def read_version(spark: SparkSession, path: str, version: int | None = None, schema: T.StructType | str | None = None) -> DataFrame | None:
    """One version of a table, by default the last; ``None`` if it has none."""
    parts = version_parts(spark, path, version)
    return None if parts is None else read_parts(spark, path, sorted(parts.values()), schema)


def write_version(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> int:
    """Write ``df`` as the table's next version; it may read the current one."""
    folder, before = f"data-{uuid.uuid4().hex}", max(versions(df.sparkSession, path), default=0)
    df.write.partitionBy(*partition_by or ()).parquet(f"{path}/{folder}")
    return commit(df.sparkSession, path, {"": folder}, before + 1)


def append_version(df: DataFrame, path: str) -> int:
    """Add rows to a table: the next version holds those of the last one and ``df``'s."""
    spark, folder = df.sparkSession, f"data-{uuid.uuid4().hex}"
    before = max(versions(spark, path), default=0)
    df.write.parquet(f"{path}/{folder}")
    return commit(spark, path, {**(version_parts(spark, path, before) or {} if before else {}), folder: folder}, before + 1)


def write_parts(df: DataFrame, path: str, part: str, kept: dict[str, str] | None = None, version: int | None = None, names: dict[str, str] | None = None) -> int:
    """Write a version whose parts are the values of column ``part``; other ``kept`` parts stay.

    ``version`` is the number that it gets, for writers that built on the one before. Parts
    are called ``part=value``, or as ``names`` says for that.
    """
    spark, folder = df.sparkSession, f"data-{uuid.uuid4().hex}"
    df.write.partitionBy(part).parquet(f"{path}/{folder}")
    written = {(names or {}).get(name, name): f"{folder}/{name}" for name, is_folder in list_folder(spark, f"{path}/{folder}") if is_folder}
    return commit(spark, path, {**(kept or {}), **written}, version)


def write_series(df: DataFrame, path: str, about: dict[int, dict], number: str = "version") -> None:
    """Write several whole versions in one job: column ``number`` says to which each row belongs.

    ``about`` has a description of each. They are listed one after the other, once all are
    written. A version may have no rows.
    """
    spark, folder = df.sparkSession, f"data-{uuid.uuid4().hex}"
    df.write.partitionBy(number).parquet(f"{path}/{folder}")
    written = {name for name, _ in list_folder(spark, f"{path}/{folder}")}
    for n in sorted(about):
        name = f"{number}={n}"
        commit(spark, path, {"": f"{folder}/{name}"} if name in written else {}, n, about[n])


def described(spark: SparkSession, path: str) -> dict[int, dict]:
    """The descriptions of all versions, by number."""
    return {n: entry["about"] for n in versions(spark, path) if (entry := _entry(spark, path, n))}


def read_series(spark: SparkSession, path: str, schema: str, number: str = "version") -> DataFrame:
    """The rows of all versions that :func:`write_series` wrote and listed, with their ``number``."""
    folders = sorted({folder for n in versions(spark, path) for folder in (version_parts(spark, path, n) or {}).values()})
    rows = read_parts(spark, path, folders, schema)
    of = F.regexp_extract("_metadata.file_path", f"/{number}=([0-9]+)/", 1).cast("bigint") if folders else F.lit(None).cast("bigint")
    return rows.select("*", of.alias(number))
