"""Reading named Parquet tables from a folder, and listing folders.

A "tables folder" holds one Parquet file or directory per table, named
``<table>.parquet``. Listing goes through the Hadoop file system of the
session, so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def hadoop_path(spark: SparkSession, folder: str):
    """A path and the file system that holds it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(conf), path


def list_folder(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """Names directly inside ``folder`` with a directory flag, name-sorted.

    Only names are brought to the driver; a folder listing is bounded by
    the number of entries, never by data volume.
    """
    fs, path = hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    entries = [(status.getPath().getName(), status.isDirectory()) for status in fs.listStatus(path)]
    return sorted(entries)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def tables_with_prefix(spark: SparkSession, tables_dir: str, prefix: str) -> dict[str, str]:
    """Map object name -> path for tables named ``<prefix><object>.parquet``."""
    found = {}
    for name, _is_dir in list_folder(spark, tables_dir):
        if name.startswith(prefix) and name.endswith(".parquet"):
            found[name[len(prefix) : -len(".parquet")]] = f"{tables_dir.rstrip('/')}/{name}"
    return found
