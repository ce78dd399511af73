"""Session settings and the shared folders jobs write to.

Jobs never pick a machine-local temporary folder. Targets and lineage
checkpoints live under the folder the cluster names in
``spark.checkpoint.dir``; when that is unset, under the session's
warehouse folder, which is by definition where the cluster keeps tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for audit columns and
# parsed times, adaptive execution for skewed keys and small shuffles.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# How many bytes Python workers get at once.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str | None = None, app_name: str = "tidemark", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {"spark.ui.enabled": "false", **SESSION_DEFAULTS, **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings jobs depend on (time zone, AQE)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job targets."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/_tidemark_checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used between iterations and before overwriting a table the plan reads
    from. A reliable checkpoint survives executor loss, unlike a local one.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """``df`` written to the shared folder (at ``path``, if given) and read back.

    For results that are small beside what they are joined to: Spark then knows
    their real size, and broadcasts them only if that is below its threshold.
    """
    path = path or new_run_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for what runs inside the ``with`` block."""
    before = {setting: spark.conf.get(setting) for setting in changed}
    try:
        for setting, value in changed.items():
            spark.conf.set(setting, value)
        yield
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)


def stored_lean(df: DataFrame, batch: str | None = None, path: str | None = None) -> DataFrame:
    """Like :func:`stored`, for large shuffles: their files are removed once ``df`` is written.

    ``batch`` (like "4m") bounds the bytes that Python workers get at once, if given.
    """
    changed = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    if batch:
        changed[BATCH_BYTES] = batch
    with settings(df.sparkSession, changed):
        return stored(df, path)


@contextmanager
def stored_meanwhile(df: DataFrame, batch: str | None = None) -> Iterator[DataFrame]:
    """Like :func:`stored_lean`, in a new folder that is removed when the ``with`` block ends."""
    spark = df.sparkSession
    folder = new_run_folder(spark, "stored")
    try:
        yield stored_lean(df, batch, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
