"""Tables that jobs put into the shared folder."""

from __future__ import annotations

import time

import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.session import stored_lean


def test_lean_table_leaves_no_shuffle_files(spark):
    def shuffle_files():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {line for line in found.split("\n") if line.rsplit("/", 1)[-1].startswith("shuffle_")}

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, files = spark.conf.get(setting), shuffle_files()
    kept = stored_lean(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    assert sorted(r["count"] for r in kept.collect()) == [142] * 1 + [143] * 6
    end = time.time() + 20
    while shuffle_files() - files and time.time() < end:
        time.sleep(0.2)
    assert not shuffle_files() - files
    assert spark.conf.get(setting) == before


def test_python_workers_get_as_much_as_asked_for(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])

    texts = spark.range(0, 64, 1, 1).select(F.repeat(F.col("id").cast("string"), 100_000).alias("text"))
    found = [r.n for r in stored_lean(texts.mapInArrow(sizes, "n long"), "1m").collect()]
    assert len(found) > 5
    assert max(found) < 2_000_000
