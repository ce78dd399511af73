"""Snapshot tables kept version by version, and what changed from one to the next.

The boards and the live issues are landed as full copies. Each complete copy becomes a version
of its snapshot table. Tables built on them need not read whole snapshots: the change feed lists
what each version inserted, updated and deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.api import complete_run_records, search_runs
from tidemark.session import apply_defaults, new_run_folder
from tidemark.sinks.versions import described, read_series, write_series
from tidemark.sources.tables import read_table

SNAPSHOT = "id bigint, value string"


def snapshot_runs(pages: DataFrame) -> dict[str, DataFrame]:
    """The records of every run that makes a snapshot: ``run_id, extract_date, request_offset, position, id, value``."""
    runs, keys = search_runs(pages)
    complete = runs.filter("status = 'COMPLETE'").select("run_id", "extract_date")
    columns = ("run_id", "extract_date", "request_offset", "position", "id", "value")
    boards = complete_run_records(pages.filter("endpoint = 'board'")).withColumn("id", F.get_json_object("value", "$.id").try_cast("bigint"))
    return {"board": boards.select(*columns), "issue": keys.join(complete, "run_id").select(*columns)}


def add_versions(records: DataFrame, path: str) -> None:
    """Add a version to the table at ``path`` for each run, in the order in which they were fetched.

    Records without an id are left out. Of several with one id in a run, the last one counts.
    Runs that the table has already add nothing, and neither do runs older than its last.
    """
    spark = records.sparkSession
    known = described(spark, path)
    last = max(([about["extract_date"], about["run_id"]] for about in known.values()), default=["", 0])
    # One row per run reaches the driver, which lists one version for each.
    when = F.date_format("extract_date", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    runs = sorted([r.extract_date, r.run_id] for r in records.select(when.alias("extract_date"), "run_id").distinct().collect())
    new = {n: {"extract_date": at, "run_id": run} for n, (at, run) in enumerate((r for r in runs if r > last), max(known, default=0) + 1)}
    if not new:
        return
    numbers = spark.createDataFrame([(about["run_id"], n) for n, about in new.items()], "run_id bigint, version bigint")
    rows = records.join(numbers, "run_id").filter("id is not null")
    rows = rows.groupBy("version", "id").agg(F.max_by("value", F.struct("request_offset", "position")).alias("value"))
    write_series(rows, path, new)


def changes(spark: SparkSession, path: str) -> DataFrame:
    """What each version of a snapshot table changed: ``version, extract_date, id, change, value``.

    A change is ``insert``, ``update`` (another JSON value, whatever its spacing, escapes or key
    order) or ``delete`` (with the value that the record last had).
    """
    about = [(n, about["extract_date"]) for n, about in described(spark, path).items()]
    dates = spark.createDataFrame(about, "version bigint, at string").select("version", F.col("at").cast("timestamp").alias("extract_date"))
    last = max((n for n, _ in about), default=0)
    rows = read_series(spark, path, SNAPSHOT).withColumn("same", F.coalesce(F.to_json(F.try_parse_json("value")), "value"))
    over = Window.partitionBy("id").orderBy("version")
    seen = rows.withColumns({"before": F.lag(F.struct("version", "same")).over(over), "after": F.lead("version").over(over)})
    follows = F.coalesce(F.col("before.version") == F.col("version") - 1, F.lit(False))
    here = F.when(~follows, "insert").when(F.col("before.same") != F.col("same"), "update")
    gone = (F.col("version") < last) & ~F.coalesce(F.col("after") == F.col("version") + 1, F.lit(False))
    both = F.array(F.struct("version", here.alias("change")), F.struct((F.col("version") + 1).alias("version"), F.when(gone, "delete").alias("change")))
    listed = seen.select("id", "value", F.inline(both)).filter("change is not null")
    return listed.join(dates, "version").select("version", "extract_date", "id", "change", "value")


def snapshot_change_feed(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bring the board and live-issue snapshots up to date and list all changes of both.

    One row per table, version and id that differs from the version before.
    """
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "snapshot_change_feed")
    feeds = []
    for name, records in snapshot_runs(read_table(spark, tables_dir, "api_pages")).items():
        add_versions(records, f"{root}/{name}_snapshot")
        feeds.append(changes(spark, f"{root}/{name}_snapshot").select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, feeds)
