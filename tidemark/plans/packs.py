"""Load-once ingestion of pack files, and checks on deliveries.

``ingest_pack`` is the daily job for one pack kind:

1. list the drop folder's files of the pack (exact name suffix);
2. keep those whose exact name is not in the ledger (an anti join);
3. parse every line of all new files in one scan; drop header and
   NULL-key lines; quarantine lines of the wrong width;
4. append the rows, named by position and tagged with ``file_name``, to
   the raw table, and the new names to the ledger;
5. rebuild the staging table (renamed columns, ``load_date``,
   ``loaded_by``) and publish the fact view over it.

A run with no new file leaves every target unchanged, so a second run
adds nothing.

The drop folder is given as two tables: ``drop_listing`` (one row per
file) and ``drop_lines`` (one row per line).
"""

from __future__ import annotations

import datetime as dt
import getpass
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import packs, shaping
from tidemark.operators.packs import INTENT, LEADS, PackSpec
from tidemark.session import apply_defaults, cut_lineage, new_run_folder
from tidemark.sinks.tables import append, read_current, read_or_none, replace
from tidemark.sinks.versions import version_parts
from tidemark.sources.tables import read_table

LEDGER_SCHEMA = "file_name string, pack string, loaded_at timestamp, run_id bigint"


@dataclass(frozen=True)
class PackTargets:
    """Where one pack's tables live inside a warehouse folder."""

    root: str
    spec: PackSpec

    @property
    def raw(self) -> str:
        return f"{self.root}/raw_{self.spec.name}"

    @property
    def ledger(self) -> str:
        return f"{self.root}/file_ledger"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine_{self.spec.name}"

    @property
    def staging(self) -> str:
        return f"{self.root}/stg_{self.spec.name}"

    @property
    def fact_view(self) -> str:
        return "fact_predictive_leads" if self.spec is LEADS else f"fact_{self.spec.name}"


def staging_frame(raw: DataFrame, spec: PackSpec, load_date: dt.datetime, loaded_by: str | None) -> DataFrame:
    """Rename raw columns to staging names and stamp ``load_date``, ``loaded_by``.

    No casts and no de-duplication: staging keeps the delivered text.
    """
    renamed = shaping.rename_columns(raw, dict(zip(spec.headers, spec.columns)))
    return shaping.stamp_load(renamed, load_date, loaded_by, user_column="loaded_by")


def fact_columns(spec: PackSpec) -> list[str]:
    """The published mart columns, in order."""
    return [*spec.columns, "load_date", "loaded_by"]


def ingest_pack(
    spark: SparkSession,
    spec: PackSpec,
    listing: DataFrame,
    lines: DataFrame,
    targets: PackTargets,
    earlier_ledger: DataFrame | None = None,
    run_time: dt.datetime | None = None,
    loaded_by: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Load new files of one pack, then rebuild staging and the fact view.

    Returns the fact view. ``earlier_ledger`` holds loads recorded before
    this warehouse existed; names in it or in the warehouse ledger are
    skipped.

    The ledger is written last, and every append before it leaves out files
    whose rows are there already. So a load that died anywhere is completed
    by the next one, without a row twice.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    run_id = run_id if run_id is not None else int(run_time.timestamp())
    own_ledger = read_or_none(spark, targets.ledger, LEDGER_SCHEMA)
    known = [d.select("file_name") for d in (earlier_ledger, own_ledger) if d is not None]
    files = packs.pack_files(listing, spec).select("file_name")
    fresh = files
    for ledger in known:
        fresh = packs.new_files(fresh, ledger)
    # Materialised reliably: the ledger this depends on is appended below.
    fresh = cut_lineage(fresh)
    names = fresh.agg(F.min("file_name"), F.max("file_name")).first()
    if names[0] is None:
        return _publish(spark, spec, targets, None)

    # Read once for the rows and once for the quarantine: a task then holds no parsed lines in
    # memory, however many its part of the files has.
    classified = packs.classify_lines(lines.join(fresh, "file_name", "inner"), spec.width, spec.header_key)
    rows = packs.positional_rows(classified, spec)
    append(_not_in(spark, rows, targets.raw, names), targets.raw)
    quarantined = classified.filter(F.col("line_class") == "bad_width").select(
        "file_name", "line_no", F.lit(spec.name).alias("pack"), F.col("field_count").cast("int").alias("field_count"), "line"
    )
    append(_not_in(spark, quarantined, targets.quarantine, names), targets.quarantine)
    fact = _publish(spark, spec, targets, (run_time, loaded_by))
    ledger_rows = fresh.select(
        "file_name",
        F.lit(spec.name).alias("pack"),
        F.lit(run_time).cast("timestamp").alias("loaded_at"),
        F.lit(run_id).cast("bigint").alias("run_id"),
    )
    append(ledger_rows, targets.ledger)
    return fact


def _not_in(spark: SparkSession, rows: DataFrame, path: str, names: tuple[str, str]) -> DataFrame:
    """Rows of files that the table at ``path`` does not hold yet.

    ``names`` are the first and last file name of ``rows``. The table's Parquet files say
    what names they hold, so those of earlier deliveries are skipped unread.
    """
    landed = read_or_none(spark, path)
    if landed is None:
        return rows
    there = shaping.loaded_files(landed.filter(F.col("file_name").between(*names)))
    return rows.join(there, "file_name", "left_anti").select(*rows.columns)


def _publish(spark: SparkSession, spec: PackSpec, targets: PackTargets, stamp) -> DataFrame:
    """Rebuild staging from the raw table (when loaded) and (re)create the fact view."""
    if stamp is not None:
        raw = spark.read.parquet(targets.raw)
        replace(staging_frame(raw, spec, stamp[0], stamp[1]), targets.staging)
    staged = read_or_none(spark, targets.staging)
    if staged is None:
        schema = ", ".join(f"{c} string" for c in spec.columns) + ", load_date timestamp, loaded_by string"
        staged = spark.createDataFrame([], schema)
    fact = shaping.project_columns(staged, fact_columns(spec))
    fact.createOrReplaceTempView(targets.fact_view)
    return spark.table(targets.fact_view)


def _ingest(spark: SparkSession, tables_dir: str, spec: PackSpec, warehouse: str | None, run_time, loaded_by) -> DataFrame:
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, f"{spec.name}_ingest")
    listing = read_table(spark, tables_dir, "drop_listing")
    lines = read_table(spark, tables_dir, "drop_lines")
    earlier = read_table(spark, tables_dir, "file_ledger")
    return ingest_pack(spark, spec, listing, lines, PackTargets(root, spec), earlier, run_time, loaded_by or getpass.getuser())


def intent_ingest(spark: SparkSession, tables_dir: str, warehouse: str | None = None, run_time: dt.datetime | None = None, loaded_by: str | None = None) -> DataFrame:
    """Load new intent files and rebuild the intent staging table and fact view."""
    return _ingest(spark, tables_dir, INTENT, warehouse, run_time, loaded_by)


def leads_ingest(spark: SparkSession, tables_dir: str, warehouse: str | None = None, run_time: dt.datetime | None = None, loaded_by: str | None = None) -> DataFrame:
    """Load new predictive-lead files and rebuild their staging table and fact view."""
    return _ingest(spark, tables_dir, LEADS, warehouse, run_time, loaded_by)


def publish_mart(spark: SparkSession, spec: PackSpec, targets: PackTargets, staging: str, marts: str) -> str:
    """Put a pack's staging table and its fact view in the catalog; return the view's name.

    The staging table stays where the load wrote it, and any session on the catalog can
    read the view. It shows the load that was published last, as a whole.
    """
    columns = fact_columns(spec)
    if read_or_none(spark, targets.staging) is None:
        types = ", ".join(f"{c} string" for c in spec.columns) + ", load_date timestamp, loaded_by string"
        replace(spark.createDataFrame([], types), targets.staging)
    (folder,) = version_parts(spark, targets.staging).values()
    location = f"{targets.staging}/{folder}"
    table, view = f"{staging}.stg_{spec.name}", f"{marts}.{targets.fact_view}"
    for schema in (staging, marts):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(f'`{c}`' for c in columns)} FROM {table}")
    return view


def marts_publish(spark: SparkSession, tables_dir: str, warehouse: str | None = None, staging: str = "staging", marts: str = "marts") -> DataFrame:
    """Load both packs, publish their fact views, and report on both from another session.

    One row per company: how many intent and lead rows the views hold of it.
    """
    root = warehouse or new_run_folder(spark, "marts_publish")
    views = []
    for spec, load in ((INTENT, intent_ingest), (LEADS, leads_ingest)):
        load(spark, tables_dir, root)
        views.append(publish_mart(spark, spec, PackTargets(root, spec), staging, marts))
    reader = spark.newSession()
    apply_defaults(reader)
    intent, leads = (reader.table(v).select("vendor_mid") for v in views)
    both = intent.withColumns({"i": F.lit(1), "l": F.lit(0)}).unionByName(leads.withColumns({"i": F.lit(0), "l": F.lit(1)}))
    return both.groupBy("vendor_mid").agg(F.sum("i").alias("intent_rows"), F.sum("l").alias("lead_rows"))


def pack_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pack file, line counts by class and whether the ledger holds it."""
    apply_defaults(spark)
    return packs.line_audit(
        read_table(spark, tables_dir, "drop_listing"),
        read_table(spark, tables_dir, "drop_lines"),
        read_table(spark, tables_dir, "file_ledger"),
    )


def pack_bad_rows(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the quarantine table: pack-file lines of the wrong width."""
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "pack_bad_rows")
    bad = packs.bad_width_lines(read_table(spark, tables_dir, "drop_listing"), read_table(spark, tables_dir, "drop_lines"))
    replace(bad, f"{root}/quarantine")
    return read_current(spark, f"{root}/quarantine")


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered again under another name with identical content."""
    apply_defaults(spark)
    listing = read_table(spark, tables_dir, "drop_listing").select("file_name")
    lines = read_table(spark, tables_dir, "drop_lines").join(listing, "file_name", "left_semi")
    return packs.redelivered(lines)


def intent_rows(spark: SparkSession, tables_dir: str, with_position: bool = False) -> DataFrame:
    """Every intent row of every listed intent file, ledger ignored."""
    return packs.pack_rows(read_table(spark, tables_dir, "drop_listing"), read_table(spark, tables_dir, "drop_lines"), INTENT, with_position)


def lead_rows(spark: SparkSession, tables_dir: str, with_position: bool = False) -> DataFrame:
    """Every lead row of every listed leads file, ledger ignored."""
    return packs.pack_rows(read_table(spark, tables_dir, "drop_listing"), read_table(spark, tables_dir, "drop_lines"), LEADS, with_position)


# Reference SQL (DuckDB dialect) over the drop-folder tables registered as
# views under their own names. Lines are split with a regular expression:
# each line is prefixed with a comma so that every field is comma-led.
PACK_LINES_SQL = r"""
WITH listed AS (
    SELECT file_name, modified_at,
           CASE WHEN suffix(file_name, 'intent.csv') THEN 'intent'
                WHEN suffix(file_name, 'predictiveleads.csv') THEN 'predictiveleads' END AS pack,
           CASE WHEN suffix(file_name, 'intent.csv') THEN 12 ELSE 18 END AS width,
           CASE WHEN suffix(file_name, 'intent.csv') THEN 'CRM Account ID' ELSE 'CRM Lead ID' END AS header_key
    FROM drop_listing
    WHERE suffix(file_name, 'intent.csv') OR suffix(file_name, 'predictiveleads.csv')
), texts AS (
    SELECT d.file_name, d.line_no, d.line, l.modified_at, l.pack, l.width, l.header_key,
           CASE WHEN suffix(d.line, chr(13)) THEN d.line[1:-2] ELSE d.line END AS t
    FROM drop_lines d JOIN listed l USING (file_name)
), parsed AS (
    SELECT *,
           list_transform(regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda x: CASE WHEN x = '' THEN NULL
                                    WHEN length(x) >= 2 AND prefix(x, '"') AND suffix(x, '"') THEN replace(x[2:-2], '""', '"')
                                    ELSE x END) AS f
    FROM texts
)
SELECT *, len(f) AS field_count,
       CASE WHEN t = '' THEN 'blank'
            WHEN f[1] = header_key THEN 'header'
            WHEN f[1] IS NULL THEN 'null_key'
            WHEN len(f) <> width THEN 'bad_width'
            ELSE 'loaded' END AS line_class
FROM parsed
"""

PACK_LOAD_AUDIT_SQL = f"""
WITH classified AS ({PACK_LINES_SQL}),
counts AS (
    SELECT file_name, count(*) AS lines,
           count(*) FILTER (WHERE line_class = 'blank') AS blank_lines,
           count(*) FILTER (WHERE line_class = 'header') AS header_lines,
           count(*) FILTER (WHERE line_class = 'null_key') AS null_key_lines,
           count(*) FILTER (WHERE line_class = 'bad_width') AS bad_width_lines,
           count(*) FILTER (WHERE line_class = 'loaded') AS loaded_lines
    FROM classified GROUP BY file_name
)
SELECT l.file_name,
       CASE WHEN suffix(l.file_name, 'intent.csv') THEN 'intent' ELSE 'predictiveleads' END AS pack,
       coalesce(c.lines, 0) AS lines, coalesce(c.blank_lines, 0) AS blank_lines,
       coalesce(c.header_lines, 0) AS header_lines, coalesce(c.null_key_lines, 0) AS null_key_lines,
       coalesce(c.bad_width_lines, 0) AS bad_width_lines, coalesce(c.loaded_lines, 0) AS loaded_lines,
       l.file_name IN (SELECT file_name FROM file_ledger) AS already_loaded
FROM drop_listing l LEFT JOIN counts c USING (file_name)
WHERE suffix(l.file_name, 'intent.csv') OR suffix(l.file_name, 'predictiveleads.csv')
"""

PACK_BAD_ROWS_SQL = f"""
WITH classified AS ({PACK_LINES_SQL})
SELECT file_name, line_no, pack, CAST(field_count AS INTEGER) AS field_count, line
FROM classified WHERE line_class = 'bad_width'
"""

INTENT_COLUMN_LIST = ", ".join(f"f[{i + 1}] AS {c}" for i, c in enumerate(INTENT.columns))
LEAD_COLUMN_LIST = ", ".join(f"f[{i + 1}] AS {c}" for i, c in enumerate(LEADS.columns))

# Every intent row of every listed intent file, with its file and line.
INTENT_ROWS_SQL = f"""
SELECT {INTENT_COLUMN_LIST}, file_name, line_no, modified_at
FROM ({PACK_LINES_SQL}) WHERE pack = 'intent' AND line_class = 'loaded'
"""

# Every lead row of every listed leads file, with its file and line.
LEAD_ROWS_SQL = f"""
SELECT {LEAD_COLUMN_LIST}, file_name, line_no, modified_at
FROM ({PACK_LINES_SQL}) WHERE pack = 'predictiveleads' AND line_class = 'loaded'
"""

REDELIVERED_FILES_SQL = """
WITH files AS (
    SELECT file_name, count(*) AS lines, string_agg(line, chr(10) ORDER BY line_no) AS content
    FROM drop_lines WHERE file_name IN (SELECT file_name FROM drop_listing) GROUP BY file_name
), firsts AS (
    SELECT content, lines, min(file_name) AS original FROM files GROUP BY content, lines
)
SELECT f.file_name, x.original, f.lines
FROM files f JOIN firsts x USING (content, lines) WHERE f.file_name <> x.original
"""


def ingest_pack_folder(
    spark: SparkSession,
    spec: PackSpec,
    folder: str,
    warehouse: str,
    earlier_ledger: DataFrame | None = None,
    run_time: dt.datetime | None = None,
    loaded_by: str | None = None,
) -> DataFrame:
    """The daily load of one pack kind straight from a drop folder.

    The folder is listed without reading contents; only files whose names
    are new to the ledger are scanned, all in one text scan. Their names
    (bounded by the number of delivered files) are the only values that
    reach the driver.
    """
    from tidemark.sources.drop_folder import list_files, read_lines

    apply_defaults(spark)
    targets = PackTargets(warehouse, spec)
    listing = list_files(spark, folder, spec.suffix)
    own_ledger = read_or_none(spark, targets.ledger, LEDGER_SCHEMA)
    fresh = listing
    for ledger in (earlier_ledger, own_ledger):
        if ledger is not None:
            fresh = packs.new_files(fresh, ledger)
    names = [r.file_name for r in fresh.select("file_name").collect()]
    paths = [f"{folder.rstrip('/')}/{n}" for n in names]
    lines = read_lines(spark, paths).withColumn("line_no", F.lit(None).cast("bigint"))
    return ingest_pack(spark, spec, listing, lines, targets, earlier_ledger, run_time, loaded_by)
