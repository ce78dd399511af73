"""Jobs over landed API responses: loads, snapshots, checks and rollups.

Responses of two paged JSON APIs (an issue tracker and a
product-analytics service) are landed as rows of the ``api_pages``
table. The jobs here turn them into raw envelope tables (one JSON record
per row with audit timestamps), validate runs before writing, keep
snapshots and current-state tables, and report on usage.

Every job computes run-level facts (first page's total, records received,
missing lists) with one map-side-combined aggregate over narrow page
values, and only then touches the records, so a run with very many pages
never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.values import epoch_millis_to_timestamp, week_start
from tidemark.operators import envelope, pages as pg, shaping
from tidemark.operators.latest import latest_per_key, merge_latest
from tidemark.session import apply_defaults, cut_lineage, new_run_folder, stored
from tidemark.sinks.tables import append, is_empty, read_or_none, replace
from tidemark.sources.endpoints import RecordedServer, endpoint_records, land_endpoints
from tidemark.sources.tables import read_table

DEFAULT_EXTRACT_DATE = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
# Start point of an incremental read when nothing has been landed yet.
DEFAULT_HIGH_WATER_MARK = "2014-01-01"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _pages(spark: SparkSession, tables_dir: str, endpoint: str | None = None) -> DataFrame:
    pages = read_table(spark, tables_dir, "api_pages")
    return pages if endpoint is None else pages.filter(F.col("endpoint") == endpoint)


def json_field(value: Column, path: str) -> Column:
    """One field of a JSON text column, as text."""
    return F.get_json_object(value, path)


def route(subscription: Column) -> Column:
    """'portal' for a non-empty subscription, else 'standard'."""
    return F.when(subscription.isNotNull() & (subscription != ""), "portal").otherwise("standard")


# --- paged loads -----------------------------------------------------------


def _land(rows: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Append the rows of runs not landed yet to a raw table and read it back.

    A run is written in one job, so after a crash or on a repeat each run
    still is in the table exactly once. Reading with the rows' own schema keeps the partition column's type and
    gives an empty table when nothing has been landed yet.
    """
    spark = rows.sparkSession
    landed = read_or_none(spark, path, rows.schema)
    fresh = rows if landed is None else rows.join(landed.select("run_id").distinct(), "run_id", "left_anti").select(*rows.columns)
    append(fresh, path, partition_by=[partition_by])
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def complete_run_records(pages: DataFrame, expected: str = "first_total", every_list: bool = True) -> DataFrame:
    """Records of runs that are complete: they number at least the expected
    count (``first_total`` or ``first_size``) and, with ``every_list``, every
    counted page has its list. Columns: ``run_id, extract_date, request_offset, position, value``."""
    enough = F.col("received") >= F.col(expected)
    complete = pg.run_summary(pages).filter(enough & (F.col("missing_list_pages") == 0) if every_list else enough)
    taken = pg.counted_pages(pages).join(stored(complete.select("run_id", "extract_date")), "run_id")
    return pg.page_records(taken, keep=("run_id", "extract_date", "request_offset"))


def board_rows(pages: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Every board of each complete board run.

    Incomplete runs (a page without its list, or fewer records than the
    first page's total) have no rows.
    """
    return complete_run_records(pages.filter("endpoint = 'board'")).select(
        "run_id",
        json_field(F.col("value"), "$.id").try_cast("bigint").alias("board_id"),
        "value",
        "extract_date",
        F.lit(load_time or _now()).cast("timestamp").alias("load_date"),
    )


def boards_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None, load_time: dt.datetime | None = None) -> DataFrame:
    """Append every board of each complete board run to the raw board table."""
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "boards_load")
    return _land(board_rows(_pages(spark, tables_dir), load_time), f"{root}/raw_board", "run_id")


def sla_records_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land service-level records of every complete sized run (``size`` announced)."""
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "sla_records_load")
    records = complete_run_records(_pages(spark, tables_dir, "sla"), expected="first_size", every_list=False)
    rows = records.select("run_id", json_field(F.col("value"), "$.id").try_cast("bigint").alias("issue_id"), "value", "extract_date")
    return _land(rows, f"{root}/raw_sla", "run_id")


def projects_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land project records of runs that end with an empty page.

    The endpoint reports no total: a run's pages are taken in offset order
    up to its first empty page; a run without one is incomplete.
    """
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "projects_load")
    counted = pg.with_records(pg.counted_pages(_pages(spark, tables_dir, "project")))
    ends = counted.groupBy("run_id").agg(
        F.min(F.when(F.size("records") == 0, F.col("request_offset"))).alias("_end"),
        F.min("fetched_at").alias("extract_date"),
    )
    complete = stored(ends.filter(F.col("_end").isNotNull()))
    taken = counted.join(complete, "run_id", "inner").filter(F.col("request_offset") < F.col("_end"))
    rows = taken.select("run_id", "extract_date", F.explode("records").alias("value")).select(
        "run_id", json_field(F.col("value"), "$.key").alias("project_key"), "value", "extract_date"
    )
    return _land(rows, f"{root}/raw_project", "run_id")


def search_runs(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each search run with its ``status``, and the records of all runs."""
    pages = pages.filter("endpoint = 'search'")
    summary = pg.run_summary(pages)
    records = pg.page_records(pg.counted_pages(pages), keep=("run_id", "request_offset")).select(
        "run_id",
        "request_offset",
        "position",
        "value",
        json_field(F.col("value"), "$.id").try_cast("bigint").alias("id"),
        json_field(F.col("value"), "$.key").alias("key"),
    )
    bad = records.groupBy("run_id").agg(F.count_if(F.col("id").isNull() | F.col("key").isNull()).alias("bad_records"))
    checked = summary.join(bad, "run_id", "left").withColumn("bad_records", F.coalesce("bad_records", F.lit(0)))
    return checked.withColumn("status", snapshot_status()), records


def snapshot_status() -> Column:
    """Why a search run may or may not replace the key snapshot."""
    return (
        F.when(F.col("missing_list_pages") > 0, "MALFORMED")
        .when(F.col("bad_records") > 0, "MALFORMED")
        .when(F.coalesce(F.col("first_total"), F.lit(0)) == 0, "EMPTY")
        .when(F.col("received") < F.col("first_total"), "SHORT")
        .otherwise("COMPLETE")
    )


def replace_snapshot(run_records: DataFrame, run_status: str, extract_date: dt.datetime, target: str) -> bool:
    """Overwrite the key snapshot with one run's records, after all pages arrived.

    Raises on a short or malformed run and keeps the old snapshot; an
    empty run keeps the old snapshot too.
    """
    if run_status in ("SHORT", "MALFORMED"):
        raise ValueError(f"search run is {run_status.lower()}; the key snapshot is kept")
    if run_status == "EMPTY" or is_empty(run_records):
        return False
    rows = run_records.select("id", "key").dropDuplicates(["id"]).withColumn("extract_date", F.lit(extract_date).cast("timestamp"))
    replace(rows, target)
    return True


def land_issue_keys(pages: DataFrame, run_id: int, target: str) -> bool:
    """Replace the key snapshot with a search run that has just been landed.

    Raises on a short or malformed run. That and an empty run leave the snapshot as it was.
    """
    runs, records = search_runs(pages.filter(F.col("run_id") == run_id))
    run = runs.first()
    return run is not None and replace_snapshot(records, run["status"], run["extract_date"], target)


def active_issue_keys(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The live issue-key snapshot after applying every landed search run.

    Runs apply in order of their first fetch; the last complete, non-empty
    run wins, since each replaces the snapshot whole. Only that run's
    records are written, once.
    """
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "active_issue_keys")
    target = f"{root}/issue_keys_snapshot"
    runs, records = search_runs(_pages(spark, tables_dir))
    last = runs.filter(F.col("status") == "COMPLETE").agg(F.max_by(F.struct("run_id", "extract_date"), "extract_date").alias("r")).first()["r"]
    if last is not None:
        replace_snapshot(records.filter(F.col("run_id") == last["run_id"]), "COMPLETE", last["extract_date"], target)
    current = read_or_none(spark, target)
    if current is None:
        return spark.createDataFrame([], "id bigint, key string, extract_date timestamp")
    return current.select("id", "key", "extract_date")


def issue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_issues with the issue id read as a number."""
    raw = read_table(spark, tables_dir, "raw_issues")
    return raw.withColumn("id", json_field(F.col("value"), "$.id").try_cast("bigint"))


def deleted_issues(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Issues in the loaded history that the live key snapshot no longer holds.

    Only history extracted before the snapshot is compared. Each deleted
    issue reports the key and extract date of its latest history row.
    """
    apply_defaults(spark)
    snapshot = active_issue_keys(spark, tables_dir, warehouse)
    taken_at = snapshot.agg(F.max("extract_date")).first()[0]
    if taken_at is None:
        # Without a live snapshot no issue can be told deleted.
        return spark.createDataFrame([], "id bigint, key string, last_extract_date timestamp")
    history = issue_history(spark, tables_dir).filter(F.col("extract_date") < F.lit(taken_at))
    gone = history.join(snapshot.select("id"), "id", "left_anti")
    latest = latest_per_key(gone.select("id", "extract_date", "load_date", "value"), ["id"], ["extract_date", "load_date", "value"])
    return latest.select("id", json_field(F.col("value"), "$.key").alias("key"), F.col("extract_date").alias("last_extract_date"))


def high_water_mark(spark: SparkSession, table: DataFrame | None, column: str = "extract_date", default: str = DEFAULT_HIGH_WATER_MARK) -> DataFrame:
    """One row: the latest ``column`` as yyyy-MM-dd (UTC), or ``default``
    when the table is empty or does not exist."""
    if table is None:
        return spark.createDataFrame([(default,)], "high_water_mark string")
    return table.agg(F.coalesce(F.date_format(F.max(column), "yyyy-MM-dd"), F.lit(default)).alias("high_water_mark"))


def boards_high_water_mark(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Latest extract date of the raw board table, the next incremental start."""
    apply_defaults(spark)
    return high_water_mark(spark, boards_load(spark, tables_dir, warehouse))


def page_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per counted page and the running offset within each run."""
    apply_defaults(spark)
    return pg.record_counts(_pages(spark, tables_dir))


def page_run_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed run: errors, duplicates, missing lists, expected vs received."""
    apply_defaults(spark)
    return pg.run_check(_pages(spark, tables_dir))


def extract_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every counted page, under its endpoint's record key."""
    apply_defaults(spark)
    return pg.page_records(pg.counted_pages(_pages(spark, tables_dir)))


# --- product analytics -----------------------------------------------------


def account_records(pages: DataFrame) -> DataFrame:
    """Account records of counted account pages with page metadata."""
    counted = pg.counted_pages(pages.filter(F.col("endpoint") == "account"))
    return pg.page_records(counted, keep=("page_id", "run_id", "subscription", "fetched_at"))


# The visitor record fields the jobs read; other fields stay in the JSON text.
VISITOR_FIELDS = (
    "visitorId STRING, accountId STRING, "
    "metadata STRUCT<agent: STRUCT<language: STRING>, auto: STRUCT<firstvisit: BIGINT, lastvisit: BIGINT>>"
)


def visitor_records(pages: DataFrame) -> DataFrame:
    """Visitor records of counted visitor pages, with ids and visit times parsed.

    Each record's text is parsed once, for all the fields the jobs read.
    """
    counted = pg.counted_pages(pages.filter(F.col("endpoint") == "visitor"))
    records = pg.page_records(counted, keep=("page_id", "run_id", "subscription", "fetched_at"))
    parsed = records.withColumn("_r", F.from_json(F.col("value"), VISITOR_FIELDS))
    return parsed.withColumns(
        {
            "visitor_id": F.col("_r.visitorId"),
            "account_id": F.col("_r.accountId"),
            "last_visit": epoch_millis_to_timestamp(F.col("_r.metadata.auto.lastvisit")),
            "first_visit": epoch_millis_to_timestamp(F.col("_r.metadata.auto.firstvisit")),
            "language": F.col("_r.metadata.agent.language"),
        }
    ).drop("_r")


def account_rows(pages: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Every account record of each run, with the route to its raw table."""
    return account_records(pages).select(
        route(F.col("subscription")).alias("route"),
        "run_id",
        json_field(F.col("value"), "$.accountId").alias("account_id"),
        "value",
        F.col("fetched_at").alias("extract_date"),
        F.lit(load_time or _now()).cast("timestamp").alias("load_date"),
    )


def accounts_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None, load_time: dt.datetime | None = None) -> DataFrame:
    """Append every account record of each run to the portal or standard raw table."""
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "accounts_load")
    return _land(account_rows(_pages(spark, tables_dir), load_time), f"{root}/raw_account", "route")


def recent_visitors(pages: DataFrame, reach_days: int = 2) -> DataFrame:
    """Visitor records whose last visit is within ``reach_days`` of their run.

    A run's start is its fetch time minus one day; the look-back moves it
    back one more day, so overlapping runs leave no gap.
    """
    records = visitor_records(pages)
    run_start = F.col("fetched_at") - F.make_interval(days=F.lit(reach_days - 1))
    return shaping.filter_lookback(records, "last_visit", run_start, overlap_days=1)


def visitor_rows(pages: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """The recent visitors of each run, with the route to their raw table."""
    return recent_visitors(pages).select(
        route(F.col("subscription")).alias("route"),
        "run_id",
        "visitor_id",
        "value",
        F.col("fetched_at").alias("extract_date"),
        F.lit(load_time or _now()).cast("timestamp").alias("load_date"),
    )


def visitors_load(spark: SparkSession, tables_dir: str, warehouse: str | None = None, load_time: dt.datetime | None = None) -> DataFrame:
    """Append recent visitors of each run to the portal or standard raw table."""
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "visitors_load")
    rows = visitor_rows(_pages(spark, tables_dir), load_time)
    if is_empty(rows):
        return spark.createDataFrame([], rows.schema)
    return _land(rows, f"{root}/raw_visitor", "route")


VISITOR_ORDER = ["last_visit", "fetched_at", "_neg_page"]


def visitors_current(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Upsert visitor records into the current visitor table, one per visitor.

    The kept record has the latest last visit, then the latest fetch, then
    the smallest page id; overlapping runs never add rows.
    """
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "visitors_current")
    records = visitor_records(_pages(spark, tables_dir)).filter(F.col("visitor_id").isNotNull())
    batch = records.select(
        "visitor_id",
        "account_id",
        "last_visit",
        "first_visit",
        "language",
        "value",
        "fetched_at",
        (-F.col("page_id")).alias("_neg_page"),
    )
    current = merge_latest(batch, f"{root}/visitors_current", ["visitor_id"], VISITOR_ORDER)
    return current.select("visitor_id", "account_id", "last_visit", "first_visit", "language", "value")


def visitor_daily_sketches(pages: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day and analytics account: exact record count and an HLL sketch
    of visitor ids (``day, account_id, records, visitors_sketch``).

    Sketches merge exactly like the sets they summarise, so stored daily
    sketches roll up to any longer period without rescanning records.
    """
    records = visitor_records(pages)
    return records.groupBy(F.to_date("last_visit").alias("day"), "account_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.hll_sketch_agg("visitor_id", lg_config_k).alias("visitors_sketch"),
    )


def rollup_active(sketches: DataFrame, unit: str = "week") -> DataFrame:
    """Approximate distinct visitors per ``unit`` (week, month, ...) and account,
    merged from daily sketches."""
    period = F.to_date(F.date_trunc(unit, "day")).alias("period")
    merged = sketches.groupBy(period, "account_id").agg(
        F.sum("records").cast("bigint").alias("records"), F.hll_union_agg("visitors_sketch").alias("_sketch")
    )
    return merged.select("period", "account_id", "records", F.hll_sketch_estimate("_sketch").cast("bigint").alias("visitors_approx"))


def visitor_daily_active_approx(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct visitors per day and analytics account.

    Uses mergeable HyperLogLog sketches (``hll_sketch_agg``); see
    :func:`visitor_daily_sketches` and :func:`rollup_active` for keeping
    and rolling them up.
    """
    apply_defaults(spark)
    daily = visitor_daily_sketches(_pages(spark, tables_dir), lg_config_k)
    return daily.select("day", "account_id", "records", F.hll_sketch_estimate("visitors_sketch").cast("bigint").alias("visitors_approx"))


def visitor_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each first-visit week's visitors come back in which later week.

    Visits are reduced to one row per visitor and week first, so runs that
    overlap or repeat count once.
    """
    apply_defaults(spark)
    records = visitor_records(_pages(spark, tables_dir)).filter(F.col("visitor_id").isNotNull())
    visits = records.select("visitor_id", F.explode(F.array("first_visit", "last_visit")).alias("visit")).filter(F.col("visit").isNotNull())
    weeks = visits.groupBy("visitor_id").agg(F.collect_set(week_start(F.col("visit"))).alias("weeks"))
    seen = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    counts = seen.groupBy("cohort_week", week_no).agg(F.count(F.lit(1)).alias("visitors"))
    # Every visitor of a cohort has a visit in its first week.
    cohort = F.max(F.when(F.col("week_no") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_week"))
    sized = counts.withColumn("cohort_visitors", cohort)
    return sized.withColumn("retention", F.col("visitors") / F.col("cohort_visitors"))


def account_visitor_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per analytics account: linked CRM account, distinct visitors, last visit."""
    apply_defaults(spark)
    pages = _pages(spark, tables_dir)
    accounts = account_records(pages).withColumns(
        {
            "account_id": json_field(F.col("value"), "$.accountId"),
            "crm_id": json_field(F.col("value"), "$.metadata.agent.crm_id"),
            "_neg_page": -F.col("page_id"),
        }
    )
    latest = latest_per_key(accounts.filter(F.col("account_id").isNotNull()).select("account_id", "crm_id", "fetched_at", "_neg_page"), ["account_id"], ["fetched_at", "_neg_page"])
    visits = visitor_records(pages).filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count_distinct("visitor_id").alias("visitors"), F.max("last_visit").alias("last_visit")
    )
    joined = latest.select("account_id", "crm_id").join(visits, "account_id", "full_outer")
    return joined.select("account_id", "crm_id", F.coalesce(F.col("visitors"), F.lit(0)).cast("bigint").alias("visitors"), "last_visit")


def boards_current(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Latest state of each board from the appended full copies, and whether
    the most recent copy still has it."""
    apply_defaults(spark)
    rows = boards_load(spark, tables_dir, warehouse)
    latest_copy = rows.agg(F.max("extract_date")).first()[0]
    per_board = rows.groupBy("board_id").agg(
        F.max_by("value", F.struct("extract_date", "run_id")).alias("value"),
        F.min("extract_date").alias("first_seen"),
        F.max("extract_date").alias("last_seen"),
    )
    return per_board.select(
        "board_id",
        json_field(F.col("value"), "$.name").alias("name"),
        json_field(F.col("value"), "$.type").alias("type"),
        json_field(F.col("value"), "$.location.projectKey").alias("project_key"),
        "first_seen",
        "last_seen",
        (F.col("last_seen") < F.lit(latest_copy)).alias("removed") if latest_copy is not None else F.lit(False).alias("removed"),
    )


def visitors_incremental(spark: SparkSession, tables_dir: str, landed_before: str = "2024-03-01", overlap_days: int = 1) -> DataFrame:
    """Visitor records newer than the landed table's high-water mark minus an overlap.

    The landed table is the visitor load of runs fetched before
    ``landed_before``; the read covers pages fetched from then on.
    """
    apply_defaults(spark)
    pages = _pages(spark, tables_dir)
    split = F.to_timestamp(F.lit(landed_before))
    landed = recent_visitors(pages).filter(F.col("fetched_at") < split).select(F.col("fetched_at").alias("extract_date"))
    mark = high_water_mark(spark, landed).first()[0]
    start = F.to_timestamp(F.lit(mark)) - F.make_interval(days=F.lit(overlap_days))
    # Copies of a page are resolved over all pages first: only the smallest page id counts.
    fresh = visitor_records(pages).filter(F.col("fetched_at") >= split)
    return fresh.filter(F.col("last_visit") >= start).select("page_id", "visitor_id", "last_visit")


# --- envelopes over landed pages ------------------------------------------


def split_response(spark: SparkSession, tables_dir: str, extract_date: dt.datetime = DEFAULT_EXTRACT_DATE) -> DataFrame:
    """Counted page bodies split into one JSON row per array element."""
    apply_defaults(spark)
    return envelope.split_response(pg.counted_pages(_pages(spark, tables_dir)), extract_date=extract_date)


def document_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every good landed body kept whole as one JSON text row."""
    apply_defaults(spark)
    pages = _pages(spark, tables_dir)
    return envelope.document_rows(pages.filter(pg.is_good(pages)))


def typed_envelope(spark: SparkSession, tables_dir: str, extract_date: dt.datetime = DEFAULT_EXTRACT_DATE) -> DataFrame:
    """Account response bodies as one typed struct each, schema from the data."""
    apply_defaults(spark)
    bodies = pg.counted_pages(_pages(spark, tables_dir, "account")).select("body")
    return envelope.typed_envelope(bodies, extract_date=extract_date)


def upper_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor records with every key upper-cased at every depth."""
    apply_defaults(spark)
    records = pg.page_records(pg.counted_pages(_pages(spark, tables_dir, "visitor")), keep=("page_id",))
    return envelope.upper_keys(records)


def json_envelope(spark: SparkSession, tables_dir: str, extract_date: dt.datetime = DEFAULT_EXTRACT_DATE) -> DataFrame:
    """Each bronze account row as one JSON text with nulls kept, plus extract time."""
    apply_defaults(spark)
    return envelope.json_envelope(read_table(spark, tables_dir, "bronze_accounts"), extract_date)


# Reference SQL (DuckDB dialect) over the landed tables registered as views
# under their own names. JSON values compare by value, not by text.
COUNTED_PAGES_SQL = """
SELECT *, CASE WHEN json_type(json_extract(body, '$.' || record_key)) = 'ARRAY' THEN json_extract(body, '$.' || record_key) END AS records
FROM (
    SELECT *, CASE endpoint WHEN 'search' THEN 'issues' WHEN 'account' THEN 'results' WHEN 'visitor' THEN 'results' ELSE 'values' END AS record_key
    FROM api_pages WHERE http_status = 200 AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, request_offset ORDER BY page_id) = 1
)
"""

PAGE_RECORDS_SQL = f"""
SELECT page_id, run_id, endpoint, subscription, request_offset, fetched_at, body, CAST(i AS INTEGER) AS position,
       json_extract(records, '$[' || i || ']') AS value
FROM (SELECT *, unnest(range(CAST(json_array_length(records) AS BIGINT))) AS i FROM ({COUNTED_PAGES_SQL}) WHERE records IS NOT NULL)
"""

EXTRACT_PAGE_RECORDS_SQL = f"SELECT page_id, run_id, endpoint, position, value FROM ({PAGE_RECORDS_SQL})"

PAGE_RECORD_COUNTS_SQL = f"""
SELECT page_id, run_id, endpoint, request_offset, coalesce(json_array_length(records), 0) AS records,
       sum(coalesce(json_array_length(records), 0)) OVER (PARTITION BY run_id ORDER BY request_offset, page_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS next_offset
FROM ({COUNTED_PAGES_SQL})
"""

RUN_SUMMARY_SQL = f"""
SELECT run_id, arg_min(json_extract(body, '$.total')::BIGINT, request_offset) AS first_total,
       arg_min(json_extract(body, '$.size')::BIGINT, request_offset) AS first_size,
       sum(coalesce(json_array_length(records), 0)) AS received,
       count(*) FILTER (WHERE records IS NULL) AS missing_list_pages,
       count(*) AS counted_pages, min(fetched_at) AS extract_date
FROM ({COUNTED_PAGES_SQL}) GROUP BY run_id
"""

PAGE_RUN_CHECK_SQL = f"""
WITH runs AS (
    SELECT run_id, any_value(endpoint) AS endpoint, max(subscription) AS subscription, count(*) AS pages,
           count(*) FILTER (WHERE NOT (http_status = 200 AND body IS NOT NULL)) AS error_pages,
           count(*) FILTER (WHERE http_status = 200 AND body IS NOT NULL) AS good
    FROM api_pages GROUP BY run_id
)
SELECT r.run_id, r.endpoint, r.subscription, r.pages, r.error_pages, r.good - coalesce(s.counted_pages, 0) AS duplicate_pages,
       coalesce(s.missing_list_pages, 0) AS missing_list_pages,
       CASE WHEN r.endpoint = 'sla' THEN s.first_size ELSE s.first_total END AS expected,
       coalesce(s.received, 0) AS received,
       CASE WHEN coalesce(s.missing_list_pages, 0) > 0 THEN 'MALFORMED'
            WHEN coalesce(s.received, 0) < (CASE WHEN r.endpoint = 'sla' THEN s.first_size ELSE s.first_total END) THEN 'SHORT'
            WHEN coalesce(s.received, 0) = 0 THEN 'EMPTY' ELSE 'COMPLETE' END AS status
FROM runs r LEFT JOIN ({RUN_SUMMARY_SQL}) s USING (run_id)
"""

BOARDS_LOAD_SQL = f"""
SELECT p.run_id, json_extract(p.value, '$.id')::BIGINT AS board_id, p.value, s.extract_date
FROM ({PAGE_RECORDS_SQL}) p JOIN ({RUN_SUMMARY_SQL}) s USING (run_id)
WHERE p.endpoint = 'board' AND s.missing_list_pages = 0 AND s.received >= s.first_total
"""

SLA_RECORDS_LOAD_SQL = f"""
SELECT p.run_id, json_extract_string(p.value, '$.id')::BIGINT AS issue_id, p.value, s.extract_date
FROM ({PAGE_RECORDS_SQL}) p JOIN ({RUN_SUMMARY_SQL}) s USING (run_id)
WHERE p.endpoint = 'sla' AND s.received >= s.first_size
"""

PROJECTS_LOAD_SQL = f"""
WITH pages AS (SELECT * FROM ({COUNTED_PAGES_SQL}) WHERE endpoint = 'project'),
ends AS (
    SELECT run_id, min(request_offset) FILTER (WHERE json_array_length(records) = 0) AS end_offset, min(fetched_at) AS extract_date
    FROM pages GROUP BY run_id
)
SELECT p.run_id, json_extract_string(p.value, '$.key') AS project_key, p.value, e.extract_date
FROM ({PAGE_RECORDS_SQL}) p JOIN ends e USING (run_id)
WHERE p.endpoint = 'project' AND e.end_offset IS NOT NULL AND p.request_offset < e.end_offset
"""

SEARCH_RUNS_SQL = f"""
WITH recs AS (
    SELECT run_id, TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) AS id, json_extract_string(value, '$.key') AS key
    FROM ({PAGE_RECORDS_SQL}) WHERE endpoint = 'search'
), bad AS (SELECT run_id, count(*) FILTER (WHERE id IS NULL OR key IS NULL) AS bad_records FROM recs GROUP BY run_id),
last_run AS (
    SELECT s.run_id, s.extract_date FROM ({RUN_SUMMARY_SQL}) s LEFT JOIN bad b USING (run_id)
    WHERE s.run_id IN (SELECT run_id FROM api_pages WHERE endpoint = 'search')
      AND s.missing_list_pages = 0 AND coalesce(b.bad_records, 0) = 0 AND coalesce(s.first_total, 0) > 0 AND s.received >= s.first_total
    ORDER BY s.extract_date DESC LIMIT 1
)
SELECT DISTINCT r.id, r.key, l.extract_date FROM recs r JOIN last_run l USING (run_id)
"""

ACTIVE_ISSUE_KEYS_SQL = SEARCH_RUNS_SQL

DELETED_ISSUES_SQL = f"""
WITH snap AS ({SEARCH_RUNS_SQL}),
hist AS (
    SELECT TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) AS id, json_extract_string(value, '$.key') AS key,
           extract_date, load_date, value
    FROM raw_issues WHERE extract_date < (SELECT max(extract_date) FROM snap)
)
SELECT id, key, extract_date AS last_extract_date FROM hist
WHERE id NOT IN (SELECT id FROM snap)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_date DESC, load_date DESC, value COLLATE "C" DESC) = 1
"""

VISITOR_RECORDS_SQL = f"""
SELECT page_id, run_id, subscription, fetched_at, position, value,
       json_extract_string(value, '$.visitorId') AS visitor_id, json_extract_string(value, '$.accountId') AS account_id,
       timezone('UTC', epoch_ms(json_extract(value, '$.metadata.auto.lastvisit')::BIGINT)) AS last_visit,
       timezone('UTC', epoch_ms(json_extract(value, '$.metadata.auto.firstvisit')::BIGINT)) AS first_visit
FROM ({PAGE_RECORDS_SQL}) WHERE endpoint = 'visitor'
"""

ROUTE_SQL = "CASE WHEN subscription IS NOT NULL AND subscription <> '' THEN 'portal' ELSE 'standard' END"

ACCOUNTS_LOAD_SQL = f"""
SELECT {ROUTE_SQL} AS route, run_id, json_extract_string(value, '$.accountId') AS account_id, value, fetched_at AS extract_date
FROM ({PAGE_RECORDS_SQL}) WHERE endpoint = 'account'
"""

VISITORS_LOAD_SQL = f"""
SELECT {ROUTE_SQL} AS route, run_id, visitor_id, value, fetched_at AS extract_date
FROM ({VISITOR_RECORDS_SQL}) WHERE last_visit >= fetched_at - INTERVAL 2 DAY
"""

VISITORS_CURRENT_SQL = f"""
SELECT visitor_id, account_id, last_visit, first_visit, json_extract_string(value, '$.metadata.agent.language') AS language, value
FROM ({VISITOR_RECORDS_SQL}) WHERE visitor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY last_visit DESC NULLS LAST, fetched_at DESC, page_id) = 1
"""

DAILY_ACTIVE_EXACT_SQL = f"""
SELECT CAST(timezone('UTC', last_visit) AS DATE) AS day, account_id, count(*) AS records, count(DISTINCT visitor_id) AS visitors
FROM ({VISITOR_RECORDS_SQL}) GROUP BY 1, 2
"""

VISITOR_RETENTION_SQL = f"""
WITH visits AS (
    SELECT DISTINCT visitor_id, CAST(date_trunc('week', timezone('UTC', visit)) AS DATE) AS week
    FROM (SELECT visitor_id, unnest([first_visit, last_visit]) AS visit FROM ({VISITOR_RECORDS_SQL}) WHERE visitor_id IS NOT NULL)
    WHERE visit IS NOT NULL
), cohorts AS (SELECT visitor_id, min(week) AS cohort_week FROM visits GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_visitors FROM cohorts GROUP BY 1)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS week_no, count(*) AS visitors, cohort_visitors,
       count(*) / any_value(cohort_visitors) AS retention
FROM visits JOIN cohorts USING (visitor_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2, 4
"""

ACCOUNT_VISITOR_ROLLUP_SQL = f"""
WITH accounts AS (
    SELECT json_extract_string(value, '$.accountId') AS account_id, json_extract_string(value, '$.metadata.agent.crm_id') AS crm_id
    FROM ({PAGE_RECORDS_SQL}) WHERE endpoint = 'account' AND json_extract_string(value, '$.accountId') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(value, '$.accountId') ORDER BY fetched_at DESC, page_id) = 1
), visits AS (
    SELECT account_id, count(DISTINCT visitor_id) AS visitors, max(last_visit) AS last_visit
    FROM ({VISITOR_RECORDS_SQL}) WHERE account_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(a.account_id, v.account_id) AS account_id, a.crm_id, coalesce(v.visitors, 0) AS visitors, v.last_visit
FROM accounts a FULL OUTER JOIN visits v ON a.account_id = v.account_id
"""

BOARDS_CURRENT_SQL = f"""
WITH rows AS ({BOARDS_LOAD_SQL})
SELECT board_id, json_extract_string(arg_max(value, extract_date), '$.name') AS name,
       json_extract_string(arg_max(value, extract_date), '$.type') AS type,
       json_extract_string(arg_max(value, extract_date), '$.location.projectKey') AS project_key,
       min(extract_date) AS first_seen, max(extract_date) AS last_seen,
       max(extract_date) < (SELECT max(extract_date) FROM rows) AS removed
FROM rows GROUP BY board_id
"""

BOARDS_HIGH_WATER_MARK_SQL = f"""
SELECT coalesce(strftime(timezone('UTC', max(extract_date)), '%Y-%m-%d'), '2014-01-01') AS high_water_mark FROM ({BOARDS_LOAD_SQL})
"""

VISITORS_INCREMENTAL_SQL = f"""
WITH landed AS (SELECT * FROM ({VISITORS_LOAD_SQL}) WHERE extract_date < TIMESTAMPTZ '2024-03-01 00:00:00+00'),
mark AS (SELECT coalesce(CAST(timezone('UTC', max(extract_date)) AS DATE), DATE '2014-01-01') AS h FROM landed)
SELECT page_id, visitor_id, last_visit FROM ({VISITOR_RECORDS_SQL}), mark
WHERE fetched_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND last_visit >= timezone('UTC', CAST(mark.h AS TIMESTAMP)) - INTERVAL 1 DAY
"""

DOCUMENT_ROWS_SQL = "SELECT page_id, body AS value FROM api_pages WHERE http_status = 200 AND body IS NOT NULL"


# --- landing from a live API ------------------------------------------------


def scan_api_pages(spark: SparkSession, tables_dir: str, warehouse: str | None = None, range_length: int = 1000) -> DataFrame:
    """Read every recorded endpoint to its end, in parallel offset ranges.

    The recorded responses answer as the server would. Complete endpoints give one row per
    record: ``endpoint, position, value``. Ranges start at multiples of ``range_length``,
    which has to be one of the recorded page length.
    """
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "scan_api_pages")
    recordings = read_table(spark, tables_dir, "api_recordings")
    return endpoint_records(land_endpoints(recordings, RecordedServer(recordings), f"{root}/responses", range_length))


LANDED_PAGE_COLUMNS = ("page_id", "run_id", "endpoint", "subscription", "request_offset", "page_size", "fetched_at", "http_status", "body")


def land_endpoint(
    spark: SparkSession,
    base_url: str,
    endpoint: str,
    target: str,
    run_id: int,
    subscription: str | None = None,
    page_size: int = 50,
    fetched_at: dt.datetime | None = None,
    **reader_options: str,
) -> DataFrame:
    """Fetch one paging pass of an endpoint in parallel and append it as landed pages.

    Pages are read by the ``tidemark_paged_api`` source (offset ranges
    spread over tasks) and appended, in one write, to the landed-pages
    table that the jobs above read. A pass that fails part-way raises
    before anything is written. Returns the landed pages of this pass.
    """
    from tidemark.sources.api import read_pages

    record_key = reader_options.pop("record_key", pg.RECORD_KEYS.get(endpoint, pg.DEFAULT_RECORD_KEY))
    pages = read_pages(spark, base_url, endpoint, page_size=page_size, record_key=record_key, **reader_options)
    landed = pages.select(
        F.xxhash64(F.lit(run_id).cast("bigint"), F.lit(endpoint), F.col("page_offset")).alias("page_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(endpoint).alias("endpoint"),
        F.lit(subscription).cast("string").alias("subscription"),
        F.col("page_offset").alias("request_offset"),
        F.lit(page_size).cast("int").alias("page_size"),
        F.lit(fetched_at or _now()).cast("timestamp").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        "body",
    )
    # Fetch everything first: a short or malformed pass raises here and
    # leaves the landed table untouched.
    staged = cut_lineage(landed)
    append(staged, target)
    return staged
