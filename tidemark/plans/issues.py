"""Jobs over the issue-tracker history: current state, flattening and analytics.

``raw_issues`` holds one row per issue per load that saw it, each issue a
JSON text with its state at that time. The current state of an issue is
its version with the latest ``extract_date`` (ties: latest ``load_date``,
then greatest text), so applying the history in any order or in batches
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import graph, nested
from tidemark.operators.latest import BUCKET, key_bucket, latest_per_key, merge_latest
from tidemark.operators.running import running_sum
from tidemark.plans.layers import account_parent_rollup, accounts_silver_build
from tidemark.session import apply_defaults, new_run_folder
from tidemark.sinks.tables import read_current, replace
from tidemark.sinks.versions import read_parts, version_parts, write_parts
from tidemark.sources.tables import read_table

# The issue record as landed, fields in the order the tracker sends them.
ISSUE_SCHEMA = (
    "id STRING, key STRING, "
    "fields STRUCT<summary: STRING, status: STRUCT<name: STRING, statusCategory: STRUCT<key: STRING>>, "
    "project: STRUCT<key: STRING>, priority: STRUCT<name: STRING>, "
    "assignee: STRUCT<accountId: STRING, displayName: STRING, active: BOOLEAN>, labels: ARRAY<STRING>, "
    "components: ARRAY<STRUCT<id: STRING, name: STRING>>, "
    "issuelinks: ARRAY<STRUCT<type: STRUCT<name: STRING>, outwardIssue: STRUCT<id: STRING, key: STRING>>>, "
    "customfield_10050: ARRAY<STRING>, created: STRING, updated: STRING>, "
    "changelog STRUCT<histories: ARRAY<STRUCT<id: STRING, created: STRING, "
    "items: ARRAY<STRUCT<field: STRING, fromString: STRING, toString: STRING>>>>>"
)

# How the tracker writes times, e.g. 2024-01-04T19:10:29.000+0000.
TRACKER_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"

VERSION_ORDER = ["extract_date", "load_date", "value"]


def tracker_time(text):
    return F.try_to_timestamp(text, F.lit(TRACKER_TIME_FORMAT))


def parse_issues(raw: DataFrame) -> DataFrame:
    """Add ``issue`` (the parsed record) and ``id`` (as a number)."""
    parsed = raw.withColumn("issue", F.from_json(F.col("value"), ISSUE_SCHEMA))
    return parsed.withColumn("id", F.col("issue.id").try_cast("bigint"))


def current_issue_rows(history: DataFrame) -> DataFrame:
    """Current version per issue id, with the reported columns."""
    parsed = parse_issues(history).filter(F.col("id").isNotNull())
    return current_columns(latest_per_key(parsed.select("id", "extract_date", "load_date", "value"), ["id"], VERSION_ORDER))


def current_columns(latest: DataFrame) -> DataFrame:
    issue = F.from_json(F.col("value"), ISSUE_SCHEMA)
    return latest.select(
        "id",
        issue["key"].alias("key"),
        issue["fields"]["status"]["name"].alias("status"),
        tracker_time(issue["fields"]["updated"]).alias("updated"),
        "extract_date",
        "value",
    )


def merge_issue_batch(batch: DataFrame, target: str) -> DataFrame:
    """Merge history rows into the current issue table at ``target`` by id."""
    parsed = parse_issues(batch).filter(F.col("id").isNotNull()).select("id", "extract_date", "load_date", "value")
    merged = merge_latest(parsed, target, ["id"], VERSION_ORDER)
    return current_columns(merged)


def issues_current(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Upsert the whole issue history into the current issue table."""
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "issues_current")
    return merge_issue_batch(read_table(spark, tables_dir, "raw_issues"), f"{root}/issues_current")


def _current_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records of the current issue versions."""
    current = current_issue_rows(read_table(spark, tables_dir, "raw_issues"))
    return current.select("id", F.from_json(F.col("value"), ISSUE_SCHEMA).alias("issue"))


def flatten_structs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history row's record with struct leaves lifted to columns; arrays whole."""
    apply_defaults(spark)
    raw = read_table(spark, tables_dir, "raw_issues")
    records = raw.select(F.from_json(F.col("value"), ISSUE_SCHEMA).alias("r")).select("r.*")
    return nested.flatten_structs(records)


def flatten_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history row fully flattened: arrays exploded, structs lifted."""
    apply_defaults(spark)
    raw = read_table(spark, tables_dir, "raw_issues")
    r = F.from_json(F.col("value"), ISSUE_SCHEMA)
    projected = raw.select(
        r["id"].alias("id"),
        r["key"].alias("key"),
        r["fields"]["labels"].alias("labels"),
        r["fields"]["components"].alias("components"),
        r["changelog"]["histories"].alias("histories"),
    )
    return nested.flatten_all(projected)


def issue_status_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours each current issue spent in each status, over closed intervals.

    From the issue's creation it is in the first change's old status; after
    each change in the change's new status, until the next change. The
    window runs per issue over its own changes only.
    """
    apply_defaults(spark)
    records = _current_records(spark, tables_dir)
    histories = records.select(
        "id",
        tracker_time(F.col("issue.fields.created")).alias("created"),
        F.posexplode("issue.changelog.histories").alias("h_pos", "h"),
    )
    items = histories.select("id", "created", "h_pos", tracker_time(F.col("h.created")).alias("at"), F.posexplode("h.items").alias("i_pos", "item"))
    changes = items.filter(F.col("item.field") == "status").select(
        "id", "created", "at", "h_pos", "i_pos", F.col("item.fromString").alias("from_s"), F.col("item.toString").alias("to_s")
    )
    w = Window.partitionBy("id").orderBy("at", "h_pos", "i_pos")
    ordered = changes.withColumns({"_n": F.row_number().over(w), "_next": F.lead("at").over(w)})
    first = ordered.filter(F.col("_n") == 1).select("id", F.col("from_s").alias("status"), F.col("created").alias("start"), F.col("at").alias("end"))
    later = ordered.filter(F.col("_next").isNotNull()).select("id", F.col("to_s").alias("status"), F.col("at").alias("start"), F.col("_next").alias("end"))
    spans = first.unionByName(later)
    hours = (F.unix_micros("end") - F.unix_micros("start")) / F.lit(3_600_000_000.0)
    return spans.groupBy("id", "status").agg(F.sum(hours).cast("double").alias("hours"))


def issue_link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of current issues through their links."""
    apply_defaults(spark)
    records = _current_records(spark, tables_dir)
    links = records.select(F.col("id").alias("src"), F.explode("issue.fields.issuelinks").alias("l")).select(
        "src", F.col("l.outwardIssue.id").try_cast("bigint").alias("dst")
    ).filter(F.col("dst").isNotNull())
    return graph.connected_components(links, records.select("id"))


def issue_daily_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues per day, project and status as the history shows them at day end.

    Each issue's last version per day opens a span that lasts until its
    next version's day; spans become +1/-1 events per (project, status),
    and a running sum over days (one row per event day per group) gives
    the counts. Work grows with versions and output, not issues x days.
    """
    apply_defaults(spark)
    raw = parse_issues(read_table(spark, tables_dir, "raw_issues")).filter(F.col("id").isNotNull())
    versions = raw.select(
        "id",
        F.to_date("extract_date").alias("day"),
        "extract_date",
        "load_date",
        "value",
        F.col("issue.fields.project.key").alias("project"),
        F.col("issue.fields.status.name").alias("status"),
    )
    bounds = versions.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if bounds["last"] is None:
        return spark.createDataFrame([], "day date, project string, status string, issues bigint")
    daily = latest_per_key(versions, ["id", "day"], VERSION_ORDER)
    per_issue = Window.partitionBy("id").orderBy("day")
    spans = daily.withColumn("until", F.lead("day").over(per_issue))
    events = spans.select("project", "status", "day", F.lit(1).alias("delta")).unionByName(
        spans.filter(F.col("until").isNotNull()).select("project", "status", F.col("until").alias("day"), F.lit(-1).alias("delta"))
    )
    deltas = events.groupBy("project", "status", "day").agg(F.sum("delta").alias("delta"))
    per_group = Window.partitionBy("project", "status").orderBy("day")
    running = deltas.withColumns(
        {
            "issues": F.sum("delta").over(per_group.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_next": F.lead("day").over(per_group),
        }
    )
    last_day = F.lit(bounds["last"])
    expanded = running.filter(F.col("issues") > 0).select(
        "project",
        "status",
        "issues",
        F.explode(F.sequence("day", F.coalesce(F.date_sub("_next", 1), last_day))).alias("day"),
    )
    return expanded.filter(F.col("day") <= last_day).select("day", "project", "status", F.col("issues").cast("bigint"))


def issue_periods(states: DataFrame) -> DataFrame:
    """One row per period in which an issue's status, priority and assignee stayed the same.

    ``states`` has one row per issue and ``extract_date``. A state that comes back
    later opens a new period.
    """
    issue = F.from_json(F.col("value"), ISSUE_SCHEMA)
    rows = states.select("id", "extract_date", issue.alias("issue")).select(
        "id",
        "extract_date",
        F.col("issue.key").alias("key"),
        F.struct(
            F.col("issue.fields.status.name").alias("status"),
            F.col("issue.fields.priority.name").alias("priority"),
            F.col("issue.fields.assignee.accountId").alias("assignee"),
        ).alias("state"),
    )
    in_time = Window.partitionBy("id").orderBy("extract_date")
    opens = ~F.lag("state").over(in_time).eqNullSafe(F.col("state"))
    numbered = rows.withColumn("_opens", opens.cast("int")).withColumn("_period", F.sum("_opens").over(in_time))
    periods = numbered.groupBy("id", "_period").agg(
        F.min("extract_date").alias("valid_from"), F.max_by("key", "extract_date").alias("key"), F.min("state").alias("state")
    )
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    dated = periods.withColumn("valid_to", until)
    return dated.select("id", "valid_from", "valid_to", "key", "state.*", F.col("valid_to").isNull().alias("is_current"))


def merge_issue_states(batch: DataFrame, target: str) -> DataFrame:
    """Merge history rows into the issue dimension at ``target`` and return its periods.

    The table ``states`` keeps one row per issue and extract date, and ``periods`` follow from
    it. A late row corrects the periods around it, and a repeated one changes nothing. Both
    tables are kept in buckets of issues, and a batch rewrites only those it touches. Each
    bucket of periods is listed under the states that it was made from, so after a load that
    stopped between the two tables the next one makes up for it.
    """
    spark = batch.sparkSession
    parsed = batch.withColumn("id", F.get_json_object("value", "$.id").try_cast("bigint")).filter(F.col("id").isNotNull())
    rows = parsed.select("id", "extract_date", "load_date", "value")
    merge_latest(rows, f"{target}/states", ["id", "extract_date"], ["load_date", "value"], within=["id"])
    states, done = version_parts(spark, f"{target}/states"), version_parts(spark, f"{target}/periods") or {}
    kept = {source: folder for source, folder in done.items() if source in states.values()}
    changed = {source: name for name, source in states.items() if source not in kept}
    if changed:
        periods = issue_periods(read_parts(spark, f"{target}/states", sorted(changed), rows.schema))
        periods = periods.withColumn(BUCKET, key_bucket(["id"])).hint("rebalance", BUCKET)
        write_parts(periods, f"{target}/periods", BUCKET, kept, names={name: source for source, name in changed.items()})
    return read_current(spark, f"{target}/periods", PERIODS) if changed or done else spark.createDataFrame([], PERIODS)


PERIODS = "id bigint, valid_from timestamp, valid_to timestamp, key string, status string, priority string, assignee string, is_current boolean"


def issue_history_scd2(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The issue dimension with history, from the whole issue history."""
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "issue_history_scd2")
    return merge_issue_states(read_table(spark, tables_dir, "raw_issues"), f"{root}/issue_history")


def account_issue_exposure(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Customer groups ranked by the open issues that concern them, with their revenue.

    Accounts are rolled up to their ultimate parent. An account without one, or one
    that only issues know, is a group of its own.
    """
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "account_issue_exposure")
    parents = account_parent_rollup(spark, tables_dir).select("account_id", "ultimate_parent_id")
    group = F.coalesce("ultimate_parent_id", "account_id").alias("group_id")
    fields = F.col("issue.fields")
    still_open = _current_records(spark, tables_dir).filter(~fields["status"]["statusCategory"]["key"].eqNullSafe(F.lit("done")))
    concerned = still_open.select(
        "id", tracker_time(fields["created"]).alias("created"), F.explode(F.array_distinct(fields["customfield_10050"])).alias("account_id")
    ).filter(F.col("account_id").isNotNull())
    exposed = concerned.join(parents, "account_id", "left").groupBy(group).agg(
        F.count_distinct("account_id").alias("accounts"), F.count_distinct("id").alias("open_issues"), F.min("created").alias("oldest_created")
    )
    accounts = accounts_silver_build(spark, tables_dir, root).join(parents, "account_id", "left")
    worth = accounts.groupBy(group).agg(
        F.max(F.when(F.col("account_id") == F.coalesce("ultimate_parent_id", "account_id"), F.col("account_name"))).alias("group_name"),
        F.sum("annual_revenue").alias("annual_revenue"),
    )
    rows = exposed.join(worth, "group_id", "left").withColumns({"_all": F.lit(1), "_fewest": -F.col("open_issues")})
    ranked = running_sum(rows, "_all", ["_fewest", "group_id"], "_all", "exposure_rank")
    return ranked.select("group_id", "group_name", "accounts", "open_issues", "oldest_created", "annual_revenue", "exposure_rank")


def issue_account_count_writeback(spark: SparkSession, tables_dir: str, warehouse: str | None = None, base_url: str | None = None) -> DataFrame:
    """Send each current issue's number of linked CRM accounts back to the tracker.

    One update per issue whose account list is present: endpoint
    ``issue/<key>``, payload ``{"fields": {"customfield_10060": n}}``.
    Requests go through the ``tidemark_api_update`` data source, one batch
    per partition; without ``base_url`` they are recorded as JSON lines in
    the run folder instead of being sent.
    """
    from tidemark.sinks.api import record_updates, send_updates

    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "issue_account_count_writeback")
    records = _current_records(spark, tables_dir).filter(F.col("issue.fields.customfield_10050").isNotNull())
    counts = records.select(
        F.col("id").alias("issue_id"),
        F.concat(F.lit("issue/"), F.col("issue.key")).alias("endpoint"),
        F.size(F.array_distinct(F.filter("issue.fields.customfield_10050", lambda x: x.isNotNull()))).cast("bigint").alias("count"),
    )
    updates = counts.select(
        "issue_id",
        "endpoint",
        F.to_json(F.struct(F.struct(F.col("count").alias("customfield_10060")).alias("fields"))).alias("payload"),
        "count",
    )
    replace(updates, f"{root}/issue_account_counts")
    landed = read_current(spark, f"{root}/issue_account_counts")
    if base_url:
        send_updates(landed, base_url)
    else:
        record_updates(landed, f"{root}/sent_requests")
    return landed


# Reference SQL (DuckDB dialect) over raw_issues registered as a view.
ISSUES_CURRENT_SQL = """
SELECT id, key, status, updated, extract_date, value FROM (
    SELECT TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) AS id,
           json_extract_string(value, '$.key') AS key,
           json_extract_string(value, '$.fields.status.name') AS status,
           try_strptime(json_extract_string(value, '$.fields.updated'), '%Y-%m-%dT%H:%M:%S.%g%z') AS updated,
           extract_date, load_date, value
    FROM raw_issues
) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_date DESC, load_date DESC, value COLLATE "C" DESC) = 1
"""

ISSUE_HISTORY_SQL = """
WITH states AS (
    SELECT TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) AS id, extract_date, json_extract_string(value, '$.key') AS key,
           json_extract_string(value, '$.fields.status.name') AS status, json_extract_string(value, '$.fields.priority.name') AS priority,
           json_extract_string(value, '$.fields.assignee.accountId') AS assignee
    FROM raw_issues WHERE TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, extract_date ORDER BY load_date DESC, value COLLATE "C" DESC) = 1
), marked AS (
    SELECT *, row_number() OVER w = 1 OR lag(status) OVER w IS DISTINCT FROM status OR lag(priority) OVER w IS DISTINCT FROM priority
              OR lag(assignee) OVER w IS DISTINCT FROM assignee AS opens
    FROM states WINDOW w AS (PARTITION BY id ORDER BY extract_date)
), numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY id ORDER BY extract_date) AS period FROM marked),
periods AS (
    SELECT id, min(extract_date) AS valid_from, last(key ORDER BY extract_date) AS key, any_value(status) AS status,
           any_value(priority) AS priority, any_value(assignee) AS assignee
    FROM numbered GROUP BY id, period
)
SELECT *, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM periods WINDOW w AS (PARTITION BY id ORDER BY valid_from)
"""
