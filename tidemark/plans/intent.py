"""Reports over the intent and predictive-lead deliveries.

All reports read every listed pack file (the load ledger is ignored), so
re-delivered copies count like any other file. Keys are compared as the
exact delivered text. Aggregations run with map-side combining, so a hot
account or keyword is reduced inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.values import parse_date, week_start, whole_number
from tidemark.operators.latest import merge_latest
from tidemark.operators.packs import LEADS
from tidemark.plans.packs import INTENT_ROWS_SQL, LEAD_ROWS_SQL, intent_rows, lead_rows
from tidemark.session import apply_defaults, new_run_folder


def intent_keyword_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, summed whole-number totals and distinct accounts per day and keyword."""
    apply_defaults(spark)
    rows = intent_rows(spark, tables_dir)
    return rows.groupBy(parse_date(F.col("date_researched")).alias("date_researched"), "keyword_researched").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(whole_number(F.col("total"))).cast("bigint").alias("total_sum"),
        F.count_distinct("crm_account_id").alias("accounts"),
    )


def intent_top_keywords_per_account(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """Each account's ``top`` keywords by summed total (ties by keyword).

    The ranking window sees one row per (account, keyword) after the
    aggregate, so even the busiest account is a bounded partition.
    """
    apply_defaults(spark)
    rows = intent_rows(spark, tables_dir).filter(F.col("crm_account_id").isNotNull() & F.col("keyword_researched").isNotNull())
    sums = rows.groupBy("crm_account_id", "keyword_researched").agg(
        F.sum(F.coalesce(whole_number(F.col("total")), F.lit(0))).cast("bigint").alias("total_sum")
    )
    w = Window.partitionBy("crm_account_id").orderBy(F.col("total_sum").desc(), F.col("keyword_researched").asc())
    ranked = sums.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.select("crm_account_id", "rank", "keyword_researched", "total_sum")


SIGNAL_KEYS = ("crm_account_id", "keyword_researched", "date_researched")


def intent_latest_signal(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Upsert intent rows into a current-signal table keyed by account, keyword and date.

    The kept row comes from the latest delivered file (modified time,
    then name), then the largest whole-number total, then the last line.
    """
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "intent_latest_signal")
    rows = intent_rows(spark, tables_dir, with_position=True)
    keyed = rows.filter(F.col("crm_account_id").isNotNull() & F.col("keyword_researched").isNotNull() & F.col("date_researched").isNotNull())
    batch = keyed.select(*SIGNAL_KEYS, "total", "file_name", "modified_at", "line_no", whole_number(F.col("total")).alias("total_number"))
    current = merge_latest(batch, f"{root}/intent_signal_current", SIGNAL_KEYS, ["modified_at", "file_name", "total_number", "line_no"])
    return current.select(*SIGNAL_KEYS, "total", "file_name")


LEAD_ORDER = ["date_parsed", "modified_at", "file_name", "line_no"]


def leads_current(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Upsert lead rows into the current leads table: the latest row per lead id."""
    apply_defaults(spark)
    root = warehouse or new_run_folder(spark, "leads_current")
    rows = lead_rows(spark, tables_dir, with_position=True).filter(F.col("crm_lead_id").isNotNull())
    batch = rows.withColumn("date_parsed", parse_date(F.col("date")))
    current = merge_latest(batch, f"{root}/leads_current", ["crm_lead_id"], LEAD_ORDER)
    return current.select(*LEADS.columns, "file_name")


def _stage_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = lead_rows(spark, tables_dir, with_position=True).filter(F.col("crm_lead_id").isNotNull())
    w = Window.partitionBy("crm_lead_id").orderBy("modified_at", "file_name", "line_no")
    seq = rows.select(
        "crm_lead_id",
        "vendor_mid",
        "buying_stage",
        "date",
        "file_name",
        "line_no",
        F.lag("buying_stage").over(w).alias("from_stage"),
        F.row_number().over(w).alias("_n"),
    )
    changed = seq.filter((F.col("_n") > 1) & ~F.col("from_stage").eqNullSafe(F.col("buying_stage")))
    return changed.select(
        "crm_lead_id",
        "from_stage",
        F.col("buying_stage").alias("to_stage"),
        parse_date(F.col("date")).alias("changed_on"),
        "file_name",
        "line_no",
        "vendor_mid",
    )


def leads_stage_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead's buying-stage changes across successive deliveries."""
    apply_defaults(spark)
    return _stage_changes(spark, tables_dir).drop("vendor_mid")


# Buying stages from first to last.
STAGES = ("Target", "Awareness", "Consideration", "Decision", "Purchase")


def keyword_stage_influence(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Which keywords a company researched in the ``days`` before its leads advanced a stage.

    Advances are counted per company, stage and day, and research is reduced to one
    row per company, keyword and day. Both meet on company and day, so a busy
    company is spread over its days.
    """
    apply_defaults(spark)
    place = F.array(*map(F.lit, STAGES))
    before, after = (F.array_position(place, F.col(c)) for c in ("from_stage", "to_stage"))
    ahead = _stage_changes(spark, tables_dir).filter((before > 0) & (after > before) & F.col("changed_on").isNotNull() & F.col("vendor_mid").isNotNull())
    advances = ahead.groupBy("vendor_mid", "to_stage", "changed_on").agg(F.count(F.lit(1)).alias("advances"))
    reach = F.sequence(F.date_sub("changed_on", days), F.date_sub("changed_on", 1))
    research = intent_rows(spark, tables_dir).select("vendor_mid", "keyword_researched", parse_date(F.col("date_researched")).alias("day"))
    research = research.filter(F.col("keyword_researched").isNotNull() & F.col("day").isNotNull()).distinct()
    met = advances.withColumn("day", F.explode(reach)).join(research, ["vendor_mid", "day"])
    once = met.select("keyword_researched", "to_stage", "vendor_mid", "changed_on", "advances").distinct()
    companies = once.groupBy("keyword_researched", "to_stage", "vendor_mid").agg(F.sum("advances").alias("advances"))
    return companies.groupBy("keyword_researched", "to_stage").agg(F.sum("advances").alias("advances"), F.count(F.lit(1)).alias("companies"))


def intent_keyword_reach_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts per keyword (HyperLogLog++), exact row counts."""
    apply_defaults(spark)
    rows = intent_rows(spark, tables_dir)
    return rows.groupBy("keyword_researched").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("crm_account_id", rsd).cast("bigint").alias("accounts_approx"),
    )


def intent_total_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of totals per category.

    ``percentile_approx`` keeps a bounded summary per group, with rank
    error at most ``1/accuracy`` of the group's size.
    """
    apply_defaults(spark)
    rows = intent_rows(spark, tables_dir).withColumn("_t", whole_number(F.col("total"))).filter(F.col("_t").isNotNull())
    q = F.percentile_approx("_t", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("keyword_category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "keyword_category",
        F.col("n").cast("bigint").alias("n"),
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def intent_late_rows(spark: SparkSession, tables_dir: str, max_days: int = 1) -> DataFrame:
    """Intent rows researched more than ``max_days`` before their file's date.

    A file's date is the first eight characters of its name (yyyyMMdd).
    """
    apply_defaults(spark)
    rows = intent_rows(spark, tables_dir)
    dated = rows.select(
        "file_name",
        "crm_account_id",
        "keyword_researched",
        parse_date(F.col("date_researched")).alias("date_researched"),
        parse_date(F.substring("file_name", 1, 8), "yyyyMMdd").alias("file_date"),
    )
    late = dated.withColumn("days_late", F.datediff("file_date", "date_researched").cast("int"))
    return late.filter(F.col("days_late") > max_days)


def _weekly_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = intent_rows(spark, tables_dir).withColumn("_d", parse_date(F.col("date_researched"))).filter(F.col("_d").isNotNull())
    return rows.withColumns({"week_start": week_start(F.col("_d")), "_t": F.coalesce(whole_number(F.col("total")), F.lit(0))})


def intent_account_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly intent per account and country, with country subtotals and week totals.

    One rollup aggregate over (week, country, account), combined on the
    map side: detail rows have level 'account', country subtotals
    'country' (account NULL) and week totals 'week'; the grand total the
    rollup also makes is dropped.
    """
    apply_defaults(spark)
    weekly = _weekly_frame(spark, tables_dir)
    rolled = weekly.rollup("week_start", "crm_account_country", "crm_account_id").agg(
        F.grouping_id().alias("_level"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("_t").cast("bigint").alias("total_sum"),
    )
    level = F.when(F.col("_level") == 0, "account").when(F.col("_level") == 1, "country").otherwise("week")
    return rolled.filter(F.col("_level") != 7).select("week_start", "crm_account_country", "crm_account_id", level.alias("level"), "rows", "total_sum")


def intent_surge_accounts(spark: SparkSession, tables_dir: str, min_total: int = 50, factor: float = 2.0, weeks: int = 4) -> DataFrame:
    """Account-weeks whose total exceeds ``factor`` times the previous weeks' mean.

    Weeks without rows count as 0. The ``weeks`` preceding weeks must all
    lie inside the data's week range. The window sees one row per
    account-week, so a busy account stays a small partition.
    """
    apply_defaults(spark)
    rows = _weekly_frame(spark, tables_dir).filter(F.col("crm_account_id").isNotNull())
    weekly = rows.groupBy("crm_account_id", "week_start").agg(F.sum("_t").cast("bigint").alias("weekly_total"))
    first_week = rows.agg(F.min("week_start")).first()[0]
    if first_week is None:
        return spark.createDataFrame([], "crm_account_id string, week_start date, weekly_total bigint, baseline double")
    day = F.unix_date("week_start")
    w = Window.partitionBy("crm_account_id").orderBy(day).rangeBetween(-7 * weeks, -7)
    scored = weekly.withColumn("baseline", F.coalesce(F.sum("weekly_total").over(w), F.lit(0)) / F.lit(float(weeks)))
    eligible = scored.filter(F.date_sub("week_start", 7 * weeks) >= F.lit(first_week))
    flagged = eligible.filter((F.col("weekly_total") >= min_total) & (F.col("weekly_total") > F.lit(factor) * F.col("baseline")))
    return flagged.select("crm_account_id", "week_start", "weekly_total", F.col("baseline").cast("double"))


def _normalised(col: F.Column, domain: bool = False) -> F.Column:
    text = F.lower(F.upper(F.regexp_replace(col, r"(?U)^\s+|\s+$", "")))
    if domain:
        text = F.regexp_replace(text, r"^www\.", "")
    return text


def vendor_crm_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and field, intent rows whose vendor value disagrees with the CRM's.

    Both sides are trimmed and case-folded (domains also lose a leading
    'www.') before a NULL-safe comparison.
    """
    apply_defaults(spark)
    rows = intent_rows(spark, tables_dir)
    pairs = [
        ("name", "crm_account_name", "vendor_account_name", False),
        ("country", "crm_account_country", "vendor_account_country", False),
        ("domain", "crm_account_domain", "vendor_account_domain", True),
    ]
    flags = F.array(
        *[
            F.struct(
                F.lit(field).alias("field"),
                (~_normalised(F.col(a), dom).eqNullSafe(_normalised(F.col(b), dom))).cast("int").alias("bad"),
            )
            for field, a, b, dom in pairs
        ]
    )
    exploded = rows.select("crm_account_id", F.explode(flags).alias("_f"))
    per = exploded.groupBy("crm_account_id", F.col("_f.field").alias("field")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_f.bad").cast("bigint").alias("mismatched_rows")
    )
    return per.filter(F.col("mismatched_rows") > 0)


def intent_top_keywords_approx(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` keywords by row count over the whole intent history.

    Counts come from one hash aggregate combined on the map side, so each
    task ships at most one row per keyword it saw; the estimate is exact,
    which is within any error bound. Only the ``top`` rows are kept: the
    limit is the report itself.
    """
    apply_defaults(spark)
    rows = intent_rows(spark, tables_dir).filter(F.col("keyword_researched").isNotNull())
    counts = rows.groupBy("keyword_researched").agg(F.count(F.lit(1)).alias("rows_approx"))
    w = Window.orderBy(F.col("rows_approx").desc(), F.col("keyword_researched").asc())
    top_rows = counts.orderBy(F.col("rows_approx").desc(), F.col("keyword_researched").asc()).limit(top)
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "keyword_researched", F.col("rows_approx").cast("bigint"))


# Reference SQL (DuckDB dialect) over the drop-folder tables registered as
# views under their own names.

_WHOLE = r"CASE WHEN regexp_full_match({0}, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim({0}) AS BIGINT) END"
_DATE = "TRY_CAST(try_strptime({0}, '%Y-%m-%d') AS DATE)"

KEYWORD_DAILY_SQL = f"""
SELECT {_DATE.format('date_researched')} AS date_researched, keyword_researched,
       count(*) AS rows, sum({_WHOLE.format('total')}) AS total_sum, count(DISTINCT crm_account_id) AS accounts
FROM ({INTENT_ROWS_SQL}) GROUP BY 1, 2
"""

TOP_KEYWORDS_PER_ACCOUNT_SQL = f"""
WITH sums AS (
    SELECT crm_account_id, keyword_researched, sum(coalesce({_WHOLE.format('total')}, 0)) AS total_sum
    FROM ({INTENT_ROWS_SQL}) WHERE crm_account_id IS NOT NULL AND keyword_researched IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY crm_account_id ORDER BY total_sum DESC, keyword_researched COLLATE "C") AS rank FROM sums
)
SELECT crm_account_id, CAST(rank AS INTEGER) AS rank, keyword_researched, CAST(total_sum AS BIGINT) AS total_sum FROM ranked WHERE rank <= 5
"""

LATEST_SIGNAL_SQL = f"""
WITH rows AS (
    SELECT *, {_WHOLE.format('total')} AS total_number FROM ({INTENT_ROWS_SQL})
    WHERE crm_account_id IS NOT NULL AND keyword_researched IS NOT NULL AND date_researched IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY crm_account_id, keyword_researched, date_researched
        ORDER BY modified_at DESC, file_name DESC, total_number DESC NULLS LAST, line_no DESC) AS n FROM rows
)
SELECT crm_account_id, keyword_researched, date_researched, total, file_name FROM ranked WHERE n = 1
"""

LEADS_CURRENT_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY crm_lead_id
        ORDER BY {_DATE.format('date')} DESC NULLS LAST, modified_at DESC, file_name DESC, line_no DESC) AS n
    FROM ({LEAD_ROWS_SQL}) WHERE crm_lead_id IS NOT NULL
)
SELECT {", ".join(LEADS.columns)}, file_name FROM ranked WHERE n = 1
"""

LEAD_STAGE_CHANGES_SQL = f"""
WITH seq AS (
    SELECT crm_lead_id, buying_stage, date, file_name, line_no,
           lag(buying_stage) OVER w AS from_stage, row_number() OVER w AS n
    FROM ({LEAD_ROWS_SQL}) WHERE crm_lead_id IS NOT NULL
    WINDOW w AS (PARTITION BY crm_lead_id ORDER BY modified_at, file_name, line_no)
)
SELECT crm_lead_id, from_stage, buying_stage AS to_stage, {_DATE.format('date')} AS changed_on, file_name, line_no
FROM seq WHERE n > 1 AND from_stage IS DISTINCT FROM buying_stage
"""

KEYWORD_STAGE_INFLUENCE_SQL = f"""
WITH seq AS (
    SELECT vendor_mid, buying_stage, {_DATE.format('date')} AS changed_on, file_name, line_no, lag(buying_stage) OVER w AS from_stage
    FROM ({LEAD_ROWS_SQL}) WHERE crm_lead_id IS NOT NULL
    WINDOW w AS (PARTITION BY crm_lead_id ORDER BY modified_at, file_name, line_no)
), stages AS (SELECT unnest(['Target', 'Awareness', 'Consideration', 'Decision', 'Purchase']) AS stage, unnest(range(5)) AS place),
advances AS (
    SELECT seq.* FROM seq JOIN stages a ON a.stage = from_stage JOIN stages b ON b.stage = buying_stage WHERE b.place > a.place
), research AS (
    SELECT DISTINCT vendor_mid, keyword_researched, {_DATE.format('date_researched')} AS day
    FROM ({INTENT_ROWS_SQL}) WHERE keyword_researched IS NOT NULL
)
SELECT keyword_researched, buying_stage AS to_stage, count(DISTINCT (file_name, line_no)) AS advances, count(DISTINCT vendor_mid) AS companies
FROM advances JOIN research USING (vendor_mid)
WHERE date_diff('day', day, changed_on) BETWEEN 1 AND 30 GROUP BY 1, 2
"""

LATE_ROWS_SQL = f"""
WITH dated AS (
    SELECT file_name, crm_account_id, keyword_researched, {_DATE.format('date_researched')} AS date_researched,
           TRY_CAST(try_strptime(file_name[1:8], '%Y%m%d') AS DATE) AS file_date
    FROM ({INTENT_ROWS_SQL})
)
SELECT *, CAST(date_diff('day', date_researched, file_date) AS INTEGER) AS days_late FROM dated
WHERE date_diff('day', date_researched, file_date) > 1
"""

ACCOUNT_WEEKLY_SQL = f"""
WITH rows AS (
    SELECT CAST(date_trunc('week', {_DATE.format('date_researched')}) AS DATE) AS week_start, crm_account_country, crm_account_id,
           coalesce({_WHOLE.format('total')}, 0) AS t
    FROM ({INTENT_ROWS_SQL}) WHERE {_DATE.format('date_researched')} IS NOT NULL
)
SELECT week_start, crm_account_country, crm_account_id,
       CASE grouping(week_start, crm_account_country, crm_account_id) WHEN 0 THEN 'account' WHEN 1 THEN 'country' ELSE 'week' END AS level,
       count(*) AS rows, CAST(sum(t) AS BIGINT) AS total_sum
FROM rows GROUP BY GROUPING SETS ((week_start, crm_account_country, crm_account_id), (week_start, crm_account_country), (week_start))
"""

SURGE_ACCOUNTS_SQL = f"""
WITH rows AS (
    SELECT crm_account_id, CAST(date_trunc('week', {_DATE.format('date_researched')}) AS DATE) AS week_start,
           coalesce({_WHOLE.format('total')}, 0) AS t
    FROM ({INTENT_ROWS_SQL}) WHERE crm_account_id IS NOT NULL AND {_DATE.format('date_researched')} IS NOT NULL
), weekly AS (
    SELECT crm_account_id, week_start, sum(t) AS weekly_total FROM rows GROUP BY 1, 2
), first_week AS (SELECT min(week_start) AS w0 FROM rows)
SELECT a.crm_account_id, a.week_start, CAST(a.weekly_total AS BIGINT) AS weekly_total,
       coalesce((SELECT sum(b.weekly_total) FROM weekly b WHERE b.crm_account_id = a.crm_account_id
                 AND b.week_start >= a.week_start - INTERVAL 28 DAY AND b.week_start < a.week_start), 0) / 4.0 AS baseline
FROM weekly a, first_week
WHERE a.week_start - INTERVAL 28 DAY >= first_week.w0 AND a.weekly_total >= 50
  AND a.weekly_total > 2 * coalesce((SELECT sum(b.weekly_total) FROM weekly b WHERE b.crm_account_id = a.crm_account_id
                 AND b.week_start >= a.week_start - INTERVAL 28 DAY AND b.week_start < a.week_start), 0) / 4.0
"""

VENDOR_MISMATCH_SQL = f"""
WITH rows AS (SELECT * FROM ({INTENT_ROWS_SQL})),
pairs AS (
    SELECT crm_account_id, 'name' AS field,
           lower(trim(crm_account_name, ' \t\r\n')) IS DISTINCT FROM lower(trim(vendor_account_name, ' \t\r\n')) AS bad FROM rows
    UNION ALL
    SELECT crm_account_id, 'country',
           lower(trim(crm_account_country, ' \t\r\n')) IS DISTINCT FROM lower(trim(vendor_account_country, ' \t\r\n')) FROM rows
    UNION ALL
    SELECT crm_account_id, 'domain',
           regexp_replace(lower(trim(crm_account_domain, ' \t\r\n')), '^www\\.', '') IS DISTINCT FROM
           regexp_replace(lower(trim(vendor_account_domain, ' \t\r\n')), '^www\\.', '') FROM rows
)
SELECT crm_account_id, field, count(*) AS rows, count(*) FILTER (WHERE bad) AS mismatched_rows
FROM pairs GROUP BY 1, 2 HAVING count(*) FILTER (WHERE bad) > 0
"""

TOP_KEYWORDS_SQL = f"""
WITH counts AS (
    SELECT keyword_researched, count(*) AS rows_approx FROM ({INTENT_ROWS_SQL})
    WHERE keyword_researched IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY rows_approx DESC, keyword_researched COLLATE "C") AS INTEGER) AS rank,
       keyword_researched, rows_approx
FROM counts ORDER BY rank LIMIT 20
"""
