"""One view per CRM account across intent, lead deliveries and product usage.

Each source is first reduced to one row per CRM account, then the three
are joined on the account id, so the joins are one-to-one whatever the
volume behind each account. Leads carry no CRM account id; they are tied
to accounts through the account domain as the intent deliveries pair it
with the id. Product usage reaches a CRM account through the analytics
account records, whose ``crm_id`` names it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.values import parse_date, whole_number
from tidemark.operators.latest import latest_per_key
from tidemark.plans.api import account_records, visitor_records
from tidemark.plans.packs import intent_rows, lead_rows
from tidemark.session import apply_defaults
from tidemark.sources.tables import read_table


def _domain(col: F.Column) -> F.Column:
    return F.regexp_replace(F.lower(F.trim(col)), r"^www\.", "")


def account_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CRM account: intent volume, lead deliveries and product usage."""
    apply_defaults(spark)
    intent = intent_rows(spark, tables_dir).filter(F.col("crm_account_id").isNotNull())
    intent_per = intent.groupBy("crm_account_id").agg(
        F.count(F.lit(1)).alias("intent_rows"),
        F.sum(F.coalesce(whole_number(F.col("total")), F.lit(0))).cast("bigint").alias("intent_total"),
        F.count_distinct("keyword_researched").alias("keywords"),
        F.max(parse_date(F.col("date_researched"))).alias("last_researched"),
    )
    domains = (
        intent.select(_domain(F.col("crm_account_domain")).alias("domain"), "crm_account_id")
        .filter(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.min("crm_account_id").alias("crm_account_id"))
    )
    leads = lead_rows(spark, tables_dir).select(_domain(F.col("crm_account_domain")).alias("domain"), "crm_lead_id")
    leads_per_domain = leads.groupBy("domain").agg(F.count(F.lit(1)).alias("lead_rows"), F.count_distinct("crm_lead_id").alias("leads"))
    leads_per = leads_per_domain.join(domains, "domain").groupBy("crm_account_id").agg(
        F.sum("lead_rows").cast("bigint").alias("lead_rows"), F.sum("leads").cast("bigint").alias("leads")
    )
    pages = read_table(spark, tables_dir, "api_pages")
    accounts = account_records(pages).select(
        F.get_json_object("value", "$.accountId").alias("account_id"),
        F.get_json_object("value", "$.metadata.agent.crm_id").alias("crm_account_id"),
        "fetched_at",
        (-F.col("page_id")).alias("_neg_page"),
    ).filter(F.col("account_id").isNotNull())
    links = latest_per_key(accounts, ["account_id"], ["fetched_at", "_neg_page"]).filter(F.col("crm_account_id").isNotNull()).select("account_id", "crm_account_id")
    visits = visitor_records(pages).filter(F.col("account_id").isNotNull()).select("account_id", "visitor_id", "last_visit")
    usage = visits.join(links, "account_id").groupBy("crm_account_id").agg(
        F.count_distinct("account_id").alias("analytics_accounts"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.max("last_visit").alias("last_visit"),
    )
    joined = intent_per.join(leads_per, "crm_account_id", "full_outer").join(usage, "crm_account_id", "full_outer")
    return joined.select(
        "crm_account_id",
        F.coalesce("intent_rows", F.lit(0)).cast("bigint").alias("intent_rows"),
        F.coalesce("intent_total", F.lit(0)).cast("bigint").alias("intent_total"),
        F.coalesce("keywords", F.lit(0)).cast("bigint").alias("keywords"),
        "last_researched",
        F.coalesce("lead_rows", F.lit(0)).cast("bigint").alias("lead_rows"),
        F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads"),
        F.coalesce("analytics_accounts", F.lit(0)).cast("bigint").alias("analytics_accounts"),
        F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
        "last_visit",
    )
