"""One identity per company across the CRM, the vendor's files and product analytics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.identity import identities
from tidemark.plans.api import account_records, json_field
from tidemark.plans.packs import intent_rows, lead_rows
from tidemark.session import apply_defaults
from tidemark.sources.tables import read_table


def clean_domain(domain: Column) -> Column:
    """A domain without white space around it, in lower case, without a leading ``www.``; NULL if nothing is left."""
    trimmed = F.regexp_replace(domain, r"(?U)\A\s+|\s+\z", "")
    return F.nullif(F.regexp_replace(F.lower(trimmed), r"\Awww\.", ""), F.lit(""))


def company_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each source says about a company: ``ids``, as ``source:id``, and web domains as ``attributes``."""
    accounts = read_table(spark, tables_dir, "bronze_accounts")
    usage = account_records(read_table(spark, tables_dir, "api_pages"))
    value = F.col("value")
    crm, vendor, analytics = "crm:", "vendor:", "analytics:"
    sources = [
        (accounts, {crm: F.col("account_id")}, [F.col("domain")]),
        (intent_rows(spark, tables_dir), {crm: F.col("crm_account_id"), vendor: F.col("vendor_mid")}, [F.col("crm_account_domain"), F.col("vendor_account_domain")]),
        (lead_rows(spark, tables_dir), {vendor: F.col("vendor_mid")}, [F.col("crm_account_domain"), F.col("vendor_account_domain")]),
        (usage, {crm: json_field(value, "$.metadata.agent.crm_id"), analytics: json_field(value, "$.accountId")}, [json_field(value, "$.metadata.agent.domain")]),
    ]
    parts = [
        rows.select(
            F.array(*[F.concat(F.lit(source), found) for source, found in ids.items()]).alias("ids"),
            F.array(*[clean_domain(d) for d in domains]).alias("attributes"),
        ).distinct()
        for rows, ids, domains in sources
    ]
    return reduce(DataFrame.unionByName, parts)


def account_identity_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company id of the three systems, with the identity it belongs to and that one's size."""
    apply_defaults(spark)
    found = identities(company_records(spark, tables_dir))
    return found.select(
        F.substring_index("id", ":", 1).alias("source"),
        F.regexp_replace("id", r"\A[a-z]+:", "").alias("source_id"),
        "identity_id",
        "identity_size",
    )
