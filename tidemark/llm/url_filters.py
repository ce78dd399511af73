"""Filtering web pages by url rules and by the reputation of their hosts.

Curated rules decide the urls that they fit. Every host gets a reputation: the share
of all its pages that rules block, shrunk towards that of its registered domain, which
is shrunk towards that of its suffix. Pages that no rule fits are blocked if their host
is bad beyond doubt. A new host so inherits its domain's bad name, but none is blocked for
what other domains do.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Second-level labels under which country registries sell names.
SHARED_SECOND = ("ac", "co", "com", "edu", "gov", "net", "org")


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return f"{self.host}{self.path}"


def split_url(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url column; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, "^([^/?#]*)", 1)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(str(r))):
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host without port; an address is its own domain."""
    name = F.regexp_replace(host, "(^.*@)|(:[0-9]*$)|([.]$)", "")
    shared = f"(?:{'|'.join(SHARED_SECOND)})[.][a-z][a-z]"
    suffix = F.regexp_extract(name, f"(?:^|[.])({shared}|[^.]*[^.0-9][^.]*)$", 1)
    domain = F.regexp_extract(name, f"([^.]+[.](?:{shared}|[^.]*[^.0-9][^.]*))$", 1)
    return F.when(domain == "", name).otherwise(domain), suffix


def reputations(outcomes: DataFrame, least_prior: float = 2.0, most_prior: float = 200.0) -> DataFrame:
    """Each host's posterior share of blocked pages.

    ``outcomes`` has ``host`` and ``blocked`` (null: not labelled). Returns ``host``,
    ``pages`` (labelled ones), ``blocked_pages``, ``domain_blocked`` (those of its domain),
    ``bad_share`` and ``bad_low``, the posterior's mean and a lower bound two standard
    deviations below it. Each level's beta prior has its
    parent's posterior mean; its strength comes from how far the level's own shares
    spread beyond chance (method of moments), within the limits given.
    """
    domain, suffix = host_levels(F.col("host"))
    hosts = outcomes.groupBy("host").agg(F.count("blocked").alias("n"), F.coalesce(F.sum(F.col("blocked").cast("int")), F.lit(0)).alias("bad"))
    hosts = hosts.withColumns({"domain": domain, "suffix": suffix})
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = suffixes.agg((F.coalesce(F.sum("bad"), F.lit(0)) + 1).alias("a"), (F.coalesce(F.sum("n"), F.lit(0)) + 2).alias("b"))
    level = suffixes.crossJoin(overall.select((F.col("a") / F.col("b")).alias("prior")))
    level = _shrunk(level, least_prior, most_prior).select("suffix", F.col("mean").alias("prior"))
    level = _shrunk(domains.join(level, "suffix"), least_prior, most_prior).select("domain", "suffix", F.col("bad").alias("domain_blocked"), F.col("mean").alias("prior"))
    level = _shrunk(hosts.join(level, ["domain", "suffix"]), least_prior, most_prior)
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("n") + F.col("strength") + 1))
    return level.select("host", F.col("n").alias("pages"), F.col("bad").alias("blocked_pages"), "domain_blocked", F.col("mean").alias("bad_share"), (F.col("mean") - 2 * spread).alias("bad_low"))


def _shrunk(level: DataFrame, least: float, most: float) -> DataFrame:
    """Add the posterior ``mean`` of rows with ``n``, ``bad`` and ``prior``, and the prior's ``strength``."""
    chance = F.col("prior") * (1 - F.col("prior"))
    excess = F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) - F.col("n") * chance
    fitted = level.agg((F.sum(F.col("n") * (F.col("n") - 1) * chance) / F.sum(excess)).alias("_ratio"))
    strength = F.when(F.col("_ratio") > 0, F.greatest(F.lit(least), F.least(F.lit(most), F.col("_ratio") - 1))).otherwise(F.lit(most))
    joined = level.crossJoin(fitted).withColumn("strength", strength).drop("_ratio")
    return joined.withColumn("mean", (F.col("bad") + F.col("strength") * F.col("prior")) / (F.col("n") + F.col("strength")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", threshold: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``bad_low`` to pages.

    The longest fitting rule decides. Other pages are blocked if rules block some page
    of their registered domain and the lower bound of their host's share of blocked pages is
    over ``threshold``; pages that no rule fits count as not blocked. Urls without a host
    form one host of their own. Columns of these names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "bad_low")
    host, path = split_url(url)
    split = pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
    fitting = fitting_rule(F.col("host"), F.col("path"), rules)
    blocked = F.coalesce(fitting["verdict"] == "block", F.lit(False))
    known = reputations(split.select("host", blocked.alias("blocked")))
    own = F.when((known["domain_blocked"] > 0) & (known["bad_low"] > threshold), "block").otherwise("allow")
    judged = split.join(known, "host", "left")
    return judged.select(*[split[f"`{c}`"] for c in pages.columns], "host", "path", fitting["rule"].alias("rule"), F.coalesce(fitting["verdict"], own).alias("verdict"), known["bad_low"])
