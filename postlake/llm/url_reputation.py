"""URL filtering by host reputation with empirical-Bayes shrinkage.

A host with few labelled pages says little by itself.  Its rate of bad pages is
shrunk towards the rate of its registered domain, that one towards its suffix,
and that one towards all pages.  How strongly is estimated from the spread of
the rates at each level.  A host is blocked when even the lower bound of its
posterior rate is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.common import load, stored, without

#: (verdict, host, path): the longest rule that fits a url decides.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Second-level suffixes under which domains are registered.
WIDE_SUFFIXES = ["ac.uk", "co.jp", "co.uk", "com.au", "com.br", "gov.uk", "org.uk"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _last_labels(host: Column, n: int) -> Column:
    return F.substring_index(host, ".", -n)


def url_suffix(host: Column) -> Column:
    return F.when(_last_labels(host, 2).isin(WIDE_SUFFIXES), _last_labels(host, 2)).otherwise(_last_labels(host, 1))


def registered_domain(host: Column) -> Column:
    return F.when(_last_labels(host, 2).isin(WIDE_SUFFIXES), _last_labels(host, 3)).otherwise(_last_labels(host, 2))


def noisy_page(html: Column, most: float = 0.02) -> Column:
    """Whether over ``most`` of a page's visible text is ornament such as ``###`` or ``!!``.

    Null for a page without visible text, which says nothing about its host.
    """
    seen = F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>|&[a-z]+;|\s+", "")
    return F.when(F.length(seen) > 0, F.length(F.translate(seen, "#$%&*!|", "")) < F.length(seen) * (1 - most))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior rate of bad pages for each host of ``outcomes`` (``host, bad boolean``).

    Returns ``host, domain, suffix, pages, bad_pages, rate, spread``: mean and
    standard deviation of the host's beta posterior.  Pages with a null outcome
    don't count, but their hosts are returned: one without any other page has
    the rate of its domain, suffix or all pages.  Rates are null if no page at
    all has an outcome, and an empty table gives an empty one.  Counts are
    combined before they are shuffled, so a host with most of the pages is one row.
    """
    hosts = stored(
        outcomes.groupBy("host")
        .agg(F.count("bad").alias("pages"), F.count_if("bad").alias("bad_pages"))
        .withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", url_suffix(F.col("host")))
    )
    both = [F.sum("pages").alias("pages"), F.sum("bad_pages").alias("bad_pages")]
    suffixes = hosts.groupBy("suffix").agg(*both)
    bad, pages = hosts.agg(F.coalesce(F.sum("bad_pages"), F.lit(0)), F.coalesce(F.sum("pages"), F.lit(0))).first()
    suffixes = _shrink(suffixes.withColumn("prior", F.lit((bad + 0.5) / (pages + 1) if pages else None).cast("double")))
    domains = hosts.groupBy("suffix", "domain").agg(*both)
    domains = _shrink(domains.join(suffixes.select("suffix", F.col("rate").alias("prior")), "suffix"))
    judged = _shrink(hosts.join(domains.select("domain", F.col("rate").alias("prior")), "domain"))
    return judged.select("host", "domain", "suffix", "pages", "bad_pages", "rate", "spread")


def _shrink(groups: DataFrame) -> DataFrame:
    """Replaces ``prior``, the parent's rate, by the beta posterior of each group.

    The prior's weight in pages comes from the method of moments over all groups
    of the level: the less the rates differ beyond chance, the heavier it is.
    It stays between 2 and 1,000 pages.  Groups without pages have no say in it
    and keep their parent's rate.
    """
    rate, prior, n = F.col("bad_pages") / F.col("pages"), F.col("prior"), F.col("pages")
    chance = prior * (1 - prior)
    seen, expected, room = groups.where(n > 0).agg(
        F.sum(n * F.pow(rate - prior, F.lit(2))), F.sum(chance), F.sum((n - 1) * chance)
    ).first()
    weight = 1000.0
    if room and seen > expected:
        weight = min(max(room / (seen - expected) - 1, 2.0), weight)
    a = F.col("bad_pages") + prior * weight
    b = n - F.col("bad_pages") + (1 - prior) * weight
    return groups.select(
        *[c for c in groups.columns if c != "prior"],
        (a / (a + b)).alias("rate"),
        F.sqrt(a * b / (F.pow(a + b, F.lit(2)) * (a + b + 1))).alias("spread"),
    )


def rule_of(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as ``struct(rule, verdict)``; null if none fits.

    A rule fits its host and all subdomains, where the path starts with its path.
    """
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        rule = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting = F.when(fits, rule).otherwise(fitting)
    return fitting


def judge_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: list[tuple[str, str, str]],
    most_bad: float = 0.3,
    deviations: float = 1.64,
) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``, replacing columns of those names.

    A rule decides where one fits.  Elsewhere a url is blocked if the lower
    bound of its host's bad rate (mean less ``deviations`` standard deviations)
    is over ``most_bad``, and allowed if not.  Urls that are null or have no
    ``://`` have an empty host and path and are judged like any other host.
    """
    judged = reputation.select(
        F.col("host").alias("known_host"), (F.col("rate") - deviations * F.col("spread") > most_bad).alias("bad")
    )
    rows = pages.select(F.struct(*without(pages, ["host", "path", "rule", "verdict"])).alias("page")).select(
        "page", url_host(F.col("page.url")).alias("host"), url_path(F.col("page.url")).alias("path")
    )
    fitting = rule_of(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad"), "block").otherwise("allow")
    return rows.join(judged, F.col("host") == F.col("known_host"), "left").select(
        "page.*",
        "host",
        "path",
        fitting["rule"].alias("rule"),
        F.coalesce(fitting["verdict"], by_host).alias("verdict"),
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url judged by the rules and by how noisy its host's pages are."""
    pages = load(spark, folder, "pages")
    outcomes = pages.select(url_host(F.col("url")).alias("host"), noisy_page(F.col("html")).alias("bad"))
    return judge_urls(pages.select("page_id", "url"), host_reputation(outcomes), RULES).drop("url")
