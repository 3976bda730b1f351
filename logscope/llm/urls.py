"""Filter web pages by rules for hosts and paths and by a list of URLs.

A rule decides for its host, all subdomains and every path below its own; the
longest fitting rule wins. Other pages are blocked if their canonical URL is
listed. A blocked Bloom filter of the list passes the few pages that may be on
it, and an exact join with the list removes its false positives.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.bloom import BlockedBloom

#: Query parameters that don't change what a URL shows.
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*(?:&|$)"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z as a-z; '' if none."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; '' if none."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host, path and query without what leads to the same page; NULL without a host.

    Dropped are the scheme, ``www.``, default ports, the path's last slash,
    tracking parameters and the fragment.
    """
    host = F.regexp_replace(url_host(url), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(url_path(url), r"/$", "")
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), r"[?&]$", "")
    return F.when(host != "", F.concat(host, path, query))


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rule_path}")
        found = F.when(fits, rule).otherwise(found)
    return found


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``listed`` has the blocked URLs in column ``url``, in any spelling;
    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A page whose URL is
    NULL or has no host fits no rule and no list and is allowed. Repeated
    rows are judged alike; with an empty list the rules alone decide.
    """
    listed = listed.select(canonical_url(F.col("url")).alias("listed")).where("listed is not null").distinct()
    url = F.col("url")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("key"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("possible", BlockedBloom.of(listed).may_contain(F.col("key")) & F.col("rule").isNull())
    hits = judged.where("possible").join(listed.hint("shuffle_hash"), F.col("key") == F.col("listed"), "left")
    others = judged.where("not possible").withColumn("listed", F.lit(None).cast("string"))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    by_list = F.when(F.col("listed").isNotNull(), "block").otherwise("allow")
    return hits.unionByName(others).select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_list).alias("verdict"))
