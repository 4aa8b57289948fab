"""URL filters: rules indexed by their rarest literal token.

A rule's regular expression runs only on URLs that contain the one token of
the rule which is rarest among all URLs.  Site rules (a host with a path)
come before word rules, and of several site rules the longest decides.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    name: str
    pattern: str  # regular expression over host and path
    tokens: list[str]  # each is in every URL that fits, between other characters than a-z and 0-9
    verdict: str
    site: bool


def site_rule(site: str, verdict: str) -> Rule:
    """``host/path``: fits the host and its subdomains where the path starts with the rule's."""
    host, slash, path = site.partition("/")
    tokens = re.findall(r"[a-z0-9]+", host) + re.findall(r"[a-z0-9]+(?=[^A-Za-z0-9])", (slash + path).lower())
    return Rule(site, rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tokens, verdict, True)


def word_rule(words: str, verdict: str) -> Rule:
    """Fits where all the words follow each other in host or path, as words of their own, in either case."""
    tokens = words.lower().split()
    return Rule(words, rf"(?i)(^|[^a-z0-9]){'[^a-z0-9]+'.join(map(re.escape, tokens))}([^a-z0-9]|$)", tokens, verdict, False)


# Trades that fill pages with advertising.
UNWANTED_WORDS = ("casino", "poker", "jackpot", "betting", "viagra", "cialis", "porn", "xxx", "payday loan", "replica watches", "free money")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both are empty without ``://`` or for NULL."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages`` (page_id, url; other columns are ignored).

    ``rule`` names the site rule that decided and is NULL where none fits;
    then a fitting word rule decides, the first by name, or else
    ``otherwise`` holds.  Each different address is judged once, so repeated
    URLs cost one join row each.
    """
    host, path = host_and_path(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"))
    tokens = F.array_distinct(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"))
    urls = read.select("host", "path").distinct().select("host", "path", F.explode(tokens).alias("token"))
    table = pages.sparkSession.range(1).select(F.inline(F.array(*(F.struct(
        F.lit(r.name).alias("name"), F.lit(r.pattern).alias("pattern"), F.array(*map(F.lit, r.tokens)).alias("tokens"),
        F.lit(r.verdict).alias("found"), F.lit(r.site).alias("site")) for r in rules))))
    literals = table.select("name", F.explode("tokens").alias("token")).distinct()
    common = urls.join(literals.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count("*").alias("n"))
    rarest = literals.join(common, "token", "left").groupBy("name").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")).alias("least"))
    index = table.join(rarest, "name").select(F.col("least.token").alias("token"), "name", "pattern", "found", "site")
    best = F.max_by(F.struct("name", "found", "site"), F.struct("site", F.when(F.col("site"), F.length("name")).otherwise(0), "name"))
    fits = urls.join(index, "token").where("regexp_like(concat(host, path), pattern)").groupBy("host", "path").agg(best.alias("best"))
    return read.join(fits, ["host", "path"], "left").select(
        "page_id", "host", "path", F.when(F.col("best.site"), F.col("best.name")).alias("rule"),
        F.coalesce("best.found", F.lit(otherwise)).alias("verdict"))
