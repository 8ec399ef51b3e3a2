"""Allow and block rules for urls, matched by hashed host-suffix and path-prefix expressions.

A rule is a host and a path. It fits a url whose host is the rule's host or a
subdomain of it and whose path starts with the rule's path. Each distinct
(host, path) of the urls is expanded into every expression that a rule could
have: all suffixes of the host at label borders, joined with the path's
prefixes of the lengths that occur among the rules. Expressions meet rules in
an equi-join on the first four bytes of a SHA-256 digest; the full digest then
confirms the match, and the longest rule wins.

Work is done once for each distinct (host, path), so a host that holds a third
of all pages costs no more than any other. The rule list is left to the planner,
which broadcasts it only if its size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased.

    Empty if the url is null or has no ``://``.
    """
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty like :func:`url_host`."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule (host and path joined; null if none fits) and verdict.

    ``rules`` has the columns host, path and verdict (``allow`` or ``block``);
    rows with a null in any of them are ignored. Of equal rules with different
    verdicts, ``block`` wins. Urls that no rule fits, null and empty ones
    included, get ``default``. Repeated pages keep their rows. Columns of
    ``pages`` that have one of the four new names are replaced.
    """
    pages = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    rules = rules.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(
        F.max("verdict").alias("_verdict"))
    # At most one length for each character of the longest rule path.
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    rules = rules.select(F.concat("host", "path").alias("_rule"), "_verdict")
    rules = rules.withColumn("_rule_digest", F.sha2("_rule", 256)).withColumn(
        "_short", F.substring("_rule_digest", 1, 8))

    places = pages.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array_distinct(F.filter(
        F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]).cast("array<string>"),
        lambda p: p.isNotNull()))
    expressions = (places.select("host", "path", F.explode(suffixes).alias("_suffix"), prefixes.alias("_prefixes"))
                   .select("host", "path", "_suffix", F.explode("_prefixes").alias("_prefix"))
                   .select("host", "path", F.sha2(F.concat("_suffix", "_prefix"), 256).alias("_digest"))
                   .withColumn("_short", F.substring("_digest", 1, 8)))
    found = (expressions.join(rules, "_short").filter(F.col("_digest") == F.col("_rule_digest"))
             .groupBy("host", "path")
             .agg(F.max(F.struct(F.length("_rule").alias("n"), "_rule", "_verdict")).alias("_best")))
    return (pages.drop("rule", "verdict").join(found, ["host", "path"], "left")
            .withColumn("rule", F.col("_best._rule"))
            .withColumn("verdict", F.coalesce("_best._verdict", F.lit(default)))
            .drop("_best"))
