"""Judge URLs by block and allow rules, with joins on short hash prefixes.

Each URL is expanded into its host suffixes combined with prefixes of its path, as far as
some rule has that many labels and that long a path.
An expression meets a rule through an equality join on the first 32 bits of its
SHA-256; the full digest then confirms the match, and the most specific rule wins.
Everything is built-in Spark functions, and each different URL is judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expression(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule_host``, ``rule_path`` and ``verdict``.

    ``rules`` has columns ``host``, ``path`` (with its leading slash) and ``verdict``.
    A rule fits its host and every subdomain of it, if the URL's path starts with the
    rule's path.  The longest host wins, then the longest path; of rules that repeat
    with different verdicts, ``block`` wins.  Where no rule fits, the rule columns
    are null and the verdict is ``default``.  A URL that is null or has no ``://``
    has an empty host and path, so no rule fits; without rules, none fits any URL.
    Rows that repeat stay, and an empty table stays empty.  Columns of the five names in
    ``urls`` are replaced.
    """
    urls = urls.drop("host", "path", "rule_host", "rule_path", "verdict")
    rules = (rules.where("host is not null and path is not null and verdict is not null")
             .groupBy(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"))
             .agg(F.max("verdict").alias("rule_verdict"))
             .withColumn("digest", _expression(F.col("rule_host"), F.col("rule_path")))
             .withColumn("short", _short(F.col("digest"))))
    labels = F.split("host", r"\.")
    found = rules.select(F.length("rule_path").alias("size"), F.size(F.split("rule_host", r"\.")).alias("count")).agg(
        F.sort_array(F.collect_set("size")).alias("sizes"), F.sort_array(F.collect_set("count")).alias("counts")).first()
    sizes, counts = found["sizes"], found["counts"]

    suffixes = F.transform(F.filter(F.array(*map(F.lit, counts)).cast("array<int>"), lambda n: n <= F.size(labels)),
                           lambda n: F.array_join(F.slice(labels, -n, n), "."))
    prefixes = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sizes])
                        if sizes else F.array().cast("array<string>"), lambda p: p.isNotNull())
    judged = (urls.select(F.col(f"`{url}`").alias("_url")).where("_url is not null").distinct()
              .select("_url", url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path"))
              .select("_url", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
              .select("_url", "suffix", F.explode("prefixes").alias("prefix"))
              .withColumn("full", _expression(F.col("suffix"), F.col("prefix")))
              .withColumn("short", _short(F.col("full")))
              .join(rules, "short").where("full = digest")
              .groupBy("_url")
              .agg(F.max(F.struct(F.length("rule_host"), F.length("rule_path"), "rule_host", "rule_path",
                                  "rule_verdict")).alias("_best")))
    source = F.col(f"u.`{url}`")
    return (urls.alias("u").join(judged.alias("j"), source == F.col("j._url"), "left")
            .select("u.*", url_host(source).alias("host"), url_path(source).alias("path"),
                    F.col("_best.rule_host").alias("rule_host"), F.col("_best.rule_path").alias("rule_path"),
                    F.coalesce("_best.rule_verdict", F.lit(default)).alias("verdict")))
