"""Allow and block rules for page URLs, looked up instead of scanned.

A rule names a host and the start of a path. Every URL is expanded into the
(host suffix, path prefix) expressions that a rule could have, the expressions
are equi-joined to the rules on a short hash prefix, full digests confirm the
match, and the longest rule decides. No URL is compared with every rule, and
nothing runs outside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty without ``://`` or for NULL."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _expression(host: Column, path: Column) -> Column:
    return F.concat(host, F.lit("\n"), path)


def _keyed(df: DataFrame) -> DataFrame:
    """Adds the digest of column ``expression`` and its first four bytes."""
    digest = df.withColumn("digest", F.unhex(F.sha2("expression", 256)))
    return digest.withColumn("short", F.substring("digest", 1, 4)).drop("expression")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Every row of ``pages`` with host, path, rule and verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains when the URL's path starts with the rule's path; of several the
    longest (host and path together) wins, and of equally long ones the more
    specific host, then ``block``. Without a fitting rule, ``rule`` is NULL
    and the verdict is ``otherwise``. Columns of ``pages`` other than page_id
    and url are ignored; repeated rows stay repeated.

    The path lengths and host label counts that occur in the rules bound the
    expansion, so a URL with thousands of slashes costs no more than another.
    """
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    labels = [r[0] for r in rules.select(F.size(F.split("host", r"\."))).distinct().collect()]
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    places = urls.select("host", "path").distinct()
    suffixes = F.array(*(F.when(F.size(F.split("host", r"\.")) >= n, F.substring_index("host", ".", -n))
                         for n in sorted(labels))) if labels else F.array().cast("array<string>")
    prefixes = F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n))
                         for n in sorted(lengths))) if lengths else F.array().cast("array<string>")
    expressions = (places.select("host", "path", F.explode(suffixes).alias("suffix"))
                   .select("host", "path", "suffix", F.explode(prefixes).alias("prefix"))
                   .where("suffix IS NOT NULL AND prefix IS NOT NULL")
                   .select("host", "path", _expression(F.col("suffix"), F.col("prefix")).alias("expression")))
    keyed_rules = _keyed(rules.select(
        F.concat("host", "path").alias("rule"), "verdict", _expression(F.col("host"), F.col("path")).alias("expression"),
        F.struct(F.length(F.concat("host", "path")), F.length("host"), (F.col("verdict") == "block")).alias("rank")))
    hits = _keyed(expressions).alias("u").join(keyed_rules.alias("r"), "short").where("u.digest = r.digest")
    best = hits.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), "rank").alias("best"))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
