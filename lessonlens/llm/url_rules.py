"""Allowing and blocking URLs by host and path rules.

A rule names a host and the start of a path.  It holds for the host and all its
subdomains.  Each URL is expanded into the expressions that a rule could have:
every suffix of its host joined with the starts of its path.  Expressions meet
rules by a four-byte prefix of their SHA-256 digest; the full digests then
confirm the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.sources.tables import table_path

#: Verdict, host and start of the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
DEFAULT_VERDICT = "allow"


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (ASCII letters in lower case) and ``path``; both are empty for null and for text without ``://``."""
    absolute = F.coalesce(F.instr(url, "://") > 0, F.lit(False))
    rest = F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")
    end = F.regexp_instr(rest, F.lit("[/?#]"))
    host = F.when(end > 0, F.substring(rest, F.lit(1), end - 1)).otherwise(rest)
    path = F.when(end > 0, F.regexp_extract(F.substring(rest, end, F.length(rest)), r"\A([^?#]*)", 1)).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return pages.withColumns({
        "host": F.when(absolute, F.translate(host, upper, lower)).otherwise(""),
        "path": F.when(absolute, path).otherwise(""),
    })


def _with_digest(df: DataFrame) -> DataFrame:
    # A host has no slash, so host and path can be told apart in the joined text.
    digest = F.sha2(F.concat("rule_host", "rule_path"), 256)
    return df.withColumns({"digest": digest, "short": F.substring(digest, 1, 8)})


def rule_for_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule of each distinct (host, path): (host, path, rule, verdict).

    URLs that no rule fits have no row.  ``rules`` has verdict, host and path.
    Of rules that fit, the one with the longest host and path together wins, then
    the longer host, then block before allow.  Expansion stops at the most labels
    and at the lengths of path that any rule has, as longer ones fit nothing.
    """
    distinct_rules = _with_digest(rules.select("verdict", F.col("host").alias("rule_host"), F.col("path").alias("rule_path")).distinct())
    most = distinct_rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.array_sort(F.collect_set(F.length("rule_path")))
    ).first()
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most[0] or 1))),
        lambda n: F.concat_ws(".", F.slice(labels, F.size(labels) - n + 1, n)),
    )
    starts = F.filter(F.array(*map(F.lit, most[1] or [0])), lambda n: n <= F.length("path"))
    expressions = (
        urls.where("host <> ''").select("host", "path").distinct()
        .select("host", "path", F.explode(suffixes).alias("rule_host"))
        .select("host", "path", "rule_host", F.explode(starts).alias("length"))
        .select("host", "path", "rule_host", F.substring(F.col("path"), F.lit(1), F.col("length")).alias("rule_path"))
    )
    met = _with_digest(expressions).drop("rule_host", "rule_path").join(
        distinct_rules.withColumnRenamed("digest", "rule_digest"), "short"
    ).where("digest = rule_digest")
    host_length, all_length = F.length("rule_host"), F.length("rule_host") + F.length("rule_path")
    best = F.max(F.struct(all_length.alias("a"), host_length.alias("b"), (F.col("verdict") == "block").alias("c"), F.concat("rule_host", "rule_path").alias("rule"), "verdict"))
    return met.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` with host, path, the rule that decides (null if none fits) and the verdict (then ``default``)."""
    parts = with_url_parts(pages.drop("host", "path", "rule", "verdict"), url)
    return parts.join(rule_for_urls(parts, rules), ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the site rules on every page's URL."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
