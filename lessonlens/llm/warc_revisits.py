"""Completing "not modified" captures from the earlier capture they refer to.

A crawler that is told a page hasn't changed stores a revisit record without a
body.  Each revisit is joined to the latest earlier full response for the same
canonical URL; if the validators agree, it gets that response's body and headers,
updated by those headers that a "not modified" answer may change.

The join runs by URL and hour: each hour hands the latest response it knows to
the hours after it, so no task sorts all captures of one URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.llm.storage import written

#: Headers that a "not modified" answer replaces; all others stay those of the full response.
UPDATED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
VALIDATORS = ("etag", "last-modified")
PARTIAL_CONTENT = 206
PART_MICROS = 3_600_000_000


def canonical_url(url: str | Column) -> Column:
    """Scheme and host in lower case, no default port, no fragment, at least ``/`` as path; null stays null."""
    parts = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?.*$"
    scheme, host, path, query = (F.regexp_extract(url, parts, k) for k in range(1, 5))
    port = F.when(F.lower(scheme) == "http", r":80$").when(F.lower(scheme) == "https", r":443$").otherwise(r":$")
    clean = F.concat(F.lower(scheme), F.lit("://"), F.regexp_replace(F.lower(host), port, F.lit("")), F.when(path == "", "/").otherwise(path), query)
    return F.when(scheme != "", clean).otherwise(url)


def _lower_names(headers: str) -> Column:
    """Header names in lower case; of names that differ in case only, the last counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(entries, lambda e, k: ~F.exists(F.slice(entries, k + 2, F.size(entries)), lambda later: later["key"] == e["key"]))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def _latest_earlier(captures: DataFrame) -> DataFrame:
    """(record_id, original_id) for revisits that have an earlier full response of their URL."""
    slim = captures.where("url IS NOT NULL AND captured_at IS NOT NULL").select(
        "record_id", "url", F.unix_micros("captured_at").alias("at"), "full", "original"
    ).withColumn("part", F.floor(F.col("at") / PART_MICROS))
    response = F.when(F.col("original") & F.col("record_id").isNotNull(), F.struct("at", "record_id"))
    slim = written(slim.withColumn("response", response), "captures")
    parts = slim.groupBy("url", "part").agg(F.max("response").alias("latest"))
    before = Window.partitionBy("url").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed = parts.select("url", "part", F.max("latest").over(before).alias("handed"))
    earlier = Window.partitionBy("url", "part").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = slim.withColumn("within", F.max("response").over(earlier)).where("NOT full").join(handed, ["url", "part"])
    return found.select("record_id", F.coalesce("within", "handed")["record_id"].alias("original_id")).where("original_id IS NOT NULL").distinct()


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every capture with headers and body, revisits completed where possible.

    ``captures`` has record_id (unique), url, captured_at, status, headers (a map)
    and body; a status of 304 marks a revisit, any other is a full response.  Revisits refer to
    successful, complete responses with a body only, not to error pages.  Adds ``original_id`` and ``resolution``: ``full``,
    ``resolved``, ``no earlier response`` or ``validators differ``; in the last two
    cases the record stays as it is.  Validators that only one side has don't
    count.  Of responses at the same instant the larger record_id is taken.  Records
    without URL or time are never resolved, nor is one without an id.  A record that is there
    twice stays there twice.  Other columns of ``captures`` are left out.
    """
    own = captures.select(
        "record_id", canonical_url("url").alias("url"), "captured_at", "status", _lower_names("headers").alias("headers"), "body",
        (F.coalesce(F.col("status"), F.lit(0)) != 304).alias("full"),
    )
    complete = F.col("status").between(200, 299) & (F.col("status") != PARTIAL_CONTENT) & F.col("body").isNotNull()
    links = written(_latest_earlier(own.withColumn("original", F.coalesce(complete, F.lit(False)))), "revisit-links")
    originals = own.select(
        F.col("record_id").alias("original_id"), F.col("status").alias("old_status"), F.col("headers").alias("old"), F.col("body").alias("old_body")
    ).join(links.select("original_id").distinct(), "original_id", "left_semi").dropDuplicates(["original_id"])
    revisits = own.where("NOT full").join(links, "record_id", "left").join(originals, "original_id", "left")
    agree = F.lit(True)
    for name in VALIDATORS:
        agree = agree & F.coalesce(F.col("headers")[name] == F.col("old")[name], F.lit(True))
    resolution = F.when(F.col("original_id").isNull(), "no earlier response").when(agree, "resolved").otherwise("validators differ")
    kept = F.map_filter("old", lambda name, _: ~F.array_contains(F.map_keys(F.col("updates")), name))
    done = revisits.withColumns({
        "resolution": resolution, "updates": F.map_filter("headers", lambda name, _: name.isin(*UPDATED_HEADERS)),
    })
    resolved = F.col("resolution") == "resolved"
    columns = ["record_id", "url", "captured_at"]
    done = done.select(
        *columns,
        F.when(resolved, F.col("old_status")).otherwise(F.col("status")).alias("status"),
        F.when(resolved, F.map_concat(kept, "updates")).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("old_body")).otherwise(F.col("body")).alias("body"),
        "original_id", "resolution",
    )
    full = own.where("full").select(
        *columns, "status", "headers", "body", F.lit(None).cast(captures.schema["record_id"].dataType).alias("original_id"), F.lit("full").alias("resolution")
    )
    return full.unionByName(done)
