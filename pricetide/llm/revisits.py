"""Resolution of not-modified revisits in web archives.

A crawler that asks for a page again may be told that it has not changed. The
archive then holds a revisit record with headers but without content. Its
content is that of the latest earlier full response for the same url. This module
finds that response for every revisit (an as-of join), checks that the validators
agree, and merges the headers that a not-modified answer may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.text import ascii_lower
from pricetide.session import checkpointed

# Headers that describe the stored content itself; a not-modified answer never replaces them.
CONTENT_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")
SPAN = "hour"  # captures of a url are searched within such a span first


def canonical(url: Column) -> Column:
    """One form for urls of the same page: no scheme, ``www.``, port 80 or 443, fragment, session
    id or trailing slash; host lower-cased; parameters sorted. Null stays null."""
    bare = F.regexp_replace(F.regexp_replace(url, r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(ascii_lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\d*\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    pairs = F.filter(
        F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
        lambda p: (p != "") & ~ascii_lower(p).rlike(r"^(jsessionid|phpsessid|sid|sessionid|utm_[a-z]+)="),
    )
    query = F.array_join(F.array_sort(pairs), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _headers(headers: Column) -> Column:
    """Headers as entries (name in lower case, value), in the order of their names."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    return F.array_sort(F.transform(entries, lambda e: F.struct(ascii_lower(e["key"]).alias("name"), e["value"].alias("value"))))


def header(entries: Column, name: str) -> Column:
    """The first value of a header among entries; null if absent."""
    return F.get(F.filter(entries, lambda e: e["name"] == name), 0)["value"]


def validators_agree(answer: Column, stored: Column) -> Column:
    """True if the strongest validator that both sides carry is equal, false if it differs, null
    if they share none. An entity tag outranks the modification date; weakness marks don't count."""
    tag = lambda e: F.regexp_replace(header(e, "etag"), "^W/", "")
    return F.coalesce(tag(answer) == tag(stored), header(answer, "last-modified") == header(stored, "last-modified"))


def merged_headers(answer: Column, stored: Column) -> Column:
    """The stored headers, updated by those of the answer except for the ones on content."""
    fresh = F.filter(answer, lambda e: ~e["name"].isin(*CONTENT_HEADERS))
    names = F.transform(fresh, lambda e: e["name"])
    kept = F.filter(stored, lambda e: ~F.array_contains(names, e["name"]))
    return F.array_sort(F.concat(kept, fresh))


def resolve(captures: DataFrame) -> DataFrame:
    """Find the content of every revisit.

    ``captures`` has record_id, url, captured_at (timestamp), status (int), headers
    (map of strings) and digest (of the content). Records with status 200 are full responses,
    those with 304 revisits; others are ignored. Returns one row per revisit: record_id,
    canonical_url, captured_at, source_id (the full response, null if there is no earlier
    one), source_at, digest, valid (see ``validators_agree``; null without a source) and headers
    (entries of name and value, merged only if not invalid).

    Of full responses at the same time the one with the largest record_id counts; one at the
    revisit's own time is not earlier. Null urls or times resolve to nothing.

    A url may hold any share of all records. Its captures are therefore searched per hour,
    and what an hour starts with comes from a table of each hour's last response.
    """
    rows = captures.filter(F.col("status").isin(200, 304)).select(
        "record_id", canonical(F.col("url")).alias("canonical_url"), "captured_at", "status",
        _headers(F.col("headers")).alias("headers"), "digest",
        F.date_trunc(SPAN, "captured_at").alias("span"),
    )
    usable = F.col("canonical_url").isNotNull() & F.col("captured_at").isNotNull()
    full = F.when(
        (F.col("status") == 200) & usable,
        F.struct(F.col("captured_at").alias("at"), F.col("record_id").alias("id"), "headers", "digest"),
    )
    by_span = Window.partitionBy("canonical_url", "span")
    # A range ending just before the row's own time leaves out responses of the same moment.
    earlier = by_span.orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    rows = checkpointed(rows.withColumn("full", full))  # read three times below
    within = rows.withColumn("near", F.max("full").over(earlier))
    last = rows.filter("full is not null").groupBy("canonical_url", "span").agg(F.max("full").alias("last"))
    spans = rows.filter(usable).select("canonical_url", "span").distinct().join(last, ["canonical_url", "span"], "left")
    before = Window.partitionBy("canonical_url").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("canonical_url", "span", F.last("last", ignorenulls=True).over(before).alias("carried"))
    found = within.filter("status = 304").join(carried, ["canonical_url", "span"], "left").withColumn("source", F.coalesce("near", "carried"))
    valid = validators_agree(F.col("headers"), F.col("source.headers"))
    merged = F.when(F.coalesce(valid, F.col("source").isNotNull()), merged_headers(F.col("headers"), F.col("source.headers")))
    return found.select(
        "record_id", "canonical_url", "captured_at", F.col("source.id").alias("source_id"), F.col("source.at").alias("source_at"),
        "source.digest", valid.alias("valid"), F.coalesce(merged, "headers").alias("headers"),
    )
