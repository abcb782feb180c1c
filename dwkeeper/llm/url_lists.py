"""URL lists that change over time, applied as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """The lower-case host of a web address without port and user; null if there is none."""
    name = F.regexp_extract(url, r"^(?i:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.when(name != "", F.lower(F.rtrim(name, F.lit("."))))


def host_and_parents(name: Column) -> Column:
    """``a.b.c`` as ``[a.b.c, b.c, c]``: what a list entry for a domain and its subdomains can name."""
    parts = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``list, domain, valid_from, valid_to`` from dated entries ``list, domain, listed, dated``.

    ``listed`` true puts the domain on the list at ``dated``, false takes it off. The end is
    exclusive, null while the entry still stands. Of entries at the same moment an addition wins;
    repeated ones change nothing; entries without domain, date or ``listed`` are ignored.
    """
    entries = entries.where("domain is not null and dated is not null and listed is not null").groupBy(
        "list", F.lower("domain").alias("domain"), "dated").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("list", "domain").orderBy("dated")
    return entries.withColumn("valid_to", F.lead("dated").over(order)).where("listed").select(
        "list", "domain", F.col("dated").alias("valid_from"), "valid_to")


def apply_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id, url, fetched_at, listings, listed`` for each row of ``captures (page_id, url, fetched_at)``.

    ``listings`` names each list and domain, in order, that was active for the page's host or a
    parent domain at ``fetched_at``; ``listed`` tells whether there is any. Each host and moment
    is looked up once. Intervals are cut by month, which spreads a host with a long history and
    bounds the intervals that a capture is held against. A page without host or time is on no
    list. Repeated rows come back as often as they are given.
    """
    captures = captures.select("page_id", "url", "fetched_at", host(F.col("url")).alias("host"))
    latest = captures.agg(F.max("fetched_at")).first()[0]
    month = F.expr("interval 1 month")
    spans = validity(entries).where(F.col("valid_from") <= F.lit(latest)).withColumn("month", F.explode(F.sequence(
        F.trunc("valid_from", "month"), F.trunc(F.least(F.coalesce("valid_to", F.lit(latest)), F.lit(latest)), "month"),
        month)))
    moments = captures.select("host", "fetched_at").where("host is not null and fetched_at is not null").distinct()
    named = moments.select("host", "fetched_at", F.trunc("fetched_at", "month").alias("month"),
                           F.explode(host_and_parents(F.col("host"))).alias("domain"))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = named.join(spans, ["domain", "month"]).where(active).groupBy("host", "fetched_at").agg(
        F.sort_array(F.collect_set(F.struct("list", "domain"))).alias("listings"))
    return captures.join(found, ["host", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.coalesce("listings", F.array().cast("array<struct<list:string,domain:string>>"))
        .alias("listings"), F.col("listings").isNotNull().alias("listed"))
