"""URL filtering against lists that change over time.

A dated list says when a domain or page was put on the list or taken off.  Its
entries become validity intervals, and every capture is judged by the entries
that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Every interval is copied to so many parts, among which the captures of one
# host are spread.
HOST_PARTS = 16


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port and final dot;
    empty if there is none."""
    return F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+?)\.?(?:[:/?#]|\s*$)", 1))


def path_of(url: Column) -> Column:
    """Path of an absolute URL without query, fragment and final slashes."""
    return F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*?)/*\s*(?:[?#]|$)", 1)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``(entry, valid_from, valid_until)`` from ``changes(entry, changed_on,
    listed)``: each stretch of days on the list, the end exclusive and NULL
    while it lasts.  Of several changes on a day, listing wins.  Changes
    without entry or date are left out; without ``listed`` they list."""
    days = changes.where("entry is not null and changed_on is not null").groupBy(
        F.lower("entry").alias("entry"), F.col("changed_on").cast("date").alias("valid_from")).agg(
        F.max(F.coalesce("listed", F.lit(True))).alias("listed"))
    order = Window.partitionBy("entry").orderBy("valid_from")
    return days.withColumn("valid_until", F.lead("valid_from").over(order)).where("listed").drop("listed")


def filter_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` with ``blocked`` and ``matched_entry``.

    An entry is a domain, which covers its subdomains, or a page written as
    host and path; letter case does not matter.  A capture is blocked if an
    entry was active on the day of ``fetched_at``; the longest one is given.
    Captures without URL, host or time are not blocked.  Repeated rows are
    each judged.  Columns of these names that were there are replaced.
    """
    captures = captures.drop("blocked", "matched_entry")
    entries = validity_intervals(changes)
    # No domain with more labels than the longest entry has can be listed.
    most = entries.agg(F.max(F.size(F.split(F.substring_index("entry", "/", 1), r"\.")))).first()[0] or 1
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - most + 1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    page = F.array(F.concat("host", F.lower(path_of(F.col("url")))))
    wanted = (
        captures.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
        .withColumn("host", host_of(F.col("url"))).where("host <> ''")
        .select("url", "fetched_at", F.expr(f"pmod(xxhash64(url, fetched_at), {HOST_PARTS})").alias("host_part"),
                F.explode(F.array_union(domains, page)).alias("entry")))
    entries = entries.withColumn(
        "host_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_PARTS - 1).cast("long"))))
    day = F.col("fetched_at").cast("date")
    active = (day >= F.col("valid_from")) & (F.col("valid_until").isNull() | (day < F.col("valid_until")))
    found = wanted.join(entries, ["entry", "host_part"]).where(active).groupBy("url", "fetched_at").agg(
        F.max(F.struct(F.length("entry").alias("size"), "entry")).alias("longest"))
    return captures.join(found, ["url", "fetched_at"], "left").select(
        *[captures[c] for c in captures.columns], F.col("longest").isNotNull().alias("blocked"),
        F.col("longest.entry").alias("matched_entry"))
