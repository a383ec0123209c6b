"""Applying dated URL lists to page captures as of the day each page was fetched.

A domain is put on a list on one day and may be taken off on a later one. The
entries become validity intervals, and each capture is held against the intervals
that cover its fetch day, for its host and all parent domains. A page is thus
judged by what was known when it was fetched, whichever list is current now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL, without a trailing dot; null if there is none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))
    return F.when(host != "", host)


def intervals(entries: DataFrame) -> DataFrame:
    """Validity of dated list entries: ``domain``, ``category``, ``listed_on`` and ``until`` (exclusive, null if open).

    ``entries`` has ``domain``, ``day`` and ``category``, which is null where the domain is taken off. Of several
    entries for one domain and day, the first category by name holds, and a listing beats a removal.
    """
    daily = entries.where("domain is not null and day is not null").groupBy(F.lower("domain").alias("domain"), F.col("day").cast("date").alias("listed_on"))
    daily = daily.agg(F.min("category").alias("category"))
    following = F.lead("listed_on").over(Window.partitionBy("domain").orderBy("listed_on"))
    return daily.withColumn("until", following).where("category is not null")


def apply_url_lists(captures: DataFrame, entries: DataFrame, url_col: str = "url", day_col: str = "fetched_on") -> DataFrame:
    """``captures`` with ``listed_domain``, ``category`` and ``listed_on`` of the entry active on the fetch day, or nulls.

    Where a host and its parents are listed, the longest domain counts. The join works on the different hosts and days,
    so its size does not depend on how many pages a host has. A capture without a day or a host is never
    listed; repeated captures stay. Columns of ``captures`` that have the names of the new ones are replaced.
    """
    added = ("listed_domain", "category", "listed_on")
    captures = captures.drop(*added).withColumn("_host", host_of(F.col(url_col))).withColumn("_day", F.col(day_col).cast("date"))
    asked = captures.select(F.col("_host").alias("host"), F.col("_day").alias("day")).where("host is not null and day is not null").distinct()
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    active = asked.withColumn("domain", F.explode(domains)).join(intervals(entries), "domain")
    active = active.where("listed_on <= day and (until is null or day < until)")
    entry = F.max_by(F.struct(F.col("domain").alias("listed_domain"), "category", "listed_on"), F.length("domain"))
    verdict = active.groupBy(F.col("host").alias("_host"), F.col("day").alias("_day")).agg(entry.alias("_entry"))
    return captures.join(verdict, ["_host", "_day"], "left").select(*[c for c in captures.columns if c not in ("_host", "_day")], "_entry.*")
