"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.sources.workdir import materialize


def _with_smallest(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with ``m``, the smallest of u and all its partners; grouped before it meets the rows."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(smallest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node that has a link with the smallest node reachable from it.

    ``links`` has two columns of one type that has an order, ``u`` and ``v``; direction, repeats and loops do not
    matter, and links with a null end are ignored. Returns ``node``, ``component`` for every node except
    the smallest of each component.

    Two steps alternate: every node first hangs its larger neighbours on its smallest one, then its
    smaller ones. Neither loses a connection, and links end as stars around each component's
    smallest node. Each pass is stored, so a lost executor costs one pass at most.
    """
    links = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links, before = materialize(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_smallest(large)
        small = small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))
        links = materialize(small.distinct(), "links")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("bit_xor(xxhash64(v, u))")).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
