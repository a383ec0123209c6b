"""Joins from the sales fact to its dimensions.

A dimension is broadcast only after its rows and bytes have been measured and
found under a limit; beyond it the join is a shuffle join, where adaptive execution
can still split a skewed key.

Reports carry additive measures (sums and counts) through these joins with
:func:`through_dimension`:

* when the dimension is broadcast, each fact row is joined in place and the
  caller's final aggregation runs a partial (map-side) aggregate right after
  the join, so the only shuffle carries one row per group per task;
* when the dimension must be shuffled, the fact is first aggregated by the
  join key (and the columns the caller still needs), so a key holding a third
  of all lines reaches the shuffle join as a handful of partial rows instead
  of millions of lines.

Both shapes give the same sums: a fact row matching two dimension rows is
counted twice, and null or unmatched keys drop out as in an inner join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension within both limits is shipped to every task. The second one counts
# the text and numbers in its columns, before Spark's overhead per row.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 << 20


def is_small(dim: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows and ``BROADCAST_MAX_BYTES`` of values.

    Both are measured in one pass over the columns of ``dim``, so callers pass only those they ship.
    """
    widths = [F.coalesce(F.octet_length(f.name), F.lit(0)) if f.dataType.typeName() in ("string", "binary") else F.lit(8) for f in dim.schema]
    size = dim.agg(F.count("*").alias("n"), F.sum(sum(widths, F.lit(8)).cast("long")).alias("b")).first()
    return size["n"] <= (BROADCAST_MAX_ROWS if max_rows is None else max_rows) and (size["b"] or 0) <= BROADCAST_MAX_BYTES


def sized_broadcast(dim: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``dim`` marked for broadcast when :func:`is_small` allows it."""
    return F.broadcast(dim) if is_small(dim, max_rows) else dim


def through_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    dim_cols: list[str],
    carry: list[str] | None = None,
    measures: dict[str, Column] | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Inner-join ``fact`` to ``dim`` on ``key``, keeping additive ``measures``.

    Returns ``key``, ``carry``, the ``measures`` (named as given) and
    ``dim_cols``. Each measure is a per-row expression whose values the
    caller must only ``sum``; rows may be single lines or partial groups.
    Without measures the caller may only count distinct values: rows may
    then be single lines or distinct (key, carry) combinations.
    """
    carry = [c for c in (carry or []) if c != key]
    measures = measures or {}
    dim_side = dim.select(key, *dim_cols)
    if is_small(dim_side, max_rows):
        rows = fact.select(key, *carry, *[e.alias(n) for n, e in measures.items()])
        return rows.join(F.broadcast(dim_side), key)
    if measures:
        parts = fact.groupBy(key, *carry).agg(*[F.sum(e).alias(n) for n, e in measures.items()])
    else:
        parts = fact.select(key, *carry).distinct()
    return parts.join(dim_side, key)


def null_safe_lookup(
    lines: DataFrame,
    dim: DataFrame,
    keys: list[str],
    how: str = "left",
    max_rows: int | None = None,
) -> DataFrame:
    """Join on ``keys`` where null matches null (``<=>``), keeping ``lines``' key columns.

    Spark plans ``<=>`` keys as ordinary hash-join keys, so this is still a
    broadcast or shuffle equi-join.
    """
    renamed = dim.select(
        *[F.col(k).alias(f"_dim_{k}") for k in keys],
        *[c for c in dim.columns if c not in keys],
    )
    cond: Column | None = None
    for k in keys:
        term = lines[k].eqNullSafe(F.col(f"_dim_{k}"))
        cond = term if cond is None else cond & term
    joined = lines.join(sized_broadcast(renamed, max_rows), cond, how)
    return joined.drop(*[f"_dim_{k}" for k in keys])
