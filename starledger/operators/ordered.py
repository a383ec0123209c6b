"""Running aggregates over file order without a single-task window.

A running maximum over all earlier lines (``ORDER BY row_id`` with no
partition) would sort every line in one task. As for the dense keys in
:mod:`starledger.operators.keys`, the order column is cut into ranges of about
equally many rows: each range gets its own window, and the maximum of all
earlier ranges comes from a small table of per-range maxima (at most
``keys.MAX_RANGES`` rows), broadcast to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.keys import Cuts, range_cuts, with_range


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str, cuts: Cuts | None = None) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over all rows with a smaller ``order_col``.

    Null when no earlier row has a value. Rows sharing an ``order_col`` value
    are ordered arbitrarily among themselves, so they should be copies. A null
    ``order_col`` is an error.
    """
    ranged = with_range(df, order_col, cuts or range_cuts(df, order_col))
    earlier_rows = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = ranged.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
    earlier = per_range.select("_range", F.max("_range_max").over(earlier_rows).alias("_earlier_max"))
    within = F.max(value_col).over(Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1))
    return ranged.join(F.broadcast(earlier), "_range").withColumn(out_col, F.greatest("_earlier_max", within)).drop("_range", "_earlier_max")


def sum_before(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows with a smaller ``order_col``, an integral column whose values differ."""
    ranged = with_range(df, order_col, range_cuts(df, order_col))
    earlier_rows = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = ranged.groupBy("_range").agg(F.sum(value_col).alias("_range_sum"))
    earlier = per_range.select("_range", F.sum("_range_sum").over(earlier_rows).alias("_earlier"))
    within = F.sum(value_col).over(Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1))
    total = F.coalesce("_earlier", F.lit(0)) + F.coalesce(within, F.lit(0))
    return ranged.join(F.broadcast(earlier), "_range").withColumn(out_col, total).drop("_range", "_earlier")
