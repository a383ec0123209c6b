"""Dense surrogate keys 1..N without funnelling rows through one task.

A global ``row_number()`` window sorts every row in a single task, and
``monotonically_increasing_id`` is neither dense nor stable across
partitionings. Instead the ordering key is cut into ranges of about equally
many rows: each range is numbered by its own window, and the running count of
the ranges before it is added as an offset. Only the per-range counts, whose
number is capped, meet in one place.

The cuts are quantiles, not equal widths, so one stray line number far from
all others does not push every ordinary line into one range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges per core, and at most; the table of offsets stays a few hundred kilobytes and can always be broadcast.
RANGES_PER_CORE, MAX_RANGES = 4, 4096

#: Ascending cut points of an ordering key, from minus to plus infinity.
Cuts = list[float]


def range_cuts(df: DataFrame, order_col: str) -> Cuts:
    """Cut ``order_col`` into ranges of about equally many rows; an empty frame is cut at 0."""
    n = min(RANGES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism, MAX_RANGES)
    points = df.select(F.col(order_col).cast("double").alias("k")).approxQuantile("k", [i / n for i in range(1, n)], 1 / (4 * n))
    return [float("-inf"), *(sorted(set(points)) or [0.0]), float("inf")]


def with_range(df: DataFrame, order_col: str, cuts: Cuts) -> DataFrame:
    """Add ``_range``, the number of the range that holds ``order_col``. A null there is an error, as it has no place."""
    place = F.coalesce(F.col(order_col).cast("double"), F.raise_error(F.lit(f"a row has no {order_col}")).cast("double"))
    ranges = Bucketizer(splits=cuts, inputCol="_place", outputCol="_range").transform(df.withColumn("_place", place))
    return ranges.drop("_place").withColumn("_range", F.col("_range").cast("int"))


def is_numbered(df: DataFrame, col: str) -> bool:
    """True when ``col``, an integral column, already holds each number from 1 to the rows of ``df`` once.

    The numbers are marked in bitmaps of 4 kilobytes for every 32,768 of them, so they are compared without being moved.
    """
    number = F.col(col).cast("bigint")
    rows = df.agg(F.count(F.lit(1)).alias("n"), F.min(number).alias("first"), F.max(number).alias("last")).first()
    if (rows["first"], rows["last"]) != (1, rows["n"]):
        return False
    marks = df.groupBy(F.bitmap_bucket_number(number)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("_marks"))
    return marks.agg(F.sum(F.bitmap_count("_marks"))).first()[0] == rows["n"]


def number_rows(
    df: DataFrame,
    order_col: str,
    out_col: str,
    tie_cols: list[str] | None = None,
    out_type: str = "bigint",
    cuts: Cuts | None = None,
    range_counts: Callable[[Cuts], DataFrame] | None = None,
) -> DataFrame:
    """Add ``out_col`` numbering the rows of ``df`` 1..N by ``order_col``.

    ``order_col`` must be an integral column without nulls (a line number or the
    first line number of a group). Rows with equal ``order_col`` are ordered by
    ``tie_cols``; rows equal on all of them may take either number.
    Any ``cuts`` give the same numbers; those of the extract that the rows were
    derived from save measuring them again. ``range_counts``, given the cuts,
    may return the rows per range (columns ``_range``, ``_n``) from a cheaper
    source than ``df``.
    """
    cuts = cuts or range_cuts(df, order_col)
    ranged = with_range(df, order_col, cuts)
    counts = range_counts(cuts) if range_counts else ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range, at most MAX_RANGES rows: a bounded single-task window.
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_range", F.coalesce(before, F.lit(0)).alias("_offset"))
    order = [F.col(order_col)] + [F.col(c).asc_nulls_first() for c in (tie_cols or [])]
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.join(F.broadcast(offsets), "_range").withColumn(out_col, (F.col("_offset") + local).cast(out_type)).drop("_range", "_offset")
