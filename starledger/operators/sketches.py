"""Value distributions of all columns in one pass, as small sketches that can be stored and merged.

A sketch has a bounded size however many rows it has seen, and the sketches of two extracts
merge into that of both, so the distributions of a growing table never need a second read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Quantiles are off by about 0.7 % of the rows. Counts are exact up to about three quarters of TRACKED different values.
PRECISION, TRACKED = 400, 4096
QUANTILES = {"least": 0.0, "p25": 0.25, "median": 0.5, "p75": 0.75, "greatest": 1.0}


def sketch_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row of sketches per column: its numbers (lengths, unless it is numeric), distinct and frequent values."""

    def sketches(name: str) -> F.Column:
        column = F.col(f"`{name.replace('`', '``')}`")
        text = column.cast("string")
        number = column if isinstance(df.schema[name].dataType, NumericType) else F.length(text)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count(text).alias("n_present"),
            F.kll_sketch_agg_double(number.cast("double"), PRECISION).alias("numbers"),
            F.hll_sketch_agg(text).alias("distinct"),
            F.call_function("approx_top_k_accumulate", text, F.lit(TRACKED)).alias("frequent"),
        )

    return df.agg(F.array(*map(sketches, columns or df.columns)).alias("s")).select(F.inline("s"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """The sketches of several tables, or parts of one, as if all rows had been read together."""
    return sketches.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_present").alias("n_present"),
        F.kll_merge_agg_double("numbers", PRECISION).alias("numbers"),
        F.hll_union_agg("distinct").alias("distinct"),
        F.call_function("approx_top_k_combine", "frequent", F.lit(TRACKED)).alias("frequent"),
    )


def describe_sketches(sketches: DataFrame, min_share: float = 0.01, most: int = 20) -> DataFrame:
    """What the sketches tell of each column.

    ``least`` to ``greatest`` are quantiles of its numbers, or of its lengths if it is not numeric; null without any.
    ``frequent`` holds at most ``most`` values (null is one) that at least ``min_share`` of the rows have, by count and then value.
    """
    quantile = lambda share: F.when(F.kll_sketch_get_n_double("numbers") > 0, F.kll_sketch_get_quantile_double("numbers", F.lit(share)))
    top = F.call_function("approx_top_k_estimate", "frequent", F.lit(most))
    common = F.filter(top, lambda v: v["count"] >= min_share * F.col("n_rows"))
    ordered = F.array_sort(F.transform(common, lambda v: F.struct((-v["count"]).alias("c"), v["item"].alias("value"))))
    return sketches.select(
        "column_name",
        "n_rows",
        (F.col("n_rows") - F.col("n_present")).alias("n_null"),
        F.hll_sketch_estimate("distinct").alias("n_distinct"),
        *[quantile(share).alias(name) for name, share in QUANTILES.items()],
        F.transform(ordered, lambda v: F.struct(v["value"].alias("value"), (-v["c"]).alias("n_rows"))).alias("frequent"),
    )
