"""What a corrected delivery of an extract changes, line by line, before it replaces the loaded one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.columns import exact_money
from starledger.operators.joins import sized_broadcast
from starledger.sources.workdir import materialize

# Lines with neighbouring numbers whose digests are compared together first.
RANGE = 4096


def compare_deliveries(earlier: DataFrame, later: DataFrame, key: str = "row_id", amount: str = "sales") -> DataFrame:
    """One row per difference between two deliveries of the same columns: lines ``removed`` or ``added``, and values ``changed``.

    Lines correspond by ``key``; copies of a line count once. Returns ``key``, ``change``, ``column_name`` (``*`` for
    whole lines) and ``<amount>_change``, the later amount less the earlier one. Ranges of lines are first compared
    by a digest, which moves one row per range; only lines of unequal ranges are compared with each other.
    """
    columns = [c for c in earlier.columns if c != key]
    place = F.expr(f"`{key}` div {RANGE}")
    digest = lambda df, sign: df.select(place.alias("_place"), (F.xxhash64(key, *[v for c in columns for v in (F.col(c).isNull(), F.col(c))]).cast("decimal(20,0)") * sign).alias("_sum"))
    sums = digest(earlier, 1).unionByName(digest(later, -1)).groupBy("_place").agg(F.sum("_sum").alias("_sum"))
    unequal = sized_broadcast(materialize(sums.where("_sum <> 0").select("_place"), "unequal_ranges"))

    def lines(df: DataFrame, side: str) -> DataFrame:
        within = df.withColumn("_place", place).join(unequal, "_place", "left_semi")
        return within.groupBy(key).agg(F.first(F.struct(*columns)).alias(side))

    both = lines(earlier, "_old").join(lines(later, "_new"), key, "full")
    worth = lambda side: F.coalesce(exact_money(F.col(side)[amount]), F.lit(0))
    difference = (worth("_new") - worth("_old")).cast("decimal(19,6)")
    row = lambda change, column, value: F.struct(F.lit(change).alias("change"), F.lit(column).alias("column_name"), value.cast("decimal(19,6)").alias("diff"))
    changed = [F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), row("changed", c, difference if c == amount else F.lit(0))) for c in columns]
    found = F.when(F.col("_new").isNull(), F.array(row("removed", "*", difference))).when(F.col("_old").isNull(), F.array(row("added", "*", difference)))
    return both.select(key, F.explode(found.otherwise(F.array_compact(F.array(*changed)))).alias("d")).select(key, "d.change", "d.column_name", F.col("d.diff").alias(f"{amount}_change"))
