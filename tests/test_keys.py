"""Dense keys numbered range by range equal a global row_number."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starledger.operators import keys


def test_numbering_across_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(keys, "MAX_RANGES", 16)
    # Gaps, repeated order values with a tie column, and a negative start.
    rows = [(i * 3 - 50, i % 4) for i in range(400)] + [(10, 9), (10, 8), (-50, 1)]
    df = spark.createDataFrame(rows, "k long, t int").repartition(5)
    got = keys.number_rows(df, "k", "n", tie_cols=["t"])
    expected = df.withColumn("n", F.row_number().over(Window.orderBy("k", "t")))
    assert sorted(map(tuple, got.select("k", "t", "n").collect())) == sorted(map(tuple, expected.select("k", "t", "n").collect()))


def test_numbering_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert keys.number_rows(df, "k", "n").count() == 0


def test_max_before_across_many_ranges(spark, monkeypatch):
    from starledger.operators.ordered import max_before

    monkeypatch.setattr(keys, "MAX_RANGES", 8)
    rows = [(i, (i * 37) % 23 if i % 7 else None) for i in range(1, 120)]
    df = spark.createDataFrame(rows, "k long, v int").repartition(4)
    got = {r["k"]: r["m"] for r in max_before(df, "k", "v", "m").collect()}
    best = None
    for k, v in rows:
        assert got[k] == best, k
        if v is not None:
            best = v if best is None else max(best, v)


def test_a_stray_line_number_leaves_ranges_balanced(spark):
    df = spark.range(1, 5001).withColumnRenamed("id", "k").union(spark.createDataFrame([(10**15,)], "k long")).repartition(6)
    cuts = keys.range_cuts(df, "k")
    sizes = [r["count"] for r in keys.with_range(df, "k", cuts).groupBy("_range").count().collect()]
    assert len(sizes) > 4 and max(sizes) < 3 * 5001 / len(sizes)
    numbered = keys.number_rows(df, "k", "n").orderBy("k").collect()
    assert [r["n"] for r in numbered] == list(range(1, 5002))


def test_a_row_without_a_place_is_an_error(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "k long")
    with pytest.raises(Exception, match="a row has no k"):
        keys.number_rows(df, "k", "n").collect()


def test_numbered_rows_are_recognised(spark):
    numbers = spark.range(1, 70001).withColumnRenamed("id", "k").repartition(5)
    assert keys.is_numbered(numbers, "k")
    for change in ("k + 1", "if(k = 40000, 40001, k)", "if(k = 7, null, k)", "if(k = 7, 0, k)"):
        assert not keys.is_numbered(numbers.select(F.expr(change).alias("k")), "k"), change
