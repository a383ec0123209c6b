from starledger.operators.deliveries import compare_deliveries


def test_differences_of_two_deliveries(spark):
    kind = "row_id long, sales double, city string"
    old = [(1, 1.0, "a"), (1, 1.0, "a"), (2, 2.0, None), (3, None, "c"), (9_000, 5.0, "z"), (9_001, 1.0, "y")]
    new = [(9_001, 1.0, "y"), (9_001, 1.0, "y"), (1, 1.0, "a"), (2, 2.5, "b"), (3, None, "c "), (4, 4.25, None)]
    found = compare_deliveries(spark.createDataFrame(old, kind), spark.createDataFrame(new, kind)).collect()
    assert {(r["row_id"], r["change"], r["column_name"], float(r["sales_change"])) for r in found} == {
        (2, "changed", "sales", 0.5), (2, "changed", "city", 0.0), (3, "changed", "city", 0.0), (4, "added", "*", 4.25), (9_000, "removed", "*", -5.0)
    }
    same = spark.createDataFrame(old, kind)
    assert compare_deliveries(same, same.repartition(3)).count() == 0
