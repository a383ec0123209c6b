"""The demand forecast finds trend and season again in sales made up from them."""

from starledger.operators.behaviour import forecast_units


def test_trend_and_season(spark):
    season = [0.6, 0.7, 0.8, 0.9, 1, 1, 1, 0.9, 1, 1.1, 1.4, 1.6]
    sold = lambda year, month: round((500 + 4 * (12 * (year - 2018) + month)) * season[month - 1])
    months = [(y, m) for y in range(2018, 2022) for m in range(1, 13) if (y, m) != (2019, 4)]
    dates = spark.createDataFrame([(i, y, m) for i, (y, m) in enumerate(months)], "date_id long, year int, month int")
    # The first product is stored twice, and some lines have no date or product.
    products = spark.createDataFrame([("p", "Chairs", "a"), ("p", "Chairs", "b"), ("q", "Pens", "c")], "product_id string, sub_category string, product_name string")
    lines = [("p", i, sold(y, m)) for i, (y, m) in enumerate(months)] + [("q", 3, 8), (None, 3, 9), ("p", None, 9), ("p", 999, 9)]
    fact = spark.createDataFrame(lines, "product_id string, date_id long, quantity int")
    found = {(r["sub_category"], r["year"], r["month"]): r["units"] for r in forecast_units(fact, dates, products).collect()}
    assert found.pop(("Pens", 2022, 4)) == 8
    assert found.keys() == {("Chairs", 2022, m) for m in range(1, 13)}
    assert all(abs(units - sold(2022, m)) <= 0.08 * sold(2022, m) for (_, _, m), units in found.items())
    assert forecast_units(fact.limit(0), dates, products).count() == 0
