"""Approximate distinct counts stay within 5% of the exact counts."""

import pytest
from pyspark.sql import functions as F

from starledger.operators import joins, reports
from starledger.sources.warehouse import read_star


@pytest.mark.parametrize("broadcast", [True, False])
def test_orders_by_month_and_customers_by_segment(spark, data_root, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", -1)
    for folder in ("sf0.01", "odd"):
        s = read_star(spark, str(data_root / folder))
        f, d, c = s["fact_sales"], s["dim_date"], s["dim_customer"]
        approx = {(r["year"], r["month"]): r["approx_orders"] for r in reports.approx_orders_by_month(f, d).collect()}
        exact = {
            (r["year"], r["month"]): r["n"]
            for r in f.join(d, "date_id").groupBy("year", "month").agg(F.count_distinct("order_id").alias("n")).collect()
        }
        assert approx.keys() == exact.keys()
        assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
        approx_c = {r["segment"]: r["approx_customers"] for r in reports.approx_customers_by_segment(f, c).collect()}
        exact_c = {
            r["segment"]: r["n"]
            for r in f.join(c, "customer_id").groupBy("segment").agg(F.count_distinct("customer_id").alias("n")).collect()
        }
        assert approx_c.keys() == exact_c.keys()
        assert all(abs(approx_c[k] - exact_c[k]) <= 0.05 * exact_c[k] for k in exact_c)
