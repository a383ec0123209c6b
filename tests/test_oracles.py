"""Every job with an exact answer agrees with its DuckDB statement."""

import pytest

from starledger.operators import joins
from tests import oracle

NAMES = oracle.oracle_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle_sf001(spark, data_root, name):
    ok, msg = oracle.compare(spark, name, str(data_root / "sf0.01"))
    assert ok, msg


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle_on_odd_rows(spark, data_root, name):
    ok, msg = oracle.compare(spark, name, str(data_root / "odd"))
    assert ok, msg


STAR_JOBS = [
    "sales_by_region_category", "monthly_revenue", "top_products", "top_customers", "basket_by_segment",
    "mom_growth", "yoy_growth", "category_ranking", "moving_average_3m", "subcategory_profit", "period_growth",
    "revenue_by_geography", "category_monthly_revenue", "yearly_kpis", "loss_share_by_category_segment",
    "seasonality_by_month", "discount_profit_by_subcategory", "check_foreign_keys", "orphan_fact_rows",
    "duplicated_key_rows", "warehouse_test_suite", "build_fact_sales", "check_lookups", "check_row_count",
    "customer_value_by_segment", "load_warehouse",
]


@pytest.mark.parametrize("name", STAR_JOBS)
def test_shuffle_join_path_gives_the_same_answer(spark, data_root, monkeypatch, name):
    # No dimension may be broadcast: every report aggregates the fact by join key first.
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", -1)
    ok, msg = oracle.compare(spark, name, str(data_root / "odd"))
    assert ok, msg
