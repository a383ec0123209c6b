"""Empty tables give the answers the statements give: null totals, zero counts, no rows."""

import pytest

from tests import oracle

TABLES = ["order_extract", "dim_date", "dim_customer", "dim_product", "dim_region", "fact_sales"]
JOBS = [
    "global_kpis", "grain_profile", "loss_profile", "load_warehouse", "build_fact_sales", "mom_growth",
    "period_growth", "segment_customer_share", "check_lines_per_order", "warehouse_test_suite",
    "stream_monthly_revenue", "late_order_lines",
    "score_customers",
    "active_customer_base",
    "sales_under_valid_names",
    "append_extract_to_warehouse",
    "refresh_dashboard_after_append",
    "stream_load_warehouse",
]


@pytest.fixture(scope="module")
def empty_dir(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        spark.read.parquet(str(data_root / "sf0.001" / f"{t}.parquet")).limit(0).write.parquet(str(folder / f"{t}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(spark, empty_dir, name):
    ok, msg = oracle.compare(spark, name, empty_dir)
    assert ok, msg
