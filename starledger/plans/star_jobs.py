"""Jobs over a published star schema: reports and integrity checks.

``data_dir`` holds the five tables as ``<table>.parquet`` (a published
version folder of :class:`starledger.sources.warehouse.Warehouse` has the same
layout). Only the columns a job needs are read: Catalyst prunes the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.operators import behaviour, quality, reports
from starledger.plans.extract_jobs import build_product_history
from starledger.sources.warehouse import read_star, table_path


def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_star(spark, data_dir)


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.global_kpis(_star(spark, data_dir)["fact_sales"])


def sales_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.sales_by_region_category(s["fact_sales"], s["dim_region"], s["dim_product"])


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.monthly_revenue(s["fact_sales"], s["dim_date"])


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.top_products(s["fact_sales"], s["dim_product"])


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.top_customers(s["fact_sales"], s["dim_customer"])


def basket_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.basket_by_segment(s["fact_sales"], s["dim_customer"])


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.mom_growth(s["fact_sales"], s["dim_date"])


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.yoy_growth(s["fact_sales"], s["dim_date"])


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.category_ranking(s["fact_sales"], s["dim_product"])


def moving_average_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.moving_average_3m(s["fact_sales"], s["dim_date"])


def subcategory_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.subcategory_profit(s["fact_sales"], s["dim_product"])


def segment_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_customer_share(_star(spark, data_dir)["dim_customer"])


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.period_growth(s["fact_sales"], s["dim_date"])


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.revenue_by_geography(s["fact_sales"], s["dim_region"])


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.category_monthly_revenue(s["fact_sales"], s["dim_date"], s["dim_product"])


def yearly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.yearly_kpis(s["fact_sales"], s["dim_date"])


def loss_share_by_category_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.loss_share_by_category_segment(s["fact_sales"], s["dim_product"], s["dim_customer"])


def seasonality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.seasonality_by_month(s["fact_sales"], s["dim_date"])


def discount_profit_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.discount_profit_by_subcategory(s["fact_sales"], s["dim_product"])


def approx_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.approx_orders_by_month(s["fact_sales"], s["dim_date"])


def approx_customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.approx_customers_by_segment(s["fact_sales"], s["dim_customer"])


def customer_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.customer_value_by_segment(s["fact_sales"], s["dim_customer"])


# -------------------------------------------------------------- integrity


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's figures for every filter choice, totals included."""
    return behaviour.dashboard_cube(_star(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each segment and first year come back in later years."""
    s = _star(spark, data_dir)
    return behaviour.customer_retention(s["fact_sales"], s["dim_date"], s["dim_customer"])


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ordered together, and how much more often than chance."""
    return behaviour.products_bought_together(_star(spark, data_dir)["fact_sales"])


def forecast_year_end_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units to expect per sub-category and month of the coming year, to stock up for the year-end season."""
    s = _star(spark, data_dir)
    return behaviour.forecast_units(s["fact_sales"], s["dim_date"], s["dim_product"])


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_keys(_star(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_star(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_star(spark, data_dir))


def check_lines_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_lines_per_order(_star(spark, data_dir)["fact_sales"])


def duplicated_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicated_key_rows(_star(spark, data_dir))


def orphan_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_fact_rows(_star(spark, data_dir))


def warehouse_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integrity suite of the star in ``data_dir`` against the extract stored beside it."""
    source = spark.read.parquet(table_path(data_dir, "order_extract"))
    return quality.warehouse_test_suite(_star(spark, data_dir), source)


def sales_under_valid_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of the star under the names that the extract's lines show for each day."""
    s = _star(spark, data_dir)
    return behaviour.sales_under_valid_names(s["fact_sales"], s["dim_date"], build_product_history(spark, data_dir))


def active_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return behaviour.active_customer_base(s["fact_sales"], s["dim_date"], s["dim_customer"])


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return behaviour.score_customers(s["fact_sales"], s["dim_date"], s["dim_customer"])
