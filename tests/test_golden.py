"""The twelve-line extract through cleaning, load and every report."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starledger.operators import profiling, quality, reports
from starledger.plans.load_jobs import clean_raw_csv, load_star
from starledger.sources.warehouse import Warehouse
from tests.fixtures import write_raw_csv

D = Decimal


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("golden")
    raw_path = write_raw_csv(base)
    clean = clean_raw_csv(spark, raw_path, str(base / "clean.csv"))
    outcome = load_star(spark, str(base / "clean.csv"), str(base / "wh"))
    assert outcome.published, [tuple(r) for r in outcome.checks.where(~F.col("passed")).collect()]
    star = Warehouse(spark, str(base / "wh")).read_published()
    return {"raw": spark.read.option("header", True).option("encoding", "ISO-8859-1").csv(raw_path),
            "clean": clean, "star": star}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_round_trip_keeps_text_and_pads_codes(loaded):
    clean = loaded["clean"]
    first = clean.where("row_id = 1").first()
    assert first["customer_name"] == "Zoé Marin"
    assert first["product_name"] == 'Oak Table, 48" Round'
    assert first["postal_code"] == "02108"
    assert str(first["order_date"]) == "2020-01-03"
    assert first["sales"] == D("200.005000")
    assert clean.count() == 12


def test_dimensions(loaded):
    s = loaded["star"]
    assert s["dim_date"].count() == 6
    assert s["dim_customer"].count() == 4
    assert s["dim_product"].count() == 8
    assert s["dim_region"].count() == 4
    assert s["fact_sales"].count() == 12
    assert s["dim_product"].where("product_id = 'P-2'").first()["product_name"] == "Wall Clock"
    assert [r["date_id"] for r in s["dim_date"].orderBy("full_date").collect()] == [1, 2, 3, 4, 5, 6]
    jan = s["dim_date"].where("full_date = '2020-01-03'").first()
    assert (jan["month_name"], jan["day_of_week"], jan["is_weekend"], jan["quarter"]) == ("January", "Friday", False, 1)
    assert sorted(rows(s["fact_sales"].select("sales_id"))) == [(i,) for i in range(1, 13)]


def test_global_kpis(loaded):
    assert rows(reports.global_kpis(loaded["star"]["fact_sales"])) == [(D("1050.01"), D("161.37"), 6)]


def test_sales_by_region_category(loaded):
    s = loaded["star"]
    got = rows(reports.sales_by_region_category(s["fact_sales"], s["dim_region"], s["dim_product"]))
    assert got == [
        ("West", "Technology", D("400.00"), D("120.00")),
        ("East", "Furniture", D("250.02"), D("-27.63")),
        ("East", "Technology", D("180.00"), D("45.00")),
        ("Central", "Furniture", D("109.99"), D("4.00")),
        ("South", "Furniture", D("60.00"), D("15.00")),
        ("South", "Office Supplies", D("25.50"), D("8.00")),
        ("East", "Office Supplies", D("14.50"), D("4.00")),
        ("West", "Furniture", D("10.00"), D("2.00")),
        ("West", "Office Supplies", D("0.00"), D("-9.00")),
    ]


def test_top_products_group_by_first_name(loaded):
    s = loaded["star"]
    got = rows(reports.top_products(s["fact_sales"], s["dim_product"]))
    assert got == [
        ("Desk Phone", D("580.00")),
        ('Oak Table, 48" Round', D("200.01")),
        ("Wall Clock", D("100.00")),
        ("Desk Stool", D("60.00")),
        ("Pine Shelf", D("60.00")),
        ("Copy Paper", D("40.00")),
        ("Lamp", D("10.00")),
    ]


def test_top_customers_group_by_name_and_segment(loaded):
    s = loaded["star"]
    got = rows(reports.top_customers(s["fact_sales"], s["dim_customer"]))
    assert got == [
        ("Sam Reed", "Corporate", D("519.99"), 3),
        ("Zoé Marin", "Consumer", D("444.52"), 2),
        ("Ari Lund", "Home Office", D("85.50"), 1),
    ]


def test_basket_by_segment(loaded):
    s = loaded["star"]
    got = rows(reports.basket_by_segment(s["fact_sales"], s["dim_customer"]))
    assert got == [
        ("Consumer", D("111.13"), D("222.26")),
        ("Corporate", D("86.67"), D("173.33")),
        ("Home Office", D("42.75"), D("85.50")),
    ]


def test_monthly_growth_and_moving_average(loaded):
    s = loaded["star"]
    f, d = s["fact_sales"], s["dim_date"]
    months = [(r["year"], r["month"], r["ca_mensuel"]) for r in reports.monthly_revenue(f, d).collect()]
    assert months == [
        (2020, 1, D("250.02")), (2020, 2, D("109.99")), (2020, 4, D("0.00")),
        (2020, 5, D("85.50")), (2021, 1, D("410.00")), (2021, 2, D("194.50")),
    ]
    growth = [r["croissance_mom_pct"] for r in reports.mom_growth(f, d).collect()]
    assert growth == [None, D("-56.01"), D("-100.00"), None, D("379.53"), D("-52.56")]
    moving = [r["moyenne_mobile_3mois"] for r in reports.moving_average_3m(f, d).collect()]
    assert moving == [D("250.02"), D("180.01"), D("120.00"), D("65.16"), D("165.17"), D("230.00")]


def test_yoy_growth(loaded):
    s = loaded["star"]
    assert rows(reports.yoy_growth(s["fact_sales"], s["dim_date"])) == [
        (2020, D("445.51"), None),
        (2021, D("604.50"), D("35.69")),
    ]


def test_category_ranking_keeps_ties(loaded):
    s = loaded["star"]
    got = rows(reports.category_ranking(s["fact_sales"], s["dim_product"]))
    assert got == [
        ("Furniture", 'Oak Table, 48" Round', D("200.01"), 1),
        ("Furniture", "Wall Clock", D("100.00"), 2),
        ("Furniture", "Desk Stool", D("60.00"), 3),
        ("Furniture", "Pine Shelf", D("60.00"), 3),
        ("Office Supplies", "Copy Paper", D("40.00"), 1),
        ("Technology", "Desk Phone", D("580.00"), 1),
    ]


def test_subcategory_profit_flags_losses(loaded):
    s = loaded["star"]
    got = {r["sub_category"]: (r["marge"], r["is_loss"]) for r in reports.subcategory_profit(s["fact_sales"], s["dim_product"]).collect()}
    assert {k for k, v in got.items() if v[1]} == {"Tables", "Bookcases"}
    assert got["Tables"][0] == D("-40.13") and got["Bookcases"][0] == D("-6.00")


def test_period_growth_and_customer_share(loaded):
    s = loaded["star"]
    assert rows(reports.period_growth(s["fact_sales"], s["dim_date"])) == [(2020, 2021, D("445.51"), D("604.50"), D("35.69"))]
    share = {r["segment"]: (r["n_customers"], r["share_pct"]) for r in reports.segment_customer_share(s["dim_customer"]).collect()}
    assert share == {"Consumer": (1, D("25.00")), "Corporate": (2, D("50.00")), "Home Office": (1, D("25.00"))}


def test_profiles_and_reconciliation(loaded):
    clean = loaded["clean"]
    loss = profiling.loss_profile(clean).first()
    assert (loss["n_loss_lines"], loss["loss_revenue_pct"]) == (4, D("24.8"))
    rec = quality.reconcile_revenue(clean).first()
    assert (rec["source_total"], rec["warehouse_total"], rec["difference"]) == (D("1050.00"), D("1050.01"), D("0.01"))


def test_integrity_suite_passes_on_the_published_star(loaded):
    suite = quality.warehouse_test_suite(loaded["star"], loaded["clean"], lo=1.5, hi=2.5)
    assert suite.count() == 18
    assert suite.where(~F.col("passed")).count() == 0
