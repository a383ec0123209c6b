"""One bad change at a time to the twelve-line extract: each gate fires, nothing is published."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starledger.operators import quality, star
from starledger.plans.load_jobs import DataQualityError, clean_raw_csv, load_star
from starledger.sources.extract import read_raw_csv
from starledger.sources.warehouse import Warehouse
from tests.fixtures import ROWS, set_field, write_raw_csv


def changed(row_no: int, column: str, value: str) -> list[str]:
    rows = list(ROWS)
    rows[row_no - 1] = set_field(rows[row_no - 1], column, value)
    return rows


def load(spark, tmp_path, rows):
    raw = write_raw_csv(tmp_path, rows)
    clean_raw_csv(spark, raw, str(tmp_path / "clean.csv"))
    return load_star(spark, str(tmp_path / "clean.csv"), str(tmp_path / "wh"))


def failures(outcome):
    return {(r["check"], r["table_name"], r["column_name"]): r["violations"] for r in outcome.checks.where(~F.col("passed")).collect()}


def test_missing_order_id_rejects_the_load(spark, tmp_path):
    outcome = load(spark, tmp_path, changed(1, "Order ID", ""))
    assert not outcome.published
    assert failures(outcome) == {("required_not_null", "order_extract", "order_id"): 1, ("not_null", "fact_sales", "*"): 1}
    assert Warehouse(spark, str(tmp_path / "wh")).published_version() is None


def test_customer_with_two_segments_rejects_the_load(spark, tmp_path):
    outcome = load(spark, tmp_path, changed(11, "Segment", "Corporate"))
    assert failures(outcome) == {
        ("business_key", "dim_customer", "customer_id"): 2,
        ("unique_key", "dim_customer", "customer_id"): 1,
    }
    assert outcome.checks.count() == 29


def test_missing_region_row_is_a_lookup_miss(spark, tmp_path):
    lines = star_lines(spark, tmp_path, ROWS)
    regions = star.build_dim_region(lines).where(F.col("city") != "Miami")
    flagged = star.lookup_flags(lines, star.build_dim_date(lines), regions)
    miss = quality.lookup_misses(flagged).first()
    assert (miss["n_no_date"], miss["n_no_region"], miss["n_unmatched"], miss["passed"]) == (0, 2, 2, False)


def star_lines(spark, tmp_path, rows):
    raw = write_raw_csv(tmp_path, rows, "lines.csv")
    from starledger.operators.cleaning import clean_lines

    return clean_lines(read_raw_csv(spark, raw))


@pytest.mark.parametrize("column,value", [("Quantity", "0"), ("Sales", "-0.001")])
def test_business_rules_use_unrounded_values(spark, tmp_path, column, value):
    outcome = load(spark, tmp_path, changed(4, column, value))
    check = "quantity_positive" if column == "Quantity" else "sales_not_negative"
    column_name = "quantity" if column == "Quantity" else "sales_amount"
    assert failures(outcome) == {(check, "fact_sales", column_name): 1}


def test_address_in_two_countries_multiplies_lines(spark, tmp_path):
    outcome = load(spark, tmp_path, changed(8, "Country", "Canada"))
    assert failures(outcome) == {("row_count", "fact_sales", "*"): 2}
    fact = spark.read.parquet(f"{tmp_path}/wh/versions/{outcome.version}/fact_sales.parquet")
    assert fact.count() == 14


def test_duplicated_date_row_and_missing_product(spark, tmp_path):
    outcome = load(spark, tmp_path, ROWS)
    s = Warehouse(spark, str(tmp_path / "wh")).read_published()
    s["dim_date"] = s["dim_date"].unionByName(s["dim_date"].limit(1))
    keys = {(r["table_name"], r["column_name"]): r["n_duplicated_keys"] for r in quality.check_unique_keys(s).collect()}
    assert keys[("dim_date", "date_id")] == 1 and keys[("dim_date", "full_date")] == 1
    s["dim_product"] = s["dim_product"].where(F.col("product_id") != "P-7")
    orphans = {r["column_name"]: r["n_orphans"] for r in quality.check_foreign_keys(s).collect()}
    assert orphans == {"date_id": 0, "customer_id": 0, "product_id": 2, "region_id": 0}
    rows = quality.orphan_fact_rows(s).collect()
    assert len(rows) == 2 and all(r["bad_product"] and not r["bad_date"] for r in rows)


def test_missing_profit_rejects_the_load(spark, tmp_path):
    outcome = load(spark, tmp_path, changed(2, "Profit", ""))
    assert not outcome.published
    assert failures(outcome) == {("not_null", "fact_sales", "*"): 1}
    assert Warehouse(spark, str(tmp_path / "wh")).published_version() is None


def test_long_postal_code_fails_cleaning(spark, tmp_path):
    raw = write_raw_csv(tmp_path, changed(3, "Postal Code", "733011"))
    with pytest.raises(DataQualityError, match="bad_postal_code"):
        clean_raw_csv(spark, raw, str(tmp_path / "clean.csv"))


def test_bad_date_fails_cleaning(spark, tmp_path):
    raw = write_raw_csv(tmp_path, changed(1, "Order Date", "13/45/2020"))
    with pytest.raises(DataQualityError, match="bad_order_date"):
        clean_raw_csv(spark, raw, str(tmp_path / "clean.csv"))


def test_long_product_name_exceeds_width(spark, tmp_path):
    raw = write_raw_csv(tmp_path, changed(7, "Product Name", "X" * 201))
    widths = {r["column_name"]: r["n_too_long"] for r in quality.check_text_widths(read_raw_csv(spark, raw)).collect()}
    assert widths["product_name"] == 1 and sum(widths.values()) == 1


@pytest.mark.parametrize("column,value,check", [("Ship Date", "1/1/2020", "ship_before_order"), ("Discount", "1.5", "discount_range")])
def test_reports_do_not_block_the_load(spark, tmp_path, column, value, check):
    rows = changed(1, column, value)
    raw = read_raw_csv(spark, write_raw_csv(tmp_path, rows, "probe.csv"))
    report = {r["check"]: r["violations"] for r in quality.extract_quality_report(raw).collect()}
    assert report[check] == 1
    assert load(spark, tmp_path, rows).published


def test_missing_postal_codes_still_load(spark, tmp_path):
    rows = changed(7, "Postal Code", "")
    rows[7] = set_field(rows[7], "Postal Code", "")
    outcome = load(spark, tmp_path, rows)
    assert outcome.published
    fact = Warehouse(spark, str(tmp_path / "wh")).read_published()["fact_sales"]
    assert fact.count() == 12 and fact.where(F.col("region_id").isNull()).count() == 0


def test_rerun_publishes_identical_tables_and_rejection_keeps_the_old_version(spark, tmp_path):
    first = load(spark, tmp_path, ROWS)
    raw = write_raw_csv(tmp_path, ROWS, "again.csv")
    clean_raw_csv(spark, raw, str(tmp_path / "clean2.csv"))
    second = load_star(spark, str(tmp_path / "clean2.csv"), str(tmp_path / "wh"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert wh.published_version() == second.version != first.version
    for table in ("dim_date", "dim_customer", "dim_product", "dim_region", "fact_sales"):
        a = spark.read.parquet(f"{tmp_path}/wh/versions/{first.version}/{table}.parquet")
        b = spark.read.parquet(f"{tmp_path}/wh/versions/{second.version}/{table}.parquet")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
        assert a.count() == b.count()
    bad_raw = write_raw_csv(tmp_path, changed(1, "Order ID", ""), "bad.csv")
    clean_raw_csv(spark, bad_raw, str(tmp_path / "clean3.csv"))
    third = load_star(spark, str(tmp_path / "clean3.csv"), str(tmp_path / "wh"))
    assert not third.published
    assert wh.published_version() == second.version
    assert wh.read_published()["fact_sales"].agg(F.sum("sales_amount")).first()[0] == Decimal("1050.01")


def test_missing_clean_file_fails_the_load(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_star(spark, str(tmp_path / "nothing.csv"), str(tmp_path / "wh"))
