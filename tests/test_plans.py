"""The physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from starledger.operators import joins, reports
from starledger.sources.warehouse import read_star


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_report_shuffles_only_partial_groups_after_broadcast_joins(spark, data_root):
    s = read_star(spark, str(data_root / "sf0.01"))
    text = plan(reports.sales_by_region_category(s["fact_sales"], s["dim_region"], s["dim_product"]))
    assert text.count("BroadcastHashJoin") == 2
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    assert "partial_sum" in text
    fact_scan = [line for line in text.splitlines() if "fact_sales.parquet" in line][0]
    assert "ReadSchema: struct<product_id:string,region_id:bigint,sales_amount:decimal(12,2),profit:decimal(12,2)>" in fact_scan
    assert "PushedFilters: [IsNotNull(product_id), IsNotNull(region_id)]" in fact_scan


def test_large_dimensions_meet_pre_aggregated_fact(spark, data_root, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", -1)
    s = read_star(spark, str(data_root / "sf0.01"))
    text = plan(reports.top_customers(s["fact_sales"], s["dim_customer"]))
    # The fact is aggregated per (customer, order) before the join to customers.
    assert re.search(r"HashAggregate\(keys=\[customer_id#\d+, order_id#\d+\], functions=\[partial_sum", text)


def test_top_n_per_group_and_top_k_stay_bounded(spark, data_root):
    s = read_star(spark, str(data_root / "sf0.01"))
    ranking = plan(reports.category_ranking(s["fact_sales"], s["dim_product"]))
    assert "WindowGroupLimit" in ranking and "Partial" in ranking
    top = plan(reports.top_products(s["fact_sales"], s["dim_product"]))
    assert "TakeOrderedAndProject" in top


def test_dense_keys_use_windows_partitioned_by_range(spark, data_root):
    from starledger.operators import star
    from starledger.operators.cleaning import clean_lines
    from starledger.sources.workdir import materialize

    lines = clean_lines(spark.read.parquet(str(data_root / "sf0.01" / "order_extract.parquet")))
    cuts = star.line_cuts(lines)
    dim_date = materialize(star.build_dim_date(lines, cuts), "dim_date")
    dim_region = materialize(star.build_dim_region(lines, cuts), "dim_region")
    text = plan(star.build_fact_sales(lines, dim_date, dim_region, cuts))
    numbering = [line for line in text.splitlines() if "row_number()" in line]
    assert numbering and all("windowspecdefinition(_range" in line for line in numbering)


def test_a_wide_dimension_is_not_broadcast(spark, data_root, monkeypatch):
    s = read_star(spark, str(data_root / "sf0.01"))
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 1000)
    text = plan(reports.top_products(s["fact_sales"], s["dim_product"]))
    # The fact is aggregated per product before it meets the products.
    assert re.search(r"HashAggregate\(keys=\[product_id#\d+\], functions=\[partial_sum", text)
    assert not joins.is_small(s["dim_product"]) and joins.is_small(s["dim_product"].select("product_id").limit(5))


def test_row_level_gates_read_lines_and_fact_once(spark, data_root):
    from starledger.operators.cleaning import clean_lines
    from starledger.plans.load_jobs import load_checks

    folder = str(data_root / "sf0.01")
    tables = read_star(spark, folder)
    text = plan(load_checks(clean_lines(spark.read.parquet(f"{folder}/order_extract.parquet")), tables))
    final = text.split("== Initial Plan ==")[0]
    assert final.count("order_extract.parquet") == 1
    # Once for all counts of rows, once for the uniqueness of sales_id.
    assert final.count("fact_sales.parquet") == 2


def test_the_dashboard_copies_no_order_for_each_choice(spark, data_root):
    from starledger.operators import behaviour

    text = plan(behaviour.dashboard_cube(read_star(spark, str(data_root / "sf0.01"))))
    copied = [line for line in text.splitlines() if "Expand" in line]
    assert copied and not any("order_id" in line or "customer_id" in line for line in copied)


def test_numbered_lines_are_not_moved_to_number_the_fact(spark, data_root):
    from starledger.operators import star
    from starledger.operators.cleaning import clean_lines
    from starledger.sources.workdir import materialize

    extract = clean_lines(spark.read.parquet(str(data_root / "sf0.01" / "order_extract.parquet")))
    # The extract repeats some lines; without the copies its numbers have neither gaps nor repeats.
    lines = materialize(extract.dropDuplicates(["row_id"]), "lines")
    made = {}

    def keep(df, name):
        if name == "fact_sales":
            made[name] = plan(df)
        return materialize(df, name)

    tables = star.build_star(lines, keep)
    assert "sales_id" in made["fact_sales"] and "row_number()" not in made["fact_sales"]
    moved = star.build_fact_sales(lines, tables["dim_date"], tables["dim_region"])
    assert "row_number()" in plan(moved)
    assert moved.exceptAll(tables["fact_sales"]).isEmpty() and moved.count() == tables["fact_sales"].count()

    # An address listed under two countries gives each of its lines two rows, so the rows are numbered anew.
    twice = tables["dim_region"].unionByName(tables["dim_region"].withColumn("region_id", F.col("region_id") + 1000000))
    fact = star.build_fact_sales(lines, tables["dim_date"], twice, numbered=True)
    assert fact.select("sales_id").distinct().count() == fact.count() == 2 * moved.count()


def test_lines_of_many_products_are_summed_per_region(spark, data_root, monkeypatch):
    s = read_star(spark, str(data_root / "sf0.01"))
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", s["dim_product"].count() - 1)
    assert joins.is_small(s["dim_region"])
    text = plan(reports.sales_by_region_category(s["fact_sales"], s["dim_region"], s["dim_product"]))
    assert re.search(r"HashAggregate\(keys=\[product_id#\d+, region#\d+\], functions=\[partial_sum", text)
