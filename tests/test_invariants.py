"""Properties that must hold whatever the data: stable keys, consistent totals, storage helpers."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starledger.operators import reports, star
from starledger.operators.cleaning import clean_lines
from starledger.sources.extract import read_raw_csv
from starledger.sources.warehouse import append_table, declare_star
from starledger.sources.workdir import materialize
from tests.fixtures import write_raw_csv


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repartitioned_input_gives_identical_tables(spark, data_root):
    lines = clean_lines(spark.read.parquet(str(data_root / "odd" / "order_extract.parquet")))
    shuffled = lines.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    a = star.build_star(lines, lambda df, name: materialize(df, name))
    b = star.build_star(shuffled, lambda df, name: materialize(df, name))
    for name in a:
        assert _same(a[name], b[name]), name


@pytest.fixture(scope="module")
def golden_star(spark, tmp_path_factory):
    lines = clean_lines(read_raw_csv(spark, write_raw_csv(tmp_path_factory.mktemp("inv"))))
    return star.build_star(lines, lambda df, name: materialize(df, name))


def test_region_month_and_year_totals_add_up(golden_star):
    f, d, p, r = (golden_star[t] for t in ("fact_sales", "dim_date", "dim_product", "dim_region"))
    total = reports.global_kpis(f).first()["ca_total"]
    by_region = reports.sales_by_region_category(f, r, p).agg(F.sum("ca")).first()[0]
    by_month = reports.monthly_revenue(f, d).agg(F.sum("ca_mensuel")).first()[0]
    by_year = reports.yoy_growth(f, d).agg(F.sum("ca")).first()[0]
    assert total == by_region == by_month == by_year == Decimal("1050.01")


def test_append_matches_columns_by_name(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    append_table(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    append_table(spark.createDataFrame([("b", 2)], "v string, k int"), path)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError):
        append_table(spark.createDataFrame([(3,)], "k int"), path)


def test_declared_star_is_empty_and_typed(spark, tmp_path):
    tables = declare_star(spark, str(tmp_path / "star"))
    assert tables["fact_sales"].schema["sales_amount"].dataType.simpleString() == "decimal(12,2)"
    assert all(df.count() == 0 for df in tables.values())


def test_duplicate_counts_against_brute_force(spark):
    from collections import Counter

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from starledger.operators.quality import duplicate_counts

    value = st.one_of(st.none(), st.integers(0, 2))
    text = st.one_of(st.none(), st.sampled_from(["", "a", "a ", "A"]))

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.tuples(value, text, value), max_size=25))
    def check(rows):
        df = spark.createDataFrame(rows, "a int, b string, c int")
        got = duplicate_counts(df).first()
        distinct = len(Counter(rows))
        assert (got["n_rows"], got["n_distinct"], got["n_duplicates"]) == (len(rows), distinct, len(rows) - distinct)

    check()


def test_load_from_clean_parquet_matches_load_from_csv(spark, tmp_path):
    from starledger.plans.load_jobs import clean_raw_csv, load_star
    from starledger.sources.warehouse import Warehouse

    clean = clean_raw_csv(spark, write_raw_csv(tmp_path), str(tmp_path / "clean.csv"))
    clean.write.parquet(str(tmp_path / "clean.parquet"))
    a = load_star(spark, str(tmp_path / "clean.csv"), str(tmp_path / "wh_csv"))
    b = load_star(spark, str(tmp_path / "clean.parquet"), str(tmp_path / "wh_parquet"), fmt="parquet")
    assert a.published and b.published
    sa = Warehouse(spark, str(tmp_path / "wh_csv")).read_published()
    sb = Warehouse(spark, str(tmp_path / "wh_parquet")).read_published()
    for name in sa:
        assert _same(sa[name], sb[name]), name


def test_duplicate_counts_over_many_renamed_columns(spark):
    from starledger.operators.quality import duplicate_counts

    wide = spark.range(50).select(*[(F.col("id") % (i + 2)).alias(f"c{i}") for i in range(25)])
    renamed = wide.select(*[F.col(f"c{i}").alias(f"r{i}") for i in range(25)])
    got = duplicate_counts(renamed).first()
    assert got["n_rows"] == 50 and got["n_distinct"] == renamed.distinct().count()
