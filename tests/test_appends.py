"""Adding to a published star: shared files, several writers, refused extracts. Changed lines are made up for the tests."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F

from starledger.operators import quality, star
from starledger.operators.cleaning import clean_lines
from starledger.plans.append_jobs import add_lines, append_extract_to_warehouse, publish_exports_concurrently, refresh_dashboard_after_append
from starledger.plans.load_jobs import DataQualityError, load_checks
from starledger.sources.commits import CommitLog
from starledger.sources.warehouse import Warehouse, read_star, table_folders
from tests.test_random_extracts import SCHEMA, extracts


def test_of_several_writers_one_gets_each_number(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path / "commits"))
    assert log.newest() == (0, None)
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda writer: log.add(1, {"writer": writer}), range(8)))
    assert won.count(True) == 1
    assert log.newest() == (1, {"writer": won.index(True)})
    assert log.add(2, {"writer": "next"}) and not log.add(2, {"writer": "late"})
    assert log.newest() == (2, {"writer": "next"})


def test_append_writes_its_own_rows_and_only_once(spark, data_root, tmp_path):
    data, target = str(data_root / "sf0.001"), str(tmp_path / "warehouse")
    before = read_star(spark, data)["fact_sales"]
    added = append_extract_to_warehouse(spark, data, target)
    warehouse = Warehouse(spark, target)
    version = warehouse.published_version()
    assert added.count() == spark.read.parquet(f"{data}/order_extract.parquet").count()
    own = spark.read.parquet(f"{warehouse.version_dir(version)}/fact_sales.parquet")
    assert own.count() == added.count()
    assert len(table_folders(spark, warehouse.version_dir(version))["fact_sales"]) == 2
    published = warehouse.read_published()["fact_sales"]
    assert before.exceptAll(published).count() == 0
    assert published.count() == before.count() + added.count()
    again = append_extract_to_warehouse(spark, data, target)
    assert again.exceptAll(added).count() == 0 and again.count() == added.count()
    assert warehouse.published_version() == version


def changed_extract(spark, data_root, folder, **columns):
    """The small tables' folder, with the extract's columns replaced."""
    source = data_root / "sf0.001"
    folder.mkdir()
    for table in source.glob("*.parquet"):
        if table.stem != "order_extract":
            (folder / table.name).symlink_to(table)
    lines = spark.read.parquet(str(source / "order_extract.parquet"))
    lines.withColumns(columns).write.parquet(str(folder / "order_extract.parquet"))
    return str(folder)


def test_refused_extracts_add_nothing(spark, data_root, tmp_path):
    target = str(tmp_path / "warehouse")
    no_profit = changed_extract(spark, data_root, tmp_path / "a", profit=F.when(F.col("row_id") != 7, F.col("profit")))
    assert append_extract_to_warehouse(spark, no_profit, target).count() == 0
    long_code = changed_extract(spark, data_root, tmp_path / "b", postal_code=F.when(F.col("row_id") == 7, "123456").otherwise(F.col("postal_code")))
    with pytest.raises(DataQualityError):
        append_extract_to_warehouse(spark, long_code, target)
    assert Warehouse(spark, target).published_version() is None
    figures = refresh_dashboard_after_append(spark, no_profit, target)
    assert figures.where("n_new_lines > 0").count() == 0 and figures.count() > 0


def test_extracts_that_pass_are_those_whose_star_passes(spark, tmp_path_factory):
    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(extracts())
    def check(rows):
        # Nulls are rare enough for some of the extracts to pass.
        raw = spark.createDataFrame(rows, SCHEMA).dropna().withColumn("quantity", F.abs("quantity") + F.col("row_id") % 2)
        folder = str(tmp_path_factory.mktemp("clean") / "lines")
        clean_lines(raw).withColumn("part", F.lit(1)).write.parquet(folder)
        lines = spark.read.parquet(folder)
        tables = star.build_star(lines, lambda df, name: df)
        assert all(row["passed"] for row in quality.loadable(lines, "part").collect()) == (load_checks(lines, tables).where("not passed").count() == 0)

    check()


def test_writers_keep_each_others_lines(spark, data_root, tmp_path):
    data, target = str(data_root / "sf0.001"), str(tmp_path / "warehouse")
    files = publish_exports_concurrently(spark, data, target).collect()
    before, after = read_star(spark, data), Warehouse(spark, target).read_published()
    total = sum(row["n_lines"] for row in files)
    assert len(files) == spark.read.parquet(f"{data}/export_files.parquet").count() and total > 0
    assert all(row["n_lines"] == 0 == row["ca"] for row in files if not row["published"])
    assert after["fact_sales"].count() == before["fact_sales"].count() + total
    new = after["fact_sales"].join(before["fact_sales"].select("sales_id"), "sales_id", "left_anti")
    assert new.select("sales_id").distinct().count() == total
    assert new.agg(F.sum("sales_amount")).first()[0] == sum(row["ca"] for row in files)
    keys = {"dim_date": ["full_date"], "dim_customer": ["customer_id"], "dim_product": ["product_id"], "dim_region": ["region", "state", "city", "postal_code"]}
    for table, key in keys.items():
        copies = lambda df, key=key: df.groupBy(*key).count().where("count > 1").count()
        assert copies(after[table]) == copies(before[table])
    version = Warehouse(spark, target).published_version()
    assert sorted(publish_exports_concurrently(spark, data, target).collect()) == sorted(files)
    assert Warehouse(spark, target).published_version() == version


def test_a_late_writer_builds_on_the_version_that_was_first(spark, data_root, tmp_path, monkeypatch):
    data, target = str(data_root / "sf0.001"), str(tmp_path / "warehouse")
    lines = clean_lines(spark.read.parquet(f"{data}/order_extract.parquet")).where("row_id < 40")
    publish, calls = Warehouse.publish, []

    def overtaken(self, version, after=None, shared=None):
        calls.append(after)
        if len(calls) == 1:
            add_lines(spark, data, target, lines.withColumn("extract", F.lit("first")))
        return publish(self, version, after, shared)

    monkeypatch.setattr(Warehouse, "publish", overtaken)
    add_lines(spark, data, target, lines.withColumn("extract", F.lit("late")))
    assert calls == [0, 0, 1]
    added = Warehouse(spark, target).read_published()["fact_sales"].count() - read_star(spark, data)["fact_sales"].count()
    assert added == 2 * lines.count()
