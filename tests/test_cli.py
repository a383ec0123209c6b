"""The command-line runner finds every job and runs one."""

import pytest
from pyspark.sql import functions as F

from starledger.__main__ import available_jobs, main
from starledger.sources.warehouse import Warehouse


def test_jobs_are_listed():
    jobs = available_jobs()
    assert {"load_warehouse", "sales_by_region_category", "stream_monthly_revenue", "profile_shape"} <= set(jobs)


def test_runs_a_job_to_parquet(spark, data_root, tmp_path):
    out = tmp_path / "top.parquet"
    assert main(["top_products", str(data_root / "sf0.01"), "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 10


def test_loads_share_one_lasting_warehouse(spark, data_root, tmp_path):
    data, target = str(data_root / "sf0.001"), str(tmp_path / "warehouse")
    assert main(["load_warehouse", data, "--target", target]) == 0
    first = Warehouse(spark, target).published_version()
    # A copy of the extract with an invented line that has no order id; its load must be refused.
    extract = spark.read.parquet(f"{data}/order_extract.parquet")
    broken = extract.limit(1).withColumn("order_id", F.lit(None).cast("string"))
    extract.unionByName(broken).write.parquet(str(tmp_path / "broken" / "order_extract.parquet"))
    assert main(["load_warehouse", str(tmp_path / "broken"), "--target", target]) == 0
    assert Warehouse(spark, target).published_version() == first
    assert main(["global_kpis", target, "--published", "--out", str(tmp_path / "kpis")]) == 0
    assert spark.read.parquet(str(tmp_path / "kpis")).count() == 1


def test_a_job_that_writes_nothing_takes_no_target(data_root, tmp_path):
    with pytest.raises(SystemExit):
        main(["top_products", str(data_root / "sf0.001"), "--target", str(tmp_path)])
