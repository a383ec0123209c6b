from pyspark.sql import functions as F

from starledger.schemas import PRIMARY_KEYS
from starledger.sources.warehouse import Warehouse
from starledger.streaming.extract_stream import read_table_stream
from starledger.streaming.star_stream import stream_star


def test_a_restarted_load_goes_on_without_loss_or_repeats(spark, data_root, tmp_path):
    # Made-up faults: every tenth line sells nothing, and one line in forty has no profit either.
    lines = spark.read.parquet(str(data_root / "sf0.001" / "order_extract.parquet"))
    lines = lines.withColumn("quantity", F.when(F.col("row_id") % 10 == 0, 0).otherwise(F.col("quantity")))
    lines = lines.withColumn("profit", F.when(F.col("row_id") % 40 != 0, F.col("profit"))).cache()
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    warehouse, parts = Warehouse(spark, f"{target}/warehouse"), [F.col("row_id") <= 500, F.col("row_id").between(501, 900), F.col("row_id") > 900]
    before = None
    for part in parts:
        lines.where(part).coalesce(1).write.mode("append").parquet(source)
        stream_star(read_table_stream(spark, source), target).awaitTermination()
        star = warehouse.read_published()
        if before:
            assert all(rows.exceptAll(star[table]).count() == 0 for table, rows in before.items())
        before = star
    quarantine = spark.read.parquet(f"{target}/quarantine")
    assert quarantine.count() + star["fact_sales"].count() == lines.count()
    assert quarantine.where("row_id % 40 = 0 and size(reasons) <> 2 or row_id % 10 <> 0").count() == 0
    for table, key in PRIMARY_KEYS.items():
        assert star[table].groupBy(key).count().where("count > 1").count() == 0
    version = warehouse.published_version()
    stream_star(read_table_stream(spark, source), target).awaitTermination()
    assert warehouse.published_version() == version
