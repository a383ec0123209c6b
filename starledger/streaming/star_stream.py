"""Load the star continuously from arriving order lines.

Each micro-batch is one append to a versioned warehouse: its dimension rows and fact rows become visible together. A batch
is known by its number, so one that is replayed after a stop is not added again. Lines that the
star cannot hold go to a quarantine table with all their reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.columns import exact_money, pad_postal_code, parse_us_date
from starledger.operators.cleaning import clean_lines
from starledger.operators.star import REGION_COLUMNS
from starledger.plans.append_jobs import add_lines
from starledger.schemas import EXTRACT_COLUMNS, POSTAL_CODE_WIDTH
from starledger.sources.warehouse import Warehouse, declare_star, read_star, table_path
from starledger.sources.workdir import materialize, new_work_dir
from starledger.streaming.extract_stream import read_table_stream

OPTIONAL = ("ship_date", "ship_mode", "postal_code", "discount")


def line_faults(raw: DataFrame) -> DataFrame:
    """``raw`` lines with ``reasons``, all that keeps each of them out of the star."""
    code = pad_postal_code("postal_code")
    rules = {f"{c} is missing": F.col(c).isNull() for c in EXTRACT_COLUMNS if c not in OPTIONAL}
    rules |= {f"{c} is no date": F.col(c).isNotNull() & parse_us_date(c).isNull() for c in ("order_date", "ship_date")}
    rules |= {
        f"postal_code does not have {POSTAL_CODE_WIDTH} characters": F.length(code) != POSTAL_CODE_WIDTH,
        "quantity is not positive": F.col("quantity") <= 0,
        "sales is negative": exact_money("sales") < 0,
    }
    return raw.withColumn("reasons", F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])))


def stream_star(lines: DataFrame, target: str, available_now: bool = True):
    """Start loading a stream of raw ``lines`` into the warehouse at ``target``, which begins empty.

    ``target`` also gets ``quarantine``, a table with a folder per micro-batch, and the stream's progress.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        judged = materialize(line_faults(batch), "judged_lines")
        faulty = F.size("reasons") > 0
        judged.where(faulty).write.mode("overwrite").parquet(f"{target}/quarantine/batch_id={batch_id}")
        good = clean_lines(judged.where(~faulty)).withColumn("extract", F.lit(f"batch {batch_id}"))
        add_lines(spark, f"{target}/empty", f"{target}/warehouse", good, address=REGION_COLUMNS)

    declare_star(lines.sparkSession, f"{target}/empty")
    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", f"{target}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_sales(star: dict[str, DataFrame]) -> DataFrame:
    """The fact's lines with the attributes of their dimensions in place of keys."""
    fact = star["fact_sales"].join(star["dim_date"].select("date_id", "full_date"), "date_id").join(star["dim_customer"], "customer_id")
    fact = fact.join(star["dim_product"], "product_id").join(star["dim_region"], "region_id")
    return fact.select(
        "order_id", "full_date", "customer_id", "customer_name", "segment", "product_id", "product_name", "category", "sub_category",
        "region", "state", "city", "postal_code", "country", "ship_mode", "sales_amount", "quantity", "discount", "profit",
    )


def stream_load_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream the extract of ``data_dir`` into a star; returns its lines with the names of their customers, products and addresses."""
    work = target or new_work_dir(spark, "stream_load_warehouse")
    stream_star(read_table_stream(spark, table_path(data_dir, "order_extract")), work).awaitTermination()
    warehouse = Warehouse(spark, f"{work}/warehouse")
    return read_sales(warehouse.read_published() if warehouse.published_version() else read_star(spark, f"{work}/empty"))
