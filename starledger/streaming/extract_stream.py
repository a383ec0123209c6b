"""Structured Streaming over order-line files landing in a folder.

Both jobs read the landing folder with the file source, whose offsets are the
files already seen, and keep their progress in a checkpoint folder: stopping
and restarting resumes after the last committed micro-batch, so no file is
read twice or skipped.

* :func:`stream_clean_lines` cleans each line as it arrives and appends it to
  a Parquet sink. The file sink commits each micro-batch through its own log,
  so a replayed batch never produces duplicate rows.
* :func:`stream_monthly_totals` keeps revenue, line and distinct-order counts
  per month. There is no watermark: a late line for an old month still
  updates that month. Distinct orders are counted exactly by deduplicating
  (year, month, order_id) in state, which Spark spreads over the state
  partitions by that key; the per-month totals themselves are bounded by the
  calendar. Each micro-batch writes all current months to a folder
  named after its batch id, so a replayed batch overwrites its own output, and
  readers need only the newest folder, however long the stream has run.
* :func:`stream_late_totals` tells what late lines changed in months that had
  been reported before.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.columns import exact_money, parse_us_date
from starledger.operators.cleaning import clean_lines
from starledger.operators.ordered import max_before
from starledger.sources.extract import LATIN_1, csv_options, raw_header_schema, read_header, with_extract_names
from starledger.sources.warehouse import table_path
from starledger.sources.workdir import materialize, new_work_dir


def read_line_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str = "*.parquet",
    schema=None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of raw lines from the Parquet files of ``source_dir`` matching ``file_glob``."""
    reader = spark.readStream.option("pathGlobFilter", file_glob)
    if schema is None:
        schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def read_csv_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, encoding: str = LATIN_1
) -> DataFrame:
    """A stream of raw lines from CSV exports (header, Latin-1) landing in ``source_dir``.

    Read like a single export: columns by header name, dates and postal codes as
    text, exact money. The files already there set the order of the columns; one that
    arrives with another header stops the stream.
    """
    try:
        header = read_header(spark, source_dir, encoding)
    except AnalysisException:
        header = None
    reader = spark.readStream.schema(raw_header_schema(header or None)).options(**csv_options(encoding, True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_extract_names(reader.csv(source_dir))


def read_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet table at ``path``, whether a folder of files or one file.

    The file source watches folders; a single file is watched through its
    folder with a file-name filter.
    """
    schema = spark.read.parquet(path).schema
    files = spark.read.parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1])
    if single:
        folder, name = path.rstrip("/").rsplit("/", 1)
        return read_line_stream(spark, folder, name, schema, max_files_per_trigger)
    return read_line_stream(spark, path, "*.parquet", schema, max_files_per_trigger)


def stream_clean_lines(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the cleaning stream; returns the running ``StreamingQuery``.

    A line that the batch job would refuse stops the stream, and nothing of its
    micro-batch is written. Once the file is mended or taken away, a restart goes on from there.
    """
    writer = (
        clean_lines(lines, strict=True)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_totals_stream(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: revenue (cents per line), lines and distinct orders per month."""
    d = parse_us_date("order_date")
    dated = lines.select(
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        "order_id",
        F.round(exact_money("sales"), 2).alias("cents"),
    ).where(F.col("year").isNotNull())
    every_line = dated.select(
        "year", "month", "cents", F.lit(1).cast("bigint").alias("n_line"), F.lit(0).cast("bigint").alias("n_order")
    )
    first_of_order = dated.dropDuplicates(["year", "month", "order_id"]).select(
        "year",
        "month",
        F.lit(None).cast("decimal(18,2)").alias("cents"),
        F.lit(0).cast("bigint").alias("n_line"),
        F.when(F.col("order_id").isNotNull(), 1).otherwise(0).cast("bigint").alias("n_order"),
    )
    return (
        every_line.unionByName(first_of_order)
        .groupBy("year", "month")
        .agg(
            F.sum("cents").cast("decimal(28,2)").alias("ca"),
            F.sum("n_line").alias("n_lines"),
            F.sum("n_order").alias("n_orders"),
        )
    )


def stream_monthly_totals(lines: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start the monthly totals stream; each micro-batch writes all current months to a folder of its own under ``target``."""

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        folder = newest_batch(batch.sparkSession, target, before=batch_id)
        changed = materialize(batch, "changed_months")
        if folder:
            changed = changed.unionByName(batch.sparkSession.read.parquet(folder).join(changed.select("year", "month"), ["year", "month"], "left_anti"))
        changed.coalesce(1).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = (
        monthly_totals_stream(lines)
        .writeStream.foreachBatch(write_totals)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_totals(spark: SparkSession, target: str) -> DataFrame:
    """Current monthly totals, all in the newest micro-batch's folder."""
    folder = newest_batch(spark, target)
    schema = "year int, month int, ca decimal(28,2), n_lines bigint, n_orders bigint"
    totals = spark.read.parquet(folder) if folder else spark.createDataFrame([], schema)
    return totals.orderBy("year", "month")


def newest_batch(spark: SparkSession, target: str, before: int | None = None) -> str | None:
    """Folder of the newest complete micro-batch under ``target``, or None. ``before`` looks at earlier batches only."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/batch_id=*/_SUCCESS")
    done = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    ids = [int(f.getPath().getParent().getName().removeprefix("batch_id=")) for f in done]
    ids = [i for i in ids if before is None or i < before]
    return f"{target}/batch_id={max(ids)}" if ids else None


LATE_TOTALS = "year int, month int, ca_reported decimal(28,2), ca_change decimal(28,2), n_late_lines bigint"


def stream_late_totals(lines: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start a stream that tells revenue first reported for a month from what late lines added.

    A line is late when one of a later month came before it. Every micro-batch writes all months so far to a
    folder of its own, from the newest earlier folder and its own lines, so a batch that is run again
    replaces its own result, and reading the current state costs one small table however long the stream ran.
    Lines must arrive in ``row_id`` order from batch to batch.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = newest_batch(spark, target, before=batch_id)
        past = spark.read.parquet(folder) if folder else spark.createDataFrame([], LATE_TOTALS)
        month_no = F.col("year") * 12 + F.col("month")
        latest = past.agg(F.max(month_no)).first()[0] or 0
        day = parse_us_date("order_date")
        cents = F.coalesce(F.round(exact_money("sales"), 2), F.lit(0))
        dated = batch.select("row_id", F.year(day).alias("year"), F.month(day).alias("month"), cents.alias("c")).where("year is not null")
        dated = materialize(dated.withColumn("m", month_no), "late_lines")
        late = F.greatest(F.coalesce("_before", F.lit(0)), F.lit(latest)) > F.col("m")
        new = max_before(dated, "row_id", "m", "_before").withColumn("late", late).select(
            "year", "month", F.when(~F.col("late"), F.col("c")).alias("ca_reported"), F.when(F.col("late"), F.col("c")).alias("ca_change"), F.col("late").cast("bigint").alias("n_late_lines")
        )
        total = lambda c: F.coalesce(F.sum(c), F.lit(0))
        both = past.unionByName(new).groupBy("year", "month").agg(
            total("ca_reported").cast("decimal(28,2)").alias("ca_reported"),
            total("ca_change").cast("decimal(28,2)").alias("ca_change"),
            total("n_late_lines").cast("bigint").alias("n_late_lines"),
        )
        both.coalesce(1).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_late_line_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Months whose revenue changed after a later month had been reported, as of the newest micro-batch."""
    folder = newest_batch(spark, target)
    totals = spark.read.parquet(folder) if folder else spark.createDataFrame([], LATE_TOTALS)
    return totals.where("ca_change <> 0")


def stream_clean_extract(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream the extract of ``data_dir`` through the cleaning job; returns the clean sink."""
    work = target or new_work_dir(spark, "stream_clean_extract")
    lines = read_table_stream(spark, table_path(data_dir, "order_extract"))
    query = stream_clean_lines(lines, f"{work}/clean", f"{work}/_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/clean")


def stream_monthly_revenue(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream the extract of ``data_dir`` into monthly totals; returns the current totals."""
    work = target or new_work_dir(spark, "stream_monthly_revenue")
    lines = read_table_stream(spark, table_path(data_dir, "order_extract"))
    query = stream_monthly_totals(lines, f"{work}/monthly", f"{work}/_checkpoint")
    query.awaitTermination()
    return read_monthly_totals(spark, f"{work}/monthly")


def stream_late_line_alerts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream the extract of ``data_dir``; returns the months that late lines changed, and by how much."""
    work = target or new_work_dir(spark, "stream_late_line_alerts")
    lines = read_table_stream(spark, table_path(data_dir, "order_extract"))
    stream_late_totals(lines, f"{work}/late", f"{work}/_checkpoint").awaitTermination()
    return read_late_line_alerts(spark, f"{work}/late")
