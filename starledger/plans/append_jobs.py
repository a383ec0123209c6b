"""Jobs that add to a published star: one extract, or many export files by several writers at once.

An append writes the rows it adds and shares all older files with the version before, so its
cost grows with the extract, not with the warehouse. Extracts are remembered by a digest, so adding one
again changes nothing. A warehouse that stores the dashboard's figures keeps them current: each append publishes
the star and its figures as one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import behaviour, quality, star
from starledger.operators.cleaning import clean_lines
from starledger.operators.joins import sized_broadcast
from starledger.operators.parallel import run_all
from starledger.plans.extract_jobs import read_extract
from starledger.plans.load_jobs import refuse_unclean
from starledger.schemas import EXTRACT_COLUMNS, STAR_TABLES
from starledger.sources.export_files import read_records, typed_records
from starledger.sources.warehouse import Warehouse, read_tables, table_folders, table_path
from starledger.sources.workdir import lasting_dir, materialize

EXTRACTS, DASHBOARD = "_extracts", "dashboard"
WRITERS = 3


def add_lines(
    spark: SparkSession, data_dir: str, target: str, lines: DataFrame, dashboard: bool = False, address: list[str] = star.REGION_LOOKUP_KEYS
) -> None:
    """Publish ``lines`` as part of the warehouse at ``target``, which begins as the star of ``data_dir``.

    ``lines`` are clean and carry ``extract``, the digest of the extract each belongs to; those of extracts that the
    warehouse holds already are left out. When another writer publishes first, the rows are built again on its version.
    With ``dashboard``, or if the warehouse has them, the dashboard's figures are published too. Addresses are told apart by
    the columns of ``address``.
    """
    warehouse = Warehouse(spark, target)
    while True:
        number, known = warehouse.published()
        home = warehouse.version_dir(known) if known else data_dir
        folders = table_folders(spark, home) if known else {t: [_absolute(spark, table_path(data_dir, t))] for t in STAR_TABLES}
        held = read_tables(spark, home, [EXTRACTS])[EXTRACTS] if EXTRACTS in folders else None
        wanted = lines.select("extract").distinct()
        wanted = wanted if held is None else wanted.join(held, "extract", "left_anti")
        new = lines.join(sized_broadcast(materialize(wanted, "new_extracts")), "extract")
        if new.isEmpty():
            return
        new = materialize(new, "new_lines")
        old = read_tables(spark, home, STAR_TABLES)
        version = warehouse.new_version()
        added = star.added_star(new, old, lambda df, name: materialize(df, name) if name.startswith("_") else warehouse.write_table(version, name, df), address)
        warehouse.write_table(version, EXTRACTS, new.groupBy("extract").agg(F.count(F.lit(1)).alias("n_lines")).withColumn("version", F.lit(version)))
        if dashboard or DASHBOARD in folders:
            figures = read_tables(spark, home, [DASHBOARD])[DASHBOARD] if DASHBOARD in folders else None
            warehouse.write_table(version, DASHBOARD, behaviour.refreshed_cube(old, added, figures))
        if warehouse.publish(version, after=number, shared={name: parts for name, parts in folders.items() if name != DASHBOARD}):
            return


def _absolute(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, so that it can be read from anywhere."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()


def _extract_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str] | None:
    """Clean lines of the extract of ``data_dir`` and their digest; None if the extract fails a check of the load."""
    raw = read_extract(spark, data_dir)
    refuse_unclean(raw)
    lines = materialize(clean_lines(raw), "clean_lines")
    row = F.xxhash64(*lines.columns).cast("decimal(38,0)")
    digest = lines.agg(F.sha2(F.concat_ws(":", F.count(F.lit(1)), F.coalesce(F.sum(row), F.lit(0))).cast("binary"), 256)).first()[0]
    lines = lines.withColumn("extract", F.lit(digest))
    verdict = quality.loadable(lines, "extract").first()
    return (lines, digest) if verdict is None or verdict["passed"] else None


def append_extract_to_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Add the extract of ``data_dir`` to the published star, keeping all published rows and keys; returns its fact rows.

    The warehouse at ``target``, by default a lasting folder for ``data_dir``, begins as the star of ``data_dir``, whose files it shares. An
    extract that fails a check of the load adds and returns nothing. One that was added before is not added
    again; its rows are returned as they are in the star.
    """
    target = target or lasting_dir(spark, "warehouse", data_dir)
    nothing = read_tables(spark, data_dir, ["fact_sales"])["fact_sales"].limit(0)
    given = _extract_lines(spark, data_dir)
    if given is None or given[0].isEmpty():
        return nothing
    lines, digest = given
    add_lines(spark, data_dir, target, lines)
    warehouse = Warehouse(spark, target)
    brought = warehouse.read_published([EXTRACTS])[EXTRACTS].where(F.col("extract") == digest).first()
    return spark.read.parquet(table_path(warehouse.version_dir(brought["version"]), "fact_sales"))


def refresh_dashboard_after_append(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Add the extract of ``data_dir`` to the published star and bring the dashboard's stored figures up to date with it.

    Returns the figures, with the lines that the last append brought (``n_new_lines``). Only figures that the extract touches are worked out
    anew. A refused extract changes nothing; one added before returns the figures as they are stored.
    """
    target = target or lasting_dir(spark, "dashboard", data_dir)
    given = _extract_lines(spark, data_dir)
    if given is not None:
        add_lines(spark, data_dir, target, given[0], dashboard=True)
    warehouse = Warehouse(spark, target)
    home = warehouse.published_dir() if warehouse.published_version() else data_dir
    if DASHBOARD in table_folders(spark, home):
        figures = read_tables(spark, home, [DASHBOARD])[DASHBOARD]
        if given is not None:
            return figures
    else:
        figures = behaviour.dashboard_cube(read_tables(spark, home, STAR_TABLES))
    return figures.withColumn("n_new_lines", F.lit(0).cast("long"))


def publish_exports_concurrently(spark: SparkSession, data_dir: str, target: str | None = None, writers: int = WRITERS) -> DataFrame:
    """Add the export files of ``data_dir`` to the published star by several writers at once; one row per file.

    The accepted records of a file are an extract of their own: all of them are published, or none if they fail a check
    of the load. Files are dealt to ``writers``, each of which publishes its files together and builds on
    the others' versions when they are first.
    """
    target = target or lasting_dir(spark, "exports", data_dir)
    files = spark.read.parquet(table_path(data_dir, "export_files"))
    records = typed_records(read_records(files)).where(F.size("reasons") == 0).select("file_id", *EXTRACT_COLUMNS)
    digests = files.select("file_id", F.sha2(F.concat(F.col("file_name").cast("binary"), "content"), 256).alias("extract"))
    lines = materialize(records, "accepted_records")
    verdicts = materialize(quality.loadable(lines, "file_id"), "verdicts")
    good = lines.join(verdicts.where("passed").join(digests, "file_id").select("file_id", "extract"), "file_id")
    good = materialize(good, "publishable_lines")
    share = F.pmod(F.xxhash64("extract"), F.lit(writers))

    def writer(mine: int):
        return lambda: add_lines(spark, data_dir, target, good.where(share == mine).drop("file_id"))

    run_all({str(mine): writer(mine) for mine in range(writers)}, max_workers=writers)
    amounts = good.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"), F.sum(F.round("sales", 2)).alias("ca"))
    out = files.select("file_id", "file_name").join(verdicts, "file_id", "left").join(amounts, "file_id", "left")
    return out.select(
        "file_id", "file_name", F.coalesce("passed", F.lit(True)).alias("published"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"), F.coalesce("ca", F.lit(0)).cast("decimal(28,2)").alias("ca"),
    )
