"""Jobs that write: clean the extract, load the star, publish report tables.

Outputs go to an explicit path, or, when none is given, to a fresh folder
under the session's shared ``spark.checkpoint.dir``. Each job returns what it
wrote, read back from storage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import quality, reports, star
from starledger.operators.cleaning import clean_lines, cleaning_violations
from starledger.operators.parallel import run_all
from starledger.plans.extract_jobs import read_extract
from starledger.schemas import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, not_null_columns
from starledger.sources.extract import read_clean_csv, read_raw_csv, write_clean_csv
from starledger.sources.export_files import read_records, typed_records
from starledger.sources.warehouse import Warehouse, read_star, table_path
from starledger.sources.workdir import materialize, new_work_dir


class DataQualityError(ValueError):
    """A gate rejected the data; nothing was published."""


# ------------------------------------------------------------------ cleaning


def refuse_unclean(raw: DataFrame) -> None:
    """Fail if a non-null order or ship date does not parse as ``M/d/yyyy`` or a padded postal code does not have five characters."""
    v = cleaning_violations(raw).first()
    problems = {k: v[k] for k in ("bad_order_date", "bad_ship_date", "bad_postal_code") if v[k]}
    if problems:
        raise DataQualityError(f"extract rejected by the cleaning checks: {problems}")


def clean_to_csv(raw: DataFrame, target: str) -> None:
    """Clean raw lines and write them as UTF-8 CSV at ``target``; nothing is written if :func:`refuse_unclean` fails."""
    refuse_unclean(raw)
    write_clean_csv(clean_lines(raw), target)


def clean_raw_csv(spark: SparkSession, raw_path: str, target: str) -> DataFrame:
    """Clean a Latin-1 raw CSV export into a UTF-8 clean CSV; returns the clean lines."""
    clean_to_csv(read_raw_csv(spark, raw_path), target)
    return read_clean_csv(spark, target)


def clean_extract(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean the extract table of ``data_dir`` into a clean CSV; returns it read back."""
    target = target or f"{new_work_dir(spark, 'clean_extract')}/order_lines_clean.csv"
    clean_to_csv(read_extract(spark, data_dir), target)
    return read_clean_csv(spark, target)


def ingest_export_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Turn the export files of ``data_dir`` into one clean extract at ``target``; returns its lines.

    ``target`` gets two tables: ``order_lines`` with the lines and their file, and ``rejected`` with each
    unreadable record as text, its file and the columns at fault (``record``: it has more or fewer fields than the header).
    """
    target = target or new_work_dir(spark, "ingest_export_files")
    records = materialize(typed_records(read_records(spark.read.parquet(table_path(data_dir, "export_files")))), "records")
    rejected = F.size("reasons") > 0
    records.where(rejected).select("file_id", "reasons", "record.*").write.parquet(table_path(target, "rejected"))
    records.where(~rejected).drop("reasons", "record").write.parquet(table_path(target, "order_lines"))
    return spark.read.parquet(table_path(target, "order_lines"))


# ---------------------------------------------------------------------- load


@dataclass
class LoadOutcome:
    version: str
    published: bool
    checks: DataFrame


def load_checks(lines: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The 29 gates of a load, evaluated together over the written tables.

    All counts of lines come from one scan of the lines, and all counts of fact rows from one scan of the
    fact; only key uniqueness needs its own grouping. Five gates hold the star to its NOT NULL
    declarations: a line without profit, for instance, rejects the load.
    """
    line_level = lines.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in REQUIRED_COLUMNS],
        F.count_if(F.col("sales") < 0).alias("neg_sales"),
        F.count(F.lit(1)).alias("n"),
    )
    entries = [("required_not_null", "order_extract", c, F.col(f"null_{c}")) for c in REQUIRED_COLUMNS]
    entries += [("sales_not_negative", "fact_sales", "sales_amount", F.col("neg_sales")), ("row_count", "fact_sales", "*", -F.col("n"))]
    parts = [(line_level, entries)]

    fact_level, large = quality.fact_counts(
        tables,
        no_date=F.count_if(F.col("date_id").isNull()),
        no_region=F.count_if(F.col("region_id").isNull()),
        bad_quantity=F.count_if(F.col("quantity") <= 0),
        with_null=F.count_if(quality.any_null(not_null_columns("fact_sales"))),
    )
    entries = [
        ("lookup", "fact_sales", "date_id", F.col("no_date")),
        ("lookup", "fact_sales", "region_id", F.col("no_region")),
        ("quantity_positive", "fact_sales", "quantity", F.col("bad_quantity")),
        ("row_count", "fact_sales", "*", F.col("n")),
        ("not_null", "fact_sales", "*", F.col("with_null")),
    ]
    parts.append((fact_level, entries + [("foreign_key", "fact_sales", fk, F.col(fk)) for fk in FOREIGN_KEYS if fk not in large]))
    for fk in large:
        dim_t, pk = FOREIGN_KEYS[fk]
        parts.append((quality.fk_orphan_count(tables["fact_sales"], fk, tables[dim_t], pk), [("foreign_key", "fact_sales", fk, F.col("n"))]))

    for table, key in (("dim_customer", "customer_id"), ("dim_product", "product_id")):
        parts.append((quality.shared_key_rows(tables[table], key), [("business_key", table, key, F.col("n_rows"))]))
    for table, key in quality.UNIQUE_KEYS:
        parts.append((quality.duplicated_key_values(tables[table], key), [("unique_key", table, key, F.col("n"))]))
    parts += [(quality.null_rows(tables[table], table), [("not_null", table, "*", F.col("n_rows_with_null"))]) for table in tables if table != "fact_sales"]
    return quality.labelled("check", parts)


def load_star(spark: SparkSession, clean_path: str, warehouse_root: str, fmt: str = "csv") -> LoadOutcome:
    """Full refresh of the star from a clean extract, published only if every gate passes.

    The clean lines are first staged as Parquet inside the new version, which
    cuts the lineage of everything after it; each dimension is written and
    read back before the fact looks keys up in it. All gates are evaluated,
    their rows are written next to the version, and the version is published
    only when all of them pass. A rejected load leaves the previously
    published version in place.
    """
    try:
        source = read_clean_csv(spark, clean_path) if fmt == "csv" else spark.read.parquet(clean_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise FileNotFoundError(f"clean extract not found: {clean_path}") from exc
        raise
    wh = Warehouse(spark, warehouse_root)
    version = wh.new_version()
    lines = wh.write_table(version, "_lines", source)
    tables = star.build_star(lines, lambda df, name: wh.write_table(version, name, df))
    checks = wh.write_table(version, "_checks", load_checks(lines, tables))
    failed = checks.where(~F.col("passed")).count()
    if failed == 0:
        wh.publish(version)
    return LoadOutcome(version=version, published=failed == 0, checks=checks)


def load_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean the extract of ``data_dir`` and load it into the versioned star at ``target``; returns the gate rows."""
    work = new_work_dir(spark, "load_warehouse")
    clean_path = f"{work}/order_lines_clean.csv"
    clean_to_csv(read_extract(spark, data_dir), clean_path)
    return load_star(spark, clean_path, target or f"{work}/warehouse").checks


def extract_to_region_category_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the extract of ``data_dir``, publish the star at ``target``, then report per region and category.

    An extract that fails a gate is not published, and its report has no rows.
    """
    work = new_work_dir(spark, "extract_to_region_category_report")
    clean_path = f"{work}/order_lines_clean.csv"
    clean_to_csv(read_extract(spark, data_dir), clean_path)
    root = target or f"{work}/warehouse"
    if not load_star(spark, clean_path, root).published:
        return spark.createDataFrame([], "region string, category string, ca decimal(22,2), marge decimal(22,2)")
    s = Warehouse(spark, root).read_published()
    return reports.sales_by_region_category(s["fact_sales"], s["dim_region"], s["dim_product"])


def repair_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Repair the star of ``data_dir`` into a new version at ``target``; returns the fact rows that are kept.

    Fact rows that break a rule go to the version's ``_quarantine`` table with all their reasons, copies go,
    and each dimension key stays once. The version is published only if its tests pass; until then,
    readers of ``target`` see the version before.
    """
    damaged = read_star(spark, data_dir)
    warehouse = Warehouse(spark, target or new_work_dir(spark, "repair_warehouse"))
    version = warehouse.new_version()
    repaired = {
        t: warehouse.write_table(version, t, damaged[t].where(F.col(key).isNotNull()).dropDuplicates([key])) for t, key in PRIMARY_KEYS.items() if t != "fact_sales"
    }
    judged = materialize(quality.fact_faults(damaged["fact_sales"].dropDuplicates(["sales_id"]), repaired), "judged_rows")
    faulty = F.size("reasons") > 0
    warehouse.write_table(version, "_quarantine", judged.where(faulty))
    repaired["fact_sales"] = warehouse.write_table(version, "fact_sales", judged.where(~faulty).drop("reasons"))
    tests = quality.warehouse_test_suite(repaired, repaired["fact_sales"]).where("test <> 'lines_per_order'")
    failed = warehouse.write_table(version, "_checks", tests).where("not passed").collect()
    if failed:
        raise DataQualityError(f"the repaired star still fails, nothing published: {failed}")
    warehouse.publish(version)
    return repaired["fact_sales"]


# ------------------------------------------------------------ report tables


def publish_reports(star_tables: dict[str, DataFrame], target: str) -> str:
    """Write each standard report as its own table of a new version under ``target``.

    The reports are independent, so their jobs run side by side. The version
    is published only after every table is written, so readers see either
    the previous complete set of reports or the new one.
    """
    spark = next(iter(star_tables.values())).sparkSession
    wh = Warehouse(spark, target)
    version = wh.new_version()

    def write(name: str, df: DataFrame) -> Callable[[], DataFrame]:
        return lambda: wh.write_table(version, name, df)

    run_all({name: write(name, df) for name, df in reports.standard_reports(star_tables).items()})
    wh.publish(version)
    return version


def publish_report_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the ten standard reports on the star of ``data_dir`` and publish them as tables.

    Returns one row per published table: its name, path and row count (read
    back from storage).
    """
    target = target or new_work_dir(spark, "report_tables")
    publish_reports(read_star(spark, data_dir), target)
    folder = Warehouse(spark, target).published_dir()
    parts = [
        spark.read.parquet(table_path(folder, name)).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("report"), F.lit(table_path(folder, name)).alias("path"), "n_rows"
        )
        for name in reports.STANDARD_REPORTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
