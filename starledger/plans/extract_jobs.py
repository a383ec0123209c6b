"""Jobs over a raw order-line extract stored as ``<data_dir>/order_extract.parquet``.

Each job takes a Spark session and the folder holding the extract and returns
a DataFrame; nothing is collected. Profiles and checks read the raw text
columns; dimension builds work on cleaned lines
(:func:`starledger.operators.cleaning.clean_lines`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.operators import behaviour, dependencies, profiling, quality, sketches, star
from starledger.operators.cleaning import clean_lines
from starledger.operators.keys import Cuts
from starledger.sources.warehouse import table_path
from starledger.sources.workdir import materialize

EXTRACT_TABLE = "order_extract"


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, EXTRACT_TABLE))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract of ``data_dir`` as clean lines (dates parsed, codes padded, exact money)."""
    return clean_lines(read_extract(spark, data_dir))


# ------------------------------------------------------------------ profiles


def grain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.grain_profile(read_extract(spark, data_dir))


def control_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.control_total(read_extract(spark, data_dir))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_shape(read_extract(spark, data_dir))


def postal_code_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.postal_code_length_histogram(read_extract(spark, data_dir))


def short_postal_code_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.short_postal_code_examples(read_extract(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(read_extract(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_row_count(read_extract(spark, data_dir))


def name_conflict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.name_conflict_counts(read_extract(spark, data_dir))


def conflicting_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.conflicting_product_names(read_extract(spark, data_dir))


def max_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.max_text_lengths(read_extract(spark, data_dir))


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.order_date_range(read_extract(spark, data_dir))


def loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.loss_profile(read_extract(spark, data_dir))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_frequencies(read_extract(spark, data_dir))


def sketch_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles, distinct and frequent values of every column, from one read of the extract."""
    return sketches.describe_sketches(sketches.sketch_columns(read_extract(spark, data_dir)))


def renamed_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.renamed_product_revenue(read_extract(spark, data_dir))


def shipping_delay_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.shipping_delay_by_mode(read_extract(spark, data_dir))


def late_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_order_lines(read_extract(spark, data_dir))


# -------------------------------------------------------------------- checks


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_required(read_extract(spark, data_dir))


def check_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_business_rules(read_extract(spark, data_dir))


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reconcile_revenue(read_extract(spark, data_dir))


def check_postal_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_postal_length(read_extract(spark, data_dir))


def check_text_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_text_widths(read_extract(spark, data_dir))


def check_ship_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_ship_before_order(read_extract(spark, data_dir))


def check_discount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_discount_range(read_extract(spark, data_dir))


def extract_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.extract_quality_report(read_extract(spark, data_dir))


def check_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-key gate on the customer and product dimensions built from the extract."""
    lines = read_lines(spark, data_dir)
    return quality.check_business_key(star.build_dim_customer(lines), star.build_dim_product(lines))


def lookup_dimensions(lines: DataFrame) -> tuple[DataFrame, DataFrame, Cuts]:
    """Date and region dimensions of ``lines``, stored once in the shared folder."""
    cuts = star.line_cuts(lines)
    dim_date = materialize(star.build_dim_date(lines, cuts), "dim_date")
    dim_region = materialize(star.build_dim_region(lines, cuts), "dim_region")
    return dim_date, dim_region, cuts


def check_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the extract finding no date or address in the dimensions built from it."""
    lines = read_lines(spark, data_dir)
    dim_date, dim_region, _ = lookup_dimensions(lines)
    return quality.lookup_misses(star.lookup_flags(lines, dim_date, dim_region))


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows built from the extract against its lines."""
    raw = read_extract(spark, data_dir)
    lines = clean_lines(raw)
    dim_date, dim_region, _ = lookup_dimensions(lines)
    return quality.check_row_count(raw, star.resolve_keys(lines, dim_date, dim_region))


# -------------------------------------------------------------------- builds


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_dim_date(read_lines(spark, data_dir))


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_dim_customer(read_lines(spark, data_dir))


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_dim_product(read_lines(spark, data_dir))


def build_dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_dim_region(read_lines(spark, data_dir))


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_lines(spark, data_dir)
    dim_date, dim_region, cuts = lookup_dimensions(lines)
    return star.build_fact_sales(lines, dim_date, dim_region, cuts)


def build_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated product dimension: the name that each product id had on a day."""
    raw = read_extract(spark, data_dir)
    return behaviour.product_history(raw, star.build_dim_product(raw))


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which descriptive columns of the extract determine which others, to choose keys and hierarchies."""
    measures = ("row_id", "sales", "quantity", "discount", "profit")
    raw = read_extract(spark, data_dir)
    return dependencies.discover_dependencies(raw, [c for c in raw.columns if c not in measures])
