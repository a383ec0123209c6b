"""Profiles of a raw order-line extract, each a distributed Spark job.

These answer the questions asked of a new extract before it is cleaned and
loaded: its shape and grain, missing values, duplicates, conflicting names,
text widths, date range, losses and value distributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.columns import exact_money, exact_ratio, parse_us_date
from starledger.operators.ordered import max_before
from starledger.operators.quality import duplicate_counts, keys_with_several_values
from starledger.schemas import CATEGORICAL_COLUMNS, PROFILED_TEXT_COLUMNS


def grain_profile(lines: DataFrame) -> DataFrame:
    """Lines, distinct orders and lines per order."""
    counts = lines.agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("order_id").alias("n_orders"))
    return counts.select(
        "n_lines",
        "n_orders",
        exact_ratio("n_lines", "n_orders", 2, dtype="decimal(10,2)").alias("lines_per_order"),
    )


def control_total(lines: DataFrame, sales: str = "sales") -> DataFrame:
    """Revenue summed exactly over all lines, rounded to cents only after summing."""
    s = exact_money(sales)
    return lines.agg(
        F.round(F.sum(s), 2).cast("decimal(28,2)").alias("source_total"),
        F.count(s).alias("n_lines"),
    )


def profile_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark SQL type, row count and column count."""
    columns = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    n_columns = len(df.schema.fields)
    return (
        df.agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.explode(F.array(*columns)).alias("_c"), "n_rows")
        .select("_c.position", "_c.column_name", "_c.data_type", "n_rows", F.lit(n_columns).alias("n_columns"))
    )


def length_histogram(df: DataFrame, column: str, out_col: str = "length") -> DataFrame:
    """Rows per character length of ``column`` (cast to text); nulls form one row."""
    return (
        df.groupBy(F.length(F.col(column).cast("string")).cast("int").alias(out_col))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.desc("n_rows"), F.asc_nulls_last(out_col))
    )


def postal_code_length_histogram(lines: DataFrame) -> DataFrame:
    """Lines per character length of the raw postal code; null codes form one row."""
    return length_histogram(lines, "postal_code", "code_length")


def first_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` lines in file order (a sorted top-n, not a scan of one partition)."""
    return lines.orderBy("row_id").limit(n)


def short_postal_code_examples(lines: DataFrame, length: int = 4, n: int = 10) -> DataFrame:
    """The first ``n`` (state, city, code) groups in file order whose raw code has ``length`` characters."""
    return (
        lines.where(F.length("postal_code") == length)
        .groupBy("state", "city", "postal_code")
        .agg(F.min("row_id").alias("first_row_id"))
        .orderBy("first_row_id")
        .limit(n)
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Null count of every column, most missing first (blank strings are not null)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n_null")) for c in df.columns]
    return (
        agg.select(F.explode(F.array(*pairs)).alias("_p"))
        .select("_p.column_name", "_p.n_null")
        .orderBy(F.desc("n_null"), "column_name")
    )


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Surplus copies of whole lines: all 21 columns equal, nulls equal to nulls."""
    return duplicate_counts(df)


def name_conflict_counts(lines: DataFrame) -> DataFrame:
    """Customer ids and product ids carrying two or more distinct non-null names."""
    parts = [
        keys_with_several_values(lines, key, attr).select(
            F.lit(key).alias("key_column"), F.lit(attr).alias("attribute"), "n_keys"
        )
        for key, attr in (("customer_id", "customer_name"), ("product_id", "product_name"))
    ]
    return parts[0].unionByName(parts[1])


def conflicting_values(df: DataFrame, key: str, attr: str, n: int = 20) -> DataFrame:
    """The first ``n`` distinct (key, value) pairs behind keys carrying several non-null values."""
    pairs = df.where(F.col(key).isNotNull() & F.col(attr).isNotNull()).select(key, attr).distinct()
    several = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return pairs.join(several.select(key), key, "left_semi").orderBy(key, attr).limit(n)


def conflicting_product_names(lines: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` distinct (product_id, product_name) pairs behind ids with several names."""
    return conflicting_values(lines, "product_id", "product_name", n)


def max_text_lengths(lines: DataFrame, columns: list[str] = PROFILED_TEXT_COLUMNS) -> DataFrame:
    """Longest value in characters of each text column; null when a column is all null."""
    agg = lines.agg(*[F.max(F.length(c)).alias(c) for c in columns])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("max_length")) for c in columns]
    return agg.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.column_name", "_p.max_length")


def date_range(lines: DataFrame, column: str = "order_date", prefix: str = "order") -> DataFrame:
    """First and last date of a raw ``M/d/yyyy`` text column (padded or not); nulls ignored."""
    d = parse_us_date(column)
    return lines.agg(F.min(d).alias(f"first_{prefix}_date"), F.max(d).alias(f"last_{prefix}_date"))


def order_date_range(lines: DataFrame) -> DataFrame:
    """First and last order date."""
    return date_range(lines, "order_date", "order")


def loss_profile(lines: DataFrame) -> DataFrame:
    """Loss-making lines and their share of lines and of revenue, to one decimal."""
    sales = exact_money("sales")
    loss = exact_money("profit") < 0
    agg = lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(loss).alias("n_loss_lines"),
        F.coalesce(F.sum(F.when(loss, sales)), F.lit(0)).alias("_loss_sales"),
        F.sum(sales).alias("_sales"),
    )
    return agg.select(
        "n_lines",
        "n_loss_lines",
        exact_ratio("n_loss_lines", "n_lines", 1, 100, "decimal(10,1)").alias("loss_line_pct"),
        exact_ratio("_loss_sales", "_sales", 1, 100, "decimal(10,1)").alias("loss_revenue_pct"),
    )


def value_frequencies(lines: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Lines per value of each categorical column, most common first; null is a value.

    The columns are unpivoted into (column_name, value) pairs so that one
    aggregation (partial, map-side) counts all of them.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return (
        lines.select(F.explode(pairs).alias("_p"))
        .groupBy("_p.column_name", "_p.value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy("column_name", F.desc("n_rows"), F.asc_nulls_last("value"))
    )


def renamed_product_revenue(lines: DataFrame) -> DataFrame:
    """Revenue the first-name rule moves away from the names actually sold.

    For each product id with two or more distinct non-null names:
    ``first_name`` is the name on its first line in file order, and the lines
    (and cents-rounded revenue) under any other name are "shifted". Lines are
    first reduced to one row per (id, name); the window over an id then only
    sees its few names.
    """
    cents = F.round(exact_money("sales"), 2)
    per_name = lines.where(F.col("product_id").isNotNull()).groupBy("product_id", "product_name").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(cents).alias("_rev"),
        F.min("row_id").alias("_first_row"),
    )
    by_id = Window.partitionBy("product_id")
    named = per_name.select(
        "*",
        F.min_by("product_name", "_first_row").over(by_id).alias("first_name"),
        F.count("product_name").over(by_id).alias("n_names"),
    ).where(F.col("n_names") >= 2)
    shifted = ~F.col("product_name").eqNullSafe(F.col("first_name"))
    return named.groupBy("product_id", "first_name", "n_names").agg(
        F.coalesce(F.sum(F.when(shifted, F.col("_lines"))), F.lit(0)).cast("bigint").alias("shifted_lines"),
        F.coalesce(F.sum(F.when(shifted, F.col("_rev"))), F.lit(0)).cast("decimal(22,2)").alias("shifted_revenue"),
    ).select("product_id", "first_name", F.col("n_names").cast("bigint").alias("n_names"), "shifted_lines", "shifted_revenue")


def shipping_delay_by_mode(lines: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode (a null mode is its own group).

    ``n_dated`` counts lines whose two dates both parse; the mean delay is
    exact and rounded once to two decimals; lines shipped before they were
    ordered are counted, not dropped.
    """
    delay = F.datediff(parse_us_date("ship_date"), parse_us_date("order_date"))
    return (
        lines.groupBy("ship_mode")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(delay).alias("n_dated"),
            F.sum(delay).alias("_days"),
            F.max(delay).cast("int").alias("max_delay_days"),
            F.count_if(delay < 0).alias("n_shipped_before_order"),
        )
        .select(
            "ship_mode",
            "n_lines",
            "n_dated",
            exact_ratio("_days", "n_dated", 2, dtype="decimal(10,2)").alias("avg_delay_days"),
            "max_delay_days",
            "n_shipped_before_order",
        )
        .orderBy(F.asc_nulls_last("ship_mode"))
    )


def late_order_lines(lines: DataFrame) -> DataFrame:
    """Lines that arrived late: in file order, after a line with a later order date.

    Per (year, month) of the order date: lines, late lines, their revenue
    (cents per line) and their share of the month's lines. These are the
    lines that change a monthly figure after it was first reported.
    """
    dated = lines.select("row_id", parse_us_date("order_date").alias("d"), F.round(exact_money("sales"), 2).alias("c"))
    flagged = max_before(dated, "row_id", "d", "_latest_before").withColumn(
        "_late", F.coalesce(F.col("d") < F.col("_latest_before"), F.lit(False))
    )
    grouped = (
        flagged.where(F.col("d").isNotNull())
        .groupBy(F.year("d").alias("year"), F.month("d").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if("_late").alias("n_late_lines"),
            F.coalesce(F.sum(F.when(F.col("_late"), F.col("c"))), F.lit(0)).cast("decimal(22,2)").alias("late_revenue"),
        )
    )
    return grouped.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "n_lines",
        "n_late_lines",
        "late_revenue",
        exact_ratio("n_late_lines", "n_lines", 2, 100, "decimal(10,2)").alias("late_line_pct"),
    ).orderBy("year", "month")
