"""Data-quality checks on the order-line extract and on the star schema.

Each check returns a small DataFrame of counts; only these counts ever reach
the Spark driver. Row-level checks on one table are fused into a single
aggregate (one scan), and several checks are combined with ``unionByName`` so
that a whole scorecard is one Spark job.

Severity: a *gate* stops a load, a *test* fails the integrity suite, a
*report* is only informative.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.columns import exact_money, exact_ratio, pad_postal_code, parse_us_date
from starledger.operators.joins import is_small, sized_broadcast
from starledger.sources.workdir import materialize
from starledger.schemas import (
    FACT_REQUIRED_COLUMNS,
    FOREIGN_KEYS,
    LOADED_COLUMNS,
    POSTAL_CODE_WIDTH,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    STAR_TABLES,
    TEXT_WIDTHS,
    not_null_columns,
)


def _stack(one_row: DataFrame, entries: list[tuple[dict[str, Column], Column]]) -> DataFrame:
    """Turn one aggregate row into several rows: one per (labels, value) entry."""
    structs = [
        F.struct(*[v.alias(k) for k, v in labels.items()], value.cast("bigint").alias("_v"))
        for labels, value in entries
    ]
    return one_row.select(F.explode(F.array(*structs)).alias("_e")).select("_e.*")


def _lit_labels(**labels: str | int) -> dict[str, Column]:
    return {k: F.lit(v) for k, v in labels.items()}


# ---------------------------------------------------------------- extract gates


def check_required(lines: DataFrame, columns: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Gate: null count of each required extract column (an empty string is not null)."""
    agg = lines.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = _stack(agg, [(_lit_labels(column_name=c), F.col(c)) for c in columns])
    return rows.select("column_name", F.col("_v").alias("n_null"), (F.col("_v") == 0).alias("passed"))


def shared_key_rows(dim: DataFrame, key: str) -> DataFrame:
    """One row: the number of rows whose ``key`` value is shared with another row."""
    return (
        dim.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_rows"))
    )


def check_business_key(dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Gate: dimension rows sharing their business key with another row (null is a value)."""
    parts = [
        shared_key_rows(dim, key).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "n_rows")
        for table, dim, key in (
            ("dim_customer", dim_customer, "customer_id"),
            ("dim_product", dim_product, "product_id"),
        )
    ]
    out = parts[0].unionByName(parts[1])
    return out.withColumn("passed", F.col("n_rows") == 0)


def lookup_misses(flagged: DataFrame) -> DataFrame:
    """One row: lines without a date key, without a region key, and with either.

    ``flagged`` has one row per line with ``has_date`` and ``has_region``
    (see :func:`starledger.operators.star.lookup_flags`).
    """
    no_date = ~F.col("has_date")
    no_region = ~F.col("has_region")
    return flagged.agg(
        F.count_if(no_date).alias("n_no_date"),
        F.count_if(no_region).alias("n_no_region"),
        F.count_if(no_date | no_region).alias("n_unmatched"),
    ).withColumn("passed", F.col("n_unmatched") == 0)


def check_business_rules(lines: DataFrame, sales: str = "sales", quantity: str = "quantity") -> DataFrame:
    """Gate: lines with quantity <= 0 and lines with negative unrounded revenue, separately."""
    agg = lines.agg(
        F.count_if(F.col(quantity) <= 0).alias("q"),
        F.count_if(exact_money(sales) < 0).alias("s"),
    )
    rows = _stack(
        agg,
        [
            (_lit_labels(rule="quantity_positive"), F.col("q")),
            (_lit_labels(rule="sales_not_negative"), F.col("s")),
        ],
    )
    return rows.select("rule", F.col("_v").alias("violations"), (F.col("_v") == 0).alias("passed"))


def row_counts(source: DataFrame, fact: DataFrame) -> DataFrame:
    """One row with ``n_source`` and ``n_fact``, from a single aggregate over both tables."""
    sides = source.select(F.lit(True).alias("_src")).unionByName(fact.select(F.lit(False).alias("_src")))
    return sides.agg(
        F.count_if(F.col("_src")).alias("n_source"),
        F.count_if(~F.col("_src")).alias("n_fact"),
    )


def check_row_count(source: DataFrame, fact: DataFrame) -> DataFrame:
    """Gate: the fact has exactly one row per source line."""
    return row_counts(source, fact).withColumn("passed", F.col("n_source") == F.col("n_fact"))


def reconcile_revenue(lines: DataFrame, sales: str = "sales", tolerance: Decimal | None = None) -> DataFrame:
    """Report: source total against the total of per-line amounts rounded to cents.

    With a ``tolerance`` it becomes a gate: a ``passed`` column tells whether
    the absolute difference stays within it.
    """
    exact = exact_money(sales)
    agg = lines.agg(
        F.sum(exact).alias("_src"),
        F.sum(F.round(exact, 2)).alias("_wh"),
    )
    src = F.round(F.col("_src"), 2).cast("decimal(28,2)")
    wh = F.round(F.col("_wh"), 2).cast("decimal(28,2)")
    out = agg.select(
        src.alias("source_total"), wh.alias("warehouse_total"), (wh - src).cast("decimal(28,2)").alias("difference")
    )
    if tolerance is not None:
        out = out.withColumn("passed", F.abs(F.col("difference")) <= F.lit(Decimal(str(tolerance))))
    return out


def check_postal_length(lines: DataFrame, n: int = POSTAL_CODE_WIDTH) -> DataFrame:
    """Cleaning gate: padded, non-null postal codes that are not exactly ``n`` characters."""
    padded = pad_postal_code("postal_code", n)
    return lines.agg(
        F.count_if(padded.isNotNull()).alias("n_checked"),
        F.count_if(padded.isNotNull() & (F.length(padded) != n)).alias("n_bad"),
    ).withColumn("passed", F.col("n_bad") == 0)


def check_text_widths(lines: DataFrame, widths: dict[str, int] = TEXT_WIDTHS) -> DataFrame:
    """Gate: values longer (in characters) than the width declared for their column."""

    def value(c: str) -> Column:
        return pad_postal_code(c) if c == "postal_code" else F.col(c)

    agg = lines.agg(*[F.count_if(F.length(value(c)) > w).alias(c) for c, w in widths.items()])
    rows = _stack(agg, [(_lit_labels(column_name=c, width=w), F.col(c)) for c, w in widths.items()])
    return rows.select(
        "column_name",
        F.col("width").cast("int").alias("width"),
        F.col("_v").alias("n_too_long"),
        (F.col("_v") == 0).alias("passed"),
    )


def ship_before_order(order_date: Column, ship_date: Column) -> Column:
    return ship_date < order_date


def check_ship_before_order(lines: DataFrame) -> DataFrame:
    """Report: lines shipped strictly before they were ordered (raw text dates)."""
    return lines.agg(
        F.count_if(ship_before_order(parse_us_date("order_date"), parse_us_date("ship_date"))).alias("n_lines")
    )


def check_discount_range(lines: DataFrame, lo: float = 0, hi: float = 1) -> DataFrame:
    """Report: non-null discounts outside the closed range [lo, hi]."""
    d = exact_money("discount")
    lo_d, hi_d = F.lit(Decimal(str(lo))), F.lit(Decimal(str(hi)))
    return lines.agg(F.count_if((d < lo_d) | (d > hi_d)).alias("n_lines"))


def extract_quality_report(raw: DataFrame) -> DataFrame:
    """Scorecard of every check on the raw extract, gates and reports, in one job.

    Row-level checks share one scan and one aggregate; duplicate lines and
    name conflicts need their own grouping. The parts are unioned, so a
    single action computes all fifteen rows.
    """
    padded = pad_postal_code("postal_code")
    order_d, ship_d = parse_us_date("order_date"), parse_us_date("ship_date")
    disc = exact_money("discount")
    row_level = raw.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in REQUIRED_COLUMNS],
        F.count_if(F.col("quantity") <= 0).alias("quantity_positive"),
        F.count_if(exact_money("sales") < 0).alias("sales_not_negative"),
        F.count_if(padded.isNotNull() & (F.length(padded) != POSTAL_CODE_WIDTH)).alias("postal_length"),
        F.count_if(ship_before_order(order_d, ship_d)).alias("ship_before_order"),
        F.count_if((disc < 0) | (disc > 1)).alias("discount_range"),
    )
    entries = [
        (_lit_labels(check="required_not_null", column_name=c, severity="gate"), F.col(f"null_{c}"))
        for c in REQUIRED_COLUMNS
    ]
    entries += [
        (_lit_labels(check="quantity_positive", column_name="quantity", severity="gate"), F.col("quantity_positive")),
        (_lit_labels(check="sales_not_negative", column_name="sales", severity="gate"), F.col("sales_not_negative")),
        (_lit_labels(check="postal_length", column_name="postal_code", severity="gate"), F.col("postal_length")),
        (_lit_labels(check="ship_before_order", column_name="ship_date", severity="report"), F.col("ship_before_order")),
        (_lit_labels(check="discount_range", column_name="discount", severity="report"), F.col("discount_range")),
    ]
    parts = [_stack(row_level, entries)]

    dup = duplicate_counts(raw).select(
        F.lit("duplicate_lines").alias("check"),
        F.lit("*").alias("column_name"),
        F.lit("report").alias("severity"),
        F.col("n_duplicates").alias("_v"),
    )
    parts.append(dup)
    for key, attr in (("customer_id", "customer_name"), ("product_id", "product_name")):
        name = "customer_name_conflicts" if key == "customer_id" else "product_name_conflicts"
        parts.append(
            keys_with_several_values(raw, key, attr).select(
                F.lit(name).alias("check"),
                F.lit(attr).alias("column_name"),
                F.lit("report").alias("severity"),
                F.col("n_keys").alias("_v"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "check", "column_name", "severity", F.col("_v").alias("violations"), (F.col("_v") == 0).alias("passed")
    )


def duplicate_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row: all rows, distinct rows (nulls equal nulls) and surplus copies.

    Whole rows are wide, so they are not shuffled wholesale: rows are first
    counted per 64-bit hash of all their columns (an 8-byte key, combined
    map-side). Only rows whose hash occurs more than once can be copies; just
    those are grouped on their full contents to count exact copies, so a hash
    collision costs a comparison, never a wrong answer.
    """
    cols = cols or df.columns
    row_hash = F.xxhash64(*[F.col(c) for c in cols])
    # The hash is kept out of any projection that also carries the columns, so
    # the optimizer never relates it to every renaming of them.
    per_hash = df.select(row_hash.alias("_h")).groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
    candidates = per_hash.where(F.col("_n") > 1).select("_h")
    copies = (
        df.select(*cols)
        .join(candidates, row_hash == candidates["_h"], "left_semi")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_c"))
        .where(F.col("_c") > 1)
    )
    parts = per_hash.select(F.col("_n").alias("rows"), F.lit(0).cast("bigint").alias("surplus")).unionByName(
        copies.select(F.lit(0).cast("bigint").alias("rows"), (F.col("_c") - 1).alias("surplus"))
    )
    totals = parts.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("surplus"), F.lit(0)).cast("bigint").alias("n_duplicates"),
    )
    return totals.select("n_rows", (F.col("n_rows") - F.col("n_duplicates")).alias("n_distinct"), "n_duplicates")


def keys_with_several_values(df: DataFrame, key: str, attr: str) -> DataFrame:
    """One row: non-null ``key`` values carrying two or more distinct non-null ``attr`` values."""
    per_key = (
        df.where(F.col(key).isNotNull() & F.col(attr).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(attr).alias("_n"))
    )
    return per_key.agg(F.count_if(F.col("_n") > 1).alias("n_keys"))


# ----------------------------------------------------------- star integrity


def duplicated_key_values(df: DataFrame, key: str) -> DataFrame:
    """One row: the number of distinct ``key`` values present in more than one row."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("n"))
    )


UNIQUE_KEYS = [
    ("dim_date", "date_id"),
    ("dim_date", "full_date"),
    ("dim_customer", "customer_id"),
    ("dim_product", "product_id"),
    ("dim_region", "region_id"),
    ("fact_sales", "sales_id"),
]


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_keys(star: dict[str, DataFrame], keys: list[tuple[str, str]] = UNIQUE_KEYS) -> DataFrame:
    """Duplicated key values of each primary key and of the calendar date."""
    parts = [
        duplicated_key_values(star[t], k).select(
            F.lit(t).alias("table_name"), F.lit(k).alias("column_name"), F.col("n").alias("n_duplicated_keys")
        )
        for t, k in keys
    ]
    return _union_all(parts).withColumn("passed", F.col("n_duplicated_keys") == 0)


def orphan_keys(fact: DataFrame, fk: str, dim: DataFrame, pk: str) -> DataFrame:
    """Fact key values (null included) with no dimension row, with their fact row counts.

    A small dimension's keys are broadcast and the fact is filtered in place
    (an anti join needs no shuffle then). Otherwise the fact is first reduced
    to one row per key value, so a hot key costs one row per task, and only
    that reduced set meets the dimension in a shuffle join.
    """
    # An anti join never multiplies rows, so a key listed twice needs no dedupe.
    keys = dim.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull())
    if is_small(keys):
        unmatched = fact.select(fk).join(F.broadcast(keys), fk, "left_anti")
        return unmatched.groupBy(fk).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = fact.groupBy(fk).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.join(keys, fk, "left_anti")


def fk_orphan_count(fact: DataFrame, fk: str, dim: DataFrame, pk: str) -> DataFrame:
    """One row: fact rows whose ``fk`` is null or matches no ``pk`` of ``dim``."""
    return orphan_keys(fact, fk, dim, pk).agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n"))


def check_foreign_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Orphan fact rows for each of the four foreign keys; those to small dimensions share one scan."""
    rows, large = fact_counts(star)
    labels = {fk: _lit_labels(column_name=fk, dim_table=dim_t) for fk, (dim_t, _) in FOREIGN_KEYS.items()}
    parts = [_stack(rows, [(labels[fk], F.col(fk)) for fk in labels if fk not in large])] if len(large) < len(labels) else []
    parts += [_stack(fk_orphan_count(star["fact_sales"], fk, star[FOREIGN_KEYS[fk][0]], FOREIGN_KEYS[fk][1]), [(labels[fk], F.col("n"))]) for fk in large]
    return _union_all(parts).withColumnRenamed("_v", "n_orphans").withColumn("passed", F.col("n_orphans") == 0)


def any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def null_rows(df: DataFrame, table: str) -> DataFrame:
    """One row: rows of ``df`` with a null in a column that star table ``table`` declares NOT NULL."""
    return df.agg(F.count_if(any_null(not_null_columns(table))).alias("n_rows_with_null"))


def check_not_null(star: dict[str, DataFrame]) -> DataFrame:
    """Rows of each star table with a null in a column declared NOT NULL."""
    parts = [
        null_rows(star[t], t).select(F.lit(t).alias("table_name"), "n_rows_with_null")
        for t in STAR_TABLES
    ]
    return _union_all(parts).withColumn("passed", F.col("n_rows_with_null") == 0)


def lines_per_order(fact: DataFrame) -> DataFrame:
    """One row: fact rows and distinct non-null order ids."""
    return fact.agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("order_id").alias("n_orders"))


def within(n: Column, d: Column, lo: float, hi: float) -> Column:
    """``lo <= n / d <= hi`` decided exactly; false when ``d`` is zero."""
    n_dec = n.cast("decimal(30,0)")
    d_dec = d.cast("decimal(30,0)")
    lo_d, hi_d = F.lit(Decimal(str(lo))), F.lit(Decimal(str(hi)))
    return F.coalesce((d > 0) & (n_dec >= lo_d * d_dec) & (n_dec <= hi_d * d_dec), F.lit(False))


def check_lines_per_order(fact: DataFrame, lo: float = 1.5, hi: float = 2.5) -> DataFrame:
    """Test: rows per distinct order lie within [lo, hi]."""
    counts = lines_per_order(fact)
    return counts.select(
        "n_lines",
        "n_orders",
        exact_ratio("n_lines", "n_orders", 4, dtype="decimal(20,4)").alias("ratio"),
        within(F.col("n_lines"), F.col("n_orders"), lo, hi).alias("passed"),
    )


DIMENSION_LABELS = {
    "dim_date": ("date_id", "full_date"),
    "dim_customer": ("customer_id", "customer_name"),
    "dim_product": ("product_id", "product_name"),
    "dim_region": ("region_id", "city"),
}


def duplicated_key_rows(star: dict[str, DataFrame]) -> DataFrame:
    """Every dimension row whose key value is shared with another row, for repair."""
    parts = []
    for table, (key, label) in DIMENSION_LABELS.items():
        dim = star[table]
        shared = (
            dim.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1)
            .withColumnRenamed(key, "_k")
        )
        # ``shared`` is an aggregate: adaptive execution measures it at run time
        # and broadcasts it when small, without computing it twice.
        rows = dim.join(shared, dim[key].eqNullSafe(F.col("_k")))
        parts.append(
            rows.select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                "n_copies",
                F.col(label).cast("string").alias("label"),
            )
        )
    return _union_all(parts)


def orphan_fact_rows(star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with at least one null or unmatched dimension key, flagged per key.

    The orphan key values of all four foreign keys are found first on the
    per-key reduced fact and stored once as one small table (normally a
    handful of values). After a size check that table is broadcast, and the
    fact is flagged in a single pass with no shuffle of its rows.
    """
    fact = star["fact_sales"]
    bad = _union_all(
        [
            orphan_keys(fact, fk, star[dim_t], pk)
            .where(F.col(fk).isNotNull())
            .select(F.lit(fk).alias("_fk"), F.col(fk).cast("string").alias("_key"))
            for fk, (dim_t, pk) in FOREIGN_KEYS.items()
        ]
    )
    bad = materialize(bad, "orphan_keys")
    small = is_small(bad)
    flagged = fact.select("sales_id", "order_id", *FOREIGN_KEYS.keys())
    flags = []
    for fk in FOREIGN_KEYS:
        flag = f"bad_{fk.removesuffix('_id')}"
        keys = bad.where(F.col("_fk") == fk).select(F.col("_key").alias(f"_bad_{fk}"), F.lit(True).alias(f"_hit_{fk}"))
        keys = F.broadcast(keys) if small else keys
        flagged = flagged.join(keys, flagged[fk].cast("string") == F.col(f"_bad_{fk}"), "left")
        flagged = flagged.withColumn(flag, F.col(fk).isNull() | F.col(f"_hit_{fk}").isNotNull())
        flags.append(flag)
    cond = F.lit(False)
    for f in flags:
        cond = cond | F.col(f)
    return flagged.where(cond).select("sales_id", "order_id", *flags)


def fact_counts(star: dict[str, DataFrame], **counts: Column) -> tuple[DataFrame, list[str]]:
    """One row of ``counts`` over the fact, its number of rows (``n``) and its orphans per foreign key, from one scan.

    The keys of small dimensions are broadcast and looked up in place. Foreign keys
    to larger ones are returned by name, for :func:`fk_orphan_count`.
    """
    fact, large = star["fact_sales"], []
    for fk, (dim_t, pk) in FOREIGN_KEYS.items():
        keys = star[dim_t].select(F.col(pk).alias(f"_key_{fk}")).where(F.col(f"_key_{fk}").isNotNull())
        if is_small(keys):
            fact = fact.join(F.broadcast(keys.distinct()), F.col(fk) == F.col(f"_key_{fk}"), "left")
            counts[fk] = F.count_if(F.col(f"_key_{fk}").isNull())
        else:
            large.append(fk)
    return fact.agg(F.count(F.lit(1)).alias("n"), *[c.alias(name) for name, c in counts.items()]), large


def fact_faults(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """``fact`` with ``reasons``, the rules each row breaks: missing values, amounts, and keys without a dimension row."""
    columns, rules = fact.columns, {
        "customer_id is null": F.col("customer_id").isNull(),
        "profit is null": F.col("profit").isNull(),
        "quantity is not positive": ~F.coalesce(F.col("quantity") > 0, F.lit(False)),
        "sales_amount is negative": ~F.coalesce(F.col("sales_amount") >= 0, F.lit(False)),
    }
    for fk, (dim_t, pk) in FOREIGN_KEYS.items():
        keys = dimensions[dim_t].select(F.col(pk).alias(f"_key_{fk}")).distinct()
        fact = fact.join(sized_broadcast(keys), F.col(fk) == F.col(f"_key_{fk}"), "left")
        rules[f"{fk} is unknown"] = F.col(fk).isNotNull() & F.col(f"_key_{fk}").isNull()
        if fk != "customer_id":
            rules[f"{fk} is null"] = F.col(fk).isNull()
    return fact.select(*columns, F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])).alias("reasons"))


def loadable(lines: DataFrame, by: str) -> DataFrame:
    """Whether the clean lines of each value of ``by``, taken alone, pass every check of a load: ``by``, ``passed``.

    The checks of :func:`starledger.plans.load_jobs.load_checks` fail exactly if a star built from the lines would hold a null
    where it must not, an amount out of range, a customer with two names, or an address in two countries. All of that can be
    seen in the lines, so no star is built.
    """
    names = ["product_name", "category", "sub_category"]
    broken = any_null(LOADED_COLUMNS) | (F.col("quantity") <= 0) | (F.col("sales") < 0)

    def differ(keys: list[str], attributes: list[str]) -> DataFrame:
        value = F.struct(*attributes)
        return lines.groupBy(by, *keys).agg((F.min(value) != F.max(value)).alias("_bad")).select(by, "_bad")

    first = lines.groupBy(by, "product_id").agg(F.min_by(F.struct(*names), "row_id").alias("_first")).select(by, "_first.*")
    parts = [
        lines.groupBy(by).agg(F.max(broken).alias("_bad")),
        differ(["customer_id"], ["customer_name", "segment"]),
        differ(["region", "state", "city", "postal_code"], ["country"]),
        first.select(by, any_null(names).alias("_bad")),
    ]
    return _union_all(parts).groupBy(by).agg((~F.max(F.coalesce("_bad", F.lit(False)))).alias("passed"))


def labelled(kind: str, parts: list[tuple[DataFrame, list[tuple[str, str, str, Column]]]]) -> DataFrame:
    """Rows of ``kind``, ``table_name``, ``column_name``, ``violations`` and ``passed`` from one-row aggregates.

    Each aggregate is read once, whatever the number of its entries. Entries of the same name from several
    aggregates are added up, so a difference of two tables' counts needs no join; its sign does not matter.
    """
    rows = [
        _stack(one_row, [({kind: F.lit(k), "table_name": F.lit(t), "column_name": F.lit(c)}, value) for k, t, c, value in entries])
        for one_row, entries in parts
    ]
    total = F.abs(F.sum("_v"))
    out = _union_all(rows).groupBy(kind, "table_name", "column_name").agg(total.alias("violations"))
    return out.withColumn("passed", F.col("violations") == 0)


def warehouse_test_suite(star: dict[str, DataFrame], source: DataFrame, lo: float = 1.5, hi: float = 2.5) -> DataFrame:
    """The eighteen integrity tests of a published star, in one job.

    Key uniqueness of the five primary keys and the two business keys,
    orphans of the four foreign keys (twice for customer and product), the two
    business rules, required fact columns, row count against the extract and
    the lines-per-order band.
    """
    fact, named = star["fact_sales"], ("customer_id", "product_id")
    parts = []
    for table, key in PRIMARY_KEYS.items():
        tests = ["pk_unique", "business_key_unique"] if key in named else ["pk_unique"]
        parts.append((duplicated_key_values(star[table], key), [(test, table, key, F.col("n")) for test in tests]))

    def orphans(fk: str, n: str) -> list[tuple[str, str, str, Column]]:
        return [(test, "fact_sales", fk, F.col(n)) for test in (["fk_orphans", "fk_orphans_named"] if fk in named else ["fk_orphans"])]

    rows, large = fact_counts(
        star,
        quantity=F.count_if(F.col("quantity") <= 0),
        sales=F.count_if(F.col("sales_amount") < 0),
        required=F.count_if(any_null(FACT_REQUIRED_COLUMNS)),
    )
    entries = [
        ("quantity_positive", "fact_sales", "quantity", F.col("quantity")),
        ("sales_not_negative", "fact_sales", "sales_amount", F.col("sales")),
        ("required_not_null", "fact_sales", "*", F.col("required")),
        ("row_count", "fact_sales", "*", F.col("n")),
    ]
    parts.append((rows, entries + [e for fk in FOREIGN_KEYS if fk not in large for e in orphans(fk, fk)]))
    parts += [(fk_orphan_count(fact, fk, star[FOREIGN_KEYS[fk][0]], FOREIGN_KEYS[fk][1]), orphans(fk, "n")) for fk in large]
    parts.append((source.agg(F.count(F.lit(1)).alias("n")), [("row_count", "fact_sales", "*", -F.col("n"))]))
    outside = F.when(within(F.col("n_lines"), F.col("n_orders"), lo, hi), 0).otherwise(1)
    parts.append((lines_per_order(fact), [("lines_per_order", "fact_sales", "*", outside)]))
    return labelled("test", parts)
