"""Build the four dimensions and the sales fact from clean order lines.

Input is the output of :func:`starledger.operators.cleaning.clean_lines`:
``order_date`` is a date, ``postal_code`` is padded, money is exact and
``row_id`` gives file order. Every key is derived from file order, so a rerun
on the same extract produces identical tables regardless of how Spark
partitions the work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.columns import day_name, is_weekend, month_name, to_cents, to_rate
from starledger.operators.joins import is_small, null_safe_lookup, sized_broadcast
from starledger.operators.keys import Cuts, is_numbered, number_rows, range_cuts, with_range
from starledger.operators.parallel import run_all

REGION_COLUMNS = ["region", "state", "city", "postal_code", "country"]
# The fact looks addresses up without the country.
REGION_LOOKUP_KEYS = ["region", "state", "city", "postal_code"]


def line_cuts(lines: DataFrame) -> Cuts:
    """Ranges of ``row_id`` with about equally many lines; every key numbering reuses them."""
    return range_cuts(lines, "row_id")


def build_dim_date(lines: DataFrame, cuts: Cuts | None = None) -> DataFrame:
    """One row per order date present, keyed 1..N in order of first appearance.

    No calendar gaps are filled: a day without orders has no row. ``cuts`` are
    the line-number ranges of ``lines`` when already known.
    """
    firsts = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.min("row_id").alias("_first_row"))
    )
    keyed = number_rows(firsts, "_first_row", "date_id", out_type="int", cuts=cuts or line_cuts(lines))
    d = F.col("order_date")
    return keyed.select(
        "date_id",
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day"),
        day_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )


def build_dim_customer(lines: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_name, segment) triples; nulls equal nulls.

    An id seen with two names or segments yields two rows, which the
    business-key gate then reports; this build does not pick one.
    """
    return lines.select("customer_id", "customer_name", "segment").distinct()


def build_dim_product(lines: DataFrame) -> DataFrame:
    """One row per product id, all attributes taken from its first line in file order.

    ``min_by`` over one struct keeps name and categories from the same line;
    the aggregate is partial, so a very popular product costs one row per task
    before the shuffle.
    """
    first = F.min_by(F.struct("product_name", "category", "sub_category"), "row_id")
    return (
        lines.groupBy("product_id")
        .agg(first.alias("_first"))
        .select(
            "product_id",
            F.col("_first.product_name").alias("product_name"),
            F.col("_first.category").alias("category"),
            F.col("_first.sub_category").alias("sub_category"),
        )
    )


def build_dim_region(lines: DataFrame, cuts: Cuts | None = None) -> DataFrame:
    """One row per distinct address, keyed 1..N in order of first appearance."""
    firsts = lines.groupBy(*REGION_COLUMNS).agg(F.min("row_id").alias("_first_row"))
    keyed = number_rows(firsts, "_first_row", "region_id", out_type="int", cuts=cuts or line_cuts(lines))
    return keyed.select("region_id", *REGION_COLUMNS)


def resolve_keys(lines: DataFrame, dim_date: DataFrame, dim_region: DataFrame, address: list[str] = REGION_LOOKUP_KEYS) -> DataFrame:
    """Attach ``date_id`` and ``region_id`` to each line; misses keep a null key.

    The date lookup is an equi-join on the day (a null date never matches).
    The address lookup compares region, state, city and postal code with null
    matching null; the country is not compared unless ``address`` names it, so one address listed under
    two countries yields two rows for each of its lines.
    """
    dates = dim_date.select(F.col("full_date").alias("order_date"), "date_id")
    with_date = lines.join(sized_broadcast(dates), "order_date", "left")
    return null_safe_lookup(with_date, dim_region.select("region_id", *address), address, "left")


def lookup_flags(lines: DataFrame, dim_date: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Each line once, with ``has_date``/``has_region`` telling whether its lookups find a row.

    Unlike :func:`resolve_keys` this never multiplies a line: it joins the
    distinct lookup keys of each dimension, not its rows.
    """
    dates = dim_date.select(F.col("full_date").alias("order_date")).distinct().withColumn("has_date", F.lit(True))
    with_date = lines.join(sized_broadcast(dates), "order_date", "left")
    addresses = dim_region.select(*REGION_LOOKUP_KEYS).distinct().withColumn("has_region", F.lit(True))
    flagged = null_safe_lookup(with_date, addresses, REGION_LOOKUP_KEYS, "left")
    return flagged.withColumn("has_date", F.coalesce("has_date", F.lit(False))).withColumn(
        "has_region", F.coalesce("has_region", F.lit(False))
    )


def _resolved_rows_per_range(
    lines: DataFrame, dim_date: DataFrame, dim_region: DataFrame, address: list[str]
) -> Callable[[Cuts], DataFrame]:
    """Fact rows per key range, without looking every line up again.

    A line yields one fact row per matching date row times per matching
    address row (at least one each, as the lookups are left joins). Lines are
    reduced map-side to (range, date, address) counts, and only those meet
    the per-key match counts of the two dimensions.
    """

    def counts(cuts: Cuts) -> DataFrame:
        per_key = with_range(lines, "row_id", cuts).groupBy("_range", "order_date", *address).agg(
            F.count(F.lit(1)).alias("_lines")
        )
        date_matches = dim_date.groupBy(F.col("full_date").alias("order_date")).agg(F.count(F.lit(1)).alias("_dm"))
        region_matches = dim_region.groupBy(*address).agg(F.count(F.lit(1)).alias("_rm"))
        with_dates = per_key.join(date_matches, "order_date", "left")
        weighted = null_safe_lookup(with_dates, region_matches, address, "left")
        rows = F.col("_lines") * F.coalesce("_dm", F.lit(1)) * F.coalesce("_rm", F.lit(1))
        return weighted.groupBy("_range").agg(F.sum(rows).alias("_n"))

    return counts


def _no_repeats(dim: DataFrame, keys: list[str]) -> bool:
    return dim.groupBy(*keys).count().where("count > 1").isEmpty()


def build_fact_sales(
    lines: DataFrame,
    dim_date: DataFrame,
    dim_region: DataFrame,
    cuts: Cuts | None = None,
    address: list[str] = REGION_LOOKUP_KEYS,
    numbered: bool = False,
) -> DataFrame:
    """One fact row per line (and per matching address), money rounded to cents.

    ``sales_id`` numbers the rows 1..N in ``row_id`` order. If the lines are ``numbered`` so already (see
    :func:`starledger.operators.keys.is_numbered`) and each yields one row, they keep their number and are not moved.
    """
    resolved = resolve_keys(lines, dim_date, dim_region, address)
    if numbered and _no_repeats(dim_date, ["full_date"]) and _no_repeats(dim_region, address):
        keyed = resolved.withColumn("sales_id", F.col("row_id").cast("bigint"))
    else:
        counts = None if is_small(dim_region) else _resolved_rows_per_range(lines, dim_date, dim_region, address)
        keyed = number_rows(
            resolved,
            "row_id",
            "sales_id",
            tie_cols=["region_id"],
            out_type="bigint",
            cuts=cuts or line_cuts(lines),
            range_counts=counts,
        )
    return keyed.select(
        "sales_id",
        "order_id",
        F.col("date_id").cast("int").alias("date_id"),
        "customer_id",
        "product_id",
        F.col("region_id").cast("int").alias("region_id"),
        "ship_mode",
        to_cents("sales").alias("sales_amount"),
        "quantity",
        to_rate("discount").alias("discount"),
        to_cents("profit").alias("profit"),
    )


def build_star(lines: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> dict[str, DataFrame]:
    """All five tables from one set of lines.

    ``keep(df, name)`` stores a finished table and returns it read back
    (a warehouse version, or a scratch copy); the fact looks its keys up in
    the stored dimensions, and the line-number ranges are measured only once.
    """
    cuts = line_cuts(lines)
    builds = {
        "dim_date": lambda: keep(build_dim_date(lines, cuts), "dim_date"),
        "dim_customer": lambda: keep(build_dim_customer(lines), "dim_customer"),
        "dim_product": lambda: keep(build_dim_product(lines), "dim_product"),
        "dim_region": lambda: keep(build_dim_region(lines, cuts), "dim_region"),
    }
    # The four dimensions are independent Spark jobs; they are stored side by side.
    tables = run_all(builds)
    fact = build_fact_sales(lines, tables["dim_date"], tables["dim_region"], cuts, numbered=is_numbered(lines, "row_id"))
    tables["fact_sales"] = keep(fact, "fact_sales")
    return tables


def appended_columns(fact: DataFrame, published: DataFrame) -> list[Column]:
    """``fact``'s columns in the types of the published fact."""
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in published.select(fact.columns).schema]


def added_star(
    lines: DataFrame, old: dict[str, DataFrame], keep: Callable[[DataFrame, str], DataFrame], address: list[str] = REGION_LOOKUP_KEYS
) -> dict[str, DataFrame]:
    """The rows that ``lines`` add to each of the five tables of ``old``.

    Published rows and keys stay as they are. Days and addresses not yet published get new keys, counting on
    from the largest one by their first line; so do the fact rows. Of several published rows
    for one day or address, the smallest key is used. A new customer or product takes its attributes from
    its first line. Addresses are the same if they agree in the columns of ``address``. ``keep`` stores a finished table or, under a name that begins with ``_``, an intermediate one.
    """
    cuts = line_cuts(lines)
    largest = lambda table, key: old[table].agg(F.coalesce(F.max(key), F.lit(0))).first()[0]

    def numbered(table: str, key: str, made: DataFrame, same: list[str]) -> DataFrame:
        """Rows of ``made`` that have no equal in ``same``, numbered on in the order of their keys."""
        known = old[table].select(*[F.col(c).alias(f"_{c}") for c in same])
        match = F.lit(True)
        for c in same:
            match &= F.col(c).eqNullSafe(F.col(f"_{c}"))
        missing = keep(made.join(known, match, "left_anti"), f"_new_{table}")
        counted = number_rows(missing, key, "_number").withColumn(key, F.col("_number") + largest(table, key))
        return keep(counted.select(*appended_columns(missing, old[table])), table)

    def unknown(table: str, key: str, made: DataFrame) -> DataFrame:
        return keep(made.join(old[table].select(key), key, "left_anti").select(old[table].columns), table)

    others = [c for c in REGION_COLUMNS if c not in address]
    places = build_dim_region(lines, cuts).groupBy(*address).agg(F.min_by(F.struct("region_id", *others), "region_id").alias("_r")).select(*address, "_r.*")
    customers = lines.groupBy("customer_id").agg(F.min_by(F.struct("customer_name", "segment"), "row_id").alias("_first")).select("customer_id", "_first.*")
    new = run_all({
        "dim_date": lambda: numbered("dim_date", "date_id", build_dim_date(lines, cuts), ["full_date"]),
        "dim_region": lambda: numbered("dim_region", "region_id", places, address),
        "dim_customer": lambda: unknown("dim_customer", "customer_id", customers),
        "dim_product": lambda: unknown("dim_product", "product_id", build_dim_product(lines)),
    })
    days = old["dim_date"].unionByName(new["dim_date"]).groupBy("full_date").agg(F.min("date_id").alias("date_id"))
    regions = old["dim_region"].unionByName(new["dim_region"]).groupBy(*address).agg(F.min("region_id").alias("region_id"))
    fact = build_fact_sales(lines, keep(days, "_days"), keep(regions, "_regions"), cuts, address, is_numbered(lines, "row_id"))
    fact = fact.withColumn("sales_id", F.col("sales_id") + largest("fact_sales", "sales_id"))
    new["fact_sales"] = keep(fact.select(*appended_columns(fact, old["fact_sales"])), "fact_sales")
    return new
