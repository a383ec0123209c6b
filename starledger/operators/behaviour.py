"""How customers and products behave over time: retention, baskets, names, and the dashboard's cube."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.functions.columns import exact_ratio, parse_us_date
from starledger.operators.joins import sized_broadcast, through_dimension
from starledger.operators.ordered import sum_before
from starledger.sources.workdir import materialize

CUBE = ["year", "region", "category", "segment"]
# What the dashboard counts once per choice, and the names of these counts.
DISTINCT = {"order_id": "nb_commandes", "customer_id": "nb_clients"}


def _dashboard_rows(fact: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with the four columns of the dashboard; null and unknown keys drop out."""
    rows = fact.select("date_id", "customer_id", "product_id", "region_id", "order_id", "sales_amount", "profit")
    for table, key, label in (("dim_date", "date_id", "year"), ("dim_region", "region_id", "region"), ("dim_product", "product_id", "category"), ("dim_customer", "customer_id", "segment")):
        rows = rows.join(sized_broadcast(star[table].select(key, label)), key)
    return rows


def _choices(held: Column, schema: StructType) -> Column:
    """All choices that rows with the values ``held`` of the four columns fall under: one array for each set of columns chosen."""

    def choice(number: int) -> Callable[[Column], Column]:
        """Null for each column whose bit in ``number``, a ``grouping_id``, is set."""
        anything = {c: F.lit(None).cast(schema[c].dataType) for place, c in enumerate(reversed(CUBE)) if number >> place & 1}
        return lambda row: F.struct(F.lit(number).cast("long").alias("_set"), *[anything.get(c, row[c]).alias(c) for c in CUBE])

    return F.array(*[F.array_distinct(F.transform(held, choice(number))) for number in range(1 << len(CUBE))])


def _count_per_choice(choices: DataFrame, name: str) -> DataFrame:
    """How many rows of ``choices`` list each choice in their column ``_choices``."""
    return choices.select(F.explode(F.flatten("_choices")).alias("_c")).groupBy("_c._set", *[f"_c.{c}" for c in CUBE]).agg(F.count(F.lit(1)).alias(name))


def _cube(rows: DataFrame) -> DataFrame:
    """The dashboard's figures over stored :func:`_dashboard_rows`.

    Amounts and lines are summed before the cube is built. Distinct orders and customers cannot be added up: each one's few combinations
    of the four columns are gathered in one row, which then counts once under every choice that they fall under. So no row of the fact
    is copied for each choice.
    """
    sums = rows.groupBy(*CUBE).agg(F.sum("sales_amount").alias("ca"), F.sum("profit").alias("marge"), F.count(F.lit(1)).alias("n"))
    every = sums.cube(*CUBE).agg(
        F.grouping_id().alias("_set"), F.sum("ca").cast("decimal(22,2)").alias("ca"), F.sum("marge").cast("decimal(22,2)").alias("marge"), F.sum("n").alias("n_lines")
    )
    for key, name in DISTINCT.items():
        each = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*CUBE)).alias("_held"))
        every = every.unionByName(_count_per_choice(each.select(_choices(F.col("_held"), rows.schema).alias("_choices")), name), allowMissingColumns=True)
    return every.groupBy("_set", *CUBE).agg(
        F.sum("ca").cast("decimal(22,2)").alias("ca"),
        F.sum("marge").cast("decimal(22,2)").alias("marge"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in DISTINCT.values()],
        F.sum("n_lines").alias("n_lines"),
    ).where("n_lines > 0").drop("_set")


def dashboard_cube(star: dict[str, DataFrame]) -> DataFrame:
    """Revenue, profit, orders, customers and lines for every choice of year, region, category and segment.

    A null in one of the four stands for all its values.
    """
    return _cube(materialize(_dashboard_rows(star["fact_sales"], star), "dashboard_rows"))


def refreshed_cube(old: dict[str, DataFrame], added: dict[str, DataFrame], figures: DataFrame | None = None) -> DataFrame:
    """:func:`dashboard_cube` of ``old`` after ``added`` rows, with ``n_new_lines``, the lines that came with them.

    ``figures`` are those stored for ``old``; they are computed if there are none. Amounts and lines add up. An order or a customer
    counts as new where no old line of it falls under the same choice, so of the old fact only the lines
    of orders and customers that were added to are looked at, gathered in one row for each of them.
    """
    enlarged = {table: old[table].unionByName(added[table]) for table in old if table != "fact_sales"}
    before = _dashboard_rows(old["fact_sales"], old)
    rows = materialize(_dashboard_rows(added["fact_sales"], enlarged), "added_rows")
    if figures is None:
        before = materialize(before, "dashboard_rows")
        figures = _cube(before)
    figures = figures.drop("n_new_lines")

    def seen(key: str, name: str) -> DataFrame:
        """Per choice, the added values of ``key`` that old lines have there too, as a number to take away."""
        mine = rows.select(key).where(F.col(key).isNotNull()).distinct()
        there = before.select(*CUBE, key).join(sized_broadcast(mine), key, "left_semi")
        both = there.withColumn("_old", F.lit(True)).unionByName(rows.select(*CUBE, key).withColumn("_old", F.lit(False)))
        held = [F.collect_set(F.when(F.col("_old") == old, F.struct(*CUBE))).alias(name) for old, name in ((True, "_before"), (False, "_added"))]
        each = both.where(F.col(key).isNotNull()).groupBy(key).agg(*held).where("size(_before) > 0 and size(_added) > 0")
        shared = F.zip_with(*[_choices(F.col(side), rows.schema) for side in ("_before", "_added")], F.array_intersect)
        return _count_per_choice(each.select(shared.alias("_choices")), "_n").select(*CUBE, (-F.col("_n")).alias(name))

    parts = [
        figures.withColumn("n_new_lines", F.lit(0).cast("long")),
        _cube(rows).withColumn("n_new_lines", F.col("n_lines")),
        *[seen(key, name) for key, name in DISTINCT.items()],
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    total = every.groupBy(*CUBE).agg(*[F.sum(c).cast(figures.schema[c].dataType if c in figures.columns else "long").alias(c) for c in ("ca", "marge", "nb_commandes", "nb_clients", "n_lines", "n_new_lines")])
    return total


def customer_retention(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customers of each segment and first year that buy in each later year, and their share of that group.

    The fact is reduced to customers and years before it meets the customers, so a customer with a
    third of all lines counts as a few rows.
    """
    active = fact.select("customer_id", "date_id").join(sized_broadcast(dim_date.select("date_id", "year")), "date_id")
    active = active.select("customer_id", "year").distinct().join(dim_customer.select("customer_id", "segment").distinct(), "customer_id")
    first = F.min("year").over(Window.partitionBy("customer_id"))
    groups = active.withColumn("first_year", first).groupBy("segment", "first_year", "year").agg(F.count_distinct("customer_id").alias("n_customers"))
    everyone = F.max(F.when(F.col("year") == F.col("first_year"), F.col("n_customers"))).over(Window.partitionBy("segment", "first_year"))
    share = exact_ratio("n_customers", "_all", 2, 100, "decimal(10,2)")
    return groups.withColumn("_all", everyone).select("segment", "first_year", "year", "n_customers", share.alias("retention_pct"))


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance they do (``lift`` above 1).

    The number of pairs grows with the square of an order's size, not of the table's.
    """
    items = fact.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct()
    sizes = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    first = items.select("order_id", F.col("product_id").alias("product_a"))
    second = items.select("order_id", F.col("product_id").alias("product_b"))
    pairs = first.join(second, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
    orders = items.agg(F.count_distinct("order_id")).first()[0]
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    lift = F.col("n_orders").cast("double") * F.lit(float(orders)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "n_orders", lift.alias("lift"))


def forecast_units(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units that each sub-category will sell in each month of the year after the last one with sales.

    Each month has a season: its usual units against the sub-category's average month. A straight line through all months,
    cleared of their seasons, gives the level to expect, and the season is put back on it. Months without
    trade are left out of both, so a closed month does not count as a weak one. ``usual_units`` is
    the month's average so far, to compare with.
    """
    kinds = dim_product.select("product_id", "sub_category").distinct()
    lines = through_dimension(fact, kinds, "product_id", ["sub_category"], ["date_id"], {"units": F.col("quantity").cast("long")})
    daily = lines.groupBy("sub_category", "date_id").agg(F.sum("units").alias("units"))
    monthly = daily.join(sized_broadcast(dim_date.select("date_id", "year", "month")), "date_id").groupBy("sub_category", "year", "month").agg(F.sum("units").alias("units"))
    monthly = materialize(monthly, "monthly_units")
    coming = (monthly.agg(F.max("year")).first()[0] or 0) + 1

    usual = monthly.groupBy("sub_category", "month").agg(F.avg("units").alias("usual_units"))
    average = F.avg("usual_units").over(Window.partitionBy("sub_category"))
    usual = usual.withColumn("season", F.col("usual_units") / F.nullif(average, F.lit(0.0)))
    time, level = F.col("year") * 12 + F.col("month"), F.col("units") / F.nullif("season", F.lit(0.0))
    cleared = monthly.join(usual, ["sub_category", "month"]).select("sub_category", time.alias("time"), level.alias("level"))
    trend = cleared.where("level is not null").groupBy("sub_category").agg(
        F.avg("level").alias("level"), F.avg("time").alias("middle"), F.coalesce(F.regr_slope("level", "time"), F.lit(0.0)).alias("slope")
    )
    expected = (F.col("level") + F.col("slope") * (F.lit(coming * 12) + F.col("month") - F.col("middle"))) * F.col("season")
    units = F.round(F.greatest(expected, F.lit(0.0))).cast("long")
    return usual.join(trend, "sub_category").select("sub_category", F.lit(coming).alias("year"), "month", units.alias("units"), "usual_units")


def product_history(raw: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Periods in which a product id kept one name, from the first line of each day.

    A period ends where the next one of the product begins; the last one is open. Lines are reduced to
    one per product and day first, so a period is found among as many rows as the product has days.
    """
    lines = raw.select("product_id", parse_us_date("order_date").alias("day"), "product_name", "row_id").dropna()
    daily = lines.groupBy("product_id", "day").agg(F.min_by("product_name", "row_id").alias("product_name"))
    by_day = Window.partitionBy("product_id").orderBy("day")
    began = daily.withColumn("_before", F.lag("product_name").over(by_day)).where("_before is null or _before <> product_name")
    periods = began.select("product_id", F.col("day").alias("valid_from"), F.lead("day").over(by_day).alias("valid_to"), "product_name")
    return periods.join(dim_product.select("product_id", "category", "sub_category"), "product_id")


def sales_under_valid_names(fact: DataFrame, dim_date: DataFrame, periods: DataFrame) -> DataFrame:
    """Sales per product id and the name it had on the order date, by the ``periods`` of :func:`product_history`.

    Lines are summed per product and day before they meet the periods, so a best-seller costs as many rows as it has days.
    A sale before the first period takes the first name; a product without periods has no name.
    """
    sums = lambda n, units, ca, marge: [F.sum(n).alias("n_lines"), F.sum(units).alias("units"), F.sum(ca).cast("decimal(22,2)").alias("ca"), F.sum(marge).cast("decimal(22,2)").alias("marge")]
    lines = fact.select("product_id", "date_id", "quantity", "sales_amount", "profit").join(sized_broadcast(dim_date.select("date_id", "full_date")), "date_id")
    daily = lines.groupBy("product_id", "full_date").agg(*sums(F.lit(1), F.col("quantity").cast("long"), "sales_amount", "profit"))
    # Periods and days of a product in one order: each day takes the name of the last period begun, or of the first one to come.
    began = periods.select("product_id", F.col("valid_from").alias("full_date"), F.struct("product_name").alias("_name"))
    both = daily.unionByName(began, allowMissingColumns=True)
    by_day = Window.partitionBy("product_id").orderBy("full_date", F.col("_name").isNull())
    last = F.last("_name", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    following = F.first("_name", ignorenulls=True).over(by_day.rowsBetween(0, Window.unboundedFollowing))
    named = both.withColumn("product_name", F.coalesce(last, following)["product_name"]).where("n_lines is not null")
    return named.groupBy("product_id", "product_name").agg(*sums("n_lines", "units", "ca", "marge"))


def active_customer_base(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame, months: int = 12) -> DataFrame:
    """Customers of each segment who bought within the last ``months`` months, and those gained and lost since the month before.

    A customer's months with purchases become stretches of activity; only the month in which a stretch begins and the one after it
    ends are counted, and running totals give the months between. Those run over one row per month and segment.
    """
    month = (F.col("year") * 12 + F.col("month") - 1).alias("at")
    bought = fact.select("customer_id", "date_id").join(sized_broadcast(dim_date.select("date_id", month)), "date_id").select("customer_id", "at").distinct()
    bought = materialize(bought.join(dim_customer.select("customer_id", "segment").distinct(), "customer_id"), "months_with_purchases")
    in_order = Window.partitionBy("segment", "customer_id").orderBy("at")
    near = bought.withColumn("_before", F.lag("at").over(in_order)).withColumn("_after", F.lead("at").over(in_order))
    begins = near.where(f"_before is null or at - _before > {months}").select("segment", "at", F.lit(1).alias("gained"), F.lit(0).alias("lapsed"))
    ends = near.where(f"_after is null or _after - at > {months}").select("segment", (F.col("at") + months).alias("at"), F.lit(0).alias("gained"), F.lit(1).alias("lapsed"))
    span = bought.agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("at"))
    empty = bought.select("segment").distinct().join(F.broadcast(calendar)).select("segment", "at", F.lit(0).alias("gained"), F.lit(0).alias("lapsed"))
    changes = begins.unionByName(ends).unionByName(empty).groupBy("segment", "at").agg(F.sum("gained").alias("n_gained"), F.sum("lapsed").alias("n_lapsed"))
    running = F.sum(F.col("n_gained") - F.col("n_lapsed")).over(Window.partitionBy("segment").orderBy("at"))
    out = changes.withColumn("n_active", running).join(F.broadcast(span), F.col("at") <= F.col("last"))
    return out.select("segment", F.expr("cast(at div 12 as int)").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"), "n_active", "n_gained", "n_lapsed")


def score_customers(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Recency, orders and revenue of each customer, each with a score of 1 to 5 by the share of customers who do worse.

    Customers are not sorted: equal figures are counted first, and running totals over ranges of different figures tell how many are worse.
    """
    lines = fact.select("customer_id", "date_id", "order_id", "sales_amount").join(sized_broadcast(dim_date.select("date_id", "full_date")), "date_id")
    orders = lines.groupBy("customer_id", "order_id").agg(F.max("full_date").alias("latest"), F.sum("sales_amount").alias("ca"))
    each = orders.groupBy("customer_id").agg(F.max("latest").alias("latest"), F.count("order_id").alias("nb_commandes"), F.sum("ca").cast("decimal(22,2)").alias("ca"))
    each = materialize(each.join(dim_customer.select("customer_id", "segment"), "customer_id"), "customer_figures")
    whole = each.agg(F.max("latest").alias("_last"), F.count(F.lit(1)).alias("_all")).first()
    scored = each.withColumn("recency_days", F.datediff(F.lit(whole["_last"]), "latest"))
    figures = {"recency_score": (-F.col("recency_days")).cast("long"), "orders_score": F.col("nb_commandes"), "revenue_score": (F.col("ca") * 100).cast("long")}
    for name, figure in figures.items():
        counts = materialize(scored.groupBy(figure.alias("_figure")).agg(F.count(F.lit(1)).alias("_n")), "equal_figures")
        worse = sum_before(counts, "_figure", "_n", "_worse").select("_figure", (1 + F.expr(f"5 * _worse div {whole['_all'] or 1}")).cast("int").alias(name))
        scored = scored.join(sized_broadcast(worse), figure == F.col("_figure")).drop("_figure")
    return scored.select("customer_id", "segment", "recency_days", "nb_commandes", "ca", *figures)
