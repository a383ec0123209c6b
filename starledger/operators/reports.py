"""Business reports over the sales star schema.

Every report carries additive measures of the fact through its dimension
joins with :func:`starledger.operators.joins.through_dimension` and then
aggregates by the dimension attributes. A dimension measured small is
broadcast and the fact rows flow through it into a partial (map-side)
aggregate; a large one is met by the fact already aggregated per join key, so
a customer or product holding a third of all lines reaches the shuffle join
as a few partial rows.

Sums and counts are additive, so both shapes equal joining every line: a fact
row that matches two dimension rows is still counted twice, and unmatched or
null keys drop out as in an inner join. Windows (growth, moving averages) only ever
run over the final monthly or yearly rows, whose number the calendar bounds.

Money is summed exactly as decimals and rounded half away from zero to cents
once, at the end; percentages and means use :func:`exact_ratio`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.columns import exact_ratio, month_name, round2
from starledger.operators.joins import is_small, through_dimension

MONEY_OUT = "decimal(22,2)"



def _sales() -> Column:
    return F.col("sales_amount")


def _profit() -> Column:
    return F.col("profit")


def _one() -> Column:
    return F.lit(1).cast("bigint")


def _sum(name: str) -> Column:
    return F.sum(name).alias(name)


def _same(*names: str) -> dict[str, Column]:
    """Measures already carried from an earlier join, passed on unchanged."""
    return {n: F.col(n) for n in names}


def monthly_sums(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Unrounded revenue per (year, month) having sales; months without sales are absent."""
    joined = through_dimension(fact, dim_date, "date_id", ["year", "month"], measures={"ca": _sales()})
    return joined.groupBy("year", "month").agg(_sum("ca"))


def yearly_sums(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Unrounded revenue per year having sales."""
    joined = through_dimension(fact, dim_date, "date_id", ["year"], measures={"ca": _sales()})
    return joined.groupBy("year").agg(_sum("ca"))


def growth_pct(value: str, order: list[str]) -> Column:
    """Percent change of ``value`` against the previous row in ``order``.

    Rows, not calendar periods: a missing month or year is skipped. Null on
    the first row and when the previous value is zero. The window has no
    partition, so it only runs over pre-aggregated periods.
    """
    prev = F.lag(value).over(Window.orderBy(*order))
    return exact_ratio(F.col(value) - prev, prev, 2, 100)


def global_kpis(fact: DataFrame) -> DataFrame:
    """Total revenue, total profit and number of distinct orders."""
    return fact.agg(
        round2(F.sum("sales_amount"), MONEY_OUT).alias("ca_total"),
        round2(F.sum("profit"), MONEY_OUT).alias("marge_totale"),
        F.count_distinct("order_id").alias("nb_commandes"),
    )


def sales_by_region_category(fact: DataFrame, dim_region: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue and profit per (region, category), highest revenue first.

    If the products are many and the addresses few, the addresses are joined first: lines are then summed per product and region,
    not per product and address, before they meet the products.
    """
    measures = {"ca": _sales(), "marge": _profit()}
    if not is_small(dim_product.select("product_id", "category")) and is_small(dim_region.select("region_id", "region")):
        by_region = through_dimension(fact, dim_region, "region_id", ["region"], ["product_id"], measures)
        joined = through_dimension(by_region, dim_product, "product_id", ["category"], ["region"], _same("ca", "marge"))
    else:
        by_product = through_dimension(fact, dim_product, "product_id", ["category"], ["region_id"], measures)
        joined = through_dimension(by_product, dim_region, "region_id", ["region"], ["category"], _same("ca", "marge"))
    return (
        joined.groupBy("region", "category")
        .agg(round2(F.sum("ca"), MONEY_OUT).alias("ca"), round2(F.sum("marge"), MONEY_OUT).alias("marge"))
        .orderBy(F.desc("ca"), "region", "category")
    )


def monthly_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per (year, month, month_name), in date order."""
    joined = through_dimension(fact, dim_date, "date_id", ["year", "month", "month_name"], measures={"ca": _sales()})
    return (
        joined.groupBy("year", "month", "month_name")
        .agg(round2(F.sum("ca"), MONEY_OUT).alias("ca_mensuel"))
        .select(
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            "month_name",
            "ca_mensuel",
        )
        .orderBy("year", "month", "month_name")
    )


def top_products(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling product names (names, not ids: equal names merge)."""
    joined = through_dimension(fact, dim_product, "product_id", ["product_name"], measures={"ca": _sales()})
    by_name = joined.groupBy("product_name").agg(round2(F.sum("ca"), MONEY_OUT).alias("ca"))
    return by_name.orderBy(F.desc("ca"), F.asc("product_name")).limit(k)


def top_customers(fact: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (customer_name, segment) groups with the most revenue, with distinct orders."""
    joined = through_dimension(
        fact, dim_customer, "customer_id", ["customer_name", "segment"], ["order_id"], {"ca": _sales()}
    )
    grouped = joined.groupBy("customer_name", "segment").agg(
        round2(F.sum("ca"), MONEY_OUT).alias("ca_cumule"),
        F.count_distinct("order_id").alias("nb_commandes"),
    )
    return grouped.orderBy(F.desc("ca_cumule"), "customer_name", "segment").limit(k)


def basket_by_segment(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Mean revenue per line and per distinct order, for each segment."""
    joined = through_dimension(
        fact, dim_customer, "customer_id", ["segment"], ["order_id"], {"ca": _sales(), "n_lines": _one()}
    )
    grouped = joined.groupBy("segment").agg(
        F.sum("ca").alias("ca"),
        F.sum("n_lines").alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
    )
    return grouped.select(
        "segment",
        exact_ratio("ca", "n_lines", 2, dtype=MONEY_OUT).alias("panier_moyen"),
        exact_ratio("ca", "n_orders", 2, dtype=MONEY_OUT).alias("ca_moyen_par_commande"),
    ).orderBy(F.desc("panier_moyen"), "segment")


def mom_growth(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Month-over-month growth against the previous month that has sales."""
    months = monthly_sums(fact, dim_date)
    return months.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        round2("ca", MONEY_OUT).alias("ca"),
        growth_pct("ca", ["year", "month"]).alias("croissance_mom_pct"),
    ).orderBy("year", "month")


def yoy_growth(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Growth of each year's total against the previous year present."""
    years = yearly_sums(fact, dim_date)
    return years.select(
        F.col("year").cast("int").alias("year"),
        round2("ca", MONEY_OUT).alias("ca"),
        growth_pct("ca", ["year"]).alias("croissance_yoy_pct"),
    ).orderBy("year")


def category_ranking(fact: DataFrame, dim_product: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` product names by revenue in each category; ties share a rank and are kept."""
    joined = through_dimension(fact, dim_product, "product_id", ["category", "product_name"], measures={"ca": _sales()})
    by_name = joined.groupBy("category", "product_name").agg(F.sum("ca").alias("ca"))
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.desc("ca")))
    return (
        by_name.withColumn("rang_categorie", rank.cast("int"))
        .where(F.col("rang_categorie") <= n)
        .select("category", "product_name", round2("ca", MONEY_OUT).alias("ca"), "rang_categorie")
        .orderBy("category", "rang_categorie", "product_name")
    )


def moving_average_3m(fact: DataFrame, dim_date: DataFrame, n: int = 3) -> DataFrame:
    """Trailing mean of the last ``n`` monthly totals (rows, so absent months are skipped)."""
    months = monthly_sums(fact, dim_date)
    frame = Window.orderBy("year", "month").rowsBetween(-(n - 1), 0)
    return months.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        round2("ca", MONEY_OUT).alias("ca"),
        exact_ratio(F.sum("ca").over(frame), F.count("ca").over(frame), 2, dtype="decimal(26,2)").alias(
            "moyenne_mobile_3mois"
        ),
    ).orderBy("year", "month")


def subcategory_profit(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Profit per sub-category, flagging the ones that lose money."""
    joined = through_dimension(fact, dim_product, "product_id", ["sub_category"], measures={"marge": _profit()})
    grouped = joined.groupBy("sub_category").agg(round2(F.sum("marge"), MONEY_OUT).alias("marge"))
    return grouped.select("sub_category", "marge", (F.col("marge") < 0).alias("is_loss"))


def segment_customer_share(dim_customer: DataFrame) -> DataFrame:
    """Each segment's share of all distinct customers.

    One ``rollup`` yields the per-segment counts and the grand total together
    (an id listed under two segments counts in both, and once in the total);
    a window over those few rows hands the total to each segment.
    """
    counts = dim_customer.rollup("segment").agg(
        F.count_distinct("customer_id").alias("n_customers"), F.grouping("segment").alias("_total")
    )
    total = F.max(F.when(F.col("_total") == 1, F.col("n_customers"))).over(Window.partitionBy())
    return (
        counts.withColumn("_all", total)
        .where(F.col("_total") == 0)
        .select(
            "segment",
            "n_customers",
            exact_ratio("n_customers", "_all", 2, 100, "decimal(10,2)").alias("share_pct"),
        )
    )


def period_growth(
    fact: DataFrame,
    dim_date: DataFrame,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Revenue growth between two years, by default the first and last years with sales."""
    years = yearly_sums(fact, dim_date)

    def pick(year: int | None, default_year: Column, default_ca: Column) -> tuple[Column, Column]:
        if year is None:
            return default_year, default_ca
        return F.lit(year), F.sum(F.when(F.col("year") == year, F.col("ca")))

    first, first_ca = pick(first_year, F.min("year"), F.min_by("ca", "year"))
    last, last_ca = pick(last_year, F.max("year"), F.max_by("ca", "year"))
    picked = years.agg(
        first.cast("int").alias("first_year"),
        last.cast("int").alias("last_year"),
        first_ca.alias("_f"),
        last_ca.alias("_l"),
    )
    return picked.select(
        "first_year",
        "last_year",
        round2("_f", MONEY_OUT).alias("ca_first"),
        round2("_l", MONEY_OUT).alias("ca_last"),
        exact_ratio(F.col("_l") - F.col("_f"), F.col("_f"), 2, 100).alias("growth_pct"),
    )


def revenue_by_geography(fact: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Revenue, profit and distinct orders per (region, state, city)."""
    joined = through_dimension(
        fact, dim_region, "region_id", ["region", "state", "city"], ["order_id"], {"ca": _sales(), "marge": _profit()}
    )
    return joined.groupBy("region", "state", "city").agg(
        round2(F.sum("ca"), MONEY_OUT).alias("ca"),
        round2(F.sum("marge"), MONEY_OUT).alias("marge"),
        F.count_distinct("order_id").alias("nb_commandes"),
    )


def category_monthly_revenue(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue per (category, year, month) having sales."""
    by_product = through_dimension(fact, dim_product, "product_id", ["category"], ["date_id"], {"ca": _sales()})
    by_day = through_dimension(by_product, dim_date, "date_id", ["year", "month"], ["category"], _same("ca"))
    return (
        by_day.groupBy("category", "year", "month")
        .agg(round2(F.sum("ca"), MONEY_OUT).alias("ca"))
        .select(
            "category",
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            "ca",
        )
        .orderBy("category", "year", "month")
    )


def yearly_kpis(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, profit, margin rate, distinct orders and lines per year."""
    joined = through_dimension(
        fact, dim_date, "date_id", ["year"], ["order_id"], {"ca": _sales(), "marge": _profit(), "n_lines": _one()}
    )
    grouped = joined.groupBy("year").agg(
        F.sum("ca").alias("ca"),
        F.sum("marge").alias("marge"),
        F.count_distinct("order_id").alias("nb_commandes"),
        F.sum("n_lines").alias("n_lines"),
    )
    return grouped.select(
        F.col("year").cast("int").alias("year"),
        round2("ca", MONEY_OUT).alias("ca"),
        round2("marge", MONEY_OUT).alias("marge"),
        exact_ratio("marge", "ca", 2, 100).alias("margin_pct"),
        "nb_commandes",
        F.col("n_lines").cast("bigint").alias("n_lines"),
    ).orderBy("year")


def loss_share_by_category_segment(
    fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Loss-making lines and their share of revenue per (category, segment)."""
    loss = _profit() < 0
    measures = {
        "n_lines": _one(),
        "n_loss_lines": F.when(loss, 1).otherwise(0).cast("bigint"),
        "ca": _sales(),
        "ca_loss": F.when(loss, _sales()),
    }
    by_product = through_dimension(fact, dim_product, "product_id", ["category"], ["customer_id"], measures)
    by_customer = through_dimension(
        by_product, dim_customer, "customer_id", ["segment"], ["category"], _same(*measures)
    )
    grouped = by_customer.groupBy("category", "segment").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("n_loss_lines").cast("bigint").alias("n_loss_lines"),
        F.sum("ca").alias("ca"),
        F.coalesce(F.sum("ca_loss"), F.lit(0)).alias("ca_loss"),
    )
    return grouped.select(
        "category",
        "segment",
        "n_lines",
        "n_loss_lines",
        exact_ratio("ca_loss", "ca", 1, 100, "decimal(10,1)").alias("loss_revenue_pct"),
    )


def seasonality_by_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per calendar month pooled over all years, with its share of the total."""
    joined = through_dimension(fact, dim_date, "date_id", ["year", "month"], measures={"ca": _sales()})
    months = joined.groupBy("month").agg(F.sum("ca").alias("ca"), F.count_distinct("year").alias("n_years"))
    # At most twelve rows meet in this window.
    total = F.sum("ca").over(Window.partitionBy())
    return months.select(
        F.col("month").cast("int").alias("month"),
        month_name(F.make_date(F.lit(2000), F.col("month"), F.lit(1))).alias("month_name"),
        round2("ca", MONEY_OUT).alias("ca"),
        exact_ratio(F.col("ca"), total, 2, 100, "decimal(10,2)").alias("share_pct"),
        "n_years",
    ).orderBy("month")


def discount_profit_by_subcategory(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Lines, revenue and profit per (sub_category, discount); a null discount is its own group."""
    joined = through_dimension(
        fact, dim_product, "product_id", ["sub_category"], ["discount"],
        {"n_lines": _one(), "ca": _sales(), "marge": _profit()},
    )
    return joined.groupBy("sub_category", "discount").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        round2(F.sum("ca"), MONEY_OUT).alias("ca"),
        round2(F.sum("marge"), MONEY_OUT).alias("marge"),
    ).select("sub_category", F.col("discount").cast("decimal(5,2)").alias("discount"), "n_lines", "ca", "marge")


def approx_orders_by_month(fact: DataFrame, dim_date: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct orders per (year, month), from mergeable HLL sketches.

    With a broadcast calendar each task sketches its lines per month right
    after the join; otherwise one sketch per day is built before the shuffle
    join and the days of a month are unioned. No order id is shuffled either
    way. ``lg_config_k=14`` gives a relative standard error near 0.8%.
    """
    orders = fact.select("date_id", "order_id")
    dates = dim_date.select("date_id", "year", "month")
    if is_small(dim_date):
        monthly = orders.join(F.broadcast(dates), "date_id").groupBy("year", "month").agg(
            F.hll_sketch_agg("order_id", lg_config_k).alias("sketch")
        )
    else:
        per_day = orders.groupBy("date_id").agg(F.hll_sketch_agg("order_id", lg_config_k).alias("sketch"))
        monthly = per_day.join(dates, "date_id").groupBy("year", "month").agg(
            F.hll_union_agg("sketch", True).alias("sketch")
        )
    return monthly.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.hll_sketch_estimate("sketch").cast("double").alias("approx_orders"),
    ).orderBy("year", "month")


def approx_customers_by_segment(fact: DataFrame, dim_customer: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per segment."""
    buyers = fact.where(F.col("customer_id").isNotNull())
    joined = through_dimension(buyers, dim_customer, "customer_id", ["segment"])
    return joined.groupBy("segment").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def customer_value_by_segment(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Buying customers, their distinct orders, orders per customer and revenue per customer, by segment."""
    joined = through_dimension(fact, dim_customer, "customer_id", ["segment"], ["order_id"], {"ca": _sales()})
    grouped = joined.groupBy("segment").agg(
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("ca").alias("ca"),
    )
    return grouped.select(
        "segment",
        "n_customers",
        "n_orders",
        exact_ratio("n_orders", "n_customers", 2, dtype="decimal(10,2)").alias("orders_per_customer"),
        exact_ratio("ca", "n_customers", 2, dtype=MONEY_OUT).alias("revenue_per_customer"),
    ).orderBy(F.desc("revenue_per_customer"), "segment")


# The ten standard reports, as run by the scheduled report job.
STANDARD_REPORTS = [
    "global_kpis",
    "sales_by_region_category",
    "monthly_revenue",
    "top_products",
    "top_customers",
    "basket_by_segment",
    "mom_growth",
    "yoy_growth",
    "category_ranking",
    "moving_average_3m",
]


def standard_reports(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten standard reports over one star, keyed by report name."""
    f, d, c, p, r = (star[t] for t in ("fact_sales", "dim_date", "dim_customer", "dim_product", "dim_region"))
    return {
        "global_kpis": global_kpis(f),
        "sales_by_region_category": sales_by_region_category(f, r, p),
        "monthly_revenue": monthly_revenue(f, d),
        "top_products": top_products(f, p),
        "top_customers": top_customers(f, c),
        "basket_by_segment": basket_by_segment(f, c),
        "mom_growth": mom_growth(f, d),
        "yoy_growth": yoy_growth(f, d),
        "category_ranking": category_ranking(f, p),
        "moving_average_3m": moving_average_3m(f, d),
    }
