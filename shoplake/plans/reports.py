"""Business reports over the clean star schema.

Every function takes clean DataFrames (``orders`` as made by
:func:`shoplake.plans.cleaning.clean_orders`, and the dimensions where named)
and returns the report as a DataFrame.  Revenue is the sum of ``order_value``
over every status, cancelled and pending orders included; null values are
skipped and a group whose values are all null has null revenue.  Rounding is
half away from zero on exact decimals.

Reports that need a dimension attribute first aggregate the orders per
product or customer and join the much smaller result, so a best-selling
product or the guest-checkout account is reduced to one row before any
shuffle join.  Each ``*_SQL`` constant is the same report for DuckDB, used by
the tests as a reference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.functions import strip_text
from shoplake.operators import keep_first, top_k, top_k_per_group
from shoplake.plans import sqltext
from shoplake.plans.cleaning import AS_OF, CLEAN_TABLES_SQL, as_of_literal

REVENUE = "decimal(28,2)"


def revenue(col: str = "order_value") -> Column:
    """Sum of money values, nulls skipped, at cents."""
    return F.sum(col).cast(REVENUE)


def rounded(c: Column) -> Column:
    """Round a money value half away from zero to 2 places."""
    return F.round(c, 2).cast(REVENUE)


def desc_nulls_last(col: str) -> Column:
    return F.col(col).desc_nulls_last()


# -- headline numbers -------------------------------------------------------

def preview_orders(orders: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` clean orders with all their columns."""
    return orders.limit(n)


def total_revenue(orders: DataFrame) -> DataFrame:
    return orders.agg(revenue().alias("total_revenue"))


def total_revenue_rounded(orders: DataFrame) -> DataFrame:
    return orders.agg(rounded(revenue()).alias("total_revenue"))


def total_orders(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count("order_id").alias("total_orders"))


def total_orders_distinct(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count_distinct("order_id").alias("total_orders"))


def unique_customers(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count_distinct("customer_id").alias("unique_customers"))


def total_items_sold(orders: DataFrame) -> DataFrame:
    return orders.agg(F.sum("quantity").cast("bigint").alias("total_items_sold"))


def _average_order_value(total: Column, orders: Column) -> Column:
    # An exact decimal quotient (at least 6 places), then rounded to cents.
    return rounded(F.try_divide(total, orders.cast("decimal(20,0)")))


def avg_order_value(orders: DataFrame) -> DataFrame:
    """Revenue over distinct order ids; unpriced orders still count as orders."""
    return orders.agg(
        _average_order_value(revenue(), F.count_distinct("order_id")).alias("avg_order_value")
    )


def kpi_summary(orders: DataFrame) -> DataFrame:
    """The dashboard headline numbers in one row, from one scan."""
    return orders.agg(
        rounded(revenue()).alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("quantity").cast("bigint").alias("total_items_sold"),
        _average_order_value(revenue(), F.count_distinct("order_id")).alias("avg_order_value"),
    )


# -- time trends ------------------------------------------------------------

def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per stored month label, unrounded."""
    return orders.groupBy("month").agg(revenue().alias("monthly_revenue")).orderBy("month")


def monthly_revenue_trend(orders: DataFrame) -> DataFrame:
    """Revenue (cents) and distinct orders per calendar month of the order time."""
    return (
        orders.groupBy(F.date_format("order_timestamp", "yyyy-MM").alias("month"))
        .agg(
            rounded(revenue()).alias("monthly_revenue"),
            F.count_distinct("order_id").alias("total_orders"),
        )
        .orderBy("month")
    )


def _daily(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.to_date("order_timestamp").alias("order_date")).agg(
        revenue().alias("daily_revenue")
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per UTC calendar day, rounded; days without orders are absent."""
    return _daily(orders).select("order_date", rounded(F.col("daily_revenue")).alias("daily_revenue")).orderBy(
        "order_date"
    )


def _month_start(month: Column) -> Column:
    return F.to_date(F.concat(month, F.lit("-01")))


def month_over_month_growth(orders: DataFrame) -> DataFrame:
    """Monthly revenue beside the previous calendar month's and the growth in percent."""
    monthly = orders.groupBy("month").agg(revenue().alias("revenue"))
    cur = monthly.select("month", "revenue", _month_start(F.col("month")).alias("start"))
    prev = monthly.select(
        F.add_months(_month_start(F.col("month")), 1).alias("start"),
        F.col("revenue").alias("previous_revenue"),
    )
    growth = F.when(
        F.col("previous_revenue") != 0,
        (F.col("revenue") - F.col("previous_revenue")).cast("double") * 100 / F.col("previous_revenue").cast("double"),
    )
    return (
        cur.join(prev, "start", "left")
        .select("month", "revenue", "previous_revenue", growth.alias("growth_pct"))
        .orderBy("month")
    )


def rolling_7day_revenue(orders: DataFrame, days: int = 7) -> DataFrame:
    """Per order day, its revenue and that of the window of ``days`` calendar days ending on it.

    Each daily total is sent to the ``days`` dates whose window it falls in and
    summed there, so no window runs over one partition.
    """
    daily = _daily(orders)
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"), "order_date", "daily_revenue"
    ).select(F.date_add("order_date", F.col("k")).alias("order_date"), F.col("daily_revenue").alias("v"))
    window = spread.groupBy("order_date").agg(F.sum("v").cast(REVENUE).alias("revenue_7d"))
    return daily.join(window, "order_date", "left").select(
        "order_date", "daily_revenue", "revenue_7d"
    ).orderBy("order_date")


def _null_safe_add(a: Column, b: Column) -> Column:
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def cumulative_revenue(orders: DataFrame) -> DataFrame:
    """Running revenue total by day.

    A two-level prefix sum: a running total within each month (windows
    partitioned by month), plus the total of all earlier months (a window over
    one row per month).
    """
    daily = _daily(orders).withColumn("m", F.trunc("order_date", "month"))
    in_month = F.sum("daily_revenue").over(
        Window.partitionBy("m").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    )
    monthly = daily.groupBy("m").agg(F.sum("daily_revenue").alias("mv"))
    before = monthly.select(
        "m",
        F.sum("mv").over(Window.orderBy("m").rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    return (
        daily.withColumn("in_month", in_month)
        .join(before, "m")
        .select(
            "order_date",
            "daily_revenue",
            _null_safe_add(F.col("before"), F.col("in_month")).cast(REVENUE).alias("cumulative_revenue"),
        )
        .orderBy("order_date")
    )


def order_time_pattern(orders: DataFrame) -> DataFrame:
    """Orders and revenue by UTC weekday (1 = Monday) and hour."""
    return orders.groupBy(
        (F.weekday("order_timestamp") + 1).alias("weekday"), F.hour("order_timestamp").alias("hour")
    ).agg(F.count(F.lit(1)).alias("total_orders"), revenue().alias("revenue"))


def payment_method_monthly(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("month", "payment_method")
        .agg(F.count(F.lit(1)).alias("total_orders"), rounded(revenue()).alias("revenue"))
        .orderBy(F.col("month"), F.col("total_orders").desc(), F.col("payment_method"))
    )


# -- products ---------------------------------------------------------------

def _per_product(orders: DataFrame) -> DataFrame:
    return orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        revenue().alias("revenue"),
    )


def top_products_by_quantity(orders: DataFrame, k: int = 10) -> DataFrame:
    per = orders.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total_quantity_sold"))
    return top_k(per, k, [F.col("total_quantity_sold").desc(), F.col("product_id")])


def best_sellers_with_revenue(orders: DataFrame, k: int = 10) -> DataFrame:
    per = orders.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        rounded(revenue()).alias("total_revenue"),
    )
    return top_k(per, k, [F.col("total_quantity_sold").desc(), F.col("product_id")])


def top_products_by_revenue(orders: DataFrame, k: int = 10) -> DataFrame:
    per = orders.groupBy("product_id").agg(rounded(revenue()).alias("total_revenue"))
    return top_k(per, k, [desc_nulls_last("total_revenue"), F.col("product_id")])


def top_products_named(orders: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` products by revenue (nulls counting as 0), then their names attached.

    Only the ``k`` winners are broadcast to the product table.
    """
    per = orders.groupBy("product_id").agg(
        F.coalesce(F.sum("order_value"), F.lit(0)).cast(REVENUE).alias("order_value")
    )
    top = top_k(per, k, [F.col("order_value").desc(), F.col("product_id")])
    return (
        products.select("product_id", "product_name")
        .join(F.broadcast(top), "product_id", "right")
        .select("product_id", "order_value", "product_name")
        .orderBy(F.col("order_value").desc(), F.col("product_id"))
    )


def product_category_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (product name, category); ids sharing both merge."""
    per = orders.groupBy("product_id").agg(F.sum("order_value").alias("v"))
    return (
        per.join(products.select("product_id", "product_name", "category"), "product_id")
        .groupBy("product_name", "category")
        .agg(F.sum("v").cast(REVENUE).alias("revenue"))
        .orderBy(desc_nulls_last("revenue"), "product_name", "category")
    )


def _by_product_attribute(orders: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    return (
        _per_product(orders)
        .join(products.select("product_id", attribute), "product_id")
        .groupBy(attribute)
        .agg(
            F.sum("orders").cast("bigint").alias("total_orders"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            rounded(F.sum("revenue")).alias("revenue"),
        )
        .orderBy(desc_nulls_last("revenue"), attribute)
    )


def revenue_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    return _by_product_attribute(orders, products, "category")


def revenue_by_brand(orders: DataFrame, products: DataFrame) -> DataFrame:
    return _by_product_attribute(orders, products, "brand")


def monthly_revenue_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    per = orders.groupBy("month", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("order_value").alias("v")
    )
    return (
        per.join(products.select("product_id", "category"), "product_id")
        .groupBy("month", "category")
        .agg(F.sum("n").cast("bigint").alias("total_orders"), rounded(F.sum("v")).alias("revenue"))
        .orderBy("month", "category")
    )


def top_products_per_category(orders: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    per = orders.groupBy("product_id").agg(revenue().alias("revenue"))
    ranked = top_k_per_group(
        per.join(products.select("product_id", "product_name", "category"), "product_id"),
        ["category"],
        k,
        [desc_nulls_last("revenue"), F.col("product_id")],
    )
    return ranked.select("category", "rank", "product_id", "product_name", "revenue")


def _is_cancelled() -> Column:
    return F.lower(strip_text(F.col("status"))) == "cancelled"


def category_cancellation_rates(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Share of orders per category whose status, trimmed and in any case, is ``cancelled``."""
    per = orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(_is_cancelled(), 1)).alias("c")
    )
    return (
        per.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("n").cast("bigint").alias("total_orders"), F.sum("c").cast("bigint").alias("cancelled_orders"))
        .withColumn("cancel_rate", (F.col("cancelled_orders") / F.col("total_orders")).cast("double"))
    )


def products_never_ordered(orders: DataFrame, products: DataFrame) -> DataFrame:
    return products.join(orders.select("product_id").distinct(), "product_id", "left_anti").select(
        "product_id", "product_name", "category", "stock_quantity"
    )


def stock_vs_units_sold(
    orders: DataFrame, products: DataFrame, as_of: dt.datetime = AS_OF, days: int = 30
) -> DataFrame:
    end = as_of_literal(as_of)
    start = end - F.expr(f"INTERVAL {days} DAYS")
    recent = (F.col("order_timestamp") >= start) & (F.col("order_timestamp") < end)
    per = orders.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(recent, F.col("quantity")).otherwise(0)).alias("units_last_30_days"),
    )
    return products.join(per, "product_id", "left").select(
        "product_id",
        "stock_quantity",
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("units_last_30_days", F.lit(0)).cast("bigint").alias("units_last_30_days"),
    )


def order_value_histogram(orders: DataFrame) -> DataFrame:
    """Orders and revenue per power-of-ten bucket of order value (0 below 1, null for null)."""
    v = F.col("order_value")
    digits = F.length(F.floor(v).cast("decimal(28,0)").cast("string"))
    power = F.concat(F.lit("1"), F.repeat(F.lit("0"), digits - 1)).cast("decimal(28,0)")
    bucket = F.when(v.isNull(), F.lit(None)).when(v < 1, F.lit(0)).otherwise(power).cast("decimal(28,0)")
    return orders.groupBy(bucket.alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("total_orders"), revenue().alias("revenue")
    )


def revenue_by_shipping_city(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("shipping_city")
        .agg(F.count(F.lit(1)).alias("total_orders"), rounded(revenue()).alias("revenue"))
        .orderBy(desc_nulls_last("revenue"), "shipping_city")
    )


# -- customers --------------------------------------------------------------

def _per_customer(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        revenue().alias("total_spent"), F.count("order_id").alias("orders")
    )


def top_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    per = orders.groupBy("customer_id").agg(
        rounded(revenue()).alias("total_spent"), F.count("order_id").alias("total_orders")
    )
    return top_k(per, k, [desc_nulls_last("total_spent"), F.col("customer_id")])


def segment_label(total: Column, high: float = 50000, medium: float = 20000) -> Column:
    """``High Value`` above ``high``, ``Medium Value`` from ``medium`` to ``high``, else ``Low Value``."""
    return (
        F.when(total > high, "High Value")
        .when(total.between(medium, high), "Medium Value")
        .otherwise("Low Value")
    )


def customer_segments(orders: DataFrame, high: float = 50000, medium: float = 20000) -> DataFrame:
    per = orders.groupBy("customer_id").agg(revenue().alias("total_spent"))
    return per.withColumn("customer_segment", segment_label(F.col("total_spent"), high, medium))


def _customer_type(orders: DataFrame, new: str, repeat: str) -> DataFrame:
    return _per_customer(orders).withColumn(
        "customer_type", F.when(F.col("orders") == 1, new).otherwise(repeat)
    )


def repeat_vs_new_customers(orders: DataFrame) -> DataFrame:
    return (
        _customer_type(orders, "New Customer", "Repeat Customer")
        .groupBy("customer_type")
        .agg(F.count(F.lit(1)).alias("total_customers"))
    )


def revenue_by_customer_type(orders: DataFrame) -> DataFrame:
    return (
        _customer_type(orders, "New", "Repeat")
        .groupBy("customer_type")
        .agg(rounded(F.sum("total_spent")).alias("revenue"))
    )


def status_distribution(orders: DataFrame) -> DataFrame:
    """Orders per status and their share of all orders in percent (2 places).

    The grand total is a window over the grouped rows, one row per status.
    """
    per = orders.groupBy("status").agg(F.count(F.lit(1)).alias("total_orders"))
    all_orders = F.sum("total_orders").over(Window.partitionBy())
    share = F.round(
        F.col("total_orders").cast("decimal(20,0)") * 100 / all_orders.cast("decimal(20,0)"), 2
    ).cast("decimal(5,2)")
    return per.select("status", "total_orders", share.alias("percentage"))


def payment_method_usage(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("total_orders"), rounded(revenue()).alias("total_revenue"))
        .orderBy(F.col("total_orders").desc(), "payment_method")
    )


def customer_state(customers: DataFrame) -> DataFrame:
    """One state per customer id: the smallest among its rows."""
    return customers.groupBy("customer_id").agg(F.min("state").alias("state"))


def state_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    per = orders.groupBy("customer_id").agg(F.sum("order_value").alias("v"))
    return (
        per.join(customer_state(customers), "customer_id")
        .groupBy("state")
        .agg(rounded(F.sum("v")).alias("revenue"))
    )


def top_customers_per_state(orders: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    per = orders.groupBy("customer_id").agg(revenue().alias("total_spent"))
    ranked = top_k_per_group(
        per.join(customer_state(customers), "customer_id"),
        ["state"],
        k,
        [desc_nulls_last("total_spent"), F.col("customer_id")],
    )
    return ranked.select("state", "rank", "customer_id", "total_spent")


def monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Per month, the distinct ordering customers and those whose first order month it is."""
    pairs = orders.groupBy("customer_id", "month").agg(F.min("order_timestamp").alias("first_ts"))
    first = F.min_by("month", "first_ts").over(Window.partitionBy("customer_id"))
    return (
        pairs.withColumn("first_month", first)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count(F.when(F.col("month") == F.col("first_month"), 1)).alias("new_customers"),
        )
        .orderBy("month")
    )


def customer_rfm(orders: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    per = orders.groupBy("customer_id").agg(
        F.max("order_timestamp").alias("last_order_ts"),
        F.count(F.lit(1)).alias("frequency"),
        revenue().alias("monetary"),
    )
    return per.select(
        "customer_id",
        "last_order_ts",
        F.datediff(F.to_date(as_of_literal(as_of)), F.to_date("last_order_ts")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_lifetime(orders: DataFrame) -> DataFrame:
    per = orders.groupBy("customer_id").agg(
        F.min("order_timestamp").alias("first_order_ts"),
        F.max("order_timestamp").alias("last_order_ts"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct(F.to_date("order_timestamp")).alias("active_days"),
        revenue().alias("total_spent"),
    )
    return per.select(
        "customer_id",
        "first_order_ts",
        "last_order_ts",
        F.datediff(F.to_date("last_order_ts"), F.to_date("first_order_ts")).alias("span_days"),
        "orders",
        "active_days",
        "total_spent",
        rounded(F.col("total_spent") / F.col("orders").cast("decimal(20,0)")).alias("avg_order_value"),
    )


def first_signup(customers: DataFrame) -> DataFrame:
    """Each customer id's earliest non-null signup date."""
    return customers.where(F.col("signup_date").isNotNull()).groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date")
    )


def signup_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    signup = first_signup(customers).withColumn("cohort", F.date_format("signup_date", "yyyy-MM"))
    sizes = signup.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = orders.select("customer_id", "month").distinct()
    gap = F.months_between(_month_start(F.col("month")), _month_start(F.col("cohort"))).cast("int")
    return (
        active.join(signup.select("customer_id", "cohort"), "customer_id")
        .groupBy("cohort", gap.alias("months_since_signup"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort")
        .select("cohort", "months_since_signup", "cohort_size", "active_customers")
    )


def signup_to_first_order(orders: DataFrame, customers: DataFrame) -> DataFrame:
    first = orders.groupBy("customer_id").agg(F.min("order_timestamp").alias("first_order_ts"))
    return first.join(first_signup(customers), "customer_id").select(
        "customer_id",
        "signup_date",
        "first_order_ts",
        F.datediff(F.to_date("first_order_ts"), F.to_date("signup_date")).alias("days_to_first_order"),
    )


def repeat_purchase_interval(orders: DataFrame) -> DataFrame:
    """Per customer with two orders or more, the median days between consecutive orders.

    Orders of one day are counted first, so a customer's history is never
    longer than its days, however many orders the customer places.
    """
    days = orders.groupBy("customer_id", F.to_date("order_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    earlier = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    same_day = F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("times"))
    next_day = F.struct(F.col("gap").alias("days"), F.col("gap").isNotNull().cast("bigint").alias("times"))
    gaps = days.withColumn("gap", F.datediff("day", earlier)).select(
        "customer_id", F.inline(F.array(same_day, next_day))
    )
    return (
        gaps.where(F.col("times") > 0)
        .groupBy("customer_id")
        .agg(F.sum("times").alias("intervals"), F.percentile("days", F.lit(0.5), F.col("times")).alias("median_days"))
    )


def customers_without_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    first_rows = keep_first(customers, ["customer_id"])
    return first_rows.join(orders.select("customer_id").distinct(), "customer_id", "left_anti").select(
        "customer_id", "name", "email"
    )


def table_row_counts(
    customers: DataFrame, products: DataFrame, orders: DataFrame, grouped: str | None = None
) -> DataFrame:
    """Sizes of the three clean tables in one row, from one aggregation over their union.

    ``grouped`` names the column of ``orders`` that says how many orders each
    of its rows stands for; without it, every row is one order.
    """
    size = F.col(grouped) if grouped else F.lit(1)
    tagged = (
        customers.select(F.lit(0).alias("t"), F.lit(1).alias("n"))
        .unionAll(products.select(F.lit(1).alias("t"), F.lit(1).alias("n")))
        .unionAll(orders.select(F.lit(2).alias("t"), size.alias("n")))
    )
    return tagged.agg(
        F.count(F.when(F.col("t") == 0, 1)).alias("customers"),
        F.count(F.when(F.col("t") == 1, 1)).alias("products"),
        F.coalesce(F.sum(F.when(F.col("t") == 2, F.col("n"))), F.lit(0)).alias("orders"),
    )


# -- reference SQL (DuckDB) -------------------------------------------------
# Each constant is the report over views named like the raw tables, built on
# the clean tables of CLEAN_TABLES_SQL.  DuckDB turns a decimal quotient into
# a double, so exact averages and shares are computed in integer hundredths.

def _rounded_quotient_sql(numerator_cents: str, denominator: str) -> str:
    """numerator / denominator rounded half away from zero to 2 places, exactly."""
    n = f"cast({numerator_cents} as hugeint)"
    d = f"cast({denominator} as hugeint)"
    return (
        f"(case when {d} > 0 and {n} is not null then "
        f"cast(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) as decimal(38,0)) * 0.01 end)"
    )


def _with_clean(body: str) -> str:
    return CLEAN_TABLES_SQL + body


TOTAL_REVENUE_SQL = _with_clean("select sum(order_value) as total_revenue from clean_orders")
TOTAL_REVENUE_ROUNDED_SQL = _with_clean("select round(sum(order_value), 2) as total_revenue from clean_orders")
TOTAL_ORDERS_SQL = _with_clean("select count(order_id) as total_orders from clean_orders")
TOTAL_ORDERS_DISTINCT_SQL = _with_clean("select count(distinct order_id) as total_orders from clean_orders")
UNIQUE_CUSTOMERS_SQL = _with_clean("select count(distinct customer_id) as unique_customers from clean_orders")
TOTAL_ITEMS_SOLD_SQL = _with_clean("select cast(sum(quantity) as bigint) as total_items_sold from clean_orders")
AVG_ORDER_VALUE_SQL = _with_clean(
    "select " + _rounded_quotient_sql("sum(order_value) * 100", "count(distinct order_id)")
    + " as avg_order_value from clean_orders"
)
KPI_SUMMARY_SQL = _with_clean(
    "select round(sum(order_value), 2) as total_revenue, count(distinct order_id) as total_orders, "
    "count(distinct customer_id) as unique_customers, cast(sum(quantity) as bigint) as total_items_sold, "
    + _rounded_quotient_sql("sum(order_value) * 100", "count(distinct order_id)")
    + " as avg_order_value from clean_orders"
)
MONTHLY_REVENUE_SQL = _with_clean(
    "select month, sum(order_value) as monthly_revenue from clean_orders group by month order by month"
)
MONTHLY_REVENUE_TREND_SQL = _with_clean(
    "select strftime(order_timestamp, '%Y-%m') as month, round(sum(order_value), 2) as monthly_revenue, "
    "count(distinct order_id) as total_orders from clean_orders group by 1 order by 1"
)
DAILY_REVENUE_SQL = _with_clean(
    "select cast(order_timestamp as date) as order_date, round(sum(order_value), 2) as daily_revenue "
    "from clean_orders group by 1 order by 1"
)
MONTH_OVER_MONTH_GROWTH_SQL = _with_clean(
    """, m as (select month, strptime(month || '-01', '%Y-%m-%d') as start, sum(order_value) as revenue
          from clean_orders group by month)
    select c.month, c.revenue, p.revenue as previous_revenue,
      case when p.revenue <> 0 then cast((c.revenue - p.revenue) * 100 as double) / cast(p.revenue as double) end
        as growth_pct
    from m c left join m p on p.start + interval 1 month = c.start order by c.month"""
)
ROLLING_7DAY_REVENUE_SQL = _with_clean(
    """, d as (select cast(order_timestamp as date) as order_date, sum(order_value) as daily_revenue
          from clean_orders group by 1)
    select order_date, daily_revenue,
      sum(daily_revenue) over (order by order_date range between interval 6 days preceding and current row)
        as revenue_7d
    from d order by order_date"""
)
CUMULATIVE_REVENUE_SQL = _with_clean(
    """, d as (select cast(order_timestamp as date) as order_date, sum(order_value) as daily_revenue
          from clean_orders group by 1)
    select order_date, daily_revenue,
      sum(daily_revenue) over (order by order_date rows between unbounded preceding and current row)
        as cumulative_revenue
    from d order by order_date"""
)
ORDER_TIME_PATTERN_SQL = _with_clean(
    "select cast(isodow(order_timestamp) as integer) as weekday, cast(hour(order_timestamp) as integer) as hour, "
    "count(*) as total_orders, sum(order_value) as revenue from clean_orders group by 1, 2"
)
PAYMENT_METHOD_MONTHLY_SQL = _with_clean(
    "select month, payment_method, count(*) as total_orders, round(sum(order_value), 2) as revenue "
    "from clean_orders group by 1, 2 order by month, total_orders desc, payment_method"
)
TOP_PRODUCTS_BY_QUANTITY_SQL = _with_clean(
    "select product_id, cast(sum(quantity) as bigint) as total_quantity_sold from clean_orders "
    "group by 1 order by 2 desc, 1 limit 10"
)
BEST_SELLERS_WITH_REVENUE_SQL = _with_clean(
    "select product_id, cast(sum(quantity) as bigint) as total_quantity_sold, "
    "round(sum(order_value), 2) as total_revenue from clean_orders group by 1 order by 2 desc, 1 limit 10"
)
TOP_PRODUCTS_BY_REVENUE_SQL = _with_clean(
    "select product_id, round(sum(order_value), 2) as total_revenue from clean_orders "
    "group by 1 order by 2 desc nulls last, 1 limit 10"
)
TOP_PRODUCTS_NAMED_SQL = _with_clean(
    """, t as (select product_id, coalesce(sum(order_value), 0) as order_value from clean_orders
          group by 1 order by 2 desc, 1 limit 5)
    select t.product_id, t.order_value, p.product_name from t left join clean_products p using (product_id)
    order by t.order_value desc, t.product_id"""
)
PRODUCT_CATEGORY_REVENUE_SQL = _with_clean(
    "select p.product_name, p.category, sum(o.order_value) as revenue "
    "from clean_orders o join clean_products p using (product_id) group by 1, 2 order by 3 desc nulls last, 1, 2"
)
REVENUE_BY_CATEGORY_SQL = _with_clean(
    "select p.category, count(*) as total_orders, cast(sum(o.quantity) as bigint) as total_quantity, "
    "round(sum(o.order_value), 2) as revenue from clean_orders o join clean_products p using (product_id) "
    "group by 1 order by revenue desc nulls last, 1"
)
REVENUE_BY_BRAND_SQL = _with_clean(
    "select p.brand, count(*) as total_orders, cast(sum(o.quantity) as bigint) as total_quantity, "
    "round(sum(o.order_value), 2) as revenue from clean_orders o join clean_products p using (product_id) "
    "group by 1 order by revenue desc nulls last, 1"
)
MONTHLY_REVENUE_BY_CATEGORY_SQL = _with_clean(
    "select o.month, p.category, count(*) as total_orders, round(sum(o.order_value), 2) as revenue "
    "from clean_orders o join clean_products p using (product_id) group by 1, 2 order by 1, 2"
)
TOP_PRODUCTS_PER_CATEGORY_SQL = _with_clean(
    """, r as (select p.category, o.product_id, p.product_name, sum(o.order_value) as revenue
          from clean_orders o join clean_products p using (product_id) group by 1, 2, 3)
    select category, rank, product_id, product_name, revenue from (
      select *, cast(row_number() over (partition by category order by revenue desc nulls last, product_id)
        as integer) as rank from r) where rank <= 3"""
)
CATEGORY_CANCELLATION_RATES_SQL = _with_clean(
    f"""select p.category, count(*) as total_orders,
      count(case when lower({sqltext.strip('o.status')}) = 'cancelled' then 1 end) as cancelled_orders,
      count(case when lower({sqltext.strip('o.status')}) = 'cancelled' then 1 end) / count(*) as cancel_rate
    from clean_orders o join clean_products p using (product_id) group by 1"""
)
PRODUCTS_NEVER_ORDERED_SQL = _with_clean(
    "select product_id, product_name, category, stock_quantity from clean_products "
    "where product_id not in (select product_id from clean_orders)"
)
STOCK_VS_UNITS_SOLD_SQL = _with_clean(
    """select p.product_id, p.stock_quantity, cast(coalesce(sum(o.quantity), 0) as bigint) as units_sold,
      count(o.product_id) as orders,
      cast(coalesce(sum(case when o.order_timestamp >= timestamp '2025-12-02 00:00:00'
        and o.order_timestamp < timestamp '2026-01-01 00:00:00' then o.quantity else 0 end), 0) as bigint)
        as units_last_30_days
    from clean_products p left join clean_orders o using (product_id) group by p.product_id, p.stock_quantity"""
)
ORDER_VALUE_HISTOGRAM_SQL = _with_clean(
    """select case when order_value is null then null when order_value < 1 then cast(0 as decimal(28,0))
        else cast('1' || repeat('0', length(cast(cast(floor(order_value) as bigint) as varchar)) - 1)
          as decimal(28,0)) end as bucket_low,
      count(*) as total_orders, sum(order_value) as revenue
    from clean_orders group by 1"""
)
REVENUE_BY_SHIPPING_CITY_SQL = _with_clean(
    "select shipping_city, count(*) as total_orders, round(sum(order_value), 2) as revenue "
    "from clean_orders group by 1 order by 3 desc nulls last, 1"
)
TOP_CUSTOMERS_SQL = _with_clean(
    "select customer_id, round(sum(order_value), 2) as total_spent, count(order_id) as total_orders "
    "from clean_orders group by 1 order by 2 desc nulls last, 1 limit 10"
)
CUSTOMER_SEGMENTS_SQL = _with_clean(
    """select customer_id, sum(order_value) as total_spent,
      case when sum(order_value) > 50000 then 'High Value'
        when sum(order_value) between 20000 and 50000 then 'Medium Value' else 'Low Value' end
        as customer_segment
    from clean_orders group by 1"""
)
REPEAT_VS_NEW_CUSTOMERS_SQL = _with_clean(
    """select case when n = 1 then 'New Customer' else 'Repeat Customer' end as customer_type,
      count(*) as total_customers
    from (select customer_id, count(order_id) as n from clean_orders group by 1) group by 1"""
)
REVENUE_BY_CUSTOMER_TYPE_SQL = _with_clean(
    """select case when n = 1 then 'New' else 'Repeat' end as customer_type, round(sum(v), 2) as revenue
    from (select customer_id, count(order_id) as n, sum(order_value) as v from clean_orders group by 1)
    group by 1"""
)
STATUS_DISTRIBUTION_SQL = _with_clean(
    "select status, count(*) as total_orders, "
    + _rounded_quotient_sql("count(*) * 100 * 100", "sum(count(*)) over ()")
    + " as percentage from clean_orders group by status"
)
PAYMENT_METHOD_USAGE_SQL = _with_clean(
    "select payment_method, count(*) as total_orders, round(sum(order_value), 2) as total_revenue "
    "from clean_orders group by 1 order by 2 desc, 1"
)
STATE_REVENUE_SQL = _with_clean(
    """, s as (select customer_id, min(state) as state from clean_customers group by 1)
    select s.state, round(sum(o.order_value), 2) as revenue from clean_orders o join s using (customer_id)
    group by 1"""
)
TOP_CUSTOMERS_PER_STATE_SQL = _with_clean(
    """, s as (select customer_id, min(state) as state from clean_customers group by 1),
    t as (select customer_id, sum(order_value) as total_spent from clean_orders group by 1)
    select state, rank, customer_id, total_spent from (
      select s.state, t.customer_id, t.total_spent,
        cast(row_number() over (partition by s.state order by t.total_spent desc nulls last, t.customer_id)
          as integer) as rank
      from t join s using (customer_id)) where rank <= 3"""
)
MONTHLY_ACTIVE_CUSTOMERS_SQL = _with_clean(
    """, f as (select customer_id, strftime(min(order_timestamp), '%Y-%m') as first_month
          from clean_orders group by 1),
    a as (select distinct customer_id, month from clean_orders)
    select a.month, count(*) as active_customers,
      count(case when a.month = f.first_month then 1 end) as new_customers
    from a join f using (customer_id) group by 1 order by 1"""
)
CUSTOMER_RFM_SQL = _with_clean(
    """select customer_id, max(order_timestamp) as last_order_ts,
      cast(date_diff('day', cast(max(order_timestamp) as date), date '2026-01-01') as integer) as recency_days,
      count(*) as frequency, sum(order_value) as monetary
    from clean_orders group by 1"""
)
CUSTOMER_LIFETIME_SQL = _with_clean(
    """select customer_id, min(order_timestamp) as first_order_ts, max(order_timestamp) as last_order_ts,
      cast(date_diff('day', cast(min(order_timestamp) as date), cast(max(order_timestamp) as date)) as integer)
        as span_days,
      count(*) as orders, count(distinct cast(order_timestamp as date)) as active_days,
      sum(order_value) as total_spent, """
    + _rounded_quotient_sql("sum(order_value) * 100", "count(*)")
    + """ as avg_order_value
    from clean_orders group by 1"""
)
SIGNUP_COHORT_RETENTION_SQL = _with_clean(
    """, s as (select customer_id, min(signup_date) as signup_date from clean_customers
          where signup_date is not null group by 1),
    c as (select customer_id, strftime(signup_date, '%Y-%m') as cohort from s),
    z as (select cohort, count(*) as cohort_size from c group by 1),
    a as (select distinct customer_id, month from clean_orders)
    select c.cohort,
      cast((cast(substr(a.month, 1, 4) as integer) * 12 + cast(substr(a.month, 6, 2) as integer))
        - (cast(substr(c.cohort, 1, 4) as integer) * 12 + cast(substr(c.cohort, 6, 2) as integer)) as integer)
        as months_since_signup,
      z.cohort_size, count(*) as active_customers
    from a join c using (customer_id) join z using (cohort) group by 1, 2, 3"""
)
SIGNUP_TO_FIRST_ORDER_SQL = _with_clean(
    """, s as (select customer_id, min(signup_date) as signup_date from clean_customers
          where signup_date is not null group by 1),
    f as (select customer_id, min(order_timestamp) as first_order_ts from clean_orders group by 1)
    select f.customer_id, s.signup_date, f.first_order_ts,
      cast(date_diff('day', cast(s.signup_date as date), cast(f.first_order_ts as date)) as integer)
        as days_to_first_order
    from f join s using (customer_id)"""
)
CUSTOMERS_WITHOUT_ORDERS_SQL = _with_clean(
    """select customer_id, name, email from (
      select *, row_number() over (partition by customer_id order by load_seq) as rn from clean_customers)
    where rn = 1 and customer_id not in (select customer_id from clean_orders)"""
)
TABLE_ROW_COUNTS_SQL = _with_clean(
    "select (select count(*) from clean_customers) as customers, (select count(*) from clean_products) as products, "
    "(select count(*) from clean_orders) as orders"
)
