"""Products that the same customers buy within a month of each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.plans.cleaning import CLEAN_TABLES_SQL
from shoplake.plans import sqltext as q
from shoplake.session import shared_dir


def _close(a: Column, b: Column, days: int) -> Column:
    """Whether two periods of one customer hold dates at most ``days`` apart."""
    return (
        (a["period"] == b["period"])
        | ((b["period"] == a["period"] + 1) & (b["first"] - a["last"] <= days))
        | ((a["period"] == b["period"] + 1) & (a["first"] - b["last"] <= days))
    )


def basket_affinity(orders: DataFrame, days: int = 30, at_least: int = 2) -> DataFrame:
    """``product_a, product_b, customers, support, lift`` of pairs that enough customers support.

    A customer supports a pair after ordering both products on dates at most
    ``days`` apart.  Dates are put into periods of ``days + 1`` days: two dates
    in one period are always close enough, and for neighbouring periods only
    the last date of one and the first of the next matter.  So a customer's
    orders of a product take one row per period.

    The customer with the most products, usually the guest account, would
    list most pairs of the catalogue.  Every pair with a second customer is
    found without that one, who is then only looked up for the pairs found.
    """
    shared_dir(orders.sparkSession)
    day = F.unix_date(F.to_date("order_timestamp"))
    bought = (
        orders.select("customer_id", "product_id", day.alias("day"))
        .groupBy("customer_id", "product_id", F.floor(F.col("day") / (days + 1)).alias("period"))
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
        .checkpoint()
    )
    counts = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    largest = counts.orderBy(F.desc("rows"), "customer_id").limit(1).select("customer_id")
    others = bought.join(F.broadcast(largest), "customer_id", "left_anti")

    left = others.select("customer_id", "period", F.col("product_id").alias("x"), "last")
    right = others.select(
        "customer_id", F.col("product_id").alias("y"), "first", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"), "period"
    ).withColumn("period", F.col("period") - F.col("later"))
    close = F.when(F.col("later") == 0, F.col("x") < F.col("y")).otherwise(
        (F.col("x") != F.col("y")) & (F.col("first") - F.col("last") <= days)
    )
    pairs = left.join(right, ["customer_id", "period"]).where(close)
    pairs = pairs.select("customer_id", F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b")).distinct()
    found = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("others"))

    periods = F.collect_list(F.struct("period", "first", "last"))
    own = bought.join(F.broadcast(largest), "customer_id", "left_semi").groupBy("product_id").agg(periods.alias("periods"))
    for side in "ab":
        named = own.select(F.col("product_id").alias(f"product_{side}"), F.col("periods").alias(f"periods_{side}"))
        found = found.join(named, f"product_{side}", "left")
    also = F.exists("periods_a", lambda a: F.exists("periods_b", lambda b: _close(a, b, days)))
    found = found.withColumn("customers", F.col("others") + F.coalesce(also, F.lit(False)).cast("bigint"))

    buyers = bought.select("customer_id", "product_id").distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    total = counts.agg(F.count(F.lit(1)).alias("n"))
    found = found.where(F.col("customers") >= at_least).crossJoin(F.broadcast(total))  # one row
    for side in "ab":
        found = found.join(buyers.select(F.col("product_id").alias(f"product_{side}"), F.col("buyers").alias(f"n_{side}")), f"product_{side}")
    return found.select(
        "product_a",
        "product_b",
        "customers",
        (F.col("customers") / F.col("n")).alias("support"),
        (F.col("customers") * F.col("n") / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


BASKET_AFFINITY_SQL = (
    CLEAN_TABLES_SQL
    + f""", bought as (
  select distinct o.customer_id, o.product_id, cast(o.order_timestamp as date) as day
  from clean_orders o join raw_orders r using (load_seq) where {q.timestamp('r.order_timestamp')} is not null),
pairs as (
  select a.product_id as product_a, b.product_id as product_b, count(distinct a.customer_id) as customers
  from bought a join bought b on a.customer_id = b.customer_id and a.product_id < b.product_id
    and abs(a.day - b.day) <= 30
  group by all having count(distinct a.customer_id) >= 2),
buyers as (select product_id, count(distinct customer_id) as n from bought group by 1),
total as (select count(distinct customer_id) as n from bought)
select product_a, product_b, customers, customers / total.n as support, customers * total.n / (a.n * b.n) as lift
from pairs join buyers a on a.product_id = product_a join buyers b on b.product_id = product_b, total"""
)
