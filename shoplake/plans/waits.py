"""How long customers stay away after an order, per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.plans import sqltext as q
from shoplake.plans.cleaning import CLEAN_TABLES_SQL
from shoplake.session import shared_dir


def time_to_next_order(orders: DataFrame, products: DataFrame) -> DataFrame:
    """``category, days, at_risk, returned, still_away``: a survival estimate per category.

    Each order starts a wait that ends at the customer's next order.  Customers
    who have not returned count as waiting until the last day of ``orders``.

    Only the last order of a customer's day can wait longer than that day, so
    orders are first cut to one row per customer and day.  That also bounds
    what is sorted for the guest account.  All other orders ended on day 0 and
    are only counted.
    """
    shared_dir(orders.sparkSession)
    # Read three times below, but cleaned only once.
    orders = orders.select("customer_id", "product_id", "order_timestamp", "load_seq").checkpoint()
    day = F.unix_date(F.to_date("order_timestamp"))
    last_orders = orders.groupBy("customer_id", day.alias("day")).agg(
        F.max_by("product_id", F.struct("order_timestamp", "load_seq")).alias("product_id")
    )
    latest = orders.agg(F.max(day).alias("latest"))
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    longer = (
        last_orders.withColumn("following", following)
        .crossJoin(F.broadcast(latest))  # one row
        .groupBy("product_id", (F.coalesce("following", "latest") - F.col("day")).alias("days"))
        .agg(F.count(F.lit(1)).alias("waits"), F.count("following").alias("returned"))
    )
    # Every order counts on day 0, less those that are listed with their own wait.
    count = F.count(F.lit(1))
    all_orders = orders.groupBy("product_id").agg(count.alias("waits")).select("product_id", F.lit(0).alias("days"), "waits", "waits")
    listed = longer.select("product_id", F.lit(0).alias("days"), -F.col("waits"), -F.col("waits"))
    ended = (
        longer.union(all_orders)
        .union(listed)
        .groupBy("product_id", "days")
        .agg(F.sum("waits").alias("waits"), F.sum("returned").alias("returned"))
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "days")
        .agg(F.sum("waits").alias("waits"), F.sum("returned").alias("returned"))
    )
    by_length = Window.partitionBy("category").orderBy("days")
    at_risk = F.sum("waits").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    return (
        ended.withColumn("at_risk", at_risk)
        .where("returned > 0")
        .withColumn("still_away", F.product(1 - F.col("returned") / F.col("at_risk")).over(by_length))
        .select("category", "days", "at_risk", "returned", "still_away")
    )


# Reference SQL (DuckDB).
TIME_TO_NEXT_ORDER_SQL = (
    CLEAN_TABLES_SQL
    + f""", timed as (
  select o.customer_id, p.category, o.order_timestamp, o.load_seq, cast(o.order_timestamp as date) as day
  from clean_orders o join raw_orders r using (load_seq) join clean_products p on p.product_id = o.product_id
  where {q.timestamp('r.order_timestamp')} is not null),
waits as (
  select category, day, lead(day) over (partition by customer_id order by order_timestamp, load_seq) as following,
    max(day) over () as latest
  from timed),
lengths as (
  select category, coalesce(following, latest) - day as days, count(*) as waits, count(following) as returned
  from waits group by all),
risks as (
  select *, cast(sum(waits) over (partition by category order by days desc) as bigint) as at_risk from lengths)
select category, cast(days as integer) as days, at_risk, returned,
  product(1 - returned / at_risk) over (partition by category order by days) as still_away
from risks where returned > 0"""
)
