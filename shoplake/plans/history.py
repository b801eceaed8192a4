"""The statuses each order has passed through, from its export row and its feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake import schemas
from shoplake.operators import keep_first
from shoplake.plans import cleaning
from shoplake.plans.incremental import FEED_TABLES_SQL
from shoplake.session import shared_dir


def order_records(orders: DataFrame, feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per status report: the clean order itself (position -1), then its feed records by offset.

    A feed record whose text repeats an earlier one is a redelivery and is left out.
    """
    text = {c: F.coalesce(F.col(c), F.lit("")) for c in schemas.RAW_ORDER_FIELDS}
    delivered = keep_first(feed.withColumns(text), list(text), "feed_offset")
    parsed = cleaning.parse_orders(delivered.drop("batch_id"), F.col("arrival_ts"))
    priced = cleaning.price_orders(parsed, customers, products)
    exported = orders.select(
        "order_id", F.lit(-1).cast("bigint").alias("position"), "status", F.lit(None).cast("timestamp").alias("at")
    )
    return exported.unionAll(priced.select("order_id", "feed_offset", "status", "arrival_ts"))


def status_history(records: DataFrame, span: int = 1_000_000) -> DataFrame:
    """Number the status changes of each order and say when each status began and ended.

    Many records may share one order id (the blank one), so an order's records
    are compared within spans of ``span`` positions.  Only one summary row per
    span is ordered over the whole order.
    """
    shared_dir(records.sparkSession)
    key = ["order_id", "span"]
    within = Window.partitionBy(*key).orderBy("position")
    across = Window.partitionBy("order_id").orderBy("span")

    spanned = records.withColumn("span", F.floor(F.col("position") / span)).checkpoint()
    last = spanned.groupBy(*key).agg(F.max_by("status", "position").alias("last"))
    earlier = last.select(*key, F.lag("last").over(across).alias("earlier"))
    before = F.coalesce(F.lag("status").over(within), F.col("earlier"))
    compared = spanned.join(earlier, key).withColumn("before", before)
    changes = compared.where(~F.col("before").eqNullSafe(F.col("status"))).select(*key, "position", "status", "at")

    totals = changes.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min_by("at", "position").alias("first_at"))
    offsets = totals.select(
        *key,
        (F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("offset"),
        F.lead("first_at").over(across).alias("next_at"),
    )
    ends = F.coalesce(F.lead("at").over(within), F.col("next_at"))
    return changes.join(offsets, key).select(
        "order_id",
        (F.col("offset") + F.row_number().over(within)).alias("version"),
        "status",
        F.col("at").alias("valid_from"),
        ends.alias("valid_to"),
        ends.isNull().alias("is_current"),
    )


# Reference SQL (DuckDB).
ORDER_STATUS_HISTORY_SQL = (
    cleaning.CLEAN_TABLES_SQL
    + FEED_TABLES_SQL
    + f""", delivered as (
  select feed_offset from (
    select feed_offset, row_number() over (
      partition by {', '.join(f"coalesce({c}, '')" for c in schemas.RAW_ORDER_FIELDS)} order by feed_offset) as rn
    from order_feed)
  where rn = 1),
records as (
  select order_id, -1 as position, status, cast(null as timestamp) as seen_at from clean_orders
  union all
  select order_id, feed_offset, status, arrival_ts from priced_feed join delivered using (feed_offset)),
changes as (
  select * from (select *, lag(status) over (partition by order_id order by position) as before from records)
  where before is distinct from status)
select order_id, row_number() over w as version, status, seen_at as valid_from, lead(seen_at) over w as valid_to,
  lead(position) over w is null as is_current
from changes window w as (partition by order_id order by position)"""
)
