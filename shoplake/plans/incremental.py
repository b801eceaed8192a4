"""Incremental loads: successive cleaning of new export rows, and merging the feed.

Both jobs keep their progress in the stored tables themselves plus an
append-only log, so a run that stops midway is repeated exactly on restart
and never leaves a row twice.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake import schemas
from shoplake.operators import keep_first
from shoplake.plans import cleaning
from shoplake.plans.cleaning import AS_OF, as_of_literal

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("entry", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("low", T.LongType()),
        T.StructField("high", T.LongType()),
    ]
)


class LoadLog:
    """Append-only log of loads: ``pending`` before a load's data is written, ``done`` after.

    Entries are small JSON files written through Spark, one per event, so the
    log lives beside the table in any shared file system.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def entries(self) -> list[dict]:
        try:
            rows = self.spark.read.schema(_LOG_SCHEMA).json(self.path).orderBy("entry").collect()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        return [r.asDict() for r in rows]

    def append(self, state: str, low: int, high: int) -> None:
        entry = len(self.entries())
        row = [(entry, state, low, high)]
        self.spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("append").json(self.path)

    def position(self) -> tuple[int, tuple[int, int] | None]:
        """(highest load_seq fully processed, the pending (low, high] range if a load was cut off)."""
        done, pending = -1, None
        for e in self.entries():
            if e["state"] == "pending":
                pending = (e["low"], e["high"])
            elif e["state"] == "done":
                done, pending = e["high"], None
        return done, pending


def incremental_clean_orders(
    spark: SparkSession,
    raw_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    table_dir: str,
    upto: int | None = None,
    as_of: dt.datetime = AS_OF,
) -> DataFrame:
    """Clean the raw order rows not processed yet (up to ``upto``) and add them to ``table_dir``.

    The stored table is partitioned by ``load_end``, the upper ``load_seq`` of
    the load that wrote it.  A load's rows are cleaned and priced, reduced to
    the first row per order id, and rows whose order id is already stored are
    dropped; the load then replaces its own partition, so repeating a load
    after a stop rewrites the same rows.  Returns the stored table.
    """
    log = LoadLog(spark, f"{table_dir.rstrip('/')}/_loads")
    data_dir = f"{table_dir.rstrip('/')}/data"
    done, pending = log.position()
    if pending is not None:
        low, high = pending
    else:
        low = done
        new = raw_orders.where(F.col(schemas.LOAD_SEQ) > low)
        if upto is not None:
            new = new.where(F.col(schemas.LOAD_SEQ) <= upto)
        top = new.agg(F.max(schemas.LOAD_SEQ)).first()[0]
        if top is None:
            stored = read_stored_orders(spark, data_dir)
            return spark.createDataFrame([], schemas.ORDERS) if stored is None else stored
        high = int(top)
        log.append("pending", low, high)
    rows = raw_orders.where((F.col(schemas.LOAD_SEQ) > low) & (F.col(schemas.LOAD_SEQ) <= high))
    parsed = cleaning.parse_orders(rows, as_of_literal(as_of))
    fresh = keep_first(cleaning.price_orders(parsed, customers, products), ["order_id"])
    stored = read_stored_orders(spark, data_dir)
    if stored is not None:
        earlier = stored.where(F.col("load_end") < F.lit(high)).select("order_id")
        fresh = fresh.join(earlier, "order_id", "left_anti")
    (
        fresh.select(*schemas.ORDER_COLUMNS)
        .withColumn("load_end", F.lit(high).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_end")
        .parquet(data_dir)
    )
    log.append("done", low, high)
    return read_stored_orders(spark, data_dir)


def read_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(data_dir)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


UPSERT_COLUMNS = (*[c for c in schemas.ORDER_COLUMNS if c != schemas.LOAD_SEQ], "source")


def latest_feed_records(feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per order id, the cleaned and priced feed record with the highest offset."""
    parsed = cleaning.parse_orders(feed.drop("batch_id"), F.col("arrival_ts"))
    priced = cleaning.price_orders(parsed, customers, products)
    newest = priced.withColumn("_neg", -F.col("feed_offset"))
    return keep_first(newest, ["order_id"], "_neg").drop("_neg")


def _month_versions(orders: DataFrame, name: str) -> DataFrame:
    """Row count and content hash of each month, in column ``name``."""
    content = F.sum(F.xxhash64(*UPSERT_COLUMNS).cast("decimal(38,0)"))
    return orders.groupBy("month").agg(F.struct(F.count(F.lit(1)), content).alias(name))


def upsert_orders_from_feed(
    spark: SparkSession,
    target: DataFrame,
    feed: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    table_dir: str,
) -> DataFrame:
    """Merge the feed into the clean order table stored at ``table_dir``, partitioned by month.

    The table holds the latest feed record of each order id (tagged ``feed``)
    and the rows of ``target``, the clean export, with any other id (tagged
    ``export``).  Every run takes in new and changed rows of both.  Only the
    months whose content differs from the stored one are rewritten, so a rerun
    over the same input writes nothing.  Returns the stored table.
    """
    path = table_dir.rstrip("/")
    latest = latest_feed_records(feed, customers, products).withColumn("source", F.lit("feed"))
    untouched = target.join(latest.select("order_id"), "order_id", "left_anti").withColumn("source", F.lit("export"))
    merged = latest.select(*UPSERT_COLUMNS).unionByName(untouched.select(*UPSERT_COLUMNS)).checkpoint()
    stored = read_stored_orders(spark, path)
    if stored is None:
        merged.write.partitionBy("month").parquet(path)
        return spark.read.parquet(path).select(*UPSERT_COLUMNS)
    versions = _month_versions(merged, "new").join(_month_versions(stored, "old"), "month", "full")
    changed = versions.where(~F.col("new").eqNullSafe(F.col("old"))).collect()
    filled = [r.month for r in changed if r.new is not None]
    if filled:
        (
            merged.where(F.col("month").isin(filled))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(path)
        )
    # A dynamic overwrite leaves months without new rows as they are.
    for month in (r.month for r in changed if r.new is None):
        merged.drop("month").limit(0).write.mode("overwrite").parquet(f"{path}/month={month}")
    return spark.read.parquet(path).select(*UPSERT_COLUMNS)


# -- reference SQL (DuckDB) -------------------------------------------------

def _feed_orders_sql() -> str:
    from shoplake.plans import sqltext as q

    arrival = "(arrival_ts at time zone 'UTC')"
    return f"""select feed_offset, {arrival} as arrival_ts,
  {q.blank('order_id')} as order_id,
  {q.whole_number('customer_id')} as customer_id,
  {q.whole_number('product_id')} as product_id,
  {q.quantity('quantity')} as quantity,
  coalesce({q.timestamp('order_timestamp')}, {arrival}) as order_timestamp,
  {q.title(q.blank('payment_method'))} as payment_method,
  {q.title(q.blank('status'))} as status,
  {q.title(q.blank('shipping_city'))} as shipping_city
from order_feed"""


# The order feed cleaned, key-filtered and priced (no deduplication), appended
# to CLEAN_TABLES_SQL as the views feed_orders and priced_feed.
FEED_TABLES_SQL = f""", feed_orders as ({_feed_orders_sql()}),
priced_feed as (
  select f.feed_offset, f.arrival_ts, f.order_id, f.customer_id, f.product_id, f.quantity, f.order_timestamp,
    f.payment_method, f.status, f.shipping_city, cast(p.price * f.quantity as decimal(18,2)) as order_value,
    strftime(f.order_timestamp, '%Y-%m') as month
  from feed_orders f join clean_products p using (product_id)
  where f.customer_id in (select customer_id from clean_customers))
"""

UPSERT_ORDERS_FROM_FEED_SQL = (
    cleaning.CLEAN_TABLES_SQL
    + FEED_TABLES_SQL
    + """, latest as (
  select * from (select *, row_number() over (partition by order_id order by feed_offset desc) as rn
    from priced_feed) where rn = 1)
select order_id, customer_id, product_id, quantity, order_timestamp, payment_method, status, shipping_city,
  order_value, month, 'feed' as source from latest
union all
select order_id, customer_id, product_id, quantity, order_timestamp, payment_method, status, shipping_city,
  order_value, month, 'export' as source from clean_orders
where order_id not in (select order_id from latest)"""
)

INCREMENTAL_CLEAN_ORDERS_SQL = cleaning.CLEAN_ORDERS_SQL
