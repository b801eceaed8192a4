"""Run a feed job to the end of what has landed and return its final result.

Each function starts the named stream over ``feed_dir`` with clean
dimensions from the raw exports of ``source_dir``, processes every file that
has landed (``availableNow``), and reads the sink back.  ``work_dir`` holds
the sink and checkpoint; running again with the same ``work_dir`` resumes
from the checkpoint and only processes files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.tables import ShopTables
from shoplake.session import run_dir
from shoplake.streaming import feed
from shoplake.streaming.feed import FEED_ORDER_COLUMNS, FeedSource, Trigger


class _Dimensions:
    """What the feed jobs need of clean customers and products, materialised once for the whole stream.

    A stream-static join re-evaluates the static side in every micro-batch;
    checkpointing the clean dimensions first means each batch reads stored
    tables instead of re-running the dimension cleaning.

    Both grow with the shop, so they are joined by shuffling: a broadcast would
    pass them through the driver again in every micro-batch.
    """

    def __init__(self, tables: ShopTables):
        self.customers = tables.customers.select("customer_id").distinct().checkpoint().hint("merge")
        self.products = tables.products.select("product_id", "price", "stock_quantity").checkpoint().hint("merge")


def _setup(spark: SparkSession, source_dir: str, work_dir: str | None, job: str):
    work = (work_dir or run_dir(spark, job)).rstrip("/")
    return _Dimensions(ShopTables(spark, source_dir)), work


def stream_orders(spark: SparkSession, feed_dir: str, source_dir: str, work_dir: str | None = None) -> DataFrame:
    t, work = _setup(spark, source_dir, work_dir, "stream_orders")
    feed.stream_orders(spark, FeedSource(feed_dir), t.customers, t.products, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select(*FEED_ORDER_COLUMNS)


def stream_dedup_orders(spark: SparkSession, feed_dir: str, source_dir: str, work_dir: str | None = None) -> DataFrame:
    t, work = _setup(spark, source_dir, work_dir, "stream_dedup_orders")
    feed.stream_dedup_orders(
        spark, FeedSource(feed_dir), t.customers, t.products, f"{work}/out", f"{work}/checkpoint"
    )
    return spark.read.parquet(f"{work}/out").select(*FEED_ORDER_COLUMNS)


def stream_session_activity(spark: SparkSession, feed_dir: str, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Sessions of each customer: orders with at most 30 minutes between one and the next."""
    t, work = _setup(spark, source_dir, work_dir, "stream_session_activity")
    feed.stream_session_activity(
        spark, FeedSource(feed_dir), t.customers, t.products, f"{work}/out", f"{work}/checkpoint"
    )
    return feed.sessions_from_slots(spark.read.parquet(f"{work}/out"))


def stream_stockouts(spark: SparkSession, feed_dir: str, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Products whose orders in the feed exceed their stock, with the order that did."""
    t, work = _setup(spark, source_dir, work_dir, "stream_stockouts")
    feed.stream_stockouts(
        spark, FeedSource(feed_dir), t.customers, t.products, f"{work}/out", f"{work}/totals", f"{work}/checkpoint"
    )
    found = "product_id bigint, stock_quantity bigint, feed_offset bigint, arrival_ts timestamp, units_ordered bigint"
    return spark.read.schema(found).parquet(f"{work}/out").drop("epoch")


def stream_late_records(spark: SparkSession, feed_dir: str, source_dir: str, work_dir: str | None = None) -> DataFrame:
    t, work = _setup(spark, source_dir, work_dir, "stream_late_records")
    feed.stream_late_records(
        spark, FeedSource(feed_dir), t.customers, t.products, f"{work}/out", f"{work}/checkpoint"
    )
    return spark.read.parquet(f"{work}/out").select(
        "feed_offset", "order_id", "order_timestamp", "arrival_ts", "lateness_seconds"
    )


def stream_daily_revenue(spark: SparkSession, feed_dir: str, source_dir: str, work_dir: str | None = None) -> DataFrame:
    t, work = _setup(spark, source_dir, work_dir, "stream_daily_revenue")
    feed.stream_daily_revenue(
        spark, FeedSource(feed_dir), t.customers, t.products, f"{work}/out", f"{work}/checkpoint"
    )
    return spark.read.schema("records bigint, revenue decimal(28,2), order_date date").parquet(f"{work}/out").select(
        "order_date", "records", "revenue"
    )


def stream_kpi_summary(spark: SparkSession, feed_dir: str, source_dir: str, work_dir: str | None = None) -> DataFrame:
    t, work = _setup(spark, source_dir, work_dir, "stream_kpi_summary")
    feed.stream_kpi_state(spark, FeedSource(feed_dir), t.customers, t.products, f"{work}/out", f"{work}/checkpoint")
    return feed.kpi_from_state(feed.latest_per_key(spark, f"{work}/out", ["kind", "key"]))


def stream_status_counts(spark: SparkSession, feed_dir: str, source_dir: str, work_dir: str | None = None) -> DataFrame:
    t, work = _setup(spark, source_dir, work_dir, "stream_status_counts")
    feed.stream_status_counts(
        spark, FeedSource(feed_dir), t.customers, t.products, f"{work}/out", f"{work}/checkpoint"
    )
    latest = feed.latest_per_key(spark, f"{work}/out", ["status"])
    return latest.select("status", F.col("records").cast("bigint"))


def stream_quarantine_feed(spark: SparkSession, feed_dir: str, source_dir: str, work_dir: str | None = None) -> DataFrame:
    t, work = _setup(spark, source_dir, work_dir, "stream_quarantine_feed")
    feed.stream_intake_with_quarantine(
        spark, FeedSource(feed_dir), t.customers, t.products, f"{work}/orders", f"{work}/quarantine",
        f"{work}/checkpoint",
    )
    # A feed without rejected records leaves no file to take the schema from.
    rejected = "feed_offset bigint, order_id string, customer_id string, product_id string, reason string"
    return spark.read.schema(rejected).parquet(f"{work}/quarantine").drop("epoch")


def stream_hourly_revenue_watermarked(
    spark: SparkSession, feed_dir: str, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    t, work = _setup(spark, source_dir, work_dir, "stream_hourly_revenue_watermarked")
    feed.stream_hourly_revenue_watermarked(
        spark, FeedSource(feed_dir), t.customers, t.products, f"{work}/out", f"{work}/checkpoint"
    )
    return spark.read.parquet(f"{work}/out").select("window_start", "window_end", "records", "revenue")


__all__ = [
    "Trigger",
    "stream_daily_revenue",
    "stream_dedup_orders",
    "stream_hourly_revenue_watermarked",
    "stream_kpi_summary",
    "stream_late_records",
    "stream_orders",
    "stream_quarantine_feed",
    "stream_session_activity",
    "stream_status_counts",
    "stream_stockouts",
]
