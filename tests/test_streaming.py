"""Feed jobs: results equal the batch rules, and restarts neither lose nor repeat records."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.plans import incremental
from shoplake.plans.tables import ShopTables
from shoplake.schemas import ORDER_FEED
from shoplake.sources import read_raw_table
from shoplake.streaming import feed, jobs


def land(spark, rows, folder, name):
    """Write ``rows`` as one new feed file, as the shop would append it."""
    rows.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_staging_{name}")
    os.makedirs(f"{folder}/feed", exist_ok=True)
    for f in os.listdir(f"{folder}/_staging_{name}"):
        if f.endswith(".parquet"):
            os.link(f"{folder}/_staging_{name}/{f}", f"{folder}/feed/{name}-{f}")


def batch_feed(spark, data_dir):
    t = ShopTables(spark, data_dir)
    return feed.clean_feed(t.order_feed, t.customers, t.products)


def test_stream_orders_restart_matches_batch(spark, data_dir, scratch):
    all_rows = read_raw_table(spark, data_dir, "order_feed")
    cut = all_rows.agg(F.percentile_approx("feed_offset", 0.5)).first()[0]
    land(spark, all_rows.where(F.col("feed_offset") <= cut), scratch, "a")
    first = jobs.stream_orders(spark, f"{scratch}/feed", data_dir, f"{scratch}/work").count()
    land(spark, all_rows.where(F.col("feed_offset") > cut), scratch, "b")
    final = jobs.stream_orders(spark, f"{scratch}/feed", data_dir, f"{scratch}/work")
    expected = batch_feed(spark, data_dir)
    assert 0 < first < final.count()
    assert final.count() == final.select("feed_offset").distinct().count()
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0


def test_clean_tables_do_not_pass_through_the_driver_in_every_micro_batch(spark, data_dir):
    known = jobs._Dimensions(ShopTables(spark, data_dir))
    order_feed = read_raw_table(spark, data_dir, "order_feed")
    for rows in (feed.clean_feed(order_feed, known.customers, known.products), *feed.split_feed(order_feed, known.customers, known.products)):
        assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()


def test_stream_dedup_and_kpi_match_batch(spark, data_dir, scratch):
    all_rows = read_raw_table(spark, data_dir, "order_feed")
    cut = all_rows.agg(F.percentile_approx("feed_offset", 0.5)).first()[0]
    land(spark, all_rows.where(F.col("feed_offset") <= cut), scratch, "a")
    jobs.stream_dedup_orders(spark, f"{scratch}/feed", data_dir, f"{scratch}/dedup")
    jobs.stream_kpi_summary(spark, f"{scratch}/feed", data_dir, f"{scratch}/kpi")
    land(spark, all_rows.where(F.col("feed_offset") > cut), scratch, "b")
    dedup = jobs.stream_dedup_orders(spark, f"{scratch}/feed", data_dir, f"{scratch}/dedup")
    kpi = jobs.stream_kpi_summary(spark, f"{scratch}/feed", data_dir, f"{scratch}/kpi").first()
    expected = batch_feed(spark, data_dir)
    firsts = expected.groupBy("order_id").agg(F.min("feed_offset").alias("feed_offset"))
    assert sorted(r.feed_offset for r in dedup.collect()) == sorted(r.feed_offset for r in firsts.collect())
    assert kpi.records == expected.count()
    assert kpi.distinct_orders == expected.select("order_id").distinct().count()
    assert kpi.distinct_customers == expected.select("customer_id").distinct().count()
    assert kpi.total_revenue == expected.agg(F.sum("order_value")).first()[0]


def test_daily_revenue_replaces_changed_days(spark, data_dir, scratch):
    all_rows = read_raw_table(spark, data_dir, "order_feed")
    cut = all_rows.agg(F.percentile_approx("feed_offset", 0.5)).first()[0]
    for name, rows in (("a", F.col("feed_offset") <= cut), ("b", F.col("feed_offset") > cut)):
        land(spark, all_rows.where(rows), scratch, name)
        daily = jobs.stream_daily_revenue(spark, f"{scratch}/feed", data_dir, f"{scratch}/daily")
    expected = batch_feed(spark, data_dir).groupBy(F.to_date("order_timestamp").alias("order_date")).agg(
        F.count(F.lit(1)), F.sum("order_value").cast("decimal(28,2)")
    )
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, expected.collect()))


def test_hourly_windows_drop_records_that_come_too_late(spark, scratch):
    customers = spark.createDataFrame([(1,)], "customer_id bigint")
    products = spark.createDataFrame([(5, Decimal("2.00"))], "product_id bigint, price decimal(18,2)")
    # Made-up arrivals: the 10:40 order of the second file lands after its hour has closed.
    for name, times in (("a", ["10:30", "14:10"]), ("b", ["10:40", "14:20", "20:00"])):
        rows = [
            (i, dt.datetime(2025, 12, 2), i, f"{name}{i}", "1", "5", "1", f"2025-12-01 {t}:00", "UPI", "Sent", "Pune", "")
            for i, t in enumerate(times)
        ]
        land(spark, spark.createDataFrame(rows, ORDER_FEED), scratch, name)
        feed.stream_hourly_revenue_watermarked(
            spark, feed.FeedSource(f"{scratch}/feed"), customers, products, f"{scratch}/out", f"{scratch}/progress"
        )
    closed = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted((r.window_start.hour, r.records) for r in closed) == [(10, 1), (14, 2)]


def test_quarantine_and_kept_cover_the_feed(spark, data_dir, scratch):
    land(spark, read_raw_table(spark, data_dir, "order_feed"), scratch, "a")
    quarantined = jobs.stream_quarantine_feed(spark, f"{scratch}/feed", data_dir, f"{scratch}/q")
    kept = batch_feed(spark, data_dir)
    total = read_raw_table(spark, data_dir, "order_feed").count()
    assert quarantined.count() + kept.count() == total
    assert quarantined.join(kept, "feed_offset").count() == 0


def test_upsert_is_idempotent(spark, data_dir, scratch):
    t = ShopTables(spark, data_dir)
    args = (spark, t.orders, t.order_feed, t.customers, t.products, f"{scratch}/orders")
    first = sorted(incremental.upsert_orders_from_feed(*args).collect())
    second = sorted(incremental.upsert_orders_from_feed(*args).collect())
    assert first == second
    assert len(first) == len({r.order_id for r in first})


def test_incremental_loads_equal_batch(spark, data_dir, scratch):
    t = ShopTables(spark, data_dir)
    seqs = sorted(r[0] for r in t.raw_orders.select("load_seq").collect())
    for upto in (seqs[len(seqs) // 4], seqs[len(seqs) // 2], seqs[len(seqs) // 2], None):
        stored = incremental.incremental_clean_orders(spark, t.raw_orders, t.customers, t.products, scratch, upto=upto)
    stored = stored.drop("load_end")
    assert stored.exceptAll(t.orders).count() == 0 and t.orders.exceptAll(stored).count() == 0


def test_incremental_resumes_a_cut_off_load(spark, data_dir, scratch):
    t = ShopTables(spark, data_dir)
    log = incremental.LoadLog(spark, f"{scratch}/_loads")
    top = t.raw_orders.agg(F.max("load_seq")).first()[0]
    log.append("pending", -1, top)
    stored = incremental.incremental_clean_orders(spark, t.raw_orders, t.customers, t.products, scratch)
    again = incremental.incremental_clean_orders(spark, t.raw_orders, t.customers, t.products, scratch)
    assert stored.count() == again.count() == t.orders.count()
