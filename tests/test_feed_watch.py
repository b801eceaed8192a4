"""Sessions and stock-outs from the feed, on small feeds made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplake.schemas import ORDER_FEED
from shoplake.streaming import feed
from tests.test_streaming import land

DAY = dt.datetime(2025, 12, 2)


@pytest.fixture(scope="module")
def shop(spark):
    customers = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    stock = [(5, Decimal("2.00"), 3), (6, Decimal("1.00"), None), (7, Decimal("1.00"), 1000)]
    return customers, spark.createDataFrame(stock, "product_id bigint, price decimal(18,2), stock_quantity bigint")


def record(offset, order, customer, product, quantity, time):
    at = DAY + dt.timedelta(seconds=offset)
    return (offset, at, 0, order, str(customer), str(product), str(quantity), f"2025-12-01 {time}", "UPI", "Sent", "Pune", "")


def play(spark, scratch, name, job, batches, shop, *folders):
    """Land ``batches`` one after the other under ``name``, running the job after each."""
    for i, rows in enumerate(batches):
        land(spark, spark.createDataFrame(rows, ORDER_FEED), f"{scratch}/{name}", f"b{i}")
        source = feed.FeedSource(f"{scratch}/{name}/feed")
        job(spark, source, *shop, *[f"{scratch}/{name}/{f}" for f in ("out", *folders, "checkpoint")])
    return spark.read.parquet(f"{scratch}/{name}/out")


def test_a_late_order_joins_two_sessions(spark, scratch, shop):
    records = [
        record(0, "a", 1, 5, 1, "10:00:00"),
        record(1, "b", 1, 5, 1, "10:59:59"),
        record(2, "a", 1, 5, 1, "10:00:00"),  # delivered again
        record(3, "c", 2, 5, 1, "10:10:00"),
        record(4, "d", 1, 5, 1, "11:30:00"),  # 30 minutes and a second later: a new session
        record(5, "e", 1, 5, 1, "10:30:00"),  # late: exactly 30 minutes after a, and less before b
    ]

    def sessions(name, batches):
        slots = play(spark, scratch, name, feed.stream_session_activity, batches, shop)
        rows = feed.sessions_from_slots(slots).collect()
        return sorted((r.customer_id, f"{r.session_start:%H:%M}", f"{r.last_order_ts:%H:%M}", r.orders) for r in rows)

    apart = sessions("early", [records[:5]])
    assert apart == [(1, "10:00", "10:00", 1), (1, "10:59", "10:59", 1), (1, "11:30", "11:30", 1), (2, "10:10", "10:10", 1)]
    joined = [(1, "10:00", "10:59", 3), (1, "11:30", "11:30", 1), (2, "10:10", "10:10", 1)]
    assert sessions("two", [records[:3], records[3:]]) == joined
    assert sessions("each", [[r] for r in records]) == joined


def test_a_product_runs_out_once(spark, scratch, shop):
    records = [
        record(0, "a", 1, 5, 2, "10:00:00"),
        record(1, "b", 1, 6, 9, "10:00:00"),  # unknown stock never runs out
        record(2, "a", 1, 5, 2, "10:00:00"),  # delivered again: counts once
        record(3, "c", 2, 5, 1, "10:00:00"),  # all that is left, but not more
        record(4, "d", 1, 5, -1, "10:00:00"),
        record(5, "e", 1, 5, 2, "10:00:00"),  # 4 of 3
        record(6, "f", 1, 5, -4, "10:00:00"),
        record(7, "g", 1, 5, 9, "10:00:00"),  # over the stock a second time
    ]
    for name, cuts in (("one", [0, 8]), ("three", [0, 3, 6, 8]), ("each", range(9))):
        batches = [records[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        found = play(spark, scratch, name, feed.stream_stockouts, batches, shop, "totals").collect()
        assert [(r.product_id, r.stock_quantity, r.feed_offset, r.units_ordered) for r in found] == [(5, 3, 5, 4)]


def test_popular_products_are_added_up_in_spans(spark, shop):
    orders = spark.range(2500).selectExpr("7L as product_id", "id as feed_offset", "timestamp'2025-12-01' as arrival_ts", "1L as quantity")
    stock = spark.createDataFrame([(7, 1000, 10)], "product_id bigint, stock_quantity bigint, ordered bigint")
    for span in (1, 7, 1000, 10_000):
        (found,) = feed.first_over_stock(orders, stock, span).collect()
        assert (found.feed_offset, found.units_ordered) == (990, 1001)


def test_orders_of_a_file_that_lands_late_are_kept(spark, scratch, shop):
    batches = [[record(10, "a", 1, 5, 1, "10:00:00")], [record(5, "c", 1, 5, 1, "10:00:00"), record(6, "a", 1, 5, 1, "10:00:00")]]
    kept = play(spark, scratch, "late", feed.stream_dedup_orders, batches, shop).collect()
    assert sorted((r.order_id, r.feed_offset) for r in kept) == [("a", 10), ("c", 5)]


def test_stock_watch_finds_new_orders_once_per_micro_batch(spark, scratch, shop):
    land(spark, spark.createDataFrame([record(i, f"o{i}", 1, 5, 1, "10:00:00") for i in range(6)], ORDER_FEED), scratch, "a")
    folders = [f"{scratch}/{f}" for f in ("out", "totals", "checkpoint")]
    query = feed.stream_stockouts(spark, feed.FeedSource(f"{scratch}/feed"), *shop, *folders)
    updated = [state["numRowsUpdated"] for batch in query.recentProgress for state in batch["stateOperators"]]
    assert sum(updated) == 6
