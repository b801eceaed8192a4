"""Generated tables: stated ranges, distinct keys, and independence from partitioning."""

import re

from pyspark.sql import functions as F

from shoplake.plans import generate


def test_customers(spark):
    c = generate.generate_customers(spark, 500, seed=3)
    rows = c.collect()
    assert sorted(r.customer_id for r in rows) == list(range(1, 501))
    assert len({r.email for r in rows}) == 500 and all(r.email.count("@") == 1 for r in rows)
    assert all(r.name and r.phone and r.city and r.state for r in rows)
    assert all("2024-01-02" <= r.signup_date <= "2026-01-01" for r in rows)
    again = generate.generate_customers(spark, 500, seed=3).repartition(5)
    assert sorted(rows) == sorted(again.collect())
    assert sorted(rows) != sorted(generate.generate_customers(spark, 500, seed=4).collect())


def test_products_small_catalogue_is_distinct(spark):
    p = generate.generate_products(spark, 9, seed=1).collect()
    assert len({(r.category, r.product_name) for r in p}) == 9
    assert all(r.brand == r.product_name.split()[0] for r in p)
    big = generate.generate_products(spark, 200, seed=1).collect()
    assert all(100 <= r.price <= 50000 and 5 <= r.stock_quantity <= 100 for r in big)


def test_orders(spark):
    products = generate.generate_products(spark, 30, seed=5)
    o = generate.generate_orders(spark, 2000, 100, products, 30, seed=5)
    rows = o.collect()
    uuid = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
    assert len({r.order_id for r in rows}) == 2000 and all(uuid.match(r.order_id) for r in rows)
    assert all(1 <= r.customer_id <= 100 and 1 <= r.product_id <= 30 and 1 <= r.quantity <= 5 for r in rows)
    assert {r.payment_method for r in rows} <= {"UPI", "Card", "COD"}
    assert {r.status for r in rows} <= {"Completed", "Pending", "Cancelled"}
    assert all("2025-07-01" < r.order_timestamp <= "2026-01-01T00:00:00" for r in rows)
    price = {r.product_id: r.price for r in products.collect()}
    assert all(r.order_value == price[r.product_id] * r.quantity for r in rows)
    again = generate.generate_orders(spark, 2000, 100, products.repartition(3), 30, seed=5)
    assert sorted(rows) == sorted(again.collect())
    assert o.select(F.count_distinct("customer_id")).first()[0] > 50


def test_order_stream_continues_without_gaps(spark, scratch):
    from shoplake.streaming.generator import run_order_stream

    def stored():
        rows = spark.read.csv(f"{scratch}/out", header=True)
        return rows.count(), rows.select("order_id").distinct().count()

    run_order_stream(spark, f"{scratch}/out", f"{scratch}/checkpoint", 50, 20, 1500, interval_seconds=0)
    assert stored() == (1500, 1500)
    run_order_stream(spark, f"{scratch}/out", f"{scratch}/checkpoint", 50, 20, 6000, interval_seconds=0)
    assert stored() == (6000, 6000)
