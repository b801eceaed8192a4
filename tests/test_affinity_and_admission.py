"""Product affinity against brute force, and orders admitted from quarantine."""

import collections
import datetime as dt
import itertools
import random

import pytest

from shoplake.plans import admission, affinity, cleaning, jobs
from shoplake.plans.tables import ShopTables
from tests.compare import assert_same, duckdb_over, rows_of


def brute_force(orders, days=30):
    bought = collections.defaultdict(set)
    buyers = collections.defaultdict(set)
    for customer, product, time in orders:
        bought[customer].add((product, time.date()))
        buyers[product].add(customer)
    pairs = collections.Counter()
    for items in bought.values():
        close = {(a, b) for (a, x), (b, y) in itertools.product(items, items) if a < b and abs((x - y).days) <= days}
        pairs.update(close)
    n = len(bought)
    return {(a, b): (c, c / n, c * n / (len(buyers[a]) * len(buyers[b]))) for (a, b), c in pairs.items() if c >= 2}


@pytest.mark.parametrize("heavy", [0, 300])
def test_affinity_equals_brute_force(spark, heavy):
    rng = random.Random(heavy)
    start = dt.datetime(2024, 1, 1, 12)
    customers = [rng.randint(1, 40) for _ in range(250)] + [100] * heavy  # made-up guest account
    orders = [(c, rng.randint(1, 12), start + dt.timedelta(days=rng.randint(0, 400))) for c in customers]
    orders += [(7, 1, start), (7, 2, start + dt.timedelta(days=30)), (8, 1, start), (8, 3, start + dt.timedelta(days=31))]
    frame = spark.createDataFrame(orders + orders[:20], "customer_id bigint, product_id bigint, order_timestamp timestamp")
    found = {(r.product_a, r.product_b): (r.customers, r.support, r.lift) for r in affinity.basket_affinity(frame).collect()}
    expected = brute_force(orders)
    assert found.keys() == expected.keys()
    for pair, values in expected.items():
        assert found[pair] == pytest.approx(values)


def test_affinity_without_orders(spark):
    none = spark.createDataFrame([], "customer_id bigint, product_id bigint, order_timestamp timestamp")
    assert affinity.basket_affinity(none).collect() == []


def test_affinity_and_admission_match_sql(spark, data_dir):
    con = duckdb_over(data_dir)
    assert_same(jobs.basket_affinity_by_customer(spark, data_dir), con, affinity.BASKET_AFFINITY_SQL)
    assert_same(jobs.readmit_quarantined_orders(spark, data_dir), con, admission.READMIT_ORDERS_SQL)


def order(seq, order_id, customer, product="5"):
    return (seq, order_id, customer, product, "1", "2025-01-01 10:00:00", "UPI", "Sent", "Pune", "")


def test_waiting_orders_replace_later_rows_and_loads_can_be_repeated(spark, data_dir, scratch):
    raw = ShopTables(spark, data_dir).raw_orders
    rows = [order(1, "a", "2"), order(2, "a", "1"), order(3, "b", "1"), order(4, "c", "3"), order(5, "b", "2")]
    rows = spark.createDataFrame(rows, "load_seq bigint, " + ", ".join(f"{c} string" for c in raw.columns if c != "load_seq"))
    products = spark.createDataFrame([(5, 2)], "product_id bigint, price int").selectExpr("product_id", "cast(price as decimal(18,2)) price")
    early = spark.createDataFrame([(1,)], "customer_id bigint")
    later = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    store = admission.AdmissionStore(spark, f"{scratch}/orders")

    def held(table):
        return sorted((r.load_seq, r.admitted_in) for r in table.collect())

    assert held(store.admit(1, rows, early, products)) == [(2, 1), (3, 1)]
    assert sorted(r.load_seq for r in store.waiting(1).collect()) == [1, 4, 5]
    after = [(1, 2), (3, 1)]
    assert held(store.admit(2, None, later, products)) == after
    assert [r.load_seq for r in store.waiting(2).collect()] == [4]
    # Repeated, and repeated after a stop that left only the first of the load's tables.
    assert held(store.admit(2, None, later, products)) == after
    assert held(store.admit(1, rows, early, products)) == [(2, 1), (3, 1)]
    assert held(store.admit(2, None, later, products)) == after


def test_a_load_checks_the_keys_once_and_keeps_odd_rows_waiting(spark, data_dir, scratch, monkeypatch):
    raw = ShopTables(spark, data_dir).raw_orders
    rows = [order(1, "a", "1.0"), order(2, "b", None), order(3, "c", "x"), order(4, None, "1"), order(5, "", "1"), order(6, "d", "1", None)]
    rows = spark.createDataFrame(rows, raw.schema)
    products = spark.createDataFrame([(5, 2)], "product_id bigint, price int").selectExpr("product_id", "cast(price as decimal(18,2)) price")
    customers = spark.createDataFrame([(1,), (1,)], "customer_id bigint")
    store = admission.AdmissionStore(spark, f"{scratch}/orders")
    write, plans = store._write, {}

    def watched(rows, name, load):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        write(rows, name, load)

    monkeypatch.setattr(store, "_write", watched)
    table = store.admit(1, rows, customers, products)
    assert sorted((r.load_seq, r.order_id) for r in table.collect()) == [(1, "a"), (4, "")]
    assert rows_of(store.waiting(1)) == rows_of(rows.where("load_seq in (2, 3, 6)"))
    assert "InMemoryTableScan" in plans["orders"] and "InMemoryTableScan" in plans["waiting"]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_all_keys_known_at_once_equals_the_batch_cleaner(spark, data_dir, scratch):
    t = ShopTables(spark, data_dir)
    table = admission.AdmissionStore(spark, f"{scratch}/orders").admit(1, t.raw_orders, t.customers, t.products)
    orders = cleaning.clean_orders(t.raw_orders, t.customers, t.products)
    assert table.drop("admitted_in").exceptAll(orders).isEmpty() and table.count() == orders.count()


def test_orders_with_unknown_keys_are_not_read_further(spark, data_dir):
    t = ShopTables(spark, data_dir)
    known = cleaning.known_orders(t.raw_orders, cleaning.as_of_literal(), t.customers.checkpoint(), t.products.checkpoint())
    plan = known._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Join", 1)
    assert "regexp_extract_all" in above and "regexp_extract_all" not in below
