"""Waiting times, sales shifts and status paths against hand-worked and brute-force results."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from shoplake.plans import jobs, shifts, status_paths, waits
from tests.compare import assert_same, duckdb_over

ORDERS = "customer_id long, product_id long, order_timestamp timestamp, load_seq long"


def test_waits_count_customers_who_have_not_returned(spark):
    at = lambda day, hour=0: dt.datetime(2025, 1, day, hour)
    orders = [(1, 1, at(1), 1), (1, 1, at(1, 5), 2), (1, 2, at(4), 3), (2, 1, at(2), 4), (3, 1, at(3), 5), (3, 1, at(5), 6)]
    products = spark.createDataFrame([(1, "A"), (2, "B")], "product_id long, category string")
    found = waits.time_to_next_order(spark.createDataFrame(orders, ORDERS), products).collect()
    # Waits in A: 0, 3 and 2 days ended; 3 and 0 days still open. B has only an open one.
    expected = [("A", 0, 5, 1, 0.8), ("A", 2, 3, 1, 0.8 * 2 / 3), ("A", 3, 2, 1, 0.8 / 3)]
    assert [tuple(r)[:4] for r in sorted(found)] == [e[:4] for e in expected]
    assert [r.still_away for r in sorted(found)] == pytest.approx([e[4] for e in expected])


def test_waits_work_out_their_orders_once(spark):
    orders = spark.range(9).selectExpr("id as load_seq", "id % 3 as customer_id", "1L as product_id", "timestamp_seconds(id * 90000) as order_timestamp")
    products = spark.createDataFrame([(1, "A")], "product_id long, category string")
    found = waits.time_to_next_order(orders, products)
    assert "Range (" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() > 0


def test_waits_match_sql(spark, data_dir):
    assert_same(jobs.time_to_next_order(spark, data_dir), duckdb_over(data_dir), waits.TIME_TO_NEXT_ORDER_SQL)


def cheapest(counts, shortest):
    n = len(counts)
    divisions = []
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                sums = [(sum(counts[a:b]), b - a) for a, b in zip(edges, edges[1:])]
                divisions.append((k * 3 * math.log(n) - sum(2 * s * math.log(s / m) for s, m in sums if s), k, cuts))
    least = min(d[0] for d in divisions)
    return list(min(d[1:] for d in divisions if d[0] < least + 1e-6)[1])


def test_boundaries_equal_brute_force():
    rng = np.random.default_rng(5)
    found = 0
    for trial in range(150):
        n = int(rng.integers(1, 17))
        levels = np.repeat(rng.choice([0, 1, 6, 20], 6), 3)[:n]
        counts = rng.poisson(levels) if trial % 2 else levels
        expected = cheapest(counts.tolist(), 3) if n >= 3 else []
        assert shifts.boundaries(counts, 3) == expected
        found += len(expected)
    assert found > 50


def test_series_solved_together_are_divided_as_if_alone():
    rng = np.random.default_rng(3)
    series = [np.concatenate((rng.poisson(1, n), rng.poisson(level, n))) for n in (1, 3, 4, 9, 20) for level in (0, 1, 9)]
    together = shifts.boundaries_of_all(series, 3)
    assert together == [shifts.boundaries(counts, 3) for counts in series]
    assert any(together)


def test_planted_shift_is_found(spark):
    start = dt.datetime(2025, 1, 1, 9)
    rows = [(1, 7, start + dt.timedelta(days=d), 0) for d in range(60) for _ in range(2 if d < 30 else 9)]
    rows += [(1, 8, start + dt.timedelta(days=d), 0) for d in range(60)] + [(1, 9, start + dt.timedelta(days=59), 0)]
    found = shifts.sales_change_points(spark.createDataFrame(rows, ORDERS)).collect()
    assert [tuple(r) for r in found] == [(7, dt.date(2025, 1, 31), 2.0, 9.0)]


def test_paths_with_a_loop_and_a_dead_end(spark):
    moves = {("Pending", "Shipped"): 3, ("Pending", "Cancelled"): 1, ("Shipped", "Pending"): 1, ("Shipped", "Delivered"): 1}
    moves |= {("Held", "Lost"): 1, ("Held", "Shipped"): 1, ("Delivered", "Held"): 5}
    paths = status_paths.expected_paths(moves, ["Pending", "Shipped", "Held", "Lost"])
    # p = 1 + 3/4 s and s = 1 + p/2 give p = 2.8; c = 1/4 + 3/4 * c/2 gives c = 0.4.
    assert paths["Pending"] == pytest.approx((2.8, 0.4)) and paths["Shipped"] == pytest.approx((2.4, 0.2))
    assert paths["Held"] is None and paths["Lost"] is None

    versions = [("a", 1, "Pending"), ("a", 2, "Cancelled"), ("b", 1, "Pending"), (None, 1, "Lost")]
    history = spark.createDataFrame(versions, "order_id string, version long, status string")
    assert [tuple(r) for r in status_paths.status_path_forecast(history).collect()] == [("Lost", 1, None, None), ("Pending", 1, 1.0, 1.0)]
