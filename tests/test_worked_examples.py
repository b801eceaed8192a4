"""Reports over a few made-up orders, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplake import schemas
from shoplake.plans import history, reports
from tests.compare import rows_of


@pytest.fixture(scope="module")
def orders(spark):
    # Null values, blank labels, a repeat customer, and an order at the very start of a month.
    rows = [
        (1, "o1", 1, 11, 2, dt.datetime(2025, 1, 31, 23, 30), "Upi", "Completed", "Pune", Decimal("100.00"), "2025-01"),
        (2, "o2", 1, 12, 1, dt.datetime(2025, 2, 1, 0, 0), "Upi", "", "Pune", None, "2025-02"),
        (3, "o3", 2, 11, 1, dt.datetime(2025, 3, 5, 9, 0), "", "Completed", "", Decimal("50000.00"), "2025-03"),
        (4, "o4", 3, 13, 3, dt.datetime(2025, 3, 5, 9, 0), "Cod", "Completed", "Pune", Decimal("20000.00"), "2025-03"),
    ]
    return spark.createDataFrame(rows, schemas.ORDERS)


EXPECTED = {
    "customer_segments": [
        (1, 100, "Low Value"), (2, 50000, "Medium Value"), (3, 20000, "Medium Value"),
    ],
    "top_customers": [(1, 100, 2), (2, 50000, 1), (3, 20000, 1)],
    "repeat_vs_new_customers": [("New Customer", 2), ("Repeat Customer", 1)],
    "revenue_by_customer_type": [("New", 70000), ("Repeat", 100)],
    "status_distribution": [("", 1, 25), ("Completed", 3, 75)],
    "payment_method_usage": [("", 1, 50000), ("Cod", 1, 20000), ("Upi", 2, 100)],
    "month_over_month_growth": [
        ("2025-01", 100, None, None), ("2025-02", None, 100, None), ("2025-03", 70000, None, None),
    ],
    "order_value_histogram": [(100, 1, 100), (10000, 2, 70000), (None, 1, None)],
    "repeat_purchase_interval": [(1, 1, 1)],
}


@pytest.mark.parametrize("report", EXPECTED)
def test_report(orders, report):
    assert rows_of(getattr(reports, report)(orders)) == EXPECTED[report]


def test_headline_numbers(orders):
    assert tuple(reports.kpi_summary(orders).first())[:4] == (Decimal("70100.00"), 4, 3, 7)


@pytest.mark.parametrize("span", [2, 1000])
def test_status_history(spark, span):
    day = [dt.datetime(2025, 12, d) for d in range(1, 8)]
    # Made-up reports of order x: exported as Paid, then Paid, Sent, Sent, Paid; order y only in the feed.
    rows = [("x", -1, "Paid", None), ("x", 1, "Paid", day[1]), ("x", 2, "Sent", day[2]), ("x", 5, "Sent", day[5]),
            ("x", 6, "Paid", day[6]), ("y", 3, "", day[3])]
    records = spark.createDataFrame(rows, "order_id string, position bigint, status string, at timestamp")
    assert sorted(map(tuple, history.status_history(records, span).collect())) == [
        ("x", 1, "Paid", None, day[2], False),
        ("x", 2, "Sent", day[2], day[6], False),
        ("x", 3, "Paid", day[6], None, True),
        ("y", 1, "", day[3], None, True),
    ]
