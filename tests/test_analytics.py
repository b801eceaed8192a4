"""Forecasts and growth against values worked out by hand, on made-up orders."""

import datetime as dt

from shoplake.plans import reports

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_growth_keeps_small_ratios(spark):
    orders = spark.createDataFrame([("2025-01", "300000.00"), ("2025-02", "300000.01")], "month string, v string")
    orders = orders.selectExpr("month", "cast(v as decimal(18,2)) as order_value")
    growth = [r["growth_pct"] for r in reports.month_over_month_growth(orders).collect()]
    assert growth[0] is None and abs(growth[1] - 1 / 300000) < 1e-12
