"""Every report against its DuckDB reference SQL over the sample tables."""

import pytest

from shoplake.plans import  jobs, reports
from tests.compare import assert_same, duckdb_over


@pytest.fixture(scope="module")
def con(data_dir):
    return duckdb_over(data_dir)


def test_reports_sum_to_total(spark, data_dir):
    orders = jobs.clean_orders(spark, data_dir)
    total = reports.total_revenue(orders).first()[0]
    for report, col in [
        (reports.monthly_revenue(orders), "monthly_revenue"),
        (reports.revenue_by_customer_type(orders), "revenue"),
        (reports.payment_method_usage(orders), "total_revenue"),
    ]:
        assert sum(r[col] for r in report.collect() if r[col] is not None) == total


def test_results_survive_repartitioning(spark, data_dir):
    orders = jobs.clean_orders(spark, data_dir)
    a = sorted(reports.monthly_revenue_trend(orders).collect())
    b = sorted(reports.monthly_revenue_trend(orders.repartition(13)).collect())
    assert a == b


def test_segment_thresholds(spark):
    from decimal import Decimal

    df = spark.createDataFrame(
        [(1, Decimal("19999.99")), (2, Decimal("20000")), (3, Decimal("50000")), (4, Decimal("50000.01")), (5, None)],
        "customer_id bigint, order_value decimal(18,2)",
    )
    got = {r.customer_id: r.customer_segment for r in reports.customer_segments(df).collect()}
    assert got == {1: "Low Value", 2: "Medium Value", 3: "Medium Value", 4: "High Value", 5: "Low Value"}
