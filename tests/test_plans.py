"""Plan shape of the order cleaner: JVM-only, pruned scans, map-side keep-first."""

from shoplake.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_orders_plan(spark, data_dir):
    plan = plan_of(jobs.clean_orders(spark, data_dir))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "WindowGroupLimit" in plan
    customer_scan = [line for line in plan.splitlines() if "raw_customers" in line]
    assert customer_scan and all("phone" not in line and "signup_date" not in line for line in customer_scan)


def test_reports_aggregate_before_joining(spark, data_dir):
    plan = plan_of(jobs.revenue_by_category(spark, data_dir))
    assert plan.count("HashAggregate") >= 4
    assert "EvalPython" not in plan
