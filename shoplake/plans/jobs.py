"""Runnable report jobs: each reads the raw exports of ``source_dir`` and returns one report.

Every function takes a session and a folder holding ``raw_customers``,
``raw_products`` and ``raw_orders`` Parquet tables, cleans them with the rules
of :mod:`shoplake.plans.cleaning` (``as_of`` 2026-01-01 00:00:00 UTC) and
returns the report of the same name from :mod:`shoplake.plans.reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import strip_text
from shoplake.plans import (
    admission,
    affinity,
    analytics,
    cleaning,
    double_signups,
    history,
    identity,
    incremental,
    pipeline,
    quality,
    recommend,
    reports,
    sequences,
    shifts,
    status_paths,
    waits,
)
from shoplake.schemas import ORDER_COLUMNS
from shoplake.plans.tables import ShopTables
from shoplake.session import output_dir
from shoplake.sources import table_path


def preview_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.preview_orders(ShopTables(spark, source_dir).orders)


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.total_revenue(ShopTables(spark, source_dir).orders)


def total_revenue_rounded(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.total_revenue_rounded(ShopTables(spark, source_dir).orders)


def total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.total_orders(ShopTables(spark, source_dir).orders)


def total_orders_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.total_orders_distinct(ShopTables(spark, source_dir).orders)


def unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unique_customers(ShopTables(spark, source_dir).orders)


def total_items_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.total_items_sold(ShopTables(spark, source_dir).orders)


def avg_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.avg_order_value(ShopTables(spark, source_dir).orders)


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.kpi_summary(ShopTables(spark, source_dir).orders)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_revenue(ShopTables(spark, source_dir).orders)


def monthly_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_revenue_trend(ShopTables(spark, source_dir).orders)


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_revenue(ShopTables(spark, source_dir).orders)


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.month_over_month_growth(ShopTables(spark, source_dir).orders)


def rolling_7day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rolling_7day_revenue(ShopTables(spark, source_dir).orders)


def cumulative_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cumulative_revenue(ShopTables(spark, source_dir).orders)


def order_time_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_time_pattern(ShopTables(spark, source_dir).orders)


def payment_method_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_method_monthly(ShopTables(spark, source_dir).orders)


def top_products_by_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_quantity(ShopTables(spark, source_dir).orders)


def best_sellers_with_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.best_sellers_with_revenue(ShopTables(spark, source_dir).orders)


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_revenue(ShopTables(spark, source_dir).orders)


def order_value_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_value_histogram(ShopTables(spark, source_dir).orders)


def revenue_by_shipping_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_shipping_city(ShopTables(spark, source_dir).orders)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers(ShopTables(spark, source_dir).orders)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_segments(ShopTables(spark, source_dir).orders)


def repeat_vs_new_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeat_vs_new_customers(ShopTables(spark, source_dir).orders)


def revenue_by_customer_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_customer_type(ShopTables(spark, source_dir).orders)


def status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.status_distribution(ShopTables(spark, source_dir).orders)


def payment_method_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_method_usage(ShopTables(spark, source_dir).orders)


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_active_customers(ShopTables(spark, source_dir).orders)


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_rfm(ShopTables(spark, source_dir).orders)


def customer_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_lifetime(ShopTables(spark, source_dir).orders)


def top_products_named(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return reports.top_products_named(t.orders, t.products)


def product_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return reports.product_category_revenue(t.orders, t.products)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return reports.revenue_by_category(t.orders, t.products)


def revenue_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return reports.revenue_by_brand(t.orders, t.products)


def monthly_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return reports.monthly_revenue_by_category(t.orders, t.products)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return reports.top_products_per_category(t.orders, t.products)


def category_cancellation_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return reports.category_cancellation_rates(t.orders, t.products)


def products_never_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return reports.products_never_ordered(t.orders, t.products)


def stock_vs_units_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return reports.stock_vs_units_sold(t.orders, t.products)


def state_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return reports.state_revenue(t.orders, t.customers)


def top_customers_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return reports.top_customers_per_state(t.orders, t.customers)


def signup_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return reports.signup_cohort_retention(t.orders, t.customers)


def signup_to_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return reports.signup_to_first_order(t.orders, t.customers)


def repeat_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    orders = quality.orders_with_read_time(t.raw_orders, t.customers, t.products, t.as_of)
    return reports.repeat_purchase_interval(orders)


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return reports.customers_without_orders(t.orders, t.customers)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return reports.table_row_counts(t.customers, t.products, t.orders)


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopTables(spark, source_dir).customers


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopTables(spark, source_dir).products


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopTables(spark, source_dir).orders


def quarantine_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    rejected = quality.quarantine_orders(t.raw_orders, t.customers, t.products)
    return pipeline.store_quarantine(spark, source_dir, "orders", rejected)


def quarantine_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    rejected = quality.quarantine_customers(ShopTables(spark, source_dir).raw_customers)
    return pipeline.store_quarantine(spark, source_dir, "customers", rejected)


def quarantine_products(spark: SparkSession, source_dir: str) -> DataFrame:
    rejected = quality.quarantine_products(ShopTables(spark, source_dir).raw_products)
    return pipeline.store_quarantine(spark, source_dir, "products", rejected)


def reconcile_order_values(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return quality.reconcile_order_values(t.raw_orders, t.customers, t.products, t.as_of)


def cleaning_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return quality.cleaning_quality_report(t.raw_customers, t.raw_products, t.raw_orders, t.as_of)


def approx_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_unique_customers(ShopTables(spark, source_dir).orders)


def approx_monthly_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_monthly_unique_customers(ShopTables(spark, source_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return analytics.approx_order_value_quantiles(t.orders, t.products)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_top_products(ShopTables(spark, source_dir).orders)


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_revenue_forecast(ShopTables(spark, source_dir).orders)


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return analytics.product_demand_forecast(t.orders, as_of=t.as_of)


def customer_value_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return analytics.customer_value_clusters(t.orders, as_of=t.as_of)


def resolve_customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.resolve_customer_identities(ShopTables(spark, source_dir).raw_customers)


def clean_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.clean_star_schema(spark, source_dir)


def append_orders_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.append_orders_csv(spark, source_dir)


def publish_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.publish_star_schema(spark, source_dir)


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.dashboard_refresh(spark, source_dir)


def _source_version(spark: SparkSession, source_dir: str) -> str:
    """A number that changes when any file of the raw exports does; no column is read."""
    files = [
        spark.read.parquet(table_path(source_dir, name)).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
        )
        for name in ("raw_customers", "raw_products", "raw_orders")
    ]
    every_file = files[0].unionAll(files[1]).unionAll(files[2]).distinct()
    return str(every_file.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0])


def incremental_clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the order export in two loads, the earlier half of its rows first.

    Progress belongs to one version of the exports and of the cleaning rules,
    so a repeated run resumes it and changed exports are cleaned anew.
    """
    t = ShopTables(spark, source_dir)
    version = f"{cleaning.RULES_VERSION}/{_source_version(spark, source_dir)}"
    table_dir = f"{output_dir(spark, 'incremental_orders', source_dir)}/{version}"
    half = t.raw_orders.agg((F.max("load_seq") / 2).cast("bigint")).first()[0]
    for upto in (half, None):
        table = incremental.incremental_clean_orders(
            spark, t.raw_orders, t.customers, t.products, table_dir, upto, t.as_of
        )
    return table.select(*ORDER_COLUMNS)


def upsert_orders_from_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    table_dir = output_dir(spark, "merged_orders", source_dir)
    return incremental.upsert_orders_from_feed(spark, t.orders, t.order_feed, t.customers, t.products, table_dir)


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return history.status_history(history.order_records(t.orders, t.order_feed, t.customers, t.products))


def readmit_quarantined_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all orders with the earlier half of customers and products, then admit the rest with the later half."""
    t = ShopTables(spark, source_dir)
    store = admission.AdmissionStore(spark, output_dir(spark, "admitted_orders", source_dir))

    def earlier_half(raw: DataFrame) -> DataFrame:
        top = raw.agg(F.max("load_seq")).first()[0] or 0
        return raw.where(F.col("load_seq") * 2 <= top)

    customers = cleaning.clean_customers(earlier_half(t.raw_customers))
    products = cleaning.clean_products(earlier_half(t.raw_products))
    store.admit(1, t.raw_orders, customers, products, t.as_of)
    return store.admit(2, None, t.customers, t.products, t.as_of)


def basket_affinity_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return affinity.basket_affinity(quality.orders_with_read_time(t.raw_orders, t.customers, t.products, t.as_of))


def time_to_next_order(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    orders = quality.orders_with_read_time(t.raw_orders, t.customers, t.products, t.as_of)
    return waits.time_to_next_order(orders, t.products)


def sales_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return shifts.sales_change_points(quality.orders_with_read_time(t.raw_orders, t.customers, t.products, t.as_of))


def status_path_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast over statuses without outer white space; a status that only differs there is no change."""
    t = ShopTables(spark, source_dir)
    records = history.order_records(t.orders, t.order_feed, t.customers, t.products)
    return status_paths.status_path_forecast(history.status_history(records.withColumn("status", strip_text("status"))))


def fuzzy_customer_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return double_signups.fuzzy_customer_matches(ShopTables(spark, source_dir).customers)


def frequent_purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    orders = quality.orders_with_read_time(t.raw_orders, t.customers, t.products, t.as_of)
    return sequences.frequent_purchase_sequences(orders, t.products)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommend.product_recommendations(ShopTables(spark, source_dir).orders)
