"""Batch jobs that write outputs: the cleaning run, catalog publishing, dashboards.

Each job writes every output once and reads it back for its summary, so the
summary describes what was stored, not a recomputation.  Outputs are replaced
on a rerun.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import schemas, session
from shoplake.plans import reports
from shoplake.plans.cleaning import clean_orders
from shoplake.plans.tables import CsvShopTables, ShopTables
from shoplake.sources import append_csv, read_csv, write_csv

CLEAN_OUTPUTS = {
    "customers": schemas.CUSTOMERS,
    "products": schemas.PRODUCTS,
    "orders": schemas.ORDERS,
}


def run_cleaning(tables: ShopTables, output_dir: str) -> dict[str, DataFrame]:
    """Clean the three raw exports, write them as CSV under ``output_dir`` and read them back.

    Dimensions are cleaned and written first; the orders are then cleaned
    against the *written* dimensions, so every stored order key refers to a
    stored customer and product.  Each output is a header CSV folder in the
    fixed column order of its schema, replaced on a rerun.  Two summaries lie
    beside them: ``table_row_counts`` and ``top_products``, the five products
    with the highest revenue.
    """
    spark, out = tables.spark, output_dir.rstrip("/")

    def store(name: str, df: DataFrame) -> DataFrame:
        schema = CLEAN_OUTPUTS.get(name, df.schema)
        write_csv(df, f"{out}/{name}", schema.names)
        return read_csv(spark, f"{out}/{name}", schema)

    customers = store("customers", tables.customers)
    products = store("products", tables.products)
    orders = store("orders", clean_orders(tables.raw_orders, customers, products, tables.as_of))
    # The text of the stored orders is parsed once: one row per product serves both summaries.
    sold = (
        orders.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("order_value"))
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        row_counts = store("table_row_counts", reports.table_row_counts(customers, products, sold, "orders"))
        top_products = store("top_products", reports.top_products_named(sold, products))
    finally:
        sold.unpersist()
    return {
        "customers": customers,
        "products": products,
        "orders": orders,
        "table_row_counts": row_counts,
        "top_products": top_products,
    }


def clean_star_schema(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the Parquet exports of ``source_dir`` and return the sizes of the written tables."""
    out = output_dir or session.output_dir(spark, "clean", source_dir)
    return run_cleaning(ShopTables(spark, source_dir), out)["table_row_counts"]


def clean_csv_exports(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the CSV exports of ``source_dir`` and return the written orders.

    CSV exports have no read-order column of their own, so none is returned.
    """
    out = output_dir or session.output_dir(spark, "clean", source_dir)
    return run_cleaning(CsvShopTables(spark, source_dir), out)["orders"].drop(schemas.LOAD_SEQ)


def store_quarantine(spark: SparkSession, source_dir: str, name: str, rejected: DataFrame) -> DataFrame:
    """Store rejected rows beside the clean tables of ``source_dir``, replacing earlier ones."""
    path = f"{session.output_dir(spark, 'clean', source_dir)}/quarantine_{name}"
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def append_orders_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None, appends: int = 4) -> DataFrame:
    """Keep exported orders and later arrivals, as received, in one CSV table and return it.

    The table starts with the order export.  The feed's records are then
    added in ``appends`` steps by arrival, each as new files, so stored rows
    are never written again.
    """
    out = output_dir or session.output_dir(spark, "orders_csv", source_dir)
    tables = ShopTables(spark, source_dir)
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in schemas.RAW_ORDER_FIELDS]
    write_csv(tables.raw_orders.select(*text), out)
    first, last = tables.order_feed.agg(F.min("batch_id"), F.max("batch_id")).first()
    if first is not None:
        width = (last - first) // appends + 1
        for start in range(first, last + 1, width):
            arrived = tables.order_feed.where(F.col("batch_id").between(start, start + width - 1))
            append_csv(arrived.select(*text), out)
    return read_csv(spark, out, tables.raw_orders.select(*text).schema)


def _counts_of(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionAll, parts)


def publish_star_schema(
    spark: SparkSession, source_dir: str, database: str = "shop", location: str | None = None
) -> DataFrame:
    """Publish clean customers, products and orders as catalog tables of ``database``.

    ``orders`` is partitioned by ``month``.  Each table is stored in its own
    folder under ``location`` (by default a folder in the session's shared
    folder) and replaced on a rerun, also by a new session whose catalog has
    not seen it yet.  Returns the row count read back from each published
    table.
    """
    tables = ShopTables(spark, source_dir)
    where = location or f"{session.shared_dir(spark)}/shoplake-warehouse/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{where}'")
    outputs = {"customers": tables.customers, "products": tables.products, "orders": tables.orders}
    for name, df in outputs.items():
        writer = df.write.mode("overwrite").format("parquet").option("path", f"{where}/{name}")
        if name == "orders":
            writer = writer.partitionBy("month")
        writer.saveAsTable(f"`{database}`.`{name}`")
    return _counts_of(spark, {name: spark.table(f"`{database}`.`{name}`") for name in outputs})


DASHBOARD_TABLES = (
    "kpi_summary",
    "monthly_revenue_trend",
    "daily_revenue",
    "top_products_by_revenue",
    "state_revenue",
    "customer_segments",
    "status_distribution",
    "payment_method_usage",
)


def dashboard_tables(tables: ShopTables) -> dict[str, DataFrame]:
    """The dashboard reports, computed from one set of clean tables."""
    o = tables.orders
    return {
        "kpi_summary": reports.kpi_summary(o),
        "monthly_revenue_trend": reports.monthly_revenue_trend(o),
        "daily_revenue": reports.daily_revenue(o),
        "top_products_by_revenue": reports.top_products_by_revenue(o),
        "state_revenue": reports.state_revenue(o, tables.customers),
        "customer_segments": reports.customer_segments(o),
        "status_distribution": reports.status_distribution(o),
        "payment_method_usage": reports.payment_method_usage(o),
    }


def dashboard_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Recompute and store every dashboard table, then return their stored row counts.

    The clean orders are written once to ``output_dir`` and every report is
    computed from that stored copy, so the fact table is cleaned once per
    refresh rather than once per report.  Each report replaces its table.
    """
    out = (output_dir or session.output_dir(spark, "dashboard", source_dir)).rstrip("/")
    fresh = ShopTables(spark, source_dir)
    fresh.orders.write.mode("overwrite").parquet(f"{out}/_clean_orders")
    fresh.customers.write.mode("overwrite").parquet(f"{out}/_clean_customers")
    stored = ShopTables(spark, source_dir)
    stored.__dict__["orders"] = spark.read.parquet(f"{out}/_clean_orders")
    stored.__dict__["customers"] = spark.read.parquet(f"{out}/_clean_customers")
    for name, df in dashboard_tables(stored).items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return _counts_of(spark, {name: spark.read.parquet(f"{out}/{name}") for name in DASHBOARD_TABLES})
