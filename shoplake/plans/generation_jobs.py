"""Generation jobs sized like the raw exports of a source folder.

Each job counts the rows of the matching raw export and generates a stand-in
table of that size with seed 42 and ``as_of`` 2026-01-01 00:00:00 UTC.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.plans import generate
from shoplake.plans.tables import ShopTables
from shoplake.session import output_dir, prepare_session, run_dir
from shoplake.sources import read_csv, write_csv
from shoplake.streaming.generator import run_order_stream

SEED = 42


def _sizes(spark: SparkSession, source_dir: str) -> tuple[int, int, int]:
    t = ShopTables(spark, source_dir)
    return t.raw_customers.count(), t.raw_products.count(), t.raw_orders.count()


def generate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    n = ShopTables(spark, source_dir).raw_customers.count()
    return generate.generate_customers(spark, n, SEED)


def generate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    n = ShopTables(spark, source_dir).raw_products.count()
    return generate.generate_products(spark, n, SEED)


def generate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    n_customers, n_products, n_orders = _sizes(spark, source_dir)
    products = generate.generate_products(spark, n_products, SEED)
    return generate.generate_orders(spark, n_orders, n_customers, products, n_products, SEED)


def write_dataset(
    spark: SparkSession,
    target_dir: str,
    mode: str = "batch",
    n_customers: int = 50,
    n_products: int = 20,
    n_orders: int = 100,
    seed: int = 42,
) -> dict[str, DataFrame]:
    """Write consistent stand-in customers, products and orders as header CSV and read them back.

    Mode ``batch`` replaces all three tables.  Mode ``stream`` appends orders
    to ``order_stream``, a micro-batch at a time, until it holds ``n_orders``;
    running it again with a larger number continues where it stopped.
    """
    if mode not in ("batch", "stream"):
        raise ValueError(f"mode must be 'batch' or 'stream', not {mode!r}")
    prepare_session(spark)
    out = target_dir.rstrip("/")
    products = generate.generate_products(spark, n_products, seed)
    tables = {"customers": generate.generate_customers(spark, n_customers, seed), "products": products}
    orders = generate.generate_orders(spark, n_orders, n_customers, products, n_products, seed)
    if mode == "batch":
        tables["orders"] = orders
    for name, df in tables.items():
        write_csv(df, f"{out}/{name}", generate.GENERATED_COLUMNS[name])
    stored = {name: read_csv(spark, f"{out}/{name}", _schema(df, name)) for name, df in tables.items()}
    if mode == "stream":
        sink = f"{out}/order_stream"
        run_order_stream(spark, sink, f"{out}/order_stream_progress", n_customers, n_products, n_orders, seed)
        stored["orders"] = read_csv(spark, sink, _schema(orders, "orders"))
    return stored


def _schema(df: DataFrame, name: str) -> T.StructType:
    return df.select(*generate.GENERATED_COLUMNS[name]).schema


def generate_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all three stand-in tables and return their stored row counts."""
    stored = write_dataset(
        spark, output_dir(spark, "generated", source_dir), "batch", *_sizes(spark, source_dir), seed=SEED
    )
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in stored.items()
    ]
    return reduce(DataFrame.unionAll, counts)


def generate_order_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream as many generated orders as the order feed holds, then read the CSV folder back."""
    n_customers, n_products, _ = _sizes(spark, source_dir)
    total = ShopTables(spark, source_dir).order_feed.count()
    out = run_dir(spark, "generate_order_stream")
    return write_dataset(spark, out, "stream", n_customers, n_products, total, SEED)["orders"]
