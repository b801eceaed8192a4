"""Stream mode of the generator: priced stand-in orders appended to a CSV folder.

A ``rate-micro-batch`` source numbers the orders, and the numbering depends
only on the checkpoint, never on timing.  Order ``i`` is generated from
``(seed, i)`` exactly as in batch mode, against fixed generated customers and
products.  The file sink commits each batch once, and every number that the
source hands out becomes a stored order, so a restart continues with the next
number, neither repeating nor skipping an order.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

from shoplake.plans import generate
from shoplake.session import prepare_session
from shoplake.sources.sinks import CSV_WRITE_OPTIONS


def _order_writer(
    spark: SparkSession, output_dir: str, checkpoint_dir: str, n_customers: int, n_products: int, seed: int, rows: int
) -> DataStreamWriter:
    """Writer that appends ``rows`` new orders per micro-batch to ``output_dir``."""
    prepare_session(spark)
    products = generate.generate_products(spark, n_products, seed)
    numbers = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows).load()
    orders = generate.orders_for_rows(numbers, "value", n_customers, products, n_products, seed)
    writer = orders.writeStream.format("csv").options(**CSV_WRITE_OPTIONS)
    return writer.option("checkpointLocation", checkpoint_dir).option("path", output_dir).outputMode("append")


def start_order_stream(
    spark: SparkSession,
    output_dir: str,
    checkpoint_dir: str,
    n_customers: int,
    n_products: int,
    seed: int = 42,
    rows_per_batch: int = 1000,
    interval: str = "1 second",
) -> StreamingQuery:
    """Start appending generated orders to ``output_dir`` until the query is stopped."""
    writer = _order_writer(spark, output_dir, checkpoint_dir, n_customers, n_products, seed, rows_per_batch)
    return writer.trigger(processingTime=interval).start()


def _stored_orders(spark: SparkSession, output_dir: str) -> int:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{output_dir}/_spark_metadata")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return 0
    return spark.read.csv(output_dir, header=True).where(F.col("order_id").isNotNull()).count()


def run_order_stream(
    spark: SparkSession,
    output_dir: str,
    checkpoint_dir: str,
    n_customers: int,
    n_products: int,
    total: int,
    seed: int = 42,
    rows_per_batch: int | None = None,
    interval_seconds: float = 1.0,
) -> None:
    """Append orders, one micro-batch per interval, until ``total`` are stored, earlier runs included.

    Each micro-batch asks the source for no more than is missing.  The first
    one asks for a single order, since it may also finish a batch that an
    earlier run had begun.  By default a run takes about eight batches.
    """
    rows_per_batch = rows_per_batch or max(1000, -(-total // 8))
    rows = 1
    while (missing := total - _stored_orders(spark, output_dir)) > 0:
        began = time.monotonic()
        writer = _order_writer(spark, output_dir, checkpoint_dir, n_customers, n_products, seed, min(rows, missing))
        writer.trigger(availableNow=True).start().awaitTermination()
        rows = rows_per_batch
        time.sleep(max(0.0, interval_seconds - (time.monotonic() - began)))
