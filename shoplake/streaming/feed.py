"""Structured Streaming jobs over the order feed.

The feed is a folder that receives small files of order records (the raw
order text plus ``feed_offset``, ``arrival_ts`` and ``batch_id``).  Every job
reads it with the declared text schema, cleans and prices each micro-batch
against static clean dimensions with the order-cleaning rules (an unreadable
order time becomes the record's arrival time) and writes to a sink whose
progress is checkpointed, so a stopped job restarts where it left off without
losing or repeating records.

Sinks are exactly-once in one of two ways: the file sink (which commits each
micro-batch's files in its own log), or ``foreachBatch`` overwriting the
partitions that the micro-batch owns (its epoch, or the days whose totals it
changed), so a replayed epoch replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake import schemas
from shoplake.functions import coerce_int
from shoplake.plans import cleaning
from shoplake.session import prepare_session, shared_dir

FEED_ORDER_COLUMNS = ("feed_offset", "arrival_ts", *[c for c in schemas.ORDER_COLUMNS if c != "load_seq"])


@dataclass
class FeedSource:
    """Where the feed lands and how much of it one micro-batch takes."""

    path: str
    max_files_per_trigger: int = 4


@dataclass
class Trigger:
    """``available_now`` processes what has landed and stops; otherwise runs every ``interval``."""

    available_now: bool = True
    interval: str = "30 seconds"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def read_feed(spark: SparkSession, source: FeedSource) -> DataFrame:
    """The feed folder as a stream with the declared feed schema."""
    prepare_session(spark)
    return (
        spark.readStream.schema(schemas.ORDER_FEED)
        .option("maxFilesPerTrigger", source.max_files_per_trigger)
        .parquet(source.path)
    )


def clean_feed(feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Clean, key-filter and price feed records; no deduplication."""
    parsed = cleaning.parse_orders(feed.drop("batch_id"), F.col("arrival_ts"))
    return cleaning.price_orders(parsed, customers, products).select(*FEED_ORDER_COLUMNS)


def _run(writer, trigger: Trigger) -> StreamingQuery:
    query = trigger.apply(writer).start()
    if trigger.available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def stream_orders(
    spark: SparkSession,
    source: FeedSource,
    customers: DataFrame,
    products: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Append every kept, priced feed record to a Parquet folder."""
    kept = clean_feed(read_feed(spark, source), customers, products)
    writer = kept.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode(
        "append"
    ).option("path", output_dir)
    return _run(writer, trigger)


def late_records(cleaned: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Records that arrived more than ``max_delay_seconds`` after their order time."""
    lateness = (F.unix_micros("arrival_ts") - F.unix_micros("order_timestamp")).cast("bigint")
    seconds = F.when(lateness >= 0, F.floor(lateness / 1000000)).otherwise(F.ceil(lateness / 1000000))
    return cleaned.select(
        "feed_offset", "order_id", "order_timestamp", "arrival_ts", seconds.cast("bigint").alias("lateness_seconds")
    ).where(F.col("lateness_seconds") > max_delay_seconds)


def stream_late_records(
    spark: SparkSession,
    source: FeedSource,
    customers: DataFrame,
    products: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = Trigger(),
    max_delay_seconds: int = 3600,
) -> StreamingQuery:
    """Append records that arrived more than an hour after their order time."""
    late = late_records(clean_feed(read_feed(spark, source), customers, products), max_delay_seconds)
    writer = late.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).option(
        "path", output_dir
    )
    return _run(writer, trigger)


# -- sinks written per micro-batch ----------------------------------------------

def _partition_writer(path: str, partition: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that replaces the partitions a micro-batch touches, also when it is replayed."""

    def write(batch: DataFrame, epoch: int) -> None:
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition)
            .parquet(path)
        )

    return write


def _epoch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that stores each micro-batch in its own ``epoch`` partition."""
    write = _partition_writer(path, "epoch")
    return lambda batch, epoch: write(batch.withColumn("epoch", F.lit(epoch).cast("bigint")), epoch)


# -- first record per order id ------------------------------------------------

def _run_on_new_orders(
    spark: SparkSession,
    source: FeedSource,
    customers: DataFrame,
    products: DataFrame,
    checkpoint_dir: str,
    trigger: Trigger,
    write: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Give each micro-batch's new orders to ``write``: the first record of every order id not seen before.

    Checkpointed state holds the record with the smallest feed offset per
    order id, combined within each task before the shuffle, and the times of
    the first and the last micro-batch that brought the id.  An id is new when
    both are the same, wherever its offset lies.  A replayed micro-batch keeps
    its time, so it finds the same orders.
    """
    cleaned = clean_feed(read_feed(spark, source), customers, products)
    seen = cleaned.withColumn("seen", F.current_timestamp())
    first = seen.groupBy("order_id").agg(
        F.min_by(F.struct(*cleaned.columns), "feed_offset").alias("first"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )

    def write_new(batch: DataFrame, epoch: int) -> None:
        write(batch.where("first_seen = last_seen").select("first.*"), epoch)

    writer = first.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write_new)
    return _run(writer, trigger)


def stream_dedup_orders(
    spark: SparkSession,
    source: FeedSource,
    customers: DataFrame,
    products: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Append the first record of each order id, dropping redeliveries and repeats."""
    return _run_on_new_orders(spark, source, customers, products, checkpoint_dir, trigger, _epoch_writer(output_dir))


# -- sessions -------------------------------------------------------------------

SESSION_GAP_SECONDS = 1800


def stream_session_activity(
    spark: SparkSession,
    source: FeedSource,
    customers: DataFrame,
    products: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = Trigger(),
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Store what sessions are made of: each customer's orders per slot of one gap's length.

    Orders in one slot always belong to one session, so their number and their
    first and last time say all about them.  Every micro-batch adds its own
    counts; :func:`sessions_from_slots` puts them together.  A late order can
    thus extend a session or join two at any time, and a customer with very
    many orders takes no more than a row per slot and micro-batch.
    """
    append = _epoch_writer(output_dir)

    def write(orders: DataFrame, epoch: int) -> None:
        slot = F.floor(F.unix_micros("order_timestamp") / (gap_seconds * 1_000_000)).alias("slot")
        slots = orders.groupBy("customer_id", slot).agg(
            F.min("order_timestamp").alias("first_ts"), F.max("order_timestamp").alias("last_ts"), F.count(F.lit(1)).alias("orders")
        )
        append(slots, epoch)

    return _run_on_new_orders(spark, source, customers, products, checkpoint_dir, trigger, write)


def sessions_from_slots(slots: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``customer_id, session_start, last_order_ts, orders`` as of the slots stored so far.

    An order at most ``gap_seconds`` after the one before belongs to its session.
    """
    from pyspark.sql.window import Window

    whole = slots.groupBy("customer_id", "slot").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("orders").alias("orders")
    )
    by_time = Window.partitionBy("customer_id").orderBy("slot")
    pause = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(by_time))
    opens = F.coalesce((pause > gap_seconds * 1_000_000).cast("int"), F.lit(1))
    numbered = whole.withColumn("opens", opens).withColumn("session", F.sum("opens").over(by_time))
    return numbered.groupBy("customer_id", "session").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("last_order_ts"), F.sum("orders").alias("orders")
    ).drop("session")


# -- stock ----------------------------------------------------------------------

_TOTALS = "product_id bigint, ordered bigint, ran_out boolean, turn bigint"


def first_over_stock(orders: DataFrame, stock: DataFrame, span: int = 1_000_000) -> DataFrame:
    """The first order of each product at which all units ordered exceed ``stock``.

    ``stock`` has ``product_id, stock_quantity`` and the units ``ordered``
    before.  A very popular product's orders are added up within spans of feed
    positions.  Only one total per span is ordered over the whole product, and
    only the span where the stock is exceeded is looked through.
    """
    from pyspark.sql.window import Window

    within = Window.partitionBy("product_id", "span").orderBy("feed_offset")
    across = Window.partitionBy("product_id").orderBy("span")
    spanned = orders.select("product_id", "feed_offset", "arrival_ts", "quantity", F.floor(F.col("feed_offset") / span).alias("span"))
    running = spanned.withColumn("units", F.sum("quantity").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    spans = running.groupBy("product_id", "span").agg(F.sum("quantity").alias("total"), F.max("units").alias("highest"))
    earlier = F.coalesce(F.sum("total").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = spans.withColumn("earlier", earlier).join(stock.where("stock_quantity is not null"), "product_id")
    reached = reached.withColumn("base", F.col("ordered") + F.col("earlier")).where("base + highest > stock_quantity")
    where = reached.groupBy("product_id").agg(F.min(F.struct("span", "base", "stock_quantity")).alias("at")).select("product_id", "at.*")
    over = running.join(where, ["product_id", "span"]).where("base + units > stock_quantity")
    found = F.struct("stock_quantity", "feed_offset", "arrival_ts", (F.col("base") + F.col("units")).alias("units_ordered"))
    return over.groupBy("product_id").agg(F.min_by(found, "feed_offset").alias("one")).select("product_id", "one.*")


def stream_stockouts(
    spark: SparkSession,
    source: FeedSource,
    customers: DataFrame,
    products: DataFrame,
    output_dir: str,
    totals_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Append each product once, when the orders of the feed first exceed its stock.

    The units ordered so far lie beside the output, one row per product.  They
    are kept for the last two micro-batches, so a replayed one starts from the
    same totals and replaces what it wrote.  A micro-batch's new orders are
    checkpointed, since both results read them several times and each reading
    would otherwise go through the state of all order ids again.
    """
    shared_dir(spark)  # checkpoints need it
    append = _epoch_writer(output_dir)
    keep = _partition_writer(totals_dir, "turn")

    def write(orders: DataFrame, epoch: int) -> None:
        session = orders.sparkSession
        orders = orders.select("product_id", "feed_offset", "arrival_ts", "quantity").checkpoint()
        stock = products.select("product_id", "stock_quantity")
        if epoch > 0:
            kept = session.read.schema(_TOTALS).parquet(totals_dir).where(F.col("turn") == (epoch - 1) % 2)
            stock = stock.join(kept.drop("turn"), "product_id", "left")
        else:
            stock = stock.withColumns({"ordered": F.lit(0), "ran_out": F.lit(False)})
        stock = stock.select(
            "product_id",
            "stock_quantity",
            F.coalesce("ordered", F.lit(0)).cast("bigint").alias("ordered"),
            F.coalesce("ran_out", F.lit(False)).alias("ran_out"),
        )
        out = first_over_stock(orders, stock.where("not ran_out")).persist()
        append(out, epoch)
        added = orders.groupBy("product_id").agg(F.sum("quantity").alias("added"))
        totals = stock.join(added, "product_id", "left").join(out.select("product_id", F.lit(True).alias("now")), "product_id", "left")
        totals = totals.select(
            "product_id",
            (F.col("ordered") + F.coalesce("added", F.lit(0))).alias("ordered"),
            (F.col("ran_out") | F.coalesce("now", F.lit(False))).alias("ran_out"),
            F.lit(epoch % 2).cast("bigint").alias("turn"),
        )
        keep(totals, epoch)
        out.unpersist()

    return _run_on_new_orders(spark, source, customers, products, checkpoint_dir, trigger, write)


# -- running aggregates ---------------------------------------------------------

def stream_daily_revenue(
    spark: SparkSession,
    source: FeedSource,
    customers: DataFrame,
    products: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Running records and revenue per order day, in checkpointed state.

    Each micro-batch emits the days it changed with their new totals, which
    replace those days in the sink.
    """
    cleaned = clean_feed(read_feed(spark, source), customers, products)
    daily = cleaned.groupBy(F.to_date("order_timestamp").alias("order_date")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("order_value").cast("decimal(28,2)").alias("revenue")
    )
    writer = daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(
        _partition_writer(output_dir, "order_date")
    )
    return _run(writer, trigger)


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row per key of an epoch-partitioned sink of running totals."""
    from pyspark.sql.window import Window

    rows = spark.read.parquet(path)
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("epoch").desc()))
    return rows.withColumn("_n", newest).where("_n = 1").drop("_n", "epoch")


def stream_kpi_state(
    spark: SparkSession,
    source: FeedSource,
    customers: DataFrame,
    products: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Running per-order and per-customer totals, the state behind the feed's headline numbers.

    One checkpointed aggregation keyed by ``(kind, key)`` holds a row per
    distinct order id (kind ``o``, with its records, units and revenue) and
    per distinct customer (kind ``c``).  Distinct counts are exact and
    records sent twice are counted where the feed appends them.
    """
    cleaned = clean_feed(read_feed(spark, source), customers, products)
    keyed = cleaned.select(
        F.explode(
            F.array(
                F.struct(F.lit("o").alias("kind"), F.col("order_id").alias("key"), "quantity", "order_value"),
                F.struct(
                    F.lit("c").alias("kind"),
                    F.col("customer_id").cast("string").alias("key"),
                    F.lit(None).cast("bigint").alias("quantity"),
                    F.lit(None).cast(schemas.MONEY).alias("order_value"),
                ),
            )
        ).alias("k")
    ).select("k.*")
    state = keyed.groupBy("kind", "key").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("quantity").alias("items"),
        F.sum("order_value").cast("decimal(28,2)").alias("revenue"),
    )
    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(
        _epoch_writer(output_dir)
    )
    return _run(writer, trigger)


def kpi_from_state(state: DataFrame) -> DataFrame:
    """Headline numbers from the latest per-key rows written by :func:`stream_kpi_state`."""
    is_order = F.col("kind") == "o"
    return state.agg(
        F.sum(F.when(is_order, F.col("records"))).cast("bigint").alias("records"),
        F.count(F.when(is_order, 1)).alias("distinct_orders"),
        F.count(F.when(F.col("kind") == "c", 1)).alias("distinct_customers"),
        F.sum(F.when(is_order, F.col("items"))).cast("bigint").alias("total_items"),
        F.sum(F.when(is_order, F.col("revenue"))).cast("decimal(28,2)").alias("total_revenue"),
    )


def stream_status_counts(
    spark: SparkSession,
    source: FeedSource,
    customers: DataFrame,
    products: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Running record count per status; the state has one row per status value."""
    cleaned = clean_feed(read_feed(spark, source), customers, products)
    counts = cleaned.groupBy("status").agg(F.count(F.lit(1)).alias("records"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(
        _epoch_writer(output_dir)
    )
    return _run(writer, trigger)


# -- split intake ---------------------------------------------------------------

def split_feed(batch: DataFrame, customers: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept and priced records, quarantined records with the reason) of one batch of the feed."""
    keyed = batch.select(
        "*",
        coerce_int("customer_id").alias("_cid"),
        coerce_int("product_id").alias("_pid"),
    )
    known_c = customers.select(F.col("customer_id").alias("_cid")).distinct().withColumn("_c_ok", F.lit(True))
    known_p = products.select(F.col("product_id").alias("_pid")).withColumn("_p_ok", F.lit(True))
    flagged = keyed.join(known_c, "_cid", "left").join(known_p, "_pid", "left")
    reason = F.when(F.col("_c_ok").isNull(), "invalid_customer").when(F.col("_p_ok").isNull(), "invalid_product")
    quarantined = flagged.where(reason.isNotNull()).select(
        "feed_offset", "order_id", "customer_id", "product_id", reason.alias("reason")
    )
    kept = clean_feed(batch, customers, products)
    return kept, quarantined


def stream_intake_with_quarantine(
    spark: SparkSession,
    source: FeedSource,
    customers: DataFrame,
    products: DataFrame,
    orders_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """One stream, two sinks: priced records to ``orders_dir``, rejected ones to ``quarantine_dir``."""
    feed = read_feed(spark, source)

    def write(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        kept, quarantined = split_feed(batch, customers, products)
        _epoch_writer(orders_dir)(kept, epoch)
        _epoch_writer(quarantine_dir)(quarantined, epoch)
        batch.unpersist()

    writer = feed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return _run(writer, trigger)


# -- windows on order time ------------------------------------------------------

def stream_hourly_revenue_watermarked(
    spark: SparkSession,
    source: FeedSource,
    customers: DataFrame,
    products: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = Trigger(),
    delay: str = "2 hours",
) -> StreamingQuery:
    """Hourly records and revenue by order time, each window written once it closes.

    A window closes when the watermark (the latest order time seen minus
    ``delay``) passes its end; records for a closed window are dropped.
    """
    cleaned = clean_feed(read_feed(spark, source), customers, products)
    hourly = (
        cleaned.withWatermark("order_timestamp", delay)
        .groupBy(F.window("order_timestamp", "1 hour"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum("order_value").cast("decimal(28,2)").alias("revenue"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "records",
            "revenue",
        )
    )
    writer = hourly.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint_dir
    ).option("path", output_dir)
    return _run(writer, trigger)
