"""Jobs that write: reruns replace, merges follow both inputs, and stored tables hold exact values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.plans import generation_jobs, incremental, jobs, pipeline, reports
from shoplake.plans.tables import ShopTables
from shoplake.sources import read_csv, write_csv
from tests.compare import rows_of


def test_cleaning_run_stores_exact_tables_and_replaces_them(spark, data_dir, scratch):
    tables = ShopTables(spark, data_dir)
    for _ in range(2):
        counts = pipeline.clean_star_schema(spark, data_dir, scratch).first()
    assert tuple(counts) == (tables.customers.count(), tables.products.count(), tables.orders.count())
    for name, schema in pipeline.CLEAN_OUTPUTS.items():
        assert rows_of(read_csv(spark, f"{scratch}/{name}", schema)) == rows_of(getattr(tables, name))


def test_summaries_parse_the_stored_orders_once(spark, data_dir, scratch, monkeypatch):
    plans = {}

    def watched(df, path, columns=None):
        plans[path.rsplit("/", 1)[-1]] = df._jdf.queryExecution().executedPlan().toString()
        write_csv(df, path, columns)

    monkeypatch.setattr(pipeline, "write_csv", watched)
    written = pipeline.run_cleaning(ShopTables(spark, data_dir), scratch)
    for name in ("table_row_counts", "top_products"):
        assert "InMemoryTableScan" in plans[name]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    expected = reports.top_products_named(written["orders"], written["products"])
    assert rows_of(written["top_products"]) == rows_of(expected)


def test_cleaning_run_without_orders_still_writes_its_summaries(spark, data_dir, scratch):
    tables = ShopTables(spark, data_dir)
    tables.__dict__["raw_orders"] = tables.raw_orders.where("false")
    written = pipeline.run_cleaning(tables, scratch)
    assert written["table_row_counts"].first().orders == 0
    assert written["top_products"].count() == 0


def test_csv_exports_clean_like_parquet_ones(spark, data_dir, scratch):
    tables = ShopTables(spark, data_dir)
    for name, n in (("raw_customers", 2), ("raw_products", 1), ("raw_orders", 3)):
        export = getattr(tables, name).repartitionByRange(n, "load_seq").sortWithinPartitions("load_seq")
        columns = [c for c in export.columns if c != "load_seq"]
        export.select(*columns[::-1]).write.options(
            header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(f"{scratch}/in/{name}")
    got = pipeline.clean_csv_exports(spark, f"{scratch}/in", f"{scratch}/out")
    assert rows_of(got) == rows_of(tables.orders.drop("load_seq"))


def test_appended_order_table_keeps_every_record(spark, data_dir, scratch):
    tables = ShopTables(spark, data_dir)
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in schemas.RAW_ORDER_FIELDS]
    expected = rows_of(tables.raw_orders.select(*text).unionAll(tables.order_feed.select(*text)))
    for _ in range(2):
        assert rows_of(pipeline.append_orders_csv(spark, data_dir, f"{scratch}/orders")) == expected


def test_quarantine_and_clean_orders_share_out_the_export(spark, data_dir):
    for _ in range(2):
        rejected = jobs.quarantine_orders(spark, data_dir).select("load_seq")
    both = rejected.unionAll(jobs.clean_orders(spark, data_dir).select("load_seq"))
    assert rows_of(both) == rows_of(ShopTables(spark, data_dir).raw_orders.select("load_seq"))


@pytest.fixture
def merge(spark, scratch):
    """Merge made-up (order_id, month number) exports and (offset, order_id, month number) feed records."""
    customers = spark.createDataFrame([(1,)], "customer_id bigint")
    products = spark.createDataFrame([(5, 2)], "product_id bigint, price int").withColumn(
        "price", F.col("price").cast(schemas.MONEY)
    )

    def run(exported, fed):
        when = [(o, 1, 5, 1, dt.datetime(2025, m, 3), "Upi", "Paid", "Pune", None, f"2025-{m:02d}") for o, m in exported]
        fields = [f for f in schemas.ORDERS.fields if f.name != "load_seq"]
        target = spark.createDataFrame(when, type(schemas.ORDERS)(fields))
        records = [
            (n, dt.datetime(2025, 12, 1), n, o, "1", "5", "1", f"2025-{m:02d}-03 00:00:00", "UPI", "Sent", "Pune", "")
            for n, o, m in fed
        ]
        feed = spark.createDataFrame(records, schemas.ORDER_FEED)
        stored = incremental.upsert_orders_from_feed(spark, target, feed, customers, products, f"{scratch}/merged")
        return sorted((r.order_id, r.month, r.source) for r in stored.collect())

    return run


def test_merge_moves_the_only_order_of_a_month(merge):
    assert merge([("x", 11)], []) == [("x", "2025-11", "export")]
    assert merge([("x", 11)], [(1, "x", 12)]) == [("x", "2025-12", "feed")]


def test_merge_takes_in_a_grown_export_and_repeats_without_change(merge, scratch):
    import glob

    merge([("x", 11)], [(1, "y", 12)])
    grown = merge([("x", 11), ("z", 10)], [(1, "y", 12)])
    assert grown == [("x", "2025-11", "export"), ("y", "2025-12", "feed"), ("z", "2025-10", "export")]
    files = sorted(glob.glob(f"{scratch}/merged/month=*/*.parquet"))
    assert merge([("x", 11), ("z", 10)], [(1, "y", 12)]) == grown
    assert sorted(glob.glob(f"{scratch}/merged/month=*/*.parquet")) == files


def test_generator_entry_point_has_both_modes(spark, scratch):
    batch = generation_jobs.write_dataset(spark, f"{scratch}/batch", "batch", 9, 9, 40, seed=7)
    stream = generation_jobs.write_dataset(spark, f"{scratch}/stream", "stream", 9, 9, 40, seed=7)
    assert {name: df.count() for name, df in batch.items()} == {"customers": 9, "products": 9, "orders": 40}
    assert stream["orders"].select("order_id").distinct().count() == 40
    with pytest.raises(ValueError):
        generation_jobs.write_dataset(spark, scratch, "both")
