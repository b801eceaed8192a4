"""Lazy access to the raw exports and the clean tables of one source folder."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplake import schemas
from shoplake.plans import cleaning
from shoplake.session import prepare_session
from shoplake.sources import read_raw_csv, read_raw_table


class ShopTables:
    """The raw and clean tables of a folder holding ``raw_*.parquet`` exports.

    Each property is a lazily built DataFrame, so a job only scans what it uses
    and Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.datetime = cleaning.AS_OF):
        self.spark = prepare_session(spark)
        self.source_dir = source_dir
        self.as_of = as_of

    @cached_property
    def raw_customers(self) -> DataFrame:
        return read_raw_table(self.spark, self.source_dir, "raw_customers")

    @cached_property
    def raw_products(self) -> DataFrame:
        return read_raw_table(self.spark, self.source_dir, "raw_products")

    @cached_property
    def raw_orders(self) -> DataFrame:
        return read_raw_table(self.spark, self.source_dir, "raw_orders")

    @cached_property
    def order_feed(self) -> DataFrame:
        return read_raw_table(self.spark, self.source_dir, "order_feed")

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw_customers)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw_products)

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw_orders, self.customers, self.products, self.as_of)


class CsvShopTables(ShopTables):
    """The same tables over exports that are folders of header CSV files."""

    @cached_property
    def raw_customers(self) -> DataFrame:
        return read_raw_csv(self.spark, f"{self.source_dir}/raw_customers", schemas.RAW_CUSTOMER_FIELDS)

    @cached_property
    def raw_products(self) -> DataFrame:
        return read_raw_csv(self.spark, f"{self.source_dir}/raw_products", schemas.RAW_PRODUCT_FIELDS)

    @cached_property
    def raw_orders(self) -> DataFrame:
        return read_raw_csv(self.spark, f"{self.source_dir}/raw_orders", schemas.RAW_ORDER_FIELDS)
