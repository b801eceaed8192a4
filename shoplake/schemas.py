"""Schemas of the raw exports and of the clean star schema.

Raw exports are text: every business column is a string exactly as typed,
plus one landing column that records the order in which rows were read.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


RAW_CUSTOMER_FIELDS = ("customer_id", "name", "email", "phone", "city", "state", "signup_date")
RAW_PRODUCT_FIELDS = ("product_id", "product_name", "category", "brand", "price", "stock_quantity")
RAW_ORDER_FIELDS = (
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "order_timestamp",
    "payment_method",
    "status",
    "shipping_city",
    "order_value",
)

LOAD_SEQ = "load_seq"

RAW_CUSTOMERS = T.StructType([T.StructField(LOAD_SEQ, T.LongType()), *_text(*RAW_CUSTOMER_FIELDS)])
RAW_PRODUCTS = T.StructType([T.StructField(LOAD_SEQ, T.LongType()), *_text(*RAW_PRODUCT_FIELDS)])
RAW_ORDERS = T.StructType([T.StructField(LOAD_SEQ, T.LongType()), *_text(*RAW_ORDER_FIELDS)])
ORDER_FEED = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        *_text(*RAW_ORDER_FIELDS),
    ]
)

MONEY = T.DecimalType(18, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField(LOAD_SEQ, T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("signup_date", T.TimestampType()),
    ]
)
PRODUCTS = T.StructType(
    [
        T.StructField(LOAD_SEQ, T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("stock_quantity", T.LongType()),
    ]
)
ORDERS = T.StructType(
    [
        T.StructField(LOAD_SEQ, T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("order_timestamp", T.TimestampType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("shipping_city", T.StringType()),
        T.StructField("order_value", MONEY),
        T.StructField("month", T.StringType()),
    ]
)

CUSTOMER_COLUMNS = tuple(f.name for f in CUSTOMERS.fields)
PRODUCT_COLUMNS = tuple(f.name for f in PRODUCTS.fields)
ORDER_COLUMNS = tuple(f.name for f in ORDERS.fields)
