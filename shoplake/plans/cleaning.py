"""The three table cleaners: raw exports in, typed star-schema tables out.

The order of the steps is part of the result:

* customers -- parse, drop rows without an id or name, keep the first row per
  normalised e-mail (rows without an e-mail share one key);
* products  -- parse, drop rows without an id or name, keep the first row per id;
* orders    -- parse, keep rows whose customer and product are in the clean
  dimensions, price them from the product, and only then keep the first row
  per order id, so the first *valid* copy of a resent order wins.

"First" always means the smallest ``load_seq``.  The ``parse_*`` functions
apply the typing rules without dropping anything; the quarantine and identity
jobs build on them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.functions import (
    blank_if_null,
    coerce_int,
    default_quantity,
    line_value,
    month_label,
    normalize_email,
    normalize_phone_e164,
    parse_timestamp,
    round_money,
    strip_text,
    title_case,
)
from shoplake.operators import drop_missing_required, enforce_foreign_keys, keep_first
from shoplake.plans import sqltext as q

# Names the rules below: stored progress made under other rules is not resumed.
RULES_VERSION = "v2"

# Fixed run instant used for order times that cannot be read.
AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def as_of_literal(as_of: dt.datetime = AS_OF) -> Column:
    """``as_of`` as a timestamp literal, independent of the session time zone."""
    return F.lit(as_of).cast("timestamp")


def parse_customers(raw: DataFrame, day_first: bool = False) -> DataFrame:
    """Type every raw customer row; nothing is dropped."""
    return raw.select(
        F.col(schemas.LOAD_SEQ),
        coerce_int("customer_id").alias("customer_id"),
        strip_text(blank_if_null("name")).alias("name"),
        normalize_email("email").alias("email"),
        normalize_phone_e164("phone").alias("phone"),
        title_case(blank_if_null("city")).alias("city"),
        title_case(blank_if_null("state")).alias("state"),
        parse_timestamp("signup_date", day_first).alias("signup_date"),
    )


def clean_customers(raw: DataFrame, day_first: bool = False) -> DataFrame:
    """The customer dimension: typed, with the first row per e-mail kept."""
    parsed = drop_missing_required(parse_customers(raw, day_first), ["customer_id", "name"])
    return keep_first(parsed, ["email"]).select(*schemas.CUSTOMER_COLUMNS)


def parse_products(raw: DataFrame) -> DataFrame:
    """Type every raw product row; nothing is dropped."""
    return raw.select(
        F.col(schemas.LOAD_SEQ),
        coerce_int("product_id").alias("product_id"),
        strip_text(blank_if_null("product_name")).alias("product_name"),
        title_case(blank_if_null("category")).alias("category"),
        title_case(blank_if_null("brand")).alias("brand"),
        round_money("price").alias("price"),
        coerce_int("stock_quantity").alias("stock_quantity"),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """The product dimension: typed, cent prices, the first row per product id kept."""
    parsed = drop_missing_required(parse_products(raw), ["product_id", "product_name"])
    return keep_first(parsed, ["product_id"]).select(*schemas.PRODUCT_COLUMNS)


def parse_orders(raw: DataFrame, unreadable_time: Column, day_first: bool = False) -> DataFrame:
    """Type order rows; ``unreadable_time`` fills times that cannot be read.

    Columns other than the nine order fields (such as ``load_seq`` or the feed
    position) pass through.
    """
    fields = set(schemas.RAW_ORDER_FIELDS)
    passthrough = [c for c in raw.columns if c not in fields]
    return raw.select(
        *passthrough,
        blank_if_null("order_id").alias("order_id"),
        coerce_int("customer_id").alias("customer_id"),
        coerce_int("product_id").alias("product_id"),
        default_quantity("quantity").alias("quantity"),
        F.coalesce(parse_timestamp("order_timestamp", day_first), unreadable_time).alias(
            "order_timestamp"
        ),
        title_case(blank_if_null("payment_method")).alias("payment_method"),
        title_case(blank_if_null("status")).alias("status"),
        title_case(blank_if_null("shipping_city")).alias("shipping_city"),
    )


def price_orders(parsed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Keep orders with a known customer and product and price them from the product.

    The customer check is a semi join, since a customer id may occur twice in
    the dimension.  Products are unique per id, so one inner join both checks
    the key and brings the price.  The exporter's own value is never used.
    """
    known = enforce_foreign_keys(parsed, customers, "customer_id")
    return _with_value(known.join(products.select("product_id", "price"), "product_id", "inner"))


def _with_value(priced: DataFrame) -> DataFrame:
    return priced.withColumn("order_value", line_value("price", "quantity")).withColumn(
        "month", month_label("order_timestamp")
    )


def known_orders(raw: DataFrame, unreadable_time: Column, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The rows of :func:`price_orders` over :func:`parse_orders`, for exports where many keys are unknown.

    The keys are read and checked first, so the other fields are only read
    where both are known.
    """
    keyed = raw.withColumns({"_customer": coerce_int("customer_id"), "_product": coerce_int("product_id")})
    known = enforce_foreign_keys(keyed, customers, "_customer", "customer_id")
    priced = known.join(products.select(F.col("product_id").alias("_product"), "price"), "_product", "inner")
    parsed = parse_orders(priced, unreadable_time)
    keys = {"customer_id": F.col("_customer"), "product_id": F.col("_product")}
    return _with_value(parsed.withColumns(keys).drop("_customer", "_product"))


def clean_orders(
    raw: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    as_of: dt.datetime = AS_OF,
    day_first: bool = False,
) -> DataFrame:
    """The order fact: typed, valid keys only, repriced, one row per order id."""
    parsed = parse_orders(raw, as_of_literal(as_of), day_first)
    priced = price_orders(parsed, customers, products)
    return keep_first(priced, ["order_id"]).select(*schemas.ORDER_COLUMNS)


# Reference SQL (DuckDB) for the three cleaners, over views named like the raw
# tables.  CLEAN_TABLES_SQL is a WITH clause defining clean_customers,
# clean_products and clean_orders; report queries append their own SELECT.
PARSED_CUSTOMERS_SQL = f"""
select load_seq,
  {q.whole_number('customer_id')} as customer_id,
  {q.strip(q.blank('name'))} as name,
  {q.email('email')} as email,
  {q.phone('phone')} as phone,
  {q.title(q.blank('city'))} as city,
  {q.title(q.blank('state'))} as state,
  {q.timestamp('signup_date')} as signup_date
from raw_customers"""

PARSED_PRODUCTS_SQL = f"""
select load_seq,
  {q.whole_number('product_id')} as product_id,
  {q.strip(q.blank('product_name'))} as product_name,
  {q.title(q.blank('category'))} as category,
  {q.title(q.blank('brand'))} as brand,
  {q.money('price')} as price,
  {q.whole_number('stock_quantity')} as stock_quantity
from raw_products"""

PARSED_ORDERS_SQL = f"""
select load_seq,
  {q.blank('order_id')} as order_id,
  {q.whole_number('customer_id')} as customer_id,
  {q.whole_number('product_id')} as product_id,
  {q.quantity('quantity')} as quantity,
  coalesce({q.timestamp('order_timestamp')}, timestamp '2026-01-01 00:00:00') as order_timestamp,
  {q.title(q.blank('payment_method'))} as payment_method,
  {q.title(q.blank('status'))} as status,
  {q.title(q.blank('shipping_city'))} as shipping_city
from raw_orders"""

CLEAN_TABLES_SQL = f"""
with parsed_customers as ({PARSED_CUSTOMERS_SQL}),
clean_customers as (
  select * exclude (rn) from (
    select *, row_number() over (partition by email order by load_seq) as rn
    from parsed_customers where customer_id is not null and name is not null)
  where rn = 1),
parsed_products as ({PARSED_PRODUCTS_SQL}),
clean_products as (
  select * exclude (rn) from (
    select *, row_number() over (partition by product_id order by load_seq) as rn
    from parsed_products where product_id is not null and product_name is not null)
  where rn = 1),
parsed_orders as ({PARSED_ORDERS_SQL}),
priced_orders as (
  select o.*, cast(p.price * o.quantity as decimal(18,2)) as order_value
  from parsed_orders o join clean_products p using (product_id)
  where o.customer_id in (select customer_id from clean_customers)),
clean_orders as (
  select load_seq, order_id, customer_id, product_id, quantity, order_timestamp,
    payment_method, status, shipping_city, order_value, strftime(order_timestamp, '%Y-%m') as month
  from (select *, row_number() over (partition by order_id order by load_seq) as rn from priced_orders)
  where rn = 1)
"""

CLEAN_CUSTOMERS_SQL = CLEAN_TABLES_SQL + "select * from clean_customers"
CLEAN_PRODUCTS_SQL = CLEAN_TABLES_SQL + "select * from clean_products"
CLEAN_ORDERS_SQL = CLEAN_TABLES_SQL + "select * from clean_orders"
