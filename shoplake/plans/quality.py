"""Audit of a cleaning run: what was dropped, repaired or disputed, and why.

The quarantine tables keep every raw row the cleaning drops, with its text
exactly as received and the first rule that removed it, so that the clean
rows and the quarantined rows together account for the whole export.  Rows
are classified with the same joins and keep-first ranking as the cleaners,
and audit flags are carried through the cleaning as extra columns rather than
joined back afterwards.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.functions import (
    blank_if_null,
    coerce_int,
    normalize_email,
    parse_decimal,
    parse_timestamp,
    round_money,
    strip_text,
)
from shoplake.operators import keep_first
from shoplake.plans import cleaning
from shoplake.plans import sqltext as q
from shoplake.plans.cleaning import AS_OF, CLEAN_TABLES_SQL, as_of_literal


def _flag_known(df: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``key`` is non-null and present in ``dim``."""
    keys = dim.select(key).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _rejected(checked: DataFrame, raw_cols: list[str], keys: list[str], repeated: str) -> DataFrame:
    """Rows with a ``reason``, and with reason ``repeated`` those after the first valid row of their key.

    The kept rows are found as the cleaners find them and taken away by
    ``load_seq``, which is unique, so a key that many rows share is never
    gathered in one task.
    """
    kept = keep_first(checked.where(F.col("reason").isNull()), keys).select(schemas.LOAD_SEQ)
    rest = checked.join(kept, schemas.LOAD_SEQ, "left_anti")
    return rest.select(*raw_cols, F.coalesce("reason", F.lit(repeated)).alias("reason"))


def _check_order_keys(raw: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Raw order rows with the ``reason`` why their customer or product is invalid, else null."""
    keyed = raw.withColumns({"_cid": coerce_int("customer_id"), "_pid": coerce_int("product_id")})
    keyed = _flag_known(keyed, customers.select(F.col("customer_id").alias("_cid")), "_cid", "_c_ok")
    keyed = _flag_known(keyed, products.select(F.col("product_id").alias("_pid")), "_pid", "_p_ok")
    return keyed.withColumn(
        "reason", F.when(~F.col("_c_ok"), "invalid_customer").when(~F.col("_p_ok"), "invalid_product")
    )


def quarantine_orders(raw: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Raw order rows that clean_orders drops, with their raw text and the reason."""
    checked = _check_order_keys(raw, customers, products).withColumn("_oid", blank_if_null("order_id"))
    return _rejected(checked, [schemas.LOAD_SEQ, *schemas.RAW_ORDER_FIELDS], ["_oid"], "duplicate_order_id")


def _missing(key: str, name: str) -> Column:
    no_id = F.when(coerce_int(key).isNull(), "missing_id")
    return no_id.when(strip_text(blank_if_null(name)).isNull(), "missing_name")


def quarantine_customers(raw: DataFrame) -> DataFrame:
    """Raw customer rows that clean_customers drops, with their raw text and the reason."""
    checked = raw.withColumns({"reason": _missing("customer_id", "name"), "_email": normalize_email("email")})
    return _rejected(checked, [schemas.LOAD_SEQ, *schemas.RAW_CUSTOMER_FIELDS], ["_email"], "duplicate_email")


def quarantine_products(raw: DataFrame) -> DataFrame:
    """Raw product rows that clean_products drops, with their raw text and the reason."""
    checked = raw.withColumns({"reason": _missing("product_id", "product_name"), "_id": coerce_int("product_id")})
    return _rejected(checked, [schemas.LOAD_SEQ, *schemas.RAW_PRODUCT_FIELDS], ["_id"], "duplicate_id")


def _clean_orders_with(
    raw: DataFrame, customers: DataFrame, products: DataFrame, extra: dict[str, Column], as_of: dt.datetime
) -> DataFrame:
    """clean_orders, keeping the extra columns computed from each raw row."""
    parsed = cleaning.parse_orders(raw.withColumns(extra), as_of_literal(as_of))
    priced = cleaning.price_orders(parsed, customers, products)
    return keep_first(priced, ["order_id"]).select(*schemas.ORDER_COLUMNS, *extra)


def orders_with_read_time(
    raw: DataFrame, customers: DataFrame, products: DataFrame, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Clean orders without those whose order time could not be read and was filled in."""
    flag = {"_time_filled": parse_timestamp("order_timestamp").isNull()}
    kept = _clean_orders_with(raw, customers, products, flag, as_of)
    return kept.where(~F.col("_time_filled")).drop("_time_filled")


def reconcile_order_values(
    raw: DataFrame, customers: DataFrame, products: DataFrame, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Clean orders whose exporter-claimed value differs from the repriced value."""
    kept = _clean_orders_with(raw, customers, products, {"claimed_value": round_money("order_value")}, as_of)
    differs = ~F.col("claimed_value").eqNullSafe(F.col("order_value"))
    return kept.where(differs).select(
        "load_seq",
        "order_id",
        "claimed_value",
        "order_value",
        (F.col("claimed_value") - F.col("order_value")).cast("decimal(19,2)").alias("difference"),
    )


def _tally(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """One row per rule with the sum of its expression over ``df``, all from one pass."""
    sums = df.agg(*[F.coalesce(F.sum(n.cast("bigint")), F.lit(0)).alias(rule) for rule, n in rules.items()])
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("n")) for rule in rules])
    return sums.select(F.lit(table).alias("table_name"), F.inline(rows))


def cleaning_quality_report(
    raw_customers: DataFrame, raw_products: DataFrame, raw_orders: DataFrame, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Per table and rule, the number of rows the cleaning removed or repaired (11 rows).

    Repeated rows are the valid rows less the kept ones, so they are counted
    without being looked up.
    """
    customers = cleaning.clean_customers(raw_customers)
    products = cleaning.clean_products(raw_products)
    flags = {
        "_qty_defaulted": parse_decimal("quantity").try_cast("bigint").isNull(),
        "_time_filled": parse_timestamp("order_timestamp").isNull(),
    }
    kept = _clean_orders_with(raw_orders, customers, products, flags, as_of)
    reason = F.col("reason")
    valid, kept_row = F.lit(1), F.lit(-1)
    tallies = [
        _tally(
            cleaning.parse_customers(raw_customers),
            "customers",
            {
                "missing_id": F.col("customer_id").isNull(),
                "duplicate_email": F.col("customer_id").isNotNull() & F.col("name").isNotNull(),
            },
        ),
        _tally(customers, "customers", {"duplicate_email": kept_row}),
        _tally(
            cleaning.parse_products(raw_products),
            "products",
            {
                "missing_id": F.col("product_id").isNull(),
                "duplicate_id": F.col("product_id").isNotNull() & F.col("product_name").isNotNull(),
            },
        ),
        _tally(products, "products", {"duplicate_id": kept_row, "price_unreadable": F.col("price").isNull()}),
        _tally(
            _check_order_keys(raw_orders, customers, products),
            "orders",
            {
                "invalid_customer": reason.eqNullSafe("invalid_customer"),
                "invalid_product": reason.eqNullSafe("invalid_product"),
                "duplicate_order_id": F.when(reason.isNull(), valid),
            },
        ),
        _tally(
            kept,
            "orders",
            {
                "duplicate_order_id": kept_row,
                "quantity_defaulted": F.col("_qty_defaulted"),
                "time_filled": F.col("_time_filled"),
                "unpriced": F.col("order_value").isNull(),
            },
        ),
    ]
    return reduce(DataFrame.unionAll, tallies).groupBy("table_name", "rule").agg(F.sum("n").alias("row_count"))


# -- reference SQL (DuckDB) -------------------------------------------------

_RAW_ORDER_COLUMNS = ", ".join([schemas.LOAD_SEQ, *schemas.RAW_ORDER_FIELDS])
_RAW_CUSTOMER_COLUMNS = ", ".join([schemas.LOAD_SEQ, *schemas.RAW_CUSTOMER_FIELDS])
_RAW_PRODUCT_COLUMNS = ", ".join([schemas.LOAD_SEQ, *schemas.RAW_PRODUCT_FIELDS])

_ORDER_CHECKS_SQL = f""",
keyed_orders as (
  select r.*, coalesce(r.order_id, '') as oid,
    coalesce({q.whole_number('r.customer_id')} in (select customer_id from clean_customers), false) as c_ok,
    coalesce({q.whole_number('r.product_id')} in (select product_id from clean_products), false) as p_ok
  from raw_orders r),
order_reasons as (
  select *, case when not c_ok then 'invalid_customer' when not p_ok then 'invalid_product'
    when row_number() over (partition by (c_ok and p_ok), oid order by load_seq) > 1
      then 'duplicate_order_id' end as reason
  from keyed_orders)
"""

QUARANTINE_ORDERS_SQL = (
    CLEAN_TABLES_SQL
    + _ORDER_CHECKS_SQL
    + f"select {_RAW_ORDER_COLUMNS}, reason from order_reasons where reason is not null"
)

QUARANTINE_CUSTOMERS_SQL = f"""
with k as (
  select r.*, {q.whole_number('r.customer_id')} as id, {q.strip(q.blank('r.name'))} as nm,
    {q.email('r.email')} as em
  from raw_customers r),
reasons as (
  select *, case when id is null then 'missing_id' when nm is null then 'missing_name'
    when row_number() over (partition by (id is not null and nm is not null), em order by load_seq) > 1
      then 'duplicate_email' end as reason
  from k)
select {_RAW_CUSTOMER_COLUMNS}, reason from reasons where reason is not null"""

QUARANTINE_PRODUCTS_SQL = f"""
with k as (
  select r.*, {q.whole_number('r.product_id')} as id, {q.strip(q.blank('r.product_name'))} as nm
  from raw_products r),
reasons as (
  select *, case when id is null then 'missing_id' when nm is null then 'missing_name'
    when row_number() over (partition by (id is not null and nm is not null), id order by load_seq) > 1
      then 'duplicate_id' end as reason
  from k)
select {_RAW_PRODUCT_COLUMNS}, reason from reasons where reason is not null"""

RECONCILE_ORDER_VALUES_SQL = (
    CLEAN_TABLES_SQL
    + f""", claimed as (select load_seq, {q.money('order_value')} as claimed_value from raw_orders)
select o.load_seq, o.order_id, c.claimed_value, o.order_value,
  cast(c.claimed_value - o.order_value as decimal(19,2)) as difference
from clean_orders o join claimed c using (load_seq)
where c.claimed_value is distinct from o.order_value"""
)

CLEANING_QUALITY_REPORT_SQL = (
    CLEAN_TABLES_SQL
    + _ORDER_CHECKS_SQL
    + f""", flags as (
  select r.load_seq,
    try_cast(trunc({q.decimal('r.quantity')}) as bigint) is null as qty_defaulted,
    {q.timestamp('r.order_timestamp')} is null as time_filled
  from raw_orders r),
counts as (
  select 'customers' as table_name, 'missing_id' as rule,
    (select count(*) from parsed_customers where customer_id is null) as row_count
  union all select 'customers', 'duplicate_email',
    (select count(*) from parsed_customers where customer_id is not null and name is not null)
    - (select count(*) from clean_customers)
  union all select 'products', 'missing_id', (select count(*) from parsed_products where product_id is null)
  union all select 'products', 'duplicate_id',
    (select count(*) from parsed_products where product_id is not null and product_name is not null)
    - (select count(*) from clean_products)
  union all select 'products', 'price_unreadable', (select count(*) from clean_products where price is null)
  union all select 'orders', 'invalid_customer', (select count(*) from order_reasons where reason = 'invalid_customer')
  union all select 'orders', 'invalid_product', (select count(*) from order_reasons where reason = 'invalid_product')
  union all select 'orders', 'duplicate_order_id',
    (select count(*) from order_reasons where reason = 'duplicate_order_id')
  union all select 'orders', 'quantity_defaulted',
    (select count(*) from clean_orders join flags using (load_seq) where qty_defaulted)
  union all select 'orders', 'time_filled',
    (select count(*) from clean_orders join flags using (load_seq) where time_filled)
  union all select 'orders', 'unpriced', (select count(*) from clean_orders where order_value is null))
select table_name, rule, cast(row_count as bigint) as row_count from counts"""
)

REPEAT_PURCHASE_INTERVAL_SQL = (
    CLEAN_TABLES_SQL
    + f""", read_times as (
  select load_seq from raw_orders where {q.timestamp('order_timestamp')} is not null),
gaps as (
  select customer_id, date_diff('day', lag(cast(order_timestamp as date))
    over (partition by customer_id order by order_timestamp), cast(order_timestamp as date)) as days
  from clean_orders join read_times using (load_seq))
select customer_id, count(days) as intervals, median(days) as median_days
from gaps group by customer_id having count(days) > 0"""
)
