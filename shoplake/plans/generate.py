"""Reproducible stand-in shop tables of any size, generated on the cluster.

Rows come from ``spark.range``; every random draw is a hash of
``(seed, column, row id)``, so a row's values do not depend on how the range
is partitioned or on task retries, and the same seed always gives the same
tables.  Orders pick their customer and product by a hashed index into the
dense id ranges ``1..n`` of the generated dimensions and take the price with
an equi-join, so nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.plans.cleaning import AS_OF, as_of_literal

# Word lists for stand-in people and places.
FIRST_NAMES = (
    "Aarav", "Aditi", "Arjun", "Ananya", "Dev", "Diya", "Ishaan", "Kavya", "Kabir", "Meera",
    "Nikhil", "Nisha", "Rahul", "Riya", "Rohan", "Saanvi", "Tara", "Vihaan", "Yash", "Zoya",
)
LAST_NAMES = (
    "Sharma", "Verma", "Iyer", "Nair", "Reddy", "Patel", "Gupta", "Khan", "Das", "Bose",
    "Mehta", "Rao", "Singh", "Joshi", "Kapoor", "Menon", "Pillai", "Shah", "Sen", "Chopra",
)
CITIES = (
    "Mumbai", "Delhi", "Bengaluru", "Hyderabad", "Chennai", "Kolkata", "Pune", "Jaipur",
    "Lucknow", "Kochi", "Indore", "Bhopal", "Nagpur", "Surat", "Patna", "Mysuru",
)
STATES = (
    "Maharashtra", "Delhi", "Karnataka", "Telangana", "Tamil Nadu", "West Bengal", "Rajasthan",
    "Uttar Pradesh", "Kerala", "Madhya Pradesh", "Gujarat", "Bihar", "Punjab", "Odisha",
)
EMAIL_DOMAINS = ("example.com", "example.net", "example.org")

# The fixed product catalogue: (category, product name), three names per category.
CATALOGUE = (
    ("Kitchen", "Copperline Kettle"),
    ("Kitchen", "Northmill Pepper Grinder"),
    ("Kitchen", "Tava Cast-Iron Pan"),
    ("Garden", "Fernhill Watering Can"),
    ("Garden", "Moss & Pine Planter"),
    ("Garden", "Sundial Pruning Shears"),
    ("Stationery", "Inkwell Notebook"),
    ("Stationery", "Quillon Fountain Pen"),
    ("Stationery", "Papermoon Desk Calendar"),
)
# Order labels of the generator.
PAYMENT_METHODS = ("UPI", "Card", "COD")
STATUSES = ("Completed", "Pending", "Cancelled")

_DRAW_RANGE = float(16**15)


def draw(seed: int, tag: str, row: Column) -> Column:
    """A uniform bigint in ``[0, 16**15)`` from ``md5('seed:tag:row')``."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), row.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def uniform(seed: int, tag: str, row: Column) -> Column:
    """A double in ``[0, 1)``."""
    return draw(seed, tag, row) / F.lit(_DRAW_RANGE)


def pick(values: tuple[str, ...], seed: int, tag: str, row: Column) -> Column:
    """One of ``values``, chosen by the hash draw."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (draw(seed, tag, row) % len(values) + 1).cast("int"))


def between(low: int, high: int, seed: int, tag: str, row: Column) -> Column:
    """An integer in ``[low, high]``."""
    return (F.lit(low) + draw(seed, tag, row) % (high - low + 1)).cast("bigint")


def generate_customers(spark: SparkSession, n: int, seed: int = 42, as_of: dt.datetime = AS_OF) -> DataFrame:
    """``n`` customers with ids ``1..n``, unique e-mails and signups in the two years before ``as_of``."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    i = F.col("customer_id")
    first = pick(FIRST_NAMES, seed, "first", i)
    last = pick(LAST_NAMES, seed, "last", i)
    days = draw(seed, "signup", i) % 730
    return ids.select(
        i.alias("customer_id"),
        F.concat_ws(" ", first, last).alias("name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), i.cast("string"), F.lit("@"),
                 pick(EMAIL_DOMAINS, seed, "domain", i)).alias("email"),
        F.concat(between(6, 9, seed, "phone_lead", i).cast("string"),
                 F.lpad((draw(seed, "phone", i) % 1000000000).cast("string"), 9, "0")).alias("phone"),
        pick(CITIES, seed, "city", i).alias("city"),
        pick(STATES, seed, "state", i).alias("state"),
        F.date_format(F.date_sub(F.to_date(as_of_literal(as_of)), days.cast("int")), "yyyy-MM-dd").alias(
            "signup_date"
        ),
    )


def generate_products(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """``n`` products with ids ``1..n`` drawn from :data:`CATALOGUE`.

    With at most nine products each catalogue entry is used once (a hashed
    shuffle of the catalogue); with more, entries repeat.
    """
    spark_cat = spark.createDataFrame(
        [(i, c, p) for i, (c, p) in enumerate(CATALOGUE)], "entry int, category string, product_name string"
    )
    ids = spark.range(1, n + 1).withColumnRenamed("id", "product_id")
    i = F.col("product_id")
    if n <= len(CATALOGUE):
        order = spark_cat.select(
            "entry",
            F.row_number().over(Window.orderBy(draw(seed, "catalogue", F.col("entry")), "entry")).alias(
                "product_id"
            ),
        )
        chosen = ids.join(order, "product_id")
    else:
        chosen = ids.withColumn("entry", (draw(seed, "catalogue", i) % len(CATALOGUE)).cast("int"))
    cents = F.lit(10000) + draw(seed, "price", i) % (5000000 - 10000 + 1)
    price = cents.cast("decimal(18,0)") / F.lit(100)
    return chosen.join(F.broadcast(spark_cat), "entry").select(
        "product_id",
        "product_name",
        "category",
        F.regexp_extract("product_name", r"^\S+", 0).alias("brand"),
        price.cast("decimal(18,2)").alias("price"),
        between(5, 100, seed, "stock", i).alias("stock_quantity"),
    )


def _uuid(seed: int, row: Column) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("order_id"), row.cast("string")))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


SIX_MONTHS = dt.timedelta(days=183)


def orders_for_rows(
    rows: DataFrame,
    row: str,
    n_customers: int,
    products: DataFrame,
    n_products: int,
    seed: int = 42,
    as_of: dt.datetime = AS_OF,
) -> DataFrame:
    """Priced stand-in orders, one per value of the bigint column ``row`` of ``rows``.

    ``n_customers`` and ``n_products`` are the sizes of the generated tables
    (dense ids ``1..n``); ``products`` is the generated product table, joined
    for the price.  Order times fall in the six months up to ``as_of``.
    """
    i = F.col(row)
    seconds = draw(seed, "time", i) % int(SIX_MONTHS.total_seconds())
    when = F.timestamp_seconds(F.lit(int(as_of.timestamp())) - seconds)
    base = rows.select(
        i.alias("_row"),
        _uuid(seed, i).alias("order_id"),
        (draw(seed, "customer", i) % n_customers + 1).alias("customer_id"),
        (draw(seed, "product", i) % n_products + 1).alias("product_id"),
        between(1, 5, seed, "quantity", i).alias("quantity"),
        F.date_format(when, "yyyy-MM-dd'T'HH:mm:ss").alias("order_timestamp"),
        pick(PAYMENT_METHODS, seed, "payment", i).alias("payment_method"),
        pick(STATUSES, seed, "status", i).alias("status"),
        pick(CITIES, seed, "ship_city", i).alias("shipping_city"),
    )
    priced = base.join(products.select("product_id", "price"), "product_id")
    return priced.select(
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "order_timestamp",
        "payment_method",
        "status",
        "shipping_city",
        (F.col("price") * F.col("quantity")).cast("decimal(18,2)").alias("order_value"),
    )


def generate_orders(
    spark: SparkSession,
    n: int,
    n_customers: int,
    products: DataFrame,
    n_products: int,
    seed: int = 42,
    as_of: dt.datetime = AS_OF,
) -> DataFrame:
    """``n`` priced orders against ``n_customers`` customers and ``n_products`` products."""
    return orders_for_rows(spark.range(n), "id", n_customers, products, n_products, seed, as_of)


GENERATED_COLUMNS = {
    "customers": ("customer_id", "name", "email", "phone", "city", "state", "signup_date"),
    "products": ("product_id", "product_name", "category", "brand", "price", "stock_quantity"),
    "orders": (
        "order_id", "customer_id", "product_id", "quantity", "order_timestamp", "payment_method",
        "status", "shipping_city", "order_value",
    ),
}
