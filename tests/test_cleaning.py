"""Cleaner semantics on small made-up exports, including odd and repeated rows."""

import datetime as dt
from decimal import Decimal

from shoplake import schemas
from shoplake.plans import cleaning


def raw(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


# Made-up customers: case variants of one email, blank emails, a junk id.
CUSTOMERS = [
    (1, "1", "Ann", "ann@x.org", "9876543210", "pune", "maharashtra", "01-05-2024"),
    (2, "2", "Ann Two", "ANN@X.ORG ", "9876543211", "pune", "maharashtra", "30-05-2025"),
    (3, "3", "  ", "", "", "", "", ""),
    (4, "4", "Blank Mail", "", "", "", "", ""),
    (5, "C5", "Junk Id", "junk@x.org", "", "", "", ""),
    (6, "6.0", "Valid After Junk", "junk@x.org", "", "", "", "2024-02-29"),
    (7, "7", "Same Id Other Mail", "seven@x.org", "", "", "", ""),
    (8, "7", "Same Id Again", "seven.b@x.org", "", "", "", ""),
    (9, None, None, None, None, None, None, None),
]
PRODUCTS = [
    (1, "10", "Pen", "office", "brandx", "12.675", "5"),
    (2, "10", "Pen Again", "office", "brandx", "99.00", "5"),
    (3, "11", "Junk Price", "office", "brandx", "N/A", "2.5"),
    (4, "12", "", "h&k", "levi's", "1e2", "x"),
]
ORDERS = [
    (1, "a", "2", "10", "1", "2025-01-01T00:00:00Z", "upi", "completed", "pune", "1"),
    (2, "b", "1", "99", "1", "2025-01-01T00:00:00Z", "upi", "completed", "pune", "1"),
    (3, "b", "1", "10", "2.7", "junk", "COD", "cancelled", "pune", "1"),
    (4, "c", "1", "11", "", "2025-02-03", "upi", "pending", "pune", "1"),
    (5, "", "7", "12", "-1", "01-02-2025", "upi", "completed", "pune", "1"),
    (6, "", "7", "12", "3", "01-02-2025", "upi", "completed", "pune", "1"),
    (7, "d", "6", "10", "1", None, None, None, None, None),
]


def tables(spark):
    c = cleaning.clean_customers(raw(spark, schemas.RAW_CUSTOMERS, CUSTOMERS))
    p = cleaning.clean_products(raw(spark, schemas.RAW_PRODUCTS, PRODUCTS))
    o = cleaning.clean_orders(raw(spark, schemas.RAW_ORDERS, ORDERS), c, p)
    return c, p, o


def test_customers_keep_first_per_email(spark):
    c, _, _ = tables(spark)
    rows = {r.load_seq: r for r in c.collect()}
    assert sorted(rows) == [1, 3, 6, 7, 8]
    assert rows[3].name == "" and rows[3].email is None
    assert rows[1].signup_date == dt.datetime(2024, 1, 5)
    assert rows[1].phone == "+919876543210"
    assert rows[1].city == "Pune" and rows[1].state == "Maharashtra"
    assert rows[6].customer_id == 6


def test_products_first_price_and_parsing(spark):
    _, p, _ = tables(spark)
    rows = {r.product_id: r for r in p.collect()}
    assert rows[10].price == Decimal("12.68") and rows[10].product_name == "Pen"
    assert rows[11].price is None and rows[11].stock_quantity is None
    assert rows[12].product_name == "" and rows[12].category == "H&K" and rows[12].brand == "Levi'S"
    assert rows[12].price == Decimal("100.00")


def test_orders_keys_dedup_and_pricing(spark):
    _, _, o = tables(spark)
    rows = {r.order_id: r for r in o.collect()}
    assert "a" not in rows
    assert rows["b"].load_seq == 3 and rows["b"].quantity == 2
    assert rows["b"].order_timestamp == cleaning.AS_OF.replace(tzinfo=None)
    assert rows["b"].order_value == Decimal("25.36") and rows["b"].payment_method == "Cod"
    assert rows["c"].order_value is None and rows["c"].quantity == 1
    assert rows[""].load_seq == 5 and rows[""].order_value == Decimal("-100.00")
    assert rows[""].month == "2025-01"
    assert rows["d"].status == "" and rows["d"].month == "2026-01"
    assert o.count() == 4


def test_duplicate_customer_id_does_not_double_orders(spark):
    _, _, o = tables(spark)
    assert o.where("customer_id = 7").count() == 1
