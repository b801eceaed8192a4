"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import decimal

import duckdb

RAW_VIEWS = ("raw_customers", "raw_products", "raw_orders", "order_feed")


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_VIEWS:
        con.execute(f"create view {name} as select * from '{source_dir}/{name}.parquet'")
    return con


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if value != value else round(value, 6)
    if isinstance(value, (decimal.Decimal, int)) and not isinstance(value, bool):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    result = con.execute(sql)
    columns = [c[0] for c in result.description]
    return columns, sorted((tuple(normalise(v) for v in r) for r in result.fetchall()), key=_key)


def assert_same(df, con, sql: str) -> None:
    columns, expected = sql_rows(con, sql)
    assert df.columns == columns
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
