"""Readers for the raw exports.

The exports land either as Parquet tables of text columns or as header CSV
files.  Both readers return every business column as a string, so that no
value is guessed or lost before the cleaning rules see it, together with the
``load_seq`` read-order column that keep-first deduplication needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shoplake import schemas

RAW_TABLES = {
    "raw_customers": schemas.RAW_CUSTOMERS,
    "raw_products": schemas.RAW_PRODUCTS,
    "raw_orders": schemas.RAW_ORDERS,
    "order_feed": schemas.ORDER_FEED,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def as_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: text columns become strings, others are cast."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if not isinstance(field.dataType, T.StringType) or df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(cols)


def read_raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` (one of :data:`RAW_TABLES`) from a Parquet folder."""
    schema = RAW_TABLES[name]
    return as_text(spark.read.parquet(table_path(source_dir, name)), schema)


def read_raw_csv(spark: SparkSession, path: str, fields: tuple[str, ...]) -> DataFrame:
    """Read the header CSV files at ``path`` with every column as text.

    The files of an export hold the same columns, each file in its own order:
    columns are matched by the names in the file's header, which must include
    the first of ``fields``.  Another missing column, like an empty field,
    reads as ``''``.  ``load_seq`` follows the order of the file paths and of
    the rows within each file.  Quoted fields may hold line breaks, so one task
    reads a whole file: land large exports as several files.
    """
    cells = spark.read.options(header=False, escape='"', multiLine=True).csv(path)
    rows = cells.select(
        F.array(*cells.columns).alias("_cells"),
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_row"),
    )
    # One header per file: the first row that names the first field.
    headers = (
        rows.where(F.array_contains("_cells", fields[0]))
        .groupBy("_file")
        .agg(F.min_by("_cells", "_row").alias("_header"), F.min("_row").alias("_header_row"))
        .withColumn("_file_number", F.row_number().over(Window.orderBy("_file")).cast("bigint") - 1)
    )
    position = F.col("_row") - F.col("_header_row")
    return (
        rows.join(F.broadcast(headers), "_file")  # one row per file
        .where(position > 0)
        .select(
            (F.col("_file_number") * F.lit(1 << 32) + position).alias(schemas.LOAD_SEQ),
            *[
                F.coalesce(F.get("_cells", F.array_position("_header", name).cast("int") - 1), F.lit("")).alias(name)
                for name in fields
            ],
        )
    )
