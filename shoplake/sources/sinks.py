"""Writers for clean tables, reports and feeds.

CSV outputs are written as a folder of part files with a header row and a
fixed column order.  A null field is left empty and the empty text is written
as ``""``, so both survive a round trip, as do white space and line breaks.
A field may hold line breaks, so each file is read by one task; files are
therefore cut at a fixed number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "maxRecordsPerFile": "1000000",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
    "multiLine": "true",
    "lineSep": "\n",
    # Any text that no field holds: only then does "" read as the empty text.
    "nullValue": "\u0000null\u0000",
}


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write ``df`` (in ``columns`` order) as header CSV, replacing earlier output."""
    out = df.select(*columns) if columns else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def append_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Add ``df`` to the CSV folder at ``path`` as new part files, each with a header."""
    out = df.select(*columns) if columns else df
    out.write.mode("append").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back with its typed schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
