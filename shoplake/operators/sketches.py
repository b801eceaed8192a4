"""One-pass frequency summaries.

:func:`heavy_hitters` finds the values that make up at least a given share of
the rows with a Misra-Gries summary: each partition keeps at most ``k``
counters, so the shuffle carries at most ``k`` rows per task however many
distinct values there are, and the merged summary undercounts any value by
at most ``rows / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import shared_dir


def _misra_gries(column: str, k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters, rows = pd.Series(dtype="int64"), 0
        for batch in batches:
            rows += len(batch)
            counts = batch[column].dropna().value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({"value": counters.index.astype("int64"), "count": counters.values})
        # The row count travels with the summary, under a null value.
        yield pd.DataFrame({"value": pd.Series([None], dtype="Int64"), "count": [rows]})

    return summarise


def heavy_hitters(df: DataFrame, column: str, min_share: float, max_error: float) -> DataFrame:
    """Values of the bigint ``column`` with an estimated share of at least ``min_share``.

    Returns ``(value, est_count)`` where ``est_count`` is at most the true count
    and at least the true count minus ``max_error`` times the number of rows.
    A value whose true share is ``min_share + max_error`` or more is always
    reported.
    """
    k = int(1 / max_error)
    schema = T.StructType([T.StructField("value", T.LongType()), T.StructField("count", T.LongType())])
    summaries = df.select(column).mapInPandas(_misra_gries(column, k), schema)
    shared_dir(df.sparkSession)
    merged = summaries.groupBy("value").agg(F.sum("count").cast("bigint").alias("est_count")).checkpoint()
    rows = merged.where(F.col("value").isNull()).select("est_count").first()
    return merged.where(F.col("value").isNotNull() & (F.col("est_count") >= min_share * (rows[0] if rows else 0)))
