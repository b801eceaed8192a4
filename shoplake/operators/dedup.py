"""Row selection: required columns and keep-first deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.schemas import LOAD_SEQ


def drop_missing_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null (the empty text is a value)."""
    return df.dropna(how="any", subset=list(columns))


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str = LOAD_SEQ) -> DataFrame:
    """Keep, per value of ``keys``, the row with the smallest ``order_by``.

    Null keys form one group.  ``dropDuplicates`` would keep an arbitrary row;
    a ``row_number() == 1`` filter lets Spark cut each group to one row on the
    map side (``WindowGroupLimit``) before the shuffle, so a key shared by a
    large share of the rows still moves only one row per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(order_by).asc()))
    return df.withColumn("_keep_rank", rank).where(F.col("_keep_rank") == 1).drop("_keep_rank")
