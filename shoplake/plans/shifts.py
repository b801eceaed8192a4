"""Days on which a product's sales level changed lastingly."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import shared_dir

SHORTEST = 7
# Costs closer than this count as equal.
TIE = 1e-6
# Days of all series that are solved side by side.
TOGETHER = 1 << 14


def boundaries_of_all(series: list[np.ndarray], shortest: int = SHORTEST) -> list[list[int]]:
    """Where the cheapest division of each daily series begins a new stretch.

    A boundary costs ``3 ln(n)`` and a stretch ``-2 S ln(S / L)`` for ``S``
    orders in ``L`` days.  A series is solved from its end, so that among
    equally cheap divisions with as few boundaries the earliest one is found.
    All series are laid side by side with a common end, so that one step solves
    the same day of each.
    """
    sizes = np.array([len(counts) for counts in series])
    n, rows = int(sizes.max()), np.arange(len(series))
    before = np.zeros((len(series), n + 1))
    for row, counts in enumerate(series):
        before[row, n - len(counts) + 1 :] = np.cumsum(counts)
    opened, boundary_cost = n - sizes, 3 * np.log(sizes)[:, None]
    cost, cuts, following = np.full(before.shape, np.inf), np.zeros(before.shape, int), np.full(before.shape, n)
    cost[:, n] = 0.0
    for start in range(n - shortest, -1, -1):
        ends = np.append(np.arange(start + shortest, n - shortest + 1), n)
        orders = before.take(ends, axis=1) - before[:, [start]]
        total = np.log(np.maximum(orders, 1) / (ends - start))
        total *= -2 * orders
        total += cost.take(ends, axis=1)
        total[:, :-1] += boundary_cost
        best = total.argmin(axis=1)
        near = total < total[rows, best][:, None] + TIE
        for row in np.flatnonzero(near.sum(axis=1) > 1):
            equal = np.flatnonzero(near[row])
            best[row] = equal[(cuts[row, ends[equal]] + (ends[equal] < n)).argmin()]
        # No stretch begins before its series or too soon after the first day.
        since = start - opened
        may_begin = (since == 0) | (since >= shortest)
        cost[:, start] = np.where(may_begin, total[rows, best], np.inf)
        cuts[:, start], following[:, start] = cuts[rows, ends[best]] + (ends[best] < n), ends[best]
    found = []
    for row, first in enumerate(opened):
        at, own = following[row, first], []
        while at < n:
            own.append(int(at - first))
            at = following[row, at]
        found.append(own)
    return found


def boundaries(counts: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """:func:`boundaries_of_all` for one series."""
    return boundaries_of_all([counts], shortest)[0]


def sales_change_points(orders: DataFrame) -> DataFrame:
    """``product_id, change_date, daily_before, daily_after`` of every lasting change.

    Orders are counted per product and day first, so a task holds one number
    per day of a product, however well it sells.
    """
    spark = orders.sparkSession
    shared_dir(spark)
    day = F.unix_date(F.to_date("order_timestamp"))
    daily = orders.groupBy("product_id", day.alias("day")).agg(F.count(F.lit(1)).alias("orders")).checkpoint()
    latest = daily.agg(F.max("day").alias("latest"))
    # The counts are small but take long to divide, so they are spread over all tasks.
    spread = daily.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "product_id")
    products = spread.groupBy("product_id").agg(F.collect_list("day").alias("days"), F.collect_list("orders").alias("orders"))

    def changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            firsts = [int(days.min()) for days in batch["days"]]
            longest = max((latest - first + 1 for latest, first in zip(batch["latest"], firsts, strict=True)), default=1)
            step = max(1, TOGETHER // int(longest))
            for start in range(0, len(batch), step):
                part = batch.iloc[start : start + step]
                series = []
                for first, days, sold, latest in zip(firsts[start:], part["days"], part["orders"], part["latest"], strict=False):
                    counts = np.zeros(int(latest) - first + 1, np.int64)
                    counts[days - first] = sold
                    series.append(counts)
                rows = []
                for product, first, counts, cuts in zip(part["product_id"], firsts[start:], series, boundaries_of_all(series), strict=False):
                    edges = [0, *cuts, len(counts)]
                    levels = [float(counts[a:b].mean()) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                    dates = [dt.date(1970, 1, 1) + dt.timedelta(days=first + at) for at in cuts]
                    rows += zip([product] * len(cuts), dates, levels[:-1], levels[1:], strict=True)
                yield pd.DataFrame(rows, columns=["product_id", "change_date", "daily_before", "daily_after"])

    return products.crossJoin(F.broadcast(latest)).mapInPandas(  # one row
        changes, "product_id long, change_date date, daily_before double, daily_after double"
    )
