"""How many status changes open orders still need, and how likely they end cancelled."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import shared_dir

FINAL = ("Completed", "Delivered", "Cancelled", "Returned")
CANCELLED = "Cancelled"
MOST_STATUSES = 5000


def expected_paths(moves: Mapping[tuple[str, str], int], open_statuses: list[str]) -> dict[str, tuple[float, float] | None]:
    """Expected moves to a final status and the chance that it is the cancelled one.

    ``moves`` counts the changes from one status to the next.  A status from
    which an order can get stuck has None.
    """
    place = {status: i for i, status in enumerate(open_statuses)}
    n = len(place)
    inner, ends, cancels = np.zeros((n, n)), np.zeros(n), np.zeros(n)
    for (status, following), count in moves.items():
        if status in place and following in place:
            inner[place[status], place[following]] += count
        elif status in place:
            ends[place[status]] += count
            cancels[place[status]] += count * (following == CANCELLED)

    def leading_to(goal: np.ndarray) -> np.ndarray:
        while True:
            wider = goal | (inner[:, goal] > 0).any(axis=1)
            if (wider == goal).all():
                return goal
            goal = wider

    sure = ~leading_to(~leading_to(ends > 0))
    totals = (inner.sum(axis=1) + ends)[sure]
    system = np.eye(int(sure.sum())) - inner[np.ix_(sure, sure)] / totals[:, None]
    solved = np.linalg.solve(system, np.column_stack((np.ones(len(totals)), cancels[sure] / totals)))
    found = iter(solved)
    return {status: tuple(map(float, next(found))) if sure[i] else None for status, i in place.items()}


def status_path_forecast(history: DataFrame) -> DataFrame:
    """``status, open_orders, expected_steps, cancel_probability`` per open status.

    ``history`` numbers the statuses of each order by ``version``.  Each is
    joined with the one after it by order and version, so an order id shared by
    very many rows spreads over all tasks.  Only the counts between statuses
    reach the driver; more than ``MOST_STATUSES`` open statuses mean that the
    column holds something else, and are refused.
    """
    spark = history.sparkSession
    shared_dir(spark)
    versions = history.select("order_id", "version", "status").checkpoint()
    after = versions.select("order_id", (F.col("version") - 1).alias("version"), F.col("status").alias("following"))
    counted = (
        versions.join(after, ["order_id", "version"], "left").groupBy("status", "following").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    )
    is_open = ~F.col("status").isin(*FINAL)
    statuses = [r["status"] for r in counted.where(is_open).select("status").distinct().limit(MOST_STATUSES + 1).collect()]
    if len(statuses) > MOST_STATUSES:
        raise ValueError(f"more than {MOST_STATUSES} different open statuses")
    rows = counted.where(is_open).collect()
    paths = expected_paths({(r["status"], r["following"]): r["n"] for r in rows if r["following"] is not None}, statuses)
    waiting = {r["status"]: r["n"] for r in rows if r["following"] is None}
    return spark.createDataFrame(
        [(s, waiting.get(s, 0), *(paths[s] or (None, None))) for s in sorted(statuses)],
        "status string, open_orders long, expected_steps double, cancel_probability double",
    )
