"""Sequences of product categories that many customers buy in."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import shared_dir

Pattern = tuple[int, ...]

_HISTORY = "customer_id long, since timestamp, load_seq long, whole boolean, codes array<int>"


def cut_histories(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn orders sorted by customer and time into one row per customer and batch.

    Only the first and the last customer of a batch can continue in another
    one; the others are marked ``whole``.
    """
    for orders in batches:
        customer = orders["customer_id"].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], customer[1:] != customer[:-1])))[: len(orders)]
        whole = np.ones(len(starts), bool)
        whole[:1] = whole[-1:] = False
        parts = orders.iloc[starts][["customer_id", "order_timestamp", "load_seq"]].rename(columns={"order_timestamp": "since"})
        yield parts.assign(whole=whole, codes=np.split(orders["code"].to_numpy(), starts[1:]) if len(starts) else [])


def count_supporters(histories: list[np.ndarray], patterns: list[Pattern]) -> np.ndarray:
    """How many of ``histories`` contain each of the sorted ``patterns`` in order, with gaps allowed.

    Each pattern is matched as early as possible in all histories at once, and
    goes on from where the start it shares with the previous pattern ended.
    """
    ends = np.cumsum([len(h) for h in histories])
    codes = np.concatenate(histories)
    places = {c: np.append(np.flatnonzero(codes == c), len(codes)) for c in {c for p in patterns for c in p}}
    reached = [(np.arange(len(histories)), np.concatenate(([0], ends[:-1])))]
    counts, last = np.zeros(len(patterns), np.int64), ()
    for k, pattern in enumerate(patterns):
        shared = next((i for i, (a, b) in enumerate(zip(last, pattern)) if a != b), min(len(last), len(pattern)))
        del reached[shared + 1 :]
        for code in pattern[shared:]:
            who, start = reached[-1]
            found = places[code][np.searchsorted(places[code], start)]
            within = found < ends[who]
            reached.append((who[within], found[within] + 1))
        counts[k], last = len(reached[-1][0]), pattern
    return counts


def steps_made(history: np.ndarray, pattern: Pattern) -> list[int]:
    """For every number of categories matched before ``history``, how many are matched after it."""
    places = {c: np.append(np.flatnonzero(history == c), len(history)) for c in set(pattern)}
    after = []
    for matched in range(len(pattern) + 1):
        at = 0
        while matched < len(pattern):
            at = places[pattern[matched]][np.searchsorted(places[pattern[matched]], at)] + 1
            if at > len(history):
                break
            matched += 1
        after.append(matched)
    return after


def longer_patterns(frequent: set[Pattern]) -> list[Pattern]:
    """Patterns with one more category of which every shorter version is in ``frequent``, sorted."""
    by_start: dict[Pattern, list[int]] = {}
    for p in frequent:
        by_start.setdefault(p[:-1], []).append(p[-1])
    grown = (p + (c,) for p in frequent for c in by_start.get(p[1:], []))
    return sorted(g for g in grown if all(g[:i] + g[i + 1 :] in frequent for i in range(len(g))))


def _supports(histories: DataFrame, patterns: list[Pattern]) -> dict[int, int]:
    """Customers per position in ``patterns``.

    A history that lies in several parts is followed from part to part: each
    part says how far it takes a pattern from any point.
    """

    def in_whole(batches):
        for part in batches:
            if len(part):
                yield pd.DataFrame({"pattern": np.arange(len(patterns)), "customers": count_supporters(list(part["codes"]), patterns)})

    def in_parts(batches):
        for part in batches:
            for row in part.itertuples():
                made = [steps_made(np.asarray(row.codes), p) for p in patterns]
                yield pd.DataFrame(
                    {"customer_id": row.customer_id, "since": row.since, "load_seq": row.load_seq, "pattern": np.arange(len(patterns)), "steps": made}
                )

    whole = histories.where("whole").select("codes").mapInPandas(in_whole, "pattern int, customers long")
    steps = histories.where("not whole").mapInPandas(
        in_parts, "customer_id long, since timestamp, load_seq long, pattern int, steps array<int>"
    )
    in_order = F.sort_array(F.collect_list(F.struct("since", "load_seq", "steps")))
    made = F.aggregate("parts", F.lit(0), lambda matched, part: F.get(part["steps"], matched))
    split = (
        steps.groupBy("customer_id", "pattern")
        .agg(in_order.alias("parts"), F.max(F.size("steps") - 1).alias("length"))
        .select("pattern", (made == F.col("length")).cast("long").alias("customers"))
    )
    return {r["pattern"]: r["n"] for r in whole.union(split).groupBy("pattern").agg(F.sum("customers").alias("n")).collect()}


def frequent_purchase_sequences(orders: DataFrame, products: DataFrame, percent: int = 5) -> DataFrame:
    """``categories, customers, support`` of every sequence that ``percent`` of the customers buy in.

    A customer supports a sequence who ordered from its categories in that
    order, with any orders between.  Sequences grow by one category per pass
    over the histories, and only from sequences that are frequent themselves.
    Only counts of candidate sequences reach the driver.

    Orders are spread by customer and time, so a guest account with a large
    share of all orders lies in many parts and tasks.
    """
    spark = orders.sparkSession
    shared_dir(spark)
    bought = (
        orders.join(products.select("product_id", "category"), "product_id")
        .select("customer_id", "order_timestamp", "load_seq", "category")
        .checkpoint()
    )
    total = bought.select("customer_id").distinct().count()
    single = bought.select("customer_id", "category").distinct().groupBy("category").agg(F.count(F.lit(1)).alias("customers"))
    found = sorted(tuple(r) for r in single.where(F.col("customers") * 100 >= percent * total).collect())
    names = [category for category, _ in found]
    result = [([category], customers, customers / total) for category, customers in found]
    codes = spark.createDataFrame(list(enumerate(names)), "code int, category string")
    order = ("customer_id", "order_timestamp", "load_seq")
    histories = (
        bought.join(F.broadcast(codes), "category")  # at most 100 / percent categories per category a customer buys
        .select(*order, "code")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(cut_histories, _HISTORY)
        .checkpoint()
    )
    frequent = {(code,) for code in range(len(names))}
    while candidates := longer_patterns(frequent):
        counts = _supports(histories, candidates)
        frequent = set()
        for k, pattern in enumerate(candidates):
            customers = counts.get(k, 0)
            if customers * 100 >= percent * total:
                frequent.add(pattern)
                result.append(([names[c] for c in pattern], customers, customers / total))
    return spark.createDataFrame(result, "categories array<string>, customers long, support double")
