"""Products to recommend to each customer, learned from what all customers buy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.session import shared_dir


def _numbered(rows: DataFrame, key: str, number: str) -> DataFrame:
    """Every distinct ``key`` with a gapless ``number`` from 0, which the model needs in place of long ids."""
    keys = rows.select(key).distinct().withColumn("part", F.spark_partition_id()).checkpoint()
    counts = keys.groupBy("part").agg(F.count(F.lit(1)).alias("keys"))
    before = F.sum("keys").over(Window.orderBy("part")) - F.col("keys")  # one row per partition
    within = F.row_number().over(Window.partitionBy("part").orderBy(key)) - 1
    return keys.join(F.broadcast(counts.select("part", before.alias("before"))), "part").select(
        key, (F.col("before") + within).cast("int").alias(number)
    )


class _Offers:
    """The best ``top`` products found so far for some customers, as products are looked through."""

    def __init__(self, customers: pd.DataFrame, top: int):
        self.ids = customers["id"].to_numpy()
        self.tastes = np.stack(customers["features"].to_numpy()).astype(np.float32)
        self.reach = np.linalg.norm(self.tastes, axis=1) * 1.0001  # a little more, for rounding
        had = [np.asarray(products, np.int64) | row << 32 for row, products in enumerate(customers["had"])]
        self.had = np.sort(np.concatenate(had))
        self.scores = np.full((len(self.ids), top), -np.inf, np.float32)
        self.products = np.full((len(self.ids), top), -1, np.int64)

    def look_through(self, products: np.ndarray, features: np.ndarray, length: float) -> None:
        """Offer ``products``, whose ``features`` are at most ``length`` long, to all who may like one better than what they have."""
        for start in range(0, len(self.ids), 1024):
            least = self.scores[start : start + 1024, -1]
            rows = start + np.flatnonzero(self.reach[start : start + 1024] * length >= least)
            if len(rows):
                scores = self.tastes[rows] @ features.T
                row, column = np.nonzero(scores > self.scores[rows, -1:])
                self._keep_best(rows[row], products[column], scores[row, column])

    def _keep_best(self, rows: np.ndarray, products: np.ndarray, scores: np.ndarray) -> None:
        bought = rows << 32 | products
        new = self.had[np.minimum(np.searchsorted(self.had, bought), len(self.had) - 1)] != bought
        changed, top = np.unique(rows[new]), self.scores.shape[1]
        rows = np.concatenate([np.repeat(changed, top), rows[new]])
        products = np.concatenate([self.products[changed].ravel(), products[new]])
        scores = np.concatenate([self.scores[changed].ravel(), scores[new]])
        order = np.lexsort((products, -scores, rows))
        first = np.searchsorted(rows[order], changed)
        best = order[first[:, None] + np.arange(top)]
        self.products[changed], self.scores[changed] = products[best], scores[best]

    def table(self) -> pd.DataFrame:
        row, place = np.nonzero(self.products >= 0)
        found = {"customer": self.ids[row], "place": place + 1, "product": self.products[row, place], "score": self.scores[row, place]}
        return pd.DataFrame(found)


def _serve(top: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Best offers of one group: its customers come first, then all products, those with the longest features first."""

    def serve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        customers, offers, step = [], None, 64
        for batch in batches:
            is_customer = np.isinf(batch["length"])
            customers.append(batch[is_customer])
            products = batch[~is_customer]
            if products.empty:
                continue
            offers = offers or _Offers(pd.concat(customers), top)
            ids, lengths = products["id"].to_numpy(np.int64), products["length"].to_numpy()
            features = np.stack(products["features"].to_numpy()).astype(np.float32)
            start = 0
            while start < len(ids):
                offers.look_through(ids[start : start + step], features[start : start + step], lengths[start])
                start, step = start + step, min(2 * step, 4096)
        if offers:
            yield offers.table()

    return serve


def best_offers(bought: DataFrame, factors: int, top: int, group: int = 1 << 16) -> DataFrame:
    """``customer, place, product, score`` of the ``top`` products each customer has not bought, from ``customer, product, orders``.

    Factors of customers and products are learned by alternating least squares.
    Customers are served in groups of ``group``.  The catalogue streams past
    each group, and only a customer's best offers are kept.  A score is at most
    the product of both factors' lengths, so with the longest products first,
    a customer is done when no later product can reach the offers at hand.
    """
    model = ALS(
        rank=factors, regParam=0.1, alpha=1.0, implicitPrefs=True, seed=17, userCol="customer", itemCol="product", ratingCol="orders"
    ).fit(bought)
    groups = bought.agg(F.max("customer")).first()[0] // group + 1
    had = bought.groupBy("customer").agg(F.collect_list("product").alias("had"))
    customers = model.userFactors.join(had, F.col("id") == F.col("customer")).select(
        F.floor(F.col("id") / group).cast("int").alias("group"), F.lit(float("inf")).alias("length"), "id", "features", "had"
    )
    squares = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    products = model.itemFactors.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
        F.sqrt(squares).alias("length"),
        "id",
        "features",
        F.array().cast("array<int>").alias("had"),
    )
    served = customers.unionByName(products).repartitionById(groups, "group").sortWithinPartitions(F.desc("length"), "id")
    return served.mapInPandas(_serve(top), "customer int, place int, product int, score float")


def held_out_hits(bought: DataFrame, choices: tuple[int, ...], top: int) -> dict[int, int]:
    """For each number of factors, how many customers are offered the one purchase kept from learning."""
    turn = F.row_number().over(Window.partitionBy("customer").orderBy(F.xxhash64("customer", "product"), "product"))
    split = bought.withColumn("turn", turn).checkpoint()
    known = split.where("turn > 1").drop("turn")
    hidden = split.where("turn = 1").select("customer", "product")
    if known.isEmpty():
        return dict.fromkeys(choices, 0)
    return {n: best_offers(known, n, top).join(hidden, ["customer", "product"]).count() for n in choices}


def product_recommendations(orders: DataFrame, top: int = 10, choices: tuple[int, ...] = (1, 8)) -> DataFrame:
    """``customer_id, place, product_id, score``: up to ``top`` products that each customer has not bought yet.

    The number of factors is the one of ``choices`` that best finds purchases
    kept from learning; the earlier one wins a tie.  With one factor, all
    customers get the best sellers they lack, which is right for a shop whose
    customers have no tastes of their own.
    """
    shared_dir(orders.sparkSession)
    pairs = orders.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).cast("float").alias("orders")).checkpoint()
    if pairs.isEmpty():
        return pairs.select("customer_id", F.lit(1).alias("place"), "product_id", F.col("orders").alias("score"))
    customers, products = _numbered(pairs, "customer_id", "customer"), _numbered(pairs, "product_id", "product")
    bought = pairs.join(customers, "customer_id").join(products, "product_id").select("customer", "product", "orders").checkpoint()
    hits = held_out_hits(bought, choices, top)
    offers = best_offers(bought, max(choices, key=hits.get), top)
    return offers.join(customers, "customer").join(products, "product").select("customer_id", "place", "product_id", "score")
