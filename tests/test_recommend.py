"""Recommendations over made-up shops with and without customers' own tastes."""

import collections
import random

import numpy as np
import pandas as pd

from shoplake.plans import recommend

ORDERS = "customer_id long, product_id long"


def test_customers_are_offered_what_others_of_their_taste_buy(spark):
    rng = random.Random(2)
    # Even customers buy products 0 to 11, odd ones 12 to 23; customer 10**12 bought nearly everything.
    orders = [(c, 12 * (c % 2) + p) for c in range(120) for p in rng.sample(range(12), 7)]
    orders += [(10**12, p) for p in range(23)] * 3
    found = recommend.product_recommendations(spark.createDataFrame(orders, ORDERS), top=3).collect()
    offers = collections.defaultdict(list)
    for r in sorted(found, key=lambda r: r.place):
        offers[r.customer_id].append(r.product_id)
    assert offers.pop(10**12) == [23]
    assert len(offers) == 120 and all(len(set(o)) == 3 for o in offers.values())
    assert not {(r.customer_id, r.product_id) for r in found} & set(orders)
    fitting = sum(p // 12 == c % 2 for c, o in offers.items() for p in o)
    assert fitting >= 0.95 * 360


def test_without_tastes_the_best_sellers_are_offered(spark):
    rng = random.Random(3)
    orders = [(c, p) for c in range(400) for p in range(12) if rng.random() < 0.9 / (p + 1)]
    found = recommend.product_recommendations(spark.createDataFrame(orders, ORDERS), top=1)
    had = collections.defaultdict(set)
    for c, p in orders:
        had[c].add(p)
    first = [r.product_id == min(set(range(12)) - had[r.customer_id]) for r in found.collect()]
    assert sum(first) >= 0.95 * len(had)


def test_no_orders_give_no_offers(spark):
    assert recommend.product_recommendations(spark.createDataFrame([], ORDERS)).collect() == []


def test_offers_equal_a_comparison_with_every_product():
    rng = np.random.default_rng(4)
    tastes, features = rng.normal(size=(1500, 4)), rng.normal(size=(700, 4)) * rng.random((700, 1))
    had = [rng.choice(700, 698 if c == 7 else 5, replace=False) for c in range(1500)]
    length = np.linalg.norm(features, axis=1)
    order = np.argsort(-length)
    customers = pd.DataFrame({"length": np.inf, "id": range(1500), "features": list(tastes), "had": had})
    products = pd.DataFrame({"length": length[order], "id": order, "features": list(features[order]), "had": [[]] * 700})
    rows = pd.concat([customers, products])
    found = pd.concat(recommend._serve(3)(rows[i : i + 400] for i in range(0, len(rows), 400)))
    scores = tastes @ features.T
    for c, products in enumerate(had):
        scores[c, products] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :3]
    expected = [(c, place + 1, p) for c in range(1500) for place, p in enumerate(best[c]) if scores[c, p] > -np.inf]
    assert sorted(zip(found["customer"], found["place"], found["product"])) == expected
