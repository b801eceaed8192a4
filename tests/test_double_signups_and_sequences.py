"""Duplicate sign-ups and purchase sequences against brute-force results over made-up shops."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from shoplake.plans import double_signups, sequences


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def alike(a, b):
    return bool(a and b) and 5 * edits(a, b) <= max(len(a), len(b))


def mistyped(rng, text, n):
    for _ in range(n):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", text[i] + rng.choice("aeé"), rng.choice("xyz")]) + text[i + 1 :]
    return text


def test_double_signups_equal_brute_force(spark):
    rng = random.Random(4)
    # Invented people, some of them registered again with typing errors.
    people = []
    for i in range(60):
        name = " ".join("".join(rng.choices("abdeilmnorstü", k=rng.choice([2, 4, 6, 9]))) for _ in range(rng.choice([1, 2, 2, 3])))
        for k in range(4):
            email = mistyped(rng, f"{name.replace(' ', '.')}{i}@example.org", 2 * k)
            people.append((mistyped(rng, name, k).title(), email, rng.choice([f"98{i:04}", None, "1"])))
    people += [("Ann  Lee", None, "5"), ("ann\tlee", "", "5"), ("Ann Lee", None, None), ("", "a@b", "5"), (None, "a@b", "5"), ("Q" * 900, "q@q", "7"), ("Q" * 890, "", "7")]
    rows = [(i, *p) for i, p in enumerate(people)]
    names = [" ".join(p[0].lower().replace("\t", " ").split(" ")).replace("  ", " ") if p[0] else "" for p in people]
    expected = set()
    for (i, _, e, p), (j, _, f, q) in itertools.combinations(rows, 2):
        same_phone = p is not None and p == q
        if alike(names[i], names[j]) and (same_phone or alike(e, f)):
            expected.add((i, j, edits(names[i], names[j]), None if e is None or f is None else edits(e, f), same_phone))
    customers = spark.createDataFrame(rows, "load_seq long, name string, email string, phone string")
    found = [tuple(r) for r in double_signups.fuzzy_customer_matches(customers).collect()]
    assert len(found) == len(set(found)) and set(found) <= expected
    short = {e for e in expected if max(len(names[e[0]]), len(names[e[1]])) < double_signups.LONG}
    assert len(short) > 60 and short <= set(found) and len(found) >= 0.95 * len(expected)


def test_names_are_compared_without_passing_through_the_driver(spark):
    # Invented people.
    people = [(i, f"ann lee {i}", f"ann{i}@example.org", "5") for i in range(40)]
    found = double_signups.fuzzy_customer_matches(spark.createDataFrame(people, "load_seq long, name string, email string, phone string"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def contains(history, pattern):
    rest = iter(history)
    return all(c in rest for c in pattern)


def test_purchase_sequences_equal_brute_force(spark):
    rng = random.Random(8)
    start = dt.datetime(2025, 1, 1)
    products = spark.createDataFrame([(1, "A"), (2, "B"), (3, ""), (4, "C"), (5, "A")], "product_id long, category string")
    category = {1: "A", 2: "B", 3: "", 4: "C", 5: "A"}
    histories = {c: rng.choices([1, 2, 3, 5], k=rng.randint(1, 5)) for c in range(40)}
    histories[99] = rng.choices([1, 2, 3, 5], k=3000) + [4]
    # Orders of one customer share times, so that load_seq decides.
    orders = [(c, p, start + dt.timedelta(days=i // 2), 10_000 * c + i) for c, h in histories.items() for i, p in enumerate(h)]
    rng.shuffle(orders)
    frame = spark.createDataFrame(orders, "customer_id long, product_id long, order_timestamp timestamp, load_seq long")
    found = {tuple(r.categories): (r.customers, r.support) for r in sequences.frequent_purchase_sequences(frame, products, percent=20).collect()}
    expected = {}
    for n in range(1, 6):
        for pattern in itertools.product(["A", "B", "", "C"], repeat=n):
            customers = sum(contains([category[p] for p in h], pattern) for h in histories.values())
            if customers * 100 >= 20 * len(histories):
                expected[pattern] = (customers, customers / len(histories))
    assert found == expected and max(map(len, found)) >= 3


def test_no_orders_give_no_sequences(spark):
    orders = spark.createDataFrame([], "customer_id long, product_id long, order_timestamp timestamp, load_seq long")
    products = spark.createDataFrame([], "product_id long, category string")
    assert sequences.frequent_purchase_sequences(orders, products).collect() == []


@pytest.mark.parametrize("cuts", [[], [3], [1, 2, 9]])
def test_a_history_in_parts_counts_like_a_whole_one(cuts):
    history = np.array([0, 2, 1, 1, 0, 2, 0, 1, 2, 2])
    for pattern in itertools.product(range(3), repeat=4):
        matched = 0
        for part in np.split(history, cuts):
            matched = sequences.steps_made(part, pattern)[matched]
        assert (matched == 4) == contains(history, pattern) == sequences.count_supporters([history], [pattern])[0]
