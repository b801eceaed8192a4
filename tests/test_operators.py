"""Operators checked against brute-force versions on small made-up rows."""

import os
from collections import Counter

from pyspark.sql import functions as F

from shoplake.operators import keep_first
from shoplake.operators.components import connected_components
from shoplake.operators.sketches import heavy_hitters
from shoplake.session import prepare_session, shared_dir


def test_keep_first_null_keys_form_one_group(spark):
    df = spark.createDataFrame([(3, None), (1, None), (2, "a"), (5, "a"), (4, "b")], "load_seq bigint, k string")
    assert sorted(r.load_seq for r in keep_first(df, ["k"]).collect()) == [1, 2, 4]


def test_connected_components_match_union_find(spark):
    # Made-up rows: chains through shared values, a hot key, and loners.
    rows = [(i, i % 7 if i < 30 else None, f"e{i // 3}" if i % 2 else None, f"p{i // 5}" if i % 3 == 0 else None)
            for i in range(60)]
    rows += [(100 + i, 999, None, None) for i in range(20)]
    df = spark.createDataFrame(rows, "id bigint, a bigint, b string, c string")
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    seen = {}
    for r in rows:
        for i, v in enumerate(r[1:]):
            if v is None:
                continue
            if (i, v) in seen:
                a, b = find(seen[(i, v)]), find(r[0])
                parent[max(a, b)] = min(a, b)
            else:
                seen[(i, v)] = r[0]
    roots = {x: find(x) for x in parent}
    sizes = Counter(roots.values())
    got = {r.id: (r.component, r.component_size) for r in connected_components(df, "id", ["a", "b", "c"]).collect()}
    assert got == {x: (roots[x], sizes[roots[x]]) for x in parent}


def test_a_long_chain_of_links_takes_few_rounds(spark):
    shared_dir(spark)
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    # Row i shares one key with the row before and another with the row after.
    rows = spark.range(100).selectExpr("id", "cast((id + 1) div 2 as string) as a", "cast(id div 2 as string) as b")
    before = len(os.listdir(folder))
    got = connected_components(rows, "id", ["a", "b"]).collect()
    assert {(r.component, r.component_size) for r in got} == {(0, 100)} and len(got) == 100
    assert len(os.listdir(folder)) - before < 15


def test_heavy_hitters_bounds(spark):
    # Made-up skewed values: one value holds a third of the rows.
    values = [1] * 3000 + [2] * 400 + [3] * 120 + list(range(10, 5490))
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(7)
    n = len(values)
    exact = Counter(values)
    got = {r.value: r.est_count for r in heavy_hitters(df, "v", 0.0075, 0.0005).collect()}
    for v, c in exact.items():
        if c >= 0.01 * n:
            assert v in got
        if c < 0.005 * n:
            assert v not in got
    for v, est in got.items():
        assert exact[v] - 0.001 * n <= est <= exact[v]
    assert df.select(F.count("*")).first()[0] == n


def test_keys_with_many_rows_are_split_from_the_size_of_a_usual_task(spark):
    prepare_session(spark)
    assert spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes") == "64m"
