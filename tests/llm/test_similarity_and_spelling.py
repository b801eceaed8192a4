"""Hard negatives, spelling variants and signature trees against brute force, on rows made up for the tests."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import hard_negatives, near_duplicates, signature_trees, spelling, toxicity

VECTORS = "vec_id long, label int, vector array<double>, score string, anchor_id string"


def vector_rows(n, seed=0, width=6, most=20):
    rng = random.Random(seed)
    rows = [(i, rng.randint(0, 2), [float(rng.randint(-most, most)) for _ in range(width)], "x", "y") for i in range(n)]
    for i in range(0, n, 9):  # repeated vectors, for ties
        rows[i] = (i, rows[i][1], rows[0][2], "x", "y")
    return rows


def expected_negatives(rows, every, positives=5, negatives=3):
    out = []
    for a, label, x, *_ in rows:
        if a % every:
            continue
        scored = sorted(((-int(sum(p * q for p, q in zip(x, y, strict=True))), i, k) for i, k, y, *_ in rows))
        own = [(-s, i) for s, i, k in scored if k == label and i != a][:positives]
        for p, positive in own:
            near = [(-s, i) for s, i, k in scored if k != label and 50 * p <= -100 * s <= 95 * p][:negatives]
            out += [(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize(("most", "per_block"), [(20, 16_384), (20, 5), (10**6, 16_384)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, most, per_block):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", per_block)
    rows = vector_rows(400, most, most=most)
    odd = [
        (None, 1, [1.0] * 6, "", ""), (1000, None, [1.0] * 6, "", ""), (1001, 1, None, "", ""),
        (1002, 1, [math.nan] * 6, "", ""), (1003, 1, [math.inf] * 6, "", ""), (1004, 1, [None] * 6, "", ""), rows[7],
    ]
    frame = spark.createDataFrame(rows + odd, VECTORS).repartition(5)
    found = hard_negatives.mine(frame, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == expected_negatives(rows, 20)


def test_hard_negatives_without_rows_or_partners(spark):
    assert hard_negatives.mine(spark.createDataFrame([], VECTORS), F.lit(True)).collect() == []
    alone = spark.createDataFrame([(1, 1, [2.0], "", ""), (2, 2, [3.0, 4.0], "", "")], VECTORS)
    assert hard_negatives.mine(alone, F.lit(True)).collect() == []


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def expected_variants(words):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * n:
            form[w] = best
    out = {}
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n, len(near[w]), words.get(form.get(w)))
    return out


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(5)
    words = {}
    for _ in range(60):
        base = "".join(rng.choices("abéz", k=rng.randint(3, 12)))
        for _ in range(6):
            k = rng.randrange(len(base))
            words[base[:k] + rng.choice(["", "b", "éa", base[k]]) + base[k + 1 :]] = rng.choice([2, 3, 30, 400, 5000])
    long = "".join(rng.choices("abc", k=3000))  # too long for the trie
    edge = "q" * spelling.DEEPEST
    words |= {long: 2, long[:1500] + long[1501:]: 50, long[:-1] + "z": 3, edge: 3, edge + "q": 40, edge[:-1]: 500, edge[:-1] + "r": 9}
    words.pop("", None)
    found = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()}
    assert got == expected_variants(words)


def test_words_are_counted_in_whole_texts(spark):
    texts = [(1, "Überall ÜBERALL überall-Straßen naïveté"), (2, "Straßen " * 3000 + "STRAßEN x1straßen"), (3, None), (4, "")]
    runs = spelling.letter_runs(spark.createDataFrame(texts, "doc_id long, text string"))
    counts = {r.word: r.n for r in spelling.count_words(runs).collect()}
    # Only A-Z are put into lower case.
    assert counts == {"straßen": 3003, "Überall": 2}
    assert spelling.count_words(runs, times=1).count() == 4
    assert spelling.group_variants(spelling.count_words(runs.where("doc_id > 2"))).collect() == []


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def copies(seed=3):
    """A large group of near copies that are only partly alike, exact copies and short texts."""
    rng = random.Random(seed)
    base = [f"w{rng.randint(0, 9999)}" for _ in range(120)]
    texts = []
    for _ in range(150):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"e{rng.randint(0, 9999)}"
        texts.append(" ".join(words[: rng.randint(90, 120)]))
    texts += [" ".join(f"u{rng.randint(0, 99999)}" for _ in range(rng.randint(1, 400))) for _ in range(60)]
    return texts + texts[:20] + [None, "", " \n", "one two", "ONE\ttwo", "one two three", "a b c d e " * 3000]


def groups_by_hand(texts):
    """Size of each text's set and the first text that links lead to, from 80 % overlap on."""
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= 80 * (len(a) + len(sets[j]) - shared):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block_bytes", [16 << 20, 40_000])
def test_signature_trees_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(signature_trees, "BLOCK_BYTES", block_bytes)
    texts = copies()
    rows = [(i, t, "size", "node") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, size string, node string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in signature_trees.similar_groups(frame).collect()}
    assert found == groups_by_hand(texts)


def test_crowded_signature_lists_equal_brute_force(spark):
    texts = copies(seed=8)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = near_duplicates.find_groups(frame, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_hand(texts)


def test_signature_trees_with_missing_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert signature_trees.similar_groups(spark.createDataFrame([], schema)).collect() == []
    text, other = "a b c d e f g", "h i j k l m n"
    rows = [(None, text), (5, text), (5, other), (3, other), (None, "o p q r s"), (5, other)]
    found = collections.Counter(map(tuple, signature_trees.similar_groups(spark.createDataFrame(rows, schema)).collect()))
    assert found == {(None, 3, 5): 1, (5, 3, 5): 1, (5, 3, 3): 2, (3, 3, 3): 1, (None, 1, None): 1}


def test_different_texts_under_one_id_both_stay(spark):
    rows = [(1, "a b c d e f"), (1, "u v w x y z"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "k"), (None, "k")]
    kept = near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id long, text string"), percent=80)
    assert sorted(map(str, kept.collect())) == sorted(
        f"Row(doc_id={i}, text='{t}')" for i, t in ((1, "a b c d e f"), (1, "u v w x y z"), (None, "k"))
    )


def test_without_labels_nothing_is_toxic():
    model = toxicity.train([], np.zeros(0))
    assert (toxicity.score_texts(model, ["any text", ""]) < 1e-6).all()
