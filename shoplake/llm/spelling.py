"""Spelling variants: words one letter apart, and the common form that each rare one stands for.

**Trie.**  All words are filed twice, forwards and backwards, in a trie stored
as an edge table.  A node lists its next letters.  A letter that only one word
continues with ends in a leaf, so long unshared endings take no space.

**Frontier.**  A state is a word, a place in it, a node and the number of edits
so far.  Each level joins all states with the edges of that depth.  A state
follows its own letter and, while it is unchanged, also tries every other
letter of the node and the node without its own letter, as far as the letter
after that can follow.  States that reach a leaf with one edit are neighbours.

Two words that differ by one edit agree in the first or the last half of the
longer one.  So a word enters the trie in the middle, where few words are left,
and the two directions find all pairs.  A pair is looked for from the longer
word, or from the one with the smaller letter.

Words of over ``DEEPEST`` letters would take a level per letter.  They meet by
the hashes of what is left when one letter is taken out, and are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import stage
from shoplake.session import run_dir

LETTER = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEEPEST = 40

_rng = np.random.default_rng(404)
_LETTERS = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def letter_runs(documents: DataFrame, at_least: int = 7) -> DataFrame:
    """``doc_id, word``: every run of at least so many letters, with ``A-Z`` in lower case.

    Null texts have none.  Runs are never cut.
    """
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"({LETTER}{{{at_least},}})"), F.lit(1))).alias("run"))
    lowered = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", UPPER, LOWER)).otherwise(F.col("run"))
    return runs.select("doc_id", lowered.alias("word"))


def count_words(runs: DataFrame, at_least: int = 7, times: int = 2) -> DataFrame:
    """``word, n``: distinct words of enough letters that occur often enough."""
    long = runs.where(F.length("word") >= at_least)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= times)


def _letter(text: Column, depth: int | Column) -> Column:
    """The letter after the first ``depth`` ones; '' at the end."""
    return F.substr(text, F.lit(depth) + 1, F.lit(1))


def _node(side: Column, prefix: Column) -> Column:
    return F.xxhash64(side, prefix)


def _both_ways(words: DataFrame) -> DataFrame:
    """``side, word``: every word forwards (0) and backwards (1)."""
    ways = F.array(
        F.struct(F.lit(0).alias("side"), F.col("word")), F.struct(F.lit(1).alias("side"), F.reverse("word").alias("word"))
    )
    return words.select(F.explode(ways).alias("way")).select("way.*")


def _build_trie(words: DataFrame, path: str) -> None:
    """Write ``depth, node, next``: the nodes that two or more words share, a folder per depth.

    ``next`` holds ``letter, child, leaf, ahead``.  ``leaf`` identifies the word if only one
    continues so, and otherwise ``ahead`` has the letters that follow.
    """
    length = F.length("word")
    steps = words.select("side", "word", F.explode(F.sequence(F.floor(length / 2).cast("int"), length)).alias("depth"))
    edges = steps.select(
        "depth",
        _node(F.col("side"), F.substr("word", F.lit(1), F.col("depth"))).alias("node"),
        _letter(F.col("word"), F.col("depth")).alias("letter"),
        _node(F.col("side"), F.substr("word", F.lit(1), F.col("depth") + 1)).alias("child"),
        _node(F.col("side"), F.col("word")).alias("leaf"),
    )
    counted = edges.groupBy("depth", "node", "letter").agg(
        F.count(F.lit(1)).alias("n"), F.min("child").alias("child"), F.min("leaf").alias("leaf")
    )
    child = F.struct("letter", "child", F.when(F.col("n") == 1, F.col("leaf")).alias("leaf"))
    nodes = counted.groupBy("depth", "node").agg(F.sum("n").alias("n"), F.collect_list(child).alias("next")).where("n > 1")
    nodes = stage(nodes.drop("n"), "trie-nodes")
    inner = nodes.select("depth", "node", F.inline("next"))
    ahead = nodes.select(F.col("node").alias("child"), F.col("next.letter").alias("ahead"))
    leaves = inner.where("leaf is not null").withColumn("ahead", F.lit(None).cast("array<string>"))
    joined = inner.where("leaf is null").join(ahead, "child").select(*leaves.columns).unionByName(leaves)
    listed = F.collect_list(F.struct("letter", "child", "leaf", "ahead")).alias("next")
    joined.groupBy("depth", "node").agg(listed).write.partitionBy("depth").parquet(path)


def _step(states: DataFrame, nodes: DataFrame, depth: int) -> DataFrame:
    """``side, word, target, node, edits, leaf`` one level deeper.

    ``target`` is the word with its edit, which is what the state still follows.
    """
    side, word, target = F.col("side"), F.col("word"), F.col("target")
    own, following = _letter(target, depth), _letter(target, depth + 1)
    head, tail = F.substr(target, F.lit(1), F.lit(depth)), F.substr(target, F.lit(depth + 2))
    unchanged = F.col("edits") == 0

    def reached(c: Column, edited: Column, edits: Column) -> Column:
        return F.struct(edited.alias("target"), c["child"].alias("node"), edits.alias("edits"), c["leaf"].alias("leaf"))

    def fits(c: Column, edited: Column, ahead: Column) -> Column:
        return F.when(c["leaf"].isNull(), F.array_contains(c["ahead"], ahead)).otherwise(c["leaf"] == _node(side, edited))

    followed = F.transform(
        F.filter("next", lambda c: (c["letter"] == own) & F.when(unchanged, c["leaf"].isNull()).otherwise(fits(c, target, following))),
        lambda c: reached(c, target, F.col("edits")),
    )
    replaced = F.transform(
        F.filter("next", lambda c: (c["letter"] > own) & (own != "") & fits(c, F.concat(head, c["letter"], tail), following)),
        lambda c: reached(c, F.concat(head, c["letter"], tail), F.lit(1)),
    )
    # Of equal letters in a row only the last is taken out.
    skipped = F.transform(
        F.filter(
            "next",
            lambda c: (c["letter"] == following) & (own != "") & (own != following) & fits(c, F.concat(head, tail), _letter(target, depth + 2)),
        ),
        lambda c: reached(c, F.concat(head, tail), F.lit(1)),
    )
    moves = F.when(unchanged, F.concat(followed, replaced, skipped)).otherwise(followed)
    return states.join(nodes, "node").select(side, word, F.explode(moves).alias("to")).select("side", "word", "to.*")


def _pairs_in_trie(words: DataFrame) -> DataFrame:
    """``a, b``: all pairs of words that are one edit apart, some more than once."""
    spark = words.sparkSession
    spelled = stage(_both_ways(words), "spelled-words")
    trie = run_dir(spark, "trie")
    _build_trie(spelled, trie)
    schema = "depth int, node long, next array<struct<letter string, child long, leaf long, ahead array<string>>>"
    nodes = spark.read.schema(schema).parquet(trie)
    lowest, deepest = nodes.agg(F.min("depth"), F.max("depth")).first()
    found: list[DataFrame] = []
    carried = None
    for depth in range(lowest or 0, (deepest or -1) + 1):
        entering = spelled.where(F.floor(F.length("word") / 2) == depth).select(
            "side",
            "word",
            F.col("word").alias("target"),
            _node(F.col("side"), F.substr("word", F.lit(1), F.lit(depth))).alias("node"),
            F.lit(0).alias("edits"),
        )
        states = entering if carried is None else entering.unionByName(carried)
        moved = stage(_step(states, nodes.where(F.col("depth") == depth).drop("depth"), depth), "frontier")
        found.append(moved.where("leaf is not null"))
        carried = moved.where("leaf is null").drop("leaf")
    if not found:
        return words.select(F.col("word").alias("a"), F.col("word").alias("b")).where(F.lit(False))
    ends = found[0]
    for more in found[1:]:
        ends = ends.unionByName(more)
    turned = [F.when(F.col("side") == 1, F.reverse(c)).otherwise(F.col(c)) for c in ("word", "target")]
    return ends.select(turned[0].alias("a"), turned[1].alias("b"))


def shortened_hashes(word: str) -> np.ndarray:
    """Hashes of ``word`` itself and of all that is left when one letter is taken out."""
    raw = np.frombuffer(word.encode("latin-1"), np.uint8)
    powers = np.full(len(raw), _BASE, np.uint64)
    powers[0] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LETTERS[raw] * np.multiply.accumulate(powers))))
    return np.unique(np.append(sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE, sums[-1])).view(np.int64)


def _pairs_of_long_words(words: DataFrame) -> DataFrame:
    """``a, b`` among words too long for the trie."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for word in batch["word"]:
                hashes = shortened_hashes(word)
                yield pd.DataFrame({"id": np.full(len(hashes), word_id(word)), "short": hashes})

    def word_id(word: str) -> int:
        import hashlib

        return int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest(), "little", signed=True)

    filed = stage(words.select("word").mapInPandas(rows, "id long, short long"), "long-words")
    other = filed.withColumnRenamed("id", "other")
    pairs = filed.join(other, "short").where("id < other").select("id", "other").distinct()

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": [word_id(w) for w in batch["word"]], "word": batch["word"]})

    names = words.select("word").mapInPandas(named, "id long, word string")
    texts = pairs.join(names.withColumnRenamed("word", "a"), "id").join(names.select(F.col("id").alias("other"), F.col("word").alias("b")), "other")
    return texts.where(F.levenshtein("a", "b", 1) == 1).select("a", "b")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: every word beside each word that is one inserted, deleted or replaced letter away."""
    pairs = _pairs_in_trie(words.where(F.length("word") <= DEEPEST))
    long = words.where(F.length("word") >= DEEPEST)
    if not long.isEmpty():
        pairs = pairs.unionByName(_pairs_of_long_words(long))
    pairs = pairs.distinct()
    return pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select(
        F.col("p.a").alias("word"), F.col("p.b").alias("near")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of each word lead in the end.

    Every form is more frequent than its word, so no path returns.  Each round
    doubles the steps taken.
    """
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stage(roots.join(ahead, "root", "left"), "roots")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            return roots


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``, each word once).

    ``form`` is the most frequent near word (of equal ones the first), if it
    occurs at least ``times`` as often; else null.  ``root`` is the last of
    the forms that follow from ``word``.
    """
    words = stage(words.select("word", "n"), "words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    around = near_words(words).join(counts, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    named = words.join(around, "word", "left").select(
        "word",
        F.when(common, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    )
    named = stage(named, "word-forms")
    roots = _roots(named.where("form is not null"))
    found = named.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
