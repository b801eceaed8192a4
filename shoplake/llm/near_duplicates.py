"""Near-duplicate documents through an inverted join on MinHash signatures.

A document's set holds its distinct five-word shingles.  Two documents are
linked when their sets overlap by ``similarity`` or more, and linked documents
form groups.

* Documents with equal sets are one class, and only classes are compared.
* Each class has a signature of ``COORDINATES`` minimum hashes.  It is posted
  under its coordinate-value pairs.  Linked classes agree in ``MATCHES``
  coordinates or more (fewer has a chance below one in ten million at a
  similarity of 0.85, and one in three million at 0.80), so under any fixed order of the pairs they share one of
  the first ``COORDINATES - MATCHES + 1``.  Only those are posted, rare pairs
  first, which skips the long lists that common passages cause.
* In each list all classes are first compared with one of them, which joins
  a group of many copies without listing its pairs.  Only classes of a list
  that are still in different groups are then compared with each other; in
  long lists only those that also share one of the rarest shingles of their
  full sets.
* Every compared pair is counted on whole signatures and confirmed on the
  full sets.

Texts without words have an empty set and are linked with nothing.  Texts of
fewer than five words have one shingle, the whole sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import byte_chunks, keep_listed, stage

SHINGLE = 5
COORDINATES = 64
MATCHES = 34
PREFIX = COORDINATES - MATCHES + 1
# Lists longer than this are not compared pair by pair.
CROWD = 64
FREQUENCY_BITS = 20

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_WORD_FACTORS = _rng.integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_FACTORS = _rng.integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text."""
    parts = [t.encode("utf-8", "replace") + b" " for t in texts]
    raw = np.frombuffer(b"".join(parts), dtype=np.uint8)
    space = _IS_SPACE[raw]
    edge = np.diff(np.concatenate(([True], space, [True])).astype(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    # Prefix sums of a polynomial give every word's hash in one subtraction.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[raw] * _powers(_BASE, len(raw)))))
    words = _mix((sums[end] - sums[start]) * _powers(_INVERSE, len(raw) + 1)[start] + (end - start).astype(np.uint64))
    bounds = np.searchsorted(start, np.cumsum([0, *map(len, parts)]))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        own = words[a:b]
        if len(own) == 0:
            yield np.zeros(0, np.uint64)
        elif len(own) < SHINGLE:
            yield _mix(np.array([(own * _WORD_FACTORS[: len(own)]).sum() + np.uint64(len(own))]))
        else:
            n = len(own) - SHINGLE + 1
            total = np.zeros(n, np.uint64)
            for j in range(SHINGLE):
                total += own[j : j + n] * _WORD_FACTORS[j]
            yield np.unique(_mix(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum hash per coordinate, as 32-bit integers."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[a : a + 4096, None] * _FACTORS).min(0), out=least)
    return (least >> np.uint64(20)).astype(np.uint32).view(np.int32)


def _describe(documents: DataFrame, with_set: bool) -> DataFrame:
    """``doc_id, n_shingles, set_key, signature`` and, if asked, the hashes of the set."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            for a, b in byte_chunks(texts):
                sets = list(shingle_sets(texts[a:b]))
                frame = pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[a:b].astype("Int64").array,
                    "n_shingles": [len(s) for s in sets],
                    "set_key": [_set_key(s) for s in sets],
                    "signature": [signature(s) for s in sets],
                })
                yield frame.assign(shingles=[s.view(np.int64) for s in sets]) if with_set else frame

    schema = "doc_id long, n_shingles long, set_key binary, signature array<int>" + ", shingles array<long>" * with_set
    return documents.select("doc_id", "text").mapInPandas(rows, schema)


def _set_key(shingles: np.ndarray) -> bytes:
    import hashlib

    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _postings(classes: DataFrame) -> DataFrame:
    """``token, node, size``: the first coordinate-value pairs of each class, rare ones first.

    Frequencies come from a hashed table of fixed size.  They only order the
    pairs, so a collision costs time and never a link.
    """
    buckets = 1 << FREQUENCY_BITS

    def tokens(signatures: pd.Series) -> np.ndarray:
        values = np.stack(signatures.to_numpy()).view(np.uint32).astype(np.uint64)
        return _mix(values << np.uint64(8) | np.arange(COORDINATES, dtype=np.uint64))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(buckets, np.int64)
        for batch in batches:
            if len(batch):
                seen += np.bincount((tokens(batch["signature"]) % np.uint64(buckets)).astype(np.int64).ravel(), minlength=buckets)
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": at, "n": seen[at]})

    total = classes.count() * COORDINATES
    common = (
        classes.select("signature")
        .mapInPandas(count, "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > max(8, 4 * total // buckets))  # at most a quarter of the buckets
        .toPandas()
    )
    frequency = np.zeros(buckets, np.int64)
    frequency[common["bucket"].to_numpy(np.int64)] = common["n"].to_numpy(np.int64)

    @F.pandas_udf("array<long>")
    def first_tokens(signatures: pd.Series) -> pd.Series:
        if not len(signatures):
            return pd.Series([], dtype=object)
        found = tokens(signatures)
        order = np.argsort(frequency[(found % np.uint64(buckets)).astype(np.int64)], axis=1, kind="stable")
        return pd.Series(list(np.take_along_axis(found, order[:, :PREFIX], 1).view(np.int64)))

    return classes.select(F.explode(first_tokens("signature")).alias("token"), "node", F.col("n_shingles").alias("size"))


def components(edges: DataFrame) -> DataFrame:
    """``node, group``: the smallest node that links lead to, for each node of ``edges`` (``a, b``).

    Labels take the smallest label around them and then that label's label,
    so long chains close in a few rounds.  Each round is stored.
    """
    both = stage(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("group")), "groups")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("group").alias("near"))
        stepped = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("group").alias("old"), F.least("group", "near").alias("next")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("group").alias("jumped"))
        moved = stage(stepped.join(jump, "next").select("node", "old", F.least("next", "jumped").alias("group")), "groups")
        labels = moved.select("node", "group")
        if moved.where("old <> group").isEmpty():
            return labels


def _alike(a: Column, b: Column) -> Column:
    """Number of equal coordinates of two signatures."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))


def _sides(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``pairs`` with the columns of both classes, prefixed ``a_`` and ``b_``."""
    for side in "ab":
        named = nodes.select(*[F.col(c).alias(f"{side}_{c}") for c in nodes.columns])
        pairs = pairs.join(named, F.col(side) == F.col(f"{side}_node"))
    return pairs


def _read_sets(nodes: DataFrame, posted: DataFrame, documents: DataFrame) -> DataFrame:
    """``node, n_shingles, shingles``: full sets, made again from the texts."""
    wanted = stage(nodes.join(posted.select("node", "set_key"), "node"), "wanted-sets")
    texts = keep_listed(documents.select("doc_id", "text"), wanted.withColumnRenamed("node", "doc_id"), "doc_id")
    sets = _describe(texts, with_set=True).withColumnRenamed("doc_id", "node")
    # An id on several texts brings them all; the set key picks the right one.
    sets = sets.join(wanted, ["node", "set_key"], "left_semi").dropDuplicates(["node"])
    return stage(sets.select("node", "n_shingles", "shingles"), "sets")


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of many similar sets, with their ``place`` in each set's order.

    As with the coordinates, frequencies from a hashed table of fixed size only
    set the order.  No set sends more than the shingles that can matter.
    """
    slots = 1 << 16

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(slots, np.int64)
        for batch in batches:
            for shingles in batch["shingles"]:
                seen += np.bincount(shingles & (slots - 1), minlength=slots)
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"slot": at, "n": seen[at]})

    counted = sets.select("shingles").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(slots, np.int64)
    frequency[counted["slot"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)

    @F.pandas_udf("array<long>")
    def rarest(sets: pd.Series) -> pd.Series:
        out = []
        for shingles in sets:
            reach = len(shingles) - -(-len(shingles) * percent // 100) + 1
            out.append(shingles[np.lexsort((shingles, frequency[shingles & (slots - 1)]))[:reach]])
        return pd.Series(out, dtype=object)

    first = sets.select("node", F.col("n_shingles").alias("size"), F.posexplode(rarest("shingles")).alias("place", "shingle"))
    first = stage(first.withColumn("place", F.col("place") + 1), "rare-shingles")
    shared = first.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return stage(first.join(shared, "shingle", "left_semi"), "rare-shingles")


def _crowded_pairs(rare: DataFrame, groups: DataFrame, percent: int, with_all: bool) -> DataFrame:
    """Pairs ``a, b`` of different groups that can be linked, among many similar sets.

    Works like the join on signatures, on the sets themselves: linked sets
    share one of their rarest shingles, at a place that the overlap they need
    allows.  A copy with a few edits of its own has only its own shingles
    there and meets nobody.  Unless ``with_all``, each list is compared with
    one of its sets only.
    """
    posts = rare.join(groups, "node")
    left, right = (posts.select("shingle", *[F.col(c).alias(f"{s}_{c}") for c in ("node", "size", "place", "group")]) for s in "ab")
    if not with_all:
        first = F.min(F.struct("b_place", "b_node", "b_size", "b_group")).alias("one")
        right = right.groupBy("shingle").agg(first).select("shingle", "one.*")
    overlap = F.ceil((F.col("a_size") + F.col("b_size")) * percent / (100 + percent))
    joined = left.join(
        right,
        (left["shingle"] == right["shingle"])
        & ((F.col("a_node") < F.col("b_node")) if with_all else F.lit(True))
        & (F.col("a_group") != F.col("b_group"))
        & (F.col("a_place") <= F.col("a_size") - overlap + 1)
        & (F.col("b_place") <= F.col("b_size") - overlap + 1),
    )
    return joined.select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct()


def _confirm(pairs: DataFrame, posted: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs that are linked: by signature first, then by full sets.

    Only classes with a matching signature have their texts read again.
    """
    matching = _sides(pairs, posted.select("node", "signature")).where(
        _alike(F.col("a_signature"), F.col("b_signature")) >= MATCHES
    )
    matching = stage(matching.select("a", "b"), "matches")
    nodes = matching.select(F.col("a").alias("node")).union(matching.select("b")).distinct()
    sets = _read_sets(nodes, posted, documents)
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return (
        _sides(matching, sets)
        .where(shared * 100 >= (F.col("a_n_shingles") + F.col("b_n_shingles") - shared) * percent)
        .select("a", "b")
    )


def find_groups(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, set_key, component_id, kept`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` of the group, and that document
    is ``kept``.  A row without ``doc_id`` can follow a group, and is kept only
    when no row of its class has an id.
    """
    described = stage(_describe(documents, with_set=False), "signatures")
    classes = stage(
        described.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature"))
        # One id on different texts: only its first class can stand for it in the graph.
        .dropDuplicates(["node"]),
        "classes",
    )
    posts = _postings(classes)
    shared = posts.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("token")
    posts = stage(posts.join(shared, "token", "left_semi"), "postings")
    nodes = posts.select("node").distinct()
    posted = stage(classes.join(nodes, "node", "left_semi"), "posted-classes")
    groups = nodes.withColumn("group", F.col("node"))
    links = None
    rare = None
    for turn in ("one", "crowd", "all"):
        open_posts = posts.join(groups, "node")
        lists = stage(
            open_posts.groupBy("token")
            .agg(
                F.min("group").alias("low"),
                F.max("group").alias("high"),
                F.count(F.lit(1)).alias("n"),
                F.min(F.struct(F.xxhash64("node"), "node", "group", "size")).alias("hub"),
            )
            .where("low < high"),
            "open-lists",
        )
        crowds = lists.where(F.col("n") > CROWD).select("token")
        if turn == "crowd":
            if crowds.isEmpty():
                continue
            crowd = open_posts.join(crowds, "token", "left_semi").select("node").distinct()
            rare = _rare_shingles(_read_sets(crowd, posted, documents), percent)
            pairs = _crowded_pairs(rare, groups, percent, with_all=False)
        else:
            if turn == "one":
                others = lists.select("token", "hub.node", "hub.group", "hub.size")
            else:
                others = open_posts.join(lists.where(F.col("n") <= CROWD).select("token"), "token", "left_semi")
            others = others.select("token", *[F.col(c).alias(f"other_{c}") for c in ("node", "group", "size")])
            small, large = F.least("size", "other_size"), F.greatest("size", "other_size")
            pairs = open_posts.join(others, "token").where(
                (F.col("group") != F.col("other_group")) & (small * 100 >= large * percent)
            )
            pairs = pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
            if turn == "all" and rare is not None:
                pairs = pairs.union(_crowded_pairs(rare, groups, percent, with_all=True))
        found = stage(_confirm(stage(pairs.distinct(), "pairs"), posted, documents, percent), "links")
        links = found if links is None else links.union(found)
        groups = nodes.join(components(links), "node", "left").withColumn("group", F.coalesce("group", "node"))
    by_class = classes.join(groups, "node", "left").select("set_key", F.coalesce("group", "node").alias("component_id"))
    return (
        described.join(by_class, "set_key", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select("doc_id", "n_shingles", "set_key", "component_id", "kept")
    )


def keep_one(documents: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of ``documents`` that stand for their near-duplicate group.

    Of rows with a kept id and equal texts one stays; different texts under
    such an id all stay.  Rows without ``doc_id`` stay too, one of each set of
    equal rows.
    """
    kept = find_groups(documents, percent).where("kept").select("doc_id").distinct()
    with_id = documents.join(kept, "doc_id", "left_semi").withColumn("_text", F.xxhash64("text"))
    with_id = with_id.dropDuplicates(["doc_id", "_text"]).drop("_text")
    return with_id.unionByName(documents.where("doc_id is null").distinct())
