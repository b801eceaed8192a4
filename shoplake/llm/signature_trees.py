"""Similarity join on word shingles with signature trees.

Each document is the set of its distinct five-word shingles.  Documents whose
sets overlap by ``percent`` of their union or more are linked.

**Filing.**  Unrelated texts fill any combined bitmap, so one tree over a whole
collection could prune nothing near its root.  Sets are first filed in buckets,
by bands of minimum hashes.  Sets that are 80 % alike miss each other in all
``BANDS`` buckets with a chance of about three in a hundred million.

**Linking.**  In crowded buckets all sets are first compared with one of them.
This joins groups of many copies without listing their pairs.

**Trees.**  Sets of a bucket that are still in different groups are arranged in
trees.  A node holds the range of set sizes below it and the union of their
token bitmaps.  Two trees are walked together from the roots.  A pair of nodes
is left as soon as its sizes are too different or when the bits in common,
and the tokens that share a bit, can't add up to the overlap that a link needs.
Buckets of many bytes are cut into blocks, and each pair of blocks is a task
of its own.

A pair that remains is confirmed on the full sets, unless links found before
join it already.  Texts without words
and null texts have an empty set and are linked with nothing.  Texts of fewer
than five words have one shingle, the whole sequence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import byte_chunks, keep_listed, stage
from shoplake.llm.near_duplicates import components, shingle_sets

BANDS, ROWS = 24, 3
# In buckets of more sets than this, all are first compared with one.
CROWD = 4
FANOUT = 4
# Bytes of sets and bitmaps in one block.
BLOCK_BYTES = 16 << 20
CELL_BYTES = 1 << 24

_rng = np.random.default_rng(1309)
_FACTORS = _rng.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_MIX = _rng.integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)


def _buckets(tokens: np.ndarray) -> np.ndarray:
    """The bucket of each band: a hash of its minimum hashes and the band's number."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(tokens), 4096):
        np.minimum(least, (tokens[a : a + 4096, None] * _FACTORS).min(0), out=least)
    mixed = ((least.reshape(BANDS, ROWS) >> np.uint64(7)) * _MIX).sum(1) + np.arange(BANDS, dtype=np.uint64)
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def token_bitmap(tokens: np.ndarray) -> bytes:
    """One bit per token, in a map of 32 to 64 bits for each token, so that few share one."""
    width = max(64, 1 << int(32 * len(tokens) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[(tokens >> np.uint64(11) & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


_FORMS = {
    "buckets": ("array<long>", _buckets),
    "tokens": ("array<long>", lambda tokens: tokens.view(np.int64)),
}


def _describe(documents: DataFrame, *forms: str) -> DataFrame:
    """``doc_id, size, node`` and the wanted forms of each document's set.

    ``node`` names the set, so documents with equal sets share it.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            for a, b in byte_chunks(texts):
                sets = list(shingle_sets(texts[a:b]))
                frame = pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[a:b].astype("Int64").array,
                    "size": [len(s) for s in sets],
                    "node": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                })
                yield frame.assign(**{f: [_FORMS[f][1](s) for s in sets] for f in forms})

    more = "".join(f", {f} {_FORMS[f][0]}" for f in forms)
    return documents.select("doc_id", "text").mapInPandas(rows, f"doc_id long, size long, node binary{more}")


def _read_again(nodes: DataFrame, classes: DataFrame, documents: DataFrame, *forms: str) -> DataFrame:
    """``node, size`` and the wanted forms for the sets in ``nodes``, made again from the texts."""
    wanted = stage(classes.select("node", "doc_id").join(nodes, "node"), "wanted-sets")
    texts = keep_listed(documents.select("doc_id", "text"), wanted.where("doc_id is not null"), "doc_id")
    texts = texts.unionByName(documents.where("doc_id is null").select("doc_id", "text"))
    # An id on several texts brings them all; the node picks the right ones.
    sets = _describe(texts, *forms).join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"])
    return stage(sets.select("node", "size", *forms), "sets")


class SignatureForest:
    """A tree for each key: combined bitmaps and size ranges per node and level.

    The sets come sorted by ``keys``.  Level 0 has a node per set, and each
    node above covers up to ``FANOUT`` nodes of the same tree.  At the top
    every tree has one node, in the order of ``roots``.
    """

    def __init__(self, keys: np.ndarray, bitmaps: np.ndarray, sizes: np.ndarray, groups: np.ndarray):
        self.roots, counts = np.unique(keys, return_counts=True)
        slack = sizes - np.bitwise_count(bitmaps).sum(1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, slack, groups, groups)]
        self.children = [np.zeros((len(keys), 2), np.int64)]
        while counts.max() > 1:
            bits, low, high, slack, first, last = self.levels[-1]
            above = -(-counts // FANOUT)
            place = np.arange(above.sum()) - np.repeat(np.cumsum(above) - above, above)
            at = np.repeat(np.cumsum(counts) - counts, above) + place * FANOUT
            self.children.append(np.column_stack((at, np.diff(np.append(at, len(bits))))))
            self.levels.append((
                np.bitwise_or.reduceat(bits, at),
                np.minimum.reduceat(low, at),
                np.maximum.reduceat(high, at),
                np.maximum.reduceat(slack, at),
                np.minimum.reduceat(first, at),
                np.maximum.reduceat(last, at),
            ))
            counts = above

    def nodes(self, level: int) -> tuple[np.ndarray, ...]:
        return self.levels[min(level, len(self.levels) - 1)]

    def below(self, level: int, own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each node of ``own`` replaced by its children, beside the same ``other``."""
        if level >= len(self.levels):
            return own, other
        first, count = self.children[level][own].T
        child = first[:, None] + np.arange(FANOUT)
        real = np.arange(FANOUT) < count[:, None]
        return child[real], np.repeat(other, count)


def matching_pairs(a: SignatureForest, b: SignatureForest, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of sets in ``a`` and ``b`` under one key that may be linked and are in different groups.

    With the same forest twice, every pair comes once.
    """
    _, x, y = np.intersect1d(a.roots, b.roots, assume_unique=True, return_indices=True)
    open_pairs = [(max(len(a.levels), len(b.levels)) - 1, x, y)]
    while open_pairs:
        level, x, y = open_pairs.pop()
        bits_a, low_a, high_a, slack_a, first_a, last_a = a.nodes(level)
        step = max(1, CELL_BYTES // bits_a.shape[1] // 8)
        if len(x) > step:
            open_pairs += [(level, x[i : i + step], y[i : i + step]) for i in range(0, len(x), step)]
            continue
        bits_b, low_b, high_b, slack_b, first_b, last_b = b.nodes(level)
        together = (high_a[x] * 100 >= low_b[y] * percent) & (high_b[y] * 100 >= low_a[x] * percent)
        # Nodes that lie within one and the same group have nothing left to link.
        together &= (first_a[x] != last_a[x]) | (first_b[y] != last_b[y]) | (first_a[x] != first_b[y])
        x, y = x[together], y[together]
        most = np.bitwise_count(bits_a[x] & bits_b[y]).sum(1, dtype=np.int64) + np.minimum(slack_a[x], slack_b[y])
        enough = most * (100 + percent) >= (low_a[x] + low_b[y]) * percent
        x, y = x[enough], y[enough]
        if level == 0:
            yield (x[x < y], y[x < y]) if a is b else (x, y)
            continue
        x, y = a.below(level, x, y)
        y, x = b.below(level, y, x)
        open_pairs.append((level - 1, x[x <= y], y[x <= y]) if a is b else (level - 1, x, y))


def _fold(bitmaps: np.ndarray) -> np.ndarray:
    half = bitmaps.shape[1] // 2
    return bitmaps[:, :half] | bitmaps[:, half:]


class _Links:
    """Confirms candidate pairs on the full sets and skips those that earlier links already join."""

    def __init__(self, members: pd.DataFrame, percent: int):
        self.tokens, self.bands, self.percent = members["tokens"].to_numpy(), members["band"].to_numpy(), percent
        self.buckets = np.stack(members["buckets"].to_numpy())
        joined = members.groupby(["key", "group"], sort=False)
        self.label = joined["size"].transform(lambda rows: rows.index[0]).to_numpy(np.int64, copy=True)

    def confirm(self, x: np.ndarray, y: np.ndarray) -> list[tuple[int, int]]:
        found = []
        for i in range(0, len(x), 4096):
            a, b = x[i : i + 4096], y[i : i + 4096]
            # Sets that share the bucket of an earlier band are compared there.
            here = (self.buckets[a] == self.buckets[b]).argmax(1) == self.bands[a]
            a, b = a[here], b[here]
            while True:
                apart = self.label[a] != self.label[b]
                a, b = a[apart], b[apart]
                if not len(a):
                    break
                one, other = self.tokens[a[0]], self.tokens[b[0]]
                shared = len(np.intersect1d(one, other, assume_unique=True))
                if shared * 100 >= (len(one) + len(other) - shared) * self.percent:
                    found.append((a[0], b[0]))
                    self.label[self.label == self.label[b[0]]] = self.label[a[0]]
                a, b = a[1:], b[1:]
        return found


def _walk(members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links ``a, b`` that join the sets of many pairs of blocks, told apart by ``key``.

    Linked sets are of similar size, so their bitmaps are equally wide or one
    is twice as wide and gets folded.
    """
    members = members.reset_index(drop=True)
    members["group"] = pd.factorize(members["group"])[0]
    members["bitmap"] = [token_bitmap(t.view(np.uint64)) for t in members["tokens"]]
    members["width"] = members["bitmap"].map(len)
    links = _Links(members, percent)
    found: list[tuple[int, int]] = []
    alone = members["low"] == members["high"]
    sides = [(members[alone], None), tuple(members[~alone & (members["block"] == members[c])] for c in ("low", "high"))]

    def forest(rows: pd.DataFrame, width: int, fold: bool = False) -> tuple[pd.DataFrame, SignatureForest] | None:
        rows = rows[rows["width"] == width * (2 if fold else 1)].sort_values(["key", "group", "size"])
        if not len(rows):
            return None
        bits = np.frombuffer(b"".join(rows["bitmap"]), np.uint64).reshape(len(rows), -1)
        columns = (rows[c].to_numpy(np.int64) for c in ("size", "group"))
        return rows, SignatureForest(rows["key"].to_numpy(), _fold(bits) if fold else bits, *columns)

    for low, high in sides:
        for width in np.unique(low["width"] if high is None else np.concatenate((low["width"], high["width"]))):
            left = forest(low, width)
            if high is None:
                beside = [(left, left), (left, forest(low, width, fold=True))]
            else:
                right = forest(high, width)
                beside = [(left, right), (left, forest(high, width, fold=True)), (right, forest(low, width, fold=True))]
            for one, other in beside:
                if one is not None and other is not None:
                    for x, y in matching_pairs(one[1], other[1], percent):
                        found += links.confirm(one[0].index.to_numpy()[x], other[0].index.to_numpy()[y])
    names = members["node"].to_numpy()
    return pd.DataFrame({"a": [names[i] for i, _ in found], "b": [names[j] for _, j in found]})


def _tree_links(posts: DataFrame, groups: DataFrame, classes: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between different groups, from the trees of all buckets that hold several."""
    placed = posts.join(groups, "node")
    # Buckets of different bands often hold the same sets; one of them is enough.
    same = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"same_{i}") for i in (0, 1)]
    still_open = placed.groupBy("bucket").agg(
        F.min("group").alias("first"),
        F.max("group").alias("last"),
        F.ceil(F.sum("size") * 16 / BLOCK_BYTES).cast("int").alias("blocks"),
        F.min("band").alias("band"),
        *same,
    )
    one = F.min(F.struct("band", "bucket")).alias("one")
    still_open = still_open.where("first <> last").groupBy("same_0", "same_1", "blocks").agg(one)
    still_open = stage(still_open.select("one.bucket", "blocks"), "open-buckets")
    members = placed.join(still_open, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    spread = members.select("bucket", "band", "node", "group", "block", other).select(
        "bucket", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "group", "block"
    )
    spread = stage(spread, "open-sets")
    full = spread.join(_read_again(spread.select("node").distinct(), classes, documents, "tokens", "buckets"), "node")
    keys = ["bucket", "low", "high"]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            size += int(batch["size"].sum()) * 16
            if size < BLOCK_BYTES:
                continue
            members = numbered(held)
            # The last pair of blocks may go on in the next batch.
            ready = members["key"] < members["key"].iloc[-1]
            if ready.any():
                yield _walk(members[ready], percent)
                held = [members[~ready].drop(columns="key")]
                size = int(held[0]["size"].sum()) * 16
        if held:
            yield _walk(numbered(held), percent)

    def numbered(held: list[pd.DataFrame]) -> pd.DataFrame:
        members = pd.concat(held, ignore_index=True)
        changes = (members[keys] != members[keys].shift()).any(axis=1)
        return members.assign(key=changes.cumsum())

    ordered = full.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInPandas(walk, "a binary, b binary")


def _confirmed(pairs: DataFrame, classes: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are linked, by their full sets, which are made again from the texts."""
    pairs = stage(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = _read_again(nodes, classes, documents, "tokens")
    for side in "ab":
        pairs = pairs.join(sets.select(*[F.col(c).alias(f"{side}_{c}") for c in sets.columns]), F.col(side) == F.col(f"{side}_node"))
    shared = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return pairs.where(shared * 100 >= (F.col("a_size") + F.col("b_size") - shared) * percent).select("a", "b")


def with_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, group`` for all ``nodes``; without a link a node is its own group."""
    return nodes.join(components(links), "node", "left").withColumn("group", F.coalesce("group", "node"))


def similar_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's
    own included; it is null where no row of the group has an id.  Rows that
    share an id but not their text are compared like any others.
    """
    described = stage(_describe(documents, "buckets"), "signatures")
    classes = described.where("size > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("size").alias("size"), F.min("buckets").alias("buckets")
    )
    classes = stage(classes, "classes")
    posts = classes.select(F.posexplode("buckets").alias("band", "bucket"), "node", "size")
    shared = posts.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    posts = stage(posts.join(shared.select("bucket", (F.col("n") > CROWD).alias("crowded")), "bucket"), "postings")
    nodes = stage(posts.select("node").distinct(), "posted")
    placed = posts.where("crowded")
    hub = F.min(F.struct(F.xxhash64("node").alias("order"), "node", "size")).alias("hub")
    beside = placed.join(placed.groupBy("bucket").agg(hub), "bucket").where(
        (F.col("node") != F.col("hub.node")) & (F.least("size", "hub.size") * 100 >= F.greatest("size", "hub.size") * percent)
    )
    pairs = beside.groupBy(F.col("node").alias("a")).agg(F.min("hub").alias("hub")).select("a", F.col("hub.node").alias("b"))
    links = stage(_confirmed(pairs, classes, documents, percent), "links")
    groups = with_groups(nodes, links)
    links = links.unionByName(stage(_tree_links(posts, groups, classes, documents, percent), "links"))
    groups = with_groups(nodes, links)
    members = stage(classes.select("node", "doc_id").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")), "members")
    smallest = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    labels = members.join(smallest, "group").select("node", "component_id")
    return described.join(labels, "node", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
