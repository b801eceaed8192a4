"""Hard negatives for contrastive training: rows nearly as close to an anchor as its positives.

Rows have a whole-number vector, and a row's score is its inner product with
the anchor.  An anchor's positives are the closest rows of its own label.  The
negatives of a positive are the closest rows of other labels whose score lies
between two percentages of the positive's score.

**Slots.**  The windows of an anchor's positives overlap.  Their upper limits
cut the scores into disjoint slots, so every row falls into one slot.  A task
keeps only the best few rows of each slot, and the same cut is made again where
the tasks' results meet.  The best rows at or below a limit are then the best
of that slot and all slots beneath it, which answers every window from one
pass.

**Blocks.**  Anchors are taken in blocks of bounded size.  Each block is sent
to all tasks, and every task scores its own rows against it.  No row is moved.

Rows without an id or label, or with a null, NaN or infinite component or no
vector, take no part.  Rows with the same id count once, the one that sorts
first by label and vector.  A shorter vector counts as filled up with zeros.
Scores are exact as long as they fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import stage

ANCHORS_PER_BLOCK = 16_384
CELLS = 1 << 21

_FOUND = "anchor_id long, slot int, score long, vec_id long"


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, once per id; other columns go."""
    parts = rows.select("vec_id", "label", F.col("vector").cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = parts.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(~odd)
    first = valid.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first"))
    return first.select("vec_id", "first.label", "first.vector")


def _matrix(vectors: pa.Array, width: int, kind: type) -> np.ndarray:
    """One row per vector, filled up with zeros to ``width``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(len(lengths), width).astype(kind)
    out = np.zeros((len(lengths), width), kind)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


class _Best:
    """The ``k`` best ``(score, id)`` of each key, higher scores and then smaller ids first."""

    def __init__(self, keys: int, k: int):
        self.k = k
        self.key, self.score, self.row = (np.zeros(0, np.int64) for _ in range(3))
        # What a row must reach to enter a full key.
        self.bar = np.full(keys, np.iinfo(np.int64).min)
        self.last = np.full(keys, np.iinfo(np.int64).max)

    def add(self, key: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        better = (score > self.bar[key]) | ((score == self.bar[key]) & (row < self.last[key]))
        if not better.any():
            return
        key = np.concatenate((self.key, key[better]))
        score = np.concatenate((self.score, score[better]))
        row = np.concatenate((self.row, row[better]))
        order = np.lexsort((row, -score, key))
        key, score, row = key[order], score[order], row[order]
        place = np.arange(len(key)) - np.searchsorted(key, key)
        keep = place < self.k
        self.key, self.score, self.row = key[keep], score[keep], row[keep]
        full = self.key[place[keep] == self.k - 1]
        self.bar[full] = self.score[place[keep] == self.k - 1]
        self.last[full] = self.row[place[keep] == self.k - 1]


def _scores(batches: Iterator[pa.RecordBatch], anchors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(ids, labels, scores against all anchors)`` of rows, a bounded number at a time."""
    most = max(64, CELLS // max(1, len(anchors)))
    rows = 64  # short at first, so that the bars rise before many rows are compared
    for batch in batches:
        ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        vectors = _matrix(batch.column(2), anchors.shape[1], anchors.dtype)
        at = 0
        while at < len(ids):
            part = slice(at, at + rows)
            yield ids[part], labels[part], vectors[part] @ anchors.T
            at, rows = at + rows, min(most, rows * 2)


def _closest(vectors: DataFrame, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, k: int) -> DataFrame:
    """The best ``k`` other rows of each anchor's own label, as far as each task knows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(ids), k)
        for row_ids, row_labels, scores in _scores(batches, anchors):
            row, anchor = np.nonzero((scores >= best.bar) & (row_labels[:, None] == labels) & (row_ids[:, None] != ids))
            best.add(anchor, scores[row, anchor].astype(np.int64), row_ids[row])
        yield _found(ids[best.key], np.zeros(len(best.key)), best)

    return vectors.mapInArrow(search, _FOUND)


def _found(anchor_ids: np.ndarray, slots: np.ndarray, best: _Best) -> pa.RecordBatch:
    columns = [anchor_ids, slots.astype(np.int32), best.score, best.row]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "score", "vec_id"])


def _best_per_slot(
    vectors: DataFrame, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, upper: np.ndarray, least: np.ndarray, k: int
) -> DataFrame:
    """The best ``k`` rows of other labels in each slot, as far as each task knows.

    ``upper`` has each anchor's limits in falling order; a slot reaches from
    one limit down to above the next, and the last one to ``least``.
    """
    slots = upper.shape[1]
    floor = np.maximum(np.column_stack((upper[:, 1:] + 1, least)), least[:, None])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(ids) * slots, k)
        for row_ids, row_labels, scores in _scores(batches, anchors):
            for slot in range(slots):
                low = np.maximum(floor[:, slot], best.bar[slot::slots])
                row, anchor = np.nonzero((scores >= low) & (scores <= upper[:, slot]))
                other = row_labels[row] != labels[anchor]
                row, anchor = row[other], anchor[other]
                best.add(anchor * slots + slot, scores[row, anchor].astype(np.int64), row_ids[row])
        yield _found(ids[best.key // slots], best.key % slots, best)

    return vectors.mapInArrow(search, _FOUND)


def _cut(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of each anchor and slot over all tasks."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _exact_type(greatest: float, width: int) -> type:
    """The fastest number type in which all scores are exact."""
    if greatest * greatest * width < 2**24:
        return np.float32
    return np.float64 if greatest * greatest * width < 2**53 else np.int64


def mine(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, label`` and a ``vector`` of whole numbers.  A
    negative's score is from ``low`` to ``high`` percent of the positive's.
    """
    vectors = stage(usable_vectors(rows), "vectors")
    width, greatest = vectors.agg(
        F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: F.greatest(a, F.abs(x))))
    ).first()
    kind = _exact_type(greatest or 0.0, width or 0)
    count = vectors.where(is_anchor).count()
    blocks = -(-count // ANCHORS_PER_BLOCK)
    block_of = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    results = vectors.where(F.lit(False)).select(F.from_json(F.lit("{}"), schema).alias("none")).select("none.*")
    for block in range(blocks):
        chosen = vectors.where(is_anchor & (block_of == block)).toArrow().combine_chunks().sort_by("vec_id")
        ids, labels = (chosen.column(i).to_numpy() for i in (0, 1))
        anchors = _matrix(chosen.column(2).combine_chunks(), width, kind)
        closest = stage(_cut(_closest(vectors, ids, labels, anchors, positives), positives), "positives")
        windows = closest.select(
            "anchor_id",
            F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
            F.expr(f"{high} * score div 100 - if({high} * score % 100 < 0, 1, 0)").alias("upper"),
            F.expr(f"{low} * score div 100 + if({low} * score % 100 > 0, 1, 0)").alias("lower"),
        ).where("lower <= upper")
        limits = windows.toPandas().sort_values(["anchor_id", "upper"], ascending=[True, False])
        if limits.empty:
            continue
        at = np.searchsorted(ids, limits["anchor_id"])
        place = limits.groupby("anchor_id").cumcount().to_numpy()
        # Anchors with fewer windows get slots that nothing reaches.
        upper = np.full((len(ids), positives), -(2**62))
        upper[at, place] = limits["upper"]
        least = np.full(len(ids), 2**62)
        np.minimum.at(least, at, limits["lower"].to_numpy())
        slots = _cut(_best_per_slot(vectors, ids, labels, anchors, upper, least, negatives), negatives)
        ranked = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))).alias("near"))
        inside = F.filter("near", lambda c: (-c["less"] <= F.col("upper")) & (-c["less"] >= F.col("lower")))
        answers = windows.join(ranked, "anchor_id").select("*", F.posexplode(F.slice(inside, 1, negatives)).alias("at", "one"))
        answers = answers.select(
            "anchor_id",
            "positive_id",
            (F.col("at") + 1).cast("int").alias("rank"),
            F.col("one.vec_id").alias("negative_id"),
            "positive_score",
            (-F.col("one.less")).alias("negative_score"),
        )
        results = results.unionByName(stage(answers, "hard-negatives"))
    return results
