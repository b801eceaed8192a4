"""Packing tokenised documents into fixed-length sequences by length patterns.

Only the histogram of piece lengths matters for packing, so the plan is made
on it and its cost does not depend on the number of documents.  Patterns are
combinations of up to three lengths that fill a sequence exactly.
Non-negative least squares finds how often each pattern should repeat to use
up the histogram, the counts are rounded down to what is there, and the
lengths left over are packed best-fit from long to short.

Documents are tokenised once into a stored table of pieces.  Each piece then
gets a number among the pieces of its length, which names its place in the
plan.  Only whole-number summaries reach the driver: one row per length, at
most ``capacity`` of them.

Null and empty texts are a single end token.  Rows are packed as they come:
repeated rows are packed repeatedly.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import byte_chunks, stage

END_TOKEN = 2
# How the vocabulary's text is cut before merging (contractions, letters,
# digits, other marks, white space).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encoders: dict = {}


def encoder(ranks_file: str):
    """Byte-level BPE encoder of a rank file, loaded once per process."""
    if ranks_file not in _encoders:
        import tiktoken

        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
        _encoders[ranks_file] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encoders[ranks_file]


def piece_bounds(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces; only the first may be short."""
    first = length % capacity or min(length, capacity)
    return [(0, first), *((s, capacity) for s in range(first, length, capacity))]


def tokenize(documents: DataFrame, ranks_file: str, capacity: int = 1024, keep_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, if asked, ``ids``.

    ``task`` and ``nth`` number the pieces of one length inside a task.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    columns = schema.replace(" long", "").replace(" int", "").split(", ") + ["ids"] * keep_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks_file).encode_ordinary
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            doc_ids = batch["doc_id"].astype("Int64").tolist()
            for a, b in byte_chunks(texts):
                rows = []
                for doc_id, text in zip(doc_ids[a:b], texts[a:b], strict=True):
                    ids = np.array([*encode(text), END_TOKEN], dtype="<u4")
                    for piece, (start, length) in enumerate(piece_bounds(len(ids), capacity)):
                        part = ids[start : start + length]
                        row = (doc_id, piece, start, length, zlib.crc32(part.tobytes()), task, int(seen[length]))
                        rows.append((*row, part.astype(np.int32)) if keep_ids else row)
                        seen[length] += 1
                frame = pd.DataFrame(rows, columns=columns)
                yield frame.assign(doc_id=pd.array(frame["doc_id"], dtype="Int64"))

    return documents.select("doc_id", "text").mapInPandas(cut, schema + ", ids array<int>" * keep_ids)


@dataclass(frozen=True)
class PackingPlan:
    """Runs of equal sequences: ``lengths[i]`` repeated ``repeats[i]`` times."""

    lengths: list[tuple[int, ...]]
    repeats: list[int]

    def slots(self) -> list[tuple[int, int, int, int, int]]:
        """``(length, first, last, first sequence, offset)`` for each run and place.

        Pieces of a length numbered ``first`` to ``last`` go, in order, to the
        sequences from ``first sequence`` on.
        """
        used: dict[int, int] = {}
        out, sequence = [], 0
        for lengths, n in zip(self.lengths, self.repeats, strict=True):
            offset = 0
            for length in lengths:
                at = used.get(length, 0)
                out.append((length, at, at + n - 1, sequence, offset))
                used[length] = at + n
                offset += length
            sequence += n
        return out


def fit_patterns(histogram: np.ndarray, capacity: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of up to three lengths and their least-squares repeat counts.

    Solves ``min |A x - histogram|`` with ``x >= 0`` by accelerated projected
    gradients.  ``A`` has three entries per pattern and is never built.
    """
    present = np.flatnonzero(histogram)
    present = present[(present > 0) & (present < capacity)]
    one, two = np.meshgrid(present, present, indexing="ij")
    keep = one <= two
    one, two = one[keep], two[keep]
    three = capacity - one - two
    exact = (three == 0) | ((three >= two) & (histogram[np.clip(three, 0, capacity)] > 0))
    patterns = np.stack([one[exact], two[exact], three[exact]], 1)
    if not len(patterns):
        return patterns, np.zeros(0)
    target = histogram.astype(float).copy()
    target[0] = 0.0
    # Lengths in many patterns get smaller steps.
    degree = np.bincount(patterns.ravel(), minlength=capacity + 1).astype(float)
    degree[0] = 0.0
    pace = 1.0 / np.maximum(degree[patterns].sum(1), 1.0)
    x = np.zeros(len(patterns))
    ahead, momentum = x, 1.0
    for _ in range(steps):
        made = np.bincount(patterns.ravel(), np.repeat(ahead, 3), capacity + 1)
        gap = made - target
        gap[0] = 0.0
        new = np.maximum(ahead - pace * gap[patterns].sum(1), 0.0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return patterns, x


def plan(histogram: np.ndarray, capacity: int) -> PackingPlan:
    """Pack all lengths of ``histogram`` (index: length) into sequences.

    Every piece is placed exactly once.
    """
    left = histogram.astype(np.int64).copy()
    runs: list[tuple[tuple[int, ...], int]] = []

    def take(lengths: tuple[int, ...], n: int) -> None:
        for length in lengths:
            left[length] -= n
        runs.append((lengths, n))

    if left[capacity]:
        take((capacity,), int(left[capacity]))
    patterns, counts = fit_patterns(left, capacity)
    for k in np.argsort(-counts, kind="stable"):
        lengths = tuple(int(v) for v in patterns[k] if v)
        wanted = int(round(counts[k]))
        if wanted < 1:
            break
        n = min(wanted, *(int(left[v]) // lengths.count(v) for v in set(lengths)))
        if n > 0:
            take(tuple(sorted(lengths, reverse=True)), n)
    # Best fit for the rest, in runs: open sequences are grouped by content.
    open_runs: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity, 0, -1):
        need = int(left[length])
        # A room takes as many pieces as fit: after one, it is still the tightest.
        for room in range(length, capacity):
            while need and open_runs.get(room):
                lengths, n = open_runs[room].pop()
                fill = min(room // length, need)
                used = min(n, need // fill)
                if n > used:
                    open_runs[room].append((lengths, n - used))
                open_runs.setdefault(room - fill * length, []).append((lengths + (length,) * fill, used))
                need -= fill * used
        while need:
            fill = min(capacity // length, need)
            n = need // fill
            open_runs.setdefault(capacity - fill * length, []).append(((length,) * fill, n))
            need -= fill * n
    runs += [run for room in open_runs.values() for run in room]
    return PackingPlan([r[0] for r in runs], [r[1] for r in runs])


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces.

    ``pieces`` comes from :func:`tokenize`, written with
    :func:`~shoplake.llm.common.stage` so that its numbering is fixed.
    """
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    places = pieces.sparkSession.createDataFrame(
        plan(histogram, capacity).slots() or [(0, 0, 0, 0, 0)], "length long, _first long, _last long, _sequence long, offset long"
    )
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))

    number = F.col("_before") + F.col("nth")
    numbered = pieces.join(starts, ["length", "task"]).withColumn("_number", number)
    # Patterns bound the runs, so the table of places is small at any input size.
    placed = numbered.join(F.broadcast(places), "length").where(F.col("_number").between(F.col("_first"), F.col("_last")))
    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    return placed.select(*kept, (F.col("_sequence") + F.col("_number") - F.col("_first")).alias("sequence_id"), "offset")


def pack_documents(documents: DataFrame, ranks_file: str | None = None, capacity: int = 1024, keep_ids: bool = False) -> DataFrame:
    """Tokenise and pack ``documents``; ``ranks_file`` defaults to the one in ``TOKENIZER_DIR``."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(stage(tokenize(documents, ranks_file, capacity, keep_ids), "pieces"), capacity)
