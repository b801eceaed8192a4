"""Removal of long passages that occur more than once in a collection.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
anywhere else, in the same text or another.  Finding such strings means
grouping all suffixes by their first ``LENGTH`` bytes.

**Spreading the suffixes.**  Each start is filed under an anchor: the 32-byte
string with the smallest hash among those in its first ``LENGTH`` bytes.
Equal strings have equal anchors, so suffixes under different anchors never
need comparing, and neighbouring starts mostly share one anchor.  Stretches
that are equal as a whole are settled by their hash.  Only the others, one of
each kind, are fetched as text.

**Merging.**  A task holds many such stretches.  Bytes are read as symbols of
``LENGTH / ROUNDS`` bytes.  The suffixes of all shards are first interleaved
by their last symbol.  Each round then reads the symbol before every suffix,
in the order reached so far (the Burrows-Wheeler column), and moves suffixes
stably by it.  This refines the interleave by one symbol without comparing
suffixes again.  After the last round, neighbours that never differed share
``LENGTH`` bytes, and runs of them are the repeated intervals.

**Frequent anchors.**  A passage in a large part of all texts can put very many
different stretches under one anchor.  These are filed again in shorter and
shorter blocks under the bytes that all strings of a block share.  Only blocks
at a passage's edge differ and are cut further, at last string by string,
where equal hashes settle them.

Null texts count as empty.  Texts below ``LENGTH`` bytes never change.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import keep_listed, stage

LENGTH = 400
ANCHOR = 32
ROUNDS = 4
# A merge takes some eighty bytes of memory for each byte of text.
MERGE_BYTES = 1 << 20
# More different stretches than this under one anchor are filed again.
FREQUENT = 5_000
# Starts in a block each time; blocks that are equal as a whole are not cut further.
BLOCKS = (32, 8, 2, 1)

_rng = np.random.default_rng(97)
_BYTES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_tables: dict[str, np.ndarray] = {}


def _powers(name: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_tables.get(name, ())) < n:
        out = np.full(1 << max(17, int(n).bit_length()), base, dtype=np.uint64)
        out[0] = 1
        _tables[name] = np.multiply.accumulate(out)
    return _tables[name][:n]


class Hashes:
    """Hash of any range of a byte string, from one pass over it."""

    def __init__(self, raw: np.ndarray):
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTES[raw] * _powers("base", _BASE, len(raw)), out=self.sums[1:])
        self.scale = _powers("inverse", _INVERSE, len(raw) + 1)

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        x = (self.sums[start + length] - self.sums[start]) * self.scale[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25)
        return x ^ (x >> np.uint64(28))


def stretches(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of starts with one anchor: ``(anchor hash, first start, starts, anchor position, hash of all bytes)``."""
    starts = len(raw) - LENGTH + 1
    if starts <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = Hashes(raw)
    values = hashes.of(np.arange(len(raw) - ANCHOR + 1), ANCHOR)
    # Smallest hash in every window, the leftmost of equal ones.
    keys = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    width = LENGTH - ANCHOR + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    count = np.diff(np.append(first, starts))
    return values[at[first]].view(np.int64), first, count, at[first], hashes.of(first, count + LENGTH - 1).view(np.int64)


def merge(shards: list[tuple[int, bytes]]) -> list[np.ndarray]:
    """For stretches ``(anchor, bytes)``: which of their starts begin a repeated string.

    The caller passes all stretches of an anchor together.
    """
    step = LENGTH // ROUNDS
    lengths = np.array([len(b) for _, b in shards])
    counts = lengths - LENGTH + 1
    hashes = Hashes(np.frombuffer(b"".join(b for _, b in shards), np.uint8))
    offset = np.cumsum(lengths) - lengths
    ends = np.cumsum(counts)
    start = np.arange(ends[-1]) + np.repeat(offset - (ends - counts), counts)
    columns = [hashes.of(start + step * j, step) for j in range(ROUNDS)]
    columns.insert(0, np.repeat(np.array([a for a, _ in shards], np.int64).view(np.uint64), counts))
    order = np.arange(len(start))
    for column in reversed(columns):
        order = order[np.argsort(column[order], kind="stable")]
    differs = np.zeros(len(order) + 1, dtype=bool)
    differs[[0, -1]] = True
    for column in columns:
        ranked = column[order]
        differs[1:-1] |= ranked[1:] != ranked[:-1]
    repeated = np.zeros(len(order), dtype=bool)
    repeated[order] = ~(differs[:-1] & differs[1:])
    return np.split(repeated, ends[:-1])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of true flags."""
    edge = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return edge[::2], edge[1::2] - edge[::2]


_STRETCH = "text_key binary, anchor long, first long, count long, at long, whole long"


def _bytes(text: str | None) -> bytes:
    return text.encode("utf-8", "replace") if isinstance(text, str) else b""


def _file(texts: DataFrame) -> DataFrame:
    """All stretches of all texts."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["anchor", "first", "count", "at", "whole"]
        for batch in batches:
            parts, keys = [], []
            for key, text in zip(batch["text_key"], batch["text"], strict=True):
                found = stretches(np.frombuffer(_bytes(text), np.uint8))
                parts.append(np.stack(found))
                keys += [key] * len(found[0])
            frame = pd.DataFrame(np.concatenate(parts, axis=1).T if parts else np.zeros((0, 5), np.int64), columns=names)
            frame.insert(0, "text_key", pd.Series(keys, dtype=object))
            yield frame

    return texts.mapInPandas(rows, _STRETCH)


def _with_texts(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """One row per text named in ``wanted`` with the list of its stretches."""
    lists = wanted.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "first", "count", "at")).alias("stretches"))
    lists = stage(lists, "stretch-lists")
    held = keep_listed(texts, lists, "text_key").dropDuplicates(["text_key"])
    return held.join(lists, "text_key")


def _file_again(frequent: DataFrame, texts: DataFrame, block: int) -> DataFrame:
    """Cut stretches into blocks of starts, filed under the bytes that the block's strings share."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, found in zip(batch["text_key"], batch["text"], batch["stretches"], strict=True):
                out = []
                hashes = Hashes(np.frombuffer(_bytes(text), np.uint8))
                for s in found:
                    # Blocks are counted back from the anchor, alike in every text.
                    start = np.arange(s["first"], s["first"] + s["count"])
                    last = s["at"] - (s["at"] - start) // block * block
                    for end in np.unique(last):
                        own = start[last == end]
                        core = hashes.of(np.array([end]), LENGTH - block + 1)
                        whole = hashes.of(own[:1], len(own) + LENGTH - 1)
                        out.append((key, int(core.view(np.int64)[0]), int(own[0]), len(own), int(end), int(whole.view(np.int64)[0])))
                yield pd.DataFrame(out, columns=["text_key", "anchor", "first", "count", "at", "whole"])

    return _with_texts(frequent, texts).mapInPandas(rows, _STRETCH)


def _compare(single: DataFrame, texts: DataFrame) -> DataFrame:
    """Repeated starts among stretches that are not equal as a whole: ``text_key, first, count``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text, found in zip(batch["text_key"], batch["text"], batch["stretches"], strict=True):
                raw = _bytes(text)
                out += [(s["anchor"], key, s["first"], raw[s["first"] : s["first"] + s["count"] + LENGTH - 1]) for s in found]
            yield pd.DataFrame(out, columns=["anchor", "text_key", "first", "bytes"])

    def find(held: list[tuple]) -> pd.DataFrame:
        out = []
        for (_, key, first, _), flags in zip(held, merge([(r[0], r[3]) for r in held]), strict=True):
            out += [(key, first + int(a), int(n)) for a, n in zip(*_runs(flags), strict=True)]
        return pd.DataFrame(out, columns=["text_key", "first", "count"])

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if size > MERGE_BYTES and row[0] != held[-1][0]:
                    yield find(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield find(held)

    pieces = _with_texts(single, texts).mapInPandas(cut, "anchor long, text_key binary, first long, bytes binary")
    by_anchor = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInPandas(merged, "text_key binary, first long, count long")


def repeated_starts(texts: DataFrame) -> DataFrame:
    """``text_key, first, count``: runs of starts of repeated strings, for ``texts`` (``text_key, text``)."""
    filed = stage(_file(texts), "stretches")
    results = []
    for block in (*BLOCKS, 0):
        # Most anchors occur once; the rest of the work skips their stretches.
        shared = filed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
        filed = stage(filed.join(shared, "anchor", "left_semi"), "shared-stretches")
        kinds = filed.groupBy("anchor", "whole", "count").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("text_key", "first", "at")).alias("one")
        )
        anchors = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
        kinds = stage(kinds.join(anchors, "anchor"), "stretch-kinds")
        equal = kinds.where("copies > 1").select("anchor", "whole", "count")
        results.append(filed.join(equal, ["anchor", "whole", "count"], "left_semi").select("text_key", "first", "count"))
        if block == 0:
            break  # single strings: equal hashes are all there is to find
        one = kinds.where("kinds > 1").select("kinds", "anchor", "count", "one.text_key", "one.first", "one.at")
        results.append(_compare(one.where(F.col("kinds") <= FREQUENT), texts))
        frequent = one.where(F.col("kinds") > FREQUENT)
        if frequent.isEmpty():
            break
        filed = stage(_file_again(frequent, texts, block), "stretches")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def remove_repeats(documents: DataFrame, keep_bytes: bool = False) -> DataFrame:
    """Per row of ``documents``: what is left without repeated passages.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, if
    asked, the remaining bytes as ``kept``.  Cuts can fall inside a character.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.unhex(F.md5("text")))
    starts = repeated_starts(texts.select("text_key", "text"))
    lists = starts.groupBy("text_key").agg(F.collect_set(F.struct("first", "count")).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch["text"], batch["runs"], strict=True):
                raw = _bytes(text)
                change = np.zeros(len(raw) + 1, np.int64)
                for run in runs if runs is not None else ():
                    change[run["first"]] += 1
                    change[run["first"] + run["count"] + LENGTH - 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                left = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                rows.append((len(raw), int(gone.sum()), len(_runs(gone)[0]), hashlib.sha256(left).hexdigest(), left))
            frame = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
            frame.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield frame if keep_bytes else frame.drop(columns="kept")

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_bytes
    return texts.join(lists, "text_key", "left").select("doc_id", "text", "runs").mapInPandas(cut, schema)
