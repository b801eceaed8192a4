"""Language identification with bit-sliced Bloom filters over character n-grams.

One array of bit masks serves all languages: bit ``l`` of a slot belongs to
the Bloom filter of language ``l``.  The AND of an n-gram's slots is the set
of all languages that hold the n-gram, found with a few array reads however
many languages there are.  A text's language is the one that holds the largest
share of its n-grams, after taking off the share that its filter would report
for unseen n-grams.

A null text, or one without any letter, is ``und`` with score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import bounded_sample, byte_chunks

UNKNOWN = "und"
GRAM_SIZES = (3, 4)
SLOT_BITS = 19
_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
_letters: list[np.ndarray] = []


@dataclass(frozen=True)
class LanguageFilters:
    """Languages in bit order, slot masks (slots x words of 64 bits) and false-positive rates."""

    languages: list[str]
    masks: np.ndarray
    false_rate: np.ndarray


def _is_letter() -> np.ndarray:
    """Table over all code points, built once per process."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000))
    return _letters[0]


def letter_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all letter n-grams and the text of each.

    Anything but a letter is a blank.  An n-gram may start or end with a
    blank, never hold one inside, and holds at least two letters.
    """
    parts = [(" " + t.lower() + " ").encode("utf-32-le", "replace") for t in texts]
    points = np.frombuffer(b"".join(parts), dtype=np.uint32)
    letter = _is_letter()[points]
    ends = np.cumsum([len(p) // 4 for p in parts])
    points = np.where(letter, points, 32).astype(np.uint64)
    hashes, owners = [], []
    for size in GRAM_SIZES:
        count = len(points) - size + 1
        if count <= 0:
            continue
        whole = np.ones(count, dtype=bool)
        for j in range(1, size - 1):
            whole &= letter[j : j + count]
        whole &= letter[:count] | letter[size - 1 :]
        at = np.flatnonzero(whole)
        value = np.full(len(at), size, dtype=np.uint64)
        for j in range(size):
            value = value * np.uint64(0x100000001B3) + points[at + j]
        hashes.append(value)
        owners.append(np.searchsorted(ends, at, side="right"))
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(owners)


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    return [(hashes * m) >> np.uint64(64 - SLOT_BITS) for m in _MULTIPLIERS]


def build(texts: list[str], languages: list[str], min_share: float = 0.01) -> LanguageFilters:
    """Filters from labelled texts.

    A language's filter holds the n-grams found in at least ``min_share`` of
    its texts (two at least, or one if it has a single text), so that a stray
    foreign passage does not count as its own.
    """
    names = sorted(set(languages))
    masks = np.zeros((1 << SLOT_BITS, max(1, (len(names) + 63) // 64)), dtype=np.uint64)
    false_rate = np.zeros(len(names))
    label = np.array(languages, dtype=object)
    for i, name in enumerate(names):
        own = [texts[j] for j in np.flatnonzero(label == name)]
        seen = []
        for a, b in byte_chunks(own):
            grams, owner = letter_grams(own[a:b])
            order = np.lexsort((owner, grams))
            grams, owner = grams[order], owner[order]
            first = np.ones(len(grams), dtype=bool)
            first[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
            seen.append(grams[first])
        grams, count = np.unique(np.concatenate(seen), return_counts=True)
        grams = grams[count >= max(min(2, len(own)), min_share * len(own))]
        for slots in _slots(grams):
            masks[slots, i // 64] |= np.uint64(1 << (i % 64))
        held = (masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
        false_rate[i] = min(0.99, held.mean() ** len(_MULTIPLIERS))
    return LanguageFilters(names, masks, false_rate)


def identify_texts(filters: LanguageFilters, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; the score is the winner's part of all shares."""
    grams, owner = letter_grams(texts)
    total = np.bincount(owner, minlength=len(texts))
    first, second, third = _slots(grams)
    held = filters.masks[first] & filters.masks[second] & filters.masks[third]
    share = np.zeros((len(texts), len(filters.languages)))
    for i, rate in enumerate(filters.false_rate):
        bit = (held[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
        found = np.bincount(owner, bit, len(texts)) / np.maximum(total, 1)
        share[:, i] = np.clip((found - rate) / (1 - rate), 0, 1) + 1e-9
    letters = np.array([any(map(str.isalpha, t)) for t in texts], dtype=bool)
    if not filters.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    best = share.argmax(1)
    score = np.where(letters, share.max(1) / share.sum(1), 0.0)
    return [filters.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters, strict=True)], score


def fit(documents: DataFrame, usable: Column, per_language: int = 400, max_chars: int = 20_000) -> LanguageFilters:
    """Build filters from at most ``per_language`` documents of each language.

    ``usable`` says which rows may be learnt from; rows with a null ``lang``
    or ``text`` never are, nor those above ``max_chars`` characters.
    """
    rows = documents.where(usable & F.col("lang").isNotNull() & (F.length("text") <= max_chars))
    keys = rows.select("doc_id", "lang").where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    chosen = bounded_sample(keys, "lang", F.xxhash64("doc_id"), per_language)
    sample = rows.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
    found = sample.dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    return build(found["text"].tolist(), found["lang"].tolist())


def identify(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from the whole ``text``; every row stays."""

    @F.pandas_udf("lang_pred string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        values = [t if isinstance(t, str) else "" for t in texts]
        names: list[str] = []
        scores = [np.zeros(0)]
        for a, b in byte_chunks(values):
            found, score = identify_texts(filters, values[a:b])
            names += found
            scores.append(score)
        return pd.DataFrame({"lang_pred": names, "score": np.concatenate(scores)})

    kept = [documents[c] for c in documents.columns if c not in ("lang_pred", "score")]
    return documents.select(*kept, language("text").alias("_found")).select(
        *[F.col(c) for c in documents.columns if c not in ("lang_pred", "score")], "_found.lang_pred", "_found.score"
    )
