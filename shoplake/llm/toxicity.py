"""Toxicity scores from subword-bag embeddings and a linear softmax.

A text is read in passages of a few words.  Every passage is a bag of
character n-grams; each n-gram has a small vector, the vectors of a bag are
averaged, and a linear softmax turns the average into class probabilities.
Vectors and softmax are trained together in numpy.  A misspelt insult shares
most n-grams with the known spelling, so it lands near it.

Only documents are labelled, not passages.  In training, a document's
odds are the sum of its passages' odds, so the gradient moves from all passages
to the ones that carry the label, and a short insult counts in a long text.
A scored text has the odds of its worst passage, so clean passages add nothing
and a text does not become toxic by its length.

Null and empty texts have no passage and get the score of an empty bag.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import bounded_sample, byte_chunks

GRAM_SIZES = (4, 6)
PASSAGE_WORDS = 3
BUCKET_BITS = 18
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram weights after training: each vector times the softmax difference."""

    weights: np.ndarray
    bias: float


def passage_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams, the passage of each, and the text of each passage.

    N-grams keep one white-space byte at a word's edges and never span words.
    ``A-Z`` count as lower case.
    """
    parts = [b" " + t.encode("utf-8", "replace").lower() + b" " for t in texts]
    raw = np.frombuffer(b"".join(parts), dtype=np.uint8)
    space = _SPACE[raw]
    raw = np.where(space, np.uint8(32), raw).astype(np.uint32)
    starts = np.zeros(len(raw), dtype=bool)
    starts[1:] = space[:-1] & ~space[1:]
    ends = np.cumsum([len(p) for p in parts])
    word_at = np.flatnonzero(starts)
    text_of_word = np.searchsorted(ends, word_at, side="right")
    first_word = np.searchsorted(text_of_word, text_of_word)
    opens = (np.arange(len(word_at)) - first_word) % PASSAGE_WORDS == 0
    passage_of_word = np.cumsum(opens) - 1
    # The blank before a word belongs to that word, the blank behind it too.
    word_of_byte = np.cumsum(starts)
    buckets, passages = [], []
    for size in GRAM_SIZES:
        count = len(raw) - size + 1
        if count <= 0:
            continue
        value = np.full(count, size, dtype=np.uint32)
        broken = np.zeros(count, dtype=bool)
        for j in range(size):
            value *= np.uint32(0x01000193)
            value ^= raw[j : j + count]
            if 0 < j < size - 1:
                broken |= space[j : j + count]
        at = np.flatnonzero(~broken)
        value = value[at] * np.uint32(0x9E3779B1)
        buckets.append((value >> np.uint32(32 - BUCKET_BITS)).astype(np.int32))
        passages.append(passage_of_word[word_of_byte[at + 1] - 1].astype(np.int32))
    if not buckets or not len(word_at):
        return np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int64)
    return np.concatenate(buckets), np.concatenate(passages), text_of_word[opens]


def train(
    texts: list[str],
    toxic: np.ndarray,
    dim: int = 8,
    steps: int = 60,
    rate: float = 0.1,
    min_share: float = 0.005,
    decay: float = 1e-5,
    seed: int = 7,
) -> ToxicityModel:
    """Fit n-gram vectors and the softmax on labelled texts.

    N-grams found in fewer than ``min_share`` of the texts (three at least) keep a zero vector.
    With one class only, the model returns that class's smoothed share.  Without
    texts nothing is known to be toxic, and every score is next to 0.
    """
    toxic = np.asarray(toxic, dtype=np.float32)
    if not len(texts):
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), -30.0)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1.0)
    prior = float(np.log(share / (1 - share)))
    zero = ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), prior)
    if toxic.min() == toxic.max():
        return zero
    buckets = 1 << BUCKET_BITS
    found_in = np.zeros(buckets, np.int64)
    parts, sizes, spans, passages_before = [], [], [], 0
    for a, b in byte_chunks(texts, 1 << 19):
        grams, passages, owner = passage_grams(texts[a:b])
        found_in += np.bincount(np.unique(owner[passages] << 32 | grams) & 0xFFFFFFFF, minlength=buckets)
        sizes.append(np.bincount(passages, minlength=len(owner)))
        parts.append((grams, passages, owner + a))
        spans.append(slice(passages_before, passages_before + len(owner)))
        passages_before += len(owner)
    owner = np.concatenate([p[2] for p in parts])
    if not len(owner):
        return zero
    size = np.maximum(np.concatenate(sizes), 1)
    # Only n-grams that enough texts hold are trained.
    known = found_in >= max(3, min_share * len(texts))
    used = np.flatnonzero(known)
    number = np.cumsum(known) - 1
    # N-grams stay in the parts that they came in, as 32-bit numbers, so that a
    # step never holds more than one part's values.
    for i, (grams, passages, _) in enumerate(parts):
        kept = known[grams]
        parts[i] = (number[grams[kept]].astype(np.int32), passages[kept])
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (len(used), dim))
    softmax = rng.normal(0, 0.1, (dim, 2))
    bias = np.array([0.0, -3.0])
    weight = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    params = (vectors, softmax, bias)
    moments, squares = [np.zeros_like(x) for x in params], [np.zeros_like(x) for x in params]
    for step in range(1, steps + 1):
        # The softmax is linear, so the mean of vectors times the class
        # difference equals the mean of one number per n-gram.
        toward = softmax[:, 1] - softmax[:, 0]
        gram_logit = vectors @ toward
        logit = np.full(len(owner), bias[1] - bias[0])
        for (column, row), span in zip(parts, spans, strict=True):
            logit[span] += np.bincount(row, gram_logit[column], span.stop - span.start) / size[span]
        odds = np.exp(np.clip(logit, -30, 30))
        total = np.bincount(owner, odds, len(texts)) + 1e-9
        pull = ((total / (1 + total) - toxic) * weight / total)[owner] * odds
        per_gram = np.zeros(len(used))
        for (column, row), span in zip(parts, spans, strict=True):
            per_gram += np.bincount(column, (pull[span] / size[span])[row], len(used))
        slope = vectors.T @ per_gram
        grads = (
            np.outer(per_gram, toward) + decay * vectors,
            np.stack([-slope, slope], 1) + decay * softmax,
            np.array([-pull.sum(), pull.sum()]),
        )
        for x, g, m, s in zip(params, grads, moments, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def score_texts(model: ToxicityModel, texts: list[str]) -> np.ndarray:
    """Toxicity probability of each text, that of its worst passage."""
    grams, passages, owner = passage_grams(texts)
    size = np.maximum(np.bincount(passages, minlength=len(owner)), 1)
    logit = np.bincount(passages, model.weights[grams], len(owner)) / size + model.bias
    odds = np.zeros(len(texts))
    np.maximum.at(odds, owner, np.exp(np.clip(logit, -30, 30)))
    odds = np.where(np.bincount(owner, minlength=len(texts)) == 0, np.exp(model.bias), odds)
    return odds / (1 + odds)


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 1500, max_chars: int = 20_000, max_long: int = 20) -> ToxicityModel:
    """Train on at most ``per_class`` labelled documents of each class.

    The sample comes from the smallest hashes of ``doc_id``.  At most
    ``max_long`` of them may have more than ``max_chars`` characters, and none
    more than ten times as many, which bounds what reaches the driver.  Ids with conflicting labels count as toxic.
    """
    marks = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    chosen = bounded_sample(marks, "toxic", F.xxhash64("doc_id"), per_class)
    marked = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    size = F.length("text")
    long = marked.where((size > max_chars) & (size <= 10 * max_chars)).orderBy(F.xxhash64("doc_id")).limit(max_long)
    rows = marked.where(size <= max_chars).union(long).dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    return train(rows["text"].tolist(), rows["toxic"].to_numpy())


def score(documents: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Add the toxicity probability of ``text`` as ``column``; every row stays."""

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        values = [t if isinstance(t, str) else "" for t in texts]
        parts = [score_texts(model, values[a:b]) for a, b in byte_chunks(values)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return documents.withColumn(column, toxicity("text"))
