"""Document fingerprints from spot signatures.

Very common words are anchors.  Each anchor, with the chain of the next two
content words behind it, is a spot signature.  Running text is full of them;
navigation, menus and lists have few, so two pages with the same article
share most signatures whatever surrounds it.  A fingerprint is the set of a
text's signatures, as sorted hexadecimal hashes.

Fingerprints are compared by Jaccard similarity.  A pair whose set sizes
differ too much cannot be similar, so sizes fall into bands and only equal or
neighbouring bands need comparing.

One in eight of all other words, picked by hash, is an anchor as well, so that
lists and tables without common words have spots too.  A text without a
complete signature takes chains at every word, a single word
or mark stands for itself, and an empty text has the empty fingerprint.  Case
and punctuation do not count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.llm.common import bind

# Frequent words of running text: English, German, French, Spanish.
ANCHORS = (
    "a", "an", "is", "said", "that", "the", "there", "was", "das", "der", "die", "ein", "eine", "ist",
    "est", "la", "le", "les", "un", "une", "el", "es", "los", "que", "una",
)
DIGITS = 10


def _hash(*values: Column) -> Column:
    return F.substring(F.lpad(F.hex(F.xxhash64(*values)), 16, "0"), 1, DIGITS)


def signatures(text: Column) -> Column:
    """Distinct spot signatures of ``text``, sorted; empty for a null text."""

    def chains(words: Column) -> Column:
        def is_anchor(word: Column) -> Column:
            return word.isin(*ANCHORS) | (F.pmod(F.xxhash64(word), F.lit(8)) == 0)

        content = F.filter(words, lambda w: ~is_anchor(w))
        spots = F.filter(
            F.transform(words, lambda w, i: F.when(is_anchor(w), F.struct(w.alias("word"), i.alias("at")))),
            lambda s: s.isNotNull(),
        )

        def spotted(content: Column) -> Column:
            # Of the words before the j-th anchor, j are anchors and the rest content.
            ahead = F.transform(spots, lambda s, j: F.struct(s["word"].alias("word"), (s["at"] - j).alias("next")))
            whole = F.filter(ahead, lambda s: s["next"] + 1 < F.size(content))
            return F.transform(whole, lambda s: _hash(s["word"], F.get(content, s["next"]), F.get(content, s["next"] + 1)))

        def every(words: Column) -> Column:
            pairs = F.transform(words, lambda w, i: _hash(w, F.coalesce(F.get(words, i + 1), F.lit(""))))
            return F.when(F.size(words) > 1, F.slice(pairs, F.lit(1), F.size(words) - 1)).otherwise(pairs)

        return bind(bind(content, spotted), lambda found: F.when(F.size(found) > 0, found).otherwise(every(words)))

    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}\s]+", "")
    words = F.filter(F.split(plain, r"\s+"), lambda w: w != "")
    marks = F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.array(_hash(text)))
    return F.sort_array(
        F.array_distinct(bind(words, lambda w: F.when(F.size(w) > 0, chains(w)).otherwise(marks)))
    )


def fingerprint(text: Column) -> Column:
    """The signatures of ``text`` as one string, :data:`DIGITS` characters each."""
    return F.array_join(signatures(text), "")


def _parts(fingerprint: Column) -> Column:
    return F.regexp_extract_all(fingerprint, F.lit(f".{{{DIGITS}}}"), 0)


def set_size(fingerprint: Column) -> Column:
    return (F.length(fingerprint) / DIGITS).cast("long")


def size_band(fingerprint: Column, least: float) -> Column:
    """Band of the set size; sets of similarity ``least`` or more lie at most one band apart."""
    return F.when(fingerprint == "", -1).otherwise(F.floor(F.log(set_size(fingerprint)) / -math.log(least))).cast("int")


def likeness(left: Column, right: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints, 0 where it cannot reach ``least``.

    The smaller set over the larger bounds the similarity, so most pairs are
    settled by their lengths.  Two empty fingerprints are alike.
    """
    small, large = F.least(F.length(left), F.length(right)), F.greatest(F.length(left), F.length(right))
    shared = F.size(F.array_intersect(_parts(left), _parts(right)))
    exact = bind(shared, lambda n: n / (set_size(left) + set_size(right) - n))
    return (
        F.when(left == right, 1.0)
        .when((small == 0) | (small < large * least), 0.0)
        .otherwise(F.when(exact >= least, exact).otherwise(0.0))
    )
