"""Document quality from weak supervision over simple text rules.

Each rule looks at one measure of a text and votes good, votes bad or
abstains.  No rule has to pass: expectation-maximisation estimates how often
each rule is right from how the rules agree over the whole table, and a
document's quality is the posterior probability that it is good given its
votes.

Measures and votes are SQL expressions.  Only the number of documents per
vote pattern reaches the driver, at most ``3 ** len(RULES)`` rows at any
table size.

A null text has no words; texts without words fail the base test.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import WORD_PATTERN, bind, stage, words_of

GOOD, BAD, ABSTAIN = 1, 0, -1
WINDOW = 5


def repeated_words(words: Column) -> Column:
    """Number of words inside five-word windows that occur twice or more.

    Windows are hashed and sorted together with their position.  A window
    equal to a neighbour in that order is repeated; each repeated window
    covers the words up to the next repeated one, five at most.
    """

    def covered(windows: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(windows, i)["h"] == F.get(windows, j)["h"], F.lit(False))

        repeated = F.filter(windows, lambda w, i: same(i, i - 1) | same(i, i + 1))
        starts = F.sort_array(F.transform(repeated, lambda w: w["at"]))
        return bind(
            starts,
            lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    def count(hashes: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.struct(F.xxhash64(*[F.get(hashes, i + j) for j in range(WINDOW)]).alias("h"), i.alias("at")),
        )
        return F.when(F.size(hashes) > WINDOW, bind(F.sort_array(windows), covered)).otherwise(0)

    return bind(F.transform(words, lambda w: F.xxhash64(w)), count)


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_PATTERN))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of each text that rules vote on."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def of(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(F.transform(words, lambda w: F.xxhash64(F.lower(w))))).cast("long").alias("n_distinct"),
        )

    return documents.select(
        "doc_id",
        bind(words_of(F.col("text")), of).alias("_words"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))).cast("long").alias("n_capitals"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[.!?]", ""))).cast("long").alias("n_stops"),
    ).select(
        "doc_id",
        "_words.n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "_words.n_repeat_words",
        "_words.n_distinct",
        "n_capitals",
        "n_stops",
    )


def _vote(bad: Column, good: Column | None = None) -> Column:
    vote = F.when(bad, F.lit(BAD))
    return (vote if good is None else vote.when(good, F.lit(GOOD))).otherwise(F.lit(ABSTAIN))


def rules() -> dict[str, Column]:
    """Votes over the columns of :func:`measure`.

    Most rules know one fault and abstain without it; length and sentence
    marks can also speak for a text.
    """
    words, chars = F.col("n_words"), F.col("word_chars")
    stops = F.col("n_stops")
    return {
        "length": _vote(words < 10, words >= 50),
        "sentences": _vote((stops == 0) & (words >= 50) | (stops * 2 > words), stops.between(words / 50, words / 3)),
        "word_length": _vote((chars < words * 2) | (chars > words * 15)),
        "symbols": _vote(F.col("n_symbols") * 10 > words),
        "repeats": _vote(F.col("n_repeat_words") * 5 > words),
        "lines": _vote(F.col("n_dup_lines") * 50 > words),
        "capitals": _vote(F.col("n_capitals") * 3 > chars),
        "variety": _vote(F.col("n_distinct") * 10 < words),
    }


@dataclass(frozen=True)
class RuleModel:
    """Share of good documents and, per rule, vote probabilities given good and given bad."""

    prior: float
    given: dict[str, dict[int, tuple[float, float]]]


# What is believed of a rule before any data: P(vote | good), P(vote | bad).
BELIEF = {GOOD: (0.5, 0.4), BAD: (0.001, 0.2), ABSTAIN: (0.499, 0.4)}
# However the data look, a vote for "bad" counts at least this much.
LEAST_ODDS = 300.0


def estimate(patterns: list[tuple[dict[str, int], int]], names: list[str], rounds: int = 100, trust: float = 0.05) -> RuleModel:
    """Expectation-maximisation over ``(votes, number of documents)`` patterns.

    :data:`BELIEF` starts every rule and stays in each update with the weight
    of ``trust`` times all documents.  It ties the first class to "good", and
    a fault that no other rule sees still counts: without :data:`LEAST_ODDS`,
    estimation would explain lone votes away as errors of their rule.
    """
    model = RuleModel(0.8, {n: dict(BELIEF) for n in names})
    total = sum(n for _, n in patterns)
    if not total:
        return model
    for _ in range(rounds):
        good = 0.8 * trust * total
        tally = {n: {v: [trust * total * b for b in belief] for v, belief in BELIEF.items()} for n in names}
        for votes, n in patterns:
            p = posterior(model, votes)
            good += p * n
            for name in names:
                tally[name][votes[name]][0] += p * n
                tally[name][votes[name]][1] += (1 - p) * n
        given = {}
        for name in names:
            sums = [sum(c[k] for c in tally[name].values()) for k in (0, 1)]
            given[name] = {v: (c[0] / sums[0], c[1] / sums[1]) for v, c in tally[name].items()}
            given[name][BAD] = (min(given[name][BAD][0], given[name][BAD][1] / LEAST_ODDS), given[name][BAD][1])
        new = RuleModel(good / (total * (1 + trust)), given)
        done = abs(new.prior - model.prior) < 1e-7
        model = new
        if done:
            break
    return model


def posterior(model: RuleModel, votes: dict[str, int]) -> float:
    """Probability that a document with these votes is good."""
    odds = math.log(model.prior / (1 - model.prior))
    odds += sum(math.log(model.given[n][v][0] / model.given[n][v][1]) for n, v in votes.items())
    return 1 / (1 + math.exp(-max(-60.0, min(60.0, odds))))


def assess(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Measures, votes, posterior ``quality`` and the verdict for every row.

    ``base_failed`` marks texts under ten words or with over 20 % of words in
    repeated windows; they are never kept.  All others are kept when
    ``quality`` reaches ``threshold``.
    """
    votes = rules()
    measured = stage(measure(documents).withColumns({f"vote_{n}": v for n, v in votes.items()}), "quality-measures")
    counts = measured.groupBy(*[f"vote_{n}" for n in votes]).agg(F.count(F.lit(1)).alias("n")).collect()
    model = estimate([({n: r[f"vote_{n}"] for n in votes}, r["n"]) for r in counts], list(votes))
    odds = F.lit(math.log(model.prior / (1 - model.prior)))
    for name, given in model.given.items():
        weight = F.lit(0.0)
        for vote, (good, bad) in given.items():
            weight = F.when(F.col(f"vote_{name}") == vote, F.lit(math.log(good / bad))).otherwise(weight)
        odds = odds + weight
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )
