"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of (source, language, topic).  The cells' token
counts are raked: scaled to the target share of each source, then of each
language, then of each topic, again and again, until all three marginals hold
at once.  A cell's raked tokens over its actual tokens is its weight, and a
document is sampled with a probability proportional to it.

Only named categories get a target.  All others, nulls included, form the
category ``other`` of their dimension, so the cells that reach the driver are
bounded by the targets given, not by the data.

The decision for a document comes from a seeded hash of its id and text:
repeated runs agree, and repeated rows share their fate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import GAP_PATTERN

OTHER = "other"
DIMENSIONS = ("source", "lang", "topic")


def text_form(text: Column) -> Column:
    """A topic for collections without one: the form of the text."""
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n")))
    bars = F.length(text) - F.length(F.replace(text, F.lit("|")))
    return (
        F.when(bars * 40 > F.length(text), "table")
        .when(F.length(text) < 400, "note")
        .when(lines * 60 > F.length(text), "list")
        .when(F.length(text) < 6000, "article")
        .otherwise("long read")
    )


def token_count(text: Column) -> Column:
    """Words of a text, a steady share of its tokens; at least 1."""
    return F.greatest(F.size(F.split(F.coalesce(text, F.lit("")), GAP_PATTERN)), F.lit(1)).cast("long")


@dataclass(frozen=True)
class Mixture:
    """Raked cells: one row per cell with its tokens, weight and sampling probability."""

    cells: pd.DataFrame


def smoothed_targets(shares: pd.Series, power: float = 0.7) -> dict[str, float]:
    """Target shares proportional to ``share ** power``, which lifts rare categories."""
    raised = (shares / shares.sum()) ** power
    return (raised / raised.sum()).to_dict()


def rake(cells: pd.DataFrame, targets: dict[str, dict[str, float]], rounds: int = 200, tolerance: float = 1e-9) -> np.ndarray:
    """Token mass of each cell after fitting all marginals; sums to 1.

    Targets of categories without tokens are spread over the others.
    """
    mass = cells["tokens"].to_numpy(float)
    mass = mass / mass.sum() if mass.sum() else mass
    codes = {}
    for name, target in targets.items():
        code, labels = pd.factorize(cells[name])
        goal = np.array([max(target.get(v, 0.0), 1e-12) for v in labels])
        codes[name] = (code, goal / goal.sum())
    for _ in range(rounds):
        worst = 0.0
        for code, goal in codes.values():
            now = np.bincount(code, mass, len(goal))
            scale = goal / np.maximum(now, 1e-300)
            worst = max(worst, np.abs(now - goal).max())
            mass = mass * scale[code]
        if worst < tolerance:
            break
    return mass


def probabilities(tokens: np.ndarray, mass: np.ndarray, fraction: float) -> np.ndarray:
    """Sampling probabilities that keep ``fraction`` of all tokens on average.

    Proportional to ``mass / tokens`` and at most 1; what full cells cannot
    give is taken from the others.
    """
    weight = mass / np.maximum(tokens, 1)
    low, high = 0.0, 1.0 / max(weight[weight > 0].min(initial=1.0), 1e-300)
    for _ in range(200):
        middle = (low + high) / 2
        kept = (np.minimum(1.0, middle * weight) * tokens).sum()
        low, high = (middle, high) if kept < fraction * tokens.sum() else (low, middle)
    return np.minimum(1.0, high * weight)


def fit(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None, fraction: float = 0.8, most_named: int = 200) -> Mixture:
    """Fit a mixture to ``cells`` (``source, lang, topic, tokens``).

    Without ``targets`` the ``most_named`` largest categories of each
    dimension get smoothed versions of their own shares.
    """
    if targets is None:
        targets = {}
        for name in DIMENSIONS:
            top = cells.groupBy(name).agg(F.sum("tokens").alias("tokens")).where(F.col(name) != OTHER)
            top = top.orderBy(F.desc("tokens"), name).limit(most_named).toPandas()
            if len(top):
                targets[name] = smoothed_targets(top.set_index(name)["tokens"].astype(float))
            rest = cells.where(~_named(F.col(name), targets.get(name, {}))).agg(F.sum("tokens")).first()[0]
            if rest:
                share = rest / (rest + int(top["tokens"].sum()))
                targets[name] = {k: v * (1 - share) for k, v in targets.get(name, {}).items()} | {OTHER: share}
    pooled = cells.select(*[_category(F.col(n), targets.get(n, {})).alias(n) for n in DIMENSIONS], "tokens")
    found = pooled.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).orderBy(*DIMENSIONS).toPandas()
    tokens = found["tokens"].to_numpy(float)
    mass = rake(found, targets)
    return Mixture(found.assign(share=mass, probability=probabilities(tokens, mass, fraction)))


def _named(value: Column, target: dict[str, float]) -> Column:
    return F.coalesce(value.isin([k for k in target if k != OTHER]), F.lit(False))


def _category(value: Column, target: dict[str, float]) -> Column:
    return F.when(_named(value, target), value).otherwise(F.lit(OTHER))


def mix(
    documents: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    topic: Column | None = None,
    fraction: float = 0.8,
    seed: int = 11,
) -> DataFrame:
    """The sampled rows of ``documents`` with ``_topic``, ``_tokens`` and ``_probability``.

    The topic is ``topic`` if given, else the documents' own ``topic`` column,
    else the form of the text.  ``1 / _probability`` weights a sampled document
    back to the whole table.  All other columns stay as they are.
    """
    if topic is None:
        own = "topic" in documents.columns
        topic = F.col("topic").cast("string") if own else text_form(F.coalesce(F.col("text"), F.lit("")))
    described = documents.withColumns({"_topic": topic, "_tokens": token_count(F.col("text"))})
    dimensions = {"source": F.col("source"), "lang": F.col("lang"), "topic": F.col("_topic")}
    cells = described.select(*[c.alias(n) for n, c in dimensions.items()], "_tokens")
    cells = cells.groupBy(*DIMENSIONS).agg(F.sum("_tokens").alias("tokens"))
    spark = documents.sparkSession
    mixture = fit(cells.checkpoint(), targets, fraction).cells
    if not len(mixture):
        return described.withColumn("_probability", F.lit(1.0))
    names = {n: {v: 1.0 for v in mixture[n].unique()} for n in DIMENSIONS}
    table = spark.createDataFrame(
        mixture[[*DIMENSIONS, "probability"]].rename(columns={n: f"_cell_{n}" for n in DIMENSIONS}),
        ", ".join(f"_cell_{n} string" for n in DIMENSIONS) + ", _probability double",
    )
    same = [_category(c, names[n]) == F.col(f"_cell_{n}") for n, c in dimensions.items()]
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return (
        described.join(F.broadcast(table), same[0] & same[1] & same[2])
        .where(chance < F.col("_probability"))
        .drop(*[f"_cell_{n}" for n in DIMENSIONS])
    )
