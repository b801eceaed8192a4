"""Foreign-key checks.

Joins are declared and left to Spark: a dimension that is small at run time
is broadcast by adaptive execution, a large one is shuffled, and a fact key
that holds a large share of the rows (a guest account, a best seller) is
split across tasks by the adaptive skew-join rule.  No broadcast is forced,
because the dimensions grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def enforce_foreign_keys(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Keep fact rows whose ``key`` occurs in ``dim``; null keys drop out.

    A semi join, so a dimension that repeats a key never repeats a fact row.
    """
    dim_key = dim_key or key
    keys = dim.select(dim[dim_key].alias(key))
    return fact.join(keys, key, "left_semi")
