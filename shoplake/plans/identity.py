"""Customer identity resolution over the raw customer export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.components import connected_components
from shoplake.plans.cleaning import parse_customers


def resolve_customer_identities(raw: DataFrame) -> DataFrame:
    """Group raw customer rows that belong to one person.

    Rows are parsed like the customer cleaner, without dropping any, and are
    linked when they share a customer id, a non-empty e-mail or a phone; links
    are followed transitively.  Each row gets ``identity_id``, the smallest
    ``load_seq`` of its group, and ``identity_size``.
    """
    parsed = parse_customers(raw).select(
        "load_seq",
        "customer_id",
        F.when(F.col("email") != "", F.col("email")).alias("email"),
        "phone",
    )
    groups = connected_components(parsed, "load_seq", ["customer_id", "email", "phone"])
    return groups.select(
        "load_seq",
        F.col("component").alias("identity_id"),
        F.col("component_size").cast("bigint").alias("identity_size"),
    )
