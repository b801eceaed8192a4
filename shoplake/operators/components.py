"""Connected components of rows linked through shared keys.

A key that only one row has links nothing and is left out first, so most rows
of a typical table take no part in the rounds.  Every other key is named by the
smallest order value of its rows, its hub.

Every row starts labelled with its own order value; each round sends the
smallest label of each hub's rows to the hub, then the smallest label of each
row's hubs back to the row, and then takes over the label of the row that the
label names, so that long chains need few rounds.  Labels only decrease, so the
loop stops when a round changes nothing, and each row ends with the smallest
order value of its component.

Each round is made of joins and grouped minimums, which Spark pre-aggregates
per task, so a key shared by a large share of the rows moves one partial
minimum per task.  Labels are checkpointed to the session's checkpoint folder
every round, which keeps the plan short and lets a lost executor be replaced
without replaying earlier rounds.  Links and labels grow with the rows, so they
are joined by shuffling and never broadcast through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import shared_dir


def connected_components(rows: DataFrame, id_col: str, key_cols: list[str]) -> DataFrame:
    """Label each row of ``rows`` with the smallest ``id_col`` of its component.

    Two rows are linked when they share a non-null value in the same column
    of ``key_cols``.  Returns ``(id_col, component, component_size)``.
    """
    shared_dir(rows.sparkSession)
    keys = F.array(
        *[
            F.when(F.col(c).isNotNull(), F.struct(F.lit(i).alias("kind"), F.col(c).cast("string").alias("value")))
            for i, c in enumerate(key_cols)
        ]
    )
    edges = rows.select(F.col(id_col).alias("node"), F.explode(keys).alias("key")).where("key is not null and node is not null")
    shared = edges.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    links = edges.join(shared.hint("merge"), "key").select("node", "hub").distinct().checkpoint()
    labels = links.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        hub_label = links.join(labels.hint("merge"), "node").groupBy("hub").agg(F.min("label").alias("hub_label"))
        offered = links.join(hub_label.hint("merge"), "hub").groupBy("node").agg(F.min("hub_label").alias("offer"))
        further = labels.select(F.col("node").alias("offer"), F.col("label").alias("further"))
        updated = (
            labels.join(offered.hint("merge"), "node")
            .join(further.hint("merge"), "offer")
            .select("node", F.col("further").alias("label"), (F.col("further") < F.col("label")).alias("changed"))
            .checkpoint()
        )
        labels = updated.select("node", "label")
        if updated.where("changed").isEmpty():
            break
    found = rows.select(F.col(id_col).alias("node")).join(labels.hint("merge"), "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    sizes = found.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return found.join(sizes.hint("merge"), "label").select(
        F.col("node").alias(id_col), F.col("label").alias("component"), "component_size"
    )
