"""Connected components of a link table, by labels that spread and jump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.llm.storage import settled


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``); the component is its smallest node.

    Each pass gives every node the smallest label among its neighbours and then
    the label of that label, so a chain of n links needs about log n passes.
    Only nodes with links take part; nothing is gathered on the driver but the
    number of labels that changed.
    """
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    edges = settled(links.filter("a <> b").select(both.alias("link")).select("link.a", "link.b").distinct())
    labels = settled(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("other")).select(
        "node", F.least("node", "other").alias("component")
    ))
    while True:
        near = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        spread = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        after = settled(
            spread.join(jump, "component", "left").select(
                "node", "old", F.least("component", "further").alias("component")
            )
        )
        changed = after.filter("component <> old").limit(1).count()
        labels = after.select("node", "component")
        if not changed:
            return labels
