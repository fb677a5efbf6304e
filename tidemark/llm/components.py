"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_path


def stored(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts its lineage."""
    path = work_path(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for all nodes of ``edges`` (``a``, ``b``).

    Each round, nodes take the smallest label around them and then that label's own label,
    so that the distance covered doubles. Edges may repeat; an empty table has no nodes.
    """
    both = stored(edges.where("a <> b").selectExpr("inline(array(struct(a, b), struct(b as a, a as b)))").distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        around = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        taken = (labels.join(around, labels.node == around.a)
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("component")))
        jump = labels.select(F.col("node").alias("at"), F.col("component").alias("next"))
        taken = stored(taken.join(jump, taken.component == jump.at)
                       .select("node", "old", F.least("component", "next").alias("component")), "labels")
        labels = taken.select("node", "component")
        if taken.where("old <> component").isEmpty():
            return labels
