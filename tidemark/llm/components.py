"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Maps every node of `edges` (columns `a`, `b`) to the least node it is connected with: columns `node`, `label`.

    In each step a node takes the least label among its neighbours, itself and the node that its label names, so labels
    reach twice as far each time and the number of steps grows with the logarithm of the longest path. One join serves
    neighbours and named nodes alike: the driver keeps records of every task, so steps of few tasks spare its memory.
    Every step's labels are checkpointed.
    """
    checkpoint_dir(edges.sparkSession)
    both = edges.select(F.col("a").alias("node"), "b").union(edges.select(F.col("b"), F.col("a"))).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("label"))
    labels = labels.checkpoint()
    while True:
        asked = both.union(labels.select("node", F.col("label").alias("b")))
        heard = asked.join(labels.select(F.col("node").alias("b"), "label"), "b").select("node", "label", F.lit(None).alias("before"))
        known = labels.select("node", "label", F.col("label").alias("before"))
        moved = known.union(heard).groupBy("node").agg(F.min("label").alias("label"), F.max("before").alias("before")).checkpoint()
        labels = moved.select("node", "label")
        if not moved.where(F.col("label") != F.col("before")).head(1):
            return labels
