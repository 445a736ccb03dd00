"""Connected components of a graph whose edges are spread over the cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.storage import written_back


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours ``b`` of each ``a`` at the smallest of ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"), F.col("a").alias("via"))
    if larger_only:
        return moved.where("a > via").select("a", "b")
    return moved.select("a", "b").union(least.select("a", F.col("least").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``).

    The component is its smallest node. Alternating star contraction: every
    step points nodes at the smallest node nearby, until each component is a
    star around its smallest node. Every step is written, so a lost executor
    costs one step.
    """
    current = written_back(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
        "component_edges",
    )
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, larger_only=True).where("a <> b").distinct()
        small = _to_smallest(large, larger_only=False).where("a <> b").distinct()
        current = written_back(small, "component_edges")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
