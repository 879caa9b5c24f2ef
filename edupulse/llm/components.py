"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.llm.tables import saved


def components(edges: DataFrame) -> DataFrame:
    """Label each vertex of `edges` (src, dst: long) with the smallest vertex it is connected to.

    Returns (id, component) for every vertex that has an edge to another. Stars are
    contracted in turns until each vertex hangs on its component's smallest one, which
    takes a number of rounds that grows with the logarithm of the longest path. No vertex's
    neighbours are gathered: each round takes their minimum and joins it back.
    """
    now = saved(edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    seen = None
    while True:
        both = now.unionByName(now.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("m")).select("src", F.least("m", "src").alias("m"))
        # larger neighbours move to the smallest vertex in sight
        large = both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()
        # then a vertex and its smaller neighbours move to the smallest of them
        small = large.groupBy("src").agg(F.min("dst").alias("m"))
        now = saved(
            large.join(small, "src").select(F.explode(F.array(F.struct("src", F.col("m").alias("dst")), F.struct(F.col("dst").alias("src"), F.col("m").alias("dst")))).alias("e")).select("e.*").where("src != dst").distinct()
        )
        state = now.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("src").alias("id"), F.col("dst").alias("component"))
        seen = state
