"""Connected components of a graph whose links stay on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolog.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for each end of a link.

    ``links`` has the whole-number columns ``a`` and ``b``. In each round every
    node takes the smallest root among its neighbours and then that root's own
    root, so the rounds grow with the logarithm of the longest chain.
    """
    ends = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct()
    edges = stored(ends.filter(F.col("a") != F.col("b")), "links")
    roots = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).select("node", F.least("node", "root").alias("root")), "roots")
    while True:
        near = (
            edges.join(roots, edges["b"] == roots["node"]).groupBy(edges["a"].alias("node")).agg(F.min("root").alias("near"))
        )
        hop = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("next"))
        up = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        moved = stored(hop.join(up, "next", "left").select("node", "old", F.least("next", "above").alias("root")), "roots")
        if moved.filter(F.col("old") != F.col("root")).isEmpty():
            return moved.select("node", "root")
        roots = moved.select("node", "root")
