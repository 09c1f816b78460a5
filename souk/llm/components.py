"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.sources.storage import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the least node that links reach.

    Each round takes the least root among a node's neighbours and then that root's own root, so the
    rounds grow with the logarithm of the longest chain. Rows with a NULL end are left out.
    """
    checkpoint_dir(links.sparkSession)
    way = lambda node, other: F.struct(F.col(node).alias("node"), F.col(other).alias("other"))
    both = links.where("a <> b").select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("ends"))
    ends = both.select("ends.*").distinct().checkpoint()
    roots = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("root")).checkpoint()
    while True:
        near = ends.join(roots.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("root").alias("near"))
        joined = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        above = joined.select(F.col("node").alias("next"), F.col("next").alias("top"))
        moved = joined.join(above, "next").select("node", "root", F.least("next", "top").alias("next")).checkpoint()
        changed = moved.where("next < root").limit(1).count()
        roots = moved.select("node", F.col("next").alias("root"))
        if not changed:
            return roots
