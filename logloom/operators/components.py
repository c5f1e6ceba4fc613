"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from logloom.session import stable


def _star(links: DataFrame) -> DataFrame:
    """Point every node, and all it links to, at its smallest neighbour.

    ``links`` has ``a, b``.  Each node's minimum is stored before it is joined back: a join of two
    stored sides can split a node with very many links over several tasks.
    """
    least = stable(links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least")))
    joined = links.join(least, "a")
    return stable(joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .union(joined.select("a", F.col("least").alias("b")))
                  .where("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (two long columns ``a, b``).

    The component is its smallest node.  Stars over all neighbours and over smaller
    neighbours alternate until nothing changes, in about log(n) rounds.  No links give no rows.
    """
    tree = stable(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct())
    state = None
    while True:
        both = tree.union(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        tree = _star(_star(both))
        now = tree.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return tree.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        tree.select("b", "b").distinct())
