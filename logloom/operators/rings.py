"""Groups of accounts that are played from the same addresses.

Accounts and addresses are the nodes of one graph, and each account is linked to its addresses.
So an address that very many accounts share adds one link for each, not one for each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from logloom.operators.components import components
from logloom.session import stable


def account_rings(uses: DataFrame) -> DataFrame:
    """``user, ring, members, shared`` of every user who shares an address with another.

    ``uses`` has ``user`` and ``address``; rows may repeat, and those with a null are left out.
    ``ring`` is the least user of the group, ``members`` its size, and ``shared`` counts the user's
    addresses that others use too.
    """
    known = stable(uses.where("user IS NOT NULL AND address IS NOT NULL").select("user", "address").distinct())
    common = stable(known.groupBy("address").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("address"))
    node = lambda kind, c: F.xxhash64(F.lit(kind), c)
    links = known.join(common, "address").select("user", node("user", F.col("user")).alias("a"),
                                                 node("address", F.col("address")).alias("b"))
    links = stable(links)
    placed = stable(links.groupBy("user", "a").agg(F.count(F.lit(1)).alias("shared"))
                    .join(components(links.select("a", "b")).withColumnRenamed("node", "a"), "a"))
    rings = stable(placed.groupBy("component").agg(F.min("user").alias("ring"), F.count(F.lit(1)).alias("members")))
    return placed.join(rings, "component").select("user", "ring", "members", "shared")
