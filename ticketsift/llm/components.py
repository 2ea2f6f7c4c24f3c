"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketsift.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the long columns ``src`` and ``dst`` in any direction; repeated links
    and links from a node to itself are allowed. Returns ``node, component`` for every
    node that has a link to another one, except the smallest of each component.

    Alternates two steps until nothing changes: each node's larger neighbours are linked
    to the smallest node of its neighbourhood, then its smaller ones are. The number of
    rounds grows with the logarithm of a component's size. No neighbourhood is ever
    gathered: only minima are taken, which combine before the shuffle. Every round is
    checkpointed, so a lost executor costs one round at most.
    """
    shared_dir(links.sparkSession)
    now = (links.where("src <> dst")
           .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
           .distinct().checkpoint())
    state = _signature(now)
    while True:
        both = now.unionByName(now.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.min("dst").alias("low"))
        larger = (both.where("dst > src").join(lowest, "src")
                  .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct())
        lowest = larger.groupBy("src").agg(F.min("dst").alias("low"))
        smaller = (larger.join(lowest, "src").where("dst <> low")
                   .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
        now = smaller.unionByName(lowest.withColumnRenamed("low", "dst")).distinct().checkpoint()
        before, state = state, _signature(now)
        if before == state:
            return now.select(F.col("src").alias("node"), F.col("dst").alias("component"))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())
