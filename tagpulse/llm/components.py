"""Connected components of a graph of links between integer ids.

Large-star and small-star steps (Kiveris et al., "Connected components in MapReduce and beyond",
2014) alternate until every component is a star around its smallest id. A step is a minimum per node,
which Spark combines before its shuffle, and a join, whose hot keys adaptive execution splits. So a
node may have any number of links. Each round is checkpointed, which keeps plans short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.storage import saved


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for each id in ``links (a, b)``; component is the smallest id reachable.

    Repeated links, both directions of a link and links of an id to itself are allowed. Without links
    the result is empty.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(_lowest(large), "a")
        stars = saved(
            small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(small.select("a", F.col("low").alias("b"))).distinct(),
            "stars",
        )
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
