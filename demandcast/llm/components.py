"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links``.

    ``links`` has the long columns ``a`` and ``b``. Every round links each id's larger
    neighbours, then its smaller ones, to the smallest id among them, until only stars
    remain. Chains shrink by a factor per round, and nothing is collected.
    """
    stars, seen = checkpointed(_ordered(links)), None
    while True:
        around = stars.union(stars.select("b", "a")).toDF("id", "near")
        lowest = around.groupBy("id").agg(F.min("near").alias("low"))
        larger = around.join(lowest, "id").filter("near > id").select(F.col("near").alias("a"), F.least("id", "low").alias("b"))
        upward = _ordered(larger)
        lowest = upward.groupBy("a").agg(F.min("b").alias("low"))
        smaller = upward.join(lowest, "a")
        joined = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smaller.select("a", F.col("low").alias("b")))
        new = checkpointed(_ordered(joined))
        before, seen = seen, new.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum("b")).first()
        if seen == before:
            return new.select(F.col("a").alias("id"), F.col("b").alias("component")).union(new.select("b", "b").distinct())
        stars = new


def _ordered(links: DataFrame) -> DataFrame:
    """Different links between two ids, the larger in ``a``."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
