"""Connected components of a graph too large for one machine.

Alternating large-star and small-star steps: each round links every node to
the smallest node it can see, until all nodes of a component hang on its
smallest one.  Hubs need no special care: their links are reduced to a minimum
before they are shuffled, and adaptive execution splits the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.llm.storage import written


def _stars(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step on distinct links ``node`` > ``low``."""
    both = links.unionAll(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    large = (both.where("low > node").join(least, "node")
             .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
    least = large.groupBy("node").agg(F.min("low").alias("least"))
    small = large.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return small.unionAll(least.select("node", F.col("least").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes with a link.

    ``links`` has two columns of longs.  Links from a node to itself, repeated
    links and links with a null count for nothing.
    """
    a, b = links.columns
    now = written(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        now = written(_stars(now), "links")
    return now.select("node", F.col("low").alias("component")).unionAll(
        now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
