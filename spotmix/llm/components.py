"""Connected components of a link table, entirely in DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmix.llm.corpus import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (long columns ``a``
    and ``b``); ``component`` is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Links shrink
    to stars in about log(n) rounds, and no node's neighbours are ever
    gathered: each step is a minimum per node joined back to the links. Nulls
    and self-links are ignored; without links the result is empty.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return df.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                          F.least("a", "b").alias("b")).distinct()

    def state(df: DataFrame) -> tuple:
        row = df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.max("a")).first()
        return tuple(row)

    stars = checkpointed(tidy(links))
    before, now = None, state(stars)
    while now[0] and now != before:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")) \
            .select("a", F.least("a", "low").alias("low"))
        upper = both.join(least, "a").filter("b > a") \
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = checkpointed(tidy(lower.union(low.select("a", F.col("low").alias("b")))))
        before, now = now, state(stars)
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
