"""Connected components of a link table, found with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """set_id, group_id for every end of the links (a, b): ends that links connect share a
    group_id, the smallest of their ids.

    Each pass hooks every larger neighbour, then every smaller one, onto the smallest neighbour
    (the large-star and small-star steps), until all links point at their group's smallest id.
    The number of passes grows with the logarithm of a group's size, and no task ever holds a
    whole group."""
    pairs = saved(_from_larger(links), "links")
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        spread = _from_larger(
            both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        least = spread.groupBy("a").agg(F.min("b").alias("least"))
        hooked = spread.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hooked = hooked.unionByName(least.select("a", F.col("least").alias("b")))
        following = saved(_from_larger(hooked), "links")
        if _same(pairs, following):
            return following.select(F.col("a").alias("set_id"), F.col("b").alias("group_id")).unionByName(
                following.select(F.col("b").alias("set_id"), F.col("b").alias("group_id")).distinct()
            )
        pairs = following


def _from_larger(links: DataFrame) -> DataFrame:
    """The distinct links, each from its larger to its smaller end."""
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ends.where("a <> b").distinct()


def _same(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables of distinct links are equal, by their count and the sum of their hashes."""
    digest = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))]
    return one.agg(*digest).first() == other.agg(*digest).first()
