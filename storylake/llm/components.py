"""Connected components of a graph given as links between integers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (node, other): its component's least node.

    Two steps alternate until nothing changes: every node hands its larger neighbours, then its smaller
    ones, to the least of its neighbourhood. Paths shorten by more than half each time, and the number of
    links never grows. What is joined with the links is stored first: adaptive execution can then split a hub's.
    """
    links = (links.where(F.col("node") != F.col("other"))
             .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
             .distinct().checkpoint())
    before = None
    while before != (now := fingerprint(links)):
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select(
            "node", F.least("node", "least").alias("least")).checkpoint()
        larger = (both.where(F.col("other") > F.col("node")).join(least, "node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        larger = larger.checkpoint()
        least = larger.groupBy("node").agg(F.min("other").alias("least")).checkpoint()
        smaller = larger.join(least, "node").select(
            F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(F.col("other")).alias("node"),
            F.col("least").alias("other"))
        links, before = smaller.distinct().checkpoint(), now
    members = links.select("node", F.col("other").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())


def fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other")),
                           F.sum(F.xxhash64("other", "node") % 1_000_003)).first())
