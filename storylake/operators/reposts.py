"""Repost groups: story IDs linked through a shared URL or title, followed transitively.

The links form a bipartite graph between story IDs and keys. A key stands for a non-empty URL or title and is the
least ID that has it, so texts are shuffled once and all further steps move integers. Groups are
its connected components, found by min-label propagation: each key takes the least label of its
IDs, each ID the least label of its keys, and every ID then jumps to its label's own label, which
roughly halves path lengths each round. Only (id, key) links and one label per ID move through
the shuffles, never pairs within a group, so a key shared by millions of IDs costs a map-side
combined aggregation, not a quadratic fan-out. Labels are checkpointed each round to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def repost_links(stories: DataFrame) -> DataFrame:
    """Distinct (id, key) links, where ``key`` is the least id that shares a non-empty URL or title with ``id``."""
    rows = stories.where(F.col("id").isNotNull())
    by_url = rows.where(F.coalesce(F.col("url") != "", F.lit(False))).select(
        "id", F.lit("url").alias("key_kind"), F.col("url").alias("key"))
    by_title = rows.where(F.coalesce(F.col("title") != "", F.lit(False))).select(
        "id", F.lit("title").alias("key_kind"), F.col("title").alias("key"))
    texts = by_url.unionByName(by_title).distinct()
    keys = texts.groupBy("key_kind", "key").agg(F.min("id").alias("least_id"))
    return texts.join(keys, ["key_kind", "key"]).select("id", F.col("least_id").alias("key")).distinct()


def connected_labels(links: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """(id, label) where label is the least id of the id's component in the id-key graph."""
    links = links.select("id", "key").checkpoint()
    labels = links.select("id").distinct().select("id", F.col("id").alias("label")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        key_label = links.join(labels, "id").groupBy("key").agg(F.min("label").alias("key_label"))
        pulled = links.join(key_label, "key").groupBy("id").agg(F.min("key_label").alias("pulled"))
        step = labels.join(pulled, "id", "left").select(
            "id", F.least("label", F.coalesce("pulled", "label")).alias("label"))
        parent = step.select(F.col("id").alias("label"), F.col("label").alias("parent_label"))
        jumped = step.join(parent, "label", "left").select(
            "id", F.least("label", F.coalesce("parent_label", "label")).alias("label"))
        if rounds % checkpoint_every == 0:
            jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def repost_groups(stories: DataFrame) -> DataFrame:
    """One row per story id whose group holds at least two ids: the group's least id and its size."""
    labels = connected_labels(repost_links(stories))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes.where(F.col("group_size") >= 2), "label")
            .select("id", F.col("label").alias("group_id"), "group_size"))
