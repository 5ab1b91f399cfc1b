"""The prefix trie of conversations: what they have in common from their first turn on, and what sharing it saves.

Every distinct beginning of a conversation is a node, from the empty one on. Figures of whole subtrees come from an Euler
tour: every node has an arc that enters it and one that leaves it, and each arc names the next. Ranking this list gives
every arc the sum of all that follows it, so a node's subtree is the difference between its two arcs.

No step needs a conversation, a node's children or the tour in one task. Turns are put in order by ranges, and what a range
adds to a conversation is summed up apart from what is inside it. Siblings are strung together in ``STRINGS`` pieces. The
list is ranked in levels: every arc jumps, by doubling steps, to the next of a random few arcs, which are a list of their own.

A beginning is known by two 64-bit hashes of its turns. Null roles and texts count as empty; null turn numbers come first, and
equal ones are put in the order of a hash of role and text. Repeated rows are turns of their own. Turns without a conversation are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from storylake.session import shared_root, work_dir

STRINGS = 256
APART = 16  # arcs between two that the next level keeps, on average
SUMS = ["leaves", "saved"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, range, content, more_content, bytes) of every turn: ``depth`` counts from 1, ``range`` rises with it."""
    role, text = (F.coalesce(column, F.lit("")) for column in ("role", "text"))
    ordered = (turns.where("conv_id IS NOT NULL")
               .select("conv_id", "turn", F.sha2(F.concat_ws("\0", role, text), 256).alias("name"),
                       F.xxhash64(role, text).alias("content"), F.xxhash64(text, role, F.lit(1)).alias("more_content"),
                       F.octet_length(text).cast("long").alias("bytes"))
               .repartitionByRange(F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("name"))
               .sortWithinPartitions(F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("name"))
               .withColumn("place", F.monotonically_increasing_id()).drop("turn", "name").checkpoint()
               .withColumn("range", F.shiftright("place", 33)))
    inside = Window.partitionBy("conv_id", "range").orderBy("place")
    earlier = earlier_ranges(ordered, F.count(F.lit(1)), F.sum, 0)
    return (ordered.withColumn("depth", F.row_number().over(inside).cast("long")).join(earlier, ["conv_id", "range"])
            .withColumn("depth", F.col("depth") + F.col("earlier")).drop("earlier", "place"))


def earlier_ranges(rows: DataFrame, within: Column, over, none: int) -> DataFrame:
    """(conv_id, range, earlier): what the ranges before this one add to a conversation."""
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy("conv_id", "range").agg(within.alias("within")).select(
        "conv_id", "range", F.coalesce(over("within").over(before), F.lit(none)).cast("long").alias("earlier"))


def beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, bytes, name, more_name, parent, more_parent) of every turn: the beginning it ends and the one before it.

    Names join the hashes of (depth, turn) by exclusive or, which can be done in any order.
    """
    rows = numbered_turns(turns)
    for name, parent, content in (("name", "parent", "content"), ("more_name", "more_parent", "more_content")):
        rows = rows.withColumn(content, F.xxhash64("depth", content)).checkpoint()
        inside = Window.partitionBy("conv_id", "range").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
        earlier = earlier_ranges(rows, F.bit_xor(content), F.bit_xor, 0)
        rows = (rows.withColumn(name, F.bit_xor(content).over(inside)).join(earlier, ["conv_id", "range"])
                .withColumn(name, F.col(name).bitwiseXOR(F.col("earlier"))).drop("earlier")
                .withColumn(parent, F.col(name).bitwiseXOR(F.col(content))))
    return rows.drop("range", "content", "more_content").checkpoint()


def next_sibling(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For ``nodes`` (node, parent): (node, sibling) but for last children, and (parent, first_child, n_children)."""
    strings = nodes.where("parent IS NOT NULL").withColumn("string", F.pmod(F.xxhash64("node"), F.lit(STRINGS)))
    inside = strings.withColumn("sibling", F.lead("node").over(Window.partitionBy("parent", "string").orderBy("node")))
    ends = strings.groupBy("parent", "string").agg(
        F.min("node").alias("first"), F.max("node").alias("node"), F.count(F.lit(1)).alias("size"))
    tied = ends.withColumn("sibling", F.lead("first").over(Window.partitionBy("parent").orderBy("string")))
    siblings = inside.select("node", "sibling").unionByName(tied.select("node", "sibling")).where("sibling IS NOT NULL")
    return siblings, ends.groupBy("parent").agg(F.min_by("first", "string").alias("first_child"), F.sum("size").alias("n_children"))


def totals_to_end(arcs: DataFrame, level: int = 0) -> DataFrame:
    """(arc, *SUMS) of a list ``arcs`` (arc, next, *SUMS): the sums over the arc and all that follow it."""
    kept = lambda arc: F.pmod(F.xxhash64(arc, F.lit(level)), F.lit(APART)) == 0
    on_the_way = F.col("next").isNotNull() & ~kept("next")
    arcs = arcs.checkpoint()
    while not arcs.where(on_the_way).isEmpty():
        # An arc that has arrived meets itself, so that the rows stay as evenly spread as the arcs.
        ahead = arcs.select(F.col("arc").alias("met"), F.col("next").alias("after"), *(F.col(c).alias(f"{c}_ahead") for c in SUMS))
        met = arcs.withColumns({"jumps": on_the_way, "met": F.when(on_the_way, F.col("next")).otherwise(F.col("arc"))}).join(ahead, "met")
        arcs = met.select("arc", F.when(F.col("jumps"), F.col("after")).otherwise(F.col("next")).alias("next"),
                          *((F.col(c) + F.when(F.col("jumps"), F.col(f"{c}_ahead")).otherwise(0)).alias(c) for c in SUMS)).checkpoint()
    if arcs.where("next IS NOT NULL").isEmpty():
        return arcs.drop("next")
    # Written, since Spark's estimate of a checkpoint's size doubles its digits with every join.
    folder = work_dir(arcs.sparkSession, "tour")
    arcs.where(kept("arc")).write.parquet(folder)
    rest = totals_to_end(arcs.sparkSession.read.parquet(folder), level + 1).select(
        F.col("arc").alias("next"), *(F.col(c).alias(f"{c}_ahead") for c in SUMS))
    return arcs.join(rest, "next", "left").select(
        "arc", *((F.col(c) + F.coalesce(f"{c}_ahead", F.lit(0))).alias(c) for c in SUMS)).checkpoint()


def joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (node, conv_id) in order to (node, ends_sha256). One node's ids may fill any number of batches."""
    open_node, digest = None, None
    for batch in batches:
        nodes, sums = [], []
        for node, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if node == open_node:
                digest.update(b",%d" % conv_id)
                continue
            if digest:
                nodes.append(open_node)
                sums.append(digest.hexdigest())
            open_node, digest = node, hashlib.sha256(b"%d" % conv_id)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sums, pa.string())], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([open_node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of ``turns`` (conv_id, turn, role, text): one row for each distinct beginning of a conversation.

    ``conversations`` (conv_id) names them all, also those without turns; by default those that have some.

    conv_id: the least that begins so. depth: number of turns. parent_conv_id: the parent's conv_id. n_convs: conversations that
    begin so. n_children, n_leaves: children, and nodes without any in the subtree. saved_tokens: bytes of text that the
    subtree's conversations need not repeat. ends_sha256: of the ids, in order, of the conversations that are no longer than this.
    """
    shared_root(turns.sparkSession)
    paths = beginnings(turns.select("conv_id", "turn", "role", "text"))
    everyone = (turns if conversations is None else conversations).select("conv_id").where("conv_id IS NOT NULL").distinct()
    none = F.lit(0).cast("long")
    empty = everyone.select("conv_id", *(none.alias(c) for c in ("depth", "bytes", "name", "more_name")),
                            *(F.lit(None).cast("long").alias(c) for c in ("parent", "more_parent")))
    paths = paths.unionByName(empty)
    key = ["depth", "name", "more_name"]
    nodes = (paths.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                     *(F.max(c).alias(c) for c in ("bytes", "parent", "more_parent")))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"), F.col("more_name").alias("more_parent"),
                           F.col("conv_id").alias("parent_conv_id"), F.col("node").alias("parent_node"))
    nodes = nodes.join(parents, ["depth", "parent", "more_parent"], "left").drop("parent", "more_parent").checkpoint()

    siblings, children = next_sibling(nodes.select("node", F.col("parent_node").alias("parent")))
    nodes = (nodes.join(siblings, "node", "left").join(children.withColumnRenamed("parent", "node"), "node", "left")
             .withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint())
    enter, leave = lambda node: 2 * F.col(node), lambda node: 2 * F.col(node) + 1
    arcs = nodes.select(F.inline(F.array(
        F.struct(enter("node").alias("arc"), F.coalesce(enter("first_child"), leave("node")).alias("next"),
                 (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")),
        F.struct(leave("node").alias("arc"), F.coalesce(enter("sibling"), leave("parent_node")).alias("next"),
                 none.alias("leaves"), none.alias("saved")))))
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    subtrees = totals_to_end(arcs).groupBy(F.shiftright("arc", 1).alias("node")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens"))

    last = paths.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("last")).select("conv_id", "last.*")
    ends = (last.join(nodes.select(*key, "node"), key).select("node", "conv_id")
            .repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(joined_ids, "node long, ends_sha256 string"))
    return nodes.join(subtrees, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
