"""Mixing sources to target weights: how many words of every document a training mix takes.

Sources share ``share`` times all words by their weights. No source gives more than ``most`` times what it has; the excess
goes to the others, by weight again. A document's expected number of copies is its source's target divided by its source's
words. The whole part is taken as it is. The fraction is settled by pivotal rounding: of two documents, one hands
words to the other until one of them is taken whole or not at all, the direction being drawn so that each one's expectation
stays what it was. The sum of words never changes, so a source meets its target.

The pairs form a tree. Documents are dealt into groups of about ``GROUP`` by a hash and settled one after the other; each
group's last, unsettled one moves up, where ``GROUP`` groups meet. A source of any size is thus spread over
the cluster. The one document that is left of a source gives only part of its words, from its start.

Draws depend on the rows alone, so the same documents give the same mix. A null text has no words, a null source is a source
of its own. Rows that are equal in id, source and words are settled together: all get the same share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from storylake.llm.rows import free_name, join_alike
from storylake.session import read_table, shared_root

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
GROUP_BITS = 5
GROUP = 1 << GROUP_BITS
DRAWS = 1 << 53
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """(source, source_size, target) of ``sizes`` (source, size). Weights repeat over the sources in order of code points.

    Water is filled into vessels as wide as the weights, up to each one's limit: its level is the highest that any vessel
    sees when those that fill up earlier are full. One row for each source is all that is put in order.
    """
    by_source, by_level = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("full_at", "place")
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    total = lambda column: F.sum(column).over(everywhere)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("place", F.row_number().over(by_source) - 1)
            .withColumn("weight", F.array(*map(F.lit, weights))[F.col("place") % len(weights)])
            .withColumn("limit", most * F.col("source_size"))
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", (share * total("source_size") - before("limit")) / (total("weight") - before("weight")))
            .withColumn("level", F.max("level").over(everywhere))
            .select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def known_as(value: Column, body) -> Column:
    """``body`` of a value that it uses more than once."""
    return F.transform(F.array(value), body)[0]


def settled(state: Column, item: Column) -> Column:
    """Settle the open document of ``state`` (open, done) or the next one, ``item``; the other is open then."""
    one = state["open"]
    held = one["held"] + item["held"]
    gain = F.least(one["words"] - one["held"], item["held"])
    loss = F.least(one["held"], item["words"] - item["held"])

    def after(choice: Column) -> Column:
        whole = choice["rises"] == choice["first"]
        done, left = F.when(choice["first"], one).otherwise(item), F.when(choice["first"], item).otherwise(one)
        rest = held - F.when(whole, done["words"]).otherwise(0.0)
        return F.struct(
            left.withField("held", rest).alias("open"),
            F.array_append(state["done"], done.withField("held", F.when(whole, done["words"]).otherwise(0.0))).alias("done"))

    rises = item["draw"] * (gain + loss) < loss
    first = F.when(rises, held > one["words"]).otherwise(held <= item["words"])
    return known_as(F.struct(rises.alias("rises"), first.alias("first")), after)


def rounded(items: DataFrame) -> DataFrame:
    """``items`` (source, place, key, words, held) with ``held`` settled: all or none of a document's words.

    ``held`` is how many of the words are expected to be taken, ``place`` a hash. Of every source, one document is settled in part.
    """
    bits = max(0, (items.count() // GROUP).bit_length())
    done = []
    while True:
        group = F.shiftrightunsigned("place", 64 - bits) if bits else F.lit(0)
        draw = F.shiftrightunsigned(F.xxhash64("place", F.lit(bits)), 11) / DRAWS
        gathered = items.groupBy("source", group.alias("group")).agg(
            F.sort_array(F.collect_list(F.struct("place", "key", "words", "held", draw.alias("draw")))).alias("items"))
        first = F.col("items")[0]
        start = F.struct(first.alias("open"), F.filter("items", lambda _: F.lit(False)).alias("done"))
        level = gathered.select("source", F.aggregate(
            F.slice("items", 2, F.size("items")), start, settled).alias("state")).checkpoint()
        done.append(level.select("source", F.explode("state.done").alias("item")))
        items = level.select("source", "state.open.*").drop("draw")
        if not bits:
            return reduce(DataFrame.unionByName, done).select("source", "item.*").drop("draw").unionByName(items)
        bits = max(0, bits - GROUP_BITS)


def mixed(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) of ``documents`` (doc_id, source, text): one row for each of theirs.

    ``size`` is a document's number of words, ``taken`` how many words the mix takes of it, repeats counted.
    """
    shared_root(documents.sparkSession)
    rows = documents.select("doc_id", "source", n_words("text").alias("size")).checkpoint()
    # Stored, so that the join can split a source with many rows.
    targets = source_targets(rows, weights, share, most).checkpoint()
    copies = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    alike = (join_alike(rows.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")), targets, ["source"])
             .withColumn("words", (F.col("size") * F.col("rows")).cast("double"))
             .select("source", F.xxhash64("doc_id", "source", "size").alias("place"),
                     F.struct("doc_id", "size", "rows", "source_size", "target", F.floor(copies).alias("copies")).alias("key"),
                     "words", ((copies - F.floor(copies)) * F.col("words")).alias("held")).checkpoint())
    part = F.round(F.col("held") / F.col("key.rows")).cast("long")
    taken = rounded(alike).select("source", "key.*", (F.col("key.copies") * F.col("key.size") + part).alias("taken")).checkpoint()
    return join_alike(rows, taken, ["doc_id", "source", "size"]).select("doc_id", "source", "size", "source_size", "target", "taken")


def mixed_texts(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """The mix itself: ``documents`` as often as they are taken, all columns kept. A text that is taken in part ends early."""
    size, taken, words = (free_name(documents, name) for name in ("size_of_text", "taken_words", "words_of_copy"))
    amounts = mixed(documents, weights, share, most).where("taken > 0").select(
        "doc_id", "source", F.col("size").alias(size), F.col("taken").alias(taken)).distinct().checkpoint()
    copies = F.transform(F.sequence(F.lit(0), F.floor((F.col(taken) - 1) / F.col(size))),
                         lambda copy: F.least(F.col(size), F.col(taken) - copy * F.col(size)))
    text = F.when(F.col(words) == F.col(size), F.col("text")).otherwise(
        F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.col(words).cast("int")), " "))
    return (join_alike(documents.withColumn(size, n_words("text")), amounts, ["doc_id", "source", size])
            .withColumn(words, F.explode(copies)).withColumn("text", text).select(*documents.columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixed(documents).select("doc_id", "size", "source_size", "target", "taken")
