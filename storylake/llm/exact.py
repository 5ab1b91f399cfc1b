"""Exact duplicates by naming blocks: equal texts, and only those, end with the same name.

Every text is cut into blocks of ``BLOCK_BYTES`` bytes. Equal blocks get one integer name. The names of a
text are then taken in pairs, equal pairs get one new name, and so on until each text has a single
name. Together with its number of blocks that name is the text's identity. Whole blocks and whole pairs
of names are compared, never hashes, so no two different texts can share an identity.

A name is the least place, over the whole input, at which its block or pair stands. Equal contents meet for it once. The
``FREQUENT`` most frequent ones are named first and sent to every task, ``FREQUENT * BLOCK_BYTES`` bytes at most, so one text
may fill any share of the rows.

A null text counts as empty. Of equal texts the row with the largest doc_id stays, a null doc_id being the
smallest; of rows repeated as a whole, one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from storylake.llm.rows import keep_once, row_key, text_bytes, text_sha256
from storylake.session import read_table, shared_root

BLOCK_BYTES = 16_384
FREQUENT = 1_000


def named(parts: DataFrame, content: list[str]) -> DataFrame:
    """Add ``name`` to every part: an integer that parts share exactly when their ``content`` is equal.

    Names of frequent contents are negative and start at -2. Their parts need not meet, so each goes wherever its row and place fall.
    """
    content_hash = F.xxhash64(*content)
    frequent = [row.content_hash for row in parts.groupBy(content_hash.alias("content_hash")).count()
                .where("count > 1").orderBy(F.desc("count"), "content_hash").limit(FREQUENT).collect()]
    common = (parts.where(content_hash.isin(frequent)).select(*content).distinct()
              .select(*content, (-2 - F.monotonically_increasing_id()).alias("common")).checkpoint())
    rare = F.col("common").isNull()
    alike = Window.partitionBy(*(F.when(rare, F.col(c)) for c in content), *(F.when(~rare, F.col(c)) for c in ("row", "place")))
    return (parts.withColumn("at", F.monotonically_increasing_id()).join(F.broadcast(common), content, "left")
            .withColumns({c: F.when(rare, F.col(c)) for c in content})
            .withColumn("name", F.coalesce("common", F.min("at").over(alike))).drop(*content, "common", "at"))


def in_order(parts: DataFrame, *kept: str) -> DataFrame:
    """One row for each text with the names of its parts in order: one for every 16 KB of it at most."""
    return parts.groupBy("row").agg(
        *(F.max(column).alias(column) for column in kept),
        F.sort_array(F.collect_list(F.struct("place", "name"))).alias("parts"),
    ).select("row", *kept, F.col("parts.name").alias("names"))


def named_texts(documents: DataFrame) -> DataFrame:
    """(row, doc_id, text_sha256, n_blocks, name) of every document; ``row`` is unique."""
    shared_root(documents.sparkSession)
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                             text_sha256().alias("text_sha256"), text_bytes().alias("bytes"))
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("bytes") - 1, F.lit(0)), F.lit(BLOCK_BYTES))
    first = F.col("place") == 0
    blocks = texts.withColumn("starts", starts).select("*", F.posexplode("starts").alias("place", "start")).select(
        "row", "place", F.when(first, F.col("doc_id")).alias("doc_id"),
        F.when(first, F.col("text_sha256")).alias("text_sha256"),
        F.substring("bytes", F.col("start") + 1, F.lit(BLOCK_BYTES)).alias("block"))
    level = in_order(named(blocks, ["block"]), "doc_id", "text_sha256").withColumn(
        "n_blocks", F.size("names")).checkpoint()
    finished = []
    while True:
        finished.append(level.where(F.size("names") == 1))
        rest = level.where(F.size("names") > 1)
        if rest.isEmpty():
            break
        pairs = rest.select("row", F.posexplode(F.expr(
            "transform(sequence(0, size(names) - 1, 2), i -> struct(names[i] AS left, coalesce(get(names, i + 1), -1L) AS right))"
        )).alias("place", "pair")).select("row", "place", "pair.left", "pair.right")
        level = rest.drop("names").join(in_order(named(pairs, ["left", "right"])), "row").checkpoint()
    whole = finished[0]
    for more in finished[1:]:
        whole = whole.unionByName(more)
    return whole.withColumn("name", F.col("names")[0]).drop("names")


def exact_groups(documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) with the row that stays of its group of equal texts.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    texts = named_texts(documents)
    # Stored, so that the join's skewed partitions can be split.
    groups = texts.groupBy("n_blocks", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")).checkpoint()
    return texts.join(groups, ["n_blocks", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of every group of equal texts, all columns unchanged."""
    kept = exact_groups(documents.select("doc_id", "text")).where("kept")
    return keep_once(documents, kept.select(row_key("doc_id", "text_sha256").alias("row_key")))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts in the documents table."""
    return exact_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
