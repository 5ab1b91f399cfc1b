"""From raw documents to packed training sequences, one stage after the other.

Every stage takes the session, what the stage before it kept and the folder of the input tables. All but the last return
rows with the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from storylake.llm.exact import drop_exact_copies
from storylake.llm.near_copies import drop_near_copies
from storylake.llm.packing import pack_documents, tokenizer_file
from storylake.llm.passages import drop_repeated_passages
from storylake.llm.toxicity import learned, toxic_score
from storylake.session import read_table, work_dir


def without_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic."""
    model = learned(spark, tables_dir, documents)
    return documents.where(toxic_score(model, F.col("text"), spark) < 0.5)


def without_exact_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of equal texts, the one with the largest id."""
    return drop_exact_copies(documents)


def without_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near copies, the one with the least id."""
    return drop_near_copies(documents)


def without_repeated_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that more than one place has."""
    return drop_repeated_passages(documents)


def packed(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents' token ids, placed in training sequences."""
    return pack_documents(documents, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is stored in the shared work folder."""
    documents = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, tables_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
