"""Naming single rows of a documents table, so that a decision about a row can be applied to the table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F


def text_bytes(text: Column | str = "text") -> Column:
    """UTF-8 bytes of a text; null counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def text_sha256(text: Column | str = "text") -> Column:
    """Lower-case hexadecimal SHA-256 of a text; null counts as empty."""
    return F.sha2(text_bytes(text), 256)


def row_key(doc_id: Column | str, sha256: Column | str) -> Column:
    """One value for a document's id and text. Only repeated rows share it."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("")), sha256)


def keep_once(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose key is among ``keys`` (row_key), all columns unchanged.

    Of rows with equal id and text one stays, the same one each time.
    """
    key, place = free_name(documents, "row_key"), free_name(documents, "copy_number")
    one = Window.partitionBy(key).orderBy(F.xxhash64(*(column for column in documents.columns if column != "text")))
    return (documents.withColumn(key, row_key("doc_id", text_sha256()))
            .join(keys.select(F.col("row_key").alias(key)).distinct(), key, "left_semi")
            .withColumn(place, F.row_number().over(one)).where(F.col(place) == 1).drop(key, place))


def join_alike(table: DataFrame, values: DataFrame, columns: list[str]) -> DataFrame:
    """``table`` with the further columns of ``values`` for rows that agree in ``columns``, two nulls being equal."""
    renamed = {column: free_name(table, f"{column}_of_values") for column in columns}
    alike = reduce(Column.__and__, (F.col(column).eqNullSafe(F.col(other)) for column, other in renamed.items()))
    return table.join(values.withColumnsRenamed(renamed), alike).drop(*renamed.values())


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of the table has it."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
