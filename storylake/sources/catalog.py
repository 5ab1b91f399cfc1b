"""The catalog table over the lake: registration, partition repair and schema evolution.

The table is an external JSON table partitioned by string ``year``, ``month`` and ``day``; its data
always stays where the lake writer put it. Catalog statements touch metadata only.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from storylake.operators.partitions import new_partitions
from storylake.schemas import PARTITION_COLUMNS, STORY_SCHEMA

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, database: str, table: str, root: str,
                   schema: T.StructType = STORY_SCHEMA, fmt: str = "json") -> str:
    """Create the database and an external partitioned table at ``root``, each only if missing.

    The table reads the lake's format (JSON by default). Running it again changes nothing; data
    files are never touched. Returns ``database.table``.
    """
    if fmt not in ("json", "parquet"):
        raise ValueError(f"unsupported lake format: {fmt!r}")
    db, tb = _ident(database), _ident(table)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    parts = ", ".join(f"`{c}` string" for c in PARTITION_COLUMNS)
    options = "OPTIONS (ignoreNullFields 'false', mode 'FAILFAST') " if fmt == "json" else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {db}.{tb} ({_ddl_columns(schema)}, {parts}) USING {fmt} {options}"
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION {_quote(root)}")
    return f"{database}.{table}"


def table_columns(spark: SparkSession, qualified: str) -> DataFrame:
    """The table's columns, one row each: 1-based ordinal, name, type and partition flag."""
    db, tb = qualified.split(".", 1)
    cols = spark.catalog.listColumns(f"{db}.{tb}")
    rows = [(i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "ordinal int, col_name string, data_type string, is_partition boolean")


def repair_table(spark: SparkSession, qualified: str) -> None:
    """Register every partition folder found under the table's location (adds only, never drops)."""
    db, tb = qualified.split(".", 1)
    spark.sql(f"MSCK REPAIR TABLE {_ident(db)}.{_ident(tb)} ADD PARTITIONS")


def add_partitions(spark: SparkSession, qualified: str, partitions: DataFrame) -> int:
    """Register the given ``(year, month, day, location)`` partitions, skipping known ones.

    Partition metadata is small (one row per date folder), so it is gathered on the driver to issue
    one catalog statement. Returns the number of partitions named.
    """
    db, tb = qualified.split(".", 1)
    rows = partitions.select(*PARTITION_COLUMNS, "location").distinct().collect()
    if not rows:
        return 0
    specs = " ".join(
        f"PARTITION (year={_quote(r.year)}, month={_quote(r.month)}, day={_quote(r.day)}) LOCATION {_quote(r.location)}"
        for r in rows)
    spark.sql(f"ALTER TABLE {_ident(db)}.{_ident(tb)} ADD IF NOT EXISTS {specs}")
    return len(rows)


def registered_partitions(spark: SparkSession, qualified: str) -> DataFrame:
    """The partitions (year, month, day) that queries over the table see now."""
    db, tb = qualified.split(".", 1)
    value = lambda column: F.regexp_extract("partition", rf"(?:^|/){column}=([^/]*)", 1)
    # The listing escapes special characters as URLs do, but leaves a plus sign as it is.
    return spark.sql(f"SHOW PARTITIONS {_ident(db)}.{_ident(tb)}").select(
        *(F.url_decode(F.replace(value(c), F.lit("+"), F.lit("%2B"))).alias(c) for c in PARTITION_COLUMNS))


def infer_data_schema(spark: SparkSession, paths: list[str], sampling_ratio: float = 1.0) -> T.StructType:
    """Schema of the JSON data columns found in ``paths`` (partition folders are not inferred).

    Fields that are null or empty arrays everywhere carry no type information and are left out,
    so an always-empty ``kids`` does not look like a change to ``array<string>``.
    """
    return (spark.read.option("samplingRatio", sampling_ratio).option("dropFieldIfAllNull", "true")
            .option("inferTimestamp", "false").option("prefersDecimal", "false")
            .json(paths).schema)


def evolve_schema(spark: SparkSession, qualified: str, paths: list[str], sampling_ratio: float = 1.0) -> list[str]:
    """Merge columns found in lake files into the table schema.

    New data columns are appended after the existing ones (partition columns stay last and stay
    strings); no column is ever dropped. A column whose inferred type differs from the table's
    fails the call. ``paths`` are the folders to look at, typically only the new partitions.
    Returns the names of the added columns.
    """
    db, tb = qualified.split(".", 1)
    table = {c.name: c for c in spark.catalog.listColumns(f"{db}.{tb}")}
    found = infer_data_schema(spark, paths, sampling_ratio)
    added = []
    for f in found.fields:
        if f.name in PARTITION_COLUMNS or f.name.startswith("_corrupt"):
            continue
        if f.name in table:
            have = table[f.name].dataType
            if have != f.dataType.simpleString():
                raise ValueError(f"column {f.name!r} changed type: table {have}, data {f.dataType.simpleString()}")
            continue
        added.append(f)
    if added:
        spark.sql(f"ALTER TABLE {_ident(db)}.{_ident(tb)} ADD COLUMNS ({_ddl_columns(T.StructType(added))})")
    return [f.name for f in added]


__all__ = ["add_partitions", "crawl_new_partitions", "evolve_schema", "register_table", "registered_partitions",
           "repair_table", "table_columns"]


def crawl_new_partitions(spark: SparkSession, qualified: str, listing: DataFrame, root: str) -> list[str]:
    """Look only at date folders the table does not know yet: evolve the schema from their files and
    register them. ``listing`` is an object listing ``(path, bytes, modified_at)`` of the lake.

    Returns the locations registered. Known partitions are neither re-read nor changed.
    """
    fresh = new_partitions(listing, registered_partitions(spark, qualified), root).collect()
    if not fresh:
        return []
    evolve_schema(spark, qualified, [r["location"] for r in fresh])
    add_partitions(spark, qualified, spark.createDataFrame(fresh))
    return [r["location"] for r in fresh]
