"""The story lake: newline-delimited JSON under zero-padded ``year=/month=/day=`` folders.

Writes always carry an explicit schema and keep null fields as JSON null; reads always give the
declared schema, so partition values stay zero-padded strings and are never inferred as numbers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from storylake.functions.text import date_parts
from storylake.schemas import LAKE_SCHEMA, MANIFEST_SCHEMA, PARTITION_COLUMNS


def with_partitions(rows: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` (zero-padded strings) from ``run_date``."""
    y, m, d = date_parts(F.col("run_date"))
    return rows.withColumn("year", y).withColumn("month", m).withColumn("day", d)


def _writer(df: DataFrame, mode: str, fmt: str, compression: str | None):
    w = df.write.mode(mode).format(fmt)
    if fmt == "json":
        w = w.option("ignoreNullFields", "false")
    if compression:
        w = w.option("compression", compression)
    return w


def write_lake(rows: DataFrame, root: str, mode: str = "append", fmt: str = "json",
               compression: str | None = None, rebalance: bool = True) -> None:
    """Write story rows under ``root/year=YYYY/month=MM/day=DD/``, as NDJSON by default.

    Partition values are derived from ``run_date`` when absent. Every non-partition column is
    written, nulls as explicit JSON null. ``mode='overwrite'`` replaces only the dates present in
    ``rows`` (dynamic partition overwrite); other dates are untouched. A rebalance on the partition
    columns gives each date few, evenly sized files instead of one file per task and date; without ``rebalance`` no row is shuffled.
    ``fmt='parquet'`` (and a ``compression`` such as ``zstd``) suits very large lakes: parquet
    scans are vectorised and read only the columns a report needs.
    """
    if not set(PARTITION_COLUMNS) <= set(rows.columns):
        rows = with_partitions(rows)
    (_writer(rows.hint("rebalance", *PARTITION_COLUMNS) if rebalance else rows, mode, fmt, compression)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS)
     .save(root))


def day_folder(root: str, date: str) -> str:
    y, m, d = date.split("-")
    return f"{root.rstrip('/')}/year={y}/month={m}/day={d}"


def replace_day(rows: DataFrame, root: str, date: str, fmt: str = "json", compression: str | None = None) -> None:
    """Replace the lake folder of one date with ``rows``, even when ``rows`` is empty.

    Only that folder is rewritten; every other date's files stay as they are.
    """
    data_cols = [c for c in rows.columns if c not in PARTITION_COLUMNS]
    day = rows.where(F.col("run_date") == date).select(*data_cols).hint("rebalance")
    _writer(day, "overwrite", fmt, compression).save(day_folder(root, date))


def read_lake(spark: SparkSession, root: str, schema=LAKE_SCHEMA, fmt: str = "json") -> DataFrame:
    """Read the lake with its declared schema.

    Only files inside ``year=/month=/day=`` folders are read; names starting with '_' or '.' are
    skipped, blank lines are skipped, and a malformed line fails the read.
    """
    reader = spark.read.schema(schema).format(fmt).option("basePath", root)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    try:
        return reader.load(f"{root.rstrip('/')}/year=*/month=*/day=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing is loaded yet


def read_day(spark: SparkSession, root: str, date: str, schema=LAKE_SCHEMA, fmt: str = "json") -> DataFrame:
    """One date of the lake; the filter is on the partition values, so only that folder is scanned."""
    y, m, d = date.split("-")
    return read_lake(spark, root, schema, fmt).where(
        (F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))


def lake_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank JSON lines per partition folder, counted from the files themselves."""
    return (
        spark.read.schema("value string, year string, month string, day string").option("basePath", root)
        .text(f"{root.rstrip('/')}/year=*/month=*/day=*")
        .where(F.trim("value") != "")
        .groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("lines"))
    )


def write_manifests(manifests: DataFrame, manifest_root: str) -> None:
    """Store manifests outside the data prefix, one folder per run date.

    A new manifest replaces the date's previous one (dynamic partition overwrite); other dates stay.
    """
    (manifests.select(*[f.name for f in MANIFEST_SCHEMA.fields]).hint("rebalance", "run_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("ignoreNullFields", "false")
     .partitionBy("run_date").json(manifest_root))


def read_manifests(spark: SparkSession, manifest_root: str) -> DataFrame:
    return (spark.read.schema(MANIFEST_SCHEMA).option("mode", "FAILFAST").option("basePath", manifest_root)
            .json(f"{manifest_root.rstrip('/')}/run_date=*")
            .select(*[f.name for f in MANIFEST_SCHEMA.fields]))
