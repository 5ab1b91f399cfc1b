"""Session-level helpers: where shared work folders live and how input tables are read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from the session.

    The cluster names it in ``spark.checkpoint.dir`` (or through ``SparkContext.setCheckpointDir``).
    Only when neither is set does this fall back to the SQL warehouse folder, which then becomes the
    checkpoint folder too, so that ``DataFrame.checkpoint`` works. On a cluster, a warehouse on a local disk is an error.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session has no SparkContext; use its settings
        sc = None
    root = sc.getCheckpointDir() if sc is not None else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_storylake"
            if sc is not None and not sc.master.startswith("local") and root.startswith(("file:", "/")):
                raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        if sc is not None:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/storylake/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetch log. Bodies with a repeated key decode like any other, the last value counting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, tables_dir, "item_fetches")
