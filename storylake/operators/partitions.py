"""Partition housekeeping from an object listing: data files, file statistics and catalog drift.

A listing is a DataFrame ``(path, bytes, modified_at)``. A data file of the story table is a path
``root/year=Y/month=M/day=D/NAME`` with non-empty, slash-free Y, M and D taken as written, and a NAME
without '/' that starts with neither '_' nor '.'. Manifests under a sibling prefix, ``_SUCCESS``
markers, hidden checksum files and anything inside ``_temporary`` folders are therefore excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


_DATA_FILE = r"^year=([^/]+)/month=([^/]+)/day=([^/]+)/([^/_.][^/]*)$"
_KEYS = ["year", "month", "day"]


def _location(root: str):
    return F.concat(F.lit(root.rstrip("/") + "/year="), F.col("year"), F.lit("/month="), F.col("month"),
                    F.lit("/day="), F.col("day"))


def lake_data_files(listing: DataFrame, root: str) -> DataFrame:
    """The story table's data files with their partition values as written and their size."""
    prefix = root.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    files = listing.where(F.col("path").startswith(prefix)).select("path", "bytes", "modified_at", rest.alias("_rest"))
    return (
        files.where(F.col("_rest").rlike(_DATA_FILE))
        .select("path", *[F.regexp_extract("_rest", _DATA_FILE, i + 1).alias(k) for i, k in enumerate(_KEYS)],
                "bytes", "modified_at")
    )


def partition_file_stats(listing: DataFrame, root: str, small_bytes: int = 1 << 20) -> DataFrame:
    """Per partition folder: data files, bytes, empty files and small files (0 < bytes < small_bytes)."""
    return (
        lake_data_files(listing, root)
        .groupBy(*_KEYS)
        .agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("total_bytes"),
             F.count_if(F.col("bytes") == 0).alias("empty_files"),
             F.count_if((F.col("bytes") > 0) & (F.col("bytes") < small_bytes)).alias("small_files"))
    )


def storage_partitions(listing: DataFrame, root: str) -> DataFrame:
    """Distinct (year, month, day) folders holding at least one data file."""
    return lake_data_files(listing, root).select(*_KEYS).distinct()


def new_partitions(listing: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Date folders with data that the catalog has not registered yet (exact string match)."""
    return (
        storage_partitions(listing, root)
        .join(catalog.select(*_KEYS), _KEYS, "left_anti")
        .select(*_KEYS, _location(root).alias("location"))
    )


def orphan_partitions(listing: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Registered partitions whose folders hold no data file, so queries over them see nothing."""
    return (
        catalog.join(storage_partitions(listing, root), _KEYS, "left_anti")
        .select("location", *_KEYS, "registered_at")
    )


def repair_partitions(listing: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """The registered partitions after a repair: every existing one, plus each storage partition
    not yet registered. Nothing is dropped, and a second repair adds nothing."""
    return catalog.select(*_KEYS, "location").unionByName(new_partitions(listing, catalog, root))
