"""Reading the Parquet tables a job works on.

Readers return lazy DataFrames; Catalyst prunes columns and pushes filters into the
Parquet scan, so callers select only what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of Parquet files)."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def table_version(spark: SparkSession, root: str, name: str) -> tuple[int, int]:
    """Changes whenever a file of the table is added, removed or rewritten; reads no data columns."""
    table = read_table(spark, root, name)
    place = table.metadataColumn("_metadata")
    files = table.select(place["file_path"].alias("path"), place["file_size"].alias("size"),
                         place["file_modification_time"].alias("modified")).distinct()
    return tuple(files.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("path", "size", "modified")), F.lit(0))).first())
