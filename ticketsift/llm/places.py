"""Where rows lie in their files: an address that outlives a task and costs no shuffle."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketsift.session import shared_dir


def store_rows(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new table in the shared folder, and read back.

    Unlike a checkpoint, a table tells the planner its size, so a small one is broadcast.
    """
    folder = f"{shared_dir(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


# Steps of a plan that leave every row of a table at most once.
ONE_TO_ONE = {"Project", "Filter", "Relation", "SubqueryAlias"}


def _comes_straight_from_files(docs: DataFrame) -> bool:
    plan = docs._jdf.queryExecution().analyzed().toString()
    return {line.strip(" :+-'").split(" ")[0].split("[")[0] for line in plan.strip().split("\n")} <= ONE_TO_ONE


def add_place(docs: DataFrame) -> DataFrame:
    """``row`` (all columns as a struct), ``file`` (a hash of the file's path) and ``at`` (place in it).

    A second scan of the same rows finds the same addresses, however it is split into
    tasks. Tables that don't come straight from Parquet files are written out first; so are
    rows that were repeated or joined after reading, which would share an address.
    """
    row = F.struct(*[docs[c] for c in docs.columns])
    try:
        if not _comes_straight_from_files(docs):
            raise AnalysisException("rows have no address of their own")
        place = docs.metadataColumn("_metadata")
        placed = docs.select(row.alias("row"), F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("at"))
    except AnalysisException:
        written = store_rows(docs.select(row.alias("row")), "rows")
        place = written.metadataColumn("_metadata")
        placed = written.select("row", F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("at"))
    return placed
