"""CSV files in a folder as one table, with column types worked out from the values of all files.

Files follow the rules of ``exports``: quoted line breaks, missing-value tokens, columns matched by
exact header name in any order. Types come from one grouped pass over all values, so they don't
depend on which file or record comes first, and a late odd value can't break the load.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketsift.sources import exports

INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
TRUTH = r"\A(?i:true|false)\z"


def _open_folder(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path if "://" in path else f"file://{os.path.abspath(path)}")


def write_files(texts: DataFrame, folder: str, key: str = "export_id", text: str = "csv_text") -> int:
    """Save every row's text, unchanged and in UTF-8, as a file of its own in the new ``folder``; returns their number.

    A file is named after its key, and rows that share a key are numbered by their text. A task that
    runs again therefore writes the same files again. A null text gives an empty file.
    """
    files, path = _open_folder(folder)
    files.create_dir(path, recursive=True)
    number = F.row_number().over(Window.partitionBy(key).orderBy(text))
    named = texts.select(F.concat_ws("-", F.coalesce(F.col(key).cast("string"), F.lit("none")), number).alias("name"),
                         F.coalesce(F.col(text), F.lit("")).cast("binary").alias("content"))

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, place = _open_folder(folder)
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                with target.open_output_stream(f"{place}/{name}.csv", compression=None) as out:
                    out.write(content.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["files"])

    return named.mapInArrow(save, "files long").agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """(export_id, file_name, csv_text) for every CSV file in ``folder``; the file's name serves as its id."""
    texts = spark.read.option("pathGlobFilter", "*.csv").text(folder, wholetext=True)
    name = texts.metadataColumn("_metadata")["file_name"]
    return texts.select(name.alias("export_id"), name.alias("file_name"), F.col("value").alias("csv_text"))


def column_types(files: DataFrame) -> DataFrame:
    """(column_name, data_type, files, value_count, null_count) for every name in any header.

    A column is ``bigint``, ``double`` or ``boolean`` only if all its values in all files are; otherwise,
    and without any value, it is ``string``. Records of files without the column count as nulls.
    """
    headed = exports.headed_files(files)
    total = headed.agg(F.coalesce(F.sum(F.size("data")), F.lit(0)).alias("records"))
    names = headed.select(F.explode(F.array_distinct("header")).alias("column_name")).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("files"))
    cells = exports.parsed_records(files).select(F.inline(F.transform(
        F.array_distinct("header"), lambda name: F.struct(name.alias("column_name"), exports.column_value(name).alias("value")))))
    value = F.col("value")
    found = cells.where(value.isNotNull()).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("value_count"),
        F.bool_and(value.rlike(INTEGER) & value.try_cast("bigint").isNotNull()).alias("whole"),
        F.bool_and(value.rlike(DECIMAL)).alias("decimal"), F.bool_and(value.rlike(TRUTH)).alias("truth"))
    data_type = (F.when(F.col("whole"), "bigint").when(F.col("decimal"), "double").when(F.col("truth"), "boolean")
                 .otherwise("string"))
    count = F.coalesce("value_count", F.lit(0).cast("long"))
    return names.join(found, "column_name", "left").crossJoin(F.broadcast(total)).select(
        "column_name", data_type.alias("data_type"), "files", count.alias("value_count"), (F.col("records") - count).alias("null_count"))


def distinct_names(names: list[str]) -> list[str]:
    """Names a table can hold side by side: blank ones are called ``unnamed``, repeats that differ only in case get a number."""
    taken: set[str] = {n.lower() for n in names}
    out, seen = [], set()
    for name in names:
        new, k = name or "unnamed", 2
        while new.lower() in seen or (new != name and new.lower() in taken):
            new, k = f"{name or 'unnamed'}_{k}", k + 1
        seen.add(new.lower())
        out.append(new)
    return out


def typed_records(files: DataFrame, types: DataFrame) -> DataFrame:
    """The records of all files as one table: file_name, row_number, then each column in the type found for it.

    Only the column names and types, one row a column, reach the driver.
    """
    found = sorted((r["column_name"], r["data_type"]) for r in types.select("column_name", "data_type").collect())
    names = distinct_names(["file_name", "row_number", *[name for name, _ in found]])[2:]

    def typed(name: str, data_type: str) -> Column:
        value = exports.column_value(name)
        return value if data_type == "string" else value.cast(data_type)

    return exports.parsed_records(files).select("file_name", "row_number", *[
        typed(*column).alias(new) for column, new in zip(found, names, strict=True)])
