"""Ingesting raw CSV ticket exports into a typed ticket table, and per-file health checks."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketsift.session import work_path
from ticketsift.sources import csv_files, exports
from ticketsift.sources.tables import read_table


def _table_folder(spark: SparkSession, root: str, name: str) -> str:
    return work_path(spark, "tables", hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12], name)


def validate_ticket_exports(spark: SparkSession, root: str) -> DataFrame:
    """Per file: data records, short records, missing header columns, null-token fields, CR LF ends."""
    return exports.export_health(read_table(spark, root, "ticket_exports"))


def ingest_ticket_exports(spark: SparkSession, root: str) -> DataFrame:
    """Parse every export and write the rows as a Parquet table in the shared folder.

    Returns the written table. A second table, ``ingest_report``, tells for each file how many
    records it has and how many were short of fields. Re-running overwrites both, so the job is
    idempotent.
    """
    files = read_table(spark, root, "ticket_exports")
    parsed = exports.parse_exports(files)
    out = _table_folder(spark, root, "ingested_tickets")
    parsed.write.mode("overwrite").parquet(out)
    health = exports.export_health(files).select("export_id", "file_name", "records", "short_records")
    health.write.mode("overwrite").parquet(_table_folder(spark, root, "ingest_report"))
    return spark.read.parquet(out)


def merge_ticket_exports(spark: SparkSession, root: str) -> DataFrame:
    """Merge all exports into the ticket table and return the result.

    Writes the table ``merged_tickets`` and, with file, row number and every reason, ``rejected_records``. Both are replaced when the
    job runs again.
    """
    records = exports.checked_records(read_table(spark, root, "ticket_exports"))
    out = _table_folder(spark, root, "merged_tickets")
    exports.merge_records(read_table(spark, root, "tickets"), records).write.mode("overwrite").parquet(out)
    (records.where(F.size("reasons") > 0).select("export_id", "file_name", "row_number", "reasons")
     .write.mode("overwrite").parquet(_table_folder(spark, root, "rejected_records")))
    return spark.read.parquet(out)


def rejected_records(spark: SparkSession, root: str) -> DataFrame:
    """What the last merge set aside: (export_id, file_name, row_number, reasons)."""
    return spark.read.parquet(_table_folder(spark, root, "rejected_records"))


def load_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Save the exports as CSV files, load those files as one typed table and tell each column's type.

    The files go to a new folder below ``csv_files`` in the shared folder, and the combined records to
    the table ``loaded_records``, which is replaced when the job runs again.
    """
    folder = os.path.join(_table_folder(spark, root, "csv_files"), uuid.uuid4().hex)
    csv_files.write_files(read_table(spark, root, "ticket_exports"), folder)
    files = csv_files.read_files(spark, folder)
    types = csv_files.column_types(files).persist()
    csv_files.typed_records(files, types).write.mode("overwrite").parquet(_table_folder(spark, root, "loaded_records"))
    return types


def loaded_records(spark: SparkSession, root: str) -> DataFrame:
    """The records that ``load_csv_files`` last combined."""
    return spark.read.parquet(_table_folder(spark, root, "loaded_records"))
