"""Parsing raw CSV ticket exports held as text, one file per row.

Each ``csv_text`` is a whole file: a header record, then data records. Fields are
comma-separated; a double-quoted field may hold commas, line breaks and doubled
quotes. Records end at LF or CR LF, and blank lines are skipped. Columns are matched
by header name, so the header order may vary and a column may be missing. Missing
values are written as an empty field or one of the usual missing-value tokens.

Everything runs as JVM regular expressions and array functions inside the row that
holds the file, so parsing needs no shuffle and no Python; a file is never split
across tasks, and files are spread over tasks like any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The missing-value tokens a field may hold, compared exactly, besides the empty field.
NULL_TOKENS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
               "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

TICKET_COLUMNS = ("ticket_id", "subject", "body", "answer", "type", "queue", "priority", "language", "version",
                  "tag_1", "tag_2", "tag_3", "tag_4", "tag_5", "tag_6", "tag_7", "tag_8")

# One field. A quote is special only at its start; elsewhere, or if it is never closed, it is
# text like any other. Possessive quantifiers keep the matcher from backtracking.
FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]|\r(?!\n))*+'
# One record that isn't blank, then its terminator.
RECORD_PATTERN = rf"(?=[^\r\n])({FIELD}(?:,{FIELD})*+)(?:\r?\n|$)"
# A comma is put before every record first.
FIELD_PATTERN = f",({FIELD})"


def records_expr(text: Column) -> Column:
    """All non-blank records of a file's text, in order, terminators removed."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)


def fields_expr(record: Column) -> Column:
    """Raw fields of one record (quoted fields still quoted)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def unquote_expr(field: Column) -> Column:
    """Remove the quotes around a field's quoted start and undouble those inside it."""
    pattern = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'
    inner = F.regexp_replace(F.regexp_extract(field, pattern, 1), '""', '"')
    return F.when(field.rlike(pattern), F.concat(inner, F.regexp_extract(field, pattern, 2))).otherwise(field)


def is_missing(value: Column) -> Column:
    return (value == "") | value.isin(list(NULL_TOKENS))


def headed_files(exports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(export_id, file_name, *keep, crlf, header, data) per file; ``data`` holds its data records as text."""
    files = exports.select(
        "export_id", "file_name", *keep, F.col("csv_text").rlike(r"^[^\n]*\r\n").alias("crlf"),
        records_expr(F.col("csv_text")).alias("records"))
    return files.select(
        "export_id", "file_name", *keep, "crlf",
        F.transform(fields_expr(F.try_element_at("records", F.lit(1))), unquote_expr).alias("header"),
        F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(0))).alias("data"))


def parsed_records(exports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(export_id, file_name, *keep, crlf, header, row_number, fields) per data record."""
    rec = headed_files(exports, keep).select("export_id", "file_name", *keep, "crlf", "header", F.posexplode("data").alias("pos", "record"))
    return rec.select(
        "export_id", "file_name", *keep, "crlf", "header", (F.col("pos") + 1).cast("int").alias("row_number"),
        F.transform(fields_expr(F.col("record")), unquote_expr).alias("fields"))


def column_value(name: str | Column) -> Column:
    """A record's value in the first column headed ``name``; null if the file, the record or the value lacks it."""
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    raw = F.when((pos > 0) & (pos <= F.size("fields")), F.try_element_at(F.col("fields"), F.greatest(pos, F.lit(1))))
    return F.when(is_missing(raw), F.lit(None).cast("string")).otherwise(raw)


def parse_exports(exports: DataFrame, columns: Sequence[str] = TICKET_COLUMNS) -> DataFrame:
    """Typed ticket rows of every export: (export_id, row_number, ticket_id bigint, other columns)."""
    rec = parsed_records(exports)
    cols = [(column_value(c).try_cast("bigint") if c == "ticket_id" else column_value(c)).alias(c)
            for c in columns]
    return rec.select("export_id", "row_number", *cols)


def checked_records(exports: DataFrame, columns: Sequence[str] = TICKET_COLUMNS) -> DataFrame:
    """Every record with its place (export_id, file_name, exported_at, row_number), its values and all ``reasons`` to reject it."""
    value = {c: column_value(c) for c in columns}
    number = value["ticket_id"]
    faults = {
        "fewer fields than the header": F.size("fields") < F.size("header"),
        "no body": value["body"].isNull(),
        "no queue": value["queue"].isNull(),
        "ticket_id is not a 64-bit integer": ~F.coalesce(number.rlike(r"\A-?[0-9]+\z") & number.try_cast("bigint").isNotNull(), F.lit(False))}
    reasons = F.filter(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults.items()]), lambda r: r.isNotNull())
    return parsed_records(exports, ["exported_at"]).select(
        "export_id", "file_name", "exported_at", "row_number",
        *[(v.try_cast("bigint") if c == "ticket_id" else v).alias(c) for c, v in value.items()], reasons.alias("reasons"))


def merge_records(tickets: DataFrame, records: DataFrame) -> DataFrame:
    """Tickets with the accepted ``records`` put in: (ticket columns, export_id), one row per ticket_id.

    The latest accepted record of a ticket replaces its row as a whole; ``export_id`` is null for rows kept from ``tickets``.
    Latest by exported_at, then export_id, then row_number, so merging the same records again changes nothing.
    """
    columns = tickets.columns
    row = F.struct(*[F.col(c) for c in columns if c != "ticket_id"], "export_id")
    known = tickets.withColumns({"exported_at": F.lit(None).cast("timestamp"), "export_id": F.lit(None).cast("long"), "row_number": F.lit(None).cast("int")})
    new = records.where(F.size("reasons") == 0).select(*columns, "exported_at", "export_id", "row_number")
    latest = known.unionByName(new).groupBy("ticket_id").agg(
        F.max(F.struct("exported_at", "export_id", "row_number", row.alias("row"))).alias("latest"))
    return latest.select("ticket_id", "latest.row.*").select(*columns, "export_id")


def export_health(exports: DataFrame, columns: Sequence[str] = TICKET_COLUMNS) -> DataFrame:
    """Per export: records, short records, columns missing from the header, null-token fields, CR LF."""
    rec = parsed_records(exports)
    present_nulls = sum(
        (F.when((F.array_position("header", F.lit(c)) > 0)
                & (F.array_position("header", F.lit(c)) <= F.size("fields"))
                & is_missing(F.try_element_at("fields", F.greatest(F.array_position("header", F.lit(c)).cast("int"),
                                                                 F.lit(1)))), 1).otherwise(0)
         for c in columns), F.lit(0))
    per_record = rec.select("export_id", (F.size("fields") < F.size("header")).alias("short"),
                            present_nulls.alias("nulls"))
    agg = per_record.groupBy("export_id").agg(F.count(F.lit(1)).cast("long").alias("records"),
                                              F.count_if("short").cast("long").alias("short_records"),
                                              F.sum("nulls").cast("long").alias("null_fields"))
    files = exports.select(
        "export_id", "file_name", F.coalesce(F.col("csv_text").rlike(r"^[^\n]*\r\n"), F.lit(False)).alias("crlf"),
        F.transform(fields_expr(F.try_element_at(records_expr(F.col("csv_text")), F.lit(1))), unquote_expr).alias("header"))
    expected = F.array(*[F.lit(c) for c in columns])
    files = files.select("export_id", "file_name", "crlf",
                         F.array_except(expected, F.coalesce("header", F.array().cast("array<string>"))).alias("missing_columns"))
    return (files.join(agg, "export_id", "left")
            .select("export_id", "file_name", F.coalesce("records", F.lit(0).cast("long")).alias("records"),
                    F.coalesce("short_records", F.lit(0).cast("long")).alias("short_records"),
                    "missing_columns", F.coalesce("null_fields", F.lit(0).cast("long")).alias("null_fields"), "crlf"))
