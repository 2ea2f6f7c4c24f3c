import csv
import datetime
import io

from ticketsift.plans import ticket_exports
from ticketsift.sources import exports

# Made-up export files for the test: CR LF ends, quoted line breaks and quotes, a short
# record, a missing column, missing-value tokens and a blank line.
FILE_A = ('ticket_id,subject,body,queue,priority\r\n'
          '1,"Hello, world","line one\r\nline ""two""",Billing,high\r\n'
          '2,NA,,N/A,low\r\n'
          '3,short\r\n'
          '\r\n'
          '4, spaced ,None,IT,null\r\n')
FILE_B = ('body,ticket_id,queue\n'
          '"a ""quoted"" body",10,Sales\n'
          'nan,11,#N/A\n')


def expected(text):
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    header, out, short, nulls = recs[0], [], 0, 0
    for f in recs[1:]:
        short += len(f) < len(header)
        row = {}
        for c in exports.TICKET_COLUMNS:
            v = f[header.index(c)] if c in header and header.index(c) < len(f) else None
            if v is not None and (v == "" or v in exports.NULL_TOKENS):
                v, nulls = None, nulls + 1
            row[c] = v
        row["ticket_id"] = int(row["ticket_id"]) if row["ticket_id"] else None
        out.append(row)
    missing = [c for c in exports.TICKET_COLUMNS if c not in header]
    return out, short, missing, nulls


def test_parse_matches_csv_module(spark):
    df = spark.createDataFrame([(1, "a.csv", FILE_A), (2, "b.csv", FILE_B)], "export_id long, file_name string, "
                                                                               "csv_text string")
    got = {(r["export_id"], r["row_number"]): r.asDict() for r in exports.parse_exports(df).collect()}
    health = {r["export_id"]: r.asDict() for r in exports.export_health(df).collect()}
    for eid, text, crlf in ((1, FILE_A, True), (2, FILE_B, False)):
        rows, short, missing, nulls = expected(text)
        for i, row in enumerate(rows, 1):
            g = got[(eid, i)]
            assert {c: g[c] for c in exports.TICKET_COLUMNS} == row
        h = health[eid]
        assert (h["records"], h["short_records"], h["missing_columns"], h["null_fields"], h["crlf"]) == \
            (len(rows), short, missing, nulls, crlf)
    assert got[(1, 1)]["body"] == 'line one\r\nline "two"'
    assert got[(1, 4)]["subject"] == " spaced "


def test_real_exports_match_csv_module(spark, sf001):
    df = spark.read.parquet(f"{sf001}/ticket_exports.parquet")
    got = {(r["export_id"], r["row_number"]): r.asDict() for r in exports.parse_exports(df).collect()}
    n = 0
    for r in df.collect():
        rows, _, _, _ = expected(r["csv_text"])
        for i, row in enumerate(rows, 1):
            assert {c: got[(r["export_id"], i)][c] for c in exports.TICKET_COLUMNS} == row
            n += 1
    assert n == len(got)


def test_stray_quotes_and_empty_files_lose_nothing(spark):
    """Made-up damaged files: a quote inside a field, a quote never closed, text after a closed quote, no text at all."""
    text = 'ticket_id,subject,body\n1,5" pipe,plain\n2,"a ""b"" c"d,x\n3,"never closed,rest\n'
    files = spark.createDataFrame([(1, "a.csv", text), (2, "b.csv", ""), (3, "c.csv", None)], "export_id long, file_name string, csv_text string")
    got = {r.row_number: (r.ticket_id, r.subject, r.body) for r in exports.parse_exports(files).collect()}
    assert got == {1: (1, '5" pipe', "plain"), 2: (2, 'a "b" cd', "x"), 3: (3, '"never closed', "rest")}
    health = {r.export_id: (r.records, r.short_records, len(r.missing_columns)) for r in exports.export_health(files).collect()}
    assert health == {1: (3, 0, 14), 2: (0, 0, 17), 3: (0, 0, 17)}


def merged_by_hand(tickets, files):
    """Plain Python: (merged rows by ticket_id with their export, rejected records with all reasons)."""
    rows, best, rejected = {t["ticket_id"]: (*t.values(), None) for t in tickets}, {}, {}
    for export_id, _, exported_at, text in files:
        header, *data = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        for number, fields in enumerate(data, 1):
            value = {c: next((v for h, v in zip(header, fields, strict=False) if h == c and v and v not in exports.NULL_TOKENS), None)
                     for c in exports.TICKET_COLUMNS}
            digits = (value["ticket_id"] or "").removeprefix("-")
            valid = digits.isascii() and digits.isdigit() and -(1 << 63) <= int(value["ticket_id"]) < 1 << 63
            reasons = [name for name, bad in (("fewer fields than the header", len(fields) < len(header)), ("no body", value["body"] is None),
                                              ("no queue", value["queue"] is None), ("ticket_id is not a 64-bit integer", not valid)) if bad]
            if reasons:
                rejected[export_id, number] = reasons
                continue
            value["ticket_id"] = int(value["ticket_id"])
            order = (exported_at, export_id, number)
            if order > best.get(value["ticket_id"], (exported_at.min, 0, 0)):
                best[value["ticket_id"]] = order
                rows[value["ticket_id"]] = (*value.values(), export_id)
    return rows, rejected


def test_merge(spark):
    early, late = datetime.datetime(2026, 3, 1), datetime.datetime(2026, 3, 2)
    # Made-up exports: a newer file with a lower id, a ticket twice in one file, ids that are no integers, records with several faults.
    files = [(2, "a.csv", early, FILE_A), (3, "b.csv", early, FILE_B),
             (1, "c.csv", late, "ticket_id,body,queue,tag_1\n1,new,IT,x\n10,first,IT,\n10,second,IT,null\n-5,minus,IT,y\n"),
             (4, "d.csv", late, "ticket_id,body,queue\n+7,a,b\n 8,a,b\n9.0,a,b\n99999999999999999999,a,b\nx,,\n12\n1,,IT\n")]
    table = spark.createDataFrame(files, "export_id long, file_name string, exported_at timestamp, csv_text string")
    known = [dict.fromkeys(exports.TICKET_COLUMNS) | {"ticket_id": i, "body": "old", "answer": "kept only here"} for i in (1, 2, 50)]
    tickets = spark.createDataFrame(known, ", ".join(f"{c} {'long' if c == 'ticket_id' else 'string'}" for c in exports.TICKET_COLUMNS))
    records = exports.checked_records(table)
    merged = exports.merge_records(tickets, records)
    rows, rejected = merged_by_hand(known, files)
    assert {r.ticket_id: tuple(r) for r in merged.collect()} == rows
    assert {(r.export_id, r.row_number): r.reasons for r in records.collect() if r.reasons} == rejected
    again = exports.merge_records(merged.drop("export_id"), records)
    assert sorted(map(str, again.drop("export_id").collect())) == sorted(map(str, merged.drop("export_id").collect()))


def test_merge_job_writes_both_tables(spark, sf001):
    merged = ticket_exports.merge_ticket_exports(spark, sf001)
    files = [tuple(r) for r in spark.read.parquet(f"{sf001}/ticket_exports.parquet").select("export_id", "file_name", "exported_at", "csv_text").collect()]
    rows, rejected = merged_by_hand([r.asDict() for r in spark.read.parquet(f"{sf001}/tickets.parquet").select(*exports.TICKET_COLUMNS).collect()], files)
    assert {r.ticket_id: tuple(r) for r in merged.select(*exports.TICKET_COLUMNS, "export_id").collect()} == rows
    assert merged.count() == len(rows)
    assert {(r.export_id, r.row_number): r.reasons for r in ticket_exports.rejected_records(spark, sf001).collect()} == rejected
