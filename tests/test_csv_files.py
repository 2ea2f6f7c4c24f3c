"""Loading CSV files: unchanged on disk, types from all values, one table."""

import csv
import io
import re

import pytest

from ticketsift.plans import ticket_exports
from ticketsift.sources import csv_files, exports

# Made-up files for the test: quoted line breaks, signs, exponents, numbers too long for 64 bits, spaces,
# header names that differ in case or repeat, a header alone, records cut short, missing-value tokens.
FILES = {
    1: 'id,n,x,flag,note,Note,day\r\n1,+5,1.5,true,"a\r\n""b""",1,2026-01-01\r\n-2,NA,.5e-3,FALSE,plain,2,2026-01-02\r\n',
    2: "x,id,big,spaced,empty\n7.,3,99999999999999999999,1,\n-1,4,1,2 ,null\n5\n",
    3: "only,header,id,id\n",
    4: "id,id,flag,n,é\n9223372036854775807,text,True,0012,ü\n",
    5: "",
}


def expected(texts):
    """Plain Python: {name: (type, files, values, nulls)}."""
    values, files, total = {}, {}, 0
    for text in texts:
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        header, data = (rows[0], rows[1:]) if rows else ([], [])
        total += len(data)
        for name in set(header):
            files[name] = files.get(name, 0) + 1
            at = header.index(name)
            found = [r[at] for r in data if at < len(r) and r[at] and r[at] not in exports.NULL_TOKENS]
            values.setdefault(name, []).extend(found)

    def kind(found):
        if found and all(re.fullmatch(r"[+-]?[0-9]+", v) and -(1 << 63) <= int(v) < 1 << 63 for v in found):
            return "bigint"
        if found and all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in found):
            return "double"
        return "boolean" if found and all(v.lower() in ("true", "false") for v in found) else "string"

    return {name: (kind(found), files[name], len(found), total - len(found)) for name, found in values.items()}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv") / "files"
    table = spark.createDataFrame(list(FILES.items()), "export_id long, csv_text string")
    assert csv_files.write_files(table, str(folder)) == len(FILES)
    return folder, csv_files.read_files(spark, str(folder))


def test_files_hold_the_text_unchanged(loaded):
    folder, _ = loaded
    assert {int(f.stem.split("-")[0]): f.read_bytes().decode() for f in folder.glob("*.csv")} == FILES


def test_types_follow_from_all_values(loaded):
    got = {r[0]: tuple(r)[1:] for r in csv_files.column_types(loaded[1]).collect()}
    assert got == expected(FILES.values())
    assert {n: t[0] for n, t in got.items() if t[0] != "string"} == {
        "id": "bigint", "n": "bigint", "x": "double", "flag": "boolean", "big": "double", "Note": "bigint"}


def test_records_become_one_table(loaded):
    types = csv_files.column_types(loaded[1])
    rows = {r.id: r.asDict() for r in csv_files.typed_records(loaded[1], types).collect()}
    assert set(rows) == {1, -2, 3, 4, None, (1 << 63) - 1}
    assert (rows[1]["n"], rows[1]["x"], rows[1]["flag"], rows[1]["note_2"], rows[1]["Note"]) == (5, 1.5, True, 'a\r\n"b"', 1)
    assert (rows[None]["x"], rows[3]["big"], rows[4]["spaced"], rows[3]["note_2"]) == (5.0, 1e20, "2 ", None)


def test_names_that_clash():
    assert csv_files.distinct_names(["", "A", "a", "a_2", "unnamed"]) == ["unnamed_2", "A", "a_3", "a_2", "unnamed"]


def test_job_covers_every_export(spark, sf001):
    texts = [r[0] for r in spark.read.parquet(f"{sf001}/ticket_exports.parquet").select("csv_text").collect()]
    want = expected(texts)
    assert {r[0]: tuple(r)[1:] for r in ticket_exports.load_csv_files(spark, sf001).collect()} == want
    table = ticket_exports.loaded_records(spark, sf001)
    assert table.count() == sum(want["body"][2:])
    assert dict(table.dtypes)["ticket_id"] == "bigint"
