"""Web archives: round trip, references, partial reads and damage."""

import base64
import gzip
import hashlib
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ticketsift.llm import web_archive

SCHEMA = "page_id long, url string, html string, page int, digest string, size string"
# Made-up pages: copies, empty and missing content, addresses that need escaping, a long one, one without an id.
PAGES = [(1, "http://a.example/1", "<p>same</p>"), (2, "http://a.example/2?q=é x\r\ny", "<p>same</p>"), (9, None, "<p>same</p>"), (3, "http://b.example/", ""),
         (4, "http://b.example/4", None), (5, "http://b.example/5", "\r\n\r\nContent-Length: 7\r\n\r\n"), (6, "http://c.example/", "long é " * 50_000),
         (None, "http://c.example/none", "<p>same</p>"), (None, "http://c.example/own", "own"), (-7, "http://c.example/minus", "minus")]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected(min_bytes):
    out = []
    for page, url, html in PAGES:
        size = len((html or "").encode())
        original = max((p for p, _, h in PAGES if p is not None and (h or "") == (html or "")), default=None)
        revisit = size >= min_bytes and original is not None and original != page
        payload = None if revisit else (html or "").encode()
        out.append((page, url, size, digest(html), "revisit" if revisit else "response", original if revisit else None, payload))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, 1, "x", None) for p in PAGES], SCHEMA)


@pytest.mark.parametrize("min_bytes", [0, 5, 100])
def test_round_trip(spark, pages, tmp_path, min_bytes):
    web_archive.write_archives(pages, str(tmp_path / "warc"), min_bytes=min_bytes)
    got = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in web_archive.read_archives(spark, str(tmp_path / "warc")).collect()]
    assert sorted(got, key=str) == expected(min_bytes)


def test_files_are_plain_warc_and_parts_can_be_read(spark, pages, tmp_path):
    folder = str(tmp_path / "warc")
    web_archive.write_archives(pages.coalesce(1), folder)
    few = web_archive.read_archives(spark, folder, F.col("url").startswith("http://b.example"), payloads=False).collect()
    assert sorted(r.page for r in few) == [3, 4, 5]
    whole = b"".join(gzip.decompress(open(f"{folder}/{f}", "rb").read()) for f in sorted(os.listdir(folder)) if f.endswith(".warc.gz"))
    assert whole.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 6
    assert whole.count(b"WARC/1.1\r\nWARC-Type: revisit\r\n") == 4
    entry = pq.read_table(f"{folder}/index").to_pylist()[0]
    with open(f"{folder}/{entry['file']}", "rb") as file:
        file.seek(entry["offset"])
        data = file.read(entry["length"])
    assert web_archive.read_page(data, entry)["url"] == entry["url"]
    with pytest.raises(ValueError, match="damaged"):
        web_archive.read_page(data, entry | {"digest": digest("other")})


def test_close_records_share_a_read():
    spots = [("a", 0, 10), ("a", 10, 10), ("a", 50_000, 10), ("a", 900_000, 10), ("b", 900_010, 5), ("b", 900_015, 9 << 20), ("b", 12 << 20, 5)]
    reads = web_archive.joint_reads({"file": f, "offset": o, "length": n} for f, o, n in spots)
    assert [(f, start, end, len(held)) for f, start, end, held in reads] == [
        ("a", 0, 50_010, 3), ("a", 900_000, 900_010, 1), ("b", 900_010, 900_015, 1), ("b", 900_015, 900_015 + (9 << 20), 1), ("b", 12 << 20, (12 << 20) + 5, 1)]


def test_no_pages(spark, tmp_path):
    web_archive.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert web_archive.read_archives(spark, str(tmp_path / "none")).collect() == []
