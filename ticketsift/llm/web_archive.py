"""Web pages in WARC files that can be read record by record.

Writing stores a table ``index`` beside the files: where each record lies, how long it is, its address and
its digest. Reading starts there: the wanted records are looked up, sorted by place and fetched in
few reads, since records that lie close together share one. Every record is a gzip member of its own, so
other tools can read the files as well.

Pages with equal content are stored once. One of them is a ``response`` with the payload, and the others are
``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketsift.llm.shared_files import open_folder
from ticketsift.session import shared_dir
from ticketsift.sources.tables import read_table

FILE_BYTES = 1 << 30  # a task begins a new file after this
SHARE_BYTES = 32 << 20  # the wanted records of such a stretch of a file are read by one task
READ_BYTES, GAP_BYTES = 8 << 20, 64 << 10  # longest read, and longest gap that it covers
SAME_CONTENT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = pa.schema([("page", pa.int64()), ("url", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("digest", pa.string())])
INDEX_DDL = "page long, url string, file string, offset long, length long, digest string"


def record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a gzip member."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}", "", ""]
    pack = zlib.compressobj(4, wbits=31)
    return pack.compress("\r\n".join(lines).encode()) + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a record as ``record`` writes it."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    size = int(headers["Content-Length"])
    if not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n":
        raise ValueError("not a whole WARC record")
    return headers, rest[:size]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class ArchiveWriter:
    """Appends records to a task's files and notes where each one lies."""

    def __init__(self, folder: str, archive: str, date: str):
        self.files, self.path = open_folder(folder)
        self.archive, self.date, self.out, self.offset, self.unnamed = archive, date, None, 0, 0

    def _write(self, headers: dict[str, str], block: bytes) -> tuple[str, int, int]:
        data = record({**headers, "WARC-Date": self.date}, block)
        self.out.write(data)
        self.offset += len(data)
        return self.name, self.offset - len(data), len(data)

    def _open(self) -> None:
        self.name, self.offset = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", 0
        self.out = self.files.open_output_stream(f"{self.path}/{self.name}", compression=None)
        self._write({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "Content-Type": "application/warc-fields",
                     "WARC-Filename": self.name}, b"format: WARC File Format 1.1\r\n")

    def page_name(self, page: int | None) -> str:
        """Names a page's record; pages without an id are numbered in their file."""
        if page is None:
            self.unnamed += 1
        return f"<urn:x-page:{self.archive}:{f'{self.name}:{self.unnamed}:' if page is None else page}>"

    def add(self, page: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None) -> tuple[str, int, int]:
        """Write a response, or without ``payload`` a revisit of the page ``refers_to``."""
        if self.out is None or self.offset >= FILE_BYTES:
            self.close()
            self._open()
        headers = {"WARC-Type": "revisit" if payload is None else "response", "WARC-Record-ID": self.page_name(page),
                   "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"), "WARC-Payload-Digest": f"sha1:{digest}",
                   "Content-Type": "application/http;msgtype=response"}
        if payload is None:
            headers |= {"WARC-Profile": SAME_CONTENT, "WARC-Refers-To": self.page_name(refers_to)}
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
        return self._write(headers, http.encode() + (payload or b""))

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


def _originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page, hash, size, original``: for each page the one whose record has its payload.

    The largest id of a payload is found within 16 shares of its pages first, so a payload that very many pages have
    doesn't send them all to one task.
    """
    light = pages.groupBy("page", "hash", "size").agg(F.pmod(F.xxhash64("page"), F.lit(16)).alias("share"))
    found = light.groupBy("hash", "share").agg(F.max("page").alias("original")).groupBy("hash").agg(
        F.max("original").alias("original"), F.collect_list("share").alias("shares"))
    found = found.select(F.col("hash").alias("hash_"), "original", F.explode("shares").alias("share_"))
    original = F.when(F.col("size") >= min_bytes, F.col("original"))
    return light.join(found, (F.col("hash") == F.col("hash_")) & (F.col("share") == F.col("share_"))).select("page", "hash", original.alias("original"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 0) -> None:
    """Store every page as a WARC record in a new folder, with the table ``index`` beside the files.

    Of pages with equal content of at least ``min_bytes`` bytes, the one with the largest long id gets the payload. Null
    content counts as empty. A page without an id refers to another with the same content if one has an id; rows
    that repeat id and content are stored alike. Files of failed attempts are not in the index.
    """
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    archive, date = uuid.uuid4().hex, datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(pages[html_col].cast("string"), F.lit(""))
    plain = pages.select(pages[id_col].cast("long").alias("page"), pages[url_col].cast("string").alias("url"), html.cast("binary").alias("payload"),
                         F.sha1(html).alias("hash"), F.octet_length(html).alias("size"))
    originals = _originals(plain.select("page", "hash", "size"), min_bytes).select(F.col("page").alias("page_"), F.col("hash").alias("hash_"), "original")
    revisits = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page"))
    ready = plain.join(originals, F.col("page").eqNullSafe(F.col("page_")) & (F.col("hash") == F.col("hash_"))).select(
        "page", "url", F.when(~revisits, F.col("payload")).alias("payload"), "hash", "size", "original")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ArchiveWriter(folder, archive, date)
        for batch in batches:
            rows = []
            for page, url, payload, hash_, size, original in zip(*batch.columns, strict=True):
                digest = base64.b32encode(bytes.fromhex(hash_.as_py())).decode()
                place = writer.add(page.as_py(), url.as_py(), payload.as_py(), size.as_py(), digest, original.as_py())
                rows.append((page.as_py(), url.as_py(), *place, digest))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(INDEX)], schema=INDEX)
        writer.close()

    ready.mapInArrow(write, INDEX_DDL).write.parquet(f"{folder.rstrip('/')}/index")


def joint_reads(records: Iterator[dict]) -> Iterator[tuple[str, int, int, list[dict]]]:
    """Group records, sorted by file and offset, into reads: ``file, start, end`` and the records in it."""
    file, start, end, held = None, 0, 0, []
    for r in records:
        stop = r["offset"] + r["length"]
        if held and (r["file"] != file or r["offset"] > end + GAP_BYTES or stop > start + READ_BYTES):
            yield file, start, end, held
            held = []
        if not held:
            file, start = r["file"], r["offset"]
        end = stop
        held.append(r)
    if held:
        yield file, start, end, held


def _page_number(name: str) -> int | None:
    last = name.rstrip(">").rpartition(":")[2]
    return int(last) if last else None


def read_page(data: bytes, entry: dict) -> dict:
    """A record's page. Fails if the payload isn't the one that the index and the record name."""
    headers, block = parse_record(data)
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    stored = headers["WARC-Type"] == "response"
    if digest != entry["digest"] or stored and (payload_digest(payload) != digest or len(payload) != size):
        raise ValueError(f"record at {entry['offset']} of {entry['file']} is damaged: its digest differs")
    return {"page": _page_number(headers["WARC-Record-ID"]), "url": entry["url"], "payload_bytes": size, "payload_digest": digest,
            "record_type": headers["WARC-Type"], "refers_to": None if stored else _page_number(headers["WARC-Refers-To"]), "payload": payload if stored else None}


def _reader(folder: str, payloads: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("page", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), *([("payload", pa.binary())] if payloads else [])])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        stream = name = None
        for file, start, end, wanted in joint_reads(r for b in batches for r in b.to_pylist()):
            if file != name:
                stream, name = files.open_input_file(f"{path}/{file}"), file
            data = stream.read_at(end - start, start)
            yield pa.RecordBatch.from_pylist([read_page(data[r["offset"] - start:][:r["length"]], r) for r in wanted], schema)

    return read


def read_archives(spark: SparkSession, folder: str, wanted: Column | None = None, payloads: bool = True) -> DataFrame:
    """The pages whose entries in the index satisfy ``wanted`` (a condition on ``page, url, digest``); all without one.

    Returns ``page, url, payload_bytes, payload_digest`` (base32 SHA-1), ``record_type`` (response or revisit), ``refers_to`` (for
    revisits, the page that has the payload) and, unless switched off, ``payload`` (null for revisits). Only
    the wanted records are fetched, and payloads are checked against their digests.
    """
    index = spark.read.schema(INDEX_DDL).parquet(f"{folder.rstrip('/')}/index")
    index = index if wanted is None else index.where(wanted)
    share = F.floor(F.col("offset") / SHARE_BYTES)
    # The index is small beside the records, so its size would give too few tasks.
    tasks = max(spark.sparkContext.defaultParallelism, (index.agg(F.sum("length")).first()[0] or 0) // (2 * SHARE_BYTES))
    ordered = index.repartition(tasks, "file", share).sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(_reader(folder, payloads), (
        "page long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long" + (", payload binary" if payloads else "")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and report what reading the archives back gives."""
    folder = f"{shared_dir(spark)}/archive-{uuid.uuid4().hex}"
    write_archives(read_table(spark, root, "pages"), folder)
    return read_archives(spark, folder, payloads=False).withColumnRenamed("page", "page_id").drop("url")
