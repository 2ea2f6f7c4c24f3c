"""Token ids in seekable compressed files.

A data set is a folder of files and a table ``manifest``. A file holds the ids of
consecutive documents, in order of their ids, as little-endian 32-bit integers:

* independent Zstandard frames of a fixed count of ids (the last may be shorter),
* a skippable frame with the document index: how many documents, then each one's number,
  whether it has a number, and its count of ids,
* a skippable frame with the seek table: for every frame its compressed size, its original
  size and the lower half of the XXH64 of its content, as in the Zstandard seekable format.

Any Zstandard tool can unpack such a file as a whole. A reader here fetches the two tables
from the end and unpacks only the frames that hold the documents asked for.
"""

from __future__ import annotations

import itertools
import os
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketsift.llm.bpe import encoded_slices, load_tokenizer
from ticketsift.llm.shared_files import open_folder
from ticketsift.session import shared_dir
from ticketsift.sources.tables import read_table

FRAME_IDS = 1 << 16
INDEX_MAGIC, SEEK_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
INDEX = np.dtype([("id", "<i8"), ("named", "<i4"), ("count", "<u4")])
SEEK = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
MANIFEST = "part long, file string, docs long, tokens long, first_id long, last_id long"


def _write_file(folder: str, documents: Iterator[tuple[int | None, bytes]], frame_ids: int) -> tuple | None:
    """Write one file from ids of documents and their tokens; a full frame leaves memory at once. Returns its manifest row."""
    files, path = open_folder(folder)
    part, index, seek, held = TaskContext.get().partitionId(), [], [], bytearray()
    name, pack, out = f"tokens-{part:05d}-{uuid.uuid4().hex}.zst", zstandard.ZstdCompressor(level=3), None

    def flush(size: int) -> None:
        frame = pack.compress(bytes(held[:size]))
        out.write(frame)
        seek.append((len(frame), size, xxhash.xxh64_intdigest(held[:size]) & 0xFFFFFFFF))
        del held[:size]

    for id_, tokens in documents:
        out = out or files.open_output_stream(f"{path}/{name}", compression=None)
        index.append((id_ or 0, id_ is not None, len(tokens) // 4))
        held += tokens
        while len(held) >= 4 * frame_ids:
            flush(4 * frame_ids)
    if out is None:
        return None
    if held:
        flush(len(held))
    documents, frames = np.array(index, INDEX), np.array(seek, SEEK)
    entries = struct.pack("<Q", len(documents)) + documents.tobytes()
    out.write(struct.pack("<II", INDEX_MAGIC, len(entries)) + entries)
    out.write(struct.pack("<II", SEEK_MAGIC, frames.nbytes + 9) + frames.tobytes()
              + struct.pack("<IBI", len(frames), 0x80, SEEKABLE_MAGIC))
    out.close()
    named = documents["id"][documents["named"] == 1]
    first, last = (int(named.min()), int(named.max())) if len(named) else (None, None)
    return part, name, len(documents), int(documents["count"].sum()), first, last


def write_tokens(docs: DataFrame, folder: str, definition: str, end_id: int | None = None, id_col: str = "doc_id",
                 text_col: str = "text", frame_ids: int = FRAME_IDS) -> None:
    """Encode every text and store its ids, in ascending order of the long ``id_col``, in a new folder.

    Each document ends with ``end_id`` if given. Null texts count as empty, rows without an
    id come first, and rows that repeat an id lie side by side. A task writes one file; files
    of failed attempts are not listed in the manifest, which has one row for each file.
    """
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    plain = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    ordered = plain.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first(), "text")

    tail = b"" if end_id is None else struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
        for batch in batches:
            names = iter(batch["id"].to_pylist())
            for tokens, offsets in encoded_slices(batch["text"], definition):
                for start, stop in itertools.pairwise(offsets.tolist()):
                    yield next(names), tokens[start:stop].astype("<u4").tobytes() + tail

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = _write_file(folder, encode(batches), frame_ids)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in done], ["part", "file", "docs", "tokens", "first_id", "last_id"])

    written = ordered.select("id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(write, MANIFEST)
    start, rows = 0, []
    for r in sorted(written.collect()):
        rows.append((*r, start))
        start += r.tokens
    docs.sparkSession.createDataFrame(rows, f"{MANIFEST}, start long").coalesce(1).write.parquet(f"{folder.rstrip('/')}/manifest")


class TokenFile:
    """Random access to one file."""

    def __init__(self, stream):
        self.stream, end = stream, stream.size()
        frames, _, magic = struct.unpack("<IBI", self._read(end - 9, 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a seekable token file")
        self.seek = np.frombuffer(self._read(end - 9 - frames * SEEK.itemsize, frames * SEEK.itemsize), SEEK)
        self.places = np.concatenate([[0], np.cumsum(self.seek["packed"], dtype=np.int64)])
        self.sizes = np.concatenate([[0], np.cumsum(self.seek["size"], dtype=np.int64)])
        magic, _, count = struct.unpack("<IIQ", self._read(int(self.places[-1]), 16))
        self.index = np.frombuffer(self._read(int(self.places[-1]) + 16, count * INDEX.itemsize), INDEX)
        self.starts = np.concatenate([[0], np.cumsum(self.index["count"], dtype=np.int64)])
        self.frames_read, self._last = 0, (-1, b"")

    def _read(self, place: int, size: int) -> bytes:
        self.stream.seek(place)
        return self.stream.read(size)

    def frame(self, number: int) -> bytes:
        """One frame's ids, checked against its checksum. The last frame read is kept."""
        if self._last[0] != number:
            entry = self.seek[number]
            ids = zstandard.ZstdDecompressor().decompress(self._read(int(self.places[number]), int(entry["packed"])))
            if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entry["checksum"]:
                raise ValueError(f"frame {number} is damaged: its checksum differs")
            self.frames_read, self._last = self.frames_read + 1, (number, ids)
        return self._last[1]

    def document(self, row: int) -> bytes:
        """The ids of the document in this row of the index."""
        begin, end = 4 * int(self.starts[row]), 4 * int(self.starts[row + 1])
        first, last = np.searchsorted(self.sizes, begin, "right") - 1, np.searchsorted(self.sizes, end, "left")
        return b"".join(self.frame(k)[max(0, begin - int(self.sizes[k])):end - int(self.sizes[k])] for k in range(first, last))


def read_tokens(spark: SparkSession, folder: str, ids: Iterable[int] | None = None) -> DataFrame:
    """``doc_id, start, ids`` from a folder that ``write_tokens`` filled.

    ``start`` counts the ids of all documents before. With ``ids`` only these documents are
    read: files outside their range aren't opened, and other frames aren't unpacked.
    """
    manifest, wanted = spark.read.parquet(f"{folder.rstrip('/')}/manifest"), None
    if ids is not None:
        wanted = np.unique(np.fromiter(ids, np.int64))
        low, high = (int(wanted[0]), int(wanted[-1])) if len(wanted) else (0, -1)
        manifest = manifest.where((F.col("last_id") >= low) & (F.col("first_id") <= high))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = open_folder(folder)
        for batch in batches:
            for r in batch.itertuples():
                with files.open_input_file(f"{path}/{r.file}") as stream:
                    file, rows, size = TokenFile(stream), [], 0
                    named = file.index["named"] == 1
                    picks = np.arange(len(named)) if wanted is None else np.flatnonzero(named & np.isin(file.index["id"], wanted))
                    for k in picks:
                        rows.append((int(file.index["id"][k]) if named[k] else None, r.start + int(file.starts[k]), file.document(k)))
                        size += len(rows[-1][2])
                        if size > 16 << 20:
                            yield _frame(rows)
                            rows, size = [], 0
                    yield _frame(rows)

    tasks = max(1, manifest.count())
    return manifest.select("file", "start").repartition(tasks, "file").mapInPandas(read, "doc_id long, start long, ids binary")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})


def stored_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Store the token ids of all documents and report what reading the files back gives."""
    definition = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    folder = f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_tokens(read_table(spark, root, "documents"), folder, definition, end_id=1)
    return read_tokens(spark, folder).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                             F.crc32("ids").alias("ids_crc32"))
