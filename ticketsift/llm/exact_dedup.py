"""Equal texts, found by exchanging compressed fingerprints instead of texts.

1. Each task hashes its texts, sorts the hashes and sends every *owner* (a range of hash
   values) its part as a Golomb-Rice code of the gaps.
2. Owners answer each sender with a bitmap: which of its hashes occur elsewhere.
3. Only texts with a marked hash are shuffled; grouping compares them byte by byte.

Texts are equal if they are identical once every run of ASCII white space is one space.
A null text counts as empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs
import pyarrow.parquet
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketsift.llm.arrow_text import SPACE_PATTERN
from ticketsift.llm.gap_code import decode_gaps, encode_gaps
from ticketsift.llm.places import add_place
from ticketsift.llm.shared_files import open_folder
from ticketsift.session import shared_dir
from ticketsift.sources.tables import read_table

HASH_BITS = 48  # wrong suspects stay rare, and grouping by text clears them
HASHES_PER_OWNER = 1 << 20


def normalized(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_PATTERN, " ")


def _stage(docs: DataFrame, text_col: str) -> DataFrame:
    """``row`` (all columns), ``text`` (normalised), ``hash`` and ``part``, the file that holds the row.

    The exchange comes back to the same texts in a second scan, so a sender is a file, not a task.
    """
    return (add_place(docs).select("row", normalized(F.col("row")[text_col]).alias("text"), F.col("file").alias("part"))
            .withColumn("hash", F.shiftrightunsigned(F.xxhash64("text"), 64 - HASH_BITS)))


def _send(owners: int):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, rows in batch.groupby("part")["hash"]:
                held.setdefault(int(part), []).append(rows.to_numpy())
        for part, pieces in held.items():
            hashes, counts = np.unique(np.concatenate(pieces), return_counts=True)
            owner = hashes // -(-(1 << HASH_BITS) // owners)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            rows = []
            for start, stop in zip(starts, [*starts[1:], len(hashes)], strict=True):
                width, unary, low = encode_gaps(hashes[start:stop])
                rows.append((int(owner[start]), part, TaskContext.get().partitionId(), int(stop - start), width, unary, low,
                             np.packbits(counts[start:stop] > 1).tobytes()))
            yield pd.DataFrame(rows, columns=["owner", "part", "task", "count", "width", "unary", "low", "again"])
    return send


def _answer(sent: pd.DataFrame) -> pd.DataFrame:
    """One owner's bitmaps: hashes that another sender has too, or that the sender has twice."""
    lists = [decode_gaps(r.count_, r.width, r.unary, r.low) for r in sent.rename(columns={"count": "count_"}).itertuples()]
    _, where, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = np.split(counts[where] > 1, np.cumsum([len(x) for x in lists])[:-1])
    again = [np.unpackbits(np.frombuffer(a, np.uint8))[:len(x)].astype(bool)
             for a, x in zip(sent["again"], lists, strict=True)]
    return sent[["owner", "part", "task"]].assign(
        bitmap=[np.packbits(s | a).tobytes() for s, a in zip(shared, again, strict=True)])


def _read_answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for r in batch.rename(columns={"count": "count_"}).itertuples():
            marked = np.unpackbits(np.frombuffer(r.bitmap, np.uint8))[:r.count_].astype(bool)
            if marked.any():
                yield pd.DataFrame({"part": r.part, "hash": decode_gaps(r.count_, r.width, r.unary, r.low)[marked]})


def _suspects(staged: DataFrame) -> Column:
    """A condition on ``part`` and ``hash``: may the text occur more than once?"""
    spark = staged.sparkSession
    owners = max(1, -(-staged.count() // HASHES_PER_OWNER))
    sent = staged.select("part", "hash").mapInPandas(_send(owners), (
        "owner long, part long, task int, count int, width int, unary binary, low binary, again binary")).checkpoint()
    answers = sent.groupBy("owner").applyInPandas(_answer, "owner long, part long, task int, bitmap binary")
    folder = f"{shared_dir(spark)}/exact-dedup-{uuid.uuid4().hex}/marked"
    (sent.join(answers, ["owner", "part", "task"]).mapInPandas(_read_answers, "part long, hash long")
     .repartition("part").write.partitionBy("part").parquet(folder))
    known: dict[int, np.ndarray] = {}

    def marked_hashes(part: int) -> np.ndarray:
        """What the owners marked for one file; a task scans few files, so few are held."""
        if part not in known:
            files, path = open_folder(folder)
            found = files.get_file_info(pyarrow.fs.FileSelector(f"{path}/part={part}", allow_not_found=True))
            parts = [pyarrow.parquet.ParquetFile(files.open_input_file(f.path)).read(["hash"])["hash"].to_numpy()
                     for f in found if f.path.endswith(".parquet")]
            if len(known) >= 8:
                known.clear()
            known[part] = np.unique(np.concatenate([np.empty(0, np.int64), *parts]))
        return known[part]

    @F.pandas_udf("boolean")
    def occurs_elsewhere(part: pd.Series, hashes: pd.Series) -> pd.Series:
        out = np.zeros(len(part), bool)
        values, parts = hashes.to_numpy(), part.to_numpy()
        for p in np.unique(parts):
            out[parts == p] = np.isin(values[parts == p], marked_hashes(int(p)))
        return pd.Series(out)

    return occurs_elsewhere("part", "hash")


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the smallest id stays; ``keep_id`` names it. Rows without an
    id are counted and never name a group unless no row of it has one (then null, and all of
    them count as kept). Rows that repeat the smallest id can't be told apart by id and are
    all reported as kept; ``drop_duplicates`` keeps one of them.
    """
    staged = _stage(docs, text_col)
    suspect = _suspects(staged)
    groups = (staged.where(suspect).groupBy("text").agg(F.min(F.col("row")[id_col]).alias("keep"), F.count("*").alias("size"))
              .select(F.sha2("text", 256).alias("digest"), "keep", "size"))
    rows = staged.select(F.col("row")[id_col].alias("id"), F.sha2("text", 256).alias("digest"))
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep"))
    return rows.join(groups, "digest", "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the smallest id.

    Keeps all columns as they are. Rows without an id come last; of rows that repeat both
    text and id, one stays.
    """
    staged = _stage(docs, text_col)
    suspect = _suspects(staged)
    marked = staged.select("row", "text", suspect.alias("suspect"))
    id_ = F.col("row")[id_col]
    first = (marked.where("suspect").groupBy("text")
             .agg(F.min_by("row", F.struct(id_.isNull().alias("unnamed"), id_.alias("id"))).alias("row")))
    return marked.where("not suspect").select("row").unionByName(first.select("row")).select("row.*")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every row of ``documents``, which row with an equal text stays."""
    return duplicate_report(read_table(spark, root, "documents"))
