"""Passages that repeat across documents, found by seed and extend.

A document's *seeds* are winnowed anchors: of every run of windows, the short word sequence
with the smallest hash. Two documents that share ``min_words`` consecutive words share a
seed there. Seeds are joined across documents first. Only around shared seeds are matches
extended to both sides, one window of ``min_words`` words at a time, and joined again.
Matched windows that follow each other make up the maximal repeats.

Documents are dealt to blocks of bounded size. A block sends each seed or window once,
however many of its documents hold it, so a passage found in a third of all documents
costs one row a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketsift.llm.arrow_text import hash_strings, split_words
from ticketsift.sources.tables import read_table

BLOCK_ROWS = 2048
SEED_WORDS = 5
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NO_ID = np.iinfo(np.int64).max


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on; the array is shorter by ``length - 1``."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out = out * MULTIPLIER + words[k:k + count]
    return out


class Block:
    """The words of one block's documents, with a hash for every window and its seed."""

    def __init__(self, docs: pa.Table, min_words: int):
        self.min_words = min_words
        self.ids = pc.fill_null(docs["id"], NO_ID).to_numpy()
        texts = pc.fill_null(docs["text"], "").combine_chunks()
        self.codes, self.offsets, self.dictionary = split_words(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts)
        hashes = hash_strings(self.dictionary)[self.codes] if len(self.codes) else np.empty(0, np.uint64)
        self.doc_of = np.repeat(np.arange(len(self.ids)), np.diff(self.offsets))
        count = max(0, len(self.codes) - min_words + 1)
        self.starts = np.flatnonzero(self.doc_of[:count] == self.doc_of[len(self.codes) - count:]) if count else np.empty(0, np.int64)
        seeds = run_hashes(hashes, SEED_WORDS)
        lowest = seeds[:count].copy()
        for k in range(1, min_words - SEED_WORDS + 1):
            np.minimum(lowest, seeds[k:k + count], out=lowest)
        self.seeds = lowest[self.starts].view(np.int64)
        self.windows = run_hashes(hashes, min_words)[self.starts].view(np.int64)
        self.owners = self.ids[self.doc_of[self.starts]] if count else np.empty(0, np.int64)


def _summary(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with the smallest and the largest id of the documents that hold them."""
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    if not len(first):
        return keys, owners, owners
    return keys[first], np.minimum.reduceat(owners, first), np.maximum.reduceat(owners, first)


def remove_repeats(docs: DataFrame, min_words: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove passages that a document with a smaller id has too.

    A word goes if it lies in a run of ``min_words`` consecutive words that also stands in a
    document with a smaller id (a long). Returns for every row the id, ``n_words``,
    ``n_removed``, ``kept_text`` (the words that stay, joined by one space) and ``repeats``,
    the maximal repeats as an array of ``start, length`` in words.

    A null text has no words. Rows without an id count as later than all others and take
    nothing from each other; neither do rows that repeat an id. Runs are compared by 64-bit
    hashes.
    """
    if min_words < SEED_WORDS:
        raise ValueError(f"min_words must be {SEED_WORDS} or more")
    blocks = max(1, -(-docs.count() // BLOCK_ROWS))
    plain = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    dealt = plain.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))

    def send_seeds(table: pa.Table) -> pa.Table:
        block = Block(table, min_words)
        seeds, low, high = _summary(block.seeds, block.owners)
        return pa.table({"block": np.full(len(seeds), table["block"][0].as_py()), "seed": seeds, "many": low < high})

    seeds = dealt.groupBy("block").applyInArrow(send_seeds, "block long, seed long, many boolean")
    everywhere = Window.partitionBy("seed")
    shared = (seeds.select("block", "seed", (F.count("*").over(everywhere) > 1).alias("spread"), "many")
              .where("spread or many").select("block", "seed"))

    def extend(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows or not found.num_rows:
            return pa.table({"block": pa.array([], pa.int64()), "window": pa.array([], pa.int64()), "first_id": pa.array([], pa.int64())})
        block = Block(table, min_words)
        near = np.isin(block.seeds, found["seed"].to_numpy())
        windows, low, _ = _summary(block.windows[near], block.owners[near])
        return pa.table({"block": np.full(len(windows), table["block"][0].as_py()), "window": windows, "first_id": low})

    windows = dealt.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(extend, "block long, window long, first_id long")
    matched = windows.select("block", "window", F.min("first_id").over(Window.partitionBy("window")).alias("first_id"))

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(table, min_words)
        known, first = found["window"].to_numpy(), found["first_id"].to_numpy()
        order = np.argsort(known)
        known, first = np.append(known[order], 0), np.append(first[order], NO_ID)
        at = np.searchsorted(known[:-1], block.windows)
        again = block.starts[(known[at] == block.windows) & (first[at] < block.owners)]
        edges = np.zeros(len(block.codes) + 1, np.int64)
        np.add.at(edges, again, 1)
        np.add.at(edges, again + min_words, -1)
        covered = np.cumsum(edges[:-1]) > 0
        return _kept(block, table["id"], covered)

    return (dealt.groupBy("block").cogroup(matched.groupBy("block")).applyInArrow(cut, (
        "id long, n_words long, n_removed long, kept_text string, repeats array<struct<start: long, length: long>>"))
        .withColumnRenamed("id", id_col))


def _kept(block: Block, ids: pa.ChunkedArray, covered: np.ndarray) -> pa.Table:
    """What is left of each document, and its runs of covered words."""
    removed = np.concatenate([[0], np.cumsum(covered)])[block.offsets]
    offsets = block.offsets - removed
    words = block.dictionary.take(pa.array(block.codes[~covered]))
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words), " ")
    begins = np.zeros(len(covered) + 1, bool)
    begins[block.offsets] = True  # a repeat ends with its document
    start = np.flatnonzero(covered & (begins[:-1] | ~np.concatenate([[False], covered[:-1]]))) if len(covered) else np.empty(0, np.int64)
    stop = np.flatnonzero(covered & (begins[1:] | ~np.concatenate([covered[1:], [False]]))) + 1 if len(covered) else start
    docs = block.doc_of[start] if len(start) else start
    spans = pa.StructArray.from_arrays([pa.array(start - block.offsets[docs]), pa.array(stop - start)], ["start", "length"])
    repeats = pa.ListArray.from_arrays(pa.array(np.searchsorted(docs, np.arange(len(block.ids) + 1)), pa.int32()), spans)
    return pa.table({"id": ids, "n_words": np.diff(block.offsets), "n_removed": np.diff(removed), "kept_text": text, "repeats": repeats})


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every document and the digest of what is left without repeated passages."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
