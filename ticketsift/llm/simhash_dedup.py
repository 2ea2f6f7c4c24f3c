"""Near copies by SimHash: fingerprints that differ in few bits.

Distinct fingerprints are dealt to shards by a vantage-point tree over Hamming distance.
A node sends fingerprints within ``radius`` bits of its vantage point to the inner side
and the others to the outer side. By the triangle inequality, two fingerprints within
``max_bits`` of each other can only be parted if the outer one lies within
``radius + max_bits`` of the vantage point, so only those also visit the inner side.
Every close pair thus meets in some shard, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketsift.llm.arrow_text import SPACE_PATTERN
from ticketsift.llm.components import connected_components
from ticketsift.llm.places import store_rows
from ticketsift.session import shared_dir
from ticketsift.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each run of 64-bit hashes, the bits set in more than half of them (no hash: 0)."""
    out = np.zeros(len(offsets) - 1, np.uint64)
    for i, (start, stop) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        counts = np.zeros(64, np.int64)
        for at in range(start, stop, 65536):
            run = hashes[at:min(stop, at + 65536)]
            counts += np.unpackbits(run.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
        out[i] = np.packbits(2 * counts > stop - start).view(">u8")[0]
    return out


def add_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = 3,
                    name: str = "fingerprint", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) and each text's 64-bit SimHash as a long column.

    Words are lower-cased in A-Z; the shingles are runs of ``shingle_words`` words, repeats
    included. A text with fewer words has one shingle, all its words; a null or wordless
    text has none and gets fingerprint 0.
    """
    words = F.filter(F.split(F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER), SPACE_PATTERN),
                     lambda w: w != "")
    row = docs.select(F.struct(*[docs[c] for c in keep or docs.columns]).alias("row"), words.alias("words"))

    def shingle(w, i):
        return F.xxhash64(F.concat_ws(" ", w, *[F.get("words", i + k) for k in range(1, shingle_words)]))

    count = F.when(F.size("words") == 0, 0).otherwise(F.greatest(F.size("words") - (shingle_words - 1), F.lit(1)))
    hashed = row.select("row", F.slice(F.transform("words", shingle), F.lit(1), count).alias("hashes"))

    @F.arrow_udf("long")
    def simhash(hashes: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        values = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        return pa.array(majority_bits(values, hashes.offsets.to_numpy() - hashes.offsets[0].as_py()).view(np.int64))

    return hashed.select("row.*", simhash("hashes").alias(name))


def grow_tree(sample: np.ndarray, leaf_size: int, max_bits: int) -> tuple | None:
    """A vantage-point tree over sample fingerprints: ``(vantage, radius, inner, outer)``; a leaf is None.

    Of a few vantage points and the radii near the median distance, the split with the
    fewest fingerprints in the overlap is taken. A set that no split parts stays a leaf.
    """
    if len(sample) <= leaf_size:
        return None
    best = None
    for vantage in sample[:: max(1, len(sample) // 16)][:16]:
        counts = np.bincount(np.bitwise_count(sample ^ vantage), minlength=65 + max_bits)
        upto = np.cumsum(counts)
        for radius in np.flatnonzero((upto >= 0.3 * len(sample)) & (upto <= 0.7 * len(sample))):
            work = float(upto[min(radius + max_bits, 64)]) ** 2 + float(len(sample) - upto[radius]) ** 2
            if best is None or work < best[0]:
                best = (work, vantage, int(radius))
    if best is None or best[0] > 0.9 * len(sample) ** 2:
        return None
    _, vantage, radius = best
    distance = np.bitwise_count(sample ^ vantage)
    return (vantage, radius, grow_tree(sample[distance <= radius + max_bits], leaf_size, max_bits),
            grow_tree(sample[distance > radius], leaf_size, max_bits))


def visit_leaves(tree: tuple | None, prints: np.ndarray, max_bits: int, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """For each leaf, its number and the fingerprints that live in it or visit it."""
    if not len(prints):
        return
    if tree is None:
        yield path, prints
        return
    vantage, radius, inner, outer = tree
    distance = np.bitwise_count(prints ^ vantage)
    yield from visit_leaves(inner, prints[distance <= radius + max_bits], max_bits, 2 * path)
    yield from visit_leaves(outer, prints[distance > radius], max_bits, 2 * path + 1)


def join_close(prints: np.ndarray, roots: dict, max_bits: int) -> None:
    """Compare all fingerprints of one leaf, in blocks, and join close ones in ``roots``."""
    label = np.arange(len(prints))
    block = max(1, (1 << 21) // max(len(prints), 1))
    for at in range(0, len(prints), block):
        a, b = np.nonzero(np.bitwise_count(prints[at:at + block, None] ^ prints[None, at:]) <= max_bits)
        keep = a < b
        a, b = a[keep] + at, b[keep] + at
        while len(a):
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            if (low == high).all():
                break
            np.minimum.at(label, high, low)
            while (label[label] != label).any():
                label = label[label]
    for i in np.flatnonzero(label != np.arange(len(prints))):
        roots.setdefault(int(prints[i]), set()).add(int(prints[label[i]]))


def close_links(prints: DataFrame, max_bits: int = 2, shard_size: int = 16_384, sample_size: int = 65_536) -> DataFrame:
    """Links ``src, dst`` that join all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct longs in ``fingerprint``. Links within a shard are thinned to a
    tree, so a dense group of n fingerprints gives about n links, not n squared. The top of
    the tree is grown from about ``sample_size`` fingerprints chosen by hash; they only steer
    the dealing. Each shard goes on splitting by the same rule inside its task.
    """
    total = prints.count()
    step = max(1, total // sample_size)
    sample = np.array([r[0] for r in prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(step)) == 0).collect()],
                      np.int64).view(np.uint64)
    tree = grow_tree(sample, max(16, len(sample) * shard_size // max(total, 1)), max_bits)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for leaf, found in visit_leaves(tree, batch["fingerprint"].to_numpy().view(np.uint64), max_bits):
                yield pd.DataFrame({"shard": leaf, "fingerprint": found.view(np.int64)})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        own = shard["fingerprint"].to_numpy().view(np.uint64)
        roots: dict[int, set[int]] = {}
        for _, found in visit_leaves(grow_tree(own, 1024, max_bits), own, max_bits):
            join_close(found, roots, max_bits)
        pairs = np.array([(a, b) for a, few in roots.items() for b in few], np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"src": pairs[:, 0], "dst": pairs[:, 1]})

    dealt = prints.select("fingerprint").mapInPandas(deal, "shard long, fingerprint long")
    return dealt.groupBy("shard").applyInPandas(search, "src long, dst long")


def fingerprint_groups(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``fingerprint, component`` for distinct fingerprints; links are followed through."""
    found = connected_components(close_links(prints, max_bits))
    return (prints.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .select("fingerprint", F.coalesce("component", "fingerprint").alias("component")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts whose fingerprints differ in ``max_bits`` bits or fewer are linked, links are
    followed through, and ``component_id`` is the smallest id of the component. Rows that
    repeat an id stay separate rows; null ids take part but never name a component unless
    no row of it has an id (then null). Other columns of ``docs`` are not read.
    """
    shared_dir(docs.sparkSession)
    plain = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    marked = add_fingerprint(plain, "text", shingle_words, keep=["id"]).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    groups = fingerprint_groups(distinct.select("fingerprint"), max_bits).join(distinct, "fingerprint")
    names = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = groups.join(names, "component").select("fingerprint", "component_id")
    return (marked.join(named, "fingerprint")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest id.

    Keeps all columns. Rows without an id come last; rows that repeat the smallest id are
    told apart by their texts, and of fully repeated rows one stays.
    """
    shared_dir(docs.sparkSession)
    digest = F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)
    order = F.struct(docs[id_col].isNull().alias("unnamed"), docs[id_col].alias("id"), digest.alias("digest"))
    plain = docs.select(order.alias("rank"), docs[text_col].alias("text"))
    marked = add_fingerprint(plain, "text", shingle_words, keep=["rank"]).groupBy("fingerprint", "rank").count().checkpoint()
    ranks = marked.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
    groups = fingerprint_groups(ranks.select("fingerprint").checkpoint(), max_bits).join(ranks, "fingerprint")
    key = F.concat_ws(":", F.col("rank.id").cast("string"), F.col("rank.digest")).alias("key")
    first = groups.groupBy("component").agg(F.min("rank").alias("rank")).select(key, F.lit(True).alias("first"))

    # Most rows stay, so only the others are named, and the texts are moved only if those are many.
    others = store_rows(marked.select(key, "count").join(first, "key", "left").where("first IS NULL OR count > 1")
                        .select("key", F.isnotnull("first").alias("repeated")), "copies")
    rows = docs.select(F.concat_ws(":", docs[id_col].cast("string"), digest).alias("key"),
                       F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    single = rows.join(others, "key", "left_anti")
    repeated = rows.join(others.where("repeated"), "key", "left_semi").dropDuplicates(["key"])
    return single.union(repeated).select("row.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies in ``documents``: three-word shingles, at most two differing bits."""
    return near_duplicates(read_table(spark, root, "documents"))
